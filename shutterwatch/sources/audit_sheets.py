"""Read and write audit sheets: CSV files for manual review, with a title line above the header.

Each sheet has its own header on the second line, which Spark's CSV source does not support.
Sheets are therefore handled as whole-file text and parsed with column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shutterwatch.functions.text import null_to_empty, empty_to_null

LABEL_SHEET = "label_audit"
LABEL_VERDICT = "Correctness"
SUSPICION_SHEET = "suspicious_open_audit"
SUSPICION_VERDICT = "Model correct"
PROBABILITY_HEADER = "model_P_closed"
TEXT_HEADERS = ("name", "address", "city", "category", "label")

RECORDS_PER_SHEET = 10_000

# A quote opens a quoted section only at the start of a field; later quotes are literal characters.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row with ``sheet_id`` (a hash of the file path) and ``body``."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("sheet_id"),
        F.col("value").alias("body"),
    )


def parse_sheet_records(sheets_df: DataFrame) -> DataFrame:
    """Explode sheets into one row per data record, with ``record_no``, ``sheet_title``, ``header`` and ``fields``."""
    lines_df = sheets_df.select(
        "sheet_id",
        F.array_remove(F.regexp_extract_all("body", F.lit(_RECORD_PATTERN)), "").alias(
            "lines"
        ),
    )
    sections_df = lines_df.select(
        "sheet_id",
        F.get(_fields(F.get("lines", 0)), 0).alias("sheet_title"),
        _fields(F.get("lines", 1)).alias("header"),
        F.slice("lines", 3, F.size("lines")).alias("lines"),
    )
    records_df = sections_df.select(
        "sheet_id",
        "sheet_title",
        "header",
        F.posexplode("lines").alias("index", "line"),
    )
    record_no = (F.col("index") + 1).alias("record_no")
    return records_df.select(
        "sheet_id",
        record_no,
        "sheet_title",
        "header",
        _fields(F.col("line")).alias("fields"),
    )


def find_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the records whose field count does not match their header."""
    return records_df.filter(F.size("fields") != F.size("header")).select(
        "sheet_id", "record_no", "fields"
    )


def parse_audit_rows(records_df: DataFrame) -> DataFrame:
    """Parse well-formed records from both sheet layouts into one schema; ``correct`` is the reviewer's verdict."""

    def get_field(column_name: str) -> Column:
        return empty_to_null(
            F.get("fields", F.array_position("header", column_name).cast("int") - 1)
        )

    probability = get_field(PROBABILITY_HEADER)
    verdict = F.coalesce(get_field(LABEL_VERDICT), get_field(SUSPICION_VERDICT))
    return records_df.filter(F.size("fields") == F.size("header")).select(
        "sheet_id",
        "record_no",
        "sheet_title",
        *[get_field(column_name).alias(column_name) for column_name in TEXT_HEADERS],
        F.when(probability.rlike(_DECIMAL_PATTERN), probability)
        .try_cast("double")
        .alias("p_closed"),
        F.when(verdict == "1", 1).when(verdict == "0", 0).alias("correct"),
    )


def write_sheets(
    df: DataFrame,
    folder: str,
    title: str,
    columns: Mapping[str, Column],
    position: Column,
    records_per_sheet: int = RECORDS_PER_SHEET,
) -> None:
    """Write ``columns`` to a new directory as CSV sheets, one file per ``records_per_sheet`` positions."""
    line = F.concat_ws(
        ",",
        *[
            _quote_csv_field(null_to_empty(column.cast("string")))
            for column in columns.values()
        ],
    )
    lines_df = df.select(position.alias("position"), line.alias("line"))
    records = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "line")))["line"], "\n"
    )
    body = F.concat_ws("\n", F.lit(title), F.lit(",".join(columns)), records)
    sheets_df = lines_df.groupBy(
        F.floor((F.col("position") - 1) / records_per_sheet)
    ).agg(body.alias("body"))
    sheets_df.select("body").write.option("maxRecordsPerFile", 1).text(folder)


def _fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, rf"\A{_QUOTED_PATTERN}", 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")
        return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")),
        unquote,
    )


def _quote_csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
