"""Feature encoders that are fitted on one DataFrame and can be applied to others.

Vocabularies that grow with the data (categories, regions, character n-grams) stay in DataFrames and are
joined. Only one statistic per column, or one name per output feature, is collected to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterwatch.functions.numbers import to_indicator
from shutterwatch.operators.counts import value_counts
from shutterwatch.operators.joins import join_lookup
from shutterwatch.operators.ranking import rank_all
from shutterwatch.session import broadcast_if_small, materialize, get_shuffle_partitions

MAX_FLAGS = 100_000
GRAM_LENGTHS = (3, 4, 5)
MIN_DOCUMENTS = 2

_RATE_ROW_BYTES = 48
# Salt the join by replicating a text's weights once per this many rows, so common chains and categories avoid skew.
_ROWS_PER_REPLICA = 1000


def smoothed_rate(n_rows: Column, n_closed: Column, overall_rate: Column) -> Column:
    """Shrink a group's closure rate towards the overall rate, more strongly for small or high-variance groups."""
    rate = F.try_divide(n_closed, n_rows)
    group_weight = overall_rate * (1 - overall_rate) * n_rows
    prior_weight = rate * (1 - rate)
    return F.coalesce(
        F.try_divide(
            group_weight * rate + prior_weight * overall_rate,
            group_weight + prior_weight,
        ),
        overall_rate,
    )


def class_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``n_rows`` and ``n_closed`` per group, excluding rows with a null ``y``."""
    return df.groupBy(*group_cols).agg(
        F.count("y").alias("n_rows"), F.count_if(F.col("y") == 1).alias("n_closed")
    )


def cross_fit_target_encode(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Target-encode ``column`` using out-of-fold statistics, so a row's ``y`` never leaks into its own encoding."""
    counts = materialize(class_counts(df, column, "fold"))
    fold_stats = (
        counts.groupBy("fold")
        .agg(F.sum("n_rows"), F.sum("n_closed"), _estimate_rate_table_bytes(column))
        .collect()
    )
    total_rows = sum(fold[1] for fold in fold_stats)
    total_closed = sum(fold[2] for fold in fold_stats)
    prior = F.lit(None).cast("double")
    for fold, n_rows, n_closed, _ in fold_stats:
        if n_rows < total_rows:
            prior = F.when(
                F.col("fold") == fold, (total_closed - n_closed) / (total_rows - n_rows)
            ).otherwise(prior)

    out_of_fold_counts = [
        F.sum(name).over(Window.partitionBy(column)) - F.col(name)
        for name in ("n_rows", "n_closed")
    ]
    rates = counts.select(
        column, "fold", smoothed_rate(*out_of_fold_counts, prior).alias(output_col)
    )
    rates = broadcast_if_small(rates, sum(fold[3] for fold in fold_stats))
    return join_lookup(df, rates, [column, "fold"]).select(*df.columns, output_col)


@dataclass(frozen=True)
class TargetEncoding:
    """Encodes each value of a column as its smoothed closure rate; unseen values get the overall rate."""

    column: str
    rates: DataFrame
    overall_rate: float | None
    size_bytes: int = sys.maxsize

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> TargetEncoding:
        """Compute ``rates``, with ``n_rows``, ``n_closed`` and ``encoded`` for each distinct value."""
        counts = materialize(class_counts(df, column))
        overall_rate, size_bytes = counts.agg(
            F.try_divide(F.sum("n_closed"), F.sum("n_rows")),
            _estimate_rate_table_bytes(column),
        ).first()
        encoded = smoothed_rate(
            F.col("n_rows"), F.col("n_closed"), F.lit(overall_rate).cast("double")
        )
        return cls(
            column, counts.withColumn("encoded", encoded), overall_rate, size_bytes
        )

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the smoothed rate as ``output_col``."""
        rates = self.rates.select(self.column, F.col("encoded").alias(output_col))
        joined = join_lookup(
            df, broadcast_if_small(rates, self.size_bytes), [self.column]
        )
        return joined.select(
            *df.columns,
            F.coalesce(output_col, F.lit(self.overall_rate)).alias(output_col),
        )


@dataclass(frozen=True)
class MultiHotEncoding:
    """Encodes an array column as one 0/1 flag per value, in sorted order; unseen values are ignored."""

    column: str
    vocabulary: Sequence[str]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> MultiHotEncoding:
        """Collect the vocabulary. Raise ``ValueError`` above :data:`MAX_FLAGS`, since its size sets the row width."""
        values = (
            df.select(F.explode(column))
            .dropna()
            .distinct()
            .limit(MAX_FLAGS + 1)
            .collect()
        )
        if len(values) > MAX_FLAGS:
            raise ValueError(
                f"{column} has more than {MAX_FLAGS} distinct values, too many for a flag each"
            )
        return cls(column, sorted(value for (value,) in values))

    def values(self) -> Column:
        """Return the vocabulary as an array literal."""
        return F.lit(list(self.vocabulary)).cast("array<string>")

    def flags(self) -> Column:
        """Return the 0/1 flags as an array."""
        return F.transform(
            self.values(),
            lambda value: to_indicator(F.array_contains(self.column, value)),
        )

    def positions(self) -> Column:
        """Return the indices whose flag is 1, in ascending order."""
        known_values = F.array_intersect(
            F.coalesce(self.column, F.array()), self.values()
        )
        return F.sort_array(
            F.transform(
                known_values,
                lambda value: F.array_position(self.values(), value).cast("int") - 1,
            )
        )

    def present(self, prefix: str) -> Column:
        """Return the values whose flag is 1, each with ``prefix`` prepended."""
        values = F.filter(
            self.values(), lambda value: F.array_contains(self.column, value)
        )
        return F.transform(values, lambda value: F.concat(F.lit(prefix), value))


@dataclass(frozen=True)
class OneHotEncoding:
    """Assigns an index to each (column, value) pair, ordered by column then value; unseen values are ignored."""

    columns: Sequence[str]
    vocabulary: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> OneHotEncoding:
        """Build ``vocabulary`` with one row per feature: ``field``, ``value`` and ``position``."""
        values = (
            df.select(F.posexplode(F.array(*columns)).alias("index", "value"))
            .dropna()
            .distinct()
        )
        indexed, width = rank_all(
            materialize(values), ["index", "value"], "position", start=0
        )
        field = F.get(F.lit(list(columns)), F.col("index")).alias("field")
        return cls(
            columns,
            indexed.select(field, "value", F.col("position").cast("int")),
            width,
        )

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the sorted indices of the active features as ``output_col``."""
        encoded = df
        for column in self.columns:
            lookup = self.vocabulary.filter(F.col("field") == column).select(
                "value", "position"
            )
            encoded = join_lookup(
                encoded, lookup.toDF(column, f"_{column}_position"), [column]
            )
        positions = F.array_compact(
            F.array(*[f"_{column}_position" for column in self.columns])
        )
        return encoded.select(*df.columns, positions.alias(output_col))


@dataclass(frozen=True)
class CharTfidfEncoding:
    """TF-IDF of character n-grams within space-padded words, with a separate vocabulary per field.

    Categories and chain names repeat, so texts are deduplicated before tokenising and weighting.
    """

    fields: Mapping[str, str]
    vocabulary: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame, fields: Mapping[str, str]) -> CharTfidfEncoding:
        """Fit the vocabulary. ``fields`` maps each field name to its normalised text column.

        ``vocabulary`` has ``field``, ``gram``, ``df`` (document frequency), ``idf`` and ``position``
        for every n-gram that occurs in at least :data:`MIN_DOCUMENTS` rows.
        """
        return cls._from_counts(
            _gram_counts(_distinct_texts(df, fields), "digest"), fields, df.count()
        )

    @classmethod
    def fit_and_weigh(
        cls, df: DataFrame, fields: Mapping[str, str]
    ) -> tuple[CharTfidfEncoding, DataFrame]:
        """Like :meth:`fit`, but reuse the counts to also return one row per input row and in-vocabulary n-gram.

        The text columns are replaced by ``field``, ``gram``, ``tf`` and ``weight``.
        """
        # Shuffle n-grams with a text id, a quarter the size of the digest. Materialising keeps the ids stable.
        texts = materialize(
            _distinct_texts(df, fields).withColumn(
                "_text_id", F.monotonically_increasing_id()
            )
        )
        counts = materialize(_gram_counts(texts, "_text_id"))
        encoding = cls._from_counts(counts, fields, df.count())

        join_keys = ["_text_id", "_copy"]
        n_replicas = F.ceil(F.col("n_rows") / _ROWS_PER_REPLICA)
        weights = encoding._weights(
            counts.withColumn("_copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))),
            join_keys,
        )
        passthrough_cols = df.drop(*fields.values()).columns
        row_texts = df.select(
            *passthrough_cols, _explode_field_texts(fields)
        ).withColumn("digest", _digest("text"))
        salt = F.pmod(F.xxhash64("_text_id", *passthrough_cols), n_replicas).alias(
            "_copy"
        )
        salted = join_lookup(row_texts, texts, ["digest", "field"], "inner").select(
            *passthrough_cols, "_text_id", salt
        )
        return encoding, salted.join(weights, join_keys).select(
            *passthrough_cols, "field", "gram", "tf", "weight"
        )

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the in-vocabulary n-grams as the array ``output_col``, sorted by ``position``.

        Each entry also has ``field``, ``gram``, ``tf`` and ``weight``, which is L2-normalised per field.
        """
        encoded = df
        entry = F.struct("position", "field", "gram", "tf", "weight")
        for field, column in self.fields.items():
            counts = _gram_counts(_distinct_texts(df, {field: column}), "digest")
            weights_by_text = self._weights(counts, ["digest", "field"]).groupBy(
                "digest", "field"
            )
            vectors = weights_by_text.agg(
                F.sort_array(F.collect_list(entry)).alias(f"_{field}_grams")
            ).drop("field")
            encoded = join_lookup(
                encoded.withColumn("digest", _digest(column)), vectors, ["digest"]
            )
        ngrams = F.concat(
            *[F.coalesce(f"_{field}_grams", F.array()) for field in sorted(self.fields)]
        )
        return encoded.select(*df.columns, ngrams.alias(output_col))

    @classmethod
    def _from_counts(
        cls, counts: DataFrame, fields: Mapping[str, str], n_rows: int
    ) -> CharTfidfEncoding:
        doc_frequencies = counts.groupBy("field", "gram").agg(
            F.sum("n_rows").alias("df")
        )
        idf = F.log((1 + n_rows) / (1 + F.col("df"))) + 1
        vocabulary = doc_frequencies.filter(F.col("df") >= MIN_DOCUMENTS).withColumn(
            "idf", idf
        )
        return cls(
            fields, *rank_all(vocabulary, ["field", "gram"], "position", start=0)
        )

    def _weights(self, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return in-vocabulary n-grams with ``weight`` normalised per ``keys``; joining on those needs no extra shuffle.

        The partition count is explicit: the rows compress well, so AQE would coalesce them into oversized sorts.
        """
        matched = join_lookup(counts, self.vocabulary, ["field", "gram"], "inner")
        weight = F.col("tf") * F.col("idf")
        norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
        return matched.repartition(
            get_shuffle_partitions(counts.sparkSession), *keys
        ).withColumn("weight", weight / norm)


@dataclass(frozen=True)
class UnitVarianceScaling:
    """Divides columns by their population standard deviation. Values are not centred, which preserves zeros."""

    divisors: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> UnitVarianceScaling:
        """Compute each column's standard deviation, using a divisor of 1 for constant columns."""
        values = df.select(
            F.posexplode(F.array(*columns).cast("array<double>")).alias(
                "index", "value"
            )
        )
        stddev = F.when(F.min("value") < F.max("value"), F.stddev_pop("value"))
        stddevs = dict(values.groupBy("index").agg(stddev).collect())
        return cls(
            {column: stddevs.get(index) or 1.0 for index, column in enumerate(columns)}
        )

    def scaled(self) -> list[Column]:
        """Return the scaled columns, aliased to their original names."""
        return [
            (F.col(column) / divisor).alias(column)
            for column, divisor in self.divisors.items()
        ]


def _estimate_rate_table_bytes(column: str) -> Column:
    """Estimate a rate table's size. Spark assumes it is as large as its input and would choose a shuffle join."""
    value_bytes = F.coalesce(
        F.sum(F.octet_length(F.col(column).cast("string"))), F.lit(0)
    )
    return value_bytes + _RATE_ROW_BYTES * F.count("*")


def _digest(text_col: str) -> Column:
    """Hash a text to a fixed-size key, so long texts are not copied with each of their n-grams."""
    return F.unhex(F.sha2(text_col, 256))


def _explode_field_texts(fields: Mapping[str, str]) -> Column:
    """Explode the text columns into (``field``, ``text``) rows."""
    text_by_field = F.create_map(
        *[
            part
            for field, column in fields.items()
            for part in (F.lit(field), F.col(column))
        ]
    )
    return F.explode(text_by_field).alias("field", "text")


def _distinct_texts(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return the distinct (``field``, ``text``) pairs with their ``digest`` and row count, ``n_rows``."""
    return value_counts(
        df.select(_explode_field_texts(fields)), "field", "text"
    ).withColumn("digest", _digest("text"))


def _gram_counts(texts: DataFrame, key_col: str) -> DataFrame:
    """Compute ``tf`` per distinct text (``key_col``, ``field``) and ``gram``, keeping the text's ``n_rows``.

    Texts are repartitioned by key before tokenising, so counting their n-grams needs no further shuffle.
    """
    words = (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), key_col)
        .withColumn("word", F.explode(F.split("text", " ")))
        .withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
    )
    with_sizes = words.withColumn("size", F.explode(F.lit(list(GRAM_LENGTHS)))).filter(
        F.length("word") >= F.col("size")
    )
    spans = with_sizes.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1))
    )
    ngram = F.substring("word", F.col("start"), F.col("size")).alias("gram")
    return spans.groupBy(key_col, "field", "n_rows", ngram).agg(
        F.count("*").cast("int").alias("tf")
    )
