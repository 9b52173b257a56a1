"""Test audit sheets against Python's CSV reader. The malformed sheets are synthetic."""

import csv
import io
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from shutterwatch.plans import audits, training_data_sql
from shutterwatch.sources.audit_sheets import write_sheets
from shutterwatch.sources.store import Store
from tests.support import assert_same_rows, records, run_sql

TEXT_COLUMNS = ("name", "address", "city", "category", "label")


def parse_csv_records(body):
    return [record for record in csv.reader(io.StringIO(body, newline="")) if record]


def read_expected_audit_rows(data_dir):
    accepted, rejected = [], []
    for sheet in run_sql(data_dir, "FROM audit_sheets").to_pylist():
        csv_rows = parse_csv_records(sheet["body"])
        for record_no, fields in enumerate(csv_rows[2:], start=1):
            key = {"sheet_id": sheet["sheet_id"], "record_no": record_no}
            if len(fields) != len(csv_rows[1]):
                rejected.append(key | {"fields": fields})
                continue
            cells = defaultdict(str, zip(csv_rows[1], fields))
            is_number = re.fullmatch(r"[\d.]+", cells["model_P_closed"])
            accepted.append(
                key
                | {"sheet_title": csv_rows[0][0]}
                | {name: cells[name] or None for name in TEXT_COLUMNS}
                | {"p_closed": float(cells["model_P_closed"]) if is_number else None}
                | {
                    "correct": {"1": 1, "0": 0}.get(
                        cells["Correctness"] or cells["Model correct"]
                    )
                }
            )
    return accepted, rejected


@pytest.fixture
def broken_dir(tables):
    rng = random.Random(2)
    tokens = ["a", "é ", "1", "0", ",", ",", '"', '""', "\n", "\r\n"]
    fuzz_inputs = ["".join(rng.choices(tokens, k=60)) for _ in range(200)]
    bodies = [
        "",
        "title",
        "title\nname\n",
        '"a,b",c\r\n\r\nname\r\n""\r\n x \r\n',
        f't\nname\n"{"y," * 50_000}"',
    ]
    bodies += [
        "t\nmodel_P_closed,Model correct\n0.9,1\n0.85,0\nNaN,yes\n1f, 1\n,0\nInfinity,1"
    ]
    bodies += [f"\nlabel_audit,,\nlabel,Correctness\n{text}" for text in fuzz_inputs]
    return tables(
        audit_sheets=[{"sheet_id": n, "body": body} for n, body in enumerate(bodies)]
    )


@pytest.mark.parametrize("folder", ["medium_dir", "broken_dir"])
def test_import_matches_csv_module(spark, request, folder, out_dir):
    data_dir = request.getfixturevalue(folder)
    accepted, rejected = read_expected_audit_rows(data_dir)
    assert_same_rows(
        records(audits.import_audit_sheets(spark, data_dir, out_dir=out_dir)), accepted
    )
    assert_same_rows(
        records(Store(spark, out_dir).table("rejected_audit_records").read()), rejected
    )


@pytest.mark.parametrize("folder", ["medium_dir", "broken_dir"])
def test_accuracy_matches_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in read_expected_audit_rows(data_dir)[0]:
        if row["correct"] is not None:
            groups[row["sheet_title"], row["label"] or ""].append(row)
    expected = []
    for (title, label), rows in groups.items():
        n_correct = sum(row["correct"] for row in rows)
        confident = [row["correct"] for row in rows if (row["p_closed"] or 0) > 0.85]
        expected.append(
            {
                "sheet_title": title,
                "label": label,
                "n_audited": len(rows),
                "n_correct": n_correct,
            }
            | {"accuracy": n_correct / len(rows), "n_confident": len(confident)}
            | {
                "confident_accuracy": (
                    sum(confident) / len(confident) if confident else None
                )
            }
        )
    assert_same_rows(records(audits.audit_accuracy(spark, data_dir)), expected)


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_sample_sheet_round_trips(spark, request, folder, out_dir):
    data_dir = request.getfixturevalue(folder)
    training_by_id = {
        row["id"]: row
        for row in run_sql(data_dir, training_data_sql.TRAINING_SET).to_pylist()
    }
    sample = records(audits.label_audit_sample(spark, data_dir, out_dir=out_dir))
    for y, label in enumerate(["open", "closed"]):
        size = min(50, Counter(row["y"] for row in training_by_id.values())[y])
        assert sorted(row["slot"] for row in sample if row["label"] == label) == list(
            range(1, size + 1)
        )
    for row in sample:
        source_row = training_by_id.pop(row["id"])
        assert (row["label"] == "closed", row["city"]) == (
            source_row["y"],
            source_row["city"].upper(),
        )
        assert (
            unquote_plus(row["search_url"])
            == f"https://search.example/?q={row['name']} {row['address']}"
        )

    folder = Store(spark, out_dir).table("label_audit").newest_folder()
    (sheet,) = Path(folder).glob("part-*")
    assert parse_csv_records(sheet.read_text())[:2] == [
        ["label_audit"],
        [*TEXT_COLUMNS, "search_url", "Correctness"],
    ]
    imported = records(
        audits.import_audit_sheets(spark, data_dir, sheet_files=folder).select(
            *TEXT_COLUMNS, "correct"
        )
    )
    assert_same_rows(
        imported,
        [
            {name: row[name] or None for name in TEXT_COLUMNS} | {"correct": None}
            for row in sample
        ],
    )


def test_write_sheets_splits_output_at_record_limit(spark, out_dir):
    write_sheets(
        spark.range(1, 6),
        out_dir,
        "title",
        {"n": F.col("id")},
        F.col("id"),
        records_per_sheet=2,
    )
    sheets = sorted(path.read_text() for path in Path(out_dir).glob("part-*"))
    assert sheets == ["title\nn\n1\n2\n", "title\nn\n3\n4\n", "title\nn\n5\n"]
