"""CSV files and the raw zone keep every value, including awkward text."""

from __future__ import annotations

import datetime as dt
import math
import pathlib

from greenledger.operators.diagnostics import unmatched_rows
from greenledger.schemas import ENERGY_FEED

# Made-up notes with the characters that usually break text files.
AWKWARD = [
    ("01/10/2025", "Quarry Dock ", "Umea", 1.25, 20.0, 'He said "fine", then left', "f1", dt.datetime(2025, 10, 2, 1, 2, 3)),
    ("1/10/2025", "SEATTLE HUB", None, float("nan"), None, "line one\nline two\r\nthree", "f1", dt.datetime(2025, 10, 2, 1, 2, 3, 456789)),
    ("02/10/2025", "Café Depot", "Zürich", None, 1.5, "\ttabbed, with commas , and emoji \U0001F600 ", "f2", dt.datetime(2025, 10, 3)),
    ("02/10/2025", " Lead", "x", 0.0, 0.0, None, "f2", dt.datetime(2025, 10, 3)),
]


def normalized(rows):
    out = []
    for r in rows:
        out.append(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def test_unmatched_rows_pairs_equal_rows_one_to_one(spark):
    source = spark.createDataFrame([("a", None, 1.0), ("a", None, 1.0), ("b", "x", float("nan")), (None, "a", 0.0)], "p string, q string, r double")
    assert tuple(unmatched_rows(source, source).first()) == (4, 0)
    # One repeat too many, a value in the other column, and NaN against null, which are equal.
    read = spark.createDataFrame([("a", None, 1.0)] * 3 + [("a", None, 0.0), ("b", "x", None), ("", "a", 0.0)], "p string, q string, r double")
    assert tuple(unmatched_rows(read, source).first()) == (6, 3)
    assert tuple(unmatched_rows(read.limit(0), source).first()) == (0, 0)


def test_unmatched_rows_shuffles_no_texts(spark):
    rows = spark.createDataFrame(AWKWARD, ENERGY_FEED)
    plan = unmatched_rows(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "notes" in line]
