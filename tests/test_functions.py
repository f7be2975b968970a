"""Column functions: date rendering, line revenue, name folding, calendar grid."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from greenledger.functions import ISO_FORMAT, double_to_decimal, line_revenue, render_date, strict_decimal, to_date
from greenledger.functions.text import fold_text
from greenledger.operators.diagnostics import calendar_grid


def test_render_date_per_feed(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 4),)], "d date")
    row = df.select(render_date(F.col("d"), "sales"), render_date(F.col("d"), "waste"),
                    render_date(F.col("d"), "energy")).first()
    assert tuple(row) == ("2025-01-04", "20250104", "04/01/2025")


def test_line_revenue_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(3, 0.125), (7, 19.99), (1, 0.005)], "u int, p double")
    got = [r[0] for r in df.select(line_revenue(F.col("u"), F.col("p"))).collect()]
    assert got == [Decimal("0.38"), Decimal("139.93"), Decimal("0.01")]


def test_fold_text():
    assert fold_text("  Straße ") == "strasse"
    assert fold_text("Café") == fold_text("CAFÉ")
    assert fold_text(None) is None


def test_calendar_grid(spark):
    members = spark.createDataFrame([("a", "x"), ("b", "y")], "w string, p string")
    grid = calendar_grid(members, F.lit(dt.date(2025, 1, 30)), F.lit(dt.date(2025, 2, 2)))
    rows = sorted(tuple(r) for r in grid.collect())
    assert len(rows) == 8 and rows[0] == (dt.date(2025, 1, 30), "a", "x")


def test_fast_parsing_agrees_with_plain_parsing(spark):
    texts = ["2025-10-01", "2024-02-29", "2025-02-30", "2025-1-1", "2025-10-1T", "2025-10-1 ", " 2025-10-1", "2025-10-01T", "0001-01-01", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(to_date(F.col("t"), ISO_FORMAT), F.try_to_date("t", ISO_FORMAT)).collect()
    assert all(a == b for a, b in got) and sum(a is not None for a, _ in got) == 3
    numbers = [0.0, -0.0, 1.005, 2.675, -1.005, 0.1 + 0.2, 19.99, 123456789012.34, 9e14, 1e16, 1e17, 1e300, float("inf"), None]
    df = spark.createDataFrame([(x,) for x in numbers], "x double")
    for precision, scale in ((18, 2), (18, 4), (10, 4)):
        kind = f"decimal({precision},{scale})"
        got = df.select(double_to_decimal(F.col("x"), precision, scale), F.col("x").try_cast(kind)).collect()
        assert all(a == b for a, b in got), got


def test_strict_decimal_refuses_what_does_not_fit(spark):
    df = spark.createDataFrame([(Decimal("12.345"),), (None,)], "v decimal(18,3)")
    assert [r[0] for r in df.select(strict_decimal(F.col("v"), 4, 2, "v")).collect()] == [Decimal("12.35"), None]
    with pytest.raises(Exception, match="value of v does not fit"):
        df.select(strict_decimal(F.col("v"), 3, 2, "v")).collect()
