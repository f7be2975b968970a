"""Exact medians against a brute-force median, on both selection paths."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from greenledger.operators import medians, waste
from greenledger.operators.medians import approx_median_decimal, exact_median_decimal, exact_middle_values
from greenledger.session import store
from test_plans import physical_plan

GROUPS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B", "c "]),
              st.one_of(st.none(), st.integers(-10**12, 10**12), st.sampled_from([0, 1, 7, 7, 7]))),
    min_size=1, max_size=60)


def brute_median(values):
    v = sorted(values)
    n = len(v)
    lo, hi = v[(n - 1) // 2], v[n // 2]
    return lo, hi


@settings(max_examples=12, deadline=None)
@given(GROUPS)
def test_middle_values_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    expected = {}
    for g, v in rows:
        if v is not None:
            expected.setdefault(g, []).append(v)
    got = {r["g"]: (r["n"], r["lower"], r["upper"]) for r in exact_middle_values(df, ["g"], "v").collect()}
    assert got == {g: (len(v), *brute_median(v)) for g, v in expected.items()}


def test_medians_shuffle_counts_but_no_values(spark, monkeypatch):
    stored = []
    for module in (waste, medians):
        monkeypatch.setattr(module, "store", lambda df, name: stored.append((name, physical_plan(df))) or store(df, name))
    rows = [("Toys", Decimal(i * i)) for i in range(1001)] + [("Garden", None)]
    found = waste.category_medians(spark.createDataFrame(rows, "category string, co2_kg decimal(18,4)"))
    assert {tuple(r) for r in found.collect()} == {("Toys", Decimal(500 * 500), 1001), ("Garden", None, 0)}
    assert "Exchange" not in dict(stored)["co2-values"]


def test_decimal_median_rounds_half_away_from_zero(spark):
    rows = [("x", Decimal("1.0001")), ("x", Decimal("1.0002")),
            ("y", Decimal("-1.0001")), ("y", Decimal("-1.0002")), ("z", Decimal("5.5000"))]
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)")
    got = {r["g"]: r["median"] for r in exact_median_decimal(df, ["g"], "v", 4).collect()}
    assert got == {"x": Decimal("1.0002"), "y": Decimal("-1.0002"), "z": Decimal("5.5000")}


def test_approximate_median_rank_within_one_percent(spark):
    values = [Decimal(i % 997) / 10 for i in range(5000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v decimal(18,4)")
    got = approx_median_decimal(df, ["g"], "v", 4).first()
    n = len(values)
    below = sum(1 for v in values if v < got["median"])
    above = sum(1 for v in values if v > got["median"])
    assert got["n"] == n
    assert below <= n / 2 + 0.01 * n and above <= n / 2 + 0.01 * n


def test_quantize_helper_agrees_with_decimal_module():
    assert Decimal("3.50005").quantize(Decimal("0.0001"), ROUND_HALF_UP) == Decimal("3.5001")
