import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.operators import analytics, forecast, graph, series
from tallyflow.plans import analytics_sql, queries
from tallyflow.sources import tables
from tests.helpers import assert_same_rows, rows_of, sql_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", [
    (queries.delta_outlier_flags, analytics_sql.ROBUST_RISE_SCORES),
    (queries.region_identity_clusters, analytics_sql.CODES_LINKED_BY_NAMES),
    (queries.name_fix_suggestions, analytics_sql.NEAREST_NATIONAL_NAMES),
], ids=["outliers", "clusters", "names"])
def test_matches_sql(spark, tables_root, folder, query, sql):
    tables_dir = os.path.join(tables_root, folder)
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_regions_within_five_percent(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    got = {(y, m): v for y, m, v in rows_of(queries.approx_distinct_regions_per_month(spark, tables_dir))}
    want = sql_rows(tables_dir, """
        SELECT strftime(date, '%Y'), strftime(date, '%m'), COUNT(DISTINCT state_code)
        FROM region_counts GROUP BY 1, 2""")
    assert set(got) == {(y, m) for y, m, _ in want}
    for y, m, exact in want:
        assert abs(got[(y, m)] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_bound(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    enriched = series.enrich(tables.region_counts(spark, tables_dir))
    values = {}
    for code, v in series.rises_after_first(enriched).select("state_code", "newly_active").collect():
        values.setdefault(code, []).append(v)
    got = queries.approx_daily_change_quantiles(spark, tables_dir).collect()
    assert {r.state_code for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.state_code])
        n = len(vals)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def _brute_isotonic(y):
    # min-max formula: r_i = max over j<=i of min over k>=i of mean(y_j..y_k)
    y = np.asarray(y, dtype=float)
    n = len(y)
    s = np.concatenate([[0.0], np.cumsum(y)])
    j = np.arange(n)[:, None]
    k = np.arange(n)[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        means = (s[k + 1] - s[j]) / (k - j + 1)
    out = []
    for i in range(n):
        block = means[: i + 1, i:]
        out.append(block.min(axis=1).max())
    return out


def test_isotonic_fit_matches_brute_force():
    rng = np.random.default_rng(7)
    for n in (1, 2, 5, 17, 40):
        y = rng.integers(-5, 50, n).astype(float)
        assert np.allclose(analytics.isotonic_fit(y), _brute_isotonic(list(y)))
    assert list(analytics.isotonic_fit(np.array([1.0, 2.0, 2.0, 9.0]))) == [1, 2, 2, 9]


@pytest.mark.parametrize("folder", FOLDERS)
def test_monotone_repair_keeps_sums_and_order(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    out = queries.monotone_counter_repair(spark, tables_dir)
    counts = tables.region_counts(spark, tables_dir).where(F.col("positive").isNotNull())
    assert out.count() == counts.count()
    sums = out.groupBy("state_code").agg(F.sum("positive").alias("a"), F.sum("repaired").alias("b"))
    assert sums.where(F.abs(F.col("a") - F.col("b")) > 1e-6 * F.abs(F.col("a")) + 1e-6).count() == 0
    rows = {}
    for code, date, pos, rep in out.collect():
        rows.setdefault(code, []).append((date, pos, rep))
    for code, series_rows in list(rows.items())[:40]:
        series_rows.sort()
        reps = [r for _, _, r in series_rows]
        assert all(a <= b + 1e-9 for a, b in zip(reps, reps[1:]))
        assert np.allclose(reps, _brute_isotonic([float(p) for _, p, _ in series_rows]))


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up series for the test: one region whose daily rise grows by 2 a day.
    import datetime
    start = datetime.date(2021, 1, 1)
    rows, total = [], 0
    for i in range(60):
        total += 10 + 2 * i
        rows.append((7, start + datetime.timedelta(days=i), "Testland", 0, 0, total))
    counts = spark.createDataFrame(rows, "state_code long, date date, state string, cured int, death int, positive int")
    out = forecast.forecast_new_cases(series.enrich(counts), horizon=14, damping=0.9)
    got = {r.horizon: r.expected_new_cases for r in out.collect()}
    assert sorted(got) == list(range(1, 15))
    level = 10 + 2 * 59
    for h, v in got.items():
        damp = sum(0.9 ** i for i in range(1, h + 1))
        assert v == pytest.approx(level + 2 * damp, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_forecast_beats_zero_on_held_out_days(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    counts = tables.region_counts(spark, tables_dir)
    last = counts.agg(F.max("date")).first()[0]
    import datetime
    cut = last - datetime.timedelta(days=14)
    train = counts.where(F.col("date") <= F.lit(cut))
    fc = forecast.forecast_new_cases(series.enrich(train)).where(F.col("last_date") == F.lit(cut))
    actual = series.enrich(counts).where(F.col("date") > F.lit(cut)).select(
        "state_code", F.col("date").alias("forecast_date"), "newly_active")
    joined = fc.join(actual, on=["state_code", "forecast_date"]).where(F.col("newly_active").isNotNull())
    if joined.count() == 0:
        pytest.skip("no region reports on consecutive held-out days")
    err = joined.agg(F.avg(F.abs(F.col("expected_new_cases") - F.col("newly_active"))).alias("e"),
                     F.avg(F.abs(F.col("newly_active"))).alias("z")).first()
    assert err.e <= err.z


def test_components_of_a_long_chain(spark, monkeypatch):
    """A chain of codes in random order settles in few rounds, as one component."""
    rounds, step = [], graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda edges: rounds.append(1) or step(edges))
    codes = list(range(30_000))
    random.Random(1).shuffle(codes)
    chain = spark.createDataFrame([*zip(codes, codes[1:]), (5, 5), (None, 7), (40_000, 40_001)], "a long, b long")
    found = {r["node"]: r["component"] for r in graph.connected_components(chain, "a", "b").collect()}
    assert found == {**dict.fromkeys(codes, 0), 40_000: 40_000, 40_001: 40_000}
    assert len(rounds) < 30


def test_codes_linked_through_a_chain_of_names_form_one_cluster(spark):
    # Made-up chain: code i shares a name with code i + 1, for 40 codes, plus a separate pair.
    edges = [(i, f"n{i}") for i in range(1, 41)] + [(i + 1, f"n{i}") for i in range(1, 40)]
    edges += [(100, "solo"), (101, "solo"), (200, None)]
    df = spark.createDataFrame(edges, "state_code long, state string")
    got = {r["state_code"]: (r["cluster_id"], r["cluster_size"], r["names"])
           for r in graph.identity_clusters(spark, df).collect()}
    assert all(got[i] == (1, 40, 40) for i in range(1, 41))
    assert got[100] == got[101] == (100, 2, 1) and got[200] == (200, 1, 0)
