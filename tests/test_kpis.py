"""Per-row KPIs, band segments and summary over hand-made rows with known answers."""

from pyspark.sql import functions as F

from rows import edge_raw, raw_rows
from tallyline.functions.rounding import ratio_half_up, round_to
from tallyline.operators import aggregates, reports
from tallyline.operators.detail import build_detail


def test_rates_and_bands(spark, ansi):
    detail = build_detail(edge_raw(spark)).orderBy("interval_no")
    got = [(r.abandon_rate_pct, r.wait_band) for r in detail.collect()]
    assert got == [
        (10.0, "0-30s"), (None, "31-60s"), (None, "31-60s"), (None, "61-120s"), (33.33, "61-120s"),
        (66.67, "121-300s"), (12.5, "121-300s"), (3.13, ">300s"), (125.0, ">300s"), (0.0, "0-30s"),
    ]


def test_segments_of_edge_rows(spark, ansi):
    seg = aggregates.segment(build_detail(edge_raw(spark)))
    got = {r.wait_band: (r.band_rank, r.intervals, r.abandon_rate_avg, r.total_incoming, r.total_abandoned) for r in seg.collect()}
    assert got == {
        "0-30s": (1, 2, 5.0, 107, 10),
        "31-60s": (2, 2, None, 0, 1),
        "61-120s": (3, 2, 33.33, 8, 1),
        "121-300s": (4, 2, 39.59, 11, 3),
        ">300s": (5, 2, 64.07, 36, 6),
    }


def test_summary_and_trend_of_edge_rows(spark, ansi):
    detail = build_detail(edge_raw(spark))
    s = aggregates.summarize(detail).first()
    assert (s.intervals, s.total_incoming, s.total_abandoned, s.abandon_rate) == (10, 162, 21, 12.96)
    assert s.wait_abandon_corr == -0.229
    t = reports.trend_line(detail).first()
    assert round(t.slope, 6) == -0.006337 and round(t.intercept, 6) == 2.761968


def test_correlation_degenerate_sets(spark, ansi):
    sets = {
        "constant x": [(1, 2), (1, 3)],
        "one pair": [(1, 2)],
        "no pair": [(1, None), (2, None)],
        "mixed": [(1, 2), (2, 5), (7, 1), (None, 4), (3, None)],
    }
    want = {"constant x": None, "one pair": None, "no pair": None, "mixed": -0.573}
    for name, pairs in sets.items():
        rows = [(i, 10, 5, y, None, None, x, None) for i, (x, y) in enumerate(pairs)]
        got = aggregates.wait_abandon_corr(build_detail(raw_rows(spark, rows))).first()[0]
        assert got == want[name], name


def test_empty_input_gives_one_summary_row(spark, ansi):
    empty = build_detail(raw_rows(spark, []))
    s = aggregates.summarize(empty).collect()
    assert len(s) == 1 and s[0].intervals == 0 and s[0].total_incoming is None and s[0].wait_abandon_corr is None
    assert aggregates.segment(empty).count() == 0


def test_half_up_rounding_is_exact(spark, ansi):
    df = spark.createDataFrame([(29, 20000), (1, 800), (-1, 800), (1, 3), (2, 3), (5, 0), (None, 3)], "a int, n int")
    got = [r[0] for r in df.select(ratio_half_up(F.col("a"), F.col("n"), 2, scale=100)).collect()]
    assert got == [0.15, 0.13, -0.13, 33.33, 66.67, None, None]
    x = spark.createDataFrame([(1.005,), (2.675,), (float("nan"),)], "x double")
    assert [r[0] for r in x.select(round_to(F.col("x"), 2)).collect()] == [1.01, 2.68, None]


def test_top_k_ties_and_nulls(spark, ansi):
    rows = [(i + 1, 10, 5, ab, None, None, 10, None) for i, ab in enumerate([5, 9, 9, None, 1])]
    detail = build_detail(raw_rows(spark, rows))
    top2 = [r.interval_no for r in reports.top_abandoned(detail, 2).orderBy("rank").collect()]
    assert top2 == [2, 3]
    all5 = [r.interval_no for r in reports.top_abandoned(detail, 5).orderBy("rank").collect()]
    assert all5[-1] == 4
