"""Laws between queries: totals add up, every row lands in one band, order does not matter."""

from pyspark.sql import functions as F

from compare import diff_rows
from conftest import data_dir
from tallyline.operators import aggregates, reports
from tallyline.operators.bands import band_from_scale
from tallyline.operators.detail import build_detail
from tallyline.operators.quality import clean_rows, quarantined, unparsable_cells
from tallyline.sources.tables import read_intervals, read_wait_bands


def _detail(spark):
    return build_detail(read_intervals(spark, data_dir("odd")))


def test_bands_and_centres_add_up_to_summary(spark):
    detail = _detail(spark)
    s = aggregates.summarize(detail).first()
    seg = aggregates.segment(detail).agg(F.sum("intervals"), F.sum("total_incoming"), F.sum("total_abandoned")).first()
    assert tuple(seg) == (s.intervals, s.total_incoming, s.total_abandoned)
    by_center = aggregates.summarize(detail, ["center"]).agg(F.sum("intervals"), F.sum("total_incoming")).first()
    assert tuple(by_center) == (s.intervals, s.total_incoming)
    rollup = {r.level: r for r in aggregates.summary_rollup(detail).where("level = 'all'").collect()}
    assert rollup["all"].intervals == s.intervals


def test_scale_lookup_equals_fixed_bands(spark):
    detail = _detail(spark)
    banded = band_from_scale(detail, "waiting_time_sec", read_wait_bands(spark, data_dir("odd")))
    assert banded.count() == detail.count()
    assert banded.where(~F.col("band_label").eqNullSafe(F.col("wait_band"))).count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    raw = read_intervals(spark, data_dir("odd"))
    a = aggregates.segment(build_detail(raw)).collect()
    b = aggregates.segment(build_detail(raw.repartition(3, "queue").sortWithinPartitions(F.rand(7)))).collect()
    assert not diff_rows([tuple(r) for r in a], [tuple(r) for r in b])


def test_top_k_is_head_of_full_sort(spark):
    detail = _detail(spark)
    top = [tuple(r)[1:] for r in reports.top_abandoned(detail).orderBy("rank").collect()]
    full = detail.select("center", "export_file", "interval_no", "answered", "abandoned").orderBy(*reports.top_order())
    assert top == [tuple(r) for r in full.take(10)]


def test_quarantine_partitions_rows_and_cells_add_up(spark):
    raw = read_intervals(spark, data_dir("odd"))
    assert clean_rows(raw).count() + quarantined(raw).count() == raw.count()
    n = raw.count()
    for r in unparsable_cells(raw).collect():
        assert r.empty_cells + r.bad_cells + r.good_cells == n


def test_trend_slope_matches_correlation(spark):
    detail = _detail(spark)
    pairs = detail.where(F.col("waiting_time_sec").isNotNull() & F.col("abandoned").isNotNull())
    t = reports.trend_line(detail).first()
    sx, sy, r = pairs.agg(F.stddev_pop("waiting_time_sec"), F.stddev_pop("abandoned"), F.corr("waiting_time_sec", "abandoned")).first()
    assert abs(t.slope * sx / sy - r) < 1e-9


def test_batch_views_answer_sql(spark, tmp_dir):
    from tallyline.plans.batch import register_views, run_batch

    raw = read_intervals(spark, data_dir("odd"))
    run_batch(spark, raw, f"{tmp_dir}/run")
    register_views(spark, f"{tmp_dir}/run", prefix="kpi_")
    bands = spark.sql("SELECT sum(intervals) AS n, sum(total_incoming) AS inc FROM kpi_segments").first()
    summary = spark.sql("SELECT * FROM kpi_summary").first()
    assert (bands.n, bands.inc) == (summary.intervals, summary.total_incoming)
    assert spark.sql("SELECT count(*) FROM kpi_detail").first()[0] == raw.count()


def test_queue_band_shares_fold_into_centre_shares(spark):
    detail = _detail(spark)
    scale = read_wait_bands(spark, data_dir("odd"))
    by_queue = reports.band_share(detail, scale, ["center", "queue"])
    folded = by_queue.groupBy("center", "wait_band").agg(F.sum("intervals").alias("intervals"))
    by_center = reports.band_share(detail, scale, "center").select("center", "wait_band", "intervals")
    assert not diff_rows([tuple(r) for r in folded.collect()], [tuple(r) for r in by_center.collect()])
    for r in by_queue.groupBy("center", "queue").agg(F.sum("share_pct").alias("s")).collect():
        # Five shares each rounded to 0.01 stay within 0.025 of 100.
        assert abs(r.s - 100.0) <= 0.025 + 1e-9


def test_month_band_intervals_add_up_to_bands(spark):
    detail = _detail(spark)
    months = aggregates.band_month_service(detail).groupBy("wait_band").agg(F.sum("intervals").alias("n"))
    bands = aggregates.segment(detail).select("wait_band", F.col("intervals").alias("n"))
    assert not diff_rows([tuple(r) for r in months.collect()], [tuple(r) for r in bands.collect()])
