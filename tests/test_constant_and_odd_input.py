"""Constant values, huge cells and tables of many files."""

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from conftest import data_dir
from rows import raw_rows
from tallyline.operators import aggregates, reports
from tallyline.operators.detail import build_detail
from tallyline.plans import queries
from tallyline.sources.tables import read_intervals


def test_equal_waits_have_no_correlation_or_slope(spark):
    rows = [(i, 10, 5, i % 7, 3, 4, 47, "50%") for i in range(196)]
    detail = build_detail(raw_rows(spark, rows).repartition(4))
    assert aggregates.summarize(detail).first().wait_abandon_corr is None
    assert aggregates.summarize(detail, ["center"]).first().wait_abandon_corr is None
    assert reports.trend_line(detail).first().slope is None and reports.trend_by(detail).first().intercept is None


@pytest.mark.parametrize(
    ("cells", "mean"), [(["50%", "9e15%"], 4500000000000025.0), (["70.0499997%"], 70.0), (["70.05%", "70.05%"], 70.1), ([None], None)]
)
def test_service_level_is_rounded_once(spark, cells, mean):
    detail = build_detail(raw_rows(spark, [(i, 1, 1, 0, 1, 1, 1, cell) for i, cell in enumerate(cells)]))
    assert aggregates.summarize(detail).first().service_level_avg == mean


def test_file_of_two_centres_has_one_row(spark):
    one = raw_rows(spark, [(i, 10, 9, 1, 1, 1, 1, None) for i in range(3)], center="b")
    two = raw_rows(spark, [(i, 10, 9, 1, 1, 1, 1, None) for i in range(2)], center="a")
    rows = aggregates.summarize_files(build_detail(one.union(two))).collect()
    assert [(r.export_file, r.center, r.intervals, r.total_incoming) for r in rows] == [("f.csv", "b", 5, 50)]


def test_sample_does_not_depend_on_splits(spark):
    detail = build_detail(read_intervals(spark, data_dir("odd")))
    first, second = (sorted(map(tuple, reports.wait_abandon_sample(d).collect())) for d in (detail, detail.repartition(7)))
    assert first and first == second


@pytest.mark.parametrize("name", ["interval_detail", "global_summary", "band_segments", "latest_delivery"])
def test_streams_read_a_table_of_several_files(spark, tmp_dir, name):
    raw = read_intervals(spark, data_dir("odd")).where(F.pmod(F.xxhash64("export_file"), F.lit(8)) == 0)
    raw.repartition(3).write.parquet(f"{tmp_dir}/call_intervals.parquet")
    batch = getattr(queries, {"latest_delivery": "latest_delivery_detail"}.get(name, name))(spark, tmp_dir)
    stream = getattr(queries, f"{name}_stream")(spark, tmp_dir)
    assert stream.count() > 0 and not diff_rows([tuple(r) for r in stream.collect()], [tuple(r) for r in batch.select(stream.columns).collect()])
