"""What keeps jobs within bounds as the tables grow: how rows are dealt out, and how often they are moved or typed."""

import glob
import os
import re
import time
from datetime import datetime

from rows import edge_raw, raw_rows
from tallyline.operators import calendar_days, findings, quality, series
from tallyline.operators.detail import build_detail
from tallyline.operators.repair import repaired_detail
from tallyline.plans import batch, upserts
from tallyline.plans.workspace import shuffles_freed
from tallyline.sources.tables import deal_out, slices


def plan(df):
    """The plan before it adapts to sizes, as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def stored(df, path):
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def test_partitions_grow_with_the_input(spark):
    assert deal_out(spark.range(0, 1000, 1, 6), "id").rdd.getNumPartitions() == 96


def test_nothing_is_dealt_out_to_one_partition(spark):
    empty = spark.createDataFrame([], "id long")
    assert deal_out(empty, "id").collect() == [] and slices(empty) >= 1


def test_partitions_of_small_input_are_not_put_together(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert deal_out(spark.range(0, 1000, 1, 6), "id").rdd.getNumPartitions() == 96
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_distinct_records_are_dealt_out_before_they_are_counted(spark, tmp_dir):
    text = plan(quality.distinct_intervals(stored(edge_raw(spark), f"{tmp_dir}/raw")))
    assert text.count("Exchange") == 1 and text.rindex("HashAggregate") < text.index("Exchange")


def test_quarantine_reads_the_records_once(spark, tmp_dir, monkeypatch):
    built = []
    monkeypatch.setattr(batch, "build_detail", lambda *a: built.append(a) or build_detail(*a))
    raw = raw_rows(spark, [(1, 5, 5, 0, 1, 1, 1, None), (2, "five", 5, 0, 1, 1, 1, "n/a")])
    sides = batch.split_quarantine(spark, raw, f"{tmp_dir}/clean", f"{tmp_dir}/bad").collect()
    assert {(r.dataset, r.rows_written) for r in sides} == {("clean", 1), ("quarantine", 1)}
    assert spark.read.parquet(f"{tmp_dir}/bad").first().bad_columns == ["incoming_calls", "service_level_20s"]
    assert spark.read.parquet(f"{tmp_dir}/clean").columns == build_detail(raw).columns
    assert len(built) == 1 and "bad_columns" in built[0][0].columns


def test_batches_look_up_only_files_received_over_the_turn(spark, tmp_dir):
    day = [(1, 5, 5, 0, 1, 1, 1, None)]
    old, new = (raw_rows(spark, day, export_file=f"{y}.csv", received_at=datetime(y, 5, 1)) for y in (2024, 2025))
    whole = stored(old.union(new), f"{tmp_dir}/whole")
    seen = [("Join" in plan(b), [r.export_file for r in b.collect()]) for b in upserts.receipt_batches(whole)]
    assert seen == [(False, ["2024.csv"]), (False, ["2025.csv"])]
    late = raw_rows(spark, day, export_file="2024.csv", received_at=datetime(2025, 1, 1))
    turned = stored(whole.union(late), f"{tmp_dir}/turned")
    assert [b.count() for b in upserts.receipt_batches(turned)] == [3]


def test_day_series_moves_records_once_per_file_and_once_per_day(spark, tmp_dir):
    raw = stored(edge_raw(spark), f"{tmp_dir}/raw")
    periods = stored(spark.sql("select 'f.csv' as export_file, date'2025-01-01' as day_one"), f"{tmp_dir}/periods")
    text = plan(calendar_days.queue_day_series(raw, periods))
    assert text.count("Exchange hashpartitioning") == 2


def test_episodes_move_red_days_only_besides(spark, tmp_dir):
    raw = stored(edge_raw(spark), f"{tmp_dir}/raw")
    periods = stored(spark.sql("select 'f.csv' as export_file, date'2025-01-01' as day_one"), f"{tmp_dir}/periods")
    text = plan(calendar_days.collapse_episodes(calendar_days.queue_day_series(raw, periods)))
    assert text.count("Exchange hashpartitioning") == 3



def test_repair_generates_methods_that_the_jvm_compiles(spark, tmp_dir):
    """The JVM only ever interprets methods of 8,000 bytes or more."""
    repaired = repaired_detail(stored(edge_raw(spark), f"{tmp_dir}/raw"))
    text = spark._jvm.PythonSQLUtils.explainString(repaired._jdf.queryExecution(), "codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", text)]
    assert sizes and max(sizes) < 8000


def test_rolling_weeks_move_records_once(spark, tmp_dir):
    raw = stored(edge_raw(spark), f"{tmp_dir}/raw")
    text = plan(series.rolling_week_rates(build_detail(deal_out(raw, "export_file").dropDuplicates())))
    assert text.count("Exchange") == 1


def test_drivers_type_no_cell_for_a_filter(spark, tmp_dir):
    assert "- Filter" not in plan(findings.abandon_drivers(build_detail(stored(edge_raw(spark), f"{tmp_dir}/raw"))))


def test_shuffles_are_freed_when_a_job_ends(spark, tmp_dir):
    """Jobs within the context leave no shuffle data behind, and the session is as it was afterwards."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    folder = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()[0].getPath()
    before, present = spark.conf.get(key), set(glob.glob(f"{folder}/*/shuffle_*.data"))
    with shuffles_freed(spark):
        spark.range(1000).repartition(3).write.parquet(f"{tmp_dir}/freed")
    deadline = time.time() + 20
    while (left := set(glob.glob(f"{folder}/*/shuffle_*.data")) - present) and time.time() < deadline:
        time.sleep(0.1)
    assert os.path.isdir(folder) and not left and spark.conf.get(key) == before
