"""Streaming jobs: files arrive in stages, the job stops and restarts, the end state equals batch."""

from pyspark.sql import functions as F

from compare import diff_rows
from conftest import data_dir
from tallyline.operators import aggregates
from tallyline.operators.detail import build_detail
from tallyline.plans.upserts import latest_rows
from tallyline.sources.tables import read_intervals
from tallyline.streaming import jobs


def _stage_files(raw, folder, groups=3):
    """Split records into ``groups`` Parquet drops by export file (whole files stay together)."""
    bucket = F.pmod(F.xxhash64("export_file"), F.lit(groups))
    return [raw.where(bucket == g) for g in range(groups)]


def _run_in_stages(spark, tmp_dir, start, parts):
    source_dir, target, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    schema = parts[0].schema
    parts[0].coalesce(1).write.parquet(f"{source_dir}/drop-0")
    for i in range(1, len(parts) + 1):
        stream = jobs.stream_intervals(spark, source_dir, schema, files_per_batch=1)
        # Source folders are read recursively by drop name; each run resumes from the checkpoint.
        start(stream, target, ckpt).awaitTermination()
        if i < len(parts):
            parts[i].coalesce(1).write.parquet(f"{source_dir}/drop-{i}")
    return target


def _raw(spark):
    return read_intervals(spark, data_dir("odd"))


def test_detail_stream_restarts_without_loss_or_repeats(spark, tmp_dir):
    raw = _raw(spark)
    target = _run_in_stages(spark, tmp_dir, jobs.detail_stream, _stage_files(raw, tmp_dir))
    got = [tuple(r) for r in spark.read.parquet(target).collect()]
    want = [tuple(r) for r in build_detail(raw).collect()]
    assert not diff_rows(got, want)


def test_summary_and_segment_streams_equal_batch(spark, tmp_dir):
    raw = _raw(spark)
    parts = _stage_files(raw, tmp_dir)
    target = _run_in_stages(spark, f"{tmp_dir}/s", jobs.summary_stream, parts)
    assert not diff_rows([tuple(r) for r in spark.read.parquet(target).collect()],
                         [tuple(r) for r in aggregates.summarize(build_detail(raw)).collect()])
    target = _run_in_stages(spark, f"{tmp_dir}/g", jobs.segments_stream, parts)
    assert not diff_rows([tuple(r) for r in spark.read.parquet(target).collect()],
                         [tuple(r) for r in aggregates.segment(build_detail(raw)).collect()])
