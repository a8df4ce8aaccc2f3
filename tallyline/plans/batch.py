"""Batch jobs that write datasets: the KPI run, report datasets and the quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import aggregates, deliveries, reports
from tallyline.operators.detail import build_detail
from tallyline.operators.quality import bad_columns
from tallyline.plans.versions import new_version, publish, read_current
from tallyline.plans.workspace import scratch_path
from tallyline.sources.tables import ORIGIN_COLUMNS, write_dataset


def manifest(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per written dataset with the rows read back from storage.

    Counting a Parquet dataset reads footers only; the union stays a distributed plan.
    """
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("dataset"), "rows_written"
        )
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_batch(spark: SparkSession, raw: DataFrame, out_dir: str, detail_files: int | None = None) -> DataFrame:
    """Type all records, write detail, one-row summary and band segments; return a manifest.

    The three datasets replace earlier output in ``out_dir`` together, with one last write (``read_current``
    finds them). The summary and segments are computed from the written detail, not from a cached copy: reading
    the columnar detail back is pruned to the columns each aggregate needs, and the lineage to the raw text is cut.
    """
    version = new_version(out_dir)
    paths = {name: f"{version}/{name}" for name in ("detail", "summary", "segments")}
    write_dataset(build_detail(raw), paths["detail"], files=detail_files)
    detail = spark.read.parquet(paths["detail"])
    write_dataset(aggregates.summarize(detail), paths["summary"], files=1)
    write_dataset(aggregates.segment(detail).orderBy("band_rank"), paths["segments"], files=1)
    publish(spark, version)
    return manifest(spark, paths)


def run_current_batch(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """The batch job without double counting; returns the published summary after an account of all rows.

    Rows of deliveries that a later one replaced are superseded; of rows equal in all columns, all but one are
    repeated; the job runs over the rest. Every row is counted once:
    ``input_rows = superseded_rows + repeated_rows + intervals``.
    """
    files = deliveries.deliveries(raw)
    latest = deliveries.latest_deliveries(files).select("export_file", F.lit(True).alias("latest"))
    lines = files.join(latest, "export_file", "left").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("input_rows"),
        F.coalesce(F.sum(F.when(F.col("latest").isNull(), F.col("lines"))), F.lit(0)).alias("superseded_rows"),
    )
    run_batch(spark, deliveries.current_rows(raw), out_dir)
    summary = read_current(spark, out_dir, "summary")
    repeated = (F.col("input_rows") - F.col("superseded_rows") - F.col("intervals")).alias("repeated_rows")
    return aggregates.assemble_row(lines, summary).select("input_rows", "superseded_rows", repeated, *summary.columns)


REPORT_DATASETS = (
    "kpi_cards",
    "header_totals",
    "outcome_share",
    "band_table",
    "trend_points",
    "top_abandoned",
    "volume_series",
    "key_finding",
)


def report_frames(detail: DataFrame, summary: DataFrame, segments: DataFrame, scale: DataFrame) -> dict[str, DataFrame]:
    """Every dataset of the report page, from the batch job's three outputs."""
    return {
        "kpi_cards": reports.kpi_cards(summary),
        "header_totals": reports.header_totals(summary),
        "outcome_share": reports.outcome_share(summary),
        "band_table": reports.band_table(segments, scale),
        "trend_points": reports.trend_points(reports.trend_line(detail)),
        "top_abandoned": reports.top_abandoned(detail),
        "volume_series": reports.volume_series(detail),
        "key_finding": reports.key_finding(segments, summary),
    }


def write_reports(spark: SparkSession, batch_dir: str, scale: DataFrame, out_dir: str) -> DataFrame:
    """Write the report datasets from a finished batch run at ``batch_dir``; return a manifest.

    Only the volume series grows with the input; it keeps one file per partition. The other
    datasets are a few rows each and are written as one file.
    """
    detail, summary, segments = (read_current(spark, batch_dir, name) for name in ("detail", "summary", "segments"))
    paths = {}
    for name, df in report_frames(detail, summary, segments, scale).items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        write_dataset(df, paths[name], files=None if name == "volume_series" else 1)
    return manifest(spark, paths)


def split_quarantine(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write typed clean rows and the quarantine (rows with unreadable cells) side by side.

    Every cell is typed once, into a dataset that both sides are read from, so every record lands in exactly one of
    them. Returns a manifest of both tables.
    """
    typed_path = scratch_path(spark, "typed")
    extra = ("index_no", "bad_columns")
    write_dataset(build_detail(raw.withColumn("bad_columns", bad_columns()), (*ORIGIN_COLUMNS, *extra)), typed_path)
    typed = spark.read.parquet(typed_path)
    write_dataset(typed.where(F.size("bad_columns") == 0).drop(*extra), clean_path)
    write_dataset(typed.where(F.size("bad_columns") > 0).select(*ORIGIN_COLUMNS, *extra), quarantine_path)
    return manifest(spark, {"clean": clean_path, "quarantine": quarantine_path})


def register_views(spark: SparkSession, batch_dir: str, prefix: str = "") -> list[str]:
    """Register a finished batch run's datasets as temp views for Spark SQL users.

    Views ``<prefix>detail``, ``<prefix>summary`` and ``<prefix>segments`` read the written
    Parquet datasets, so SQL over them is pruned and pushed down like any Parquet scan.
    """
    names = []
    for name in ("detail", "summary", "segments"):
        view = f"{prefix}{name}"
        read_current(spark, batch_dir, name).createOrReplaceTempView(view)
        names.append(view)
    return names
