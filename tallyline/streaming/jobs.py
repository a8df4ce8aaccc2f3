"""Streaming versions of the detail, summary, segments, upsert and CSV ingest jobs.

Every job records its progress in a checkpoint folder, so a stop and restart continues
where it left off: the file sink commits each micro-batch exactly once, aggregations keep
their partial aggregates in the state store, and the upsert is idempotent per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators import aggregates
from tallyline.operators.detail import build_detail
from tallyline.plans.upserts import merge_deliveries
from tallyline.sources.exports import ingest

CSV_DETAIL_KEEP = ("file_name",)


def stream_intervals(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Raw interval records arriving as Parquet files anywhere below ``folder`` (a path or a
    pattern of paths); each drop may be its own sub-folder."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def detail_stream(raw: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Type and enrich records as they arrive; append them to the Parquet table ``target``."""
    writer = build_detail(raw).writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, once).start(target)


def _snapshot(target: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        # The aggregate is complete after every batch: replacing the snapshot is idempotent.
        batch.coalesce(1).write.mode("overwrite").parquet(target)

    return write


def summary_stream(raw: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """One-row KPI summary kept in streaming state; each batch rewrites the snapshot."""
    parts = build_detail(raw).agg(*aggregates.summary_parts())
    summary = aggregates.finish_summary(parts)
    writer = summary.writeStream.outputMode("complete").foreachBatch(_snapshot(target))
    return _start(writer, checkpoint, once).start()


def segments_stream(raw: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """KPIs per wait band kept in streaming state; each batch rewrites the snapshot."""
    parts = build_detail(raw).groupBy("wait_band").agg(*aggregates.segment_parts())
    writer = aggregates.finish_segments(parts).writeStream.outputMode("complete").foreachBatch(_snapshot(target))
    return _start(writer, checkpoint, once).start()


def latest_delivery_stream(raw: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert every micro-batch into ``target`` by base file; ``upserts.latest_rows`` reads the table."""
    spark = raw.sparkSession
    # An empty load gives the table its columns, so that it can be read before the first delivery.
    merge_deliveries(spark, spark.createDataFrame([], raw.schema), target)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_deliveries(spark, batch, target)

    writer = raw.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, once).start()


def csv_detail(files: DataFrame) -> DataFrame:
    """Typed detail rows of export files; lines bind to their own file's header.

    Files missing a required header add no rows.
    """
    return build_detail(ingest(files), keep=CSV_DETAIL_KEEP)


def csv_detail_stream(files: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Export files dropped into a folder -> typed detail rows appended to ``target``."""
    writer = csv_detail(files).writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, once).start(target)
