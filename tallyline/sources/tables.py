"""Reading the interval tables and writing result datasets as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine raw text columns of an interval record, in export order.
RAW_TEXT_COLUMNS = (
    "index_no",
    "incoming_calls",
    "answered_calls",
    "answer_rate",
    "abandoned_calls",
    "answer_speed_avg",
    "talk_duration_avg",
    "waiting_time_avg",
    "service_level_20s",
)

# Columns that identify where a record came from; carried unchanged into every detail row.
ORIGIN_COLUMNS = ("center", "queue", "export_file", "received_at")


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` datasets."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(base, name))


def read_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Raw interval records: origin columns plus the nine text cells."""
    return read_table(spark, base, "call_intervals")


def read_wait_bands(spark: SparkSession, base: str) -> DataFrame:
    """The wait-band scale: rank, label and inclusive upper bound (NULL for the open band)."""
    return read_table(spark, base, "wait_bands")


def read_exports(spark: SparkSession, base: str) -> DataFrame:
    """Export files as delivered: name, centre, receipt time and the whole CSV text."""
    return read_table(spark, base, "csv_exports")


# Compressed columns take many times their size in memory, so what one task reads is dealt out to so many.
SLICES_PER_SCAN = 16


def slices(df: DataFrame) -> int:
    """How many partitions keep what is read for ``df`` in parts of bounded size."""
    return max(1, SLICES_PER_SCAN * df.rdd.getNumPartitions())


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` together, in partitions whose number grows with the input and whose size doesn't.

    The number is always given, as Spark would else put partitions together again until a task no longer holds them in memory.
    """
    return df.repartition(slices(df), *keys)


def write_dataset(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as Snappy Parquet at ``path``, replacing what was there.

    ``files`` coalesces to that many output files (use 1 only for small results);
    ``None`` keeps one file per partition so large outputs are written in parallel.
    Spark's commit protocol makes the dataset visible only when every task succeeded.
    """
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)
