"""Keeping a detail table current as export files are delivered and redelivered.

Every load appends: it writes its typed rows to a folder of its own, then a list of the export files
in it, and last one row that publishes the load. Readers use published loads only, so a load that
stops halfway leaves nothing visible and is simply run again. A load rewrites nothing, so it
costs what its own batch costs, whatever the size of the table.

* ``merge_deliveries`` and ``latest_rows``: upsert by base file. Readers leave out files of which a later
  delivery is there. Applying deliveries in any order, any number of times, gives the same content.
* ``compact``: one new load takes the place of all earlier ones, without the rows of replaced deliveries.
* ``load_new_files`` and ``loaded_rows``: loads that add only the export files not yet in the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.deliveries import base_file
from tallyline.operators.detail import build_detail
from tallyline.plans.versions import stamp


PUBLISHED = "load string, replaces array<string>"
# Folders of loads that this process wrote; it deletes no others.
_written: set[str] = set()


def _append(spark: SparkSession, detail: DataFrame, target: str, replaces: Sequence[str] = ()) -> None:
    load = stamp()
    rows = f"{target}/rows/load={load}"
    _written.update((rows, f"{target}/files/load={load}"))
    detail.write.parquet(rows)
    files = spark.read.parquet(rows).groupBy("export_file").agg(F.max("received_at").alias("received_at"))
    files.write.parquet(f"{target}/files/load={load}")
    spark.createDataFrame([(load, list(replaces))], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{target}/published")


def _current_loads(spark: SparkSession, target: str) -> DataFrame:
    """The published loads that no later one replaces."""
    published = spark.read.schema(PUBLISHED).parquet(f"{target}/published")
    return published.select("load").join(published.select(F.explode("replaces").alias("load")), "load", "left_anti")


def _published(spark: SparkSession, target: str, part: str) -> DataFrame:
    """``rows`` or ``files`` of all current loads, with the ``load`` they came in."""
    return spark.read.parquet(f"{target}/{part}").join(_current_loads(spark, target), "load", "left_semi")


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """One row per load and export file in it: ``load, export_file, received_at``."""
    return _published(spark, target, "files").select("load", "export_file", "received_at")


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """The typed rows of all loads."""
    return _published(spark, target, "rows").drop("load")


def merge_deliveries(spark: SparkSession, raw_batch: DataFrame, target: str) -> None:
    """Upsert the deliveries in ``raw_batch`` (whole export files) into the table at ``target``."""
    _append(spark, build_detail(raw_batch).withColumn("base_file", base_file("export_file")), target)


def latest_rows(spark: SparkSession, target: str) -> DataFrame:
    """The typed rows of each base file's latest delivery.

    The latest is the one received last, of equal ones that with the greater name; of a file that was
    merged repeatedly the last merge counts. Only the few files that were superseded are joined.
    """
    newest_first = [F.desc(c) for c in ("received_at", "export_file", "load")]
    place = F.row_number().over(Window.partitionBy(base_file("export_file")).orderBy(*newest_first))
    old = loaded_files(spark, target).withColumn("place", place).filter("place > 1")
    old = old.select(F.col("load").alias("old_load"), F.col("export_file").alias("old_file"))
    superseded = (F.col("load") == F.col("old_load")) & F.col("export_file").eqNullSafe(F.col("old_file"))
    return _published(spark, target, "rows").join(old, superseded, "left_anti").drop("load")


def compact(spark: SparkSession, target: str) -> None:
    """Rewrite the table as one load that holds each base file's latest delivery only.

    The new load and the end of the old ones become visible with the same last write. Until then, and if the
    job stops, readers find the old loads; loads published meanwhile stay as they are.
    """
    replaced = [row.load for row in _current_loads(spark, target).collect()]
    _append(spark, latest_rows(spark, target), target, replaces=replaced)


def remove_replaced(spark: SparkSession, target: str) -> list[str]:
    """Delete the folders of replaced loads that this process wrote; returns those that others wrote and that may go, too.

    To be called once nobody reads the table as it was before it was compacted.
    """
    published = spark.read.schema(PUBLISHED).parquet(f"{target}/published")
    replaced = [row[0] for row in published.select(F.explode("replaces")).distinct().collect()]
    left = []
    for folder in (f"{target}/{part}/load={load}" for load in replaced for part in ("files", "rows")):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        system = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if folder in _written:
            system.delete(path, True)
            _written.discard(folder)
        elif system.exists(path):
            left.append(folder)
    return left


def load_new_files(spark: SparkSession, raw_batch: DataFrame, target: str) -> None:
    """Append the export files of ``raw_batch`` (whole files) that the table at ``target`` does not hold yet.

    Files are compared first; the records themselves are only joined if some of the files are new and others aren't.
    """
    batch = build_detail(raw_batch)
    try:
        held = loaded_files(spark, target).select(F.col("export_file").alias("file"), F.lit(True).alias("held")).distinct()
    except AnalysisException as error:
        # Before the first load there is no table.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        _append(spark, batch, target)
        return
    received = raw_batch.select("export_file").distinct()
    files = received.join(held, F.col("export_file").eqNullSafe(F.col("file")), "left").select("file", F.col("held").isNotNull().alias("held")).persist()
    try:
        kinds = {row.held for row in files.select("held").distinct().collect()}
        if kinds == {True, False}:
            batch = batch.join(files.where("held"), F.col("export_file").eqNullSafe(F.col("file")), "left_anti")
        elif kinds == {True}:
            batch = batch.limit(0)
        _append(spark, batch, target)
    finally:
        files.unpersist()


def receipt_batches(raw: DataFrame, period: str = "year") -> Iterator[DataFrame]:
    """The records by year or month of receipt, oldest first; one empty batch if there are none.

    A file received over the turn of a period belongs whole to the later one. Only such files are looked up;
    the other records tell their period themselves.
    """
    own = F.date_trunc(period, "received_at")
    files = raw.groupBy(F.col("export_file").alias("file")).agg(
        F.max(own).alias("period"), (F.count_if(own.isNull()) > 0).alias("unknown"), F.min(own).alias("first")
    ).persist()
    turning = files.where(F.col("unknown") | (F.col("first") < F.col("period"))).select("file", F.col("period").alias("last")).persist()
    try:
        periods = [row.period for row in files.select("period").distinct().orderBy("period").collect()]
        if turning.count():
            raw_of = raw.join(turning, F.col("export_file").eqNullSafe(F.col("file")), "left")
            own = F.coalesce("last", own)
        else:
            raw_of = raw
        for start in periods or [None]:
            yield raw_of.where(own.eqNullSafe(F.lit(start))).select(*raw.columns)
    finally:
        turning.unpersist()
        files.unpersist()
