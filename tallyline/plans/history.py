"""KPIs that are kept current load by load, without reading earlier records again.

A load leaves sums per export file and wait band, a few rows for each file. They are whole numbers or decimals, so
they can be added up and taken away exactly. A delivery counts from the month it was received in until the month in
which a later one of the same file replaces it; the KPIs of all months follow from these sums alone, so the
order of loads doesn't matter and loading a file again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators import aggregates
from tallyline.operators.deliveries import base_file
from tallyline.operators.detail import build_detail
from tallyline.plans.versions import new_version, publish, stamp
from tallyline.sources.tables import write_dataset

CALLS = ("incoming", "answered", "abandoned")
TIMES = {"asa": "asa_sec", "aht": "aht_sec", "wait": "waiting_time_sec"}


def sums() -> list[Column]:
    """The sums of a group of records that its KPIs follow from."""
    level, cents = F.col("service_level_pct"), F.col("abandon_rate_pct").try_cast("decimal(20,2)")
    small = F.abs(level) < 1e6
    return [
        F.count(F.lit(1)).alias("intervals"),
        *(f(F.col(c)).alias(f"{c}_{name}") for c in CALLS for name, f in (("sum", F.sum), ("n", F.count))),
        *(f(F.col(c)).alias(f"_{t}_{name}") for t, c in TIMES.items() for name, f in (("sum", F.sum), ("n", F.count))),
        F.sum(F.when(small, F.round(level * 1e9)).cast("decimal(20,0)")).alias("_sl_sum"),
        F.count_if(small).alias("_sl_exact"),
        F.sum(F.when(~small, level).try_cast("decimal(28,6)")).alias("_sl_large"),
        F.count(level).alias("_sl_n"),
        F.sum(cents).alias("_rate_sum"),
        F.count(cents).alias("_rate_n"),
        *aggregates.pair_sums(),
    ]


SUMS = [
    "intervals", *(f"{c}_{x}" for c in CALLS for x in ("sum", "n")), *(f"_{t}_{x}" for t in TIMES for x in ("sum", "n")),
    "_sl_sum", "_sl_exact", "_sl_large", "_sl_n", "_rate_sum", "_rate_n", "_pairs", "_x", "_y", "_xx", "_yy", "_xy",
]


def finished(parts: DataFrame) -> DataFrame:
    """Sums under the names that the KPI projections expect; a total without any value is NULL."""
    totals = {f"total_{c}": F.when(F.col(f"{c}_n") > 0, F.col(f"{c}_sum")).cast("long") for c in CALLS}
    all_levels = F.col("_sl_sum").cast("double") / 1e9 + F.col("_sl_large").cast("double")
    return parts.withColumns(totals | {"_sl_avg": F.try_divide(all_levels, F.col("_sl_n").cast("double"))})


def active(spark: SparkSession, target: str) -> DataFrame:
    """The sums of every delivery with the month that it counts ``since`` and the one it counts ``until``, or NULL."""
    parts = spark.read.parquet(f"{target}/sums").join(spark.read.parquet(f"{target}/loaded"), "load", "left_semi")
    loads = parts.groupBy("export_file").agg(F.max(F.struct("load", "received_at")).alias("last")).select("export_file", "last.*")
    in_order = Window.partitionBy(base_file("export_file")).orderBy("received_at", "export_file")
    month = F.trunc(F.to_date("received_at"), "month")
    files = loads.select("export_file", "load", base_file("export_file").alias("base_file"), month.alias("since"), F.lead(month).over(in_order).alias("until"))
    return parts.drop("received_at").join(files, ["export_file", "load"])


def monthly(deliveries: DataFrame) -> DataFrame:
    """One row per month with deliveries: the KPIs as they stood at its end, with files that were new and replaced."""
    begun_and_ended = "stack(2, since, 1, until, -1) as (month, sign)"
    changes = deliveries.selectExpr(begun_and_ended, *SUMS).where("month is not null").groupBy("month").agg(
        *(F.expr(f"sum(sign * coalesce({c}, 0)) as {c}") for c in SUMS)
    )
    # One row a month is left here, whatever the number of records.
    standing = changes.selectExpr("month", *(f"sum({c}) over (order by month rows unbounded preceding) as {c}" for c in SUMS))
    received = deliveries.groupBy("base_file", F.col("since").alias("month")).agg(F.min("since").alias("_"))
    first = F.min("month").over(Window.partitionBy("base_file"))
    files = received.withColumn("first", first).groupBy("month").agg(
        F.count_if(F.col("month") == F.col("first")).alias("new_files"), F.count_if(F.col("month") > F.col("first")).alias("replaced_files")
    )
    return finished(standing).join(files, "month").select(
        "month", "new_files", "replaced_files", "intervals", *(f"total_{c}" for c in CALLS),
        *aggregates.rate_columns(), *aggregates.time_columns(), aggregates.service_level_column(),
        aggregates.correlation_of_sums().alias("wait_abandon_corr"),
    )


def load(spark: SparkSession, raw: DataFrame, target: str) -> None:
    """Add the deliveries in ``raw`` (whole export files) and publish the KPIs anew.

    Only these records are read. The datasets ``history`` (a row for each month), ``summary`` (the last of them) and
    ``segments`` (KPIs per wait band now) are published in ``target`` as one version.
    """
    name = stamp()
    parts = build_detail(raw).groupBy("export_file", "wait_band").agg(F.max("received_at").alias("received_at"), *sums())
    parts.write.parquet(f"{target}/sums/load={name}")
    spark.range(1).select(F.lit(name).alias("load")).coalesce(1).write.mode("append").parquet(f"{target}/loaded")

    deliveries, version = active(spark, target).persist(), new_version(target)
    try:
        write_dataset(monthly(deliveries), f"{version}/history", files=1)
        bands = deliveries.where(F.col("until").isNull()).groupBy("wait_band").agg(*(F.expr(f"sum(coalesce({c}, 0)) as {c}") for c in SUMS))
        write_dataset(aggregates.finish_segments(finished(bands)), f"{version}/segments", files=1)
    finally:
        deliveries.unpersist()
    history = spark.read.parquet(f"{version}/history")
    write_dataset(history.orderBy(F.desc("month")).limit(1).select(*aggregates.SUMMARY_COLUMNS), f"{version}/summary", files=1)
    publish(spark, version)
