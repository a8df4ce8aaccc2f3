"""Calendar days of each queue: which export counts for a day, and unbroken runs of bad days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.bands import BAND_BOUNDS, SEVERITY_THRESHOLDS
from tallyline.operators.detail import build_detail
from tallyline.sources.tables import deal_out, slices

FIGURES = ("incoming", "answered", "abandoned", "abandon_rate_pct", "asa_sec", "aht_sec", "waiting_time_sec", "service_level_pct")
# Abandonment from which the report shows red, and the wait beyond which its last band begins.
RED_RATE_PCT = SEVERITY_THRESHOLDS[-1][0]
LONG_WAIT_SEC = BAND_BOUNDS[-1]


def queue_day_series(raw: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per centre, queue and calendar day with the figures of the export received last.

    ``periods`` gives the day on which each export file starts (``export_file, day_one``). Records whose day is
    unknown or outside the years 1 to 9999 are left out. Repeated records count once; where the export that counts
    has several different ones for a day (``lines``), nothing tells which is right, and the figures are NULL.
    All that concerns a single file is done where its records were brought together once.
    """
    detail = build_detail(deal_out(raw, "export_file").dropDuplicates())
    ordinal = F.unix_date("day_one").cast("long") + F.col("interval_no") - 1
    first, last = (F.unix_date(F.lit(day).cast("date")) for day in ("0001-01-01", "9999-12-31"))
    dated = (
        detail.join(periods.where("day_one is not null"), "export_file")
        .withColumn("ordinal", ordinal)
        .where(F.col("ordinal").between(first, last))
        .withColumn("day", F.date_from_unix_date(F.col("ordinal").cast("int")))
    )
    # Plain numbers are added up in a hash table; a struct of them would have all records sorted first.
    by_file = dated.groupBy("center", "queue", "day", "export_file").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("lines"), *(F.first(name).alias(name) for name in FIGURES)
    ).withColumn("figures", F.struct(*FIGURES))
    # No two rows of a day have the same file, so nothing after it is ever compared.
    by_day = by_file.repartition(slices(raw), "center", "queue", "day").groupBy("center", "queue", "day").agg(
        F.count(F.lit(1)).alias("exports"), F.max(F.struct("received_at", "export_file", "lines", "figures")).alias("latest")
    )
    figures = (F.when(F.col("latest.lines") == 1, F.col(f"latest.figures.{name}")).alias(name) for name in FIGURES)
    return by_day.select("center", "queue", "day", "latest.export_file", "exports", "latest.lines", *figures)


def collapse_episodes(days: DataFrame) -> DataFrame:
    """Unbroken runs of calendar days on which a queue's abandonment was in the report's red zone.

    ``days`` is the series of ``queue_day_series``. Within a run the day less its place among the red
    days stays the same, which tells runs apart.
    """
    red = days.where(F.col("abandon_rate_pct") >= RED_RATE_PCT)
    place = F.row_number().over(Window.partitionBy("center", "queue").orderBy("day"))
    runs = red.withColumn("run", F.unix_date("day") - place)
    return runs.groupBy("center", "queue", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("incoming").alias("incoming"),
        F.sum("abandoned").alias("abandoned"),
        F.max("abandon_rate_pct").alias("peak_rate"),
        F.count_if(F.col("waiting_time_sec") > LONG_WAIT_SEC).alias("long_wait_days"),
    ).drop("run")
