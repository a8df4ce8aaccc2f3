"""Series of days within an export file: rolling weeks and forecasts.

The ordinal of an interval is its day within the file, so ranges of days are ranges of ordinals; days that
the file doesn't have are gaps, not zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.rounding import ratio_half_up


def rolling_week_rates(detail: DataFrame) -> DataFrame:
    """Calls and abandonment of the seven days up to each day of each file, and the change on the week before.

    ``detail`` holds each record once. ``days`` says how many of the seven days the file has. Records are first
    added up per day, so that the window only sees one row for each.
    """
    daily = detail.where(F.col("interval_no").isNotNull()).groupBy("export_file", "interval_no").agg(
        F.sum("incoming").alias("in_day"), F.sum("abandoned").alias("lost_day")
    )
    by_day = Window.partitionBy("export_file").orderBy(F.col("interval_no").cast("long"))
    week, week_before = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-7, -7)
    weekly = daily.select(
        "export_file",
        "interval_no",
        F.count(F.lit(1)).over(week).cast("int").alias("days"),
        F.sum("in_day").over(week).alias("incoming"),
        F.sum("lost_day").over(week).alias("abandoned"),
    ).withColumn("abandon_rate", ratio_half_up(F.col("abandoned"), F.col("incoming"), 2, scale=100))
    return weekly.withColumn("rate_change", F.round(F.col("abandon_rate") - F.max("abandon_rate").over(week_before), 2))


# Days that a forecast looks back; outliers are common, so their median says more than their mean.
RECENT_DAYS = 91
AHEAD = 7


def incoming_forecast(detail: DataFrame) -> DataFrame:
    """Incoming calls of each file's next seven days, and of its last seven as forecast from the days before.

    The forecast is the median of the last ``RECENT_DAYS`` days, and never negative. A day's volume is its
    greatest count, so repeated lines don't matter. Files with fewer than eight days have no rows.
    """
    known = detail.where(F.col("interval_no").isNotNull() & F.col("incoming").isNotNull())
    daily = known.groupBy("export_file", F.col("interval_no").cast("long").alias("interval_no")).agg(F.max("incoming").alias("volume"))
    back = F.row_number().over(Window.partitionBy("export_file").orderBy(F.desc("interval_no")))
    recent = daily.withColumn("back", back).where(F.col("back") <= RECENT_DAYS + AHEAD)
    tested = F.col("back") <= AHEAD
    median = lambda chosen: F.greatest(F.percentile(F.when(chosen, F.col("volume")), 0.5), F.lit(0.0))
    files = recent.groupBy("export_file").agg(
        F.max("interval_no").alias("last"),
        F.max("back").alias("days"),
        F.collect_list(F.when(tested, F.struct("interval_no", F.col("volume").alias("actual")))).alias("tested"),
        median(~tested).alias("before"),
        median(F.col("back") <= RECENT_DAYS).alias("now"),
    )
    past = F.transform("tested", lambda d: F.struct(d.interval_no.alias("interval_no"), d.actual.alias("actual"), F.col("before").alias("forecast")))
    future = F.transform(
        F.sequence(F.lit(1), F.lit(AHEAD)),
        lambda i: F.struct((F.col("last") + i).alias("interval_no"), F.lit(None).cast("int").alias("actual"), F.col("now").alias("forecast")),
    )
    return files.where(F.col("days") > AHEAD).select("export_file", F.inline(F.concat(past, future)))
