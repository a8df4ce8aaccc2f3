"""Wait bands: right-closed bounds on the mean waiting time of an interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The fixed wait-band scale: inclusive upper bounds in seconds and the band labels in order.
# The last band is open; a NULL wait also falls into it.
BAND_BOUNDS = (30, 60, 120, 300)
BAND_LABELS = ("0-30s", "31-60s", "61-120s", "121-300s", ">300s")

# Colour classes of a band's mean abandonment rate: below 3 good, below 10 warning, else bad.
SEVERITY_THRESHOLDS = ((3.0, "good"), (10.0, "warning"))
SEVERITY_OTHERWISE = "bad"


def wait_band(wait_sec: Column) -> Column:
    """Label of the band a wait falls in; negatives go to the first band, NULL to the last."""
    expr = None
    for bound, label in zip(BAND_BOUNDS, BAND_LABELS):
        cond = wait_sec <= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(BAND_LABELS[-1])


def band_rank(label: Column) -> Column:
    """1-based position of a label in the fixed scale; NULL for an unknown label."""
    expr = None
    for rank, name in enumerate(BAND_LABELS, start=1):
        cond = label == name
        expr = F.when(cond, rank) if expr is None else expr.when(cond, rank)
    return expr.cast("int")


def severity(rate: Column) -> Column:
    """Colour class of a rate; strict thresholds, NULL is 'bad'."""
    expr = None
    for limit, name in SEVERITY_THRESHOLDS:
        cond = rate < limit
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(SEVERITY_OTHERWISE)


def scale_ranges(scale: DataFrame) -> DataFrame:
    """Each scale row with the exclusive lower bound of the waits it receives.

    A row receives a wait when it is the smallest rank whose inclusive ``upper_sec`` is at
    least the wait: its lower bound is the largest upper bound of the ranks before it, and a
    row after an unbounded one receives nothing. ``takes_null`` marks the first unbounded row,
    which also receives NULL waits. The window runs over the few scale rows only.
    """
    before = Window.orderBy("band_rank").rowsBetween(Window.unboundedPreceding, -1)
    return scale.select(
        F.col("band_rank").cast("int").alias("band_rank"),
        F.col("band_label"),
        F.col("upper_sec").cast("int").alias("upper_sec"),
        F.max("upper_sec").over(before).alias("lower_sec"),
        F.coalesce(F.sum(F.col("upper_sec").isNull().cast("int")).over(before), F.lit(0)).alias("open_before"),
    ).select(
        "band_rank",
        "band_label",
        "upper_sec",
        "lower_sec",
        (F.col("open_before") == 0).alias("reachable"),
        ((F.col("open_before") == 0) & F.col("upper_sec").isNull()).alias("takes_null"),
    )


def band_from_scale(df: DataFrame, wait_col: str, scale: DataFrame) -> DataFrame:
    """Attach ``band_rank`` and ``band_label`` from a wait-band scale table.

    The band is the scale row of smallest rank whose inclusive ``upper_sec`` is at least the
    wait; a NULL ``upper_sec`` is unbounded, and a NULL wait takes the unbounded row.
    Implemented as a left range join against the few rows of the scale: every input
    row keeps its place (no shuffle of the large side) and matches at most one band.
    """
    ranges = scale_ranges(scale).select(
        F.col("band_rank").alias("_rank"),
        F.col("band_label").alias("_label"),
        F.col("upper_sec").alias("_upper"),
        F.col("lower_sec").alias("_lower"),
        F.col("reachable").alias("_reachable"),
        F.col("takes_null").alias("_takes_null"),
    )
    w = F.col(wait_col)
    in_range = (
        w.isNotNull()
        & F.col("_reachable")
        & (F.col("_lower").isNull() | (w > F.col("_lower")))
        & (F.col("_upper").isNull() | (w <= F.col("_upper")))
    )
    takes_null = w.isNull() & F.col("_takes_null")
    joined = df.join(ranges, in_range | takes_null, "left")
    return joined.withColumnRenamed("_rank", "band_rank").withColumnRenamed("_label", "band_label").drop(
        "_upper", "_lower", "_reachable", "_takes_null"
    )


def rank_lookup(df: DataFrame, label_col: str, scale: DataFrame, out: str = "band_rank") -> DataFrame:
    """Rank of a label taken from the scale table by exact label match; NULL if unknown."""
    ranks = scale.select(F.col("band_label").alias("_label"), F.col("band_rank").cast("int").alias(out))
    return df.join(ranks, F.col(label_col) == F.col("_label"), "left").drop("_label")
