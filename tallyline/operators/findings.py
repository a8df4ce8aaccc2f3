"""Putting the report's claims to the test: how abandonment rises with waiting, where it jumps, and what drives it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Waiting times are added up within blocks of so many seconds first, so that no task sorts them all.
BLOCK_SEC = 4096


def collapse_point(detail: DataFrame) -> DataFrame:
    """The waiting time that best splits the records into low and high abandonment, with both means and counts.

    The best cut leaves the least squared differences to the mean of either side, which is where the squared
    distance of the two means, weighted by both counts, is greatest. Running sums per distinct wait give every
    cut at once. Of cuts that are equally good the smallest counts. Without two distinct waits all is NULL.
    """
    used = detail.where(F.col("waiting_time_sec").isNotNull() & F.col("abandon_rate_pct").isNotNull())
    # Row rates have two decimals, so their sums are exact as decimals.
    waits = used.groupBy(F.col("waiting_time_sec").alias("wait")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("abandon_rate_pct").cast("decimal(20,2)")).cast("decimal(32,2)").alias("total")
    )
    waits = waits.withColumn("block", F.floor(F.col("wait") / BLOCK_SEC))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = waits.groupBy("block").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(32,2)").alias("total")).select(
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast("decimal(32,2)").alias("total_before"),
        F.sum("n").over(whole).alias("n_all"),
        F.sum("total").over(whole).cast("decimal(32,2)").alias("total_all"),
    )
    within = Window.partitionBy("block").orderBy("wait")
    cuts = waits.join(blocks, "block").select(
        "wait",
        (F.col("n_before") + F.sum("n").over(within)).alias("n_up"),
        (F.col("total_before") + F.sum("total").over(within)).cast("decimal(32,2)").alias("up"),
        "n_all",
        "total_all",
    ).where(F.col("n_up") < F.col("n_all"))
    n_beyond, beyond = F.col("n_all") - F.col("n_up"), F.col("total_all") - F.col("up")
    means = cuts.select(
        "wait", "n_up", n_beyond.alias("n_beyond"),
        (F.col("up").cast("double") / F.col("n_up")).alias("mean_up"), (beyond.cast("double") / n_beyond).alias("mean_beyond"),
    )
    gain = (F.col("mean_up") - F.col("mean_beyond")) ** 2 * F.col("n_up") * F.col("n_beyond")
    judged = means.withColumn("gain", gain)
    best = judged.agg(F.max("gain").alias("best"))
    # The last digits of a double don't tell cuts apart.
    tied = judged.join(F.broadcast(best), F.col("gain") >= F.col("best") * (1 - 1e-12))
    first = tied.agg(F.min_by(F.struct("wait", "mean_up", "mean_beyond", "n_up", "n_beyond"), "wait").alias("cut"))
    return first.select(
        F.col("cut.wait").alias("collapse_sec"),
        F.col("cut.mean_up").alias("rate_up_to"),
        F.col("cut.mean_beyond").alias("rate_beyond"),
        F.col("cut.n_up").alias("rows_up_to"),
        F.col("cut.n_beyond").alias("rows_beyond"),
    )


DRIVERS = ("incoming", "waiting_time_sec", "asa_sec", "talk_duration_sec", "service_level_pct")
# Least eigenvalue of the drivers' correlations with which a fit counts as unique; it is 0 if one driver follows from others.
UNIQUE = 1e-9


def abandon_drivers(detail: DataFrame) -> DataFrame:
    """Correlation with abandoned calls of five possible drivers, and their weight when all are fitted together.

    Weights are coefficients of the least-squares fit over variables scaled to mean 0 and deviation 1, so
    they compare whatever the units. All deviations and covariances come from one pass over the records; the fit
    itself only sees that one row. Figures that don't exist are NULL: correlations with constants, and all
    weights if a variable is constant or the fit isn't unique.
    """
    names = ["abandoned", *DRIVERS]
    # A filter would type every cell a second time; figures of incomplete records are left NULL instead.
    complete = F.greatest(*(F.col(c).isNull() for c in names)) == F.lit(False)
    figures = detail.select(*names).select(*(F.when(complete, F.col(c).cast("double")).alias(c) for c in names))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    moments = figures.agg(
        F.count("abandoned").alias("n"),
        F.array(*((F.min(c) < F.max(c)) for c in names)).alias("varies"),
        F.array(*(F.covar_pop(names[i], names[j]) for i, j in pairs)).alias("moments"),
    )

    def fit(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for part in rows for r in part.itertuples()):
            covariance = np.zeros((len(names), len(names)))
            for (i, j), value in zip(pairs, row.moments, strict=True):
                covariance[i, j] = covariance[j, i] = np.nan if value is None else value
            varies = np.array([bool(v) for v in row.varies])
            scale = np.where(varies, np.sqrt(np.abs(np.diag(covariance))), np.nan)
            correlation = covariance / np.outer(scale, scale)
            weights = np.full(len(DRIVERS), np.nan)
            if varies.all() and np.isfinite(correlation).all() and np.linalg.eigvalsh(correlation[1:, 1:])[0] > UNIQUE:
                weights = np.linalg.solve(correlation[1:, 1:], correlation[1:, 0])
            ranks = [None if np.isnan(w) else 1 + int((np.abs(weights) > abs(w)).sum()) for w in weights]
            known = lambda values: [None if np.isnan(v) else float(v) for v in values]
            columns = {"driver": DRIVERS, "intervals": row.n, "correlation": known(correlation[1:, 0]), "weight": known(weights)}
            yield pd.DataFrame(columns | {"strength_rank": pd.array(ranks, "Int32")})

    return moments.mapInPandas(fit, "driver string, intervals long, correlation double, weight double, strength_rank int")


# Waiting times are first joined to steps within blocks of 2^12 seconds, then within blocks of such blocks.
STEP_BLOCK_BITS = (12, 22, 32)


def rising_steps(rows: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring steps, in order of waiting time, until each has a higher share of lost calls than the one before."""
    steps: list[tuple] = []
    for start, end, intervals, calls, lost in rows.sort_values("from_sec").astype(object).itertuples(index=False):
        # Fractions are compared by their cross products, which are exact for whole numbers of any size.
        while steps and steps[-1][4] * calls >= lost * steps[-1][3]:
            before = steps.pop()
            start, intervals, calls, lost = before[0], before[2] + intervals, before[3] + calls, before[4] + lost
        steps.append((start, end, intervals, calls, lost))
    return pd.DataFrame(steps, columns=rows.columns)


def patience_curve(detail: DataFrame) -> DataFrame:
    """The rate of abandonment by waiting time as the closest curve that never falls, one row per step.

    Every waiting time counts by its incoming calls, and the curve has the least squared distance to the rates. Joining
    neighbours that fall leads to the same steps in whatever order, so blocks of waiting times are
    worked on side by side, and only their steps are compared further on. Records without a wait,
    abandoned or incoming calls are left out.
    """
    used = detail.where(F.col("waiting_time_sec").isNotNull() & F.col("abandoned").isNotNull() & (F.col("incoming") > 0))
    steps = used.groupBy(F.col("waiting_time_sec").alias("from_sec")).agg(
        F.max("waiting_time_sec").alias("to_sec"), F.count(F.lit(1)).alias("intervals"), F.sum("incoming").alias("calls"), F.sum("abandoned").alias("lost")
    )
    for bits in STEP_BLOCK_BITS:
        block = F.shiftright(F.col("from_sec").cast("long") + 2**31, bits)
        steps = steps.groupBy(block).applyInPandas(rising_steps, steps.schema)
    return steps.withColumn("abandon_rate", 100 * F.col("lost") / F.col("calls"))
