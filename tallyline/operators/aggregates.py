"""KPI aggregates over the typed detail table.

Every aggregate is split into *parts* (sums, counts and central moments that Spark merges
map-side) and a *finish* projection that turns the merged parts into rounded KPIs. The same
parts serve the global summary, any grouping (centre, queue, export file, month, band) and
the streaming state, so a hot key is pre-aggregated in every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rounding import mean_half_up, ratio_half_up, round_to
from tallyline.operators.bands import band_rank

SUMMARY_COLUMNS = (
    "intervals",
    "total_incoming",
    "total_answered",
    "total_abandoned",
    "abandon_rate",
    "response_rate",
    "asa_avg_sec",
    "aht_avg_sec",
    "wait_avg_sec",
    "service_level_avg",
    "wait_abandon_corr",
)

SEGMENT_COLUMNS = (
    "wait_band",
    "band_rank",
    "intervals",
    "abandon_rate_avg",
    "asa_avg_sec",
    "aht_avg_sec",
    "service_level_avg",
    "total_incoming",
    "total_abandoned",
)


def _sum_count(col: str, prefix: str) -> list[Column]:
    return [F.sum(col).alias(f"_{prefix}_sum"), F.count(col).alias(f"_{prefix}_n")]


# ---- parts ---------------------------------------------------------------------------------


def volume_parts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("intervals"),
        F.sum("incoming").alias("total_incoming"),
        F.sum("answered").alias("total_answered"),
        F.sum("abandoned").alias("total_abandoned"),
    ]


def time_parts() -> list[Column]:
    return _sum_count("asa_sec", "asa") + _sum_count("aht_sec", "aht") + _sum_count("waiting_time_sec", "wait")


def service_level_parts() -> list[Column]:
    """The plain mean, and the exact sum of the cells in billionths as far as they fit."""
    level = F.col("service_level_pct")
    exact = F.when(F.abs(level) < 1e6, F.round(level * 1e9)).cast("long")
    return [
        F.avg(level).alias("_sl_avg"),
        F.sum(exact.cast("decimal(20,0)")).alias("_sl_sum"),
        F.count(exact).alias("_sl_exact"),
        F.count(level).alias("_sl_n"),
    ]


def correlation_parts(x: str = "waiting_time_sec", y: str = "abandoned") -> list[Column]:
    """Central moments of the complete (x, y) pairs: covariance and both deviations."""
    xs = F.when(F.col(y).isNotNull(), F.col(x))
    ys = F.when(F.col(x).isNotNull(), F.col(y))
    return [
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(xs).alias("_sx"),
        F.stddev_pop(ys).alias("_sy"),
        # Merged moments of equal values can be a little above zero; the range tells for certain.
        ((F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))).alias("_varies"),
    ]


def summary_parts() -> list[Column]:
    return volume_parts() + time_parts() + service_level_parts() + correlation_parts()


# ---- finishes ------------------------------------------------------------------------------


def rate_columns() -> list[Column]:
    return [
        ratio_half_up(F.col("total_abandoned"), F.col("total_incoming"), 2, scale=100).alias("abandon_rate"),
        ratio_half_up(F.col("total_answered"), F.col("total_incoming"), 2, scale=100).alias("response_rate"),
    ]


def time_columns() -> list[Column]:
    return [
        mean_half_up(F.col("_asa_sum"), F.col("_asa_n"), 1).alias("asa_avg_sec"),
        mean_half_up(F.col("_aht_sum"), F.col("_aht_n"), 1).alias("aht_avg_sec"),
        mean_half_up(F.col("_wait_sum"), F.col("_wait_n"), 1).alias("wait_avg_sec"),
    ]


def service_level_column() -> Column:
    """Rounded once: from the exact sum, or from the plain mean if a cell is too large for it."""
    exact = ratio_half_up(F.col("_sl_sum"), F.col("_sl_n").cast("decimal(20,0)") * F.lit(10**9), 1)
    return F.when(F.col("_sl_exact") == F.col("_sl_n"), exact).otherwise(F.round("_sl_avg", 1)).alias("service_level_avg")


def correlation_column() -> Column:
    """Pearson r = cov / (sx * sy), NULL for fewer than two pairs or zero variance (never aborts)."""
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return round_to(F.when(F.col("_varies"), r), 3).alias("wait_abandon_corr")


def finish_summary(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return parts.select(
        *keys,
        "intervals",
        "total_incoming",
        "total_answered",
        "total_abandoned",
        *rate_columns(),
        *time_columns(),
        service_level_column(),
        correlation_column(),
    )


def _aggregate(detail: DataFrame, keys: Sequence[str], parts: list[Column]) -> DataFrame:
    return detail.groupBy(*keys).agg(*parts) if keys else detail.agg(*parts)


# ---- public operators ----------------------------------------------------------------------


def summarize_files(detail: DataFrame) -> DataFrame:
    """The KPI summary per export file, with the centre that most of its rows name (of equals the first by name)."""
    parts = detail.groupBy("export_file").agg(F.mode("center", True).alias("center"), *summary_parts())
    return finish_summary(parts, ["export_file", "center"])


def summarize(detail: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The eleven-column KPI summary, globally (one row, also on empty input) or per ``keys``.

    One aggregation pass: partial aggregates in every map task, one final merge per group.
    """
    return finish_summary(_aggregate(detail, keys, summary_parts()), keys)


def call_volumes(detail: DataFrame) -> DataFrame:
    """Row count and the three call totals."""
    return detail.agg(*volume_parts())


def global_rates(detail: DataFrame) -> DataFrame:
    """Call-weighted abandonment and response rates (ratio of sums, not mean of row rates)."""
    return detail.agg(*volume_parts()).select(*rate_columns())


def time_means(detail: DataFrame) -> DataFrame:
    """Unweighted mean answer speed, handle time and waiting time per interval."""
    return detail.agg(*time_parts()).select(*time_columns())


def service_level_mean(detail: DataFrame) -> DataFrame:
    """Mean reported service level; the level is read from the export, not computed."""
    return detail.agg(*service_level_parts()).select(service_level_column())


def wait_abandon_corr(detail: DataFrame) -> DataFrame:
    """Pearson correlation of waiting seconds with the abandoned count."""
    return detail.agg(*correlation_parts()).select(correlation_column())


def assemble_row(*parts: DataFrame) -> DataFrame:
    """Join one-row results side by side into a single row.

    Every input is a global aggregate (exactly one row), so each cross join pairs one row
    with one row; the broadcast hint keeps it a map-side nested loop over a single row.
    """
    row = parts[0]
    for part in parts[1:]:
        row = row.crossJoin(F.broadcast(part))
    return row


def segment_parts() -> list[Column]:
    # Row rates are already rounded to cents, so their sum is exact as a decimal.
    cents = F.col("abandon_rate_pct").try_cast("decimal(20,2)")
    return [
        F.count(F.lit(1)).alias("intervals"),
        F.sum(cents).alias("_rate_sum"),
        F.count(cents).alias("_rate_n"),
        *_sum_count("asa_sec", "asa"),
        *_sum_count("aht_sec", "aht"),
        *service_level_parts(),
        F.sum("incoming").alias("total_incoming"),
        F.sum("abandoned").alias("total_abandoned"),
    ]


def finish_segments(parts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return parts.select(
        *keys,
        "wait_band",
        band_rank(F.col("wait_band")).alias("band_rank"),
        "intervals",
        mean_half_up(F.col("_rate_sum"), F.col("_rate_n"), 2, cents=True).alias("abandon_rate_avg"),
        mean_half_up(F.col("_asa_sum"), F.col("_asa_n"), 1).alias("asa_avg_sec"),
        mean_half_up(F.col("_aht_sum"), F.col("_aht_n"), 1).alias("aht_avg_sec"),
        service_level_column(),
        "total_incoming",
        "total_abandoned",
    )


def segment(detail: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """KPIs per wait band (optionally within ``keys``): the band mean of abandonment is the
    mean of the already rounded row rates, unlike the call-weighted global rate."""
    return finish_segments(detail.groupBy(*keys, "wait_band").agg(*segment_parts()), keys)


def count_consistency(detail: DataFrame, key: str = "center") -> DataFrame:
    """Per ``key``: rows whose answered + abandoned does not equal incoming."""
    complete = F.col("incoming").isNotNull() & F.col("answered").isNotNull() & F.col("abandoned").isNotNull()
    handled = F.col("answered").cast("long") + F.col("abandoned").cast("long")
    return detail.groupBy(key).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(complete).alias("checked"),
        F.count_if(complete & (handled != F.col("incoming"))).alias("mismatched"),
        F.count_if(complete & (handled > F.col("incoming"))).alias("exceeding"),
        F.count_if(F.col("incoming") == 0).alias("zero_incoming"),
    )


def summary_by_month(detail: DataFrame) -> DataFrame:
    """Volumes, weighted rates and mean wait per calendar month of file receipt."""
    month = F.trunc(F.to_date("received_at"), "month").alias("month")
    parts = detail.groupBy(month).agg(*volume_parts(), *_sum_count("waiting_time_sec", "wait"))
    return parts.select(
        "month",
        "intervals",
        "total_incoming",
        "total_answered",
        "total_abandoned",
        *rate_columns(),
        mean_half_up(F.col("_wait_sum"), F.col("_wait_n"), 1).alias("wait_avg_sec"),
    )


def band_month_service(detail: DataFrame) -> DataFrame:
    """Mean service level and mean row abandonment per calendar month of receipt and wait band.

    Shows whether long-wait bands cluster in particular months and how the service level of
    each band moves over time. The same band parts as ``segment``, keyed by month as well.
    """
    month = F.trunc(F.to_date("received_at"), "month")
    banded = finish_segments(detail.groupBy(month.alias("month"), "wait_band").agg(*segment_parts()), ["month"])
    return banded.select("month", "wait_band", "band_rank", "intervals", "service_level_avg", "abandon_rate_avg")


def abandon_trend_by_month(detail: DataFrame, key: str = "center") -> DataFrame:
    """Least-squares trend of the monthly call-weighted abandonment rate per ``key``.

    First the calls are summed per ``key`` and calendar month of receipt (partial
    aggregation, so a hot centre sends one row per month and map task); then a line is
    fitted through that centre's monthly rates against the month number. The slope is the
    change of the abandonment rate in percentage points per month: positive means the
    centre is getting worse. Months without incoming calls have no rate and are left out.
    """
    month = F.trunc(F.to_date("received_at"), "month")
    monthly = detail.groupBy(key, month.alias("month")).agg(
        F.sum("abandoned").alias("_abandoned"), F.sum("incoming").alias("_incoming")
    )
    rate = F.try_divide(F.col("_abandoned").cast("double") * 100.0, F.col("_incoming").cast("double"))
    ordinal = (F.year("month") * 12 + F.month("month")).cast("double")
    points = monthly.select(key, "month", rate.alias("rate"), ordinal.alias("t"))
    fitted = points.groupBy(key).agg(
        F.count("rate").alias("months"),
        F.min(F.when(F.col("rate").isNotNull(), F.col("month"))).alias("first_month"),
        F.max(F.when(F.col("rate").isNotNull(), F.col("month"))).alias("last_month"),
        F.regr_slope("rate", "t").alias("_slope"),
    )
    return fitted.select(key, "months", "first_month", "last_month", round_to(F.col("_slope"), 4).alias("slope_pct_per_month"))


def summary_rollup(detail: DataFrame) -> DataFrame:
    """Volumes and abandonment per (centre, queue), per centre and overall, in one pass.

    Records are first added up per queue; ``rollup``, which makes three rows of each, gets only those sums.
    """
    queues = detail.groupBy("center", "queue").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("incoming").alias("total_incoming"), F.sum("abandoned").alias("total_abandoned")
    )
    totals = [F.sum(c).alias(c) for c in ("intervals", "total_incoming", "total_abandoned")]
    parts = queues.rollup("center", "queue").agg(F.grouping_id().alias("_gid"), *totals)
    level = F.when(F.col("_gid") == 0, "queue").when(F.col("_gid") == 1, "center").otherwise("all")
    return parts.select(
        level.alias("level"),
        "center",
        "queue",
        "intervals",
        "total_incoming",
        "total_abandoned",
        ratio_half_up(F.col("total_abandoned"), F.col("total_incoming"), 2, scale=100).alias("abandon_rate"),
    )


def pair_sums(x: str = "waiting_time_sec", y: str = "abandoned") -> list[Column]:
    """Count, sums and products of the complete (x, y) pairs; whole numbers, so they are exact and can be added up."""
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    whole = lambda c: F.when(pair, F.col(c)).cast("long")
    return [
        F.count_if(pair).alias("_pairs"),
        F.sum(whole(x)).alias("_x"),
        F.sum(whole(y)).alias("_y"),
        *(F.sum((whole(a) * whole(b)).cast("decimal(20,0)")).cast("decimal(38,0)").alias(f"_{n}") for n, a, b in (("xx", x, x), ("yy", y, y), ("xy", x, y))),
    ]


def correlation_of_sums(sums: str = "") -> Column:
    """Pearson r from ``pair_sums``, NULL for fewer than two pairs or zero variance."""
    col = lambda name: F.col(f"{sums}_{name}")
    exact = lambda c: c.cast("decimal(38,0)")

    def spread(a: str, b: str, product: str) -> Column:
        """n * sum(ab) - sum(a) * sum(b): exact, or in doubles if that takes over 38 digits."""
        n, first, second, both = col("pairs"), col(a), col(b), col(product)
        whole = F.try_subtract(F.try_multiply(exact(n), exact(both)), F.try_multiply(exact(first), exact(second)))
        return F.coalesce(whole.cast("double"), n.cast("double") * both.cast("double") - first.cast("double") * second.cast("double"))

    xs, ys = spread("x", "x", "xx"), spread("y", "y", "yy")
    return round_to(F.when((xs > 0) & (ys > 0), spread("x", "y", "xy") / (F.sqrt(xs) * F.sqrt(ys))), 3)


def band_findings(detail: DataFrame, limit_sec: int = 120) -> DataFrame:
    """What the report says about waiting, in one row from one pass over the records.

    ``last_band`` and ``last_band_rate`` are those of the last band present, ``wait_abandon_corr`` covers all records,
    and ``under_two_min_rate`` and ``under_two_min_rows`` those waiting ``limit_sec`` or less, which must be the bound of a band.
    Each band's sums are added up for the whole; without records the row is all NULL but for the count of 0.
    """
    cents = F.col("abandon_rate_pct").try_cast("decimal(20,2)")
    bands = detail.groupBy("wait_band").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(cents).alias("rate_sum"), F.count(cents).alias("rate_n"),
        F.max("waiting_time_sec").alias("longest"), *pair_sums(),
    )
    short = F.col("longest") <= limit_sec
    last = F.max_by(F.struct("wait_band", "rate_sum", "rate_n"), band_rank(F.col("wait_band")))
    whole = bands.agg(
        last.alias("last"),
        F.sum(F.when(short, F.col("rate_sum"))).alias("short_sum"),
        F.sum(F.when(short, F.col("rate_n"))).alias("short_n"),
        F.coalesce(F.sum(F.when(short, F.col("rows"))), F.lit(0)).alias("under_two_min_rows"),
        *(F.sum(c).cast("decimal(38,0)").alias(c) for c in ("_pairs", "_x", "_y", "_xx", "_yy", "_xy")),
    )
    return whole.select(
        F.col("last.wait_band").alias("last_band"),
        mean_half_up(F.col("last.rate_sum"), F.col("last.rate_n"), 2, cents=True).alias("last_band_rate"),
        correlation_of_sums().alias("wait_abandon_corr"),
        mean_half_up(F.col("short_sum"), F.col("short_n"), 2, cents=True).alias("under_two_min_rate"),
        "under_two_min_rows",
    )


def handle_workload(detail: DataFrame) -> DataFrame:
    """Hours of agent work that answered calls caused per centre and queue, and in the heaviest single record.

    A record's work is its answered calls times the mean handle time; it is unknown where either is. ``call_aht_sec``
    is the mean handle time per call, not per record.
    """
    work = F.col("answered").cast("long") * F.col("aht_sec")
    answered = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("answered"))), F.lit(0))
    queues = detail.groupBy("center", "queue").agg(
        answered(F.col("aht_sec").isNotNull()).alias("timed_calls"),
        answered(F.col("aht_sec").isNull()).alias("untimed_calls"),
        F.sum(work.cast("decimal(20,0)")).cast("double").alias("_work"),
        F.max(work).cast("double").alias("_most"),
    )
    return queues.select(
        "center", "queue", "timed_calls", "untimed_calls",
        (F.col("_work") / 3600).alias("handle_hours"),
        (F.col("_most") / 3600).alias("peak_hours"),
        F.try_divide(F.col("_work"), F.col("timed_calls").cast("double")).alias("call_aht_sec"),
    )
