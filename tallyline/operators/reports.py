"""Datasets behind the KPI report page, each a DataFrame built from detail, summary or segments.

Nothing here collects to the driver: a chart series stays a distributed DataFrame, top-k
plans as a per-partition limit plus a small merge, and shares are computed from the
one-row summary rather than with a global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.formatting import EM_DASH, fixed_text, thousands_text
from tallyline.functions.rounding import ratio_half_up
from tallyline.operators.bands import band_rank, rank_lookup, severity

TOP_K = 10

# Order of the top-abandonment chart: most abandoned first, then a total order on the rest
# (column name, descending).
TOP_ORDER = (("abandoned", True), ("interval_no", False), ("export_file", False), ("center", False), ("answered", True))


def top_order(within: str | None = None) -> list[Column]:
    """Sort expressions of the top-abandonment order, leaving out the ``within`` key column."""
    return [
        F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in TOP_ORDER if c != within
    ]


# The five headline cards: metric, summary column, decimals, unit suffix.
KPI_CARDS = (
    ("abandon_rate", "abandon_rate", 2, "%"),
    ("response_rate", "response_rate", 2, "%"),
    ("asa", "asa_avg_sec", 1, "s"),
    ("aht", "aht_avg_sec", 1, "s"),
    ("service_level", "service_level_avg", 1, "%"),
)


# ---- trend ---------------------------------------------------------------------------------


def trend_parts(x: str = "waiting_time_sec", y: str = "abandoned") -> list[Column]:
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    several = F.min(F.when(pair, F.col(x))) < F.max(F.when(pair, F.col(x)))
    return [
        # With a single x, rounding in merged moments would make up a slope.
        F.when(several, F.regr_slope(y, x)).alias("slope"),
        F.when(several, F.regr_intercept(y, x)).alias("intercept"),
        F.min(F.when(pair, F.col(x))).alias("x_min"),
        F.max(F.when(pair, F.col(x))).alias("x_max"),
        F.count_if(pair).alias("pairs"),
    ]


def trend_line(detail: DataFrame) -> DataFrame:
    """Least-squares line of abandoned calls on waiting seconds, over complete pairs."""
    return detail.agg(*trend_parts())


def trend_by(detail: DataFrame, key: str = "center") -> DataFrame:
    """The trend line fitted separately per ``key``; groups without a pair are left out."""
    return detail.groupBy(key).agg(*trend_parts()).where(F.col("pairs") > 0)


def trend_points(line: DataFrame) -> DataFrame:
    """Start and end point of the line across its x range; no rows when the line is undefined."""
    ends = F.array(
        F.struct(F.lit("start").alias("point"), F.col("x_min").cast("double").alias("x")),
        F.struct(F.lit("end").alias("point"), F.col("x_max").cast("double").alias("x")),
    )
    return (
        line.where(F.col("slope").isNotNull())
        .select(F.inline(ends), "slope", "intercept")
        .select("point", "x", (F.col("slope") * F.col("x") + F.col("intercept")).alias("y"))
    )


def wait_abandon_points(detail: DataFrame) -> DataFrame:
    """Distinct (wait, abandoned) points with multiplicity: lossless and bounded by the value grid."""
    return (
        detail.where(F.col("waiting_time_sec").isNotNull() & F.col("abandoned").isNotNull())
        .groupBy(F.col("waiting_time_sec").alias("wait_sec"), "abandoned")
        .agg(F.count(F.lit(1)).alias("points"))
    )


def wait_abandon_sample(detail: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Sample of complete (wait, abandoned) pairs, chosen by a hash of the record, its copy number and the seed.

    Each record is kept or not by itself, equal ones too, and the sample doesn't depend on how the table is split.
    Equal records are counted before they are numbered, in blocks, so that no long list of numbers is ever made.
    """
    pairs = detail.where(F.col("waiting_time_sec").isNotNull() & F.col("abandoned").isNotNull())
    record = F.xxhash64(*detail.columns).alias("record")
    counted = pairs.groupBy(record, F.col("waiting_time_sec").alias("wait_sec"), "abandoned").agg(F.count(F.lit(1)).alias("copies"))
    block = 1000
    blocks = counted.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(block))))
    numbered = blocks.withColumn("copy", F.explode(F.sequence("first", F.least(F.col("first") + block, "copies") - 1)))
    chosen = F.pmod(F.xxhash64(F.lit(seed), "record", "copy"), F.lit(1_000_000)) < fraction * 1_000_000
    return numbered.where(chosen).select("wait_sec", "abandoned")


# ---- top-k ---------------------------------------------------------------------------------


def top_abandoned(detail: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with most abandoned calls, ranked; plans as TakeOrderedAndProject."""
    top = detail.select("center", "export_file", "interval_no", "answered", "abandoned").orderBy(*top_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*top_order())).cast("int")
    return top.select(rank.alias("rank"), "center", "export_file", "interval_no", "answered", "abandoned")


def top_abandoned_by(detail: DataFrame, key: str = "center", k: int = TOP_K) -> DataFrame:
    """Top ``k`` rows per ``key``.

    ``row_number() <= k`` over a window lets Catalyst insert a partial WindowGroupLimit
    before the shuffle, so a hot key contributes at most ``k`` rows per map task.
    """
    w = Window.partitionBy(key).orderBy(*top_order(within=key))
    return (
        detail.select(key, "export_file", "interval_no", "answered", "abandoned")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(key, "rank", "export_file", "interval_no", "answered", "abandoned")
    )


def top_abandoned_parts(top: DataFrame) -> DataFrame:
    """Two rows per top row (answered, abandoned); the fewest abandoned is displayed first."""
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    parts = F.array(
        F.struct(F.lit("answered").alias("series"), F.col("answered").alias("calls")),
        F.struct(F.lit("abandoned").alias("series"), F.col("abandoned").alias("calls")),
    )
    counted = top.withColumn("display_pos", (n + 1 - F.col("rank")).cast("int"))
    return counted.select("rank", "display_pos", "interval_no", F.inline(parts))


# ---- series --------------------------------------------------------------------------------


def volume_series(detail: DataFrame) -> DataFrame:
    """Long form: one 'answered' and one 'abandoned' row per detail row (a narrow generate)."""
    parts = F.array(
        F.struct(F.lit("answered").alias("series"), F.col("answered").alias("calls")),
        F.struct(F.lit("abandoned").alias("series"), F.col("abandoned").alias("calls")),
    )
    return detail.select("center", "export_file", "interval_no", F.inline(parts))


def volume_stacked(detail: DataFrame) -> DataFrame:
    """Stacked-area bounds per row; the upper bound is NULL when either count is NULL."""
    total = (F.col("answered").cast("long") + F.col("abandoned")).try_cast("int")
    return detail.select(
        "center", "export_file", "interval_no", F.col("answered").alias("answered_top"), total.alias("total_top")
    )


# ---- summary-based -------------------------------------------------------------------------


def outcome_share(summary: DataFrame) -> DataFrame:
    """Answered against abandoned share of handled calls (answered + abandoned), unrounded."""
    handled = F.col("total_answered") + F.col("total_abandoned")
    rows = F.array(
        F.struct(F.lit("answered").alias("outcome"), F.col("total_answered").alias("calls")),
        F.struct(F.lit("abandoned").alias("outcome"), F.col("total_abandoned").alias("calls")),
    )
    return summary.select(F.inline(rows), handled.alias("_handled"), "total_incoming").select(
        "outcome",
        "calls",
        F.try_divide(F.col("calls").cast("double") * 100.0, F.col("_handled").cast("double")).alias("share_pct"),
        "total_incoming",
    )


def header_totals(summary: DataFrame) -> DataFrame:
    return summary.select(
        "intervals",
        "total_incoming",
        thousands_text(F.col("intervals")).alias("intervals_text"),
        thousands_text(F.col("total_incoming")).alias("incoming_text"),
    )


def kpi_cards(summary: DataFrame) -> DataFrame:
    """Five display cards; counts in the notes carry thousands separators."""
    notes = {
        "abandon_rate": F.concat(thousands_text(F.col("total_abandoned")), F.lit(" calls lost")),
        "response_rate": F.concat(thousands_text(F.col("total_answered")), F.lit(" calls answered")),
        "asa": F.lit("average speed of answer"),
        "aht": F.lit("average handle time (talk + answer)"),
        "service_level": F.lit("mean share answered within 20 s"),
    }
    cards = F.array(
        *[
            F.struct(
                F.lit(no).alias("card_no"),
                F.lit(metric).alias("metric"),
                fixed_text(F.col(col), digits, suffix).alias("value_text"),
                notes[metric].alias("note_text"),
            )
            for no, (metric, col, digits, suffix) in enumerate(KPI_CARDS, start=1)
        ]
    )
    return summary.select(F.inline(cards))


# ---- band-based ----------------------------------------------------------------------------


def band_severity(segments: DataFrame) -> DataFrame:
    return segments.select("wait_band", "abandon_rate_avg", severity(F.col("abandon_rate_avg")).alias("severity"))


def _positioned(df: DataFrame, rank_col: str, label_col: str, out: str) -> DataFrame:
    # At most a handful of band rows: a single-partition window is the right plan here.
    w = Window.partitionBy(F.lit(1)).orderBy(F.asc_nulls_last(rank_col), F.asc(label_col))
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def band_table(segments: DataFrame, scale: DataFrame) -> DataFrame:
    """Display table of the bands, ranked by the scale table (unknown labels last)."""
    ranked = rank_lookup(segments.drop("band_rank"), "wait_band", scale)
    return _positioned(ranked, "band_rank", "wait_band", "pos").select(
        "pos",
        F.col("wait_band").alias("band"),
        "band_rank",
        F.col("intervals").alias("days"),
        F.col("abandon_rate_avg").alias("abandon_pct"),
        F.col("asa_avg_sec").alias("asa_s"),
        F.col("aht_avg_sec").alias("aht_s"),
        F.col("service_level_avg").alias("service_level_pct"),
        F.col("total_incoming").alias("calls"),
        F.col("total_abandoned").alias("abandoned"),
    )


def band_order(segments: DataFrame, scale: DataFrame) -> DataFrame:
    ranked = rank_lookup(segments.drop("band_rank"), "wait_band", scale)
    return _positioned(ranked, "band_rank", "wait_band", "position").select(
        "wait_band", "band_rank", "position", "intervals", "abandon_rate_avg"
    )


def last_band(segments: DataFrame) -> DataFrame:
    """The band of highest rank present (the last in scale order, not the worst rate)."""
    return (
        segments.withColumn("band_rank", band_rank(F.col("wait_band")))
        .orderBy(F.desc_nulls_last("band_rank"))
        .limit(1)
        .select("wait_band", "band_rank", "abandon_rate_avg", "intervals")
    )


def finding_columns() -> list[Column]:
    """The key finding from ``last_band``, ``last_band_rate`` and ``wait_abandon_corr``."""
    rate = F.col("last_band_rate")
    text = F.when(rate.isNull(), F.lit(EM_DASH)).otherwise(
        F.concat(F.regexp_replace(F.format_number(rate, 1), ",", ""), F.lit("%"))
    )
    return [F.col("last_band"), rate, text.alias("last_band_rate_text"), F.col("wait_abandon_corr")]


def key_finding(segments: DataFrame, summary: DataFrame) -> DataFrame:
    """Last band's mean abandonment next to the overall wait-abandonment correlation."""
    last = last_band(segments).select(F.col("wait_band").alias("last_band"), F.col("abandon_rate_avg").alias("last_band_rate"))
    return last.crossJoin(F.broadcast(summary.select("wait_abandon_corr"))).select(*finding_columns())


def band_share(detail: DataFrame, scale: DataFrame, key: str | Sequence[str] = "center") -> DataFrame:
    """Share of each ``key``'s rows per wait band; the window runs on aggregated rows only.

    ``key`` is one column or several (such as centre and queue). The count is partially
    aggregated before its shuffle; the window's own exchange then moves only the counted
    rows (one per key and band), so a hot key adds five rows to it, not its records.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = detail.groupBy(*keys, "wait_band").agg(F.count(F.lit(1)).alias("intervals"))
    total = F.sum("intervals").over(Window.partitionBy(*keys))
    shared = counts.withColumn("share_pct", ratio_half_up(F.col("intervals"), total, 2, scale=100))
    return rank_lookup(shared, "wait_band", scale).select(*keys, "wait_band", "band_rank", "intervals", "share_pct")


def wait_quantiles(detail: DataFrame, keys: Sequence[str] = ("center",)) -> DataFrame:
    """p50, p90 and p99 of waiting seconds per group: the smallest wait whose rank reaches the level.

    Records are first counted per wait, so that only the few distinct waits of a group are sorted.
    """
    waits = detail.where(F.col("waiting_time_sec").isNotNull()).groupBy(*keys, "waiting_time_sec").agg(F.count("*").alias("here"))
    group = Window.partitionBy(*keys)
    ranked = waits.withColumns({"n": F.sum("here").over(group), "rank": F.sum("here").over(group.orderBy("waiting_time_sec"))})
    level = lambda p: F.min(F.when(F.col("rank") * 100 >= F.col("n") * p, F.col("waiting_time_sec"))).alias(f"p{p}")
    return ranked.groupBy(*keys, "n").agg(level(50), level(90), level(99))
