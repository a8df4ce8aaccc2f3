"""Data-quality operators over raw interval records: bad cells, quarantine, repeated lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.parsing import hms_to_seconds, is_blank, percent_to_double, to_int
from tallyline.sources.tables import ORIGIN_COLUMNS, RAW_TEXT_COLUMNS, deal_out

# Which parser types each raw column.
PARSER_OF = {
    "index_no": to_int,
    "incoming_calls": to_int,
    "answered_calls": to_int,
    "abandoned_calls": to_int,
    "answer_speed_avg": hms_to_seconds,
    "talk_duration_avg": hms_to_seconds,
    "waiting_time_avg": hms_to_seconds,
    "answer_rate": percent_to_double,
    "service_level_20s": percent_to_double,
}


def is_bad(raw_col: str) -> Column:
    """A cell is bad when it is not empty (NULL or only blanks) yet types to NULL."""
    # Few cells type to NULL, so few are searched for blanks.
    return PARSER_OF[raw_col](raw_col).isNull() & ~is_blank(raw_col)


def unparsable_cells(raw: DataFrame) -> DataFrame:
    """Per raw column: empty, bad and good cell counts, in one pass over the records."""
    parts = []
    for c in RAW_TEXT_COLUMNS:
        parts += [
            F.count_if(is_blank(c)).alias(f"{c}__empty"),
            F.count_if(is_bad(c)).alias(f"{c}__bad"),
        ]
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *parts)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__empty").alias("empty_cells"),
                F.col(f"{c}__bad").alias("bad_cells"),
                (F.col("_rows") - F.col(f"{c}__empty") - F.col(f"{c}__bad")).alias("good_cells"),
            )
            for c in RAW_TEXT_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))


def bad_columns(columns: tuple[str, ...] = RAW_TEXT_COLUMNS) -> Column:
    """Sorted names of the bad cells of a row (empty array when the row is clean)."""
    return F.array_compact(F.array(*[F.when(is_bad(c), F.lit(c)) for c in sorted(columns)]))


def quarantined(raw: DataFrame) -> DataFrame:
    """Rows holding at least one bad cell, with the raw index and the bad column names."""
    return (
        raw.select(*ORIGIN_COLUMNS, "index_no", bad_columns().alias("bad_columns"))
        .where(F.size("bad_columns") > 0)
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """Rows without a bad cell (empty cells allowed), still as raw text."""
    clean = None
    for c in RAW_TEXT_COLUMNS:
        ok = ~is_bad(c)
        clean = ok if clean is None else clean & ok
    return raw.where(clean)


def distinct_intervals(raw: DataFrame) -> DataFrame:
    """One row per distinct raw record (all thirteen columns, NULL equal to NULL) with its copies.

    Records are dealt out first, as a task that counts all it reads would hold nearly every record in memory.
    """
    keys = [*ORIGIN_COLUMNS, *RAW_TEXT_COLUMNS]
    return deal_out(raw, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
