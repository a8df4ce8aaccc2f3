"""Typed detail: one row per raw interval record with parsed cells, KPIs and wait band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.parsing import hms_to_seconds, percent_to_double, to_int
from tallyline.functions.rounding import ratio_half_up
from tallyline.operators.bands import wait_band

# Raw column -> typed column, per kind of text.
COUNT_COLUMNS = {
    "index_no": "interval_no",
    "incoming_calls": "incoming",
    "answered_calls": "answered",
    "abandoned_calls": "abandoned",
}
DURATION_COLUMNS = {
    "answer_speed_avg": "answer_speed_sec",
    "talk_duration_avg": "talk_duration_sec",
    "waiting_time_avg": "waiting_time_sec",
}
PERCENT_COLUMNS = {
    "answer_rate": "answer_rate_pct",
    "service_level_20s": "service_level_pct",
}

DETAIL_KPI_COLUMNS = (
    "interval_no",
    "incoming",
    "answered",
    "abandoned",
    "answer_speed_sec",
    "talk_duration_sec",
    "waiting_time_sec",
    "answer_rate_pct",
    "service_level_pct",
    "abandon_rate_pct",
    "response_rate_pct",
    "asa_sec",
    "aht_sec",
    "wait_band",
)


def typed_cells(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the nine text cells; ``keep`` names columns carried through unchanged."""
    parsed = (
        [F.col(c) for c in keep]
        + [to_int(src).alias(dst) for src, dst in COUNT_COLUMNS.items()]
        + [hms_to_seconds(src).alias(dst) for src, dst in DURATION_COLUMNS.items()]
        + [percent_to_double(src).alias(dst) for src, dst in PERCENT_COLUMNS.items()]
    )
    return raw.select(*parsed)


def add_kpis(typed: DataFrame) -> DataFrame:
    """Per-row KPIs from typed cells.

    Rates are abandoned (answered) x 100 / incoming rounded half up to 2 decimals, NULL for
    zero incoming; handle time is talk duration plus answer speed; the band comes from the
    mean waiting time.
    """
    return typed.withColumns(
        {
            "abandon_rate_pct": ratio_half_up(F.col("abandoned"), F.col("incoming"), 2, scale=100, wide=False),
            "response_rate_pct": ratio_half_up(F.col("answered"), F.col("incoming"), 2, scale=100, wide=False),
            "asa_sec": F.col("answer_speed_sec"),
            "aht_sec": (F.col("talk_duration_sec").cast("long") + F.col("answer_speed_sec")).try_cast("int"),
            "wait_band": wait_band(F.col("waiting_time_sec")),
        }
    )


def build_detail(raw: DataFrame, keep: tuple[str, ...] = ("center", "queue", "export_file", "received_at")) -> DataFrame:
    """Typed detail table: ``keep`` columns, then the typed cells and KPIs.

    A single narrow projection over the scan: column pruning and filters above it still
    reach the Parquet reader, and no row is ever dropped.
    """
    return add_kpis(typed_cells(raw, keep)).select(*keep, *DETAIL_KPI_COLUMNS)
