"""Small interval tables built inside tests."""

from pyspark.sql import SparkSession

RAW_SCHEMA = (
    "center string, queue string, export_file string, received_at timestamp_ntz, index_no string, "
    "incoming_calls string, answered_calls string, answer_rate string, abandoned_calls string, "
    "answer_speed_avg string, talk_duration_avg string, waiting_time_avg string, service_level_20s string"
)


def hms(sec):
    if sec is None:
        return None
    if sec < 0:
        # A leading '-0' hour loses its sign, so a negative wait is written in the seconds part.
        return f"0:00:{sec}"
    return f"{sec // 3600}:{sec // 60 % 60:02d}:{sec % 60:02d}"


def raw_rows(spark: SparkSession, rows, center="cc-t", queue="q", export_file="f.csv", received_at=None):
    """Raw records from (index, incoming, answered, abandoned, answer_s, talk_s, wait_s, level) tuples."""
    from datetime import datetime

    ts = received_at or datetime(2025, 1, 1)
    data = []
    for i, inc, ans, ab, asa, talk, wait, level in rows:
        s = lambda v: None if v is None else str(v)
        data.append(
            (center, queue, export_file, ts, s(i), s(inc), s(ans), None, s(ab), hms(asa), hms(talk), hms(wait), level)
        )
    return spark.createDataFrame(data, RAW_SCHEMA)


# The ten edge rows of the rate and band rules: (abandoned, incoming, wait seconds).
EDGE_ROWS = [
    (10, 100, 30),
    (1, 0, 31),
    (0, 0, 60),
    (None, 5, 61),
    (1, 3, 120),
    (2, 3, 121),
    (1, 8, 300),
    (1, 32, 301),
    (5, 4, None),
    (0, 7, -1),
]


def edge_raw(spark: SparkSession):
    rows = [(i + 1, inc, None, ab, None, None, w, None) for i, (ab, inc, w) in enumerate(EDGE_ROWS)]
    return raw_rows(spark, rows)
