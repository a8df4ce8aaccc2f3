"""Reference SQL (DuckDB dialect) stating what the queries return, for tests.

Each constant is a complete query over views named like the input tables
(``call_intervals``, ``wait_bands``). The typing and rounding rules are written once as SQL
snippets and shared by every statement. Rounding of ratios is done with exact integer
arithmetic, as in the Spark code, so both engines agree to the last digit.
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"
COUNT_RE = rf"\A{WS}*([+-]?[0-9]+)(?:\.[0-9]*)?{WS}*\z"
NUMBER_RE = rf"\A{WS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WS}*\z"
BLANK_RE = rf"\A{WS}*\z"


def _count(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '{COUNT_RE}', 1) AS INTEGER)"


def _hms(x: str) -> str:
    parts = [f"CAST({_count(f'str_split({x}, {chr(39)}:{chr(39)})[{i}]')} AS BIGINT)" for i in (1, 2, 3)]
    return f"TRY_CAST({parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} AS INTEGER)"


def _pct(x: str) -> str:
    return f"TRY_CAST(regexp_extract(replace({x}, '%', ''), '{NUMBER_RE}', 1) AS DOUBLE)"


def _ratio(num: str, den: str, digits: int, scale: int = 1) -> str:
    """scale*num/den rounded half up (away from zero) to ``digits`` decimals, exactly."""
    unit = 10**digits
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    q = f"((abs({n}) * {2 * scale * unit} + abs({d})) // (abs({d}) * 2))"
    return f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {float(unit)} END)"


def _cents_mean(total: str, count: str, digits: int) -> str:
    return _ratio(f"({total}) * 100", f"({count}) * 100", digits)


def _round(x: str, digits: int) -> str:
    return f"CAST(ROUND(TRY_CAST({x} AS DECIMAL(18,6)), {digits}) AS DOUBLE)"


def _corr(x: str, y: str) -> str:
    sx = f"stddev_pop(CASE WHEN {y} IS NOT NULL THEN {x} END)"
    sy = f"stddev_pop(CASE WHEN {x} IS NOT NULL THEN {y} END)"
    return _round(f"covar_pop({x}, {y}) / nullif({sx} * {sy}, 0)", 3)


def _band(w: str) -> str:
    return (
        f"CASE WHEN {w} <= 30 THEN '0-30s' WHEN {w} <= 60 THEN '31-60s' WHEN {w} <= 120 THEN '61-120s' "
        f"WHEN {w} <= 300 THEN '121-300s' ELSE '>300s' END"
    )


def _band_rank(label: str) -> str:
    return (
        f"CAST(CASE {label} WHEN '0-30s' THEN 1 WHEN '31-60s' THEN 2 WHEN '61-120s' THEN 3 "
        f"WHEN '121-300s' THEN 4 WHEN '>300s' THEN 5 END AS INTEGER)"
    )


TYPED_SELECT = f"""
    {_count('index_no')} AS interval_no,
    {_count('incoming_calls')} AS incoming,
    {_count('answered_calls')} AS answered,
    {_count('abandoned_calls')} AS abandoned,
    {_hms('answer_speed_avg')} AS answer_speed_sec,
    {_hms('talk_duration_avg')} AS talk_duration_sec,
    {_hms('waiting_time_avg')} AS waiting_time_sec,
    {_pct('answer_rate')} AS answer_rate_pct,
    {_pct('service_level_20s')} AS service_level_pct"""

DETAIL_CTE = f"""typed AS (
  SELECT center, queue, export_file, received_at,{TYPED_SELECT}
  FROM call_intervals
), detail AS (
  SELECT *,
    {_ratio('abandoned', 'incoming', 2, 100)} AS abandon_rate_pct,
    {_ratio('answered', 'incoming', 2, 100)} AS response_rate_pct,
    answer_speed_sec AS asa_sec,
    TRY_CAST(CAST(talk_duration_sec AS BIGINT) + answer_speed_sec AS INTEGER) AS aht_sec,
    {_band('waiting_time_sec')} AS wait_band
  FROM typed
)"""

INTERVAL_DETAIL_SQL = f"WITH {DETAIL_CTE} SELECT * FROM detail"

PARSE_COUNTS_SQL = f"WITH {DETAIL_CTE} SELECT center, queue, export_file, received_at, interval_no, incoming, answered, abandoned FROM detail"

PARSE_DURATIONS_SQL = f"""WITH {DETAIL_CTE}
SELECT center, queue, export_file, received_at, answer_speed_sec, talk_duration_sec, waiting_time_sec FROM detail"""

PARSE_PERCENTS_SQL = f"WITH {DETAIL_CTE} SELECT center, queue, export_file, received_at, answer_rate_pct, service_level_pct FROM detail"

VOLUMES = """count(*) AS intervals,
    CAST(sum(incoming) AS BIGINT) AS total_incoming,
    CAST(sum(answered) AS BIGINT) AS total_answered,
    CAST(sum(abandoned) AS BIGINT) AS total_abandoned"""

SUMMARY_SELECT = f"""{VOLUMES},
    {_ratio('sum(abandoned)', 'sum(incoming)', 2, 100)} AS abandon_rate,
    {_ratio('sum(answered)', 'sum(incoming)', 2, 100)} AS response_rate,
    {_ratio('sum(asa_sec)', 'count(asa_sec)', 1)} AS asa_avg_sec,
    {_ratio('sum(aht_sec)', 'count(aht_sec)', 1)} AS aht_avg_sec,
    {_ratio('sum(waiting_time_sec)', 'count(waiting_time_sec)', 1)} AS wait_avg_sec,
    {_round('avg(service_level_pct)', 1)} AS service_level_avg,
    {_corr('waiting_time_sec', 'abandoned')} AS wait_abandon_corr"""

GLOBAL_SUMMARY_SQL = f"WITH {DETAIL_CTE} SELECT {SUMMARY_SELECT} FROM detail"

CALL_VOLUMES_SQL = f"WITH {DETAIL_CTE} SELECT {VOLUMES} FROM detail"

GLOBAL_RATES_SQL = f"""WITH {DETAIL_CTE}
SELECT {_ratio('sum(abandoned)', 'sum(incoming)', 2, 100)} AS abandon_rate,
       {_ratio('sum(answered)', 'sum(incoming)', 2, 100)} AS response_rate
FROM detail"""

TIME_MEANS_SQL = f"""WITH {DETAIL_CTE}
SELECT {_ratio('sum(asa_sec)', 'count(asa_sec)', 1)} AS asa_avg_sec,
       {_ratio('sum(aht_sec)', 'count(aht_sec)', 1)} AS aht_avg_sec,
       {_ratio('sum(waiting_time_sec)', 'count(waiting_time_sec)', 1)} AS wait_avg_sec
FROM detail"""

SERVICE_LEVEL_MEAN_SQL = f"WITH {DETAIL_CTE} SELECT {_round('avg(service_level_pct)', 1)} AS service_level_avg FROM detail"

WAIT_ABANDON_CORR_SQL = f"WITH {DETAIL_CTE} SELECT {_corr('waiting_time_sec', 'abandoned')} AS wait_abandon_corr FROM detail"

SUMMARY_BY_CENTER_SQL = f"WITH {DETAIL_CTE} SELECT center, {SUMMARY_SELECT} FROM detail GROUP BY center"

SUMMARY_BY_QUEUE_SQL = f"WITH {DETAIL_CTE} SELECT center, queue, {SUMMARY_SELECT} FROM detail GROUP BY center, queue"

SUMMARY_BY_EXPORT_FILE_SQL = f"WITH {DETAIL_CTE}, home AS (SELECT export_file, center FROM detail GROUP BY export_file, center QUALIFY row_number() OVER (PARTITION BY export_file ORDER BY count(*) DESC, center) = 1) SELECT export_file, any_value(home.center) AS center, {SUMMARY_SELECT} FROM detail JOIN home USING (export_file) GROUP BY export_file"

SEGMENT_SELECT = f"""wait_band,
    {_band_rank('wait_band')} AS band_rank,
    count(*) AS intervals,
    {_cents_mean('sum(CAST(abandon_rate_pct AS DECIMAL(20,2)))', 'count(abandon_rate_pct)', 2)} AS abandon_rate_avg,
    {_ratio('sum(asa_sec)', 'count(asa_sec)', 1)} AS asa_avg_sec,
    {_ratio('sum(aht_sec)', 'count(aht_sec)', 1)} AS aht_avg_sec,
    {_round('avg(service_level_pct)', 1)} AS service_level_avg,
    CAST(sum(incoming) AS BIGINT) AS total_incoming,
    CAST(sum(abandoned) AS BIGINT) AS total_abandoned"""

SEGMENTS_CTE = f"{DETAIL_CTE}, segments AS (SELECT {SEGMENT_SELECT} FROM detail GROUP BY wait_band)"
SUMMARY_CTE = f"summary AS (SELECT {SUMMARY_SELECT} FROM detail)"

BAND_SEGMENTS_SQL = f"WITH {SEGMENTS_CTE} SELECT * FROM segments"

SEGMENTS_BY_CENTER_SQL = f"WITH {DETAIL_CTE} SELECT center, {SEGMENT_SELECT} FROM detail GROUP BY center, wait_band"

SEGMENTS_BY_QUEUE_SQL = f"WITH {DETAIL_CTE} SELECT center, queue, {SEGMENT_SELECT} FROM detail GROUP BY center, queue, wait_band"

COUNT_CONSISTENCY_SQL = f"""WITH {DETAIL_CTE}, flagged AS (
  SELECT center, incoming, (incoming IS NOT NULL AND answered IS NOT NULL AND abandoned IS NOT NULL) AS ok,
         CAST(answered AS BIGINT) + abandoned AS handled
  FROM detail)
SELECT center, count(*) AS intervals,
       count(*) FILTER (WHERE ok) AS checked,
       count(*) FILTER (WHERE ok AND handled <> incoming) AS mismatched,
       count(*) FILTER (WHERE ok AND handled > incoming) AS exceeding,
       count(*) FILTER (WHERE incoming = 0) AS zero_incoming
FROM flagged GROUP BY center"""

WAIT_BAND_LOOKUP_SQL = f"""WITH {DETAIL_CTE}
SELECT d.center, d.export_file, d.interval_no, d.waiting_time_sec,
       CAST(b.band_rank AS INTEGER) AS band_rank, b.band_label
FROM detail d LEFT JOIN wait_bands b ON b.band_label = d.wait_band"""

WAIT_BAND_EDGES_SQL = f"""WITH {DETAIL_CTE}
SELECT waiting_time_sec, wait_band, {_band_rank('wait_band')} AS band_rank, count(*) AS rows
FROM detail GROUP BY waiting_time_sec, wait_band"""

BAND_SHARE_BY_CENTER_SQL = f"""WITH {DETAIL_CTE}, c AS (
  SELECT center, wait_band, count(*) AS intervals FROM detail GROUP BY center, wait_band)
SELECT center, wait_band, {_band_rank('wait_band')} AS band_rank, intervals,
       {_ratio('intervals', 'sum(intervals) OVER (PARTITION BY center)', 2, 100)} AS share_pct
FROM c"""

BAND_SHARE_BY_QUEUE_SQL = f"""WITH {DETAIL_CTE}, c AS (
  SELECT center, queue, wait_band, count(*) AS intervals FROM detail GROUP BY center, queue, wait_band)
SELECT center, queue, wait_band, {_band_rank('wait_band')} AS band_rank, intervals,
       {_ratio('intervals', 'sum(intervals) OVER (PARTITION BY center, queue)', 2, 100)} AS share_pct
FROM c"""

SERVICE_LEVEL_BY_BAND_MONTH_SQL = f"""WITH {DETAIL_CTE}
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, wait_band, {_band_rank('wait_band')} AS band_rank,
       count(*) AS intervals, {_round('avg(service_level_pct)', 1)} AS service_level_avg,
       {_cents_mean('sum(CAST(abandon_rate_pct AS DECIMAL(20,2)))', 'count(abandon_rate_pct)', 2)} AS abandon_rate_avg
FROM detail GROUP BY 1, 2"""

ABANDON_TREND_BY_MONTH_SQL = f"""WITH {DETAIL_CTE}, monthly AS (
  SELECT center, CAST(date_trunc('month', received_at) AS DATE) AS month,
         sum(abandoned) AS a, sum(incoming) AS i
  FROM detail GROUP BY 1, 2),
points AS (
  SELECT center, month, CASE WHEN i <> 0 THEN CAST(a AS DOUBLE) * 100.0 / CAST(i AS DOUBLE) END AS rate,
         CAST(year(month) * 12 + month(month) AS DOUBLE) AS t
  FROM monthly)
SELECT center, count(rate) AS months,
       min(CASE WHEN rate IS NOT NULL THEN month END) AS first_month,
       max(CASE WHEN rate IS NOT NULL THEN month END) AS last_month,
       {_round('regr_slope(rate, t)', 4)} AS slope_pct_per_month
FROM points GROUP BY center"""

SUMMARY_BY_MONTH_SQL = f"""WITH {DETAIL_CTE}
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, {VOLUMES},
       {_ratio('sum(abandoned)', 'sum(incoming)', 2, 100)} AS abandon_rate,
       {_ratio('sum(answered)', 'sum(incoming)', 2, 100)} AS response_rate,
       {_ratio('sum(waiting_time_sec)', 'count(waiting_time_sec)', 1)} AS wait_avg_sec
FROM detail GROUP BY 1"""

SUMMARY_ROLLUP_SQL = f"""WITH {DETAIL_CTE}
SELECT CASE grouping(center, queue) WHEN 0 THEN 'queue' WHEN 1 THEN 'center' ELSE 'all' END AS level,
       center, queue, count(*) AS intervals,
       CAST(sum(incoming) AS BIGINT) AS total_incoming, CAST(sum(abandoned) AS BIGINT) AS total_abandoned,
       {_ratio('sum(abandoned)', 'sum(incoming)', 2, 100)} AS abandon_rate
FROM detail GROUP BY ROLLUP (center, queue)"""

TREND_SELECT = """regr_slope(abandoned, waiting_time_sec) AS slope,
       regr_intercept(abandoned, waiting_time_sec) AS intercept,
       min(CASE WHEN abandoned IS NOT NULL THEN waiting_time_sec END) AS x_min,
       max(CASE WHEN abandoned IS NOT NULL THEN waiting_time_sec END) AS x_max,
       count(*) FILTER (WHERE abandoned IS NOT NULL AND waiting_time_sec IS NOT NULL) AS pairs"""

TREND_LINE_SQL = f"WITH {DETAIL_CTE} SELECT {TREND_SELECT} FROM detail"

TREND_BY_CENTER_SQL = f"WITH {DETAIL_CTE} SELECT center, {TREND_SELECT} FROM detail GROUP BY center HAVING pairs > 0"

TREND_POINTS_SQL = f"""WITH {DETAIL_CTE}, line AS (SELECT {TREND_SELECT} FROM detail)
SELECT 'start' AS point, CAST(x_min AS DOUBLE) AS x, slope * x_min + intercept AS y FROM line WHERE slope IS NOT NULL
UNION ALL
SELECT 'end', CAST(x_max AS DOUBLE), slope * x_max + intercept FROM line WHERE slope IS NOT NULL"""

WAIT_ABANDON_POINTS_SQL = f"""WITH {DETAIL_CTE}
SELECT waiting_time_sec AS wait_sec, abandoned, count(*) AS points FROM detail
WHERE waiting_time_sec IS NOT NULL AND abandoned IS NOT NULL GROUP BY 1, 2"""

TOP_ORDER = "abandoned DESC NULLS LAST, interval_no ASC NULLS LAST, export_file ASC, center ASC, answered DESC NULLS LAST"
TOP_CTE = f"""{DETAIL_CTE}, top AS (
  SELECT CAST(row_number() OVER (ORDER BY {TOP_ORDER}) AS INTEGER) AS rank,
         center, export_file, interval_no, answered, abandoned
  FROM detail ORDER BY {TOP_ORDER} LIMIT 10)"""

TOP_ABANDONED_SQL = f"WITH {TOP_CTE} SELECT * FROM top"

TOP_ABANDONED_PARTS_SQL = f"""WITH {TOP_CTE}
SELECT rank, CAST((SELECT count(*) FROM top) + 1 - rank AS INTEGER) AS display_pos, interval_no,
       'answered' AS series, answered AS calls FROM top
UNION ALL
SELECT rank, CAST((SELECT count(*) FROM top) + 1 - rank AS INTEGER), interval_no, 'abandoned', abandoned FROM top"""

TOP_ABANDONED_BY_CENTER_SQL = f"""WITH {DETAIL_CTE}, ranked AS (
  SELECT center, CAST(row_number() OVER (PARTITION BY center ORDER BY abandoned DESC NULLS LAST,
         interval_no ASC NULLS LAST, export_file ASC, answered DESC NULLS LAST) AS INTEGER) AS rank,
         export_file, interval_no, answered, abandoned
  FROM detail)
SELECT * FROM ranked WHERE rank <= 10"""

VOLUME_SERIES_SQL = f"""WITH {DETAIL_CTE}
SELECT center, export_file, interval_no, 'answered' AS series, answered AS calls FROM detail
UNION ALL
SELECT center, export_file, interval_no, 'abandoned', abandoned FROM detail"""

VOLUME_STACKED_SQL = f"""WITH {DETAIL_CTE}
SELECT center, export_file, interval_no, answered AS answered_top,
       TRY_CAST(CAST(answered AS BIGINT) + abandoned AS INTEGER) AS total_top
FROM detail"""

OUTCOME_SHARE_SQL = f"""WITH {DETAIL_CTE}, {SUMMARY_CTE}
SELECT 'answered' AS outcome, total_answered AS calls,
       CAST(total_answered AS DOUBLE) * 100 / nullif(CAST(total_answered + total_abandoned AS DOUBLE), 0) AS share_pct,
       total_incoming FROM summary
UNION ALL
SELECT 'abandoned', total_abandoned,
       CAST(total_abandoned AS DOUBLE) * 100 / nullif(CAST(total_answered + total_abandoned AS DOUBLE), 0),
       total_incoming FROM summary"""


def _fixed(x: str, digits: int, suffix: str) -> str:
    return f"coalesce(CAST(CAST({x} AS DECIMAL(38,{digits})) AS VARCHAR) || '{suffix}', '—')"


def _thousands(x: str) -> str:
    return f"coalesce(format('{{:,}}', {x}), '—')"


HEADER_TOTALS_SQL = f"""WITH {DETAIL_CTE}, {SUMMARY_CTE}
SELECT intervals, total_incoming, {_thousands('intervals')} AS intervals_text,
       {_thousands('total_incoming')} AS incoming_text
FROM summary"""

KPI_CARDS_SQL = f"""WITH {DETAIL_CTE}, {SUMMARY_CTE}
SELECT 1 AS card_no, 'abandon_rate' AS metric, {_fixed('abandon_rate', 2, '%')} AS value_text,
       {_thousands('total_abandoned')} || ' calls lost' AS note_text FROM summary
UNION ALL SELECT 2, 'response_rate', {_fixed('response_rate', 2, '%')},
       {_thousands('total_answered')} || ' calls answered' FROM summary
UNION ALL SELECT 3, 'asa', {_fixed('asa_avg_sec', 1, 's')}, 'average speed of answer' FROM summary
UNION ALL SELECT 4, 'aht', {_fixed('aht_avg_sec', 1, 's')}, 'average handle time (talk + answer)' FROM summary
UNION ALL SELECT 5, 'service_level', {_fixed('service_level_avg', 1, '%')}, 'mean share answered within 20 s' FROM summary"""

BAND_SEVERITY_SQL = f"""WITH {SEGMENTS_CTE}
SELECT wait_band, abandon_rate_avg,
       CASE WHEN abandon_rate_avg < 3 THEN 'good' WHEN abandon_rate_avg < 10 THEN 'warning' ELSE 'bad' END AS severity
FROM segments"""

BAND_TABLE_SQL = f"""WITH {SEGMENTS_CTE}, ranked AS (
  SELECT s.*, CAST(b.band_rank AS INTEGER) AS scale_rank
  FROM segments s LEFT JOIN wait_bands b ON b.band_label = s.wait_band)
SELECT CAST(row_number() OVER (ORDER BY scale_rank ASC NULLS LAST, wait_band) AS INTEGER) AS pos,
       wait_band AS band, scale_rank AS band_rank, intervals AS days, abandon_rate_avg AS abandon_pct,
       asa_avg_sec AS asa_s, aht_avg_sec AS aht_s, service_level_avg AS service_level_pct,
       total_incoming AS calls, total_abandoned AS abandoned
FROM ranked"""

BAND_ORDER_SQL = f"""WITH {SEGMENTS_CTE}, ranked AS (
  SELECT s.*, CAST(b.band_rank AS INTEGER) AS scale_rank
  FROM segments s LEFT JOIN wait_bands b ON b.band_label = s.wait_band)
SELECT wait_band, scale_rank AS band_rank,
       CAST(row_number() OVER (ORDER BY scale_rank ASC NULLS LAST, wait_band) AS INTEGER) AS position,
       intervals, abandon_rate_avg
FROM ranked"""

LAST_BAND_SQL = f"""WITH {SEGMENTS_CTE}
SELECT wait_band, band_rank, abandon_rate_avg, intervals FROM segments ORDER BY band_rank DESC NULLS LAST LIMIT 1"""

KEY_FINDING_SQL = f"""WITH {SEGMENTS_CTE}, {SUMMARY_CTE},
last AS (SELECT * FROM segments ORDER BY band_rank DESC NULLS LAST LIMIT 1)
SELECT last.wait_band AS last_band, last.abandon_rate_avg AS last_band_rate,
       coalesce(printf('%.1f', last.abandon_rate_avg) || '%', '—') AS last_band_rate_text,
       summary.wait_abandon_corr
FROM last CROSS JOIN summary"""

UNDER_TWO_MIN_RATE_SQL = f"""WITH {SEGMENTS_CTE},
last AS (SELECT * FROM segments ORDER BY band_rank DESC NULLS LAST LIMIT 1),
short AS (
  SELECT {_cents_mean('sum(CAST(abandon_rate_pct AS DECIMAL(20,2))) FILTER (WHERE waiting_time_sec <= 120)',
                      'count(abandon_rate_pct) FILTER (WHERE waiting_time_sec <= 120)', 2)} AS under_two_min_rate,
         count(*) FILTER (WHERE waiting_time_sec <= 120) AS under_two_min_rows
  FROM detail)
SELECT short.*, last.wait_band AS last_band, last.abandon_rate_avg AS last_band_rate
FROM short LEFT JOIN last ON true"""

ASSEMBLE_ROW_SQL = GLOBAL_SUMMARY_SQL
BATCH_RUN_OUTPUTS_SQL = BAND_SEGMENTS_SQL
INTERVAL_DETAIL_STREAM_SQL = INTERVAL_DETAIL_SQL
INCREMENTAL_DETAIL_LOAD_SQL = INTERVAL_DETAIL_SQL
GLOBAL_SUMMARY_STREAM_SQL = GLOBAL_SUMMARY_SQL
BAND_SEGMENTS_STREAM_SQL = BAND_SEGMENTS_SQL

RAW_COLUMNS = (
    "center, queue, export_file, received_at, index_no, incoming_calls, answered_calls, answer_rate, "
    "abandoned_calls, answer_speed_avg, talk_duration_avg, waiting_time_avg, service_level_20s"
)

INTERVAL_CSV_ROUNDTRIP_SQL = f"SELECT {RAW_COLUMNS} FROM call_intervals"

DISTINCT_INTERVALS_SQL = f"SELECT {RAW_COLUMNS}, count(*) AS copies FROM call_intervals GROUP BY ALL"

COLUMN_KINDS = (
    ("index_no", "count"),
    ("incoming_calls", "count"),
    ("answered_calls", "count"),
    ("abandoned_calls", "count"),
    ("answer_speed_avg", "duration"),
    ("talk_duration_avg", "duration"),
    ("waiting_time_avg", "duration"),
    ("answer_rate", "percent"),
    ("service_level_20s", "percent"),
)

BASE_FILE = "regexp_replace(export_file, '_resent(\\.csv)\\z', '\\1')"

REDELIVERED_FILES_SQL = f"""WITH files AS (
  SELECT export_file, {BASE_FILE} AS base_file, max(received_at) AS received_at, count(*) AS lines
  FROM call_intervals GROUP BY export_file)
SELECT base_file, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, CAST(sum(lines) AS BIGINT) AS lines
FROM files GROUP BY base_file HAVING count(*) >= 2"""

LATEST_DELIVERY_DETAIL_SQL = f"""WITH {DETAIL_CTE}, files AS (
  SELECT export_file, {BASE_FILE} AS base_file, max(received_at) AS received_at FROM call_intervals GROUP BY export_file),
winners AS (
  SELECT export_file FROM (
    SELECT export_file, row_number() OVER (PARTITION BY base_file ORDER BY received_at DESC, export_file DESC) AS r
    FROM files) WHERE r = 1)
SELECT center, queue, export_file, received_at, {BASE_FILE} AS base_file, interval_no, incoming, answered, abandoned,
       answer_speed_sec, talk_duration_sec, waiting_time_sec, answer_rate_pct, service_level_pct,
       abandon_rate_pct, response_rate_pct, asa_sec, aht_sec, wait_band
FROM detail WHERE export_file IN (SELECT export_file FROM winners)"""

LATEST_DELIVERY_STREAM_SQL = LATEST_DELIVERY_DETAIL_SQL

LATEST_FILES = f"""SELECT arg_max(export_file, (received_at, export_file)) AS export_file FROM (
    SELECT export_file, {BASE_FILE} AS base_file, max(received_at) AS received_at FROM call_intervals GROUP BY export_file)
  GROUP BY base_file"""

DETAIL_COMPACTION_SQL = f"""WITH files AS (
  SELECT export_file, {BASE_FILE} AS base_file, max(received_at) AS received_at, count(*) AS lines FROM call_intervals GROUP BY export_file)
SELECT base_file, arg_max(export_file, (received_at, export_file)) AS export_file,
  arg_max(lines, (received_at, export_file)) AS stored_rows, CAST(sum(lines) - stored_rows AS BIGINT) AS dropped_rows
FROM files GROUP BY base_file"""

# For every month, the latest delivery that was there at its end.
KPI_HISTORY_SQL = f"""WITH {DETAIL_CTE}, files AS (
  SELECT export_file, {BASE_FILE} AS base_file, max(received_at) AS received_at, CAST(date_trunc('month', max(received_at)) AS DATE) AS month
  FROM call_intervals GROUP BY export_file),
months AS (
  SELECT month, count(*) FILTER (WHERE month = first) AS new_files, count(*) FILTER (WHERE month > first) AS replaced_files
  FROM (SELECT DISTINCT base_file, month, min(month) OVER (PARTITION BY base_file) AS first FROM files) GROUP BY month),
standing AS (
  SELECT m.month, arg_max(export_file, (received_at, export_file)) AS export_file
  FROM months m JOIN files f ON f.month <= m.month GROUP BY m.month, base_file)
SELECT month, any_value(new_files) AS new_files, any_value(replaced_files) AS replaced_files, {SUMMARY_SELECT}
FROM standing JOIN months USING (month) JOIN detail USING (export_file) GROUP BY month"""

CURRENT_DETAIL_CTE = f"kept AS (SELECT DISTINCT * FROM call_intervals WHERE export_file IN ({LATEST_FILES})), {DETAIL_CTE}".replace(
    "FROM call_intervals\n), detail", "FROM kept\n), detail"
)

CURRENT_KPI_BATCH_SQL = f"""WITH {CURRENT_DETAIL_CTE}, every AS (
  SELECT count(*) AS input_rows, count(*) FILTER (WHERE export_file NOT IN ({LATEST_FILES})) AS superseded_rows FROM call_intervals),
summary AS (SELECT {SUMMARY_SELECT} FROM detail)
SELECT input_rows, superseded_rows, input_rows - superseded_rows - intervals AS repeated_rows, summary.* FROM every, summary"""

HANDLE_WORKLOAD_SQL = f"""WITH {CURRENT_DETAIL_CTE}
SELECT center, queue,
  CAST(coalesce(sum(answered) FILTER (WHERE aht_sec IS NOT NULL), 0) AS BIGINT) AS timed_calls,
  CAST(coalesce(sum(answered) FILTER (WHERE aht_sec IS NULL), 0) AS BIGINT) AS untimed_calls,
  sum(CAST(answered AS BIGINT) * aht_sec) / 3600.0 AS handle_hours,
  max(CAST(answered AS BIGINT) * aht_sec) / 3600.0 AS peak_hours,
  sum(CAST(answered AS BIGINT) * aht_sec) / nullif(sum(answered) FILTER (WHERE aht_sec IS NOT NULL), 0) AS call_aht_sec
FROM detail GROUP BY center, queue"""

# Every copy of a line is numbered, so that the multisets of lines can be compared as sets.
DELIVERY_CHANGES_SQL = f"""WITH files AS (
  SELECT export_file, {BASE_FILE} AS base_file, max(received_at) AS received_at FROM call_intervals GROUP BY export_file),
pairs AS (
  SELECT base_file, export_file, lag(export_file) OVER (PARTITION BY base_file ORDER BY received_at, export_file) AS previous_file FROM files),
lines AS (
  SELECT export_file, {_count('incoming_calls')} AS incoming, row({', '.join(c for c, _ in COLUMN_KINDS)}) AS line,
         row_number() OVER (PARTITION BY export_file, line) AS copy
  FROM call_intervals),
newer AS (SELECT p.*, line, copy, incoming FROM pairs p JOIN lines USING (export_file) WHERE previous_file IS NOT NULL),
older AS (SELECT p.*, line, copy, incoming FROM pairs p JOIN lines l ON l.export_file = p.previous_file)
SELECT coalesce(n.base_file, o.base_file) AS base_file, coalesce(n.export_file, o.export_file) AS export_file,
  coalesce(n.previous_file, o.previous_file) AS previous_file,
  count(*) FILTER (WHERE n.copy IS NOT NULL AND o.copy IS NOT NULL) AS unchanged,
  count(*) FILTER (WHERE o.copy IS NULL) AS added, count(*) FILTER (WHERE n.copy IS NULL) AS removed,
  CAST(sum(coalesce(n.incoming, 0)) - sum(coalesce(o.incoming, 0)) AS BIGINT) AS incoming_change
FROM newer n FULL JOIN older o ON n.export_file = o.export_file AND n.line IS NOT DISTINCT FROM o.line AND n.copy = o.copy
GROUP BY ALL"""

ROLLING_WEEK_RATES_SQL = f"""WITH kept AS (SELECT DISTINCT * FROM call_intervals), {DETAIL_CTE},
days AS (
  SELECT export_file, interval_no, sum(incoming) AS i, sum(abandoned) AS a FROM detail WHERE interval_no IS NOT NULL GROUP BY ALL),
weeks AS (
  SELECT d.export_file, d.interval_no, CAST(count(*) AS INTEGER) AS days, CAST(sum(w.i) AS BIGINT) AS incoming, CAST(sum(w.a) AS BIGINT) AS abandoned
  FROM days d JOIN days w ON w.export_file = d.export_file AND CAST(d.interval_no AS BIGINT) - w.interval_no BETWEEN 0 AND 6
  GROUP BY ALL),
rated AS (SELECT *, {_ratio('abandoned', 'incoming', 2, 100)} AS abandon_rate FROM weeks)
SELECT r.*, round(r.abandon_rate - b.abandon_rate, 2) AS rate_change
FROM rated r LEFT JOIN rated b ON b.export_file = r.export_file AND b.interval_no = CAST(r.interval_no AS BIGINT) - 7""".replace(
    "FROM call_intervals\n), detail", "FROM kept\n), detail"
)

# All cuts are tried one by one.
COLLAPSE_POINT_SQL = f"""WITH {DETAIL_CTE},
used AS (SELECT waiting_time_sec AS w, abandon_rate_pct AS r FROM detail WHERE w IS NOT NULL AND r IS NOT NULL),
waits AS (SELECT w, count(*) AS n, sum(r) AS s FROM used GROUP BY w),
cuts AS (
  SELECT c.w, sum(x.n) FILTER (WHERE x.w <= c.w) AS n1, sum(x.s) FILTER (WHERE x.w <= c.w) AS s1,
         sum(x.n) FILTER (WHERE x.w > c.w) AS n2, sum(x.s) FILTER (WHERE x.w > c.w) AS s2
  FROM waits c, waits x GROUP BY c.w HAVING n2 > 0),
best AS (SELECT * FROM cuts ORDER BY round(s1 * s1 / n1 + s2 * s2 / n2, 4) DESC, w LIMIT 1)
SELECT w AS collapse_sec, s1 / n1 AS rate_up_to, s2 / n2 AS rate_beyond, CAST(n1 AS BIGINT) AS rows_up_to, CAST(n2 AS BIGINT) AS rows_beyond
FROM (SELECT 1) LEFT JOIN best ON true"""

QUEUE_DAYS_CTE = f"""kept AS (SELECT DISTINCT * FROM call_intervals), {DETAIL_CTE},
ordinals AS (
  SELECT d.*, p.day_one - DATE '0001-01-01' + d.interval_no - 1 AS ordinal
  FROM detail d JOIN export_periods p USING (export_file)),
dated AS (
  SELECT *, DATE '0001-01-01' + CAST(ordinal AS INTEGER) AS day
  FROM ordinals WHERE ordinal BETWEEN 0 AND DATE '9999-12-31' - DATE '0001-01-01'),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY center, queue, day ORDER BY latest DESC, export_file DESC) AS place
  FROM (SELECT *, max(received_at) OVER (PARTITION BY center, queue, day, export_file) AS latest FROM dated)),
queue_days AS (
  SELECT center, queue, day, max(export_file) FILTER (WHERE place = 1) AS export_file, max(place) AS exports,
         count(*) FILTER (WHERE place = 1) AS lines,
         {', '.join(f'CASE WHEN lines = 1 THEN max({c}) FILTER (WHERE place = 1) END AS {c}' for c in (
             'incoming', 'answered', 'abandoned', 'abandon_rate_pct', 'asa_sec', 'aht_sec', 'waiting_time_sec', 'service_level_pct'))}
  FROM ranked GROUP BY center, queue, day)""".replace("FROM call_intervals\n), detail", "FROM kept\n), detail")

QUEUE_DAY_SERIES_SQL = f"WITH {QUEUE_DAYS_CTE} SELECT * FROM queue_days"

# A run starts at a red day without a red day right before it.
COLLAPSE_EPISODES_SQL = f"""WITH {QUEUE_DAYS_CTE},
red AS (SELECT * FROM queue_days WHERE abandon_rate_pct >= 10),
starts AS (SELECT * FROM red r WHERE NOT EXISTS (FROM red b WHERE b.center = r.center AND b.queue = r.queue AND b.day = r.day - 1)),
runs AS (SELECT r.*, s.day AS first_day FROM red r ASOF JOIN starts s ON r.center = s.center AND r.queue = s.queue AND r.day >= s.day)
SELECT center, queue, first_day, max(day) AS last_day, count(*) AS days, CAST(sum(incoming) AS BIGINT) AS incoming,
       CAST(sum(abandoned) AS BIGINT) AS abandoned, max(abandon_rate_pct) AS peak_rate,
       count(*) FILTER (WHERE waiting_time_sec > 300) AS long_wait_days
FROM runs GROUP BY center, queue, first_day"""


def _digits(x: str) -> str:
    return f"translate({x}, '０１２３４５６７８９', '0123456789')"


def _second_reading(kind: str, x: str) -> str:
    text = _digits(x)
    if kind == "count":
        grouped = rf"\A{WS}*[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\.[0-9]*)?{WS}*\z"
        return _count(f"(CASE WHEN regexp_matches({text}, '{grouped}') THEN replace({text}, ',', '') ELSE {text} END)")
    if kind == "duration":
        return _hms(f"(CASE WHEN len(str_split({x}, ':')) = 2 THEN '0:' || {text} ELSE {text} END)")
    return _pct(f"(CASE WHEN len(str_split({x}, ',')) = 2 THEN replace({text}, ',', '.') ELSE {text} END)")


_CELLS = {
    "index_no": ("interval_no", "count", _count),
    "incoming_calls": ("incoming", "count", _count),
    "answered_calls": ("answered", "count", _count),
    "abandoned_calls": ("abandoned", "count", _count),
    "answer_speed_avg": ("answer_speed_sec", "duration", _hms),
    "talk_duration_avg": ("talk_duration_sec", "duration", _hms),
    "waiting_time_avg": ("waiting_time_sec", "duration", _hms),
    "answer_rate": ("answer_rate_pct", "percent", _pct),
    "service_level_20s": ("service_level_pct", "percent", _pct),
}


def _supplied(name: str, rest: str) -> str:
    return f"coalesce({name}, CASE WHEN {rest} BETWEEN 0 AND 2147483647 THEN CAST({rest} AS INTEGER) END) AS {name}"


INTERVAL_REPAIR_SQL = f"""WITH again AS (
  SELECT center, queue, export_file, received_at,
    {', '.join(f'{read(cell)} IS NULL AS {cell}_bad, coalesce({read(cell)}, {_second_reading(kind, cell)}) AS {name}' for cell, (name, kind, read) in _CELLS.items())}
  FROM call_intervals),
typed AS (
  SELECT * REPLACE (
    {_supplied('incoming', 'CAST(answered AS BIGINT) + abandoned')},
    {_supplied('answered', 'CAST(incoming AS BIGINT) - abandoned')},
    {_supplied('abandoned', 'CAST(incoming AS BIGINT) - answered')})
  FROM again),
{DETAIL_CTE[DETAIL_CTE.index('detail AS') :]}
SELECT center, queue, export_file, received_at, interval_no, incoming, answered, abandoned, answer_speed_sec, talk_duration_sec,
       waiting_time_sec, answer_rate_pct, service_level_pct, abandon_rate_pct, response_rate_pct, asa_sec, aht_sec, wait_band,
       list_filter([{', '.join(f"CASE WHEN {cell}_bad AND {_CELLS[cell][0]} IS NOT NULL THEN '{cell}' END" for cell in sorted(_CELLS))}],
                   lambda c: c IS NOT NULL) AS repaired_columns
FROM detail"""

QUEUES_APPROX_SQL = """SELECT center, count(*) AS rows, count(DISTINCT queue) AS queues, count(DISTINCT export_file) AS files
FROM call_intervals GROUP BY center"""

_PARSE = {"count": _count, "duration": _hms, "percent": _pct}


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '{BLANK_RE}'))"


def _bad(c: str, kind: str) -> str:
    return f"(NOT {_blank(c)} AND {_PARSE[kind](c)} IS NULL)"


UNPARSABLE_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_blank(c)}) AS empty_cells, "
    f"count(*) FILTER (WHERE {_bad(c, k)}) AS bad_cells, "
    f"count(*) FILTER (WHERE NOT {_blank(c)} AND NOT {_bad(c, k)}) AS good_cells FROM call_intervals"
    for c, k in COLUMN_KINDS
)

_BAD_LIST = ", ".join(f"CASE WHEN {_bad(c, k)} THEN '{c}' END" for c, k in sorted(COLUMN_KINDS))

INTERVAL_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT center, queue, export_file, received_at, index_no,
         list_filter([{_BAD_LIST}], lambda x: x IS NOT NULL) AS bad_columns
  FROM call_intervals)
WHERE len(bad_columns) > 0"""

INTERVAL_KPI_BATCH_SQL = f"""WITH {SEGMENTS_CTE}
SELECT 'detail' AS dataset, count(*) AS rows_written FROM detail
UNION ALL SELECT 'summary', 1
UNION ALL SELECT 'segments', (SELECT count(*) FROM segments)"""

REPORT_DATASETS_SQL = f"""WITH {SEGMENTS_CTE}, {SUMMARY_CTE},
line AS (SELECT {TREND_SELECT} FROM detail)
SELECT 'kpi_cards' AS dataset, 5 AS rows_written
UNION ALL SELECT 'header_totals', 1
UNION ALL SELECT 'outcome_share', 2
UNION ALL SELECT 'band_table', (SELECT count(*) FROM segments)
UNION ALL SELECT 'trend_points', (SELECT CASE WHEN slope IS NULL THEN 0 ELSE 2 END FROM line)
UNION ALL SELECT 'top_abandoned', (SELECT least(10, count(*)) FROM detail)
UNION ALL SELECT 'volume_series', (SELECT 2 * count(*) FROM detail)
UNION ALL SELECT 'key_finding', (SELECT least(1, count(*)) FROM segments)"""
