"""The questions the engine answers, each a function of (spark, base) -> DataFrame.

``base`` is a folder holding the input tables as ``<name>.parquet``: ``call_intervals``
(raw interval records), ``wait_bands`` (the wait-band scale), ``csv_exports`` (export
files as delivered) and ``export_periods`` (the day on which each export file starts). Jobs that write datasets put them in a fresh folder under the
session's checkpoint folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.parsing import hms_to_seconds, percent_to_double, to_int
from tallyline.operators import aggregates, calendar_days, findings, quality, repair, reports, series
from tallyline.operators.bands import band_from_scale
from tallyline.operators.detail import COUNT_COLUMNS, DURATION_COLUMNS, PERCENT_COLUMNS, build_detail
from tallyline.plans import batch, history, upserts
from tallyline.plans.workspace import scratch_path
from tallyline.sources.tables import ORIGIN_COLUMNS, deal_out, read_exports, read_intervals, read_table, read_wait_bands, table_path, write_dataset
from tallyline.streaming import jobs as streams


def _detail(spark: SparkSession, base: str) -> DataFrame:
    return build_detail(read_intervals(spark, base))


def _summary(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.summarize(_detail(spark, base))


def _segments(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.segment(_detail(spark, base))


# ---- typing ----------------------------------------------------------------------------------


def parse_counts(spark: SparkSession, base: str) -> DataFrame:
    """The four count cells of every record as ints; unreadable text becomes NULL."""
    raw = read_intervals(spark, base)
    return raw.select(*ORIGIN_COLUMNS, *[to_int(s).alias(d) for s, d in COUNT_COLUMNS.items()])


def parse_durations(spark: SparkSession, base: str) -> DataFrame:
    """The three H:MM:SS cells of every record as whole seconds."""
    raw = read_intervals(spark, base)
    return raw.select(*ORIGIN_COLUMNS, *[hms_to_seconds(s).alias(d) for s, d in DURATION_COLUMNS.items()])


def parse_percents(spark: SparkSession, base: str) -> DataFrame:
    """The two percent cells of every record as doubles in percent units."""
    raw = read_intervals(spark, base)
    return raw.select(*ORIGIN_COLUMNS, *[percent_to_double(s).alias(d) for s, d in PERCENT_COLUMNS.items()])


def interval_detail(spark: SparkSession, base: str) -> DataFrame:
    """Every record typed, with per-row rates, handle time and wait band."""
    return _detail(spark, base)


def interval_repair(spark: SparkSession, base: str) -> DataFrame:
    """Every record typed, with figures recovered from odd number formats and from the other counts."""
    return repair.repaired_detail(read_intervals(spark, base))


# ---- bands -----------------------------------------------------------------------------------


def wait_band_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every record's wait band taken from the wait-band scale table."""
    banded = band_from_scale(_detail(spark, base), "waiting_time_sec", read_wait_bands(spark, base))
    return banded.select("center", "export_file", "interval_no", "waiting_time_sec", "band_rank", "band_label")


def wait_band_edges(spark: SparkSession, base: str) -> DataFrame:
    """Band of every distinct parsed wait (NULL included) with its row count."""
    waits = _detail(spark, base).groupBy("waiting_time_sec").agg(F.count(F.lit(1)).alias("rows"))
    banded = band_from_scale(waits, "waiting_time_sec", read_wait_bands(spark, base))
    return banded.select("waiting_time_sec", F.col("band_label").alias("wait_band"), "band_rank", "rows")


def band_share_by_center(spark: SparkSession, base: str) -> DataFrame:
    """Share of each centre's records per wait band."""
    return reports.band_share(_detail(spark, base), read_wait_bands(spark, base))


def band_share_by_queue(spark: SparkSession, base: str) -> DataFrame:
    """Share of each queue's records per wait band: which queues of a centre wait longest."""
    return reports.band_share(_detail(spark, base), read_wait_bands(spark, base), ["center", "queue"])


# ---- summary and its parts -------------------------------------------------------------------


def global_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row KPI summary over all records."""
    return _summary(spark, base)


def call_volumes(spark: SparkSession, base: str) -> DataFrame:
    """Record count and incoming, answered and abandoned call totals."""
    return aggregates.call_volumes(_detail(spark, base))


def global_rates(spark: SparkSession, base: str) -> DataFrame:
    """Call-weighted abandonment and response rates."""
    return aggregates.global_rates(_detail(spark, base))


def time_means(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted mean answer speed, handle time and waiting time per record."""
    return aggregates.time_means(_detail(spark, base))


def service_level_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean reported 20-second service level."""
    return aggregates.service_level_mean(_detail(spark, base))


def wait_abandon_corr(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of waiting seconds with the abandoned count."""
    return aggregates.wait_abandon_corr(_detail(spark, base))


def assemble_row(spark: SparkSession, base: str) -> DataFrame:
    """The summary row assembled from five separately computed one-row results."""
    detail = _detail(spark, base)
    return aggregates.assemble_row(
        aggregates.call_volumes(detail),
        aggregates.global_rates(detail),
        aggregates.time_means(detail),
        aggregates.service_level_mean(detail),
        aggregates.wait_abandon_corr(detail),
    )


def band_segments(spark: SparkSession, base: str) -> DataFrame:
    """KPIs per wait band."""
    return _segments(spark, base)


def summary_by_center(spark: SparkSession, base: str) -> DataFrame:
    """The KPI summary per contact centre."""
    return aggregates.summarize(_detail(spark, base), ["center"])


def summary_by_queue(spark: SparkSession, base: str) -> DataFrame:
    """The KPI summary per centre and queue."""
    return aggregates.summarize(_detail(spark, base), ["center", "queue"])


def summary_by_export_file(spark: SparkSession, base: str) -> DataFrame:
    """The KPI summary per export file, as a run over that file alone reports it."""
    return aggregates.summarize_files(_detail(spark, base))


def segments_by_center(spark: SparkSession, base: str) -> DataFrame:
    """KPIs per wait band within every centre."""
    return aggregates.segment(_detail(spark, base), ["center"])


def segments_by_queue(spark: SparkSession, base: str) -> DataFrame:
    """Band KPIs for every centre and queue: where in a centre long waits hurt most."""
    return aggregates.segment(_detail(spark, base), ["center", "queue"])


def summary_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Volumes, weighted rates and mean wait per month of file receipt."""
    return aggregates.summary_by_month(_detail(spark, base))


def service_level_by_band_month(spark: SparkSession, base: str) -> DataFrame:
    """Mean service level and row abandonment per receipt month and wait band."""
    return aggregates.band_month_service(_detail(spark, base))


def abandon_trend_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Per centre, the trend of the monthly abandonment rate in points per month."""
    return aggregates.abandon_trend_by_month(_detail(spark, base))


def summary_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Volumes and abandonment at queue, centre and overall level in one result."""
    return aggregates.summary_rollup(_detail(spark, base))


def count_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Per centre, records whose answered plus abandoned calls differ from incoming."""
    return aggregates.count_consistency(_detail(spark, base))


def under_two_min_rate(spark: SparkSession, base: str) -> DataFrame:
    """Mean abandonment of records waiting two minutes or less, beside the last band's rate."""
    found = aggregates.band_findings(_detail(spark, base))
    return found.select("under_two_min_rate", "under_two_min_rows", "last_band", "last_band_rate")


# ---- the report's claims ---------------------------------------------------------------------


def collapse_point(spark: SparkSession, base: str) -> DataFrame:
    """The waiting time beyond which abandonment jumps, as the records have it."""
    return findings.collapse_point(_detail(spark, base))


def abandon_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How much waiting, volume, answer speed, talk time and service level each weigh in abandoned calls."""
    return findings.abandon_drivers(_detail(spark, base))


def patience_curve(spark: SparkSession, base: str) -> DataFrame:
    """How abandonment rises with waiting time, in the steps that the records themselves have."""
    return findings.patience_curve(_detail(spark, base))


# ---- calendar days ---------------------------------------------------------------------------


def queue_day_series(spark: SparkSession, base: str) -> DataFrame:
    """One row per queue and calendar day, from the export received last where several cover a day."""
    return calendar_days.queue_day_series(read_intervals(spark, base), read_table(spark, base, "export_periods"))


def collapse_episodes(spark: SparkSession, base: str) -> DataFrame:
    """When each queue's abandonment was in the red zone, and for how many days on end."""
    return calendar_days.collapse_episodes(queue_day_series(spark, base))


# ---- days within export files ----------------------------------------------------------------


def rolling_week_rates(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day abandonment rate per file and day, with its change on the week before."""
    return series.rolling_week_rates(build_detail(deal_out(read_intervals(spark, base), "export_file").dropDuplicates()))


def incoming_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Incoming calls forecast for each file's next seven days, and for its last seven as a test."""
    return series.incoming_forecast(_detail(spark, base))


def wait_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of waiting time per centre."""
    return reports.wait_quantiles(_detail(spark, base))


def wait_quantiles_by_queue(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of waiting time per centre and queue."""
    return reports.wait_quantiles(_detail(spark, base), ["center", "queue"])


# ---- report datasets -------------------------------------------------------------------------


def kpi_cards(spark: SparkSession, base: str) -> DataFrame:
    """The five headline KPI cards as display text."""
    return reports.kpi_cards(_summary(spark, base))


def header_totals(spark: SparkSession, base: str) -> DataFrame:
    """Record count and incoming calls, as numbers and display text."""
    return reports.header_totals(_summary(spark, base))


def outcome_share(spark: SparkSession, base: str) -> DataFrame:
    """Answered against abandoned share of handled calls."""
    return reports.outcome_share(_summary(spark, base))


def band_severity(spark: SparkSession, base: str) -> DataFrame:
    """Colour class of every band's mean abandonment rate."""
    return reports.band_severity(_segments(spark, base))


def band_table(spark: SparkSession, base: str) -> DataFrame:
    """The per-band display table, ordered by the wait-band scale."""
    return reports.band_table(_segments(spark, base), read_wait_bands(spark, base))


def band_order(spark: SparkSession, base: str) -> DataFrame:
    """Band KPI rows with their position in the scale order, unknown labels last."""
    return reports.band_order(_segments(spark, base), read_wait_bands(spark, base))


def last_band(spark: SparkSession, base: str) -> DataFrame:
    """The last wait band present in scale order, with its mean abandonment."""
    return reports.last_band(_segments(spark, base))


def key_finding(spark: SparkSession, base: str) -> DataFrame:
    """Last band's abandonment beside the overall wait-abandonment correlation."""
    found = aggregates.band_findings(_detail(spark, base))
    return found.where(F.col("last_band").isNotNull()).select(*reports.finding_columns())


def trend_line(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of abandoned calls on waiting seconds, with its x range."""
    return reports.trend_line(_detail(spark, base))


def trend_points(spark: SparkSession, base: str) -> DataFrame:
    """Start and end point of the trend line."""
    return reports.trend_points(reports.trend_line(_detail(spark, base)))


def trend_by_center(spark: SparkSession, base: str) -> DataFrame:
    """The trend line fitted separately for every centre."""
    return reports.trend_by(_detail(spark, base), "center")


def wait_abandon_points(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (wait, abandoned) scatter points with their multiplicity."""
    return reports.wait_abandon_points(_detail(spark, base))


def wait_abandon_sample(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible 1% sample of (wait, abandoned) scatter points."""
    return reports.wait_abandon_sample(_detail(spark, base))


def top_abandoned(spark: SparkSession, base: str) -> DataFrame:
    """The ten records with most abandoned calls."""
    return reports.top_abandoned(_detail(spark, base))


def top_abandoned_by_center(spark: SparkSession, base: str) -> DataFrame:
    """The ten records with most abandoned calls within every centre."""
    return reports.top_abandoned_by(_detail(spark, base), "center")


def top_abandoned_parts(spark: SparkSession, base: str) -> DataFrame:
    """Answered and abandoned parts of the top ten, for a stacked bar."""
    return reports.top_abandoned_parts(reports.top_abandoned(_detail(spark, base)))


def volume_series(spark: SparkSession, base: str) -> DataFrame:
    """Answered and abandoned calls per record as a long series."""
    return reports.volume_series(_detail(spark, base))


def volume_stacked(spark: SparkSession, base: str) -> DataFrame:
    """Stacked-area bounds per record: answered, and answered plus abandoned."""
    return reports.volume_stacked(_detail(spark, base))


# ---- data quality ----------------------------------------------------------------------------


def unparsable_cells(spark: SparkSession, base: str) -> DataFrame:
    """Per raw column: empty, unreadable and good cell counts."""
    return quality.unparsable_cells(read_intervals(spark, base))


def interval_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write clean typed rows and quarantined rows; return the quarantine with bad column names."""
    out = scratch_path(spark, "quarantine-run")
    batch.split_quarantine(spark, read_intervals(spark, base), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def distinct_intervals(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct raw record with its number of copies."""
    return quality.distinct_intervals(read_intervals(spark, base))


# ---- deliveries ------------------------------------------------------------------------------


DETAIL_WITH_BASE = (
    "center",
    "queue",
    "export_file",
    "received_at",
    "base_file",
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


def latest_delivery_detail(spark: SparkSession, base: str) -> DataFrame:
    """Merge the deliveries into an upsert table one receipt year at a time, oldest first."""
    target = scratch_path(spark, "latest-delivery")
    for deliveries_of_year in upserts.receipt_batches(read_intervals(spark, base)):
        upserts.merge_deliveries(spark, deliveries_of_year, target)
    return upserts.latest_rows(spark, target).select(*DETAIL_WITH_BASE)


def incremental_detail_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the records one receipt year at a time; the last year's load runs twice."""
    target = scratch_path(spark, "incremental-detail")
    years = list(upserts.receipt_batches(read_intervals(spark, base)))
    for records in years + years[-1:]:
        upserts.load_new_files(spark, records, target)
    return upserts.loaded_rows(spark, target)


# ---- batch jobs ------------------------------------------------------------------------------


def interval_kpi_batch(spark: SparkSession, base: str) -> DataFrame:
    """Run the batch job (detail, summary, segments) and return its manifest."""
    return batch.run_batch(spark, read_intervals(spark, base), scratch_path(spark, "kpi-batch"))


def current_kpi_batch(spark: SparkSession, base: str) -> DataFrame:
    """Run the batch job over latest deliveries and distinct records; the summary with an account of all rows."""
    return batch.run_current_batch(spark, read_intervals(spark, base), scratch_path(spark, "current-kpi-batch"))


def report_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Run the batch job, write every report dataset from it, return their manifest."""
    out = scratch_path(spark, "report")
    batch.run_batch(spark, read_intervals(spark, base), f"{out}/batch")
    return batch.write_reports(spark, f"{out}/batch", read_wait_bands(spark, base), f"{out}/report")


# ---- export CSV files ------------------------------------------------------------------------


# ---- streaming -------------------------------------------------------------------------------


def _run_stream(spark: SparkSession, base: str, start) -> str:
    raw = read_intervals(spark, base)
    # As a pattern the path may be a file or a folder of files; a stream takes no single file otherwise.
    source = streams.stream_intervals(spark, table_path(base, "call_intervals")[:-1] + "[t]", raw.schema)
    out = scratch_path(spark, "stream")
    query = start(source, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return f"{out}/table"


def interval_detail_stream(spark: SparkSession, base: str) -> DataFrame:
    """Typed detail appended by a restartable stream over the records."""
    return spark.read.parquet(_run_stream(spark, base, streams.detail_stream))


def global_summary_stream(spark: SparkSession, base: str) -> DataFrame:
    """The KPI summary kept in streaming state over the records."""
    return spark.read.parquet(_run_stream(spark, base, streams.summary_stream))


def band_segments_stream(spark: SparkSession, base: str) -> DataFrame:
    """KPIs per wait band kept in streaming state over the records."""
    return spark.read.parquet(_run_stream(spark, base, streams.segments_stream))


def latest_delivery_stream(spark: SparkSession, base: str) -> DataFrame:
    """Records upserted per micro-batch so each base file keeps only its latest delivery."""
    return upserts.latest_rows(spark, _run_stream(spark, base, streams.latest_delivery_stream)).select(*DETAIL_WITH_BASE)
