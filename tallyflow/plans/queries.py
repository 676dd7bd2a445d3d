"""Ready-to-run queries over a folder of input tables.

Every function takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Queries that publish
files write to a fresh folder under the session's working folder (see
:mod:`tallyflow.session`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow import session as _session
from tallyflow.operators import (analytics, day_summaries, decode, delays, feeds, findings, forecast, graph,
                                 lineage, manifest, names, quality, reports, series)
from tallyflow.plans import backout, cleaning, daily, incremental, merge, pipeline, replay
from tallyflow.plans import ingest as ingest_plan
from tallyflow.plans import report as report_plan
from tallyflow.plans.enrich import enrich_and_publish
from tallyflow.presets import NATIONAL
from tallyflow.sources import catalog, tables
from tallyflow.sources.csv_export import export_csv, read_csv_text
from tallyflow.sources.parquet_sink import publish_partitioned, read_partitioned
from tallyflow.sources.quarantine import append_rejects, read_rejects, read_run


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.enrich(tables.region_counts(spark, tables_dir))


# ---------------------------------------------------------------- enrich and reports

def enrich_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the enriched table and the monthly report, and return the table as read
    back from its files."""
    base = _session.fresh_location(spark, "enrich")
    result = enrich_and_publish(spark, tables.region_counts(spark, tables_dir), f"{base}/enriched",
                                monthly_path=f"{base}/monthly")
    return result.enriched


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of the daily changes of all regions after the cutoff, in report order."""
    return reports.monthly_report(_enriched(spark, tables_dir), NATIONAL)


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows of the monthly report."""
    return reports.report_preview(monthly_report(spark, tables_dir))


def yearly_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly new cases, deaths and recoveries per region name and code."""
    return reports.yearly_state_totals(_enriched(spark, tables_dir), NATIONAL)


def top_states_by_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions ranked per year by new cases; the top ten distinct totals."""
    return reports.top_states_by_cases(_enriched(spark, tables_dir), NATIONAL)


def top_states_by_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions ranked per year by new deaths; the top ten distinct totals."""
    return reports.top_states_by_deaths(_enriched(spark, tables_dir), NATIONAL)


def top_states_by_recoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions ranked per year by new recoveries; the top ten distinct totals."""
    return reports.top_states_by_recoveries(_enriched(spark, tables_dir), NATIONAL)


def year_over_year_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's yearly case rank and its move since the previous year."""
    return reports.year_over_year_rank_change(_enriched(spark, tables_dir), NATIONAL)


def region_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's summed daily changes per month, over all dates."""
    return reports.region_monthly_totals(_enriched(spark, tables_dir))


def daily_all_region_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed daily changes over all regions for each reporting day."""
    return reports.daily_totals(_enriched(spark, tables_dir))


def weekly_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed daily changes over all regions per ISO week."""
    return reports.weekly_totals(_enriched(spark, tables_dir))


# ---------------------------------------------------------------- per-region series

def peak_day_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's day with the largest rise in cases."""
    return series.peak_day(_enriched(spark, tables_dir))


def region_latest_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's most recent row and its number of reports."""
    return series.latest_row(tables.region_counts(spark, tables_dir))


def counters_as_of_date(spark: SparkSession, tables_dir: str, as_of: str = "2021-06-30") -> DataFrame:
    """Each region's counters as known on a chosen day (its last report by then)."""
    return series.as_of(tables.region_counts(spark, tables_dir), as_of)


def daily_calendar_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region's series with missing days filled by the last reported counters."""
    return series.calendar_fill(tables.region_counts(spark, tables_dir))


def rolling_7day_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's trailing seven-calendar-day total of new cases."""
    return series.rolling_sum(_enriched(spark, tables_dir), 7)


def negative_delta_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a region's counters went down (downward corrections)."""
    return series.negative_deltas(_enriched(spark, tables_dir))


def reporting_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of missing days in each region's reports."""
    return series.reporting_gaps(tables.region_counts(spark, tables_dir))


def counter_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose counters cannot be right: nulls, negatives, or more outcomes than cases."""
    return series.counter_issues(tables.region_counts(spark, tables_dir))


def region_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region codes published under two or more names, which split the rankings."""
    return series.name_variants(tables.region_counts(spark, tables_dir))


def first_report_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's first report, the onset of its series."""
    return series.first_row(tables.region_counts(spark, tables_dir))


def year_end_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's counters at its last report of every year."""
    return series.year_end_rows(tables.region_counts(spark, tables_dir))


def enriched_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: do the daily changes add up to the last cumulative count?"""
    return series.consistency(_enriched(spark, tables_dir))


def doubling_time_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since each region's case count was half of its latest count."""
    return series.doubling_time(tables.region_counts(spark, tables_dir))


# ---------------------------------------------------------------- raw record cleaning

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.snapshot_records(spark, tables_dir)


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.classify(_records(spark, tables_dir), NATIONAL)


def classify_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every landed raw record: clean or its first reject reason."""
    return quality.outcome_columns(_classified(spark, tables_dir))


def clean_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite a clean table and append the rejects, then return the clean rows."""
    base = _session.fresh_location(spark, "cleaning")
    result = cleaning.clean_and_quarantine(spark, _records(spark, tables_dir),
                                           f"{base}/clean", f"{base}/quarantine")
    return result.clean


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append this run's rejects to a quarantine and return this run's rows."""
    base = _session.fresh_location(spark, "cleaning")
    result = cleaning.clean_and_quarantine(spark, _records(spark, tables_dir),
                                           f"{base}/clean", f"{base}/quarantine")
    return result.rejects


def reject_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning twice into one quarantine and read every run back."""
    base = _session.fresh_location(spark, "cleaning")
    for run in (1, 2):
        cleaning.clean_and_quarantine(spark, _records(spark, tables_dir), f"{base}/clean",
                                      f"{base}/quarantine", run=run)
    return read_rejects(spark, f"{base}/quarantine", schemas.QUARANTINE)


def validate_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first field of each raw record that fails the type checks."""
    return quality.type_check_reasons(_records(spark, tables_dir))


def reject_sentinel_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-valid raw records whose code is the corrupt sentinel text."""
    return quality.sentinel_records(_records(spark, tables_dir), NATIONAL)


def code_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected region codes of type-valid records, and whether a rule applied."""
    return quality.code_corrections(_records(spark, tables_dir), NATIONAL)


def name_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw region name with its corrected form."""
    return quality.name_corrections(_records(spark, tables_dir), NATIONAL)


def primary_key_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each duplicate record next to the record that kept its region-day."""
    return quality.duplicate_pairs(_classified(spark, tables_dir))


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-days reported more than once with different counters."""
    return quality.key_conflicts(_records(spark, tables_dir), NATIONAL)


def state_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-days reached from two or more different raw code texts."""
    return quality.code_collisions(_records(spark, tables_dir), NATIONAL)


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per feed, month and outcome, to watch data quality over time."""
    return feeds.outcome_summary(_records(spark, tables_dir), NATIONAL)


def reject_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record, clean and reject counts per landed file."""
    return feeds.file_reject_rates(_records(spark, tables_dir), NATIONAL)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the day they describe files landed, per feed and month."""
    return feeds.late_arrivals(_records(spark, tables_dir))


def intraday_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-days published in several files of one feed, and whether counts changed."""
    return feeds.intraday_revisions(_records(spark, tables_dir), NATIONAL)


def approx_distinct_names_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct raw region names per feed."""
    return feeds.approx_distinct_names(_records(spark, tables_dir))


# ---------------------------------------------------------------- manifest and documents

def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.feed_listings(spark, tables_dir)


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.snapshot_envelopes(spark, tables_dir)


def _formatted(spark: SparkSession, tables_dir: str):
    return ingest_plan.decode_documents(spark, _listings(spark, tables_dir),
                                        _envelopes(spark, tables_dir), NATIONAL,
                                        materialize=False)


def resolve_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files to load per listing: one per date key, the last listed winning."""
    return manifest.resolve(_listings(spark, tables_dir), NATIONAL)


def decode_snapshot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records decoded from each manifest file's latest usable fetch."""
    _, formatted = _formatted(spark, tables_dir)
    return decode.decoded_records(formatted, tables.region_abbrevs(spark, tables_dir))


def legacy_document_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of legacy bracketless documents with their abbreviations resolved."""
    _, formatted = _formatted(spark, tables_dir)
    recs = decode.legacy_records(formatted, tables.region_abbrevs(spark, tables_dir))
    return recs.select("listing_id", "date_key", "record_pos", "abbr", "state_code", "state_name",
                       "cured", "death", "positive", "reason")


def document_format_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest files per listing by how their document reads."""
    files, formatted = _formatted(spark, tables_dir)
    return decode.census(files, formatted)


def malformed_document_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append unreadable manifest files to a quarantine and return them."""
    _, formatted = _formatted(spark, tables_dir)
    rows = decode.malformed(formatted)
    location = _session.fresh_location(spark, "document-quarantine")
    append_rejects(rows, location, run=1)
    return read_run(spark, location, rows.schema, run=1)


def missing_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest files without a successful fetch, for refetching."""
    files = manifest.resolve(_listings(spark, tables_dir), NATIONAL)
    return decode.missing_files(files, _envelopes(spark, tables_dir))


def refetched_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region records that changed between a file's first and latest fetch."""
    return decode.refetch_changes(_envelopes(spark, tables_dir))


def feed_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with a usable snapshot file per feed and month."""
    files, formatted = _formatted(spark, tables_dir)
    return decode.coverage_by_month(_listings(spark, tables_dir), files, formatted)


def ingest_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole ingest into fresh clean and quarantine locations."""
    base = _session.fresh_location(spark, "ingest")
    result = ingest_plan.ingest(spark, _listings(spark, tables_dir), _envelopes(spark, tables_dir),
                                tables.region_abbrevs(spark, tables_dir), f"{base}/clean",
                                f"{base}/quarantine", missing_path=f"{base}/missing")
    return result.clean


# ---------------------------------------------------------------- sinks and catalog

def partitioned_table_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the enriched table (overwriting the location) and read it back."""
    location = _session.fresh_location(spark, "published")
    publish_partitioned(series.enrich(tables.region_counts(spark, tables_dir)), location)
    return read_partitioned(spark, location, schemas.ENRICHED)


def external_table_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, register the location as a partitioned catalog table, recover
    its partitions and select every row of the table."""
    location = _session.fresh_location(spark, "published")
    publish_partitioned(series.enrich(tables.region_counts(spark, tables_dir)), location)
    table = f"enriched_{uuid.uuid4().hex[:12]}"
    return catalog.register_and_recover(spark, "tallyflow_reports", table, schemas.ENRICHED_DDL,
                                        location)


def ranking_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the enriched table, register it, rank and export the rankings."""
    base = _session.fresh_location(spark, "reports")
    publish_partitioned(series.enrich(tables.region_counts(spark, tables_dir)), f"{base}/enriched")
    table = f"enriched_{uuid.uuid4().hex[:12]}"
    return report_plan.ranking_reports(spark, f"{base}/enriched", "tallyflow_reports", table,
                                       export_dir=f"{base}/exports")


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the monthly report as CSV with a header and read it back as text."""
    location = _session.fresh_location(spark, "monthly-csv")
    report = monthly_report(spark, tables_dir)
    export_csv(report, location)
    return read_csv_text(spark, location, report.columns)


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, enrich, publish, register and rank in one application."""
    base = _session.fresh_location(spark, "refresh")
    table = f"enriched_{uuid.uuid4().hex[:12]}"
    result = pipeline.full_refresh(
        spark, _listings(spark, tables_dir), _envelopes(spark, tables_dir),
        tables.region_abbrevs(spark, tables_dir), base, "tallyflow_reports", table)
    return result.rankings


def clean_table_merge_into(spark: SparkSession, tables_dir: str, target_path: str) -> DataFrame:
    """Insert the newly cleaned records into the history stored at ``target_path``; those
    whose key it has are listed beside it, in ``<target_path>-skipped``."""
    classified = cleaning.classify_once(spark, _records(spark, tables_dir))
    try:
        batch = quality.clean_rows(classified)
        return merge.insert_new_keys(spark, target_path, batch,
                                     skipped_path=f"{target_path.rstrip('/')}-skipped").table
    finally:
        classified.unpersist()


# ---------------------------------------------------------------- analytics

def approx_distinct_regions_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct regions reporting in each month."""
    return analytics.approx_regions_per_month(tables.region_counts(spark, tables_dir))


def approx_daily_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each region's daily rises."""
    return analytics.approx_rise_quantiles(_enriched(spark, tables_dir))


def delta_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rises scored against the region's median and MAD, outliers flagged."""
    return analytics.robust_outliers(_enriched(spark, tables_dir))


def monotone_counter_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's case series repaired into the closest never-decreasing one."""
    return analytics.monotone_repair(tables.region_counts(spark, tables_dir))


def region_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region codes grouped by shared names, directly or through a chain."""
    return graph.identity_clusters(spark, tables.region_counts(spark, tables_dir))


def name_fix_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest national name for unmatched raw names, to extend the name fixes."""
    return names.suggest_fixes(_records(spark, tables_dir), tables.region_abbrevs(spark, tables_dir))


def forecast_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily new cases per region for the next fourteen days."""
    return forecast.forecast_new_cases(_enriched(spark, tables_dir))


# ---------------------------------------------------------------- incremental

def ingest_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest envelopes day by day, stop after a third of the days, restart, and
    return the clean table once every day is applied."""
    root = _session.fresh_location(spark, "incremental-ingest")
    listings, envelopes = _listings(spark, tables_dir), _envelopes(spark, tables_dir)
    abbrevs = tables.region_abbrevs(spark, tables_dir)
    days = envelopes.select(incremental.fetch_day(F.col("fetched_at"))).distinct().count()
    incremental.run_batches(spark, listings, envelopes, abbrevs, root, max_batches=max(1, days // 3))
    store = incremental.run_batches(spark, listings, envelopes, abbrevs, root)
    return incremental.clean_table(store)


def daily_update_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job for every day that has fetched documents; returns the log of runs."""
    store = daily.run_days(spark, _listings(spark, tables_dir), _envelopes(spark, tables_dir),
                           tables.region_abbrevs(spark, tables_dir), _session.fresh_location(spark, "daily"))
    return store.read("runs")


# ---------------------------------------------------------------- comparisons

def monthly_outcome_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly recovery and death rates per region and over all regions."""
    return findings.outcome_rates(_enriched(spark, tables_dir), NATIONAL)


def region_counts_quality_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's gap days, corrections, names and impossible counters side by side."""
    return findings.region_dashboard(_enriched(spark, tables_dir))


def epidemic_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each region's waves of new cases began, peaked and ended, and their cases."""
    return findings.waves(_enriched(spark, tables_dir))


def feed_revision_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the values of a region-day changed over the files a feed published for it."""
    return findings.revision_timeline(_records(spark, tables_dir), NATIONAL)


def listing_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that vanished from a feed's directory between two polls."""
    return findings.listing_drift(tables.read_table(spark, tables_dir, "listing_polls"))


def refresh_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What replacing the loaded table by the cleaned records would add, remove or change."""
    fresh = quality.clean_rows(_classified(spark, tables_dir))
    return findings.refresh_changes(tables.region_counts(spark, tables_dir), fresh)


def snapshot_folder_ingest(spark: SparkSession, folder: str, abbrevs: DataFrame) -> DataFrame:
    """Load a folder tree of snapshot files into a fresh clean table."""
    base = _session.fresh_location(spark, "folder-ingest")
    return ingest_plan.ingest_folder(spark, folder, abbrevs, f"{base}/clean", f"{base}/quarantine")


# ---------------------------------------------------------------- earlier states and recovery


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw records, then recover those rejects that lenient reading makes usable."""
    store = replay.load(spark, _session.fresh_location(spark, "replay"), _records(spark, tables_dir))
    return replay.replay(spark, store, run=1)


def bad_file_backout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all files, then take those back of whose records a fifth or more breaks a rule."""
    records = _records(spark, tables_dir)
    store = backout.load(spark, _session.fresh_location(spark, "backout"), records)
    return backout.take_back(spark, store, records, backout.bad_files(records), run=1)


# ---------------------------------------------------------------- regions over time

def region_merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When regions were merged, split, redrawn, renamed or recoded, and by how many areas."""
    return lineage.merge_history(tables.read_table(spark, tables_dir, "district_areas"))


def comparable_region_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counters of units that stay comparable while their regions change."""
    return lineage.comparable_series(tables.read_table(spark, tables_dir, "district_areas"),
                                     tables.read_table(spark, tables_dir, "district_counts"))


def recovery_delay_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days recoveries lag behind cases in each region."""
    return delays.recovery_delays(tables.region_counts(spark, tables_dir))


def bucketed_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history grouped by region and compute the daily changes without a shuffle."""
    table = catalog.store_by_region(spark, tables.region_counts(spark, tables_dir), "tallyflow_reports",
                                    f"history_{uuid.uuid4().hex[:12]}")
    return series.enrich(table)


def region_sketches_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary per day, then answer from the summaries alone how many regions reported
    and how cases rose in every span of months."""
    stored = _session.fresh_location(spark, "day-summaries")
    day_summaries.summarize_days(_enriched(spark, tables_dir)).write.parquet(stored)
    summaries = spark.read.parquet(stored)
    found = day_summaries.answer(day_summaries.by_month(summaries), day_summaries.month_spans(summaries), months=True)
    return found.select(F.date_format("first", "yyyy-MM").alias("from_month"),
                        F.date_format("last", "yyyy-MM").alias("to_month"), "approx_regions", "n", "p50", "p90")
