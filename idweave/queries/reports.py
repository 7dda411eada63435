"""Monitoring, validation, landing and cohort queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.functions.columns import ts_lit
from idweave.operators import graph
from idweave.plans import cohort, identity, landing_reports, quality, reports
from idweave.queries.identity import current_person_links
from idweave.session import new_work_folder
from idweave.sources import tables as T

# Ingestion cut-off of the change feed.
CHANGED_SINCE = "2024-01-01 00:00:00"


def _t(spark, d, name):
    return T.read_table(spark, d, name)


# Landing files and ledgers

def new_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each incremental job reads on its next run."""
    return landing_reports.new_files(_t(spark, tables_dir, T.LANDING_FILES),
                                     _t(spark, tables_dir, T.RUN_HISTORY))


def current_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's watermark, last run date and number of recorded runs."""
    return landing_reports.current_watermarks(_t(spark, tables_dir, T.RUN_HISTORY))


def late_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose time is older than a file named before them in their folder."""
    return landing_reports.late_files(_t(spark, tables_dir, T.LANDING_FILES))


def landing_file_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files against the rows each table attributes to them."""
    return landing_reports.row_reconciliation(
        _t(spark, tables_dir, T.LANDING_FILES),
        link_rows=_t(spark, tables_dir, T.LINK_LOG),
        event_rows=_t(spark, tables_dir, T.CAREGIVER_EVENTS),
        rating_rows=_t(spark, tables_dir, T.RATING_UPDATES))


def ingestion_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link file: rows, file time, load times and rows about much older changes."""
    return landing_reports.ingestion_lag(_t(spark, tables_dir, T.LINK_LOG),
                                         _t(spark, tables_dir, T.LANDING_FILES))


# Validation and quarantine

def _quarantined(spark, failing, label):
    return quality.write_quarantine(failing, new_work_folder(spark, label))


def institution_code_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-dimension rows with missing, colliding or untrimmed codes."""
    return quality.institution_code_problems(_t(spark, tables_dir, T.INSTITUTIONS))


def link_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine link-log rows with malformed ids or unknown sources."""
    failing = quality.link_log_validation(_t(spark, tables_dir, T.LINK_LOG),
                                          _t(spark, tables_dir, T.INSTITUTIONS))
    return _quarantined(spark, failing, "quarantine-link-log")


def caregiver_events_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine caregiver events the status job would mis-handle."""
    failing = quality.caregiver_events_validation(_t(spark, tables_dir, T.CAREGIVER_EVENTS))
    return _quarantined(spark, failing, "quarantine-caregiver-events")


def rating_flags_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine flag rows the seed enrichment cannot use as they are."""
    failing = quality.rating_flags_validation(_t(spark, tables_dir, T.RATING_FLAGS))
    return _quarantined(spark, failing, "quarantine-rating-flags")


def rating_updates_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine spool rows the rating update cannot use reliably.

    The rows that pass every rule are written alongside as the clean spool
    an update can read (``quality.split_spool``).
    """
    folder = new_work_folder(spark, "rating-spool")
    quarantine, _ = quality.split_spool(_t(spark, tables_dir, T.RATING_UPDATES), folder)
    return quarantine


def duplicate_link_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated link-log rows with their number of copies."""
    return quality.exact_duplicates(_t(spark, tables_dir, T.LINK_LOG))


def caregiver_event_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM record ids delivered more than once, and whether the copies agree."""
    return quality.repeated_ids(_t(spark, tables_dir, T.CAREGIVER_EVENTS), "Id")


def link_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and distinct counts per link-log column."""
    return quality.column_profile(_t(spark, tables_dir, T.LINK_LOG))


def staging_key_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated merge keys of both staging tables."""
    cg = quality.key_health(_t(spark, tables_dir, T.CAREGIVER_STAGING), "EDIPI",
                            "caregiver_staging")
    rt = quality.key_health(_t(spark, tables_dir, T.RATING_STAGING), "edipi", "rating_staging")
    return cg.unionByName(rt)


# Link log monitoring

def link_churn_by_source_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly inserts, updates and deletes per source."""
    return reports.link_churn(_t(spark, tables_dir, T.LINK_LOG))


def links_per_person_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 persons with the most current links."""
    return reports.links_per_person_top(current_person_links(spark, tables_dir), 100)


def link_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link: versions, deletions, time span and whether it is current."""
    return reports.link_version_history(_t(spark, tables_dir, T.LINK_LOG))


def person_links_changed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with link versions ingested at or after the change-feed bound."""
    return reports.changed_since(_t(spark, tables_dir, T.LINK_LOG), ts_lit(CHANGED_SINCE))


def approx_distinct_persons_per_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct persons per source per ingestion day."""
    return reports.approx_persons_per_source_day(_t(spark, tables_dir, T.LINK_LOG))


def approx_links_per_person_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of current links per person, per source."""
    return reports.approx_links_per_person_quantiles(current_person_links(spark, tables_dir))


def shared_identifier_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons transitively linked through shared local ids, grouped into clusters."""
    edges = graph.shared_identifier_edges(current_person_links(spark, tables_dir),
                                          identity.PERSON, "MVIInstitutionSID",
                                          identity.LOCAL_ID)
    return graph.clusters(graph.connected_components(edges), identity.PERSON)


# Caregiver events

def caregiver_status_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly event counts by status and applicant type."""
    return reports.caregiver_counts_by_month(_t(spark, tables_dir, T.CAREGIVER_EVENTS))


def caregiver_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a case moves from one status to the next."""
    return reports.status_transitions(_t(spark, tables_dir, T.CAREGIVER_EVENTS))


# Flagged cohort

def cohort_size_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort links and persons per source."""
    return cohort.cohort_size_by_source(_t(spark, tables_dir, T.LINK_LOG))


def pow_cohort_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort links whose person is missing from the rating table, two NULL rules."""
    return cohort.gap_check(_t(spark, tables_dir, T.LINK_LOG), _t(spark, tables_dir, T.CROSSWALK),
                            _t(spark, tables_dir, T.RATING_STAGING))


def pow_cohort_missing_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort persons missing from the rating table, with their known ids."""
    return cohort.missing_people(_t(spark, tables_dir, T.LINK_LOG),
                                 _t(spark, tables_dir, T.CROSSWALK),
                                 _t(spark, tables_dir, T.RATING_STAGING))
