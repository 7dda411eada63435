"""Caregiver status queries: owner lookup, seed, upsert runs and their reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.columns import ts_lit
from idweave.operators.compare import bag_diff
from idweave.plans import caregiver, owners, rating
from idweave.queries.identity import rebuilt_crosswalk
from idweave.session import new_work_folder
from idweave.sources import tables as T
from idweave.sources.schemas import CAREGIVER_STAGING_SCHEMA
from idweave.sources.store import RunInterrupted, TableStore

# Report date for eligibility (benefits ending on or after it stay eligible).
AS_OF = _dt.date(2024, 2, 1)
# Run date the ledger-writing queries record.
RUN_DATE = _dt.date(2024, 2, 1)
# Lower bound of the downstream extract.
EXTRACT_SINCE = "2023-12-01 00:00:00"


def _owners(spark, d):
    return owners.edipi_owner_lookup(T.read_table(spark, d, T.LINK_LOG))


def edipi_owner_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per defense-source EDIPI, the most recently ingested active owner(s)."""
    return _owners(spark, tables_dir)


def edipi_owner_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EDIPIs whose newest owner is not a single person."""
    return owners.owner_conflicts(_owners(spark, tables_dir))


def persons_with_multiple_edipis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons the owner lookup credits with several EDIPIs, with their crosswalk EDIPI."""
    return owners.persons_with_multiple_edipis(_owners(spark, tables_dir),
                                               rebuilt_crosswalk(spark, tables_dir))


def crosswalk_owner_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EDIPIs the owner lookup and a crosswalk rebuild give to different persons."""
    return owners.crosswalk_owner_disagreement(_owners(spark, tables_dir),
                                               rebuilt_crosswalk(spark, tables_dir))


def caregiver_staging_owner_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows whose EDIPI is no longer owned by the stored caregiver."""
    return owners.staging_owner_changes(T.read_table(spark, tables_dir, T.CAREGIVER_STAGING),
                                        _owners(spark, tables_dir))


def _seed_rows(spark, d):
    return caregiver.seed_load(T.read_table(spark, d, T.CAREGIVER_SEED), _owners(spark, d), AS_OF)


def caregiver_staging_seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the status table in a new store (only because it is absent) and return it."""
    store = TableStore(spark, new_work_folder(spark, "caregiver"))
    caregiver.ensure_seeded(store, T.read_table(spark, tables_dir, T.CAREGIVER_SEED),
                            _owners(spark, tables_dir), AS_OF, RUN_DATE)
    return store.current(CAREGIVER_STAGING_SCHEMA)


def _ledger_watermark(spark, d):
    history = T.read_table(spark, d, T.RUN_HISTORY)
    return history.where(F.col("job") == caregiver.JOB).agg(
        F.max("modification_time")).first()[0]


def _source_parts(spark, d, watermark):
    files = caregiver.selected_event_files(T.read_table(spark, d, T.LANDING_FILES), watermark)
    return caregiver.source_for_files(T.read_table(spark, d, T.CAREGIVER_EVENTS), files,
                                      _owners(spark, d), AS_OF)


def caregiver_upsert_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge source of the next run: newest eligible primary events of new files."""
    return _source_parts(spark, tables_dir, _ledger_watermark(spark, tables_dir))[0]


def adopted_caregiver_store(spark: SparkSession, tables_dir: str) -> TableStore:
    store = TableStore(spark, new_work_folder(spark, "caregiver"))
    store.adopt(T.table_path(tables_dir, T.CAREGIVER_STAGING),
                history=T.read_table(spark, tables_dir, T.RUN_HISTORY))
    return store


def _run(spark, d, store, **kw):
    return caregiver.run_caregiver(
        store, T.read_table(spark, d, T.CAREGIVER_EVENTS), _owners(spark, d),
        T.read_table(spark, d, T.LANDING_FILES), AS_OF, run_date=RUN_DATE, **kw)


def caregiver_status_incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert events of files newer than the ledger watermark; return the new table."""
    store = adopted_caregiver_store(spark, tables_dir)
    _run(spark, tables_dir, store)
    return store.current(CAREGIVER_STAGING_SCHEMA)


def caregiver_run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caregiver ledger after one incremental run.

    It counts files and events, so EDIPIs with conflicting rows are held back
    from the table and don't keep the run from being recorded.
    """
    store = adopted_caregiver_store(spark, tables_dir)
    _run(spark, tables_dir, store, hold_conflicts=True)
    return caregiver.caregiver_ledger(store)


def caregiver_status_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped between table and ledger writes, then restarted twice."""
    store = adopted_caregiver_store(spark, tables_dir)
    try:
        _run(spark, tables_dir, store, stop_before_ledger=True)
    except RunInterrupted:
        pass
    _run(spark, tables_dir, store)
    _run(spark, tables_dir, store)
    return store.current(CAREGIVER_STAGING_SCHEMA)


def first_run_store(spark: SparkSession, tables_dir: str) -> TableStore:
    store = TableStore(spark, new_work_folder(spark, "caregiver"))
    _run(spark, tables_dir, store, seed=T.read_table(spark, tables_dir, T.CAREGIVER_SEED))
    return store


def caregiver_status_first_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run: seed the table, then upsert every event file after the seed date."""
    return first_run_store(spark, tables_dir).current(CAREGIVER_STAGING_SCHEMA)


def caregiver_upsert_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging keys that two or more rows of the next merge source would update."""
    source = caregiver_upsert_source(spark, tables_dir)
    return caregiver.upsert_conflicts(T.read_table(spark, tables_dir, T.CAREGIVER_STAGING), source)


def caregiver_upsert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of the next caregiver upsert."""
    source = caregiver_upsert_source(spark, tables_dir)
    return caregiver.upsert_summary(T.read_table(spark, tables_dir, T.CAREGIVER_STAGING), source)


def caregiver_staging_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored status table against a from-scratch first run, as bags of rows."""
    stored = T.read_table(spark, tables_dir, T.CAREGIVER_STAGING)
    fresh = caregiver_status_first_run(spark, tables_dir)
    return bag_diff(stored.select(*caregiver.STAGING_COLUMNS),
                    fresh.select(*caregiver.STAGING_COLUMNS))


def caregiver_events_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest eligible primary event per caregiver and veteran over all events."""
    events = T.read_table(spark, tables_dir, T.CAREGIVER_EVENTS)
    return caregiver.collapse_newest_events(caregiver.eligible_primary_events(events, AS_OF))


def caregivers_with_multiple_veterans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caregivers linked to several veterans in primary-caregiver events."""
    return caregiver.multiple_veterans(T.read_table(spark, tables_dir, T.CAREGIVER_EVENTS))


def staging_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status table by status, with rows still eligible on the report date."""
    return caregiver.status_summary(T.read_table(spark, tables_dir, T.CAREGIVER_STAGING), AS_OF)


def caregiver_extract_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows created or updated at or after the extract bound."""
    from idweave.plans.audit import extract_since

    return extract_since(T.read_table(spark, tables_dir, T.CAREGIVER_STAGING),
                         ts_lit(EXTRACT_SINCE))


def caregiver_event_veteran_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each caregiver event with the disability rating that the veteran held on that day."""
    return caregiver.veteran_ratings(T.read_table(spark, tables_dir, T.CAREGIVER_EVENTS),
                                     T.read_table(spark, tables_dir, T.CROSSWALK),
                                     rating.history_periods(T.read_table(spark, tables_dir, T.RATING_UPDATES)))


def caregiver_month_end_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caregiver cases in each status at the end of every month."""
    return caregiver.month_end_census(T.read_table(spark, tables_dir, T.CAREGIVER_EVENTS))
