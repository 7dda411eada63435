"""Identity queries: current links, ambiguity, crosswalk rebuild and updates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.columns import ts_lit
from idweave.plans import crosswalk_job, history, identity
from idweave.session import new_work_folder
from idweave.sources import tables as T
from idweave.sources.schemas import CROSSWALK_SCHEMA
from idweave.sources.store import TableStore

# Run date the ledger-writing queries record.
RUN_DATE = _dt.date(2024, 2, 1)
# Moment for the point-in-time rebuild.
AS_OF = "2023-12-01 00:00:00"
# Ingestion cut-off for the changed-since queries.
CHANGED_SINCE = "2024-01-01 00:00:00"


def _links(spark, d):
    return T.read_table(spark, d, T.LINK_LOG)


def _inst(spark, d):
    return T.read_table(spark, d, T.INSTITUTIONS)


def current_person_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current live version of each link in the three crosswalk sources."""
    return identity.current_links(_links(spark, tables_dir), _inst(spark, tables_dir))


def unambiguous_person_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current links that are one-to-one within their source."""
    return identity.unambiguous_links(current_person_links(spark, tables_dir))


def ambiguous_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current links dropped as ambiguous, with conflict counts per direction."""
    return identity.ambiguous_link_report(current_person_links(spark, tables_dir))


def rebuilt_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk rebuilt from the whole link log (lazy, nothing written)."""
    return identity.crosswalk_rebuild(_links(spark, tables_dir), _inst(spark, tables_dir))


def crosswalk_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the crosswalk job against an empty store: a full rebuild from every
    listed link-log file, committed as a snapshot with its ledger row, and
    return the committed table."""
    store = TableStore(spark, new_work_folder(spark, "crosswalk"))
    crosswalk_job.run_crosswalk(store, _links(spark, tables_dir), _inst(spark, tables_dir),
                                T.read_table(spark, tables_dir, T.LANDING_FILES),
                                run_date=RUN_DATE)
    return store.current(CROSSWALK_SCHEMA)


def adopted_crosswalk_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """A new store holding the stored crosswalk and the run history as its ledger."""
    store = TableStore(spark, new_work_folder(spark, "crosswalk"))
    store.adopt(T.table_path(tables_dir, T.CROSSWALK),
                history=T.read_table(spark, tables_dir, T.RUN_HISTORY))
    return store


def crosswalk_incremental_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply link-log files newer than the ledger watermark to the stored
    crosswalk, record the run, and return the committed table."""
    store = adopted_crosswalk_store(spark, tables_dir)
    crosswalk_job.run_crosswalk(store, _links(spark, tables_dir), _inst(spark, tables_dir),
                                T.read_table(spark, tables_dir, T.LANDING_FILES),
                                run_date=RUN_DATE)
    return store.current(CROSSWALK_SCHEMA)


def crosswalk_run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosswalk ledger after one incremental run on the run date."""
    store = adopted_crosswalk_store(spark, tables_dir)
    crosswalk_job.run_crosswalk(store, _links(spark, tables_dir), _inst(spark, tables_dir),
                                T.read_table(spark, tables_dir, T.LANDING_FILES),
                                run_date=RUN_DATE)
    return crosswalk_job.crosswalk_ledger(store)


def crosswalk_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An incremental run stopped between its snapshot and ledger writes,
    then started again: the table of one complete run."""
    from idweave.sources.store import RunInterrupted

    store = adopted_crosswalk_store(spark, tables_dir)
    args = (store, _links(spark, tables_dir), _inst(spark, tables_dir),
            T.read_table(spark, tables_dir, T.LANDING_FILES))
    try:
        crosswalk_job.run_crosswalk(*args, run_date=RUN_DATE, stop_before_ledger=True)
    except RunInterrupted:
        pass
    crosswalk_job.run_crosswalk(*args, run_date=RUN_DATE)
    crosswalk_job.run_crosswalk(*args, run_date=RUN_DATE)
    return store.current(CROSSWALK_SCHEMA)


def crosswalk_replay_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild from files up to the ledger watermark, then apply later files one by one."""
    history = T.read_table(spark, tables_dir, T.RUN_HISTORY)
    w = history.where(F.col("job") == crosswalk_job.JOB).agg(
        F.max("modification_time")).first()[0]
    return crosswalk_job.replay_by_file(_links(spark, tables_dir), _inst(spark, tables_dir),
                                        T.read_table(spark, tables_dir, T.LANDING_FILES),
                                        w if w is not None else -1)


def crosswalk_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons of a full rebuild per combination of filled identifiers."""
    return identity.coverage_summary(rebuilt_crosswalk(spark, tables_dir))


def crosswalk_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild from only the link rows loaded up to a past moment."""
    links = _links(spark, tables_dir).where(
        F.col(identity.INGESTED) <= ts_lit(AS_OF))
    return identity.crosswalk_rebuild(links, _inst(spark, tables_dir))


def crosswalk_changes_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk rows added, removed or changed by rows ingested since a time."""
    links = _links(spark, tables_dir)
    inst = _inst(spark, tables_dir)
    before = identity.crosswalk_rebuild(
        links.where(F.col(identity.INGESTED) < ts_lit(CHANGED_SINCE)), inst)
    after = identity.crosswalk_rebuild(links, inst)
    return identity.changes_between(before, after)


def crosswalk_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored crosswalk differs from a full rebuild, per person and slot."""
    stored = T.read_table(spark, tables_dir, T.CROSSWALK)
    return identity.drift(stored, rebuilt_crosswalk(spark, tables_dir))


def crosswalk_slot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and slot, each value the slot held across crosswalk runs.

    Starts from the stored crosswalk and its run history, applies every
    later link-log file as its own run (one committed table per file),
    then lists for each (person, slot) the islands of consecutive runs that
    held one value, with the run that set it.  For audits of slot drift.
    """
    store = adopted_crosswalk_store(spark, tables_dir)
    crosswalk_job.apply_file_by_file(store, _links(spark, tables_dir), _inst(spark, tables_dir),
                                     T.read_table(spark, tables_dir, T.LANDING_FILES))
    return history.slot_history(store, CROSSWALK_SCHEMA, identity.PERSON, list(identity.SLOTS),
                                job=crosswalk_job.JOB)


def crosswalk_late_file_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored crosswalk with the persons recomputed whom files affect that
    arrived too late for the ledger watermark."""
    store = adopted_crosswalk_store(spark, tables_dir)
    crosswalk_job.repair_late_files(store, _links(spark, tables_dir), _inst(spark, tables_dir),
                                    T.read_table(spark, tables_dir, T.LANDING_FILES), run_date=RUN_DATE)
    return store.current(CROSSWALK_SCHEMA)
