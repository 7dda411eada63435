"""The caregiver status job.

The status table holds one row per caregiver EDIPI (merge key ``EDIPI``).  It
is seeded once from a workbook extract and then kept current from CRM event
files: eligible primary-caregiver events, newest per caregiver and veteran,
copies collapsed, EDIPI attached from the owner lookup, newest per EDIPI and
caregiver, then upserted.  Each run records a ledger row keyed by the
listing watermark (the newest modification time in the landing folder).

Eligibility is an OR: status ``Approved`` or ``Pending Revocation/Discharge``,
or a benefits end date on or after the report date, or no end date.  It runs
before the newest-event selection, so a revocation with a past end date is
discarded and an older approval stays.  Event times are not compared with
the table, so an older event in a later file replaces a newer row.
"""

from __future__ import annotations

import logging

import datetime as _dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from idweave.functions.columns import (ALWAYS_ELIGIBLE_STATUSES, PRIMARY_CAREGIVER, eligible,
                                       id_prefix, int_id, ts_lit)
from idweave.operators.merge import conflicting_keys, upsert, upsert_counters, upsert_or_hold
from idweave.operators.versions import keep_greatest
from idweave.plans.identity import PERSON
from idweave.sources import landing
from idweave.sources.schemas import CAREGIVER_STAGING_SCHEMA
from idweave.sources.store import TableStore

LOG = logging.getLogger(__name__)
JOB = "caregiver_status"
FOLDER = "caregiver"
NAME_RULE = "csv"
# Time stamped on seeded rows: the date of the one-time workbook extract.
SEED_TIME = "2023-10-31 00:00:00"
# First-run watermark: files modified after the seed extract (epoch ms, UTC).
SEED_WATERMARK_MS = 1698710400000
STAGING_COLUMNS = CAREGIVER_STAGING_SCHEMA.fieldNames()


def _staging_row(edipi, icn, status, begin, end, created) -> list:
    return [
        edipi.alias("EDIPI"), icn.alias("ICN"), F.lit("CG").alias("Batch_CD"),
        F.lit(None).cast("int").alias("SC_Combined_Disability_Percentage"),
        F.lit(None).cast("string").alias("PT_Indicator"),
        F.lit(None).cast("string").alias("Individual_Unemployability"),
        begin.cast("date").alias("Status_Begin_Date"),
        F.lit(None).cast("string").alias("Status_Last_Update"),
        end.cast("date").alias("Status_Termination_Date"),
        status.alias("Status"),
        created.cast("timestamp").alias("SDP_Event_Created_Timestamp"),
    ]


def seed_load(seed: DataFrame, owners: DataFrame, as_of, seed_time=SEED_TIME) -> DataFrame:
    """Seed rows: eligible caregivers of the extract with their owner EDIPI.

    Applicant type is not filtered and rows are not deduplicated.  A
    caregiver without an owner is dropped; one with k owners gives k rows.
    """
    rows = seed.where(eligible("caregiver_status", F.to_date("benefits_end_date"), as_of))
    rows = rows.withColumn("__icn", id_prefix("person_icn"))
    own = owners.select(F.col("EDIPI").alias("__edipi"), F.col(PERSON).alias("__owner"))
    j = rows.join(own, rows["__icn"] == own["__owner"], "inner")
    return j.select(*_staging_row(F.col("__edipi"), F.col("__icn"), F.col("caregiver_status"),
                                  F.to_date("dispositioned_date"),
                                  F.to_date("benefits_end_date"), ts_lit(seed_time)))


def eligible_primary_events(events: DataFrame, as_of, per: Sequence[str] = ()) -> DataFrame:
    """Events of primary caregivers that pass the eligibility test, with short ids.

    The columns ``per``, such as a file's number, are kept.
    """
    return (events
            .where(F.coalesce(F.col("Applicant_Type__c") == PRIMARY_CAREGIVER, F.lit(False))
                   & eligible("Caregiver_Status__c", "Benefits_End_Date__c", as_of))
            .select(*per, id_prefix("Caregiver_ICN__c").alias("CG_ICN"),
                    id_prefix("Veteran_ICN__c").alias("Veteran_ICN"),
                    F.col("Caregiver_Status__c").alias("Status"),
                    F.col("Dispositioned_Date__c").alias("Status_Begin_Date"),
                    F.col("Benefits_End_Date__c").alias("Status_Termination_Date"),
                    F.col("CreatedDate").alias("Event_Created_Date")))


def collapse_newest_events(eligible_events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Newest events per (caregiver, veteran), identical copies collapsed and counted.

    Each value of the ``per`` columns is judged by itself.
    """
    newest = keep_greatest(eligible_events, [*per, "CG_ICN", "Veteran_ICN"], "Event_Created_Date")
    return newest.groupBy(*eligible_events.columns).agg(F.count(F.lit(1)).alias("count"))


def upsert_source(collapsed: DataFrame, owners: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Merge source rows: collapsed events with the caregiver's EDIPI.

    Rows without an owner are dropped; per (EDIPI, caregiver) every row with
    the newest event time is kept, so rows for different veterans stay apart.
    Each value of the ``per`` columns, which are kept, gives a source of its own.
    """
    own = owners.select(F.col("EDIPI").alias("__edipi"), F.col(PERSON).alias("__owner"))
    j = collapsed.join(own, collapsed["CG_ICN"] == own["__owner"], "inner")
    rows = j.select(*_staging_row(F.col("__edipi"), F.col("CG_ICN"), F.col("Status"),
                                  F.col("Status_Begin_Date"), F.col("Status_Termination_Date"),
                                  F.col("Event_Created_Date")), *per)
    return keep_greatest(rows, [*per, "EDIPI", "ICN"], "SDP_Event_Created_Timestamp")


def selected_event_files(manifest: DataFrame, watermark) -> DataFrame:
    """Caregiver landing files the next run reads: name contains ``csv``, newer than W."""
    return landing.newer_than(landing.folder_files(manifest, FOLDER, NAME_RULE), watermark)


def source_for_files(events: DataFrame, files: DataFrame, owners: DataFrame, as_of):
    """(merge source, eligible events, collapsed events) for the rows of ``files``."""
    batch = landing.rows_of_files(events, files)
    elig = eligible_primary_events(batch, as_of)
    collapsed = collapse_newest_events(elig)
    return upsert_source(collapsed, owners), elig, collapsed


SEED_JOB = "caregiver_status_seed"
SEED_BATCH = "seed"


def ensure_seeded(store: TableStore, seed: DataFrame, owners: DataFrame, as_of,
                  run_date: _dt.date | None = None) -> bool:
    """Write the seeded status table as the first snapshot, only if absent."""
    if store.exists():
        return False
    store.commit(seed_load(seed, owners, as_of).select(*STAGING_COLUMNS), SEED_JOB,
                 SEED_BATCH, run_date=run_date or _dt.date.today())
    return True


def run_caregiver(store: TableStore, events: DataFrame | landing.Opener, owners: DataFrame,
                  manifest: DataFrame, as_of, run_date: _dt.date | None = None,
                  seed: DataFrame | None = None, stop_before_ledger: bool = False,
                  hold_conflicts: bool = False) -> str:
    """Seed the status table when the store is empty, then upsert new event files.

    A run in which several source rows would update one stored row fails.
    With ``hold_conflicts`` it leaves the stored rows of these EDIPIs as they
    are, applies the rest and is recorded; its counters are those of the files.
    Returns ``"no new files"``, ``"already applied"`` or ``"upserted"``.
    """
    from idweave.plans.crosswalk_job import batch_id

    run_date = run_date or _dt.date.today()
    left_over = store.unfinished()
    if left_over:
        LOG.warning("caregiver status: %d snapshot(s) of an unfinished run are ignored: %s",
                    len(left_over), left_over)
    if not store.exists():
        if seed is None:
            raise ValueError("the status table does not exist; a seed extract is required")
        ensure_seeded(store, seed, owners, as_of, run_date)
    watermark = store.watermark(JOB)
    if watermark is None and store.has_batch(SEED_BATCH):
        watermark = SEED_WATERMARK_MS
    files = selected_event_files(manifest, watermark)
    chosen = landing.ordered_files(files)
    if not chosen:
        return "no new files"
    head = store._head()
    bid = batch_id(JOB, chosen, head["snapshot"])
    if store.has_batch(bid):
        return "already applied"
    batch = landing.rows_of_files(events, files)
    observed = Observation("caregiver_run")
    elig = eligible_primary_events(batch, as_of).observe(
        observed, F.count(F.lit(1)).alias("upsert_rows"))
    # The collapsed events and the merge source are small next to the raw
    # batch; keep them for the validation, the counters and the write, which
    # would otherwise recompute the batch each time.
    collapsed = collapse_newest_events(elig).persist(StorageLevel.MEMORY_AND_DISK)
    source = upsert_source(collapsed, owners).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        deduped = collapsed.count()
        target = store.current(CAREGIVER_STAGING_SCHEMA)
        if hold_conflicts:
            table, held = upsert_or_hold(target, source, "EDIPI")
            if rows := held.count():
                LOG.warning("caregiver status: %d source row(s) of conflicting EDIPIs are held back", rows)
        else:
            table = upsert(target, source, "EDIPI")
        listing_time = landing.newest_time(landing.folder_files(manifest, FOLDER))
        store.commit(table.select(*STAGING_COLUMNS), JOB, bid, run_date=run_date,
                     modification_time=listing_time, number_of_files=len(chosen),
                     upsert_rows=observed.get["upsert_rows"], deduped_upsert_rows=deduped,
                     stop_before_ledger=stop_before_ledger)
    finally:
        source.unpersist()
        collapsed.unpersist()
    return "upserted"


def caregiver_ledger(store: TableStore) -> DataFrame:
    """The caregiver run ledger, a later row replacing earlier ones of its watermark."""
    rows = store.job_ledger(JOB, "modification_time")
    return rows.select("run_date",
                       F.col("modification_time").cast("bigint").alias("modification_time"),
                       F.col("number_of_files").cast("bigint").alias("number_of_upserts"),
                       F.col("upsert_rows").cast("bigint").alias("upsert_rows"),
                       F.col("deduped_upsert_rows").cast("bigint").alias("deduped_upsert_rows"))


def upsert_conflicts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Staging keys two or more source rows would update, with the persons involved."""
    bad = conflicting_keys(target, source, "EDIPI")
    persons = (source.where(F.col("EDIPI").isNotNull()).groupBy("EDIPI")
               .agg(F.count_distinct("ICN").alias("persons")))
    return bad.join(persons, "EDIPI", "left").select(
        "EDIPI", F.col("source_rows").cast("bigint"), F.col("target_rows").cast("bigint"),
        F.col("persons").cast("bigint"))


def upsert_summary(target: DataFrame, source: DataFrame) -> DataFrame:
    return upsert_counters(target, source, "EDIPI")


def multiple_veterans(events: DataFrame) -> DataFrame:
    """Caregivers with two or more veterans in primary-caregiver events."""
    rows = (events.where(F.coalesce(F.col("Applicant_Type__c") == PRIMARY_CAREGIVER,
                                    F.lit(False)))
            .select(id_prefix("Caregiver_ICN__c").alias("CG_ICN"),
                    id_prefix("Veteran_ICN__c").alias("Veteran_ICN"), "CreatedDate"))
    return (rows.where(F.col("CG_ICN").isNotNull()).groupBy("CG_ICN")
            .agg(F.count_distinct("Veteran_ICN").alias("veterans"),
                 F.count(F.lit(1)).alias("events"),
                 F.max("CreatedDate").alias("newest_created"))
            .where(F.col("veterans") >= 2))


def status_summary(staging: DataFrame, as_of) -> DataFrame:
    """Status table per status: rows, rows still eligible on ``as_of``, EDIPIs."""
    elig = eligible("Status", "Status_Termination_Date", as_of)
    return staging.groupBy("Status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(elig, F.lit(1))).alias("eligible_rows"),
        F.count_distinct("EDIPI").alias("edipis"))


def veteran_ratings(events: DataFrame, crosswalk: DataFrame, periods: DataFrame) -> DataFrame:
    """Each event with the ratings that its veteran held on the day it was created.

    ``periods`` are those of :func:`idweave.plans.rating.history_periods`.
    Equal events count once; one without a rating in force keeps one row.
    """
    event = events.distinct().select(
        "Id", id_prefix("Caregiver_ICN__c").alias("CG_ICN"), id_prefix("Veteran_ICN__c").alias("Veteran_ICN"),
        "Caregiver_Status__c", F.to_date("CreatedDate").alias("event_date"))
    participants = crosswalk.select(F.col(PERSON).alias("__veteran"), int_id("participant_id").alias("PTCPNT_ID")
                                    ).distinct()
    held = participants.join(periods, "PTCPNT_ID")
    in_force = ((F.col("Veteran_ICN") == F.col("__veteran")) & (F.col("valid_from") <= F.col("event_date"))
                & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("event_date"))))
    return event.join(held, in_force, "left").select(
        *event.columns, "PTCPNT_ID", "valid_from", "CMBNED_DEGREE_DSBLTY", "DSBL_TYP_CD")


def month_end_census(events: DataFrame) -> DataFrame:
    """Cases per status at the end of every month, those without news that month included.

    A case is a caregiver and a veteran and stands at its newest event so
    far.  Only its last event of each month enters the window that finds how
    long it held, so a case has at most one row per month there.
    """
    status = ["CreatedDate", "LastModifiedDate", "Id", "Caregiver_Status__c", "Benefits_End_Date__c"]
    rows = events.where("CreatedDate IS NOT NULL AND Caregiver_ICN__c IS NOT NULL AND Veteran_ICN__c IS NOT NULL")
    monthly = rows.groupBy(
        id_prefix("Caregiver_ICN__c").alias("caregiver"), id_prefix("Veteran_ICN__c").alias("veteran"),
        F.trunc(F.to_date("CreatedDate"), "month").alias("month")).agg(F.max(F.struct(*status)).alias("at"))
    last_month = rows.agg(F.trunc(F.to_date(F.max("CreatedDate")), "month")).first()[0]
    until = F.coalesce(F.add_months(F.lead("month").over(
        Window.partitionBy("caregiver", "veteran").orderBy("month")), -1), F.lit(last_month).cast("date"))
    standing = monthly.withColumn("until", until).select(
        "caregiver", F.col("at.Caregiver_Status__c"), F.col("at.Benefits_End_Date__c").alias("ends"),
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")).withColumn(
        "month_end", F.last_day("month"))
    eligible_then = (F.coalesce(F.col("Caregiver_Status__c").isin(*ALWAYS_ELIGIBLE_STATUSES), F.lit(False))
                     | F.col("ends").isNull() | (F.col("ends") >= F.col("month_end")))
    return standing.groupBy("month_end", "Caregiver_Status__c").agg(
        F.count(F.lit(1)).alias("cases"), F.count_distinct("caregiver").alias("caregivers"),
        F.count_if(eligible_then).alias("eligible"))
