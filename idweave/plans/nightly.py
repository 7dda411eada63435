"""The nightly run: crosswalk, caregiver table and rating table in one go.

New link-log files update the crosswalk, new event files the caregiver table,
and a new spool, linked through the new crosswalk, the rating table.  The
three become current together, with the ledger rows of the run.  What changed
for the recipient of the combined status feed is the run's result.

The single jobs stop when several source rows would update one stored row.
A nightly run must not fail for one person's sake: it holds that EDIPI back.
Its stored rows stay, its source rows go to the quarantine table, and the
delivery says so.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from idweave.functions.columns import CROSSWALK_SOURCES
from idweave.operators.joins import broadcast_if_small
from idweave.operators.merge import upsert_or_hold
from idweave.plans import caregiver, crosswalk_job, identity, owners, rating
from idweave.plans.audit import combined_status
from idweave.plans.quality import check_source_dimension
from idweave.sources import landing
from idweave.sources.schemas import CAREGIVER_STAGING_SCHEMA, CROSSWALK_SCHEMA, RATING_STAGING_SCHEMA
from idweave.sources.table_group import TableGroup

CROSSWALK, CAREGIVERS, RATINGS, QUARANTINE = "crosswalk", "caregivers", "ratings", "quarantine"
# Source rows held back: the run's date, the table they were meant for, and the row as JSON.
QUARANTINE_SCHEMA = StructType([StructField("run_date", DateType())] + [
    StructField(name, StringType()) for name in ("table", "EDIPI", "source_row")])
_RUN = ("job string, run_date date, modification_time long, number_of_files long, upsert_rows long, "
        "deduped_upsert_rows long, batch_id string")


def changed_records(before: DataFrame, after: DataFrame, held: DataFrame) -> DataFrame:
    """Records of the feed that are new, differ from before, or whose EDIPI is in ``held``."""
    values = [c for c in after.columns if c != "EDIPI"]
    old = before.select("EDIPI", F.struct(*values).alias("old"))
    keys = broadcast_if_small(held.select("EDIPI").distinct()).withColumn("held", F.lit(True))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col("old")[c]) for c in values])
    change = F.when(F.col("old").isNull(), "added").when(same, "unchanged").otherwise("changed")
    return (after.join(old, "EDIPI", "left").join(keys, "EDIPI", "left")
            .select("EDIPI", change.alias("change"), F.coalesce("held", F.lit(False)).alias("held_back"), *values)
            .where("held_back OR change != 'unchanged'"))


def run_nightly(store: TableGroup, links: DataFrame, events: DataFrame | landing.Opener, updates: DataFrame,
                institutions: DataFrame, manifest: DataFrame, as_of: _dt.date,
                run_date: _dt.date | None = None) -> DataFrame:
    """Bring the three tables of ``store`` up to date and return what changed in the feed.

    ``events`` opens the event files newer than the ledger's watermark, or is
    a table of their rows.  Files and spools that the ledger has are not
    applied again, so a run without new ones changes nothing.
    """
    run_date = run_date or _dt.date.today()
    check_source_dimension(institutions, CROSSWALK_SOURCES)
    spark, seq = store.spark, str(store.next_seq())
    before = combined_status(store.table(CAREGIVERS, CAREGIVER_STAGING_SCHEMA),
                             store.table(RATINGS, RATING_STAGING_SCHEMA))
    new: dict[str, str] = {}
    runs, held, kept = [], [], []

    def merge(name: str, schema: StructType, source: DataFrame, key: str) -> None:
        rows = source.select(*schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(rows)
        table, back = upsert_or_hold(store.table(name, schema), rows, key)
        new[name] = store.write(table)
        held.append(back.select(F.lit(run_date).alias("run_date"), F.lit(name).alias("table"),
                                F.col(key).alias("EDIPI"),
                                F.to_json(F.struct(*back.columns), {"ignoreNullFields": "false"}).alias("source_row")))

    try:
        listed = landing.folder_files(manifest, crosswalk_job.LINK_FOLDER)
        files = landing.newer_than(listed, store.watermark(crosswalk_job.JOB))
        if chosen := landing.ordered_files(files):
            new[CROSSWALK] = store.write(identity.crosswalk_apply_batch(
                store.table(CROSSWALK, CROSSWALK_SCHEMA), landing.rows_of_files(links, files), institutions
            ).select(*CROSSWALK_SCHEMA.fieldNames()))
            runs.append((crosswalk_job.JOB, run_date, landing.newest_time(listed), len(chosen), None, None,
                         crosswalk_job.batch_id(crosswalk_job.JOB, chosen, seq)))
        # Read back, so that every later step links by the very rows that are published.
        crosswalk = (spark.read.schema(CROSSWALK_SCHEMA).parquet(new[CROSSWALK]) if CROSSWALK in new
                     else store.table(CROSSWALK, CROSSWALK_SCHEMA))

        files = caregiver.selected_event_files(manifest, store.watermark(caregiver.JOB))
        if chosen := landing.ordered_files(files):
            observed = Observation("nightly_events")
            eligible = caregiver.eligible_primary_events(landing.rows_of_files(events, files), as_of).observe(
                observed, F.count(F.lit(1)).alias("rows"))
            collapsed = caregiver.collapse_newest_events(eligible).persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(collapsed)
            newest = landing.newest_time(landing.folder_files(manifest, caregiver.FOLDER))
            deduped = collapsed.count()
            runs.append((caregiver.JOB, run_date, newest, len(chosen), observed.get["rows"], deduped,
                         crosswalk_job.batch_id(caregiver.JOB, chosen, seq)))
            merge(CAREGIVERS, CAREGIVER_STAGING_SCHEMA,
                  caregiver.upsert_source(collapsed, owners.edipi_owner_lookup(links)), "EDIPI")

        spools = [(r[0], 0) for r in updates.select("source_file").distinct().orderBy("source_file").collect()]
        spool_id = crosswalk_job.batch_id(rating.JOB, spools, "")
        if spools and not store.has_batch(spool_id):
            runs.append((rating.JOB, run_date, None, len(spools), None, None, spool_id))
            merge(RATINGS, RATING_STAGING_SCHEMA, rating.update_source(updates, crosswalk), "edipi")

        back = reduce(DataFrame.unionByName, held, spark.createDataFrame([], QUARANTINE_SCHEMA))
        held_now = store.write(back)
    finally:
        for frame in kept:
            frame.unpersist()
    quarantined = spark.read.schema(QUARANTINE_SCHEMA).parquet(held_now)
    new[QUARANTINE] = (store.write(store.table(QUARANTINE, QUARANTINE_SCHEMA).unionByName(quarantined))
                       if store.has_table(QUARANTINE) else held_now)
    store.publish(new, spark.createDataFrame(runs, _RUN))
    after = combined_status(store.table(CAREGIVERS, CAREGIVER_STAGING_SCHEMA),
                            store.table(RATINGS, RATING_STAGING_SCHEMA))
    return changed_records(before, after, quarantined)
