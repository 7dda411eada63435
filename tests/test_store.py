"""Restart, replay and no-new-files behaviour of the incremental jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from idweave.operators.merge import MergeConflictError
from idweave.plans import caregiver, crosswalk_job
from idweave.queries import caregiver as cq
from idweave.queries import identity as iq
from idweave.session import new_work_folder
from idweave.sources import tables as T
from idweave.sources.schemas import CAREGIVER_STAGING_SCHEMA, CROSSWALK_SCHEMA
from idweave.sources.store import RunInterrupted, TableStore

RUN = dt.date(2024, 2, 1)


def rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def crosswalk_args(spark, d, store):
    return (store, T.read_table(spark, d, T.LINK_LOG), T.read_table(spark, d, T.INSTITUTIONS),
            T.read_table(spark, d, T.LANDING_FILES))


def test_stop_before_ledger_then_restart_equals_one_run(spark, sf001):
    clean = iq.adopted_crosswalk_store(spark, sf001)
    assert crosswalk_job.run_crosswalk(*crosswalk_args(spark, sf001, clean), run_date=RUN) == "update"
    stopped = iq.adopted_crosswalk_store(spark, sf001)
    with pytest.raises(RunInterrupted):
        crosswalk_job.run_crosswalk(*crosswalk_args(spark, sf001, stopped), run_date=RUN,
                                    stop_before_ledger=True)
    # Readers still see the adopted table: the orphan snapshot has no ledger row.
    assert rows(stopped.current(CROSSWALK_SCHEMA)) == rows(T.read_table(spark, sf001, T.CROSSWALK))
    assert len(stopped.unfinished()) == 1 and not clean.unfinished()
    assert crosswalk_job.run_crosswalk(*crosswalk_args(spark, sf001, stopped), run_date=RUN) == "update"
    assert rows(stopped.current(CROSSWALK_SCHEMA)) == rows(clean.current(CROSSWALK_SCHEMA))
    # A restart after a finished run changes nothing.
    assert crosswalk_job.run_crosswalk(*crosswalk_args(spark, sf001, stopped), run_date=RUN) == "no new files"
    ledger = crosswalk_job.crosswalk_ledger(stopped).where(f"run_date = DATE'{RUN}'").count()
    assert ledger == 1


def test_rebuild_when_no_crosswalk_exists(spark, sf0001):
    store = TableStore(spark, new_work_folder(spark, "test-crosswalk"))
    assert crosswalk_job.run_crosswalk(*crosswalk_args(spark, sf0001, store), run_date=RUN) == "rebuild"
    assert rows(store.current(CROSSWALK_SCHEMA)) == rows(iq.rebuilt_crosswalk(spark, sf0001))
    assert crosswalk_job.crosswalk_ledger(store).count() == 1


def test_replayed_batch_is_skipped(spark, sf0001):
    store = iq.adopted_crosswalk_store(spark, sf0001)
    args = crosswalk_args(spark, sf0001, store)
    base = store._head()["snapshot"]
    files = crosswalk_job.landing.ordered_files(
        crosswalk_job.landing.newer_than(crosswalk_job.landing.folder_files(args[3], "link_log"),
                                         store.watermark("crosswalk")))
    crosswalk_job.run_crosswalk(*args, run_date=RUN)
    assert store.has_batch(crosswalk_job.batch_id("crosswalk", files, base))


def test_caregiver_restart_keeps_null_keys_single(spark, sf001):
    once = cq.caregiver_status_incremental_upsert(spark, sf001)
    again = cq.caregiver_status_resume_after_stop(spark, sf001)
    assert rows(once) == rows(again)


def test_caregiver_no_new_files_is_a_no_op(spark, sf0001):
    store = cq.adopted_caregiver_store(spark, sf0001)
    owners = cq._owners(spark, sf0001)
    events = T.read_table(spark, sf0001, T.CAREGIVER_EVENTS)
    manifest = T.read_table(spark, sf0001, T.LANDING_FILES)
    assert caregiver.run_caregiver(store, events, owners, manifest, cq.AS_OF, RUN) == "upserted"
    before = store._head()["snapshot"]
    assert caregiver.run_caregiver(store, events, owners, manifest, cq.AS_OF, RUN) == "no new files"
    assert store._head()["snapshot"] == before


def test_work_folders_are_fresh(spark):
    a, b = new_work_folder(spark, "x"), new_work_folder(spark, "x")
    assert a != b and not os.path.exists(a)


def test_conflicting_edipis_are_held_back_or_stop_the_run(spark, sf0001):
    store = cq.adopted_caregiver_store(spark, sf0001)
    events = T.read_table(spark, sf0001, T.CAREGIVER_EVENTS)
    manifest = T.read_table(spark, sf0001, T.LANDING_FILES)
    source = cq.caregiver_upsert_source(spark, sf0001).where("EDIPI IS NOT NULL")
    stored = store.current(CAREGIVER_STAGING_SCHEMA)
    edipi, first = source.join(stored.select("EDIPI"), "EDIPI", "left_semi").orderBy("EDIPI").select("EDIPI", "ICN").first()
    second = source.where(F.col("EDIPI") != edipi).orderBy("EDIPI").first()["ICN"]
    # Made up for the test: a second caregiver with new events owns this stored EDIPI too.
    owners = cq._owners(spark, sf0001).where(F.col("EDIPI") != edipi).select("EDIPI", "MVIPersonICN").unionByName(
        spark.createDataFrame([(edipi, first), (edipi, second)], "EDIPI string, MVIPersonICN string"))
    with pytest.raises(MergeConflictError, match=edipi):
        caregiver.run_caregiver(store, events, owners, manifest, cq.AS_OF, RUN)
    assert caregiver.caregiver_ledger(store).where(F.col("run_date") == RUN).count() == 0
    assert caregiver.run_caregiver(store, events, owners, manifest, cq.AS_OF, RUN, hold_conflicts=True) == "upserted"
    assert caregiver.caregiver_ledger(store).where(F.col("run_date") == RUN).count() == 1
    same = F.col("EDIPI") == edipi
    table = store.current(CAREGIVER_STAGING_SCHEMA)
    assert rows(table.where(same)) == rows(stored.where(same)) and rows(table) != rows(stored)
