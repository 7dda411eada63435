"""Behaviour rules of the jobs on small rows built here (all values made up)."""

from __future__ import annotations

import datetime as dt
import os

from idweave.operators.versions import keep_greatest
from idweave.plans import crosswalk_job, rating
from idweave.session import new_work_folder
from idweave.sources import tables as T
from idweave.sources.schemas import RATING_SPOOL_SCHEMA, RATING_STAGING_SCHEMA
from idweave.sources.store import TableStore


def test_newest_keeps_ties_nulls_last_and_groups_null_keys(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    df = spark.createDataFrame([
        ("a", t2, 1), ("a", t2, 2), ("a", t1, 3), ("a", None, 4),   # tie at the top
        ("b", None, 5), ("b", None, 6),                               # only NULL times
        (None, t1, 7), (None, t2, 8), (None, t2, 9),                  # NULL key is one group
    ], "k string, t timestamp, id int")
    got = sorted(r["id"] for r in keep_greatest(df, ["k"], "t").collect())
    assert got == [1, 2, 5, 6, 8, 9]


def test_typed_csv_reads_header_as_data_and_overflow_as_null(spark):
    folder = new_work_folder(spark, "test-csv")
    os.makedirs(folder)
    fields = RATING_SPOOL_SCHEMA.fieldNames()
    header = ",".join(fields)
    good = ["600000001"] + [""] * 37 + ["70", "20231201", "P", ""]
    overflow = ["99999999999999999999"] + [""] * 37 + ["70", "20231201", "P", ""]
    with open(os.path.join(folder, "spool.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, ",".join(good), ",".join(overflow)]) + "\n")
    rows = T.read_csv_typed(spark, folder, RATING_SPOOL_SCHEMA).collect()
    assert len(rows) == 3
    ids = sorted((r["PTCPNT_ID"] is None, r["PTCPNT_ID"] or 0) for r in rows)
    assert ids[0] == (False, 600000001) and all(x[0] for x in ids[1:])
    assert sorted(r["CMBNED_DEGREE_DSBLTY"] for r in rows if r["CMBNED_DEGREE_DSBLTY"]) == [70, 70]


def test_a_late_file_at_or_before_the_watermark_is_never_read(spark, sf0001):
    from idweave.queries.identity import adopted_crosswalk_store

    store = adopted_crosswalk_store(spark, sf0001)
    w = store.watermark("crosswalk")
    manifest = spark.createDataFrame(
        [("/landing/link_log/late.parquet", "link_log", w, 1),
         ("/landing/link_log/older.parquet", "link_log", w - 1000, 1)],
        "path string, folder string, modificationTime bigint, size bigint")
    links = T.read_table(spark, sf0001, T.LINK_LOG)
    mode = crosswalk_job.run_crosswalk(store, links, T.read_table(spark, sf0001, T.INSTITUTIONS),
                                       manifest, run_date=dt.date(2024, 2, 1))
    assert mode == "no new files"


def test_rating_job_does_not_reseed_an_existing_table(spark, sf0001):
    store = TableStore(spark, new_work_folder(spark, "test-rating"))
    store.adopt(T.table_path(sf0001, T.RATING_STAGING))
    stored = store.current(RATING_STAGING_SCHEMA)
    updates = T.read_table(spark, sf0001, T.RATING_UPDATES)
    xw = T.read_table(spark, sf0001, T.CROSSWALK)
    expected = rating.apply_update(stored, updates, xw).count()
    seed = T.read_table(spark, sf0001, T.RATING_SEED)
    flags = T.read_table(spark, sf0001, T.RATING_FLAGS)
    assert rating.run_rating(store, updates, xw, seed=seed, flags=flags) == "updated"
    assert not any(r["job"] == "rating_seed" for r in store._entries())
    assert store.current(RATING_STAGING_SCHEMA).count() == expected


def test_an_applied_spool_is_not_applied_again(spark, sf0001):
    store = TableStore(spark, new_work_folder(spark, "test-rating-replay"))
    store.adopt(T.table_path(sf0001, T.RATING_STAGING))
    updates = T.read_table(spark, sf0001, T.RATING_UPDATES)
    xw = T.read_table(spark, sf0001, T.CROSSWALK)
    assert rating.run_rating(store, updates, xw) == "updated"
    head = store._head()["snapshot"]
    assert rating.run_rating(store, updates, xw) == "already applied"
    assert store._head()["snapshot"] == head
