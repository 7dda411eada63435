"""Slot history over committed snapshots, checked against plain Python."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from idweave.functions.columns import SLOT_CODES
from idweave.plans import crosswalk_job, history, identity
from idweave.queries import identity as identity_queries
from idweave.session import new_work_folder
from idweave.sources import tables as T
from idweave.sources.schemas import CROSSWALK_SCHEMA
from idweave.sources.store import TableStore

SLOTS = list(identity.SLOTS)
KEY = identity.PERSON


def _islands(snapshots: list[tuple[int, str | None, list[dict]]]) -> set:
    """Islands of consecutive runs (in which the key is present) holding one value."""
    seen: dict = {}
    for seq, bid, rows in sorted(snapshots, key=lambda s: s[0]):
        for row in rows:
            if row[KEY] is None:
                continue
            for slot in SLOTS:
                seen.setdefault((row[KEY], slot), []).append((seq, bid, row[slot]))
    out = set()
    for (key, slot), held in seen.items():
        start = 0
        for i in range(1, len(held) + 1):
            if i == len(held) or held[i][2] != held[start][2]:
                first_seq, bid, value = held[start]
                out.add((key, slot, value, first_seq, held[i - 1][0], i - start, bid))
                start = i
    return out


def _got(df) -> set:
    return {(r[KEY], r["slot"], r["value"], r["first_seq"], r["last_seq"], r["runs_held"],
             r["set_by"]) for r in df.collect()}


def _rows(*tuples):
    return [dict(zip([KEY] + SLOTS, t)) for t in tuples]


# Made-up crosswalk states of four runs: values change, return, go NULL;
# P3 is missing from the third run; a NULL person row is never tracked.
RUNS = [
    ("seed", _rows(("P1", "1", "e1", None), ("P2", "2", None, "v2"), ("P3", None, None, None),
                   (None, "9", "e9", "v9"))),
    ("f1", _rows(("P1", "1", "e1b", None), ("P2", "2", None, "v2"), ("P3", "3", None, None))),
    ("f2", _rows(("P1", "1", "e1", None), ("P2", None, None, "v2"))),
    ("f3", _rows(("P1", "1", "e1", "x"), ("P2", None, None, "v2"), ("P3", "3", None, None),
                 ("P4", "4", "e4", "v4"))),
]


def test_slot_history_matches_plain_python(spark):
    store = TableStore(spark, new_work_folder(spark, "history-test"))
    snaps = []
    for i, (bid, rows) in enumerate(RUNS):
        df = spark.createDataFrame(rows, CROSSWALK_SCHEMA)
        if i == 0:
            store.adopt(None, snapshot=df)
            snaps.append((0, "adopted", rows))
        else:
            store.commit(df, crosswalk_job.JOB, bid, modification_time=1000 * i)
            snaps.append((i, bid, rows))
    got = history.slot_history(store, CROSSWALK_SCHEMA, KEY, SLOTS, job=crosswalk_job.JOB)
    assert _got(got) == _islands(snaps)
    times = {r["first_seq"]: r["set_at_ms"] for r in got.collect()}
    assert times[0] is None and times[3] == 3000


def test_slot_history_of_file_by_file_runs(spark, sf001):
    store = identity_queries.adopted_crosswalk_store(spark, sf001)
    applied = crosswalk_job.apply_file_by_file(
        store, T.read_table(spark, sf001, T.LINK_LOG),
        T.read_table(spark, sf001, T.INSTITUTIONS),
        T.read_table(spark, sf001, T.LANDING_FILES))
    assert applied >= 1
    snaps = []
    for path, _, seq, bid, _ in history.committed_runs(store, crosswalk_job.JOB):
        local = path[len("file:"):] if path.startswith("file:") else path
        pdf = pd.read_parquet(local, columns=[KEY] + SLOTS)
        rows = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
        snaps.append((seq, bid, rows))
    got = history.slot_history(store, CROSSWALK_SCHEMA, KEY, SLOTS, job=crosswalk_job.JOB)
    assert _got(got) == _islands(snaps)
    assert crosswalk_job.apply_file_by_file(
        store, T.read_table(spark, sf001, T.LINK_LOG),
        T.read_table(spark, sf001, T.INSTITUTIONS),
        T.read_table(spark, sf001, T.LANDING_FILES)) == 0


# Made-up link-log rows of four files: a new person, a value set twice, a file without news of
# P2, one local id shared by two persons within a file, and a row without a person.
FILE_LINKS = [("f1", "P1", "11"), ("f1", "P5", "55"), ("f2", "P2", "22"), ("f2", None, "99"),
              ("f3", "P1", "11"), ("f3", "P5", "56"), ("f3", "P2", "77"), ("f3", "P3", "77"), ("f4", "P5", None)]


def test_runs_committed_together_equal_merges_one_by_one(spark):
    links = spark.createDataFrame(
        [(f, p, 6061, v, "A", "I") for f, p, v in FILE_LINKS],
        f"source_file string, {KEY} string, {identity.SOURCE} int, {identity.LOCAL_ID} string, "
        "ActiveMergedIdentifierCode string, OpCode string").withColumn(
        identity.VERSION_TIME, F.lit("2023-01-01").cast("timestamp"))
    institutions = spark.createDataFrame([(6061, dict(SLOT_CODES)["participant_id"])],
                                         "MVIInstitutionSID int, InstitutionCode string")
    manifest = spark.createDataFrame([(f, crosswalk_job.LINK_FOLDER, 1000 * i) for i, f in enumerate(
        ["f1", "f2", "f3", "f4"], 1)], "path string, folder string, modificationTime long")
    # P2 stands in two equal rows.
    table = spark.createDataFrame(_rows(("P1", "1", "e1", None), ("P2", "2", None, "v2"), ("P2", "2", None, "v2"),
                                        ("P4", "4", None, None), (None, "9", None, None)), CROSSWALK_SCHEMA)
    store = TableStore(spark, new_work_folder(spark, "history-test"))
    store.adopt(None, snapshot=table)
    assert crosswalk_job.apply_file_by_file(store, links, institutions, manifest) == 4
    snaps = [(0, "adopted", [r.asDict() for r in table.collect()])]
    for seq, path in enumerate(["f1", "f2", "f3", "f4"], 1):
        table = identity.crosswalk_apply_batch(table, links.where(F.col("source_file") == path), institutions)
        table = spark.createDataFrame(table.collect(), CROSSWALK_SCHEMA)
        snaps.append((seq, crosswalk_job.file_batch_id(path, 1000 * seq), [r.asDict() for r in table.collect()]))
    got = history.slot_history(store, CROSSWALK_SCHEMA, KEY, SLOTS, job=crosswalk_job.JOB)
    assert _got(got) == _islands(snaps)
    assert sorted(map(str, store.current(CROSSWALK_SCHEMA).collect())) == sorted(map(str, table.collect()))
    assert len(os.listdir(store.snapshots_dir.removeprefix("file:"))) == 2
    assert store.watermark(crosswalk_job.JOB) == 4000 and store.next_seq() == 5
    assert crosswalk_job.apply_file_by_file(store, links, institutions, manifest) == 0
