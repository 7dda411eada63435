"""Small hand-built cases for the rules that are easy to get wrong.

All identifiers and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from idweave.operators.joins import not_in
from idweave.operators.merge import MergeConflictError, merge_slots, upsert
from idweave.plans import caregiver, identity, rating
from idweave.plans.owners import edipi_owner_lookup
from idweave.sources.schemas import LINK_LOG_SCHEMA

INSTITUTIONS = [(5667, "200DOD"), (6061, "200CORP"), (6722, "200VETS"), (9999, "OTHER")]

# (person, source, local id, modified day, active code, op, batch)
LINK_ROWS = [
    ("P1", 5667, "E1", 1, "A", "I", 1), ("P1", 6061, "C1", 1, None, "I", 1),
    ("P1", 6722, "V1", 1, "A", "U", 1), ("P2", 5667, "E2", 1, "A", "I", 1),
    ("P2", 5667, "E2", 2, "A", "D", 2), ("P3", 6061, "C3", 1, "A", "I", 1),
    ("P3", 6061, "C4", 2, "A", "I", 2), ("P4", 6722, "V4", 1, "A", "I", 1),
    ("P5", 6722, "V4", 1, "A", "I", 1), ("P6", 5667, "E6", 1, "A", "I", 1),
    ("P6", 5667, "E6", 1, "A", "U", 1), ("P7", 9999, "X7", 1, "A", "I", 1),
    ("P8", 6061, None, 1, "A", "I", 1), ("P9", 6061, None, 1, "A", "I", 1),
    ("PA", 5667, "EA", 1, "M", "U", 1), ("PB", 5667, "EB", 2, "A", "U", 1),
    ("PB", 5667, "EB", 1, "A", "D", 2),
]


def links_df(spark, rows):
    data = [(p, s, lid, lid if s == 5667 else None, a, op,
             dt.datetime(2020, 1, day), dt.datetime(2023, 1, day), "N", f"file{b}")
            for p, s, lid, day, a, op, b in rows]
    return spark.createDataFrame(data, LINK_LOG_SCHEMA)


@pytest.fixture()
def inst(spark):
    return spark.createDataFrame(INSTITUTIONS, "MVIInstitutionSID bigint, InstitutionCode string")


def as_map(df):
    return {r["MVIPersonICN"]: (r["participant_id"], r["edipi"], r["va_profile_id"])
            for r in df.collect()}


def test_rebuild_from_all_rows(spark, inst):
    got = as_map(identity.crosswalk_rebuild(links_df(spark, LINK_ROWS), inst))
    assert got == {
        "P1": ("C1", "E1", "V1"), "P3": (None, None, None), "P4": (None, None, None),
        "P5": (None, None, None), "P6": (None, "E6", None), "P8": (None, None, None),
        "P9": (None, None, None), "PB": (None, "EB", None),
    }


def test_rebuild_then_update_differs_from_rebuild(spark, inst):
    first = identity.crosswalk_rebuild(links_df(spark, [r for r in LINK_ROWS if r[6] == 1]), inst)
    second = links_df(spark, [r for r in LINK_ROWS if r[6] == 2])
    got = as_map(identity.crosswalk_apply_batch(first, second, inst))
    assert got["P2"] == (None, "E2", None)
    assert got["P3"] == ("C4", None, None)
    assert got["P1"] == ("C1", "E1", "V1")
    assert got["P4"] == got["P5"] == (None, None, None)
    assert got["PB"] == (None, "EB", None)
    assert "P7" not in got and "PA" not in got


def test_null_person_link_adds_its_own_row(spark, inst):
    wide = spark.createDataFrame([("P1", None, "E1", None)],
                                 "MVIPersonICN string, participant_id string, edipi string, va_profile_id string")
    links = spark.createDataFrame([(None, "200CORP", "C9"), (None, "200DOD", "E9"), ("P1", "200CORP", None)],
                                  "MVIPersonICN string, code string, value string")
    got = sorted(tuple("" if v is None else v for v in r)
                 for r in merge_slots(wide, links, "MVIPersonICN", identity.SLOT_CODES).collect())
    assert got == sorted([("P1", "", "E1", ""), ("", "C9", "", ""), ("", "", "E9", "")])


SCHEMA = "k int, v string"


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0] is None, t))


@pytest.mark.parametrize("source, expected", [
    ([(2, "B"), (3, "c")], [(1, "a"), (2, "B"), (3, "c"), (None, "n")]),
    ([(2, None)], [(1, "a"), (2, None), (None, "n")]),
    ([(None, "m")], [(1, "a"), (2, "b"), (None, "m"), (None, "n")]),
    ([(3, "c"), (3, "d")], [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "n")]),
    ([], [(1, "a"), (2, "b"), (None, "n")]),
])
def test_upsert_cases(spark, target, source, expected):
    src = spark.createDataFrame(source, SCHEMA)
    assert rows(upsert(target, src, "k")) == sorted(expected, key=lambda t: (t[0] is None, t))


def test_upsert_conflict_raises(spark, target):
    with pytest.raises(MergeConflictError):
        upsert(target, spark.createDataFrame([(2, "B"), (2, "C")], SCHEMA), "k")


def test_one_source_row_updates_every_matching_target_row(spark):
    t = spark.createDataFrame([(2, "b"), (2, "x")], SCHEMA)
    assert rows(upsert(t, spark.createDataFrame([(2, "B")], SCHEMA), "k")) == [(2, "B"), (2, "B")]


@pytest.mark.parametrize("right, kept", [([1], 1), ([1, None], 0), ([], 3)])
def test_not_in_follows_sql(spark, right, kept):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    r = spark.createDataFrame([(x,) for x in right], "j int")
    assert not_in(left, r, "k", "j", nulls="sql").count() == kept


def test_not_in_ignoring_nulls(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    r = spark.createDataFrame([(1,), (None,)], "j int")
    assert [x[0] for x in not_in(left, r, "k", "j", nulls="ignore").collect()] == [2]


EVENT_SCHEMA = ("Id string, Caregiver_ICN__c string, Veteran_ICN__c string, Applicant_Type__c string, "
                "Caregiver_Status__c string, Dispositioned_Date__c date, Benefits_End_Date__c date, "
                "CreatedDate timestamp, LastModifiedDate timestamp, source_file string")
AS_OF = dt.date(2024, 2, 1)


def event(i, status, end, created, applicant="Primary Caregiver", cg="1000000001V000001",
          vet="1000000002V000002"):
    return (f"id{i}", cg, vet, applicant, status, dt.date(2023, 1, 1), end,
            dt.datetime(2023, 1, 1) + dt.timedelta(days=created), dt.datetime(2023, 6, 1), "f1")


def test_eligibility_is_an_or(spark):
    ev = spark.createDataFrame([
        event(1, "Revoked", None, 1), event(2, "Revoked", AS_OF, 2),
        event(3, "Approved", dt.date(2020, 1, 1), 3), event(4, "Denied", dt.date(2020, 1, 1), 4),
        event(5, "Approved", None, 5, applicant="Secondary Caregiver"),
    ], EVENT_SCHEMA)
    got = {r["Status"] for r in caregiver.eligible_primary_events(ev, AS_OF).collect()}
    assert got == {"Revoked", "Approved"}
    assert caregiver.eligible_primary_events(ev, AS_OF).count() == 3


def test_newer_revocation_with_past_end_keeps_approval(spark):
    ev = spark.createDataFrame([event(1, "Approved", None, 1),
                                event(2, "Revoked", dt.date(2023, 12, 1), 9)], EVENT_SCHEMA)
    out = caregiver.collapse_newest_events(caregiver.eligible_primary_events(ev, AS_OF)).collect()
    assert [(r["Status"], r["count"]) for r in out] == [("Approved", 1)]


def test_identical_events_collapse_with_count(spark):
    ev = spark.createDataFrame([event(1, "Approved", None, 1), event(2, "Approved", None, 1)],
                               EVENT_SCHEMA)
    out = caregiver.collapse_newest_events(caregiver.eligible_primary_events(ev, AS_OF)).collect()
    assert [r["count"] for r in out] == [2]


SPOOL = "PTCPNT_ID bigint, CMBNED_DEGREE_DSBLTY int, DSBL_DTR_DT int, DSBL_TYP_CD string, source_file string"
XW = "MVIPersonICN string, participant_id string, edipi string, va_profile_id string"


def test_tied_newest_rating_is_skipped_and_unmatched_kept(spark):
    spool = spark.createDataFrame([(7, 70, 20231201, "P", "s"), (7, 70, 20231201, "P", "s"),
                                   (8, 1000, 20231101, "N", "s"), (8, 50, 20230101, "N", "s"),
                                   (9, 30, 20231101, "T", "s")], SPOOL)
    xw = spark.createDataFrame([("ICN8", " 008 ", "E8", None)], XW)
    rows_ = rating.update_source(spool, xw).collect()
    assert len(rows_) == 2
    by_pct = {r["SC_Combined_Disability_Percentage"]: r for r in rows_}
    assert by_pct["100"]["edipi"] == "E8" and by_pct["100"]["ICN"] == "ICN8"
    assert by_pct["030"]["edipi"] is None


def test_owner_lookup_keeps_ties_and_ignores_opcode(spark):
    data = [("P1", 5667, "E1", "E1", "A", "D", dt.datetime(2020, 1, 1), dt.datetime(2023, 1, 2), "N", "f"),
            ("P2", 5667, "E1", "E1", None, "I", dt.datetime(2020, 1, 1), dt.datetime(2023, 1, 2), "N", "f"),
            ("P3", 5667, "E1", "E1", "A", "I", dt.datetime(2020, 1, 1), dt.datetime(2023, 1, 1), "N", "f"),
            ("P4", 5667, "E4", "E4", "M", "I", dt.datetime(2020, 1, 1), dt.datetime(2023, 1, 3), "N", "f")]
    got = sorted((r["EDIPI"], r["MVIPersonICN"]) for r in
                 edipi_owner_lookup(spark.createDataFrame(data, LINK_LOG_SCHEMA)).collect())
    assert got == [("E1", "P1"), ("E1", "P2")]


def test_zero_pad_cuts_to_three(spark):
    from idweave.functions.columns import zero_pad3
    df = spark.createDataFrame([(70,), (1000,), (None,), (5,)], "p int")
    assert [r[0] for r in df.select(zero_pad3("p")).collect()] == ["070", "100", None, "005"]


def test_int_id_matching(spark):
    from idweave.functions.columns import int_id
    df = spark.createDataFrame([(" 007 ",), ("7",), ("x7",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(int_id("s")).collect()] == [7, 7, None, None, None]


def test_extract_needs_a_bound(spark):
    from idweave.plans.audit import extract_since
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "SDP_Event_Created_Timestamp timestamp")
    with pytest.raises(ValueError):
        extract_since(df, "")
    assert extract_since(df, "2023-12-01 00:00:00").count() == 1
    assert extract_since(df.withColumn("SDP_Event_Created_Timestamp", F.lit(None).cast("timestamp")),
                         "2023-12-01 00:00:00").count() == 0


def test_crosswalk_job_stops_on_a_broken_source_dimension(spark):
    from idweave.plans.crosswalk_job import run_crosswalk
    from idweave.plans.quality import SourceDimensionError
    from idweave.session import new_work_folder
    from idweave.sources.store import TableStore

    broken = spark.createDataFrame([(5667, "200DOD"), (6061, None), (6722, "200DOD")],
                                   "MVIInstitutionSID bigint, InstitutionCode string")
    manifest = spark.createDataFrame([("file1", "link_log", 1, 1)],
                                     "path string, folder string, modificationTime bigint, size bigint")
    store = TableStore(spark, new_work_folder(spark, "test-broken"))
    with pytest.raises(SourceDimensionError):
        run_crosswalk(store, links_df(spark, LINK_ROWS), broken, manifest)
    assert not store.exists()


def test_spool_split_keeps_every_row_once(spark, sf001):
    from compare import duckdb_result
    from idweave.plans.quality import split_spool
    from idweave.session import new_work_folder
    from idweave.sources import tables as T

    spool = T.read_table(spark, sf001, T.RATING_UPDATES)
    _, clean = split_spool(spool, new_work_folder(spark, "test-spool"))
    passing = duckdb_result("""
        SELECT count(*) AS n FROM rating_updates
        WHERE PTCPNT_ID IS NOT NULL AND DSBL_DTR_DT BETWEEN 19000101 AND 20991231
          AND try_strptime(DSBL_DTR_DT::VARCHAR, '%Y%m%d') IS NOT NULL
          AND (CMBNED_DEGREE_DSBLTY IS NULL OR CMBNED_DEGREE_DSBLTY BETWEEN 0 AND 100)""",
                            sf001)["n"][0]
    assert clean.count() == passing
