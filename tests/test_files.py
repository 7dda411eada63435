"""Landing files: exact CSV, and updates that open only the files they need."""

from __future__ import annotations

import datetime as dt

from idweave.plans import crosswalk_job
from idweave.sources import landing, tables
from idweave.sources.schemas import LINK_LOG_SCHEMA
from idweave.sources.store import TableStore

# Made up for the test: values that a careless reader changes.
ODD_VALUES = [None, "", " ", " a ", "007", '"', '""', '"x"', "a,b", ",", "\\", '\\"', "a\\", "x\ny", "x\r\ny", "\r", "\n",
              "é", "NULL", "null", "\\N", "#1", "\t", "'", "中"]


def test_every_value_survives_csv(spark, tmp_path):
    rows = [(a, b, n) for n, a in enumerate(ODD_VALUES) for b in ODD_VALUES] + [(None, None, None)] * 2
    df = spark.createDataFrame(rows, "a string, b string, n int").repartition(3)
    path = str(tmp_path / "csv")
    tables.write_csv_exact(df, path)
    got = tables.read_csv_exact(spark, path, df.schema).collect()
    key = repr
    assert sorted(map(tuple, got), key=key) == sorted(rows, key=key)


def _link(person, local_id, path):
    day = dt.datetime(2024, 1, 1)
    values = {"MVIPersonICN": person, "MVITreatingFacilityInstitutionSID": 5667, "OpCode": "I", "source_file": path,
              "TreatingFacilityPersonIdentifier": local_id, "CorrelationModifiedDateTime": day}
    return tuple(values.get(name) for name in LINK_LOG_SCHEMA.fieldNames())


def test_an_update_opens_only_new_files(spark, tmp_path):
    new = str(tmp_path / "new.parquet")
    spark.createDataFrame([_link("P1", "E1", new)], LINK_LOG_SCHEMA).write.parquet(new)
    files = spark.createDataFrame([(str(tmp_path / "gone.parquet"), "link_log", 5, 1), (new, "link_log", 9, 1)],
                                  "path string, folder string, modificationTime long, size long")
    sources = spark.createDataFrame([(5667, "200DOD"), (6061, "200CORP"), (6722, "200VETS")],
                                    "MVIInstitutionSID long, InstitutionCode string")
    opener = landing.parquet_opener(spark, LINK_LOG_SCHEMA)
    (row,) = crosswalk_job.update_source(opener, sources, files, 5).collect()
    assert (row["MVIPersonICN"], row["TreatingFacilityPersonIdentifier"]) == ("P1", "E1")
    assert crosswalk_job.update_source(opener, sources, files, 9).count() == 0
    store = TableStore(spark, str(tmp_path / "store"))
    stored = spark.createDataFrame([("P0", "C0", None, None)],
                                   "MVIPersonICN string, participant_id string, edipi string, va_profile_id string")
    history = spark.createDataFrame([(crosswalk_job.JOB, 5)], "job string, modification_time long")
    store.adopt(None, history=history, snapshot=stored)
    assert crosswalk_job.run_crosswalk(store, opener, sources, files) == "update"
    assert sorted(r["MVIPersonICN"] for r in store.current().collect()) == ["P0", "P1"]


def test_scans_do_not_grow_with_merges(spark):
    from idweave.operators.merge import merge_slots

    wide = spark.range(10).selectExpr("cast(id as string) p", "cast(null as string) a")
    table = wide
    for _ in range(4):
        table = merge_slots(table, spark.range(3).selectExpr("cast(id as string) p", "'A' code", "'x' value"),
                            "p", [("a", "A")])
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 10") == 1
    assert sum(r["a"] == "x" for r in table.collect()) == 3


def test_listing_names_empty_files_too(spark, tmp_path):
    for name, text in (("a b.csv", "x"), ("empty%20.csv", ""), ("empty.txt", "")):
        (tmp_path / name).write_text(text)
    got = landing.list_folder(spark, str(tmp_path), "*.csv").collect()
    assert sorted((r["path"].rsplit("/", 1)[-1], r["size"]) for r in got) == [("a b.csv", 1), ("empty%20.csv", 0)]
    assert all(r["modificationTime"] > 1_600_000_000_000 for r in got)
