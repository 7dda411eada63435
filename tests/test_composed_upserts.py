"""One upsert for many files against upserting them one after another."""

from __future__ import annotations

import random

import pytest

from idweave.operators.merge import MergeConflictError, compose_upserts, first_conflict, upsert


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("seed", range(4))
def test_same_table_as_one_file_after_another(spark, seed):
    rng = random.Random(seed)
    schema = "k string, v string"
    table = start = spark.createDataFrame([(k, "old") for k in ("a", "a", "b", None)], schema).cache()
    files = [[(rng.choice([None, *"abcdefgh"]), f"{n}.{i}") for i in range(rng.randrange(1, 5))] for n in range(5)]
    sources = spark.createDataFrame([(*r, n) for n, f in enumerate(files) for r in f], "k string, v string, nth int")
    failed = None
    for n, rows in enumerate(files):
        try:
            table = upsert(table, spark.createDataFrame(rows, schema), "k").checkpoint()
        except MergeConflictError as error:
            failed = (n, error.keys)
            break
    got = first_conflict(start, sources, "k", "nth")
    assert (got and (got[0], sorted(got[1]))) == (failed and (failed[0], sorted(failed[1])))
    done = sources.where(f"nth < {len(files) if got is None else got[0]}")
    assert _rows(upsert(start, compose_upserts(done, "k", "nth"), "k", check=False)) == _rows(table)


def test_a_source_too_large_for_the_driver_is_not_broadcast(spark):
    target = spark.range(10).selectExpr("string(id) AS k", "'old' AS v")
    source = spark.range(150_000).selectExpr("string(id) AS k", "'new' AS v")
    table = upsert(target, source, "k")
    assert "strategy=broadcast" not in table._jdf.queryExecution().logical().toString()
    assert table.where("v = 'new'").count() == table.count() == 150_000
