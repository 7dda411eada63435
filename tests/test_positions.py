"""Positions and running maxima against plain loops over sorted rows."""

from __future__ import annotations

import random

from idweave.operators.positions import with_max_before, with_position


def _rows():
    rng = random.Random(3)
    rows = [("hot", i, rng.choice([None, rng.randrange(50)])) for i in range(400)]
    rows += [(g, i, rng.randrange(50)) for g in ("a", "z", None) for i in range(5)]
    rng.shuffle(rows)
    return rows


def _key(value):
    return (value is not None, value)


def test_positions_count_all_rows_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, n int, v int").repartition(5)
    got = {(r["grp"], r["n"]): r["at"] for r in with_position(df, ["grp", "n"], "at", first=1).collect()}
    want = sorted(((g, n) for g, n, _ in rows), key=lambda r: (_key(r[0]), r[1]))
    assert got == {k: i for i, k in enumerate(want, start=1)}


def test_repeated_rows_get_successive_positions(spark):
    df = spark.createDataFrame([(1,)] * 7 + [(0,)] * 3, "n int").repartition(4)
    got = sorted((r["n"], r["position"]) for r in with_position(df, ["n"]).collect())
    assert got == [(0, i) for i in range(3)] + [(1, i) for i in range(3, 10)]


def test_greatest_value_before_each_row_of_its_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, n int, v int").repartition(5)
    got = {(r["grp"], r["n"]): r["top"] for r in with_max_before(df, "grp", ["n"], "v", "top").collect()}
    want, top = {}, {}
    for g, n, v in sorted(rows, key=lambda r: (_key(r[0]), r[1])):
        want[g, n] = top.get(g)
        if v is not None:
            top[g] = max(v, top.get(g, v))
    assert got == want


def test_empty_tables(spark):
    df = spark.createDataFrame([], "grp string, n int, v int")
    assert with_position(df, ["n"]).columns == ["grp", "n", "v", "position"]
    assert with_position(df, ["n"]).count() == 0
    assert with_max_before(df, "grp", ["n"], "v", "top").count() == 0
