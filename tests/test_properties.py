"""Properties of the operators on generated inputs.

The generated link rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from idweave.operators.graph import connected_components
from idweave.operators.merge import merge_slots, upsert
from idweave.plans import identity
from idweave.sources.schemas import LINK_LOG_SCHEMA

INST = [(5667, "200DOD"), (6061, "200CORP"), (6722, "200VETS")]


def random_links(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        person = rnd.choice([None] + [f"{1000000000 + rnd.randrange(40)}" for _ in range(5)])
        source = rnd.choice([5667, 6061, 6722, 9999])
        lid = rnd.choice([None, f"L{rnd.randrange(30)}"])
        t = rnd.choice([None, dt.datetime(2020, 1, 1 + rnd.randrange(5))])
        rows.append((person, source, lid, None, rnd.choice(["A", None, "M"]),
                     rnd.choice(["I", "U", "D", None]), t, dt.datetime(2023, 1, 1), "Y", "f"))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rebuild_slots_are_one_to_one(spark, seed):
    links = spark.createDataFrame(random_links(seed), LINK_LOG_SCHEMA)
    inst = spark.createDataFrame(INST, "MVIInstitutionSID bigint, InstitutionCode string")
    xw = identity.crosswalk_rebuild(links, inst).cache()
    persons = [r[0] for r in xw.select("MVIPersonICN").collect()]
    assert len(persons) == len(set(persons))
    for slot in identity.SLOTS:
        vals = [r[0] for r in xw.where(F.col(slot).isNotNull()).select(slot).collect()]
        assert len(vals) == len(set(vals)), slot


@pytest.mark.parametrize("seed", [4, 5])
def test_rebuild_does_not_depend_on_partitioning(spark, seed):
    data = random_links(seed)
    inst = spark.createDataFrame(INST, "MVIInstitutionSID bigint, InstitutionCode string")
    a = identity.crosswalk_rebuild(spark.createDataFrame(data, LINK_LOG_SCHEMA).repartition(1), inst)
    b = identity.crosswalk_rebuild(spark.createDataFrame(list(reversed(data)), LINK_LOG_SCHEMA)
                                   .repartition(7), inst)
    key = lambda r: tuple("" if v is None else v for v in r)
    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))


def test_upsert_is_idempotent_for_unique_keys(spark):
    target = spark.createDataFrame([(i, f"v{i}") for i in range(10)] + [(None, "n")], "k int, v string")
    source = spark.createDataFrame([(i, f"w{i}") for i in range(5, 15)], "k int, v string")
    once = upsert(target, source, "k")
    twice = upsert(once, source, "k")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)


@pytest.mark.parametrize("seed", [3, 11])
def test_upsert_gives_the_same_table_with_or_without_broadcast(spark, seed):
    rng = random.Random(seed)
    # Target keys repeat (one source row replaces every row of its key) and
    # both sides carry NULL keys, which never match.
    target = [(rng.choice([None] + list(range(40))), f"t{i}") for i in range(120)]
    keys = rng.sample(range(20, 80), 30)
    source = [(k, f"s{k}") for k in keys] + [(None, "sn1"), (None, "sn2")]
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    shipped = upsert(t, s, "k")
    assert "BroadcastHashJoin" in shipped._jdf.queryExecution().executedPlan().toString()
    rows = sorted(shipped.collect(), key=key)
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        shuffled = upsert(t, s, "k", broadcast_max_rows=0)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert rows == sorted(shuffled.collect(), key=key)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # Plain-Python upsert of the same rows.
    by_key = {k: v for k, v in source if k is not None}
    want = [(k, by_key.get(k, v) if k is not None else v) for k, v in target]
    target_keys = {k for k, _ in target if k is not None}
    want += [(k, v) for k, v in source if k is None or k not in target_keys]
    assert rows == sorted(want, key=key)


def test_fused_slot_merge_equals_one_merge_per_slot(spark):
    schema = "MVIPersonICN string, participant_id string, edipi string, va_profile_id string"
    wide = spark.createDataFrame([("P1", "c", None, None), ("P2", None, "e", None),
                                  ("P2", None, "x", "v"), (None, "z", None, None)], schema)
    links = spark.createDataFrame([("P1", "200DOD", "E1"), ("P2", "200CORP", None),
                                   ("P3", "200VETS", "V3"), ("P3", "200CORP", "C3"),
                                   (None, "200DOD", "E9")], "MVIPersonICN string, code string, value string")
    fused = merge_slots(wide, links, "MVIPersonICN", identity.SLOT_CODES)
    step = wide
    for slot, code in identity.SLOT_CODES:
        step = _single_slot(spark, step, links.where(F.col("code") == code), slot)
    key = lambda r: tuple("" if v is None else v for v in r)
    assert sorted(map(key, fused.collect())) == sorted(map(key, step.collect()))


def _single_slot(spark, wide, links, slot):
    """One slot's merge restated row by row from the upsert rules."""
    rows = [tuple(r) for r in wide.collect()]
    cols = wide.columns
    idx = cols.index(slot)
    out = [list(r) for r in rows]
    for link in links.collect():
        person, value = link["MVIPersonICN"], link["value"]
        hit = [r for r in out if person is not None and r[0] == person]
        if hit:
            for r in hit:
                r[idx] = value
        else:
            new = [person, None, None, None]
            new[idx] = value
            out.append(new)
    return spark.createDataFrame([tuple(r) for r in out], wide.schema)


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [7, 8])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    edges = [(f"n{rnd.randrange(60):02d}", f"n{rnd.randrange(60):02d}") for _ in range(70)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    edges = [e for e in edges if e[0] != e[1]]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == brute_components(edges)


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_transition_counts_match_sorted_scan_with_a_hot_group(spark, partitions):
    from collections import Counter

    from idweave.operators.sequence import transition_counts

    rnd = random.Random(partitions)
    statuses = ["A", "B", "C", None]
    # One group holds most rows, so it must be split across range partitions.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randrange(20)}", i, rnd.choice(statuses))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, s string")
    got = {(r[0], r[1]): r[2] for r in
           transition_counts(df, ["g"], ["t"], "s", partitions=partitions).collect()}
    expected = Counter()
    by_group = {}
    for g, t, s in sorted(rows, key=lambda r: (r[0], r[1])):
        by_group.setdefault(g, []).append(s)
    for seq in by_group.values():
        for a, b in zip(seq, seq[1:]):
            expected[(a, b)] += 1
    assert got == dict(expected)
