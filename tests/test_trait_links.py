"""Linking by names and numbers, on persons and recording errors made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from idweave.plans import trait_links
from idweave.plans.trait_links import MAX_PERSONS, TRAITS, blocking_keys, link_by_traits, link_quality

SCHEMA = ", ".join(f"{t} string" for t in TRAITS)
SYLLABLES = ["ba", "do", "fe", "gri", "hul", "jo", "kan", "lem", "mi", "nor", "pu", "ras", "sti", "tov", "wy"]


def people(n, rng):
    def name(parts):
        return "".join(rng.choice(SYLLABLES) for _ in range(parts)).title()
    numbers = rng.sample(range(10**8, 10**9), n)
    return {f"p{i:04}": (name(4), name(2), name(1), str(numbers[i]), str(numbers[i])) for i in range(n)}


def wrong_digit(number):
    return number[:4] + str((int(number[4]) + 3) % 10) + number[5:]


ERRORS = {
    "as recorded": lambda p, other: p,
    "upper case": lambda p, other: (p[0].upper(), f" {p[1].upper()} ", None, *p[3:]),
    "missing letter": lambda p, other: (p[0][:3] + p[0][4:], *p[1:]),
    "changed surname": lambda p, other: (other[0], *p[1:]),
    "initial": lambda p, other: (p[0], p[1][:1], None, p[3], None),
    "wrong digit": lambda p, other: (*p[:3], wrong_digit(p[3]), None),
    "wrong digit and surname's end": lambda p, other: (p[0][:-2], p[1], p[2], wrong_digit(p[3]), None),
    "no numbers": lambda p, other: (*p[:3], None, None),
    "a relative's number": lambda p, other: (*p[:3], other[3], None),
}


@pytest.fixture(scope="module")
def persons():
    return people(900, random.Random(3))


def records_of(spark, persons):
    return spark.createDataFrame([(i, *p) for i, p in persons.items()], f"MVIPersonICN string, {SCHEMA}")


def test_rows_with_recording_errors_find_their_person(spark, persons):
    ids = sorted(persons)
    kinds = list(ERRORS)
    rows = []
    for at, i in enumerate(ids[:720]):
        kind = kinds[at % len(kinds)]
        rows.append((i, kind, *ERRORS[kind](persons[i], persons[ids[(at + 7) % len(ids)]])))
    strangers = people(100, random.Random(99)).values()
    rows += [(None, "stranger", *p) for p in strangers]
    links = link_by_traits(spark.createDataFrame(rows, f"truth string, kind string, {SCHEMA}"),
                           records_of(spark, persons)).cache()
    found = links.collect()
    assert len(found) == len(rows)
    taken = [r for r in found if (r["link_probability"] or 0) >= 0.8]
    assert all(r["truth"] == r["linked_person"] for r in taken)
    for kind in kinds:
        of_kind = [r for r in taken if r["kind"] == kind]
        assert len(of_kind) >= 72, kind  # of 80
    at_80 = link_quality(links, "truth").where("threshold = 0.8").first()
    assert (at_80["n_known"], at_80["n_linked"], at_80["precision"]) == (720, len(taken), 1.0)
    assert at_80["recall"] == len(taken) / 720


def test_missing_common_and_repeated_values(spark, persons):
    some = dict(list(persons.items())[:MAX_PERSONS * 3])
    filler = {i: (*p[:3], p[3], "000000000") for i, p in some.items()}
    twins = {"p9998": ("Twin", "Same", None, None, None), "p9999": ("Twin", "Same", None, None, None)}
    records = records_of(spark, filler | twins).unionByName(
        spark.createDataFrame([(None, "Nobody", "Known", None, "5", "5")], f"MVIPersonICN string, {SCHEMA}"))
    own = next(iter(filler.values()))
    rows = [("own", *own), ("own", *own), ("nothing", None, None, None, None, None), ("blank", "", " ", "", "", ""),
            ("filler", None, None, None, None, "000000000"), ("twin", "Twin", "Same", None, None, None),
            ("nobody", "Nobody", "Known", None, "5", "5"), ("long", "x" * 50_000, "y", None, None, None)]
    links = link_by_traits(spark.createDataFrame(rows, f"linked_person string, {SCHEMA}").selectExpr(
        "*", "linked_person AS person", "1 AS key", "2 AS a"), records).collect()
    got = {r["person"]: r for r in links}
    assert len(links) == len(rows)
    assert [r["linked_person"] for r in links if r["person"] == "own"] == [next(iter(filler))] * 2
    for kind in ("nothing", "blank", "filler", "nobody", "long"):
        assert (got[kind]["linked_person"], got[kind]["link_probability"], got[kind]["n_candidates"]) == (None, None, 0)
    assert got["twin"]["linked_person"] == "p9998" and got["twin"]["link_probability"] <= 0.5


def test_candidates_are_counted_once_and_not_kept_as_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trait_links, "new_work_folder", lambda spark, label: str(tmp_path / label))
    rng = random.Random(5)

    def record():
        number = str(rng.choice([1000, 2000]) * 10**4 + rng.randrange(300))
        return (rng.choice(["Bado", "Baduk", "Lemi", "Norpu", None]), rng.choice("AAAAABCD") + rng.choice("ABCDEFGH"),
                rng.choice(["Jo", "Mi", None]), number, rng.choice([number, number[::-1], None]))
    known = [(f"p{i:04}", *record()) for i in range(500)]
    known += [(person, *record()) for person, *_ in known[:60] for _ in range(2)]
    records = spark.createDataFrame(known, f"MVIPersonICN string, {SCHEMA}")
    rows = spark.createDataFrame([(i, *record()) for i in range(200)], f"id int, {SCHEMA}")
    found = {r["id"]: r["n_candidates"] for r in link_by_traits(rows, records).collect()}

    def keyed(frame, name):
        texts = F.struct(*[F.lower(t).alias(t) for t in TRAITS])
        return frame.select(name, F.explode(blocking_keys(texts)).alias("key")).distinct()
    theirs = keyed(records, "MVIPersonICN")
    rare = theirs.groupBy("key").count().where(F.col("count") <= MAX_PERSONS)
    pairs = keyed(rows, "id").join(theirs.join(rare, "key"), "key").select("id", "MVIPersonICN").distinct()
    expected = {r["id"]: r["count"] for r in pairs.groupBy("id").count().collect()}
    assert theirs.join(rare, "key", "left_anti").count() > 0
    assert found == {i: expected.get(i, 0) for i in range(200)}
    kept = spark.read.parquet(str(tmp_path / "trait-pairs"))
    assert kept.count() < sum(found.values())
    assert kept.groupBy("row", "several", *trait_links.FIELDS).count().where("count > 1").count() == 0


def test_empty_tables(spark, persons):
    records = records_of(spark, persons)
    rows = records.drop("MVIPersonICN")
    assert link_by_traits(rows.limit(0), records).count() == 0
    alone = link_by_traits(rows, records.limit(0))
    assert alone.count() == alone.where("linked_person IS NULL AND n_candidates = 0").count() == len(persons)
    none = link_quality(alone.selectExpr("*", "CAST(NULL AS string) AS truth"), "truth")
    assert none.count() == 0
