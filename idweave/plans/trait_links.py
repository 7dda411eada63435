"""Linking rows to persons by names and numbers alone.

No identifier and no labelled example is needed.  Rows and person records
that share a blocking key are compared field by field, each field giving a
level from ``SAME`` to ``OTHER``.  How often a level comes up by chance is
counted on random pairs; how often among true pairs is learned by
expectation maximisation, for the names on pairs with equal numbers, and for
the numbers on pairs with equal names.  Both work on the counts of level
combinations, a table of at most a few hundred rows at any data size.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.operators.joins import broadcast_if_small
from idweave.session import new_work_folder

TRAITS = ["LAST_NM", "FIRST_NM", "MIDDLE_NM", "SSN_NBR", "FILE_NBR"]
FIELDS = ["last", "first", "middle", "number"]
MISSING, OTHER, CLOSE, MIXED, SAME = range(5)
# A key of more persons than this gives no pairs.
MAX_PERSONS = 50
# Random pairs compared at least, where the tables have so many.
CHANCE_PAIRS = 200_000
ITERATIONS = 50
# The columns of one record: a struct of TRAITS, or a column for each of them.
Traits = Column | dict[str, Column]


def _tidy(name: str) -> Column:
    """Text without case and outer blanks; blank text becomes NULL."""
    text = F.lower(F.trim(F.col(name)))
    return F.when(text != "", text).alias(name)


def _key_parts(r: Traits) -> list[tuple]:
    """Kind and parts of each key under which a record meets others.

    A key needs all its parts.  Between them they reach pairs with one number
    in common; equal names; one name equal and the other's beginning; and,
    with an equal first name, a number with one wrong digit, since such
    numbers share their first or their second half.
    """
    last, first, middle = r["LAST_NM"], r["FIRST_NM"], r["MIDDLE_NM"]
    keys = [("names", last, first), ("full", last, first, F.substring(middle, 1, 1)),
            ("last", last, F.substring(first, 1, 1)), ("first", first, F.substring(last, 1, 3))]
    for number in (r["SSN_NBR"], r["FILE_NBR"]):
        half = F.shiftright(F.length(number), 1)
        keys += [("number", number), ("head", first, F.substring(number, F.lit(1), half)),
                 ("tail", first, F.substring(number, half + 1, F.length(number)))]
    return keys


def _all_keys(r: Column) -> Column:
    """All keys as texts, NULL where a part is missing; the first part's length tells where it ends."""
    return F.array(*[F.when(F.concat(*parts).isNotNull(), F.concat_ws("\t", F.lit(kind), F.length(parts[0]), *parts))
                     for kind, *parts in _key_parts(r)])


def blocking_keys(r: Column) -> Column:
    """The distinct keys under which a record meets others."""
    return F.array_distinct(F.array_compact(_all_keys(r)))


def _name_level(a: Column, b: Column) -> Column:
    """Names are close if one begins the other or few letters differ."""
    slips = F.when(F.least(F.length(a), F.length(b)) >= 6, 2).otherwise(1)
    close = a.startswith(b) | b.startswith(a) | F.levenshtein(a, b, 2).between(0, slips)
    return (F.when(a.isNull() | b.isNull(), MISSING).when(a == b, SAME)
            .when(close, CLOSE).otherwise(OTHER))


def _number_level(a: Column, b: Column) -> Column:
    """Both numbers as one field, since a file number often repeats the other.

    ``MIXED``: one agrees and the other doesn't; ``CLOSE``: none agrees, one
    of them but for a single digit.
    """
    both = [(a[n], b[n]) for n in ("SSN_NBR", "FILE_NBR")]
    known = [(x.isNotNull() & y.isNotNull()).cast("int") for x, y in both]
    equal = [F.coalesce((x == y).cast("int"), F.lit(0)) for x, y in both]
    near = [F.coalesce((F.length(x) == F.length(y)) & (F.levenshtein(x, y, 1) == 1), F.lit(False)) for x, y in both]
    return (F.when(known[0] + known[1] == 0, MISSING).when(equal[0] + equal[1] == known[0] + known[1], SAME)
            .when(equal[0] + equal[1] > 0, MIXED).when(near[0] | near[1], CLOSE).otherwise(OTHER))


def _levels(a: Traits, b: Traits) -> list[Column]:
    """How alike two records are, one level for each of ``FIELDS``."""
    return [*[_name_level(a[t], b[t]).alias(f) for t, f in zip(TRAITS, FIELDS[:3])],
            _number_level(a, b).alias("number")]


def _common_keys(records: DataFrame) -> DataFrame:
    """The keys that more than ``MAX_PERSONS`` persons share."""
    keys = records.select("alone", "person_nr", F.explode(blocking_keys(F.col("b"))).alias("key"))
    # Only a person of several records can have a key twice.
    once = keys.where("alone").select("key").unionAll(
        keys.where("NOT alone").select("key", "person_nr").distinct().select("key"))
    return once.groupBy("key").count().where(F.col("count") > MAX_PERSONS).select("key")


def _met_before(a: Traits, b: Traits) -> Column:
    """Whether ``a`` also has one of the keys of ``b`` whose bits are set in ``earlier``.

    This runs for every pair.  It compares parts, not joined texts, and asks
    for equal first names once, so that its code stays short enough to be compiled.
    """
    halves, others = F.lit(False), F.lit(False)
    for nr, (kind, *parts) in enumerate(_key_parts(b)):
        here = F.col("earlier").bitwiseAND(F.lit(1 << nr)) != 0
        same = [theirs for its_kind, *theirs in _key_parts(a) if its_kind == kind]
        if kind in ("head", "tail"):
            halves |= here & reduce(or_, [parts[1].eqNullSafe(p[1]) for p in same])
        else:
            others |= here & reduce(or_, [reduce(and_, map(Column.eqNullSafe, parts, p)) for p in same])
    return others | (a["FIRST_NM"].eqNullSafe(b["FIRST_NM"]) & halves)


def _candidate_counts(rows: DataFrame, records: DataFrame) -> DataFrame:
    """For each row, how many records that share a key of at most ``MAX_PERSONS`` persons fit it at which levels.

    Columns: row, several, ``FIELDS``, person_nr and n.  Records that are their
    person's only one are counted together, with the least person_nr; several
    is NULL then, and else the person.

    A pair may meet under several keys.  It counts under the first of them
    only, so pairs are counted where they meet and never shuffled themselves.
    """
    common = broadcast_if_small(_common_keys(records).checkpoint())
    # One bit for each of a record's keys that few persons share, so for those under which it meets rows.
    numbered = records.select("record", F.posexplode(_all_keys(F.col("b"))).alias("at", "key")).where("key IS NOT NULL")
    used = numbered.join(common, "key", "left_anti").groupBy("record").agg(
        F.expr("bit_or(shiftleft(1, at))").alias("used"))
    theirs = records.join(used, "record").withColumn("keys", _all_keys(F.col("b"))).select(
        "*", F.posexplode("keys").alias("at", "key")).where(
        (F.array_position("keys", F.col("key")) == F.col("at") + 1) & (F.getbit("used", F.col("at")) == 1)).select(
        "key", "person_nr", "alone", F.expr("used & (shiftleft(1, at) - 1)").alias("earlier"),
        *[F.col("b")[t].alias(f"b_{t}") for t in TRAITS])
    ours = rows.select("row", "a", F.explode(blocking_keys(F.col("a"))).alias("key")).join(
        common, "key", "left_anti").select("key", "row", *[F.col("a")[t].alias(f"a_{t}") for t in TRAITS])
    a, b = [{t: F.col(f"{side}_{t}") for t in TRAITS} for side in "ab"]
    return ours.join(theirs, "key").where(~_met_before(a, b)).select(
        "row", F.when(~F.col("alone"), F.col("person_nr")).alias("several"), "person_nr", *_levels(a, b)).groupBy(
        "row", "several", *FIELDS).agg(F.min("person_nr").alias("person_nr"), F.count(F.lit(1)).alias("n"))


def _random_pairs(rows: DataFrame, records: DataFrame) -> DataFrame:
    """About as many pairs as there are rows, at least ``CHANCE_PAIRS``, drawn by hash."""
    n_rows, n_records = rows.count(), records.count()
    slots = max(1, n_rows * n_records // max(n_rows, CHANCE_PAIRS))
    ours = rows.withColumn("slot", F.pmod(F.xxhash64("a"), F.lit(slots)))
    theirs = records.withColumn("slot", F.pmod(F.xxhash64("b", "person"), F.lit(slots)))
    return ours.join(theirs, "slot")


def _level_counts(compared: DataFrame, n: Column) -> dict[tuple[int, ...], int]:
    return {tuple(r[f] for f in FIELDS): r["n"] for r in compared.groupBy(*FIELDS).agg(F.sum(n).alias("n")).collect()}


def _shares(counts: dict[tuple[int, ...], float], at: int) -> dict[int, float]:
    """Share of each level of a field where it isn't missing; none is quite 0."""
    seen = {level: 0.5 for level in range(OTHER, SAME + 1)}
    for levels, n in counts.items():
        if levels[at] != MISSING:
            seen[levels[at]] += n
    total = sum(seen.values())
    return {level: n / total for level, n in seen.items()}


def _true_shares(counts, chance, fields: list[int]) -> dict[int, dict[int, float]]:
    """Level shares of ``fields`` among the true pairs of ``counts``, by expectation maximisation."""
    share = 0.5
    true = {at: dict(zip(range(OTHER, SAME + 1), (0.1, 0.1, 0.1, 0.7))) for at in fields}
    for _ in range(ITERATIONS):
        expected = {}
        for levels, n in counts.items():
            known = [at for at in fields if levels[at] != MISSING]
            match = share * math.prod(true[at][levels[at]] for at in known)
            other = (1 - share) * math.prod(chance[at][levels[at]] for at in known)
            expected[levels] = n * match / (match + other)
        share = min(0.999, max(0.001, sum(expected.values()) / max(1, sum(counts.values()))))
        true = {at: _shares(expected, at) for at in fields}
    return true


def learned_weights(pairs: dict, random: dict) -> dict[str, list[float]]:
    """For each field and level, the logarithm of how much likelier it is in a true pair than by chance."""
    last, first, middle, number = range(4)
    chance = {at: _shares(random, at) for at in range(4)}
    same_number = {p: n for p, n in pairs.items() if p[number] == SAME}
    same_names = {p: n for p, n in pairs.items() if p[last] == p[first] == SAME}
    true = (_true_shares(same_number, chance, [last, first, middle])
            | _true_shares(same_names, chance, [number]))
    return {FIELDS[at]: [0.0] + [math.log(true[at][level] / chance[at][level]) for level in range(OTHER, SAME + 1)]
            for at in range(4)}


def link_by_traits(rows: DataFrame, records: DataFrame, person_col: str = "MVIPersonICN") -> DataFrame:
    """``rows`` with linked_person, link_probability and n_candidates.

    Both frames have the ``TRAITS`` columns.  A row belongs to one person at
    most, so persons that fit equally well share the probability; the least
    id is named then.  Rows without a candidate, such as those without names
    and numbers, get NULL, NULL and 0.  Records without a person are left
    out.  Repeated rows are all returned; columns of ``rows`` with the names of
    the new ones are replaced.

    A key that over ``MAX_PERSONS`` persons share, such as a frequent name or
    a filler number, yields no pairs: it can't tell these persons apart, and
    one that agrees in more is reached by another key.
    """
    spark = rows.sparkSession
    rows = rows.drop("linked_person", "link_probability", "n_candidates")
    # Numbered and kept: the numbers stand for the texts in every later shuffle.
    ours = rows.select(F.struct(*[_tidy(t) for t in TRAITS]).alias("a")).distinct().withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    theirs = records.where(F.col(person_col).isNotNull()).select(
        F.col(person_col).alias("person"), F.struct(*[_tidy(t) for t in TRAITS]).alias("b")).distinct().withColumn(
        "record", F.monotonically_increasing_id()).checkpoint()
    # Numbers ascend with the ids, so that the least number is the least id.
    persons = theirs.groupBy("person").agg((F.count(F.lit(1)) == 1).alias("alone")).orderBy("person").withColumn(
        "person_nr", F.monotonically_increasing_id()).checkpoint()
    counts = new_work_folder(spark, "trait-pairs")
    _candidate_counts(ours, theirs.join(persons, "person").drop("person")).write.parquet(counts)
    compared = spark.read.parquet(counts)
    chance = _random_pairs(ours, theirs).select(*_levels(F.col("a"), F.col("b")))
    weights = learned_weights(_level_counts(compared, F.col("n")), _level_counts(chance, F.lit(1)))
    weight = F.lit(-math.log(max(1, persons.count())))
    for field in FIELDS:
        weight += F.get(F.array(*[F.lit(w) for w in weights[field]]), F.col(field))
    fits = compared.withColumn("weight", weight)
    fits = fits.where("several IS NULL").select("row", "person_nr", "weight", "n").unionAll(
        fits.where("several IS NOT NULL").groupBy("row", "person_nr").agg(F.max("weight").alias("weight")).select(
            "*", F.lit(1).alias("n")))
    best = fits.groupBy("row").agg(
        F.min(F.struct(-F.col("weight"), F.col("person_nr"))).alias("top"),
        F.sum(F.col("n") * F.exp("weight")).alias("odds"), F.sum("n").alias("n")).withColumn(
        "person_nr", F.col("top.person_nr")).join(persons, "person_nr").join(ours, "row").select(
        *[F.col("a")[t].alias(f"__{t}") for t in TRAITS], F.col("person").alias("linked_person"),
        (F.exp(-F.col("top")["col1"]) / (1 + F.col("odds"))).alias("link_probability"), F.col("n").alias("__n"))
    same = F.lit(True)
    for t in TRAITS:
        same &= _tidy(t).eqNullSafe(F.col(f"__{t}"))
    return rows.join(best, same, "left").select(
        *[rows[c] for c in rows.columns], "linked_person", "link_probability",
        F.coalesce("__n", F.lit(0)).alias("n_candidates"))


def link_quality(links: DataFrame, known_col: str, thresholds=(0.5, 0.8, 0.9, 0.95, 0.99)) -> DataFrame:
    """How good links are from each probability on, judged by rows whose person is known.

    Columns: threshold, n_known, n_linked and n_right (both among the known
    rows), precision and recall; NULL where there is nothing to divide by.
    """
    known = links.where(F.col(known_col).isNotNull())
    linked = F.coalesce(F.col("link_probability") >= F.col("threshold"), F.lit(False))
    right = linked & (F.col("linked_person") == F.col(known_col))
    steps = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    counts = known.select(known_col, "linked_person", "link_probability", steps).groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_known"), F.count_if(linked).alias("n_linked"), F.count_if(right).alias("n_right"))
    return counts.select("*", F.try_divide("n_right", "n_linked").alias("precision"),
                         F.try_divide("n_right", "n_known").alias("recall"))
