"""Upserts written as DataFrame joins.

Parquet snapshots have no ``MERGE``; an upsert is a function from target and
source to the new target, following these rules:

1. Keys compare with ``=``: a source row with a NULL key never matches and is
   inserted; target rows with a NULL key are never replaced.
2. A matched source value overwrites the target value, NULL included.
3. Two or more source rows matching one target row is an error, raised
   before anything is written (:class:`MergeConflictError`).
4. One source row replaces every target row holding its key.
5. The result has the target's columns; extra source columns are ignored.

NULL-key rows on either side bypass the joins entirely, so a key column that
is largely NULL never funnels into one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small, fits_broadcast


class MergeConflictError(RuntimeError):
    """Several source rows would update the same target row."""

    def __init__(self, keys):
        self.keys = list(keys)
        super().__init__(
            "merge source has several rows for matched target key(s): "
            + ", ".join(repr(k) for k in self.keys))


def _conform_to(df: DataFrame, target: DataFrame) -> DataFrame:
    cols = []
    for field in target.schema.fields:
        c = df[field.name]
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def conflicting_keys(target: DataFrame, source: DataFrame, key: str,
                     source_fits: bool | None = None) -> DataFrame:
    """Non-NULL keys present in the target and on two or more source rows.

    Columns: key, source_rows, target_rows.  Target rows are counted only
    for the keys repeated in the source; when those are few they are
    broadcast, so the target is scanned without being shuffled.
    ``source_fits`` says the source is already known to fit a broadcast;
    when None the repeated keys are counted first.
    """
    s = (source.where(F.col(key).isNotNull()).groupBy(key)
         .agg(F.count(F.lit(1)).alias("source_rows"))
         .where(F.col("source_rows") > 1))
    repeated = s.select(key)
    if source_fits is None:
        repeated = broadcast_if_small(repeated)
    elif source_fits:
        repeated = F.broadcast(repeated)
    t = (target.where(F.col(key).isNotNull()).join(repeated, key, "left_semi")
         .groupBy(key).agg(F.count(F.lit(1)).alias("target_rows")))
    return s.join(t, key, "inner")


def check_merge_cardinality(target: DataFrame, source: DataFrame, key: str,
                            sample: int = 20, source_fits: bool | None = None) -> None:
    """Raise :class:`MergeConflictError` naming up to ``sample`` offending keys."""
    bad = (conflicting_keys(target, source, key, source_fits).select(key)
           .limit(sample).collect())
    if bad:
        raise MergeConflictError([r[0] for r in bad])


def upsert(target: DataFrame, source: DataFrame, key: str,
           check: bool = True, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Replace matched target rows by their source row; insert the rest.

    ``check`` runs the cardinality validation first (one small job).  The
    source's row count is checked once (one small job) to decide whether it
    is broadcast: at most ``broadcast_max_rows`` rows are.
    """
    source = _conform_to(source, target)
    k = F.col(key)
    tgt = target.where(k.isNotNull())
    src = source.where(k.isNotNull())
    small = fits_broadcast(src, broadcast_max_rows)
    if check:
        check_merge_cardinality(target, source, key, source_fits=small)
    src_keys = src.select(key).distinct()
    if small:
        # A source of checked size (such as one delivered file) is broadcast:
        # every join below then scans the target once and never shuffles it,
        # however large the target is.
        src, src_keys = F.broadcast(src), F.broadcast(src_keys)
        matched = tgt.select(key).join(src_keys, key, "left_semi").distinct()
    else:
        matched = tgt.select(key).distinct()
    # Target rows no source row touches; NULL keys pass straight through.
    kept = target.where(k.isNull()).unionByName(tgt.join(src_keys, key, "left_anti"))
    # Each replaced target row becomes its source row: joining the target's
    # keys (one row per target row) keeps the output spread like the target,
    # so a key repeated on many target rows is split by adaptive execution.
    replaced = tgt.select(key).join(src, key, "inner").select(*target.columns)
    inserted = src.join(matched, key, "left_anti").unionByName(source.where(k.isNull()))
    return kept.unionByName(replaced).unionByName(inserted)


def upsert_or_hold(target: DataFrame, source: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(table, held): the upserted table, and the source rows of keys that would have made it fail."""
    keys = broadcast_if_small(conflicting_keys(target, source, key).select(key))
    return (upsert(target, source.join(keys, key, "left_anti").select(*source.columns), key, check=False),
            source.join(keys, key, "left_semi").select(*source.columns))


def first_conflict(target: DataFrame, sources: DataFrame, key: str, order: str) -> tuple[int, list] | None:
    """The first of several upserts that would fail, and some of its keys; None if all go through.

    ``sources`` holds the source rows of all upserts, and ``order`` numbers
    them.  One fails if it has several rows for a key that the target or an
    upsert before it holds.
    """
    rows = sources.where(F.col(key).isNotNull()).groupBy(key, order).agg(F.count(F.lit(1)).alias("__n"))
    firsts = rows.groupBy(key).agg(F.min(order).alias("__first"), F.max("__n").alias("__most")).where("__most > 1")
    held = target.select(key).join(broadcast_if_small(firsts.select(key)), key, "left_semi").distinct()
    several = rows.where("__n > 1").join(firsts, key).join(held.withColumn("__held", F.lit(True)), key, "left")
    failing = several.where(F.col("__held") | (F.col(order) > F.col("__first"))).select(order, key)
    found = failing.orderBy(order, key).limit(20).collect()
    return (found[0][0], [r[1] for r in found if r[0] == found[0][0]]) if found else None


def compose_upserts(sources: DataFrame, key: str, order: str) -> DataFrame:
    """One merge source that does what several do one after another.

    For each key the last upsert that has it counts.  Where a key is new and
    the first upsert inserts several rows, later ones replace each of them.
    Rows with a NULL key are inserted by every upsert.  None may be one that
    fails, see :func:`first_conflict`.
    """
    named = sources.where(F.col(key).isNotNull())
    ends = (named.groupBy(key, order).agg(F.count(F.lit(1)).alias("__n")).groupBy(key)
            .agg(F.min(F.struct(order, "__n")).alias("__first"), F.max(order).alias("__last")))
    last = named.join(ends, key).where(F.col(order) == F.col("__last"))
    copies = F.when(F.col("__first")[order] < F.col("__last"), F.col("__first.__n")).otherwise(1).cast("int")
    return last.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies))).select(
        *sources.columns).unionByName(sources.where(F.col(key).isNull())).drop(order)


def upsert_counters(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """One-row summary of what :func:`upsert` would do.

    Columns: source_rows, null_key_rows, matched_source_rows,
    replaced_target_rows, inserted_rows, conflict_keys.
    """
    k = F.col(key)
    tk = (target.where(k.isNotNull()).groupBy(key)
          .agg(F.count(F.lit(1)).alias("t_rows")))
    sk = (source.groupBy(key).agg(F.count(F.lit(1)).alias("s_rows")))
    per_key = sk.join(tk, key, "full")
    agg = per_key.agg(
        F.sum(F.coalesce("s_rows", F.lit(0))).alias("source_rows"),
        F.sum(F.when(k.isNull(), F.col("s_rows")).otherwise(0)).alias("null_key_rows"),
        F.sum(F.when(k.isNotNull() & F.col("t_rows").isNotNull(), F.col("s_rows"))
              .otherwise(0)).alias("matched_source_rows"),
        F.sum(F.when(F.col("s_rows").isNotNull() & k.isNotNull(), F.col("t_rows"))
              .otherwise(0)).alias("replaced_target_rows"),
        F.count(F.when(k.isNotNull() & (F.col("s_rows") > 1) & F.col("t_rows").isNotNull(),
                       F.lit(1))).alias("conflict_keys"),
    )
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
         for c in ("source_rows", "null_key_rows", "matched_source_rows",
                   "replaced_target_rows", "conflict_keys")}
    return agg.select(
        z["source_rows"].alias("source_rows"),
        z["null_key_rows"].alias("null_key_rows"),
        z["matched_source_rows"].alias("matched_source_rows"),
        z["replaced_target_rows"].alias("replaced_target_rows"),
        (z["source_rows"] - z["matched_source_rows"]).alias("inserted_rows"),
        z["conflict_keys"].alias("conflict_keys"),
    )


def merge_slots(wide: DataFrame, links: DataFrame, person: str,
                slot_codes: Sequence[tuple[str, str]], code: str = "code",
                value: str = "value") -> DataFrame:
    """Apply long-form links to a wide table, one slot column per code.

    Equivalent to one upsert per slot in ``slot_codes`` order, each setting
    only its slot: every link with a non-NULL person sets that slot (to its
    value, even NULL) on every row of the person, and a person without a row
    gets exactly one new row carrying all of its slots.  A link with a NULL
    person adds a row of its own.  Columns outside ``slot_codes`` keep their
    values and are NULL on inserted rows.  The links must hold at most one
    row per (person, code).

    The slots are gathered per person with one aggregation, wrapping each
    value in a struct so that "link with NULL value" differs from "no link";
    one full outer join then applies all slots at once and reads ``wide`` once,
    so a chain of merges doesn't multiply its scans.  Rows without a person
    match nothing; a number of their own spreads them over all tasks.
    """
    slots = [s for s, _ in slot_codes]
    codes = {s: c for s, c in slot_codes}
    in_scope = links.where(F.col(code).isin(*codes.values()))
    per_person = (in_scope.where(F.col(person).isNotNull())
                  .groupBy(person)
                  .agg(*[F.max(F.when(F.col(code) == codes[s],
                                      F.struct(F.col(value).alias("v"))))
                         .alias(f"__{s}") for s in slots]))
    other_cols = [c for c in wide.columns if c not in (person, *slots)]
    types = dict((f.name, f.dataType) for f in wide.schema.fields)
    apart = F.when(F.col(person).isNull(), F.monotonically_increasing_id()).otherwise(-1)
    w = wide.withColumns({"__apart": apart, "__person": F.coalesce(person, F.lit(""))}).alias("w")
    p = per_person.withColumn("__apart", F.lit(-1).cast("long")).alias("p")
    joined = w.join(p, (F.col("w.__person") == F.col(f"p.{person}"))
                    & (F.col("w.__apart") == F.col("p.__apart")), "full")
    merged = joined.select(
        F.coalesce(F.col(f"w.{person}"), F.col(f"p.{person}")).alias(person),
        *[F.when(F.col(f"p.__{s}").isNotNull(), F.col(f"p.__{s}.v"))
          .otherwise(F.col(f"w.{s}")).alias(s) for s in slots],
        *[F.col(f"w.{c}").alias(c) for c in other_cols])
    orphans = in_scope.where(F.col(person).isNull()).select(
        F.col(person),
        *[F.when(F.col(code) == codes[s], F.col(value)).cast(types[s]).alias(s)
          for s in slots],
        *[F.lit(None).cast(types[c]).alias(c) for c in other_cols])
    return merged.unionByName(orphans).select(*wide.columns)


def merge_slots_by_run(wide: DataFrame, links: DataFrame, person: str, slot_codes: Sequence[tuple[str, str]],
                       run: str, first: int, last: int, code: str = "code", value: str = "value") -> DataFrame:
    """The tables that several :func:`merge_slots` give one after another, as versions of rows.

    ``links`` holds the links of all merges; the column ``run`` numbers these,
    from ``first`` to ``last``.  The result has the columns of ``wide`` and
    ``from_seq`` and ``until_seq``: the first and last merge after which the row stands
    so.  A row has one version more than merges that touch its person, so the
    result grows with the links and not with the table times the merges.
    """
    slots = [s for s, _ in slot_codes]
    codes = dict(slot_codes)
    types = dict((f.name, f.dataType) for f in wide.schema.fields)
    other_cols = [c for c in wide.columns if c not in (person, *slots)]
    start, end = F.lit(first).cast("long"), F.lit(last).cast("long")
    links = links.where(F.col(code).isin(*codes.values())).withColumn(run, F.col(run).cast("long"))
    sets = links.where(F.col(person).isNotNull()).groupBy(person, run).agg(*[
        F.max(F.when(F.col(code) == codes[s], F.struct(F.col(value).alias("v")))).alias(f"__{s}") for s in slots])
    order = Window.partitionBy(person).orderBy(run)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = F.struct(F.col(run).alias("from"), F.coalesce(F.lead(run).over(order) - 1, end).alias("until"),
                     F.lit(True).alias("is_set"))
    # Until the first merge that touches a person, its rows stand as they are.
    before = F.struct(start.alias("from"), (F.col(run) - 1).alias("until"), F.lit(False).alias("is_set"))
    untouched = F.lag(run).over(order).isNull() & (F.col(run) > start)
    spans = sets.select(person, *[F.last(f"__{s}", ignorenulls=True).over(so_far).alias(f"__{s}") for s in slots],
                        F.when(untouched, F.array(before, since)).otherwise(F.array(since)).alias("__spans"))
    p = spans.select(person, *[f"__{s}" for s in slots], F.explode("__spans").alias("__span")).alias("p")
    w = wide.where(F.col(person).isNotNull()).alias("w")
    joined = w.join(p, F.col(f"w.{person}") == F.col(f"p.{person}"), "full").where(
        F.col(f"w.{person}").isNotNull() | F.col("p.__span.is_set"))
    merged = joined.select(
        F.coalesce(F.col(f"w.{person}"), F.col(f"p.{person}")).alias(person),
        *[F.when(F.col("p.__span.is_set") & F.col(f"p.__{s}").isNotNull(), F.col(f"p.__{s}.v"))
          .otherwise(F.col(f"w.{s}")).alias(s) for s in slots],
        *[F.col(f"w.{c}").alias(c) for c in other_cols],
        F.coalesce("p.__span.from", start).alias("from_seq"), F.coalesce("p.__span.until", end).alias("until_seq"))
    nobody = wide.where(F.col(person).isNull()).select("*", start.alias("from_seq"), end.alias("until_seq"))
    orphans = links.where(F.col(person).isNull()).select(
        F.col(person), *[F.when(F.col(code) == codes[s], F.col(value)).cast(types[s]).alias(s) for s in slots],
        *[F.lit(None).cast(types[c]).alias(c) for c in other_cols], F.col(run).alias("from_seq"), end.alias("until_seq"))
    return merged.unionByName(nobody).unionByName(orphans).select(*wide.columns, "from_seq", "until_seq")
