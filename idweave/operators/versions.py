"""Newest-version operators.

"Keep every row with the greatest time per key, ties kept, NULL times last"
is written here as an aggregation of the per-key maximum joined back to the
rows instead of ``rank() OVER (PARTITION BY key ORDER BY t DESC) = 1``.  The
aggregation combines map-side, so a key holding a large share of all rows
never has to be sorted inside one task; the join back is an equi-join whose
skewed side adaptive execution can split.  NULL keys form one group, as
window partitions do, through a NULL-safe join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows whose ``order`` equals the greatest non-NULL ``order`` of their key.

    Ties are all kept.  A key whose ``order`` values are all NULL keeps all
    its rows.  NULL key values group together.
    """
    keys = list(keys)
    m = "__greatest"
    tops = df.groupBy(*keys).agg(F.max(order).alias(m))
    tops = tops.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], m)
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(tops[f"__k{i}"])
        cond = c if cond is None else cond & c
    joined = df.join(tops, cond, "inner")
    keep = joined[m].isNull() | (joined[order] == joined[m])
    return joined.where(keep).select(*[df[c] for c in df.columns])


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Number of rows per key (NULLs group together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def keep_untied_greatest(df: DataFrame, key: str, order: str, per: Sequence[str] = ()) -> DataFrame:
    """The single newest row per key; a key whose newest rows tie is dropped.

    Rows of a NULL key are never dropped for ties (they keep every newest
    row), matching a left join on the key that cannot match NULL.  Each value
    of the ``per`` columns, which must not be NULL, is judged by itself.
    """
    newest = keep_greatest(df, [*per, key], order)
    counts = (newest.where(F.col(key).isNotNull())
              .groupBy(*per, key).agg(F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1)
              .select(*[F.col(c).alias(f"__tied_{c}") for c in (*per, key)]))
    same = [newest[c] == counts[f"__tied_{c}"] for c in (*per, key)]
    return newest.join(counts, same, "left_anti")


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Keys on more than one row, with their row counts."""
    return key_counts(df, keys, name).where(F.col(name) > 1)


def collapse_duplicates(df: DataFrame, name: str = "count") -> DataFrame:
    """One row per distinct whole row, with its multiplicity."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def rank_newest(df: DataFrame, keys: Sequence[str], order: str, name: str = "rank") -> DataFrame:
    """Each row with its rank, newest ``order`` first within its key.

    Ties share a rank and NULL times rank last, as
    ``rank() OVER (PARTITION BY keys ORDER BY order DESC NULLS LAST)``.  The
    window runs over one row per distinct (key, time) with its row count,
    which partial aggregation builds before the shuffle, so repeated
    versions never travel; the rank is 1 plus the rows of the key with a
    later time.  Ranks join back to the rows on the key and time.
    """
    keys = list(keys)
    per_time = df.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("__c"))
    earlier = (Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_time.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col(order).alias("__t"),
        (F.lit(1) + F.coalesce(F.sum("__c").over(earlier), F.lit(0))).cast("bigint").alias(name))
    cond = df[order].eqNullSafe(ranks["__t"])
    for i, k in enumerate(keys):
        cond = cond & df[k].eqNullSafe(ranks[f"__k{i}"])
    return df.join(ranks, cond, "inner").select(*[df[c] for c in df.columns], ranks[name])
