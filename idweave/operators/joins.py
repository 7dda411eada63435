"""Join helpers: size-checked broadcast and SQL ``NOT IN``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be shipped to every executor.  The
# driver gathers such a side first, and a plan may hold several.
BROADCAST_MAX_ROWS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (one job that counts them)."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count is one job over the (small) side; beyond the bound the join is
    left to the planner and adaptive execution.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
           nulls: str = "sql") -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the keys of ``right``.

    ``nulls="sql"`` follows SQL three-valued logic: an empty right side keeps
    every row (NULL keys too), a NULL on the right keeps none, otherwise
    unmatched rows with a non-NULL key are kept.  ``nulls="ignore"`` drops
    NULLs on both sides and keeps unmatched non-NULL keys.

    Written as a one-row summary of the right side plus a ``left_anti`` join,
    which shuffles instead of broadcasting the whole right side as the
    planner's rewrite of ``NOT IN`` does.
    """
    rkeys = right.select(F.col(right_key).alias("__rk"))
    anti = (left.where(F.col(left_key).isNotNull())
            .join(rkeys.where(F.col("__rk").isNotNull()),
                  F.col(left_key) == F.col("__rk"), "left_anti"))
    if nulls == "ignore":
        return anti
    if nulls != "sql":
        raise ValueError("nulls must be 'sql' or 'ignore'")
    summary = rkeys.agg(F.count(F.lit(1)).alias("n"),
                        F.count("__rk").alias("nn")).first()
    total, non_null = summary["n"], summary["nn"]
    if total == 0:
        return left
    if non_null < total:
        return left.limit(0)
    return anti


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side.

    Each frame is padded with typed NULLs for the other frames' columns, the
    frames are unioned, and one global aggregate keeps the non-NULL value of
    every column: no join, so no cartesian or nested-loop step in the plan.
    """
    types = {}
    for f in frames:
        for field in f.schema.fields:
            types[field.name] = field.dataType
    names = list(types)
    padded = [f.select(*[F.col(n) if n in f.columns else F.lit(None).cast(types[n]).alias(n)
                         for n in names]) for f in frames]
    union = padded[0]
    for p in padded[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(n).alias(n) for n in names])
