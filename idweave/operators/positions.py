"""Positions and running maxima over a whole ordering, without a single-task window.

``row_number() OVER (ORDER BY ...)`` sends every row to one task, and with
``PARTITION BY`` a group holding most rows does the same.  Here the rows are
range-partitioned and sorted, each partition is numbered by itself, and what
the partitions before it hold is added: one small row per partition.

Range bounds come from sampling, so the sorted rows are checkpointed once and
every later step sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.session import shared_folder

PART = "__part"
ROW = "__row"


def _sorted_parts(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` in range partitions: their number and each row's place, both ascending."""
    keys = [F.col(c).asc_nulls_first() for c in order]
    shared_folder(df.sparkSession)
    return (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn(PART, F.spark_partition_id())
            .withColumn(ROW, F.monotonically_increasing_id())
            .checkpoint(eager=True))


def with_position(df: DataFrame, order: Sequence[str], name: str = "position",
                  first: int = 0) -> DataFrame:
    """``df`` with each row's place in the ascending order of ``order``, NULLs first.

    Rows equal in all ``order`` columns get successive places in any order.
    """
    rows = _sorted_parts(df, order)
    parts = rows.groupBy(PART).agg(F.min(ROW).alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(  # one row per partition
        PART, (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"))
    return rows.join(F.broadcast(starts), PART).select(
        *df.columns, (F.col(ROW) + F.col("__shift") + first).cast("bigint").alias(name))


def with_max_before(df: DataFrame, group: str, order: Sequence[str], value: str,
                    name: str) -> DataFrame:
    """``df`` with the greatest ``value`` of the rows before each row in its group.

    Rows of a group are taken in the ascending order of ``order``, NULLs
    first, which must order them totally.  The first row of a group has NULL.
    """
    rows = _sorted_parts(df, [group, *order])
    ends = rows.groupBy(PART, group).agg(F.max(value).alias("__top"))
    earlier = Window.partitionBy(group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a partition can have begun in an earlier one.
    tops = ends.select(F.col(PART).alias("__p"), F.col(group).alias("__g"),
                       F.max("__top").over(earlier).alias("__carried")).where("__carried IS NOT NULL")
    inside = (Window.partitionBy(PART, group).orderBy(ROW)
              .rowsBetween(Window.unboundedPreceding, -1))
    seen = rows.withColumn("__seen", F.max(value).over(inside))
    return seen.join(F.broadcast(tops), (seen[PART] == tops["__p"]) & seen[group].eqNullSafe(tops["__g"]),
                     "left").select(*df.columns, F.greatest("__seen", "__carried").alias(name))
