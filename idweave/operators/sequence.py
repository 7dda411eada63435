"""Counts of consecutive value pairs within ordered groups, skew-safe.

``lag() OVER (PARTITION BY group ORDER BY ...)`` sends every row of a group
to one task, so a group holding a large share of the rows becomes one huge
sorted partition.  Here the rows are range-partitioned on (group, order
keys), which splits a large group over many tasks, and sorted within each
partition.  Each task counts the pairs inside its partition and reports its
first and last row; the pairs that straddle two partitions are formed from
those ends (two rows per partition).

Range bounds come from sampling, so the per-partition output is
checkpointed once: the inside counts and the partition ends then always
describe the same partitioning, even if a task is re-run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from idweave.session import shared_folder

_EMITTED = StructType([
    StructField("kind", StringType(), True), StructField("pid", LongType(), True),
    StructField("grp", StringType(), True), StructField("from_value", StringType(), True),
    StructField("to_value", StringType(), True), StructField("pairs", LongType(), True)])


def _count_in_partition(value_col: str):
    def run(batches):
        import pandas as pd

        counts: Counter = Counter()
        prev = first = None
        pid = None
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["__pid"].iloc[0])
            keys = pdf["__group"].tolist()
            vals = pdf[value_col].tolist()
            if first is None:
                first = (keys[0], vals[0])
            if prev is not None and prev[0] == keys[0]:
                counts[(prev[1], vals[0])] += 1
            for i in range(1, len(keys)):
                if keys[i - 1] == keys[i]:
                    counts[(vals[i - 1], vals[i])] += 1
            prev = (keys[-1], vals[-1])
        if pid is None:
            return
        rows = [("pair", pid, None, a, b, n) for (a, b), n in counts.items()]
        rows += [("first", pid, first[0], first[1], None, None),
                 ("last", pid, prev[0], prev[1], None, None)]
        yield pd.DataFrame(rows, columns=[f.name for f in _EMITTED.fields])
    return run


def transition_counts(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      value_col: str, partitions: int | None = None) -> DataFrame:
    """(from_value, to_value, pairs): how often one value follows another.

    Within each group, rows are ordered by ``order_cols`` ascending, NULLs
    first; they must order the rows of a group totally for the result to be
    determined.  Values are compared and returned as text.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_key = F.to_json(F.struct(*[F.col(c) for c in group_cols]))
    keyed = df.select(group_key.alias("__group"),
                      F.col(value_col).cast("string").alias(value_col),
                      *[F.col(c) for c in order_cols if c != value_col])
    sort_keys = [F.col("__group").asc_nulls_first()] + [F.col(c).asc_nulls_first()
                                                       for c in order_cols]
    ranged = (keyed.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
              .select("__group", value_col, F.spark_partition_id().cast("long").alias("__pid")))
    shared_folder(spark)
    emitted = ranged.mapInPandas(_count_in_partition(value_col), _EMITTED).checkpoint(eager=True)
    inside = emitted.where(F.col("kind") == "pair").select("from_value", "to_value", "pairs")
    ends = emitted.where(F.col("kind") != "pair").select("kind", "pid", "grp", "from_value").collect()
    firsts = {r["pid"]: r for r in ends if r["kind"] == "first"}
    lasts = {r["pid"]: r for r in ends if r["kind"] == "last"}
    order = sorted(firsts)
    across = [(lasts[a]["from_value"], firsts[b]["from_value"], 1)
              for a, b in zip(order, order[1:]) if lasts[a]["grp"] == firsts[b]["grp"]]
    boundary = spark.createDataFrame(across, "from_value string, to_value string, pairs bigint")
    return (inside.unionByName(boundary).groupBy("from_value", "to_value")
            .agg(F.sum("pairs").cast("bigint").alias("pairs")))
