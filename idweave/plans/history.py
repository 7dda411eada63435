"""Value history of a table kept as committed snapshots in a :class:`TableStore`.

Every committed snapshot is read in one scan; each file is tied to its run
through its folder, so the plan does not grow with the number of runs.  Of
runs committed together, each version of a row is read once, with the first
and last run that hold it.  Slot columns are unpivoted to (key, slot, value)
rows, and consecutive runs holding the same value (NULL equal to NULL)
collapse into one row: the classic gaps-and-islands pattern, a window per
(key, slot) ordered by run.  A window partition holds at most one row per run
in which the key is present, so it is bounded by the number of runs, not by
the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from idweave.operators.joins import broadcast_if_small
from idweave.sources.store import FROM_SEQ, UNTIL_SEQ, TableStore

RUNS_SCHEMA = StructType([
    StructField("__dir", StringType(), False),
    StructField("seq", LongType(), False),
    StructField("set_by", StringType(), True),
    StructField("set_at_ms", LongType(), True),
    StructField("__last", LongType(), False),
])


def _qualified(spark, path: str) -> tuple[str, bool]:
    """The fully qualified path and whether it names a single file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    q = fs.makeQualified(p)
    return q.toString().rstrip("/"), bool(fs.isFile(q))


def committed_runs(store: TableStore, job: str | None = None
                   ) -> list[tuple[str, bool, int, str | None, int | None]]:
    """(qualified snapshot path, is one file, seq, batch id, newest file time) per run.

    With ``job``, file times come only from that job's ledger rows (an
    adopted run history may hold rows of other jobs).  Run metadata only
    (one row per run) is read on the driver.
    """
    runs: dict[int, tuple] = {}
    for r in store._entries():
        if not r["snapshot"]:
            continue
        seq = int(r["seq"])
        mtime = r["modification_time"] if job is None or r["job"] == job else None
        prev = runs.get(seq)
        if prev is not None and prev[3] is not None and (mtime is None or mtime <= prev[3]):
            continue
        runs[seq] = (r["snapshot"], seq, r["batch_id"], None if mtime is None else int(mtime))
    places = {p: _qualified(store.spark, p) for p in {r[0] for r in runs.values()}}
    return [(*places[p], seq, bid, t) for p, seq, bid, t in (runs[s] for s in sorted(runs))]


def slot_history(store: TableStore, schema: StructType, key: str,
                 slots: Sequence[str], job: str | None = None) -> DataFrame:
    """Each value every slot of every key held across the store's snapshots.

    One row per (key, slot, island of consecutive runs holding one value):
    ``value``, ``first_seq`` and ``last_seq`` (the runs that first and last
    held it), ``runs_held`` (runs in between in which the key is present),
    ``set_by`` (batch id of the run that set it) and ``set_at_ms`` (that
    run's newest file time, epoch ms).  Rows with a NULL key carry no
    identity across runs and are left out.
    """
    spark = store.spark
    runs = committed_runs(store, job)
    if not runs:
        raise FileNotFoundError(f"no committed snapshot in {store.root}")
    # The last run of each place: versions of rows say nothing about later runs.
    last = {p: seq for p, _, seq, *_ in runs}
    run_df = broadcast_if_small(spark.createDataFrame(
        [(p, seq, bid, t, last[p]) for p, _, seq, bid, t in runs], RUNS_SCHEMA))
    together = _qualified(spark, store.versions_dir)[0] + "/"
    versions = sorted(p for p in last if p.startswith(together))
    # A file belongs to the run whose snapshot is that very file, else to the
    # run whose snapshot folder holds it.
    single = [p for p, is_file, *_ in runs if is_file]
    path = F.col("_metadata.file_path")
    owner = F.regexp_replace(path, "/[^/]*$", "")
    if single:
        owner = F.when(path.isin(*single), path).otherwise(owner)
    snaps = spark.read.schema(schema).parquet(*[r[0] for r in runs if r[0] not in versions]).select(
        key, *slots, owner.alias("__file_dir"))
    held = snaps.join(run_df, F.col("__file_dir") == F.col("__dir")).withColumn("until", F.col("seq"))
    if versions:
        spans = StructType(schema.fields + [StructField(FROM_SEQ, LongType()), StructField(UNTIL_SEQ, LongType())])
        several = spark.read.schema(spans).parquet(*versions).select(
            key, *slots, owner.alias("__file_dir"), FROM_SEQ, UNTIL_SEQ)
        held = held.unionByName(several.join(
            run_df, (F.col("__file_dir") == F.col("__dir")) & (F.col(FROM_SEQ) == F.col("seq"))).withColumn(
            "until", F.least(UNTIL_SEQ, "__last")).drop(FROM_SEQ, UNTIL_SEQ))
    rows = (held.where(F.col(key).isNotNull())
            .select(key, "seq", "until", "set_by", "set_at_ms", F.explode(F.array(*[
                F.struct(F.lit(s).alias("slot"), F.col(s).cast("string").alias("value"))
                for s in slots])).alias("__s"))
            .select(key, "seq", "until", "set_by", "set_at_ms", "__s.slot", "__s.value"))
    order = Window.partitionBy(key, "slot").orderBy("seq")
    prev = F.lag(F.struct("value")).over(order)
    starts = prev.isNull() | ~prev["value"].eqNullSafe(F.col("value"))
    island = F.sum(starts.cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = rows.withColumn("__island", island)
    return (marked.groupBy(key, "slot", "__island")
            .agg(F.min(F.struct("seq", "set_by", "set_at_ms", "value")).alias("__first"),
                 F.max("until").alias("last_seq"), F.sum(F.col("until") - F.col("seq") + 1).alias("runs_held"))
            .select(key, "slot", F.col("__first.value").alias("value"),
                    F.col("__first.seq").alias("first_seq"), "last_seq",
                    F.col("runs_held").cast("bigint").alias("runs_held"),
                    F.col("__first.set_by").alias("set_by"),
                    F.col("__first.set_at_ms").alias("set_at_ms")))
