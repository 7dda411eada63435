"""Maintained tables as immutable snapshots made current by a ledger.

A :class:`TableStore` is a folder with three parts::

    <root>/snapshots/<seq>-<id>/   one Parquet snapshot per committed run
    <root>/versions/<seq>-<id>/    the tables of several runs committed together
    <root>/ledger/seq=<seq>/       the ledger rows written by that commit

A commit writes the new snapshot first and its ledger rows second.  Readers
follow the ledger row with the greatest ``seq``, so a run that stops after
the snapshot write but before the ledger write leaves an unreferenced
snapshot and the table as it was: table and ledger row become current
together.  Every ledger row carries the ``batch_id`` of the work it applied,
which lets a restarted or replayed batch be recognised and skipped.

Snapshots are never overwritten in place (overwriting a Parquet path that the
same plan reads destroys it), and the store assumes a single writer.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, LongType, StringType, StructField,
                               StructType)
from pyspark.errors import AnalysisException

from idweave.operators.versions import keep_greatest

# Columns of a ledger row: the run counters of the jobs plus bookkeeping.
LEDGER_SCHEMA = StructType([
    StructField("job", StringType(), True),
    StructField("run_date", DateType(), True),
    StructField("modification_time", LongType(), True),
    StructField("number_of_files", LongType(), True),
    StructField("upsert_rows", LongType(), True),
    StructField("deduped_upsert_rows", LongType(), True),
    StructField("batch_id", StringType(), True),
    StructField("snapshot", StringType(), True),
])


# Number of the run where one commit records several; the others go by the commit's.
_RUN_SEQ = StructField("run_seq", LongType(), True)
_LEDGER_READ_SCHEMA = StructType(LEDGER_SCHEMA.fields + [_RUN_SEQ, StructField("seq", LongType(), True)])
# The first and last run whose table holds a version of a row.
FROM_SEQ, UNTIL_SEQ = "from_seq", "until_seq"


class TableStore:
    """One maintained table and its run ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache = None

    @property
    def ledger_dir(self) -> str:
        return f"{self.root}/ledger"

    @property
    def snapshots_dir(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def versions_dir(self) -> str:
        return f"{self.root}/versions"

    def ledger(self) -> DataFrame | None:
        """All committed ledger rows with their ``seq``, or None if none yet."""
        if not self._exists(self.ledger_dir):
            return None
        try:
            df = self.spark.read.schema(_LEDGER_READ_SCHEMA).parquet(self.ledger_dir)
        except AnalysisException:
            return None
        return df.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields],
                         F.coalesce("run_seq", "seq").cast("long").alias("seq"))

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p))

    def _entries(self) -> list:
        """The ledger as driver-side rows (run metadata: one row per run).

        Read once and kept until the next commit, so the bookkeeping of a
        run costs one small read instead of one job per question.
        """
        if self._cache is None:
            ledger = self.ledger()
            self._cache = [] if ledger is None else ledger.collect()
        return self._cache

    def _head(self):
        rows = [r for r in self._entries() if r["snapshot"] is not None]
        if not rows:
            return None
        return max(rows, key=lambda r: r["seq"])

    def exists(self) -> bool:
        """Whether a snapshot has been committed."""
        return self._head() is not None

    def next_seq(self) -> int:
        rows = self._entries()
        return 0 if not rows else max(r["seq"] for r in rows) + 1

    def current(self, schema: StructType | None = None) -> DataFrame:
        """The table as of the newest ledger row."""
        head = self._head()
        if head is None:
            raise FileNotFoundError(f"no committed snapshot in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(head["snapshot"])

    def has_batch(self, batch_id: str) -> bool:
        return any(r["batch_id"] == batch_id for r in self._entries())

    def _write_ledger(self, seq: int, rows: DataFrame) -> None:
        fields = LEDGER_SCHEMA.fields + ([_RUN_SEQ] if _RUN_SEQ.name in rows.columns else [])
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in fields])
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.ledger_dir}/seq={seq:010d}")
        self._cache = None

    def adopt(self, snapshot_path: str | None, history: DataFrame | None = None,
              snapshot: DataFrame | None = None) -> None:
        """Start the store from an existing table and its earlier ledger rows.

        ``snapshot_path`` is referenced, never copied or modified; with
        ``snapshot`` instead, that frame is written as the first snapshot.
        """
        seq = self.next_seq()
        if snapshot is not None:
            snapshot_path = self._write_snapshot(seq, snapshot)
        if history is None:
            history = self.spark.createDataFrame([], LEDGER_SCHEMA)
        rows = _with_ledger_defaults(history).withColumn(
            "batch_id", F.lit("adopted")).withColumn("snapshot", F.lit(snapshot_path))
        if history.limit(1).count() == 0:
            rows = self.spark.createDataFrame(
                [(None, None, None, None, None, None, "adopted", snapshot_path)],
                LEDGER_SCHEMA)
        self._write_ledger(seq, rows)

    def _write_snapshot(self, seq: int, df: DataFrame) -> str:
        path = f"{self.snapshots_dir}/{seq:010d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, df: DataFrame, job: str, batch_id: str, *,
               run_date: _dt.date | None = None, modification_time=None,
               number_of_files=None, upsert_rows=None,
               deduped_upsert_rows=None, stop_before_ledger: bool = False) -> str:
        """Write ``df`` as the new snapshot, then the ledger row naming it.

        ``stop_before_ledger`` ends the commit after the snapshot write, the
        state a run leaves when it is killed between the two writes.
        """
        seq = self.next_seq()
        path = self._write_snapshot(seq, df)
        if stop_before_ledger:
            raise RunInterrupted(f"stopped after writing {path}")
        row = [(job, run_date, _opt_int(modification_time), _opt_int(number_of_files),
                _opt_int(upsert_rows), _opt_int(deduped_upsert_rows), batch_id, path)]
        self._write_ledger(seq, self.spark.createDataFrame(row, LEDGER_SCHEMA))
        return path

    def commit_files(self, df: DataFrame, job: str, files: list[tuple[str, int]]) -> str:
        """Write ``df`` as the new snapshot, then one ledger row for each applied file.

        ``files`` holds the batch id and modification time of each, oldest
        first.  All rows become visible together, with the snapshot.
        """
        seq = self.next_seq()
        path = self._write_snapshot(seq, df)
        rows = [(job, None, _opt_int(mtime), 1, None, None, batch_id, path) for batch_id, mtime in files]
        self._write_ledger(seq, self.spark.createDataFrame(rows, LEDGER_SCHEMA))
        return path

    def commit_runs(self, versions: DataFrame, job: str, files: list[tuple[str, int]],
                    run_date: _dt.date | None = None) -> None:
        """Commit a run for each file, all of them together.

        ``files`` holds the batch id and modification time of each, oldest
        first; the runs are numbered from :meth:`next_seq` on.  ``versions``
        has the table's columns and ``from_seq`` and ``until_seq``, so a row
        that runs leave alone is written once and not for each of them.  The
        last run's table is a snapshot like any other.
        """
        first = self.next_seq()
        last = first + len(files) - 1
        path = f"{self.versions_dir}/{first:010d}-{uuid.uuid4().hex[:12]}"
        versions.write.mode("errorifexists").parquet(path)
        newest = self.spark.read.schema(versions.schema).parquet(path).where(F.col(UNTIL_SEQ) == last)
        snapshot = self._write_snapshot(last, newest.drop(FROM_SEQ, UNTIL_SEQ))
        rows = [(job, run_date, _opt_int(mtime), 1, None, None, batch_id, snapshot if seq == last else path, seq)
                for seq, (batch_id, mtime) in enumerate(files, first)]
        self._write_ledger(last, self.spark.createDataFrame(rows, StructType(LEDGER_SCHEMA.fields + [_RUN_SEQ])))

    def unfinished(self) -> list[str]:
        """Snapshots written by a run that stopped before its ledger row.

        They are never read (no ledger row names them); a restarted run
        writes its own snapshot and commits normally.
        """
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.snapshots_dir)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        named = {r["snapshot"].rstrip("/").rsplit("/", 1)[-1]
                 for r in self._entries() if r["snapshot"]}
        found = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
        return sorted(f"{self.snapshots_dir}/{n}" for n in found if n not in named)

    def job_ledger(self, job: str, key: str) -> DataFrame:
        """The job's ledger rows where a later row replaces earlier ones of its key.

        Rows written by the same commit (such as repeated rows of an adopted
        history) are all kept.
        """
        ledger = self.ledger()
        if ledger is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        rows = ledger.where(F.col("job") == job)
        return keep_greatest(rows, [key], "seq")

    def watermark(self, job: str):
        """Greatest recorded ``modification_time`` of a job, or None."""
        times = [r["modification_time"] for r in self._entries()
                 if r["job"] == job and r["modification_time"] is not None]
        return max(times) if times else None


class RunInterrupted(RuntimeError):
    """A run was stopped on purpose between its writes."""


def _opt_int(v):
    return None if v is None else int(v)


def _with_ledger_defaults(df: DataFrame) -> DataFrame:
    have = set(df.columns)
    cols = []
    for f in LEDGER_SCHEMA.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def store_for(spark: SparkSession, folder: str, name: str) -> TableStore:
    return TableStore(spark, os.path.join(folder, name))
