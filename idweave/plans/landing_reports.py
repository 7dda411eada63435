"""Reports on the landing-file manifest and the job ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.operators.joins import broadcast_if_small
from idweave.operators.positions import with_max_before

# Name rule of each incremental job: (job, landing folder, required substring).
JOB_FILE_RULES = (("crosswalk", "link_log", None), ("caregiver_status", "caregiver", "csv"))


def watermarks(history: DataFrame) -> DataFrame:
    """Greatest recorded modification time per job."""
    return history.groupBy("job").agg(F.max("modification_time").alias("__w"))


def new_files(manifest: DataFrame, history: DataFrame, rules=JOB_FILE_RULES) -> DataFrame:
    """Files each job reads next: its folder and name rule, strictly after its watermark."""
    wm = watermarks(history)
    parts = []
    for job, folder, contains in rules:
        files = manifest.where(F.col("folder") == folder)
        if contains is not None:
            files = files.where(F.col("path").contains(contains))
        parts.append(files.select(F.lit(job).alias("job"), "path", "modificationTime"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    j = out.join(wm, "job", "left")
    return j.where(F.col("__w").isNull() | (F.col("modificationTime") > F.col("__w"))).select(
        "job", "path", F.col("modificationTime").cast("bigint"))


def current_watermarks(history: DataFrame) -> DataFrame:
    """Per job: watermark, last run date, distinct runs and files read."""
    rows = history.distinct()
    return rows.groupBy("job").agg(
        F.max("modification_time").cast("bigint").alias("watermark"),
        F.max("run_date").alias("last_run_date"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("number_of_files").cast("bigint").alias("files_read"))


def late_files(manifest: DataFrame) -> DataFrame:
    """Files older than some file named before them in their folder."""
    m = with_max_before(manifest.select("folder", "path", "modificationTime"),
                        "folder", ["path"], "modificationTime", "__newest_before")
    return m.where(F.col("modificationTime") < F.col("__newest_before")).select(
        "folder", "path", F.col("modificationTime").cast("bigint"),
        (F.col("__newest_before") - F.col("modificationTime")).cast("bigint").alias("behind_ms"))


def row_reconciliation(manifest: DataFrame, **tables: DataFrame) -> DataFrame:
    """Rows per delivering file of each table, against the listing.

    ``tables`` maps an output column (such as ``link_rows``) to a table with
    ``source_file``.  One aggregation over the tagged union counts all of
    them; a full outer join with the listing adds unlisted paths and empty
    listed files.
    """
    names = list(tables)
    tagged = None
    for name, df in tables.items():
        part = df.select(F.col("source_file").alias("path"),
                         *[F.lit(1 if n == name else 0).alias(n) for n in names])
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("path").agg(*[F.sum(n).alias(n) for n in names])
    listed = manifest.select("path", "folder", F.lit(True).alias("__listed"))
    j = listed.join(counts, "path", "full")
    return j.select("path", "folder", F.coalesce("__listed", F.lit(False)).alias("listed"),
                    *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def ingestion_lag(links: DataFrame, manifest: DataFrame, late_days: int = 30) -> DataFrame:
    """Per delivering file: rows, file time, load times and rows about much older changes."""
    files = broadcast_if_small(manifest.select(
        F.col("path").alias("__path"),
        F.timestamp_millis("modificationTime").alias("file_time")))
    j = links.join(files, links["source_file"] == files["__path"], "left")
    late = (F.col("CorrelationModifiedDateTime")
            < F.col("file_time") - F.expr(f"INTERVAL {int(late_days) * 86400} SECONDS"))
    return j.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("file_time").alias("file_time"),
        F.min("calc_IngestionTimestamp").alias("first_ingested"),
        F.max("calc_IngestionTimestamp").alias("last_ingested"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"))
