"""The landing-file manifest and batch selection.

A manifest lists delivered files: ``path``, ``folder``, ``modificationTime``
(epoch milliseconds) and ``size``.  It can come from a table or from listing a
folder with Spark's ``binaryFile`` source (:func:`list_folder`).  Incremental
jobs read the files strictly newer than their recorded watermark; a file that
arrives with a time at or before the watermark is never read.

The rows of a selection come from one of two places.  A job that is given an
opener (:func:`parquet_opener`) reads the selected files and no others.  Where
the feed is kept as one table that carries ``source_file``, the path of the
file that delivered each row, a semi join with the selected paths finds them.
"""

from __future__ import annotations

from collections.abc import Callable
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idweave.operators.joins import broadcast_if_small

Opener = Callable[[list[str]], DataFrame]


def list_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List a folder's files as a manifest (path, folder, modificationTime, size).

    Uses the ``binaryFile`` source, so the listing is done by Spark and only
    metadata columns are read (file contents are pruned).  That source gives
    no rows for empty files, so these are looked up by name.
    """
    found = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    listed = found.select("path", "modificationTime", "length")
    jvm = spark.sparkContext._jvm
    names = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString() for uri in found.inputFiles()]
    empty = []
    for (name,) in spark.createDataFrame([(n,) for n in names], "path string").join(
            listed, "path", "left_anti").collect():
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        if status.getLen() == 0 and fnmatch(path.getName(), glob):
            empty.append((name, status.getModificationTime()))
    listed = listed.unionByName(spark.createDataFrame(empty, "path string, ms long").select(
        "path", F.timestamp_millis("ms").alias("modificationTime"), F.lit(0).cast("long").alias("length")))
    return listed.select(
        F.col("path"), F.lit(folder).alias("folder"),
        F.unix_millis(F.col("modificationTime")).alias("modificationTime"),
        F.col("length").alias("size"))


def folder_files(manifest: DataFrame, folder: str,
                 name_contains: str | None = None) -> DataFrame:
    """Files of one landing folder, optionally with a substring in the path.

    The substring test is case-sensitive and looks anywhere in the path.
    """
    files = manifest.where(F.col("folder") == folder)
    if name_contains is not None:
        files = files.where(F.col("path").contains(name_contains))
    return files


def newer_than(files: DataFrame, watermark) -> DataFrame:
    """Files strictly newer than ``watermark`` (epoch ms); all when it is None."""
    if watermark is None:
        return files
    return files.where(F.col("modificationTime") > F.lit(int(watermark)))


def newest_time(files: DataFrame):
    """Greatest ``modificationTime`` of a manifest, or None when empty."""
    return files.agg(F.max("modificationTime")).first()[0]


def parquet_opener(spark: SparkSession, schema: StructType, place: Callable[[str], str] = str) -> Opener:
    """Reads listed Parquet files by a declared schema and touches no other file.

    ``place`` turns a listed path into the one to open; by default they are
    the same.
    """
    def open_files(paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*map(place, paths))
    return open_files


def rows_of_files(rows: DataFrame | Opener, files: DataFrame,
                  file_col: str = "source_file") -> DataFrame:
    """Rows delivered by the given files.

    An opener reads just these files; a table is joined with their paths.
    The manifest side is broadcast only after its size is checked.
    """
    if not isinstance(rows, DataFrame):
        return rows([path for path, _ in ordered_files(files)])
    paths = broadcast_if_small(files.select(F.col("path").alias("__path")).distinct())
    return rows.join(paths, rows[file_col] == paths["__path"], "left_semi")


def ordered_files(files: DataFrame) -> list[tuple[str, int]]:
    """Selected files as (path, modificationTime) in arrival order.

    Order is modification time, then path as text.  Only the manifest (one
    row per file) reaches the driver, never file contents.
    """
    rows = files.select("path", "modificationTime").orderBy(
        "modificationTime", "path").collect()
    return [(r["path"], r["modificationTime"]) for r in rows]
