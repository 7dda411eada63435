"""Readers for the Parquet tables the jobs consume.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; column pruning and filters reach the Parquet scan through
Catalyst, so callers select only what they use.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Table names of the identity, caregiver and rating feeds and their stored state.
LINK_LOG = "person_site_links"
INSTITUTIONS = "institutions"
LANDING_FILES = "landing_files"
CAREGIVER_EVENTS = "caregiver_events"
CAREGIVER_SEED = "caregiver_seed"
RATING_SEED = "rating_seed"
RATING_FLAGS = "rating_flags"
PERSON_TRAITS = "person_traits"
RATING_UPDATES = "rating_updates"
CROSSWALK = "identity_crosswalk"
CAREGIVER_STAGING = "caregiver_staging"
RATING_STAGING = "rating_staging"
RUN_HISTORY = "run_history"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet_files(spark: SparkSession, paths, schema=None) -> DataFrame:
    """Read an explicit list of Parquet paths as one table.

    With a schema the files are bound by name to it, so a file missing a
    column yields NULLs instead of a schema-merge failure.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*list(paths))


def read_csv_typed(spark: SparkSession, paths, schema, header: bool = False) -> DataFrame:
    """Read CSV by position into a declared schema; bad fields become NULL."""
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true")
            .csv(list(paths) if not isinstance(paths, str) else paths))


def read_csv_inferred(spark: SparkSession, paths) -> DataFrame:
    """Read CSV with a header, inferring column types (one extra pass)."""
    return spark.read.csv(list(paths) if not isinstance(paths, str) else paths,
                          header=True, inferSchema=True)


# Quotes inside a value are doubled, so a backslash is an ordinary character.
_EXACT_CSV = {"header": "false", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "lineSep": "\n", "encoding": "UTF-8"}


def write_csv_exact(rows: DataFrame, path: str) -> None:
    """Write headerless CSV from which :func:`read_csv_exact` gets every value back.

    NULL is an empty field and empty text a pair of quotes.
    """
    rows.write.options(**_EXACT_CSV, nullValue="", emptyValue='""', quoteAll="false").csv(path)


def read_csv_exact(spark: SparkSession, paths, schema) -> DataFrame:
    """Read headerless CSV by position: blanks, quotes, backslashes and line breaks survive.

    The reader takes one text for NULL wherever it stands, so it is given a
    text that was made up for this call and that no file can hold.
    """
    return (spark.read.schema(schema)
            .options(**_EXACT_CSV, nullValue=uuid.uuid4().hex, emptyValue="", multiLine="true", mode="FAILFAST")
            .csv(list(paths) if not isinstance(paths, str) else paths))
