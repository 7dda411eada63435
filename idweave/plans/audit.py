"""Reconciliation and downstream extracts over the staging tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.columns import ts_lit

EVENT_TIME = "SDP_Event_Created_Timestamp"


def extract_since(staging: DataFrame, since, column: str = EVENT_TIME) -> DataFrame:
    """Every row created or updated at or after ``since`` (required).

    Rows with a NULL time are left out; the comparison reaches the Parquet
    scan as a pushed filter.
    """
    if since is None or (isinstance(since, str) and not since.strip()):
        raise ValueError("an extract needs a lower time bound")
    return staging.where(F.col(column) >= ts_lit(since))


def _newest_agreed(staging: DataFrame, edipi: str, columns: dict[str, str]) -> DataFrame:
    """Per EDIPI the newest time, and each column where all rows of that time agree.

    Columns: EDIPI, last_event, those named by the keys of ``columns``, and
    ``conflicting``.  Values are wrapped, so that NULL is one like any other.
    """
    rows = staging.where(F.col(edipi).isNotNull()).groupBy(F.col(edipi).alias("EDIPI"), EVENT_TIME).agg(
        *[f(F.struct(F.col(c).alias("v"))).alias(f"{side}_{name}")
          for name, c in columns.items() for side, f in (("least", F.min), ("most", F.max))])
    # One row per time is left, so the greatest struct is that of the newest time.
    newest = rows.groupBy("EDIPI").agg(F.max(F.struct(*[c for c in rows.columns if c != "EDIPI"])).alias("n"))
    agreed = {name: F.col(f"n.least_{name}").eqNullSafe(F.col(f"n.most_{name}")) for name in columns}
    return newest.select(
        "EDIPI", F.col(f"n.{EVENT_TIME}").alias("last_event"),
        *[F.when(same, F.col(f"n.least_{name}.v")).alias(name) for name, same in agreed.items()],
        (~reduce(and_, agreed.values())).alias("conflicting"))


def combined_status(caregivers: DataFrame, ratings: DataFrame) -> DataFrame:
    """One record per EDIPI with its current caregiver status and disability rating.

    Where the newest rows of a table hold different values for a column, NULL
    counting as a value, that column is NULL and the record ``conflicting``.
    """
    c = _newest_agreed(caregivers, "EDIPI", {"caregiver_status": "Status",
                                             "caregiver_end_date": "Status_Termination_Date"}).alias("c")
    r = _newest_agreed(ratings, "edipi", {name: name for name in (
        "SC_Combined_Disability_Percentage", "PT_Indicator")}).alias("r")
    return c.join(r, F.col("c.EDIPI") == F.col("r.EDIPI"), "full").select(
        F.coalesce("c.EDIPI", "r.EDIPI").alias("EDIPI"),
        F.col("c.EDIPI").isNotNull().alias("has_caregiver"), F.col("r.EDIPI").isNotNull().alias("has_rating"),
        "caregiver_status", "caregiver_end_date", "SC_Combined_Disability_Percentage", "PT_Indicator",
        F.greatest("c.last_event", "r.last_event").alias("last_event"),
        (F.coalesce("c.conflicting", F.lit(False)) | F.coalesce("r.conflicting", F.lit(False))).alias("conflicting"))
