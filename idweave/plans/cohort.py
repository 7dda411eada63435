"""The flagged-cohort checks.

Cohort links are the newest versions of each link (ties kept, any source)
that are active, live (``I``/``U``) and flagged ``POWFlag = 'Y'``; they are
not deduplicated.  The quarterly check counts those whose person is missing
from the rating table, both under SQL ``NOT IN`` rules (one NULL person id in
the rating table makes the count zero) and ignoring NULLs.

Plan shape: the log is first aggregated per (link, version time) into a count
of cohort rows, so the newest-version join runs on aggregated rows and a hot
link never funnels raw rows into one task.  Everything after that works on
per-person counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.columns import is_live_link
from idweave.operators.joins import combine_single_rows
from idweave.operators.versions import keep_greatest
from idweave.plans.identity import LINK, PERSON, SOURCE, VERSION_TIME


def cohort_counts(links: DataFrame) -> DataFrame:
    """Per link at its newest version time: number of cohort rows (> 0 only)."""
    flagged = is_live_link() & F.coalesce(F.col("POWFlag") == "Y", F.lit(False))
    per_time = links.groupBy(*LINK, VERSION_TIME).agg(
        F.count(F.when(flagged, F.lit(1))).alias("cohort_rows"))
    newest = keep_greatest(per_time, list(LINK), VERSION_TIME)
    return newest.where(F.col("cohort_rows") > 0)


def cohort_size_by_source(links: DataFrame) -> DataFrame:
    c = cohort_counts(links)
    return c.groupBy(SOURCE).agg(F.sum("cohort_rows").cast("bigint").alias("links"),
                                 F.count_distinct(PERSON).alias("persons"))


def _per_person(links: DataFrame) -> DataFrame:
    return cohort_counts(links).groupBy(PERSON).agg(F.sum("cohort_rows").alias("cohort_links"))


def gap_check(links: DataFrame, crosswalk: DataFrame, rating: DataFrame) -> DataFrame:
    """One row: links_sql, links_ignore_nulls, people_ignore_nulls."""
    per_person = _per_person(links)
    xw = (crosswalk.where(F.col(PERSON).isNotNull()).groupBy(PERSON)
          .agg(F.count(F.lit(1)).alias("__xw_rows")))
    joined = per_person.join(xw, PERSON, "left").select(
        PERSON, (F.col("cohort_links") * F.coalesce("__xw_rows", F.lit(1))).alias("rows"))
    icns = rating.select(F.col("ICN").alias("__icn"))
    known = icns.where(F.col("__icn").isNotNull()).distinct()
    missing = joined.where(F.col(PERSON).isNotNull()).join(
        known, F.col(PERSON) == F.col("__icn"), "left_anti")
    ignore = missing.agg(F.sum("rows").alias("links_ignore_nulls"),
                         F.count(F.lit(1)).alias("people_ignore_nulls"))
    right = icns.agg(F.count(F.lit(1)).alias("__n"), F.count("__icn").alias("__nn"))
    everything = joined.agg(F.sum("rows").alias("__all"))
    one = combine_single_rows(ignore, right, everything)
    links_sql = (F.when(F.col("__n") == 0, F.col("__all"))
                 .when(F.col("__nn") < F.col("__n"), F.lit(0))
                 .otherwise(F.col("links_ignore_nulls")))
    return one.select(F.coalesce(links_sql, F.lit(0)).cast("bigint").alias("links_sql"),
                      F.coalesce("links_ignore_nulls", F.lit(0)).cast("bigint")
                      .alias("links_ignore_nulls"),
                      F.col("people_ignore_nulls").cast("bigint"))


def missing_people(links: DataFrame, crosswalk: DataFrame, rating: DataFrame) -> DataFrame:
    """Cohort persons absent from the rating table, with their crosswalk ids."""
    per_person = _per_person(links).where(F.col(PERSON).isNotNull())
    known = rating.select(F.col("ICN").alias("__icn")).where("__icn IS NOT NULL").distinct()
    missing = per_person.join(known, F.col(PERSON) == F.col("__icn"), "left_anti")
    xw = (crosswalk.where(F.col(PERSON).isNotNull()).groupBy(PERSON)
          .agg(F.max("participant_id").alias("participant_id"), F.max("edipi").alias("edipi"),
               F.max("va_profile_id").alias("va_profile_id")))
    return missing.join(xw, PERSON, "left").select(
        PERSON, F.col("cohort_links").cast("bigint"), "participant_id", "edipi",
        "va_profile_id")
