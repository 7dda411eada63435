"""EDIPI owner lookup and the reports comparing it with other sources.

The caregiver job resolves a caregiver's EDIPI from the defense source of the
link log, not from the crosswalk: among active links of that source, each
EDIPI belongs to the person or persons most recently ingested with it.  The
operation code is ignored and ties are kept, so an EDIPI can have several
owners and a person several EDIPIs; this can disagree with the crosswalk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.columns import DEFENSE_SOURCE, is_active
from idweave.operators.versions import keep_greatest
from idweave.plans.identity import INGESTED, PERSON, SOURCE


def edipi_owner_lookup(links: DataFrame, source: int = DEFENSE_SOURCE) -> DataFrame:
    """Per EDIPI, the most recently ingested active owner(s).

    Columns: EDIPI, MVIPersonICN, IngestionTimeStamp.  All NULL EDIPIs form
    one group.
    """
    pairs = (links.where((F.col(SOURCE) == source) & is_active())
             .groupBy("EDIPI", PERSON)
             .agg(F.max(INGESTED).alias("IngestionTimeStamp")))
    return keep_greatest(pairs, ["EDIPI"], "IngestionTimeStamp")


def owner_conflicts(owners: DataFrame) -> DataFrame:
    """EDIPIs whose newest owner is not a single person."""
    return (owners.where(F.col("EDIPI").isNotNull()).groupBy("EDIPI")
            .agg(F.count(F.lit(1)).alias("owner_count"),
                 F.max("IngestionTimeStamp").alias("newest_ingestion"))
            .where(F.col("owner_count") >= 2))


def persons_with_multiple_edipis(owners: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Persons owning two or more EDIPIs, with the EDIPI the crosswalk gives them."""
    multi = (owners.where(F.col("EDIPI").isNotNull() & F.col(PERSON).isNotNull())
             .groupBy(PERSON).agg(F.count_distinct("EDIPI").alias("edipis"))
             .where(F.col("edipis") >= 2))
    xw = (crosswalk.where(F.col(PERSON).isNotNull())
          .groupBy(PERSON).agg(F.max("edipi").alias("crosswalk_edipi")))
    return multi.join(xw, PERSON, "left").select(PERSON, "edipis", "crosswalk_edipi")


def crosswalk_owner_disagreement(owners: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Owner pairs whose EDIPI the crosswalk gives to nobody or to someone else."""
    pairs = owners.where(F.col("EDIPI").isNotNull() & F.col(PERSON).isNotNull()).select(
        "EDIPI", F.col(PERSON).alias("owner_icn"))
    xw = crosswalk.where(F.col("edipi").isNotNull()).select(
        F.col("edipi").alias("__edipi"), F.col(PERSON).alias("crosswalk_icn"))
    j = pairs.join(xw, pairs["EDIPI"] == xw["__edipi"], "left")
    kind = (F.when(F.col("__edipi").isNull(), "absent")
            .when(~F.col("crosswalk_icn").eqNullSafe(F.col("owner_icn")), "different"))
    return (j.select("EDIPI", "owner_icn", "crosswalk_icn", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def staging_owner_changes(staging: DataFrame, owners: DataFrame,
                          key: str = "EDIPI", person_col: str = "ICN") -> DataFrame:
    """Staged (EDIPI, person) pairs whose EDIPI the lookup no longer gives that person."""
    staged = (staging.where(F.col(key).isNotNull()).groupBy(key, person_col)
              .agg(F.count(F.lit(1)).alias("staged_rows")))
    per_edipi = (owners.where(F.col("EDIPI").isNotNull()).groupBy("EDIPI")
                 .agg(F.count(F.lit(1)).alias("current_owners")))
    owned = (owners.where(F.col("EDIPI").isNotNull() & F.col(PERSON).isNotNull())
             .select(F.col("EDIPI").alias("__e"), F.col(PERSON).alias("__p")).distinct())
    j = (staged.join(per_edipi, staged[key] == per_edipi["EDIPI"], "left")
         .join(owned, (staged[key] == owned["__e"]) & (staged[person_col] == owned["__p"]),
               "left_anti"))
    current = F.coalesce(F.col("current_owners"), F.lit(0)).cast("bigint")
    return j.select(
        staged[key].alias(key), F.col(person_col).alias("staged_icn"),
        current.alias("current_owners"),
        F.when(current == 0, "no owner").otherwise("other owner").alias("kind"),
        F.col("staged_rows").cast("bigint"))
