"""Monitoring reports over the link log and the caregiver events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.columns import CROSSWALK_SOURCES, id_prefix, is_live_link, month_start
from idweave.operators.sequence import transition_counts
from idweave.plans.identity import INGESTED, LINK, LOCAL_ID, PERSON, SOURCE, VERSION_TIME


def link_churn(links: DataFrame) -> DataFrame:
    """Versions and persons per source, month of version time and operation."""
    rows = links.distinct()
    return rows.groupBy(F.col(SOURCE), month_start(VERSION_TIME).alias("month"),
                        F.col("OpCode")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(PERSON).alias("persons"))


def links_per_person_top(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` persons with the most current links, ranked 1..k.

    The top ``k`` is taken with a distributed ordered limit; only those
    ``k`` rows are then numbered.
    """
    counts = (current.where(F.col(PERSON).isNotNull()).groupBy(PERSON)
              .agg(F.count(F.lit(1)).alias("current_links"),
                   F.count_distinct("MVIInstitutionSID").alias("sources")))
    top = counts.orderBy(F.col("current_links").desc(), F.col(PERSON).asc()).limit(k)
    order = Window.orderBy(F.col("current_links").desc(), F.col(PERSON).asc())
    return top.select(PERSON, "current_links", "sources",
                      F.row_number().over(order).cast("int").alias("rank"))


def link_version_history(links: DataFrame, sources=CROSSWALK_SOURCES) -> DataFrame:
    """Per link: versions, deletions, time span and whether it is current.

    Repeated rows count once.  Whether the link is current is decided in the
    same aggregation (newest time against newest live time), so no second
    pass over the log is needed.
    """
    rows = links.distinct()
    t, live = F.col(VERSION_TIME), is_live_link()
    per_link = rows.groupBy(*LINK).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("OpCode") == "D", F.lit(1))).alias("deletes"),
        F.min(t).alias("first_modified"), F.max(t).alias("last_modified"),
        F.max(F.when(live, t)).alias("__live_max"),
        F.max(live.cast("int")).alias("__any_live"))
    current = (F.col(SOURCE).isin(*sources)
               & F.when(F.col("last_modified").isNull(), F.col("__any_live") == 1)
               .otherwise(F.coalesce(F.col("__live_max") == F.col("last_modified"), F.lit(False))))
    return per_link.select(*LINK, "versions", "deletes", "first_modified", "last_modified",
                           F.coalesce(current, F.lit(False)).alias("is_current"))


def caregiver_counts_by_month(events: DataFrame) -> DataFrame:
    """Distinct events per month of creation, status and applicant type."""
    rows = events.distinct()
    return rows.groupBy(month_start("CreatedDate").alias("month"),
                        F.col("Caregiver_Status__c"), F.col("Applicant_Type__c")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(id_prefix("Caregiver_ICN__c")).alias("caregivers"))


def status_transitions(events: DataFrame) -> DataFrame:
    """Counts of consecutive status pairs within each caregiver case.

    A case is (caregiver, veteran) by their short ids; rows are ordered by
    creation time, last modification, record id and status.  The pairs are
    formed on range partitions of the sorted rows (see
    :func:`~idweave.operators.sequence.transition_counts`), so one case with
    many events is spread over many tasks.
    """
    rows = (events.distinct()
            .where(F.col("CreatedDate").isNotNull() & F.col("Caregiver_ICN__c").isNotNull()
                   & F.col("Veteran_ICN__c").isNotNull())
            .select(id_prefix("Caregiver_ICN__c").alias("__cg"),
                    id_prefix("Veteran_ICN__c").alias("__vet"),
                    "CreatedDate", "LastModifiedDate", "Id", "Caregiver_Status__c"))
    counts = transition_counts(rows, ["__cg", "__vet"],
                               ["CreatedDate", "LastModifiedDate", "Id", "Caregiver_Status__c"],
                               "Caregiver_Status__c")
    return counts.select(F.col("from_value").alias("from_status"),
                         F.col("to_value").alias("to_status"), "pairs")


def changed_since(links: DataFrame, since) -> DataFrame:
    """Persons with link versions ingested at or after ``since``."""
    rows = links.where(F.col(INGESTED) >= since)
    return rows.groupBy(PERSON).agg(
        F.count_distinct(F.struct(F.col(SOURCE), F.col(LOCAL_ID))).alias("changed_links"),
        F.count(F.lit(1)).alias("version_rows"),
        F.min(INGESTED).alias("first_ingested"), F.max(INGESTED).alias("last_ingested"))


def approx_persons_per_source_day(links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per source and ingestion day (HyperLogLog++)."""
    return links.groupBy(F.col(SOURCE), F.to_date(INGESTED).alias("day")).agg(
        F.approx_count_distinct(PERSON, rsd).cast("bigint").alias("approx_persons"),
        F.count(F.lit(1)).alias("versions"))


def approx_links_per_person_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source: persons, most links, and approximate quantiles of links per person."""
    per_person = (current.where(F.col(PERSON).isNotNull())
                  .groupBy("MVIInstitutionSID", PERSON).agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    agg = per_person.groupBy("MVIInstitutionSID").agg(
        F.count(F.lit(1)).alias("persons"), F.max("n").alias("max_links"), q.alias("__q"))
    return agg.select("MVIInstitutionSID", F.col("persons").cast("bigint"),
                      F.col("max_links").cast("bigint"),
                      F.col("__q")[0].cast("bigint").alias("p50"),
                      F.col("__q")[1].cast("bigint").alias("p90"),
                      F.col("__q")[2].cast("bigint").alias("p99"))
