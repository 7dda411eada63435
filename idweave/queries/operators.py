"""One query per building block, run over the real tables.

The jobs compose these operators; each query here exposes one of them on
its own so it can be checked and timed in isolation.  Every query reads the
given tables, so its work grows with them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.columns import (CROSSWALK_SOURCES, DEFENSE_SOURCE, eligible,
                                       id_prefix, int_id, is_live_link, ts_lit,
                                       typed_null, zero_pad3)
from idweave.operators.joins import broadcast_if_small, not_in
from idweave.operators.merge import merge_slots
from idweave.operators.positions import with_position
from idweave.operators.versions import (collapse_duplicates, duplicate_keys,
                                        keep_greatest, keep_untied_greatest, rank_newest)
from idweave.plans import cohort, identity, owners
from idweave.session import new_work_folder
from idweave.sources import landing
from idweave.sources import tables as T
from idweave.sources.schemas import CAREGIVER_STAGING_SCHEMA, CROSSWALK_SCHEMA
from idweave.sources.store import TableStore

AS_OF = _dt.date(2024, 2, 1)
SINCE = "2023-12-01 00:00:00"


def _t(spark, d, name):
    return T.read_table(spark, d, name)


# Sources and sinks

def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole link log as stored."""
    return _t(spark, tables_dir, T.LINK_LOG)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of a maintained table, read through its ledger."""
    store = TableStore(spark, new_work_folder(spark, "scan-table"))
    store.adopt(T.table_path(tables_dir, T.CROSSWALK))
    return store.current(CROSSWALK_SCHEMA)


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a table as a new snapshot with its ledger row and read it back."""
    store = TableStore(spark, new_work_folder(spark, "write-snapshot"))
    store.commit(_t(spark, tables_dir, T.CAREGIVER_STAGING), "snapshot", "copy")
    return store.current(CAREGIVER_STAGING_SCHEMA)


def sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL text over a named DataFrame: rating rows created since a bound."""
    return spark.sql("SELECT * FROM {staging} WHERE SDP_Event_Created_Timestamp >= :since",
                     args={"since": _dt.datetime.fromisoformat(SINCE).replace(tzinfo=_dt.timezone.utc)},
                     staging=_t(spark, tables_dir, T.RATING_STAGING))


def sql_cte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL with named subqueries: current links and persons per source, beside all sources' links."""
    current = identity.current_links(_t(spark, tables_dir, T.LINK_LOG),
                                     _t(spark, tables_dir, T.INSTITUTIONS))
    return spark.sql("""
        WITH held AS (SELECT InstitutionCode, count(*) AS links,
                             count(DISTINCT MVIPersonICN) AS persons
                      FROM {links} GROUP BY InstitutionCode),
             everywhere AS (SELECT sum(links) AS links FROM held)
        SELECT InstitutionCode, links, persons, (SELECT links FROM everywhere) AS all_links
        FROM held""", links=current)


def conform_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workbook seed with a declared type per column (bad values become NULL)."""
    seed = _t(spark, tables_dir, T.CAREGIVER_SEED)
    return seed.select(
        F.col("case_number").cast("string").alias("case_number"),
        F.col("person_icn").cast("string").alias("person_icn"),
        F.col("veteran_icn").cast("string").alias("veteran_icn"),
        F.col("applicant_type").cast("string").alias("applicant_type"),
        F.col("caregiver_status").cast("string").alias("caregiver_status"),
        F.col("dispositioned_date").try_cast("date").alias("dispositioned_date"),
        F.col("benefits_end_date").try_cast("date").alias("benefits_end_date"))


# Projections and filters

def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen link-log columns under new names."""
    links = _t(spark, tables_dir, T.LINK_LOG)
    return links.select(links["MVIPersonICN"].alias("person"),
                        links["MVITreatingFacilityInstitutionSID"].alias("source"),
                        links["TreatingFacilityPersonIdentifier"].alias("local_id"))


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caregiver events with derived short ids, batch code and typed placeholders."""
    events = _t(spark, tables_dir, T.CAREGIVER_EVENTS)
    derived = {
        "CG_ICN": id_prefix("Caregiver_ICN__c"),
        "Veteran_ICN": id_prefix("Veteran_ICN__c"),
        "Batch_CD": F.lit("CG"),
        "SC_Combined_Disability_Percentage": typed_null("int"),
        "PT_Indicator": typed_null("string"),
    }
    return events.withColumns(derived).select("Id", *derived)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seed under its workbook column names, spaces included."""
    return _t(spark, tables_dir, T.CAREGIVER_SEED).withColumnsRenamed({
        "person_icn": "Person ICN", "veteran_icn": "Case Details: Veteran ICN",
        "applicant_type": "Applicant Type", "caregiver_status": "Caregiver Status",
        "dispositioned_date": "Dispositioned Date", "benefits_end_date": "Benefits End Date"})


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows without three columns; a name that is absent is ignored."""
    return _t(spark, tables_dir, T.CAREGIVER_STAGING).drop(
        "PT_Indicator", "Individual_Unemployability", "Status_Last_Update", "Caregiver Status")


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spool rows decided after 2023-01-01 with a percentage of at least 50."""
    spool = _t(spark, tables_dir, T.RATING_UPDATES)
    return spool.where((F.col("DSBL_DTR_DT") > 20230101) & (F.col("CMBNED_DEGREE_DSBLTY") >= 50)) \
        .select("PTCPNT_ID", "DSBL_DTR_DT", "CMBNED_DEGREE_DSBLTY")


def filter_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows of the crosswalk sources with insert or update operations."""
    links = _t(spark, tables_dir, T.LINK_LOG)
    return links.where(F.col("MVITreatingFacilityInstitutionSID").isin(*CROSSWALK_SOURCES)
                       & F.col("OpCode").isin("I", "U"))


def filter_null_logic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows without EDIPI that are flagged or unflagged-unknown (three-valued logic)."""
    links = _t(spark, tables_dir, T.LINK_LOG)
    return links.where(F.col("EDIPI").isNull()
                       & ((F.col("POWFlag") == "Y") | F.col("POWFlag").isNull()))


def filter_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows that are active (``A`` or NULL) and live (``I``/``U``)."""
    return _t(spark, tables_dir, T.LINK_LOG).where(is_live_link())


def filter_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caregiver events eligible on the report date."""
    return _t(spark, tables_dir, T.CAREGIVER_EVENTS).where(
        eligible("Caregiver_Status__c", "Benefits_End_Date__c", AS_OF))


# Joins

def join_left_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link row with its source code; unknown sources keep NULL."""
    links = _t(spark, tables_dir, T.LINK_LOG)
    dim = broadcast_if_small(_t(spark, tables_dir, T.INSTITUTIONS).select(
        "MVIInstitutionSID", "InstitutionCode"))
    j = links.join(dim, links["MVITreatingFacilityInstitutionSID"] == dim["MVIInstitutionSID"],
                   "left")
    return j.select("MVIPersonICN", "MVITreatingFacilityInstitutionSID",
                    "TreatingFacilityPersonIdentifier", "InstitutionCode")


def join_left_using(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort persons with their crosswalk rows, joined on the shared person column."""
    per_person = (cohort.cohort_counts(_t(spark, tables_dir, T.LINK_LOG))
                  .groupBy("MVIPersonICN").agg(F.sum("cohort_rows").alias("cohort_links")))
    return per_person.join(_t(spark, tables_dir, T.CROSSWALK), "MVIPersonICN", "left")


def join_left_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed participants with every matching crosswalk row and flag row."""
    seed = _t(spark, tables_dir, T.RATING_SEED)
    xw = _t(spark, tables_dir, T.CROSSWALK).select(
        int_id("participant_id").alias("__pid"), "edipi", "MVIPersonICN")
    flags = _t(spark, tables_dir, T.RATING_FLAGS).select(
        int_id("PARTICIPANT_ID").alias("__fpid"), "COMBND_DEGREE_PCT", "PT_35_FLAG")
    return (seed.join(xw, seed["PTCPNT_VET_ID"] == xw["__pid"], "left")
            .join(flags, seed["PTCPNT_VET_ID"] == flags["__fpid"], "left")
            .select("PTCPNT_VET_ID", "edipi", "MVIPersonICN", "COMBND_DEGREE_PCT", "PT_35_FLAG"))


def join_coerced_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spool participants (integer) matched to crosswalk participant ids (text)."""
    spool = _t(spark, tables_dir, T.RATING_UPDATES).select("PTCPNT_ID").distinct()
    xw = _t(spark, tables_dir, T.CROSSWALK).select(
        int_id("participant_id").alias("__pid"), "participant_id", "MVIPersonICN")
    return spool.join(xw, spool["PTCPNT_ID"] == xw["__pid"], "inner").select(
        "PTCPNT_ID", "participant_id", "MVIPersonICN")


def join_current_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed caregivers with each newest owner of their EDIPI; no owner, no row."""
    seed = _t(spark, tables_dir, T.CAREGIVER_SEED).select(
        "case_number", id_prefix("person_icn").alias("ICN"))
    own = owners.edipi_owner_lookup(_t(spark, tables_dir, T.LINK_LOG))
    return seed.join(own, seed["ICN"] == own["MVIPersonICN"], "inner").select(
        "case_number", "ICN", "EDIPI")


def join_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk rows whose person is not a rating-table person; NULL persons stay."""
    xw = _t(spark, tables_dir, T.CROSSWALK)
    icns = _t(spark, tables_dir, T.RATING_STAGING).select(F.col("ICN").alias("__icn"))
    return xw.join(icns, xw["MVIPersonICN"] == icns["__icn"], "left_anti")


def join_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk rows whose person is ``NOT IN`` the rating-table persons (SQL rules)."""
    return not_in(_t(spark, tables_dir, T.CROSSWALK), _t(spark, tables_dir, T.RATING_STAGING),
                  "MVIPersonICN", "ICN", nulls="sql")


# Aggregations

def agg_max_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ingestion time per (EDIPI, person) of active defense-source links."""
    links = _t(spark, tables_dir, T.LINK_LOG)
    active = links.where((F.col("MVITreatingFacilityInstitutionSID") == DEFENSE_SOURCE)
                         & (F.col("ActiveMergedIdentifierCode").isNull()
                            | (F.col("ActiveMergedIdentifierCode") == "A")))
    return active.groupBy("EDIPI", "MVIPersonICN").agg(
        F.max("calc_IngestionTimestamp").alias("IngestionTimeStamp"))


def agg_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(person, source) keys of current links on more than one row, with counts."""
    current = identity.current_links(_t(spark, tables_dir, T.LINK_LOG),
                                     _t(spark, tables_dir, T.INSTITUTIONS))
    return duplicate_keys(current, ["MVIPersonICN", "MVIInstitutionSID"])


def agg_collapse_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct caregiver event rows with their multiplicity."""
    return collapse_duplicates(_t(spark, tables_dir, T.CAREGIVER_EVENTS))


def agg_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the link log."""
    return _t(spark, tables_dir, T.LINK_LOG).agg(F.count(F.lit(1)).alias("rows"))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct person ids of the link log (NULL once)."""
    return _t(spark, tables_dir, T.LINK_LOG).select("MVIPersonICN").distinct()


# Windows and ordering

def window_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link version with its rank, newest first within its link (ties share)."""
    links = _t(spark, tables_dir, T.LINK_LOG).select(*identity.LINK, identity.VERSION_TIME,
                                                      "OpCode")
    return rank_newest(links, identity.LINK, identity.VERSION_TIME)


def latest_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every newest event per (caregiver, veteran) short id, ties kept."""
    events = _t(spark, tables_dir, T.CAREGIVER_EVENTS).select(
        "Id", id_prefix("Caregiver_ICN__c").alias("CG_ICN"),
        id_prefix("Veteran_ICN__c").alias("Veteran_ICN"), "CreatedDate")
    return keep_greatest(events, ["CG_ICN", "Veteran_ICN"], "CreatedDate")


def latest_or_drop_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single newest spool row per participant; tied participants dropped."""
    spool = _t(spark, tables_dir, T.RATING_UPDATES).select(
        "PTCPNT_ID", "DSBL_DTR_DT", "CMBNED_DEGREE_DSBLTY", "source_file")
    return keep_untied_greatest(spool, "PTCPNT_ID", "DSBL_DTR_DT")


def top1_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest recorded file time of the crosswalk ledger (NULL when empty)."""
    history = _t(spark, tables_dir, T.RUN_HISTORY).where(F.col("job") == "crosswalk")
    return history.agg(F.max("modification_time").alias("latest_modification_time"))


def sort_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files in arrival order (time, then path) with their position from 1."""
    files = _t(spark, tables_dir, T.LANDING_FILES).select("path", "modificationTime")
    return with_position(files, ["modificationTime", "path"], first=1)


# Scalar functions

def fn_id_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short (10-character) caregiver and veteran ids of each event."""
    e = _t(spark, tables_dir, T.CAREGIVER_EVENTS)
    return e.select("Id", id_prefix("Caregiver_ICN__c").alias("CG_ICN"),
                    id_prefix("Veteran_ICN__c").alias("Veteran_ICN"))


def fn_zero_pad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag percentages as three-character text."""
    f = _t(spark, tables_dir, T.RATING_FLAGS)
    return f.select("PARTICIPANT_ID", "COMBND_DEGREE_PCT",
                    zero_pad3("COMBND_DEGREE_PCT").alias("padded"))


def fn_literals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed participants with the batch code, batch time and typed placeholders."""
    s = _t(spark, tables_dir, T.RATING_SEED)
    return s.select("PTCPNT_VET_ID", F.lit("SCD").alias("Batch_CD"),
                    typed_null("string").alias("Individual_Unemployability"),
                    typed_null("int").alias("placeholder_int"),
                    ts_lit("2023-11-29 00:00:00").alias("SDP_Event_Created_Timestamp"))


def fn_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File times as UTC timestamps and back to epoch milliseconds."""
    files = _t(spark, tables_dir, T.LANDING_FILES)
    ts = F.timestamp_millis("modificationTime")
    return files.select("path", ts.alias("file_time"), F.unix_millis(ts).alias("epoch_ms"))


def fn_path_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose path contains ``csv`` (case-sensitive)."""
    files = _t(spark, tables_dir, T.LANDING_FILES)
    return landing.folder_files(files, "caregiver", "csv").select("path")


def fn_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit casts where the data mixes types: integer dates, text ids, timestamps."""
    s = _t(spark, tables_dir, T.RATING_UPDATES)
    return s.select("PTCPNT_ID",
                    F.col("DSBL_DTR_DT").cast("string").alias("decision_text"),
                    F.col("PTCPNT_ID").cast("string").alias("participant_text"),
                    F.try_to_timestamp(F.col("DSBL_DTR_DT").cast("string"),
                                       F.lit("yyyyMMdd")).alias("decision_time"))


# Merges

def merge_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update one column of the stored crosswalk from new link files.

    Only the EDIPI slot is set (other columns keep their values); persons
    without a row are inserted with NULL in the other slots.
    """
    history = _t(spark, tables_dir, T.RUN_HISTORY)
    w = history.where(F.col("job") == "crosswalk").agg(F.max("modification_time")).first()[0]
    files = landing.newer_than(landing.folder_files(_t(spark, tables_dir, T.LANDING_FILES),
                                                    "link_log"), w)
    batch = landing.rows_of_files(_t(spark, tables_dir, T.LINK_LOG), files)
    links = identity.slot_links(batch, _t(spark, tables_dir, T.INSTITUTIONS))
    return merge_slots(_t(spark, tables_dir, T.CROSSWALK), links, "MVIPersonICN",
                       [("edipi", "200DOD")])
