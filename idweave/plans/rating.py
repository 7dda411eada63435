"""The disability rating job.

The rating table (merge key ``edipi``) is seeded once from a participant list
enriched with crosswalk ids and the flag extract, then updated from the
monthly 42-field spool: per participant the single newest rating (a
participant whose newest rows tie is skipped, even if the rows are equal),
crosswalk ids attached, upserted.  Participant ids compare as integers:
blanks trimmed, leading zeros ignored, other text never matches.  Rows
without a crosswalk match keep NULL ids, so a NULL ``edipi`` is inserted on
every run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idweave.functions.columns import int_id, ts_lit, zero_pad3
from idweave.operators.joins import broadcast_if_small, combine_single_rows
from idweave.operators.merge import upsert, upsert_counters
from idweave.operators.versions import keep_greatest, keep_untied_greatest
from idweave.plans import identity
from idweave.sources.schemas import (CROSSWALK_SCHEMA, RATING_STAGING_SCHEMA,
                                     RATING_UPDATES_SCHEMA, conform)
from idweave.sources.store import TableStore

JOB = "rating"
# Time stamped on seeded rows: the date of the participant list extract.
SEED_TIME = "2023-11-29 00:00:00"
# Time stamped on rows of the monthly spool update.
UPDATE_TIME = "2023-12-31 00:00:00"
STAGING_COLUMNS = RATING_STAGING_SCHEMA.fieldNames()
PARTICIPANT = "PTCPNT_ID"
DECISION_DATE = "DSBL_DTR_DT"


def _null(name: str, dtype: str = "string"):
    return F.lit(None).cast(dtype).alias(name)


def _crosswalk_by_participant(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.select(int_id("participant_id").alias("__pid"),
                            F.col("edipi").alias("__edipi"),
                            F.col("MVIPersonICN").alias("__icn"),
                            F.col("participant_id").alias("__participant_id"))


def seed_load(seed: DataFrame, crosswalk: DataFrame, flags: DataFrame,
              seed_time=SEED_TIME) -> DataFrame:
    """Seed rows: each participant with every matching crosswalk and flag row.

    Unmatched participants stay with NULL ids; several matches multiply rows.
    """
    xw = _crosswalk_by_participant(crosswalk)
    fl = flags.select(int_id("PARTICIPANT_ID").alias("__fpid"),
                      F.col("COMBND_DEGREE_PCT").alias("__pct"),
                      F.col("PT_35_FLAG").alias("__flag"))
    pid = F.col("PTCPNT_VET_ID").cast("bigint")
    j = (seed.join(xw, pid == xw["__pid"], "left")
         .join(fl, pid == fl["__fpid"], "left"))
    return j.select(
        F.col("__edipi").alias("edipi"), F.col("__icn").alias("ICN"),
        F.lit("SCD").alias("Batch_CD"),
        zero_pad3("__pct").alias("SC_Combined_Disability_Percentage"),
        F.col("__flag").alias("PT_Indicator"),
        _null("Individual_Unemployability"), _null("Status_Begin_Date"),
        _null("Status_Last_Update"), _null("Status_Termination_Date"),
        ts_lit(seed_time).alias("SDP_Event_Created_Timestamp"))


def spool(updates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The spool bound to its declared 42-field layout (plus ``source_file`` and the columns ``keep``)."""
    return conform(updates, StructType(RATING_UPDATES_SCHEMA.fields + [updates.schema[c] for c in keep]))


def update_source(updates: DataFrame, crosswalk: DataFrame,
                  batch_time=UPDATE_TIME, per: Sequence[str] = ()) -> DataFrame:
    """Merge source: each participant's single newest rating with crosswalk ids.

    Each value of the ``per`` columns, such as a file's number, gives a source
    of its own; they are kept.
    """
    newest = keep_untied_greatest(spool(updates, per), PARTICIPANT, DECISION_DATE, per)
    xw = _crosswalk_by_participant(crosswalk)
    j = newest.join(xw, F.col(PARTICIPANT) == xw["__pid"], "left")
    return j.select(
        F.col("__edipi").alias("edipi"), F.col("__icn").alias("ICN"),
        F.col("__participant_id").alias("participant_id"),
        F.lit("SCD").alias("Batch_CD"),
        zero_pad3("CMBNED_DEGREE_DSBLTY").alias("SC_Combined_Disability_Percentage"),
        F.col("DSBL_TYP_CD").alias("PT_Indicator"),
        _null("Individual_Unemployability"), _null("Status_Begin_Date"),
        F.col(DECISION_DATE).cast("string").alias("Status_Last_Update"),
        _null("Status_Termination_Date"),
        ts_lit(batch_time).alias("SDP_Event_Created_Timestamp"), *per)


def apply_update(target: DataFrame, updates: DataFrame, crosswalk: DataFrame,
                 batch_time=UPDATE_TIME) -> DataFrame:
    """Upsert the spool's merge source into a rating table on ``edipi``."""
    source = update_source(updates, crosswalk, batch_time).select(*STAGING_COLUMNS)
    return upsert(target.select(*STAGING_COLUMNS), source, "edipi")


def _persisted_update(target: DataFrame, updates: DataFrame, crosswalk: DataFrame,
                      batch_time):
    """The upserted table with its merge source kept for validation and write."""
    source = (update_source(updates, crosswalk, batch_time).select(*STAGING_COLUMNS)
              .persist(StorageLevel.MEMORY_AND_DISK))
    return upsert(target.select(*STAGING_COLUMNS), source, "edipi"), source


def run_rating(store: TableStore, updates: DataFrame, crosswalk: DataFrame,
               seed: DataFrame | None = None, flags: DataFrame | None = None,
               run_date: _dt.date | None = None, batch_time=UPDATE_TIME,
               stop_before_ledger: bool = False) -> str:
    """Seed the table only when absent, then apply one spool batch.

    A spool whose files are already in the ledger is skipped.
    """
    from idweave.plans.crosswalk_job import batch_id

    run_date = run_date or _dt.date.today()
    if not store.exists():
        if seed is None or flags is None:
            raise ValueError("the rating table does not exist; seed and flags are required")
        store.commit(seed_load(seed, crosswalk, flags).select(*STAGING_COLUMNS),
                     "rating_seed", "seed", run_date=run_date)
    # The batch is named by its spool files alone: applying the same spool
    # again would insert its NULL-key rows a second time, so it is skipped.
    files = [(r[0], 0) for r in updates.select("source_file").distinct()
             .orderBy("source_file").collect()]
    bid = batch_id(JOB, files, "")
    if store.has_batch(bid):
        return "already applied"
    table, source = _persisted_update(store.current(RATING_STAGING_SCHEMA), updates,
                                      crosswalk, batch_time)
    try:
        store.commit(table, JOB, bid, run_date=run_date, number_of_files=len(files),
                     stop_before_ledger=stop_before_ledger)
    finally:
        source.unpersist()
    return "updated"


def refresh(store: TableStore, crosswalks: TableStore, links: DataFrame, institutions: DataFrame,
            seed: DataFrame, flags: DataFrame, updates: DataFrame, run_date: _dt.date | None = None) -> None:
    """Recreate the rating table from the raw feeds: crosswalk, seed, then the spool.

    The fresh crosswalk is committed first and read back, so that both later
    steps use the same one.  Nothing stored before bears on the result: both
    stores get new snapshots, and refreshing again gives the same table.
    """
    run_date = run_date or _dt.date.today()
    run = f"{JOB}_refresh|{run_date}|{store.next_seq()}"
    crosswalks.commit(identity.crosswalk_rebuild(links, institutions).select(*CROSSWALK_SCHEMA.fieldNames()),
                      f"{JOB}_crosswalk", run, run_date=run_date)
    crosswalk = crosswalks.current(CROSSWALK_SCHEMA)
    store.commit(seed_load(seed, crosswalk, flags).select(*STAGING_COLUMNS), "rating_seed", f"{run}|seed",
                 run_date=run_date)
    table, source = _persisted_update(store.current(RATING_STAGING_SCHEMA), updates, crosswalk, UPDATE_TIME)
    try:
        store.commit(table, JOB, run, run_date=run_date)
    finally:
        source.unpersist()


RATING = ("CMBNED_DEGREE_DSBLTY", "DSBL_TYP_CD")


def history_periods(updates: DataFrame) -> DataFrame:
    """Each participant's rating over time as periods without gap or overlap.

    A rating is the pair of percentage and type, NULL equal to NULL.  Dates
    that aren't calendar dates, and dates on which a participant has
    different ratings, are skipped.  Equal ratings that follow each other are
    one period, with the number of their dates in ``decisions``.  Repeated
    rows are gathered before any row is sorted, so a participant has at most
    one row per calendar day in the windows.
    """
    number = F.col(DECISION_DATE)
    day = F.when(number.between(10000101, 99991231),
                 F.try_to_timestamp(number.cast("string"), F.lit("yyyyMMdd")).cast("date"))
    rating = F.struct(*RATING)
    days = (updates.select(PARTICIPANT, day.alias("day"), rating.alias("rating"))
            .where(F.col(PARTICIPANT).isNotNull() & F.col("day").isNotNull())
            .groupBy(PARTICIPANT, "day").agg(F.min("rating").alias("rating"), F.max("rating").alias("other"))
            .where(F.col("rating").eqNullSafe(F.col("other"))))
    in_time = Window.partitionBy(PARTICIPANT).orderBy("day")
    before = F.lag("rating").over(in_time)
    starts = days.select(
        PARTICIPANT, "day", "rating", F.row_number().over(in_time).alias("nth"),
        F.count(F.lit(1)).over(Window.partitionBy(PARTICIPANT)).alias("days"),
        before.eqNullSafe(F.col("rating")).alias("goes_on")).where("nth = 1 or not goes_on")
    return starts.select(
        PARTICIPANT, F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(in_time), 1).alias("valid_to"),
        *[F.col("rating")[c].alias(c) for c in RATING],
        (F.coalesce(F.lead("nth").over(in_time), F.col("days") + 1) - F.col("nth")).cast("bigint").alias("decisions"))


def tied_participants(updates: DataFrame) -> DataFrame:
    """Participants whose newest spool rows tie."""
    rows = spool(updates).where(F.col(PARTICIPANT).isNotNull())
    newest = keep_greatest(rows, [PARTICIPANT], DECISION_DATE)
    return (newest.groupBy(PARTICIPANT)
            .agg(F.max(DECISION_DATE).alias("newest_date"),
                 F.count(F.lit(1)).alias("tied_rows"),
                 F.count_distinct("CMBNED_DEGREE_DSBLTY").alias("distinct_percentages"))
            .where(F.col("tied_rows") >= 2))


def upsert_summary(staging: DataFrame, updates: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Counters of a rating upsert: participants, ties, keys, matches, inserts."""
    source = update_source(updates, crosswalk)
    counters = upsert_counters(staging, source, "edipi")
    people = spool(updates).agg(F.count_distinct(PARTICIPANT).alias("participants"))
    ties = tied_participants(updates).agg(F.count(F.lit(1)).alias("tied_participants"))
    one = combine_single_rows(people, ties, counters)
    return one.select(
        F.col("participants").cast("bigint"), F.col("tied_participants").cast("bigint"),
        "source_rows", "null_key_rows", "matched_source_rows", "replaced_target_rows",
        "inserted_rows")


def seed_unmatched(seed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Seed participants no crosswalk row resolves, with their seed row counts."""
    xw = crosswalk.select(int_id("participant_id").alias("__pid")).where("__pid IS NOT NULL")
    counts = seed.groupBy("PTCPNT_VET_ID").agg(F.count(F.lit(1)).alias("seed_rows"))
    return counts.join(xw, F.col("PTCPNT_VET_ID").cast("bigint") == xw["__pid"], "left_anti") \
        .select(F.col("PTCPNT_VET_ID").cast("bigint"), F.col("seed_rows").cast("bigint"))


def flag_duplicates(flags: DataFrame) -> DataFrame:
    """Participants listed more than once in the flag extract."""
    rows = flags.select(int_id("PARTICIPANT_ID").alias("participant"), "COMBND_DEGREE_PCT",
                        "PT_35_FLAG").where("participant IS NOT NULL")
    return (rows.groupBy("participant")
            .agg(F.count(F.lit(1)).alias("flag_rows"),
                 F.count_distinct("COMBND_DEGREE_PCT").alias("distinct_percentages"),
                 F.count_distinct("PT_35_FLAG").alias("distinct_flags"))
            .where(F.col("flag_rows") >= 2))


def identity_mismatch(staging: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Staged (edipi, person) pairs a crosswalk rebuild gives to nobody or someone else."""
    staged = (staging.where(F.col("edipi").isNotNull()).groupBy("edipi", "ICN")
              .agg(F.count(F.lit(1)).alias("staged_rows")))
    xw = crosswalk.where(F.col("edipi").isNotNull()).select(
        F.col("edipi").alias("__e"), F.col("MVIPersonICN").alias("crosswalk_icn"))
    j = staged.join(xw, staged["edipi"] == xw["__e"], "left")
    kind = (F.when(F.col("__e").isNull(), "absent")
            .when(~F.col("crosswalk_icn").eqNullSafe(F.col("ICN")), "different"))
    return j.select("edipi", F.col("ICN").alias("staged_icn"), "crosswalk_icn",
                    kind.alias("kind"), F.col("staged_rows").cast("bigint")
                    ).where(F.col("kind").isNotNull())


def rekey(staging: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The rating table with EDIPIs and persons as the crosswalk now links them.

    A row with a person gets the EDIPI that the person owns; where the person
    owns none, an EDIPI that is someone else's is cleared and any other stays.
    A row with an EDIPI alone gets its owner.  No row is added or lost.
    """
    owners = broadcast_if_small(crosswalk.where("MVIPersonICN IS NOT NULL AND edipi IS NOT NULL").select(
        F.col("MVIPersonICN").alias("__person"), F.col("edipi").alias("__owned")))
    own = owners.select(F.col("__person").alias("__icn"), F.col("__owned").alias("__own"))
    joined = staging.join(own, F.col("ICN") == F.col("__icn"), "left").join(
        owners, staging["edipi"] == F.col("__owned"), "left")
    edipi = F.when(F.col("ICN").isNull(), staging["edipi"]).otherwise(F.coalesce(
        "__own", F.when(F.col("__person").isNull() | (F.col("__person") == F.col("ICN")), staging["edipi"])))
    return joined.withColumns({"edipi": edipi, "ICN": F.coalesce("ICN", "__person")}).select(*staging.columns)


def percentage_summary(staging: DataFrame) -> DataFrame:
    """Rating table per combined percentage: rows, rows without EDIPI, people."""
    return staging.groupBy(F.col("SC_Combined_Disability_Percentage").alias("percentage")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("edipi").isNull(), F.lit(1))).alias("rows_without_edipi"),
        F.count_distinct("ICN").alias("people"))


def flags_edipi_resolution(flags: DataFrame, unambiguous: DataFrame) -> DataFrame:
    """Each flag row's EDIPI resolved to a person through unambiguous defense links."""
    dod = unambiguous.where(F.col("InstitutionCode") == "200DOD").select(
        F.col("TreatingFacilityPersonIdentifier").alias("__lid"),
        F.col("MVIPersonICN").alias("resolved_icn"))
    j = flags.join(dod, flags["EDI_PI"] == dod["__lid"], "left")
    return j.select("EDI_PI", "PARTICIPANT_ID", "resolved_icn",
                    (F.col("resolved_icn") == F.col("ICN")).alias("agrees"))
