"""Disability rating queries: seed, spool update, and their reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.columns import ts_lit
from idweave.operators.compare import bag_diff
from idweave.plans import rating
from idweave.plans.audit import combined_status, extract_since
from idweave.plans.trait_links import link_by_traits, link_quality
from idweave.queries.identity import rebuilt_crosswalk, unambiguous_person_links
from idweave.session import new_work_folder
from idweave.sources import tables as T
from idweave.sources.schemas import RATING_STAGING_SCHEMA
from idweave.sources.store import TableStore

RUN_DATE = _dt.date(2024, 2, 1)
# Lower bound of the downstream extract.
EXTRACT_SINCE = "2023-12-01 00:00:00"
# Least probability at which a link by names and numbers is taken.
LINK_PROBABILITY = 0.8


def _t(spark, d, name):
    return T.read_table(spark, d, name)


def rating_staging_seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the rating table in a new store (it is absent) and return it."""
    store = TableStore(spark, new_work_folder(spark, "rating"))
    xw = _t(spark, tables_dir, T.CROSSWALK)
    store.commit(rating.seed_load(_t(spark, tables_dir, T.RATING_SEED), xw,
                                  _t(spark, tables_dir, T.RATING_FLAGS)).select(*rating.STAGING_COLUMNS),
                 "rating_seed", "seed", run_date=RUN_DATE)
    return store.current(RATING_STAGING_SCHEMA)


def rating_update_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant's single newest spool rating with crosswalk ids."""
    return rating.update_source(_t(spark, tables_dir, T.RATING_UPDATES),
                                _t(spark, tables_dir, T.CROSSWALK))


def rating_staging_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the spool into the stored rating table (no reseeding); return it."""
    store = TableStore(spark, new_work_folder(spark, "rating"))
    store.adopt(T.table_path(tables_dir, T.RATING_STAGING))
    rating.run_rating(store, _t(spark, tables_dir, T.RATING_UPDATES),
                      _t(spark, tables_dir, T.CROSSWALK), run_date=RUN_DATE)
    return store.current(RATING_STAGING_SCHEMA)


def fresh_rating_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed plus one spool update recomputed from scratch (lazy)."""
    xw = _t(spark, tables_dir, T.CROSSWALK)
    seeded = rating.seed_load(_t(spark, tables_dir, T.RATING_SEED), xw,
                              _t(spark, tables_dir, T.RATING_FLAGS))
    return rating.apply_update(seeded, _t(spark, tables_dir, T.RATING_UPDATES), xw)


def rating_staging_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rating table against seed plus one update, as bags of rows."""
    stored = _t(spark, tables_dir, T.RATING_STAGING).select(*rating.STAGING_COLUMNS)
    return bag_diff(stored, fresh_rating_table(spark, tables_dir))


def rating_tied_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants whose newest spool rating is tied, so the update skips them."""
    return rating.tied_participants(_t(spark, tables_dir, T.RATING_UPDATES))


def rating_upsert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of the next rating upsert."""
    return rating.upsert_summary(_t(spark, tables_dir, T.RATING_STAGING),
                                 _t(spark, tables_dir, T.RATING_UPDATES),
                                 _t(spark, tables_dir, T.CROSSWALK))


def rating_seed_unmatched_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed participants the crosswalk cannot resolve."""
    return rating.seed_unmatched(_t(spark, tables_dir, T.RATING_SEED),
                                 _t(spark, tables_dir, T.CROSSWALK))


def rating_flags_duplicate_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants listed more than once in the flag extract."""
    return rating.flag_duplicates(_t(spark, tables_dir, T.RATING_FLAGS))


def rating_staging_identity_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows whose EDIPI a crosswalk rebuild gives to another person or nobody."""
    return rating.identity_mismatch(_t(spark, tables_dir, T.RATING_STAGING),
                                    rebuilt_crosswalk(spark, tables_dir))


def rating_percentage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of combined percentage in the rating table."""
    return rating.percentage_summary(_t(spark, tables_dir, T.RATING_STAGING))


def rating_flags_edipi_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flag row's EDIPI resolved through unambiguous defense-source links."""
    return rating.flags_edipi_resolution(_t(spark, tables_dir, T.RATING_FLAGS),
                                         unambiguous_person_links(spark, tables_dir))


def rating_extract_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows created or updated at or after the extract bound."""
    return extract_since(_t(spark, tables_dir, T.RATING_STAGING), ts_lit(EXTRACT_SINCE))


def rating_flags_identity_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link flag rows without a resolvable participant id to persons.

    A model is trained on the rows whose participant id does resolve; see
    :mod:`idweave.plans.matching`.
    """
    from idweave.plans.matching import identity_match

    links, _ = identity_match(_t(spark, tables_dir, T.RATING_FLAGS),
                              _t(spark, tables_dir, T.CROSSWALK),
                              _t(spark, tables_dir, T.RATING_UPDATES))
    return links


def _flags_linked_by_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_by_traits(_t(spark, tables_dir, T.RATING_FLAGS), _t(spark, tables_dir, T.PERSON_TRAITS))


def rating_flags_trait_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flag row with the person whose recorded names and numbers fit it, for rows without usable ids.

    ``linked_person`` is NULL where no person is likely enough.
    """
    links = _flags_linked_by_traits(spark, tables_dir)
    sure = F.col("link_probability") >= LINK_PROBABILITY
    return links.select("EDI_PI", "SSN_NBR", "PARTICIPANT_ID", "ICN",
                        F.when(sure, F.col("linked_person")).alias("linked_person"), "link_probability", "n_candidates")


def trait_link_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of links by names and numbers, judged by the flag rows that have a person id."""
    return link_quality(_flags_linked_by_traits(spark, tables_dir), "ICN")


def rating_history_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant's rating over time as dated periods."""
    return rating.history_periods(_t(spark, tables_dir, T.RATING_UPDATES))


def rating_refresh_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recreate the rating table from the link log, seed, flag extract and spool."""
    store, crosswalks = (TableStore(spark, new_work_folder(spark, name)) for name in ("rating", "crosswalk"))
    rating.refresh(store, crosswalks, *[_t(spark, tables_dir, name) for name in (
        T.LINK_LOG, T.INSTITUTIONS, T.RATING_SEED, T.RATING_FLAGS, T.RATING_UPDATES)], run_date=RUN_DATE)
    return store.current(RATING_STAGING_SCHEMA)


def rating_staging_rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rating table with EDIPIs corrected by a crosswalk rebuild, written as a new snapshot."""
    store = TableStore(spark, new_work_folder(spark, "rating"))
    store.adopt(T.table_path(tables_dir, T.RATING_STAGING))
    store.commit(rating.rekey(store.current(RATING_STAGING_SCHEMA), rebuilt_crosswalk(spark, tables_dir)),
                 "rating_rekey", "rekey", run_date=RUN_DATE)
    return store.current(RATING_STAGING_SCHEMA)


def combined_status_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per EDIPI with its caregiver status and disability rating."""
    return combined_status(_t(spark, tables_dir, T.CAREGIVER_STAGING), _t(spark, tables_dir, T.RATING_STAGING))
