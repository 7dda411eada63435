"""Identity resolution: current links, ambiguity and the person crosswalk.

A *link* is (person id, source, local id) =
(``MVIPersonICN``, ``MVITreatingFacilityInstitutionSID``,
``TreatingFacilityPersonIdentifier``); the link log holds one row per version.
A link is *current* when, among its versions with the greatest
``CorrelationModifiedDateTime`` (all of them when every time is NULL), one is
live: active code ``A`` or NULL and operation ``I`` or ``U``.  So a newest
deletion hides the link, but a live version tied with it keeps it.

The crosswalk has one row per person of the current links, with the local id
of the person's unambiguous link in each of three sources.  A current link is
ambiguous when its (non-NULL) person has another current link in the same
source, or its (non-NULL) local id belongs to another current link of the
same source.

Plan shape: every step is a hash aggregation or an equi-join on aggregated
rows.  The newest-version test is one aggregation per link (map-side
combined, no sort), the ambiguity counts are aggregations per (person,
source) and (source, local id), and the pivot to slots is one conditional
aggregation per person.  Only the source dimension is broadcast, after its
size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.columns import (CROSSWALK_SOURCES, SLOT_CODES,
                                       is_live_link)
from idweave.operators.joins import broadcast_if_small

PERSON = "MVIPersonICN"
SOURCE = "MVITreatingFacilityInstitutionSID"
LOCAL_ID = "TreatingFacilityPersonIdentifier"
VERSION_TIME = "CorrelationModifiedDateTime"
INGESTED = "calc_IngestionTimestamp"
LINK = (PERSON, SOURCE, LOCAL_ID)
SLOTS = tuple(s for s, _ in SLOT_CODES)


def source_codes(institutions: DataFrame) -> DataFrame:
    """(source id, code) pairs of the source dimension, broadcast when small."""
    dim = institutions.select(F.col("MVIInstitutionSID").alias("__sid"),
                              F.col("InstitutionCode"))
    return broadcast_if_small(dim)


def newest_link_state(links: DataFrame, sources: Sequence[int] | None = CROSSWALK_SOURCES,
                      live=None, within: Sequence[str] = ()) -> DataFrame:
    """One row per link with ``Last_Modified`` and whether it is current.

    ``live`` is the predicate a newest version must satisfy (default: active
    and insert/update).  With ``within``, such as the delivering file, links
    are judged among the rows that agree there.  Columns: those of
    ``within``, the link, Last_Modified, is_current.
    """
    live = is_live_link() if live is None else live
    t = F.col(VERSION_TIME)
    if sources is not None:
        # The source is part of the link key, so filtering it before the
        # newest-version test is exact (and reaches the Parquet scan).
        links = links.where(F.col(SOURCE).isin(*sources))
    per_link = links.groupBy(*within, *LINK).agg(
        F.max(t).alias("Last_Modified"),
        F.max(F.when(live, t)).alias("__live_max"),
        F.max(live.cast("int")).alias("__any_live"))
    current = F.when(F.col("Last_Modified").isNull(), F.col("__any_live") == 1) \
        .otherwise(F.coalesce(F.col("__live_max") == F.col("Last_Modified"), F.lit(False)))
    return per_link.select(*within, *LINK, "Last_Modified", current.alias("is_current"))


def current_links(links: DataFrame, institutions: DataFrame,
                  sources: Sequence[int] = CROSSWALK_SOURCES, within: Sequence[str] = ()) -> DataFrame:
    """Current live version of every link in ``sources``, with its source code.

    Columns: those of ``within``, MVIPersonICN, InstitutionCode, MVIInstitutionSID,
    TreatingFacilityPersonIdentifier, Last_Modified (one row per link).
    """
    state = newest_link_state(links, sources, within=within).where("is_current")
    dim = source_codes(institutions)
    joined = state.join(dim, state[SOURCE] == dim["__sid"], "left")
    return joined.select(
        *within, F.col(PERSON), F.col("InstitutionCode"),
        F.col(SOURCE).alias("MVIInstitutionSID"), F.col(LOCAL_ID),
        F.col("Last_Modified"))


CURRENT_LINK_COLUMNS = [PERSON, "InstitutionCode", "MVIInstitutionSID", LOCAL_ID,
                        "Last_Modified"]


def with_ambiguity_counts(current: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Current links with ``person_link_count`` and ``local_id_link_count``.

    ``person_link_count``: current links of the same non-NULL person and
    source (NULL for a NULL person).  ``local_id_link_count``: current links
    of the same non-NULL local id and source (NULL for a NULL local id).
    Both are counted on the same input, once, among rows that agree in ``within``.
    """
    sid = "MVIInstitutionSID"
    by_person = (current.where(F.col(PERSON).isNotNull()).groupBy(*within, PERSON, sid)
                 .agg(F.count(F.lit(1)).alias("person_link_count")))
    by_local = (current.where(F.col(LOCAL_ID).isNotNull()).groupBy(*within, sid, LOCAL_ID)
                .agg(F.count(F.lit(1)).alias("local_id_link_count")))
    return (current.join(by_person, [*within, PERSON, sid], "left")
            .join(by_local, [*within, sid, LOCAL_ID], "left"))


def _is_ambiguous() -> F.Column:
    return (F.coalesce(F.col("person_link_count") > 1, F.lit(False))
            | F.coalesce(F.col("local_id_link_count") > 1, F.lit(False)))


def unambiguous_links(current: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Current links that are one-to-one within their source (and ``within``)."""
    flagged = with_ambiguity_counts(current, within)
    return flagged.where(~_is_ambiguous()).select(*current.columns)


def ambiguous_link_report(current: DataFrame) -> DataFrame:
    """Current links removed as ambiguous, with both conflict counts."""
    flagged = with_ambiguity_counts(current)
    return flagged.where(_is_ambiguous()).select(
        PERSON, "MVIInstitutionSID", LOCAL_ID,
        F.col("person_link_count").cast("bigint"),
        F.col("local_id_link_count").cast("bigint"))


def crosswalk_from_current(current: DataFrame,
                           slot_codes: Sequence[tuple[str, str]] = SLOT_CODES) -> DataFrame:
    """Pivot current links to one row per person with one column per slot.

    Every person of ``current`` gets a row (a NULL person one all-NULL row);
    a slot holds the local id of the person's unambiguous link whose source
    code is the slot's code.
    """
    sid = "MVIInstitutionSID"
    per_source = current.groupBy(PERSON, sid).agg(
        F.count(F.lit(1)).alias("__n"), F.max(LOCAL_ID).alias("__lid"),
        F.max("InstitutionCode").alias("__code"))
    by_local = (current.where(F.col(LOCAL_ID).isNotNull()).groupBy(sid, LOCAL_ID)
                .agg(F.count(F.lit(1)).alias("__m")))
    probe = per_source.join(
        by_local, (per_source[sid] == by_local[sid])
        & (per_source["__lid"] == by_local[LOCAL_ID]) & (per_source["__n"] == 1), "left")
    usable = (F.col(PERSON).isNotNull() & (F.col("__n") == 1)
              & (F.col("__m").isNull() | (F.col("__m") == 1)))
    return probe.groupBy(per_source[PERSON]).agg(*[
        F.max(F.when(usable & (F.col("__code") == code), F.col("__lid"))).alias(slot)
        for slot, code in slot_codes])


def crosswalk_rebuild(links: DataFrame, institutions: DataFrame) -> DataFrame:
    """Full crosswalk rebuild from a link log.

    Columns: MVIPersonICN, participant_id, edipi, va_profile_id.
    """
    return crosswalk_from_current(current_links(links, institutions))


def slot_links(links: DataFrame, institutions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Unambiguous current links of a batch as (person, code, value) rows."""
    unamb = unambiguous_links(current_links(links, institutions, within=within), within)
    return unamb.select(*within, F.col(PERSON), F.col("InstitutionCode").alias("code"),
                        F.col(LOCAL_ID).alias("value"))


def last_slot_links(links: DataFrame, institutions: DataFrame, files: DataFrame) -> DataFrame:
    """What several files set, applied one after another, as (person, code, value) rows.

    Current links and ambiguity are judged within each file.  Of a person's
    values for one code that of the last file stays; ``files`` gives their
    ``path`` and ``modificationTime``, and equal times go by path.  Links
    without a person all stay.
    """
    each = slot_links(links, institutions, within=["source_file"])
    times = broadcast_if_small(files.select(F.col("path").alias("source_file"), "modificationTime").distinct())
    placed = each.join(times, "source_file")
    last = placed.where(F.col(PERSON).isNotNull()).groupBy(PERSON, "code").agg(
        F.max_by(F.struct("value"), F.struct("modificationTime", "source_file")).alias("set"))
    return last.select(PERSON, "code", "set.value").unionByName(
        placed.where(F.col(PERSON).isNull()).select(PERSON, "code", "value"))


def crosswalk_of_persons(persons: DataFrame, links: DataFrame, institutions: DataFrame) -> DataFrame:
    """The rows that a rebuild from ``links`` has for ``persons``.

    Only the links of these persons, and those that share a local id with
    them, are put together: no other link bears on the result.
    """
    wanted = broadcast_if_small(persons.select(PERSON).distinct())
    own = links.join(wanted, PERSON, "left_semi")
    ids = broadcast_if_small(own.where(F.col(LOCAL_ID).isNotNull()).select(SOURCE, LOCAL_ID).distinct())
    rows = links.join(ids, [SOURCE, LOCAL_ID], "left_semi").select(*links.columns).unionByName(
        own.where(F.col(SOURCE).isNotNull() & F.col(LOCAL_ID).isNull()).select(*links.columns))
    return crosswalk_rebuild(rows, institutions).join(wanted, PERSON, "left_semi")


def crosswalk_apply_batch(crosswalk: DataFrame, batch_links: DataFrame,
                          institutions: DataFrame) -> DataFrame:
    """Apply one batch of link-log rows to a stored crosswalk, slot by slot.

    Current-link and ambiguity rules run on the batch alone.  Each
    unambiguous batch link sets its slot on every row of its person (to its
    local id, even NULL); a new person gets one new row; a link with a NULL
    person adds its own row.  Deletions and older times never clear a slot,
    so the result need not equal a rebuild.
    """
    from idweave.operators.merge import merge_slots

    return merge_slots(crosswalk.select(PERSON, *SLOTS), slot_links(batch_links, institutions),
                       PERSON, SLOT_CODES)


def coverage_summary(crosswalk: DataFrame) -> DataFrame:
    """Persons per combination of filled slots."""
    return crosswalk.groupBy(
        F.col("participant_id").isNotNull().alias("has_participant_id"),
        F.col("edipi").isNotNull().alias("has_edipi"),
        F.col("va_profile_id").isNotNull().alias("has_va_profile_id"),
    ).agg(F.count(F.lit(1)).alias("persons"))


def drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per person and slot, where a stored crosswalk differs from a rebuild.

    Rows are matched on non-NULL person; a person missing on one side counts
    as all slots NULL there; stored persons occurring twice count per row.
    kind: ``missing`` (stored NULL), ``extra`` (rebuilt NULL), else ``stale``.
    """
    s = stored.where(F.col(PERSON).isNotNull()).select(
        PERSON, *[F.col(c).alias(f"s_{c}") for c in SLOTS])
    r = rebuilt.where(F.col(PERSON).isNotNull()).select(
        PERSON, *[F.col(c).alias(f"r_{c}") for c in SLOTS])
    j = s.join(r, PERSON, "full")
    per_slot = j.select(PERSON, F.explode(F.array(*[
        F.struct(F.lit(c).alias("slot"), F.col(f"s_{c}").alias("stored_value"),
                 F.col(f"r_{c}").alias("rebuilt_value")) for c in SLOTS])).alias("x"))
    out = per_slot.select(PERSON, "x.slot", "x.stored_value", "x.rebuilt_value")
    out = out.where(~F.col("stored_value").eqNullSafe(F.col("rebuilt_value")))
    kind = (F.when(F.col("stored_value").isNull(), "missing")
            .when(F.col("rebuilt_value").isNull(), "extra").otherwise("stale"))
    return out.withColumn("kind", kind)


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Crosswalk rows added, removed or changed between two rebuilds.

    Rows match on person, NULL matching NULL.
    """
    b = before.select(F.col(PERSON).alias("__pb"), F.lit(True).alias("__in_b"),
                      *[F.col(c).alias(f"{c}_before") for c in SLOTS])
    a = after.select(F.col(PERSON).alias("__pa"), F.lit(True).alias("__in_a"),
                     *[F.col(c).alias(f"{c}_after") for c in SLOTS])
    j = b.join(a, b["__pb"].eqNullSafe(a["__pa"]), "full")
    same = None
    for c in SLOTS:
        e = F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
        same = e if same is None else same & e
    change = (F.when(F.col("__in_b").isNull(), "added")
              .when(F.col("__in_a").isNull(), "removed")
              .when(~same, "changed"))
    return j.select(F.coalesce("__pb", "__pa").alias(PERSON), change.alias("change"),
                    *[f"{c}_before" for c in SLOTS], *[f"{c}_after" for c in SLOTS]
                    ).where(F.col("change").isNotNull())
