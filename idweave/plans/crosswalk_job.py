"""The crosswalk job: rebuild or incrementally update, then record the run.

``run_crosswalk`` is the entry point.  When the store holds no crosswalk it
rebuilds from every listed link-log file; otherwise it reads the ledger
watermark, selects the link-log files strictly newer than it, applies their
rows slot by slot, and commits.  The new snapshot and its ledger row become
current together (see :mod:`idweave.sources.store`), and a run whose batch is
already in the ledger is skipped, so restarting after a stop never applies a
batch twice.

Ledger rows are keyed by run date: a second run on the same date replaces the
first in :func:`crosswalk_ledger`.
"""

from __future__ import annotations

import logging

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.columns import CROSSWALK_SOURCES, SLOT_CODES
from idweave.operators.joins import broadcast_if_small
from idweave.operators.merge import merge_slots, merge_slots_by_run
from idweave.plans import identity
from idweave.plans.landing_reports import late_files
from idweave.plans.quality import check_source_dimension
from idweave.session import shared_folder
from idweave.sources import landing
from idweave.sources.schemas import CROSSWALK_SCHEMA
from idweave.sources.store import TableStore

LOG = logging.getLogger(__name__)
JOB = "crosswalk"
LINK_FOLDER = "link_log"


def batch_id(job: str, files: list[tuple[str, int]], base: str) -> str:
    """Identity of a batch: the job, the files applied and the base state."""
    h = hashlib.sha256()
    h.update(f"{job}|{base}".encode())
    for path, mtime in files:
        h.update(f"|{path}@{mtime}".encode())
    return h.hexdigest()[:32]


def _base_snapshot(store: TableStore) -> str:
    head = store._head()
    return "" if head is None else head["snapshot"]


def run_crosswalk(store: TableStore, links: DataFrame | landing.Opener, institutions: DataFrame,
                  manifest: DataFrame, run_date: _dt.date | None = None,
                  stop_before_ledger: bool = False, validate_sources: bool = True) -> str:
    """Rebuild or update the crosswalk in ``store``; return the mode used.

    With ``validate_sources`` the job first stops (``SourceDimensionError``)
    when an in-scope source has a NULL code or shares its exact code with
    another source, either of which would corrupt the slot pivot.

    ``links`` opens listed link-log files, so that an update reads the new
    ones only, or is a table of their rows carrying ``source_file``; the manifest
    says which files exist and when they arrived.  Returns ``"rebuild"``,
    ``"update"``, ``"no new files"`` or ``"already applied"``.
    """
    run_date = run_date or _dt.date.today()
    if validate_sources:
        check_source_dimension(institutions, CROSSWALK_SOURCES)
    left_over = store.unfinished()
    if left_over:
        LOG.warning("crosswalk: %d snapshot(s) of an unfinished run are ignored: %s",
                    len(left_over), left_over)
    files = landing.folder_files(manifest, LINK_FOLDER)
    newest = landing.newest_time(files)
    if not store.exists():
        selected = files
        mode = "rebuild"
    else:
        selected = landing.newer_than(files, store.watermark(JOB))
        mode = "update"
    chosen = landing.ordered_files(selected)
    if mode == "update" and not chosen:
        return "no new files"
    bid = batch_id(JOB, chosen, _base_snapshot(store))
    if store.has_batch(bid):
        return "already applied"
    batch = landing.rows_of_files(links, selected)
    if mode == "rebuild":
        table = identity.crosswalk_rebuild(batch, institutions)
    else:
        table = identity.crosswalk_apply_batch(store.current(CROSSWALK_SCHEMA), batch,
                                               institutions)
    store.commit(table.select(*CROSSWALK_SCHEMA.fieldNames()), JOB, bid,
                 run_date=run_date, modification_time=newest,
                 number_of_files=len(chosen), stop_before_ledger=stop_before_ledger)
    return mode


def crosswalk_ledger(store: TableStore) -> DataFrame:
    """The crosswalk run ledger: run_date, number_of_buckets, latest_modification_time."""
    rows = store.job_ledger(JOB, "run_date")
    return rows.select(
        F.col("run_date"),
        F.col("number_of_files").cast("bigint").alias("number_of_buckets"),
        F.col("modification_time").cast("bigint").alias("latest_modification_time"))


def replay_by_file(links: DataFrame, institutions: DataFrame, manifest: DataFrame,
                   watermark) -> DataFrame:
    """Crosswalk a daily job reaches: rebuild from files up to ``watermark``,
    then apply each later file in arrival order (time, then path).

    All later files are applied in one merge: each sets slots by its own rows
    alone, so only the last value that a person gets for a slot matters.
    """
    files = landing.folder_files(manifest, LINK_FOLDER)
    early = files.where(F.col("modificationTime") <= F.lit(int(watermark)))
    table = identity.crosswalk_rebuild(landing.rows_of_files(links, early), institutions)
    later = landing.newer_than(files, watermark)
    changes = identity.last_slot_links(landing.rows_of_files(links, later), institutions, later)
    return merge_slots(table, changes, identity.PERSON, SLOT_CODES)


def update_source(links: DataFrame | landing.Opener, institutions: DataFrame, manifest: DataFrame,
                  watermark) -> DataFrame:
    """What the next update merges: unambiguous current links of files newer than ``watermark``."""
    files = landing.newer_than(landing.folder_files(manifest, LINK_FOLDER), watermark)
    return identity.unambiguous_links(identity.current_links(landing.rows_of_files(links, files), institutions))


REPAIR = "crosswalk_repair"


def affected_persons(links: DataFrame, late: DataFrame) -> DataFrame:
    """Persons in the rows of ``late`` files, or in any row that shares a source and local id with one."""
    rows = landing.rows_of_files(links, late).select(identity.PERSON, identity.SOURCE, identity.LOCAL_ID)
    ids = broadcast_if_small(rows.where(F.col(identity.LOCAL_ID).isNotNull())
                             .select(identity.SOURCE, identity.LOCAL_ID).distinct())
    sharing = links.join(ids, [identity.SOURCE, identity.LOCAL_ID], "left_semi")
    persons = rows.select(identity.PERSON).unionByName(sharing.select(identity.PERSON))
    return persons.where(F.col(identity.PERSON).isNotNull()).distinct()


def repair_late_files(store: TableStore, links: DataFrame, institutions: DataFrame,
                      manifest: DataFrame, run_date: _dt.date | None = None) -> str:
    """Bring what late files say into the stored crosswalk.

    A late file has a time at or before the ledger's watermark and older than
    that of a file named before it, so no regular run has read it or will.
    The persons it affects, through shared local ids too, get the row that a
    rebuild from all files up to the watermark gives them, or none; all other
    rows stay.  The watermark stays as well, and repairing again changes
    nothing.  Returns ``"repaired"`` or ``"no late files"``.
    """
    watermark = store.watermark(JOB)
    files = landing.folder_files(manifest, LINK_FOLDER)
    if watermark is not None:
        files = files.where(F.col("modificationTime") <= F.lit(watermark))
    late = late_files(manifest).join(files.select("folder", "path"), ["folder", "path"], "left_semi")
    names = landing.ordered_files(late)
    if not names:
        return "no late files"
    shared_folder(store.spark)
    persons = affected_persons(links, late).checkpoint(eager=True)
    stored = store.current(CROSSWALK_SCHEMA)
    kept = stored.where(F.col(identity.PERSON).isNull()).unionByName(
        stored.where(F.col(identity.PERSON).isNotNull())
        .join(broadcast_if_small(persons), identity.PERSON, "left_anti"))
    rebuilt = identity.crosswalk_of_persons(persons, landing.rows_of_files(links, files), institutions)
    store.commit(kept.unionByName(rebuilt).select(*CROSSWALK_SCHEMA.fieldNames()), REPAIR,
                 batch_id(REPAIR, names, _base_snapshot(store)), run_date=run_date or _dt.date.today(),
                 number_of_files=len(names))
    return "repaired"


def file_batch_id(path: str, file_time_ms) -> str:
    """Ledger batch id of one applied link-log file."""
    return f"{JOB}|{path}|{int(file_time_ms)}"


def apply_file_by_file(store: TableStore, links: DataFrame, institutions: DataFrame,
                       manifest: DataFrame) -> int:
    """Apply each link-log file newer than the store's watermark as its own run.

    Files go in arrival order (time, then path); each gets a table and a
    ledger row whose batch id names the file, so a rerun skips files already
    applied.  The new files' rows are judged file by file but in one plan,
    and the tables of all runs are written as versions of rows: the cost
    grows with the rows of the files, not with their number times the
    table's size.  Returns the number of files applied.
    """
    check_source_dimension(institutions, CROSSWALK_SOURCES)
    files = landing.newer_than(landing.folder_files(manifest, LINK_FOLDER),
                               store.watermark(JOB))
    chosen = [(path, mtime) for path, mtime in dict.fromkeys(landing.ordered_files(files))
              if not store.has_batch(file_batch_id(path, mtime))]
    if not chosen:
        return 0
    first = store.next_seq()
    runs = store.spark.createDataFrame([(path, seq) for seq, (path, _) in enumerate(chosen, first)],
                                       "source_file string, run long")
    rows = landing.rows_of_files(links, files).join(broadcast_if_small(runs), "source_file")
    versions = merge_slots_by_run(
        store.current(CROSSWALK_SCHEMA), identity.slot_links(rows, institutions, within=["run"]),
        identity.PERSON, SLOT_CODES, "run", first, first + len(chosen) - 1)
    store.commit_runs(versions, JOB, [(file_batch_id(path, mtime), mtime) for path, mtime in chosen],
                      run_date=_dt.date.today())
    return len(chosen)
