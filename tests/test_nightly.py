"""The nightly run against the same merges done row by row in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from compare import spark_rows
from idweave.plans import nightly, rating
from idweave.queries import caregiver, identity
from idweave.session import new_work_folder
from idweave.sources import tables as T
from idweave.sources.schemas import CAREGIVER_STAGING_SCHEMA, CROSSWALK_SCHEMA, RATING_STAGING_SCHEMA
from idweave.sources.table_group import TableGroup

FEED = ("Status", "Status_Termination_Date", "SC_Combined_Disability_Percentage", "PT_Indicator")


def _merged(target, source, key):
    """(table, keys held back) after updating rows by key, as dicts."""
    stored, coming = {r[key] for r in target}, Counter(r[key] for r in source)
    held = {k for k, n in coming.items() if k is not None and k in stored and n > 1}
    by_key = {r[key]: r for r in source if r[key] is not None and r[key] not in held}
    table = [by_key.get(r[key], r) for r in target]
    return table + [r for r in source if r[key] is None or r[key] not in stored], held


def _latest(times):
    return max((t for t in times if t is not None), default=None)


def _feed(caregivers, ratings):
    newest = defaultdict(lambda: [None, None])
    for side, (rows, key) in enumerate(((caregivers, "EDIPI"), (ratings, "edipi"))):
        groups = defaultdict(list)
        for r in rows:
            if r[key] is not None:
                groups[r[key]].append(r)
        for edipi, own in groups.items():
            last = max(r["SDP_Event_Created_Timestamp"] for r in own)
            names = FEED[:2] if side == 0 else FEED[2:]
            values = [{r[n] for r in own if r["SDP_Event_Created_Timestamp"] == last} for n in names]
            newest[edipi][side] = (last, values)
    out = {}
    for edipi, (c, r) in newest.items():
        values = (c[1] if c else [{None}] * 2) + (r[1] if r else [{None}] * 2)
        out[edipi] = (c is not None, r is not None, *[next(iter(v)) if len(v) == 1 else None for v in values],
                      _latest(s[0] for s in (c, r) if s), any(len(v) > 1 for v in values))
    return out


def _dicts(frame):
    return [r.asDict() for r in frame.collect()]


@pytest.fixture
def runner(spark, data_root_dir):
    def read(name):
        return T.read_table(spark, data_root_dir, name)

    store = TableGroup(spark, new_work_folder(spark, "nightly"))
    store.publish({name: T.table_path(data_root_dir, table) for name, table in (
        (nightly.CROSSWALK, T.CROSSWALK), (nightly.CAREGIVERS, T.CAREGIVER_STAGING),
        (nightly.RATINGS, T.RATING_STAGING))}, read(T.RUN_HISTORY))

    def run():
        return nightly.run_nightly(store, read(T.LINK_LOG), read(T.CAREGIVER_EVENTS), read(T.RATING_UPDATES),
                                   read(T.INSTITUTIONS), read(T.LANDING_FILES), caregiver.AS_OF, caregiver.RUN_DATE)
    return store, run, read


@pytest.fixture(params=["sf0.01", "odd"])
def data_root_dir(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def test_changes_are_those_of_merging_by_hand(spark, runner, data_root_dir):
    store, run, read = runner
    delivered = run()
    crosswalk = identity.crosswalk_incremental_update(spark, data_root_dir)
    assert spark_rows(store.table(nightly.CROSSWALK, CROSSWALK_SCHEMA)) == spark_rows(crosswalk)

    old_c, old_r = _dicts(read(T.CAREGIVER_STAGING)), _dicts(read(T.RATING_STAGING))
    new_c, held_c = _merged(old_c, _dicts(caregiver.caregiver_upsert_source(spark, data_root_dir)), "EDIPI")
    new_r, held_r = _merged(old_r, _dicts(rating.update_source(read(T.RATING_UPDATES), crosswalk)), "edipi")
    assert store.table(nightly.CAREGIVERS, CAREGIVER_STAGING_SCHEMA).count() == len(new_c)
    assert store.table(nightly.RATINGS, RATING_STAGING_SCHEMA).count() == len(new_r)
    quarantined = _dicts(store.table(nightly.QUARANTINE, nightly.QUARANTINE_SCHEMA))
    assert {(r["table"], r["EDIPI"]) for r in quarantined} == {
        *((nightly.CAREGIVERS, k) for k in held_c), *((nightly.RATINGS, k) for k in held_r)}

    before, after, held = _feed(old_c, old_r), _feed(new_c, new_r), held_c | held_r
    expected = {k: ("added" if k not in before else "unchanged" if before[k] == v else "changed", k in held, *v)
                for k, v in after.items() if k in held or before.get(k) != v}
    got = delivered.collect()
    assert {r["EDIPI"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected) > 0

    files = {r["job"]: r["modification_time"] for r in store.ledger().orderBy("seq").collect()}
    assert files["crosswalk"] and files["caregiver_status"]
    assert run().count() == 0  # nothing new since


def test_a_stopped_run_leaves_all_tables_as_they_were(runner, monkeypatch):
    store, run, _ = runner
    seen = {name: store._snapshot_of(name) for name in (nightly.CROSSWALK, nightly.CAREGIVERS, nightly.RATINGS)}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(store, "publish", stop)
        run()
    assert {name: store._snapshot_of(name) for name in seen} == seen and store.unfinished()
    assert run().count() > 0
