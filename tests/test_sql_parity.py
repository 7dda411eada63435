"""Each query against the SQL statement that states its result independently."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from idweave.operators.merge import MergeConflictError
from idweave.queries import caregiver, identity, operators, rating, reports, sql_names, sql_text

MODULES = (identity, caregiver, rating, reports, operators)


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


NAMES = [n for n in sql_names() if query_function(n) is not None]

# On the odd-rows tables these merges meet two source rows for one stored key
# and must stop with a merge conflict instead of writing.
CONFLICTS_ON_ODD = {
    "caregiver_status_incremental_upsert", "caregiver_status_first_run",
    "caregiver_status_resume_after_stop",
    "rating_staging_update", "rating_staging_drift", "caregiver_staging_drift",
}


def test_every_sql_statement_has_a_query():
    assert set(NAMES) == set(sql_names())


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same_rows(query_function(name)(spark, sf001), sql_text(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    if name in CONFLICTS_ON_ODD:
        with pytest.raises(MergeConflictError):
            query_function(name)(spark, odd_dir).collect()
        return
    assert_same_rows(query_function(name)(spark, odd_dir), sql_text(name), odd_dir)


def test_flagship_rebuild_on_smallest_tables(spark, sf0001):
    rows = identity.rebuilt_crosswalk(spark, sf0001).collect()
    persons = [r["MVIPersonICN"] for r in rows]
    assert len(persons) == len(set(persons)) and rows
    assert os.path.isdir(sf0001)
