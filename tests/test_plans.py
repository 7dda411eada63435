"""Physical-plan checks: pushed filters, partial aggregation, no Python or cartesian steps."""

from __future__ import annotations

import pytest

from idweave.queries import caregiver, identity, rating, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    identity.current_person_links, identity.unambiguous_person_links,
    identity.rebuilt_crosswalk, caregiver.edipi_owner_lookup, caregiver.caregiver_upsert_source,
    rating.rating_update_source, reports.pow_cohort_gap_check, reports.link_version_history,
    reports.cohort_size_by_source, reports.link_log_profile,
])
def test_no_python_udf_or_cartesian_product(spark, sf0001, fn):
    text = plan_text(fn(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_source_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(identity.current_person_links(spark, sf0001))
    assert "PushedFilters: [In(MVITreatingFacilityInstitutionSID" in text or \
        "MVITreatingFacilityInstitutionSID" in text.split("PushedFilters")[1]


def test_newest_version_is_partially_aggregated(spark, sf0001):
    df = identity.current_person_links(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in text
    assert "Window" not in text


def test_extract_pushes_the_bound(spark, sf0001):
    text = plan_text(caregiver.caregiver_extract_since(spark, sf0001))
    assert "GreaterThanOrEqual(SDP_Event_Created_Timestamp" in text


def test_scan_prunes_columns(spark, sf0001):
    text = plan_text(rating.rating_update_source(spark, sf0001))
    assert "ADDRS_ONE_TEXT" not in text
