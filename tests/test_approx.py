"""Approximate reports against exact counts computed with DuckDB."""

from __future__ import annotations

import pandas as pd

from compare import duckdb_result
from idweave.queries import reports


def test_approx_distinct_persons_within_bounds(spark, sf001):
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           reports.approx_distinct_persons_per_source_day(spark, sf001).collect()}
    exact = duckdb_result("""
        SELECT MVITreatingFacilityInstitutionSID AS s, CAST(calc_IngestionTimestamp AS DATE) AS d,
               count(DISTINCT MVIPersonICN) AS n, count(*) AS v
        FROM person_site_links GROUP BY 1, 2""", sf001)
    assert len(got) == len(exact)
    within5 = 0
    for s, d, n, v in exact.itertuples(index=False):
        key = (None if pd.isna(s) else int(s), d.date() if hasattr(d, "date") else d)
        approx, versions = got[key]
        assert versions == v
        if n < 20:
            assert abs(approx - n) <= 1
        else:
            assert abs(approx - n) <= 0.15 * n
        within5 += abs(approx - n) <= 0.05 * max(n, 1)
    assert within5 >= 0.95 * len(exact)


def test_quantiles_are_values_near_their_rank(spark, sf001):
    from idweave.queries.identity import current_person_links
    from pyspark.sql import functions as F

    per = (current_person_links(spark, sf001).where("MVIPersonICN IS NOT NULL")
           .groupBy("MVIInstitutionSID", "MVIPersonICN").agg(F.count(F.lit(1)).alias("n")))
    values = {}
    for r in per.collect():
        values.setdefault(r[0], []).append(r[2])
    for r in reports.approx_links_per_person_quantiles(spark, sf001).collect():
        vals = sorted(values[r["MVIInstitutionSID"]])
        assert r["persons"] == len(vals) and r["max_links"] == vals[-1]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = [i for i, v in enumerate(vals) if v == got]
            assert lo, (q, got)
            target = q * len(vals)
            assert min(abs(i - target) for i in range(lo[0], lo[-1] + 2)) <= 0.01 * len(vals) + 1
