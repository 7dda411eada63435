"""Learned flag-row linking, judged on held-out labelled rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from idweave.functions.columns import int_id
from idweave.plans.matching import candidates, fit, identity_match, labelled_rows, match_probability
from idweave.sources import tables as T


def test_held_out_accuracy_and_one_row_per_target(spark, sf001):
    flags = T.read_table(spark, sf001, T.RATING_FLAGS)
    xw = T.read_table(spark, sf001, T.CROSSWALK)
    links, accuracy = identity_match(flags, xw, T.read_table(spark, sf001, T.RATING_UPDATES))
    assert accuracy is not None and accuracy >= 0.9
    unresolved = flags.count() - flags.join(
        xw.where("MVIPersonICN IS NOT NULL").select(int_id("participant_id").alias("p")),
        int_id("PARTICIPANT_ID") == F.col("p"),
        "left_semi").count()
    assert links.count() == unresolved
    assert labelled_rows(flags, xw).count() > 0
    linked = links.where("MVIPersonICN IS NOT NULL")
    assert linked.where("match_probability >= 0 AND match_probability <= 1").count() == linked.count()


def test_model_tells_matches_from_other_persons(spark, sf001):
    flags, persons, spool = [T.read_table(spark, sf001, name) for name in
                             (T.RATING_FLAGS, T.CROSSWALK, T.RATING_UPDATES)]
    known = (candidates(flags, persons, spool, with_wrong=True)
             .join(labelled_rows(flags, persons), "row_key", "left_semi").checkpoint())
    scored = known.withColumn("p", match_probability(fit(known)))
    mean = {r["label"]: r["p"] for r in scored.groupBy("label").agg(F.avg("p").alias("p")).collect()}
    assert mean[0.0] < 0.2 and mean[1.0] > 0.8
    with pytest.raises(ValueError):
        fit(known.where("label = 1"))


def test_candidates_are_joined_without_a_broadcast(spark, sf0001):
    """Rows, persons and spool grow together, so the driver must not gather any of them."""
    found = candidates(*[T.read_table(spark, sf0001, t) for t in (T.RATING_FLAGS, T.CROSSWALK, T.RATING_UPDATES)],
                       with_wrong=True)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
