"""Learned linking of flag-extract rows to persons.

Flag rows whose participant id resolves through the crosswalk are labelled
examples; the others are the rows to link.  Candidates for a row are the
crosswalk persons reachable through any of its identifiers (person id,
either EDIPI column), found with equi-joins, so no candidate set is built by
pairing everything in a block.  Each (row, candidate) gets agreement
features: which identifiers agree, and how close the row's names are to the
names the spool holds for the candidate's participant.  Identifiers seldom
lead to a wrong person, so for training each row also gets the person of
another row.  A logistic regression (Spark ML) trained on the labelled rows
scores every candidate, and each row keeps its best-scoring candidate.

The candidates are written once and then read for training, for the held-out
rows and for linking.  Rows, persons and spool grow together, so their joins
shuffle both sides: none is gathered by the driver to be broadcast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.functions.columns import int_id
from idweave.operators.versions import keep_greatest
from idweave.session import new_work_folder

FEATURES = ["icn_agrees", "edi_pi_agrees", "edipi_agrees", "ids_agreeing",
            "last_name_similarity", "first_name_similarity", "has_spool_profile"]


def _row_key(flags: DataFrame) -> F.Column:
    """A key naming a distinct flag row (every column, NULLs included)."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in flags.columns])


def _similarity(a, b) -> F.Column:
    a, b = F.lower(F.trim(a)), F.lower(F.trim(b))
    longest = F.greatest(F.length(a), F.length(b))
    return F.coalesce(1 - F.levenshtein(a, b) / F.when(longest > 0, longest), F.lit(0.0))


def _agree(a, b) -> F.Column:
    return F.coalesce((a == b).cast("double"), F.lit(0.0))


# Rows among which each takes its neighbour's person as a wrong one.
NEIGHBOURS = 1000


def _persons_of_others(pairs: DataFrame) -> DataFrame:
    """Each row with the person of the row before it, in an arbitrary order."""
    own = pairs.groupBy("row_key").agg(F.min("cand_person").alias("own"))
    groups = own.count() // NEIGHBOURS + 1
    order = Window.partitionBy(F.pmod("row_key", F.lit(groups))).orderBy("row_key")
    return (own.withColumn("cand_person", F.lag("own").over(order))
            .where("cand_person != own").select("row_key", "cand_person"))


def candidates(flags: DataFrame, crosswalk: DataFrame, spool: DataFrame,
               with_wrong: bool = False) -> DataFrame:
    """(row, candidate person) pairs with agreement features and a label.

    ``with_wrong`` adds persons that no identifier of the row leads to;
    ``is_wrong`` marks them.
    """
    rows = (flags.withColumn("row_key", _row_key(flags))
            .groupBy("row_key").agg(*[F.first(c, ignorenulls=False).alias(c) for c in flags.columns],
                                   F.count(F.lit(1)).alias("row_copies"))).hint("merge")
    xw = crosswalk.where(F.col("MVIPersonICN").isNotNull()).select(
        F.col("MVIPersonICN").alias("cand_person"), F.col("edipi").alias("cand_edipi"),
        F.col("participant_id").alias("cand_participant_id"),
        int_id("participant_id").alias("cand_participant")).hint("merge")
    keys = rows.select("row_key", "ICN", "EDI_PI", "EDIPI")
    pairs = (keys.join(xw, keys["ICN"] == xw["cand_person"]).select("row_key", "cand_person")
             .unionByName(keys.join(xw, keys["EDI_PI"] == xw["cand_edipi"])
                          .select("row_key", "cand_person"))
             .unionByName(keys.join(xw, keys["EDIPI"] == xw["cand_edipi"])
                          .select("row_key", "cand_person"))
             .distinct().withColumn("is_wrong", F.lit(False)))
    if with_wrong:
        others = _persons_of_others(pairs).withColumn("is_wrong", F.lit(True))
        pairs = pairs.unionByName(others).groupBy("row_key", "cand_person").agg(F.min("is_wrong").alias("is_wrong"))
    profile = (spool.where(F.col("PTCPNT_ID").isNotNull()).groupBy("PTCPNT_ID")
               .agg(F.max("LAST_NM").alias("spool_last"), F.max("FIRST_NM").alias("spool_first"))).hint("merge")
    cand = (pairs.join(rows, "row_key").join(xw, "cand_person")
            .join(profile, F.col("cand_participant") == profile["PTCPNT_ID"], "left"))
    icn = _agree(F.col("ICN"), F.col("cand_person"))
    edi_pi = _agree(F.col("EDI_PI"), F.col("cand_edipi"))
    edipi = _agree(F.col("EDIPI"), F.col("cand_edipi"))
    own = int_id("PARTICIPANT_ID")
    return cand.select(
        "row_key", "row_copies", "EDI_PI", "SSN_NBR", "PARTICIPANT_ID", "cand_person",
        "cand_participant_id", "is_wrong",
        icn.alias("icn_agrees"), edi_pi.alias("edi_pi_agrees"), edipi.alias("edipi_agrees"),
        (icn + edi_pi + edipi).alias("ids_agreeing"),
        _similarity(F.col("LAST_NM"), F.col("spool_last")).alias("last_name_similarity"),
        _similarity(F.col("FIRST_NM"), F.col("spool_first")).alias("first_name_similarity"),
        F.col("PTCPNT_ID").isNotNull().cast("double").alias("has_spool_profile"),
        own.alias("own_participant"),
        F.when(own.isNull(), None).otherwise(
            F.coalesce((own == F.col("cand_participant")).cast("double"), F.lit(0.0)))
        .alias("label"))


def labelled_rows(flags: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Keys of flag rows whose participant id resolves to a crosswalk person."""
    known = crosswalk.where(F.col("MVIPersonICN").isNotNull()).select(
        int_id("participant_id").alias("__pid")).where("__pid IS NOT NULL").distinct()
    rows = flags.select(_row_key(flags).alias("row_key"),
                        int_id("PARTICIPANT_ID").alias("__own")).distinct()
    return rows.join(known, rows["__own"] == known["__pid"], "left_semi").select("row_key")


def fit(train: DataFrame, max_iter: int = 50) -> tuple[list[float], float]:
    """Train the logistic regression; return its coefficients and intercept.

    Raises ValueError unless ``train`` has both matches and other pairs.

    Only these few numbers leave the training job: scoring is then a plain
    column expression, which runs inside generated code and carries no model
    object into the tasks.
    """
    if train.select("label").distinct().count() < 2:
        raise ValueError("training needs both matching and other pairs")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                               regParam=0.01)
    fitted = Pipeline(stages=[assembler, model]).fit(train).stages[-1]
    return [float(c) for c in fitted.coefficients.toArray()], float(fitted.intercept)


def match_probability(weights: tuple[list[float], float]) -> F.Column:
    """The logistic model's probability of a match, as a column expression."""
    coefficients, intercept = weights
    margin = F.lit(intercept)
    for name, w in zip(FEATURES, coefficients):
        margin = margin + F.lit(w) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def best_matches(weights, cands: DataFrame) -> DataFrame:
    """Per flag row, the candidate with the highest match probability."""
    scored = cands.withColumn("match_probability", match_probability(weights))
    return keep_greatest(scored, ["row_key"], "match_probability")


def identity_match(flags: DataFrame, crosswalk: DataFrame, spool: DataFrame,
                   holdout: float = 0.2, seed: int = 7):
    """Train on resolvable rows; link the others.

    Returns (links, held-out top-1 accuracy); a held-out row without a
    candidate counts as missed.  ``links`` has one row per flag
    row lacking a resolvable participant id (repeated rows repeated): EDI_PI,
    SSN_NBR, PARTICIPANT_ID, MVIPersonICN, matched_participant_id, match_probability
    (NULL person when no candidate exists).
    """
    spark = flags.sparkSession
    folder = new_work_folder(spark, "match-candidates")
    candidates(flags, crosswalk, spool, with_wrong=True).write.parquet(folder)
    compared = spark.read.parquet(folder)
    cands = compared.where("NOT is_wrong")
    labelled = labelled_rows(flags, crosswalk).checkpoint()
    held, kept = labelled.randomSplit([holdout, 1 - holdout], seed)
    train = compared.join(kept.hint("merge"), "row_key", "left_semi").where(F.col("label").isNotNull())
    weights = fit(train)
    held_best = best_matches(weights, cands.join(held.hint("merge"), "row_key", "left_semi"))
    judged = held_best.groupBy("row_key").agg(F.avg("label").alias("label"))
    evaluation = (held.join(judged, "row_key", "left")
                  .agg(F.avg(F.coalesce("label", F.lit(0.0))).alias("acc")).first())
    accuracy = evaluation["acc"] if evaluation else None
    keys = flags.withColumn("row_key", _row_key(flags))
    targets = keys.join(labelled.hint("merge"), "row_key", "left_anti")
    best = best_matches(weights, cands.join(targets.select("row_key").distinct().hint("merge"), "row_key",
                                            "left_semi"))
    # Candidates tied at the top: the least person id is kept.
    chosen = best.groupBy("row_key").agg(F.min(F.struct(
        "cand_person", "cand_participant_id", "match_probability")).alias("b")).select(
        "row_key", "b.*")
    links = targets.join(chosen, "row_key", "left")
    out = links.select("EDI_PI", "SSN_NBR", "PARTICIPANT_ID",
                       F.col("cand_person").alias("MVIPersonICN"),
                       F.col("cand_participant_id").alias("matched_participant_id"),
                       "match_probability")
    return out, accuracy
