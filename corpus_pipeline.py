"""Cleaning a corpus for language-model training, from raw documents to token ids.

``STAGES`` names the steps in order.  Each takes the documents that the step
before it kept and returns those to go on with, in the same columns; the
last one adds their tokens.  ``run`` writes every step's result to the shared
checkpoint folder, so a later step never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idweave.llm import bpe, decontamination, queries, secrets, simhash, toxicity
from idweave.llm.text import cut
from idweave.operators.joins import broadcast_if_small
from idweave.session import new_work_folder
from idweave.sources.tables import read_table


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for rows with the id and text of one in ``found``, so that an id may have several texts."""
    listed = cut(found.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct())
    own = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.join(broadcast_if_small(listed), (own == F.col("__hash"))
                     & F.col("doc_id").eqNullSafe(F.col("__id")), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = queries.toxicity_model(spark, sf_dir)
    score = toxicity.toxicity(F.col("text"), model)
    return docs.withColumn("__score", score).where("__score < 0.5").drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the least id, of each near-duplicate group.

    Of several texts with that id one stays, and so does one of repeated rows.
    Where no row of a group has an id, one stays for each fingerprint.
    """
    groups = cut(simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2))
    least = F.col("doc_id").eqNullSafe(F.col("component_id"))
    without_id = F.when(F.col("doc_id").isNull(), F.col("fingerprint"))
    nth = F.row_number().over(Window.partitionBy("doc_id", without_id).orderBy("text_hash"))
    surplus = groups.where(least).withColumn("nth", nth).where("nth > 1").drop("nth")
    if groups.count() < docs.count():  # whole texts are only shuffled where rows repeat
        docs = docs.dropDuplicates(["doc_id", "text"])
    return _without(docs, groups.where(~least).unionByName(surplus))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is taken from benchmark items."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    found = secrets.find_secrets(docs, column="__secrets")
    text = secrets.redact(F.col("text"), F.col("__secrets"))
    return (found.withColumn("text", text).drop("__secrets")
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang and source with the text's token ids, their number, and whether they decode to the text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", "lang", "source", text.cast("binary").alias("data"),
                          bpe.round_trip(text, ranks).alias("trip"))
    return encoded.select("doc_id", "lang", "source", F.col("trip.ids").alias("token_ids"),
                          F.size("trip.ids").alias("n_tokens"), (F.col("trip.decoded") == F.col("data")).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
