"""The text operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns one row per document
with stable digests of the operator's result, so that runs can be compared
without storing texts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm import (
    bpe,
    chat,
    decontamination,
    licenses,
    phrases,
    secrets,
    sharding,
    simhash,
    substrings,
    toxicity,
    warc,
)
from idweave.session import new_work_folder
from idweave.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document and the bytes that they decode to, as digests.

    The rank file lies in the folder named by ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = _documents(spark, tables_dir).select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("trip")).select(
        "doc_id", "trip.*")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in 13-word runs of a benchmark item, and the verdict."""
    found = decontamination.contamination(_documents(spark, tables_dir),
                                          read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the least id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, keys and other credentials in each document."""
    found = secrets.find_secrets(_documents(spark, tables_dir).select("doc_id", "text"))
    base = [secrets.ASSIGN.kind, secrets.ACCESS.kind, secrets.HEX.kind]

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        _sha256(places(of(base))).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"))


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """The classifier, fitted on labelled documents outside the held-out fifth."""
    labels = read_table(spark, tables_dir, "labels").where(
        F.col("toxic").isNotNull() & (_fold(F.col("doc_id")) != 0)).select("doc_id", "toxic")
    return toxicity.train(_documents(spark, tables_dir).select("doc_id", "text"), labels=labels)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; the held-out fifth took no part in training."""
    model = toxicity_model(spark, tables_dir)
    scored = _documents(spark, tables_dir).select(
        "doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"),
        toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases in each document, with notices that the templates add."""
    found = licenses.scan_licenses(_documents(spark, tables_dir))
    base = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(base, lambda m: m["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 13 words or more that an earlier one has."""
    return substrings.drop_repeats(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document, in 24 shards of equal row counts."""
    placed = sharding.assign_shards(_documents(spark, tables_dir), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of the conversations with a legal role, and its rendered text."""
    return chat.format_chats(read_table(spark, tables_dir, "conversations"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the WARC files that it was written to."""
    pages = read_table(spark, tables_dir, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
                           F.col("html").cast("binary").alias("payload"))
    files = warc.write_archives(warc.mark_revisits(records), new_work_folder(spark, "archives"))
    page_id = pages.schema["page_id"].dataType
    return warc.read_archives(files, payloads=False).where("problem is null").select(
        F.col("record_id").cast(page_id).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(page_id).alias("refers_to"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return phrases.collocations(_documents(spark, tables_dir))
