"""Documents dealt into shards of equal row counts, equal texts kept together.

Documents with equal texts are linked, and the shard where most copies of a
text are draws the others to it, full or not.  Copies that began in one shard
move as one, so a text has as many rows in the joins as there are shards,
however many copies it has.  Then every shard is filled to its exact quota:
what a shard has too many of, documents without links first, goes to the
places left free elsewhere.  Copies go there one after another, so a text is
parted only where a quota or a free place ends, which happens to no more
texts than there are shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.text import cut


def _gathered(cells: DataFrame) -> DataFrame:
    """(text_key, home, shard): the copies of each text that began in ``home`` go to ``shard``."""
    most = cells.groupBy("text_key").agg(
        F.sum("n").alias("all"),
        F.max_by("home", F.struct("n", F.xxhash64("text_key", "home"))).alias("shard"))
    return cells.join(most.where("all > 1"), "text_key").select("text_key", "home", "shard")


def assign_shards(documents: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row.

    Row counts of the shards differ by one at most, and slots number each
    shard's rows from 0 without gaps.  ``size`` is the text's UTF-8 length
    plus 8; a null text has the length 0 and counts as equal to an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut(documents.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit("home")), F.lit(shards)).cast("int").alias("home")))
    cells = rows.groupBy("text_key", "home").agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    placed = rows.join(_gathered(cells), ["text_key", "home"], "left").select(
        "doc_id", "size", "text_crc32", "text_key", F.coalesce("shard", "home").alias("shard"),
        F.col("shard").isNull().alias("alone"))
    order = ["shard", "alone", "text_key", "doc_id"]
    ranged = cut(placed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    counts = sorted((r["part"], r["shard"], r["n"]) for r in  # shards and partitions, not documents
                    ranged.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n")).collect())
    before, held = {}, [0] * shards
    for part, shard, n in counts:
        before[part, shard] = held[shard]
        held[shard] += n
    starts = ranged.sparkSession.createDataFrame(
        [(*k, v) for k, v in before.items()], "part int, shard int, before long")
    nth = F.row_number().over(Window.partitionBy("part", "shard").orderBy(*order[1:])) - 1
    numbered = ranged.withColumn("nth", nth).join(F.broadcast(starts), ["part", "shard"]).withColumn(
        "slot", F.col("before") + F.col("nth"))
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    over = list(accumulate((max(0, h - q) for h, q in zip(held, quota, strict=True)), initial=0))
    free = list(accumulate((max(0, q - h) for h, q in zip(held, quota, strict=True)), initial=0))

    def of(values: list[int], shard: Column) -> Column:
        return F.get(F.lit(values).cast("array<long>"), shard)

    own = F.col("shard")
    extra = of(over, own) + F.col("slot") - of(quota, own)
    to = F.size(F.filter(F.lit(free[1:]).cast("array<long>"), lambda f: f <= F.col("extra")))
    stays = F.col("slot") < of(quota, own)
    return (numbered.withColumn("extra", extra).withColumn("to", to)
            .select("doc_id", "size", "text_crc32", F.when(stays, own).otherwise(F.col("to")).alias("shard"),
                    F.when(stays, F.col("slot")).otherwise(
                        of(held, F.col("to")) + F.col("extra") - of(free, F.col("to"))).alias("slot")))
