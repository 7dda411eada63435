"""A Merkle manifest: one root hash for a dataset, and a proof for every row.

Each row is a leaf.  The leaves of a group, in order, are the lowest level of
a binary hash tree: a node is the SHA-256 of its children's hexadecimal
digests written one after another, and one without a sibling is hashed alone.
The roots of the groups are in turn the leaves of a last tree.

A level is one string of digests of fixed width.  Parents are hashes of its
substrings, and the substrings beside a leaf and its ancestors are the proof.
No string grows with a group: leaves are cut into aligned blocks, each block
climbs its levels by itself, and the tops of the blocks are the leaves of the
next round, so a round shrinks a tree a thousandfold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.text import cut
from idweave.operators.joins import broadcast_if_small
from idweave.operators.positions import with_position

DIGEST = 64  # characters of a digest
LEVELS = 10  # a block holds up to 2 ** LEVELS nodes


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes as lowercase hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Hash of a row: each value as its byte count, a colon and its text, a null as a dash."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(F.concat(*map(framed, values)))


def _parents(level: Column) -> Column:
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(2 * DIGEST))
    pairs = F.transform(starts, lambda s: F.sha2(F.substring(level, s, F.lit(2 * DIGEST)), 256))
    return F.array_join(pairs, "").cast("binary")


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks of (tree, at, size, hash, row) with all their levels, and the nodes at their tops.

    ``at`` numbers the nodes of a tree from 0 and ``size`` is their number.
    """
    width = 2 ** LEVELS
    # A tree that fits into one block ends where one node is left; any other climbs all levels.
    height = F.when(F.col("size") > 1, F.least(F.lit(LEVELS), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    blocks = cut(
        nodes.groupBy("tree", "size", F.floor(F.col("at") / width).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "hash", "row"))).alias("nodes"))
        .withColumn("levels", F.aggregate(
            F.array_repeat(F.lit(0), height), F.array(F.array_join("nodes.hash", "").cast("binary")),
            lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))))
    return blocks, blocks.select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / width).alias("size"),
        F.element_at("levels", -1).cast("string").alias("hash"), F.lit(0).alias("row"))


def _grow(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round, lowest first, and each tree's root as (tree, hash)."""
    rounds = []
    while True:
        blocks, nodes = _climb(nodes)
        rounds.append(blocks)
        if largest <= 2 ** LEVELS:
            return rounds, nodes.select("tree", "hash")
        largest = -(-largest // 2 ** LEVELS)


def _prove(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, at, row, hash, proof, root, subroot) of each lowest node.

    ``above`` holds the proof of each tree's root and what else belongs to the tree.
    """
    for blocks in reversed(rounds):
        opened = blocks.join(above.withColumnRenamed("at", "block"), ["tree", "block"]).select(
            "tree", "levels", "proof", "root", "subroot", F.posexplode("nodes").alias("offset", "node"))

        def beside(level: Column, height: Column) -> Column:
            place = F.call_function("shiftright", F.col("offset"), height)
            left = place % 2 == 1
            sibling = F.substring(level, (place + F.when(left, -1).otherwise(1)) * DIGEST + 1,
                                  F.lit(DIGEST)).cast("string")
            return F.struct(F.when(left, sibling).otherwise("").alias("left"),
                            F.when(left, "").otherwise(sibling).alias("right"))

        own = F.transform(F.slice("levels", 1, F.size("levels") - 1), beside)
        above = opened.select("tree", "node.*", F.concat(own, "proof").alias("proof"), "root", "subroot")
    return above


def merkle_proofs(rows: DataFrame, leaf: str, group: str, order: Sequence[str],
                  column: str = "merkle") -> DataFrame:
    """``rows`` with ``column``: struct (subroot, root, proof) of the row's leaf hash.

    ``leaf`` names the column of leaf hashes, such as :func:`row_digest`
    gives.  Leaves of equal ``group`` form a tree in the ascending order of
    ``order``, nulls first; rows equal there follow their leaf hashes, so the
    result does not depend on how the rows are stored.  Groups follow each
    other in the byte order of their text, null first.  ``proof`` lists the
    siblings from the leaf up to the root, ``left`` or ``right`` of the node
    and empty where there is none.  Repeated rows are leaves of their own; an
    empty table gives an empty result.  A column named ``column`` is replaced.
    """
    none = F.array().cast("array<struct<left:string,right:string>>")
    keyed = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                        *[F.col(c).alias(f"by{i}") for i, c in enumerate(order)],
                        F.col(leaf).alias("hash"), F.struct(*[F.col(c) for c in rows.columns]).alias("row"))
    placed = with_position(keyed, ["tree", *[f"by{i}" for i in range(len(order))], "hash"], "place")
    trees = cut(placed.groupBy("tree").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size")))
    leaves = placed.join(broadcast_if_small(trees), "tree").select(
        "tree", (F.col("place") - F.col("start")).alias("at"), "size", "hash", "row")
    largest, groups = trees.agg(F.max("size"), F.count(F.lit(1))).first()
    rounds, subroots = _grow(leaves, largest or 0)
    last = with_position(subroots, ["tree"], "at").select(
        F.lit("").alias("tree"), "at", F.lit(groups).cast("long").alias("size"), "hash", F.col("tree").alias("row"))
    last_rounds, root = _grow(last, groups)
    whole = root.select("tree", F.lit(0).alias("at"), none.alias("proof"), F.col("hash").alias("root"),
                        F.lit("").alias("subroot"))
    tops = _prove(last_rounds, whole).select(
        F.col("row").alias("tree"), F.lit(0).alias("at"), "proof", "root", F.col("hash").alias("subroot"))
    proved = _prove(rounds, tops)
    return proved.select(*[F.col("row")[c].alias(c) for c in rows.columns if c != column],
                         F.struct("subroot", "root", "proof").alias(column))


def proof_text(proof: Column) -> Column:
    """The digests of a proof in one text, from the leaf up."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf hash leads to by its proof; another one if the row has changed."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256))
