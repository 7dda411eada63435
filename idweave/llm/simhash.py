"""Near-duplicate documents by SimHash.

A document's fingerprint is the majority vote of its shingles' 64-bit hashes,
bit by bit.  Two fingerprints that differ in at most ``d`` bits are found by
equality joins alone: cut into ``d // 2 + 1`` segments, at least one segment
differs in one bit at most, so both fingerprints agree on that segment once
the bit is deleted.  Each distinct fingerprint is indexed under all its
one-bit deletions, and fingerprints that meet under a key are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.text import ascii_lower, blank_separated, cut, texts_of
from idweave.operators.graph import connected_components
from idweave.operators.joins import broadcast_if_small

BITS = 64
# Keys with more fingerprints than this aren't compared pair by pair.
PAIRED_UP_TO = 128


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _shingles(words: Column, length: int) -> Column:
    """Structs of ``length`` consecutive words; a shorter text is one shingle."""
    n = F.size(words)
    runs = F.arrays_zip(*[F.slice(words, i + 1, n - length + 1).alias(f"w{i}")
                          for i in range(length)])
    whole = F.when(n > 0, F.array_join(words, " "))
    missing = F.lit(None).cast("string")
    one = F.array(F.struct(whole.alias("w0"), *[missing.alias(f"w{i}") for i in range(1, length)]))
    return F.when(n >= length, runs).otherwise(one)


def fingerprints(documents: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint): the 64-bit SimHash of every text.

    A bit is set when it is set in over half of the shingles' hashes, repeats
    included.  Two counters share each summed long, 32 bits apart, so 32 sums
    count all 64 bits.  A text without words, or a null one, has fingerprint 0.
    """
    words = texts_of(documents, id_col, text_col).select(
        "doc_id", "text_hash", blank_separated(ascii_lower(F.col("text"))).alias("words"))
    parts = [F.col(f"s.w{i}") for i in range(shingle_words)]
    spaced = [x for p in parts for x in (F.lit(" "), p)][1:]
    joined = F.coalesce(F.concat(*spaced), parts[0])
    hashes = words.select("doc_id", "text_hash",
                          F.explode_outer(_shingles(F.col("words"), shingle_words)).alias("s")).select(
        "doc_id", "text_hash", F.when(joined.isNotNull(), F.xxhash64(joined)).alias("h"))
    half = BITS // 2
    pair = F.lit(1 | 1 << half)
    votes = hashes.groupBy("doc_id", "text_hash").agg(
        F.count("h").alias("n"),
        *[F.sum(F.shiftrightunsigned("h", i).bitwiseAND(pair)).alias(f"v{i}") for i in range(half)])
    bits = F.lit(0).cast("long")
    for i in range(half):
        both = F.coalesce(f"v{i}", F.lit(0).cast("long"))  # null without any shingle
        for at, count in ((i, both.bitwiseAND(F.lit((1 << half) - 1))),
                          (i + half, F.shiftright(both, half))):
            bits = bits.bitwiseOR(F.shiftleft((2 * count > F.col("n")).cast("long"), at))
    return votes.select("doc_id", "text_hash", bits.alias("fingerprint"))


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges (src, dst) that connect all fingerprints at most ``max_distance`` bits apart.

    ``distinct`` has each ``fingerprint`` once.  Keys with up to
    ``PAIRED_UP_TO`` fingerprints are compared pair by pair.  Fingerprints
    under a fuller key are indexed with every choice of ``max_distance`` bits
    deleted: all that agree on such a key are close to each other, so linking
    them to the least of them is exact and needs no pairs.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    segments = max_distance // 2 + 1
    width = BITS // segments
    masks = []
    for bit in range(BITS):
        segment = ((1 << width) - 1) << (bit // width * width)
        masks.append(_signed(segment & ~(1 << bit)))
    keyed = distinct.select("fingerprint", F.posexplode(F.lit(masks)).alias("slot", "mask")).select(
        "slot", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"), "fingerprint")

    def close(a: Column, b: Column) -> Column:
        # Fingerprints equal in a whole segment meet under each of its bits; only the first counts.
        counts = (F.col("slot") % width == 0) | (
            F.call_function("getbit", a.bitwiseXOR(b), F.col("slot")) == 1)
        return (_distance(a, b) <= max_distance) & counts

    shared = cut(keyed.groupBy("slot", "rest").agg(
        F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("src"),
        F.max("fingerprint").alias("dst")).where("n > 1"))
    twos = shared.where((F.col("n") == 2) & close(F.col("src"), F.col("dst"))).select("src", "dst")
    crowded = shared.where("n > 2").select("slot", "rest", (F.col("n") > PAIRED_UP_TO).alias("full"))
    members = cut(keyed.join(broadcast_if_small(crowded), ["slot", "rest"]))
    some = (members.where(~F.col("full")).groupBy("slot", "rest")
            .agg(F.collect_list("fingerprint").alias("all"))
            .select("slot", "all", F.explode("all").alias("src"))
            .select("src", F.explode(F.filter("all", lambda b: (b > F.col("src"))
                                              & close(F.col("src"), b))).alias("dst")))
    deleted = [_signed(~sum(1 << b for b in bits) & (1 << BITS) - 1)
               for bits in combinations(range(BITS), max_distance)]
    many = (members.where("full").select("fingerprint").distinct()
            .select("fingerprint", F.posexplode(F.lit(deleted)).alias("slot", "mask"))
            .select("slot", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"),
                    "fingerprint"))
    least = many.groupBy("slot", "rest").agg(F.min("fingerprint").alias("src"))
    stars = (many.join(least, ["slot", "rest"]).where("src != fingerprint")
             .select("src", F.col("fingerprint").alias("dst")))
    return twos.unionByName(some).unionByName(stars).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) of every row.

    ``component_id`` is the least id that can be reached over fingerprints at
    most ``max_distance`` bits apart, the document's own included.  Copies
    share a fingerprint, so links are sought between distinct fingerprints
    only.  Texts without words form one group like any other equal texts.
    Rows with a null id get the group of their fingerprint; a group of such
    rows alone has a null ``component_id``.  An id with several different
    texts has a row for each; exact repeats of a row give one.
    """
    own = cut(fingerprints(documents, shingle_words, id_col, text_col))
    distinct = cut(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(links(distinct.select("fingerprint"), max_distance))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = joined.where(F.col("component").isNotNull())
    least = linked.groupBy("component").agg(F.min("first_id").alias("least_id"))
    labels = joined.join(least, "component", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return own.join(labels, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id")
