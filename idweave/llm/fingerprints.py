"""Fingerprints of documents that can be added and subtracted.

Every paragraph is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors, each number modulo 2**32.  So the order
of paragraphs doesn't matter, and inserting or deleting one means adding or
subtracting its vector.  The first ``IDENTITY`` numbers come from whole
paragraphs and tell texts apart.  The others count the hash bits of short
pieces of each paragraph, a few words each; from them follows how alike two
texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = 8
BITS = 64
MODULUS = 1 << 32
# A piece ends at certain words or East Asian stops, so an insertion only changes the pieces beside it.
PIECE = r"(?s).{1,96}?(?:(?<=[a-h])(?= )|(?<=[\u3001\u3002\uFF0C])|\z)|.{96}"


def fingerprints(documents: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, an array of ``IDENTITY + 1 + BITS`` numbers, of every row.

    A null text counts as an empty one, which has one empty paragraph.  Equal
    texts have equal fingerprints; repeated rows each keep their own.  Keys may
    have any names but ``fingerprint`` and ones with two leading underscores.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(*keys, text.alias("__text"), F.monotonically_increasing_id().alias("__row"))
    paragraphs = rows.select(*keys, "__row", F.explode_outer(F.split("__text", "\n")).alias("__p"))
    pieces = paragraphs.select(
        *keys, "__row", "__p", F.posexplode_outer(F.regexp_extract_all("__p", F.lit(PIECE), F.lit(0)))
        .alias("__nth", "__piece")).select(
        *keys, "__row", F.when(F.coalesce("__nth", F.lit(0)) == 0, F.col("__p")).alias("__p"),
        F.when(F.col("__piece").isNotNull(), F.xxhash64("__piece")).alias("__h"))
    half = BITS // 2
    low = F.lit(MODULUS - 1)
    sums = []
    for i in range(IDENTITY // 2):
        h = F.when(F.col("__p").isNotNull(), F.xxhash64(F.lit(i), "__p"))
        sums += [F.sum(h.bitwiseAND(low)).alias(f"__i{2 * i}"),
                 F.sum(F.shiftrightunsigned(h, 32)).alias(f"__i{2 * i + 1}")]
    # Two counters share each long, 32 bits apart.
    pair = F.lit(1 | MODULUS)
    sums += [F.sum(F.shiftrightunsigned("__h", i).bitwiseAND(pair)).alias(f"__b{i}") for i in range(half)]
    total = pieces.groupBy(*keys, "__row").agg(F.count("__h").alias("__n"), *sums)
    zero = F.lit(0).cast("long")
    counts = [F.coalesce(F.col(f"__b{i}"), zero) for i in range(half)]
    numbers = [*[F.col(f"__i{i}") for i in range(IDENTITY)], F.col("__n"),
               *counts, *[F.shiftright(c, 32) for c in counts]]
    return total.select(*keys, F.array(*[x.bitwiseAND(low) for x in numbers]).alias("fingerprint"))


def added(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of two texts together."""
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def removed(a: Column, b: Column) -> Column:
    """The fingerprint ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y + MODULUS) % MODULUS)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), ".")


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine, 0 to 1, of the pieces of two texts; 1 for equal fingerprints."""
    def signed(f: Column) -> Column:
        n = F.get(f, F.lit(IDENTITY))
        return F.transform(F.slice(f, IDENTITY + 2, BITS), lambda c: (2 * c - n).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda t, v: t + v)

    size = F.sqrt(dot(signed(a), signed(a)) * dot(signed(b), signed(b)))
    cosine = F.when(size > 0, dot(signed(a), signed(b)) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
