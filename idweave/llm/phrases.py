"""Collocations: phrases whose words stand together more often than apart.

Phrases are counted in counting quotient filters.  A phrase is its packed
word ids, which an invertible permutation turns into a quotient and a full
remainder: the quotient says which run of a filter holds the phrase, the run
lists remainders in order with their counts, and both together give the word
ids back.  So the counters need no text and still lose nothing.  Every task
builds filters of its own texts, and runs of equal quotient are merged.

Word ids are hashes of language and word.  The seed is raised until no two
words of the corpus share an id.

Nearly all phrases are rare, so they are counted twice: first by 32 bits of
their hash, in filters of a tenth of the size.  These counts are never too
small.  Only phrases that pass are counted in full.  Tasks know them, and the
frequent words, from bit sets of fixed size: these may let a rare phrase pass,
to be counted and dropped, but never hold back a frequent one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from idweave.llm.text import cut
from idweave.operators.joins import broadcast_if_small

UNKNOWN = "und"
KNOWN_BITS = 26  # log2 of the bits that mark frequent words or phrases: 8 MB
TEXT_BYTES = 4 << 20  # texts that a task splits at a time
REMEMBERED = 400_000  # words that a task remembers or counts before it starts anew
COUNTED = 8_000_000  # hashes and ids that a task holds before it writes its filters
RUN = 1 << 20  # word occurrences of the corpus for each quotient

_BREAK = b"."
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r",
                         b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 9)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_HALF = np.uint64(32)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of a few texts at a time, with a mark wherever a piece ends."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        held = 0
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            data = text.as_buffer()
            texts.setdefault(lang, []).append(bytes(data))
            held += data.size
            if held > TEXT_BYTES:
                yield from ((x, _split(parts)) for x, parts in texts.items())
                texts, held = {}, 0
        yield from ((x, _split(parts)) for x, parts in texts.items())


def _split(texts: list[bytes]) -> list[bytes]:
    return _BREAK.join(texts).translate(_LOWER).replace(_BREAK, b" . ").split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter[bytes]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(_BREAK, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()),
                 pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
        counts.clear()

    for lang, tokens in _tokens(batches):
        counts.setdefault(lang, Counter()).update(tokens)
        if sum(map(len, counts.values())) > REMEMBERED:
            yield from rows()
    yield from rows()


def _vocabulary(texts: DataFrame) -> tuple[DataFrame, str]:
    """(lang, word, n, id) of every word, and the seed that gives each an id of its own."""
    words = cut(texts.mapInArrow(_count_words, "lang string, word string, n long")
                .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    for seed in map(str, count()):
        known = words.withColumn("id", F.xxhash64(F.concat(F.lit(seed), "lang", F.lit("\t"), "word")))
        if known.groupBy("id").count().where("count > 1 or id = 0").isEmpty():
            return known, seed


class Known:
    """A set of hashes of fixed size, which may hold more than was put in."""

    def __init__(self, hashes: DataFrame, column: str) -> None:
        self.rest = np.uint64(64 - KNOWN_BITS)
        place = F.shiftrightunsigned(column, 64 - KNOWN_BITS)
        bits = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits"))
        found = bits.toArrow()
        self.bits = np.zeros(1 << KNOWN_BITS - 6, np.uint64)
        self.bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.rest
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class Ids(dict):
    """Ids of the words met so far, and 0 for the end of a piece."""

    def __init__(self, lang: str, seed: str) -> None:
        super().__init__({_BREAK: 0})
        self.prefix = f"{seed}{lang}\t".encode()

    def __missing__(self, word: bytes) -> int:
        found = xxh64_intdigest(self.prefix + word, 42)
        if len(self) > REMEMBERED:
            self.clear()
            self[_BREAK] = 0
        if len(word) < 100:
            self[word] = found
        return found


def permuted(ids: list[np.ndarray]) -> list[np.ndarray]:
    """Phrases, given as one array for each place, with the first ids mixed with all others."""
    def mix(head: np.ndarray, other: np.ndarray) -> np.ndarray:
        head = (head ^ other) * _ODD
        return head ^ head >> _HALF
    return [reduce(mix, ids[1:], ids[0]), *ids[1:]]


def restored(mixed: list[np.ndarray]) -> list[np.ndarray]:
    """The ids that :func:`permuted` was given."""
    def unmix(head: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (head ^ head >> _HALF) * _ODD_INVERSE ^ other
    return [reduce(unmix, mixed[:0:-1], mixed[0]), *mixed[1:]]


def _tally_one(key: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return [key[starts]], np.diff(starts, append=len(key))


def tally(keys: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct keys in order, and how often each occurs."""
    if len(keys) == 1 and counts is None:
        return _tally_one(np.sort(keys[0]))
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    first = np.ones(len(order), bool)
    first[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    starts = np.flatnonzero(first)
    if counts is None:
        totals = np.diff(starts, append=len(order))
    else:
        totals = np.add.reduceat(counts[order], starts) if len(order) else counts
    return [k[starts] for k in keys], totals


HASHED = 0  # the size that stands for phrases of all sizes, known by their hash alone
_FILTER = "size int, quotient int, remainders binary, counts binary"


def _width(size: int) -> tuple[int, type]:
    """Bits and type of a key's first part."""
    return (32, np.uint32) if size == HASHED else (64, np.uint64)


def _filters(size: int, phrases: list[np.ndarray], quotient_bits: int) -> pa.RecordBatch:
    """The runs of one filter: for each quotient the sorted remainders and their counts."""
    bits, kind = _width(size)
    keys, counts = tally(phrases)
    quotients = keys[0].astype(np.uint64) >> np.uint64(bits - quotient_bits) if quotient_bits else keys[0] * kind(0)
    keys[0] &= kind((1 << bits - quotient_bits) - 1)
    runs, starts = np.unique(quotients, return_index=True)
    parts = list(zip(starts, [*starts[1:], len(quotients)], strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array([size] * len(runs), pa.int32()), pa.array(runs.astype(np.int32)),
         pa.array([np.stack([k[a:b] for k in keys]).tobytes() for a, b in parts], pa.binary()),
         pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in parts], pa.binary())],
        ["size", "quotient", "remainders", "counts"])


def _merged(quotient_bits: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Merge the runs of one size and quotient, and keep phrases with ``least`` occurrences."""
    def merge(runs: pa.Table) -> pa.Table:
        size, quotient = runs["size"][0].as_py(), runs["quotient"][0].as_py()
        bits, kind = _width(size)
        keys = np.concatenate([np.frombuffer(r, kind).reshape(max(size, 1), -1)
                               for r in runs["remainders"].to_pylist()], axis=1)
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in runs["counts"].to_pylist()]).astype(np.int64)
        if quotient_bits:
            keys[0] |= kind(quotient << bits - quotient_bits)
        found, totals = tally(list(keys), counts)
        often = totals >= least
        found = [k[often].astype(np.uint64) for k in found]
        ids = np.stack(restored(found), axis=1).view(np.int64) if size else np.zeros((len(found[0]), 0), np.int64)
        return pa.table({
            "hash": (found[0] << np.uint64(64 - bits)).view(np.int64), "n": totals[often],
            "ids": pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * size, pa.array(ids.ravel()))})
    return merge


def _frequent(texts: DataFrame, longest: int, seed: str, words: Known, likely: Known | None,
              quotient_bits: int, least: int) -> DataFrame:
    """(hash, n, ids) of the phrases of 2 to ``longest`` words with ``least`` occurrences.

    Without ``likely``, the hashes that phrases may have, this gives only hashes.
    """
    known = texts.sparkSession.sparkContext.broadcast((words, likely))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, likely = known.value
        ids: dict[str, Ids] = {}
        held: dict[int, list[list[np.ndarray]]] = {}

        def written() -> Iterator[pa.RecordBatch]:
            for size, parts in held.items():
                yield _filters(size, [np.concatenate(x) for x in zip(*parts, strict=True)], quotient_bits)
            held.clear()

        total = 0
        for lang, tokens in _tokens(batches):
            if lang not in ids:
                if len(ids) > 20:
                    ids.clear()
                ids[lang] = Ids(lang, seed)
            found = np.fromiter(map(ids[lang].__getitem__, tokens), np.uint64, len(tokens))
            often = (found != 0) & words.holds(found)
            for size in range(2, min(longest, len(found)) + 1):
                length = len(found) - size + 1
                whole = np.logical_and.reduce([often[i:i + length] for i in range(size)])
                phrases = permuted([found[i:i + length][whole] for i in range(size)])
                if likely is None:
                    size, phrases = HASHED, [(phrases[0] >> _HALF).astype(np.uint32)]
                else:
                    passed = likely.holds(phrases[0])
                    phrases = [p[passed] for p in phrases]
                if len(phrases[0]):
                    held.setdefault(size, []).append(phrases)
                    total += len(phrases[0]) * len(phrases)
            if total > COUNTED:
                yield from written()
                total = 0
        yield from written()

    return (texts.mapInArrow(build, _FILTER).groupBy("size", "quotient")
            .applyInArrow(_merged(quotient_bits, least), "hash long, n long, ids array<long>"))


def _best_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with l, r and score of the cut where the two parts hold together least."""
    def part(column: str, side: str) -> DataFrame:
        return counts.select(F.col("ids").alias(column), F.col("n").alias(side))

    cuts = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    sides = cuts.withColumn("left", F.slice("ids", F.lit(1), F.col("k"))).withColumn(
        "right", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")))
    scored = sides.join(part("left", "l"), "left").join(part("right", "r"), "right").withColumn(
        "score", F.expr("CAST(a AS DECIMAL(19, 0)) * 2000000 DIV (CAST(l AS DECIMAL(19, 0)) + r)"))
    return scored.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "ids", "a", "cut.l", "cut.r", "cut.score")


def _inner_phrases(phrases: DataFrame) -> DataFrame:
    """(ids, longer): the most frequent longer phrase around each phrase of two words or more."""
    size = F.size("ids")
    starts = F.sequence(F.lit(1), size - 1)
    parts = F.flatten(F.transform(starts, lambda s: F.transform(
        F.sequence(F.lit(2), size - s + 1), lambda n: F.slice("ids", s, n))))
    inside = phrases.where(size > 2).select("n", F.explode(parts).alias("part"), size.alias("size"))
    return inside.where(F.size("part") < F.col("size")).groupBy(F.col("part").alias("ids")).agg(
        F.max("n").alias("longer"))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, covered_percent: int = 80,
                 top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase has 2 to ``longest`` words and ``a`` >= ``least`` occurrences,
    none of which crosses a punctuation mark or line end.  Cutting it in two
    leaves parts that occur ``l`` and ``r`` times; the score is two million
    times a / (l + r), rounded down, for the cut where that is least, the
    first of equals.  A phrase that stands inside a longer one for
    ``covered_percent`` of its occurrences or more is left out.  ``n`` counts
    the words of the language.  Letters A to Z count as small ones; a null
    text is empty and a null language is ``und``.  Repeated rows count again.
    """
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    vocabulary, seed = _vocabulary(texts)
    languages = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    total = languages.agg(F.sum("n")).first()[0] or 0
    quotient_bits = max(0, ceil(log2(max(total, 1) / RUN)))
    frequent = vocabulary.where(F.col("n") >= least)
    words = Known(frequent, "id")
    likely = Known(_frequent(texts, longest, seed, words, None, quotient_bits, least), "hash")
    phrases = cut(_frequent(texts, longest, seed, words, likely, quotient_bits, least)).select("ids", "n")
    counts = phrases.unionByName(frequent.select(F.array("id").alias("ids"), "n"))
    around = _inner_phrases(phrases)
    kept = _best_cut(phrases, counts).join(around, "ids", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))).drop("longer")
    spelled = (kept.select("*", F.posexplode("ids").alias("place", "id"))
               .join(frequent.select("id", "lang", "word"), "id")
               .groupBy("ids", "lang", "a", "l", "r", "score")
               .agg(_in_order("place", "word").alias("phrase")))
    return _first_of_each(spelled.join(broadcast_if_small(languages), "lang"), top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _in_order(place: str, word: str) -> Column:
    return F.array_join(F.array_sort(F.collect_list(F.struct(place, word)))[word], " ")


def _first_of_each(phrases: DataFrame, top: int) -> DataFrame:
    """The best ``top`` of each language; first those of every partition, so none sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for group in (["lang", "part"], ["lang"]):
        phrases = phrases.withColumn("part", F.spark_partition_id()).withColumn(
            "rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(
            F.col("rank") <= top)
    return phrases
