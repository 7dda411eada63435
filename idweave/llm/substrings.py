"""Passages that repeat across documents, found by seed and extend.

The first document, by id, that contains a passage keeps it; later ones lose
it.  Seeds are winnowed anchors: the least hash of a few words within every
run of ``length`` words.  A run that two documents share has the same anchor
in both, so only anchors that several documents have can lead to a repeat.
From these each match is extended both ways to all runs around the anchor,
and the overlapping runs that an earlier document also has make up the
maximal repeats.  Runs are compared by 96 bits of hash.

What many documents share is settled where it is found: of the documents that
a task sees with one anchor or run, only that of the least id has to meet
those of other tasks.  So no passage gathers all its documents in one task,
and each hash is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

LENGTH = 13
ANCHOR_WORDS = 5
_ODD = 0x9E3779B97F4A7C15
_OTHER_ODD = 0xC2B2AE3D27D4EB4F
HELD = 2_000_000  # hashes that a task compares at a time


def _words(text: str | None) -> list[bytes]:
    # Splitting bytes knows ASCII white space only.
    return (text or "").encode("utf-8", "replace").split()


def _runs(words: np.ndarray, length: int, odd: int = _ODD) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    count = len(words) - length + 1
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = (total ^ words[i:i + count]) * np.uint64(odd)
        total ^= total >> np.uint64(32)
    return total


class Repeats:
    """Hashes of one text's runs of ``length`` words and of the anchor in each."""

    def __init__(self, text: str | None, length: int) -> None:
        self.words = _words(text)
        self.length = length

    @cached_property
    def _hashes(self) -> np.ndarray:
        return np.fromiter(map(xxh64_intdigest, self.words), np.uint64, len(self.words))

    @cached_property
    def runs(self) -> np.ndarray:
        if len(self.words) < self.length:
            return np.zeros(0, np.int64)
        return _runs(self._hashes, self.length).view(np.int64)

    @cached_property
    def checks(self) -> np.ndarray:
        """The upper half of another hash of every run."""
        return (_runs(self._hashes, self.length, _OTHER_ODD) & np.uint64(0xFFFFFFFF << 32)).view(np.int64)

    @cached_property
    def anchors(self) -> np.ndarray:
        if len(self.words) < self.length:
            return np.zeros(0, np.int64)
        size = min(ANCHOR_WORDS, self.length)
        grams = _runs(self._hashes, size).view(np.int64)
        return np.lib.stride_tricks.sliding_window_view(grams, self.length - size + 1).min(1)

    def without(self, repeated: np.ndarray) -> list[bytes]:
        """The words outside all runs whose hash is in ``repeated``."""
        starts = np.flatnonzero(np.isin(self.runs, repeated))
        change = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.length, -1)
        kept = np.cumsum(change[:-1]) == 0
        return [w for w, k in zip(self.words, kept.tolist(), strict=True) if k]


ALONE, FIRST, LATER = range(3)
# In this order the zero bytes of a row lie together, so that shuffled rows compress better.
_SEEN = "place int, check long, key long, doc_id long"


def _settled(docs: np.ndarray, keys: np.ndarray, checks: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_SEEN``: each hash of some documents, and the document's place among them.

    ``ALONE`` is the only one that has it, ``FIRST`` has the least id of several
    and ``LATER`` a greater one.
    """
    order = np.lexsort((docs, checks, keys))
    docs, keys, checks = docs[order], keys[order], checks[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(keys))
    later = docs > np.repeat(docs[starts], sizes)
    place = np.where(later, LATER, np.where(np.repeat(sizes, sizes) > 1, FIRST, ALONE)).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (place, checks, keys, docs)],
                                      ["place", "check", "key", "doc_id"])


def _seen(texts: DataFrame, pick: Callable[[dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``_SEEN`` of the hashes that ``pick`` takes from each text, beside those of all tasks.

    Adds ``first`` and ``last``, the least and the greatest id that has each
    hash; both hold for rows that aren't ``LATER``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                for row in batch.slice(start, 500).to_pylist():
                    keys, checks = pick(row)
                    keys, places = np.unique(keys, return_index=True)
                    held.append((np.full(len(keys), row["doc_id"] or 0, np.int64), keys, checks[places]))
                    total += len(keys)
                if total > HELD:
                    yield _settled(*map(np.concatenate, zip(*held, strict=True)))
                    held, total = [], 0
        if total:
            yield _settled(*map(np.concatenate, zip(*held, strict=True)))

    # Later documents have nothing to learn, so they are spread by their ids.
    same = Window.partitionBy(F.when(F.col("place") == LATER, F.col("doc_id")), "key", "check")
    return texts.mapInArrow(run, _SEEN).withColumns({
        "first": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)})


def drop_repeats(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every text without passages of earlier documents.

    Words are separated by ASCII white space.  A word goes when it lies in a
    run of ``length`` words that also begins somewhere in a document with a
    smaller id.  ``kept`` joins the other words by one blank.  Null and empty
    texts have no words; ids must be whole numbers.  Rows with a null id are
    left whole and take nothing from others; rows that share an id don't
    count as repeats of each other.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = texts.where("doc_id is not null")

    def anchors(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found = Repeats(row["text"], length).anchors
        return found, np.zeros(len(found), np.int64)

    seeds = _seen(named, anchors).where((F.col("place") != ALONE) | (F.col("first") < F.col("last"))).groupBy("doc_id").agg(
        F.collect_set("key").alias("seeds"))

    def extended(row: dict) -> tuple[np.ndarray, np.ndarray]:
        if not row["seeds"]:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        own = Repeats(row["text"], length)
        near = np.isin(own.anchors, np.array(row["seeds"], np.int64))
        return own.runs[near], own.checks[near]

    # A left join, like the last one below, so that both read one shuffle of the texts.
    runs = _seen(texts.join(seeds, "doc_id", "left"), extended)
    repeated = runs.where((F.col("place") == LATER) | (F.col("first") < F.col("doc_id"))).groupBy("doc_id").agg(
        F.collect_set("key").alias("repeated"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for row in batch.slice(start, 500).to_pylist():
                    if row["repeated"]:
                        own = Repeats(row["text"], length)
                        words, kept = own.words, own.without(np.array(row["repeated"], np.int64))
                    else:
                        words = kept = _words(row["text"])
                    rows.append({"doc_id": row["doc_id"], "n_words": len(words),
                                 "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept", pa.string())])
    return texts.join(repeated, "doc_id", "left").mapInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept string")
