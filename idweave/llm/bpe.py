"""Byte-level BPE encoding and decoding in linear time.

Merging byte pairs in rank order always ends in a sequence whose neighbours
would also stay apart if they were merged on their own, and only one split
of a text has this property.  So instead of merging, the encoder takes the
longest token at each place.  Where one can't follow its neighbour, it finds
the last token of each beginning of the piece, the longest that can follow
the token before it, and steps back from the end.  An Aho-Corasick automaton finds all tokens in a
piece at once; it works on text, so bytes are mapped to the 256 characters
of Latin-1.  Whether two tokens may be neighbours is worked out by merging
the two alone, and remembered.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the texts of this vocabulary are split before encoding.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Words, and pairs of tokens, whose result a task remembers before it starts anew; longer
# words are not remembered, so what it holds has a bound in bytes.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBPE:
    """Encoder and decoder for one vocabulary.

    The vocabulary must hold all single bytes; the ids are the ranks.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self._pairs: dict[tuple[int, int], bool] = {}

    def _merge(self, data: bytes) -> list[int]:
        """Encode a few bytes by merging the pair of least rank until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _may_follow(self, left: int, right: int) -> bool:
        if len(self._pairs) > REMEMBERED:
            self._pairs.clear()
        fits = self._merge(self.tokens[left] + self.tokens[right]) == [left, right]
        self._pairs[left, right] = fits
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        latin = piece.decode("latin-1")
        # Most pieces are a row of longest tokens, each of which can follow the one before.
        pairs = self._pairs
        out, before = [], None
        for _, (rank, _) in self.automaton.iter_long(latin):
            if before is not None:
                fits = pairs.get((before, rank))
                if not fits and (fits is False or not self._may_follow(before, rank)):
                    break
            out.append(rank)
            before = rank
        else:
            return out
        # The last token of each beginning of the piece. The automaton reports the tokens
        # that end at a place one after another, the longest first.
        last = [-1] * (len(piece) + 1)
        for end, (rank, size) in self.automaton.iter(latin):
            end += 1
            if last[end] < 0:
                if size == end:
                    last[end] = rank
                else:
                    before = last[end - size]
                    fits = pairs.get((before, rank))
                    if fits or fits is None and self._may_follow(before, rank):
                        last[end] = rank
        out = []
        end = len(piece)
        while end:
            out.append(last[end])
            end -= len(self.tokens[last[end]])
        return out[::-1]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Words(dict):
    """Packed ids of each word met so far, with the given text before it."""

    def __init__(self, bpe: ByteBPE, before: str) -> None:
        super().__init__()
        self.bpe, self.before = bpe, before

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        text = self.before + word
        # A plain ASCII word is one piece, and so is a mark after it.
        if word.isascii() and word.isalpha():
            pieces = (text,)
        elif word[:-1].isascii() and word[:-1].isalpha() and word[-1] in ".,":
            pieces = (text[:-1], word[-1])
        else:
            pieces = self.bpe.split(text)
        ids = array("i")
        for piece in pieces:
            ids.extend(self.bpe.encode_piece(piece.encode("utf-8", "replace")))
        packed = ids.tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = packed
        return packed


class TextEncoder:
    """Encodes whole texts, word by word.

    A blank after a character that isn't blank always begins a new match of
    the split pattern, so texts are cut there and repeated words looked up.
    Only a blank inside or at the end of a longer run of white space may
    belong to the match before it; texts with such runs aren't cut.
    """

    def __init__(self, bpe: ByteBPE) -> None:
        self.bpe = bpe
        self.first, self.later = Words(bpe, ""), Words(bpe, " ")
        self.has_runs = regex.compile(r"\s (?:\s|$)").search

    def packed(self, text: str | None) -> bytes:
        """The ids as 32-bit integers; none for a null text."""
        if not text:
            return b""
        if self.has_runs(text):
            return b"".join(self.first[piece] for piece in self.bpe.split(text))
        head, *rest = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, rest))

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()


@cache
def text_encoder(path: str, pattern: str = SPLIT_PATTERN) -> TextEncoder:
    """The encoder of a rank file, built once in each Python process."""
    return TextEncoder(ByteBPE(read_ranks(path), pattern))


def _lists(packed: list[bytes]) -> pa.Array:
    """Each text's 32-bit integers as a list."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids, ``array<int>``, of each whole text; empty for null and empty texts.

    Each match of ``SPLIT_PATTERN`` is encoded by itself and no special
    tokens are known.  ``ranks_path`` must be readable in every Python process.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _lists([text_encoder(ranks_path).packed(t.as_py()) for t in texts])
    return ids(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for; null for null."""
    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        bpe = text_encoder(ranks_path).bpe
        return pa.array([None if x is None else bpe.decode(x) for x in lists.to_pylist()], pa.binary())
    return data(ids)


def round_trip(text: Column, ranks_path: str) -> Column:
    """Struct of ``ids``, as :func:`encode` gives, and ``decoded``, the bytes that they stand for.

    Spark would work out ``encode`` once more for a ``decode`` of its result.
    """
    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(ranks_path)
        packed = [encoder.packed(t.as_py()) for t in texts]
        decoded = [encoder.bpe.decode(np.frombuffer(p, np.int32).tolist()) for p in packed]
        return pa.StructArray.from_arrays([_lists(packed), pa.array(decoded, pa.binary())], ["ids", "decoded"])
    return both(text)
