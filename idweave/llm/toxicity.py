"""Toxic documents, told by a classifier over pieces of words.

Every piece of three to five bytes of a word has a small vector.  A word is
the average of its pieces' vectors, and a linear softmax turns that average
into the odds that the word comes from a toxic document.  Vectors and
softmax are trained together, so a misspelt or inflected word that was never
seen is judged by the pieces it shares with known ones.  A document is as
toxic as its worst word.  The more words a document has, the worse is the
worst of them by chance alone, so how bad it must be depends on their number;
this is fitted on documents that the vectors haven't seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.text import cut

BUCKETS = 1 << 16
WIDTH = 4
PIECES = (3, 4, 5)
ROUNDS = 60
# Words of fewer labelled texts than this don't take part in training.
RARE = 2
# Known words a task keeps before it starts anew.
CACHED_WORDS = 500_000
# The classifier is fitted on so many documents of each label, of so many characters at most.
TRAINING_ROWS = 2000
TRAINING_CHARS = 20_000

# ASCII capitals become small letters, other ASCII characters but letters become blanks.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32
                 for c in range(256))


def words_of(text: str | None) -> set[bytes]:
    return set((text or "").encode("utf-8", "replace").translate(_LETTERS).split())


def pieces_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word's index, bucket) of every piece of the words, marked at both ends."""
    marked = [b"<" + w + b">" for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64) + np.uint64(1)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    owner = np.repeat(np.arange(len(words)), sizes)
    end = np.repeat(np.cumsum(sizes), sizes)
    owners, buckets = [], []
    for n in PIECES:
        starts = len(data) - n + 1
        if starts <= 0:
            continue
        h = np.zeros(starts, np.uint64)
        for i in range(n):
            h = h * np.uint64(0x100000001B3) + data[i:i + starts]
        inside = np.arange(starts) + n <= end[:starts]
        h = (h[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        owners.append(owner[:starts][inside])
        buckets.append(h.astype(np.int64) % BUCKETS)
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class Model:
    """Log odds of each piece, and how a document's worst word becomes a probability."""

    pieces: np.ndarray
    bias: float
    scale: float
    length: float
    usual: float
    shift: float

    def word_odds(self, words: list[bytes]) -> np.ndarray:
        owner, bucket = pieces_of(words)
        total = np.bincount(owner, self.pieces[bucket], len(words))
        return total / np.maximum(np.bincount(owner, minlength=len(words)), 1) + self.bias

    def worst(self, texts: list[str | None], known: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray]:
        """The highest log odds of any word of each text, the bias for none, and its number of distinct words."""
        found = [words_of(t) for t in texts]
        new = list({w for words in found for w in words if w not in known})
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            known.update(zip(part, self.word_odds(part).tolist(), strict=True))
        worst = np.array([max(map(known.__getitem__, words), default=self.bias) for words in found])
        return worst, np.array([len(words) for words in found])

    def probability(self, worst: np.ndarray, words: np.ndarray | int = 0) -> np.ndarray:
        """Probability for a worst word among so many; without words, as for a text of usual length."""
        longer = np.where(np.equal(words, 0), 0, np.log(np.maximum(words, 1)) - self.usual)
        odds = self.scale * worst + self.length * longer + self.shift
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _fit_words(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Log odds of each piece and the bias, from the words of labelled texts."""
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        seen[int(label)].update(words_of(text))
    words = [w for w in seen[0].keys() | seen[1].keys() if seen[0][w] + seen[1][w] >= RARE]
    words.sort()
    if not words:
        return np.zeros(BUCKETS), 0.0
    share = [np.array([s[w] for w in words]) / max(1, n)
             for s, n in zip(seen, np.bincount(toxic, minlength=2), strict=True)]
    # A fraction of a text more on both sides keeps the odds of rare words finite.
    few = 0.3 / max(1, len(texts) // 2)
    target = (share[1] + few) / (share[0] + share[1] + 2 * few)
    weight = np.sqrt(np.array([seen[0][w] + seen[1][w] for w in words], float))
    weight /= weight.sum()
    owner, bucket = pieces_of(words)
    per_piece = 1 / np.bincount(owner, minlength=len(words))[owner]
    rng = np.random.default_rng(0)
    params = [rng.normal(0, 0.1, (BUCKETS, WIDTH)), rng.normal(0, 0.5, (WIDTH, 2)), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, ROUNDS + 1):
        vectors, out, bias = params
        mean = np.stack([np.bincount(owner, vectors[bucket, d] * per_piece, len(words))
                         for d in range(WIDTH)], 1)
        logits = mean @ out + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        error = (p - np.stack([1 - target, target], 1)) * weight[:, None]
        back = error @ out.T
        grads = [np.stack([np.bincount(bucket, back[owner, d] * per_piece, BUCKETS)
                           for d in range(WIDTH)], 1), mean.T @ error, error.sum(0)]
        for param, grad, (m, v) in zip(params, grads, moments, strict=True):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad ** 2 - v)
            param -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    vectors, out, bias = params
    return vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])


def _fit_threshold(worst: np.ndarray, words: np.ndarray, toxic: np.ndarray,
                   prior: float) -> tuple[float, float, float, float]:
    """Logistic regression of the label on the worst word and the number of words.

    It holds for texts of which ``prior`` are toxic.  The third value is the
    usual logarithm of the number of words.
    """
    if len(set(toxic.tolist())) < 2:
        return 0.0, 0.0, 0.0, float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))
    weight = np.where(toxic == 1, prior / toxic.mean(), (1 - prior) / (1 - toxic.mean()))
    size = np.log(np.maximum(words, 1))
    usual = float(size.mean())
    x = np.stack([worst, size - usual, np.ones_like(worst)], 1)
    theta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        grad = x.T @ (weight * (p - toxic)) + 0.01 * theta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        theta -= np.linalg.solve(curve, grad)
    return float(theta[0]), float(theta[1]), usual, float(theta[2])


def fit(texts: list[str], toxic: list[int], prior: float) -> Model:
    """Train on labelled texts; every fourth is kept for the threshold."""
    labels = np.array(toxic, int)
    held = np.arange(len(texts)) % 4 == 3
    pieces, bias = _fit_words([t for t, h in zip(texts, held, strict=True) if not h], labels[~held])
    model = Model(pieces, bias, 0.0, 0.0, 0.0, 0.0)
    worst, words = model.worst([t for t, h in zip(texts, held, strict=True) if h], {})
    model.scale, model.length, model.usual, model.shift = _fit_threshold(worst, words, labels[held], prior)
    return model


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
          max_rows: int = TRAINING_ROWS, max_chars: int = TRAINING_CHARS,
          labels: DataFrame | None = None, id_col: str = "doc_id") -> Model:
    """Fit the classifier on up to ``max_rows`` distinct texts of each label.

    Labels in a table of their own are given as ``labels`` and belong to the
    texts of the same ``id_col``; only hashes of the texts are joined to them.
    The texts are those with the least hashes, so the choice is the same in
    every run.  Copies of a text count once, as toxic if any of them is, but
    all rows count for the share of toxic ones.  Rows with a null text or
    label, or with a text of over ``max_chars`` characters, take no part in
    training.  Without rows of both labels every text gets the share of toxic
    rows as its score.
    """
    texts = labelled.where(F.char_length(text_col) <= max_chars).withColumn(
        "at", F.xxhash64(text_col, F.lit("order")))
    rows = texts if labels is None else texts.select(id_col, "at").join(labels, id_col)
    rows = rows.select("at", F.col(label_col).cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    distinct = cut(rows.groupBy("at").agg(F.max("toxic").alias("label"), F.sum("toxic").alias("toxic"),
                                          F.count(F.lit(1)).alias("n")))
    toxic, n = distinct.agg(F.sum("toxic"), F.sum("n")).first()
    least = [tuple(r) for label in (0, 1) for r in distinct.where(F.col("label") == label)
             .orderBy("at").limit(max_rows).select("at", "label").collect()]
    chosen = F.broadcast(labelled.sparkSession.createDataFrame(least, "at long, label int"))
    picked = sorted(tuple(r) for r in texts.select("at", text_col).join(chosen, "at").distinct().collect())
    return fit([t for _, t, _ in picked], [y for _, _, y in picked], (toxic or 0) / max(1, n or 0))


def toxicity(text: Column, model: Model) -> Column:
    """Probability, 0 to 1, that each text is toxic.

    Whole texts count.  Null texts and texts without letters have no worst
    word and get the model's score for an ordinary one.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, float] = {}
        for texts in batches:
            parts = []
            for i in range(0, len(texts), 200):
                if len(known) > CACHED_WORDS:
                    known.clear()
                parts.append(model.probability(*model.worst(texts.iloc[i:i + 200].tolist(), known)))
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")
    return score(text)
