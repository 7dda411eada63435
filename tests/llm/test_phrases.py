"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pytest

from idweave.llm import phrases

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows, least, top, longest=4):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        best = []
        for p, a in often.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], start=1)]
    return sorted(out)


def texts():
    rng = np.random.default_rng(8)
    vocabulary = [*"abcdefgh", "É", "ß", "x y", "\x1f", "A", "B", "."]
    rows = [(lang, " ".join(rng.choice(vocabulary, rng.integers(0, 60)))) for lang in ("en", "fr", None) * 60]
    rows += [("en", "New York City, new\tyork city\rNEW  YORK")] * 20 + [("und", "a b c d"), ("fr", None), ("fr", "")]
    return [*rows, ("de", "z " * 3000), ("", "w" * 5000 + " w.w w")]


@pytest.mark.parametrize("small", [False, True])
def test_phrases(spark, monkeypatch, small):
    if small:  # so that tasks write many filters, of many runs, and let rare phrases pass
        for name, value in {"COUNTED": 100, "RUN": 500, "KNOWN_BITS": 7}.items():
            monkeypatch.setattr(phrases, name, value)
    df = spark.createDataFrame([(*r, 1, 2) for r in texts()], "lang string, text string, n int, ids int").repartition(3)
    got = phrases.collocations(df, least=6, top=40)
    assert sorted(map(tuple, got.collect())) == expected(texts(), 6, 40)


def test_permutation_loses_nothing():
    ids = [np.random.default_rng(i).integers(0, 1 << 63, 1000).astype(np.uint64) for i in range(4)]
    for size in range(1, 5):
        back = phrases.restored(phrases.permuted(ids[:size]))
        assert all((a == b).all() for a, b in zip(back, ids, strict=False))


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0
