"""The Merkle manifest against a plain loop over all levels."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from idweave.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root, and each leaf's siblings from the bottom up."""
    proofs = [[] for _ in leaves]
    level, places = list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(places):
            sibling = at ^ 1
            proofs[leaf].append(level[sibling] if sibling < len(level) else "")
            places[leaf] = at // 2
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], proofs


def framed(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_roots_and_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {"en": 37, "fr": 1, None: 8, "": 2, "éo": 5}
    rows = [(i * 7 % 53, lang, f"text {lang} {i}" if i else None, "clash")
            for lang, n in sizes.items() for i in range(n)]
    rows += [rows[3], (None, "en", "no id", None)]
    df = spark.createDataFrame(rows, "n int, lang string, text string, tree string").repartition(4)
    hashed = df.withColumn("leaf", manifest.row_digest(F.col("n"), F.col("lang"), F.col("text")))
    got = manifest.merkle_proofs(hashed, "leaf", "lang", ["n"]).select(
        "n", "lang", "leaf", "merkle.*", manifest.proof_text(F.col("merkle.proof")).alias("siblings"),
        manifest.folded_root(F.col("leaf"), F.col("merkle.proof")).alias("folded"),
        manifest.folded_root(manifest.digest(F.lit("other")), F.col("merkle.proof")).alias("changed")).collect()
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {x: sorted((r[0] is not None, r[0] or 0, framed(*r[:3])) for r in rows if r[1] == x) for x in langs}
    trees = {x: tree([h for *_, h in leaves[x]]) for x in langs}
    root, above = tree([trees[x][0] for x in langs])
    want = sorted((leaf, trees[x][0], "".join(trees[x][1][i]) + "".join(above[j]))
                  for j, x in enumerate(langs) for i, (*_, leaf) in enumerate(leaves[x]))
    assert sorted((r["leaf"], r["subroot"], r["siblings"]) for r in got) == want
    assert all(r["root"] == r["folded"] == root != r["changed"] for r in got)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([("a", None)], "leaf string, lang string")
    (row,) = manifest.merkle_proofs(one, "leaf", "lang", []).collect()
    assert row["merkle"]["root"] == row["merkle"]["subroot"] == "a" and row["merkle"]["proof"] == []
    assert manifest.merkle_proofs(one.limit(0), "leaf", "lang", []).count() == 0
