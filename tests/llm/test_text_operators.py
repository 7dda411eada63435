"""The text operators against plain Python versions, on small invented rows.

All texts, toxic words and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import string

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from idweave.llm import (
    bpe,
    chat,
    decontamination,
    fingerprints,
    licenses,
    queries,
    secrets,
    sharding,
    simhash,
    substrings,
    toxicity,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PASSAGE = " ".join(f"shared{i}" for i in range(30))
SCHEMA = "doc_id long, text string, words string, text_hash string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def rows():
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "straße", "中文"]
    texts = [" ".join(rng.choice(vocabulary, n)) for n in (0, 1, 2, 3, 12, 13, 14, 200, 900)]
    long = texts[-1]
    texts += [None, "", "  \n\t ", long, long + " end", "x. " + PASSAGE + " y", PASSAGE.upper(), PASSAGE,
              "a a a " * 40, "Released under the MIT License. MIT license mit\nlicense!", PASSAGE + " " + long,
              "The GNU General Public License and General public", "mit", "same text", "same text", "x" * 50_000]
    out = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return [*out, out[7], (None, "no id", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_benchmark_runs_are_found_exactly(spark, docs, empty):
    items = [(1, PASSAGE), (2, "a a a a a a a a a a a a a a"), (3, "mit license"), (4, None), (5, ""), (None, "w1 w2")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = by_id(decontamination.contamination(docs, benchmark))
    runs = {}
    for item, text in items:
        words = words_of(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            runs.setdefault(tuple(words[i:i + size]), set()).add(item)
    for doc_id, text, *_ in rows():
        words, hit, found = words_of(text), set(), set()
        for size in {len(r) for r in runs}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in runs:
                    hit |= set(range(i, i + size))
                    found |= runs[tuple(words[i:i + size])]
        row = got[doc_id]
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit))
        assert row["items"] == sorted(str(i) for i in found if i is not None)
        assert row["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert not decontamination.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count()


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, empty):
    got = by_id(simhash.near_duplicate_groups(docs))
    prints = {i: plain_simhash(t) for i, t, *_ in rows()}
    assert {i: r["fingerprint"] & (1 << 64) - 1 for i, r in got.items()} == prints
    assert got[8]["component_id"] == got[12]["component_id"] == 8
    assert got[0]["component_id"] == got[9]["component_id"] == got[10]["component_id"] == 0
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("paired_up_to", [128, 2])
def test_fingerprint_links_connect_what_is_close(spark, monkeypatch, paired_up_to):
    monkeypatch.setattr(simhash, "PAIRED_UP_TO", paired_up_to)
    rng = np.random.default_rng(1)
    values = {0, -1}
    for centre in rng.integers(-2**63, 2**63 - 1, 6).tolist():
        for _ in range(12):
            flipped = centre
            for bit in rng.integers(0, 63, rng.integers(0, 4)).tolist():
                flipped ^= 1 << bit
            values.add(flipped)
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()

    def groups(pairs):
        root = {v: v for v in values}

        def top(v):
            while root[v] != v:
                v = root[v]
            return v
        for a, b in pairs:
            root[top(a)] = top(b)
        return {frozenset(v for v in values if top(v) == t) for t in map(top, values)}

    def distance(a, b):
        return ((a ^ b) & (1 << 64) - 1).bit_count()

    assert all(distance(r["src"], r["dst"]) <= 2 for r in found)
    assert groups((r["src"], r["dst"]) for r in found) == groups(
        (a, b) for a in values for b in values if distance(a, b) <= 2)


def test_licence_phrases_and_edited_notices(spark, docs, empty):
    got = by_id(licenses.scan_licenses(docs))
    phrases = {tuple(t.words.split()): t.label for t in licenses.PHRASES}
    for doc_id, text, *_ in rows():
        words = words_of(text)
        places = sorted((i, label) for p, label in phrases.items() for i in range(len(words))
                        if tuple(words[i:i + len(p)]) == p)
        assert sorted((m["start"], m["label"]) for m in got[doc_id]["matches"] if m["phrase"]) == places
    notice = "Redistribution and use in source and also binary forms, with or without modification, " \
             "are permitted provided that following conditions are met"
    edited = spark.createDataFrame([(1, notice)], "doc_id int, text string")
    assert [m["label"] for m in licenses.scan_licenses(edited).first()["matches"]] == ["bsd-text"]
    assert licenses.scan_licenses(empty).count() == 0


def test_fingerprints_add_up(spark, docs):
    texts = spark.createDataFrame([(1, "one\ntwo\nthree"), (2, "three\none\ntwo"), (3, "one\ntwo"), (4, "three"),
                                   (5, None), (6, "")], "doc_id int, text string")
    own = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(texts, ["doc_id"]).collect()}
    assert own[1] == own[2] != own[3] and own[5] == own[6]
    pair = spark.createDataFrame([(own[1], own[3], own[4])], "a array<long>, b array<long>, c array<long>")
    row = pair.select(fingerprints.added(F.col("b"), F.col("c")), fingerprints.removed(F.col("a"), F.col("c")),
                      fingerprints.likeness(F.col("a"), F.col("a"))).first()
    assert list(row) == [own[1], own[3], 1.0]
    assert fingerprints.fingerprints(docs, ["doc_id"]).count() == len(rows())


def test_fingerprints_equal_sums_of_hashes(spark, docs):
    def print_of(text):
        numbers = [0] * (fingerprints.IDENTITY + 1 + fingerprints.BITS)
        for paragraph in text.split("\n"):
            for i in range(fingerprints.IDENTITY // 2):
                seed = xxhash.xxh64_intdigest(i.to_bytes(4, "little"), seed=42)
                h = xxhash.xxh64_intdigest(paragraph.encode(), seed=seed)
                numbers[2 * i] += h & (1 << 32) - 1
                numbers[2 * i + 1] += h >> 32
            pieces, piece = [], ""
            for at, letter in enumerate(paragraph):
                piece += letter
                ends = letter in "abcdefgh" and paragraph[at + 1:at + 2] == " " or letter in "\u3001\u3002\uff0c"
                if ends or len(piece) == 96 or at + 1 == len(paragraph):
                    pieces.append(piece)
                    piece = ""
            for piece in pieces:
                h = xxhash.xxh64_intdigest(piece.encode(), seed=42)
                numbers[fingerprints.IDENTITY] += 1
                for bit in range(64):
                    numbers[fingerprints.IDENTITY + 1 + bit] += h >> bit & 1
        return [n % (1 << 32) for n in numbers]

    texts = [t or "" for _, t, *_ in rows()] + ["a b\n\n b", "x" * 300 + " a \u4e2d\u6587\u3002\u4e2d", "end a \r"]
    frame = spark.createDataFrame([*enumerate(texts)], "nth int, text string")
    got = {r["nth"]: r["fingerprint"] for r in fingerprints.fingerprints(frame, ["nth"]).collect()}
    assert [got[i] for i in range(len(texts))] == [print_of(t) for t in texts]


def test_insertions_leave_fingerprints_alike(spark):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abdefghilmnorstu"), 5)) for _ in range(2000)]
    text, stranger = (" ".join(rng.choice(words, 400)) for _ in range(2))
    inserted = text[:1000] + "x" + text[1000:]
    texts = [text, "new " + text, inserted, stranger]
    frame = spark.createDataFrame([*enumerate(texts)], "nth int, text string")
    prints = fingerprints.fingerprints(frame, ["nth"])
    own = prints.where("nth = 0").select(F.col("fingerprint").alias("own"))
    near = {r["nth"]: r["near"] for r in prints.join(F.broadcast(own)).select(
        "nth", fingerprints.likeness(F.col("own"), F.col("fingerprint")).alias("near")).collect()}
    assert near[0] == 1.0 and near[1] > 0.9 and near[2] > 0.9 and near[3] < 0.6


def test_secrets_and_their_redaction(spark, empty):
    texts = ["é password = 'abcdefgh12' x", "token=secret: abcdefghij", "TOKEN: short", None, "",
             "AKIA" + "B" * 12 + " AKIASHORT", "0123456789abcdef" * 3, "api_key=" + "a1" * 20,
             "-----BEGIN RSA PRIVATE KEY-----"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id int, text string")
    found = secrets.find_secrets(docs)
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found.collect()}
    assert found.count() == len(texts) + 1
    assert got == {0: [("assign", 2, 24)], 1: [], 2: [], 3: [], 4: [], 5: [("access", 0, 16)], 6: [("hex", 0, 48)],
                   7: [("assign", 0, 48), ("hex", 8, 48)], 8: [("private_key", 0, 31)]}
    clean = dict(found.select("doc_id", secrets.redact(F.col("text"), F.col("secrets"))).collect())
    assert clean[0] == "é [secret]' x" and clean[7] == "[secret]" and clean[3] is None and clean[2] == texts[2]
    assert secrets.find_secrets(empty).count() == 0


def test_many_secrets_in_one_text(spark):
    # Invented credentials, more than are handled at a time, some inside others.
    text = " é ".join(f"{i} token={'0123456789abcdef' * 2}{i % 7}.x" if i % 3 else f"AKIA{'B' * 12} {i}"
                      for i in range(900))
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string"))
    row = found.select("secrets", secrets.redact(F.col("text"), F.col("secrets")).alias("clean")).first()
    want = [(m.start(), m.end(), kind) for kind, pattern in (
        ("assign", r"token=[0-9a-f.x]+"), ("access", "AKIAB+"), ("hex", "[0-9a-f]{32,}")) for m in re.finditer(pattern, text)]
    assert [(s["start"], s["end"], s["kind"]) for s in row["secrets"]] == sorted(want)
    assert row["clean"] == re.sub(r"token=[0-9a-f.x]+|AKIAB+", "[secret]", text)


def test_token_ids_equal_those_of_merging(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path),
                                  special_tokens={})
    encoder = bpe.text_encoder(path)
    rng = np.random.default_rng(2)
    letters = list("ab  \n\t\x1c\x85\xa0'sdtlvemr01²éßЖ中.,!-_") + ["\U0001F600"]
    for _ in range(5000):
        text = "".join(rng.choice(letters, rng.integers(0, 14)))
        assert encoder.encode(text) == reference.encode_ordinary(text)
    ids = docs.select("doc_id", "text", bpe.encode(F.col("text"), path).alias("ids"))
    for row in ids.withColumn("back", bpe.decode(F.col("ids"), path)).collect():
        assert row["ids"] == reference.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_later_documents_lose_repeated_passages(docs, empty):
    got = by_id(substrings.drop_repeats(docs))
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows()]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - 12 if doc_id is not None else 0):
            run = tuple(words[i:i + 13])
            first[run] = min(first.get(run, doc_id), doc_id)
    for doc_id, words in texts:
        gone = {j for i in range(len(words) - 12) if doc_id is not None and first[tuple(words[i:i + 13])] < doc_id
                for j in range(i, i + 13)}
        assert got[doc_id]["kept"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"]) == (len(words), len(gone))
    assert substrings.drop_repeats(empty).count() == 0


def test_shards_are_even_and_copies_stay_together(spark, docs, empty):
    rows_ = [(i, f"copy {i // 5}" if i < 300 else f"alone {i}") for i in range(1000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows_, "doc_id long, text string"), 7).collect()
    slots, groups = {}, {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
        groups.setdefault(dict(rows_)[r["doc_id"]], set()).add(r["shard"])
    assert sorted(map(len, slots.values())) == [142] + [143] * 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(g) == 1 for t, g in groups.items() if t.startswith("copy")) >= 55
    one_text = spark.createDataFrame([(i, "same") for i in range(100)], "doc_id long, text string")
    assert {r["count"] for r in sharding.assign_shards(one_text, 4).groupBy("shard").count().collect()} == {25}
    assert sharding.assign_shards(docs, 3).count() == len(rows())
    assert sharding.assign_shards(empty, 3).count() == 0


@pytest.mark.parametrize(("copied", "size"), [(6000, 2), (5400, 20), (6000, 20)])
def test_copies_stay_together_where_nearly_all_rows_have_some(spark, copied, size):
    text = F.when(F.col("id") < copied, F.floor(F.col("id") / size)).otherwise(-F.col("id")).cast("string")
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    placed = sharding.assign_shards(docs, 24).cache()
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} == {250}
    assert placed.select("shard", "slot").distinct().count() == 6000
    parted = placed.join(docs, "doc_id").groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1")
    assert parted.count() <= 24


def test_chat_repair_is_cheapest_and_legal(spark):
    def cheapest(roles, state=""):
        if not roles:
            return 0
        return min(cost + cheapest(roles[1:], new) for cost, _, _, new in chat._STEPS[state, roles[0]])

    cost = {"keep": 0, "merge": chat.MERGE, "relabel": chat.RELABEL, "insert": chat.INSERT}
    rng = np.random.default_rng(3)
    talks = {i: rng.choice(["system", "user", "assistant", ""], rng.integers(1, 9)).tolist() for i in range(60)}
    talks[60] = ["user", "user", "assistant"] * 150
    turns = spark.createDataFrame([(i, n, r.upper() or None, None if n == 2 else f"t{n}") for i, talk in talks.items()
                                   for n, r in enumerate(talk)], "conv_id int, turn int, role string, text string")
    got = {}
    for r in chat.format_chats(turns).orderBy("conv_id", "turn").collect():
        got.setdefault(r["conv_id"], []).append(r)
    assert {i: len(t) for i, t in talks.items()} == {i: len(t) for i, t in got.items()}
    for i, talk in talks.items():
        if i < 60:
            assert sum(cost[r["action"]] for r in got[i]) == cheapest(talk)
        said = re.findall(r"<\|(\w+)\|>", "".join(r["rendered"] for r in got[i]))
        assert all(b in chat.FOLLOWS[a] for a, b in zip(["", *said], said, strict=False))
    assert [r["action"] for r in got[60]] == ["keep", "merge", "keep"] * 150
    apart = spark.createDataFrame([("", 0, "user", "a"), (None, 0, "user", "b")],
                                  "conv_id string, turn int, role string, text string")
    assert {r["action"] for r in chat.format_chats(apart).collect()} == {"keep"}
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_toxicity_of_unseen_spellings(spark, docs, empty):
    rng = np.random.default_rng(4)
    plain = [f"{a}{b}" for a in ("tal", "men", "ro", "si", "ve") for b in ("ka", "lo", "mi", "nu", "pe")]
    bad = ["grumblork", "snazzwit"]

    def text(toxic):
        words = rng.choice(plain, 40).tolist()
        return " ".join([*words, rng.choice(bad) + rng.choice(["", "s", "ish"])] if toxic else words)

    data = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.train(spark.createDataFrame([*data, (None, 1), ("x", None)], "text string, toxic int"))
    tests = spark.createDataFrame([(1, "talka menlo grumblorky"), (2, "talka menlo rosi"), (3, None), (4, "")],
                                  "doc_id int, text string")
    score = dict(tests.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect())
    assert score[1] >= 0.5 > max(score[2], score[3], score[4])
    assert docs.where(toxicity.toxicity(F.col("text"), model).between(0, 1)).count() == len(rows())
    assert toxicity.train(empty.select("text", F.lit(1).alias("toxic"))).probability(np.zeros(1))[0] < 0.5


def test_copies_leave_room_for_other_training_texts(spark, monkeypatch):
    texts = [(f"text {i}", i % 2) for i in range(40)]
    copies = [(t, y) for t, y in texts for _ in range(50 if t in ("text 6", "text 7", "text 8", "text 9") else 1)]
    fitted = []
    monkeypatch.setattr(toxicity, "fit", lambda *given: fitted.append(given))
    toxicity.train(spark.createDataFrame([*copies, ("text 6", 1)], "text string, toxic int"), max_rows=30)
    (got, labels, prior), = fitted
    assert dict(zip(got, labels, strict=True)) == dict(texts) | {"text 6": 1} and len(got) == 40
    assert prior == (sum(y for _, y in copies) + 1) / (len(copies) + 1)


def test_long_clean_texts_score_like_short_ones():
    rng = np.random.default_rng(6)
    words, toxic = rng.integers(5, 3000, 2000), np.arange(2000) % 2
    worst = np.array([rng.normal(size=n).max() for n in words]) + 2 * toxic
    model = toxicity.Model(np.zeros(toxicity.BUCKETS), 0.0, *toxicity._fit_threshold(worst, words, toxic, 0.5))
    new = [np.mean([model.probability(rng.normal(size=n).max(), n) for _ in range(500)]) for n in (50, 5000)]
    assert new[1] < 1.5 * new[0]


def test_large_ids_beside_a_null_id(spark):
    big = 2**53 + 1
    rows = [(big, PASSAGE), (None, PASSAGE), (big + 1, "x " + PASSAGE), (big + 2, PASSAGE)]
    got = substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {big: 0, None: 0, big + 1: 30, big + 2: 30}


@pytest.mark.parametrize("held", [1, 10**6])
def test_a_passage_of_many_documents(spark, monkeypatch, held):
    monkeypatch.setattr(substrings, "HELD", held)
    rows = [(i, f"own{i} {PASSAGE} end{i}") for i in range(300)]
    got = substrings.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {0: rows[0][1]} | {i: f"own{i} end{i}" for i in range(1, 300)}


def test_token_query_gives_the_digests_of_merging(spark, tmp_path):
    texts = [(1, "Two words.  \n\tÉtude 中文 x1"), (2, None), (3, ""), (4, "word " * 300)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path),
                                  special_tokens={})
    want = set()
    for doc_id, text in texts:
        ids = reference.encode_ordinary(text or "")
        want.add((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                  hashlib.sha256((text or "").encode()).hexdigest()))
    assert set(map(tuple, queries.byte_bpe(spark, str(tmp_path)).collect())) == want
