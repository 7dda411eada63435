"""Licence notices in texts, found by voting on diagonals.

Documents and licence templates are cut into pairs of neighbouring words.
A pair at word ``p`` of a document and at word ``t`` of a template votes for
the diagonal ``p - t``, the place where the template would begin.  A phrase
stands where its diagonal has all votes.  Longer notices may have words
added or left out, which moves the rest to a diagonal close by, so their
neighbouring diagonals are merged before the votes are counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.text import cut, letter_words, same_text, texts_of

# Diagonals of one notice that are at most so many words apart are merged.
SLACK = 3


@dataclass(frozen=True)
class Template:
    """Words of a licence, two at least; a phrase counts only word for word."""

    label: str
    words: str
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)
NOTICES = (
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy "
             "of this software and associated documentation files"),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification "
             "are permitted provided that the following conditions are met"),
    Template("apache-text", "you may not use this file except in compliance with the license you may "
             "obtain a copy of the license at"),
    Template("gpl-text", "this program is free software you can redistribute it and or modify it under "
             "the terms of the gnu general public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by", "licensed under a creative commons attribution"),
)


def _votes(documents: DataFrame, templates: tuple[Template, ...], id_col: str,
           text_col: str) -> DataFrame:
    """(doc_id, text_hash, n_words, place, template, at): word pairs that a template has too.

    Every text has one row more, with a null template unless its first pair votes.
    """
    pairs = [(n, at, a, b) for n, t in enumerate(templates)
             for at, (a, b) in enumerate(zip(t.words.split(), t.words.split()[1:], strict=False))]
    wanted = documents.sparkSession.createDataFrame(pairs, "template int, at int, a string, b string")
    wanted = wanted.withColumn("gram", F.xxhash64("a", "b"))
    n = F.size("all")
    found = (texts_of(documents, id_col, text_col)
             .select("doc_id", "text_hash", letter_words(F.col("text")).alias("all"))
             .select("doc_id", "text_hash", n.cast("long").alias("n_words"), F.posexplode_outer(
                 F.when(n > 1, F.arrays_zip(F.slice("all", F.lit(1), n - 1).alias("a"),
                                            F.slice("all", F.lit(2), n - 1).alias("b"))))
                     .alias("place", "pair"))
             .select("doc_id", "text_hash", "n_words", "place", F.col("pair.a").alias("a"),
                     F.col("pair.b").alias("b"), F.xxhash64("pair.a", "pair.b").alias("gram")))
    joined = found.join(F.broadcast(wanted), ["gram", "a", "b"], "left")  # a hundred rows
    return joined.where("template is not null or place is null or place = 0").select(
        "doc_id", "text_hash", "n_words", "place", "template", "at")


def scan_licenses(documents: DataFrame, phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES, min_share: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, matches): licence phrases and notices of every document.

    ``matches`` holds structs (start, label, phrase, share), sorted by start in
    words from 0.  A notice counts with at least ``min_share`` of its word
    pairs.  Null and empty texts have no words.  An id with several different
    texts has a row for each; exact repeats of a row give one.
    """
    templates = phrases + notices
    votes = cut(_votes(documents, templates, id_col, text_col).distinct())
    about = F.broadcast(documents.sparkSession.createDataFrame(
        [(n, t.label, t.phrase, len(t.words.split()) - 1) for n, t in enumerate(templates)],
        "template int, label string, phrase boolean, pairs int"))
    row = ["doc_id", "text_hash"]
    own = (votes.where("template is not null").join(about, "template")
           .withColumn("diagonal", F.col("place") - F.col("at")))
    key = [*row, "template", "label", "phrase", "pairs"]
    order = Window.partitionBy(*row, "template").orderBy("diagonal", "at")
    apart = F.col("diagonal") - F.lag("diagonal").over(order)
    begins = F.coalesce(apart > F.when(F.col("phrase"), 0).otherwise(SLACK), F.lit(True)).cast("int")
    merged = own.withColumn("begins", begins).withColumn("nth", F.sum("begins").over(order))
    spans = (merged.groupBy(*key, "nth")
             .agg(F.min("diagonal").alias("first"), F.min("place").alias("place"),
                  (F.count_distinct("at") / F.col("pairs")).alias("share"))
             .where((F.col("share") >= min_share) & (~F.col("phrase") | (F.col("share") == 1))))
    start = F.greatest("first", F.lit(0))
    matches = spans.groupBy(*row).agg(F.array_sort(F.collect_list(
        F.struct(start.alias("start"), "label", "phrase", "share"))).alias("matches"))
    texts = votes.select(*row, "n_words").distinct()
    none = F.array().cast(matches.schema["matches"].dataType)
    return texts.join(matches, same_text(texts, matches), "left").select(
        texts["doc_id"], "n_words", F.coalesce("matches", none).alias("matches"))
