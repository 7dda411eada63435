"""Benchmark passages in training documents, found by winnowing.

Every run of ``window`` words is represented by the least hash among its
``gram``-word runs.  A passage shared by a benchmark item and a document
contains the same runs in both, so it has the same representative: joining
on representatives misses no shared run, and comparing the words themselves
leaves no false one.

Representatives are only worked out near possible matches.  A run of
``window`` words contains one ``gram`` that starts at a multiple of
``window - gram + 1``, so a document's grams at these places are looked up
first among all grams of the benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.llm.text import cut, letter_words, same_text, texts_of
from idweave.operators.joins import broadcast_if_small

WINDOW_WORDS = 13
GRAM_WORDS = 5


def _grams(words: Column, length: int, step: int = 1) -> Column:
    """Hashes of the runs of ``length`` words that start at every ``step``-th word."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1, F.lit(step))
    return F.when(F.size(words) >= length,
                  F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length))))


def _runs(words: Column, length: Column | int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.transform(starts, lambda i: F.slice(words, i, length))


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """(item_id, size, words): each item's runs of ``window`` words, or all words of a shorter one."""
    items = benchmark.select(F.col(id_col).alias("item_id"),
                             letter_words(F.coalesce(F.col(text_col), F.lit(""))).alias("all"))
    items = items.where(F.size("all") > 0).withColumn("size", F.least(F.lit(window), F.size("all")))
    return items.select("item_id", "size", F.explode_outer(_runs(F.col("all"), F.col("size")))
                        .alias("words")).distinct()


def _places(texts: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """Places of each text with a gram of ``runs``, and one row more for every text.

    (doc_id, text_hash, n_words, first, around): the words of all runs of
    ``size`` words over the place, and where they begin; null without a match.
    """
    gram = min(GRAM_WORDS, size)
    step = size - gram + 1
    known = runs.select(F.explode_outer(_grams(F.col("words"), gram)).alias("gram")).distinct()
    looked_up = texts.select("*", F.posexplode_outer(_grams(F.col("all"), gram, step))
                             .alias("nth", "gram"))
    joined = looked_up.join(broadcast_if_small(known.withColumn("known", F.lit(True))), "gram", "left")
    at = F.col("nth") * step
    first = F.greatest(at - step + 1, F.lit(0))
    return (joined.where("known or nth is null or nth = 0")
            .select("doc_id", "text_hash", F.size("all").cast("long").alias("n_words"),
                    F.when(F.col("known"), first).alias("first"),
                    F.when(F.col("known"), F.slice("all", first + 1, at - first + size)).alias("around")))


def _shared_runs(places: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_hash, start, size, words): the runs around ``places`` that are in ``runs``."""
    def representative(words: Column) -> Column:
        return F.array_min(_grams(words, min(GRAM_WORDS, size)))

    near = (places.where(F.size("around") >= size)
            .select("doc_id", "text_hash", "first", F.posexplode_outer(_runs(F.col("around"), size))
                    .alias("nth", "words"))
            .select("doc_id", "text_hash", (F.col("first") + F.col("nth")).alias("start"), "words",
                    representative(F.col("words")).alias("least")))
    wanted = runs.select("words", representative(F.col("words")).alias("least"))
    return near.join(broadcast_if_small(wanted), ["least", "words"]).select(
        "doc_id", "text_hash", "start", F.lit(size).alias("size"), "words")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  words_per_hit: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, items, contaminated) of every document.

    ``n_hit`` counts the words inside any run of ``window`` consecutive words
    that also occurs in an item; an item of fewer words takes part as a
    whole.  ``items`` lists these items' ids as sorted strings.  A document
    is contaminated when it has a hit word for every ``words_per_hit`` words
    or fewer.  Null and empty texts have no words, an empty benchmark hits
    nothing, and a null item id isn't listed.  An id with several different
    texts has a row for each; exact repeats of a row give one.
    """
    windows = cut(item_windows(benchmark, window, item_id_col, item_text_col))
    runs = windows.select("size", "words").distinct()
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most ``window``
    texts = texts_of(documents, id_col, text_col).select(
        "doc_id", "text_hash", letter_words(F.col("text")).alias("all"))
    rows = hits = None
    for size in sorted(sizes) or [window]:
        of_size = runs.where(F.col("size") == size)
        places = cut(_places(texts, of_size, size))
        found = _shared_runs(places, of_size, size)
        own = places.select("doc_id", "text_hash", "n_words")
        rows, hits = (own, found) if rows is None else (rows.unionByName(own), hits.unionByName(found))
    hits = cut(hits.distinct())
    row = ["doc_id", "text_hash"]
    order = Window.partitionBy(*row).orderBy("start", "size")
    end = F.col("start") + F.col("size")
    before = F.coalesce(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = F.greatest(F.lit(0), end - F.greatest("start", before))
    covered = hits.select(*row, new.alias("new")).groupBy(*row).agg(F.sum("new").alias("n_hit"))
    items = (hits.select(*row, "words").distinct()
             .join(windows.select("words", "item_id"), "words").groupBy(*row)
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    hit = covered.join(items, same_text(covered, items)).select(
        covered["doc_id"], covered["text_hash"], "n_hit", "items")
    texts = rows.distinct()
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return texts.join(hit, same_text(texts, hit), "left").select(
        texts["doc_id"], texts["text_hash"], "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (words_per_hit * n_hit >= F.col("n_words"))).alias("contaminated"))
