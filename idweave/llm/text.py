"""Column expressions that several text operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.session import shared_folder

# Runs of characters that separate words: everything in ASCII but letters and digits.
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_BLANKS = r"[\x20\x09-\x0D]+"
# Elements of a long array that are handled at a time.
BLOCK = 256


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    ``lower`` would also change accented capitals, so only pure ASCII texts,
    where both agree, take that faster way.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def letter_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(text), NOT_IN_WORDS), "")


def blank_separated(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(text, ASCII_BLANKS), "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks(values: Column) -> Column:
    """``values`` cut into arrays of ``BLOCK`` elements; an empty array gives one empty block."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK))
    return F.transform(starts, lambda i: F.slice(values, i + 1, BLOCK))


def combined_before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, whole numbers from 0, all earlier ones combined; 0 for the first.

    ``combine`` is a sum, a maximum or the like.  Appending to an array
    copies it, so this goes block by block, and the time for long arrays
    grows little faster than their length.
    """
    def along(part: Column, start: Column) -> Column:
        first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(part, first, lambda done, value: F.struct(
            combine(done["at"], value).alias("at"), F.concat(done["seen"], F.array(done["at"])).alias("seen")),
            lambda done: done["seen"])

    def over(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, b: combine(a, b)))
        return F.flatten(F.zip_with(parts, along(totals, F.lit(0)), along))

    return let(let(values, blocks), over)


def once(value: Column) -> Column:
    """``value``, worked out once for each row even if an explode multiplies the row.

    Spark puts off plain expressions until they are used, which may be once
    for every exploded element; one that names the row's number isn't put off.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def texts_of(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text, text_hash), a null text read as an empty one.

    The hash tells rows apart that share an id, so that each row of a table
    with repeated ids gets the result of its own text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                            once(F.xxhash64(text)).alias("text_hash"))


def same_text(left: DataFrame, right: DataFrame) -> Column:
    """Join condition: the same row of ``texts_of``, null ids included."""
    return (left["text_hash"] == right["text_hash"]) & left["doc_id"].eqNullSafe(right["doc_id"])


def cut(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the folder of ``spark.checkpoint.dir``."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint(eager=True)
