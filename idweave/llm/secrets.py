"""Credentials in texts, found by regular expressions behind a trigram index.

From each rule's expression follow the strings that any match must contain,
and from these a Boolean query of trigrams.  An index of the documents'
trigrams, limited to those that some query names, tells which documents can
match which rule; only these are searched.  A rule without a string of three
characters, such as one for hexadecimal digits, is searched in all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.text import blocks, combined_before, let, texts_of

# Alternatives that are spelled out before a part of an expression counts as anything.
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """An expression that both Java and Python read alike.

    Matches whose ``group`` is shorter than ``min_length`` don't count.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


ASSIGN = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)", 8, 2)
ACCESS = Rule("access", "AKIA[A-Z0-9]{12,}")
HEX = Rule("hex", "[0-9a-f]{32,}")
RULES = (
    ASSIGN, ACCESS, HEX,
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", "AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings: any match contains at least one string of each set."""
    clauses: list[set[str]] = []

    def spelled(parts) -> set[str]:
        known = {""}
        for kind, value in parts:
            more = None
            if kind is sre.LITERAL:
                more = {chr(value).lower()}
            elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
                more = {chr(c).lower() for _, c in value}
            elif kind is sre.SUBPATTERN:
                more = spelled(value[3])
            elif kind is sre.BRANCH:
                ways = [spelled(way) for way in value[1]]
                more = None if None in ways else set().union(*ways)
            elif kind is sre.MAX_REPEAT and tuple(value[:2]) == (0, 1):
                once = spelled(value[2])
                more = None if once is None else {"", *once}
            joined = more and {a + b for a in known for b in more}
            if joined and len(joined) <= MOST_ALTERNATIVES:
                known = joined
            elif parts is whole:
                clauses.append(known)
                known = {""}
            else:
                return None
        return known

    whole = _parser.parse(pattern)
    clauses.append(spelled(whole))
    return [c for c in clauses if min(map(len, c)) >= 3]


def _trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, text_hash, kinds): the rules whose trigram query a text satisfies.

    ``texts`` are rows of ``texts_of``.  Rules without a query aren't listed.
    """
    terms = [(rule.kind, n, string, trigram, len(_trigrams(string)), len(clauses))
             for rule in rules if (clauses := required_strings(rule.pattern))
             for n, clause in enumerate(clauses) for string in clause for trigram in _trigrams(string)]
    wanted = texts.sparkSession.createDataFrame(
        terms, "kind string, clause int, string string, trigram string, trigrams long, clauses long")
    named = F.lit(sorted({t[3] for t in terms})) if terms else F.array().cast("array<string>")
    postings = texts.select("doc_id", "text_hash", F.explode_outer(
        let(F.lower("text"), lambda low: F.filter(named, lambda t: F.contains(low, t))))
        .alias("trigram")).distinct()
    row = ["doc_id", "text_hash"]
    strings = (postings.join(F.broadcast(wanted), "trigram")  # a few dozen rows
               .groupBy(*row, "kind", "clause", "clauses", "string", "trigrams").count()
               .where("count = trigrams"))
    return (strings.groupBy(*row, "kind", "clauses").agg(F.count_distinct("clause").alias("met"))
            .where("met = clauses").groupBy(*row).agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """(start, nth, kind, end) of the rule's matches, in code points.

    The lengths of the matches and of the text between them tell where each
    match begins.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    # The text after the last match has none of its own.
    lengths = F.transform(F.filter(parts, lambda p: p["match"].isNotNull()), lambda p: F.struct(
        *[F.char_length(p[name]).alias(name) for name in ("gap", "match", "value")]))

    def placed(found: Column) -> Column:
        before = combined_before(F.transform(found, lambda p: p["gap"] + p["match"]), lambda a, b: a + b)
        spans = F.zip_with(found, before, lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), F.lit(order).alias("nth"), F.lit(rule.kind).alias("kind"),
            (at + p["gap"] + p["match"]).alias("end"), p["value"].alias("length")))
        return F.transform(F.filter(spans, lambda x: x["length"] >= rule.min_length),
                           lambda x: F.struct(*[x[name].alias(name) for name in ("start", "nth", "kind", "end")]))

    none = F.array().cast("array<struct<start:int,nth:int,kind:string,end:int>>")
    return F.when(F.regexp_like(text, pattern), let(lengths, placed)).otherwise(none)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text", column: str = "secrets") -> DataFrame:
    """``documents`` with an array of (start, nth, kind, end) for the secrets in each text.

    Sorted by start, then by the order of ``rules``; places count code points
    and ``end`` is exclusive.  Null and empty texts have none.  Every row is
    kept as it is, repeated ones too; an existing ``column`` is replaced.
    """
    own = documents.drop(column) if column in documents.columns else documents
    listed = candidates(texts_of(own, id_col, text_col), rules).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("kinds").alias("__kinds"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    joined = own.join(listed, (F.xxhash64(text) == F.col("__hash"))
                      & F.col(id_col).eqNullSafe(F.col("__id")), "left")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(text, rule, order)
        if required_strings(rule.pattern):
            spans = F.when(F.array_contains("__kinds", rule.kind), spans)
        found.append(spans)
    all_spans = F.filter(F.array(*found), lambda x: x.isNotNull())
    return joined.withColumn(column, F.array_sort(F.flatten(all_spans))).drop("__id", "__hash", "__kinds")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each secret, or run of overlapping ones, replaced by ``mark``."""
    def kept(spans: Column) -> Column:
        """(first, past) of the text before each secret, and after all."""
        past = combined_before(F.transform(spans, lambda s: s["end"]), F.greatest)
        between = F.filter(F.zip_with(spans, past, lambda s, at: F.struct(
            at.alias("first"), s["start"].alias("past"))), lambda g: g["past"] >= g["first"])
        rest = F.struct(F.array_max(F.transform(spans, lambda s: s["end"])).alias("first"),
                        F.char_length(text).alias("past"))
        return F.concat(between, F.array(rest))

    def piece(whole: Column, first: Column, past: Column) -> Column:
        return F.substring(whole, first + 1, past - first)

    def of_block(gaps: Column) -> Column:
        # Finding a place in a text means counting from its start, so each block has a part to itself.
        first = F.get(gaps, F.lit(0))["first"]
        own = piece(text, first, F.element_at(gaps, -1)["past"])
        return let(F.struct(own.alias("text"), first.alias("first")), lambda part: F.transform(
            gaps, lambda g: piece(part["text"], g["first"] - part["first"], g["past"] - part["first"])))

    pieces = F.flatten(F.transform(let(kept(secrets), blocks), of_block))
    return F.when(F.size(secrets) > 0, F.array_join(pieces, mark)).otherwise(text)
