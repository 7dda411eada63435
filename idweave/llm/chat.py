"""Conversations repaired to a legal order of turns, and rendered.

A legal conversation may begin with a system message; then user and
assistant take turns, the user first.  Each turn can stay as it is, be
merged into the message before it, be given another role, or have an empty
message put before it.  Dynamic programming over the last message's role
finds the cheapest way through the whole conversation.

Turns are dealt out by ranges of (conversation, turn), so a very long
conversation lies in many partitions.  Each part of it is first summed up as
the least cost from every role to every other.  These small tables, two for
a partition at most, fix the roles at the borders; then each partition
repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.text import cut

# Last message's role, "" before the first one, and the roles that may follow it.
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(FOLLOWS)
MERGE, RELABEL, INSERT = 1, 2, 3


def _steps(state: str, role: str) -> Iterator[tuple[int, str, str, str]]:
    """(cost, action, inserted role, new state) for a turn of ``role`` after ``state``."""
    if role in FOLLOWS[state]:
        yield 0, "keep", "", role
    if role == state and role:
        yield MERGE, "merge", "", role
    for other in FOLLOWS[state]:
        if other != role:
            yield RELABEL, "relabel", "", other
        if role in FOLLOWS[other]:
            yield INSERT, "insert", other, role


_STEPS = {(s, r): tuple(_steps(s, r)) for s, r in product(STATES, (*STATES[1:], ""))}


def _costs(roles: list[str], start: str) -> list[dict[str, tuple]]:
    """After each turn, the cheapest way to each state: (cost, state before, action, inserted)."""
    ways: list[dict[str, tuple]] = []
    now = {start: 0}
    for role in roles:
        best: dict[str, tuple] = {}
        for state, cost in now.items():
            for more, action, inserted, new in _STEPS[state, role]:
                way = (cost + more, state, action, inserted)
                if new not in best or way < best[new]:
                    best[new] = way
        ways.append(best)
        now = {s: w[0] for s, w in best.items()}
    return ways


def repair(roles: list[str], start: str = "", end: str | None = None) -> list[tuple[str, str, str]]:
    """(role, action, inserted role) for each turn, at the least total cost."""
    ways = _costs(roles, start)
    if not ways:
        return []
    state = end if end is not None else min(ways[-1], key=lambda s: (ways[-1][s][0], s))
    out = []
    for way in reversed(ways):
        _, before, action, inserted = way[state]
        out.append((state, action, inserted))
        state = before
    return out[::-1]


def _message(role: str) -> str:
    return f"<|{role}|>\n"


def _conversations(pdf: pd.DataFrame) -> Iterator[tuple[str, pd.DataFrame]]:
    for key, rows in pdf.groupby("key", sort=False):
        yield key, rows


def _whole(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """All turns of one partition, whose size the range partitioning bounds."""
    return pd.concat(list(batches), ignore_index=True)


def _borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pdf = _whole(batches)
    if pdf.empty:
        return
    rows = []
    ends = {pdf["key"].iloc[0], pdf["key"].iloc[-1]}
    for key, turns in _conversations(pdf[pdf["key"].isin(ends)]):
        for start in STATES:
            last = _costs(turns["role"].tolist(), start)[-1]
            rows += [(int(pdf["part"].iloc[0]), key, start, end, way[0]) for end, way in last.items()]
    yield pd.DataFrame(rows, columns=["part", "key", "start", "end", "cost"])


def _fixed_roles(borders: list) -> dict[tuple[int, str], tuple[str, str]]:
    """(state before, state after) of each part of a conversation in several partitions."""
    fixed = {}
    by_key = sorted(borders, key=lambda r: (r["key"], r["part"]))
    for key, rows in groupby(by_key, key=lambda r: r["key"]):
        parts = [(p, list(g)) for p, g in groupby(rows, key=lambda r: r["part"])]
        best = {"": (0, [])}
        for _, costs in parts:
            best = {end: min((best[r["start"]][0] + r["cost"], [*best[r["start"]][1], (r["start"], end)])
                             for r in costs if r["end"] == end and r["start"] in best)
                    for end in {r["end"] for r in costs if r["start"] in best}}
        _, path = min(best.values())
        fixed |= {(part, key): ends for (part, _), ends in zip(parts, path, strict=True)}
    return fixed


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, turn, role, action, rendered): every turn with its role after the repair.

    The ``rendered`` parts of a conversation, in order of ``turn``, make up
    its text.  Roles are read without regard to case and outer blanks; an
    unknown or null role is given a legal one.  Null texts count as empty.
    Turns of the same number, repeated rows too, are kept and ordered by role
    and a hash of the text; null numbers come first.  Turns with a null id form one
    conversation.
    """
    role = F.lower(F.trim(F.coalesce(F.col(role_col), F.lit(""))))
    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.when(role.isin(*STATES), role).otherwise("").alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit("")).alias("key"))
    # Spark samples what it sorts by into its driver, so texts are left out.
    order = ["key", "turn", "role", F.xxhash64("text")]
    ranged = cut(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("part", F.spark_partition_id()))
    borders = ranged.select("part", "key", "role").mapInPandas(
        _borders, "part int, key string, start string, end string, cost long").collect()
    fixed = _fixed_roles(borders)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = _whole(batches)
        if pdf.empty:
            return
        part = int(pdf["part"].iloc[0])
        for key, own in _conversations(pdf):
            start, end = fixed.get((part, key), ("", None))
            done = repair(own["role"].tolist(), start, end)
            heads = ["\n" if action == "merge" else (_message(inserted) + "\n" if inserted else "")
                     + _message(role) for role, action, inserted in done]
            yield pd.DataFrame({
                "conv_id": own["conv_id"].to_numpy(), "turn": own["turn"].to_numpy(),
                "role": [d[0] for d in done], "action": [d[1] for d in done],
                "rendered": [f"{h}{t}\n" for h, t in zip(heads, own["text"], strict=True)]})

    kinds = dict(rows.dtypes)
    return ranged.mapInPandas(render, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, "
                              "action string, rendered string")
