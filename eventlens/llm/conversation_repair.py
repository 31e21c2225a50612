"""Cheapest repairs of chat conversations, found once for all conversations with the same faults.

A conversation is legal when its roles read: at most one system turn, then user and assistant in turn,
ending with the assistant; or when it has no turns. Turns are in order of ``turn`` (nulls first), then role
and text. A turn's first fault counts: blank (no visible character), duplicate (an earlier turn has its role
and text) or truncated (its last visible character is none of ``.!?``). The edits are

* Keep (cost 0), and Rerole to user or assistant (3); 3 more each if the turn is truncated,
* Delete (4), the only edit for blank and duplicate turns,
* Insert an empty user or assistant turn anywhere (3).

Of the cheapest edits, those whose initials come first in ASCII order are taken.

Each conversation becomes a signature with one letter a turn. The distinct signatures, read from their ends,
form an automaton in which equal endings are one node. Sorted by reversed signature, those that share an
ending are neighbours in one task, so a node's costs are found once.

Turns pass through the tasks as a sorted stream. What a task holds of a conversation is its signature and
edits, one letter a turn, never its texts. Null roles and texts count as one space. An empty table has no repairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: What the grammar has read: nothing, a system turn, a user turn, a whole exchange.
START, SYSTEM, USER, DONE = range(4)
#: The role that may be added in each state, and the state after it.
ADDED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", DONE), DONE: ("user", USER)}
ORDER = ("turn", "role", "text")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
#: Turns in one output batch.
BATCH = 256
#: Places in which conversations of one signature meet its edits.
SPREAD = 32


class Choice(NamedTuple):
    """The cheapest way to finish from a node in one grammar state: its cost, its edits up to the next turn, and what follows.

    ``rank`` orders the edits of a node's four choices to the end, so two choices compare without spelling them out.
    """

    cost: int
    edits: str
    rank: int
    then: int


def ranked(found: list[tuple[int, str, int, int]]) -> list[Choice]:
    """Choices from (cost, edits, rank of what follows, next state); edits up to a turn are never each other's beginning."""
    places = {key: place for place, key in enumerate(sorted({(edits, rank) for _, edits, rank, _ in found}))}
    return [Choice(cost, edits, places[edits, rank], then) for cost, edits, rank, then in found]


#: After the last turn only missing turns can be added.
END = ranked([(0, "", 0, START), (2 * INSERT, "II", 0, DONE), (INSERT, "I", 0, DONE), (0, "", 0, DONE)])


def choices(turn: str, after: list[Choice]) -> list[Choice]:
    """The node for ``turn`` in front of the node ``after``: the best choice in each grammar state."""
    found = []
    for state in range(4):
        options, inserted = [], 0
        while inserted < 3:  # more insertions only repeat a state
            before = (inserted * INSERT, "I" * inserted)
            options.append((before[0] + DELETE + after[state].cost, before[1] + "D", after[state].rank, state))
            if turn != "d":
                extra = before[0] + (TRUNCATED if turn.isupper() else 0)
                role, to = ADDED[state]
                options.append((extra + REROLE + after[to].cost, before[1] + "R", after[to].rank, to))
                to = SYSTEM if turn in "sS" and state == START else to if turn.lower() == role[0] else None
                if to is not None:
                    options.append((extra + KEEP + after[to].cost, before[1] + "K", after[to].rank, to))
            state, inserted = ADDED[state][1], inserted + 1
        found.append(min(options))
    return ranked(found)


def cheapest_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures sorted by their reversed letters; ``path`` holds the nodes of the latest one."""
    path, last = [END], ""
    for batch in batches:
        signatures, costs, audits = batch.column("signature").to_pylist(), [], []
        for signature in signatures:
            ending = signature[::-1]
            shared = next((i for i, (a, b) in enumerate(zip(ending, last)) if a != b), min(len(ending), len(last)))
            del path[shared + 1:]
            for turn in ending[shared:]:
                path.append(choices(turn, path[-1]))
            last, state, edits = ending, START, []
            for node in reversed(path):
                edits.append(node[state].edits)
                state = node[state].then
            costs.append(path[-1][START].cost)
            audits.append("".join(edits))
        yield pa.record_batch({"signature": pa.array(signatures, pa.string()), "cost": pa.array(costs, pa.int64()),
                               "audit": pa.array(audits, pa.string())})


def _letters(role: Column, fault: Column) -> Column:
    """One letter a turn: d if it must go, else the role's initial (x: none that is legal), in capitals if truncated."""
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "d").when(fault == "truncated", F.upper(initial)).otherwise(initial)


def faulty_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their first ``fault`` (null: none), each conversation sorted within one partition."""
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    text = F.rtrim("text", F.lit(SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(text == "", "blank").when(again, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (turns.repartition("conv_id").withColumn("fault", fault).withColumn("again", again)
            .sortWithinPartitions("conv_id", *ORDER, "again"))


def in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Signature and counts of each conversation of a sorted stream of turns."""
    rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault", "letter")]))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        counts, letters, before, first, latest, distinct = dict.fromkeys(COUNTS, 0), [], None, None, None, 0
        for _, turn, role, fault, letter in turns:
            letters.append(letter)
            if fault:
                counts[fault] += 1
            counts["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if turn is not None and turn != latest:
                first, latest, distinct = turn if first is None else first, turn, distinct + 1
        counts["gaps"] = latest - first + 1 - distinct if distinct else 0
        yield {"conv_id": conversation, "signature": "".join(letters), **counts}


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), faults, ``illegal`` neighbours, cost and initials of the edits.

    A turn counts as blank, duplicate or truncated by its first fault. Neighbours are legal when their roles begin
    with s and u, u and a, or a and u.
    """
    schema = pa.schema([("conv_id", to_arrow_type(conversations.schema["conv_id"].dataType)), ("signature", pa.string()),
                        *[(name, pa.int64()) for name in COUNTS]])
    lettered = faulty_turns(conversations).withColumn("letter", _letters(F.col("role"), F.col("fault"))).drop("text")
    reports = lettered.mapInArrow(lambda batches: in_batches(_reports(batches), schema), from_arrow_schema(schema)).checkpoint()
    ending = F.reverse("signature")
    edits = (reports.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
             .mapInArrow(cheapest_edits, "signature STRING, cost BIGINT, audit STRING"))
    # a third of all conversations may have one signature, so each signature meets them in several places
    spread = reports.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD)))
    copies = edits.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    return spread.join(copies, ["signature", "part"]).drop("signature", "part")


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Repaired turns from a sorted stream in which each conversation's edits come before its turns."""
    rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        place, state = 0, START
        for edit in next(turns)[1]:
            new_role, after = ADDED[state]
            role, text = (new_role, "") if edit == "I" else next(turns)[2:]
            if edit == "D":
                continue
            state = SYSTEM if edit == "K" and role[:1] == "s" else after
            yield {"conv_id": conversation, "place": place, "role": new_role if edit == "R" else role, "text": text, "edit": edit}
            place += 1


def repaired_turns(conversations: DataFrame, report: DataFrame) -> DataFrame:
    """The conversations after their cheapest edits: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit``.

    ``report`` is the ``repair_report`` of the same conversations.
    """
    schema = pa.schema([("conv_id", to_arrow_type(conversations.schema["conv_id"].dataType)), ("place", pa.int64()),
                        *[(name, pa.string()) for name in ("role", "text", "edit")]])
    turns = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    both = report.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
            .mapInArrow(lambda batches: in_batches(_applied(batches), schema), from_arrow_schema(schema)))
