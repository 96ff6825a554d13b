"""Audit and repair of chat conversations before training on them.

A well-formed conversation is empty, or has an optional system message followed
by user and assistant messages in turn, ending with an assistant. Messages can
be kept, given the role that fits (rerole), deleted or inserted, each at a
price; blank and repeated messages must go, and a truncated one is dear to keep.
The audit is the cheapest list of edits, as the letters K, R, D and I, and among
equally cheap ones the first in alphabetical order.

The search goes through the messages once and remembers, for every state of the
grammar, its best edits so far. These lists share their beginnings: each is a
chain of linked nodes with one link to the node before and one far back. Two
equally cheap lists are compared by searching their longest common beginning
over the far links, with rolling hashes of the edits up to each node.

Spark brings the messages of a conversation together in order, and tasks read
them as a stream: a long conversation costs its task some 100 bytes a message
for the search, never its texts. The texts are shuffled once, each conversation
behind its audit, and edited as they pass.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantflow.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROWS_AT_ONCE = 2000
_SPACE = " \t\n\x0b\x0c\r"
_UNREACHED = 1 << 62
# States of the grammar: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)

AUDIT_COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class EditTrail:
    """Lists of edits that share their beginnings; a list is the number of its last node, 0 the empty one."""

    def __init__(self) -> None:
        self.parent, self.jump, self.depth = array("q", [0]), array("q", [0]), array("q", [0])
        self.hash, self.letter = array("Q", [0]), bytearray(b" ")

    def add(self, parent: int, letter: str) -> int:
        """The list ``parent`` with one more edit."""
        far = self.jump[parent]
        depth = self.depth
        # Links double their reach where two of equal reach meet, so any ancestor is a logarithmic walk away.
        same_reach = depth[parent] - depth[far] == depth[far] - depth[self.jump[far]]
        self.jump.append(self.jump[far] if same_reach else parent)
        self.parent.append(parent)
        depth.append(depth[parent] + 1)
        self.hash.append((self.hash[parent] * 0x9E3779B97F4A7C15 + ord(letter)) & 0xFFFFFFFFFFFFFFFF)
        self.letter.append(ord(letter))
        return len(self.parent) - 1

    def _up(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            far = self.jump[node]
            node = far if self.depth[far] >= depth else self.parent[node]
        return node

    def text(self, node: int) -> str:
        letters = bytearray()
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return letters[::-1].decode()

    def precedes(self, a: int, b: int) -> bool:
        """Whether list ``a`` comes before list ``b`` in alphabetical order."""
        level = min(self.depth[a], self.depth[b])
        x, y = self._up(a, level), self._up(b, level)
        if self._same(x, y):
            return self.depth[a] < self.depth[b]
        while True:  # x and y differ; go up as long as they do
            if self._same(self.parent[x], self.parent[y]):
                return self.letter[x] < self.letter[y]
            far = self.jump[x], self.jump[y]
            x, y = (self.parent[x], self.parent[y]) if self._same(*far) else far

    def _same(self, x: int, y: int) -> bool:
        """Whether two lists of one length are equal; equal hashes are confirmed by the lists themselves."""
        if x == y or self.hash[x] != self.hash[y]:
            return x == y
        while x != y and self.letter[x] == self.letter[y]:
            x, y = self.parent[x], self.parent[y]
        return x == y


def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and letters of the best edits for messages with two characters each.

    The first one is the fault (``b`` blank, ``d`` duplicate, ``t`` truncated or
    ``-`` none), the second one the role's initial.
    """
    trail = EditTrail()
    cost, node = [0, _UNREACHED, _UNREACHED, _UNREACHED], [0, 0, 0, 0]

    def offer(costs: list[int], nodes: list[int], state: int, price: int, parent: int, letter: str) -> None:
        if price > costs[state] or price >= _UNREACHED:
            return
        new = trail.add(parent, letter)
        if price < costs[state] or trail.precedes(new, nodes[state]):
            costs[state], nodes[state] = price, new

    def insertions() -> None:
        for state, after in ((_START, _USER), (_SYSTEM, _USER), (_ASSISTANT, _USER), (_USER, _ASSISTANT)):
            offer(cost, node, after, cost[state] + COST[INSERT], node[state], INSERT)

    for at in range(0, len(marks), 2):
        insertions()
        fault, initial = marks[at], marks[at + 1]
        costs, nodes = [_UNREACHED] * 4, [0] * 4
        extra = TRUNCATED_COST if fault == "t" else 0
        for state in range(4):
            if cost[state] >= _UNREACHED:
                continue
            offer(costs, nodes, state, cost[state] + COST[DELETE], node[state], DELETE)
            if fault in "bd":
                continue
            after, fits = (_ASSISTANT, "a") if state == _USER else (_USER, "u")
            offer(costs, nodes, after, cost[state] + COST[KEEP if initial == fits else REROLE] + extra, node[state],
                  KEEP if initial == fits else REROLE)
            if state == _START and initial == "s":
                offer(costs, nodes, _SYSTEM, cost[state] + COST[KEEP] + extra, node[state], KEEP)
        cost, node = costs, nodes
    insertions()
    best = _START if cost[_START] < cost[_ASSISTANT] or (
        cost[_START] == cost[_ASSISTANT] and trail.precedes(node[_START], node[_ASSISTANT])) else _ASSISTANT
    return cost[best], trail.text(node[best])


_edits_of_short = lru_cache(1 << 16)(cheapest_edits)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema=schema)


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """One row per conversation of an ordered stream of (conversation, turn, marks)."""
    for conversation, rows in groupby(_rows(batches), itemgetter(0)):
        first = last = None
        turns, found = 0, []
        for _, turn, mark in rows:
            found.append(mark or "")
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        marks = "".join(found)
        faults, initials = marks[::2], marks[1::2]
        legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
        yield (conversation, last - first + 1 - turns if turns else 0, faults.count("b"), faults.count("d"),
               faults.count("t"), max(len(initials) - 1, 0) - legal,
               *(_edits_of_short if len(marks) < 64 else cheapest_edits)(marks))


def _edited(audit: str, messages: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The messages (role, text) of a conversation after the edits of its audit."""
    expected = "user"
    for edit in audit:
        role, text = (expected, "") if edit == INSERT else next(messages)
        if edit != DELETE:
            role = role if edit == KEEP else expected
            yield role, text
            expected = "assistant" if role[:1] == "u" else "user"


def _messages(rows: DataFrame, tie_order: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """Messages with NULL roles and texts as one space, and the columns that order a conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    ties = [F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_order)]
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    messages = rows.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *ties, role.alias("role"), text.alias("text"), said.alias("_said"))
    return messages, [F.asc_nulls_first(c) for c in ("turn", *(f"_tie{i}" for i in range(len(ties))), "_said")]


def audit_conversations(rows: DataFrame, conversations: DataFrame | None = None,
                        tie_order: Sequence[str] = ()) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. A
    conversation is read by turn, NULL first; ``tie_order`` names columns that
    order messages of one turn, and beyond them the content decides.
    ``conversations`` can list ids (conv_id) that get a row even without
    messages. Rows without conv_id are left out. NULL roles and texts count as
    one space, so NULL texts are blank. An empty table gives an empty one.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), the number of ``blank``, ``duplicate`` (role and text seen
    before) and ``truncated`` messages (each counts for its first fault), of
    ``illegal`` neighbours, and ``cost`` and ``audit`` of the cheapest edits.
    """
    ship_package(rows.sparkSession)
    messages, order = _messages(rows, tie_order)
    words = F.rtrim("text", F.lit(_SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "_said").orderBy(*order)) > 1
    fault = (F.when(F.col("end") == "", "b").when(again, "d")
             .when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-"))
    marked = (messages.withColumn("end", F.right(words, F.lit(1)))
              .withColumn("initial", F.rpad(F.substring("role", 1, 1), 1, " ")).drop("role", "text")
              .withColumn("mark", F.concat(fault, "initial")).drop("end", "initial"))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast(rows.schema["conv_id"].dataType)).distinct()
        marked = marked.unionByName(ids, allowMissingColumns=True)
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "mark")
    return _per_conversation(ordered, _audits, AUDIT_COLUMNS)


def _per_conversation(ordered: DataFrame, task: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], columns: str) -> DataFrame:
    schema = StructType([ordered.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)
    return ordered.mapInArrow(lambda batches: _batches(task(batches), arrow), schema)


def _behind_audits(rows: DataFrame, audits: DataFrame, tie_order: Sequence[str]) -> DataFrame:
    """Each conversation's audit followed by its messages in order."""
    messages, order = _messages(rows, tie_order)
    audits = audits.select("conv_id", F.struct(*[c for c in audits.columns if c != "conv_id"]).alias("audit"))
    return (audits.unionByName(messages, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *order).select("conv_id", "audit", "role", "text"))


def repaired_messages(rows: DataFrame, tie_order: Sequence[str] = ()) -> DataFrame:
    """The messages of all repaired conversations: conv_id, ``position`` from 0, ``role`` and ``text``."""
    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, found in groupby(_rows(batches), itemgetter(0)):
            audit = next(found)[1]["audit"]
            for position, message in enumerate(_edited(audit, (row[2:] for row in found))):
                yield conversation, position, *message

    return _per_conversation(_behind_audits(rows, audit_conversations(rows, None, tie_order), tie_order), edit,
                             "position long, role string, text string")


def repaired_digests(rows: DataFrame, conversations: DataFrame | None = None, tie_order: Sequence[str] = ()) -> DataFrame:
    """The audits with ``repaired_sha256``, the digest of the repaired messages as lines ``role:text``."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, found in groupby(_rows(batches), itemgetter(0)):
            audit = next(found)[1]
            sha, between = hashlib.sha256(), ""
            for role, text in _edited(audit["audit"], (row[2:] for row in found)):
                sha.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conversation, *audit.values(), sha.hexdigest()

    return _per_conversation(_behind_audits(rows, audit_conversations(rows, conversations, tie_order), tie_order), digest,
                             AUDIT_COLUMNS + ", repaired_sha256 string")
