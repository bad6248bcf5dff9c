"""Repair of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of
a user and an assistant message.  Every message is kept, given another role or
deleted, and empty messages may be inserted.  Of all cheapest ways, the one whose
audit (the edits' initials in order) comes first in the alphabet is taken.

The costs are found from the last message to the first.  The edits that lie on a
cheapest way then form a graph, whose nodes are a place in the conversation and
the role before it.  Nodes are ranked by the first letter of their least audit,
then by the first two, four, eight and so on: a longer rank is made of the node's
own rank and that of the node its pointer leads to, and pointers double with the
length.  The ranks choose among edits that begin alike, and the doubled pointers
then read off the way.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache
from itertools import groupby
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs; a truncated message costs extra unless deleted
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)  # what the repaired part ends with
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The states that a message of each role may follow.
MAY_FOLLOW = {SYSTEM: (EMPTY,), USER: (EMPTY, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
FAULTS = ("sound", "blank", "duplicate", "truncated")
CHUNK = 1 << 15  # messages whose graph is held at a time
_END = 255
_LETTERS = b"\0DIKR"
_SPOOL = 4 << 20
_SPACE = r"[\x20\x09-\x0D]"


@lru_cache(maxsize=None)
def _layer(code: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple]:
    """The cheapest edits before one message, given the costs of all states after it.

    Returns the least cost, the costs above it by state, and per state the first
    letter of the best edits, whether they pass the message, and where they lead.
    """
    fault, role = divmod(code, 4)
    edits: list[list[tuple[int, bytes, int, int]]] = [[] for _ in STATES]
    for state in STATES:
        if code == _END:
            if state in (EMPTY, ASSISTANT):
                edits[state].append((after[state], b"\0", 1, state))
            continue
        edits[state].append((DELETE + after[state], b"D", 1, state))
        if FAULTS[fault] in ("sound", "truncated"):
            extra = TRUNCATED * (FAULTS[fault] == "truncated")
            if state in MAY_FOLLOW.get(role, ()):
                edits[state].append((KEEP + extra + after[role], b"K", 1, role))
            edits[state] += [(REROLE + extra + after[r], b"R", 1, r) for r in ROLES if state in MAY_FOLLOW[r]]
    costs = [min((e[0] for e in found), default=1 << 30) for found in edits]
    for _ in STATES:  # inserted messages lead to other states of the same layer
        for role in ROLES:
            for state in MAY_FOLLOW[role]:
                costs[state] = min(costs[state], INSERT + costs[role])
    for role in ROLES:
        for state in MAY_FOLLOW[role]:
            edits[state].append((INSERT + costs[role], b"I", 0, role))
    best = []
    for state in STATES:
        cheapest = [e[1:] for e in edits[state] if e[0] == costs[state]]
        letter = min(cheapest)[0]
        leads = [e for e in cheapest if e[0] == letter]
        best.append((_LETTERS.index(letter), leads[0][1], *(any(e[2] == s for e in leads) for s in STATES)))
    least = min(costs)
    return least, tuple(c - least for c in costs), tuple(best)


def _rank(letters: np.ndarray, layers: np.ndarray, leads: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all nodes by their least audit, and the node that each goes on to.

    ``letters`` and ``layers`` (the layer that the edit leads to) are by node, and
    ``leads`` marks the states there.  The nodes of the last layer have the ranks
    ``last`` and lead to themselves.
    """
    size = len(STATES)
    ends = len(letters) + np.arange(size)
    rank = np.concatenate([letters.astype(np.int64) + size, last])
    first_layers = layer = np.concatenate([layers, ends // size])
    first_leads = lead = np.concatenate([leads, np.eye(size, dtype=bool)])
    while True:
        nodes = layer[:, None] * size + np.arange(size)
        behind = np.where(lead, rank[nodes], np.iinfo(np.int64).max)
        least = behind.min(axis=1)
        chosen = lead & (behind == least[:, None])
        _, longer = np.unique(rank * (rank.max() + 1) + least, return_inverse=True)
        if (layer == len(letters) // size).all():
            break
        step = nodes[np.arange(len(nodes)), chosen.argmax(axis=1)]
        lead = (chosen[:, :, None] & lead[nodes]).any(axis=1)
        layer, rank = layer[step], longer
    nodes = first_layers[:, None] * size + np.arange(size)
    return longer, nodes[np.arange(len(nodes)), np.where(first_leads, longer[nodes], len(longer)).argmin(axis=1)]


def cheapest_edits(codes: bytes) -> tuple[int, bytes, bytes]:
    """Cost, letters and resulting states of the edits for messages given as
    ``4 * fault + role`` (see ``FAULTS`` and ``INITIALS``; other roles are 0)."""
    codes += bytes([_END])
    size, cost, after, last, plans = len(STATES), 0, (0,) * len(STATES), np.zeros(len(STATES), np.int64), []
    for begin in reversed(range(0, len(codes), CHUNK)):
        tables = []
        for code in reversed(codes[begin:begin + CHUNK]):
            least, after, best = _layer(code, after)
            cost += least
            tables.append(best)
        table = np.array(tables[::-1]).reshape(-1, 2 + size)
        letters, layers = table[:, 0].astype(np.uint8), np.arange(len(table)) // size + table[:, 1]
        ranks, following = _rank(letters, layers, table[:, 2:].astype(bool), last)
        last = np.unique(ranks[:size], return_inverse=True)[1]
        plans.append((letters, following.astype(np.int32)))
    state, edits, results = EMPTY, [], []
    for letters, pointers in reversed(plans):
        way = np.array([state])
        while way[-1] < len(letters):
            way = np.concatenate([way, pointers[way]])
            pointers = pointers[pointers]
        way = way[:np.argmax(way >= len(letters)) + 1]
        edits.append(letters[way[:-1]])
        results.append((way[1:] % size).astype(np.uint8))
        state = int(way[-1]) - len(letters)
    kinds = np.frombuffer(_LETTERS, np.uint8)[np.concatenate(edits)]
    return cost + after[EMPTY], kinds[:-1].tobytes(), np.concatenate(results)[:-1].tobytes()


_edits_of_short = lru_cache(maxsize=100_000)(cheapest_edits)


class _Conversation:
    """The messages of one conversation, read once in order.  Long texts wait in a
    temporary file of the task until the edits are known."""

    def __init__(self, rows):
        self.codes, self.sizes, self.faults = bytearray(), array("q"), [0] * len(FAULTS)
        self.illegal = self.gaps = 0
        self.texts = SpooledTemporaryFile(max_size=_SPOOL)
        initial = turn = None
        for _, present, this_turn, role, text, fault in rows:
            if not present:
                continue
            if this_turn is not None:
                self.gaps += 0 if turn is None else max(0, this_turn - turn - 1)
                turn = this_turn
            self.illegal += initial is not None and initial + role[:1] not in ("su", "ua", "au")
            initial = role[:1]
            self.faults[fault] += 1
            self.codes.append(4 * fault + INITIALS.get(initial, 0))
            for part in (role.encode(), text.encode()):
                self.sizes.append(len(part))
                self.texts.write(part)

    def repaired(self, edits: bytes, states: bytes):
        """The messages after the edits, as ``role, text`` in UTF-8."""
        self.texts.seek(0)
        sizes = iter(self.sizes)
        for edit, state in zip(edits, states):
            role, text = (b"", b"") if edit == ord("I") else (self.texts.read(next(sizes)), self.texts.read(next(sizes)))
            if edit != ord("D"):
                yield role if edit == ord("K") else ROLES[state].encode(), text


def _conversations(batches):
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        found = _Conversation(own)
        codes = bytes(found.codes)
        yield conv_id, found, *(_edits_of_short if len(codes) < 64 else cheapest_edits)(codes)
        found.texts.close()


def _in_batches(rows, schema: pa.Schema, size: int = 1000, most_bytes: int = 4 << 20):
    """Record batches of at most ``size`` rows and about ``most_bytes`` of text."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if len(held) == size or length > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _ordered(messages: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Messages with their fault, each conversation in one piece and in order."""
    ship_package(messages.sparkSession)
    conv, turn = F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn")
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 1).when(F.row_number().over(earlier) > 1, 2)
             .when(~F.col("text").rlike(rf"[.!?]{_SPACE}*\z"), 3).otherwise(0))
    rows = messages.select(conv, F.lit(True).alias("present"), turn, *text).withColumn("fault", fault)
    if conversations is not None:
        ids = conversations.select(conv).distinct()
        none = [F.lit(False), F.lit(None).cast("long"), F.lit(""), F.lit(""), F.lit(0)]
        rows = rows.union(ids.select("conv_id", *none))
    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault") == 2))


def audit_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with every conversation, and the cheapest repair.

    ``messages`` has ``conv_id, turn, role, text``; messages go by turn, those
    without one first, and equal turns by role and text.  A null role or text
    counts as one space.  Each message has at most one fault: it is ``blank``, a
    ``duplicate`` of an earlier one, or ``truncated`` (it does not end a sentence).

    Returns per conversation ``gaps`` (missing turns), the number of messages
    with each fault, ``illegal`` (neighbouring roles that cannot follow each
    other), ``cost`` and ``audit`` of the repair, and ``repaired_sha256`` of the
    repaired ``role:text`` lines.  ``conversations`` adds ids that may have no
    message left; those have zeros, an empty audit and the digest of nothing.
    """
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in names),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches):
        def rows():
            for conv_id, found, cost, edits, states in _conversations(batches):
                digest, before = hashlib.sha256(), b""
                for role, text in found.repaired(edits, states):
                    digest.update(before + role + b":")
                    digest.update(text)
                    before = b"\n"
                yield (conv_id, found.gaps, *found.faults[1:], found.illegal, cost, edits.decode(), digest.hexdigest())
        yield from _in_batches(rows(), schema)

    return _ordered(messages, conversations).mapInArrow(
        run, f"conv_id long, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The repaired messages, ``conv_id, position, role, text``, with positions
    from 0.  Rows are read as by :func:`audit_conversations`; a conversation whose
    messages are all deleted has no rows."""
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches):
        yield from _in_batches(((conv_id, at, role.decode(), text.decode())
                                for conv_id, found, _, edits, states in _conversations(batches)
                                for at, (role, text) in enumerate(found.repaired(edits, states))), schema)

    return _ordered(messages, None).mapInArrow(run, "conv_id long, position long, role string, text string")
