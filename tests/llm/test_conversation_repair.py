"""Conversation repair against a search through all edits.  All chat turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from subpulse.llm import conversation_repair
from subpulse.llm.conversation_repair import INITIALS, audit_conversations, cheapest_edits, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def fault_of(rows, i):
    role, text = rows[i]
    solid = text.strip(" \t\n\v\f\r")
    if not solid:
        return "blank"
    return "duplicate" if (role, text) in rows[:i] else "sound" if solid[-1] in ".!?" else "truncated"


def search(rows):
    """Cheapest edits by best-first search over (cost, audit) with whole outcomes."""
    faults = [fault_of(rows, i) for i in range(len(rows))]
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        initials = "".join(r[:1] for r, _ in out)
        if at == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, out
        if (at, initials[-1:]) in done:
            continue
        done.add((at, initials[-1:]))
        for letter, name in NAMES.items():
            if allowed(initials, letter):
                heapq.heappush(queue, (cost + 2, audit + "I", at, (*out, (name, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, out))
            if faults[at] in ("sound", "truncated"):
                extra = faults[at] == "truncated"
                if allowed(initials, role[:1]):
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*out, rows[at])))
                for letter, name in NAMES.items():
                    if allowed(initials, letter):
                        heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, (*out, (name, text))))


def allowed(initials, letter):
    """Whether a sound conversation can begin like this."""
    return letter and any(SOUND.fullmatch(initials + letter + rest) for rest in ("", "a", "ua"))


def made(seed, length):
    rng = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", " ", ""]
    texts = ["Yes.", "No!", "cut off", "Why?  \n", "", " \t", "é.", "Fine. And"]
    return [(rng.choice(roles[:5] if rng.random() < 0.9 else roles), rng.choice(texts) + ("" if rng.random() < 0.5 else f" {k}."))
            for k in range(length)]


def test_equals_a_search_through_all_edits(spark):
    talks = {i: made(i, i % 9) for i in range(1, 400)}
    talks[400] = [("user", "Hi.")] * 5
    rows = [(i, k if k % 4 else k + 1, k, *m) for i, own in talks.items() for k, m in enumerate(own)]
    # turns 0 and 1 coincide, so these rows go by role and text
    ordered = {i: [m[3:] for m in sorted(((r[1], r[3], r[4], *r[3:]) for r in rows if r[0] == i), key=lambda m: m[:3])] for i in talks}
    messages = spark.createDataFrame([(i, turn, role, text, "x") for i, turn, _, role, text in rows],
                                     "conv_id long, turn int, role string, text string, fault string")
    ids = spark.createDataFrame([(i,) for i in [*talks, *talks]], "conv_id int")
    got = {r.conv_id: r for r in audit_conversations(messages.repartition(5), ids).collect()}
    assert set(got) == set(talks)
    repaired = {}
    for r in repair_conversations(messages).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, own in ordered.items():
        cost, audit, out = search(own)
        faults = [fault_of(own, k) for k in range(len(own))]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:])]
        turns = {r[1] for r in rows if r[0] == i}
        assert got[i].asDict() == {
            "conv_id": i, "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            "blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()}, own
        assert tuple(repaired.get(i, ())) == out


def test_nulls_and_empty_tables(spark):
    messages = spark.createDataFrame(
        [(None, None, None, None), (None, 3, "user", "Hi."), (None, 6, "assistant", "Hi."), (7, None, "user", None)],
        "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audit_conversations(messages).collect()}
    assert got == {None: (2, 1, 0, 0, 1, 3, "DKK"), 7: (0, 1, 0, 0, 0, 3, "D")}
    assert audit_conversations(messages.where("false")).collect() == []
    assert repair_conversations(messages.where("false")).collect() == []


@pytest.mark.parametrize("chunk", [1, 3, 8])
def test_long_conversations_in_chunks(monkeypatch, chunk):
    def codes(seed, length):
        rng = random.Random(seed)
        return bytes(4 * rng.choice([0, 0, 0, 3, 1, 2]) + rng.choice([*INITIALS.values(), 2, 3, 0]) for _ in range(length))

    whole = {(s, n): cheapest_edits(codes(s, n)) for s in range(40) for n in (0, 1, 7, 30, 200)}
    monkeypatch.setattr(conversation_repair, "CHUNK", chunk)
    assert {key: cheapest_edits(codes(*key)) for key in whole} == whole
