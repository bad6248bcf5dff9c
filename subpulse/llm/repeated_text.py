"""Byte strings that occur more than once in a corpus, found by sorting suffixes.

A repeated string of ``LENGTH`` bytes starts at two places whose suffixes agree
for that long, so after sorting all suffixes it has an equal neighbour.  Sorting
every suffix of a corpus would move each byte hundreds of times.  It is done in
three passes instead, each over finer suffixes and fewer places:

1. *anchors*: places picked by their content, at least one in every string of
   ``LENGTH`` bytes and at the same place in all its copies.  Suffixes at anchors
   are compared by their next ``CORE`` bytes;
2. *blocks*: around anchors that repeat only in part, the up to ``BLOCK`` strings
   that start next to each other, compared by the bytes they share;
3. *single strings*, where a block repeats only in part.

Suffixes are compared token by token, a token being the hash of some following
bytes.  Each pass deals them out by ranges of their leading tokens with sampled
splitters, sorts every range by multikey quicksort and compares neighbours, in
the last pass also across the borders of ranges.  The order ends with the place
itself, so even a suffix that a third of all texts share is split over many tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .spans import TextBlock, mix, text_blocks

LENGTH = 400
SPREAD = 200
CORE = LENGTH - SPREAD + 1
BLOCK = 16
GRAM = 16
_C = np.uint64(0x9FB21C651E98DF25)
# text ``doc`` (row number), strings that start from ``lo`` to ``hi``; ``core`` is
# the hash of what they share, ``whole`` of all their bytes
_PLACE = "core long, whole long, doc long, at long, lo int, hi int"
_SIDES = _PLACE + ", sides binary"


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """Sort order of rows by several columns: quicksort by the first, then each
    group of equal rows by the next."""
    order = np.argsort(columns[0], kind="quicksort")
    for depth in range(1, len(columns)):
        equal = np.ones(len(order), dtype=bool)
        for column in columns[:depth]:
            equal[1:] &= column[order[1:]] == column[order[:-1]]
        equal[:1] = False
        tied = equal.copy()
        tied[:-1] |= equal[1:]
        rows = np.flatnonzero(tied)
        if not len(rows):
            break
        group = np.cumsum(~equal)[rows]
        order[rows] = order[rows][np.lexsort((columns[depth][order[rows]], group))]
    return order


def _anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, anchor and first and last start of the strings that chose it.

    Each string of ``LENGTH`` bytes chooses, among its first ``SPREAD`` places,
    the one whose next bytes have the smallest hash, the leftmost of equals.
    """
    size = len(block.data)
    none = np.zeros(0, dtype=np.int64)
    if size < LENGTH:
        return none, none, none, none
    at = np.arange(size - GRAM + 1)
    low = (block.hashes(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= SPREAD:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (SPREAD - width)], low[SPREAD - width:])
    lengths = np.maximum(np.diff(block.bounds) - LENGTH + 1, 0)
    doc = np.repeat(np.arange(len(block)), lengths)
    starts = np.arange(len(doc)) + np.repeat(block.bounds[:-1] - np.cumsum(lengths) + lengths, lengths)
    if not len(starts):
        return none, none, none, none
    chosen = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return doc[first], chosen[first], starts[first], starts[last]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int64))


def _anchor_rows(batches):
    for rows, block in text_blocks(batches):
        doc, anchor, lo, hi = _anchors(block)
        shape = ((anchor - lo) * 4096 + hi - lo).astype(np.uint64)
        ids = rows.column("doc").to_numpy()[doc]
        base = block.bounds[:-1][doc]
        yield pa.RecordBatch.from_arrays(
            [_signed(block.hashes(anchor, anchor + CORE)), _signed(mix(block.hashes(lo, hi + LENGTH) ^ shape * _C)),
             pa.array(ids), pa.array(anchor - base), pa.array((lo - anchor).astype(np.int32)),
             pa.array((hi - anchor).astype(np.int32))], names=["core", "whole", "doc", "at", "lo", "hi"])


def _block_rows(batches):
    """Cut the strings around open anchors into blocks of neighbours."""
    for rows, block in text_blocks(batches):
        places = pc.list_flatten(rows.column("places"))
        counts = pc.fill_null(pc.list_value_length(rows.column("places")), 0).to_numpy(zero_copy_only=False)
        doc = np.repeat(np.arange(len(counts)), counts)
        at, lo, hi = (pc.struct_field(places, k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
        # block k of an anchor holds the strings that start k * BLOCK to k * BLOCK + BLOCK - 1 bytes before it
        first, last = -hi // BLOCK, -lo // BLOCK
        n = last - first + 1
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        row = np.repeat(np.arange(len(at)), n)
        end = at[row] - k * BLOCK
        from_, to = np.maximum(-BLOCK + 1, (at + lo)[row] - end), np.minimum(0, (at + hi)[row] - end)
        base = block.bounds[:-1][doc[row]]
        s, e = base + end + from_, base + end + to
        # what the strings of a full block share; one that is cut off must meet full ones
        core = block.hashes(base + end, base + end + LENGTH - BLOCK + 1)
        whole = mix(block.hashes(s, e + LENGTH) ^ ((-from_) * 64 - to).astype(np.uint64) * _C)
        raw = block.data
        sides = [raw[a:b].tobytes() + raw[c:d].tobytes() for a, b, c, d in zip(
            s.tolist(), (base + end).tolist(), (base + end + LENGTH - BLOCK + 1).tolist(), (e + LENGTH).tolist())]
        yield pa.RecordBatch.from_arrays(
            [_signed(core), _signed(whole), pa.array(rows.column("doc").to_numpy()[doc[row]]), pa.array(end),
             pa.array(from_.astype(np.int32)), pa.array(to.astype(np.int32)), pa.array(sides, pa.binary())],
            names=["core", "whole", "doc", "at", "lo", "hi", "sides"])


def _string_rows(batches):
    """Single strings of open blocks, hashed from the shared bytes and the sides."""
    for batch in batches:
        cores, docs, places = [], [], []
        for row in batch.select(["core", "doc", "at", "lo", "hi", "sides"]).to_pylist():
            left, right = row["sides"][:-row["lo"]], row["sides"][-row["lo"]:]
            for back in range(-row["hi"], -row["lo"] + 1):
                own = left[len(left) - back:] + right[:BLOCK - 1 - back] + row["core"].to_bytes(8, "little", signed=True)
                cores.append(hashlib.blake2b(own + bytes([back]), digest_size=16).digest())
                docs.append(row["doc"])
                places.append(row["at"] - back)
        keys = np.frombuffer(b"".join(cores), dtype=np.int64).reshape(-1, 2)
        zero = pa.array(np.zeros(len(docs), dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(docs, pa.int64()), pa.array(places, pa.int64()), zero,
             zero], names=["core", "whole", "doc", "at", "lo", "hi"])


def _compare(batches):
    """Sort one range and compare neighbours.

    Returned are rows whose ``whole`` has an equal neighbour (``again``), one row
    of every other ``whole`` that meets a different one under the same ``core``,
    and the rows at the borders of the range (``edge``).
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    core, whole, doc, at = (table.column(c).to_numpy() for c in ("core", "whole", "doc", "at"))
    order = multikey_order([core, whole, doc, at])
    core, whole = core[order], whole[order]
    new_core = np.concatenate([[True], core[1:] != core[:-1]])
    new_whole = new_core | np.concatenate([[True], whole[1:] != whole[:-1]])
    again = ~new_whole
    again[:-1] |= ~new_whole[1:]
    group = np.cumsum(new_core) - 1
    mixed = np.bincount(group, weights=new_whole) > 1
    mixed[[0, -1]] = True  # the range next to this one may hold more of the same
    edge = np.zeros(len(order), dtype=bool)
    edge[[0, -1]] = True
    open_ = new_whole & mixed[group]
    keep = again | open_ | edge
    out = table.take(pa.array(order[keep]))
    for name, values in (("again", again), ("open", open_), ("edge", edge)):
        out = out.append_column(name, pa.array(values[keep]))
    yield from out.to_batches(max_chunksize=50_000)


def _sorted_ranges(rows: DataFrame, label: str) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return materialize(rows.repartitionByRange("core", "whole", "doc", "at").mapInArrow(
        _compare, schema + ", again boolean, open boolean, edge boolean"), label)


def _remaining(batches):
    for rows, block in text_blocks(batches):
        columns = {name: [] for name in ("n_removed", "n_spans", "kept_sha256", "text", "spans")}
        for spans, a, b in zip(rows.column("spans").to_pylist(), block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            data, size, runs = block.data[a:b].tobytes(), b - a, []
            for lo, hi in sorted((s["lo"], min(s["hi"], size)) for s in spans or () if s["lo"] < size):
                if runs and lo <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], hi)
                else:
                    runs.append({"start": lo, "end": hi})
            pieces = [data[i:j] for i, j in zip([0, *(r["end"] for r in runs)], [*(r["start"] for r in runs), size])]
            columns["n_removed"].append(size - sum(map(len, pieces)))
            columns["n_spans"].append(len(runs))
            columns["kept_sha256"].append(hashlib.sha256(b"".join(pieces)).hexdigest())
            # piece by piece, so that halves of two characters never make a third
            columns["text"].append("".join(p.decode(errors="ignore") for p in pieces))
            columns["spans"].append(runs)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(span))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(block.bounds)), *map(pa.array, columns.values(), types)],
            names=["doc_id", "n_bytes", *columns])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc, lo, hi``: byte ranges covered by strings of ``LENGTH`` bytes that
    start anywhere else too.  ``texts`` has unique ``doc`` numbers and ``text``."""
    anchors = _sorted_ranges(texts.mapInArrow(_anchor_rows, _PLACE), "repeated-anchors")
    place = F.struct("at", "lo", "hi")
    places = anchors.where("open").groupBy("doc").agg(F.collect_list(place).alias("places"))
    blocks = _sorted_ranges(texts.join(places, "doc").mapInArrow(_block_rows, _SIDES), "repeated-blocks")
    strings = _sorted_ranges(blocks.where("open").mapInArrow(_string_rows, _PLACE), "repeated-strings")
    # equal neighbours on either side of a border: two rows of each range
    across = strings.where("edge").groupBy("core", "whole").agg(F.count("*").alias("n"), F.collect_list(
        F.struct("doc", "at", "lo", "hi")).alias("rows")).where("n > 1").select(F.inline("rows"))
    found = [t.where("again").select("doc", "at", "lo", "hi") for t in (anchors, blocks, strings)]
    return found[0].union(found[1]).union(found[2]).union(across).select(
        "doc", (F.col("at") + F.col("lo")).alias("lo"), (F.col("at") + F.col("hi") + LENGTH).alias("hi"))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, text, spans`` for every
    row of ``docs`` (``doc_id``, ``text``).

    Each UTF-8 byte is removed that lies in a string of 400 bytes which also
    starts anywhere else, in the same text or another; strings never cross texts
    and are judged on the input.  ``spans`` are the removed runs as byte ranges
    (``start``, ``end`` exclusive), ``n_spans`` counts them, and the digest is of
    the bytes that remain.  ``text`` is what remains, without characters of which
    only some bytes were removed.  ``n_bytes`` is the length of the input.  A null
    text counts as empty.  Rows that share an id share their removed ranges.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(texts.where("doc is not null and text is not null"))
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("lo", "hi")).alias("spans"))
    return (texts.join(spans, "doc", "left").select(F.col("doc").alias("doc_id"), "text", "spans")
            .mapInArrow(_remaining, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                    "text string, spans array<struct<start: long, end: long>>"))
