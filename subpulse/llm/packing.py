"""Packing documents into training sequences of several permitted lengths.

Variable-capacity best fit: pieces are taken from long to short, and each goes
into the open sequence it fills best.  When none has room, the length that costs
least per token it can hold is opened.  At the end every sequence shrinks to the
shortest permitted length that holds its contents.

Token counts are taken first; only (document, start, length) rows are dealt to
the packing tasks, and a task packs a fixed number of pieces at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tokens import encoder

LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_AT_ONCE = 500_000  # packed together; more leave next to no room unused
_PIECE = "doc_id: bigint, start: bigint, n_tokens: bigint"


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, a part per
    token and attention, which grows with the square of the length."""
    return 64 + length + length * length / 65536


def best_fit(pieces: Sequence[tuple[int, int, int]], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, list]]:
    """Pack ``(doc_id, start, n_tokens)`` pieces, none longer than the longest
    length; returns ``(length, pieces)`` per sequence."""
    lengths = sorted(lengths)
    ordered = sorted(pieces, key=lambda p: (-p[2], p[0] is None, p[0] or 0, p[1]))
    left = sum(p[2] for p in ordered)
    bins: list[list] = []
    used: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when some open sequence has room for exactly r more tokens
    for piece in ordered:
        size = piece[2]
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: sequence_cost(n) / min(n, left))
            at = len(bins)
            bins.append([])
            used.append(0)
        bins[at].append(piece)
        used[at] += size
        left -= size
        if room > size:
            by_room.setdefault(room - size, []).append(at)
            rooms |= 1 << (room - size)
    return [(next(n for n in lengths if n >= size), held) for size, held in zip(used, bins)]


def _count(tokenizer_path: str):
    def run(batches):
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            sizes = [len(ids) + 1 for ids in encode(text.as_py() for text in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())],
                                             names=["doc_id", "n_tokens"])
    return run


def _pack(lengths: Sequence[int]):
    piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

    def packed(pieces):
        sequences = best_fit(pieces, lengths)
        for at in range(0, len(sequences), 10_000):
            some = sequences[at:at + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in some], pa.int32()), pa.array([sum(p[2] for p in held) for _, held in some],
                                                                      pa.int32()),
                 pa.array([[dict(zip(("doc_id", "start", "n_tokens"), p)) for p in held] for _, held in some],
                          pa.list_(piece))],
                names=["length", "n_tokens", "pieces"])

    def run(batches):
        longest, pieces = max(lengths), []
        for batch in batches:
            for doc, size in zip(batch.column("doc_id").to_pylist(), batch.column("n_tokens").to_pylist()):
                for at in range(0, size, longest):
                    pieces.append((doc, at, min(longest, size - at)))
                    if len(pieces) == PIECES_AT_ONCE:
                        yield from packed(pieces)
                        pieces = []
        yield from packed(pieces)
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """``sequence_id, length, n_tokens, doc_ids, pieces``: one row per training
    sequence; ``pieces`` lists the token ranges of documents in it.

    Every row of ``docs`` (``doc_id``, ``text``) is packed once, with one end
    token: a null or empty text is that token alone.  A document longer than the
    longest length is cut into pieces of that length and a rest.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sizes = texts.mapInArrow(_count(tokenizer_path), "doc_id long, n_tokens long")
    packed = (sizes.repartition(F.xxhash64("doc_id", "n_tokens"))
              .mapInArrow(_pack(tuple(lengths)), f"length int, n_tokens int, pieces array<struct<{_PIECE}>>"))
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "length", "n_tokens",
                         F.col("pieces.doc_id").alias("doc_ids"), "pieces")
