"""Fill-in-the-middle training texts, arranged as a piece table.

A document is a list of pieces, each naming a range of an immutable buffer: its
own text, or the sentinels.  Cutting a document splits pieces, arranging it
permutes them, and the inverse permutation restores it.  No text is copied until
the arranged document is written, and digests are streamed piece by piece.
"""

from __future__ import annotations

import hashlib
import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .spans import text_blocks

PLAIN = "plain"
PREFIX, MIDDLE, SUFFIX = range(3)
#: The order of the three parts in each form; every part follows its own sentinel.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
SENTINELS = ("<P>", "<M>", "<S>")
_PIECE = pa.struct([("buffer", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
_ARRANGED = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
             "pieces array<struct<buffer: string, start: bigint, length: bigint>>, output string, output_sha256 string")


class Piece(NamedTuple):
    """``length`` bytes of a buffer from ``start``."""

    buffer: str
    start: int
    length: int


def split(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after byte ``at`` of the document they describe."""
    for i, piece in enumerate(pieces):
        if at <= piece.length:
            left, right = piece._replace(length=at), Piece(piece.buffer, piece.start + at, piece.length - at)
            return pieces[:i] + [left], [right] + pieces[i + 1:]
        at -= piece.length
    return pieces, []


def permute(parts: list, order: tuple[int, ...]) -> list:
    return [parts[i] for i in order]


def inverse(order: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(order.index(i) for i in range(len(order)))


def digest(pieces: list[Piece], buffers: dict[str, bytes]) -> str:
    """SHA-256 of the described document, read range by range."""
    found = hashlib.sha256()
    for buffer, start, length in pieces:
        found.update(memoryview(buffers[buffer])[start:start + length])
    return found.hexdigest()


def written(pieces: list[Piece], buffers: dict[str, bytes]) -> bytes:
    return b"".join([memoryview(buffers[p.buffer])[p.start:p.start + p.length] for p in pieces])


def _characters(part: bytes) -> int:
    """Code points of UTF-8 bytes: all bytes but continuation bytes."""
    return int(np.count_nonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80))


class Arranger:
    """Cuts and arranges documents.

    The choice for a document follows from ``seed`` and its id alone: four
    numbers from the SHA-256 of ``seed:id`` give the two cuts, whether it is
    arranged at all, and in which form.
    """

    def __init__(self, seed: int = 7, arranged_percent: int = 100, spm_percent: int = 50,
                 sentinels: tuple[str, str, str] = SENTINELS):
        marks = [s.encode() for s in sentinels]
        for i, mark in enumerate(marks):
            for k, other in enumerate(marks):
                if any(other.startswith(mark[at:]) for at in range(int(i == k), len(mark))):
                    raise ValueError("a sentinel begins with the end of another; texts could not be restored")
        self.seed, self.arranged_percent, self.spm_percent, self.marks = seed, arranged_percent, spm_percent, marks
        starts = np.cumsum([0] + [len(m) for m in marks]).tolist()
        self.pieces = [Piece("sentinels", at, len(m)) for at, m in zip(starts, marks)]

    def arrange(self, doc_id: int | None, text: bytes) -> tuple[int, str, int | None, int | None, list[Piece]]:
        """``units, form, prefix_chars, middle_chars, pieces`` of one document in UTF-8."""
        whole = [Piece("text", 0, len(text))]
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
        if text and not text.endswith(b"\n"):
            ends = np.append(ends, len(text))
        key = f"{self.seed}:{'' if doc_id is None else doc_id}"
        numbers = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
        if not text or numbers[2] % 100 >= self.arranged_percent or any(m in text for m in self.marks):
            return len(ends), PLAIN, None, None, whole
        first, last = (int(ends[n - 1]) if n else 0 for n in sorted(n % (len(ends) + 1) for n in numbers[:2]))
        prefix, rest = split(whole, first)
        middle, suffix = split(rest, last - first)
        form = "spm" if numbers[3] % 100 < self.spm_percent else "psm"
        parts = permute([[mark, *part] for mark, part in zip(self.pieces, (prefix, middle, suffix))], FORMS[form])
        return (len(ends), form, _characters(text[:first]), _characters(text[first:last]),
                [piece for part in parts for piece in part])

    def restore(self, output: bytes, form: str | None) -> list[Piece]:
        """The pieces of ``output`` that make up the original document."""
        if form not in FORMS:
            return [Piece("output", 0, len(output))]
        order = FORMS[form]
        at, parts = output.index(self.marks[order[0]]) + len(self.marks[order[0]]), []
        for mark in permute(self.marks, order[1:]):
            end = output.index(mark, at)
            parts.append(Piece("output", at, end - at))
            at = end + len(mark)
        return permute([*parts, Piece("output", at, len(output) - at)], inverse(order))


def _rows(batches, column: str):
    """Row slices of a few megabytes, with ``column`` as a list of UTF-8 bytes."""
    for rows, block in text_blocks(batches, column):
        yield rows, [block.data[a:b].tobytes() for a, b in zip(block.bounds[:-1], block.bounds[1:])]


def arrange_documents(docs: DataFrame, arranger: Arranger | None = None) -> DataFrame:
    """Cut every document into lines, choose a prefix, a middle and a suffix, and
    write them in the order a model learns to fill the middle from.

    Returns ``doc_id, n`` (lines), ``form``, ``prefix_chars, middle_chars``,
    ``pieces`` (ranges of ``text`` and ``sentinels``), ``output`` and its SHA-256,
    one row per row of ``docs`` (``doc_id``, ``text``); other columns are left
    out.  A text that is null, empty or holds a sentinel stays ``plain``, without
    character counts.  Rows that share an id are cut by the same numbers, and a
    null id counts as an empty one.
    """
    ship_package(docs.sparkSession)
    arranger = arranger or Arranger()
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("pieces", pa.list_(_PIECE)), ("output", pa.string()),
                        ("output_sha256", pa.string())])

    def run(batches):
        sentinels = b"".join(arranger.marks)
        for some, texts in _rows(batches, "text"):
            rows = []
            for doc, text in zip(some.column("doc_id").to_pylist(), texts):
                *facts, pieces = arranger.arrange(doc, text)
                buffers = {"text": text, "sentinels": sentinels}
                rows.append((doc, *facts, [p._asdict() for p in pieces], written(pieces, buffers), digest(pieces, buffers)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary()).cast(f.type) if f.name == "output" else pa.array(c, f.type)
                 for c, f in zip(zip(*rows), schema)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, _ARRANGED)


def restore_documents(arranged: DataFrame, arranger: Arranger | None = None) -> DataFrame:
    """The original texts, from ``output`` and ``form`` alone.

    Adds ``text`` and ``text_sha256`` to the columns of ``arranged``.  A null
    output restores to an empty text; an output without the sentinels of its form
    fails the job, since it was not made by :func:`arrange_documents`.
    """
    ship_package(arranged.sparkSession)
    arranger = arranger or Arranger()
    kept = arranged.drop("text", "text_sha256")

    def run(batches):
        for some, outputs in _rows(batches, "output"):
            texts, digests = [], []
            for output, form in zip(outputs, some.column("form").to_pylist()):
                pieces, buffers = arranger.restore(output, form), {"output": output}
                texts.append(written(pieces, buffers))
                digests.append(digest(pieces, buffers))
            yield pa.RecordBatch.from_arrays(
                [*some.columns, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                names=[*some.schema.names, "text", "text_sha256"])

    added = [T.StructField(name, T.StringType()) for name in ("text", "text_sha256")]
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added]))
