"""Token-id files with random access.

Ids are stored as directly addressable codes.  Every id is cut into 8-bit
chunks: level 0 holds the lowest chunk of all ids, level 1 the next chunk of
those ids that have one, and so on.  A bitmap per level tells which ids go on,
and a directory of running counts finds an id's place on the next level, so any
token is read without decoding its neighbours.

A data set is a Parquet folder with one row per segment: the segment's
documents, where each one ends, and the codes as a binary value.  Spark's
writer commits it, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .tokens import encoder

SEGMENT_TOKENS = 1 << 17
_RANK_BITS = 512
_MAGIC = b"DAC1"
_SEGMENT = ("part int, segment int, n_tokens long, doc_ids array<long>, ends array<long>, codes binary")


def pack_codes(ids: np.ndarray) -> bytes:
    """The directly addressable codes of an array of unsigned 32-bit ids."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype=np.uint32) if len(more) else []
        ranks = np.concatenate([[0], np.cumsum(blocks, dtype=np.uint32)]).astype("<u4")
        levels.append(struct.pack("<QI", len(rest), len(ranks)) + (rest & 0xFF).astype(np.uint8).tobytes()
                      + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return _MAGIC + bytes([len(levels)]) + b"".join(levels)


class PackedCodes:
    """Read access to the output of :func:`pack_codes`."""

    def __init__(self, data: bytes):
        if data[:4] != _MAGIC:
            raise ValueError("not a token-id segment")
        self._levels, at = [], 5
        for _ in range(data[4]):
            n, n_ranks = struct.unpack_from("<QI", data, at)
            at += 12
            chunks = np.frombuffer(data, np.uint8, n, at)
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at + n)
            at += n + len(bits)
            self._levels.append((chunks, bits, np.frombuffer(data, "<u4", n_ranks, at)))
            at += 4 * n_ranks

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def __getitem__(self, at: int) -> int:
        """One id; reads one chunk and one directory entry per level."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for shift, (chunks, bits, ranks) in enumerate(self._levels):
            value |= int(chunks[at]) << (8 * shift)
            if not bits[at >> 3] >> (at & 7) & 1:
                break
            block = at // _RANK_BITS
            before = np.unpackbits(bits[block * _RANK_BITS // 8:(at >> 3) + 1], bitorder="little")
            at = int(ranks[block]) + int(before[:at - block * _RANK_BITS].sum())
        return value

    def all(self) -> np.ndarray:
        """Every id of the segment."""
        values = np.zeros(0, dtype=np.uint32)
        for chunks, bits, _ in reversed(self._levels):
            higher, values = values, chunks.astype(np.uint32)
            if len(higher):
                values[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= higher << 8
        return values


def _encode(tokenizer_path: str, end_id: int):
    def run(batches):
        encode, part = encoder(tokenizer_path).encode, TaskContext.get().partitionId()
        end, made = np.array([end_id], dtype="<u4"), 0
        ids, docs, ends, size = [], [], [], 0

        def segment():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([made], pa.int32()), pa.array([size], pa.int64()),
                 pa.array([docs], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                 pa.array([pack_codes(np.concatenate(ids))], pa.binary())],
                names=["part", "segment", "n_tokens", "doc_ids", "ends", "codes"])

        for batch in batches:
            for doc, own in zip(batch.column("doc_id"), encode(text.as_py() for text in batch.column("text"))):
                ids += [own, end]
                size += len(ids[-2]) + 1
                docs.append(doc.as_py())
                ends.append(size)
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    made += 1
                    ids, docs, ends, size = [], [], [], 0
        if docs:
            yield segment()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode every whole text and write the ids in ascending ``doc_id`` order.

    ``end_id`` closes each document.  A null or empty text is its end id alone;
    a row without an id comes first; rows that share an id stay separate.
    """
    ship_package(docs.sparkSession)
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(tokenizer_path, end_id), _SEGMENT).write.parquet(path))


def _summaries(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = PackedCodes(row["codes"]).all().astype("<u4")
            begins = [0, *row["ends"][:-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["start"] + b for b in begins], pa.int64()),
                 pa.array([e - b for b, e in zip(begins, row["ends"])], pa.int64()),
                 pa.array([zlib.crc32(ids[b:e].tobytes()) for b, e in zip(begins, row["ends"])], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files.

    ``start`` counts the ids of all documents before it.  Running totals are
    taken over the parts first (one row each), then inside each part.
    """
    ship_package(spark)
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (segments.select("part", "segment", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("before"))
              .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("before")).alias("start")))
    return (segments.join(starts, ["part", "segment"]).select("start", "doc_ids", "ends", "codes")
            .mapInArrow(_summaries, "doc_id long, start long, n_tokens long, ids_crc32 long"))
