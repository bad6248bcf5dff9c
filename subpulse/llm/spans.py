"""Words, shingles and hashes of whole texts, computed over Arrow columns.

Texts are handled as UTF-8 bytes in blocks of a few megabytes, so a task needs
memory for one block (or one longer text), whatever the size of its partition.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_C1, _C2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * _C1
    h = (h ^ (h >> np.uint64(33))) * _C2
    return h ^ (h >> np.uint64(33))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n``."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class TextBlock:
    """Several texts laid end to end: ``data`` bytes, ``bounds`` of each text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> TextBlock:
        """The same texts with A-Z in lower case."""
        return TextBlock(_LOWER[self.data], self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range; equal bytes give equal hashes."""
        up, down = _power(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the position in the word list at
        which each text begins.  Words end at ASCII white space."""
        inside = _WORD_BYTE[self.data]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut batches into row slices of about ``block_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
            yield (batch.slice(at, to - at),
                   TextBlock(raw[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]))
            at = to


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of one text, in order, and where
    each text's hashes begin.  A text with fewer words gives one run of all of
    them; a text without words gives none."""
    counts = np.diff(first)
    spread = np.uint64(0x9FB21C651E98DF25)
    runs = words.copy()
    for k in range(1, size):
        # a run stops growing at the end of its text; such runs are dropped below unless they start it
        more = runs[:max(0, len(words) - k)] * spread + words[k:]
        grown = np.arange(len(more)) + k < np.repeat(first[1:], counts)[:len(more)]
        runs[:len(more)] = np.where(grown, mix(more), runs[:len(more)])
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(kept)])
    index = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], kept)
    return runs[index], begins


def shingle_sets(block: TextBlock, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, A-Z lower-cased."""
    low = block.lowered()
    starts, ends, first = low.words()
    runs, begins = shingle_hashes(low.hashes(starts, ends), first, size)
    return [np.unique(runs[a:b]) for a, b in zip(begins[:-1], begins[1:])]
