"""Model backends for embedding jobs.

A backend is described by a small picklable *spec* that Spark ships to the
workers; :func:`load_encoder` turns it into a live model at most once per
Python worker process and keeps it for later tasks.  A backend offers:

* ``tokenize(text) -> list[int]``
* ``token_states(ids, mask) -> float32 [batch, length, dim]``: the
  last-layer state at every position of fixed-length token batches, zeros at
  padding;
* ``last_token_states(sequences) -> [float32 [dim]]``: for each of several
  whole, unpadded id sequences, the state at its last token (zeros for no tokens);
* ``embed_texts(texts) -> [float32 [dim]]``: one vector per text, pooled as the
  backend chooses.

Models that generate or classify offer only ``answer_texts(texts) -> [str]``: an answer,
or a label, for each text.

:class:`StandInEncoder` is a deterministic test double with no semantic
value: its numbers can be reproduced in SQL, which lets tests check batching,
padding and pooling exactly.  Real models plug in through
:class:`CallableEncoderSpec`.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import numpy as np

_LOADED: dict = {}


def load_encoder(spec):
    """The live backend for ``spec``, created once per worker process."""
    key = spec.cache_key()
    enc = _LOADED.get(key)
    if enc is None:
        enc = spec.load()
        _LOADED[key] = enc
    return enc


def _h(s: str) -> int:
    """First eight hex digits of the MD5 of the UTF-8 bytes, as an integer."""
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


class StandInEncoder:
    """Hash-based stand-in for a language model.

    Tokens are the text split on runs of space, tab, CR and LF; a token's id
    is ``1 + h(token) % vocab``; component ``j`` of the vector of id ``i`` is
    ``h(f"{i}:{j}") % 2001 - 1000``.  The state at position ``t`` is the mean
    of the token vectors 1..t (exact integer sums, divided in double, stored
    as float).  Id 0 is end-of-sequence and padding.
    """

    _SPLIT = re.compile(r"[ \t\r\n]+")

    def __init__(self, model_id: str = "stand-in-16", dim: int = 16, vocab: int = 50000):
        self.model_id, self.dim, self.vocab = model_id, dim, vocab
        self.eos_id = 0
        self._vectors: dict[int, np.ndarray] = {}

    def tokenize(self, text: str) -> list[int]:
        return [1 + _h(t) % self.vocab for t in self._SPLIT.split(text) if t]

    def _vector(self, token_id: int) -> np.ndarray:
        v = self._vectors.get(token_id)
        if v is None:
            v = np.array([_h(f"{token_id}:{j}") % 2001 - 1000 for j in range(self.dim)], dtype=np.int64)
            self._vectors[token_id] = v
        return v

    def _matrix(self, ids) -> np.ndarray:
        if len(ids) == 0:
            return np.zeros((0, self.dim), dtype=np.int64)
        return np.stack([self._vector(int(i)) for i in ids])

    def last_token_state(self, ids) -> np.ndarray:
        if len(ids) == 0:
            return np.zeros(self.dim, dtype=np.float32)
        total = self._matrix(ids).sum(axis=0)
        return (total.astype(np.float64) / len(ids)).astype(np.float32)

    def token_states(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        batch, length = ids.shape
        out = np.zeros((batch, length, self.dim), dtype=np.float32)
        for b in range(batch):
            n = int(mask[b].sum())
            if n == 0:
                continue
            sums = np.cumsum(self._matrix(ids[b, :n]), axis=0)
            out[b, :n] = (sums.astype(np.float64) / np.arange(1, n + 1)[:, None]).astype(np.float32)
        return out

    def last_token_states(self, sequences) -> list[np.ndarray]:
        return [self.last_token_state(ids) for ids in sequences]

    def embed_text(self, text: str) -> np.ndarray:
        return self.last_token_state(self.tokenize(text))

    def embed_texts(self, texts) -> list[np.ndarray]:
        return [self.embed_text(text) for text in texts]


@dataclass(frozen=True)
class StandInSpec:
    """Spec of the stand-in encoder."""
    model_id: str = "stand-in-16"
    dim: int = 16
    vocab: int = 50000

    def cache_key(self):
        return ("stand-in", self.model_id, self.dim, self.vocab)

    def load(self):
        return StandInEncoder(self.model_id, self.dim, self.vocab)


class StandInAnswers:
    """Answers each text with its MD5; in place of a language model in tests."""

    def answer_texts(self, texts) -> list[str]:
        return [hashlib.md5(text.encode("utf-8")).hexdigest() for text in texts]


class StandInMood:
    """Labels texts by the first component of their stand-in vector, without regard
    to their meaning; in place of a sentiment classifier in tests."""

    def __init__(self):
        self._encoder = StandInEncoder()

    def answer_texts(self, texts) -> list[str]:
        first = [vector[0] for vector in self._encoder.embed_texts(texts)]
        return ["positive" if x > 100 else "negative" if x < -100 else "neutral" for x in first]


@dataclass(frozen=True)
class CallableEncoderSpec:
    """Spec of a user backend: ``factory()`` returns an object with the
    methods listed in the module docstring.  ``factory`` must be picklable
    (a module-level function), and is called once per worker and ``model_id``."""
    model_id: str
    factory: object = field(compare=False)

    def cache_key(self):
        return ("callable", self.model_id)

    def load(self):
        return self.factory()
