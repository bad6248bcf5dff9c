"""Token ids of whole texts, with the work per distinct word done once."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_WORDS = 400_000
BLOCK_CHARS = 4 << 20
_RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")
_ASCII_RUNS = re.compile(r"[A-Za-z]+|[0-9]|[^A-Za-z0-9]+")
_STOP = r"(\pL)([.,]) "
# Byte-level models write each byte as a printable character: these bytes as themselves, the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)) - _PRINTABLE))}


class TokenEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    Tokenizers that drop white space treat each word on its own, so the ids of
    a word are kept and used again (for up to ``MEMO_WORDS`` words at a time), and
    the new words of many texts are encoded in one call.  Other tokenizers encode
    each text whole.  No special tokens are added.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._words: dict[str, bytes] = {}
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        apart = self._same("a b 1 .", ["a", "b", "1", "."])
        self._by_word = apart and not self._whole([" "])[0]
        # whether a word may be cut where letters meet other characters, and its letters go straight to the model
        marks = [chr(c) for c in range(33, 127) if not chr(c).isalpha() and chr(c) != "'"]
        self._by_run = (all(self._same(f"Ab{m}cD", ["Ab", m, "cD"]) for m in marks)
                        and self._same("a12.3b", ["a", "1", "2", ".", "3", "b"])
                        and self._whole(["AbcDefg", "éàñßö漢字"]) == [self._model("abcdefg"), self._model("éàñßö漢字")])
        self._by_line = self._whole(["a\n.b\n\n.1\n"]) == self._whole(["a .b  .1 "])

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _same(self, text: str, parts: list[str]) -> bool:
        return self._whole([text])[0] == b"".join(self._whole(parts))

    def _model(self, piece: str) -> bytes:
        """The ids of a run of letters in lower case."""
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(_BYTES)
        return array("I", [t.id for t in self._tokenizer.model.tokenize(piece)]).tobytes()

    def _plain(self, text: str) -> str | None:
        """The text with its words between spaces, in lower case where the tokenizer puts
        them so; none if it has to be encoded whole."""
        if any(token in text for token in self._added):  # they are found before white space is dropped
            return None
        if self._by_run:
            text = text if is_normalized("NFC", text) else normalize("NFC", text)
            text = text.replace("\u03a3", "\u03c3").lower()  # str.lower has another sigma for ends of words
            if not is_normalized("NFC", text):  # a second normalisation would join letters and marks
                return None
        return text.replace("\n", " ") if self._by_line else text

    def _learn(self, words: set[str]) -> None:
        """Find the ids of new words.  A word is made of its runs of letters, its digits and
        its runs of other characters, which are words of their own; one with an apostrophe
        is not."""
        known = self._words
        whole = {word for word in words if not self._by_run or word.isalpha() or "'" in word}
        cut = {word: (_ASCII_RUNS if word.isascii() else _RUNS).findall(word) for word in words - whole}
        new = whole.union(chain.from_iterable(cut.values())) - known.keys()
        letters = [run for run in new if self._by_run and run.isalpha()]
        others = list(new.difference(letters))
        known.update(zip(letters, map(self._model, letters)))
        known.update(zip(others, self._whole(others)))
        known.update([(word, b"".join([known[run] for run in runs])) for word, runs in cut.items()])

    def _block(self, texts: list[str]) -> list[np.ndarray]:
        if not self._by_word:
            return [np.frombuffer(ids, dtype="<u4") for ids in self._whole(texts)]
        if len(self._words) > MEMO_WORDS:
            self._words.clear()
        plain = [self._plain(text) for text in texts]
        spaced = pa.array([text or "" for text in plain], pa.large_string())
        if self._by_run:  # one stop after a letter is a word of its own
            spaced = pc.replace_substring_regex(spaced, _STOP, r"\1 \2 ")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()  # each word of the block is looked up once
        distinct, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        self._learn(set(distinct) - self._words.keys())
        known = [self._words[word] for word in distinct]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, pool = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(known), dtype="<u4")
        ends = np.concatenate([[0], np.cumsum(sizes[place])])
        ids = pool[np.arange(ends[-1]) + np.repeat(starts[place] - ends[:-1], sizes[place])]
        found = np.split(ids, ends[words.offsets.to_numpy()[1:-1]])
        return [own if text is not None else np.frombuffer(self._whole([whole])[0], dtype="<u4")
                for own, text, whole in zip(found, plain, texts)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null counts as empty.  Texts are taken up in
        blocks of about ``BLOCK_CHARS`` characters."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= BLOCK_CHARS:
                yield from self._block(held)
                held, size = [], 0
        yield from self._block(held)


_loaded: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of ``path``, loaded once per process."""
    if path not in _loaded:
        _loaded[path] = TokenEncoder(path)
    return _loaded[path]
