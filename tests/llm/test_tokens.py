"""Token ids against the library's own, text by text."""

import os
import random

import pytest

from subpulse.llm import packing
from subpulse.llm.packing import best_fit, pack_documents
from subpulse.llm.tokens import TokenEncoder

PLAIN = "abcXYZ éÉñß.,;:!?()[]\"'’-_#$%&*+/<=>@^`|~0123456789 \t\n\r\x0b\f"
ODD = "İıΣςσǅŉẞﬁ½²³Ⅷ٣߅́̇​‍  \u0085\u001c漢字かな한글ัก👩‍🚀🇩🇪İÅÅÅ<|>"
WORDS = ["don't", "'s", "''tis", "we'll've", "TÜRKİYE CUMHURİYETİ.", "BELEDİYESİ, ANKARA", "ΟΔΟΣ.", "<|endoftext|>", "x<|startoftext|>y"]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_library_s(file):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    library, rng = Tokenizer.from_file(path), random.Random(3)
    texts = ["", None, " ", *WORDS]
    for k in range(20_000):
        letters = PLAIN if k % 2 else PLAIN + ODD
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(25)))
        texts.append(text if k % 9 else f"{rng.choice(WORDS)}{text}")
    got = [ids.tolist() for ids in TokenEncoder(path).encode(texts)]
    assert len(got) == len(texts)
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    wrong = [(t, a, b) for t, a, b in zip(texts, got, want) if a != b]
    assert not wrong, (len(wrong), wrong[:5])


def test_pieces_are_packed_a_bounded_number_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_AT_ONCE", 7)
    monkeypatch.setattr(packing, "best_fit", lambda pieces, lengths, pack=best_fit: pack(pieces, lengths) if len(pieces) <= 7 else 1 / 0)
    docs = spark.createDataFrame([(i, "word " * (i * 37 % 900)) for i in range(100)], "doc_id long, text string")
    packed = packing._pack(packing.LENGTHS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert sum(len(r.pieces) for r in pack_documents(docs, path).collect()) == 100
    import pyarrow as pa
    rows = pa.record_batch({"doc_id": list(range(50)), "n_tokens": [100 * i + 1 for i in range(50)]})
    held = [p for batch in packed([rows]) for own in batch.column("pieces").to_pylist() for p in own]
    assert sorted(p["doc_id"] for p in held) == list(range(50))
