"""Token ids by remembered pieces against the tokenizers library."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from grantflow.llm import tokens

FRAGMENTS = [" ", "  ", "\n", "\n\n", "\t", "a", "B", "it's", "'s", "'", "’", "é", "É", "×", "÷", "œ", "12", "3", ",", ".", "...",
             "(", "-", "_", " ", "　", "́", "=", "̸", "word", "Zeit", "ß", "日本", "<|endoftext|>", "«", "\x1c",
             "\x00", "\u0085", "'ll", "'T", "ﬁ", "İ", "🙂", "\r"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 500)
    encoder = tokens.TokenEncoder(tokens.tokenizer_file(name))
    assert encoder.by_piece
    rng = random.Random(name)
    for _ in range(60):
        texts = ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 14))) for _ in range(60)] + [None]
        ids, ends = encoder.encode(pa.array(texts))
        plain = encoder._ids([t or "" for t in texts])
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == plain
