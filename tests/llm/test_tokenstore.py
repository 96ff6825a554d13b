"""Token files: exact round trips of ids, checkpoints and damaged blocks."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from grantflow.llm.tokens import TokenEncoder, tokenizer_file
from grantflow.llm.tokenstore import Coder, decode_segment, encode_segment, frequency_table, read_token_store, write_token_store


@pytest.mark.parametrize("n", [1, 4095, 4096, 4097, 1_100_000])
def test_segment_round_trip(n):
    ids = (np.random.default_rng(n).pareto(0.7, n) * 5).astype(np.int64) % 50_000
    assert (decode_segment(encode_segment(ids.astype(np.uint32))) == ids).all()


def test_checkpoints_decode_alone_and_damage_shows():
    ids = np.random.default_rng(0).integers(0, 300, 1_000_000).astype(np.uint32)
    coder = Coder(*frequency_table(ids))
    block = coder.encode(ids)
    parts = [coder.decode(block, checkpoint=k) for k in range(len(block["at"]))]
    assert len(parts) == 2 and (np.concatenate(parts) == ids).all()
    with pytest.raises(ValueError):
        coder.decode(block | {"words": block["words"][:-4] + b"\0\1\2\3"})
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(block | {"crc32": 0})


def test_documents_round_trip(spark, tmp_path, prose):
    docs = [(5, prose(50, 1)), (1, None), (9, ""), (3, "<|endoftext|> Don't!\t x"), (4, prose(3000, 2)), (2, "é́ ß İ"), (None, "x")]
    docs += [(100 + i, "repeated text") for i in range(50)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, part int").repartition(4)
    path = str(tmp_path / "store")
    write_token_store(frame, path, tokenizer_file("word_bpe_49k.json"))
    encode, start = TokenEncoder(tokenizer_file("word_bpe_49k.json"))._tokenizer.encode, 0
    got = {r["doc_id"]: r for r in read_token_store(spark, path).collect()}
    assert len(got) == len(docs)
    for i, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        r = got[i]
        assert (r["start"], r["n_tokens"], r["ids_crc32"], bytes(r["ids"])) == (start, len(ids), zlib.crc32(ids), ids.tobytes())
        start += len(ids)
    write_token_store(frame.limit(0), path + "-empty", tokenizer_file("word_bpe_49k.json"))
    assert read_token_store(spark, path + "-empty").count() == 0

