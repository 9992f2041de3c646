import os
import random

import pytest

from surveyspark.llm.byte_bpe import (
    decode_documents, encode_documents, encoding, stitched_pieces)


@pytest.mark.parametrize(("chunk", "overlap"), [(32_768, 2_048), (50, 8)])
def test_ids_equal_whole_text_encoding_and_decode_to_the_text(spark, odd_texts, tokenizer_dir,
                                                              chunk, overlap):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    vocabulary = encoding(ranks)
    rows = [(i, t, "kept") for i, t in odd_texts if chunk > 50 or len(t or "") < 6_000]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, others string")
    got = decode_documents(encode_documents(docs, ranks, chunk, overlap), ranks).collect()
    want = {i: (vocabulary.encode_ordinary(t or ""), (t or "").encode(), "kept")
            for i, t, _ in rows}
    assert len(got) == 2 * len(rows)
    for r in got:
        assert (r.token_ids, bytes(r.text_bytes), r.others) == want[r.doc_id]


def test_chunks_are_stitched_at_true_boundaries(spark, tokenizer_dir):
    rng = random.Random(3)
    parts = ["word", " ", "  ", "\n", "'s", "!!", "12", "ß", "don't", "x" * 40, " " * 30]
    texts = ["".join(rng.choices(parts, k=200)) for _ in range(40)]
    vocabulary = encoding(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    pieces = stitched_pieces(rows, 64, 12).collect()
    assert len(pieces) > 3 * len(texts)
    for i, text in enumerate(texts):
        own = [p.text for p in sorted(pieces, key=lambda p: p.piece) if p.row == i]
        assert "".join(own) == text
        ids = [x for part in own for x in vocabulary.encode_ordinary(part)]
        assert ids == vocabulary.encode_ordinary(text)
