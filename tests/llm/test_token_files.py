import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surveyspark.llm.token_files import (
    BLOCK, WordEncoder, decode_blocks, encode_blocks, read_ids, read_index, read_token_files,
    write_token_files)

END = 2


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=40), st.integers(0, 32))
def test_blocks_round_trip(seeds, width):
    rng = np.random.default_rng(seeds)
    ids = rng.integers(0, 2**width, 2 * BLOCK, dtype=np.uint64).astype(np.uint32)
    ids[rng.integers(0, 2 * BLOCK, 5)] = seeds[0]
    blocks = encode_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    assert decode_blocks(b"".join(blocks), starts).tolist() == ids.tolist()


def test_word_by_word_ids_equal_those_of_whole_texts(odd_texts, tokenizer_dir):
    encoder = WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json")
    texts = [t for _, t in odd_texts if t] + [
        "Don't. stop, (it's) 3.14 naïve, ÀÉ. İstanbul ﬁne a b c d e\x1cf ΣΑΣ. ... ?!, x.,",
        "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>", "café क़ क़ ª µ ŉ"]
    for text in texts * 2:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


@pytest.mark.parametrize("table", ["documents", "odd", "empty"])
def test_files_hold_all_documents_in_order(spark, small_dir, odd_texts, tokenizer_dir, tmp_path, table):
    docs = (spark.read.parquet(f"{small_dir}/documents.parquet") if table == "documents" else
            spark.createDataFrame(odd_texts if table == "odd" else [], "doc_id long, text string"))
    file = f"{tokenizer_dir}/word_bpe_49k.json"
    files = write_token_files(docs.repartition(3), str(tmp_path), file, END)
    got = read_token_files(files, ids_at_once=500).collect()
    encoder, at = WordEncoder(file), 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert len(got) == len(rows)
    for want, row in zip(rows, sorted(got, key=lambda r: r.start), strict=True):
        ids = encoder.encode(want.text or "") + END.to_bytes(4, "little")
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (
            want.doc_id, at, len(ids) // 4, ids)
        at += len(ids) // 4
    if rows:  # any stretch can be read alone
        file = files.orderBy("n_ids", ascending=False).first()
        blocks = read_index(file.path)["blocks"]
        whole = read_ids(file.path, 0, file.n_ids, blocks)
        assert read_ids(file.path, 700, 705, blocks).tolist() == whole[700:705].tolist()
