"""Token ids: equal to the tokenizer libraries, and back again."""

import hashlib
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderguard.llm import byte_bpe, token_files
from orderguard.llm.jobs import tokenizer_file
from orderguard.llm.packed_ids import BLOCK, pack_ids, unpack_block, unpack_ids
from orderguard.session import work_dir

TEXTS = [None, "", " ", "\n\n  x", "Hello, WORLD!  it's 12345 o'clock", "naïve Ünïcode ÀÉ ß ÿ", "漢字かな 🙂👍🏽", "x" * 5000,
         "<s> </s> <|endoftext|>", "tab\tand nbsp em", "a" * 3 + "\r\n" + "b  c   ", "é combined", "Hello, WORLD!  it's 12345 o'clock"]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 40000), st.integers(0, 2**32 - 1)), max_size=3 * BLOCK))
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, np.uint32)
    packed = pack_ids(ids)
    assert (unpack_ids(packed) == ids).all()
    for block in range(len(packed.block_words)):
        assert (unpack_block(packed, block) == ids[block * BLOCK:(block + 1) * BLOCK]).all()


def _docs(spark):
    rows = [(100 - k, t, 7) for k, t in enumerate(TEXTS)] + [(None, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)


def test_token_files_hold_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer

    data, path = tokenizer_file("word_bpe_49k.json"), work_dir(spark, "test-token-files")
    token_files.write_token_files(_docs(spark), path, data)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.encode_special_tokens = True
    ordered = [(None, "no id")] + sorted((100 - k, t) for k, t in enumerate(TEXTS))
    start = 0
    assert [r.doc_id for r in got] == [k for k, _ in ordered]
    for row, (_, text) in zip(got, ordered):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], np.uint32)
        assert row.ids == ids.tolist() and row.ids_crc32 == zlib.crc32(ids)
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_byte_bpe_equals_the_library_and_decodes(spark):
    import tiktoken

    data = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(data), special_tokens={})
    got = byte_bpe.encode_and_decode(_docs(spark), data, keep_texts=True).collect()
    texts = {100 - k: t or "" for k, t in enumerate(TEXTS)} | {None: "no id"}
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.ids == ids and row.n_tokens == len(ids) and row.decoded == texts[row.doc_id]
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, np.uint32)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_no_documents(spark):
    empty, path = spark.createDataFrame([], "doc_id long, text string"), work_dir(spark, "test-no-documents")
    assert byte_bpe.encode_and_decode(empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
    token_files.write_token_files(empty, path, tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, path).count() == 0
