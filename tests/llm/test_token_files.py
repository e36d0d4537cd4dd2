import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import ODD_DOCS, odd_docs, prose
from vitrine.llm import token_files
from vitrine.session import new_work_dir


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 90), max_size=700))
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, dtype="<u4")
    packed = token_files.pack(ids)
    assert token_files.unpack(packed, len(ids)).tolist() == ids.tolist()
    assert token_files.unpack(packed, len(ids), 1, 2).tolist() == ids[token_files.BLOCK : 2 * token_files.BLOCK].tolist()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))


def test_words_encode_as_the_whole_text_does(tokenizer):
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    assert encoder.by_word and encoder.plain
    texts = [t for _, t in ODD_DOCS if t] + ["It's DON'T ΟΔΟΣ a.b,c.. x,,", "<|endoftext|> <|ENDOFTEXT|>", "é ́a  b", "İI"]
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_a_tokenizer_that_keeps_white_space_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.WordEncoder(path)
    text = "Two  words\n here"
    assert not encoder.by_word
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_files_describe_every_document_in_order(spark, tokenizer, monkeypatch):
    path = new_work_dir(spark, "token-test")
    docs = odd_docs(spark).repartition(5)
    token_files.write_token_files(docs, path)
    want, start = [], 0
    for doc_id, text in sorted(ODD_DOCS, key=lambda d: (d[0] or 0)):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [tuple(r) for r in got] == want


def test_a_range_is_read_from_its_blocks(spark, tokenizer):
    path = new_work_dir(spark, "token-test")
    texts = [prose(i, 900) for i in range(3)]
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), path)
    ids = [i for t in texts for i in [*tokenizer.encode(t, add_special_tokens=False).ids, 1]]
    parts = [r.part for r in spark.read.parquet(path).select("part").distinct().collect()]
    if len(parts) == 1:
        assert token_files.token_range(spark, path, parts[0], 300, 1400).tolist() == ids[300:1400]


def test_no_documents(spark):
    path = new_work_dir(spark, "token-test")
    token_files.write_token_files(odd_docs(spark).limit(0), path)
    assert token_files.read_token_files(spark, path).count() == 0
