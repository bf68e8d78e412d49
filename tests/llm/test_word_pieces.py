"""BPE encoding against the tokenizers library, on texts with odd characters."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from relaydesk.llm.word_pieces import TOKENIZER_FILE, WordPieces, decoded_documents, encoded_batches, encoded_documents, share_vocabulary


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def pieces(path):
    with open(path, encoding="utf-8") as file:
        return WordPieces(file.read())


def ids(pieces, text):
    return pieces.encode([text])[0].as_py()


TEXTS = [
    "",
    " \n\t ",
    "The quick brown fox's den isn't far.  It'll do, they've said; I'M SURE!",
    "aaaaaaaaaaaaaaaaaaaaaaa hahahahahahaha ......... ----====",
    "Straße ΟΔΟΣ İstanbul ǅ ﬁ é ẛ̣ 日本語 한국어 🙂👩‍👩‍👧",
    "a\x1cb\x1dc\x1ed\x1fe\x85f g h​i j﻿",
    "before <|endoftext|> after<|startoftext|>x <|other|>",
    "0123 ½ ² ٣ x²y3 \x00\x01",
    ":\U00013460 a\u1c89 \ua7cb \u0363\u07fd e\u0301",
]


@pytest.mark.parametrize("text", TEXTS)
def test_ids_and_decoded_text_equal_the_library(library, pieces, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids(pieces, text) == expected
    assert pieces.decode(np.array(expected, int)) == library.decode(expected, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60) | st.text("abehnorst' .,<|>ΣςéE1", max_size=80))
def test_any_text_encodes_as_in_the_library(library, pieces, text):
    assert ids(pieces, text) == library.encode(text, add_special_tokens=False).ids


def test_documents_encode_row_for_row(spark, library):
    long_text = "word salad, again and again. " * 50_000
    rows = [(1, "Some text"), (1, "Some text"), (2, None), (None, "no id"), (3, ""), (4, long_text)]
    encoded = encoded_documents(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, token_ids string"))
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert sorted((repr(r["doc_id"]), r["n_tokens"], r["token_ids"]) for r in encoded.collect()) == sorted((repr(i), len(t), t) for i, t in expected)
    texts = {r["doc_id"]: r["text"] for r in decoded_documents(encoded).collect()}
    assert texts == {i: library.decode(t, skip_special_tokens=False) for i, t in expected}


def test_no_documents_encode_to_no_rows(spark):
    assert encoded_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_batches_are_encoded_in_small_parts(spark):
    # Made-up text of 6 MB in one batch.
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(6)), "text": ["one two " * 125_000] * 6})
    parts = list(encoded_batches(iter([batch]), share_vocabulary(spark)))
    assert len(parts) > 1 and sum(part.num_rows for part in parts) == 6
