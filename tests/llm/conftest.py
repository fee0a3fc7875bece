"""Rows that the tests of all corpus operators share; the documents are made up."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from tunedata.llm.token_ids import read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, ids string, task int, spans string"
LONG = "one two three four five six seven eight nine ten eleven twelve. "


def odd_rows():
    texts = [
        None, "", " ", "\n", "word", "two  spaces\tand a tab", "<|endoftext|> é 漢字 😀 don't", LONG, LONG, LONG + "end",
        "x" * 30_000, LONG * 400, "Mail a.b@c.example.org or call +1 (234) 555-1234 now", "4111 1111 1111 1111 and 10.0.0.300",
    ]
    rows = [(k, t, None if k % 3 else "en", "src", 0, "clash", 1, "clash") for k, t in enumerate(texts)]
    return [*rows, rows[7], (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_json():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def encode(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
