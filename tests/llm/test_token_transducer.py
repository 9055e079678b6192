"""Token counts of the compiled transducer against the tokenizer library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from helpers_llm import documents
from starloom.llm import token_transducer
from starloom.llm.queries import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    None, "", " ", "don't", "they're 've 'v' 'll''ll ''s 's's 'r're 'lll", "'S 'Re n'\nt", "x1234 ٣٤", "ΑΣ ΣΑΣ.", "İstanbul",
    "<|endoftext|>a<|startoftext|>'s <|endoftext|", "éạ́ ́x", "a\xa0b c\x1cd\x85e\x00f", "日本語テスト", "😀😀!!", "ab" * 9000,
]


@pytest.fixture(scope="module")
def machine():
    return token_transducer.TokenTransducer(PATH)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def by_chunks(machine, text, length):
    return machine.total([machine.chunk_map(text[at : at + length]) for at in range(0, max(1, len(text)), length)])


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("abcdelrstvm''' \n<|>.!?12éÉΣ́日"), st.integers(1, 9))
def test_counts_equal_the_library(machine, library, text, length):
    assert machine.count(text) == by_chunks(machine, text, length) == library(text)


def test_maps_are_associative(machine):
    rng = random.Random(3)
    for _ in range(200):
        a, b, c = (machine.chunk_map("".join(rng.choice("ab' .\n") for _ in range(rng.randrange(6)))) for _ in range(3))
        assert machine.compose(machine.compose(a, b), c) == machine.compose(a, machine.compose(b, c))


def test_a_full_machine_is_compiled_anew(library, monkeypatch):
    monkeypatch.setattr(token_transducer, "MAX_STATES", 10)
    machine = token_transducer.TokenTransducer(PATH)
    texts = ["several different words", "and other ones", "several different words"]
    assert [machine.count(text) for text in texts] == [library(text) for text in texts]


@pytest.mark.parametrize("chunk", [5, 1 << 16])
def test_odd_texts(spark, library, chunk, monkeypatch):
    monkeypatch.setattr(token_transducer, "CHUNK", chunk)
    docs = documents(spark, ODD_TEXTS)
    docs = docs.union(docs.limit(6))
    found = token_transducer.count_tokens(docs, PATH).collect()
    expected = [(i, len((t or "").encode()), library(t)) for i, t in [*enumerate(ODD_TEXTS), *enumerate(ODD_TEXTS[:6])]]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert token_transducer.count_tokens(docs.limit(0), PATH).count() == 0


def test_given_documents(spark, small, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = token_counts(spark, small).collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in found} == {i: (library(t), library(t) > 2048) for i, t in texts.items()}
