import os

import pytest

from stockrecon.llm import encoding, token_counts
from stockrecon.llm.byte_bpe import vocabulary, vocabulary_path
from tests.llm.rows import documents, odd_texts, prose

TEXTS = [*odd_texts(), "a<|endoftext|>b <|endoftext|>", "it's we'll DON'T 'sure", "x  y   \n\n z \t", "1234567 ²³ ½", " leading", "trailing ",
         "antidisestablishmentarianism" * 9, "\x00\x7f\u0085", "नमस्ते दुनिया", *[prose(s, 200) for s in range(5)]]


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, library):
    docs = documents(spark, TEXTS).withColumnRenamed("lang", "IDS")
    rows = encoding.decode(encoding.encode(docs)).orderBy("doc_id").collect()
    want = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [r["ids"] for r in rows] == want
    assert [r["decoded"] for r in rows] == [t or "" for t in TEXTS]


def test_ids_cut_within_a_character_decode_like_the_library(spark, library):
    ids = library.encode("東京🙂", add_special_tokens=False).ids
    rows = [(i, ids[:i]) for i in range(len(ids) + 1)] + [(99, None)]
    got = encoding.decode(spark.createDataFrame(rows, "n int, ids array<int>")).orderBy("n").collect()
    assert [r["decoded"] for r in got] == [library.decode(i or [], skip_special_tokens=False) for _, i in rows]


def test_counts_equal_the_library(spark, library):
    docs = documents(spark, TEXTS)
    got = token_counts.count_tokens(docs.union(docs)).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in got[::2]] == [r["n_tokens"] for r in got[1::2]] == [len(library.encode(t or "", add_special_tokens=False)) for t in TEXTS]
    assert token_counts.count_tokens(docs.limit(0)).count() == encoding.encode(docs.limit(0)).count() == 0


def test_vocabulary_strings_encode_like_the_library(library):
    """Every string of the vocabulary that is text, through the trie in one go."""
    encoder = encoding.text_encoder(vocabulary_path())
    texts = []
    for token in vocabulary(vocabulary_path()).ids:
        try:
            texts.append(token.encode("latin-1").decode())
        except UnicodeDecodeError:
            pass
    got = encoder(texts)[0].to_pylist()
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_words_seen_once_are_forgotten_and_repeated_ones_kept(library, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED", 6)
    monkeypatch.setattr(encoding, "KEPT", 2)
    encoder = encoding.TextEncoder(vocabulary_path())
    assert encoder(["so so rareword, so so"])[0].to_pylist() == [library.encode("so so rareword, so so").ids]
    assert [*encoder.ids] == [" so"]
    for text in TEXTS * 2:
        assert encoder([text])[0].to_pylist() == [library.encode(text or "", add_special_tokens=False).ids]
