import os

import pytest

from stockrecon.llm import decoding, transducer
from tests.llm.rows import documents
from tests.llm.test_tokens import TEXTS


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import tiktoken

    ranks = transducer.read_ranks(transducer.ranks_path())
    return tiktoken.Encoding("own", pat_str=transducer.PIECES, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, library):
    docs = documents(spark, TEXTS).withColumnRenamed("lang", "IDS")
    rows = transducer.decode(transducer.encode(docs.union(docs))).orderBy("doc_id").collect()
    want = [library.encode_ordinary(t or "") for t in TEXTS for _ in range(2)]
    assert [r["ids"] for r in rows] == want
    assert [r["decoded"] for r in rows] == [t or "" for t in TEXTS for _ in range(2)]
    assert transducer.encode(docs.limit(0)).count() == 0


def test_every_token_and_pairs_of_tokens_encode_like_the_library(library, monkeypatch):
    monkeypatch.setattr(transducer, "STATES", 500)  # most states are used once and forgotten
    own = transducer.Transducer(transducer.read_ranks(transducer.ranks_path()))
    tokens = sorted(own.ranks, key=own.ranks.get)
    for first, second in zip(tokens[::7], reversed(tokens[::7])):
        for piece in (first, first + second, (first + second) * 5):
            got = own.encode(piece)
            assert [int.from_bytes(got[i:i + 4], "little") for i in range(0, len(got), 4)] == library._encode_single_piece(piece)


def test_ids_cut_within_a_character_decode_like_the_library(spark, library):
    ids = library.encode_ordinary("東京🙂")
    rows = [(i, ids[:i]) for i in range(len(ids) + 1)] + [(99, None)]
    got = transducer.decode(spark.createDataFrame(rows, "n int, ids array<int>")).orderBy("n").collect()
    assert [r["decoded"] for r in got] == [library.decode(i or []) for _, i in rows]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 1000])
def test_slices_may_end_anywhere(size):
    text = "aé東🙂" * 5
    assert decoding.stream_text(memoryview(text.encode()), size) == text
    assert decoding.stream_text(memoryview(text.encode()[:-1]), size) == text[:-1] + "\ufffd"
