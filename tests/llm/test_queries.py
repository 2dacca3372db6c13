"""The columns that the query functions add, against plain Python over whole texts."""

import hashlib
import os
import re
import zlib

import pytest

from stockrecon.llm import queries
from tests.llm.rows import documents, odd_texts, prose

# the credentials are made up for the test
TEXTS = [*odd_texts(), "é api_key = 'abcdef1' PassWord: x token:abcdefg=secret=zzzzzzz", "0123456789abcdef" * 3 + "xAKIA" + "B7" * 9,
         "AKIA" + "C" * 15 + " AKIAAKIA" + "D" * 12 + "f" * 23, "secret==abcdef token  :\"abc/def+g", "tokentoken=123456 TOKEN=12345",
         prose(7, 200), prose(7, 200) + " end"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables") / "small")
    documents(spark, TEXTS).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(i, 1, i % 2) for i in range(1, len(TEXTS) + 1)], "doc_id bigint, quality int, toxic int").write.parquet(
        os.path.join(path, "labels.parquet"))
    return path


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def strong_spans(text):
    """One search of the whole text for each kind; matches that are too short are left out."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_strong_credentials_equal_a_plain_search(spark, folder):
    got = rows(queries.find_secrets(spark, folder))
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS, 1):
        want = strong_spans(text or "")
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert got[i]["base_sha256"] == digest(joined), text[:80]
        assert [got[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(w[0] == k for w in want) for k in ("assign", "access", "hex")]
        assert set(filter(None, joined.split(","))) <= set(got[i]["spans"].split(","))


def test_fingerprints_are_sixteen_hex_digits(spark, folder):
    got = rows(queries.near_duplicates(spark, folder))
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in got.values())
    assert got[1]["fingerprint"] == "0" * 16 and got[2]["component_id"] == got[3]["component_id"] == 1
    assert got[6]["component_id"] == 5


def test_held_out_rows_and_predictions(spark, folder):
    got = rows(queries.score_toxicity(spark, folder))
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in got}
    assert all(r["predicted"] == int(r["score"] >= 0.7) and 0 <= r["score"] <= 1 for r in got.values())


def test_kept_bytes_have_their_digest(spark, folder):
    got = rows(queries.remove_repeats(spark, folder))
    assert all(r["n_bytes"] == len((TEXTS[i - 1] or "").encode()) for i, r in got.items())
    assert got[4]["kept_sha256"] == digest("word") and got[4]["n_removed"] == got[4]["n_spans"] == 0
    repeated = prose(7, 200)
    assert got[16]["kept_sha256"] == digest(b"") and got[16]["n_removed"] == len(repeated)
    assert got[17]["kept_sha256"] == digest(" end") and got[17]["n_spans"] == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_digests_and_limits(spark, folder):
    from tokenizers import Tokenizer

    from stockrecon.llm.byte_bpe import vocabulary_path

    library = Tokenizer.from_file(vocabulary_path())
    library.no_truncation()
    library.no_padding()
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS, 1)}
    encoded, counted = rows(queries.encode_documents(spark, folder)), rows(queries.count_tokens(spark, folder))
    for i, own in ids.items():
        assert encoded[i]["n_tokens"] == counted[i]["n_tokens"] == len(own) and counted[i]["over_limit"] == (len(own) > 512)
        assert encoded[i]["ids_sha256"] == digest(",".join(map(str, own)))
        assert encoded[i]["decoded_sha256"] == digest(library.decode(own, skip_special_tokens=False))
        assert counted[i]["n_bytes"] == len((TEXTS[i - 1] or "").encode())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("query", [queries.encode_documents, queries.encode_many_languages])
def test_a_task_encodes_and_decodes_in_one_worker(spark, folder, query):
    found = query(spark, folder)
    assert {i: r["decoded_sha256"] for i, r in rows(found).items()} == {i: digest(t or "") for i, t in enumerate(TEXTS, 1)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
