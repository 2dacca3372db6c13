import pytest

from stockrecon.llm import secrets
from tests.llm.rows import documents, odd_texts

# all credentials below are made up for the test
HEX = "0123456789abcdef01234567"
RANDOM = "qR7tYp2LmX9vKc4WzN8b"


def found(spark, texts, **options):
    rows = secrets.find_secrets(documents(spark, texts), **options).collect()
    texts = dict(enumerate(texts, 1))
    return {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]] for r in rows}


def test_strong_parts_stand_alone(spark):
    got = found(spark, ["é API_KEY: 'abcdef' end", "password=short", "token=12345", f"x{HEX}y", "AKIA" + "A1" * 8, "AKIA" + "A" * 15])
    assert got == {1: [("assign", "API_KEY: 'abcdef")], 2: [], 3: [], 4: [("hex", HEX)], 5: [("access", "AKIA" + "A1" * 8)], 6: []}


def test_weak_parts_need_a_complement_within_reach(spark):
    far = " plain words" * 40
    got = found(spark, [RANDOM, f"login: maria {RANDOM}", f"login: maria{far} {RANDOM}", "login: maria at https://example.org/in",
                        f"https://example.org/in {RANDOM}"])
    assert got[1] == got[3] == got[4] == []
    assert got[2] == [("login", "login: maria"), ("random", RANDOM)]
    assert got[5] == [("endpoint", "https://example.org/in"), ("random", RANDOM)]


@pytest.mark.parametrize("gap, linked", [(300, True), (301, False)])
def test_reach_is_measured_between_the_parts(spark, gap, linked):
    text = "login: maria" + " " * gap + RANDOM
    assert bool(found(spark, [text])[1]) == linked


def test_odd_rows_and_repeated_rows(spark):
    docs = documents(spark, [*odd_texts(), f"login: maria {RANDOM}"]).withColumnRenamed("lang", "parts")
    twice = docs.union(docs)
    rows = secrets.find_secrets(twice).collect()
    assert len(rows) == 22 and all(r["spans"] is not None for r in rows)
    assert [len(r["spans"]) for r in rows if r["doc_id"] == 11] == [2, 2]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_redaction_replaces_overlapping_spans_once():
    span = lambda a, b: {"kind": "hex", "start": a, "end": b}
    assert secrets.redact(["0123456789", None, "abc"], [[span(2, 5), span(3, 4), span(6, 8)], None, []], "*") == ["01*5*89", None, "abc"]
