"""Finds credentials in texts, also those whose parts only mean something together.

Some parts betray a credential on their own: an assignment to a password or token, an
access key id, a long hexadecimal string.  Others are weak: a random-looking string, a
user name, a server address.  A weak part is reported only where a complementary part
lies within reach: an identifier or an address next to a secret, and the other way round.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.batches import append_columns
from stockrecon.session import checkpoint_root, written

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# weak parts: other key ids and user names, random-looking strings, addresses
OTHER_ID = re.compile(r"""(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@=-]{3,}""", re.I | re.A)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[^A-Z\s]*[A-Z])(?=[^a-z\s]*[a-z])[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?(?![\d.])""")
LONG_WORD = re.compile(r"(?<!\S)\S{20,}")
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

KINDS = ["assign", "access", "hex", "random", "login", "endpoint"]
BASE_KINDS = KINDS[:3]
ROLES = {"assign": "secret", "hex": "secret", "random": "secret", "access": "id", "login": "id", "endpoint": "endpoint"}
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])


def parts(text: str | None) -> list[tuple[str, int, int]]:
    """All parts of credentials in a text as ``(kind, start, end)``, in code points."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    for word in LONG_WORD.finditer(text):
        found += [("access", *m.span()) for m in ACCESS.finditer(text, *word.span()) if m.end() - m.start() >= 20]
        found += [("hex", *m.span()) for m in HEX.finditer(text, *word.span()) if m.end() - m.start() >= 24]
        found += [("random", *m.span()) for m in RANDOM.finditer(text, *word.span())]
    strong = [(a, b) for kind, a, b in found if kind != "random"]
    found = [f for f in found if f[0] != "random" or all(f[2] <= a or b <= f[1] for a, b in strong)]
    if any(ROLES[kind] == "secret" for kind, _, _ in found):  # every pair of parts has a secret
        found += [("login", *m.span()) for m in OTHER_ID.finditer(text)]
        found += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """Weak parts ``(k1, k2, kind, start, end)`` with a complementary part within ``reach``.

    An interval join: parts meet in bins of ``reach`` characters, a weak part in its own
    bins and all parts in their own and the next ones, and then compare their gap.
    """
    all_parts = (found.select("k1", "k2", F.explode("parts").alias("p")).select("k1", "k2", "p.*").distinct()
                 .withColumn("role", F.create_map(*[F.lit(x) for kv in ROLES.items() for x in kv])[F.col("kind")]))
    bins = lambda by: F.explode(F.sequence(F.floor(F.col("start") / reach) - by, F.floor(F.col("end") / reach) + by))
    weak = all_parts.where(~F.col("kind").isin(BASE_KINDS)).withColumn("bin", bins(0)).alias("w")
    other = all_parts.withColumn("bin", bins(1)).alias("o")
    near = ((F.col("w.role") != F.col("o.role")) & ((F.col("w.role") == "secret") | (F.col("o.role") == "secret"))
            & (F.col("o.start") - F.col("w.end") <= reach) & (F.col("w.start") - F.col("o.end") <= reach))
    same = [F.col(f"w.{c}") == F.col(f"o.{c}") for c in ("k1", "k2", "bin")]
    return weak.join(other, [*same, near], "left_semi").select("k1", "k2", "kind", "start", "end").distinct()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", reach: int = 300) -> DataFrame:
    """``(id, spans)`` for each row: credentials as ``(kind, start, end)`` in code points.

    Spans are ordered by start, then by kind as listed in ``KINDS``; the end is exclusive.
    Strong parts are always there, weak ones only with a complementary part at most
    ``reach`` characters away.  Null and empty texts have no spans.  Repeated rows get a
    row each with the same spans.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, body).alias("k1"), F.hash(body, id_col).alias("k2"),
                        body.alias("text"))

    def make():
        def scan(texts):
            rows = [[dict(zip(SPAN.names, p)) for p in parts(t)] for t in texts]
            return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]
        return scan

    found = written(append_columns(keyed, "text", [T.StructField("parts", T.ArrayType(SPAN))], make)
                    .select("id", "k1", "k2", "parts"), "secret-parts")
    links = _linked(found, reach).groupBy("k1", "k2").agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    both = found.join(links, ["k1", "k2"], "left")
    # the parts are in order, so a filter keeps them so
    reported = F.filter("parts", lambda p: p["kind"].isin(BASE_KINDS)
                        | F.coalesce(F.array_contains(F.col("linked"), p), F.lit(False)))
    return both.select(F.col("id").alias(id_col), reported.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(texts: list[str | None], spans: list[list[dict] | None], mark: str = "[credential]") -> list[str | None]:
    """Texts with each unbroken stretch of spans replaced by ``mark``."""
    out = []
    for text, own in zip(texts, spans):
        if text and own:
            pieces, at = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in own):
                if start >= at:
                    pieces += [text[at:start], mark]
                at = max(at, end)
            text = "".join(pieces) + text[at:]
        out.append(text)
    return out
