"""Samples documents so that their tokens follow target shares.

Shares are given for each property on its own, such as source, language and topic.
Iterative proportional fitting scales the token weight of every combination of
properties until each property's shares fit.  The weights then become expected copies
that add up to a wanted number of tokens: whole copies are certain, and a hash of the
document's id draws the rest.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.token_counts import count_tokens
from stockrecon.session import written

SWEEPS = 20
TOLERANCE = 1e-3
# a sweep that leaves more than this part of the largest error is the last
STALLED = 0.98
# share of a value among its property's tokens, raised to this power and scaled to 1
TEMPERATURE = 0.7
NOTHING = "(none)"

# topics by what a text visibly is; the first with a mark in the text holds
TOPICS = {
    "legal": ["License", "license", "Copyright", "copyright"],
    "contact": ["@"],
    "tabular": [" | "],
}


def topic(text: Column) -> Column:
    """The first topic that has a mark in a text, else ``prose``."""
    found = F.lit("prose")
    for name, marks in reversed(TOPICS.items()):
        found = F.when(reduce(or_, [text.contains(m) for m in marks]), F.lit(name)).otherwise(found)
    return found


def with_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, counted over every whole text; 1 for a text without any."""
    return count_tokens(docs, text, "tokens").withColumn("tokens", F.greatest(F.lit(1), F.col("tokens")).cast("bigint"))


def flattened_targets(cells: DataFrame, by: str, temperature: float = TEMPERATURE) -> DataFrame:
    """``(by, target)``: the shares of ``cells`` with large ones lowered and small ones raised."""
    sizes = cells.groupBy(by).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temperature)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select(by, (F.col("size") / F.lit(total)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = SWEEPS, tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` with ``weight``, so that weighted tokens follow every target.

    ``cells`` has one row for each combination of properties and its ``tokens``;
    ``targets`` has ``(property, target)`` for each of them.  A sweep fits one property
    after the other.  Sweeps end when no share is off by more than ``tolerance`` of itself,
    when targets that contradict each other keep shares from coming closer, or after
    ``sweeps``.  Values without a target, or with a target of 0, get weight 0.
    """
    # total weight and target stay 1, so factors compare shares directly
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    fitted = cells.withColumns({"weight": F.lit(1.0), "share": F.col("tokens") / F.lit(total), "off": F.lit(0.0)})
    before = float("inf")
    for _ in range(sweeps):
        fitted = fitted.withColumn("off", F.lit(0.0))
        for by, target in targets.items():
            now = fitted.groupBy(by).agg(F.sum(F.col("share") * F.col("weight")).alias("now"))
            factor = now.join(target, by, "left").select(
                by, F.when(F.col("now") > 0, F.coalesce("target", F.lit(0.0)) / F.col("now")).otherwise(0.0).alias("factor"))
            off = F.when(F.col("factor") > 0, F.abs(F.log("factor"))).otherwise(0.0)
            fitted = written(fitted.join(factor, by).withColumns({"weight": F.col("weight") * F.col("factor"), "off": F.greatest("off", off)})
                             .drop("factor"), "mixing-weights")
        worst = fitted.agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance or worst > STALLED * before:
            break
        before = worst
    return fitted.drop("share", "off")


def calibrate(cells: DataFrame, keep: float, repeat: bool = True) -> DataFrame:
    """``cells`` with ``expected`` copies of each document, c * weight, c keeping ``keep`` of all tokens.

    Rare values can need more than one copy.  Without ``repeat`` there is at most one, and
    c is searched on a grid of 64 steps at a time; each grid is one aggregation.
    """
    total, weighted, least = cells.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("weight")),
                                       F.min(F.when(F.col("weight") > 0, F.col("weight")))).first()
    if not total or not weighted:
        return cells.withColumn("expected", F.lit(0.0))
    if repeat:
        return cells.withColumn("expected", F.lit(keep * total / weighted) * F.col("weight"))
    low, step = 0.0, 1.0 / least / 64
    for _ in range(4):
        grid = cells.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(64))))
        kept = grid.groupBy("i").agg(F.sum(F.col("tokens") * F.least(F.lit(1.0), (F.lit(low) + F.col("i") * F.lit(step)) * F.col("weight"))).alias("kept"))
        under = kept.where(F.col("kept") <= F.lit(keep * total)).agg(F.max("i")).first()[0] or 0
        low, step = low + under * step, step / 64
    return cells.withColumn("expected", F.least(F.lit(1.0), F.lit(low + step) * F.col("weight")))


def mix(docs: DataFrame, properties: dict[str, Column], tokens: Column, id_col: str = "doc_id", keep: float = 0.7,
        targets: dict[str, DataFrame] | None = None, seed: int = 0, repeat: bool = True,
        counted: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``weight``, ``probability``, ``copies`` and ``sampled``.

    ``copies`` says how often a document is in the sample, ``sampled`` whether it is there
    at all and ``probability`` how likely that was.  Without ``repeat`` no document is there
    twice, and values that need copies stay below their targets.

    ``properties`` names the columns to balance; a null value is a value of its own.
    ``tokens`` is read once, from ``counted`` if given: the same documents with counts that
    the result does without.
    Without ``targets`` large values are lowered and small ones raised, by
    ``flattened_targets``.  ``keep`` is the share of all tokens to expect in the sample.
    The draw depends on id and seed only, so copies of a row share their fate, and
    runs agree.  Columns already named like a result are replaced.
    """
    names = [f"_by_{p}" for p in properties]
    kept = docs.drop("weight", "probability", "copies", "sampled")
    values = {n: F.coalesce(c.cast("string"), F.lit(NOTHING)) for n, c in zip(names, properties.values())}
    marked = kept.withColumns(values)
    cells = written((marked if counted is None else counted.withColumns(values)).groupBy(*names).agg(F.sum(tokens).alias("tokens")), "mixing-cells")
    wanted = {n: (targets[p].select(F.coalesce(F.col(p).cast("string"), F.lit(NOTHING)).alias(n), "target") if targets and p in targets
                  else written(flattened_targets(cells, n), "mixing-targets")) for n, p in zip(names, properties)}
    fitted = calibrate(rake(cells, wanted), keep, repeat).drop("tokens")
    # 53 bits of the hash are a fraction that a double holds exactly
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(float(1 << 53))
    whole = F.floor("_expected")
    copies = whole + (drawn < F.col("_expected") - whole).cast("bigint")
    return (marked.join(fitted.withColumnRenamed("expected", "_expected"), names)
            .withColumns({"probability": F.least(F.lit(1.0), F.col("_expected")), "copies": copies})
            .withColumn("sampled", F.col("copies") > 0).drop("_expected", *names))
