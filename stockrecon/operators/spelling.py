"""Ledger SKUs that are one typing error away from an article's SKU.

Two texts are one edit apart exactly if one of three holds: they are equal without the
character at the same place of both, or one equals the other without one character.  So
every text is listed under each text that it becomes without a character, and an ordinary
join on these keys finds the pairs: no pair is compared that is not nearly a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockrecon.operators.drift import known_skus
from stockrecon.operators.ledger import unique_movements


def _key(kind: str, text: Column, place: Column | None = None) -> Column:
    return F.xxhash64(F.lit(kind), F.lit(0) if place is None else place, text)


def _keys(text: Column, shorter: str, longer: str) -> Column:
    """Keys under which a text meets texts one edit away.

    ``shorter`` names the side whose texts have one character less in the keys of that
    name; the other side has its whole texts there.
    """
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.array_distinct(F.concat(F.transform(places, lambda i: _key("replaced", without(i), i)),
                                     F.transform(places, lambda i: _key(shorter, without(i))),
                                     F.array(_key(longer, text))))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(left, right)``: pairs of texts, one from each table's only column, that are exactly
    one inserted, deleted or replaced character apart.

    Characters are code points.  Both tables must hold distinct texts without nulls.  Keys
    are hashes of eight bytes, so long texts stay cheap to move; the distance settles
    what shares a hash by chance or by more than one key.
    """
    a, b = F.col(f"`{left.columns[0]}`"), F.col(f"`{right.columns[0]}`")
    own = left.select(a.alias("left"), F.explode(_keys(a, "left shorter", "right shorter")).alias("key"))
    other = right.select(b.alias("right"), F.explode(_keys(b, "right shorter", "left shorter")).alias("key"))
    return own.join(other, "key").where(F.levenshtein("left", "right") == 1).select("left", "right").distinct()


def mistyped_skus(movements: DataFrame, articles: DataFrame, unique: bool = False) -> DataFrame:
    """Ledger SKUs without an article, with each article SKU one edit away:
    ``(sku, article_sku, n_candidates, n_moves)``.

    ``n_candidates`` of 1 means that the correction is clear.
    """
    known = known_skus(articles)
    moves = movements if unique else unique_movements(movements, ["sku"])
    # counted first, so only one row for each SKU meets the articles
    orphans = (moves.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n_moves"))
               .join(known.withColumn("_known", F.lit(True)), "sku", "left").where(F.col("_known").isNull()))
    pairs = one_edit_apart(orphans.select("sku"), known)
    return (pairs.withColumn("n_candidates", F.count(F.lit(1)).over(Window.partitionBy("left")))
            .join(orphans, F.col("left") == F.col("sku"))
            .select("sku", F.col("right").alias("article_sku"), "n_candidates", "n_moves"))
