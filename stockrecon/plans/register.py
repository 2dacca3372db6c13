"""One register of the products that the shop was asked to create, for all runs.

Creating a product twice gives the shop two of it, so every run that makes create requests
leaves out what the register holds and enters what it asks for before anything is sent.
Once the replies are in, products that the shop created stay for good, and the others
leave the register and are asked for again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.plans.versions import read_latest, save

REGISTER = "create_register"


def not_asked(products: DataFrame, store: str, run: str) -> DataFrame:
    """Products that no earlier run asked for, or whose request failed."""
    known = read_latest(products.sparkSession, store, REGISTER, run)
    return products if known is None else products.join(known.select("sku"), "sku", "left_anti")


def enter_requests(asked: DataFrame, store: str, run: str) -> str:
    """Enters the SKUs of a saved table of requests; returns the new version's folder."""
    rows = asked.select("sku", F.lit(False).alias("created")).distinct()
    known = read_latest(asked.sparkSession, store, REGISTER, run)
    return save(rows if known is None else known.unionByName(rows), store, REGISTER, run)


def settle(created: DataFrame, store: str, run: str) -> str:
    """Keeps what the shop has created, now or before; every other request is over."""
    rows = created.select("sku", F.lit(True).alias("created"))
    known = read_latest(created.sparkSession, store, REGISTER, run)
    return save((rows if known is None else known.where("created").unionByName(rows)).distinct(), store, REGISTER, run)
