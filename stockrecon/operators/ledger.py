"""The stock ledger: year scans, replay removal, signs and balances.

Scale notes.  The ledger is the only table that is really large.  Replays are exact
copies sharing a ``movement_id``, so removing them is an aggregation keyed by
``movement_id`` (an evenly spread shuffle).  Balances are then a ``groupBy(sku)``
whose partial aggregation runs before the shuffle, so a SKU that carries a third of
all rows is folded map-side and never lands whole in one task.  ``causes`` is a
code table; Spark broadcasts it where its size allows.  A ledger that was already cleaned by the
ingest job can skip replay removal with ``unique=True``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon import DEFAULT_YEAR, schemas
from stockrecon.functions.flags import counts_for_stock, stock_sign
from stockrecon.operators.paging import PageIndex
from stockrecon.session import new_work_dir

LEDGER_COLUMNS = [f.name for f in schemas.MOVEMENTS.fields]
# pages that end within so many rows are read without an index
FIRST_ROWS = 10_000


def scan_ledger_year(movements: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows of one yearly ledger, copies kept.  The filter reaches the parquet scan."""
    return movements.where(F.col("year") == F.lit(year))


def unique_movements(movements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``movement_id``.

    Rows sharing an id are exact copies of one movement, so a ``distinct`` over the
    id and the columns still needed is the same as keeping one row per id, and it
    runs as a hash aggregation with map-side combine (``dropDuplicates`` would need
    a sort-based ``first()`` per column).  Narrowing the columns first also keeps
    the shuffle small.
    """
    cols = columns or movements.columns
    if "movement_id" not in cols:
        cols = ["movement_id", *cols]
    return movements.select(*cols).distinct()


def with_flags(movements: DataFrame, causes: DataFrame) -> DataFrame:
    """Adds the ``flags`` of the cause whose code equals the movement's exactly."""
    codes = causes.select("cause", "flags")
    return movements.join(codes, on="cause", how="left")


def signed_movements(movements: DataFrame, causes: DataFrame, unique: bool = False) -> DataFrame:
    """Each movement with its cause's flags, stock ``sign``, whether it ``counts`` for
    stock and ``signed_qty = qty * sign``."""
    cols = ["movement_id", "sku", "warehouse", "cause", "qty", "year"]
    m = movements if unique else unique_movements(movements, cols)
    m = with_flags(m, causes)
    return m.select(
        "movement_id", "sku", "warehouse", "cause", "qty", "year", "flags",
        stock_sign(F.col("flags")).alias("sign"),
        counts_for_stock(F.col("flags")).alias("counts"),
        (F.col("qty") * stock_sign(F.col("flags"))).cast("decimal(29,3)").alias("signed_qty"),
    )


def filter_stock_movements(movements: DataFrame, causes: DataFrame, unique: bool = False) -> DataFrame:
    """Movements whose cause exists and has a fourth flag character that is not blank."""
    m = movements if unique else unique_movements(movements)
    codes = causes.where(counts_for_stock(F.col("flags"))).select("cause")
    return m.join(codes, on="cause", how="left_semi").select(*LEDGER_COLUMNS)


def counted_movements(movements: DataFrame, causes: DataFrame, year: int | None = DEFAULT_YEAR,
                      unique: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Stock-affecting movements of one year (all years when ``year`` is None) with
    ``signed_qty``; one row per movement_id.

    With ``columns`` the result is narrowed to ``movement_id``, those columns and
    ``signed_qty``.  The cause filter is a broadcast join applied *before* replay
    removal (copies share their cause), so rows of causes that do not count are
    dropped map-side and never shuffled.
    """
    m = movements if year is None else scan_ledger_year(movements, year)
    codes = causes.where(counts_for_stock(F.col("flags"))).select("cause", "flags")
    signed = (F.col("qty") * stock_sign(F.col("flags"))).cast("decimal(29,3)").alias("signed_qty")
    if columns is None:
        out = m.join(codes, on="cause", how="inner").select(*m.columns, "flags", signed)
    else:
        keep = [c for c in dict.fromkeys(columns) if c != "movement_id"]
        out = (m.select("movement_id", "cause", "qty", *[c for c in keep if c not in ("cause", "qty")])
               .join(codes, on="cause", how="inner")
               .select("movement_id", *keep, signed))
    return out if unique else out.distinct()


def stock_balance(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR,
                  unique: bool = False) -> DataFrame:
    """Signed balance per SKU over all warehouses: ``(sku, qty)``.  Null qty adds
    nothing; the balance is null only when every qty is null."""
    return (counted_movements(movements, causes, year, unique, ["sku"])
            .where(F.col("sku").isNotNull())
            .groupBy("sku")
            .agg(F.sum("signed_qty").cast(schemas.SUM_QTY).alias("qty")))


def stock_by_warehouse(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR,
                       unique: bool = False) -> DataFrame:
    """Signed balance per (sku, warehouse), nulls as their own groups."""
    return (counted_movements(movements, causes, year, unique, ["sku", "warehouse"])
            .groupBy("sku", "warehouse")
            .agg(F.sum("signed_qty").cast(schemas.SUM_QTY).alias("qty")))


def initial_stock(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR,
                  unique: bool = False) -> DataFrame:
    """Opening stock for new products: the signed sum without the stock filter, so
    causes with a blank or missing fourth flag add stock.  Unknown causes and null
    flags contribute nothing; the sum is null when nothing contributes."""
    m = scan_ledger_year(movements, year).where(F.col("sku").isNotNull()).select("movement_id", "sku", "cause", "qty")
    signed = with_flags(m, causes).select(
        "movement_id", "sku", (F.col("qty") * stock_sign(F.col("flags"))).alias("signed_qty"))
    signed = signed if unique else signed.distinct()
    return signed.groupBy("sku").agg(F.sum("signed_qty").cast(schemas.SUM_QTY).alias("qty"))


def both_balances(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR, unique: bool = False) -> DataFrame:
    """``(sku, counted, opening)``: what ``stock_balance`` and ``initial_stock`` give, in one
    pass over the ledger."""
    m = scan_ledger_year(movements, year).where(F.col("sku").isNotNull()).select("movement_id", "sku", "cause", "qty")
    signed = with_flags(m, causes).select(
        "movement_id", "sku", (F.col("qty") * stock_sign(F.col("flags"))).cast("decimal(29,3)").alias("signed_qty"),
        counts_for_stock(F.col("flags")).alias("counts"))
    signed = signed if unique else signed.distinct()
    return signed.groupBy("sku").agg(F.sum(F.when(F.col("counts"), F.col("signed_qty"))).cast(schemas.SUM_QTY).alias("counted"),
                                     F.sum("signed_qty").cast(schemas.SUM_QTY).alias("opening"))


def filter_sku_list(movements: DataFrame, skus: Iterable[str]) -> DataFrame:
    """Ledger rows whose SKU is in a given list (exact text; null never matches).

    The list is a caller-supplied literal, so it becomes an ``IN`` predicate that the
    parquet reader can use; for a list held in a table use ``filter_sku_table``.
    """
    wanted = sorted({s for s in skus if s is not None})
    if not wanted:
        return movements.where(F.lit(False))
    return movements.where(F.col("sku").isin(wanted))


def filter_sku_table(movements: DataFrame, skus: DataFrame) -> DataFrame:
    """Ledger rows whose SKU appears in the ``sku`` column of another table.

    Each task keeps its part of the list in a hash table and reads ledger rows past it, so a
    SKU with a large share of the ledger takes no more memory than any other; a sort would
    hold all its rows.
    """
    wanted = skus.select("sku").where(F.col("sku").isNotNull()).distinct()
    return movements.join(wanted.hint("shuffle_hash"), on="sku", how="left_semi").select(*movements.columns)


def distinct_sku_warehouse(movements: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The (sku, warehouse) pairs that moved in the year, nulls as values."""
    return scan_ledger_year(movements, year).select("sku", "warehouse").distinct()


def sku_page_index(movements: DataFrame, folder: str, year: int = DEFAULT_YEAR) -> PageIndex:
    """An index in a new folder for reading the year's (sku, warehouse) pairs page by page."""
    pairs = distinct_sku_warehouse(movements, year)
    return PageIndex(folder, ("sku", "warehouse"), pairs.schema).write(pairs)


def page_skus(movements: DataFrame, year: int = DEFAULT_YEAR, page: int = 0, size: int = 100) -> DataFrame:
    """Page ``page`` (0-based) of the year's (sku, warehouse) pairs ordered by sku then
    warehouse (byte order, nulls first).  A page past the end is empty.

    For one of the first pages each task keeps only the rows up to its end.  A deep page
    would gather all rows before it that way, so it is read through an index; to read many
    pages, keep one (``sku_page_index``).
    """
    if (page + 1) * size > FIRST_ROWS:
        spark = movements.sparkSession
        return sku_page_index(movements, new_work_dir(spark, "pages"), year).page(spark, page, size)
    pairs = distinct_sku_warehouse(movements, year)
    ordered = pairs.orderBy(F.col("sku").asc_nulls_first(), F.col("warehouse").asc_nulls_first())
    return ordered.offset(page * size).limit(size)


def sort_by_sku(balances: DataFrame) -> DataFrame:
    """Balances in SKU byte order, for export."""
    return balances.orderBy(F.col("sku").asc_nulls_first())


def anti_unpublished(movements: DataFrame, mirror: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Year's movements (copies kept) whose non-null SKU has no mirror row."""
    year_rows = scan_ledger_year(movements, year).where(F.col("sku").isNotNull())
    published = (mirror.select("sku").where(F.col("sku").isNotNull()).distinct()
                 .withColumn("_published", F.lit(True)))
    # the set of unpublished SKUs is small next to the mirror, so the planner can
    # broadcast it; the ledger is then filtered without shuffling it by SKU.  The
    # outer join keeps the mirror lookup on distinct SKUs, not on ledger rows.
    todo = (year_rows.select("sku").distinct().join(published, on="sku", how="left")
            .where(F.col("_published").isNull()).select("sku"))
    return year_rows.join(todo, on="sku", how="left_semi").select(*LEDGER_COLUMNS)


def join_ledger_articles(movements: DataFrame, articles: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Year's movements (one per movement_id) with the data of the article whose SKU
    matches exactly; movements without an article keep null article columns."""
    m = unique_movements(scan_ledger_year(movements, year))
    a = articles.select("sku", "article_id", "name", "unit", "net_price")
    return m.join(a, "sku", "left").select(*LEDGER_COLUMNS, "article_id", "name", "unit", "net_price")


def join_ledger_causes(movements: DataFrame, causes: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Year's movements (one per movement_id) with their cause's flags."""
    return with_flags(unique_movements(scan_ledger_year(movements, year)), causes).select(*LEDGER_COLUMNS, "flags")
