"""Declared schemas of the raw tables and of the JSON documents inside them.

Every reader uses these; no schema is ever inferred.
"""

from pyspark.sql import types as T

MOVEMENTS = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("sku", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("cause", T.StringType()),
    T.StructField("qty", T.DecimalType(18, 3)),
    T.StructField("moved_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CAUSES = T.StructType([
    T.StructField("cause", T.StringType()),
    T.StructField("flags", T.StringType()),
    T.StructField("description", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("net_price", T.DecimalType(18, 4)),
    T.StructField("tags_raw", T.StringType()),
    T.StructField("description", T.StringType()),
])

BARCODES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("ean", T.StringType()),
])

MIRROR = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("qty", T.DecimalType(18, 3)),
    T.StructField("price", T.DecimalType(22, 6)),
])

POSTS = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("post_type", T.StringType()),
    T.StructField("post_status", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

POSTMETA = T.StructType([
    T.StructField("meta_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("meta_key", T.StringType()),
    T.StructField("meta_value", T.StringType()),
])

SHOP_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("total_header", T.StringType()),
    T.StructField("pages_header", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CREATE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Listing items and create-reply items.  Numbers are read as text: the shop sends
# prices as strings and quantities sometimes as strings, so the raw JSON token is
# kept and converted leniently afterwards.
LISTING_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("manage_stock", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("regular_price", T.StringType()),
    T.StructField("stock_quantity", T.StringType()),
])
LISTING_BODY = T.ArrayType(LISTING_ITEM)

CREATE_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("regular_price", T.StringType()),
    T.StructField("stock_quantity", T.StringType()),
    T.StructField("error", T.StringType()),
])
CREATE_BODY = T.StructType([T.StructField("create", T.ArrayType(CREATE_ITEM))])

TABLES = {
    "movements": MOVEMENTS,
    "causes": CAUSES,
    "articles": ARTICLES,
    "barcodes": BARCODES,
    "mirror": MIRROR,
    "posts": POSTS,
    "postmeta": POSTMETA,
    "shop_pages": SHOP_PAGES,
    "create_replies": CREATE_REPLIES,
}

QTY = T.DecimalType(18, 3)
PRICE = T.DecimalType(22, 6)
NET_PRICE = T.DecimalType(18, 4)
SUM_QTY = T.DecimalType(38, 3)
SUM_PRICE = T.DecimalType(38, 6)
