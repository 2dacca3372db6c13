"""Inventory and catalogue reconciliation on Spark.

The package keeps an online shop in step with an ERP: stock balances come from a
signed movement ledger, gross prices from article net prices, and both are compared
with a mirror of what the shop last published.  Differences become change sets,
request bodies for the shop and new mirror versions.

Layout:

* ``sources``   reading the raw tables, JSON pages and replies, JDBC extracts
* ``functions`` column expressions (flag signs, text cleaning, number text)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     end-to-end jobs with their side effects (versions, outboxes)
* ``streaming`` Structured Streaming variants of the ledger and shop jobs
"""

DEFAULT_YEAR = 2026
DEFAULT_VAT_PERCENT = 22
