"""marketlake: an e-commerce warehouse built as Spark DataFrame jobs.

Source extracts of an online marketplace are landed as JSON documents with
lineage, cleaned and typed, enriched into order, item, customer and delivery
tables, and published as a star schema with surrogate keys and integrity
checks.  Reports, change-data resolution, type 2 history and analyses read
those tables.  Every step is a DataFrame transformation so that Catalyst
plans it and executors run it; nothing passes whole through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
