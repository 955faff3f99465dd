"""Customer and marketing analytics for an online flower shop, on Spark.

The package turns five raw tables (site events, app orders, customers,
addresses and ad deliveries) into cleaned staging views, campaign,
customer and trend tables, data-quality reports and streaming jobs.
Every transformation is a function over DataFrames built from Spark's own
expressions, so the work is planned by Catalyst and spread by the cluster.

Layout:

- ``bouquet.sources``   schemas and readers of the raw tables
- ``bouquet.functions`` column expressions and small table generators
- ``bouquet.operators`` reusable table operators (filters, joins,
  aggregates, ordered sequences, global ranks, sinks, checks)
- ``bouquet.plans``     the staging views and analytics tables
- ``bouquet.streaming`` Structured Streaming versions of the feeds
- ``bouquet.jobs``      one function per published table, taking
  ``(spark, base_dir)`` and returning its DataFrame
"""

__all__ = ["jobs"]
