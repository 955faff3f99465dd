"""Data-quality checks: the declared uniqueness and not-null tests, as Spark jobs.

Each check scans its whole relation.  A column's uniqueness and not-null
checks share one grouped count with map-side partial aggregation, so a very
common value is pre-counted before it moves; further not-null checks of a
relation share a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (relation, column) pairs declared unique.
UNIQUE_COLUMNS = [
    ("raw_flower_orders", "order_id"),
    ("raw_customers", "id"),
    ("raw_customers", "email"),
    ("raw_addresses", "address_id"),
    ("raw_website_events", "event_id"),
    ("stg_website_events", "event_id"),
    ("stg_marketing_campaigns", "campaign_id"),
    ("stg_customers", "customer_id"),
    ("platform_performance_metrics", "platform"),
    ("rolling_metrics", "metric_date"),
]

# (relation, column) pairs declared not null.
NOT_NULL_COLUMNS = [
    ("raw_flower_orders", "order_id"),
    ("raw_customers", "id"),
    ("raw_addresses", "address_id"),
    ("raw_website_events", "event_id"),
    ("stg_website_events", "event_id"),
    ("stg_marketing_campaigns", "campaign_id"),
    ("stg_customers", "customer_id"),
    ("platform_performance_metrics", "platform"),
    ("rolling_metrics", "metric_date"),
    ("agg_events_and_campaigns", "distinct_events"),
    ("agg_events_ranked", "campaign_id"),
    ("agg_events_ranked", "total_num_events"),
    ("rolling_metrics", "daily_orders"),
    ("rolling_metrics", "daily_revenue"),
    ("rolling_metrics", "daily_active_users"),
]

# Columns whose repeated values are listed by the duplicate-key report.
DUPLICATE_REPORT_COLUMNS = UNIQUE_COLUMNS[:8]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(F.col(column).alias("value"), "n_records")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def duplicate_key_report(relations: Mapping[str, DataFrame], columns=DUPLICATE_REPORT_COLUMNS) -> DataFrame:
    """Every repeated non-NULL value of the declared-unique columns, as text."""
    parts = [
        check_unique(relations[rel], col).select(
            F.lit(rel).alias("relation"),
            F.lit(col).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            F.col("n_records").cast("long").alias("n_records"),
        )
        for rel, col in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(
    relations: Mapping[str, DataFrame],
    unique=UNIQUE_COLUMNS,
    not_null=NOT_NULL_COLUMNS,
) -> DataFrame:
    """One row per declared test: relation, column, test, failing count, passed."""

    def result(rel: str, col: str, test: str, failures: Column) -> Column:
        values = {"relation": F.lit(rel), "column_name": F.lit(col), "test": F.lit(test), "failures": failures.cast("long")}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    parts = []
    for rel, col in unique:
        # The rows per value answer both tests: repeated values, and the size of the null group.
        found = relations[rel].groupBy(F.col(col).alias("value")).agg(F.count("*").alias("n")).agg(
            F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).alias("repeated"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        )
        rows = [result(rel, col, "unique", F.col("repeated"))]
        if (rel, col) in not_null:
            rows.append(result(rel, col, "not_null", F.col("missing")))
        parts.append(found.select(F.inline(F.array(*rows))))
    others: dict[str, list[str]] = {}
    for rel, col in not_null:
        if (rel, col) not in unique:
            others.setdefault(rel, []).append(col)
    for rel, cols in others.items():
        found = relations[rel].agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in cols))
        parts.append(found.select(F.inline(F.array(*(result(rel, c, "not_null", F.col(c)) for c in cols)))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "relation", "column_name", "test", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed")
    )


def address_quality_report(raw_addresses: DataFrame, raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Addresses whose state or city need cleaning, with the customers and orders they affect.

    The clean forms are the state trimmed and upper-cased and the city
    trimmed with each word capitalised.  ``issue`` names what is wrong:
    ``state_missing``, ``state_format``, ``city_missing``, ``city_format``
    (the first that applies to the state, then to the city, joined by
    commas).  ``customers`` counts accounts at the address, ``orders`` their
    distinct valid orders.
    """
    state_fixed = F.upper(F.trim(F.col("state")))
    city_fixed = F.initcap(F.trim(F.col("city")))
    state_issue = F.when(F.col("state").isNull(), F.lit("state_missing")).when(
        F.col("state") != state_fixed, F.lit("state_format")
    )
    city_issue = F.when(F.col("city").isNull(), F.lit("city_missing")).when(
        F.col("city") != city_fixed, F.lit("city_format")
    )
    flagged = raw_addresses.select(
        "address_id",
        "state",
        "city",
        state_fixed.alias("state_fixed"),
        city_fixed.alias("city_fixed"),
        F.concat_ws(",", state_issue, city_issue).alias("issue"),
    ).where(F.col("issue") != F.lit(""))
    per_customer_orders = orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n_orders"))
    residents = raw_customers.select(F.col("id").alias("customer_id"), "address_id").join(
        per_customer_orders, "customer_id", "left"
    )
    per_address = residents.groupBy("address_id").agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("n_orders"), F.lit(0)).alias("orders")
    )
    return flagged.join(per_address, "address_id", "left").select(
        F.col("address_id").cast("long"),
        "state",
        "city",
        "state_fixed",
        "city_fixed",
        "issue",
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )
