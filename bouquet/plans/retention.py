"""Erase inactive accounts from the raw tables while sales and traffic figures stay the same.

Accounts and their addresses are deleted.  Their events and orders stay, under
a random negative customer id that takes the place of the old one everywhere,
so that every count of customers comes out as before.

The source tables are never touched.  New copies are written side by side and
published together: a small table of their locations is committed last, and
readers (:func:`published_tables`) see only what it names.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bouquet.functions.columns import MS_PER_DAY
from bouquet.operators.sinks import TableStore, removed_after_use
from bouquet.plans.staging import valid_event, valid_order
from bouquet.session import scratch_path
from bouquet.sources.raw import ADDRESSES, CUSTOMERS, ORDERS, WEBSITE_EVENTS, RawTables

REPORT_SCHEMA = "table_name string, source_rows bigint, deleted_rows bigint, anonymised_rows bigint"


def _dated(column: str, first: dt.date, last: dt.date) -> Column:
    """Epoch milliseconds within these UTC days, both included; the scan can filter by it."""
    start, end = ((day - dt.date(1970, 1, 1)).days * MS_PER_DAY for day in (first, last + dt.timedelta(days=1)))
    return (F.col(column) >= start) & (F.col(column) < end)


def inactive_accounts(raw: RawTables, keep_from: dt.date, as_of: dt.date) -> DataFrame:
    """Rows of accounts without a valid event or order from ``keep_from`` to ``as_of``."""
    events = raw.website_events.where(valid_event() & _dated("event_time", keep_from, as_of)).select("customer_id")
    orders = raw.orders.where(valid_order() & _dated("order_time", keep_from, as_of)).select("customer_id")
    active = events.unionByName(orders).distinct()
    return raw.customers.join(active, F.col("id") == F.col("customer_id"), "left_anti")


def _smallest_id(raw: RawTables) -> int:
    """The smallest customer id in use, 0 if none is negative."""
    used = [raw.customers.agg(F.min("id").alias("id")), *(t.agg(F.min("customer_id").alias("id")) for t in (raw.website_events, raw.orders))]
    return min(0, used[0].unionByName(used[1]).unionByName(used[2]).agg(F.min("id")).first()[0] or 0)


def _pseudonyms(accounts: DataFrame, below: int, folder: str) -> DataFrame:
    """A new id under ``below`` for every account, in random order: id, new_id.

    Both steps are written, since a random draw that is computed twice gives
    an account two ids.
    """
    spark = accounts.sparkSession
    accounts.select("id").distinct().withColumn("place", F.rand()).write.parquet(f"{folder}/drawn")
    drawn = spark.read.parquet(f"{folder}/drawn").orderBy("place", "id")
    drawn.select("id", (F.lit(below - 1) - F.monotonically_increasing_id()).alias("new_id")).write.parquet(f"{folder}/ids")
    return spark.read.parquet(f"{folder}/ids")


def _renamed(rows: DataFrame, ids: DataFrame, *erased: str) -> DataFrame:
    """``rows`` with the new customer ids; columns ``erased`` become null beside them."""
    joined = rows.join(ids, F.col("customer_id") == F.col("id"), "left")
    changed = {c: F.when(F.col("new_id").isNull(), F.col(c)) for c in erased} | {"customer_id": F.coalesce("new_id", "customer_id")}
    return joined.withColumns(changed).select(rows.columns)


def forget_inactive_customers(raw: RawTables, root: str, keep_from: dt.date, as_of: dt.date) -> DataFrame:
    """Write and publish copies without the inactive accounts; one row per table.

    Columns: table_name, source_rows, deleted_rows, anonymised_rows (given a
    new customer id).  An address goes if erased accounts refer to it and no
    other does.  Raw events and orders of an erased account all stay, valid or
    not, but events lose their details.  The table of old and new ids exists
    only while the job runs.

    Raises RuntimeError, and publishes nothing, if an erased id is left in a copy.
    """
    spark = raw.customers.sparkSession
    version = f"{root.rstrip('/')}/copies-{uuid.uuid4().hex}"
    below = _smallest_id(raw)
    with removed_after_use(spark, scratch_path(spark, "pseudonyms")) as folder:
        inactive = inactive_accounts(raw, keep_from, as_of)
        ids = _pseudonyms(inactive, below, folder)
        kept = raw.customers.join(ids, "id", "left_anti").select(raw.customers.columns)
        gone = raw.customers.join(ids, "id", "left_semi").select("address_id").distinct().join(kept.select("address_id"), "address_id", "left_anti")
        source = {CUSTOMERS: raw.customers, ADDRESSES: raw.addresses, WEBSITE_EVENTS: raw.website_events, ORDERS: raw.orders}
        copies = {
            CUSTOMERS: kept,
            ADDRESSES: raw.addresses.join(gone, "address_id", "left_anti").select(raw.addresses.columns),
            WEBSITE_EVENTS: _renamed(raw.website_events, ids, "additional_details"),
            ORDERS: _renamed(raw.orders, ids),
        }
        report = []
        for name, rows in copies.items():
            rows.write.parquet(f"{version}/{name}.parquet")
            copy = spark.read.schema(rows.schema).parquet(f"{version}/{name}.parquet")
            owner = {CUSTOMERS: "id", ADDRESSES: None}.get(name, "customer_id")
            if owner and not copy.select(F.col(owner).alias("id")).distinct().join(ids, "id", "left_semi").isEmpty():
                raise RuntimeError(f"erased accounts are left in the copy of {name}")
            before, after = source[name].count(), copy.count()
            report.append((name, before, before - after, copy.where(F.col(owner) < below).count() if owner else 0))
    located = spark.createDataFrame(report, REPORT_SCHEMA).withColumn("location", F.concat(F.lit(f"{version}/"), "table_name", F.lit(".parquet")))
    return TableStore(spark, f"{root.rstrip('/')}/published").write(located.coalesce(1)).drop("location")


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The newest complete copies under ``root`` by table name; none before the first run has ended."""
    published = TableStore(spark, f"{root.rstrip('/')}/published").read()
    return {} if published is None else {r["table_name"]: spark.read.parquet(r["location"]) for r in published.collect()}
