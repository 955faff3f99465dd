"""Incremental loads and merges over stored tables.

* :func:`append_new_event_files` - load raw event files not loaded before,
  validate them and append the event ids the target does not have yet.
* :func:`merge_orders` - upsert a batch of raw orders by ``order_id``; the
  row appearing last in the batch wins.
* :func:`refresh_engagement` - rescore customers with events newer than the
  stored table's high-water mark and merge them in by customer.

Every function returns the new table as a DataFrame; storing it is done by
:mod:`bouquet.operators.sinks`, which never overwrites a committed version.
"""

from __future__ import annotations

import datetime as dt

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bouquet.operators.sinks import AppendStore
from bouquet.plans import customers, staging
from bouquet.sources.raw import RAW_SCHEMAS, WEBSITE_EVENTS


def staged_event_schema(spark: SparkSession):
    empty = spark.createDataFrame([], RAW_SCHEMAS[WEBSITE_EVENTS])
    return staging.stg_website_events(empty).schema


def append_new_event_files(spark: SparkSession, source: str, store: AppendStore) -> DataFrame:
    """Append valid, unseen event ids from raw files the store has not loaded.

    The files are listed and those in the store's manifest left out, so only
    new files are read.  Ids already stored are left out by an anti-join.  A
    rerun finds no new file and adds nothing; a failed run leaves no committed
    increment.
    """
    schema = staged_event_schema(spark)
    reader = spark.read.schema(RAW_SCHEMAS[WEBSITE_EVENTS])
    loaded = {row["file"] for row in store.loaded_files().collect()}  # one entry per file
    new_files = sorted(set(reader.parquet(source).inputFiles()) - loaded)
    if new_files:
        new_rows = reader.parquet(*map(unquote, new_files))  # listed as URLs
        batch = staging.stg_website_events(new_rows).dropDuplicates(["event_id"])
        existing = store.read(schema).select("event_id")
        fresh = batch.join(existing, "event_id", "left_anti")
        store.append(fresh, new_files)
    return store.read(schema)


def file_order() -> Column:
    """Where a row of a table read from Parquet stands: by file path, then row.

    Spark reads large files first, so the order in which rows are read says
    nothing about the order in which they were delivered.
    """
    return F.struct("_metadata.file_path", "_metadata.row_index")


def merge_orders(target: DataFrame | None, raw_batch: DataFrame, position: Column | None = None) -> DataFrame:
    """Upsert a batch of raw orders into ``target`` by ``order_id``.

    Of several valid rows of an order the last by ``position`` counts (see
    :func:`file_order`), by default the last in the DataFrame.  It is picked
    with a combinable ``max_by``, then replaces the target row or is inserted.
    """
    numbered = raw_batch.withColumn("_pos", F.monotonically_increasing_id() if position is None else position)
    row = F.struct(*[F.col(c) for c in staging.ORDER_COLUMNS])
    latest = (
        numbered.where(staging.valid_order())
        .groupBy("order_id")
        .agg(F.max_by(row, F.col("_pos")).alias("_r"))
        .select("_r.*")
    )
    updates = staging.stg_flower_orders(latest)
    if target is None:
        return updates
    return customers.upsert(target, updates, "order_id")


def high_water_mark_micros(previous: DataFrame) -> int | None:
    """Largest ``last_updated`` of a stored table, in epoch microseconds (one scalar)."""
    return previous.agg(F.max(F.unix_micros("last_updated")).alias("m")).first()["m"]


def refresh_engagement(events: DataFrame, previous: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """The engagement table after a refresh at ``as_of``.

    No previous table: a full build.  An empty previous table has no mark,
    so nothing is rescored and it stays empty.  Otherwise customers with
    events after the mark are rescored and merged in by ``customer_id``.
    """
    if previous is None:
        return customers.user_engagement_score(events, as_of)
    mark = high_water_mark_micros(previous)
    if mark is None:
        return previous
    rescored = customers.rescore_since(events, mark, as_of)
    return customers.upsert(previous, rescored, "customer_id")
