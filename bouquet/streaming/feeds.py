"""Structured Streaming versions of the shop's feeds.

Each ``start_*`` function starts a streaming query over raw files landing in
a folder (``source`` is a path or glob) and returns the
:class:`~pyspark.sql.streaming.StreamingQuery`.  Progress lives in the
query's checkpoint folder, so a stopped query resumes where it left off:

* file sinks are exactly-once through their commit log;
* ``foreachBatch`` sinks write each micro-batch as a new committed version
  of a :class:`~bouquet.operators.sinks.TableStore`; a replayed batch
  rewrites the same content, so replays are harmless.

The ``stream_*`` functions taking ``(spark, base_dir)`` run a feed to
completion over the files present (``availableNow``) into a fresh folder
under the session's checkpoint folder and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bouquet.functions.columns import utc_date
from bouquet.operators.sinks import TableStore
from bouquet.plans import staging
from bouquet.session import scratch_path, use_utc
from bouquet.sources.raw import CAMPAIGN_EVENTS, ORDERS, RAW_SCHEMAS, WEBSITE_EVENTS, read_raw

HIT_COUNTS_SCHEMA = "campaign_name string, platform string, distinct_events bigint"
DAILY_REVENUE_SCHEMA = "metric_date date, platform string, purchases bigint, revenue decimal(28,2)"
SESSIONS_SCHEMA = (
    "customer_id bigint, session_start timestamp, session_end timestamp, events bigint, page_hits bigint, "
    "purchases bigint, revenue decimal(28,2), first_platform string, converted boolean"
)
HOURLY_HITS_SCHEMA = "hour_start timestamp, platform string, page_hits bigint"

SESSION_GAP = "30 minutes"  # windows that touch are merged: a gap of exactly 30 minutes continues a visit
LATENESS = "2 hours"


def raw_stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Raw rows of ``table`` as a stream of Parquet files, read with the declared schema."""
    return spark.readStream.schema(RAW_SCHEMAS[table]).parquet(source)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _versioned_sink(spark: SparkSession, store_root: str):
    store = TableStore(spark, store_root)

    def write(batch: DataFrame, epoch_id: int) -> None:
        store.write(batch, tag=f"batch{epoch_id:012d}")

    return write


def _upsert_sink(spark: SparkSession, store_root: str, keys: list[str]):
    store = TableStore(spark, store_root)

    def write(batch: DataFrame, epoch_id: int) -> None:
        previous = store.read()
        if previous is None:
            merged = batch
        else:
            kept = previous.join(batch.select(*keys), on=keys, how="left_anti")
            merged = kept.unionByName(batch)
        store.write(merged, tag=f"batch{epoch_id:012d}")

    return write


# ------------------------------------------------------------------ starters


def start_stage_website_events(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Validate raw events as they arrive and append them to the staging table.

    Stateless, so late rows are never dropped; the file sink's commit log
    makes each row land exactly once across restarts.
    """
    staged = staging.stg_website_events(raw_stream(spark, source, WEBSITE_EVENTS))
    writer = staged.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _run(writer, checkpoint, available_now)


def start_campaign_hit_counts(
    spark: SparkSession,
    source: str,
    raw_ads: DataFrame,
    store_root: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Running joined-hit totals per campaign name and platform.

    Page hits are joined to the static ad labels (weighted by ad rows) and
    summed in streaming state; the small totals table is rewritten whole
    after every batch.
    """
    events = staging.stg_website_events(raw_stream(spark, source, WEBSITE_EVENTS))
    weighted = staging.labelled_hits(events, raw_ads).select(
        "campaign_name",
        "platform",
        F.when(F.col("event_id").isNotNull(), F.coalesce(F.col("ad_rows"), F.lit(1))).otherwise(F.lit(0)).alias("w"),
    )
    totals = weighted.groupBy("campaign_name", "platform").agg(F.sum("w").cast("long").alias("distinct_events"))
    writer = totals.writeStream.outputMode("complete").foreachBatch(_versioned_sink(spark, store_root))
    return _run(writer, checkpoint, available_now)


def start_daily_revenue(
    spark: SparkSession, source: str, store_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Daily purchases and revenue per platform, each event id counted once.

    Repeated deliveries are dropped by streaming deduplication on event id;
    there is no watermark, so a late purchase still updates its own day.
    Changed days are upserted into the daily table after every batch.
    """
    events = staging.stg_website_events(raw_stream(spark, source, WEBSITE_EVENTS))
    purchases = staging.purchases(events).dropDuplicates(["event_id"])
    daily = purchases.groupBy(utc_date("event_time").alias("metric_date"), "platform").agg(
        F.count(F.lit(1)).cast("long").alias("purchases"),
        F.sum("event_value").cast("decimal(28,2)").alias("revenue"),
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(
        _upsert_sink(spark, store_root, ["metric_date", "platform"])
    )
    return _run(writer, checkpoint, available_now)


def start_orders_ingest(
    spark: SparkSession,
    source: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Clean orders (one per order id) and quarantined invalid rows, as two file sinks.

    Repeated deliveries of an order id are dropped by streaming
    deduplication; invalid rows go to the quarantine with their failed check.
    """
    raw = raw_stream(spark, source, ORDERS)
    clean = staging.stg_flower_orders(raw).dropDuplicates(["order_id"])
    rejected = staging.invalid_orders(raw)
    q1 = _run(
        clean.writeStream.format("parquet").option("path", clean_path).outputMode("append"),
        f"{checkpoint_root}/clean",
        available_now,
    )
    q2 = _run(
        rejected.writeStream.format("parquet").option("path", quarantine_path).outputMode("append"),
        f"{checkpoint_root}/quarantine",
        available_now,
    )
    return q1, q2


def start_web_sessions(
    spark: SparkSession, source: str, store_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Visit sessions maintained with session windows; late events merge sessions.

    Events are deduplicated by id, then grouped per customer into session
    windows with a 30-minute gap.  Complete output rewrites the sessions
    table after each batch, so a late event that joins two sessions
    replaces both with the merged one.
    """
    events = staging.stg_website_events(raw_stream(spark, source, WEBSITE_EVENTS)).dropDuplicates(["event_id"])
    is_hit = F.col("event_name") == F.lit(staging.PAGE_HIT)
    is_buy = F.col("event_name") == F.lit(staging.PURCHASE)
    sessions = events.groupBy("customer_id", F.session_window("event_time", SESSION_GAP).alias("s")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count(F.when(is_hit, F.lit(1))).cast("long").alias("page_hits"),
        F.count(F.when(is_buy, F.lit(1))).cast("long").alias("purchases"),
        F.coalesce(F.sum(F.when(is_buy, F.col("event_value"))), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.min_by("platform", F.struct("event_time", "event_id")).alias("first_platform"),
    )
    out = sessions.select(
        "customer_id",
        "session_start",
        "session_end",
        "events",
        "page_hits",
        "purchases",
        "revenue",
        "first_platform",
        (F.col("purchases") > 0).alias("converted"),
    )
    writer = out.writeStream.outputMode("complete").foreachBatch(_versioned_sink(spark, store_root))
    return _run(writer, checkpoint, available_now)


def start_late_event_watermark(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    lateness: str = LATENESS,
    available_now: bool = False,
) -> StreamingQuery:
    """Hourly page hits per platform, each hour closed once the watermark passes it.

    The watermark trails the latest event time by ``lateness``; rows older
    than the watermark when they arrive are dropped, and each hour is
    appended once, when it can no longer change.  Rows dated after their
    arrival (wrong device clocks) would close hours that are still filling;
    they are left out here and kept by :func:`start_future_event_quarantine`.
    """
    events = staging.stg_website_events(raw_stream(spark, source, WEBSITE_EVENTS)).where(~from_the_future())
    hourly = (
        staging.page_hits(events)
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "platform")
        .agg(F.count(F.lit(1)).cast("long").alias("page_hits"))
        .select(F.col("w.start").alias("hour_start"), "platform", "page_hits")
    )
    writer = hourly.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _run(writer, checkpoint, available_now)


def from_the_future() -> Column:
    """Events dated more than a day after the batch that brings them."""
    return F.col("event_time") > F.current_timestamp() + F.expr("interval 1 day")


def start_future_event_quarantine(
    spark: SparkSession, source: str, quarantine_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Events dated after their arrival, kept apart for inspection."""
    events = staging.stg_website_events(raw_stream(spark, source, WEBSITE_EVENTS)).where(from_the_future())
    writer = events.writeStream.format("parquet").option("path", quarantine_path).outputMode("append")
    return _run(writer, checkpoint, available_now)


# ------------------------------------------------------ run over landed files


def _events_glob(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/{WEBSITE_EVENTS}*.parquet"


def _await(*qs: StreamingQuery) -> None:
    for q in qs:
        q.awaitTermination()


def _stored_or_empty(spark: SparkSession, store_root: str, schema: str) -> DataFrame:
    """The newest committed version, or an empty table when no batch has run yet."""
    table = TableStore(spark, store_root).read()
    return table if table is not None else spark.createDataFrame([], schema)


def _files_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file sink's committed rows, or an empty table when no batch has run yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as missing:  # the sink folder exists only after the first batch
        if "PATH_NOT_FOUND" not in str(missing) and "does not exist" not in str(missing):
            raise
        return spark.createDataFrame([], schema)


def stream_stage_website_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-stage-events")
    _await(start_stage_website_events(spark, _events_glob(base_dir), f"{root}/table", f"{root}/checkpoint", True))
    schema = staging.stg_website_events(spark.createDataFrame([], RAW_SCHEMAS[WEBSITE_EVENTS])).schema
    return _files_or_empty(spark, f"{root}/table", schema)


def stream_campaign_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-hit-counts")
    ads = read_raw(spark, base_dir, CAMPAIGN_EVENTS)
    _await(start_campaign_hit_counts(spark, _events_glob(base_dir), ads, f"{root}/table", f"{root}/checkpoint", True))
    return _stored_or_empty(spark, f"{root}/table", HIT_COUNTS_SCHEMA)


def stream_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-daily-revenue")
    _await(start_daily_revenue(spark, _events_glob(base_dir), f"{root}/table", f"{root}/checkpoint", True))
    return _stored_or_empty(spark, f"{root}/table", DAILY_REVENUE_SCHEMA)


def stream_orders_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-orders")
    source = f"{base_dir.rstrip('/')}/{ORDERS}*.parquet"
    _await(*start_orders_ingest(spark, source, f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint", True))
    schema = staging.stg_flower_orders(spark.createDataFrame([], RAW_SCHEMAS[ORDERS])).schema
    return _files_or_empty(spark, f"{root}/clean", schema)


def stream_web_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-sessions")
    _await(start_web_sessions(spark, _events_glob(base_dir), f"{root}/table", f"{root}/checkpoint", True))
    return _stored_or_empty(spark, f"{root}/table", SESSIONS_SCHEMA)


def stream_late_event_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "stream-hourly-hits")
    query = start_late_event_watermark(
        spark, _events_glob(base_dir), f"{root}/table", f"{root}/checkpoint", available_now=True
    )
    apart = start_future_event_quarantine(spark, _events_glob(base_dir), f"{root}/quarantine", f"{root}/checkpoint-quarantine", True)
    _await(query, apart)
    return _files_or_empty(spark, f"{root}/table", HOURLY_HITS_SCHEMA)


__all__ = [
    "start_campaign_hit_counts",
    "start_daily_revenue",
    "start_future_event_quarantine",
    "start_late_event_watermark",
    "start_orders_ingest",
    "start_stage_website_events",
    "start_web_sessions",
    "stream_campaign_hit_counts",
    "stream_daily_revenue",
    "stream_late_event_watermark",
    "stream_orders_ingest",
    "stream_stage_website_events",
    "stream_web_sessions",
]
