"""Ordered operations within a key (a customer's time line) that survive a hot key.

A plain ``Window.partitionBy(customer).orderBy(time)`` sends all of a
customer's rows to one task, so one reseller account holding a third of the
events would make one task sort a third of the table.  These operators split
each key's time line into fixed time buckets (one hour by default):

1. the row-level window runs over ``(key, bucket)``, which spreads a hot key
   over as many tasks as it has active hours;
2. a per-``(key, bucket)`` summary (first row, last row or partial
   aggregate) is computed with a combinable aggregate;
3. a window over the summary, partitioned by key only, carries values across
   bucket boundaries.  It holds at most one row per active bucket of a key,
   so its size is bounded by the time span, not by the key's row count;
4. the carried values are joined back on ``(key, bucket)``; the row side is
   already partitioned that way, so only the summary moves.

Ties are broken by the given tie-break columns, then by the carried columns
themselves, so the row order is total up to identical copies and the
summary agrees with the row window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bouquet.functions.columns import MS_PER_HOUR

DEFAULT_BUCKET_MS = MS_PER_HOUR

_B = "_seq_bucket"


_K = ["_seq_kv", "_seq_kn"]


#: Columns that the rows of a time line are dealt by.
BUCKET = [*_K, _B]


def _with_bucket(df: DataFrame, key: str, time: str, bucket_ms: int) -> DataFrame:
    """Add the time bucket and a non-NULL stand-in for the key.

    The key is replaced by (value or a default, is-NULL flag), so rows with
    a NULL key form their own group and every window, aggregate and join
    below uses the same plain columns; the row side therefore keeps its
    partitioning through the final join.  Rows of :func:`dealt_by_bucket`
    have these columns already.
    """
    if set(BUCKET) <= set(df.columns):
        return df
    key_type = df.schema[key].dataType
    return (
        df.withColumn("_seq_kv", F.coalesce(F.col(key), F.lit(0).cast(key_type)))
        .withColumn("_seq_kn", F.col(key).isNull())
        .withColumn(_B, F.floor(F.unix_millis(F.col(time)) / F.lit(bucket_ms)).cast("long"))
    )


#: Rows of a time line that one task sorts and sums; each takes up to a kilobyte there.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks the rows of ``df`` need, which are counted for it.

    Spark sizes tasks by their compressed bytes or by a fixed number of
    partitions.  Rows of a few compressed bytes take hundreds in the windows
    and aggregates below, so there the number of rows decides.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def dealt_by_bucket(df: DataFrame, key: str, time: str, tasks: int, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Shuffle rows to ``tasks`` tasks the way the operators below need them, with the columns ``BUCKET``.

    Aggregates that group by ``BUCKET`` and more, and then one of these
    operators, need no shuffle of their own.
    """
    return _with_bucket(df, key, time, bucket_ms).repartition(tasks, *BUCKET)


def _join_summary(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Join per-bucket summary values back to the rows on (key stand-in, bucket)."""
    return rows.join(summary, on=[*_K, _B], how="inner")


def with_neighbours(
    df: DataFrame,
    key: str,
    time: str,
    tiebreak: Sequence[str],
    carry: Sequence[str],
    previous: bool = True,
    following: bool = False,
    prev_prefix: str = "prev_",
    next_prefix: str = "next_",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add the previous and/or next row's ``carry`` columns within each ``key``.

    Rows are ordered by ``time``, then ``tiebreak``, then ``carry``.  The
    first row of a key gets NULL ``prev_*`` columns and the last row NULL
    ``next_*`` columns; ``has_prev`` / ``has_next`` flags tell a missing
    neighbour from a NULL value.
    """
    order_fields = list(dict.fromkeys([time, *tiebreak, *carry]))
    row = F.struct(*[F.col(c).alias(c) for c in order_fields])
    b = _with_bucket(df, key, time, bucket_ms).withColumn("_seq_row", row)
    w = Window.partitionBy(*_K, _B).orderBy(*order_fields)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    aggs = []
    if previous:
        b = b.withColumn("_seq_lag", F.lag("_seq_row").over(w))
        b = b.withColumn("_seq_bucket_last", F.last("_seq_row").over(whole))
        aggs.append(F.max("_seq_bucket_last").alias("_seq_last"))
    if following:
        b = b.withColumn("_seq_lead", F.lead("_seq_row").over(w))
        b = b.withColumn("_seq_bucket_first", F.first("_seq_row").over(whole))
        aggs.append(F.min("_seq_bucket_first").alias("_seq_first"))
    # the window's own partitioning serves this aggregate: no second pass over the input
    summary = b.groupBy(*_K, _B).agg(*aggs)
    ws = Window.partitionBy(*_K).orderBy(_B)
    cols = []
    if previous:
        cols.append(F.lag("_seq_last").over(ws).alias("_seq_bucket_prev"))
    if following:
        cols.append(F.lead("_seq_first").over(ws).alias("_seq_bucket_next"))
    summary = summary.select(*_K, _B, *cols)

    joined = _join_summary(b, summary)
    fields = list(dict.fromkeys([time, *carry]))
    out_cols = [F.col(c) for c in df.columns]
    if previous:
        prev = F.coalesce(F.col("_seq_lag"), F.col("_seq_bucket_prev"))
        out_cols.append(prev.isNotNull().alias("has_prev"))
        out_cols += [prev.getField(c).alias(prev_prefix + c) for c in fields]
    if following:
        nxt = F.coalesce(F.col("_seq_lead"), F.col("_seq_bucket_next"))
        out_cols.append(nxt.isNotNull().alias("has_next"))
        out_cols += [nxt.getField(c).alias(next_prefix + c) for c in fields]
    return joined.select(*out_cols)


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind == "sum":
        return F.when(before.isNull(), within).when(within.isNull(), before).otherwise(before + within)
    if kind == "count":
        return within + F.coalesce(before, F.lit(0))
    if kind == "min":
        return F.least(before, within)
    if kind == "max":
        return F.greatest(before, within)
    raise ValueError(f"unsupported running aggregate {kind!r}")


_AGG = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def with_running(
    df: DataFrame,
    key: str,
    time: str,
    tiebreak: Sequence[str],
    aggregates: Mapping[str, tuple[str, Column | str]],
    bucket_ms: int = DEFAULT_BUCKET_MS,
    descending: bool = False,
    key_totals: bool = False,
) -> DataFrame:
    """Add running (inclusive, from the key's first row) aggregates.

    With ``descending=True`` the order is reversed, which gives suffix
    aggregates: everything from the current row to the key's last row.
    With ``key_totals=True`` each ``sum`` / ``count`` also gets
    ``{name}_total`` over the whole key, taken from the per-bucket summary;
    "everything strictly after" is then ``total - running``, which needs no
    second pass in reverse order.

    ``aggregates`` maps an output name to ``(kind, column)`` with kind one of
    ``sum``, ``count``, ``min``, ``max``.  NULLs are skipped as in SQL; a
    running sum over only NULLs is NULL.  Rows are ordered by ``time`` then
    ``tiebreak``; rows tied on all of them are peers of one another only in
    the sense that each sees the peers before it in an arbitrary order, so
    pass a unique tie-break when that matters.
    """
    b = _with_bucket(df, key, time, bucket_ms)
    for name, (_, c) in aggregates.items():
        b = b.withColumn(f"_run_in_{name}", c if isinstance(c, Column) else F.col(c))
    direction = (lambda c: F.col(c).desc()) if descending else (lambda c: F.col(c).asc())
    w = (
        Window.partitionBy(*_K, _B)
        .orderBy(*[direction(c) for c in [time, *tiebreak]])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for name, (kind, _) in aggregates.items():
        b = b.withColumn(f"_run_w_{name}", _AGG[kind](f"_run_in_{name}").over(w))
        b = b.withColumn(f"_run_a_{name}", _AGG[kind](f"_run_in_{name}").over(whole))

    # bucket totals come from the same window, so the aggregate needs no second pass
    summary = b.groupBy(*_K, _B).agg(
        *[F.max(f"_run_a_{name}").alias(f"_run_b_{name}") for name in aggregates]
    )
    ws = Window.partitionBy(*_K).orderBy(direction(_B)).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *_K,
        _B,
        *[
            (F.sum if kind in ("sum", "count") else _AGG[kind])(f"_run_b_{name}")
            .over(ws)
            .alias(f"_run_p_{name}")
            for name, (kind, _) in aggregates.items()
        ],
        *[
            F.sum(f"_run_b_{name}").over(Window.partitionBy(*_K)).alias(f"_run_t_{name}")
            for name, (kind, _) in aggregates.items()
            if key_totals and kind in ("sum", "count")
        ],
    )
    joined = _join_summary(b, summary)
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[
            _combine(kind, F.col(f"_run_p_{name}"), F.col(f"_run_w_{name}")).alias(name)
            for name, (kind, _) in aggregates.items()
        ],
        *[
            F.col(f"_run_t_{name}").alias(f"{name}_total")
            for name, (kind, _) in aggregates.items()
            if key_totals and kind in ("sum", "count")
        ],
    )


def with_sessions(
    df: DataFrame,
    key: str,
    time: str,
    tiebreak: Sequence[str],
    gap_ms: int,
    name: str = "session_no",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Number each key's visits: a new one starts when the gap to the previous row exceeds ``gap_ms``.

    One bucketed pass: inside a bucket the window counts gaps between
    consecutive rows; the per-bucket summary (first and last time, number of
    inner gaps) tells, through a window over buckets, whether the bucket's
    first row opens a visit and how many visits started before the bucket.
    The first row of a key opens visit 1.
    """
    b = _with_bucket(df, key, time, bucket_ms)
    w = Window.partitionBy(*_K, _B).orderBy(time, *tiebreak)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gap = F.unix_millis(F.col(time)) - F.unix_millis(F.lag(time).over(w))
    b = b.withColumn("_ss_inner", F.when(gap > F.lit(gap_ms), F.lit(1)).otherwise(F.lit(0)))
    b = (
        b.withColumn("_ss_local", F.sum("_ss_inner").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_ss_first", F.first(time).over(whole))
        .withColumn("_ss_last", F.last(time).over(whole))
        .withColumn("_ss_inner_all", F.sum("_ss_inner").over(whole))
    )
    summary = b.groupBy(*_K, _B).agg(
        F.max("_ss_first").alias("_ss_bfirst"),
        F.max("_ss_last").alias("_ss_blast"),
        F.max("_ss_inner_all").alias("_ss_binner"),
    )
    wb = Window.partitionBy(*_K).orderBy(_B)
    prev_last = F.lag("_ss_blast").over(wb)
    opens = F.when(
        prev_last.isNull() | ((F.unix_millis("_ss_bfirst") - F.unix_millis(prev_last)) > F.lit(gap_ms)), F.lit(1)
    ).otherwise(F.lit(0))
    summary = summary.select(*_K, _B, opens.alias("_ss_opens"), "_ss_binner")
    summary = summary.select(
        *_K,
        _B,
        "_ss_opens",
        F.coalesce(
            F.sum(F.col("_ss_opens") + F.col("_ss_binner")).over(wb.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_ss_before"),
    )
    joined = _join_summary(b, summary)
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_ss_before") + F.col("_ss_opens") + F.col("_ss_local")).cast("long").alias(name),
    )
