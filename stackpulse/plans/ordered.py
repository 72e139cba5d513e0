"""Ordered scans per key that stay parallel when one key is very large.

Reports such as status transitions, outage stretches or check gaps need, for each
row, the previous or next row of the same key in time order, or a running sum or
running maximum. A plain window partitioned by the key sends every row of a key to
one task; when one host carries a third of all runs, that task is the job.

``ordered_scan`` windows by (key, bucket) instead, where the bucket is a coarse,
monotone function of the order (a calendar day of run time by default). Each
bucket is scanned in its own task. Only the edge rows of each bucket (its first
and last row) go through a second, small window per key, which carries values and
running totals across bucket boundaries. A join on (key, bucket) stitches them
back. The result equals the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"
_FIRST = "_first"
_LAST = "_last"


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    lags: Sequence[str] = (),
    leads: Sequence[str] = (),
    running_sums: dict[str, str] | None = None,
    prior_maxes: dict[str, str] | None = None,
) -> DataFrame:
    """Add per-key sequence columns to ``df``.

    keys: partition columns (non-null). order: ascending columns, unique within a
    key. bucket: a column non-decreasing in ``order`` (for example the day).

    Adds ``prev_<c>`` for each column in ``lags`` (value on the previous row of the
    key), ``next_<c>`` for each in ``leads``, ``<name>`` for each running sum
    (``name -> numeric column``; sum over rows up to and including this one) and
    ``<name>`` for each prior max (``name -> column``; max over rows strictly
    before this one, null on the key's first row).
    """
    running_sums = dict(running_sums or {})
    prior_maxes = dict(prior_maxes or {})
    keys, order = list(keys), list(order)

    w = Window.partitionBy(*keys, _B).orderBy(*order)
    # Without this, input that is already partitioned by the keys would keep all of a busy
    # key's buckets in one task.
    d = df.withColumn(_B, bucket).repartition(*keys, _B)
    d = d.withColumn(_FIRST, F.row_number().over(w) == 1)
    d = d.withColumn(_LAST, F.lead(F.lit(1)).over(w).isNull())
    for c in lags:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
    for c in leads:
        d = d.withColumn(f"next_{c}", F.lead(c).over(w))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    for name, c in running_sums.items():
        d = d.withColumn(name, F.sum(c).over(upto))
    for name, c in prior_maxes.items():
        d = d.withColumn(name, F.max(c).over(before))

    summary_cols = (
        [f"_pb_{c}" for c in lags]
        + [f"_nb_{c}" for c in leads]
        + [f"_so_{n}" for n in running_sums]
        + [f"_mo_{n}" for n in prior_maxes]
    )
    if not summary_cols:
        return d.drop(_B, _FIRST, _LAST)

    # Edge rows: each bucket's first and last row, scanned per key across buckets.
    # The previous edge row of a bucket's first row is the last row of the
    # previous non-empty bucket, and the next edge row of a last row is the first
    # row of the next bucket.
    needed = [*lags, *leads, *running_sums, *prior_maxes, *prior_maxes.values()]
    carried = list(dict.fromkeys(c for c in needed if c not in keys and c not in order))
    edges = d.where(F.col(_FIRST) | F.col(_LAST)).select(
        *keys, _B, *order, _FIRST, _LAST, *carried
    )
    we = Window.partitionBy(*keys).orderBy(_B, *order)
    earlier = we.rowsBetween(Window.unboundedPreceding, -1)
    first, last = F.col(_FIRST), F.col(_LAST)
    staged = edges.select(
        *keys,
        _B,
        *[F.when(first, F.lag(c).over(we)).alias(f"_pb_{c}") for c in lags],
        *[F.when(last, F.lead(c).over(we)).alias(f"_nb_{c}") for c in leads],
        *[
            F.when(first, F.sum(F.when(last, F.col(n))).over(earlier)).alias(f"_so_{n}")
            for n in running_sums
        ],
        *[
            F.when(
                first, F.max(F.when(last, F.greatest(F.col(n), F.col(c)))).over(earlier)
            ).alias(f"_mo_{n}")
            for n, c in prior_maxes.items()
        ],
    )
    # One summary row per (key, bucket); each value comes from exactly one edge row.
    summary = staged.groupBy(*keys, _B).agg(*[F.max(c).alias(c) for c in summary_cols])

    # d is already hash-partitioned on (keys, bucket) by its window, so only the
    # small summary moves for this join.
    out = d.join(summary, [*keys, _B], "left")
    for c in lags:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col(_FIRST), F.col(f"_pb_{c}")).otherwise(F.col(f"prev_{c}"))
        )
    for c in leads:
        out = out.withColumn(
            f"next_{c}", F.when(F.col(_LAST), F.col(f"_nb_{c}")).otherwise(F.col(f"next_{c}"))
        )
    for n in running_sums:
        out = out.withColumn(n, F.col(n) + F.coalesce(F.col(f"_so_{n}"), F.lit(0)))
    for n in prior_maxes:
        out = out.withColumn(n, F.greatest(F.col(n), F.col(f"_mo_{n}")))
    return out.drop(_B, _FIRST, _LAST, *summary_cols)


def by_day(ts: str = "run_ts") -> Column:
    """Default bucket: the calendar day of a timestamp column."""
    return F.to_date(F.col(ts))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """Exact median of ``value`` per key: the middle value, or the mean of the two
    middle values for an even count. Nulls are ignored.

    Returns ``keys`` + ``median``. Equal values are first counted (map-side
    combined), then ranked by an ordered scan over (key, bucket) where ``bucket``
    is a coarse, non-decreasing function of ``value``. No key's values are
    gathered into one task or one aggregation buffer, unlike an exact percentile
    aggregate.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_c"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    ranked = ordered_scan(counts, keys, [value], bucket, running_sums={"_cum": "_c"})
    n = F.col("_n")
    lo = F.floor((n + 1) / 2)
    hi = F.floor(n / 2) + 1

    def holds(rank: Column) -> Column:
        return (F.col("_cum") - F.col("_c") < rank) & (rank <= F.col("_cum"))

    return (
        ranked.join(totals, keys)
        .where(holds(lo) | holds(hi))
        .groupBy(*keys)
        .agg(F.avg(F.col(value).cast("double")).alias("median"))
    )
