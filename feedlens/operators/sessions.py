"""Gap-based sessions per key that stay balanced when one key is very hot.

A session is a run of a key's events where each event is at most ``gap``
after the previous one (events at equal times stay together). Sessions are
built in two levels so no key's whole history lands in one task:

1. per (key, time bucket), Spark's ``session_window`` builds sessions
   inside the bucket; the shuffle is on (key, bucket), so a hot key is
   spread over as many tasks as it has active buckets;
2. the partial sessions (at most the sessions plus the active buckets of a
   key) are merged across bucket edges with a second ``session_window``
   whose gap is each partial session's own length plus ``gap``, so two
   partial sessions merge exactly when the later starts within ``gap`` of
   the earlier one's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seconds_interval(micros: Column) -> Column:
    zero = F.lit(0)
    return F.make_interval(zero, zero, zero, zero, zero, zero,
                           (micros / F.lit(1_000_000)).cast("decimal(18,6)"))


def sessionize(df: DataFrame, key: str, time: str, gap_seconds: int = 1800,
               bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: key, session_start, session_end, post_count."""
    gap = f"{gap_seconds} seconds"
    bucket = F.floor(F.unix_seconds(time) / F.lit(bucket_seconds)).alias("_bucket")
    partial = (df.select(key, time).where(F.col(key).isNotNull() & F.col(time).isNotNull())
               .groupBy(key, bucket, F.session_window(time, gap))
               .agg(F.min(time).alias("start"), F.max(time).alias("end"),
                    F.count(F.lit(1)).alias("n")))
    span = F.unix_micros("end") - F.unix_micros("start") + F.lit(gap_seconds * 1_000_000)
    merged = (partial.groupBy(key, F.session_window("start", _seconds_interval(span)))
              .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                   F.sum("n").alias("post_count")))
    return merged.select(key, "session_start", "session_end",
                         F.col("post_count").cast("long").alias("post_count"))
