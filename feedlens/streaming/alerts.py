"""Alerts for posts whose records don't all arrive in time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.schemas import ENTITIES, RAW_KEY, RAW_SCHEMAS, STREAM_NAMES
from feedlens.streaming.stateful import neighbours

ALERT_SCHEMA = "ind long, first_arrival timestamp, has_post boolean, has_geo boolean, has_user boolean"
_NEVER = 2**62


def keyed_arrivals(rows: DataFrame) -> DataFrame:
    """(ind, entity, arrived, clock) for stream rows with a key; entity is its number in ``ENTITIES``.

    Every stream row moves the query's clock, its watermark, even one that can't be
    decoded. But none with a key is ever late: it goes on as a second row without a
    time in the watermark's column.
    """
    ind = entity = F.lit(None)
    for number, name in enumerate(ENTITIES):
        mine = F.col("stream_name") == STREAM_NAMES[name]
        record = F.from_json(F.col("data").cast("string"), RAW_SCHEMAS[name])
        ind = F.when(mine, record[RAW_KEY[name]]).otherwise(ind)
        entity = F.when(mine, F.lit(number)).otherwise(entity)
    time, none = F.col("approximate_arrival_timestamp"), F.lit(None).cast("timestamp")
    keyed = rows.select(ind.alias("ind"), entity.alias("entity"), F.unix_micros(time).alias("arrived"), time.alias("time"))
    ticks = F.when(F.col("ind").isNull(), F.array("time")).otherwise(F.array(F.col("time"), none))
    return (keyed.withColumn("clock", F.explode(ticks)).drop("time")
            .withWatermark("clock", "0 seconds").where("clock IS NULL"))


def incomplete_posts(rows: DataFrame, wait_seconds: int = 3600) -> DataFrame:
    """One alert for each key of which a stream has no record ``wait_seconds`` after the first on any.

    rows: a stream of stream rows. An alert is raised once any row has arrived after
    the wait. What comes later neither withdraws it nor raises another, so the state
    keeps a few numbers for every key. Neighbouring keys share a state, and are looked
    at together.
    """
    wait = wait_seconds * 1_000_000

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Columns: key, first arrival on each stream, and 1 until the wait is over. The least of each holds.
        parts = [np.frombuffer(state.get[0], np.int64).reshape(-1, 5)] if state.exists else []
        for batch in batches:
            part = np.full((len(batch), 5), _NEVER)
            part[:, 0], part[:, 4] = batch["ind"], 1
            part[np.arange(len(batch)), 1 + batch["entity"].to_numpy(np.int64)] = batch["arrived"]
            parts.append(part)
        every = np.concatenate(parts)
        every = every[np.argsort(every[:, 0])]
        posts = np.minimum.reduceat(every, np.flatnonzero(np.diff(every[:, 0], prepend=every[0, 0] - 1)))
        clock, first = state.getCurrentWatermarkMs(), posts[:, 1:4].min(axis=1)
        deadline = (first + wait) // 1000
        over = (posts[:, 4] == 1) & (deadline < clock)
        posts[over, 4] = 0
        state.update((posts.tobytes(),))
        if posts[:, 4].any():
            state.setTimeoutTimestamp(max(int(deadline[posts[:, 4] == 1].min()), clock + 1))
        has = posts[:, 1:4] <= (first + wait)[:, None]
        alert = over & ~has.all(axis=1)
        if alert.any():
            yield pd.DataFrame({"ind": posts[alert, 0], "first_arrival": pd.to_datetime(first[alert], unit="us"),
                                **dict(zip(("has_post", "has_geo", "has_user"), has[alert].T, strict=True))})

    return (keyed_arrivals(rows).where("ind IS NOT NULL").withColumn("neighbours", neighbours("ind")).groupBy("neighbours")
            .applyInPandasWithState(step, ALERT_SCHEMA, "posts binary", "append", GroupStateTimeout.EventTimeTimeout))
