"""Continuous ingestion: decode, deduplicate and clean stream rows into tables.

Each entity has its own query with its own checkpoint, which holds the
source offsets and the deduplication state (one digest per distinct record
seen so far). A restart resumes from the checkpoint: rows already appended
are neither lost nor appended again. The cleaned table and its checkpoint
belong together; rebuilding a table means a new checkpoint and a new table.

Deduplication state lives for the life of the stream (a repeat may come at
any time), so at scale run these queries with the RocksDB state store
provider and size ``spark.sql.shuffle.partitions`` before the first start:
the checkpoint fixes the number of state partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.cleaning import CLEANERS
from feedlens.plans.delivery import classify_stream_rows
from feedlens.schemas import ENTITIES, STREAM_NAMES, STREAM_RECORD_SCHEMA
from feedlens.sources.tables import KEEP_LATE_FILES
from feedlens.streaming.decode import decode_payload


# SQL expressions over a Kafka source's columns; topics are named like the streams.
KAFKA_COLUMNS = {
    "sequence_number": "offset", "stream_name": "topic", "shard_id": "partition", "partition_key": "key",
    "approximate_arrival_timestamp": "timestamp", "data": "value",
}


def stream_rows(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Any broker's rows as stream rows.

    columns: a SQL expression over ``rows`` for each stream-row column; a column
    without one is taken by its own name, or is NULL if ``rows`` don't have it.
    """
    known = {**{c: f"`{c}`" for c in rows.columns}, **columns}
    return rows.select(*[F.expr(known.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in STREAM_RECORD_SCHEMA])


def read_record_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                       options: Mapping[str, str] | None = None,
                       max_files_per_trigger: int | None = None,
                       columns: Mapping[str, str] | None = None, schema=None) -> DataFrame:
    """Stream rows (sequence_number, stream_name, ..., data) from the earliest one.

    File formats read ``path`` with ``schema``, or that of stream rows. Rows with
    other columns, as brokers have them, need ``columns`` (see :func:`stream_rows`);
    those of ``kafka`` are known. Other brokers also need the option that makes them
    start with their earliest record.
    """
    first = {"startingOffsets": "earliest"} if fmt == "kafka" else {}
    reader = spark.readStream.format(fmt).options(**{**first, **(options or {})})
    if fmt in ("parquet", "json", "orc"):
        reader = reader.schema(schema or STREAM_RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        reader = reader.options(**KEEP_LATE_FILES)
    rows = reader.load(path) if path else reader.load()
    if columns is None and fmt == "kafka":
        columns = KAFKA_COLUMNS
    return rows if columns is None else stream_rows(rows, columns)


def rows_of(rows: DataFrame, entity: str) -> DataFrame:
    return rows.where(F.col("stream_name") == STREAM_NAMES[entity])


def cleaned_stream(rows: DataFrame, entity: str, exclude_invalid: bool = False) -> DataFrame:
    """Decoded, deduplicated and cleaned records of one entity's stream.

    With ``exclude_invalid`` rows whose payload fails validation (see
    :func:`feedlens.plans.delivery.classify_stream_rows`) are left out; they
    belong in the quarantine table instead.
    """
    mine = rows_of(rows, entity)
    if exclude_invalid:
        mine = classify_stream_rows(mine).where(F.col("reason").isNull())
    return CLEANERS[entity](decode_payload(mine, entity))


def _writer(df: DataFrame, table_path: str, checkpoint: str, fmt: str, trigger: dict | None,
            query_name: str | None):
    w = (df.writeStream.format(fmt).outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", table_path))
    if query_name:
        w = w.queryName(query_name)
    return w.trigger(**trigger) if trigger else w


def start_ingest(rows: DataFrame, entity: str, table_path: str, checkpoint: str,
                 fmt: str = "parquet", trigger: dict | None = None,
                 exclude_invalid: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start appending the cleaned records of ``entity`` to ``table_path``."""
    return _writer(cleaned_stream(rows, entity, exclude_invalid), table_path, checkpoint, fmt,
                   trigger, query_name).start()


def start_table_ingest(rows: DataFrame, entity: str, table: str, checkpoint: str,
                       fmt: str = "parquet", trigger: dict | None = None, path: str | None = None,
                       exclude_invalid: bool = False) -> StreamingQuery:
    """Start appending the cleaned records of ``entity`` to the catalog's ``table``.

    The table is created if it isn't there, at ``path`` or in the warehouse.
    """
    w = (cleaned_stream(rows, entity, exclude_invalid).writeStream.format(fmt).outputMode("append")
         .option("checkpointLocation", checkpoint))
    w = w.option("path", path) if path else w
    return (w.trigger(**trigger) if trigger else w).toTable(table)


def start_quarantine(rows: DataFrame, table_path: str, checkpoint: str, fmt: str = "parquet",
                     trigger: dict | None = None) -> StreamingQuery:
    """Start appending rows whose payload fails validation, with the reason."""
    known = rows.where(F.col("stream_name").isin(*STREAM_NAMES.values()))
    bad = (classify_stream_rows(known).where(F.col("reason").isNotNull())
           .select("sequence_number", "stream_name", "reason", "data_text"))
    return _writer(bad, table_path, checkpoint, fmt, trigger, None).start()


def ingest_all(spark: SparkSession, source_path: str, tables_root: str, checkpoints_root: str,
               fmt: str = "parquet", source_fmt: str = "parquet",
               source_options: Mapping[str, str] | None = None,
               max_files_per_trigger: int | None = None, trigger: dict | None = None,
               entities=ENTITIES) -> dict[str, StreamingQuery]:
    """Start one ingest query per entity, each with its own checkpoint folder."""
    queries = {}
    for entity in entities:
        rows = read_record_stream(spark, source_path, source_fmt, source_options,
                                  max_files_per_trigger)
        queries[entity] = start_ingest(rows, entity, f"{tables_root}/{entity}",
                                       f"{checkpoints_root}/{entity}", fmt=fmt, trigger=trigger)
    return queries


def run_until_done(queries) -> None:
    """Wait for queries started with an ``availableNow`` trigger and surface errors."""
    for q in (queries.values() if isinstance(queries, dict) else queries):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def main(argv: list[str] | None = None) -> None:
    """Run the three ingest queries until stopped (or once over what is available)."""
    import argparse

    from feedlens.session import build_session

    parser = argparse.ArgumentParser(description="Ingest post, geo and user streams.")
    parser.add_argument("--source", help="path of the stream rows (file formats)")
    parser.add_argument("--source-format", default="parquet")
    parser.add_argument("--option", action="append", default=[],
                        help="source option as key=value (repeatable)")
    parser.add_argument("--tables", required=True, help="folder of the cleaned tables")
    parser.add_argument("--checkpoints", required=True, help="folder of the checkpoints")
    parser.add_argument("--sink-format", default="parquet")
    parser.add_argument("--available-now", action="store_true",
                        help="process what is there, then stop")
    args = parser.parse_args(argv)
    options = dict(o.split("=", 1) for o in args.option)
    spark = build_session("feedlens-ingest")
    trigger = {"availableNow": True} if args.available_now else None
    queries = ingest_all(spark, args.source, args.tables, args.checkpoints, fmt=args.sink_format,
                         source_fmt=args.source_format, source_options=options, trigger=trigger)
    if args.available_now:
        run_until_done(queries)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
