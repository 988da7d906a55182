"""Landed files and streams merged into one table for each entity.

Both paths carry the same raw records. One streaming query per entity reads them
together and drops repeats whichever way they came; its checkpoint remembers the
files and offsets read and the records seen. So a run only appends what neither
path has brought before, and running it again adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.hashing import row_digest
from feedlens.operators.cleaning import CLEANERS, record_columns
from feedlens.plans.batch import CLEAN_SCHEMAS
from feedlens.plans.history import report_rows
from feedlens.schemas import ENTITIES, RAW_SCHEMAS
from feedlens.session import path_exists, use_utc
from feedlens.sources.tables import KEEP_LATE_FILES
from feedlens.streaming.decode import decode_payload
from feedlens.streaming.ingest import rows_of, run_until_done


def read_landed_stream(spark: SparkSession, path: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Landed raw records of ``entity``, as a stream of the files that turn up under ``path``."""
    return spark.readStream.format(fmt).schema(RAW_SCHEMAS[entity]).options(**KEEP_LATE_FILES).load(path)


def open_table(spark: SparkSession, table: str, path: str, entity: str) -> DataFrame:
    """The cleaned records of ``entity`` by the name of their table.

    A catalog kept in memory forgets its tables when the application ends, so the
    name is given again where the catalog doesn't know it.
    """
    if not spark.catalog.tableExists(table):
        if not path_exists(spark, path):
            spark.createDataFrame([], CLEAN_SCHEMAS[entity]).write.parquet(path)
        spark.catalog.createTable(table, path, "parquet", CLEAN_SCHEMAS[entity])
    spark.catalog.refreshTable(table)
    return spark.table(table)


def start_merge(landed: DataFrame, rows: DataFrame, entity: str, table: str, path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Start appending cleaned records of both paths to ``table``, each distinct raw record once.

    landed: a stream of raw records; rows: a stream of stream rows (see ``read_record_stream``).
    """
    columns = record_columns(entity)
    both = landed.select(columns).union(decode_payload(rows_of(rows, entity), entity).select(columns))
    writer = (CLEANERS[entity](both).writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).toTable(table)


def unified_refresh(spark: SparkSession, landed: Mapping[str, DataFrame], rows: DataFrame, home: str,
                    tables: Mapping[str, str]) -> DataFrame:
    """Merge what is new on both paths into the named tables, then compute the nine reports from them.

    landed: a stream of landed records for each entity; rows: the stream rows of all
    three streams; home: folder of the tables and their checkpoints, kept between
    runs; tables: a name for each entity. Returns one row for each row of a report.
    """
    use_utc(spark)
    for entity in ENTITIES:  # before the streams start, so that each finds its table
        if path_exists(spark, f"{home}/{entity}"):
            open_table(spark, tables[entity], f"{home}/{entity}", entity)
    run_until_done([start_merge(landed[entity], rows, entity, tables[entity], f"{home}/{entity}",
                                f"{home}/checkpoints/{entity}", {"availableNow": True}) for entity in ENTITIES])
    return report_rows(*(open_table(spark, tables[entity], f"{home}/{entity}", entity) for entity in ENTITIES))


def rows_by_key(table: DataFrame, side: str) -> DataFrame:
    """(ind, digest, side) for each distinct row with a key."""
    return (table.where(F.col("ind").isNotNull())
            .select("ind", row_digest(table.schema).alias("digest"), F.lit(side).alias("side")))


def reconcile(batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """(ind, batch_rows, stream_rows, common_rows): distinct rows of each key in two tables, and in both.

    Rows are equal if all their columns are, NULL being equal to NULL. Digests of rows
    are compared, and counted before keys meet, so a key with very many rows isn't gathered.
    """
    def present(side: str):
        return F.max(F.when(F.col("side") == side, 1).otherwise(0)).alias(side)

    found = (rows_by_key(batch, "batch").union(rows_by_key(streamed, "stream"))
             .groupBy("ind", "digest").agg(present("batch"), present("stream")))
    return found.groupBy("ind").agg(F.sum("batch").alias("batch_rows"), F.sum("stream").alias("stream_rows"),
                                    F.sum(F.col("batch") * F.col("stream")).alias("common_rows"))
