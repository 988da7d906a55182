"""Very many equal payloads on a stream, and delimited values that span lines."""

from pyspark.sql import functions as F

from feedlens.operators.cleaning import distinct_records
from feedlens.schemas import POSTS, STREAM_NAMES, STREAM_RECORD_SCHEMA
from feedlens.sources.delimited import read_csv, write_csv
from feedlens.streaming.decode import decode_payload
from feedlens.streaming.ingest import read_record_stream


def test_equal_payloads_are_combined_before_they_meet(spark, tmp_path):
    rows = spark.range(30_000).select(
        F.col("id").alias("sequence_number"), F.lit(STREAM_NAMES[POSTS]).alias("stream_name"), F.lit("s").alias("shard_id"),
        F.lit("k").alias("partition_key"), F.current_timestamp().alias("approximate_arrival_timestamp"),
        F.when(F.col("id") % 10_000 == 5, F.to_json(F.struct(F.col("id").alias("index")))).otherwise('{"index": 1, "ti')
        .cast("binary").alias("data"))
    assert [f.name for f in STREAM_RECORD_SCHEMA] == rows.columns
    rows.write.parquet(str(tmp_path / "rows"))
    distinct = distinct_records(decode_payload(read_record_stream(spark, str(tmp_path / "rows")), POSTS), POSTS)
    query = (distinct.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    keys = [r["index"] for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(keys, key=str) == sorted([None, 5, 10_005, 20_005], key=str)
    dropped = sum(state["customMetrics"]["numDroppedDuplicateRows"] for p in query.recentProgress for state in p["stateOperators"])
    assert dropped < 30


def test_values_may_span_lines(spark, tmp_path):
    rows = [("1", 'two\nlines, "quoted"'), ("2", "\r\n"), ("3", ""), ("4", None)]
    write_csv(spark.createDataFrame(rows, "id string, text string"), str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv")).collect())) == rows
