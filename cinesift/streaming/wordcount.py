"""Running word counts over text lines arriving as files, surviving restarts.

The word counts live in Spark's state store (one running total per word, partitioned by
word); each micro-batch emits the words whose totals changed, and the sink appends them
to a Parquet table whose readers keep, per word, the largest (newest) total.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinesift.plans.words import words
from cinesift.sources.storage import list_dir_names, path_exists
from cinesift.streaming.batches import batch_limits


def start_word_count_stream(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count words of text files arriving under ``source_path`` into ``table_path``.

    Each batch takes every file that has arrived, up to ``max_files_per_trigger`` files or
    ``max_bytes_per_trigger``, of which only one may be set. A limit in bytes lets small
    files share a batch, so that their number doesn't set the time; the totals do not depend
    on the batching. A table belongs to the checkpoint that
    started it: under a new checkpoint the totals would start again from zero, so the
    first batch of one is refused.
    """
    reader = batch_limits(spark.readStream, max_files_per_trigger, max_bytes_per_trigger)
    counts = (
        words(reader.text(source_path))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    stream: Future[str] = Future()  # the id that the checkpoint keeps over restarts

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Always written, also when replayed: evaluating the batch commits the state store.
        own = stream.result()
        if any(name.startswith("stream=") and name != f"stream={own}" for name in list_dir_names(spark, table_path)):
            raise ValueError(f"{table_path} holds the word counts of another checkpoint")
        batch.withColumn("stream", F.lit(own)).write.mode("append").partitionBy("stream").parquet(table_path)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    stream.set_result(query.id)
    return query


def read_word_counts(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Current running totals (``word, count``), or None before the first batch."""
    if not path_exists(spark, f"{table_path}/_SUCCESS"):
        return None
    totals = spark.read.schema("word string, count long, stream string").parquet(table_path)
    return totals.groupBy("word").agg(F.max("count").alias("count"))
