"""Streaming ingest of catalogue drop files into the keyed latest-crawl catalogue.

Each micro-batch holds the rows of one or more newly arrived drop files. The batch is
split into rejects, written to
``<quarantine>/stream=<id>/batch_id=<id>/attempt=<id>`` with their reason, and
clean rows, reduced to one per film and appended to the keyed catalogue
(see ``cinesift.plans.arrivals``). A batch costs work in proportion to its own rows. Because the merge keeps the best row per film under a fixed
order, the final table is the same whatever the batching, and equals the batch job
``latest_catalogue``. Rejects of a replayed batch that are already stored are not written
again; what an interrupted write left stays beside them, without a ``_SUCCESS`` file.
"""

from __future__ import annotations

import uuid
from concurrent.futures import Future

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinesift.plans.arrivals import merge_drops, rejected_rows
from cinesift.sources.listing import object_key
from cinesift.sources.storage import list_dir_names, path_exists
from cinesift.sources.tables import CATALOGUE_FIELDS, RAW_COLUMNS, catalogue_string_schema
from cinesift.streaming.batches import batch_limits

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CATALOGUE_FIELDS]
    + [
        T.StructField("crawled_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)


def drop_stream(
    spark: SparkSession,
    source_path: str,
    input_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Raw catalogue rows of drop files as they arrive under ``source_path``.

    Parquet drops carry the raw columns. CSV drops hold the ten record fields and
    ``crawled_at`` in this order, and a header that says otherwise is an error;
    ``source_file`` is then the object key of the file a row came from. Every row also carries ``arrived_at``, the modification time of its file.
    """
    reader = batch_limits(spark.readStream, max_files_per_trigger, max_bytes_per_trigger)
    if input_format == "csv":
        fields = CATALOGUE_FIELDS + ("crawled_at",)
        rows = (
            reader.schema(catalogue_string_schema(fields))
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("enforceSchema", False)
            .csv(source_path)
        )
        return rows.select(
            *CATALOGUE_FIELDS,
            F.col("crawled_at").try_cast("timestamp").alias("crawled_at"),
            object_key(F.col("_metadata.file_path")).alias("source_file"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
        )
    rows = reader.schema(RAW_SCHEMA).format(input_format).load(source_path)
    return rows.select(*RAW_COLUMNS, F.col("_metadata.file_modification_time").alias("arrived_at"))


def complete_attempts(spark: SparkSession, batch_folder: str) -> list[str]:
    """Folders below ``batch_folder`` whose write ended."""
    attempts = [f"{batch_folder}/{name}" for name in list_dir_names(spark, batch_folder)]
    return [a for a in attempts if path_exists(spark, f"{a}/_SUCCESS")]


def start_catalogue_ingest(
    spark: SparkSession,
    source_path: str,
    listing: DataFrame | None,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    input_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest; ``listing`` (``object_key, last_modified``) gives file arrival times.

    Without a listing, a file arrives at its own modification time, which suits a
    long-running stream whose files land after it started.

    With ``available_now`` the query processes every file present and stops; otherwise
    it runs continuously, triggering every ``processing_time``. Each batch appends only
    its own films; the result does not depend on the batching. A batch takes every file that
    has arrived, up to ``max_files_per_trigger`` files or ``max_bytes_per_trigger``; a limit
    in bytes lets all cores work on a batch of many small drops.
    """
    stream: Future[str] = Future()  # the id that the checkpoint keeps over restarts

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = stream.result()
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            folder = f"{quarantine_path}/stream={own}/batch_id={batch_id}"
            if not complete_attempts(spark, folder):
                rejected_rows(rows).write.parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")
            merge_drops(table_path, rows, listing)
        finally:
            rows.unpersist()

    writer = (
        drop_stream(spark, source_path, input_format, max_files_per_trigger, max_bytes_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    stream.set_result(query.id)
    return query


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every row the ingest rejected, once: ``movie_id, source_file, crawled_at, reason``."""
    streams = [f"{quarantine_path}/{s}" for s in list_dir_names(spark, quarantine_path)]
    batches = [f"{s}/{b}" for s in streams for b in list_dir_names(spark, s)]
    written = [attempts[0] for b in batches if (attempts := complete_attempts(spark, b))]
    schema = "movie_id string, source_file string, crawled_at timestamp, reason string"
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
