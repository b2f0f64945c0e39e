"""Exact de-duplication of texts through an extendible-hash index on shared files.

Two texts are equal when they are identical after all ASCII white space is deleted. The
index has one entry per different text: its SHA-256 digest, the row that stays and the
number of rows. Entries live in buckets that cover ranges of the digest's leading bits. A
directory maps those bits to buckets; an overfull bucket is split in two, which doubles
the directory when the bucket was as deep as the directory.

Rows are reduced to one entry per text on each map task before anything is shuffled, so a
text that fills a third of the corpus is no heavier than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

#: Entries a bucket may hold before it is split.
BUCKET_ENTRIES = 2048
#: Leading digest bits the directory can tell apart, which bounds it to 65,536 rows.
DIRECTORY_BITS = 16


def without_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]", "")


def split_buckets(counts: dict[int, int], bucket_entries: int, max_bits: int) -> list[tuple[int, int]]:
    """The buckets as ``(first prefix, depth)``, after splitting every overfull one.

    ``counts`` has the entries of each ``max_bits``-bit prefix. A bucket of depth ``d``
    covers the ``2 ** (max_bits - d)`` prefixes from its first one on.
    """
    totals = [0] * (1 << max_bits)
    for prefix, n in counts.items():
        totals[prefix] = n
    before = [0]
    for n in totals:
        before.append(before[-1] + n)
    done, open_buckets = [], [(0, 0)]
    while open_buckets:
        first, depth = open_buckets.pop()
        width = 1 << (max_bits - depth)
        if before[first + width] - before[first] <= bucket_entries or depth == max_bits:
            done.append((first, depth))
        else:
            open_buckets += [(first, depth + 1), (first + width // 2, depth + 1)]
    return sorted(done)


def build_index(
    keyed: DataFrame, bucket_entries: int = BUCKET_ENTRIES, max_bits: int = DIRECTORY_BITS
) -> DataFrame:
    """The index over rows ``(doc_id, points, digest)``, written to shared files.

    Columns: ``bucket``, ``key`` (leading 64 bits of the digest) and ``chain``, the entries
    that collide on the key, each ``(digest, keep_id, group_size)``. The row that stays is
    the one with the most code points, then the smallest id.
    """
    spark = keyed.sparkSession
    entries = staged(
        keyed.groupBy("digest").agg(
            F.min_by("doc_id", F.struct(-F.col("points"), "doc_id")).alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "exact-dedup-entries",
    )
    prefix = F.conv(F.substring(F.hex("digest"), 1, 4), 16, 10).cast("int")
    prefix = F.shiftright(prefix, DIRECTORY_BITS - max_bits)
    counts = {r["prefix"]: r["count"] for r in entries.groupBy(prefix.alias("prefix")).count().collect()}
    buckets = split_buckets(counts, bucket_entries, max_bits)
    directory = spark.createDataFrame(
        [(b, first, first + (1 << (max_bits - depth)) - 1) for b, (first, depth) in enumerate(buckets)],
        "bucket int, first int, last int",
    ).select("bucket", F.explode(F.sequence("first", "last")).alias("prefix"))
    index = (
        entries.withColumn("prefix", prefix)
        .join(F.broadcast(directory), "prefix")
        .withColumn("key", leading_bits(F.col("digest")))
        .repartition("bucket")
        .groupBy("bucket", "key")
        .agg(F.collect_list(F.struct("digest", "keep_id", "group_size")).alias("chain"))
        .sortWithinPartitions("bucket", "key")
    )
    return staged(index, "exact-dedup-index")


def leading_bits(digest: Column) -> Column:
    """The first 64 bits of a binary digest as a signed number."""
    return F.conv(F.substring(F.hex(digest), 1, 16), 16, -10).cast("long")


def exact_duplicates(
    docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES, max_bits: int = DIRECTORY_BITS
) -> DataFrame:
    """Each document with the document that stands for its text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (lower-case
    hex, of the text without white space in UTF-8). Missing, empty and blank texts are all
    equal. Rows that repeat the staying row's id are all marked kept. An empty table gives
    an empty result. The bytes compared within a chain are those of the 32-byte digest.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = staged(
        docs.select(
            "doc_id",
            F.char_length(text).alias("points"),
            F.unhex(F.sha2(without_white_space(text), 256)).alias("digest"),
        ),
        "exact-dedup-digests",
    )
    index = build_index(keyed, bucket_entries, max_bits)
    found = keyed.withColumn("key", leading_bits(F.col("digest"))).join(index, "key")
    entry = F.filter("chain", lambda e: e["digest"] == F.col("digest"))[0]
    return found.withColumn("entry", entry).select(
        "doc_id",
        F.col("entry.keep_id").alias("keep_id"),
        F.col("entry.group_size").alias("group_size"),
        (F.col("doc_id") == F.col("entry.keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all ``documents`` of ``data_dir``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
