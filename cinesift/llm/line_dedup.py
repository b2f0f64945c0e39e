"""Removing lines that repeat an earlier line of the corpus, exactly or but for one edit.

Near-equal lines are found through their deletion neighbourhoods. Two lines are one edit
apart if they become equal when the character at the same place is deleted from both (a
replaced character), or if deleting one character from the longer gives the shorter. So
each line emits hashes of itself with one character deleted, and equal hashes are joined.
These come from running hashes of what stands before and after each character, so that the
work grows in proportion to a line's length.
Within each group of equal hashes a line is compared with the earliest one only, so a
template that fills a third of the corpus costs one comparison a line.

Emitting every deletion of every line would be many times the corpus. Lines one edit apart
agree in all but one of any number of parts, so only lines that agree so with a different
line emit their neighbourhoods: first all lines are held against each other by halves, then
what is left by sixteenths. No pair is lost by that.

Everything here is DataFrame operations, without Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

#: Shorter lines go only if they repeat exactly: one edit can turn "Yes." into another line.
MIN_CHARS = 20


def frames(line: Column, parts: int) -> Column:
    """Hashes of ``line`` without each of its ``parts``; lines one edit apart have one in common.

    A line is cut as a line of its own length and as one a character shorter would be.
    """
    n = F.char_length(line)

    def without(length: Column, part: int) -> Column:
        before = F.floor(length * part / parts).cast("int")
        after = length - F.floor(length * (part + 1) / parts).cast("int")
        head, tail = F.substring(line, F.lit(1), before), F.substring(line, n - after + 1, after)
        return F.xxhash64(F.lit(part), length, head, tail)

    return F.array(*[without(length, part) for length in (n, n - 1) for part in range(parts)])


def sharing_a_frame(lines: DataFrame, purpose: str) -> DataFrame:
    """The ``line_hash`` of each row of ``lines`` whose ``frames`` has a hash that a different line has too."""
    rows = lines.select("line_hash", F.explode("frames").alias("frame"))
    shared = rows.groupBy("frame").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high"))
    shared = staged(shared.where("low <> high").select("frame"), purpose)
    return rows.join(shared, "frame", "left_semi").select("line_hash").distinct()


def deletions(lines: DataFrame) -> DataFrame:
    """``(line_hash, at, variant)``: hashes of each line as it is (``at`` 0) and without its ``at``-th character.

    A text's hash combines those of its characters with their places. Without a character,
    those behind it move up by one.
    """
    chars = lines.select("line_hash", F.posexplode(F.regexp_extract_all("line", F.lit("(?s)."), F.lit(0))).alias("at", "char"))
    here, moved = F.xxhash64("char", "at"), F.xxhash64("char", F.col("at") - 1)
    line = Window.partitionBy("line_hash")
    upto = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = chars.select("line_hash", "at", here.alias("here"), moved.alias("moved"))
    before = F.bit_xor("here").over(upto).bitwiseXOR(F.col("here"))
    behind = F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(upto))
    cut = hashed.select("line_hash", (F.col("at") + 1).alias("at"), before.bitwiseXOR(behind).alias("variant"))
    whole = hashed.groupBy("line_hash").agg(F.bit_xor("here").alias("variant"))
    return cut.union(whole.select("line_hash", F.lit(0).alias("at"), "variant"))


def hashes(line: str) -> list[Column]:
    """128 bits that stand for a line."""
    return [F.xxhash64(line).alias("line_hash"), F.xxhash64(F.lit(7), line).alias("line_check")]


def lines_of(docs: DataFrame) -> DataFrame:
    """``(row_key, place, line)`` for each line that isn't blank.

    ``place`` orders lines by document id, then position.
    """
    lines = docs.select("row_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    place = F.struct("doc_id", "row_key", "position")
    return lines.where(F.col("line").rlike(r"\S")).select("row_key", place.alias("place"), "line")


def near_copies(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``hashes`` of the lines that have an earlier line one edit away.

    ``lines`` has a row per different line: ``line_hash``, its first ``place`` and ``frames``.
    """
    suspects = staged(
        sharing_a_frame(lines, "line-dedup-shared-halves").join(lines.select("line_hash", "place"), "line_hash"),
        "line-dedup-suspects",
    )
    # The texts come from the documents, where each suspect is read at its first place.
    rows = staged(suspects.select("place.row_key").distinct(), "line-dedup-suspect-rows")
    texts = staged(
        lines_of(docs.join(rows, "row_key", "left_semi"))
        .join(suspects, "place")
        .dropDuplicates(["line_hash"])
        .select("line_hash", "place", "line"),
        "line-dedup-texts",
    )
    # Few lines are left, but some are long, so they are spread over many tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.repartition(tasks, "line_hash")
    framed = staged(texts.select("line_hash", frames(F.col("line"), 16).alias("frames")), "line-dedup-frames")
    texts = staged(
        texts.join(sharing_a_frame(framed, "line-dedup-shared-frames"), "line_hash"), "line-dedup-closer-texts"
    )
    variants = staged(deletions(texts.select("line_hash", "line").repartition(tasks, "line_hash")), "line-dedup-variants")
    met = variants.groupBy("variant").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high"))
    met = staged(met.where("low <> high").select("variant"), "line-dedup-shared-variants")
    variants = staged(
        variants.join(met, "variant", "left_semi").join(texts.select("line_hash", "place"), "line_hash"),
        "line-dedup-met",
    )
    whole, cut = variants.where("at = 0"), variants.where("at > 0")
    me = F.struct("place", "line_hash")
    replaced = cut.groupBy("variant", "at").agg(F.min(me).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = [
        cut.join(replaced.drop("n"), ["variant", "at"]),
        cut.join(whole.select("variant", me.alias("earliest")), "variant"),
        whole.join(cut.groupBy("variant").agg(F.min(me).alias("earliest")), "variant"),
    ]
    pairs = [p.where("earliest.place < place").select("line_hash", "earliest.line_hash") for p in pairs]
    found = reduce(DataFrame.union, [p.toDF("line_hash", "earlier_hash") for p in pairs]).distinct()
    earlier = texts.select(F.col("line_hash").alias("earlier_hash"), F.col("line").alias("earlier_line"))
    return (
        found.join(texts.select("line_hash", "line"), "line_hash")
        .join(earlier, "earlier_hash")
        .where(F.levenshtein("line", "earlier_line", 1).between(0, 1))
        .select(*hashes("line"))
        .distinct()
    )


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with each repeated line removed from ``text``, and ``lines_removed``.

    Needs ``doc_id`` and ``text``; other columns pass through, but for an older
    ``lines_removed``. A line that isn't blank goes if the same line stands earlier: in a
    document with a smaller id (a missing id is the smallest) or higher up in the same one.
    A line of at least ``min_chars`` characters also goes if an earlier one is a single edit
    away. Every row stays, if need be with an empty text; a missing text becomes empty. Rows
    that repeat both id and text count as one document.
    """
    text = F.coalesce("doc.text", F.lit(""))
    keyed = docs.drop("lines_removed").select(F.struct("*").alias("doc"))
    keyed = keyed.select("doc", "doc.doc_id", text.alias("text"), F.xxhash64("doc.doc_id", text).alias("row_key"))
    read = keyed.select("row_key", "doc_id", "text")
    parts = F.when(F.char_length("line") >= min_chars, frames(F.col("line"), 2)).otherwise(F.array().cast("array<long>"))
    places = staged(lines_of(read).select(*hashes("line"), "place", parts.alias("frames")), "line-dedup-places")
    lines = staged(
        places.groupBy("line_hash", "line_check").agg(
            F.min("place").alias("place"), F.count(F.lit(1)).alias("n"), F.first("frames").alias("frames")
        ),
        "line-dedup-lines",
    )
    repeated = lines.where("n > 1").select("line_hash", "line_check", F.col("place").alias("first"))
    repeated = staged(repeated, "line-dedup-repeated")
    near = staged(near_copies(read, lines), "line-dedup-near")
    later = places.join(repeated, ["line_hash", "line_check"]).where("place <> first").select("place")
    edited = places.join(near, ["line_hash", "line_check"]).select("place")
    gone = staged(
        later.union(edited)
        .groupBy("place.row_key", "place.doc_id")
        .agg(F.sort_array(F.collect_set("place.position")).alias("gone")),
        "line-dedup-gone",
    ).withColumnRenamed("doc_id", "gone_id")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    own = (keyed["row_key"] == gone["row_key"]) & keyed["doc_id"].eqNullSafe(gone["gone_id"])
    return (
        keyed.join(gone, own, "left")
        .select(
            F.col("doc").withField("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left)).alias("doc"),
            F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"),
        )
        .select("doc.*", "lines_removed")
    )


def dedup_lines_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` of ``data_dir`` without repeated lines."""
    return dedup_lines(read_table(spark, data_dir, "documents"))
