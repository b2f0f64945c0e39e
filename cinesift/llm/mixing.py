"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. As many complete passes over the source as fit come
first; the rest is filled by Efraimidis-Spirakis sampling: a document with quality weight
``w`` and uniform number ``u`` gets the exponential key ``-ln(u) / w``, and the documents
with the smallest keys are taken until the budget is reached.

No source is sorted for that. The words of a source are summed by ranges of keys, then the
range in which the budget ends is cut finer, until one key is left. This last key of each
source decides about its documents where they are, so their texts never travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.llm.quality import RuleEnsemble, fit_rules, text_statistics
from cinesift.llm.sampling import labelled_sample
from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_PASSES = 2
#: Keys are whole numbers of KEY_BITS binary digits, found ROUND_BITS at a time.
KEY_BITS, ROUND_BITS = 52, 13
MIN_WEIGHT, MAX_WEIGHT = 1e-6, 1e6


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted(docs: DataFrame, quality: Column | RuleEnsemble | None) -> DataFrame:
    """``(doc, weight)``: each row of ``docs`` as a struct, and its quality weight."""
    rows = docs.select(F.struct("*").alias("doc"), (quality if isinstance(quality, Column) else F.lit(1.0)).alias("weight"))
    if isinstance(quality, RuleEnsemble):
        statistics = text_statistics(F.col("doc.text"))
        rows = rows.select("doc", *[c.alias(n) for n, c in statistics.items()]).select("doc", quality.score().alias("weight"))
    return rows


def sampling_key(weight: Column, seed: int) -> Column:
    """A whole number that puts documents in the order of ``-ln(u) / w``.

    It comes from the logarithm of that, which spreads the keys of all weights evenly.
    """
    steps = float(1 << KEY_BITS)
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), F.lit(1 << KEY_BITS)) + F.lit(0.5)) / F.lit(steps)
    log_key = F.log(-F.log(u)) - F.log(F.least(F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(MIN_WEIGHT)), F.lit(MAX_WEIGHT)))
    # Logarithms of keys lie between -51 and 18.
    return F.floor((log_key + F.lit(64.0)) * F.lit(steps / 128)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Adds ``target`` to rows ``(source, source_size)``, one row per source.

    The sources, in code-point order with the missing one last, take ``weights`` in turn
    and share ``mix_share`` of all words by them. No target passes ``max_passes`` times its
    source; what is cut off goes to the others by weight until none is above. The sources
    are ordered in one task: there is one short row for each.
    """
    step = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (step % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_passes))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", cap)
    # Fill the sources that are full first, in the order in which a rising level fills them.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words = F.sum("source_size").over(everything) * F.lit(float(mix_share))
    level = (words - (F.sum("cap").over(upto) - F.col("cap"))) / F.sum("weight").over(onwards)
    levels = ranked.withColumn("level", level)
    open_level = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))
    return levels.withColumn("open_level", F.max(open_level).over(everything)).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def last_keys(sizes: DataFrame, rests: DataFrame) -> DataFrame:
    """``(source_key, last_key)``: the key up to which documents fill the ``rest`` of each source.

    ``sizes`` has ``source_key``, ``key`` and ``size`` of every document with words, ``rests``
    the words wanted of each source. The document that crosses the budget is taken if that
    brings the source nearer to it; documents with the same key stand together. Each round
    sums up at most 8,192 ranges a source.
    """
    state = rests.select("source_key", F.lit(0).cast("long").alias("range"), "rest")
    for shift in range(KEY_BITS - ROUND_BITS, -1, -ROUND_BITS):
        inside = sizes.withColumn("range", F.shiftright("key", shift + ROUND_BITS)).join(state.select("source_key", "range", "rest"), ["source_key", "range"])
        ranges = inside.groupBy("source_key", F.shiftright("key", shift).alias("range")).agg(
            F.sum("size").alias("size"), F.first("rest").alias("rest")
        )
        earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranges.withColumn("rest", F.col("rest") - F.coalesce(F.sum("size").over(earlier), F.lit(0))).where("rest >= 0")
        last = ranges.groupBy("source_key").agg(F.max(F.struct("range", "rest", "size")).alias("last"))
        state = staged(last.select("source_key", "last.range", "last.rest", "last.size"), "mixing-ranges")
    taken = F.col("size") / 2 <= F.col("rest")
    return state.select("source_key", (F.col("range") - F.when(taken, 0).otherwise(1)).alias("last_key"))


def source_plan(measured: DataFrame, weights: tuple[float, ...], mix_share: float, max_passes: int) -> DataFrame:
    """A row per source: ``source_key``, ``source_size``, ``target``, complete ``passes`` and ``last_key``."""
    sizes = measured.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, mix_share, max_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = staged(targets.select(source_key("source"), "source_size", "target", passes.alias("passes")), "mixing-targets")
    rests = targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    last = last_keys(measured.where("size > 0"), rests)
    return staged(targets.join(last, "source_key", "left"), "mixing-plan")


def source_key(source: str) -> Column:
    """The source as text that is never missing."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key")


def copies(size: Column) -> Column:
    """How often the mix takes a document of ``size`` words, by its ``key`` and the plan of its source."""
    sampled = (F.col("key") <= F.col("last_key")) & (size > 0)
    return F.col("passes") + F.coalesce(sampled, F.lit(False)).cast("long")


def measured_documents(docs: DataFrame, quality: Column | RuleEnsemble | None, seed: int) -> DataFrame:
    """``(doc_id, source, source_key, size, key)`` of every row of ``docs``."""
    return staged(
        weighted(docs, quality).select(
            "doc.doc_id", "doc.source", source_key("doc.source"), word_count(F.col("doc.text")).alias("size"), sampling_key(F.col("weight"), seed).alias("key")
        ),
        "mixing-measured",
    )


def mix_sources(
    docs: DataFrame,
    quality: Column | RuleEnsemble | None = None,
    seed: int = 17,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """How often the mix takes each document.

    Needs ``doc_id``, ``text`` and ``source``. ``quality`` gives each row a positive weight: a
    column, or fitted quality rules; without it all weigh the same. Returns one row per input
    row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words
    taken, repeats counted) and ``copies``. Documents are taken whole. A missing source is a
    source of its own. Documents without words take no budget and follow the complete
    passes. The numbers drawn depend on ``seed``, ``doc_id`` and ``text`` alone, so reruns
    agree, and rows that repeat both are taken or left together.
    """
    measured = measured_documents(docs, quality, seed)
    plan = source_plan(measured, weights, mix_share, max_passes)
    return (
        measured.join(plan, "source_key")
        .withColumn("copies", copies(F.col("size")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def mixed_documents(
    docs: DataFrame,
    quality: Column | RuleEnsemble | None = None,
    seed: int = 17,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it, with all their columns."""
    plan = source_plan(measured_documents(docs, quality, seed), weights, mix_share, max_passes)
    rows = weighted(docs, quality).select("doc", source_key("doc.source"), sampling_key(F.col("weight"), seed).alias("key"))
    has_words = F.coalesce(F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).cast("int")
    times = rows.join(plan, "source_key").select("doc", copies(has_words).cast("int").alias("copies"))
    return times.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> RuleEnsemble:
    """Quality rules fitted on up to ``sample_rows`` labelled documents."""
    return fit_rules(labelled_sample(docs, labels, "quality", sample_rows))


def mix_sources_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each of the ``documents`` of ``data_dir``; ``labels`` teach it their quality."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, fit_quality(docs, read_table(spark, data_dir, "labels"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
