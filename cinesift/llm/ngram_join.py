"""Joining near-equal documents on the Jaccard similarity of their word n-grams.

Candidates come from MinHash banding: texts that agree on all hashes of a band meet in a
bucket. Bands and rows follow from the similarity sought and the recall wanted. Equal texts
are reduced to one before that. All texts of a bucket are compared with each other on their
full n-gram sets: those of small buckets pair by pair, those of crowded ones block against
block in separate tasks, which return a row for each text and none for each pair. Two texts
that share several buckets are compared in the first one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.ngrams import WordHashes, mixed, ngrams_from
from cinesift.operators.components import connected_components
from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

#: Buckets of more texts than this are compared in blocks.
FEW = 8
#: Texts in a block, about.
BLOCK = 250
#: Different n-grams that two blocks are compared on at a time.
GRAMS_AT_ONCE = 4096


def band_plan(similarity: float, recall: float, max_bands: int = 24) -> tuple[int, int]:
    """The most selective ``(bands, rows)`` that finds pairs of ``similarity`` with ``recall``."""
    for rows in range(12, 0, -1):
        if (chance := similarity**rows) >= 1:
            return 1, rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands <= max_bands:
            return bands, rows
    return max_bands, 1


def ngram_sets(texts: list[str | None], words: WordHashes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-gram hashes of ``texts`` in a row, and how many each text has.

    A text with fewer than ``n`` words has one n-gram, all its words; one without words has none.
    """
    hashes, lengths = words.of(texts)
    starts = np.cumsum(lengths) - lengths
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    grams = ngrams_from(hashes, n)
    places = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    short = np.repeat((lengths < n), counts)
    out = np.zeros(len(places), np.uint64)
    out[~short] = grams[places[~short]]
    at = np.cumsum(counts) - counts
    for i in np.flatnonzero((lengths < n) & (lengths > 0)):
        out[at[i]] = ngrams_from(hashes[starts[i] : starts[i] + lengths[i]], int(lengths[i]))[0]
    return out, counts


def text_keys(texts: Iterable[str]) -> list[bytes]:
    """A key for each text, equal for equal word sequences."""
    import xxhash

    return [xxhash.xxh3_128_digest(" ".join(t.split())) for t in texts]


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``(doc_id, text_key, buckets)``: a key equal for equal word sequences, and a hash for each band.

    Texts without words have no row.
    """
    random = np.random.default_rng(1)
    factors = random.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.iloc[start : start + 64]
                grams, counts = ngram_sets(part["text"].tolist(), words, n)
                part, counts = part[counts > 0], counts[counts > 0]
                if not len(part):
                    continue
                at = np.cumsum(counts) - counts
                buckets = np.zeros((bands, len(part)), np.uint64)
                for i, (factor, shift) in enumerate(zip(factors, shifts)):
                    lowest = np.minimum.reduceat((grams ^ shift) * factor, at)
                    buckets[i // rows] = mixed(buckets[i // rows] * np.uint64(31) + lowest + np.uint64(i))
                yield pd.DataFrame({"doc_id": part["doc_id"], "text_key": text_keys(part["text"]), "buckets": list(buckets.T.astype(np.int64))})

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, text_key binary, buckets array<long>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``texts`` once for each ``bucket`` they share with others, with the number ``n`` of texts in it."""
    members = staged(texts.select("text_key", F.explode("buckets").alias("bucket")), "ngram-join-members")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(sizes, "bucket").join(texts.select("text_key", "id", "buckets"), "text_key")


def gram_sets(shared: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """``(text_key, grams)``: the different n-grams of each text in ``shared``."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 64):
                texts = batch["text"].iloc[start : start + 64].fillna("").tolist()
                grams, counts = ngram_sets(texts, words, n)
                own = [np.unique(x).astype(np.int64) for x in np.split(grams, np.cumsum(counts)[:-1])]
                yield pd.DataFrame({"text_key": text_keys(texts), "grams": own})

    ids = staged(shared.select("id").distinct(), "ngram-join-ids")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
    return texts.select("text").mapInPandas(sets, "text_key binary, grams array<long>").dropDuplicates(["text_key"])


def links_of_few(shared: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """The linked pairs ``(a, b)``, ``a < b``, of buckets with up to ``FEW`` texts."""
    own = F.collect_list(F.struct("id", "text_key", "buckets")).alias("own")
    few = shared.where(F.col("n") <= FEW).groupBy("bucket").agg(own)
    pairs = few.select("bucket", "own", F.explode("own").alias("x")).select("bucket", "x", F.explode("own").alias("y"))
    first = F.array_intersect("x.buckets", "y.buckets")[0]
    pairs = pairs.where("x.id < y.id").where(first == F.col("bucket"))
    pairs = pairs.select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.text_key").alias("key_a"), F.col("y.text_key").alias("key_b")
    )
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        staged(pairs, "ngram-join-pairs")
        .join(grams.toDF("key_b", "grams_b"), "key_b")
        .join(grams.toDF("key_a", "grams_a"), "key_a")
        .where(common >= similarity * (F.size("grams_a") + F.size("grams_b") - common))
        .select("a", "b")
    )


def common_grams(x: pd.Series, y: pd.Series) -> np.ndarray:
    """How many n-grams each text of block ``x`` has in common with each of block ``y``."""
    _, *kept = np.intersect1d(x["vocabulary"], y["vocabulary"], assume_unique=True, return_indices=True)
    sides = []
    for block, own in zip((x, y), kept):
        place = np.full(len(block["vocabulary"]), -1)
        place[own] = np.arange(len(own))
        column, row = place[block["codes"]], np.repeat(np.arange(len(block["sizes"])), block["sizes"])
        order = np.argsort(column, kind="stable")
        sides.append((len(block["sizes"]), row[order], column[order]))
    common = np.zeros((sides[0][0], sides[1][0]))
    for start in range(0, len(kept[0]), GRAMS_AT_ONCE):
        has = []
        for texts, row, column in sides:
            part = slice(*np.searchsorted(column, [start, start + GRAMS_AT_ONCE]))
            has.append(np.zeros((texts, GRAMS_AT_ONCE), np.float32))
            has[-1][row[part], column[part] - start] = 1
        common += has[0] @ has[1].T
    return common


def linked_texts(x: pd.Series, y: pd.Series, similarity: float) -> np.ndarray:
    """Which texts of two blocks of a bucket are linked, without those that share an earlier bucket."""
    own, other = (np.reshape(block["buckets"], (len(block["ids"]), -1)) for block in (x, y))
    new = x["ids"][:, None] != y["ids"]
    for band in range(int(np.argmax(own[0] == x["bucket"]))):
        new &= own[:, band, None] != other[:, band]
    if not new.any():
        return new
    common = common_grams(x, y)
    return new & (common >= similarity * (x["sizes"][:, None] + y["sizes"] - common))


def lowest_reached(linked: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids ``x`` and ``y`` the smallest id that links between them lead to."""
    most = np.iinfo(np.int64).max
    while True:
        low_x = np.minimum(x, np.where(linked, y, most).min(1))
        low_y = np.minimum(y, np.where(linked, low_x[:, None], most).min(0))
        if np.array_equal(low_x, x) and np.array_equal(low_y, y):
            return x, y
        x, y = low_x, low_y


def links_of_crowded(shared: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """``(id, low, links)`` for buckets with more than ``FEW`` texts, whose blocks are compared with each other.

    A text has a row for each two blocks in which it has links: their number, and the
    smallest id they lead to.
    """

    def pack(own: pd.DataFrame) -> pd.DataFrame:
        vocabulary, codes = np.unique(np.concatenate(own["grams"].tolist()), return_inverse=True)
        row = own[["bucket", "block", "blocks"]].iloc[:1].to_dict("list")
        lists = {
            "ids": own["id"].to_numpy(),
            "buckets": np.concatenate(own["buckets"].tolist()),
            "vocabulary": vocabulary,
            "codes": codes.astype(np.int32),
            "sizes": own["grams"].map(len).to_numpy(),
        }
        return pd.DataFrame(row | {name: [values] for name, values in lists.items()})

    def compare(blocks: pd.DataFrame) -> pd.DataFrame:
        x, y = blocks.iloc[0], blocks.iloc[-1]
        linked = linked_texts(x, y, similarity)
        low_x, low_y = lowest_reached(linked, x["ids"], y["ids"])
        found = pd.DataFrame({"id": x["ids"], "low": low_x, "links": linked.sum(1)})
        if len(blocks) > 1:
            found = pd.concat([found, pd.DataFrame({"id": y["ids"], "low": low_y, "links": linked.sum(0)})])
        return found[found["links"] > 0]

    crowded = shared.where(F.col("n") > FEW).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    crowded = crowded.withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int")).join(grams, "text_key")
    lists = "ids array<long>, buckets array<long>, vocabulary array<long>, codes array<int>, sizes array<long>"
    packed = crowded.groupBy("bucket", "block").applyInPandas(pack, f"bucket long, block int, blocks int, {lists}")
    met = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.groupBy("bucket", F.least("block", "other"), F.greatest("block", "other")).applyInPandas(
        compare, "id long, low long, links long"
    )


def near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Each document with the class of near-equal documents it belongs to.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``class_id`` (the smallest id of the class), ``links`` (the number of
    different texts that its text is linked to), ``copies`` (rows with an equal text) and ``kept`` (it is the document that stands for its class). Two texts are
    linked if their sets of ``n``-word sequences have a Jaccard similarity of at least
    ``similarity``; a link at just that similarity is found with a chance of ``recall``,
    closer ones more surely. Classes are what links connect. A text shorter than ``n`` words counts
    as one sequence. Texts without words are alone in their class. Rows with the same id
    are one document.
    """
    bands, rows = band_plan(similarity, recall)
    signed = staged(signatures(docs, n, bands, rows), "ngram-join-signatures")
    texts = staged(
        signed.groupBy("text_key").agg(
            F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("buckets").alias("buckets")
        ),
        "ngram-join-texts",
    )
    shared = staged(shared_buckets(texts), "ngram-join-shared")
    grams = staged(gram_sets(shared, docs, n), "ngram-join-sets")
    few = staged(links_of_few(shared, grams, similarity), "ngram-join-few")
    crowded = staged(links_of_crowded(shared, grams, similarity), "ngram-join-crowded")

    components = connected_components(few.union(crowded.select("id", "low")))
    degrees = few.select(F.explode(F.array("a", "b")).alias("id"), F.lit(1).alias("links")).union(crowded.select("id", "links"))
    degrees = degrees.groupBy("id").agg(F.sum("links").alias("links"))
    classes = staged(components.join(degrees, "id"), "ngram-join-classes")
    classed = staged(
        texts.join(classes, "id", "left").select(
            "text_key", "copies", F.coalesce("component", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
        ),
        "ngram-join-classed",
    )
    found = signed.select("doc_id", "text_key").join(classed.where("copies > 1 or links > 0"), "text_key")
    found = found.groupBy("doc_id").agg(F.min(F.struct("class_id", "links", "copies")).alias("own"))
    class_id = F.coalesce("own.class_id", "doc_id")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("own.links", F.lit(0)).alias("links"),
        F.coalesce("own.copies", F.lit(1)).alias("copies"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def near_duplicates_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-equal texts among all ``documents`` of ``data_dir``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
