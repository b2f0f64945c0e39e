"""Scoring documents with a stupid-backoff n-gram model of the corpus they belong to.

The counts come from all documents, less those of the document scored, so that no text
vouches for itself. They are kept in tables partitioned by the n-gram's hash. Documents are
worked on in blocks: a block sends its different n-grams to the partitions that own them,
gets the corpus counts back in the same order, and sums the scores of each document. An
n-gram thus travels once a block, packed with its neighbours, and not once an occurrence.
Texts travel to their blocks compressed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.llm.ngrams import WordHashes, ngrams_from
from cinesift.sources.tables import read_table

#: Bytes of text in a block, about.
BLOCK_BYTES = 12 << 20
BACKOFF = 0.4


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """The number of words of each text, cut as for the n-grams."""
    return texts.map(lambda t: len((t or "").split())).astype("int64")


@F.pandas_udf(T.BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    """Each text, given as UTF-8 bytes, compressed on its own; null stays null."""
    compressor = zstandard.ZstdCompressor()
    return texts.map(compressor.compress, na_action="ignore")


def plain_texts(stored: Iterable[bytes | None]) -> Iterator[str | None]:
    """The texts that ``compressed`` was given, one at a time."""
    decompressor = zstandard.ZstdDecompressor()
    for data in stored:
        yield None if data is None else decompressor.decompress(data).decode()


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.compress(planes.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def block_ngrams(texts: Iterable[str | None], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of words of each text, and for each n up to ``order`` the n-grams by last word.

    Where a text has fewer than n words up to a position, the n-gram there is 0.
    """
    hashes, lengths = WordHashes().of(texts)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = []
    for n in range(1, order + 1):
        own = np.zeros(len(hashes), np.uint64)
        own[n - 1 :] = ngrams_from(hashes, n)
        own[place < n - 1] = 0
        grams.append(own)
    return lengths, grams


def places_and_repeats(own: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each n-gram its place among the different ones in order, and how often its text has it."""
    order = np.argsort(own, kind="stable")  # texts stay in order within equal n-grams
    new = np.diff(own[order], prepend=np.uint64(0)) != 0
    new[:1] = True
    run = np.cumsum(new | (np.diff(doc[order], prepend=-1) != 0)) - 1
    places, repeats = np.empty(len(own), np.int64), np.empty(len(own), np.int64)
    places[order] = np.cumsum(new) - 1
    repeats[order] = np.bincount(run)[run] if len(run) else 0
    return places, repeats


def block_scores(lengths: np.ndarray, grams: list[np.ndarray], totals: list[np.ndarray], corpus_words: int) -> np.ndarray:
    """The summed log10 scores of each text; ``totals`` has the corpus counts of its different n-grams in order."""
    order, n_words = len(grams), int(lengths.sum())
    doc = np.repeat(np.arange(len(lengths)), lengths)
    others = []
    for own, total in zip(grams, totals):
        places, repeats = places_and_repeats(own, doc)
        others.append(total[places] - repeats)
    rest = np.maximum(corpus_words - np.repeat(lengths, lengths), 1)
    score = np.log10(np.maximum(others[0], 0.5) / rest)
    penalty = math.log10(BACKOFF)
    for n in range(2, order + 1):
        context = np.concatenate([[0], others[n - 2][:-1]])[:n_words]
        possible = grams[n - 1] != 0
        seen = possible & (others[n - 1] > 0) & (context > 0)
        ratio = np.log10(np.where(seen, others[n - 1], 1) / np.where(seen, context, 1))
        score = np.where(seen, ratio, np.where(possible, score + penalty, score))
    return np.bincount(doc, weights=score, minlength=len(lengths))


def score_documents(docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, words, log10_score, mean_log10)`` for every row of ``docs``.

    Needs ``doc_id`` and ``text``. Each word is scored given up to ``order - 1`` words
    before it: the count of the n-gram in all other documents over that of its context, or
    ``BACKOFF`` times the score for a shorter context if no other document has it. A word
    in no other document counts as half an occurrence. ``log10_score`` is the sum over the
    text, ``mean_log10`` its mean, 0 for a text without words. An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.sum(word_count("text")).alias("words")).first()
    blocks = math.ceil((size["bytes"] or 0) / block_bytes) or 1
    corpus_words = size["words"] or 0
    bounds = (np.arange(1, blocks, dtype=np.float64) * (2.0**64 / blocks)).astype(np.uint64)

    def ask(batch: pd.DataFrame) -> pd.DataFrame:
        _, grams = block_ngrams(plain_texts(batch["stored"]), order)
        rows = []
        for n, own in enumerate(grams, 1):
            keys, counts = np.unique(own, return_counts=True)
            cuts = np.searchsorted(keys, bounds)
            for owner, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts.astype(np.uint32), cuts))):
                if len(k):
                    rows.append((owner, batch["block"].iat[0], n, packed(np.diff(k, prepend=np.uint64(0))), packed(c)))
        return pd.DataFrame(rows, columns=["owner", "block", "n", "keys", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        replies = []
        for _, own in asked.groupby("n"):
            keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in own["keys"]]
            _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(inverse, weights=np.concatenate([unpacked(c, np.uint32) for c in own["counts"]]))
            parts = np.split(totals[inverse].astype(np.uint64), np.cumsum([len(k) for k in keys])[:-1])
            replies.append(own[["owner", "block", "n"]].assign(totals=[packed(p) for p in parts]))
        return pd.concat(replies)

    def score(batch: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        lengths, grams = block_ngrams(plain_texts(batch["stored"]), order)
        totals = []
        for n in range(1, order + 1):
            got = replies[replies["n"] == n].sort_values("owner")["totals"]
            totals.append(np.concatenate([np.zeros(0), *[unpacked(t, np.uint64).astype(np.float64) for t in got]]))
        sums = block_scores(lengths, grams, totals, corpus_words)
        means = sums / np.maximum(lengths, 1)
        return pd.DataFrame({"doc_id": batch["doc_id"], "words": lengths, "log10_score": sums, "mean_log10": means})

    block = F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(blocks)).cast("int")
    blocked = docs.select("doc_id", compressed(F.col("text").cast("binary")).alias("stored"), block.alias("block"))
    # Both passes over the texts read the same shuffled copy.
    blocked = blocked.repartition("block")
    asked = blocked.groupBy("block").applyInPandas(ask, "owner int, block int, n int, keys binary, counts binary")
    answers = asked.groupBy("owner").applyInPandas(answer, "owner int, block int, n int, totals binary")
    return (
        blocked.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(score, "doc_id long, words long, log10_score double, mean_log10 double")
    )


def language_model_scores_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` of ``data_dir`` under the model of the others."""
    return score_documents(read_table(spark, data_dir, "documents"))
