"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the text
splits into groups that correspond to each other. The groups are found by pointer jumping:
every token points to the token that reaches farthest right among those it overlaps, and
pointers are followed in doubling steps, for all texts of a batch at once, until each token
points to the last token of its group.

Tokens whose bytes overlap are linked. How many documents hold a pair of ids linked is
counted over the corpus, and each document is then rated by the counts of its links.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned at a time, about.
BYTES_AT_ONCE = 256 << 10
#: A pair table of up to this many rows (some 50 bytes each) is sent to all tasks; a larger one is shuffled.
PAIRS_SENT = 2_000_000

LINKS = "array<struct<a:int,b:int,n:int>>"
ALIGNED = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}"


def letter_bytes() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Bytes that print as Latin-1 characters stand for themselves; the others, in order,
    are the characters from U+0100 on.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary, applied to a space and the text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["id"] for t in model["added_tokens"]}
        letters = letter_bytes()
        ranks = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if i not in special}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token
        # Ids follow the order of merges, and so serve as their ranks.
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A SentencePiece vocabulary, which puts the space before the text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of = [self.token_bytes(i) for i in range(self.model.get_piece_size())]

    def token_bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def group_ends(over_a: np.ndarray, over_b: np.ndarray) -> np.ndarray:
    """For each token, those of A before those of B, the last token of its group.

    ``over_a`` has for each token of A the token of B over its last byte, ``over_b`` the reverse.
    """
    n = len(over_a)
    own = np.arange(len(over_b))
    # Of two tokens that end together, B's counts as the farther one and points to itself.
    to = np.concatenate([over_a + n, np.where(over_a[over_b] == own, own + n, over_b)])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


def first_places(texts: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` texts starts in ``texts``, which is sorted, and where the last one ends."""
    return np.searchsorted(texts, np.arange(count + 1))


@dataclass
class Alignment:
    """The groups and links of some texts: all arrays are in the order of the texts."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    link_starts: np.ndarray
    links: np.ndarray


class Aligner:
    """Aligns texts of non-zero length that both vocabularies spell out in full."""

    def __init__(self, bytes_a: list[bytes], bytes_b: list[bytes]):
        self.size_a, self.size_b = (np.array([len(t) for t in own]) for own in (bytes_a, bytes_b))
        # Each id with the sign that follows it: within a side, between sides, between groups.
        self.written = np.array([f"{i}{sign}".encode() for i in range(max(len(bytes_a), len(bytes_b))) for sign in ",|;"])

    def align(self, a: list[list[int]], b: list[list[int]]) -> Alignment:
        count = len(a)
        n_a, n_b = (np.array([len(own) for own in side], np.int64) for side in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in ((a, n_a), (b, n_b)))
        text_a, text_b = np.repeat(np.arange(count), n_a), np.repeat(np.arange(count), n_b)
        size_a, size_b = self.size_a[ids_a], self.size_b[ids_b]
        last_a, last_b = np.cumsum(size_a) - 1, np.cumsum(size_b) - 1
        # The token over each byte.
        byte_a, byte_b = np.repeat(np.arange(len(ids_a)), size_a), np.repeat(np.arange(len(ids_b)), size_b)

        over_b = byte_a[last_b]
        ends = group_ends(byte_b[last_a], over_b) - len(ids_a)
        end_a, end_b = ends[: len(ids_a)], ends[len(ids_a) :]
        closes = end_b == np.arange(len(ids_b))
        closing = np.flatnonzero(closes)

        # Tokens in order of group, then side: A's follow those of B in earlier groups, B's those of A up to their own.
        earlier = np.zeros(len(ids_b), np.int64)
        earlier[closing[1:]] = closing[:-1] + 1
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + earlier[end_a]] = ids_a * 3 + np.append(end_a[1:] != end_a[:-1], True)
        order[np.arange(len(ids_b)) + over_b[end_b] + 1] = ids_b * 3 + 2 * closes
        cuts = np.cumsum(n_a + n_b)
        tokens = np.split(self.written[order], cuts[:-1])
        groups = [own.tobytes().translate(None, b"\0")[:-1].decode() for own in tokens]

        # Between two cuts of either side lies the overlap of exactly one pair of tokens.
        cut = np.zeros(len(byte_a), bool)
        cut[last_a] = cut[last_b] = True
        cut = np.flatnonzero(cut)
        over = byte_a[cut]
        links = (text_a[over] * len(self.size_a) + ids_a[over]) * len(self.size_b) + ids_b[byte_b[cut]]
        starts = first_places(text_a[over], count)
        return Alignment(n_a, n_b, np.bincount(text_b[closes], minlength=count), groups, starts, links)

    def pairs(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The different ``links`` as text, id of A and id of B, and how often each occurs."""
        links, n = np.unique(links, return_counts=True)
        links, b = np.divmod(links, len(self.size_b))
        text, a = np.divmod(links, len(self.size_a))
        return text, a, b, n


def slices(sizes: list[int], at_once: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``at_once`` bytes together."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        total += size
        if total >= at_once or i == len(sizes) - 1:
            yield start, i + 1
            start, total = i + 1, 0


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The groups and links of each text under two tokenizers.

    Needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, the number of
    tokens of each side (``n_a``, ``n_b``), ``n_groups``, ``n_links`` (pairs of overlapping
    tokens), ``groups`` (the ids as ``a1,a2|b1;a3|b2,b3``) and ``links`` (each different
    pair of ids ``a`` and ``b``, and how often it is linked, ``n``). Both tokenizers read a
    space and the text; names of special tokens are plain text. Missing and empty texts, and
    those that a tokenizer doesn't give back byte by byte, have no tokens: zeros, ``''`` and
    no links.
    """

    def align(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        vocabularies = ByteTokens(byte_file), PieceTokens(piece_file)
        aligner = Aligner(*(v.bytes_of for v in vocabularies))
        kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())]))
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
            for start, end in slices(sizes, BYTES_AT_ONCE):
                texts = [t or "" for t in batch.column("text").slice(start, end - start).to_pylist()]
                encoded = [v.encode(texts) for v in vocabularies]
                whole = [
                    bool(t) and all(b"".join(map(v.bytes_of.__getitem__, own)) == b" " + t.encode() for v, own in zip(vocabularies, ids))
                    for t, *ids in zip(texts, *encoded)
                ]
                a, b = ([own if ok else [] for own, ok in zip(side, whole)] for side in encoded)
                if not any(whole):
                    none = [0] * len(texts)
                    found = Alignment(none, none, none, [""] * len(texts), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int64))
                else:
                    found = aligner.align(a, b)
                text, id_a, id_b, n = aligner.pairs(found.links)
                pairs = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (id_a, id_b, n)], fields=list(kind.value_type))
                own = pa.ListArray.from_arrays(pa.array(first_places(text, len(texts)), pa.int32()), pairs)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, end - start),
                        *(pa.array(x, pa.int64()) for x in (found.n_a, found.n_b, found.n_groups, np.diff(found.link_starts))),
                        pa.array(found.groups, pa.string()),
                        own.cast(kind),
                    ],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, docs, best)`` for each linked pair of ids.

    ``docs`` is the number of rows of ``aligned`` that hold the pair, ``best`` whether no
    other pair with the same id of A has more. ``pair`` holds both ids in one number.
    """
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs"))
    counts = staged(counts, "token-alignment-pairs")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select(pair_key("a", "b"), "docs", (F.col("docs") == F.col("most")).alias("best"))


def pair_key(a: str, b: str) -> F.Column:
    return (F.shiftleft(F.col(a).cast("long"), 32) + F.col(b)).alias("pair")


def rate_links(aligned: DataFrame, pairs_sent: int = PAIRS_SENT) -> DataFrame:
    """Adds to each row of ``aligned`` how common its links are in the corpus.

    ``count_sum`` adds up, over all links, the number of documents that hold the linked
    pair of ids; ``n_best`` counts the links whose pair is the most common one of its id of
    A, ties included. ``links`` is dropped.
    """
    aligned = staged(aligned.withColumn("row", F.monotonically_increasing_id()), "token-alignment-rows")
    counts = staged(pair_counts(aligned), "token-alignment-counts")
    if counts.count() <= pairs_sent:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.inline("links")).select("row", pair_key("a", "b"), "n")
    rated = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    return (
        aligned.drop("links")
        .join(rated, "row", "left")
        .withColumns({c: F.coalesce(c, zero) for c in ("n_best", "count_sum")})
        .drop("row")
    )


def align_tokens_from_dir(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligns two public vocabularies over all ``documents`` of ``data_dir``; the groups are given as a digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokens(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups"), 256))
    digested = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links")
    return rate_links(digested).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
