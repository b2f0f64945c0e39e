"""Encoding texts into SentencePiece ids and decoding them again.

A text is cut where no piece can reach across: before each run of spaces. Every different
word is encoded once per task. The pieces found among a word's substrings form a lattice.
For unigram models the best path through it is found by Viterbi's algorithm; models of
merged pairs (BPE) define the result by the order of merges, so there the lattice's edges
are merged from the best score down.

Encoding needs no shuffle: the piece table is small and fixed and travels with the task.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Different words a task remembers; beyond that it starts again, which changes no result.
WORDS_KEPT = 400_000


@dataclass
class Pieces:
    """A piece table: ids and scores by text, and the ids that stand for single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int = 0
    kind: Literal["bpe", "unigram"] = "bpe"

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids), default=0)

    @cached_property
    def reach_across(self) -> bool:
        """Whether a piece has a space after another character, so that texts can't be cut there."""
        return any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)

    @cached_property
    def byte_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces in a row, and where each id's bytes start and how many they are."""
        texts = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        texts |= {i: bytes([b]) for b, i in self.byte_ids.items()}
        lengths = np.zeros(max([*texts, self.unknown_id]) + 1, np.int64)
        for i, text in texts.items():
            lengths[i] = len(text)
        data = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)
        return data, np.cumsum(lengths) - lengths, lengths

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; ids that stand for no text are skipped."""
        data, starts, lengths = self.byte_table
        n = lengths[ids]
        places = np.arange(n.sum()) + np.repeat(starts[ids] - (np.cumsum(n) - n), n)
        return data[places].tobytes().decode(errors="replace").removeprefix(" ")

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word; characters without a piece become bytes, or unknown."""
        split = best_path(word, self) if self.kind == "unigram" else merged(word, self.scores)
        ids: list[int] = []
        for piece in split:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in piece.encode()]
            else:
                ids.append(self.unknown_id)
        return ids


def load_pieces(model_file: str, kind: Literal["bpe", "unigram"] = "bpe") -> Pieces:
    """Reads the piece table of a SentencePiece model whose text normalisation is the identity."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Pieces(
        {model.id_to_piece(i): i for i in plain},
        {model.id_to_piece(i): model.get_score(i) for i in plain},
        {int(model.id_to_piece(i)[3:-1], 16): i for i in every if model.is_byte(i)},
        model.unk_id(),
        kind,
    )


def best_path(word: str, pieces: Pieces) -> list[str]:
    """The split of ``word`` with the highest sum of scores; ties go to the longer last piece."""
    missing = min(pieces.scores.values(), default=0.0) - 10.0
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + missing, end - 1)]
        for start in range(max(0, end - pieces.longest), end):
            if (score := pieces.scores.get(word[start:end])) is not None:
                options.append((best[start][0] + score, start))
        best.append(max(options, key=lambda x: (x[0], -x[1])))
    split, end = [], len(word)
    while end:
        split.append(word[best[end][1] : end])
        end = best[end][1]
    return split[::-1]


def merged(word: str, scores: dict[str, float]) -> list[str]:
    """Joins neighbours that form a piece, best score first, then leftmost, until none do."""
    parts: list[str] = list(word)
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    heap: list[tuple[float, int, str, str]] = []

    def offer(left: int) -> None:
        if left >= 0 and (right := after[left]) < len(parts):
            if (score := scores.get(parts[left] + parts[right])) is not None:
                heapq.heappush(heap, (-score, left, parts[left], parts[right]))

    for i in range(len(parts)):
        offer(i)
    while heap:
        _, left, x, y = heapq.heappop(heap)
        right = after[left]
        if parts[left] != x or right >= len(parts) or parts[right] != y:
            continue  # one of the two has been merged since
        parts[left], parts[right] = x + y, ""
        after[left] = after[right]
        if after[right] < len(parts):
            before[after[right]] = left
        offer(before[left])
        offer(left)
    return [p for p in parts if p]


class Merges:
    """Merges the letters of many words at once; the result is that of ``merged``."""

    NONE = np.iinfo(np.int32).max
    LONGEST = 32

    def __init__(self, pieces: Pieces):
        pairs = {
            ids[0] << 32 | ids[1]: whole
            for piece, whole in pieces.ids.items()
            for cut in range(1, len(piece))
            if None not in (ids := (pieces.ids.get(piece[:cut]), pieces.ids.get(piece[cut:])))
        }
        _, ranks = np.unique([-pieces.scores[p] for p in pieces.ids], return_inverse=True)
        rank_of = dict(zip(pieces.ids.values(), ranks.tolist()))
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.wholes = np.array([*(pairs[p] for p in self.pairs[:-1].tolist()), -1])
        self.ranks = np.array([*(rank_of[w] for w in self.wholes[:-1].tolist()), self.NONE], np.int32)
        self.letters = np.full(0x110000, -1, np.int64)
        for piece, i in pieces.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair of pieces in the table, the last place for those without one."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (right >= 0), at, len(self.pairs) - 1)

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those ``words`` that are short enough and whose letters are all pieces."""
        words = [w for w in words if 0 < len(w) <= self.LONGEST]
        if not words:
            return {}
        lengths = np.array([len(w) for w in words])
        letters = self.letters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        grid = np.full((len(words), int(lengths.max()) + 1), -1)
        grid[np.arange(grid.shape[1]) < lengths[:, None]] = letters
        whole = np.minimum.reduceat(letters, np.cumsum(lengths) - lengths) >= 0
        rows, grid = np.flatnonzero(whole), grid[whole]
        ranks = self.ranks[self.find(grid[:, :-1], grid[:, 1:])]
        done: dict[str, bytes] = {}
        while len(rows):
            at = ranks.argmin(1)
            live = ranks[np.arange(len(rows)), at] < self.NONE
            for row, ids, n in zip(rows[~live], grid[~live].astype(np.int32), (grid[~live] >= 0).sum(1).tolist()):
                done[words[row]] = ids[:n].tobytes()
            rows, grid, ranks, at = rows[live], grid[live], ranks[live], at[live]
            if not len(rows):
                break
            every = np.arange(len(rows))
            new = self.wholes[self.find(grid[every, at], grid[every, at + 1])]
            # Close the gap that the right one of the two leaves, then look at the new neighbours.
            columns = np.arange(grid.shape[1] - 1)
            grid = np.take_along_axis(grid, columns + (columns > at[:, None]), 1)
            grid[every, at] = new
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns > at[:, None]), 1)
            ranks[every, at] = self.ranks[self.find(new, grid[every, at + 1])]
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.ranks[self.find(grid[inner, at[inner] - 1], new[inner])]
        return done


class EncodedWords(dict):
    """The ids of each word as the bytes of 32-bit numbers, worked out when first asked for.

    The space before a word belongs to it and isn't written; further spaces are.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.merges = Merges(pieces) if pieces.kind == "bpe" else None
        # A character that no piece holds can be cut off as well; line breaks are the common one.
        self.parts = re.compile("[^\n]+|\n" if not any("\n" in p for p in pieces.ids) else "(?s:.+)")

    def __missing__(self, word: str) -> bytes:
        marked = SPACE + word.replace(" ", SPACE)
        ids = self[word] = array("i", [i for part in self.parts.findall(marked) for i in self.pieces.encode_word(part)]).tobytes()
        return ids

    def words(self, text: str | None) -> list[str]:
        """``text`` cut where no piece can reach across."""
        if not text:
            return []
        if self.pieces.reach_across:
            return [text]
        if "  " in f" {text} ":
            return [w[1:] for w in re.findall(" +[^ ]*", f" {text}")]
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text as bytes; an empty or missing text has none."""
        cut = [self.words(t) for t in texts]
        new = {w for own in cut for w in own if w not in self}
        if len(self) + len(new) > WORDS_KEPT:
            self.clear()
            new = {w for own in cut for w in own}
        if self.merges:
            found = self.merges.encode([SPACE + w for w in new])
            self.update((w[1:], ids) for w, ids in found.items() if w[1:] in new)
        return [b"".join(map(self.__getitem__, own)) for own in cut]


def encode_pieces(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds ``piece_ids`` (ids of the text) and ``decodes`` (they give the same text back).

    Each row is encoded whole; an empty or missing text has no ids and decodes. The only
    texts that don't decode to themselves hold the character that marks spaces, or, in
    models without byte pieces, characters without a piece. Columns of these names are
    replaced; others pass through.
    """
    docs = docs.drop("piece_ids", "decodes")
    schema = T.StructType(docs.schema.fields + [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decodes", T.BooleanType())])

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        words = EncodedWords(pieces)
        for batch in batches:
            # A few hundred texts at a time keep very long ones from piling up.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column("text").to_pylist()
                encoded = words.encode(texts)
                ids = np.frombuffer(b"".join(encoded), np.int32)
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
                same = [pieces.decode(ids[a:b]) == (t or "") for t, a, b in zip(texts, ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, ids), pa.array(same, pa.bool_())], [*part.schema.names, "piece_ids", "decodes"]
                )

    return docs.mapInArrow(encode, schema)


def decode_pieces(ids: Column, pieces: Pieces) -> Column:
    """The texts of a column of ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda x: None if x is None else pieces.decode(x))

    return decode(ids)


def default_model_file() -> str:
    """The model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_pieces_from_dir(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The ids of every text in ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, load_pieces(model_file or default_model_file()))
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("pieces"), "decodes")
