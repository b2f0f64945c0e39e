"""Piece ids against the SentencePiece library, and best paths against all splits."""

import random
from itertools import combinations

import pytest
import sentencepiece

from cinesift.llm.sentence_pieces import Pieces, best_path, decode_pieces, default_model_file, encode_pieces, load_pieces
from tests.llm.helpers import ODD_TEXTS, docs_table, sentence

TEXTS = [
    *ODD_TEXTS, "  two  spaces ", "tab\tand\r\nbreaks", "ﬁ ① é <s>", "x" * 2500 + " y", "a" * 32, "a" * 33,
    *[sentence(random.Random(i), 30) for i in range(20)],
]


def test_same_ids_as_the_library_and_back(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    pieces = load_pieces(default_model_file())
    rows = encode_pieces(docs_table(spark, TEXTS), pieces).withColumn("again", decode_pieces("piece_ids", pieces))
    for row, text in zip(rows.orderBy("doc_id").collect(), TEXTS, strict=True):
        assert row["piece_ids"] == model.encode(text or "")
        assert row["decodes"] and row["again"] == (text or "")


def test_text_with_the_space_mark_does_not_decode(spark):
    row = encode_pieces(docs_table(spark, ["a▁b"]), load_pieces(default_model_file())).first()
    assert not row["decodes"]


def test_best_path_has_the_highest_score_of_all_splits():
    rng = random.Random(3)
    for _ in range(200):
        table = {"".join(rng.choices("ab", k=rng.randint(1, 4))): -rng.random() * 5 for _ in range(12)} | {"a": -6.0, "b": -6.0}
        pieces = Pieces({p: i for i, p in enumerate(table)}, table, {}, kind="unigram")
        word = "".join(rng.choices("ab", k=8))
        splits = (
            [word[i:j] for i, j in zip((0, *cuts), (*cuts, 8))] for n in range(8) for cuts in combinations(range(1, 8), n)
        )
        best = max(sum(table[p] for p in s) for s in splits if all(p in table for p in s))
        assert sum(table[p] for p in best_path(word, pieces)) == pytest.approx(best)


def test_empty_table(spark):
    assert encode_pieces(docs_table(spark, []), load_pieces(default_model_file())).collect() == []
