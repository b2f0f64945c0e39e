"""Token groups and links against a byte-by-byte model."""

import os
from collections import Counter, defaultdict

import pytest

from cinesift.llm.token_alignment import BYTE_FILE, PIECE_FILE, ByteTokens, PieceTokens, align_tokens, rate_links
from tests.llm.helpers import ODD_TEXTS, docs_table

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in (BYTE_FILE, PIECE_FILE)]
TEXTS = [
    *ODD_TEXTS,
    "Hello world, it's 12345 o'clock.",
    "Hello world",
    "Hello world",
    "  two  spaces \t and\r\ntabs ",
    "a piece mark ▁ in the text",
    "<|endoftext|> and </s> are plain text",
    "汉字 und Grüße, naïve façade",
]


def model(texts):
    """For each text its groups as text and its linked pairs of ids, found byte by byte."""
    import tokenizers

    a = tokenizers.Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    byte_tokens, pieces = ByteTokens(FILES[0]), PieceTokens(FILES[1])
    for text in texts:
        if not text:
            yield "", []
            continue
        sides = [a.encode(" " + text, add_special_tokens=False).ids, pieces.model.encode(text)]
        owners = [
            [(n, i) for n, i in enumerate(ids) for _ in vocabulary.bytes_of[i]] for ids, vocabulary in zip(sides, (byte_tokens, pieces))
        ]
        joined = [b"".join(v.bytes_of[i] for i in ids) for ids, v in zip(sides, (byte_tokens, pieces))]
        if any(j != b" " + text.encode() for j in joined):
            yield "", []
            continue
        groups, current = [], ([], [])
        for at, both in enumerate(zip(*owners)):
            for own, token in zip(current, both):
                if not own or own[-1] != token:
                    own.append(token)
            if at + 1 == len(owners[0]) or all(o[at] != o[at + 1] for o in owners):
                groups.append("|".join(",".join(str(i) for _, i in own) for own in current))
                current = ([], [])
        yield ";".join(groups), [(x[1], y[1]) for x, y in dict.fromkeys(zip(*owners))]


@pytest.mark.parametrize("pairs_sent", [0, 1_000_000])
def test_matches_model(spark, pairs_sent):
    rows = rate_links(align_tokens(docs_table(spark, TEXTS), *FILES), pairs_sent).orderBy("doc_id").collect()
    expected = list(model(TEXTS))
    docs = Counter(pair for _, links in expected for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    assert len(rows) == len(TEXTS)
    for row, (groups, links) in zip(rows, expected):
        assert row["groups"] == groups
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["n_a"] + row["n_b"] == (len(groups.replace("|", ",").replace(";", ",").split(",")) if groups else 0)
        assert row["n_links"] == len(links)
        assert row["count_sum"] == sum(docs[p] for p in links)
        assert row["n_best"] == sum(docs[p] == most[p[0]] for p in links)


def test_repeated_rows_count_each(spark):
    docs = docs_table(spark, ["same words", "same words"]).selectExpr("7L as doc_id", "text", "1 as row", "2 as links")
    rows = rate_links(align_tokens(docs, *FILES)).collect()
    assert len(rows) == 2 and all(r["count_sum"] == 2 * r["n_links"] > 0 for r in rows)


def test_empty_table(spark):
    assert rate_links(align_tokens(docs_table(spark, []), *FILES)).collect() == []
