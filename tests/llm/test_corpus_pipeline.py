"""What each stage of the corpus pipeline keeps, and all of them in a row."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.helpers import ODD_TEXTS, sentence

# Made-up rows. Columns that stages use themselves must come through.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, score double, doc string, key int, gone int"


def table(spark, texts, ids=None):
    rows = [(i, t, "en", None if n % 7 == 0 else f"s{n % 3}", len(t or ""), 9, 0.9, "d", 3, 4) for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels: clean, toxic (made-up insults), repeated and odd ones."""
    rng = random.Random(3)
    clean = [sentence(rng, rng.randint(20, 60)) for _ in range(150)]
    toxic = [f"{sentence(rng, 12)} you zorgling {rng.choice(['vexbrat', 'muckwit'])} {sentence(rng, 12)}" for _ in range(40)]
    near = [" ".join([*clean[i].split()[:-1], "changed"]) for i in range(20)]
    texts = [*clean, *toxic, *near, *clean[:15], *ODD_TEXTS]
    folder = str(tmp_path_factory.mktemp("corpus"))
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 2), int(len(clean) <= i < len(clean) + len(toxic))) for i in range(190)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, range(len(clean), len(clean) + len(toxic))


def test_toxic_documents_go(spark, corpus):
    folder, texts, toxic = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(len(texts)) if i not in toxic]


def test_documents_without_lines_of_their_own_go(spark):
    texts = ["a first line of the text\nYes.", "a first line of the text", "Yes.\nnew", None, " \n", "Yes."]
    docs = table(spark, texts, [0, 1, 2, 3, 4, None])
    rows = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"], r["n_chars"], r["gone"]) for r in rows} == {
        (None, "Yes.", 4, 4),
        (0, "a first line of the text", 24, 4),
        (2, "new", 3, 4),
    }


def test_one_document_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(4)
    base = sentence(rng, 80)
    texts = [base, base + " more", sentence(rng, 80), base, "x", "x"]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, texts), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]


def test_mix_repeats_whole_rows(spark, corpus):
    folder, _, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.mix(spark, docs, folder).collect()
    assert rows and set(rows) <= set(docs.collect()) and max(Counter(r["doc_id"] for r in rows).values()) <= 2


def test_all_stages(spark, corpus):
    folder, texts, toxic = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r["text"].strip() and r["piece_ids"] and r["decodes"] for r in rows)
    assert not {r["doc_id"] for r in rows} & set(toxic)
    # Of equal texts one is left, here the one with the smallest id.
    assert not {r["doc_id"] for r in rows} & set(range(210, 225))


def test_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
