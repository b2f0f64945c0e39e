"""Near-equal documents against a brute-force join."""

import random
from itertools import combinations

from cinesift.llm.ngram_join import band_plan, near_duplicates
from tests.llm.helpers import ODD_TEXTS, docs_table, sentence


def grams(text, n=5):
    words = (text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected_classes(texts, similarity=0.8):
    sets, parent = [grams(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return [root(i) for i in range(len(texts))]


def test_classes_match_brute_force(spark):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, "one two", "one  two", "one two three"]
    for _ in range(25):
        words = sentence(rng, 120).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = near_duplicates(docs_table(spark, texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in rows] == expected_classes(texts)
    assert [r["kept"] for r in rows] == [r["class_id"] == r["doc_id"] for r in rows]


def test_finds_pairs_among_texts_of_one_template(spark):
    rng = random.Random(5)
    template, texts = sentence(rng, 200).split(), []
    for _ in range(300):
        start = rng.randrange(170)
        own = template[:start] + sentence(rng, 30).split() + template[start + 30 :]
        place = rng.randrange(200)
        texts += [" ".join(own), " ".join(own[:place] + ["changed", "here"] + own[place + 2 :])]
    rng.shuffle(texts)
    rows = near_duplicates(docs_table(spark, texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in rows] == expected_classes(texts)


def test_finds_pairs_close_to_the_bound_among_texts_of_one_template(spark):
    rng = random.Random(11)
    template, texts = sentence(rng, 200).split(), []
    for _ in range(400):
        start = rng.randrange(150)
        own = template[:start] + sentence(rng, 40).split() + template[start + 40 :]
        place = rng.randrange(182)
        texts += [" ".join(own), " ".join(own[:place] + sentence(rng, 16).split() + own[place + 16 :])]
    rng.shuffle(texts)
    rows = near_duplicates(docs_table(spark, texts)).orderBy("doc_id").collect()
    # A pair this close to the bound goes unseen about once in 7,000 times.
    assert sum(r["class_id"] != own for r, own in zip(rows, expected_classes(texts))) <= 1


def test_counts_all_links_of_a_crowded_group(spark):
    rng = random.Random(12)
    base, texts = sentence(rng, 150).split(), []
    for i in range(600):
        place = rng.randrange(150)
        texts.append(" ".join(base[:place] + [f"own{i}"] + base[place + 1 :]))
    rows = near_duplicates(docs_table(spark, texts)).collect()
    assert {(r["class_id"], r["links"]) for r in rows} == {(0, 599)}


def test_empty_table(spark):
    assert near_duplicates(docs_table(spark, [])).collect() == []


def test_bands_reach_the_recall():
    bands, rows = band_plan(0.8, 0.9995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.9995
