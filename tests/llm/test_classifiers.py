"""Toxicity and quality on made-up labelled texts, judged on texts held out from fitting."""

import math
import random
import re

from pyspark.sql import functions as F

from cinesift.llm.quality import fit_rules, score_quality, simplified, text_statistics, tree_rules
from cinesift.llm.toxicity import Lexicon, fit_lexicon, fold, score_toxicity, without_doubles
from tests.llm.helpers import ODD_TEXTS, docs_table, sentence


def labelled(spark, make, n, seed):
    """``n`` texts made by ``make(rng, label)``, half of each label."""
    rng = random.Random(seed)
    return spark.createDataFrame([(i, make(rng, i % 2), i % 2) for i in range(n)], "doc_id long, text string, label int")


def toxic(rng, label):
    """Made-up insults: words that begin with ``zorgl``, some in disguise."""
    words = sentence(rng, 40).split()
    if label:
        words[rng.randrange(40)] = rng.choice(["zorgl", "Z0rgla", "zоrglik", "zörglu"])
    return " ".join(words)


def test_lexicon_finds_disguised_words_in_new_texts(spark):
    lexicon = fit_lexicon(labelled(spark, toxic, 300, 1))
    assert any(e.startswith("zorg") for e in lexicon.weights)
    rows = score_toxicity(labelled(spark, toxic, 300, 2), lexicon).collect()
    assert sum((r["score"] >= 0.5) == r["label"] for r in rows) >= 295


def test_lexicon_keeps_words_that_always_stand_beside_others(spark):
    # Made-up insults: each toxic text has "zorgla" and one more, so "zorgla" alone would find them all.
    others = ["blarfen", "quemtol", "vrosk", "drubnik"]
    rng = random.Random(6)
    rows = [(sentence(rng, 30) + (f" zorgla {others[i // 2 % 4]}" if i % 2 else ""), i % 2) for i in range(1, 400, 3)]
    lexicon = fit_lexicon(spark.createDataFrame(rows, "text string, label int"))
    texts = [f"{sentence(rng, 30)} {a} {b}" for a in others for b in others if a != b]
    assert all(r["score"] >= 0.5 for r in score_toxicity(docs_table(spark, texts), lexicon).collect())


def test_longer_and_shorter_entries_that_others_stand_for():
    # The longer one adds nothing; the shorter one adds only clean documents; both add something.
    assert without_doubles({"zorg": (9, 5.0), "zorgl": (8, 4.9)}) == {"zorg": 5.0}
    assert without_doubles({"zorg": (9, 3.0), "zorgl": (9, 5.0)}) == {"zorgl": 5.0}
    assert without_doubles({"zorg": (9, 3.0), "zorgl": (8, 5.0)}) == {"zorg": 3.0, "zorgl": 5.0}


def test_exception_phrases_and_word_starts():
    from cinesift.llm.toxicity import strength

    lexicon = Lexicon({"clown": 2.0}, frozenset({"clown fish"}))
    find = lambda text: strength(lexicon, lexicon.automaton(), fold(text))
    assert find("you CL0WNS") > 0 and find("a clown fish") == 0 and find("xclown") == 0


def test_odd_texts_and_no_toxic_rows(spark):
    lexicon = fit_lexicon(spark.createDataFrame([("a", 0)], "text string, label int"))
    assert {r["score"] for r in score_toxicity(docs_table(spark, ODD_TEXTS), lexicon).collect()} == {0.0}
    assert score_toxicity(docs_table(spark, []), lexicon).collect() == []


def junk(rng, label):
    """Clean sentences for label 1; shouting or repetition for label 0."""
    text = sentence(rng, rng.randint(10, 60)) + "."
    return text if label else rng.choice([text.upper() + "!!!", "spam " * 30, text.replace(" ", " ### ")])


def test_rules_tell_junk_in_new_texts(spark):
    ensemble = fit_rules(labelled(spark, junk, 300, 3))
    test = labelled(spark, junk, 300, 4)
    rows = score_quality(test, ensemble).join(test, "doc_id").collect()
    assert sum((r["score"] >= 0.7) == r["label"] for r in rows) >= 290
    odd = score_quality(docs_table(spark, ODD_TEXTS), ensemble).where(F.col("score").between(0, 1))
    assert odd.count() == len(ODD_TEXTS)


def test_without_labels_every_text_scores_a_half(spark):
    ensemble = fit_rules(spark.createDataFrame([], "text string, label int"))
    assert {r["score"] for r in score_quality(docs_table(spark, ODD_TEXTS), ensemble).collect()} == {0.5}


def test_rules_are_the_paths_of_the_trees():
    tree = """ Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0"""
    low = ("x", False, 1.5)
    assert tree_rules(tree, ["x", "y"]) == {(low,), (low, ("y", False, 2.0)), (low, ("y", True, 2.0)), (("x", True, 1.5),)}
    assert simplified((("x", False, 3.0), ("x", False, 1.0))) == (("x", False, 1.0),)


def test_rule_scores_equal_a_plain_evaluation(spark):
    """Every rule checked one by one in Python, on the statistics that Spark gives."""
    ensemble = fit_rules(labelled(spark, junk, 300, 7))
    assert ensemble.rules
    docs = docs_table(spark, ODD_TEXTS).unionByName(labelled(spark, junk, 200, 8).select("doc_id", "text"), allowMissingColumns=True)
    columns = [c.alias(n) for n, c in text_statistics(F.col("text")).items()]
    rows = docs.select(*columns, F.col("text")).collect()
    scores = {}
    for row in rows:
        holds = [all((row[s] > t) == above for s, above, t in rule) for rule, _ in ensemble.rules]
        logit = ensemble.bias + sum(w for h, (_, w) in zip(holds, ensemble.rules) if h)
        scores[row["text"]] = 1 / (1 + math.exp(-logit))
    # The text takes the place of the id, to match the rows.
    scored = score_quality(docs.select(F.col("text").alias("doc_id"), "text"), ensemble).collect()
    assert len(scored) == len(rows)
    assert all(math.isclose(r["score"], scores[r["doc_id"]], rel_tol=1e-9) for r in scored)


def test_lexicon_scores_equal_a_plain_search(spark):
    """Each word compared with every entry, instead of one pass of the automaton."""
    # Made-up insults, one of them the beginning of another, and a harmless phrase.
    lexicon = Lexicon({"zorg": 1.5, "zorgla": 2.5, "blarf": 1.0}, frozenset({"blarf fish"}), midpoint=0.4)
    rng = random.Random(9)
    words = ["zorg", "Z0RGLAS", "zorgel", "xzorg", "blаrf", "fish", "blarf-fish", "blarfen,", "so", "é", "(zorgla)", "\n"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(200)] + ODD_TEXTS

    def expected(text):
        folded, total = fold(text), 0.0
        found = re.findall(r"[^\W_]+", folded)
        for i, word in enumerate(found):
            entry = max((e for e in lexicon.weights if word.startswith(e)), key=len, default=None)
            if entry and not {" ".join(found[i : i + 2]), " ".join(found[max(0, i - 1) : i + 1])} & lexicon.exceptions:
                total += lexicon.weights[entry]
        x = total / math.sqrt(1 + folded.count(" "))
        return x / (x + lexicon.midpoint)

    rows = score_toxicity(docs_table(spark, texts), lexicon).collect()
    assert len(rows) == len(texts) and any(r["score"] > 0.5 for r in rows)
    assert all(math.isclose(r["score"], expected(r["text"]), abs_tol=1e-12) for r in rows)
