"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, accents removed, look-alike letters of other scripts,
full-width letters, digits and signs written for letters replaced by the letter they stand
for. An Aho-Corasick automaton then finds every word that starts with a lexicon entry; the
longest such entry counts. The weights of the hits are summed and divided by the square root of the number of words.
Hits within an exception phrase don't count.

The lexicon, its weights, the exception phrases and the score's midpoint are fitted on a
bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.sampling import fold_of, labelled_sample
from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕһԁкмтвнαορνικτυχ", "aeopcyxijshdkmtbhaopviktux", strict=True))
#: Digits and signs commonly written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

WORD = re.compile(r"[^\W_]+")
SHORTEST, LONGEST = 4, 12


def folding_table() -> dict[int, str | None]:
    """Maps each code point to the plain letter it stands for, or to nothing."""
    table: dict[int, str | None] = dict.fromkeys([*range(0x300, 0x370), 0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF])
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if plain.isascii():
            table[code] = SUBSTITUTES.get(plain, plain)
    return table | str.maketrans(LOOK_ALIKES | SUBSTITUTES)


FOLDING = folding_table()


def fold(text: str | None) -> str:
    """``text`` in lower case with disguised letters made plain; a missing text is empty."""
    return (text or "").lower().translate(FOLDING)


@dataclass
class Lexicon:
    """Word beginnings with their weights, and phrases of two words that don't count."""

    weights: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    midpoint: float = 1.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry in self.weights:
            found.add_word(entry, entry)
        found.make_automaton()
        return found


def hits(automaton, folded: str) -> Iterator[tuple[str, str, str]]:
    """The longest lexicon entry that begins each word, with the phrases the word forms with its neighbours."""
    # Entries come by their ends, so a longer one replaces a shorter one that starts at the same place.
    longest = {end - len(entry) + 1: entry for end, entry in automaton.iter(folded)}
    for start, entry in longest.items():
        if start and folded[start - 1].isalnum():
            continue
        word = WORD.match(folded, start)[0]
        after = WORD.search(folded, start + len(word), start + len(word) + 40)
        before = WORD.findall(folded, max(0, start - 40), start)
        yield entry, f"{before[-1] if before else ''} {word}", f"{word} {after[0] if after else ''}"


def strength(lexicon: Lexicon, automaton, folded: str) -> float:
    """Summed weights of the hits outside exception phrases, normalised by length."""
    total = 0.0
    for entry, left, right in hits(automaton, folded):
        if left not in lexicon.exceptions and right not in lexicon.exceptions:
            total += lexicon.weights[entry]
    return total / math.sqrt(1 + folded.count(" ")) if total else 0.0


def without_doubles(candidates: dict[str, tuple[int, float]]) -> dict[str, float]:
    """The weights of ``candidates`` (toxic documents, weight) that no other one stands for.

    A shorter entry finds all words of a longer one, so the longer one is kept only for a
    higher weight. A shorter one goes if a longer one with a higher weight is in as many
    toxic documents.
    """
    kept: dict[str, float] = {}
    for entry in sorted(candidates, key=len):
        docs, weight = candidates[entry]
        shorter = [entry[:n] for n in range(SHORTEST, len(entry)) if entry[:n] in kept]
        if all(weight > kept[s] for s in shorter):
            for s in shorter:
                if candidates[s][0] == docs:
                    del kept[s]
            kept[entry] = weight
    return kept


def fit_lexicon(sample: DataFrame, min_docs: int = 5, min_share: float = 0.005) -> Lexicon:
    """Fits a lexicon on ``(text, label)`` rows, a bounded sample; repeated texts count once.

    Entries are all word beginnings that at least ``min_docs`` toxic documents and
    ``min_share`` of them contain, and that are at least ten times as frequent there as in
    other documents, except those that another entry stands for. Without toxic rows the
    lexicon is empty.
    """
    sample = staged(sample.select("text", "label").dropDuplicates(["text"]), "toxicity-sample")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"]):
                words = {w[:LONGEST] for w in WORD.findall(fold(text)) if len(w) >= SHORTEST}
                seen[label].update({w[:n] for w in words for n in range(SHORTEST, len(w) + 1)})
            # A beginning without a toxic document in this batch may have one in another.
            yield pd.DataFrame(
                [(w, seen[1][w], seen[0][w]) for w in seen[1].keys() | seen[0].keys()],
                columns=["entry", "toxic", "other"],
            )

    least = max(min_docs, math.ceil(min_share * toxic))
    rate = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("other") + 0.5) / (other + 1))
    candidates = (
        sample.mapInPandas(beginnings, "entry string, toxic long, other long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("toxic") >= least)
        .withColumn("weight", F.log(rate))
        .where(F.col("weight") >= math.log(10))
        .collect()
    )
    lexicon = Lexicon(without_doubles({r["entry"]: (r["toxic"], r["weight"]) for r in candidates}))
    if not lexicon.weights:
        return lexicon

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                if own := {phrase for hit in hits(automaton, fold(text)) for phrase in hit[1:]}:
                    rows.append((label, sorted(own)))
            yield pd.DataFrame(rows, columns=["label", "found"])

    # A phrase is harmless if clean documents use it again and again and toxic ones never do.
    phrases = [Counter(), Counter()]
    for r in sample.mapInPandas(found, "label int, found array<string>").collect():
        phrases[r["label"]].update(r["found"])
    exceptions = frozenset(p for p, n in phrases[0].items() if n >= 3 and not phrases[1][p] and len(p.split()) == 2)
    return fit_midpoint(sample, Lexicon(lexicon.weights, exceptions))


def fit_midpoint(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Sets the strength that parts toxic from other documents of the sample with the fewest errors."""

    def strengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            x = [strength(lexicon, automaton, fold(t)) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "x": x})

    rows = sorted((r["x"], r["label"]) for r in sample.mapInPandas(strengths, "label int, x double").where("x > 0").collect())
    errors = best = sum(1 - label for _, label in rows)
    midpoint = rows[0][0] / 2 if rows else 1.0
    for i, (x, label) in enumerate(rows):
        errors += 1 if label else -1
        above = rows[i + 1][0] if i + 1 < len(rows) else 2 * x
        if errors < best and above > x:
            best, midpoint = errors, (x + above) / 2
    return Lexicon(lexicon.weights, lexicon.exceptions, midpoint)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds ``score`` to ``docs``: 0 without a hit, 0.5 at the lexicon's midpoint, below 1.

    Only ``text`` is read. A missing, empty or blank text scores 0. A column named
    ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton() if lexicon.weights else None
        for texts in batches:
            x = texts.map(lambda t: strength(lexicon, automaton, fold(t)) if automaton else 0.0).astype(float)
            yield x / (x + lexicon.midpoint)

    return docs.withColumn("score", score("text"))


def fit_from_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Lexicon:
    """The lexicon fitted on up to ``sample_rows`` labelled documents outside the held-out fold."""
    training = labels.where(fold_of(F.col("doc_id"), 5) != 0)
    return fit_lexicon(labelled_sample(docs, training, "toxic", sample_rows))


def toxicity_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents`` of ``data_dir``, as ``labels`` marks it; a fifth is held out."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = fit_from_labels(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), lexicon).select(
        "doc_id",
        (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
