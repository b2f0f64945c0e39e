"""Text quality from a sparse ensemble of rules over text statistics.

A forest of shallow trees is fitted on statistics of labelled texts. Every path from a
root is a rule, a conjunction such as ``symbol_share > 0.1 and words > 20``. A logistic
regression with a lasso penalty then keeps a few rules and gives them weights. The result
is one Spark column expression: scoring runs no Python and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.sampling import fold_of, labelled_sample
from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

#: A condition of a rule: statistic, whether it must be above the threshold, threshold.
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; a missing text counts as empty. All are 0 for an empty text."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_words = F.greatest(F.size(words), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))) / chars

    return {
        "words": F.size(words).cast("double"),
        "word_length": F.char_length(text) / n_words,
        "distinct_share": F.size(F.array_distinct(words)) / n_words,
        "capital_share": share(r"\p{Lu}+"),
        "symbol_share": share(r"[^\p{L}\p{N}\s.,;:'\"()-]+"),
        "digit_share": share(r"\p{N}+"),
        "stop_share": share(r"[.,;:]+"),
    }


@dataclass
class RuleEnsemble:
    """Weighted rules and a bias on the logit scale."""

    rules: list[tuple[tuple[Condition, ...], float]]
    bias: float

    def score(self) -> Column:
        """The ensemble as an expression over columns named like the statistics."""
        logit = reduce(lambda x, r: x + F.when(matches(r[0]), r[1]).otherwise(0.0), self.rules, F.lit(self.bias))
        return 1 / (1 + F.exp(-logit))


def matches(rule: tuple[Condition, ...]) -> Column:
    """True where all conditions of ``rule`` hold."""
    return reduce(
        lambda x, y: x & y, [F.col(s) > F.lit(t) if above else F.col(s) <= F.lit(t) for s, above, t in rule]
    )


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path from a root to an inner node or leaf, read from a forest's description."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            if m[2] == "If":
                path.append(None)
            else:
                # An Else closes the branches opened below its own If.
                while path and path[-1][0] > len(m[1]):
                    path.pop()
            path[-1] = (len(m[1]), (names[int(m[3])], m[4] == ">", float(m[5])))
            rules.add(tuple(c for _, c in path))
        elif "Tree " in line:
            path = []
    return {simplified(r) for r in rules}


def simplified(rule: tuple[Condition, ...]) -> tuple[Condition, ...]:
    """``rule`` with one condition a statistic and direction, the strictest."""
    bounds: dict[tuple[str, bool], float] = {}
    for name, above, t in rule:
        bounds[name, above] = (max if above else min)(t, bounds.get((name, above), t))
    return tuple(sorted((name, above, t) for (name, above), t in bounds.items()))


def fit_rules(sample: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 5) -> RuleEnsemble:
    """Fits the ensemble on ``(text, label)`` rows, a bounded sample.

    Without rows every text scores 0.5. With one label only, or if no statistic tells the
    labels apart, all texts score alike, by the share of the labels.
    """
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    rows = staged(sample.select(F.col("label").cast("double").alias("label"), *[c.alias(n) for n, c in statistics.items()]), "quality-sample")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble([], {0.0: -5.0, 1.0: 5.0}.get(next(iter(counts), None), 0.0))
    rows = rows.coalesce(4).cache()
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="sqrt", seed=seed).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        rows.unpersist()
        return RuleEnsemble([], math.log(counts[1.0] / counts[0.0]))
    indicators = rows.select("label", *[matches(r).cast("double").alias(f"rule_{i}") for i, r in enumerate(rules)])
    assembler = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    model = lasso.fit(assembler.transform(indicators).select("label", "features"))
    rows.unpersist()
    kept = [(r, float(w)) for r, w in zip(rules, model.coefficients) if abs(w) > 1e-6]
    return RuleEnsemble(kept, float(model.intercept))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; only ``text`` enters the score."""
    statistics = docs.select("doc_id", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()])
    return statistics.select("doc_id", ensemble.score().alias("score"))


def quality_from_dir(spark: SparkSession, data_dir: str, sample_rows: int = 20_000) -> DataFrame:
    """Quality of all ``documents`` of ``data_dir``, as ``labels`` marks it; a quarter is held out.

    The rules are fitted on up to ``sample_rows`` labelled documents of the other quarters.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    training = labels.where(fold_of(F.col("doc_id"), 4) != 2)
    ensemble = fit_rules(labelled_sample(docs, training, "quality", sample_rows))
    return score_quality(docs, ensemble).select(
        "doc_id",
        (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
