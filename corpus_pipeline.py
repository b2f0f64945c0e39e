"""Prepares a training corpus from raw documents, in five stages.

Toxic documents go. Repeated lines are removed, and with them documents that hold no others.
One document of each group of near copies stays, sources are mixed to target weights, and the
texts become token ids. Every stage's result is written to the shared folder, so a lost
executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.line_dedup import dedup_lines
from cinesift.llm.mixing import fit_quality, mixed_documents
from cinesift.llm.ngram_join import near_duplicates
from cinesift.llm.sentence_pieces import default_model_file, encode_pieces, load_pieces
from cinesift.llm.toxicity import fit_from_labels, score_toxicity
from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5; the lexicon is fitted on ``labels``."""
    lexicon = fit_from_labels(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), lexicon)
    return scored.where("score < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; those with nothing left go.

    ``n_chars`` follows the text.
    """
    shorter = dedup_lines(docs).where(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.char_length("text").cast("long"))
    return shorter.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-equal texts."""
    others = staged(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "pipeline-near-copies")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, by its source and its quality; the others go."""
    return mixed_documents(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ids of their texts."""
    return encode_pieces(docs, load_pieces(default_model_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
