"""Finding near-equal vectors by random-hyperplane hashing.

The sides of random hyperplanes on which a vector lies give it a bucket in each of several
tables; near-equal vectors share a bucket in most likelihood. Vectors that do are compared by
their exact cosine. Linked vectors are then gathered into components.

Equal vectors are reduced to one before that. Buckets of a few vectors give pairs; crowded
ones are compared block against block in separate tasks, which return sums for each vector
and no pairs. Two vectors that share several buckets are compared in the first one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.components import connected_components
from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

#: Buckets of more vectors than this are compared in blocks.
FEW = 8
#: Vectors in a block, about.
BLOCK = 512
#: Hyperplanes of a table: two more than the binary digits of the number of vectors, within these bounds.
MIN_PLANES, MAX_PLANES = 8, 24


def table_plan(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """``(tables, planes)`` by which two vectors at ``cosine`` share a bucket with a chance of ``recall``."""
    planes = min(max(rows.bit_length() + 2, MIN_PLANES), MAX_PLANES)
    chance = (1 - math.acos(cosine) / math.pi) ** planes
    return math.ceil(math.log(1 - recall) / math.log(1 - chance)), planes


def usable(vector: str) -> F.Column:
    """True for vectors that are neither missing nor zero and have only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.tolist()).astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def signed(vectors: DataFrame, tables: int, planes: int, seed: int = 5) -> DataFrame:
    """Adds ``sides`` to rows ``(id, label, copies, vector)``: the bucket number of each table."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        normals: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(planes)
        for batch in batches:
            # Vectors are compared with those of their own length only.
            for size, own in batch.groupby(batch["vector"].map(len)):
                if size not in normals:
                    normals[size] = np.random.default_rng([seed, size]).normal(size=(size, tables * planes))
                for start in range(0, len(own), 1024):
                    part = own.iloc[start : start + 1024]
                    above = (unit_rows(part["vector"]) @ normals[size] > 0).reshape(len(part), tables, planes)
                    yield part.assign(sides=list((above @ weights).astype(np.int32)))

    columns = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInPandas(sign, f"{columns}, sides array<int>")


def first_shared(x: str, y: str) -> F.Column:
    """The first table, from 0, in which two rows have the same bucket."""
    return (F.array_position(F.zip_with(x, y, lambda a, b: a == b), True) - 1).cast("int")


def links_of_few(members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """``(id, other, copies)`` for both directions of each link found in a bucket of up to ``FEW`` vectors."""
    few = members.where(F.col("n") <= FEW).join(vectors.select("id", "sides"), "id")
    few = few.groupBy("bucket").agg(F.first("table").alias("table"), F.collect_list(F.struct("id", "sides")).alias("own"))
    pairs = few.select("table", "own", F.explode("own").alias("x")).select("table", "x", F.explode("own").alias("y"))
    pairs = pairs.where("x.id < y.id").where(first_shared("x.sides", "y.sides") == F.col("table"))
    pairs = staged(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), "vector-dedup-pairs")

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start : start + 1024]
                part = part[part["vector_a"].map(len) == part["vector_b"].map(len)]
                for _, own in part.groupby(part["vector_a"].map(len)):
                    linked = own[(unit_rows(own["vector_a"]) * unit_rows(own["vector_b"])).sum(1) >= cosine]
                    yield linked[["a", "b", "copies_a", "copies_b"]]

    sides = [vectors.select("id", "vector", "copies").toDF(s, f"vector_{s}", f"copies_{s}") for s in "ab"]
    linked = pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(near, "a long, b long, copies_a long, copies_b long")
    linked = staged(linked, "vector-dedup-linked-pairs")
    return linked.select("a", "b", "copies_b").union(linked.select("b", "a", "copies_a")).toDF("id", "other", "copies")


def lowest_linked(linked: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the ids ``x`` and ``y`` the smallest id that links between them lead to."""
    most = np.iinfo(np.int64).max
    while True:
        low_x = np.minimum(x, np.where(linked, y, most).min(1))
        low_y = np.minimum(y, np.where(linked, low_x[:, None], most).min(0))
        if np.array_equal(low_x, x) and np.array_equal(low_y, y):
            return x, y
        x, y = low_x, low_y


def links_of_crowded(members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """``(id, other, copies)`` for buckets of more than ``FEW`` vectors.

    A vector has a row for each two blocks in which it has links: ``copies`` sums up the
    rows behind all of them, and ``other`` is the smallest id they lead to.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = rows["block"].min(), rows["block"].max()
        x, y = rows[rows["block"] == first], rows[rows["block"] == last]
        sides_x, sides_y = np.stack(x["sides"].tolist()), np.stack(y["sides"].tolist())
        ids_x, ids_y = x["id"].to_numpy(), y["id"].to_numpy()
        linked = (unit_rows(x["vector"]) @ unit_rows(y["vector"]).T >= cosine) & (ids_x[:, None] != ids_y)
        for table in range(int(rows["table"].iat[0])):
            linked &= sides_x[:, table, None] != sides_y[:, table]
        low_x, low_y = lowest_linked(linked, ids_x, ids_y)
        found = [pd.DataFrame({"id": ids_x, "other": low_x, "copies": linked @ y["copies"].to_numpy()})]
        if first != last:
            found.append(pd.DataFrame({"id": ids_y, "other": low_y, "copies": x["copies"].to_numpy() @ linked}))
        found = pd.concat(found)
        return found[found["copies"] > 0]

    crowded = members.where(F.col("n") > FEW).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    crowded = crowded.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    crowded = crowded.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(vectors.drop("label"), "id")
    return crowded.groupBy("bucket", F.least("block", "met"), F.greatest("block", "met")).applyInPandas(
        compare, "id long, other long, copies long"
    )


def near_equal_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.9995) -> DataFrame:
    """Each vector with the number of its links and the component they connect it to.

    Needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns one row
    per input row: ``vec_id``, ``n_links`` (other vectors it is linked to), ``component_id``
    (the smallest id that links lead to, its own included) and ``kept`` (that is its own).
    Two vectors are linked if their labels are equal and their cosine, in double precision,
    is at least ``cosine``. A link at just that cosine is found with a chance of ``recall``,
    closer ones more surely; equal vectors always. Vectors that are missing, zero or not
    finite, and those without a label or an id, have no links. Vectors of different lengths
    are not compared. Rows that repeat an id and its vector are one vector.
    """
    # Adding zero makes equal vectors equal in every bit: it turns -0.0 into 0.0.
    whole = F.transform("embedding", lambda x: x + F.lit(0).cast("float"))
    source = vectors.select("vec_id", "label", whole.alias("vector"))
    valid = source.where(usable("vector") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    key = F.struct(F.xxhash64(F.lit(1), "label", "vector"), F.xxhash64(F.lit(2), "vector", "label"))
    distinct = valid.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
    distinct = staged(distinct, "vector-dedup-distinct")
    tables, planes = table_plan(distinct.count(), cosine, recall)
    hashed = staged(signed(distinct, tables, planes), "vector-dedup-signed")

    places = hashed.select("id", "label", F.posexplode("sides").alias("table", "side"))
    places = places.select("id", "table", F.xxhash64("table", "side", "label").alias("bucket"))
    counts = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(places.join(counts, "bucket"), "vector-dedup-members")
    links = links_of_few(members, hashed, cosine).union(links_of_crowded(members, hashed, cosine))
    links = staged(links, "vector-dedup-links")

    components = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    linked = links.groupBy("id").agg(F.sum("copies").alias("linked")).join(components, "id", "left")
    classes = distinct.join(linked, "id", "left").where("copies > 1 or linked is not null")
    n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
    classes = classes.select(key.alias("key"), n_links.alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = valid.select("vec_id", key.alias("key")).join(staged(classes, "vector-dedup-classes"), "key")
    found = found.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return source.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_equal_vectors_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all ``embeddings`` of ``data_dir``."""
    return near_equal_vectors(read_table(spark, data_dir, "embeddings"))
