"""Auditing how the word use of each source differs from the other sources of its language.

The vocabulary of a language is the set of terms that enough of its documents hold. It is
kept in minimal acyclic transducers: automata built from the sorted terms, whose paths sum up
to a term's place in the order. All text is streamed through them to count the terms of each
source; the places serve as compact keys and break ties in the order of the terms.

A vocabulary is cut into ranges with a transducer each. As many as fit in memory at a time
are sent to the tasks, so that a larger vocabulary takes more passes and not more memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.sources.storage import staged
from cinesift.sources.tables import read_table

#: Terms of a language in one transducer, at most.
TERMS_AT_ONCE = 250_000
#: Bytes of transducers that tasks hold at a time, about.
TRANSDUCER_BYTES = 64 << 20
#: Terms of a language that a task compares between all its sources.
TERMS_COMPARED = 2048
#: Different terms a task counts before it hands the counts on.
TERMS_COUNTED = 500_000
BYTES_AT_ONCE = 2 << 20
#: Shares are whole numbers of this part.
SHARE_UNITS = 1_000_000_000
SMOOTHING = 5

SPACE = ord(" ")
#: Bytes of UTF-8 text: letters and all beyond ASCII stand, A-Z in lower case; others part terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else SPACE for b in range(256))


@dataclass
class Transducer:
    """A minimal automaton that turns each of its terms into its place among them in order.

    ``keys`` holds state * 256 + byte of every transition, in order; ``targets`` the state it
    leads to, and ``steps`` what it adds to the place. States that end a term are ``final``.
    """

    keys: np.ndarray
    targets: np.ndarray
    steps: np.ndarray
    final: np.ndarray
    start: int

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From different terms in ascending order.

        States on the path of the latest term are open. When the next term leaves that path,
        those behind the fork are closed: each becomes one with an earlier state that has the
        same transitions, if there is one.
        """
        known: dict[tuple, int] = {}
        closed: list[tuple[bool, tuple]] = []
        path: list[list] = [[False, []]]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                ends, edges = path.pop()
                path[-1][1][-1][1] = number(ends, edges)

        def number(ends: bool, edges: list) -> int:
            state = (ends, tuple(map(tuple, edges)))
            if state not in known:
                known[state] = len(closed)
                closed.append(state)
            return known[state]

        for term in terms:
            fork = next((i for i, (x, y) in enumerate(zip(last, term)) if x != y), min(len(last), len(term)))
            close(fork)
            for byte in term[fork:]:
                path[-1][1].append([byte, -1])
                path.append([False, []])
            path[-1][0] = True
            last = term
        close(0)
        start = number(*path[0])

        below: list[int] = []
        keys, targets, steps = [], [], []
        for state, (ends, edges) in enumerate(closed):
            count = int(ends)
            for byte, target in edges:
                keys.append(state << 8 | byte)
                targets.append(target)
                steps.append(count)
                count += below[target]
            below.append(count)
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(steps, np.int32), np.array([e for e, _ in closed]), start)

    def dump(self) -> bytes:
        file = BytesIO()
        np.savez(file, **vars(self))
        return file.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Transducer:
        parts = np.load(BytesIO(data))
        return cls(**{name: parts[name] for name in parts.files})

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each term ``data[start:end]``, or -1 if the transducer doesn't have it.

        All terms advance together, a byte at a time.
        """
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        row, at = np.arange(len(starts)), starts
        state, place = np.full(len(starts), self.start, np.int64), np.zeros(len(starts), np.int64)
        while len(row):
            key = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            row, at, edge, place = row[on], at[on] + 1, edge[on], place[on]
            state, place = self.targets[edge].astype(np.int64), place + self.steps[edge]
            done = at == ends[row]
            found[row[done]] = np.where(self.final[state[done]], place[done], -1)
            row, at, state, place = row[~done], at[~done], state[~done], place[~done]
        return found


def term_text(texts: Iterable[str | None]) -> bytes:
    """``texts`` with a space after each, where terms are runs of bytes other than spaces."""
    return b"".join(x for t in texts for x in ((t or "").encode().translate(TERM_BYTES), b" "))


def document_counts(docs: DataFrame) -> DataFrame:
    """``(lang, term, docs)``: how many documents of a language hold each term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = {}

        def counted() -> Iterator[pd.DataFrame]:
            for lang, own in held.items():
                if own:
                    yield pd.DataFrame({"lang": lang, "term": [t.decode() for t in own], "docs": list(own.values())})
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held.setdefault(lang, Counter()).update(set(text.encode().translate(TERM_BYTES).split(b" ")) - {b""})
                if sum(map(len, held.values())) > TERMS_COUNTED:
                    yield from counted()
        yield from counted()

    partial = docs.select("lang", "text").mapInPandas(count, "lang string, term string, docs long")
    return partial.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def build_vocabulary(terms: DataFrame) -> DataFrame:
    """Transducers of ``terms`` (``lang``, ``term``, all different), each with a range of a language's terms.

    ``(lang, first, size, terms, transducer)``: ``first`` is the place of the range in the
    order of all terms of the language. Ranges are sorted and built in separate tasks.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def built(lang: str, terms: list[str]) -> pd.DataFrame:
            transducer = Transducer.build(t.encode() for t in terms).dump()
            return pd.DataFrame({"lang": [lang], "size": len(terms), "terms": [terms], "transducer": [transducer]})

        lang, terms = None, []
        for batch in batches:
            for new, term in zip(batch["lang"], batch["term"]):
                if terms and (new != lang or len(terms) == TERMS_AT_ONCE):
                    yield built(lang, terms)
                    terms = []
                lang = new
                terms.append(term)
        if terms:
            yield built(lang, terms)

    ranged = terms.select("lang", "term").repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    ranges = staged(ranged.mapInPandas(build, "lang string, size long, terms array<string>, transducer binary"), "source-divergence-ranges")
    earlier = Window.partitionBy("lang").orderBy(F.col("low")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranges.select("lang", F.col("terms")[0].alias("low"), "size")
    firsts = firsts.select("lang", "low", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return ranges.withColumn("low", F.col("terms")[0]).join(firsts, ["lang", "low"]).drop("low")


def passes(vocabulary: DataFrame) -> Iterator[list[tuple[str, int, bytes]]]:
    """Groups of transducers, as ``(lang, first, transducer)``, that fit in memory together."""
    own, size = [], 0
    for row in vocabulary.select("lang", "first", "transducer").toLocalIterator():
        own.append(tuple(row))
        size += len(row["transducer"])
        if size > TRANSDUCER_BYTES:
            yield own
            own, size = [], 0
    if own:
        yield own


def term_counts(docs: DataFrame, transducers: list[tuple[str, int, bytes]]) -> DataFrame:
    """``(lang, source, place, n)``: how often the texts of each source hold the terms of ``transducers``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded: dict[str, list[tuple[int, Transducer]]] = {}
        for lang, first, data in transducers:
            loaded.setdefault(lang, []).append((first, Transducer.load(data)))
        for batch in batches:
            for (lang, source), own in batch.groupby(["lang", "source"]):
                for start, end in slices(own["text"].map(len).tolist(), BYTES_AT_ONCE):
                    data = np.frombuffer(b" " + term_text(own["text"].iloc[start:end]), np.uint8)
                    turns = np.flatnonzero(np.diff(data != SPACE)) + 1
                    starts, ends = turns[::2], turns[1::2]
                    for first, transducer in loaded.get(lang, []):
                        places = transducer.places(data, starts, ends)
                        rest = places < 0
                        places, n = np.unique(places[~rest], return_counts=True)
                        if len(places):
                            yield pd.DataFrame({"lang": lang, "source": source, "place": places + first, "n": n})
                        starts, ends = starts[rest], ends[rest]

    partial = docs.mapInPandas(count, "lang string, source string, place long, n long")
    return partial.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def slices(sizes: list[int], at_once: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``at_once`` characters together."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        total += size
        if total >= at_once or i == len(sizes) - 1:
            yield start, i + 1
            start, total = i + 1, 0


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 plus the whole units in ``counts / totals``, each count raised by ``SMOOTHING``.

    Works digit by digit, three at a time, so that no product passes 64 bits.
    """
    rest = counts + SMOOTHING
    units = np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        units = units * 1000 + digits
    return units + 1


def compare_sources(counts: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    """``(lang, source, other, place, value)``: parts of the results, from a block of terms each.

    ``groups`` has every ``(lang, source)`` with ``total``, its number of terms, and ``size``,
    that of the vocabulary. Rows with ``other`` hold the difference between two sources summed
    over a block; rows with ``place`` hold a term that the source uses more than its language,
    the first ``top_terms`` of a block.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source")
        size, low = int(rows["size"].iat[0]), int(rows["block"].iat[0]) * TERMS_COMPARED
        n = np.zeros((len(rows), min(size - low, TERMS_COMPARED)), np.int64)
        for own, places, found in zip(n, rows["places"], rows["counts"]):
            own[np.asarray(places, np.int64) - low] = found
        totals = rows["total"].to_numpy()
        own = shares(n, totals[:, None] + SMOOTHING * size)
        whole = shares(n.sum(0), totals.sum() + SMOOTHING * size)
        lang, names = rows["lang"].iat[0], rows["source"].to_numpy()
        found = []
        for i, name in enumerate(names):
            different = np.abs(own - own[i]).sum(1)
            found.append(pd.DataFrame({"lang": lang, "source": name, "other": names, "place": None, "value": different}).drop(index=i))
            more = own[i] - whole
            used = np.flatnonzero((n[i] > 0) & (more > 0))
            used = used[np.lexsort((used, -more[used]))[:top_terms]]
            found.append(pd.DataFrame({"lang": lang, "source": name, "other": None, "place": used + low, "value": more[used]}))
        return pd.concat([f.astype(object) for f in found])

    block = F.floor(F.col("place") / TERMS_COMPARED)
    lists = F.collect_list(F.struct("place", "n")).alias("own")
    packed = counts.groupBy("lang", "source", block.alias("block")).agg(lists)
    packed = packed.select("lang", "source", "block", F.col("own.place").alias("places"), F.col("own.n").alias("counts"))
    blocks = groups.where("size > 0").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / TERMS_COMPARED))))
    none = F.array().cast("array<long>")
    every = blocks.join(packed, ["lang", "source", "block"], "left").withColumns(
        {"places": F.coalesce("places", none), "counts": F.coalesce("counts", none)}
    )
    return every.groupBy("lang", "block").applyInPandas(compare, "lang string, source string, other string, place long, value long")


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source.

    Needs ``text``, ``lang`` and ``source``, which count as ``''`` where missing. Terms are
    runs of letters and characters beyond ASCII, with A-Z in lower case; those that at least
    ``min_docs`` documents of a language hold are its vocabulary. A source's share of a term is
    ``1 + floor(10^9 * (n + 5) / (all + 5 * size of the vocabulary))``, ``all`` being its number of
    vocabulary terms. Returns ``(lang, source, part, item, value, rank)``:

    * ``pair``: every other source of the language, by the summed differences of their shares;
    * ``term``: the ``top_terms`` terms whose share is most above the language's own.

    Ranks start at 1 with the largest value; ties go in the order of the item's UTF-8 bytes.
    A source without such terms has shares too, as if it held each term five times. If a
    language has no vocabulary, its sources differ by 0. An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = document_counts(docs).where(F.col("docs") >= min_docs)
    vocabulary = staged(build_vocabulary(staged(terms, "source-divergence-terms")), "source-divergence-vocabulary")
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, place long, n long")
    for transducers in passes(vocabulary):
        counts = counts.union(staged(term_counts(docs, transducers), "source-divergence-counts"))

    sizes = vocabulary.groupBy("lang").agg(F.sum("size").alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = staged(groups.fillna(0, ["total", "size"]), "source-divergence-groups")
    compared = staged(compare_sources(counts, groups, top_terms), "source-divergence-compared")

    others = groups.select("lang", F.col("source").alias("other"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> other")
    different = compared.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = pairs.join(different, ["lang", "source", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    marks = compared.where("place is not null").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    wanted = marks.select("lang", "place").distinct()
    names = vocabulary.select("lang", "first", F.posexplode("terms").alias("at", "item"))
    names = names.select("lang", (F.col("first") + F.col("at")).alias("place"), "item").join(wanted, ["lang", "place"], "left_semi")
    marks = marks.join(names, ["lang", "place"]).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.union(marks)


def audit_sources_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all ``documents`` of ``data_dir``."""
    return audit_sources(read_table(spark, data_dir, "documents"))
