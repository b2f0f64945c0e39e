"""The source audit against a plain-Python model, and transducers against sorted lists."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinesift.llm import source_divergence
from cinesift.llm.source_divergence import Transducer, audit_sources, shares, term_text
from tests.llm.helpers import ODD_TEXTS

SCHEMA = "doc_id long, text string, lang string, source string, place long, term string, n int"


def model(rows, min_docs, top):
    """All results from whole dictionaries of counts."""
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    rows = [tuple(x or "" for x in (r[2], r[3], r[1])) for r in rows]
    docs, own, every = Counter(), defaultdict(Counter), set()
    for lang, source, text in rows:
        docs.update({(lang, t) for t in terms(text)})
        every.add((lang, source))
    for lang, source, text in rows:
        own[lang, source].update(t for t in terms(text) if docs[lang, t] >= min_docs)
        own[lang].update(t for t in terms(text) if docs[lang, t] >= min_docs)
    kept = lambda lang: [t for (own_lang, t), n in docs.items() if own_lang == lang and n >= min_docs]
    share = lambda c, t, v: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * v)
    result = set()
    for lang, source in every:
        vocabulary = kept(lang)
        v = len(vocabulary)
        p = {t: share(own[lang, source], t, v) for t in vocabulary}
        pairs = []
        for other_lang, other in every:
            if other_lang == lang and other != source:
                pairs.append((-sum(abs(p[t] - share(own[lang, other], t, v)) for t in vocabulary), other.encode()))
        marks = [(share(own[lang], t, v) - p[t], t.encode()) for t in vocabulary if own[lang, source][t]]
        for part, found in (("pair", pairs), ("term", [m for m in marks if m[0] < 0])):
            ranked = sorted(found)[: None if part == "pair" else top]
            result |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize("small", [False, True])
def test_matches_model(spark, monkeypatch, small):
    if small:
        # Several transducers a language, several passes and several blocks.
        for name, value in (("TERMS_AT_ONCE", 7), ("TRANSDUCER_BYTES", 2_000), ("TERMS_COMPARED", 5), ("TERMS_COUNTED", 20)):
            monkeypatch.setattr(source_divergence, name, value)
    rng = random.Random(4)
    words = ["Haus", "haus", "été", "Été", "ab", "abc", "b", "汉字", "x1y", "don't", "ZZ", *(f"w{c}{d}" for c in "abcdef" for d in "xyz")]
    texts = [" ".join(rng.choices(words[: rng.randint(3, len(words))], k=rng.randint(0, 30))) for _ in range(300)] + ODD_TEXTS
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "", None]), 1, "t", 2) for i, t in enumerate(texts)]
    rows += [(900, "lonely words", "fr", "a", 1, "t", 2), (901, None, "fr", "b", 1, "t", 2)]
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=8, top_terms=6).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == model(rows, 8, 6)


def test_transducer_gives_places_in_order():
    rng = random.Random(5)
    terms = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 7))).encode() for _ in range(500)})
    transducer = Transducer.build(terms)
    others = [b"d", b"abcabcabcabc", *(t + b"x" for t in terms[:50])]
    data = np.frombuffer(b" " + b" ".join(terms + others) + b" ", np.uint8)
    turns = np.flatnonzero(np.diff(data != ord(" "))) + 1
    assert transducer.places(data, turns[::2], turns[1::2]).tolist() == [*range(len(terms)), *[-1] * len(others)]


def test_transducer_is_minimal():
    # All words of three letters from an alphabet of two need only one state for each length.
    terms = [bytes([a, b, c]) for a in b"ab" for b in b"ab" for c in b"ab"]
    assert len(Transducer.build(terms).final) == 4
    assert len(Transducer.build([]).keys) == 0


def test_terms_are_letters_and_all_beyond_ascii():
    assert term_text(["Don't @Éa_b9Z`{", None]).split() == [b"don", b"t", "Éa".encode(), b"b", b"z"]


def test_shares_are_exact():
    counts = np.array([0, 1, 10**15, 123_456_789_012])
    total = np.array(3 * 10**15 + 7)
    assert shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 5) // int(total) for c in counts]


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
