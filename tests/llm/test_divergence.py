import random
import re
from collections import Counter

import pytest

from placetrail.llm.divergence import source_divergence

TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def plain_divergence(rows, least_docs):
    """The same by counting every term; rows of (lang, source, text)."""
    docs, used, out = {}, {}, set()
    for lang, source, text in rows:
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        docs.setdefault(lang or "", Counter()).update(set(terms))
        used.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
    for lang, sources in used.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}
        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept if sources[s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("least_docs", [1, 5, 1000])
def test_equals_counting_every_term(spark, least_docs):
    rng = random.Random(least_docs)
    words = ["tea", "Tea", "teapot", "teapots", "tea-time", "über", "überall", "ÜBER", "日本語の長い言葉", "日本語の長い", "a", "x" * 70, "x" * 71]
    words += [f"term{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["web", "news", "", None, "books"]), " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(150)]
    rows += [("fr", "only", None), ("fr", "other", "9 _ 8"), ("xx", "alone", "tea " * 9)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as count")
    got = source_divergence(docs, least_docs).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_divergence(rows, least_docs)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
