"""The audit of sources against a direct computation with Python's integers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from orderguard.llm import source_divergence

SCHEMA = "text string, lang string, source string, value int, rank string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, least_docs, top):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in docs:
        lang, source = lang or "", source or ""
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        counts[lang, source].update(terms)
        holding[lang].update(set(terms))
    rows = []
    for lang in {k[0] for k in counts}:
        kept = sorted(t for t, n in holding[lang].items() if n >= least_docs)
        groups = {source: c for (of, source), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept} for s, c in groups.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            if s is None:
                continue
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o is not None and o != s]
            terms = [(-f(p[s][t], p[None][t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)]
    return sorted(rows)


@pytest.mark.parametrize("block_terms", [7, source_divergence.BLOCK_TERMS])
def test_audit_equals_direct_computation(spark, monkeypatch, block_terms):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block_terms)
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "abcÄä漢" for b in "xyzÉ"] + ["The", "the", "it's", "x1y", "🙂"]
    docs = []
    for _ in range(300):
        lang = draw.choice(["en", "en", "fr/ç", None, "few"] if len(docs) < 250 else ["en"])
        source = draw.choice(["s1", "s2", "S2", "é", "", None])
        text = " ".join(draw.choices(words, range(1, len(words) + 1), k=draw.randrange(12)))
        docs.append((text, lang, source, 1, "x"))
    docs += [("no such word here", "rare", s, 1, "x") for s in ("a", "b", "c")]
    docs += [(None, "en", "silent", 1, "x"), ("12 34", "en", "digits", 1, "x"), ("", "alone", "a", 1, "x")] + docs[:5]
    got = source_divergence.audit_sources(spark.createDataFrame(docs, SCHEMA).repartition(5), least_docs=6, top_terms=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(docs, 6, 4)


def test_empty_table(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
