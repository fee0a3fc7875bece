"""Source divergences against plain whole-number arithmetic in Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tests.llm.conftest import odd_rows
from tunedata.llm import source_divergence


def _plain(rows, top):
    """All divergences of ``rows`` of (text, lang, source)."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in (tuple(v or "" for v in row) for row in rows):
        terms = re.findall(r"[A-Za-z\u0080-\U0010ffff]+", text)
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = []
    for lang, in_documents in documents.items():
        kept = [t for t, n in in_documents.items() if n >= 3]
        sources = [s for own, s in counts if own == lang]

        def shares(counted):
            total = sum(counted[t] for t in kept)
            return {t: 1 + 10**9 * (counted[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        for s, p in by_source.items():
            pairs = {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in by_source.items() if o != s}
            terms = {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept if counts[lang, s][t] and p[t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return sorted(found)


def _check(frame, rows, top):
    assert sorted(map(tuple, source_divergence.source_divergences(frame, top=top).collect())) == _plain(rows, top)


def test_divergences_match_plain_arithmetic(spark, monkeypatch):
    draw = random.Random(1)
    words = ["One", "two", "été", "漢字", "x1y", "ÉTÉ", "a_b", "ZZ"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [
        (" ".join(draw.choices(words, k=draw.randint(0, 60))) or None, draw.choice(["en", "de", None]), f"s{draw.randint(0, 4)}")
        for _ in range(300)
    ]
    rows += [("rare terms only", "en", "lone"), (None, "en", "silent"), ("alone", "it", "s1"), rows[0], rows[0]]
    frame = spark.createDataFrame(rows, "text string, lang string, source string")
    _check(frame, rows, 5)


def test_odd_rows_and_an_empty_table(docs, empty):
    _check(docs, [(r[1], r[2], r[3]) for r in odd_rows()], 200)
    assert source_divergence.source_divergences(empty).count() == 0
