"""Divergence of sources on small made-up texts, against a plain recount."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from funnelkit.llm import divergence
from funnelkit.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count int"


def plain(rows, min_docs, top):
    """The same figures with Python's whole numbers."""
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in docs:
        kept = [t for t, c in docs[lang].items() if c >= min_docs]
        of = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        usual, share = shares(sum(of.values(), Counter())), {s: shares(c) for s, c in of.items()}
        for s in of:
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in of if o != s)
            terms = sorted((usual[t] - share[s][t], t.encode()) for t in kept if of[s][t] and share[s][t] > usual[t])
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def made_up(n: int) -> list[tuple]:
    rng = random.Random(8)
    words = ["Straße", "été", "data", "DATA", "x1y", "naïve", "中文", "the", "of", "z", "İ", "ǅ", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(i, " \0,".join(rng.choices(words[: 5 + i % 30], k=rng.randint(0, 60))), rng.choice(["aa", "bb", None]),
             f"s{min(i % 7, 3)}", "x", 0) for i in range(n)]
    # Odd rows: nothing at all, a long text, a repeated row, a language with one text.
    return [*rows, (None,) * 6, (n, "long " * 90_000, "aa", "", "x", 0), rows[3], rows[3], (n + 1, "only", "cc", "s0", "x", 0)]


def test_sources_match_plain_recount(spark, monkeypatch):
    rows = made_up(300)
    for shard_terms, slice_bytes in ((4096, 8 << 20), (5, 1000)):
        monkeypatch.setattr(divergence, "SHARD_TERMS", shard_terms)
        monkeypatch.setattr(divergence, "SLICE_BYTES", slice_bytes)
        got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=10, top_terms=4).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(rows, 10, 4)


def test_large_counts_stay_exact(spark):
    # 20 billion occurrences times a billion are beyond 64 bits.
    row = spark.createDataFrame([(20_000_000_000, 60_000_000_007, 3)], "c long, n long, v long")
    assert row.selectExpr(divergence._share("c", "n", "v")).first()[0] == 1 + 10**9 * 20_000_000_005 // 60_000_000_022


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
