"""Source wording, spot signatures and spelling variants on small made-up rows, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from clickweave.llm import divergence, spelling
from clickweave.llm.spot_signatures import fingerprint, likeness, signatures

DOCS = "doc_id long, lang string, source string, text string, term string, n string"
CAPITALS = {c: c + 32 for c in range(65, 91)}
SYLLABLES = ["ba", "ne", "to", "Ri", "ésu", "q", "漢字", "l"]
ODD = [None, "", " ", "\n\n", "...", "the the the", "x" * 100_000, "the cat " * 20_000, " " * 50_000,
       "的 the 漢字 ½ of Ünï", "a\x00b"]


def made_up_texts(count: int, words: int) -> list[str]:
    rng = np.random.default_rng(3)
    return [" ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 5))) for _ in range(words))
            for _ in range(count)]


def slow_divergence(rows, least_docs, top):
    """All shares of all sources side by side."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(CAPITALS)
                 for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        sources = {s: shares(c) for (l, s), c in counts.items() if l == lang}
        whole = shares(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        for source, p in sources.items():
            pairs = {o: sum(abs(p[t] - q[t]) for t in kept) for o, q in sources.items() if o != source}
            terms = {t: p[t] - whole[t] for t in kept if counts[lang, source][t] and p[t] > whole[t]}
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                best = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
                yield from ((lang, source, part, item, v, i + 1) for i, (item, v) in enumerate(best))


def test_source_divergence_matches_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    rows = [(["en", "de", None][i % 3], f"s{rng.integers(9)}" if i % 7 else None, text)
            for i, text in enumerate([*made_up_texts(200, 30), *ODD])]
    rows += [("fr", "a", "only once"), ("fr", "b", None), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, *row, "x", "y") for i, row in enumerate(rows)], DOCS)
    # Small blocks, so that sources and terms spread over many cells.
    for sizes in ({"block_sources": 2, "block_terms": 7}, {}):
        found = divergence.source_divergence(docs, 4, 6, **sizes).collect()
        assert sorted(map(tuple, found)) == sorted(slow_divergence(rows, 4, 6))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 10)
    text = "One two-three " * 9 + "ende"
    assert sum(divergence._terms(text), []) == [*(b"one", b"two", b"three") * 9, b"ende"]


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_match_all_pairs(spark):
    texts = [*made_up_texts(60, 60), *ODD, "aabbcc aabbc aabbbcc aaabbcc " * 3, "Kaffee kaffe " * 4]
    docs = spark.createDataFrame([(i, "", "", t, "x", "y") for i, t in enumerate(texts)], DOCS)
    counts = Counter(w.translate(CAPITALS) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_letter_apart(v, w)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=word)
        if words[best] >= 2 * words[word]:
            forms[word] = best
    assert len(forms) > 10
    found = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert set(found) == set(words)
    for word, row in found.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (
            form, root, words[word], len(near[word]), words.get(form))
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_spot_signatures_follow_common_words(spark):
    texts = ["The Cat sat on the mat, and the of (dogs) ran.", "the cat SAT  on the mat and the of dogs ran.",
             "of birds", *ODD]
    docs = spark.createDataFrame([(i, "", "", t, "x", "y") for i, t in enumerate(texts)], DOCS)
    rows = docs.select("doc_id", signatures("text").alias("s")).select(
        "doc_id", "s", fingerprint("s").alias("f")).orderBy("doc_id").collect()
    # cat sat, mat and, dogs ran
    assert len(rows[0].s) == 3 and rows[0].f == rows[1].f != rows[2].f
    assert rows[3].f == rows[4].f and all(r.s and r.s == sorted(set(r.s)) for r in rows)


def test_likeness_is_the_jaccard_similarity(spark):
    sets = [[1], [1, 2], list(range(1, 41)), list(range(30, 60)), [99]]
    rows = [(a, b) for a in sets for b in sets]
    found = spark.createDataFrame(rows, "a array<long>, b array<long>").select(
        "a", "b", likeness("a", "b", 0.2).alias("x")).collect()
    for row in found:
        exact = len({*row.a} & {*row.b}) / len({*row.a} | {*row.b})
        assert row.x == (exact if exact >= 0.2 else 0)
