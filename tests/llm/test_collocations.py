"""Phrase counts and scores against a plain count over small corpora."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from aerolake.llm.collocations import collocations


def brute_phrases(docs, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        absorbed = {p[i:j] for p, longer in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * longer >= 80 * f[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in absorbed:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def check(docs, **kwargs):
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    found = collocations(docs, **kwargs)
    expected = brute_phrases(rows, kwargs.get("least", 30), kwargs.get("top", 2000))
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert expected


@pytest.mark.parametrize("budget", [20, 100_000])
def test_phrases_of_odd_texts(odd_docs, budget):
    check(odd_docs, least=3, budget=budget)


def test_phrases_of_a_corpus(corpus):
    check(corpus, top=300, budget=20_000)


def test_marks_and_case(spark):
    docs = [("Old Town. old town, new\ttown old\x0btown É É é!old  town", None)] * 2 + [(None, "en"), ("", "en"), ("; . \n", "de")]
    check(spark.createDataFrame(docs, "text string, lang string"), least=2)


def test_no_phrases(no_docs, odd_docs):
    assert collocations(no_docs).count() == 0
    assert collocations(odd_docs, least=10 ** 6).count() == 0
