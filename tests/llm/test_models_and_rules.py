"""Classifiers by accuracy on rows they did not learn from, rules by brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolake.llm import jobs, language_id, ordinal, quality_classifier, quality_rules, samples, toxicity
from aerolake.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def labels(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))


def test_languages_of_held_out_documents(spark, data_root, corpus):
    out = jobs.document_languages(spark, os.path.join(data_root, "sf0.01"))
    rows = out.where("held_out").join(corpus.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 150 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_network_slopes_match_differences():
    network = language_id.ByteNetwork.create(["a", "b", "c"], seed=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words = np.random.default_rng(0).integers(97, 105, (5, 6))
    target = np.array([0, 1, 2, 1, 0])
    _, slopes = network.gradients(words, target)
    for name, place in (("inputs", (1, words[0, 2], 4)), ("inputs", (0, words[1, 0], 20)), ("states", (0, 3, 40)),
                        ("states", (1, 2, 9)), ("outputs", (1, 5, 1)), ("bias", (2,))):
        value, losses = network.weights[name][place], []
        for step in (1e-3, -1e-3):
            network.weights[name][place] = value + step
            losses.append(network.gradients(words, target)[0])
        network.weights[name][place] = value
        assert slopes[name][place] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=0.02, abs=2e-5)


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    network = language_id.fit_network(odd_docs.withColumn("lang", F.coalesce("lang", F.lit("xx"))), steps=5)
    out = language_id.identify_languages(odd_docs, network)
    assert out.columns == [*odd_docs.columns, "lang_pred", "score"]
    for r in out.collect():
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or ""))
    assert language_id.identify_languages(odd_docs, language_id.fit_network(no_docs)).where("lang_pred != 'und'").count() == 0
    assert language_id.identify_languages(no_docs, network).count() == 0


def test_ordinal_regression_recovers_ordered_grades():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 4))
    grades = np.digitize(x @ [2.0, -1.0, 0, 0] + rng.logistic(size=3000) * 0.3, [-1.0, 1.0])
    model = ordinal.fit(x, grades, 3)
    assert model.thresholds[0] < model.thresholds[1]
    assert model.weights[0] > 1 > -0.5 > model.weights[1] and abs(model.weights[2]) < 0.3
    assert np.corrcoef(model.expected(x @ model.weights), grades)[0, 1] > 0.85


def test_toxic_texts_are_found_and_clean_ones_left(corpus, labels):
    train = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0)
    out = toxicity.score_toxicity(corpus, toxicity.fit_toxicity(corpus, train))
    # Insults of the generated corpus mark a text as toxic whatever its label says.
    marked = F.col("text").rlike("(?i)\\b(idiot|stupid|moron|trash|scum)\\b")
    rows = out.join(corpus.select("doc_id", marked.alias("marked")), "doc_id").collect()
    assert np.mean([r.toxic for r in rows if r.marked]) > 0.9
    clean = out.join(labels.join(train, "doc_id", "left_anti").where("toxic = 0"), "doc_id").collect()
    assert np.mean([r[4] for r in clean]) < 0.03


def test_toxic_texts_are_found_in_every_language(spark):
    # Made-up languages: each has one toxic stem, with another ending every time.
    rng, rows = random.Random(3), []
    for lang, sounds, stem in (("aa", "ka ri mo tu", "zurb"), ("bb", "né lo fi sa", "réqu"), ("cc", "шо ла ми ту", "жабр")):
        for i in range(120):
            words = ["".join(rng.choices(sounds.split(), k=rng.randint(1, 4))) for _ in range(80)]
            if i % 4 == 0:
                for at in rng.sample(range(80), 3):
                    words[at] = stem + "".join(rng.choices(sounds.split(), k=3))
            rows.append((len(rows), " ".join(words), lang, int(i % 4 == 0), i % 3 == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, held_out boolean")
    model = toxicity.fit_toxicity(docs, docs.where("not held_out").select("doc_id", "toxic"))
    found = {r.doc_id: r.toxic for r in toxicity.score_toxicity(docs.where("held_out"), model).collect()}
    for lang in ("aa", "bb", "cc"):
        for toxic in (0, 1):
            right = [found[r[0]] == bool(toxic) for r in rows if r[2] == lang and r[3] == toxic and r[4]]
            assert len(right) >= 10 and np.mean(right) >= 0.9


def test_severity_rises_with_the_amount_of_toxic_words():
    # Made-up words: "zurb" and its forms stand for insults.
    rng = random.Random(8)
    counts = [0] * 200 + [1 + i % 10 for i in range(100)]
    texts = [" ".join(rng.choices(["kari", "motu", "rika", "tumo"], k=60) + [f"zurb{rng.choice('aeiou')}"] * n) for n in counts]
    toxic, held = np.array([int(n > 0) for n in counts]), np.arange(300) % 3 == 0
    words = lambda rows: split_words(pa.array([texts[i] for i in np.flatnonzero(rows)]))
    model = toxicity.fit_words(words(~held), toxic[~held], np.full((~held).sum(), "aa"))
    tails, n = model.tails(words(held)), np.array(counts)[held]
    assert model.regression.thresholds[0] < model.regression.thresholds[1]
    assert ((tails[:, 0] > 0.5) == (n > 0)).all()
    severity = tails.sum(1)
    assert severity[n == 0].max() < severity[(n > 0) & (n < 4)].min() < severity[n > 8].min()


def test_toxicity_features_match_a_plain_loop(odd_texts):
    texts = pa.array(odd_texts)
    words = split_words(texts)
    toxic = np.array([int("idiot" in (t or "").lower() or "changed" in (t or "")) for t in odd_texts])
    model = toxicity.fit_words(words, toxic, np.full(len(texts), "aa"))
    strength = dict(zip(model.buckets.tolist(), model.strength))
    weight = dict(zip(model.buckets.tolist(), model.regression.weights))
    for i, text in enumerate(odd_texts):
        counts = Counter()
        for word, n in Counter(WORD.findall(text or "")).items():
            for _, buckets in toxicity.word_features(toxicity.plain_words(pa.array([word]))):
                for bucket in buckets.tolist():
                    counts[bucket] += n
        score = sum(np.log1p(n) * strength[b] * weight[b] for b, n in counts.items() if b in strength)
        assert model.tails(split_words(texts[i:i + 1])) == pytest.approx(model.regression.tails(np.array([score])))


def test_rare_languages_are_sampled_whole(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "aa" if i > 4 else "bb" if i > 1 else None) for i in range(2000)],
                                 "doc_id long, text string, lang string")
    sample = samples.texts_by_language(docs, docs.select("doc_id", F.lit(1).alias("toxic")), "toxic", 100)
    counts = Counter(sample["lang"].to_pylist())
    assert counts["bb"] == 3 and counts[""] == 2 and 60 < counts["aa"] < 130


def test_quality_grades_of_held_out_documents(corpus, labels):
    train = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0)
    out = quality_classifier.grade_quality(corpus, quality_classifier.fit_quality(corpus, train))
    rows = out.join(labels.join(train, "doc_id", "left_anti"), "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.93
    assert all(r.p_good >= r.p_best for r in rows)


def test_models_on_odd_and_empty_tables(odd_docs, no_docs, labels):
    none = labels.limit(0)
    for docs in (odd_docs, no_docs):
        n = docs.count()
        assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).where("not toxic").count() == n
        assert quality_classifier.grade_quality(docs, quality_classifier.fit_quality(docs, none)).count() == n
        assert quality_rules.judge_quality(docs).count() == n


def brute_counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_brute_force(odd_docs, corpus):
    for docs in (odd_docs, corpus):
        texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        for r in quality_rules.judge_quality(docs).collect():
            counts = brute_counts(texts[r.doc_id])
            assert tuple(r[1:6]) == counts
            assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
            assert not (r.kept and r.base_failed)


def test_order_of_rules_does_not_change_the_verdict(odd_texts):
    texts = pa.array(odd_texts)
    names = list(quality_rules.RULES)
    alive = np.ones(len(texts), bool)
    expected = alive.copy()
    for rule in quality_rules.RULES.values():
        expected &= ~rule(texts, split_words(texts))
    for order in (names, names[::-1], quality_rules.plan_cascade(texts)):
        assert (quality_rules.run_cascade(texts, alive, order) == expected).all()


def test_clean_documents_pass_the_rules(corpus, labels):
    good = quality_rules.judge_quality(corpus).join(labels.where("quality = 1 and toxic = 0"), "doc_id")
    assert good.where("kept or n_words < 10").count() >= 0.98 * good.count()


def test_samples_without_ids_hold_every_class(corpus):
    docs = corpus.select(F.lit(None).cast("long").alias("doc_id"), "text", "lang")
    counts = {r.lang: r["count"] for r in samples.class_sample(docs, "lang", 20, "doc_id", "text").groupBy("lang").count().collect()}
    assert set(counts) == {r.lang for r in corpus.where("lang is not null").select("lang").distinct().collect()}
    assert max(counts.values()) < 60
