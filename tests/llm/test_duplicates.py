"""Duplicate finders against brute force over small corpora."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import functions as F

from aerolake.llm import substring_dedup
from aerolake.llm.components import connected_components
from aerolake.llm.exact_dedup import group_duplicates
from aerolake.llm.simhash_dedup import near_duplicates, near_pairs
from aerolake.llm.substring_dedup import measure_repeats, remove_repeats
from aerolake.llm.workspace import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def expected_groups(docs):
    norm = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in docs]
    groups = defaultdict(list)
    for i, t in norm:
        groups[t].append(i)
    return {(i, min(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm}


def test_exact_groups_match_brute_force(odd_docs, corpus):
    for docs in (odd_docs, corpus):
        pairs = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        out = group_duplicates(docs).collect()
        assert len(out) == len(pairs)
        assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out} == expected_groups(pairs)
        kept = [r for r in out if r.kept]
        assert all(r.doc_id == r.keep_id for r in kept)
        assert len(kept) == len({r.text_sha256 for r in out})


def test_exact_groups_cross_partition_borders(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("same text"))
                                    .otherwise(F.concat(F.lit("t "), F.col("id") % 50)).alias("text"))
    out = group_duplicates(docs.repartition(7)).groupBy("keep_id", "group_size").agg(
        F.count("*"), F.sum(F.col("kept").cast("int"))).collect()
    assert all(size == n and kept == 1 for _, size, n, kept in out)
    assert max(r.group_size for r in out) == 1334


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_near_duplicates_match_brute_force(odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = components(prints, links)
    out = near_duplicates(odd_docs).collect()
    assert len(out) == odd_docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in out} == {
        (i, f"{prints[i]:016x}", groups[i]) for i in prints}


def test_cells_are_shuffled_once_and_never_broadcast(spark):
    """The cells are 70 times as many as the points that Spark judges them by."""
    points = spark.range(1000).select("id", F.xxhash64("id").alias("fingerprint"))
    pairs = near_pairs(points, 4)
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert "ReusedExchange" in plan


def test_rows_without_ids_link_others(spark):
    """The middle text is near both outer ones, which are too far apart to link by themselves."""
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[:i] + ["other"] * i + words[2 * i:]) for i in range(0, 9)]
    prints = [brute_fingerprint(t) for t in chain]
    distance = lambda a, b: (prints[a] ^ prints[b]).bit_count()
    a, b, c = next((a, b, c) for a in range(9) for b in range(9) for c in range(9)
                   if distance(a, c) > 4 >= max(distance(a, b), distance(b, c)))
    docs = spark.createDataFrame([(5, chain[a]), (None, chain[b]), (3, chain[c]), (None, "alone")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {
        (5, 3), (None, 3), (3, 3), (None, None)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    with Workspace(spark) as work:
        found = {r.node: r.component for r in connected_components(
            work, spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for link in links for x in link}
    expected = components(nodes, links)
    assert all(found.get(i, i) == expected[i] for i in nodes)


def brute_repeats(docs, window=35):
    words = [(i, WORD.findall(t or "")) for i, t in docs]
    seen = Counter(tuple(w[s:s + window]) for _, w in words for s in range(len(w) - window + 1))
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - window + 1):
            if seen[tuple(w[s:s + window])] > 1:
                gone.update(range(s, s + window))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_repeated_passages_match_brute_force(odd_docs, corpus):
    for docs in (odd_docs, corpus):
        pairs = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        assert _rows(measure_repeats(docs)) == brute_repeats(pairs)


def test_removal_keeps_columns_and_untouched_texts(odd_docs):
    out = remove_repeats(odd_docs)
    assert out.columns == odd_docs.columns
    before = {r.doc_id: r for r in odd_docs.collect()}
    lost = {r.doc_id: r.n_removed for r in measure_repeats(odd_docs).collect()}
    for row in out.collect():
        old = before[row.doc_id]
        assert row.source == old.source and row["rank"] == old["rank"]
        if not lost[row.doc_id]:
            assert row.text == old.text


def test_empty_tables(no_docs):
    for operator in (group_duplicates, near_duplicates, measure_repeats, remove_repeats):
        assert operator(no_docs).count() == 0


def test_merged_sketches_count_every_repeat():
    rng = np.random.default_rng(4)
    parts = [rng.integers(0, 3 * substring_dedup.BLOCK, 4000) for _ in range(5)]
    parts[1][:50], parts[3][:9] = parts[0][:50], parts[3][9]
    sketches = pa.Table.from_batches([substring_dedup._raised_counters(p.copy()) for p in parts])
    found = [cell for block in range(3) for cell in substring_dedup._merge_block(
        sketches.filter(pc.equal(sketches["block"], block)))["cell"].to_pylist()]
    counts = Counter(np.concatenate(parts).tolist())
    assert found == sorted(cell for cell, n in counts.items() if n > 1) and len(found) > 50
