"""Tokens, packing and sharding against the tokenizers library and plain counts."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm.bpe import round_trip
from aerolake.llm.packing import pack_documents, pack_lengths
from aerolake.llm.sharding import shard_documents


@pytest.fixture(scope="module")
def tokenizer(vocabulary_file):
    return Tokenizer.from_file(vocabulary_file)


def test_codec_equals_the_library(odd_docs, corpus, tokenizer, vocabulary_file):
    for docs in (odd_docs, corpus):
        out = {r.doc_id: r for r in round_trip(docs, vocabulary_file).collect()}
        for row in docs.select("doc_id", "text").collect():
            ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
            decoded = tokenizer.decode(ids, skip_special_tokens=False)
            found = out[row.doc_id]
            assert found.n_tokens == len(ids)
            assert found.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
            assert found.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_packing_places_every_piece_once(odd_docs, tokenizer, vocabulary_file):
    rows = pack_documents(odd_docs.distinct(), vocabulary_file).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in odd_docs.distinct().collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[row.doc_id], key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 2048))
        for r in own:
            part = ids[r.start:r.start + 2048]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.mark.parametrize("spread", [(600, 1400), (1, 2048), (1, 200), (1025, 1100)])
def test_plans_are_whole_and_close_to_the_bound(spread):
    lengths, n = np.unique(np.random.default_rng(1).integers(*spread, 20_000), return_counts=True)
    counts = dict(zip(lengths.tolist(), n.tolist()))
    ranks, load = defaultdict(list), defaultdict(int)
    for length, first, last, each, offset, sequence in pack_lengths(counts):
        ranks[length].append((first, last))
        for r in range(last - first):
            load[sequence + r // each] += length
    for length, count in counts.items():
        assert sorted(x for first, last in ranks[length] for x in range(first, last)) == list(range(count))
    assert max(load.values()) <= 2048
    bound = max(sum(k * v for k, v in counts.items()) / 2048, sum(v for k, v in counts.items() if k > 1024))
    assert len(load) <= 1.01 * bound + 1


def check_shards(docs, shards=8):
    out = shard_documents(docs, shards).collect()
    assert len(out) == docs.count()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}
    slots, load = defaultdict(list), defaultdict(int)
    for r in out:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return load, max((r.size for r in out), default=0)


def test_shards_have_near_equal_bytes(odd_docs, corpus, no_docs, spark):
    for docs in (odd_docs, corpus):
        load, largest = check_shards(docs)
        assert max(load.values()) - min(load[i] for i in range(8)) <= 2 * largest
    check_shards(no_docs)


def test_a_group_of_equal_texts_is_cut_only_when_too_large(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("hot"))
                                      .otherwise(F.concat(F.lit("w"), F.col("id") % 2000)).alias("text"))
    load, _ = check_shards(docs)
    assert max(load.values()) <= 1.03 * min(load.values())
    spread = shard_documents(docs).join(docs, "doc_id").groupBy("text").agg(F.countDistinct("shard").alias("n"))
    assert spread.where("text != 'hot' and n > 1").count() <= 7
