"""Phrases whose words keep company, counted in a suffix tree cut into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.words import map_batches, mix, text_slices
from aerolake.llm.workspace import Workspace

LONGEST = 4
NO_LANGUAGE = "und"
SLICE_BYTES = 8 << 20
PAIRS_HELD = 8 << 20
# Word positions whose subtrees one task builds at a time, and the most prefixes that are cut finer for it.
POSITIONS_PER_GROUP = 2_000_000
MOST_SPLIT = 1_000_000
# Bits that tell frequent words, or pairs of them, from most others; tasks get all of them, 8 MB.
FILTER_BITS = 1 << 26
BLOCK_BITS = 1 << 15

BREAKS = ".,;:!?\n\x0b\x0c\r"
_KINDS = np.zeros(256, np.uint8)
_KINDS[[ord(" "), ord("\t")]] = 1
_KINDS[[ord(c) for c in BREAKS]] = 2


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of ``texts`` in lower case (A-Z only), as codes of a vocabulary.

    The second array numbers the piece of text each word stands in; pieces end
    with a text and at marks and line ends. The vocabulary has other entries too.
    """
    texts = pc.ascii_lower(pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())]))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.large_string())
    kinds = _KINDS[np.frombuffer(texts.buffers()[2], np.uint8)[:offsets[-1]]]
    kinds[:offsets[0]] = 1
    first = np.zeros(len(kinds) + 1, bool)
    first[offsets] = True
    inside = np.concatenate([[False], kinds == 0, [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    if not len(starts):
        return starts, starts, pa.array([], pa.large_string())
    # Words and the gaps between them, of which every second one is dropped.
    edges = np.column_stack([starts, ends]).ravel()
    runs = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), texts.buffers()[2]])
    coded = runs.dictionary_encode()
    piece = np.cumsum(kinds == 2)[starts] + np.searchsorted(offsets, starts, "right")
    return np.asarray(coded.indices, np.int64)[::2], piece, coded.dictionary


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in text_slices(batches, limit=SLICE_BYTES):
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            yield lang, batch.column("text").filter(pc.equal(langs, lang))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word) and ``n``, its occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            codes, _, vocabulary = split_pieces(texts)
            totals = np.bincount(codes, minlength=len(vocabulary))
            seen = np.flatnonzero(totals)
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(seen)), "n": totals[seen],
                                              "phrase": vocabulary.take(pa.array(seen)).cast(pa.string())})

    parts = map_batches(docs, count, "lang string, n long, phrase string")
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def bit_filter(keys: DataFrame, key: Column) -> np.ndarray:
    """A table of bits, of a set size, in which those of all ``keys`` are set."""
    bits = keys.select((F.pmod(key, F.lit(FILTER_BITS)) + 1).alias("bit"))
    blocks = (bits.groupBy(F.bitmap_bucket_number("bit").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    table = np.zeros((FILTER_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for block, packed in blocks.collect():
        table[block - 1] = np.frombuffer(packed, np.uint8)
    return table.ravel()


def _among(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64(FILTER_BITS - 1)
    return table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def _linked(codes: np.ndarray, piece: np.ndarray, vocabulary: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word but the last, whether it and the next form a phrase of words in ``words``, and the pair's hash."""
    keys = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in vocabulary.cast(pa.large_binary()).to_pylist()),
                       np.uint64, len(vocabulary))
    frequent, keys = _among(keys, words)[codes], keys[codes]
    return (piece[1:] == piece[:-1]) & frequent[1:] & frequent[:-1], mix(mix(keys[:-1]) + keys[1:])


def frequent_pairs(docs: DataFrame, words: np.ndarray, least: int) -> DataFrame:
    """``pair``: 32-bit hashes of two words that stand together ``least`` times, over all languages.

    Pairs that share a hash are counted together, so none is missed.
    """
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint32)]
        for batch in text_slices(batches, limit=SLICE_BYTES):
            linked, pairs = _linked(*split_pieces(batch.column("text")), sent.value)
            held.append(pairs[linked].astype(np.uint32))
            if sum(map(len, held)) >= PAIRS_HELD:
                yield counted(held)
                held = held[:1]
        yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"pair": pairs.view(np.int32), "n": n.astype(np.int32)})

    return (map_batches(docs.select("text"), count, "pair int, n int").groupBy("pair").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("pair"))


def suffixes(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, longest: int) -> DataFrame:
    """What follows each word position, up to ``longest`` words, with how often it does.

    A suffix ends with its piece, and before a word or a pair of words that
    its table of bits lacks, as no frequent phrase goes on there. Such of a
    single word are left out. Returns ``lang``, ``phrase``, ``words`` (how
    many) and ``n``, a row for every different suffix of a slice of text.
    """
    sent = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            codes, piece, vocabulary = split_pieces(texts)
            linked, keys = _linked(codes, piece, vocabulary, sent.value[0])
            linked[linked] = _among(keys[linked], sent.value[1])
            starts = np.flatnonzero(linked)
            linked = np.concatenate([linked, np.zeros(longest, bool)])
            columns = np.zeros((longest, len(starts)), np.int64)
            goes_on = np.ones(len(starts), bool)
            for i in range(longest):
                columns[i, goes_on] = codes[starts[goes_on] + i] + 1
                goes_on &= linked[starts + i]
            # Number the different suffixes word by word, so that keys stay below 64 bits.
            key = columns[0]
            for column in columns[1:]:
                key = np.unique(key * (len(vocabulary) + 1) + column, return_inverse=True)[1]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            chosen = columns[:, first]
            names = [vocabulary.take(pa.array(c - 1, mask=c == 0)).cast(pa.string()) for c in chosen]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(lang, len(n)), "words": (chosen > 0).sum(0).astype(np.int32), "n": n,
                "phrase": pc.binary_join_element_wise(*names, " ", null_handling="skip")})

    return map_batches(docs, count, "lang string, words int, n long, phrase string")


def _start(words: int | Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.lit(words) if isinstance(words, int) else words)


def _split_prefixes(work: Workspace, found: DataFrame, words: DataFrame, budget: int, longest: int) -> list[DataFrame]:
    """Prefixes that more than ``budget`` suffixes share: such of one word, of two, and so on."""
    over = work.table(words.where(F.col("n") > budget))
    split = []
    while not over.isEmpty() and len(split) < longest - 1:
        split.append(over)
        depth = len(split)
        inner = found.where(F.col("words") > depth).select("lang", "n", _start(depth).alias("above"), _start(depth + 1).alias("phrase"))
        above = over.select("lang", F.col("phrase").alias("above"))
        over = work.table(inner.join(F.broadcast(above), ["lang", "above"], "left_semi")
                          .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") > budget))
    return split


def _grow_subtrees(least: int, longest: int):
    """A function that builds the subtrees of one group and returns their frequent nodes."""

    def grow(group: pa.Table) -> pa.Table:
        parts = pc.split_pattern(group["phrase"].combine_chunks(), " ")
        coded = parts.flatten().dictionary_encode()
        words = np.zeros((group.num_rows, longest), np.int64)
        lengths = np.asarray(parts.value_lengths(), np.int64)
        words[np.arange(longest) < lengths[:, None]] = np.asarray(coded.indices, np.int64) + 1
        totals, depth = np.asarray(group["n"], np.int64), np.asarray(group["depth"], np.int64)
        node = np.asarray(group["lang"].combine_chunks().dictionary_encode().indices, np.int64)
        leaf = np.arange(group.num_rows)
        rows, sizes, counts = [], [], []
        for level in range(1, longest + 1):
            leaf = leaf[words[leaf, level - 1] > 0]
            key = node[leaf] * (len(coded.dictionary) + 1) + words[leaf, level - 1]
            _, first, child = np.unique(key, return_index=True, return_inverse=True)
            node[leaf] = child
            total = np.zeros(len(first), np.int64)
            np.add.at(total, child, totals[leaf])
            # Nodes above a group's prefixes have leaves in other groups too.
            whole = (total >= least) & (level >= np.maximum(depth[leaf[first]], 2))
            rows.append(leaf[first][whole])
            sizes.append(np.full(whole.sum(), level, np.int32))
            counts.append(total[whole])
        taken = group.take(pa.array(np.concatenate(rows)))
        return pa.table({"lang": taken["lang"], "phrase": taken["phrase"], "words": np.concatenate(sizes),
                         "n": np.concatenate(counts)})

    return grow


def count_phrases(work: Workspace, docs: DataFrame, words: DataFrame, least: int, longest: int, budget: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases that occur ``least`` times.

    Suffixes are dealt into groups by their first word, or by more of their
    words where over ``budget`` suffixes begin alike, so that each group's
    subtrees fit in a task's memory. Every group is built by itself.
    """
    frequent = words.where(F.col("n") >= least)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    budget = max(budget, total // MOST_SPLIT)
    known = bit_filter(frequent, F.xxhash64("phrase"))
    pairs = bit_filter(frequent_pairs(docs, known, least), F.col("pair"))
    found = work.table(suffixes(docs, known, pairs, longest))
    split = _split_prefixes(work, found, words, budget, longest)
    dealt = found.withColumn("depth", F.lit(1))
    for depth, table in enumerate(split, 1):
        over = table.select("lang", F.col("phrase").alias("above"), F.lit(1).alias("_over"))
        dealt = (dealt.withColumn("above", _start(depth)).join(F.broadcast(over), ["lang", "above"], "left")
                 .withColumn("depth", F.col("depth") + F.coalesce("_over", F.lit(0))).drop("_over", "above"))
    groups = 1 + 2 * total // budget
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("lang", _start(F.col("depth"))), F.lit(groups))).drop("words")
    nodes = (dealt.groupBy("group").applyInArrow(_grow_subtrees(least, longest), "lang string, phrase string, words int, n long")
             .select("lang", _start(F.col("words")).alias("phrase"), "words", "n"))
    for depth, table in enumerate(split[1:], 2):
        nodes = nodes.unionByName(table.where(F.col("n") >= least).select("lang", "phrase", F.lit(depth).alias("words"), "n"))
    return nodes.unionByName(frequent.select("lang", "phrase", F.lit(1).alias("words"), "n"))


def _part(first: Column | int, words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words and more with ``l``, ``r`` and ``score`` of their lowest-scoring cut."""
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), cut)
    sides = cuts.select("lang", F.col("phrase").alias("whole"), "a", "cut", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), _part(1, F.col("cut")).alias("phrase")),
        F.struct(F.lit(False).alias("left"), _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("phrase"))))
        .alias("side")).select("lang", "whole", "a", "cut", "side.*")
    scored = (sides.join(phrases.select("lang", "phrase", "n"), ["lang", "phrase"])
              .groupBy("lang", "whole", "a", "cut")
              .agg(F.sum(F.when(F.col("left"), F.col("n"))).alias("l"), F.sum(F.when(~F.col("left"), F.col("n"))).alias("r"))
              .withColumn("score", F.expr("(2000000 * cast(a AS decimal(20, 0))) div (l + r)")))
    return (scored.groupBy("lang", F.col("whole").alias("phrase"), "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))


def _absorbed(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``most``: the count of the commonest longer phrase that holds the phrase."""
    size = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    parts = phrases.where("words > 2").select("lang", "phrase", "words", "n", size)
    first = F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first")
    parts = parts.select("lang", "phrase", "n", "size", first)
    return parts.groupBy("lang", _part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("n").alias("most"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, longest: int = LONGEST,
                 budget: int = POSITIONS_PER_GROUP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``text``, ``lang``) that belong together most.

    Texts, in lower case (A-Z only), are cut at ``.,;:!?`` and line ends; a
    phrase is two to ``longest`` words that stand together ``least`` times.
    Its score is ``2000000 * a / (l + r)``, rounded down, of its own count and
    those of its two parts, for the cut where it is lowest. A phrase is left
    out if a longer one holds it and occurs at least 0.8 times as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``, ties ranked by ``a`` and then the
    phrase's bytes. Null texts are empty; rows without a language form one of
    their own, ``und``. Repeated rows count each time. An empty table, or one
    without a frequent phrase, gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    with Workspace(docs.sparkSession) as work:
        words = work.table(count_words(texts))
        phrases = work.table(count_phrases(work, texts, words, least, longest, budget))
        kept = (_weakest_cuts(phrases).join(_absorbed(phrases), ["lang", "phrase"], "left")
                .where(F.col("most").isNull() | (100 * F.col("most") < 80 * F.col("a"))).drop("most"))
        order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
        # A first ranking by shares of each language leaves little to its last one.
        shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
        best = kept.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
        sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
        return work.result(ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
