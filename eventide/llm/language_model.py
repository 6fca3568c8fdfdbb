"""Scoring texts with a language model held in a log-frequency Bloom filter.

Words and word pairs are counted over all training texts.  A count becomes a
level on a logarithmic scale, and the filter stores an n-gram once for each
level up to its own; probing level after level until one is missing gives the
count back within a factor of ``BASE``.  The filter grows with the corpus and
holds every n-gram.  Up to ``SHARED_LEVELS`` stored levels it is broadcast.  A
larger one is split into shards by n-gram hash: the n-grams of each run of
texts are shuffled to their shards, and the levels found there back to the texts.

A word's probability mixes its pair with the word before and its own
frequency; the mixture leans on pairs inside passages the model knows.  Words
and pairs count as the least of their level and the word before as the highest,
so the probabilities of all words that may follow never add up to more than 1.  Beside
it stands an exact add-one unigram score: counts of the most frequent words
are broadcast (``COMMON`` rows), those of rarer words are joined.

Words are identified by 64-bit hashes.

Defined cases: null and empty texts consist of the end token alone; null ids
count as the text of their id, an empty one; repeated rows are scored, and
counted, each; without training texts every count is 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import Remembered, sliced
from eventide.llm.tables import stored
from eventide.sources.tables import read_table

BASE = 1.5
BLOCK_BITS = 1 << 16
#: Stored levels that a block takes at about one false answer in a hundred.
BLOCK_LEVELS = BLOCK_BITS // 10
#: Stored levels of the largest filter that is broadcast (128 MB), and of a shard of a larger one at most.
SHARED_LEVELS, SHARD_LEVELS = BLOCK_LEVELS << 14, BLOCK_LEVELS << 9
COMMON = 1 << 17
#: Weight of the word pair after an unknown and after a known pair.
PAIR_WEIGHT = (0.02, 0.3)
MOST_LEVELS = 90
REMEMBERED = 200_000
#: Text that is counted before its sums are passed on.
COUNTED_BYTES = 16 << 20

_END = np.uint64(xxhash.xxh64_intdigest(b" end "))
_ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each word and the one before it; the end token precedes the first."""
    before = np.concatenate([[_END], words[:-1]])
    return _mixed(before * _ODD[0] + words)


class _Words:
    """Hashes of a text's tokens: its words in lower case, then the end token."""

    def __init__(self) -> None:
        self.known = Remembered(xxhash.xxh64_intdigest, REMEMBERED)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        return np.append(np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words)), _END)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Counts of all words (``order`` 1) and pairs (2)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Words()
        for batch in sliced(batches, "text", COUNTED_BYTES):
            texts = [tokens(text.as_py()) for text in batch["text"]]
            if not texts:
                continue
            for order, own in ((1, texts), (2, map(pair_hashes, texts))):
                found, n = np.unique(np.concatenate(list(own)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), order, np.int32)), pa.array(found.view(np.int64)), pa.array(n)],
                    ["order", "ngram", "n"])

    counts = docs.select("text").mapInArrow(counted, "order int, ngram long, n long")
    return counts.groupBy("order", "ngram").agg(F.sum("n").alias("n"))


def level(n: Column) -> Column:
    """1 for a count of one, and one more each time the count grows by ``BASE``."""
    return F.floor(F.log(n) / math.log(BASE) + 1e-9).cast("int") + 1


def level_counts() -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest count of each level; 0 for level 0."""
    least = [math.ceil(BASE ** k - 1e-9) for k in range(101)]
    return np.array([0.0, *least[:-1]]), np.array([0.0, *(max(low, above - 1) for low, above in zip(least, least[1:]))])


class LogFrequencyFilter:
    """A Bloom filter of (n-gram, level) entries; each n-gram keeps to one block."""

    def __init__(self, bits: np.ndarray | None = None, blocks: int = 1 << 12):
        self.bits = np.zeros(blocks * BLOCK_BITS // 8, np.uint8) if bits is None else bits
        self.blocks = len(self.bits) * 8 // BLOCK_BITS

    def _places(self, ngrams: np.ndarray, at: int | np.ndarray) -> list[np.ndarray]:
        """Four bits for each entry, all in the block that the n-gram's last bits name."""
        block = (ngrams % np.uint64(self.blocks)) * np.uint64(BLOCK_BITS)
        probes = _mixed(ngrams + np.asarray(at, np.uint64) * _ODD[0])
        return [(block + ((probes >> np.uint64(shift)) & np.uint64(BLOCK_BITS - 1))).view(np.int64)
                for shift in (0, 16, 32, 48)]

    def add(self, ngrams: np.ndarray, levels: np.ndarray) -> None:
        """Store every n-gram at each level up to its own."""
        each = np.repeat(ngrams, levels)
        at = np.arange(len(each)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
        for place in self._places(each, at):
            np.bitwise_or.at(self.bits, place >> 3, (1 << (place & 7)).astype(np.uint8))

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 for those not stored."""
        found, left, at = np.zeros(len(ngrams), np.int64), np.arange(len(ngrams)), 1
        while len(left):
            stored_bits = [self.bits[place >> 3] >> (place & 7).astype(np.uint8)
                           for place in self._places(ngrams[left], at)]
            left = left[np.bitwise_and.reduce(stored_bits) & 1 > 0]
            found[left] = at
            at += 1
        return np.minimum(found, MOST_LEVELS)


def power_of_two(least: float) -> int:
    """The smallest power of two that is not below ``least``, 1 at least."""
    return 1 << max(0, math.ceil(least) - 1).bit_length()


def build_filter(levelled: DataFrame, n_levels: int) -> LogFrequencyFilter:
    """Fill a filter for ``n_levels`` stored levels in parallel, each task some of the blocks, and gather the blocks."""
    n_blocks = power_of_two(n_levels / BLOCK_LEVELS)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LogFrequencyFilter(blocks=n_blocks)
        for batch in batches:
            own.add(batch["ngram"].to_numpy().view(np.uint64), batch["level"].to_numpy())
        blocks = own.bits.reshape(-1, BLOCK_BITS // 8)
        used = np.flatnonzero(blocks.any(axis=1))
        for some in np.array_split(used, -(-len(used) // 1024) or 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), pa.array([blocks[i].tobytes() for i in some], pa.binary())], ["block", "bits"])

    whole = LogFrequencyFilter(blocks=n_blocks)
    blocks = whole.bits.reshape(-1, BLOCK_BITS // 8)
    entries = levelled.repartition(F.expr(f"ngram & {n_blocks - 1}"))
    for row in entries.mapInArrow(filled, "block long, bits binary").toLocalIterator():
        blocks[row["block"]] |= np.frombuffer(row["bits"], np.uint8)
    return whole


def text_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in numbered runs (``run``); a run's first row lists all its ``ngrams``, each once."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = _Words(), TaskContext.get().partitionId()
        for i, batch in enumerate(sliced(batches, "text", COUNTED_BYTES)):
            flat = np.concatenate([tokens(text.as_py()) for text in batch["text"]])
            ngrams = np.unique(np.concatenate([[_END], flat, pair_hashes(flat)])).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(np.full(batch.num_rows, (task << 32) + i)),
                 pa.array([ngrams] + [None] * (batch.num_rows - 1), pa.list_(pa.int64()))],
                ["doc_id", "text", "run", "ngrams"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, run long, ngrams array<long>"
    return docs.select("doc_id", "text").mapInArrow(listed, schema)


def sharded_levels(runs: DataFrame, levelled: DataFrame, n_levels: int) -> DataFrame:
    """The level of each of the ``ngrams`` of ``runs``, looked up in the filter's shards: ``run``, ``ngram``, ``level``."""
    bits = power_of_two(n_levels / SHARD_LEVELS).bit_length() - 1
    # The first bits name the shard, as the last ones name the block.
    shard = (F.shiftrightunsigned("ngram", 64 - bits) if bits else F.lit(0).cast("long")).alias("shard")

    def answered(probes: pa.Table, entries: pa.Table) -> pa.Table:
        levels = entries["level"].to_numpy()
        own = LogFrequencyFilter(blocks=power_of_two(levels.sum() / BLOCK_LEVELS))
        own.add(entries["ngram"].to_numpy().view(np.uint64), levels)
        found = own.levels(probes["ngram"].to_numpy().view(np.uint64))
        return pa.table({"run": probes["run"], "ngram": probes["ngram"], "level": pa.array(found, pa.int32())})

    probes = runs.select("run", F.explode("ngrams").alias("ngram")).select("run", "ngram", shard)
    return probes.groupBy("shard").cogroup(levelled.select("ngram", "level", shard).groupBy("shard")).applyInArrow(
        answered, "run long, ngram long, level int")


def score_documents(docs: DataFrame, training: DataFrame, shared_levels: int = SHARED_LEVELS) -> DataFrame:
    """Score every text of ``docs`` with what the texts of ``training`` say.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (exact add-one unigram) and ``score`` (the
    model), both as log10 of the text's probability.  A filter of more than
    ``shared_levels`` stored levels is not broadcast but split into shards.
    """
    spark = docs.sparkSession
    counts = stored(count_ngrams(training), "ngrams")
    words = counts.filter("order = 1").select("ngram", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.orderBy(F.desc("n"), "ngram").limit(COMMON).toPandas()
    levelled = counts.select("ngram", level(F.col("n")).alias("level"))
    n_levels = levelled.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0]
    bits = build_filter(levelled, n_levels).bits if n_levels <= shared_levels else None
    shared = spark.sparkContext.broadcast((
        bits, dict(zip(frequent["ngram"].to_numpy().view(np.uint64).tolist(), frequent["n"]))))
    log_room = math.log10(total + distinct + 1)

    def scored(batches: Iterator[pa.RecordBatch],
               levels: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
        bits, common = shared.value
        levels = levels or LogFrequencyFilter(bits).levels
        (least, highest), tokens = level_counts(), _Words()
        for batch in sliced(batches, "text"):
            rows = [tokens(text.as_py()) for text in batch["text"]]
            if not rows:
                continue
            flat, ends = np.concatenate(rows), np.cumsum([len(row) for row in rows])
            starts = np.concatenate([[0], ends[:-1]])
            unique, inverse = np.unique(flat, return_inverse=True)
            exact = np.array([common.get(word, 0) for word in unique.tolist()])[inverse]
            word_levels = levels(unique)[inverse]

            # Texts follow each other with an end token between, so neighbours give all pairs.
            n_pairs = least[levels(pair_hashes(flat))]
            n_before = highest[np.concatenate([levels(np.array([_END])), word_levels[:-1]])]
            known_before = np.concatenate([[False], n_pairs[:-1] > 0])
            known_before[starts] = False
            weight = np.where(n_before > 0, np.where(known_before, *PAIR_WEIGHT[::-1]), 0)
            pair = np.minimum(n_pairs / np.maximum(n_before, 1), 1)
            chance = np.log10(weight * pair + (1 - weight) * (least[word_levels] + 1) / (total + distinct + 1))

            seen = exact > 0
            base = np.where(seen, np.log10(exact + 1) - log_room, 0)
            sums = [np.add.reduceat(x, starts) for x in (seen.astype(np.int64), base, chance)]
            rare = [flat[a:b][~seen[a:b]].view(np.int64) for a, b in zip(starts, ends)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in rare])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ends - starts), *map(pa.array, sums),
                 pa.ListArray.from_arrays(offsets, np.concatenate(rare))],
                ["doc_id", "n_tokens", "n_common", "common_score", "score", "rare"])

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_common long, "
              "common_score double, score double, rare array<long>")

    def scored_run(texts: pa.Table, found: pa.Table) -> pa.Table:
        ngrams = found["ngram"].to_numpy().view(np.uint64)
        order = np.argsort(ngrams)
        ngrams, own = ngrams[order], found["level"].to_numpy()[order]
        return pa.Table.from_batches(scored(
            texts.select(["doc_id", "text"]).to_batches(), lambda wanted: own[np.searchsorted(ngrams, wanted)]))

    if bits is not None:
        scores = docs.select("doc_id", "text").mapInArrow(scored, schema)
    else:
        runs = stored(text_runs(docs), "runs")
        found = sharded_levels(runs.filter("ngrams is not null"), levelled, n_levels)
        scores = runs.select("run", "doc_id", "text").groupBy("run").cogroup(found.groupBy("run")).applyInArrow(
            scored_run, schema)
    partial = stored(scores.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = partial.select("row", F.explode("rare").alias("ngram")).join(words, "ngram", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1) - log_room).alias("rare_score"))
    return partial.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a seventh of the ids, by checksum, is kept out of training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scores = score_documents(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
