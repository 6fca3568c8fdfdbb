"""Toxicity scores from a convolutional text classifier trained in numpy.

A word is the mean of hashed embeddings of itself and its prefixes.  Filters
one to three words wide slide over the whole text, each keeps its highest
response, and a logistic layer turns these into a score.  Scores are then
calibrated by language, which is read from the text's own function words, so
that one threshold suits every language.

The model learns on the driver from a bounded sample of labelled documents
(``MAX_LABELLED``, chosen by hash of their ids).  Only their texts are read, and
they arrive as the 16-bit numbers of their words' buckets.  Each sampled
document stands for as many as its label has in all, so the threshold means the
same for a corpus of any size.  Spark scores all documents in Arrow batches, of
which a task holds one at a time.

Defined cases: null, empty and blank texts get the score of a text without
words; labels that are null or belong to no document are not used; without
any toxic or any clean label every score is 0.  Repeated rows score alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import Remembered, sliced
from eventide.llm.tables import stored
from eventide.llm.wording import COMMON_WORDS
from eventide.sources.tables import read_table

#: Labelled documents that a model may learn from, and words of each at most (a random stretch per epoch).
MAX_LABELLED, STRETCH = 8000, 600
BUCKETS, WIDTH, FILTERS, SPANS = 1 << 15, 8, 6, (1, 2, 3)
#: Lengths in bytes.
PREFIXES = (6, 8)
EPOCHS, BATCH, RATE = 4, 32, 0.02
THRESHOLD = 0.3
#: Words whose responses a worker remembers.
REMEMBERED = 200_000

_STRIP = b".,;:!?\"'()[]"


def _features(word: bytes) -> list[int]:
    """Buckets of a word and its prefixes; the list always has the same length."""
    word = word.strip(_STRIP).lower()
    return [crc32(word) % BUCKETS, *(crc32(word[:n], n) % BUCKETS for n in PREFIXES)]


def _word_rows(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, int]]:
    """The bucket numbers of each text's words, one row a word, and the text's language."""
    known = Remembered(lambda word: (_features(word), _memberships(word)), REMEMBERED)
    for text in texts:
        words = [known[word] for word in (text or b"").split()]
        yield (np.array([own for own, _ in words], np.uint16).reshape(-1, 1 + len(PREFIXES)),
               _language(np.array([bits for _, bits in words], np.int64)))


def _memberships(word: bytes) -> int:
    """The languages that list a function word, one bit each."""
    return sum(1 << i for i, listed in enumerate(_LISTED) if word in listed)


def _language(memberships: np.ndarray) -> int:
    """Index of the language whose function words are most frequent in a text."""
    counts = np.bincount(memberships, minlength=1 << len(_LISTED))
    return int((_HAS @ counts).argmax())


_LISTED = [{word.encode() for word in listed} for listed in COMMON_WORDS.values()]
_HAS = np.array([[(bits >> i) & 1 for bits in range(1 << len(_LISTED))] for i in range(len(_LISTED))])


@dataclass
class ToxicityModel:
    """Weights of the classifier; ``scale`` and ``shift`` calibrate each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    constant: float
    scale: np.ndarray
    shift: np.ndarray

    def responses(self, features: np.ndarray) -> np.ndarray:
        """What each word adds to every filter at each of the filter's places."""
        vectors = self.embeddings[features].mean(axis=1)
        return np.concatenate([vectors @ part for bank in self.filters for part in bank], axis=1)

    def logit(self, responses: np.ndarray) -> float:
        """The uncalibrated score of a text from its words' responses."""
        best, column = np.zeros_like(self.biases), 0
        for k, span in enumerate(SPANS):
            n = len(responses) - span + 1
            if n > 0:
                best[k * FILTERS:(k + 1) * FILTERS] = sum(
                    responses[j:j + n, column + j * FILTERS:column + (j + 1) * FILTERS] for j in range(span)).max(axis=0)
            column += span * FILTERS
        enough = np.repeat([len(responses) >= span for span in SPANS], FILTERS)
        return float(np.where(enough, np.maximum(best + self.biases, 0), 0) @ self.output + self.constant)

    def score(self, logit: float, language: int) -> float:
        z = self.scale[language] * logit + self.shift[language]
        return 1 / (1 + math.exp(-min(max(z, -30.0), 30.0)))


def _pooled(responses: np.ndarray, biases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest response of every filter, not below 0, and where it begins (-1: nowhere)."""
    best, place = np.zeros(len(SPANS) * FILTERS, np.float32), np.full(len(SPANS) * FILTERS, -1)
    column = 0
    for k, span in enumerate(SPANS):
        n = len(responses) - span + 1
        if n > 0:
            total = sum(responses[j:j + n, column + j * FILTERS:column + (j + 1) * FILTERS] for j in range(span))
            at = total.argmax(axis=0)
            value = total[at, np.arange(FILTERS)] + biases[k * FILTERS:(k + 1) * FILTERS]
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            best[own], place[own] = np.maximum(value, 0), np.where(value > 0, at, -1)
        column += span * FILTERS
    return best, place


def train(rows: list[np.ndarray], languages: list[int], labels: list[int], weights: list[float],
          seed: int = 7) -> ToxicityModel | None:
    """Fit the classifier to texts given as ``_word_rows``; None without examples of both kinds.

    A text counts ``weights`` times where the threshold is set.
    """
    if len(set(labels)) < 2:
        return None
    rng = np.random.default_rng(seed)
    target, weight, spoken = np.array(labels, np.float32), np.array(weights), np.array(languages)
    held = np.arange(len(target)) % 5 == 0  # for calibration
    if len(set(target[held])) < 2 or len(set(target[~held])) < 2:
        held[:] = True
    learn = np.flatnonzero(~held) if not held.all() else np.arange(len(target))

    model = ToxicityModel(
        _first_embeddings(rows, target, learn, rng),
        [rng.normal(0, 0.1, (span, WIDTH, FILTERS)).astype(np.float32) for span in SPANS],
        np.zeros(len(SPANS) * FILTERS, np.float32), np.full(len(SPANS) * FILTERS, 0.3, np.float32), -1.0,
        np.ones(len(COMMON_WORDS)), np.zeros(len(COMMON_WORDS)))
    for bank in model.filters:
        bank[:, 0] = 1 / len(bank)
    _fit(model, rows, target, learn, rng)
    logits = np.array([model.logit(model.responses(rows[i])) for i in np.flatnonzero(held)])
    _calibrate(model, logits, target[held], weight[held], spoken[held])
    return model


def _first_embeddings(rows: list[np.ndarray], target: np.ndarray, learn: np.ndarray,
                      rng: np.random.Generator) -> np.ndarray:
    """Small random vectors whose first value says how much more often toxic texts use the bucket."""
    total = np.array([[(target[learn] == kind).sum() + 1.0] for kind in (0, 1)])
    found = 4 * total / total.sum() + np.zeros(BUCKETS)  # a bucket that no text uses says nothing
    for i in learn:
        found[int(target[i]), np.unique(rows[i])] += 1
    clean, toxic = found / total
    vectors = rng.normal(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32)
    vectors[:, 0] = np.log(toxic / clean)
    return vectors


def _fit(model: ToxicityModel, rows: list[np.ndarray], target: np.ndarray, learn: np.ndarray,
         rng: np.random.Generator) -> None:
    """Adagrad over small batches; only the words behind each highest response get a gradient."""
    weight = np.where(target > 0, 0.5 / max(target.mean(), 1e-3), 0.5 / max(1 - target.mean(), 1e-3))
    squares = [np.full_like(x, 1e-3) for x in (model.embeddings, *model.filters, model.biases, model.output)]
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(learn), max(1, len(learn) // BATCH)):
            steps = [np.zeros_like(x) for x in (*model.filters, model.biases, model.output)]
            touched: list[tuple[np.ndarray, np.ndarray]] = []
            for i in batch:
                own = rows[i]
                if len(own) > STRETCH and target[i] == 0:
                    begin = rng.integers(len(own) - STRETCH + 1)
                    own = own[begin:begin + STRETCH]
                best, place = _pooled(model.responses(own) if len(own) else np.zeros((0, 1)), model.biases)
                logit = np.clip(best @ model.output + model.constant, -30, 30)
                error = weight[i] * (1 / (1 + np.exp(-logit)) - target[i]) / len(batch)
                steps[-1] += error * best
                model.constant -= RATE * error
                for f in np.flatnonzero(place >= 0):
                    k, column = divmod(f, FILTERS)
                    pull = error * model.output[f]
                    steps[-2][f] += pull
                    for j in range(SPANS[k]):
                        buckets = own[place[f] + j]
                        steps[k][j, :, column] += pull * model.embeddings[buckets].mean(axis=0)
                        touched.append((buckets, pull * model.filters[k][j, :, column] / len(buckets)))
            for x, step, square in zip((*model.filters, model.biases, model.output), steps, squares[1:]):
                square += step * step
                x -= RATE * step / np.sqrt(square)
            if touched:
                changed = np.concatenate([buckets for buckets, _ in touched])
                each = np.concatenate([np.repeat(step[None], len(buckets), 0) for buckets, step in touched])
                unique, inverse = np.unique(changed, return_inverse=True)
                step = np.zeros((len(unique), WIDTH), np.float32)
                np.add.at(step, inverse, each)
                squares[0][unique] += step * step
                model.embeddings[unique] -= RATE * 5 * step / np.sqrt(squares[0][unique])


def _calibrate(model: ToxicityModel, logits: np.ndarray, target: np.ndarray, weight: np.ndarray,
               languages: np.ndarray) -> None:
    """Shift each language so that its best cut between the classes lies at ``THRESHOLD``."""
    middle = math.log(THRESHOLD / (1 - THRESHOLD))
    common = _best_cut(logits, target, weight)
    for language in range(len(COMMON_WORDS)):
        own = languages == language
        enough = min(target[own].sum(), (1 - target[own]).sum()) >= 10
        model.shift[language] = middle - (
            _best_cut(logits[own], target[own], weight[own]) if enough else common)


def _best_cut(logits: np.ndarray, target: np.ndarray, weight: np.ndarray) -> float:
    """The cut with the highest F1 among the documents that the sample stands for, halfway to the next lower logit."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum((target * weight)[order])
    f1 = 2 * hits / (np.cumsum(weight[order]) + max(hits[-1], 1))
    best = int(f1.argmax())
    lower = logits[order[best + 1]] if best + 1 < len(order) else logits[order[best]] - 1
    return float((logits[order[best]] + lower) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from at most ``MAX_LABELLED`` labelled documents, as many toxic ones as there are up to half."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = list(_word_rows(text.as_py() for text in batch["text"].cast(pa.binary())))
            yield pa.RecordBatch.from_arrays(
                [batch["drawn"], batch["toxic"], pa.array([rows.tobytes() for rows, _ in found], pa.binary()),
                 pa.array([language for _, language in found], pa.int32())], ["drawn", "toxic", "rows", "language"])

    # The sample is drawn from ids alone; no text is shuffled for it.
    known = stored(docs.select("doc_id").join(
        labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id"),
        "labelled").withColumn("drawn", F.xxhash64("doc_id"))
    total = dict(known.groupBy("toxic").count().collect())
    drawn = stored(known.filter("toxic = 0").orderBy("drawn", "doc_id").limit(MAX_LABELLED // 2).unionByName(
        known.filter("toxic = 1").orderBy("drawn", "doc_id").limit(MAX_LABELLED // 2)), "drawn").distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("drawn", "toxic", "text").mapInArrow(
        read, "drawn long, toxic int, rows binary, language int").collect()
    sample.sort(key=lambda row: (row["drawn"], row["toxic"], row["rows"]))
    labelled = [row["toxic"] for row in sample]
    weight = {toxic: total[toxic] / labelled.count(toxic) for toxic in set(labelled)}
    return train([np.frombuffer(row["rows"], np.uint16).reshape(-1, 1 + len(PREFIXES)) for row in sample],
                 [row["language"] for row in sample], labelled, [weight[toxic] for toxic in labelled])


class _Scorer:
    """Scores texts one after the other, remembering the responses of recent words."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.seen: dict[bytes, int] = {}
        self.table = np.zeros((1024, FILTERS * sum(SPANS)), np.float32)
        self.memberships = np.zeros(1024, np.int64)

    def __call__(self, text: str | None) -> float:
        words = (text or "").encode().split()
        new = [word for word in dict.fromkeys(words) if word not in self.seen]
        if len(self.seen) + len(new) > REMEMBERED:
            self.forget()
            new = list(dict.fromkeys(words))
        if new:
            first = len(self.seen)
            self.seen.update(zip(new, range(first, first + len(new))))
            if len(self.seen) > len(self.table):
                spare = 2 * len(self.seen) - len(self.table)
                self.table = np.pad(self.table, ((0, spare), (0, 0)))
                self.memberships = np.pad(self.memberships, (0, spare))
            self.memberships[first:first + len(new)] = [_memberships(word) for word in new]
            self.table[first:first + len(new)] = self.model.responses(np.array([_features(word) for word in new]))
        rows = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        return self.model.score(self.model.logit(self.table[rows]), _language(self.memberships[rows]))


def toxicity_score(spark: SparkSession, model: ToxicityModel | None):
    """A function of a text column that gives its toxicity from 0 to 1."""
    if model is None:
        return lambda text: F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)  # BUCKETS x WIDTH floats, 1 MB

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(shared.value)
        for texts in batches:
            yield pa.array([scorer(text.as_py()) for text in texts], pa.float64())

    return score


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``THRESHOLD``, with all their columns."""
    score = toxicity_score(docs.sparkSession, fit_toxicity(docs, labels))
    return docs.filter(score(F.col("text")) < THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids, by checksum, never teaches the model."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").filter(~held_out)
    score = toxicity_score(spark, fit_toxicity(docs, labels))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
