"""Which sources of a language use words unlike the others, and which words set a source apart.

Word frequencies come from a single pass over the texts.  A task indexes its
rows in memory; when ``BLOCK_POSTINGS`` postings are held, it hands them on as
a run sorted by term and starts anew.  Runs are shuffled by hash of language
and term, where Spark's external sort merges them, so a task never holds more
than a block, and frequent words are summed before they travel.

The divergence between two sources sums one value per kept term, also for terms
that neither or only one of them uses.  Those follow from a source's counts
alone, so each source's counts are summed up once, and only terms that both
sources use need a correction of their own, made while the sorted frequencies
stream by.

Defined cases: a null text, language or source counts as an empty one; a source
without any term still takes part; repeated rows count each time; a language in
which no term is kept has pairs of value 0 and no terms; an empty table gives
no rows.  Texts are indexed whole, whatever their length, and columns besides
``text``, ``lang`` and ``source`` are never read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import sliced
from eventide.llm.tables import stored
from eventide.sources.tables import read_table

#: Documents of a language that must use a term, and terms reported per source.
MIN_DOCUMENTS, TOP_TERMS = 3, 200
#: Frequencies are shares of this number.
SCALE = 1_000_000_000
#: Postings that a task holds before it hands on a run, and rows in a batch of a run.
BLOCK_POSTINGS, RUN_ROWS = 300_000, 20_000

#: Letters in lower case and all bytes outside ASCII stay; everything else parts terms.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def term_runs(docs: DataFrame) -> DataFrame:
    """Sorted runs of ``lang``, ``term``, ``source``, occurrences ``n`` and documents ``docs``.

    Every source seen also has a row without a term.
    """
    def run(counts: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
        postings = sorted((lang, term, source) for (lang, source), own in counts.items() for term in own)
        for begin in range(0, len(postings), RUN_ROWS):
            part = postings[begin:begin + RUN_ROWS]
            langs, terms, sources = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(sources),
                 pa.array([counts[lang, source][term] for lang, term, source in part], pa.int64()),
                 pa.array([docs[lang, source][term] for lang, term, source in part], pa.int64())],
                ["lang", "term", "source", "n", "docs"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang for lang, _ in counts], pa.string()), pa.nulls(len(counts), pa.string()),
             pa.array([source for _, source in counts], pa.string()), pa.array([0] * len(counts), pa.int64()),
             pa.array([0] * len(counts), pa.int64())], ["lang", "term", "source", "n", "docs"])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in sliced(batches, "text"):
            texts = batch["text"].cast(pa.binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                terms = text.as_py().translate(_TERM_BYTES).split()
                own = counts[lang, source]
                held -= len(own)
                own.update(terms)
                held += len(own)
                docs[lang, source].update(set(terms))
            if held >= BLOCK_POSTINGS:
                yield from run(counts, docs)
                counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
        if counts:
            yield from run(counts, docs)

    filled = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                           for name in ("lang", "source", "text")])
    return filled.mapInArrow(indexed, "lang string, term string, source string, n long, docs long")


def term_frequencies(docs: DataFrame) -> DataFrame:
    """The kept terms of each language: ``n`` in each source, ``lang_n`` in all, ``first`` on one row a term.

    Each source also keeps its row without a term.
    """
    merged = term_runs(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    known = merged.select(
        "lang", "term", "source", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"),
        (F.row_number().over(term.orderBy("source")) == 1).alias("first"))
    return known.filter(F.col("term").isNull() | (F.col("docs") >= MIN_DOCUMENTS)).drop("docs")


def _share(n: Column, size: Column, terms: Column) -> Column:
    """1 + the smoothed share of ``n`` in ``SCALE``, rounded down; decimals, as the product may outgrow a long."""
    scaled = (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(terms > 0, F.call_function("div", scaled, size + terms) + 1)


def _gap(p: Column, q: Column) -> Column:
    """The squared distance of two shares relative to the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_term_corrections(used: DataFrame) -> DataFrame:
    """Per pair of sources, what the terms that both use add to the sums made from each source alone."""
    def corrected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
            return (p - q) * (p - q) // q

        def flushed() -> pa.RecordBatch:
            keys = list(sums)
            return pa.RecordBatch.from_arrays(
                [*(pa.array([key[i] for key in keys], pa.string()) for i in range(3)),
                 pa.array([sums[key] for key in keys], pa.int64())], ["lang", "source", "item", "value"])

        sums, rest = defaultdict(int), []
        for batch in batches:
            rows = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches()[0]
            terms = rows["key"].to_numpy()
            starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]])
            rest = [rows.slice(starts[-1])]  # the next batch may go on with its last term
            add_up(rows.slice(0, starts[-1]), starts, gap, sums)
            if len(sums) > BLOCK_POSTINGS:
                yield flushed()
                sums.clear()
        if rest:
            terms = rest[0]["key"].to_numpy()
            add_up(rest[0], np.r_[np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]), len(terms)], gap, sums)
        if sums:
            yield flushed()

    def add_up(rows: pa.RecordBatch, starts: np.ndarray, gap, sums: dict) -> None:
        """Add the corrections of whole terms; ``starts`` ends with the number of rows."""
        if not rows.num_rows:
            return
        langs, sources = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
        lang, source = langs.indices.to_numpy().astype(np.int64), sources.indices.to_numpy().astype(np.int64)
        p, idle = rows["p"].to_numpy(), rows["idle"].to_numpy()
        size = np.diff(starts)
        begin, size = np.repeat(starts[:-1], size), np.repeat(size, size)
        one = np.repeat(np.arange(len(p)), size)
        other = np.arange(len(one)) - np.repeat(np.cumsum(size) - size, size) + begin[one]
        one, other = one[one != other], other[one != other]
        more = gap(p[one], p[other]) - gap(p[one], idle[other]) - gap(idle[one], p[other]) + gap(idle[one], idle[other])
        names = sources.dictionary.to_pylist()
        pair = (lang[one] * len(names) + source[one]) * len(names) + source[other]
        order = np.argsort(pair, kind="stable")
        unique, first = np.unique(pair[order], return_index=True)
        for key, value in zip(unique.tolist(), np.add.reduceat(more[order], first).tolist() if len(first) else []):
            key, item = divmod(key, len(names))
            sums[langs.dictionary[key // len(names)].as_py(), names[key % len(names)], names[item]] += value

    rows = used.repartition("lang", "term").sortWithinPartitions("lang", "term").select(
        "lang", "source", F.xxhash64("lang", "term").alias("key"), "p", "idle")
    return rows.mapInArrow(corrected, "lang string, source string, item string, value long")


def divergence_report(docs: DataFrame) -> DataFrame:
    """How far each source is from the others of its language, and the terms it uses more than the language does.

    Part ``pair`` ranks the other sources by divergence, part ``term`` the
    ``TOP_TERMS`` terms that stand out most.
    """
    terms = stored(term_frequencies(docs), "term-frequencies")
    size = Window.partitionBy("lang")
    sources = terms.groupBy("lang", "source").agg(
        F.sum("n").alias("size"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("terms")).select(
        "lang", "source", "size", F.sum("size").over(size).alias("lang_size"), F.sum("terms").over(size).alias("terms"))
    sources = stored(sources.withColumn("idle", _share(F.lit(0), F.col("size"), F.col("terms"))), "sources")
    used = terms.filter("n > 0").join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "idle", _share(F.col("n"), F.col("size"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_size"), F.col("terms")).alias("q"))

    # Most terms of a source share their count with many others, so its distinct shares are few.
    shares = stored(used.groupBy("lang", "source", "p", "idle").agg(F.count(F.lit(1)).alias("n")), "shares")
    other = sources.select("lang", F.col("source").alias("item"), F.col("idle").alias("other_idle"))
    unused = sources.join(other, "lang").filter("source != item").select(
        "lang", "source", "item",
        F.coalesce(F.col("terms") * _gap(F.col("idle"), F.col("other_idle")), F.lit(0)).alias("value"))
    one_sided = shares.join(other, "lang").filter("source != item")
    idle_gap = {True: _gap(F.col("idle"), F.col("other_idle")), False: _gap(F.col("other_idle"), F.col("idle"))}
    ahead = one_sided.groupBy("lang", "source", "item").agg(
        F.sum(F.col("n") * (_gap(F.col("p"), F.col("other_idle")) - idle_gap[True])).alias("value"),
        F.sum(F.col("n") * (_gap(F.col("other_idle"), F.col("p")) - idle_gap[False])).alias("back"))
    back = ahead.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value"))
    pairs = unused.unionByName(ahead.drop("back")).unionByName(back).unionByName(
        _shared_term_corrections(used)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(ranked).alias("rank")
    standing_out = used.filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _gap(F.col("p"), F.col("q")).alias("value")).select("*", rank).filter(F.col("rank") <= TOP_TERMS)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank).unionByName(standing_out)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over all documents."""
    return divergence_report(read_table(spark, data_dir, "documents", "lang", "source", "text"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents
), w AS (SELECT id, lang, source, unnest(words) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS lang_n FROM w GROUP BY lang, term HAVING count(DISTINCT id) >= 3),
v AS (SELECT lang, count(*) AS v, sum(lang_n) AS lang_size FROM kept GROUP BY lang),
n AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN kept USING (lang, term) GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
s AS (SELECT g.lang, g.source, coalesce(sum(n.n), 0) AS size FROM g LEFT JOIN n USING (lang, source) GROUP BY ALL),
p AS (
  SELECT s.lang, s.source, kept.term, coalesce(n.n, 0) AS n,
         (1 + 1000000000::HUGEINT * (coalesce(n.n, 0) + 1) // (s.size + v.v)::HUGEINT)::BIGINT AS p,
         (1 + 1000000000::HUGEINT * (kept.lang_n + 1) // (v.lang_size + v.v)::HUGEINT)::BIGINT AS q
  FROM s JOIN kept USING (lang) JOIN v USING (lang) LEFT JOIN n USING (lang, source, term)
), f AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), r AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(f.value, 0)::BIGINT AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN f ON f.lang = a.lang AND f.source = a.source AND f.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank FROM r
QUALIFY part = 'pair' OR rank <= 200
"""
