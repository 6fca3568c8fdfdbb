"""Quality rules: reject texts whose make-up strays from that of their language.

A document is described by two histograms: its character classes and the
frequent function words it uses.  Each is compared with references, the typical
histograms of every language over the whole corpus, by Jensen-Shannon
distance; the nearest language counts.  Short texts have noisy histograms, so
each comparison applies from a minimum number of words on.  Two plain rules
come first: a text needs ten words, and no more than a fifth of its words may
lie in five-word windows that the text repeats.

Everything runs as DataFrame expressions, one document at a time; the only
shuffle sums one histogram per language.

Languages without a list of common words have references too; their word
histograms show which listed words they share with other languages.  Where the
corpus has too few documents in a language to tell what is typical, these are
held to the plain rules only.

Defined cases: a null or empty text has no words and is rejected; a document
without a language is compared like any other but adds to no reference; in a
corpus without any references only the plain rules apply.  Very long texts are
judged whole, repeated rows one by one, and other columns play no part.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.wording import COMMON_WORDS, bind, words
from eventide.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: From so many words on, a text may stray no further than this from the nearest language.
CHARACTER_LIMITS = {20: 0.35, 100: 0.19}
WORD_LIMITS = {100: 0.27}
#: So many documents tell what is typical of a language without a list of common words.
TYPICAL_FROM = 50

_SYMBOLS = r"[#*$%&|<>]+"
_NOT_BLANK = r"[^\x20\x09-\x0D]"
_PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{M}\s]+"
#: Character classes beside plain letters and spaces; all else is a symbol.
_MARKED_CLASSES = [r"\p{Lu}+", r"\p{Nd}+", r"[.,;:?'\"()\-]+"]

_KNOWN = list(dict.fromkeys(word for rank in zip(*COMMON_WORDS.values()) for word in rank))


def _removed(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(ws: Column) -> Column:
    """How many words lie in windows of five that occur twice or more."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(ws) - (WINDOW - 1)),
                         lambda i: F.xxhash64(*(F.get(ws, i + k) for k in range(-1, WINDOW - 1))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(ordered, lambda rows: F.filter(F.transform(rows, lambda row, k: F.when(
            (row["h"] == F.get(rows, k - 1)["h"]) | (row["h"] == F.get(rows, k + 1)["h"]), row["i"])),
            lambda i: i.isNotNull()))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(F.sort_array(starts), start, lambda seen, i: F.struct(
            (seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"), i.alias("last")))["n"]

    # Most texts repeat no window; only the others are sorted.
    return F.when(F.size(ws) <= WINDOW, F.lit(0)).otherwise(
        bind(hashes, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0))
             .otherwise(covered(found))))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_BLANK))
    return bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def _character_classes(text: Column, marked: Column, word_chars: Column) -> Column:
    """Counts of spaces, plain letters, each marked class, and symbols."""
    counts = [_removed(marked, pattern) for pattern in _MARKED_CLASSES]
    spaces = F.length(text) - word_chars
    letters = word_chars - F.length(marked)
    return F.array(*(c.cast("double") for c in [spaces, letters, *counts, F.length(marked) - sum(counts)]))


def _common_words(ws: Column) -> Column:
    """Counts of each common word, then of all other words."""
    found = F.filter(ws, lambda word: F.lower(word).isin(_KNOWN))
    spaced = F.concat(F.lit(" "), F.lower(F.array_join(found, "  ")), F.lit(" "))

    # Take one word after the other out of the text and note how long it was before.
    start = F.struct(spaced.alias("text"), F.array().cast("array<int>").alias("lengths"))
    taken = F.aggregate(F.array(*map(F.lit, _KNOWN)), start, lambda left, word: F.struct(
        F.replace(left["text"], F.concat(F.lit(" "), word, F.lit(" ")), F.lit("")).alias("text"),
        F.array_append(left["lengths"], F.length(left["text"])).alias("lengths")))
    counts = bind(taken, lambda end: bind(F.array_append(end["lengths"], F.length(end["text"])), lambda n: F.transform(
        F.array(*map(F.lit, _KNOWN)), lambda word, i: (F.get(n, i) - F.get(n, i + 1)) / (F.length(word) + 2))))
    return F.array_append(counts, (F.size(ws) - F.size(found)).cast("double"))


def _histograms(text: Column, ws: Column) -> list[Column]:
    word_chars = F.length(F.array_join(ws, ""))
    marked = F.regexp_replace(text, _PLAIN_LETTERS, "")
    return [bind(marked, lambda rest: _character_classes(text, rest, word_chars)).alias("classes"),
            _common_words(ws).alias("common")]


def _shares(counts: Column) -> Column:
    return bind(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b),
                lambda total: F.transform(counts, lambda n: n / F.greatest(total, F.lit(1.0))))


def language_references(docs: DataFrame) -> dict[str, dict[str, list[float]]]:
    """Typical histograms of each language over all its documents.

    Character classes take the median, which junk in the corpus hardly moves;
    words, each missing from most texts, take the mean.  One small row per
    language reaches the driver.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    shares = bind(words(text), lambda ws: F.when(F.size(ws) >= MIN_WORDS, bind(
        F.struct(*_histograms(text, ws)), lambda d: F.struct(
            _shares(d["classes"]).alias("classes"), _shares(d["common"]).alias("common")))))
    rows = docs.filter(F.col("lang").isNotNull()).select("lang", shares.alias("d"))
    typical = {"classes": (lambda share: F.percentile_approx(share, 0.5), len(_MARKED_CLASSES) + 3),
               "common": (F.avg, len(_KNOWN) + 1)}
    columns = [F.array(*(summary(F.get(f"d.{name}", F.lit(i))) for i in range(size))).alias(name)
               for name, (summary, size) in typical.items()]
    typical_rows = F.col("lang").isin(list(COMMON_WORDS)) | (F.col("judged") >= TYPICAL_FROM)
    found = rows.groupBy("lang").agg(*columns, F.count("d").alias("judged")).filter(typical_rows).collect()
    return {row["lang"]: {name: row[name] for name in typical} for row in found if row["classes"][0] is not None}


def _distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, 0 for equal histograms to 1 for disjoint ones."""
    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    parts = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: (
        part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def _within(n_words: Column, distance: Column, limits: dict[int, float]) -> Column:
    return reduce(and_, ((n_words < least) | (distance <= limit) for least, limit in limits.items()))


def quality_verdict(text: Column, lang: Column, references: dict[str, dict[str, list[float]]]) -> Column:
    """A struct with the measures of a text, ``base_failed`` and ``kept``."""
    text = F.coalesce(text, F.lit(""))
    comparable = lang.isNull() | lang.isin(list(references))

    def measured(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            _removed(text, _SYMBOLS).cast("long").alias("n_symbols"),
            _duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _repeated_words(ws).cast("long").alias("n_repeat_words"),
            *_histograms(text, ws))

    def judged(m: Column) -> Column:
        nearest = {name: bind(_shares(m[name]), lambda shares: F.least(
            *(_distance(shares, ref[name]) for ref in references.values()), F.lit(1.0))) if references else F.lit(0.0)
            for name in ("classes", "common")}
        base_failed = (m["n_words"] < MIN_WORDS) | (
            100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        measures = [m[name].alias(name) for name in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        distances = F.struct(*(distance.alias(name) for name, distance in nearest.items()))
        return bind(distances, lambda d: F.struct(
            *measures, base_failed.alias("base_failed"),
            (~base_failed & (~comparable | (_within(m["n_words"], d["classes"], CHARACTER_LIMITS)
                                            & _within(m["n_words"], d["common"], WORD_LIMITS)))).alias("kept"),
            d["classes"].alias("character_distance"), d["common"].alias("word_distance")))

    return bind(bind(words(text), measured), judged)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    references = language_references(docs)
    return docs.filter(quality_verdict(F.col("text"), F.col("lang"), references)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    verdict = quality_verdict(F.col("text"), F.col("lang"), language_references(docs))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")
