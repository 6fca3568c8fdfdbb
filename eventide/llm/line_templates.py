"""Dropping boilerplate lines: templates that recur across documents.

Lines are parsed by a tree of fixed depth, as log lines are.  Tokens with
digits are variable fields from the start.  The first level of the tree is the
number of tokens; below it come the leading tokens, three quarters of a longer
line or all of a short one.  What follows them is a variable field too, so all
lines that end in the same node are one template.  A template found in
``MIN_TEXTS`` different texts is boilerplate, and its lines go.  Where variable
fields outnumber the other leading tokens, as in rows of figures, a template
says nothing, and the line is judged by all its words as they stand.

Short lines recur by chance, those of ``LONG_LINE`` words or more hardly ever:
a long line goes when ``MIN_TEXTS_LONG`` different texts have it word for word.

Only hashes and positions are shuffled to find the templates; the texts move
once, to lose their lines.

Defined cases: exact copies of a text count once, near copies each, so they
lose the long lines they share; lines of fewer than ``MIN_TOKENS`` tokens and
blank lines stay; null and empty texts come back as
an empty text; repeated rows are cleaned alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.llm.wording import bind, words
from eventide.sources.tables import read_table

MIN_TEXTS = 10
MIN_TEXTS_LONG = 2
MIN_TOKENS = 3
#: From so many tokens on, a line is long, and the last quarter of its template a variable field.
LONG_LINE = 12
VARIABLE = "<*>"
_WITH_DIGIT = r"[^\x20\x09-\x0D0-9]*[0-9][^\x20\x09-\x0D]*"


def line_template(line: Column) -> Column:
    """A hash of the tree node where a line ends, or of its words if few are fixed; null for lines too short to judge."""
    lowered = F.lower(line)
    fixed = F.when(lowered.rlike("[0-9]"), F.regexp_replace(lowered, _WITH_DIGIT, VARIABLE)).otherwise(lowered)

    def node(tokens: Column) -> Column:
        n = F.size(tokens)
        depth = F.when(n >= LONG_LINE, F.ceil(n * 0.75).cast("int")).otherwise(n)
        leading = F.slice(tokens, F.lit(1), depth)
        variable = F.size(F.filter(leading, lambda token: token == VARIABLE))
        return F.when(n >= MIN_TOKENS, F.when(2 * variable > depth, F.xxhash64(F.lit("words"), words(lowered)))
                      .otherwise(F.xxhash64(n, leading)))

    return bind(words(fixed), node)


def long_line(line: Column) -> Column:
    """A hash of the words of a long line; null for others."""
    return bind(words(F.lower(line)), lambda own: F.when(F.size(own) >= LONG_LINE, F.xxhash64(F.lit("long"), own)))


def drop_recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """``doc_id``, the ``text`` without boilerplate lines, ``n_lines`` and ``n_dropped`` of each row."""
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Equal rows share a key, and lose the same lines.
    keyed = own.withColumn("key", F.xxhash64("doc_id", "text"))
    lines = keyed.select("key", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    marks = F.array(F.struct(line_template(F.col("line")).alias("mark"), F.lit(min_texts).alias("least")),
                    F.struct(long_line(F.col("line")).alias("mark"), F.lit(MIN_TEXTS_LONG).alias("least")))
    lines = stored(lines.select("key", "copy", "at", F.inline(marks)).filter("mark is not null"), "marks")
    recurring = (lines.select("mark", "least", "copy").distinct().groupBy("mark", "least").count()
                 .filter("count >= least").select("mark"))
    dropped = lines.join(recurring, "mark").groupBy("key").agg(F.collect_set("at").alias("dropped"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("dropped", i))
    return keyed.join(dropped, "key", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all documents of a table folder."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents", "doc_id", "text"))
