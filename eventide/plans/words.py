"""Word counts over the line stream (and edit titles).

Tokenizing follows the classic word-count jobs: either lower-cased words
split on runs of non-word characters, or case-kept tokens split at single
whitespace characters.  Repeated lines count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import DAY_US, floor_time
from eventide.functions.text import whitespace_tokens, word_tokens
from eventide.operators.approx import distinct_estimate
from eventide.operators.scan import Running, range_buckets, running
from eventide.operators.windows import sliding
from eventide.sources.tables import read_table, spread

# Lines that one task counts in sliding windows, where each word of a line counts several times.
LINES_PER_TASK = 20_000

# DuckDB form of the word split: full lower-casing (DuckDB's lower uses simple
# case mapping, so the one multi-character mapping, U+0130 to "i" + U+0307, is
# applied first), drop trailing separators, split on runs of characters outside
# [A-Za-z0-9_]; '' gives [''] and separators only give [].
_LOWER_SQL = "lower(replace({c}, chr(304), 'i' || chr(775)))"
_WORDS_SQL = f"""CASE WHEN {{c}} = '' THEN [''] WHEN regexp_replace({_LOWER_SQL}, '[^A-Za-z0-9_]+$', '') = ''
  THEN []::VARCHAR[]
  ELSE string_split_regex(regexp_replace({_LOWER_SQL}, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END"""
_WS = "[ \\t\\n\\x0B\\f\\r]"
_WHITESPACE_SQL = f"""CASE WHEN {{c}} = '' THEN [''] WHEN regexp_replace({{c}}, '{_WS}+$', '') = '' THEN []::VARCHAR[]
  ELSE string_split_regex(regexp_replace({{c}}, '{_WS}+$', ''), '{_WS}') END"""


def rolling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word occurrence, the running count of that word so far in arrival order."""
    lines = read_table(spark, data_dir, "text_lines", "seq", "value")
    tokens = spread(lines).select("seq", F.posexplode(word_tokens(F.col("value"))).alias("pos", "word"))
    counted = running(tokens, ["word"], [F.col("seq"), F.col("pos")],
                      [Running("count", "count", F.lit(1))], range_buckets(lines, F.col("seq")))
    return counted.select("seq", F.col("pos").cast("int").alias("pos"), "word", "count")


ROLLING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT seq, {_WORDS_SQL.format(c='value')} AS toks FROM text_lines),
u AS (SELECT seq, unnest(range(len(toks))) AS pos, unnest(toks) AS word FROM t)
SELECT seq, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS count
FROM u
"""


def format_word_counts(df: DataFrame) -> DataFrame:
    """Print form of a word count: one ``word : count`` line per row."""
    return df.select(F.format_string("%s : %d", F.col("word"), F.col("count")).alias("line"))


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per 5-second window sliding by 1 second, split at single whitespace, case kept."""
    lines = read_table(spark, data_dir, "text_lines", "ts", "value")
    return sliding_word_counts(lines)


def sliding_word_counts(lines: DataFrame) -> DataFrame:
    """The windowed count itself; also runs on a streaming DataFrame of lines."""
    tokens = spread(lines, LINES_PER_TASK).select("ts", F.explode(whitespace_tokens(F.col("value"))).alias("word"))
    return (tokens.groupBy(sliding("ts", "5 seconds", "1 second").alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


SLIDING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT ts, unnest({_WHITESPACE_SQL.format(c='value')}) AS word FROM text_lines),
w AS (SELECT word, (to_timestamp(0) + to_microseconds((epoch_us(ts) // 1000000 - k) * 1000000)) AS ws
      FROM t, range(5) r(k))
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, word, count(*) AS count FROM w GROUP BY 1, 2, 3
"""


def word_totals(lines: DataFrame, text: str = "value") -> DataFrame:
    """Final count per non-empty lower-cased word."""
    words = spread(lines).select(F.explode(word_tokens(F.col(text), drop_empty=True)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final word counts as wide-column cells ``info_sink:bar_sink`` holding the count as text."""
    lines = read_table(spark, data_dir, "text_lines", "value")
    return word_totals(lines).select(F.col("word").alias("row_key"), F.lit("info_sink").alias("family"),
                                     F.lit("bar_sink").alias("qualifier"),
                                     F.col("count").cast("string").alias("value"))


WORD_COUNT_TO_CELLS_SQL = f"""
WITH t AS (SELECT unnest({_WORDS_SQL.format(c='value')}) AS word FROM text_lines)
SELECT word AS row_key, 'info_sink' AS family, 'bar_sink' AS qualifier, count(*)::VARCHAR AS value
FROM t WHERE word <> '' GROUP BY word
"""


def combined_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the text lines and of edit titles, counted together and per side."""
    lines = spread(read_table(spark, data_dir, "text_lines", "value")) \
        .select(F.explode(word_tokens(F.col("value"), drop_empty=True)).alias("word"), F.lit(1).alias("side"))
    titles = spread(read_table(spark, data_dir, "edit_events", "title")) \
        .select(F.explode(word_tokens(F.col("title"), drop_empty=True)).alias("word"), F.lit(2).alias("side"))
    both = lines.unionByName(titles)
    return (both.groupBy("word")
            .agg(F.count(F.when(F.col("side") == 1, 1)).alias("line_count"),
                 F.count(F.when(F.col("side") == 2, 1)).alias("title_count"))
            .withColumn("total", F.col("line_count") + F.col("title_count")))


COMBINED_WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest({_WORDS_SQL.format(c='value')}) AS word, 1 AS side FROM text_lines
           UNION ALL SELECT unnest({_WORDS_SQL.format(c='title')}) AS word, 2 AS side FROM edit_events)
SELECT word, count(*) FILTER (WHERE side = 1) AS line_count, count(*) FILTER (WHERE side = 2) AS title_count,
       count(*) AS total
FROM t WHERE word <> '' GROUP BY word
"""


def trending_words_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five words in every 1-hour window sliding by 15 minutes."""
    lines = read_table(spark, data_dir, "text_lines", "ts", "value")
    words = spread(lines, LINES_PER_TASK).select("ts", F.explode(word_tokens(F.col("value"), drop_empty=True)).alias("word"))
    counts = (words.groupBy(sliding("ts", "1 hour", "15 minutes").start.alias("window_start"), "word")
              .agg(F.count(F.lit(1)).alias("count")))
    rank = F.row_number().over(Window.partitionBy("window_start")
                               .orderBy(F.col("count").desc(), F.col("word").asc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= 5).select("window_start", "rank", "word", "count")


TRENDING_WORDS_SLIDING_SQL = f"""
WITH t AS (SELECT ts, unnest({_WORDS_SQL.format(c='value')}) AS word FROM text_lines),
w AS (SELECT word, (to_timestamp(0) + to_microseconds((epoch_us(ts) // 900000000 - k) * 900000000)) AS ws
      FROM t, range(4) r(k) WHERE word <> ''),
c AS (SELECT ws, word, count(*) AS count FROM w GROUP BY 1, 2),
r AS (SELECT ws AS window_start, row_number() OVER (PARTITION BY ws ORDER BY count DESC, word)::INTEGER AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per day (HyperLogLog sketch merged across tasks)
    with the exact token count."""
    lines = read_table(spark, data_dir, "text_lines", "ts", "value")
    words = spread(lines).select(floor_time(F.col("ts"), DAY_US).alias("day_start"),
                         F.explode_outer(word_tokens(F.col("value"), drop_empty=True)).alias("word"))
    return words.groupBy("day_start").agg(F.count("word").alias("tokens"),
                                          distinct_estimate("word").alias("words_est"))


def lines_to_cells_seq_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as a cell ``hello:hello`` keyed ``<shard>-<n>``.

    The shard is a range of ``seq`` (so each shard is bounded in size) and
    ``n`` counts 0, 1, 2, ... within the shard in ``seq`` order, which makes
    keys unique and stable when a task is retried.
    """
    lines = read_table(spark, data_dir, "text_lines", "seq", "value")
    shard = range_buckets(lines, F.col("seq")).column
    keyed = lines.withColumn("__shard", shard).withColumn(
        "__n", F.row_number().over(Window.partitionBy("__shard").orderBy("seq")) - 1)
    return keyed.select("seq", F.concat_ws("-", F.col("__shard").cast("string"), F.col("__n").cast("string"))
                        .alias("row_key"), F.lit("hello").alias("family"), F.lit("hello").alias("qualifier"),
                        "value")
