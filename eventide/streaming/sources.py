"""Streaming sources: tables of a data folder replayed as a stream, watched
folders of new files, text lines and broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def recorded_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the whole table ``<data_dir>/<name>.parquet``, be it one file or a folder of files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    # A pattern, since a file stream takes a plain path for a folder.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path + "*")


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``data_dir`` (new files are
    picked up as they land)."""
    glob = f"{name}*.parquet"
    schema = spark.read.option("pathGlobFilter", glob).parquet(data_dir).schema
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(data_dir))


def watched_folder(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                   glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously read new files dropped into ``path`` (each file is read once)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def line_stream(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines of text files arriving in ``path`` as a ``value`` column."""
    reader = spark.readStream.format("text")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.load(path)


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "earliest",
                 starting_timestamp: int | None = None, **options: str) -> DataFrame:
    """Subscribe to a broker topic (needs the Kafka connector on the classpath).

    ``starting`` is ``earliest``, ``latest`` or a JSON of per-partition
    offsets; ``starting_timestamp`` (epoch ms) starts each partition at the
    first offset whose record timestamp reaches it.  Progress is kept in the
    query's checkpoint, which replaces consumer-group commits.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp))
    else:
        reader = reader.option("startingOffsets", starting)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
