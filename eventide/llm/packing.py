"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents become ids plus one end id; only those longer than a sequence are
cut.  The pieces are dealt into lots that pack side by side, each by best-fit
decreasing.  A dual-feasible-function lower bound then tells how many
sequences a lot needs at least.  Lots above their bound give back their
emptiest sequences, with half of the lot's pieces at most, the others only the
emptiest one.  What comes back is dealt into at most half as many lots and
packed again, until one lot is left; so the work ends for any lengths.

Tokenizing dominates the cost and runs once; the rounds move a few numbers per
piece.

Defined cases: a null text is empty and becomes the end id alone; every row is
packed, repeated rows and null ids included; pieces of equal length are
interchangeable; an empty table gives no sequences.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import Remembered, sliced
from eventide.llm.bpe import byte_alphabet
from eventide.llm.tables import stored
from eventide.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
REMEMBERED = 200_000
#: Pieces that one task packs at once.
LOT = 50_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space other than space and newline.
_RARE_SPACE = re.compile(r"[^\S \n]")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=1)
def load_encoder(path: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level ``tokenizers`` file.

    In such a vocabulary an id is also the rank of the merge that makes it.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte = {letter: i for i, letter in enumerate(byte_alphabet())}
    control = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, string)): i for string, i in spec["model"]["vocab"].items()
             if string not in control}
    return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=control)


def piece_encoders(encoder: tiktoken.Encoding) -> tuple[Remembered, Remembered]:
    """Encode a piece as it stands, and with a space before it."""
    def encoded(piece: str) -> bytes:
        return np.array(encoder.encode(piece, allowed_special="all"), "<u4").tobytes()

    return Remembered(encoded, 1000), Remembered(lambda piece: encoded(" " + piece), REMEMBERED)


def text_ids(text: str, first: Remembered, after_space: Remembered) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers.

    A single space between other characters always begins a new token, so the
    text is encoded, and remembered, piece by piece between such spaces.
    """
    plain = not (_RARE_SPACE.search(text) or "  " in text or " \n" in text or "\n " in text
                 or text.startswith(" ") or text.endswith(" "))
    begin, *others = text.split(" ") if plain else _SINGLE_SPACE.split(text)
    return first[begin] + b"".join(map(after_space.__getitem__, others))


def tokenize(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Of a cut document,
    every piece but the first fills a sequence.  ``vocabulary`` is the path of
    the vocabulary file on the workers; without it, ``VOCABULARY`` in the
    folder that ``TOKENIZER_DIR`` names there.
    """
    end = END_ID.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        remembered = piece_encoders(encoder)
        for batch in sliced(batches, "text"):
            rows, piece, start, ids = [], [], [], []
            for row, text in enumerate(batch["text"]):
                own = text_ids(text.as_py() or "", *remembered) + end
                n = len(own) // 4
                cuts = [0, *range(n % capacity or capacity, n, capacity), n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    ids.append(own[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def least_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound on the sequences that hold pieces of these lengths.

    For each k up to half the capacity, count pieces longer than capacity - k
    as whole sequences and ignore those shorter than k; this never raises the
    total of pieces that fit together above the capacity.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count[::-1])[::-1], np.cumsum(count * np.arange(capacity + 1))
    k = np.arange(capacity // 2 + 1)
    whole = np.where(k > 0, number[np.minimum(capacity - k + 1, capacity)], 0)
    middle = total[capacity - k] - np.where(k > 0, total[k - 1], 0)
    return int((whole + -(-middle // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Best-fit decreasing: sequence and offset of each piece, and the space left in each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set when a sequence has s left
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        fitting = spaces >> need
        if fitting:
            space = need + (fitting & -fitting).bit_length() - 1
            own = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, own = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i] = own, capacity - space
        left[own] = space - need
        if left[own]:
            by_space[left[own]].append(own)
            spaces |= 1 << left[own]
    return sequence, offset, left


def _lot_packer(names: list[str], capacity: int, turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Packs one lot and marks the pieces that it gives back as ``open``."""
    def packed(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        sequence, offset, left = best_fit(lengths, capacity)
        space = np.array(left)
        emptiest = np.argsort(-space, kind="stable")
        n = 1
        if len(left) > least_sequences(lengths, capacity):
            held = np.cumsum(np.bincount(sequence)[emptiest])
            n = max(1, np.searchsorted(held, len(lengths) // 2, side="right"))
        released = np.zeros(len(left), bool)
        released[emptiest[:n]] = not last
        released &= space > 0
        first = (turn << 56) + (rows["lot"][0].as_py() << 24)
        return pa.Table.from_arrays(
            [*(rows[name] for name in names), pa.array(first + sequence), pa.array(offset),
             pa.array(released[sequence])], [*names, "sequence_id", "offset", "open"])

    return packed


def pack(pieces: DataFrame, capacity: int = CAPACITY, lot: int = LOT) -> DataFrame:
    """Give every row of ``pieces`` (with its ``length``) a ``sequence_id`` and an ``offset``."""
    names = pieces.columns
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("open", T.BooleanType())])
    waiting = stored(pieces, "pieces")
    settled, turn, n = [], 0, waiting.count()
    lots = max(1, -(-n // lot))
    while n or not settled:
        number = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(lots))
        packer = _lot_packer(names, capacity, turn, lots == 1)
        packed = stored(waiting.withColumn("lot", number).groupBy("lot").applyInArrow(packer, schema), "packed")
        settled.append(packed.filter("not open").drop("open"))
        waiting = packed.filter("open").select(*names)
        turn, n = turn + 1, waiting.count()
        lots = max(1, min(-(-n // lot), -(-lots // 2)))
    return reduce(DataFrame.unionByName, settled)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The ids of every packed sequence, from ``tokenize`` and ``pack`` of documents with unique ids."""
    own = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return own.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids."""
    return pack(tokenize(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents of a table folder."""
    return pack_documents(read_table(spark, data_dir, "documents", "doc_id", "text"))
