"""Byte-pair encoding and decoding with a vocabulary that marks word ends.

A word's symbols form a doubly linked list, and a priority queue holds the
merge rank of each neighbouring pair.  The best pair merges first; entries
whose symbols have merged meanwhile are stale and skipped.  Decoding joins the
vocabulary strings of the ids.  Ids and decoded texts equal those of the
``tokenizers`` library for the same file.

Texts are encoded whole, piece by piece between white space; workers remember
recent pieces, so memory stays bounded and frequent words cost one lookup.

Defined cases: null and empty texts have no ids and decode to an empty string;
control strings of the vocabulary inside a text become their own ids; repeated
rows are encoded alike.
"""

from __future__ import annotations

import gc
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import Remembered, sliced
from eventide.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 200_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


class BytePairEncoder:
    """The encoder that a ``tokenizers`` file of the word-end kind describes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"] | {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = {i: string for string, i in self.ids.items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.letters = byte_alphabet()
        self.control = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.word_ids = Remembered(lambda word: tuple([self.ids[symbol] for symbol in self.merge(word)]), REMEMBERED)
        self.packed = {i: i.to_bytes(4, "little") for i in self.strings}
        self.starts = {token["content"][0] for token in spec["added_tokens"]}

    def merge(self, word: str) -> list[str]:
        """The symbols of one word after all merges."""
        symbols: list[str | None] = [self.letters[byte] for byte in word.encode()]
        symbols[-1] += self.suffix
        n, rank_of = len(symbols), self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            left, j = symbols[i], after[i]
            if left is None or j >= n or rank_of((left, symbols[j])) != rank:
                continue  # stale
            symbols[i] = left = left + symbols[j]
            symbols[j] = None
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (rank := rank_of((left, symbols[j]))) is not None:
                    heapq.heappush(queue, (rank, i))
            if i and (rank := rank_of((symbols[before[i]], left))) is not None:
                heapq.heappush(queue, (rank, before[i]))
        return [symbol for symbol in symbols if symbol is not None]

    def encode(self, text: str) -> list[int]:
        """The ids of a text of any length."""
        found = []
        if text.isascii() and self.starts.isdisjoint(text):  # most texts hold no control string
            for word in self.words.findall(text.lower()):
                found += self.word_ids[word]
            return found
        for k, part in enumerate(self.control.split(text)):
            if k % 2:
                found.append(self.ids[part])
                continue
            normal = part if part.isascii() else unicodedata.normalize("NFC", part)
            # Letter by letter, for the library lowers a final sigma like any other.
            lowered = "".join(map(str.lower, normal)) if "Σ" in normal else normal.lower()
            for word in self.words.findall(lowered):
                found.extend(self.word_ids[word])
        return found

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, one space between them."""
        return " ".join([self.strings[i] for i in ids])


@lru_cache(maxsize=1)
def load_encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded``.

    ``vocabulary`` is the path of the vocabulary file on the workers; without
    it, ``VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names there.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

        def piece(raw: bytes) -> tuple[bytes, str]:
            ids = encoder.encode(raw.decode())
            return b"".join([encoder.packed[i] for i in ids]), encoder.decode(ids)

        seen = Remembered(piece, REMEMBERED)
        gc.disable()  # no cycles arise here, and scans of the remembered words take a quarter of the time
        try:
            for batch in sliced(batches, "text"):
                ids, decoded = [], []
                for text in batch["text"].cast(pa.binary()):
                    pieces = [seen[raw] for raw in (text.as_py() or b"").split()]
                    ids.append(b"".join([own for own, _ in pieces]))
                    decoded.append(" ".join([string for _, string in pieces if string]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"])
        finally:
            gc.enable()

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string"
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = encode_documents(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
