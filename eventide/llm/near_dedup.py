"""Near duplicates: documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

A document's shingles are dealt by hash into the words of a parity sketch, and
each is XOR-ed into its word.  A differing shingle changes one word at most, so
the number of differing words is a lower bound of the symmetric difference,
and two similar sets, which differ in at most a ninth of their joint size,
agree in many words.  Documents of similar size meet where one sketch word is
equal.  ``WORDS`` words are kept of each sketch; a pair just at the threshold
misses all of them with a chance below one in a hundred million.  Pairs that
meet in ``LEAST_EQUAL`` words are compared by the Hamming distance of whole
sketches and then verified, as ``similar_sets`` describes.

Defined cases: words are runs without ASCII white space, with A-Z lower-cased;
a text of fewer than five words is one shingle; null, empty and blank texts
have none and link with nothing; documents with null ids take part, but a
class names the smallest id that is not null; repeated rows fall in one class
and stay or go together; an empty table gives no rows.  Texts are read whole,
and columns besides ``doc_id`` and ``text`` pass through unread.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.similar_sets import ODD, drop_similar, mixed, similar_classes
from eventide.sources.tables import read_table

SHINGLE = 5
WORDS = 40
#: Sketch words in which a pair must agree to be compared.
LEAST_EQUAL = 2


def sketch_words(shingles: np.ndarray) -> np.ndarray:
    """Keys of the kept sketch words: equal for two sets where their words are.

    Sets of 2^k to 2^(k+1) shingles share a sketch width of 2^(k-1) words; small
    ones get several sketches.  A set that a larger one from the next band may
    resemble gets that band's words as well.
    """
    n = len(shingles)
    band = n.bit_length() - 1
    keys = []
    for k in [band] + [band + 1] * (5 * n >= 4 << (band + 1)):
        width = max(2, 1 << max(k - 1, 0))
        seeds = np.arange(-(-WORDS // width), dtype=np.uint64)
        dealt = mixed(shingles + (seeds[:, None] + np.uint64(1)) * ODD[0])
        place = (dealt % np.uint64(width) + seeds[:, None] * np.uint64(width)).ravel()
        kept = place < WORDS
        words = np.zeros(WORDS, np.uint64)
        np.bitwise_xor.at(words, place[kept].view(np.int64), mixed(dealt.ravel()[kept]))
        used = np.flatnonzero(words).astype(np.uint64)
        keys.append(mixed(words[used.view(np.int64)] + (used + np.uint64(k * WORDS + 1)) * ODD[0]))
    return np.concatenate(keys)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` its ``n_shingles``, its class (``component_id``) and whether it is the one ``kept``."""
    return similar_classes(docs, SHINGLE, sketch_words, LEAST_EQUAL)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns."""
    return drop_similar(docs, near_duplicate_classes(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and class of every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "n_shingles", "component_id")
