"""Near duplicates by MinHash: documents whose word pairs have a Jaccard similarity of 0.8 or more.

One hash function serves a whole signature: it deals a document's shingles into
``BINS`` bins, and each bin keeps its smallest hash.  A bin left empty takes the
value of a full one, found in an order that is drawn for each bin but the same
for all documents, so two documents agree in any bin with a chance equal to
their similarity.  ``ROWS`` bins make a band; documents meet where a whole band
agrees.  Two at the threshold miss all bands with a chance of one in twenty
million.  Those that meet are linked to one hub of the bucket, so candidates
form stars, and then settled and verified on full sets as ``similar_sets``
describes.

Defined cases: words are runs without ASCII white space, with A-Z lower-cased;
a text of one word is one shingle; null, empty and blank texts have none and
link with nothing; documents with null ids take part, but a class names the
smallest id that is not null; repeated rows fall in one class and stay or go
together; an empty table gives no rows.  Texts are read whole, and columns
besides ``doc_id`` and ``text`` pass through unread.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.similar_sets import ODD, drop_similar, mixed, similar_classes
from eventide.sources.tables import read_table

SHINGLE = 2
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS

#: Where each bin's range of hashes begins, and where it looks for a value when it is empty.
_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
_DONORS = np.random.default_rng(11).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, from sorted 64-bit hashes; at least one is needed."""
    first = np.searchsorted(shingles, _STARTS)
    full = first < np.append(first[1:], len(shingles))
    donor = _DONORS[np.arange(BINS), full[_DONORS].argmax(axis=1)]
    return shingles[first[np.where(full, np.arange(BINS), donor)]]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of a set's signature."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in signature(shingles).reshape(BANDS, ROWS).T:
        keys = mixed(keys * ODD[0] + row)
    return keys


def minhash_classes(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` its ``n_shingles``, its class (``component_id``) and whether it is the one ``kept``."""
    return similar_classes(docs, SHINGLE, band_keys, 1)


def drop_minhash_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns."""
    return drop_similar(docs, minhash_classes(docs))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size, class and verdict of every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return minhash_classes(docs).select("doc_id", "n_shingles", "component_id", "kept")
