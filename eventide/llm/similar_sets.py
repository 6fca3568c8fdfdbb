"""Classes of documents whose word shingles overlap by ``SIMILAR_PERCENT`` or more of their union.

A join brings its own keys: numbers of which two similar sets share some with
near certainty.  Sets that meet at a key are candidates.

*Stars.*  Every key has a hub, the same at many keys, and each set is paired with
the hub that it meets most often, so there are no more pairs than sets.  Linked
sets merge into classes.

*The rest.*  Keys at which different classes still meet are settled in full:
each task compares the parity sketches of a group in memory and emits only pairs
that can be similar, first no more than would join all classes that may belong
together, then all that are left.  Large groups are split into blocks, and every
pair of blocks is a task of its own.

A parity sketch XORs each shingle into one bit.  A shingle that only one set has
changes one bit at most, so the Hamming distance never exceeds the number of
such shingles, and a pair too far apart is dropped for certain.  Pairs that
remain are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import Remembered, sliced
from eventide.llm.components import connected
from eventide.llm.tables import discard, stored

SIMILAR_PERCENT = 80
REMEMBERED = 200_000
#: Sets of one key that a task compares with each other.
BLOCK = 4000
#: Words of 64 bits in the sketches that are compared at once.
COMPARED = 1 << 20

ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits with every bit depending on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


class Shingler:
    """The distinct shingles of ``span`` words of a text, as sorted 64-bit hashes."""

    def __init__(self, span: int) -> None:
        self.span = span
        self.known = Remembered(xxhash.xxh64_intdigest, REMEMBERED)

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        span = min(len(words), self.span)
        n = len(words) - span + 1
        joined = np.full(n, span, np.uint64)
        for k in range(span):
            joined = joined * ODD[0] + hashes[k:k + n]
        return np.unique(mixed(joined))


def set_id(shingles: np.ndarray) -> int | None:
    """A hash of a whole set; None for an empty one."""
    return int.from_bytes(xxhash.xxh64_digest(shingles.tobytes()), "little", signed=True) if len(shingles) else None


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each residue of the hashes: whether an odd number of shingles has it; one to two bytes a shingle."""
    width = max(64, 8 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(width - 1)).view(np.int64), minlength=width) & 1).tobytes()


def within_reach(n: np.ndarray, sketches: np.ndarray, other_n: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which sets can be similar to which ``others``, by size and by the Hamming distance of sketches of one width."""
    differ = np.maximum(np.bitwise_count(sketches[:, None] ^ others[None]).sum(2, dtype=np.int64),
                        abs(n[:, None] - other_n[None]))
    return (100 + SIMILAR_PERCENT) * differ <= (100 - SIMILAR_PERCENT) * (n[:, None] + other_n[None])


def document_sets(docs: DataFrame, span: int, keys: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The set of each document: ``doc_id``, ``text_key``, ``n_shingles``, ``set_id`` (null if empty), ``keys``."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(span)
        for batch in sliced(batches, "text"):
            sets = [shingler(text.as_py()) for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array([len(own) for own in sets], pa.int64()),
                 pa.array(map(set_id, sets), pa.int64()),
                 pa.array([keys(own).view(np.int64) if len(own) else [] for own in sets], pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_id", "keys"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        described, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, "
                   "set_id long, keys array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, span: int) -> DataFrame:
    """The shingles, their number ``n`` and the sketch of the sets in ``wanted`` (``set_id``, and ``doc_id`` and ``text_key`` of one document that has it)."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(span)
        for batch in sliced(batches, "text"):
            sets = [shingler(text.as_py()) for text in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch["set_id"], pa.array([len(own) for own in sets], pa.int64()),
                 pa.array(map(parity_sketch, sets), pa.binary()),
                 pa.array([own.tobytes() for own in sets], pa.binary())], ["set_id", "n", "sketch", "shingles"])

    # Too many for a broadcast on any large corpus, so sizes share one plan.
    wanted = wanted.withColumnRenamed("doc_id", "own_id").withColumnRenamed("text_key", "own_key").hint("merge")
    texts = docs.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.xxhash64("text") == F.col("own_key"))).select(
        "set_id", "text")
    return texts.mapInArrow(listed, "set_id long, n long, sketch binary, shingles binary")


def _sides(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the ``columns`` of both sets, as ``one`` and ``other`` in no particular order."""
    own = F.struct(*columns)
    return pairs.select("a", "b", F.explode(F.array("a", "b")).alias("set_id")).join(
        sets.select("set_id", *columns), "set_id").groupBy("a", "b").agg(
        F.min(own).alias("one"), F.max(own).alias("other")).select("a", "b", "one", "other")


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sizes and sketches allow them to be similar."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for one, other in zip(batch["one"].to_pylist(), batch["other"].to_pylist()):
                sizes, (x, y) = (one["n"], other["n"]), sorted((one["sketch"], other["sketch"]), key=len)
                while len(y) > len(x):
                    y = _folded(np.frombuffer(y, np.uint8)[None])[0].tobytes()
                differ = max((int.from_bytes(x) ^ int.from_bytes(y)).bit_count(), abs(sizes[0] - sizes[1]))
                near.append((100 + SIMILAR_PERCENT) * differ <= (100 - SIMILAR_PERCENT) * sum(sizes))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return _sides(pairs, sets, "n", "sketch").mapInArrow(checked, "a long, b long")


def _folded(sketches: np.ndarray) -> np.ndarray:
    """Sketches of half the width."""
    half = sketches.shape[1] // 2
    return sketches[:, :half] ^ sketches[:, half:]


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["one"].field("shingles"), batch["other"].field("shingles")):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _sides(pairs, sets, "shingles").mapInArrow(checked, "a long, b long")


def _joining(pairs: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Of ``pairs`` only as many as it takes to connect the ``classes`` of their members."""
    _, first = np.unique(np.sort(classes, axis=0), axis=1, return_index=True)
    root: dict[int, int] = {}

    def top(name: int) -> int:
        while (above := root.get(name, name)) != name:
            root[name] = name = root.get(above, above)
        return name

    kept = []
    for i, one, other in zip(first.tolist(), *classes[:, first].tolist()):
        one, other = top(one), top(other)
        if one != other:
            root[max(one, other)] = min(one, other)
            kept.append(i)
    return pairs[:, kept]


def _pairs_in_reach(rows: pa.Table, joining: bool) -> np.ndarray:
    """Pairs of one group that differ in class and block and can be similar; the largest class never meets itself."""
    ids, classes, n, block = (rows[name].to_numpy() for name in ("set_id", "class", "n", "block"))
    split = block.min() != block.max()
    names, count = np.unique(classes, return_counts=True)
    if len(names) < 2:
        return np.zeros((2, 0), np.int64)
    apart = classes != names[count.argmax()]
    widths = pc.binary_length(rows["sketch"]).to_numpy()
    table = {width: np.frombuffer(b"".join(rows["sketch"].filter(pa.array(widths == width)).to_pylist()),
                                  np.uint8).reshape(-1, width) for width in np.unique(widths)}
    found = []
    for width, sketches in table.items():
        own = np.flatnonzero(widths == width)
        for other_width in (width, 2 * width):
            if other_width not in table:
                continue
            other = np.flatnonzero(widths == other_width)
            others = table[other_width] if other_width == width else _folded(table[other_width])
            # Each pair has a member outside the largest class; that one leads.
            for lead, led in ((0, 1),) if other_width == width else ((0, 1), (1, 0)):
                sides = ((own, sketches), (other, others))
                (first, left), (second, right) = sides[lead], sides[led]
                keep = apart[first]
                first, left = first[keep], np.ascontiguousarray(left[keep]).view(np.uint64)
                right = np.ascontiguousarray(right).view(np.uint64)
                step = max(1, COMPARED // max(1, right.size))
                for begin in range(0, len(first), step):
                    part = first[begin:begin + step]
                    near = within_reach(n[part], left[begin:begin + step], n[second], right)
                    near &= classes[part][:, None] != classes[second][None]
                    if split:
                        near &= block[part][:, None] != block[second][None]
                    i, j = np.nonzero(near)
                    found.append(np.stack([part[i], second[j]]))
    pairs = np.concatenate(found, axis=1)
    if joining and pairs.size:
        pairs = _joining(pairs, classes[pairs])
    return np.sort(ids[pairs], axis=0)


def _left_over(met: DataFrame, classes: DataFrame, sets: DataFrame, joining: bool) -> DataFrame:
    """Pairs of sets that meet at a key, differ in class and can be similar: all, or enough to join their classes."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rest = set(), []

        def settled(rows: pa.Table) -> pa.RecordBatch:
            pairs = set(zip(*_pairs_in_reach(rows, joining).tolist())) - seen
            if len(seen) > REMEMBERED:
                seen.clear()
            seen.update(pairs)
            return pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            rows = pa.Table.from_batches([*rest, batch]).combine_chunks()
            group = np.stack([rows[name].to_numpy() for name in ("key", "low", "high")])
            starts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1).tolist()]
            for begin, end in zip(starts, starts[1:]):
                yield settled(rows.slice(begin, end - begin).combine_chunks())
            rest = rows.slice(starts[-1]).to_batches()  # the next batch may go on with this group
        if rest:
            yield settled(pa.Table.from_batches(rest).combine_chunks())

    members = met.join(classes, "set_id")
    crowds = members.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most"),
                                        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).filter(
        "least < most").select("key", "blocks")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("low"), F.greatest(other, F.col("block")).alias("high")))
    rows = members.join(crowds, "key").withColumn("block", block).select(
        "key", "set_id", "class", "block", F.inline(tasks)).join(sets.select("set_id", "n", "sketch"), "set_id")
    return rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(
        compared, "a long, b long").distinct()


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after those of linked sets (``a``, ``b``) have merged."""
    if links.isEmpty():
        return classes
    for side in ("a", "b"):
        links = links.join(classes.withColumnRenamed("set_id", side), side).drop(side).withColumnRenamed("class", side)
    merged = connected(links)
    turned = stored(classes.join(merged.withColumnRenamed("id", "class"), "class", "left").select(
        "set_id", F.coalesce("root", "class").alias("class")), "classes")
    discard(merged, classes)
    return turned


def similar_classes(docs: DataFrame, span: int, keys: Callable[[np.ndarray], np.ndarray],
                    least_equal: int) -> DataFrame:
    """The class of every row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key``.

    ``keys`` gives the keys of a set; two sets are compared when they share
    ``least_equal`` of them.  ``component_id`` is the smallest id in the class
    that is not null.  One document of each class is ``kept``; rows equal in id
    and text count as one document.
    """
    described = stored(document_sets(docs, span, keys), "sets")
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = stored(described.filter("set_id is not null").groupBy("set_id").agg(
        F.min(own).alias("doc"), F.first("keys").alias("keys")), "distinct-sets")

    entries = distinct.select("set_id", F.explode("keys").alias("key"))
    crowds = entries.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select("key")
    met = stored(entries.join(crowds, "key"), "met")
    company = stored(met.groupBy("set_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_equal).select(
        "set_id", F.col("set_id").alias("class")), "classes")
    wanted = stored(distinct.join(company, "set_id", "left_semi").select("set_id", "doc.doc_id", "doc.text_key"), "wanted")
    sets = stored(_full_sets(docs, wanted, span), "shingles")
    discard(wanted)

    # Each set and the hub that it meets most often.
    hub = F.max(F.struct(F.xxhash64("set_id").alias("rank"), F.col("set_id").alias("hub"))).alias("top")
    members = met.join(company, "set_id").select("key", "set_id")
    star = members.join(members.groupBy("key").agg(hub).select("key", "top.*"), "key").filter("set_id != hub").groupBy(
        "set_id", "hub", "rank").count().filter(F.col("count") >= least_equal)
    star = star.groupBy("set_id").agg(F.max(F.struct("count", "rank", "hub")).alias("top")).select(
        F.least("set_id", "top.hub").alias("a"), F.greatest("set_id", "top.hub").alias("b")).distinct()
    likely = stored(_possible(stored(star, "stars"), sets), "pairs")
    classes = _merged(company, stored(_verified(likely, sets), "links"))
    likely = stored(_left_over(met, classes, sets, joining=True), "pairs")
    links = stored(_verified(likely, sets), "links")
    classes = _merged(classes, links)
    # Classes apart that can still have a link between them both lost one of these pairs.
    lost = likely.join(links, ["a", "b"], "left_anti").select(F.explode(F.array("a", "b")).alias("set_id"))
    lost = stored(lost.join(classes, "set_id").select("class").distinct(), "open-classes")
    if not lost.isEmpty():
        likely = stored(_left_over(met, classes.join(lost, "class"), sets, joining=False), "pairs")
        classes = _merged(classes, stored(_verified(likely, sets), "links"))
    discard(sets, met)

    first = distinct.select("set_id", "doc").join(classes, "set_id", "left").withColumn(
        "class", F.coalesce("class", "set_id"))
    named = first.groupBy("class").agg(F.min("doc").alias("keep"))
    names = stored(first.join(named, "class").select("set_id", "keep"), "names")
    discard(distinct, classes)
    return described.drop("keys").join(names, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("keep.doc_id", "doc_id").alias("component_id"),
        (F.col("keep").isNull() | (F.col("keep") == own)).alias("kept"), "text_key")


def drop_similar(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The kept documents of ``classes``, with all their columns."""
    dropped = stored(classes.filter("not kept").select(
        F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key")).distinct(), "dropped")
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.xxhash64("text") == F.col("own_key")),
                     "left_anti")
