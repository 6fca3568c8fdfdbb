"""Near-duplicate classes against a comparison of all pairs, on small rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import minhash, near_dedup, similar_sets

COLUMNS = "doc_id long, text string, lang string, set_id string, key int"


def shingles(text, span):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + span]) for i in range(max(len(words) - span + 1, 1))} if words else set()


def classes(texts, span):
    """The smallest id that links lead to, for each id."""
    own = {i: shingles(text, span) for i, text in texts.items()}
    near = {i: [j for j in own if own[i] and 100 * len(own[i] & own[j]) >= 80 * len(own[i] | own[j])] for i in own}
    name = {}
    for i in sorted(own):
        queue = [i]
        while queue:
            j = queue.pop()
            if j not in name:
                name[j] = i
                queue += near[j]
    return {i: (len(own[i]), name[i]) for i in own}


def prose(rng, n):
    return [f"w{rng.randrange(4000):x}" for _ in range(n)]


def family(rng, n, size, changes):
    """Texts that stray from one another by random changes."""
    words = prose(rng, size)
    for _ in range(n):
        own = list(words)
        for _ in range(rng.randrange(changes)):
            own[rng.randrange(size)] = "New" if rng.random() < 0.2 else f"n{rng.randrange(9999)}"
        yield " ".join(own)


@pytest.mark.parametrize("operator, span", [(near_dedup.near_duplicate_classes, 5), (minhash.minhash_classes, 2)])
def test_classes_equal_all_pairs(spark, monkeypatch, operator, span):
    monkeypatch.setattr(similar_sets, "BLOCK", 7)  # crowded keys are split into blocks
    rng = random.Random(span)
    texts = [None, "", " \n ", "One", "one", "One two", "one TWO", "one two three", "ab " * 3000, "naïve café Σ 日本 👩",
             *family(rng, 60, 120, 14), *family(rng, 40, 30, 5), *family(rng, 20, 700, 120), *family(rng, 12, 6, 2),
             *(" ".join(prose(rng, 90)) for _ in range(30)), " ".join(prose(rng, 20_000))]
    rows = [(i, text, None, "clash", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[12], (None, texts[12], None, None, None)], COLUMNS)
    got = operator(docs).collect()
    assert len(got) == len(rows) + 2
    want = classes(dict(enumerate(texts)), span)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == want
    assert {r["doc_id"] for r in got if r["kept"]} == {name for _, name in want.values()}
    assert {r["component_id"] for r in got if r["doc_id"] is None} == {want[12][1]}


@pytest.mark.parametrize("drop", [near_dedup.drop_near_copies, minhash.drop_minhash_copies])
def test_rows_without_or_with_shared_ids_are_told_apart_by_text(spark, drop):
    rng = random.Random(8)
    one, other, third = (" ".join(prose(rng, 60)) for _ in range(3))
    rows = [(None, one), (None, one + " end"), (None, other), (5, other + " end"), (5, third), (6, third)]
    kept = drop(spark.createDataFrame([(i, text, None, None, None) for i, text in rows], COLUMNS))
    assert kept.columns == ["doc_id", "text", "lang", "set_id", "key"]
    texts = sorted(r["text"].removesuffix(" end") for r in kept.collect())
    assert texts == sorted([one, other, third])


def test_template_just_below_the_threshold_emits_few_pairs(spark, monkeypatch):
    """Three hundred texts of one template, none similar to another, give no list of all pairs."""
    rng, compared = random.Random(3), []
    template = prose(rng, 160)
    texts = [" ".join(template + prose(rng, 24)) for _ in range(300)]
    assert not any(n for n, name in classes(dict(enumerate(texts[:60])), 5).values() if not n)

    def counted(pairs, sets, verified=similar_sets._verified):
        compared.append(pairs.count())
        return verified(pairs, sets)

    monkeypatch.setattr(similar_sets, "_verified", counted)
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert got.filter("doc_id = component_id").count() == 300
    assert sum(compared) < 300


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(5)
    for size in (3, 40, 2000):
        agree = []
        for _ in range(300):
            both = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            one, other = (np.unique(np.append(both, rng.integers(0, 1 << 63, size // 3, dtype=np.uint64) * np.uint64(2)))
                          for _ in range(2))
            agree.append((minhash.signature(one) == minhash.signature(other)).mean())
        assert abs(np.mean(agree) - size / (size + 2 * (size // 3))) < 0.05


@pytest.mark.parametrize("operator", [near_dedup.near_duplicate_classes, minhash.minhash_classes])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], COLUMNS)).collect() == []


def test_parity_distance_never_exceeds_the_difference():
    rng = np.random.default_rng(2)
    for size in (1, 5, 33, 500):
        one = np.unique(rng.integers(0, 1 << 62, size, dtype=np.uint64))
        other = np.unique(np.append(one[size // 3:], rng.integers(0, 1 << 62, size // 4, dtype=np.uint64)))
        if len(other) and len(similar_sets.parity_sketch(one)) == len(similar_sets.parity_sketch(other)):
            x, y = (int.from_bytes(similar_sets.parity_sketch(own)) for own in (one, other))
            assert (x ^ y).bit_count() <= len(np.setxor1d(one, other))
