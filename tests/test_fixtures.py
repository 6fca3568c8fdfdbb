"""Golden cases on small rows built here: tokenizer edge cases, window sums,
count windows, sessions, watermarks and the small operator examples."""

import datetime

from pyspark.sql import functions as F

from eventide.functions.text import whitespace_tokens, word_tokens
from eventide.operators.eventtime import bounded_watermark, lateness_class, punctuated_watermark
from eventide.operators.panes import count_trigger_evict_after, fire_and_purge_on
from eventide.operators.routing import select_tags, tag, union_all
from eventide.operators.scan import Running, running
from eventide.operators.sequential import fold_sorted
from eventide.operators.windows import sessions, sliding_count_windows, tumbling_count_windows
from eventide.plans.products import latest_prices
from eventide.plans.words import format_word_counts

UTC = datetime.timezone.utc


def _ts(seconds):
    return datetime.datetime(2026, 3, 1, tzinfo=UTC) + datetime.timedelta(seconds=seconds)


def test_word_split_edge_cases(spark):
    cases = ["a,b--", "--a", "", "--", "café x", "To be, or not to be,--that is the question:--"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(word_tokens(F.col("s"))).collect()]
    assert got[:5] == [["a", "b"], ["", "a"], [""], [], ["caf", "x"]]
    assert got[5] == ["to", "be", "or", "not", "to", "be", "that", "is", "the", "question"]


def test_whitespace_split_keeps_inner_empties(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("   ",), ("A\tb",)], "s string")
    got = [r[0] for r in df.select(whitespace_tokens(F.col("s"))).collect()]
    assert got == [["a", "", "b"], [""], [], ["A", "b"]]


def test_format_word_counts(spark):
    df = spark.createDataFrame([("to", 3)], "word string, count long")
    assert format_word_counts(df).first()[0] == "to : 3"


def _window_input(spark):
    values = [3, 4, 6, 6, 4, 3, 8, 11]
    rows = [("k", i, _ts(60 + 30 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, seq long, ts timestamp, value long")


def test_tumbling_and_sliding_sums(spark):
    df = _window_input(spark)
    tumbling = df.groupBy(F.window("ts", "60 seconds")).agg(F.sum("value").alias("s")).orderBy("window")
    assert [r["s"] for r in tumbling.collect()] == [7, 12, 7, 19]
    sliding = df.groupBy(F.window("ts", "60 seconds", "30 seconds")).agg(F.sum("value").alias("s")) \
        .orderBy("window")
    assert [r["s"] for r in sliding.collect()] == [3, 7, 10, 12, 10, 7, 11, 19, 11]


def test_count_windows(spark):
    df = _window_input(spark)
    tumbling = tumbling_count_windows(df, ["key"], "seq", 3, [F.sum("value").alias("s")]).orderBy("window_index")
    assert [r["s"] for r in tumbling.collect()] == [13, 13]
    sliding = sliding_count_windows(df, ["key"], "seq", 4, 3, [F.sum("value").alias("s")]).orderBy("fire_seq")
    assert [(r["rows"], r["s"]) for r in sliding.collect()] == [(3, 13), (4, 19)]


def test_sessions_merge_at_exact_gap(spark):
    rows = [("a", 1, _ts(0)), ("a", 2, _ts(5)), ("a", 3, _ts(11)), ("b", 4, _ts(0))]
    df = spark.createDataFrame(rows, "key string, seq long, ts timestamp")
    out = sessions(df, ["key"], "ts", 5_000_000, "seq")
    got = {(r["key"], r["seq"]): r["session_id"] for r in out.collect()}
    assert got[("a", 1)] == got[("a", 2)] != got[("a", 3)]
    assert got[("b", 4)] == 1


def test_bounded_watermark_lateness(spark):
    # Arrival order of event seconds, no delay, 4-second windows: the watermark on
    # arrival is the largest earlier time; a window is closed once it reaches the end.
    times = [1, 3, 2, 7, 3, 5, 6, 9, 2]
    rows = [(i, _ts(t)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp")
    marked = bounded_watermark(df, "ts", "seq", 0).orderBy("seq")
    end = F.window("ts", "4 seconds").end
    out = marked.select("wm", lateness_class(F.col("wm"), end).alias("c"),
                        lateness_class(F.col("wm"), end, 4_000_000).alias("c4")).collect()
    assert [r["wm"] for r in out] == [None] + [_ts(t).replace(tzinfo=None) for t in [1, 3, 3, 7, 7, 7, 7, 9]]
    assert [r["c"] for r in out] == ["on_time"] * 4 + ["dropped"] + ["on_time"] * 3 + ["dropped"]
    assert [r["c4"] for r in out][4] == "late" and out[8]["c4"] == "dropped"


def test_punctuated_watermark_ignores_lower_markers(spark):
    rows = [(0, 10, True), (1, 5, False), (2, 7, True), (3, 20, False), (4, 12, True), (5, 1, False)]
    df = spark.createDataFrame(rows, "seq long, t long, marker boolean")
    out = punctuated_watermark(df, [F.col("seq")], F.col("seq"), F.col("marker"), F.col("t"))
    assert [r["wm"] for r in out.orderBy("seq").collect()] == [None, 10, 10, 10, 10, 12]


def test_running_scan_matches_window_across_buckets(spark):
    rows = [(k, i, (i * 7919) % 101 - 50) for i in range(400) for k in ("hot",)] + \
        [("cold", 1000 + i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    out = running(df, ["k"], [F.col("seq")], [Running("s", "sum", F.col("v")), Running("m", "max", F.col("v"),
                                                                                       inclusive=False)],
                  (F.col("seq") / 37).cast("long"))
    got = {r["seq"]: (r["s"], r["m"]) for r in out.collect()}
    total, best = {}, {}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        prev_best = best.get(k)
        total[k] = total.get(k, 0) + v
        assert got[seq] == (total[k], prev_best)
        best[k] = v if prev_best is None else max(prev_best, v)


def test_fire_and_purge(spark):
    rows = [("u", 1, "a", 1), ("u", 2, "rv x", 2), ("u", 3, "b", 4), ("u", 4, "rv", 8), ("u", 5, "c", 16)]
    df = spark.createDataFrame(rows, "user string, seq long, comment string, b long")
    out = fire_and_purge_on(df, ["user"], "seq", F.col("comment").startswith("rv"), [F.sum("b").alias("s")])
    assert sorted((r["pane_index"], r["first_seq"], r["last_seq"], r["s"]) for r in out.collect()) == \
        [(0, 1, 2, 3), (1, 3, 4, 12)]


def test_count_trigger_with_evictor(spark):
    rows = [("u", i, i) for i in range(1, 13)]
    df = spark.createDataFrame(rows, "user string, seq long, b long")
    out = count_trigger_evict_after(df, ["user"], "seq", every=5, keep=2, aggs=[F.sum("b").alias("s")])
    assert sorted((r["pane_index"], r["rows"], r["first_seq"], r["last_seq"]) for r in out.collect()) == \
        [(0, 5, 1, 5), (1, 7, 4, 10)]


def test_halving_reduce_example(spark):
    rows = [(1, i, p) for i, p in enumerate([10000, 20000, 40000])]
    df = spark.createDataFrame(rows, "id long, seq long, price long")

    def init(row):
        return row["price"], {"seq": row["seq"], "acc": row["price"]}

    def step(acc, row):
        total = acc + row["price"]
        acc = abs(total) // 2 if total >= 0 else -(abs(total) // 2)
        return acc, {"seq": row["seq"], "acc": acc}

    out = fold_sorted(df, ["id"], [F.col("seq")], step, init, "seq long, acc long")
    assert [r["acc"] for r in out.orderBy("seq").collect()] == [10000, 15000, 27500]


def test_latest_price_hash_example(spark):
    base = datetime.datetime(2026, 3, 1)
    rows = [(base + datetime.timedelta(seconds=s), 0, s, i, p) for s, i, p in [(1, 1, 100), (2, 2, -5), (3, 1, 250)]]
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, id long, price long")
    assert {(r["field"], r["value"]) for r in latest_prices(df).collect()} == {("1", "250"), ("2", "-5")}


def test_split_select_and_union(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 9)], "value int")
    tagged = df.withColumn("tags", tag([("even", F.col("value") % 2 == 0), ("big", F.col("value") > 4)]))
    assert sorted(r["value"] for r in select_tags(tagged, "tags", ["big"]).collect()) == [5, 6, 7, 8]
    assert union_all(df, df).count() == 16


def test_parallel_halving_fold_matches_sequential(spark):
    import random

    from eventide.operators.carried import halving_fold
    from eventide.operators.scan import Buckets

    rng = random.Random(7)
    rows, seq = [], 0
    for key, count in ((1, 900), (2, 40), (3, 1), (4, 130)):
        for _ in range(count):
            seq += 1
            price = rng.choice([rng.randint(-500_000, 500_000), rng.randint(0, 3), 10_000, -1])
            rows.append((key, seq, price))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, seq long, price long")
    out = halving_fold(df, "id", ["seq"], "price", Buckets((F.col("seq") / 25).cast("long"), 12))
    got = {r["seq"]: r["acc"] for r in out.collect()}
    expected, acc = {}, {}
    for key, s, price in sorted(rows, key=lambda r: r[1]):
        if key not in acc:
            acc[key] = price
        else:
            total = acc[key] + price
            acc[key] = total // 2 if total >= 0 else -((-total) // 2)
        expected[s] = acc[key]
    assert got == expected


def test_skewed_order_values_get_balanced_buckets(spark):
    from eventide.operators.scan import range_buckets

    # Made-up arrival keys: dense near zero plus a few huge outliers.
    rows = [("k", i, 1) for i in range(3000)] + [("k", 10 ** 15 + i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    buckets = range_buckets(df, F.col("seq"), rows_per_bucket=300)
    sizes = [r["count"] for r in df.groupBy(buckets.column.alias("b")).count().collect()]
    assert max(sizes) <= 4 * 300
    ordered = df.select("seq", buckets.column.alias("b")).orderBy("seq").collect()
    assert all(a["b"] <= b["b"] for a, b in zip(ordered, ordered[1:]))
    out = running(df, ["k"], [F.col("seq")], [Running("n", "count", F.lit(1))], buckets)
    assert sorted(r["n"] for r in out.collect()) == list(range(1, 3004))


def test_parallel_delta_trigger_matches_sequential(spark):
    import random

    from eventide.operators.carried import delta_trigger
    from eventide.operators.scan import Buckets

    rng = random.Random(11)
    rows, seq = [], 0
    for key, count in ((1, 900), (2, 60), (3, 1), (4, 200)):
        level = 0
        for _ in range(count):
            seq += 1
            level += rng.choice([0, 0, 150, -150, 900, -900, 2500, -2500])
            rows.append((key, seq, level + rng.randint(-400, 400)))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, seq long, price long")
    out = delta_trigger(df, "id", ["seq"], "price", Buckets((F.col("seq") / 23).cast("long"), 12), 1000)
    got = {(r["seq"], r["anchor_price"]) for r in out.collect()}
    expected, anchor = set(), {}
    for key, s, price in sorted(rows, key=lambda r: r[1]):
        if key not in anchor:
            anchor[key] = price
        elif abs(price - anchor[key]) > 1000:
            expected.add((s, anchor[key]))
            anchor[key] = price
    assert got == expected


def test_constant_and_rising_prices_have_short_summaries():
    import time

    from eventide.operators.carried import anchor_ends

    begin = time.monotonic()
    for prices in ([9999] * 200_000, list(range(200_000)), list(range(0, 20_000_000, 100))):
        firsts, ends = anchor_ends(prices, 1000)
        assert len(firsts) <= 2002
        for carried in (prices[0] - 5000, prices[0], prices[0] + 700):
            anchor = carried
            for price in prices:
                anchor = price if abs(price - anchor) > 1000 else anchor
            assert next((end for v, end in zip(firsts, ends) if abs(v - carried) > 1000), carried) == anchor
    assert time.monotonic() - begin < 20


def test_halving_is_exact_for_constant_and_huge_prices(spark):
    from eventide.operators.carried import halved, halving_fold
    from eventide.operators.scan import Buckets

    prices = {1: [9999] * 400, 2: [2 ** 62 + 1, -(2 ** 62) - 3, 2 ** 62 + 5] * 100, 3: [7, 8] * 150}
    rows = [(key, i, price) for key, own in prices.items() for i, price in enumerate(own)]
    df = spark.createDataFrame(rows, "id long, seq long, price long")
    out = halving_fold(df, "id", ["seq"], "price", Buckets(F.floor(F.col("seq") / 90), 5))
    expected = []
    for key, own in prices.items():
        acc = own[0]
        for i, price in enumerate(own):
            acc = halved(acc, price)
            expected.append((key, i, acc))
    assert sorted(map(tuple, out.select("id", "seq", "acc").collect())) == expected


def test_archive_manifest_adds_up_checksums(spark, data_root):
    import os
    import zlib
    from collections import Counter

    from eventide.plans.topics import topic_archive_manifest

    folder, sums = os.path.join(data_root, "odd"), Counter()
    for name in ("metric", "product", "user"):
        for r in spark.read.parquet(f"{folder}/{name}_messages.parquet").collect():
            sums[r["topic"], r["partition"]] += zlib.crc32(r["value"] or b"")
    manifest = topic_archive_manifest(spark, folder).groupBy("topic", "partition").agg(F.sum("checksum"))
    assert {(topic, partition): total for topic, partition, total in manifest.collect()} == dict(sums)


def test_side_outputs_route_by_name(spark):
    from eventide.operators.routing import side_outputs

    df = spark.createDataFrame([(1, "main"), (2, "late"), (3, "main")], "id int, route string")
    outputs = side_outputs(df, F.col("route"), ["main", "late"])
    assert sorted(r["id"] for r in outputs["main"].collect()) == [1, 3]
    assert [r["id"] for r in outputs["late"].collect()] == [2]
