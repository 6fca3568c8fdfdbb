"""Property tests: the bucketed scan equals a sequential model for any bucket
width and any input partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-1000, 1000) | st.none()),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 25), parts=st.integers(1, 7))
def test_running_scan_matches_sequential_model(spark, rows, width, parts):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq long, v long").repartition(parts)
    out = running(df, ["k"], [F.col("seq")],
                  [Running("total", "sum", F.col("v")), Running("n", "count", F.lit(1)),
                   Running("best_before", "max", F.col("v"), inclusive=False)],
                  (F.col("seq") / width).cast("long"))
    got = {r["seq"]: (r["total"], r["n"], r["best_before"]) for r in out.collect()}
    totals, counts, best = {}, {}, {}
    for k, seq, v in data:
        before = best.get(k)
        if v is not None:
            totals[k] = totals.get(k, 0) + v
            best[k] = v if before is None else max(before, v)
        counts[k] = counts.get(k, 0) + 1
        assert got[seq] == (totals.get(k), counts[k], before)
