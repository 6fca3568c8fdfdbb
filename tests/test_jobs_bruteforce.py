"""Jobs without a SQL statement, checked against plain-Python models of their
definitions on the small tables (including the copy with odd rows)."""

import collections
import math
import os

import pyarrow.parquet as pq
import pytest

from eventide.plans import cells, edit_keyed, edit_windows, metrics, words

FOLDERS = ["sf0.001", "odd"]


def _rows(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_active_editors_approx_within_bound(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = collections.defaultdict(set)
    edits = collections.Counter()
    for r in _rows(data_dir, "edit_events"):
        if r["ts"] is not None and r["user"] is not None:
            exact[_hour(r["ts"])].add(r["user"])
            edits[_hour(r["ts"])] += 1
    got = {r["window_start"]: r for r in edit_windows.hourly_active_editors_approx(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for hour, users in exact.items():
        row = got[hour.replace(tzinfo=None)]
        assert row["edits"] == edits[hour]
        assert abs(row["editors_est"] - len(users)) <= 0.05 * len(users)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_words_approx_within_bound(spark, data_root, folder):
    import re
    data_dir = os.path.join(data_root, folder)
    exact, tokens = collections.defaultdict(set), collections.Counter()
    for r in _rows(data_dir, "text_lines"):
        day = r["ts"].date()
        for w in re.split(r"[^A-Za-z0-9_]+", r["value"].lower()):
            if w:
                exact[day].add(w)
                tokens[day] += 1
    got = {r["day_start"].date(): r for r in words.distinct_words_approx(spark, data_dir).collect()}
    for day in exact:
        assert got[day]["tokens"] == tokens[day]
        assert abs(got[day]["words_est"] - len(exact[day])) <= 0.05 * len(exact[day])


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_editors_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    counts = collections.Counter(r["user"] for r in _rows(data_dir, "edit_events") if r["user"] is not None)
    total = sum(counts.values())
    got = {r["user"]: r["edits_est"] for r in edit_keyed.heavy_editors_approx(spark, data_dir).collect()}
    for user, c in counts.items():
        if c >= 0.01 * total:
            assert user in got
        if c < 0.005 * total:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_metric_quantiles_rank_bound(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    groups = collections.defaultdict(list)
    for r in metrics.valid_reading_rows(spark, data_dir):
        groups[(r["host_ip"], r["name"], r["event_ms"] // 86_400_000)].append(r["used_percent"])
    got = metrics.metric_quantiles_approx(spark, data_dir).collect()
    assert len(got) == len(groups)
    for row in got:
        day = int(row["day_start"].timestamp()) // 86_400
        values = sorted(groups[(row["host_ip"], row["name"], day)])
        n = len(values)
        assert row["readings"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_count_trigger_evict_after_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    per_user = collections.defaultdict(list)
    for r in sorted(_rows(data_dir, "edit_events"), key=lambda r: r["seq"]):
        if r["user"] is not None:
            per_user[r["user"]].append(r)
    expected = set()
    for user, rows in per_user.items():
        window, fresh, pane = [], 0, 0
        for r in rows:
            window.append(r)
            fresh += 1
            if fresh == 5:
                expected.add((user, pane, len(window), window[0]["seq"], window[-1]["seq"],
                              sum(x["byte_diff"] or 0 for x in window)))
                pane += 1
                fresh = 0
                window = window[-2:]
    got = {tuple(r) for r in edit_keyed.count_trigger_evict_after(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_lines_to_cells_keys(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines = {r["seq"]: r["value"] for r in _rows(data_dir, "text_lines")}
    got = words.lines_to_cells_seq_key(spark, data_dir).collect()
    assert {r["seq"]: r["value"] for r in got} == lines
    assert len({r["row_key"] for r in got}) == len(got)
    shards = collections.defaultdict(list)
    for r in got:
        assert (r["family"], r["qualifier"]) == ("hello", "hello")
        shard, n = r["row_key"].split("-")
        assert int(shard) >= 0
        shards[shard].append(int(n))
    for ns in shards.values():
        assert sorted(ns) == list(range(len(ns)))


def _current(rows, family, qualifier):
    best = {}
    for r in rows:
        if r["family"] == family and r["qualifier"] == qualifier:
            k = r["row_key"]
            cand = (r["version"], r["value"])
            if k not in best or cand > best[k]:
                best[k] = cand
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_cells_prefix_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    best = _current(_rows(data_dir, "wide_cells"), "info", "bar")
    expected = {(k.decode("utf-8", "replace"), v.decode("utf-8", "replace")) for k, (_, v) in best.items()
                if v.decode("utf-8", "replace").startswith("store")}
    got = {tuple(r) for r in cells.scan_cells_prefix(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_profile_lookup_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    cell_rows = _rows(data_dir, "wide_cells")
    current = {q: _current(cell_rows, "profile", q) for q in ("email", "city", "tier")}
    expected = set()
    for u in _rows(data_dir, "app_users"):
        key = u["username"].encode("utf-8")
        vals = [current[q][key][1].decode("utf-8", "replace") if key in current[q] else None
                for q in ("email", "city", "tier")]
        expected.add((u["id"], u["username"], *vals))
    got = {tuple(r) for r in cells.user_profile_lookup(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_to_cells_model(spark, data_root, folder):
    import json
    data_dir = os.path.join(data_root, folder)
    expected = set()
    for r in _rows(data_dir, "metric_messages"):
        try:
            doc = json.loads(r["value"].decode("utf-8"))
        except (AttributeError, UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        name, ts = doc.get("name"), doc.get("timestamp")
        used = (doc.get("fields") or {}).get("used_percent") if isinstance(doc.get("fields"), dict) else None
        if not (isinstance(name, str) and name and isinstance(ts, int) and not isinstance(ts, bool)):
            continue
        if not isinstance(used, (int, float)) or isinstance(used, bool):
            continue
        ms = int(r["timestamp"].timestamp()) * 1000 + r["timestamp"].microsecond // 1000
        key = ms.to_bytes(8, "big", signed=True) + r["partition"].to_bytes(4, "big", signed=True) \
            + r["offset"].to_bytes(8, "big", signed=True)
        expected.add((key, "info_stream", "test", repr(float(used)), ms))
    got = {(bytes(r["row_key"]), r["family"], r["qualifier"], r["value"], r["version"])
           for r in metrics.stream_to_cells(spark, data_dir).collect()}
    assert got == expected
