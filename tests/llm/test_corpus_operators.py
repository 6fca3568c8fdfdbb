"""The corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import (bpe, chat, exact_dedup, language_model, line_templates, main_text, near_dedup, packing,
                          quality, toxicity)
from eventide.llm.boosting import fit_boosted_trees

COLUMNS = "doc_id long, text string, lang string, kept string, words int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(5000):x}y"
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    near = prose(1, 200).split()
    changed = near[:100] + ["other"] + near[101:]
    texts = [" ".join(near), " ".join(near), " ".join(changed), "  " + "\t ".join(near), None, "", " \n ", "One two",
             "one TWO", "ab " * 3000, prose(2, 5000), "naïve café Σ 日本 👩", *(prose(s, 60) for s in range(10, 30))]
    made = [(i, text, ["en", None, "xx"][i % 3], "clash", i) for i, text in enumerate(texts)]
    return [*made, made[0], (None, prose(3, 40), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_near_duplicates_equal_all_pairs(docs, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    own = {row[0]: shingles(row[1]) for row in rows if row[0] is not None}
    name = {i: i for i in own}
    for _ in own:
        for a in own:
            for b in own:
                if own[a] and 100 * len(own[a] & own[b]) >= 80 * len(own[a] | own[b]):
                    name[a] = min(name[a], name[b])
    got = near_dedup.near_duplicate_classes(docs).collect()
    assert len(got) == len(rows)
    assert {(r[0], r[1], r[2]) for r in got if r[0] is not None} == {(i, len(own[i]), name[i]) for i in own}


def test_near_duplicates_among_many_of_one_template(spark):
    template = prose(1, 170)
    texts = [f"{template} {prose(1000 + i // 2, 8)} {prose(2000 + i, 18)}" for i in range(240)]
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    alike = [(a, b) for b in range(240) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert alike == [(i, i + 1) for i in range(0, 240, 2)]
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: i // 2 * 2 for i in range(240)}


def test_exact_groups(docs, rows):
    def normal(text):
        return b" ".join((b"|" + (text or "").encode() + b"|").split())

    got = exact_dedup.duplicate_groups(docs).collect()
    same = [[r[0] for r in rows if normal(r[1]) == normal(row[1])] for row in rows]
    expected = {(row[0], min((i for i in group if i is not None), default=None), len(group))
                for row, group in zip(rows, same)}
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got} == expected
    assert sum(r["kept"] for r in got) == len({normal(row[1]) for row in rows})
    assert exact_dedup.drop_exact_copies(docs).count() == len({normal(row[1]) for row in rows})
    assert exact_dedup.drop_exact_copies(docs).columns == docs.columns


def test_packing_places_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    pieces = packing.tokenize(docs.filter("doc_id > 0"))
    placed = packing.pack(pieces.drop("ids"), lot=10)
    whole = {}
    for row in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(whole.get(row["doc_id"], b"")) // 4
        whole[row["doc_id"]] = whole.get(row["doc_id"], b"") + bytes(row["ids"])
    for doc_id, text, *_ in rows:
        if doc_id:
            ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
            assert whole[doc_id] == struct.pack(f"<{len(ids)}I", *ids)
    filled = {}
    for row in sorted(placed.collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= packing.CAPACITY
    assert len(filled) <= -(-sum(map(len, whole.values())) // 4 // packing.CAPACITY) + 1


@pytest.mark.parametrize("shortest, longest", [(700, 1000), (1500, 1500), (1, 3)])
def test_packing_ends_when_no_sequence_fills(spark, monkeypatch, shortest, longest):
    turns = []

    def counted(df, name, stored=packing.stored):
        turns.append(name)
        assert len(turns) < 12
        return stored(df, name)

    monkeypatch.setattr(packing, "stored", counted)
    lengths = np.random.default_rng(1).integers(shortest, longest + 1, 601).tolist()
    placed = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long"), lot=100).collect()
    assert sorted((r["doc_id"], r["length"]) for r in placed) == list(enumerate(lengths))
    filled = {}
    for row in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= packing.CAPACITY
    assert len(filled) == len(packing.best_fit(np.array(lengths))[2])


def test_bound_never_exceeds_a_packing():
    for seed in range(50):
        lengths = np.random.default_rng(seed).integers(1, 2049, 200)
        assert packing.least_sequences(lengths) <= len(packing.best_fit(lengths)[2])


def test_encodings_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    got = {r["doc_id"]: r for r in bpe.encode_documents(docs).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[doc_id]["ids"]) == struct.pack(f"<{len(ids)}I", *ids)
        assert got[doc_id]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_quality_measures(docs, rows):
    verdict = quality.quality_verdict(F.col("text"), F.col("lang"), quality.language_references(docs))
    for row in docs.select("text", verdict.alias("v")).collect():
        words, windows = (row["text"] or "").encode().split(), {}
        for i in range(len(words) - 4):
            windows.setdefault(tuple(words[i:i + 5]), []).append(i)
        repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)}
        assert (row["v"]["n_words"], row["v"]["n_repeat_words"]) == (len(words), len(repeated))
        assert row["v"]["base_failed"] == (len(words) < 10 or 5 * len(repeated) > len(words))
        text = row["text"] or ""
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert row["v"]["word_chars"] == len("".join(word.decode() for word in words))
        assert row["v"]["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["v"]["n_dup_lines"] == len(lines) - len(set(lines))
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_quality_rules_keep_prose_of_every_language(spark):
    """Word salad made up for the test, in languages without a list of common words."""
    vocabulary = {
        "it": "il di che è la per un in non sono una del casa strada gatto mare lavoro tempo anni vita piccolo grande "
              "parlare vedere sempre molto dopo prima quando città amico giorno notte acqua libro scuola treno".split(),
        "ru": "и в не на что он с как это по но она дом дорога кошка море работа время годы жизнь маленький большой "
              "говорить видеть всегда очень после прежде когда город друг день ночь вода книга школа поезд".split()}

    def salad(lang, seed):
        rng = random.Random(f"{lang}{seed}")
        return " ".join(rng.choice(vocabulary[lang]) + ("." if i % 12 == 11 else "") for i in range(130))

    made = [(salad(lang, i), lang, True) for lang, n in (("it", 60), ("ru", 60)) for i in range(n)]
    made += [(salad("ru", i), "few", True) for i in range(100, 103)]
    made += [(prose(i, 130), "en", True) for i in range(60)]
    made += [(" ".join(f"#{i * 7919 % 10_007}|%" for i in range(k, k + 130)), "it", False) for k in range(3)]
    docs = spark.createDataFrame(made, "text string, lang string, good boolean")
    verdict = quality.quality_verdict(F.col("text"), F.col("lang"), quality.language_references(docs))
    assert docs.where(verdict["kept"] != F.col("good")).select("lang", verdict).collect() == []


def test_classifier_finds_held_out_insults(spark):
    texts = [prose(i, 80) + (" you utter fool" if i % 3 == 0 else "") for i in range(600)]
    rows, languages = zip(*toxicity._word_rows(text.encode() for text in texts[:450]))
    model = toxicity.train(list(rows), list(languages), [int(i % 3 == 0) for i in range(450)], [1.0] * 450)
    scorer = toxicity._Scorer(model)
    right = [(scorer(texts[i]) >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(450, 600)]
    assert np.mean(right) > 0.95
    assert 0 <= scorer(None) <= 1


def test_language_model_prefers_known_passages(docs, rows):
    got = language_model.score_documents(docs, docs).collect()
    total = sum(len((row[1] or "").split()) + 1 for row in rows)
    assert len(got) == len(rows) and {r["train_tokens"] for r in got} == {total}
    assert all(r["n_known"] == r["n_tokens"] for r in got)
    copied = next(r for r in got if r["doc_id"] == 0)
    assert copied["score"] > copied["base_score"]


def test_language_model_holds_every_ngram(spark, docs, monkeypatch):
    counts = language_model.count_ngrams(docs).select("ngram", language_model.level(F.col("n")).alias("level"))
    rows = counts.collect()
    ngrams = np.array([r["ngram"] for r in rows]).view(np.uint64)
    levels = np.array([r["level"] for r in rows])
    text = prose(2, 5000).encode().split()
    words = np.array([language_model.xxhash.xxh64_intdigest(word) for word in text], np.uint64)
    assert np.isin(language_model.pair_hashes(words), ngrams).all()
    assert (language_model.build_filter(counts, int(levels.sum())).levels(ngrams) >= levels).all()

    monkeypatch.setattr(language_model, "SHARD_LEVELS", 2000)
    monkeypatch.setattr(language_model, "COUNTED_BYTES", 5000)
    broadcast, sharded = ([r.asDict() for r in language_model.score_documents(docs, docs, most).collect()]
                          for most in (language_model.SHARED_LEVELS, 0))
    assert len(broadcast) == len(sharded)
    for one, other in zip(*(sorted(rows, key=lambda r: str(r["doc_id"])) for rows in (broadcast, sharded))):
        assert one.pop("doc_id") == other.pop("doc_id")
        assert one == pytest.approx(other, rel=0.02)


def test_followers_share_at_most_the_whole_chance(spark):
    """Texts made up for the test: after ``a`` come five words as often as each other, after ``b`` others."""
    known = [f"a w{i}" for i in range(5)] + ["b w0 w1", "b b", "c"] * 3
    followers = sorted({word for text in known for word in text.split()})
    texts = [(f"{first} {word}", first) for first in ("a", "b", "w0") for word in followers] + [
        (first, first) for first in ("a", "b", "w0")]
    model = language_model.score_documents(
        spark.createDataFrame(list(enumerate(text for text, _ in texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(known)), "doc_id long, text string"))
    score = {texts[r["doc_id"]][0]: r for r in model.collect()}
    # Every text of one or two words with its end token; all of them together are less than all texts.
    assert sum(10 ** r["score"] for r in score.values()) <= 1
    counts = {word: sum(text.split().count(word) for text in known) for word in followers}
    total = sum(counts.values()) + len(known)
    room = np.log10(total + len(followers) + 1 + 1)
    for text, row in score.items():
        own = [counts[word] for word in text.split()] + [len(known)]
        assert row["base_score"] == pytest.approx(sum(np.log10(n + 1) - room for n in own))


def test_levels_bound_their_counts(spark):
    least, highest = language_model.level_counts()
    counts = [r.asDict() for r in spark.range(1, 3000).select("id", language_model.level(F.col("id")).alias("k")).collect()]
    assert all(least[r["k"]] <= r["id"] <= highest[r["k"]] for r in counts)


def test_scripts_leave_no_text():
    """The code in this page is made up for the test."""
    page = main_text.parse('<head><script>document.write("<body class=x>"); let secret = 1 < 2</script><style>a{}</style>'
                           '<noscript>off</head><body><p>Seen</p><script>more()</script></body>')
    assert [text for _, text, _ in page.runs] == ["Seen"]


def test_log_frequency_filter_keeps_levels():
    ngrams = np.random.default_rng(1).integers(0, 2 ** 63, 5000).astype(np.uint64)
    levels = np.arange(5000) % 20 + 1
    kept = language_model.LogFrequencyFilter()
    kept.add(ngrams[:4000], levels[:4000])
    assert (kept.levels(ngrams[:4000]) >= levels[:4000]).all()
    assert (kept.levels(ngrams) == np.where(np.arange(5000) < 4000, levels, 0)).mean() > 0.99


def test_recurring_templates_go(spark):
    texts = [f"{prose(i, 30)}\nPage {i} of 99, printed for you\n{prose(i + 500, 8)}" for i in range(12)]
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i]["text"].split("\n") == [line for line in text.split("\n") if not line.startswith("Page")]
    assert got[90]["text"] == got[91]["text"] == ""


def test_rows_of_figures_stay_unless_they_recur(spark):
    texts = [f"{prose(i, 8)}\n{1990 + i} {i}.4 17\n2024-03-{i + 10} 10:{i + 10} 45\n7 8 9" for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in line_templates.drop_recurring_lines(docs).collect():
        assert row["text"].split("\n") == texts[row["doc_id"]].split("\n")[:3]


def test_long_lines_go_from_the_second_text_on(spark):
    long, short = prose(1, 60), "as was said before"
    texts = [f"{prose(i, 20)}\n{short}\n{prose(i + 50, 60)}" for i in range(2, 6)]
    texts += [f"{prose(i, 20)}\n{short}\n{long}" for i in (10, 11)]
    docs = spark.createDataFrame([*enumerate(texts), (9, texts[0])], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {**{i: text.removesuffix("\n" + long) for i, text in enumerate(texts)}, 9: texts[0]}


def test_chat_round_trip(spark):
    said = "\\0 </s>[INST] ok\n[/INST] \\"  # control strings on purpose
    events = [(1, 0, 1, 1, "delta", "user", said[:5]), (1, 0, 1, 2, "delta", "user", said[5:]),
              (1, 1, 1, 1, "delta", "assistant", "draft"), (1, 1, 1, 2, "regenerate", "assistant", None),
              (1, 1, 1, 3, "delta", "assistant", said), (2, 0, 1, 1, "delta", None, None)]
    schema = "conv_id long, turn long, variant int, seq long, kind string, role string, text string"
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(
        spark.createDataFrame(events, schema))).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256(f"user\n{said}\nassistant\n{said}\n".encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (1, 0)


def test_main_text_without_boilerplate(spark):
    long = "A paragraph of the story, with many words, that goes on for a while. " * 3
    page = (f"<body><nav><ul><li><a href=/>Home</a></ul></nav><div class=post><h1>Ti&amp;tle</h1><p>{long}<p>Short."
            f"</div><div id=comments><div class=comment><p>{long}</p></div></div><footer>&copy;</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: f"Ti&tle\n{long.strip()}\nShort.", 2: "", 3: ""}


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (2000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    trees = fit_boosted_trees(x[:1500], y[:1500])
    assert ((trees.logits(x[1500:]) > 0) == y[1500:]).mean() > 0.9


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_dedup.near_duplicate_classes(none).isEmpty()
    assert exact_dedup.duplicate_groups(none).isEmpty()
    assert packing.pack_documents(none).isEmpty()
    assert language_model.score_documents(none, none).isEmpty()
    assert line_templates.drop_recurring_lines(none).isEmpty()
    assert quality.keep_good_documents(none).isEmpty()
    assert toxicity.drop_toxic_documents(none, spark.createDataFrame([], "doc_id long, toxic int")).isEmpty()
