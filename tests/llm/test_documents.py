"""Operators on documents against plain Python versions of what they compute."""

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import SCHEMA, frame, odd, phrase, rng, words
from trendlens.llm import language, line_dedup, mixing, piece_counts, repetition, sharding, shingle_join, token_store
from trendlens.llm.jobs import tokenizer_file


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# Repetition

def repeat_measures(text, min_repeat):
    w = words(text)
    best = [max((next((k for k in range(len(w)) if i + k >= len(w) or j + k >= len(w) or w[i + k] != w[j + k]), len(w))
                 for j in range(len(w)) if j != i), default=0) for i in range(len(w))]
    covered = lambda least: len({i + k for i, n in enumerate(best) if n >= least for k in range(n)})
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            covered(5), max([n for n in best if n >= 5], default=0), covered(min_repeat))


def test_repetition_equals_comparing_all_suffixes(spark):
    r = rng()
    texts = [phrase(r, r.randrange(70), 3) for _ in range(80)] + ["", None, "#é $\n#é $\n\n", "q " * 40, "a b c d e f\n" * 4]
    got = {row["doc_id"]: tuple(row)[1:] for row in repetition.repetition_measures(frame(spark, texts), 10).collect()}
    assert got == {i: repeat_measures(t, 10) for i, t in enumerate(texts)}


def test_quality_verdicts(spark):
    r = rng()
    clean, passage = phrase(r, 2000, 10**6), phrase(r, 120, 10**6)
    texts = [clean, "too short", "same words again and again " * 9, clean + " " + passage + " x " + clean[::-1] + " " + passage]
    got = {row["doc_id"]: (row["base_failed"], row["kept"]) for row in repetition.judge_quality(frame(spark, texts)).collect()}
    assert got == {0: (False, True), 1: (True, False), 2: (True, False), 3: (False, False)}


# Near duplicates

def linked_groups(rows):
    sets = {}
    for i, text in rows:
        w = words(lower(text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {(i, len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("common, block", [(64, 256), (6, 16)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, common, block):
    # The small limits send most groups through long lists and many blocks.
    monkeypatch.setattr(shingle_join, "COMMON", common)
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", block)
    r = rng()
    shared = phrase(r, 30)
    texts = [None, "", "a b", "A  b", "a b c"]
    for copies in (1, 2, 5, 40, 4, 3, 1, 2):
        base = phrase(r, r.choice([12, 60, 150])).split()
        for _ in range(copies):
            edited = list(base)
            for _ in range(r.randrange(5)):
                edited[r.randrange(len(edited))] = f"w{r.randrange(300)}"
            texts.append((shared + " " if r.random() < 0.4 else "") + " ".join(edited))
    got = {tuple(row) for row in shingle_join.near_duplicates(frame(spark, texts)).collect()}
    assert got == linked_groups(enumerate(texts))


def test_block_product_finds_every_link():
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(0, 40, 30)).astype(np.uint64) for _ in range(60)]
    links = shingle_join.product_links(sets, 60)
    group = list(range(60))
    for a, b in links:
        x, y = group[a], group[b]
        group = [x if g == y else g for g in group]
    for a in range(60):
        for b in range(60):
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b])):
                assert group[a] == group[b]
    assert len(links) == 60 - len(set(group))


# Line dedup

def without_lines(rows, min_docs, keep_first=False):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    places = defaultdict(dict)
    for i, text in rows:
        for line in (text or "").split("\n"):
            places[key(line)][i] = 1
    out, seen = {}, set()
    for i, text in sorted(rows):
        kept = []
        lines = (text or "").split("\n")
        for line in lines:
            k = key(line)
            if not k or len(places[k]) < min_docs or keep_first and k not in seen:
                kept.append(line)
            seen.add(k)
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_are_dropped(spark, keep_first):
    r = rng()
    texts = ["\n".join(r.choice([" Menu ", "menu", "\tHOME", "", "é", f"own {i}", f"few {i % 9}", "Menu"]) for _ in range(r.randrange(9)))
             for i in range(60)] + [None, ""]
    got = line_dedup.drop_shared_lines(frame(spark, texts), min_docs=6, keep_first=keep_first).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in got} == without_lines(list(enumerate(texts)), 6, keep_first)


def test_line_dedup_with_small_batches(spark):
    texts = [f"common\nown {i}\nrare {i // 9}" for i in range(80)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # so that most lines touch the edge of a batch
    try:
        got = line_dedup.drop_shared_lines(frame(spark, texts), min_docs=9).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {row["doc_id"]: tuple(row)[1:] for row in got} == without_lines(list(enumerate(texts)), 9)


# Token ids

def test_store_returns_the_ids_of_whole_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 50)
    r = rng()
    texts = [None, "", "It's  the end, isn't it?\n\n", "ΑΣ Σας İstanbul ǅ 123abc", "a<|endoftext|>b", "\x1cx\x85y"] + [phrase(r, r.randrange(120)) for _ in range(40)]
    path = str(tmp_path / "store")
    token_store.write_tokens(frame(spark, texts), path, tokenizer_file(), 2)
    got = {row["doc_id"]: row for row in token_store.read_tokens(spark, path).collect()}
    encoder, start = token_store.Tokenizer.from_file(tokenizer_file()), 0
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)
    index = spark.read.parquet(path + "/index").orderBy("start").collect()
    assert [x["start"] for x in index] == [sum(y["n_ids"] for y in index[:k]) for k in range(len(index))]


def test_word_encoder_matches_the_tokenizer_on_any_characters():
    # Made-up strings that mix scripts, combining marks, special tokens and control characters.
    encoder, plain = token_store.WordEncoder(tokenizer_file()), token_store.Tokenizer.from_file(tokenizer_file())
    latin = [chr(c) for c in range(0x300)]
    other = ["'s", "'T", "Σ", "e\u0301", "한", "İ", "1", "😀", "ǅ", "<|endoftext|>", "<|EndOfText|>", "\x01", " ", "\n"]
    random = rng(5)
    for turn in range(2000):
        pool = latin if turn % 2 else latin + 12 * other
        text = "".join(random.choice(pool) for _ in range(random.randint(0, 40)))
        want = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text) == want, repr(text)


def test_pieces_of_words_are_encoded_once(monkeypatch):
    encoder, asked = token_store.WordEncoder(tokenizer_file()), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda tokenizer, text: asked.extend(text.split()) or ids(tokenizer, text))
    texts = ["Word, other", "word. OTHER!", "(other) word,", "", "Ⱥ 漢 word"]
    got = encoder.encode_all(texts[:4]) + encoder.encode_all(texts)
    plain = token_store.Tokenizer.from_file(tokenizer_file())
    assert got == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts[:4] + texts]
    assert sorted(asked[:7]) == sorted(["word", "other", ",", ".", "!", "(", ")"])
    assert asked.count("word") == 1


def test_known_words_take_little_memory_between_tasks():
    encoder = token_store.WordEncoder(tokenizer_file())
    words = [f"word{n}" for n in range(50_000)]
    tracemalloc.start()
    with encoder.at_work():
        first = encoder.encode(" ".join(words))
        busy = tracemalloc.get_traced_memory()[0]
    idle = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert idle < busy / 2
    encoder._ids = None  # no word needs the tokenizer again
    with encoder.at_work():
        assert encoder.encode(" ".join(reversed(words + words[:9]))) and encoder.encode(" ".join(words)) == first


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, dtype=np.uint32).tobytes()
    assert token_store.from_planes(token_store.to_planes(ids)) == ids
    assert zlib.crc32(ids) == zlib.crc32(token_store.from_planes(token_store.to_planes(ids)))


# Mixing

def shares(totals, weights, most):
    """Share all words by weight, again and again, until no source is above its cap."""
    target, free, left = {}, set(totals), sum(totals.values())
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] >= most * totals[s]}
        if not full:
            return target | {s: level * weights[s] for s in free}
        target |= {s: most * totals[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def test_mix_reaches_targets(spark):
    r = rng()
    rows = [(i, phrase(r, r.randrange(1, 90)), None, r.choice(["a"] * 12 + ["b", "c", "Z", None]), None) for i in range(600)]
    rows += [(600, None, None, "only empty", None), (601, " ", None, "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix_sources(docs.repartition(5)).collect()))
    totals, taken, names = Counter(), Counter(), sorted({x["source"] for x in got}, key=lambda s: (s is None, s or ""))
    for row in got:
        assert row["size"] == len(words(row["text"])) and 0 <= row["times"] <= 3
        totals[row["source"]] += row["size"]
        taken[row["source"]] += row["times"] * row["size"]
    want = shares({s: totals[s] for s in names}, {s: i % 3 + 1 for i, s in enumerate(names)}, 3)
    for row in got:
        assert row["source_size"] == totals[row["source"]] and row["target"] == pytest.approx(want[row["source"]])
    for source in names:
        assert abs(taken[source] - want[source]) <= 1


def test_budget_is_fitted_exactly():
    r = np.random.default_rng(1)
    for _ in range(60):
        sizes = np.unique(r.integers(1, 50, 5))
        counts = r.integers(1, 5, len(sizes))
        budget = int(r.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.fit_budget(sizes, counts, budget)
        assert ((0 <= taken) & (taken <= counts)).all()
        rest = {0}
        start = counts * budget // (sizes * counts).sum()
        for s, n in zip(sizes, counts - start):
            rest = {x + k * s for x in rest for k in range(n + 1)}
        room = budget - (sizes * start).sum()
        assert (sizes * taken).sum() == (sizes * start).sum() + max(x for x in rest if x <= room)


def test_rare_lengths_keep_their_share():
    r = np.random.default_rng(1)
    sizes = np.unique(r.integers(15, 1500, 500))
    counts = np.ones(len(sizes), np.int64)
    budget = int(sizes.sum()) // 2
    taken = np.array([mixing.fit_budget(sizes, counts, budget, seed) for seed in range(60)])
    assert (taken @ sizes == budget).all()
    for part in np.array_split(taken, 5, axis=1):
        assert (abs(part.mean(axis=1) - 0.5) < 0.15).all()
    assert (abs(taken.mean(axis=0) - 0.5) < 0.35).all()


# Languages

def test_languages_of_held_out_and_mixed_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.train(docs.where(~language.held_out()))
    tests = docs.where(language.held_out())
    found = language.label_languages(tests, model).join(tests.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    by = {r["lang"]: r["text"] for r in docs.where("n_chars > 400").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    mixed = " ".join(by["de"].split()[:40] + by["es"].split()[:60])
    got = language.label_languages(frame(spark, [mixed, None, "", "12 !?", "Привет мир"]), model).orderBy("doc_id").collect()
    assert [s["lang"] for s in got[0]["spans"]] == ["de", "es"] and got[0]["lang_pred"] == "es" and 0.4 < got[0]["score"] < 0.9
    assert [(r["lang_pred"], r["score"]) for r in got[1:4]] == [("und", 0.0)] * 3
    assert got[4]["lang_pred"] in model.languages


def test_viterbi_equals_trying_every_path():
    from itertools import product
    r = np.random.default_rng(1)
    lengths = [0, 5, 1, 4, 0, 5]
    bounds, scores = np.append(0, np.cumsum(lengths)), r.normal(size=(15, 3))
    got = language.best_path(scores, bounds, 0.7)
    value = lambda rows, path: sum(rows[i][p] for i, p in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            best = max(value(scores[a:b], p) for p in product(range(3), repeat=b - a))
            assert value(scores[a:b], got[a:b].tolist()) == pytest.approx(best)


# Sharding

def test_shards_are_even_and_stable(spark):
    names = [f"n{i}" for i in range(10)]
    table, fewer = sharding.fill_table(names, 4099), sharding.fill_table(names[:-1], 4099)
    assert np.ptp(np.bincount(table)) <= 1
    assert (table == fewer)[table != 9].mean() > 0.8
    got = sharding.assign_shards(odd(spark), names).collect()
    assert len(got) == odd(spark).count() and all(r["shard"] in names for r in got)
    assert len({r["shard"] for r in got if r["doc_id"] is None}) == 1
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.fill_table(bad)
    with pytest.raises(ValueError):
        sharding.fill_table(["a"], 100)


# Word pieces

def longest_match(word, pieces):
    count, at = 0, 0
    while at < len(word):
        step = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in pieces), 0)
        if not step:
            return 1
        count, at = count + 1, at + step
    return count


def test_piece_counts_equal_greedy_matching(spark):
    r = rng()
    for _ in range(40):
        pieces = {"".join(r.choice("abc\n") for _ in range(r.randrange(1, 6))) for _ in range(12)}
        pieces = {p for p in pieces if "\n" not in p[:-1]}
        counter = piece_counts.PieceCounter(sorted(pieces))
        for _ in range(40):
            word = "".join(r.choice("abc") for _ in range(r.randrange(9)))
            assert counter.count(word) == longest_match(word + "\n", pieces), (word, pieces)
    tokenizer = piece_counts.Tokenizer.from_file(tokenizer_file())
    pieces = {p.replace("</w>", "\n") for p in tokenizer.get_vocab(with_added_tokens=False)}
    texts = ["The lower-cased café, isn't it?", None, "", phrase(r, 30)]
    got = {row["doc_id"]: row["n_pieces"] for row in piece_counts.count_pieces(frame(spark, texts), tokenizer_file()).collect()}
    for i, text in enumerate(texts):
        split = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text or ""))
        assert got[i] == sum(longest_match(w + "\n", pieces) for w, _ in split)


# Odd rows and empty tables

def test_odd_rows_and_empty_tables(spark, tmp_path):
    model = language.LanguageModel(["en", "fr"], np.zeros((language.BUCKETS, 2), np.float32), np.ones((language.N_SCRIPTS, 2), bool))

    def store(docs):
        path = str(tmp_path / str(id(docs)))
        token_store.write_tokens(docs, path, tokenizer_file(), 2)
        return token_store.read_tokens(spark, path)

    for run in (repetition.judge_quality, shingle_join.near_duplicates, line_dedup.drop_shared_lines, store, mixing.mix_sources,
                lambda d: language.label_languages(d, model), lambda d: piece_counts.count_pieces(d, tokenizer_file())):
        docs = odd(spark)
        got = run(docs).select("doc_id").collect()
        assert Counter(r["doc_id"] for r in got) == Counter(r["doc_id"] for r in docs.collect())
        assert run(docs.where("false")).count() == 0
    assert language.train(odd(spark).where("false")).languages == []
    empty = hashlib.sha256(b"").hexdigest()
    row = line_dedup.drop_shared_lines(frame(spark, [None])).select(F.sha2("text", 256), "n_lines", "n_dropped").first()
    assert tuple(row) == (empty, 1, 0)


def test_only_shingles_that_can_move_up_are_counted():
    shingles = np.arange(1000, dtype=np.uint64)
    late = np.zeros(1000, bool)
    assert not len(shingle_join.moved_up(shingles, late, 251))
    late[:5] = True
    few = shingle_join.moved_up(shingles, late, 251)
    assert few[0] == 251 and 5 <= len(few) < 50
    late[:251] = True
    assert len(shingle_join.moved_up(shingles, late, 251)) == 749
