"""Corpus operators against plain Python on small rows.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from viewrate.llm import blocks, contamination, language_id, near_duplicates, packing, preferences, quality_rules, sharding, substrings, token_counts
from viewrate.llm.markup import leaf_blocks
from viewrate.llm.page_text import main_text

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DRAW = random.Random(5)
NAMES = ["".join(DRAW.choices("abcdefghijklmnop", k=DRAW.randint(2, 11))) for _ in range(400)]
PASSAGE = " ".join(DRAW.choices(NAMES, k=45))


def _text(n: int) -> str:
    return " ".join(DRAW.choices(NAMES, k=n))


LONG = _text(300)
TEXTS = [
    None, "", " \n\t ", "one", "Four words of text", LONG, LONG, LONG.upper(), LONG.replace(" ", "\n", 40) + " and more", _text(40) + "\n" + PASSAGE + "\n" + _text(30),
    _text(60) + " " + PASSAGE, "same words " * 60, "É crit <|endoftext|> naïve ³ 漢字 🙂\x1c it's", _text(2500), _text(12) + " ### $$ *|* " + _text(8),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens string, sequence_id int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_library(docs, none):
    library = Tokenizer.from_file(VOCABULARY)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, VOCABULARY).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 512)
    assert token_counts.count_tokens(none, VOCABULARY).count() == 0


def test_packing_loses_nothing(docs, none):
    library = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack_documents(docs, VOCABULARY).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == i]
        assert own.length.sum() == len(ids) and (len(own) == 1 or (own.length[1:] == 2048).all())
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 2048 and (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert packing.pack_documents(none, VOCABULARY).count() == 0


def test_rows_without_an_id_are_dealt_to_all_islands(spark, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND", 100)
    rows = spark.createDataFrame([(None, _text(DRAW.randint(1, 6))) for _ in range(800)], "doc_id long, text string")
    packed = packing.pack_documents(rows, VOCABULARY, capacity=64).collect()
    assert len(packed) >= 800
    assert len({r.sequence_id >> 24 for r in packed if 0 <= r.sequence_id < 1 << 56}) > 4


@pytest.mark.parametrize("longest, share", [(20, 1.02), (40, None)])
def test_islands_meet_until_one_is_left_or_nothing_fits(spark, monkeypatch, longest, share):
    monkeypatch.setattr(packing, "ISLAND", 40)
    monkeypatch.setattr(packing, "ELITE", 1 / 2)
    island, turns = packing._island, []
    monkeypatch.setattr(packing, "_island", lambda capacity, turn, last: turns.append(last) or island(capacity, turn, last))
    least = 1 if share else 34
    pieces = [(i, 0, 0, DRAW.randint(least, longest), i) for i in range(1500)]
    monkeypatch.setattr(packing, "token_pieces", lambda *_: spark.createDataFrame(pieces, packing.PIECES))
    packed = packing.pack_documents(None, VOCABULARY, capacity=64).toPandas()
    assert sorted(packed.doc_id) == list(range(1500)) and packed.groupby("sequence_id").length.sum().max() <= 64
    sequences = packed.sequence_id.nunique()
    if share:
        assert len(turns) > 4 and sequences <= share * sum(p[3] for p in pieces) / 64 + 1
    else:
        assert len(turns) == 2 and sequences == 1500  # any two exceed a sequence, so a second round shows no gain


def test_crossover_keeps_every_item():
    length = [DRAW.randint(1, 90) for _ in range(300)]
    bins = packing.evolve(length, [], 100, random.Random(1))
    assert sorted(i for b in bins for i in b) == list(range(300)) and all(sum(length[i] for i in b) <= 100 for b in bins)


def test_near_duplicates_equal_all_pairs(docs, none):
    sets = []
    for text in TEXTS:
        words = _words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(none).count() == 0


def _crowd(n: int) -> list[str]:
    """Near copies of one text, near copies of those, and texts that share only a few words with them."""
    base, other = _text(60).split(), _text(60).split()
    changed = [[*base[: i % 50], f"new{i}", *base[i % 50 + 1 :]] for i in range(n // 2)]
    far = [[*base[:30], *other[: 20 + i % 9], *_text(3).split()] for i in range(n // 8)]
    mixed = [[*base[:6], *_text(30).split()] for _ in range(3 * n // 8)]
    return [" ".join(words) for words in changed + far + mixed]


def test_crowded_lists_are_sent_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 1500)
    monkeypatch.setattr(blocks, "PIVOT", 8)
    dealt, sent = blocks._dealt, []
    monkeypatch.setattr(blocks, "_dealt", lambda rows, compare: sent.append(rows.count()) or dealt(rows, compare))
    texts = _crowd(800)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    forest = blocks.Forest(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if 100 * shared >= 85 * (len(a) + len(sets[j]) - shared):
                forest.join(i, j)
    assert got == {i: forest.root(i) for i in range(len(sets))}
    assert sum(sent) < 100 * len(texts)  # every pair of blocks would take 350 rows a text


def test_repeated_passages_equal_a_scan(docs, none):
    seen: set = set()
    got = {r.doc_id: r for r in substrings.without_repeats(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = _words(text)
        gone = set()
        for at in range(len(words) - 19):
            run = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if run in seen else set()
            seen.add(run)
        assert _words(got[i].text) == [w for j, w in enumerate(words) if j not in gone]
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
    assert got[0].text is None and substrings.without_repeats(none).count() == 0


def test_a_hot_passage_and_a_hot_phrase_burden_no_task(spark, monkeypatch):
    """A passage in a third of all documents and a phrase in every one: no key gets more than a few of their paths."""
    monkeypatch.setattr(substrings, "slices", lambda batch: (batch.slice(i, 20) for i in range(0, len(batch), 20)))
    monkeypatch.setattr(substrings, "SAMPLED", 2)
    phrase = _text(8)
    texts = [f"{_text(25)} {phrase} {_text(25)}" + (f" {PASSAGE}" if i % 3 == 0 else "") for i in range(1500)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    met = [r[1] for r in substrings.word_paths(table).groupBy("anchor").count().orderBy("count", ascending=False).limit(3).collect()]
    assert met[0] <= 2 * 1500 / 20  # one path of the passage for each 20 documents that are read together
    left = {r.doc_id: r for r in substrings.without_repeats(table).collect()}
    assert all(left[i].text == t if i % 3 or not i else 45 <= left[i].n_removed <= 47 for i, t in enumerate(texts))  # the word before may be the same too


def test_leaks_tolerate_changed_words(spark, none):
    item = PASSAGE.split()
    changed = [*item[:6], "other", *item[7:20], "word", *item[21:]]
    rows = [(1, f"{_text(30)} {PASSAGE.upper()} {_text(20)}"), (2, f"{_text(9)} {' '.join(changed)}"), (3, _text(200)), (4, " ".join(item[:8])), (5, None), (None, PASSAGE)]
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, None), (9, "too short")], "item_id long, text string")
    found = contamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id, r.word, r.words, r.agreeing) for r in found.collect()) == [(1, 7, 30, 45, 45), (2, 7, 9, 45, 43)]
    assert contamination.leaks(none, benchmark).count() == 0


def test_leaks_equal_a_scan(spark):
    """Every item laid at every place of every text: stretches of 13 words of which at most two differ."""
    draw = random.Random(8)
    items = {i: draw.choices(NAMES[:60], k=draw.randint(13, 40)) for i in range(12)}
    texts = {}
    for d in range(60):
        words = draw.choices(NAMES[:60], k=draw.randint(0, 60))
        item = items[draw.randrange(12)]
        cut = item[draw.randrange(6) : len(item) - draw.randrange(6)]
        texts[d] = words + [w if draw.random() > 0.12 else draw.choice(NAMES) for w in cut] + draw.choices(NAMES, k=draw.randrange(9))
    want = {}
    for d, text in texts.items():
        for i, item in items.items():
            for shift in range(-len(item), len(text)):
                same = [0 <= shift + j < len(text) and text[shift + j] == w for j, w in enumerate(item)]
                inside = [0 <= shift + j < len(text) for j in range(len(item))]
                covered = {j for a in range(len(item) - 12) if all(inside[a : a + 13]) and sum(same[a : a + 13]) >= 11 for j in range(a, a + 13)}
                for a in covered - {j + 1 for j in covered}:
                    end = next(j for j in range(a, len(item) + 1) if j not in covered)
                    want[d, i] = max(want.get((d, i), (0, 0)), (end - a, sum(same[a:end])))
    found = contamination.leaks(spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string"),
                                spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))
    assert len(want) > 20 and {(r.doc_id, r.item_id): (r.words, r.agreeing) for r in found.collect()} == want


def test_short_items_leak(spark):
    items = {n: [f"{'abcdefghijkl'[n - 1]}{i}" for i in range(n)] for n in range(1, 13)}
    rows, want = [], set()
    for n, item in items.items():
        for at in [None, *range(n)]:  # whole, or with one word replaced
            rows.append((len(rows), " ".join([_text(3), *["other" if i == at else w for i, w in enumerate(item)], _text(3)])))
            if at is None or n >= 8:
                want.add((rows[-1][0], n, 3, n, n - (at is not None)))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = contamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.word, r.words, r.agreeing) for r in found.collect()} == want


def test_quality_counts_and_bound(spark, docs):
    got = {r.doc_id: r for r in quality_rules.measured(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = _words(text)
        runs = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        times = Counter(runs)
        repeated = {j + k for j, r in enumerate(runs) if times[r] > 1 for k in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert got[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    # 600 good texts and 200 with symbols are enough to certify a cutoff; ten of another language aren't
    rows = [(i, _text(12).replace(" ", "### " if i % 4 == 0 else " "), "en" if i < 800 else "de") for i in range(810)]
    measured = quality_rules.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(810)], "doc_id long, quality int")
    cutoffs = quality_rules.certified_cutoffs(measured, labels)
    assert [(r.stratum, r.rule) for r in cutoffs.collect()] == [("en", "symbols")]
    kept = {r.doc_id: r.kept for r in quality_rules.judged(measured, cutoffs).collect()}
    assert all(kept[i] == (i % 4 > 0 or i >= 800) for i in range(810))


def test_one_more_shard_only_takes(spark, docs):
    tree = sharding.even_tree()
    rows = sharding.shard_documents(spark.range(4000).selectExpr("id AS doc_id", "'t' AS text"), tree).toPandas()
    moved = rows[rows["shard"] != rows.grown_shard]
    assert set(moved.grown_shard) == {40} and 50 < len(moved) < 160
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    key = sharding.F.col("id").cast("string")
    lighter = sharding.reweighted(tree, {3: 0.5})
    both = spark.range(4000).select(sharding.shard_of(key, tree).alias("a"), sharding.shard_of(key, lighter).alias("b")).toPandas()
    changed = both[both.a != both.b]
    assert (changed.a < 10).all() and len(changed)  # rows only leave the region that lost weight, or move inside it
    assert sharding.shard_documents(docs, tree).count() == len(TEXTS)


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "klmno", "cc": "rstuv"}
    rows = [(i, " ".join("".join(DRAW.choices(s, k=4)) for _ in range(30)), lang) for i in range(60) for lang, s in letters.items()]
    rows += [(900, None, "aa"), (901, "123 !", "bb"), (902, "abcd", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    told = language_id.predict(table.where("doc_id >= 40"), language_id.fit(table.where("doc_id < 40")), ("doc_id", "lang")).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in told if r.doc_id < 900)
    assert {r.doc_id: r.lang_pred for r in told if r.doc_id >= 900} == {900: "und", 901: "und", 902: "aa"}


def test_a_long_text_is_scored_in_pieces(spark, docs, monkeypatch):
    text = _text(400) + " ΣΑΣ"
    whole = Counter(language_id.ngram_buckets([text])[0].ravel().tolist())
    table = spark.createDataFrame([(1, text, "aa"), (2, LONG, "bb")], "doc_id long, text string, lang string")
    want = language_id.predict(docs, language_id.fit(table)).collect()
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert sum((Counter(b.ravel().tolist()) for b, _ in language_id.ngram_pieces([text])), Counter()) == whole
    monkeypatch.setattr(language_id, "slices", lambda batch: (batch.slice(i, 1) for i in range(len(batch))))
    got = language_id.predict(docs, language_id.fit(table)).collect()
    assert [r.lang_pred for r in got] == [r.lang_pred for r in want] and np.allclose([r.score for r in got], [r.score for r in want])


def test_every_language_is_sampled_whatever_its_size(spark):
    rows = spark.range(200_000).selectExpr("id AS doc_id", "element_at(array('aa', 'bb', 'cc'), CAST(id % 3 AS INT) + 1) AS lang")
    met = {r.lang: r["count"] for r in rows.where(language_id.sampled(4000, {"aa": 100, "bb": 66_667, "cc": 10**8})).groupBy("lang").count().collect()}
    assert met["aa"] == 66_667 and 3500 < met["bb"] < 4500 and met.get("cc", 0) < 20
    share = language_id.sampled(4000, {"aa": 10**12})._jc.toString()
    assert str((2**63 - 1) * 4000 // 10**12) in share  # billions of hashes in 2**63, not none


def test_equal_rows_are_numbered_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_RUN", 50)
    plain = sharding.kept
    written = []
    monkeypatch.setattr(sharding, "kept", lambda frame: written.append(plain(frame)) or written[-1])
    rows = sharding.shard_documents(spark.range(900).selectExpr("1L AS doc_id", "'t' AS text"), sharding.even_tree()).collect()
    assert sorted(r.slot for r in rows) == list(range(900)) and len({r["shard"] for r in rows}) == 1
    assert written[0].select(sharding.F.pmod(sharding.F.xxhash64("row"), sharding.F.lit(18))).distinct().count() == 18


@pytest.mark.parametrize("html, want", [
    ("<title>t</title><link rel=x><p>No head or body tag.</p>", ["No head or body tag."]),
    ("<head><title>t</title><meta charset=u><p>The head ends by itself.</p>", ["The head ends by itself."]),
    ("<p>Before</p><svg viewBox='0 0 1 1'><p>and after an open drawing</p>", ["Before", "and after an open drawing"]),
    ("<p>Before</p><object data=x><p>after</p><template><p>last</p>", ["Before", "after", "last"]),
    ("<p>Where <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>", ["Where x=2 holds."]),
    ("<p>a</p><script src='x'/>code()</script><p>b</p>", ["a", "b"]), ("<p>a</p><svg/><p>b</p>", ["a", "b"]), ("<p>a</p><script>endless <p>b</p>", ["a"]),
])
def test_text_of_valid_but_unusual_pages(html, want):
    assert [b.text for b in leaf_blocks(html)] == want


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/>News</a></li></ul></nav>"
        "<article><h1>A title</h1><p>First &amp; longest paragraph\n of the page, with several words.<p>Second one<br>goes on here.</article>"
        "<div class='comments'><p>Great post!</p></div><footer>&copy; all rights reserved</footer></body></html>")
    rows = main_text(spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")).collect()
    want = "A title\n\nFirst & longest paragraph of the page, with several words.\n\nSecond one goes on here."
    assert [(r.text, r.n_chars) for r in rows] == [(want, len(want)), ("", 0), ("", 0)]
    assert [b.text for b in leaf_blocks("a < b<!-- <p>x</p> --><p>c")] == ["a < b", "c"]


def test_preference_pairs(spark):
    both = [(0, "user", "Hi"), (1, "assistant", "Hello")]
    chosen, rejected = [*both, (2, "user", "Why?"), (3, "assistant", "So.")], [*both, (2, "user", "Why?"), (3, "assistant", "No.")]
    turns = [(1, "chosen", *t) for t in [*chosen, chosen[0]]] + [(1, "rejected", *t) for t in rejected] + [(2, s, 0, None, None) for s in ("chosen", "rejected")]
    rows = preferences.preference_pairs(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).orderBy("pair_id").collect()
    assert rows[0].prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nWhy?\n"
    for text, mask, answer in ((rows[0].chosen, rows[0].chosen_mask, "So.\n"), (rows[0].rejected, rows[0].rejected_mask, "No.\n")):
        assert [text[m.begin : m.begin + m.length] for m in mask] == [answer]
    assert (rows[1].prompt, rows[1].chosen, rows[1].rejected_mask) == ("<||>\n\n", "", [])


def test_preference_pairs_equal_a_loop(spark):
    draw = random.Random(6)
    pairs, turns = {}, []
    for pair in range(40):
        start = [(("user", "assistant")[i % 2], draw.choice(NAMES)) for i in range(draw.randrange(5))]
        sides = [start + [(draw.choice(["user", "assistant"]), draw.choice(NAMES[:3])) for _ in range(draw.randrange(4))] for _ in range(2)]
        pairs[pair] = sides
        turns += [(pair, name, i, *turn) for name, side in zip(("chosen", "rejected"), sides) for i, turn in enumerate(side)]
    schema = "pair_id long, side string, turn long, role string, text string"
    got = {r.pair_id: r for r in preferences.preference_pairs(spark.createDataFrame(turns, schema)).collect()}
    assert set(got) == {p for p, sides in pairs.items() if any(sides)}
    for pair, r in got.items():
        chosen, rejected = pairs[pair]
        shared = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        text = ["".join(f"<|{role}|>\n{words}\n" for role, words in part) for part in (chosen[:shared], chosen[shared:], rejected[shared:])]
        assert [r.prompt, r.chosen, r.rejected] == text
        for side, whole, mask in ((chosen, r.chosen, r.chosen_mask), (rejected, r.rejected, r.rejected_mask)):
            assert [whole[m.begin : m.begin + m.length] for m in mask] == [words + "\n" for role, words in side[shared:] if role == "assistant"]
    assert preferences.preference_pairs(spark.createDataFrame([], schema)).collect() == []


NAMES_INSIDE = ["n_words", "kept", "stratum", "rule", "_starts", "part", "seed", "word", "length", "piece", "n", "size", "shard", "slot", "law", "n_bytes", "n_chars", "score",
                "lang_pred", "held_out", "text_crc32", "blocks", "block", "side_", "learnt", "prompt", "chosen", "turn_", "grams", "features", "key", "path", "node", "region", "rack", "value"]


def test_columns_of_any_name_change_nothing(spark, docs):
    """Documents, pages and turns with columns called what the operators use inside."""
    plain = docs.select("doc_id", "text", "lang")
    item = spark.createDataFrame([(7, PASSAGE)], "item_id long, text string")
    model = language_id.fit(plain)
    page = spark.createDataFrame([(1, "u", "<p>Some words of a paragraph here.</p>"), (None, None, None)], "page_id long, url string, html string")
    turns = spark.createDataFrame([(1, side, 0, "user", side) for side in ("chosen", "rejected")], "pair_id long, side string, turn long, role string, text string")
    for frame, apply in [
        (plain, lambda d: token_counts.count_tokens(d, VOCABULARY)), (plain, lambda d: language_id.predict(d, model, ("doc_id", "lang"))),
        (plain, lambda d: language_id.predict(plain, language_id.fit(d), ("doc_id", "lang"))),
        (plain, lambda d: sharding.shard_documents(d, sharding.even_tree())), (plain, lambda d: contamination.leaks(d, item)),
        (plain, quality_rules.measured), (plain, near_duplicates.near_duplicates), (page, main_text), (turns, preferences.preference_pairs),
    ]:
        named = frame.withColumns({c: sharding.F.lit("x") for c in NAMES_INSIDE})
        want = apply(frame)
        assert sorted(map(str, apply(named).select(want.columns).collect())) == sorted(map(str, want.collect()))
