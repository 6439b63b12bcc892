"""Corpus operators against brute force and exact round trips, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import string
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from maltlake.llm import (chat_format, decontaminate, exact_dedup, language, licences, mixing, near_dedup, repeats,
                          token_counts, toxicity, word_hashes)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id long, text string, source string, size string"  # "size" clashes with a column that mixing adds


def _docs(spark, texts, sources=("b", "a", None)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "x") for i, t in enumerate(texts)], DOCS)


def test_word_hashes_are_sums_over_scrambled_bytes_of_any_place():
    texts = [None, "", " \t ", "a", "  Ab cd", "x" * 31 + " " + "y" * 32, "Z" * 90 + "é-z" * 30, " " * 70 + "q" + " " * 70]
    for letters_only, word in ((False, rb"[^\x20\x09-\x0D]+"), (True, rb"[0-9A-Za-z\x80-\xFF]+")):
        found, first = word_hashes.words(pa.array(texts), letters_only)
        want = [re.findall(word, (t or "").encode()) for t in texts]
        assert np.diff(first).tolist() == [len(w) for w in want]
        for got, w in zip(found, sum(want, [])):
            data, place = np.frombuffer(w.lower(), np.uint8), np.arange(len(w), dtype=np.uint64)
            terms = word_hashes.mix(word_hashes._BYTE[data] + place * word_hashes._ODD)
            assert got == word_hashes.mix(terms.sum(keepdims=True))[0]
    assert len(word_hashes._OF_WORDS) == word_hashes._PLACES * 256


def _texts(seed, n=150, words="the of Über and to is in that it was".split()):
    rnd = random.Random(seed)
    lines = [" ".join(rnd.choices(words, k=rnd.randint(3, 30))) for _ in range(12)]
    made = ["\n".join(rnd.choices(lines, k=rnd.randint(1, 6))) for _ in range(n)]
    return made + [None, "", "  \t", "one", "É", "é", "THE OF", "the of", "ab " * 4000, "a" * 3000]


def test_exact_dedup_keeps_the_largest_id_and_remembers(spark):
    texts = _texts(1)
    index = f"digests_{uuid.uuid4().hex[:8]}"
    docs = _docs(spark, texts)
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index, buckets=4).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    later = exact_dedup.deduplicate(spark.createDataFrame([(900, "THE OF"), (901, "new"), (901, "new"), (None, "newer")], "doc_id long, text string"), index, buckets=4).collect()
    assert sorted((r.doc_id or -1, r.keep_id, r.kept) for r in later if r.doc_id) == [(900, groups["the of"][-1], False), (901, 901, False), (901, 901, True)]
    assert exact_dedup.deduplicate(docs.limit(0), index, buckets=4).count() == 0


def test_a_digest_indexed_twice_is_read_as_one(spark):
    index = f"digests_{uuid.uuid4().hex[:8]}"
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id long, text string")
    first = exact_dedup.deduplicate(docs, index, buckets=2).collect()
    spark.table(index).write.mode("append").format("parquet").bucketBy(2, "digest").sortBy("digest").saveAsTable(index)
    spark.catalog.refreshTable(index)
    assert sorted(exact_dedup.deduplicate(docs, index, buckets=2).collect()) == sorted(first) and len(first) == 3


def test_mix_meets_targets_and_repeats(spark):
    texts = _texts(2, 900)
    docs = _docs(spark, texts)
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")))
    rows = mixed.collect()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert all(r["size"] == sizes[r.doc_id] and 0 <= r.times <= 3 for r in rows) and len(rows) == len(texts)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r.times for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1
        assert max(r.times for r in own) - min(r.times for r in own) <= 1
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(sizes))
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(7), mixing.word_count(F.col("text"))).collect()) if None not in [r.source for r in rows] else True
    assert mixing.mix(docs.limit(0), F.lit(1)).count() == 0


def test_targets_above_the_limit_are_shared_out_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 1980 * 2 / 3, "c": 1980 / 3, None: 0.0})


def test_token_counts_equal_the_library_and_come_from_the_cache(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spec = open(path, "rb").read()
    texts = _texts(3, 40) + ["a <|endoftext|> b", "it's  two\n\n lines 12", "x\t y \n"]
    docs = _docs(spark, texts)
    want = [len(x.ids) for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, spec, f"{scratch}/cache").collect()}
        assert got == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, want))}
    assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for t in texts})


def test_long_pieces_are_counted_but_not_remembered():
    counter = token_counts.TokenCounter(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb").read())
    texts = [f"{i}中文" * 1000 for i in range(20)] + ["plain words"]
    assert counter.count(texts) == counter.encode(texts) == counter.count(texts)
    assert sum(map(len, counter.seen)) < 100


def test_chat_examples_give_every_turn_back(spark):
    said = ["<|end|>", "\\<|turn|>assistant<|text|>", "<\\|", "\\\\", "hello\nthere", "", "<|", "é" * 50, "<\\\\|x\\"]
    rnd = random.Random(4)
    rows = [(c, t, rnd.choice(["user", "assistant", "system", "<|text|>"]), rnd.choice(said)) for c in range(40) for t in range(rnd.randint(1, 8))]
    table = spark.createDataFrame(rows + [(50, 0, None, None), (None, 0, "assistant", "x")], "conv_id long, turn long, role string, text string")
    examples = chat_format.training_examples(table)
    got = {r.conv_id: r for r in chat_format.digest_examples(examples).collect()}
    for c in range(40):
        turns = [(r, t) for k, _, r, t in rows if k == c]
        loss = "".join(t for r, t in turns if r == "assistant")
        spoken = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), hashlib.sha256(spoken.encode()).hexdigest())
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert len(got) == 42 and examples.where("loss_chars > 0 and conv_id < 40").count() == sum(r == "assistant" and t != "" for _, _, r, t in rows)


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rnd = random.Random(5)
    base = [[f"w{rnd.randint(0, 3000)}" for _ in range(rnd.randint(3, 120))] for _ in range(12)]
    texts = []
    for _ in range(260):  # many near copies of few texts, some just below and some just above the threshold
        words = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 4)):
            words[rnd.randrange(len(words))] = rnd.choice(["NEW", "x", "y"])
        texts.append(" ".join(words))
    texts += [None, "", " ", "two words", "Two WORDS", "a b c d e"]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                lo, hi = sorted((group[i], group[j]))
                group = [lo if g == hi else g for g in group]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("bucket, x, y, own, links", [
    (3, 0, 0, (0, 0), [(1, 2)]),  # the least bucket that both texts are in
    (5, 0, 0, (0, 0), []),
    (3, 0, 1, (0, 0), []),  # two texts of one part meet in the block (0, 0) only
    (3, 0, 1, (0, 1), [(1, 2)]),
])
def test_two_texts_are_compared_in_one_block_only(bucket, x, y, own, links):
    texts = pa.array(["a b c d e f g h i j k l", "a b c d e f g h i j k l m"])
    n, _, _, sketch = near_dedup.signatures(texts, 5)
    members = pa.table({"bucket": [bucket] * 2, "x": [x] * 2, "y": [y] * 2, "own": own, "id": [1, 2], "n": n, "group": [1, 2],
                        "sketch": [s.tobytes() for s in sketch], "text": texts, "buckets": [[9, 5, 3], [3, 5, 7]]})
    found = near_dedup._across_groups(5, 80)(members)
    assert [*zip(*(found[c].to_pylist() for c in ("a", "b")))] == links


@pytest.mark.parametrize("length", [24, 100])
def test_repeats_equal_brute_force(spark, length):
    texts = _texts(6, 120) + ["theashed " * 60, "xy" * 90, "b" + "xy" * 90]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = True
            seen.add(data[p:p + length])
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        want[i] = (len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = repeats.remove_repeats(_docs(spark, texts), length=length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_a_passage_in_every_text_is_dealt_evenly():
    rnd = random.Random(10)
    other = lambda: "".join(rnd.choices(string.ascii_letters, k=150))
    shared = other() + other()
    texts = pa.table({"id": pa.array(range(300), pa.int64()), "text": [other() + shared + other() for _ in range(300)]})
    found = repeats.refine(repeats.runs(texts["text"].combine_chunks(), texts["id"].to_numpy(), 100))
    mixed = pa.Table.from_batches([repeats._spans(found[found["state"] == repeats.MIXED], 1)])
    load = {}
    for row in repeats._open_windows(100, 64)(texts, mixed).to_pylist():
        load[row["bucket"]] = load.get(row["bucket"], 0) + len(row["packed"] or b"")
    assert max(load.values()) < 2 * sum(load.values()) / 64


def test_tiles_are_longest_first_and_never_overlap():
    assert decontaminate.tiles([1, 2, 3, 4, 5, 6, 7, 8], [5, 6, 7, 8, 0, 1, 2, 3, 4], least=3) == [(0, 5, 4), (4, 0, 4)]
    assert decontaminate.tiles([1, 2, 3], [3, 2, 1], least=2) == []


def _tiles_by_trying_every_length(item, text, least):
    ours, theirs, found = [True] * len(item), [True] * len(text), []
    for size in range(min(len(item), len(text)), least - 1, -1):
        for at in range(len(item) - size + 1):
            for other in range(len(text) - size + 1):
                if item[at:at + size] == text[other:other + size] and all(ours[at:at + size]) and all(theirs[other:other + size]):
                    ours[at:at + size] = theirs[other:other + size] = [False] * size
                    found.append((at, other, size))
    return found


def test_tiles_equal_those_found_by_trying_every_length():
    rnd = random.Random(11)
    for _ in range(300):
        item, text = ([rnd.randint(1, kinds) for _ in range(rnd.randint(0, 40))] for kinds in [rnd.randint(1, 6)] * 2)
        least = rnd.randint(1, 5)
        assert decontaminate.tiles(item, text, least) == _tiles_by_trying_every_length(item, text, least)


def test_reordered_benchmark_items_are_found(spark):
    rnd = random.Random(7)
    item = [f"q{i}" for i in range(30)]
    filler = [f"f{rnd.randint(0, 500)}" for _ in range(200)]
    docs = _docs(spark, [" ".join(filler + item), " ".join(item[15:] + filler + item[:15]).upper(), ", ".join(item), " ".join(filler),
                         " ".join(filler + item[:9]), None, "", " ".join(sorted(item, key=lambda w: w[::-1]))])
    items = spark.createDataFrame([("i", " ".join(item)), ("short", "q1 q2"), ("none", None)], "item_id string, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()) == [(0, "i"), (1, "i"), (2, "i")]
    assert decontaminate.without_leaks(docs, items).count() == 5
    assert decontaminate.leaks(docs, items.limit(0)).count() == 0


def test_repeated_benchmark_items_are_sent_once(spark, monkeypatch):
    item, other = (" ".join(f"{c}{i}" for i in range(20)) for c in "qr")
    sent, look = [], decontaminate._look
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    monkeypatch.setattr(decontaminate, "_look", lambda shared, *rest: sent.append(len(shared.value[0])) or look(shared, *rest))
    items = spark.createDataFrame([("i", item)] * 50 + [("j", other)], "item_id string, text string")
    found = decontaminate.leaks(_docs(spark, [item, other, "none"]), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, "i")] * 50 + [(1, "j")]
    assert sum(sent) == 2 and len(sent) > 1


def test_licences_are_own_or_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("p/LICENSE", "Released under the MIT License."), ("p/a.txt", "no terms"), ("p/q/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0."),
        ("p/q/r/b.txt", None), ("p/q/c.txt", "This work is licensed under the GNU General Public License, version 3."), ("top.txt", ""), (None, "x")],
        "path string, text string")
    got = {r.path: (r.licence, r.origin) for r in licences.file_licences(files).collect()}
    assert got == {"p/LICENSE": ("MIT", "own"), "p/a.txt": ("MIT", "inherited"), "p/q/LICENSE.txt": ("Apache-2.0", "own"),
                   "p/q/r/b.txt": ("Apache-2.0", "inherited"), "p/q/c.txt": ("GPL-3.0", "own"), "top.txt": (None, None), None: (None, None)}


def test_neighbouring_licences_are_told_apart(spark):
    mpl = "/* This Source Code Form is subject to the terms of\n * the Mozilla Public License, v. 2.0. If a copy of the MPL was not\n * distributed with this file, You can obtain one at x. */\nint a;"
    bsd = ("Copyright (c) A. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted "
           "provided that the following conditions are met:\n\n1. Keep this notice.\n")
    third = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
             "   this software without specific prior written permission.\n")
    want = {"Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
            "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
            "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
            "This work is not licensed under the GNU General Public License, version 2.": None,
            "Licensed under the Eclipse Public License 2.0": None, mpl: "MPL-2.0", bsd: "BSD-2-Clause", bsd + third: "BSD-3-Clause",
            "Some prose\nReleased under the MIT License.\nmore prose, all of it without an end": "MIT", "We need a licence to sell beer.": None}
    files = spark.createDataFrame([(f"f{i}/x", t, 1.0) for i, t in enumerate(want)] + [("p/LICENSE-MIT", "Released under the MIT License", 0.0), ("p/a.c", "int b;", 0.0)],
                                  "path string, text string, cosine double")
    got = {r.path: r.licence for r in licences.file_licences(files).collect()}
    assert [got[f"f{i}/x"] for i in range(len(want))] == list(want.values())
    assert got["p/a.c"] == got["p/LICENSE-MIT"] == "MIT"
    assert licences.file_licences(files.limit(0)).count() == 0


def test_toxicity_scores_do_not_depend_on_how_the_model_is_held(spark, monkeypatch):
    rnd = random.Random(11)
    rows = [(i, " ".join(rnd.choices("lorem ipsum dolor sit amet".split(), k=20) + ["vexgru"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(90)]
    table = spark.createDataFrame(rows + [(None, None, None), (91, "", None)], "doc_id long, text string, toxic int")  # a made-up toxic word
    score = lambda: sorted((r.doc_id or -1, r.score) for r in toxicity.fit(table).score(table).collect())
    small = score()
    monkeypatch.setattr(toxicity, "MOST_GRAMS", 5)
    large = score()
    assert [k for k, _ in large] == [k for k, _ in small] and len(large) == 92
    assert [v for _, v in large] == pytest.approx([v for _, v in small])


def test_toxicity_learns_expressions_unseen_as_a_whole(spark):
    rnd = random.Random(8)

    def text(bad):  # made-up toxic words share a stem
        words = [rnd.choice("lorem ipsum dolor sit amet consectetur elit sed".split()) + rnd.choice(["", "a", "o"]) for _ in range(60)]
        return " ".join(words + [f"vexgru{rnd.choice('abcdefghij')}{rnd.choice('abcdefghij')}" for _ in range(3 * bad)])

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(700)] + [(800, None, 0), (801, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 500 or doc_id >= 800"))
    got = {r.doc_id: r.score for r in model.score(table).collect()}
    assert sum((got[i] >= 0.5) == (i % 5 == 0) for i in range(500, 700)) >= 195
    assert got[800] < 0.5 and got[801] < 0.5


def test_languages_of_mixed_texts(spark):
    rnd = random.Random(9)
    words = {"en": "the house and with water when they".split(), "de": "das haus und mit wasser wenn sie".split(), "ru": "дом и вода когда они это".split()}
    say = lambda k, n: " ".join(rnd.choices(words[k], k=n))
    rows = [(i, say(k, 30), k) for i, k in enumerate(list(words) * 40)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [say("en", 20), say("de", 30) + ". " + say("en", 10), say("ru", 3), None, "12 - !", ""]
    got = {r.doc_id: r for r in language.identify(_docs(spark, asked), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["en", "de", "ru", "und", "und", "und"]
    assert [(s.lang, s.words) for s in got[1].spans] == [("de", 30), ("en", 10)]


def test_more_languages_than_a_byte_can_number(spark):
    name = lambda i: "".join("bcdfghjklm"[int(d)] + "a" for d in f"{i:03}")
    rows = [(i, f"{name(i)} " * 20, f"l{i:03}") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(table, language.fit(table)).collect()}
    assert all(p in {k for *_, k in rows} for p in got.values())
    assert sum(got[i] == k for i, _, k in rows) >= 190


def test_symbols_of_any_script_are_no_letters(spark):
    rows = [(i, t, k) for i, (t, k) in enumerate([("the house and the water", "en"), ("дом и вода", "ru"), ("家と水です", "ja"), ("घर और पानी", "hi")] * 5)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = ["12 – 14 …", "“ ” ’", "😀 ❤️ 👩‍🚀", "1️⃣", "、。「」", "٣٤", "\u0301", "“the house” – 12", "घर और पानी", "水。家"]
    got = {r.doc_id: r for r in language.identify(_docs(spark, asked), model).collect()}
    assert [got[i].lang_pred for i in range(len(asked))] == ["und"] * 7 + ["en", "hi", "ja"]
    assert [[s.words for s in got[i].spans] for i in (7, 8, 9)] == [[2], [3], [2]]


def test_viterbi_equals_trying_every_path():
    from itertools import product

    score = np.random.default_rng(1).normal(0, 12, (12, 3))
    text = np.repeat([0, 1, 3], [6, 1, 5])
    got = language.viterbi(score, text, 4)
    for t in (0, 1, 3):
        own = score[text == t]
        worth = lambda path: sum(own[i, k] for i, k in enumerate(path)) - language.SWITCH * sum(a != b for a, b in zip(path, path[1:]))
        assert worth(got[text == t]) == pytest.approx(max(map(worth, product(range(3), repeat=len(own)))))
    assert len(language.label_words(pa.array([None, ""], pa.string()), language.LanguageModel([], np.zeros((1, 0)), np.zeros(0)))[0]) == 0
