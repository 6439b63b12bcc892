"""Searches over documents and vectors against brute force, on small made-up rows with odd ones among them."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from maltlake.llm import lexical_search, vector_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _best_documents(docs, items, k):
    """Every document scored for every item."""
    held = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    held = [(d, c, sum(c.values())) for d, c in held if c]
    total, df = sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(TERM.findall((text or "").translate(LOWER)))
    best = []
    for item, terms in asked.items():
        scored = []
        for d, c, n in held:
            m = 50 + 50 * n * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if t in c)
            if score:
                scored.append((-score, d is None, d or 0, d))
        best += [(item, rank, d, -score) for rank, (score, _, _, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(best, key=repr)


@pytest.mark.parametrize("block", [lexical_search.BLOCK_TERMS, 40])
def test_best_documents_equal_scoring_all(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Über", "ÉTÉ", "été", "x9"]
    often = [1 / (i + 1) for i in range(len(words))]
    say = lambda n: "".join(w + rnd.choice([" ", ", ", "\n", "-"]) for w in rnd.choices(words, often, k=n))
    docs = [(i, say(rnd.randint(1, 80))) for i in range(400)]
    docs += [(900 + i, docs[7][1].upper()) for i in range(30)]  # copies tie, and are ranked by id
    docs += [(None, docs[7][1]), (1000, None), (1001, ""), (1002, "!? --"), (1003, "w1 " * 5000), (5, "w3")]
    items = [(i, say(12)) for i in range(15)] + [(3, "w55 w56"), (None, "w2 w40"), (20, None), (21, "unknown"), (22, docs[7][1])]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, term string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    got = lexical_search.search(table, asked, k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == _best_documents(docs, items, 20)
    assert lexical_search.search(table.limit(0), asked).count() == lexical_search.search(table, asked.limit(0)).count() == 0


def test_no_accumulator_is_created_once_the_rest_is_worth_too_little():
    # Term 0 is rare and worth much; term 1 is in every document and worth next to nothing.
    doc_terms = [[0, 1]] * 3 + [[1]] * 7
    offsets = np.append(0, np.cumsum([len(t) for t in doc_terms]))
    postings = lexical_search.Postings(np.full(10, 5), offsets, np.concatenate(doc_terms), np.ones(13, int), np.array([2000, 10]), 10, 50)
    scores = postings.scores(np.array([0, 1]), 3, 0)
    assert (scores[3:] == 0).all() and (scores[:3] == postings.gain[0] + postings.gain[-1]).all()
    assert (postings.scores(np.array([0, 1]), 5, 0) > 0).all()


def _share_found(rows, got, k):
    """The share of true nearest vectors in the answers; scores, ranks and the query's absence are checked on the way."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    answers, hits, wanted = defaultdict(dict), 0, 0
    for r in got:
        answers[r.query_id][r.vec_id] = (r["rank"], r.score)
    for i in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        best = ids[np.lexsort((ids, -score))[:k]]
        found = answers[ids[i]]
        assert sorted(r for r, _ in found.values()) == list(range(1, k + 1)) and ids[i] not in found
        assert all(s == pytest.approx(score[np.flatnonzero(ids == j)[0]], abs=1e-9) for j, (_, s) in found.items())
        hits, wanted = hits + len(set(best) & set(found)), wanted + k
    return hits / wanted


@pytest.mark.parametrize("kind", ["float", "double"])
def test_nearest_vectors_of_any_length_are_found(spark, kind):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 12))
    made = centres[rng.integers(0, 30, 2500)] + rng.normal(0, 0.4, (2500, 12))
    made *= rng.uniform(0.5, 2, (2500, 1))  # inner products favour long vectors
    made[::3] = made[0]  # one vector holds a third of all rows
    rows = list(enumerate(made.astype("f4").astype(float).tolist()))
    odd = [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [float("inf")] * 12), (5080, [None] * 12), (None, [1.0] * 12),
           (5100, []), (5120, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd], f"vec_id long, embedding array<{kind}>, ids int")
    graphs = vector_search.build_graphs(table, most=10, shard_rows=600)
    assert graphs.count() > 2
    got = vector_search.nearest(graphs, table.where("vec_id % 20 = 0"), k=10).collect()
    assert {r.query_id for r in got} == set(range(0, 2500, 20))
    assert _share_found(rows, got, 10) >= 0.97
    none = table.limit(0)
    assert vector_search.nearest(vector_search.build_graphs(none), table.where("vec_id = 0")).count() == 0
    assert vector_search.nearest(graphs, none).count() == 0


def test_a_graph_of_several_layers_finds_nearly_all():
    vectors = np.random.default_rng(2).normal(size=(4000, 10))
    level = vector_search.levelled(vectors)
    layers = vector_search.build(level)
    assert [len(x) for x in layers] == [250, 4000]
    query = np.column_stack([vectors[:200], np.zeros(200)]).astype("f4")
    found = vector_search.walk(level, layers[-1], query, vector_search.descend(level, layers[:-1], query), 100)[0][:, :10]
    true = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(found, true)]) > 9.5
