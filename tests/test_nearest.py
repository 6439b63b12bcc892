"""The nearest breweries against a comparison of all pairs, on made-up positions with odd ones among them."""

import math
import random

import numpy as np

from maltlake.operators import nearest
from maltlake.schema import SILVER_SCHEMA


def _km(a, b):
    (p, l), (q, m) = ([math.radians(x) for x in v] for v in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_neighbours_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(4)
    some = lambda low, high: float(np.float32(rnd.uniform(low, high)))  # no two distances are equal by chance
    places = [(f"{i:03}", (some(-10, 10), rnd.choice([some(-180, 180), 180.0, -180.0]))) for i in range(120)]
    places += [(f"c{i:03}", (some(50, 50.01), some(8, 8.01))) for i in range(200)]  # a crowded city
    places += [(f"d{i:03}", (50.0, 8.0)) for i in range(60)] + [(f"d{i:03}", (-60.0, 179.75)) for i in range(30)]  # one address, and a second one for some
    places += [("pole", (90.0, 0.0)), ("pole", (90.0, 0.0)), ("south", (-90.0, 17.0)), (" ", (0.0, 180.0)), ("", (0.0, -180.0))]
    odd = [("none", (None, 1.0)), ("zero", (0.0, 0.0)), ("far", (91.0, 0.0))]
    table = spark.createDataFrame([(i, *"n" * 7, lon, lat, *"p" * 6) for i, (lat, lon) in places + odd], SILVER_SCHEMA)
    own = {}
    for i, place in places:
        own.setdefault(i, set()).add(place)
    for k in (1, 5):
        got = {}
        for r in nearest.nearest_breweries(table, k).collect():
            got.setdefault(r.ID, []).append((r.NEAR_RANK, r.DISTANCE_KM, r.NEAR_ID))
        assert set(got) == set(own)
        for i in own:
            others = sorted((min(round(_km(a, b), 7) for a in own[i] for b in own[j]), j) for j in own if j != i)[:k]
            mine = sorted(got[i])
            assert [r for r, *_ in mine] == list(range(1, k + 1))
            assert [(round(d, 7), j) for _, d, j in mine] == others, i


def test_few_breweries_have_few_neighbours(spark):
    table = spark.createDataFrame([(i, *"n" * 7, float(n), 1.0, *"p" * 6) for n, i in enumerate("abc")], SILVER_SCHEMA)
    assert sorted((r.ID, r.NEAR_ID) for r in nearest.nearest_breweries(table).collect()) == [(a, b) for a in "abc" for b in "abc" if a != b]
    assert nearest.nearest_breweries(table.limit(1)).count() == nearest.nearest_breweries(table.limit(0)).count() == 0
