"""Queries without one fixed answer, checked against brute force and their stated bounds."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from maltlake import runs
from maltlake.functions.coords import usable_position
from maltlake.operators import classify, clean, graph
from maltlake.operators.quality import valid_id
from maltlake.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_approx_distinct_ids_within_bound(spark, folder):
    got = {(r.COUNTRY, r.STATE): r.APPROX_DISTINCT_IDS for r in runs.approx_distinct_ids_by_state(spark, folder).collect()}
    feed = tables.brewery_feed(spark, folder)
    from maltlake.functions.text import blank_to_null, clean_text
    exact = (feed.where(valid_id()).groupBy(blank_to_null(clean_text("country")).alias("c"),
                                            blank_to_null(clean_text("state")).alias("s"))
             .agg(F.count_distinct("id").alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r.c, r.s)] - r.n) <= 0.05 * r.n + 1


def test_latitude_quantiles_rank_error(spark, folder):
    got = {r.COUNTRY: r for r in runs.approx_latitude_quantiles(spark, folder).collect()}
    cur = tables.brewery_current(spark, folder).where(usable_position())
    values = defaultdict(list)
    for r in cur.select("COUNTRY", "LATITUDE").collect():
        values[r.COUNTRY].append(r.LATITUDE)
    assert set(values) == set(got)
    for c, vs in values.items():
        vs.sort()
        assert got[c].N == len(vs)
        for q, v in ((0.1, got[c].P10), (0.5, got[c].P50), (0.9, got[c].P90)):
            assert v in vs
            below, upto = sum(x < v for x in vs) / len(vs), sum(x <= v for x in vs) / len(vs)
            assert below - 0.01 <= q <= upto + 0.01


def test_heavy_hitters_bounds(spark, folder):
    got = {(r.COUNTRY, r.STATE, r.CITY): r.APPROX_ROWS for r in runs.heavy_hitter_cities(spark, folder).collect()}
    feed = tables.brewery_feed(spark, folder).where(valid_id())
    from maltlake.operators.quality import clean_location
    exact = {(r.COUNTRY, r.STATE, r.CITY): r["count"] for r in feed.groupBy(*clean_location()).count().collect()}
    total = sum(exact.values())
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * total


def test_stratified_sample_is_a_subset_within_bounds(spark, folder):
    sample = runs.stratified_sample(spark, folder)
    hist = clean.clean_records(tables.brewery_feed(spark, folder), keep=["ingest_date"]).withColumnRenamed(
        "ingest_date", "INGEST_DATE")
    population = Counter(tuple(r) for r in hist.collect())
    taken = Counter(tuple(r) for r in sample.collect())
    assert all(population[k] >= n for k, n in taken.items())
    strata = Counter(k[14] for k in population.elements())
    got = Counter(k[14] for k in taken.elements())
    for c, n in strata.items():
        assert abs(got[c] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_duplicate_clusters_match_union_find(spark, folder):
    cur = tables.brewery_current(spark, folder)
    rows = cur.select("ID", "PHONE", "WEBSITE_URL").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        find(("I", r.ID))
        digits = "".join(ch for ch in (r.PHONE or "") if ch.isdigit() and ch.isascii())
        if len(digits) >= 7:
            union(("I", r.ID), ("P", digits))
        if r.WEBSITE_URL is not None and r.WEBSITE_URL != "UNKNOWN":
            union(("I", r.ID), ("W", r.WEBSITE_URL))
    comps = defaultdict(set)
    for r in rows:
        comps[find(("I", r.ID))].add(r.ID)
    want = {}
    for ids in comps.values():
        if len(ids) >= 2:
            least = min(ids, key=lambda s: s.encode())
            for i in ids:
                want[i] = (least, len(ids))
    got = {r.ID: (r.CLUSTER_ID, r.CLUSTER_SIZE) for r in runs.duplicate_clusters(spark, folder).collect()}
    assert got == want


def test_connected_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)], "u string, v string")
    roots = {r.node: r.root for r in graph.connected_components(edges).collect()}
    assert len(roots) == 301 and set(roots.values()) == {"n0000"}


def test_type_classifier_outputs_codes_and_beats_majority(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    pred = runs.brewery_type_classifier(spark, folder)
    truth = classify.latest_name_and_type(tables.brewery_feed(spark, folder))
    assert pred.count() == truth.count()
    assert pred.where(~F.col("PREDICTED_TYPE").isin(*classify.BREWERY_TYPES)).count() == 0
    held = truth.where(classify.held_out() & F.col("TYPE").isin(*classify.BREWERY_TYPES))
    n = held.count()
    majority = held.groupBy("TYPE").count().agg(F.max("count")).first()[0] / n
    accuracy = held.join(pred, "ID").where(F.col("TYPE") == F.col("PREDICTED_TYPE")).count() / n
    assert accuracy > majority


def test_location_clusters_cover_every_usable_row(spark, folder):
    out = runs.location_clusters(spark, folder)
    usable = tables.brewery_current(spark, folder).where(usable_position()).count()
    assert out.count() == usable
    clusters = {r.CLUSTER for r in out.select("CLUSTER").distinct().collect()}
    assert clusters <= set(range(8))


def test_nearby_pairs_match_brute_force_at_awkward_places(spark):
    import random

    from maltlake.functions.coords import EARTH_RADIUS_KM
    from maltlake.operators import geo
    from maltlake.schema import SILVER_SCHEMA

    rnd = random.Random(11)
    # made-up positions: tight clusters, across the antimeridian and next to the north pole
    centres = [(41.25, -88.5), (0.0, 179.9997), (0.0, -179.9997), (89.9995, 10.0), (-33.9, 18.4)]
    rows = []
    for i in range(400):
        lat, lon = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, lat + rnd.uniform(-0.002, 0.002)))
        lon = lon + rnd.uniform(-0.002, 0.002)
        lon = (lon + 180.0) % 360.0 - 180.0
        rows.append((f"id{i:04d}", lat, lon))
    df = spark.createDataFrame(
        [(i, "N", "MICRO", "A", "A", "A", "S", "1", lon, lat, "1", "W", "S", "C", "S", "T") for i, lat, lon in rows],
        SILVER_SCHEMA)
    pos = [(r.ID, float(r.LATITUDE), float(r.LONGITUDE)) for r in df.select("ID", "LATITUDE", "LONGITUDE").collect()]

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dp, dl = p2 - p1, math.radians(b[2]) - math.radians(a[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))

    want = {}
    for i in range(len(pos)):
        for j in range(i + 1, len(pos)):
            a, b = sorted((pos[i], pos[j]))
            d = hav(a, b)
            if d <= 0.1:
                want[(a[0], b[0])] = min(d, want.get((a[0], b[0]), d))
    got = {(r.ID_A, r.ID_B): r.DISTANCE_KM for r in geo.nearby_breweries(df).collect()}
    assert set(got) == set(want) and len(want) > 50
    for k, d in want.items():
        assert got[k] == pytest.approx(d, abs=1e-9)


def test_fuzzy_names_find_every_pair_in_a_crowded_city(spark):
    import random

    from maltlake.operators import dedup
    from maltlake.schema import SILVER_SCHEMA

    rnd = random.Random(5)
    words = ["FOGGY", "HOUND", "CELLARS", "IRON", "KETTLE", "BREW", "HOUSE", "TALL", "GATE", "CO."]
    rows = []
    for i in range(300):
        name = " ".join(rnd.sample(words, 3))
        if rnd.random() < 0.4:  # made-up typo
            k = rnd.randrange(len(name))
            name = name[:k] + rnd.choice("ABCXYZ") + name[k + 1:]
        city = "PORT CALDER" if i % 10 else None
        rows.append((f"id{i:04d}", name, city))
    rows.append(("id9999", "AB", "PORT CALDER"))
    df = spark.createDataFrame(
        [(i, n, "MICRO", "A", "A", "A", "S", "1", 1.0, 1.0, "1", "W", "S", "FREELAND", "WESTMARK", c)
         for i, n, c in rows], SILVER_SCHEMA)

    def grams(s):
        return {s[k:k + 3] for k in range(len(s) - 2)}

    want = {}
    for i in range(len(rows)):
        for j in range(len(rows)):
            a, b = rows[i], rows[j]
            if a[0] >= b[0] or a[2] != b[2] or len(a[1]) < 3 or len(b[1]) < 3:
                continue
            ga, gb = grams(a[1]), grams(b[1])
            jac = len(ga & gb) / len(ga | gb)
            if jac >= 0.8:
                want[(a[0], b[0])] = max(jac, want.get((a[0], b[0]), 0.0))
    got = {(r.ID_A, r.ID_B): r.JACCARD for r in dedup.fuzzy_duplicate_names(df).collect()}
    assert set(got) == set(want) and len(want) > 20
    for k, v in want.items():
        assert got[k] == pytest.approx(v)
