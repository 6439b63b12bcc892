"""Listings of one brewery under different ids: precision and recall on known pairs, and made-up odd cases."""

import numpy as np
from pyspark.sql import functions as F

from maltlake.operators import linkage
from maltlake.schema import RAW_RECORD_SCHEMA
from maltlake.sources import tables


def _days(spark, folder):
    feed = tables.brewery_feed(spark, folder).where("id != ''")
    first, last = feed.agg(F.min("ingest_date"), F.max("ingest_date")).first()
    return [feed.where(F.col("ingest_date") == F.lit(d)) for d in (first, last)]


def test_relisted_breweries_are_found_without_their_ids(spark, data_dir):
    old, new = _days(spark, f"{data_dir}/sf0.1")
    true = old.select("id").intersect(new.select("id")).count()
    found = linkage.relisted(old, new.withColumn("id", F.reverse("id"))).collect()
    right = sum(r.NEW_ID == r.OLD_ID[::-1] for r in found)
    assert true >= 100 and right >= 0.98 * len(found) and right >= 0.98 * true
    assert len({r.OLD_ID for r in found}) == len({r.NEW_ID for r in found}) == len(found)
    assert all(0.9 <= r.PROBABILITY <= 1 for r in found)


def _record(i, name="Old Mill", street="1 Main St", phone="(123) 456-7890", city="Arden", postal="01234", site="http://www.oldmill.example/a"):
    return i, name, "micro", street, None, None, city, "W", postal, "F", "8.5", "50.25", phone, site, "W", street


def test_spelling_does_not_matter_and_equal_listings_stay_apart(spark):
    others = [_record(f"o{i}", f"Name {i}", f"{i} Elm Rd", f"555000{i:04}", f"C{i % 7}", f"{i:05}", f"n{i}.example")[:10] + (str(i), str(-i / 4)) +
              (f"555000{i:04}", f"n{i}.example", "W", f"{i} Elm Rd") for i in range(1, 60)]
    twin = [_record(f"t{i}", "Twin", "9 Oak Ln", "1112223333", "Arden", "99999", "twin.example") for i in range(2)]
    old = spark.createDataFrame([_record("a"), *others, *twin, _record(None), _record("")], RAW_RECORD_SCHEMA)
    new = spark.createDataFrame([_record("b", "  old MILL ", "1 MAIN ST ", "1234567890", site="https://oldmill.example"),
                                 *[(f"new {r[0]}", *r[1:]) for r in others[:40] + twin]], RAW_RECORD_SCHEMA)
    found = {r.OLD_ID: r.NEW_ID for r in linkage.relisted(old, new).collect()}
    assert found == {"a": "b"} | {r[0]: f"new {r[0]}" for r in others[:40]}
    assert linkage.relisted(old, new.limit(0)).count() == 0


def test_agreement_of_matches_is_learned():
    patterns = np.array([[1, 1, 1], [1, 1, 0], [1, 0, 0], [0, 1, -1]])
    chance = linkage.learn(patterns, np.array([900, 100, 30, 20]), np.array([0.001, 0.001, 0.01]), 1e6)
    assert chance[0] > 0.999 and chance[1] > 0.9 > 0.5 > chance[2]
