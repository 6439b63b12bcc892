"""Listings of one brewery under different ids, recognised by their other fields.

The model is that of Fellegi and Sunter (1969).  Every field that agrees
speaks for a match, the more so the rarer it is for two different breweries to agree in it;
every field that differs speaks against one.  How rare that is follows from the values' own
frequencies.  How often true matches agree, and how many there are, is learned from the
candidates by expectation-maximisation, without any known match.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.coords import parse_coordinate
from maltlake.functions.text import digits_only, strip_text
from maltlake.operators.clean import require_key
from maltlake.schema import RAW_FIELDS

#: Fields that tell one brewery from others; two of them must agree before listings are compared.
TELLING = ("name", "phone", "website", "street", "postal_code", "position")
COMPARED = (*TELLING, "city", "brewery_type", "address_2")


def _known(text: Column) -> Column:
    return F.when(~text.isin("", "UNKNOWN", "N/A"), text)


def listings(records: DataFrame) -> DataFrame:
    """One row per valid id with its comparable fields, NULL where unknown; of several records, the first in order of content."""
    content = F.struct(*[F.col(f) for f in RAW_FIELDS if f != "id"])
    one = require_key(records, "id").groupBy("id").agg(F.min(content).alias("r")).select("id", "r.*")
    clean = {f: _known(strip_text(f)) for f in ("name", "brewery_type", "address_2", "postal_code")}
    latitude, longitude = (parse_coordinate(f, fill=None) for f in ("latitude", "longitude"))
    return one.select(
        "id", *[c.alias(f) for f, c in clean.items()],
        F.nullif(digits_only("phone"), F.lit("")).alias("phone"),
        F.nullif(F.regexp_extract(F.lower("website_url"), r"^\s*(?:https?://)?(?:www\.)?([^\s/]+)", 1), F.lit("")).alias("website"),
        F.coalesce(*[_known(strip_text(f)) for f in ("street", "address_1")]).alias("street"),
        F.when((latitude != 0) | (longitude != 0), F.concat_ws(" ", latitude, longitude)).alias("position"),
        _known(F.concat_ws("/", *[strip_text(f) for f in ("country", "state", "city")])).alias("city"))


def candidates(old: DataFrame, new: DataFrame, most_alike: int) -> DataFrame:
    """Pairs of ids that agree in two telling fields.

    Values that more than ``most_alike`` listings of a side share say little about
    one brewery, and pairs are not looked for by them; others of their fields can still bring them together.
    """
    def keys(side: DataFrame, name: str) -> DataFrame:
        pairs = F.array(*[F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.concat_ws("\n", F.lit(f"{a} {b}"), a, b))
                          for a, b in combinations(TELLING, 2)])
        each = side.select(F.col("id").alias(name), F.explode(F.array_compact(pairs)).alias("key"))
        common = each.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most_alike).select("key")
        return each.join(common, "key", "left_anti")

    return keys(old, "old").join(keys(new, "new"), "key").select("old", "new").distinct()


def chance_agreement(old: DataFrame, new: DataFrame) -> dict[str, float]:
    """Per field, how likely two listings with a known value agree if they are drawn at random."""
    def shares(side: DataFrame, name: str) -> DataFrame:
        values = side.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in COMPARED])).alias("v")).select("v.*")
        counts = values.where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias(name))
        total = counts.groupBy("field").agg(F.sum(name).alias("total"))
        return counts.join(F.broadcast(total), "field").select("field", "value", (F.col(name) / F.col("total")).alias(name))  # one row per field

    both = shares(old, "a").join(shares(new, "b"), ["field", "value"]).groupBy("field").agg(F.sum(F.col("a") * F.col("b")).alias("p"))
    found = {r["field"]: r["p"] for r in both.collect()}
    return {f: min(max(found.get(f, 0.0), 1e-9), 0.99) for f in COMPARED}


def learn(patterns: np.ndarray, counts: np.ndarray, by_chance: np.ndarray, all_pairs: float, rounds: int = 50) -> np.ndarray:
    """The probability of a match for every pattern of agreement (1), difference (0) and unknown values (-1)."""
    agree, differ = patterns == 1, patterns == 0
    same = np.full(patterns.shape[1], 0.9)
    matches = min(counts.sum(), all_pairs ** 0.5) / 2
    for _ in range(rounds):
        odds = np.log(matches / all_pairs) + agree @ np.log(same / by_chance) + differ @ np.log((1 - same) / (1 - by_chance))
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        weight = chance * counts
        same = np.clip((weight @ agree + 0.9) / (weight @ (agree | differ) + 1), 0.5, 0.9999)
        matches = min(max(weight.sum(), 1e-6), all_pairs / 2)
    return chance


def relisted(old_records: DataFrame, new_records: DataFrame, least: float = 0.9, most_alike: int = 100) -> DataFrame:
    """Matches of old and new listings: ``OLD_ID``, ``NEW_ID`` and their ``PROBABILITY``, ``least`` or more.

    No id is matched twice: each is the other's single best match.  Ids are never
    compared, so equally good matches are left out instead of being told apart by them.
    """
    old, new = (listings(r).persist() for r in (old_records, new_records))
    pairs = candidates(old, new, most_alike)
    sides = [side.select(F.col("id").alias(name), F.struct(*COMPARED).alias(f"{name}_r")) for side, name in ((old, "old"), (new, "new"))]
    level = [F.coalesce((F.col("old_r")[f] == F.col("new_r")[f]).cast("int"), F.lit(-1)).alias(f) for f in COMPARED]
    compared = pairs.join(sides[0], "old").join(sides[1], "new").select("old", "new", *level).persist()
    patterns = compared.groupBy(*COMPARED).agg(F.count(F.lit(1)).alias("pairs")).collect()  # at most three to the power of the fields
    if not patterns:
        return old_records.sparkSession.createDataFrame([], "OLD_ID string, NEW_ID string, PROBABILITY double")
    by_chance = chance_agreement(old, new)
    table = np.array([[r[f] for f in COMPARED] for r in patterns])
    chance = learn(table, np.array([r["pairs"] for r in patterns]), np.array([by_chance[f] for f in COMPARED]), float(old.count()) * new.count())
    learned = old_records.sparkSession.createDataFrame(
        [(*map(int, row), float(p)) for row, p in zip(table, chance) if p >= least], ", ".join([*[f"{f} int" for f in COMPARED], "PROBABILITY double"]))
    # The score orders matches whose probabilities all round to 1.
    score = reduce(lambda a, b: a + b, [F.when(F.col(f) == 1, -float(np.log(by_chance[f]))).when(F.col(f) == 0, -3.0).otherwise(0.0) for f in COMPARED])
    scored = compared.join(learned, list(COMPARED)).withColumn("score", F.round(score, 6))

    def single_best(side: str) -> Column:
        best = Window.partitionBy(side)
        return (F.col("score") == F.max("score").over(best)) & (F.count(F.lit(1)).over(Window.partitionBy(side, "score")) == 1)

    marked = scored.withColumns({"_old": single_best("old"), "_new": single_best("new")})
    return marked.where("_old and _new").select(F.col("old").alias("OLD_ID"), F.col("new").alias("NEW_ID"), "PROBABILITY")
