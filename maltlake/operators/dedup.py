"""Duplicate detection: shared normalised names, near-identical names, linked contact details.

No operator here emits all pairs of a group.  Near-duplicate names use
prefix filtering: with the 3-grams of every name ordered by rarity in its location, two
names with Jaccard similarity >= t must share one of the first
``|G| - ceil(t * |G|) + 1`` grams of each.  Joining on those prefix grams only
yields a small candidate set whose exact Jaccard is then checked, so every
true pair is found without comparing all names of a crowded city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.coords import usable_position
from maltlake.schema import LOCATION_KEYS, SILVER_COLUMNS


def name_key(name: Column) -> Column:
    """The name with every character that is not a Unicode letter or digit removed."""
    return F.regexp_replace(name, r"[^\p{L}\p{N}]", "")


def duplicate_candidates(current: DataFrame) -> DataFrame:
    """(name key, location) groups holding at least two distinct IDs, with the IDs sorted."""
    keyed = (current.where(F.col("NAME") != "UNKNOWN")
             .select(name_key(F.col("NAME")).alias("NAME_KEY"), *LOCATION_KEYS, "ID")
             .where(F.col("NAME_KEY") != "").distinct())
    return (keyed.groupBy("NAME_KEY", *LOCATION_KEYS)
            .agg(F.array_sort(F.collect_list("ID")).alias("IDS"))
            .withColumn("N", F.size("IDS").cast("int")).where(F.col("N") >= 2))


def master_breweries(current: DataFrame) -> DataFrame:
    """One record per brewery, merged from the rows with its name key and location.

    Rows without a usable name describe the same brewery when location and ID
    agree.  Each text column takes its most frequent value (ties: the least),
    the position comes from one of the rows.  Rows are first counted per
    (brewery, column, value), so a brewery with very many rows is spread over tasks and
    reaches the last grouping as its distinct values only.
    """
    key = F.when(F.col("NAME") != "UNKNOWN", F.nullif(name_key(F.col("NAME")), F.lit("")))
    brewery = [*LOCATION_KEYS, "_key", "_id"]
    texts = [c for c in SILVER_COLUMNS if c not in ("ID", "LATITUDE", "LONGITUDE", *LOCATION_KEYS)]
    position = F.when(usable_position(), F.concat_ws(" ", "LATITUDE", "LONGITUDE"))
    cells = F.array(*[F.struct(F.lit(name).alias("column"), value.alias("value")) for name, value in
                      [("ID", F.col("ID")), ("POSITION", position), *[(c, F.col(c)) for c in texts]]])
    counts = (current.withColumn("_key", key).withColumn("_id", F.when(F.col("_key").isNull(), F.col("ID")))
              .select(*brewery, F.inline(cells)).groupBy(*brewery, "column", "value").agg(F.count(F.lit(1)).alias("n")))

    def among(column: str, value: Column) -> Column:
        return F.when(F.col("column") == column, value)

    def most_frequent(column: str) -> Column:
        known = ~F.col("value").isin("", "UNKNOWN")
        best = F.min(F.when(known, among(column, F.struct((-F.col("n")).alias("n"), "value"))))
        return F.coalesce(best["value"], F.lit("UNKNOWN")).alias(column)

    parts = F.split("value", " ")
    place = F.struct(parts[0].cast("float").alias("LATITUDE"), parts[1].cast("float").alias("LONGITUDE"))
    merged = counts.groupBy(*brewery).agg(
        F.min(among("ID", F.col("value"))).alias("MASTER_ID"),
        F.count(among("ID", F.col("value"))).alias("IDS"),
        F.sum(among("ID", F.col("n"))).alias("ROWS"),
        F.min(F.when(F.col("value").isNotNull(), among("POSITION", place))).alias("_place"),
        *[most_frequent(c) for c in texts])
    for c in ("LATITUDE", "LONGITUDE"):
        merged = merged.withColumn(c, F.coalesce(F.col("_place")[c], F.lit(0.0).cast("float")))
    return merged.select("MASTER_ID", "IDS", "ROWS", *[c for c in SILVER_COLUMNS if c != "ID"])


def char_ngrams(text: Column, n: int = 3) -> Column:
    """The set of character n-grams of the text (empty when it is shorter than n)."""
    grams = F.transform(F.sequence(F.lit(1), F.char_length(text) - (n - 1)), lambda i: F.substring(text, i, n))
    return F.when(F.char_length(text) >= n, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def _place_hash(*others: str) -> Column:
    """A hash of the location and more columns; NULL is a value of its own."""
    return F.xxhash64(*[x for k in LOCATION_KEYS for x in (F.col(k), F.col(k).isNull())], *others)


def _candidates(names: DataFrame, threshold: float) -> DataFrame:
    """Pairs of name ids of one location that may reach ``threshold``; only ids, lengths and places are joined."""
    grams = names.select("_nid", F.size("_g").alias("n"), *LOCATION_KEYS, F.explode("_g").alias("gram")).select(
        "_nid", "n", _place_hash("gram").alias("token"))
    shared = grams.groupBy("token").agg(F.count(F.lit(1)).alias("names"))
    rarest_first = Window.partitionBy("_nid").orderBy("names", "token")
    prefix = (grams.join(shared, "token").withColumn("place", F.row_number().over(rarest_first))
              .where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1) & (F.col("names") > 1)))
    a, b = (prefix.select("token", F.col("_nid").alias(f"_{x}"), F.col("n").alias(f"n_{x}"), F.col("place").alias(f"place_{x}"))
            for x in "ab")
    # From its first shared gram on, a pair cannot share more grams than the shorter rest holds.
    most = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    needed = (F.col("n_a") + F.col("n_b")) * (threshold / (1 + threshold)) - 1e-9
    alike = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-9
    return a.join(b, "token").where((F.col("_a") < F.col("_b")) & alike & (most >= needed)).select("_a", "_b").distinct()


def fuzzy_duplicate_names(current: DataFrame, threshold: float = 0.8, n: int = 3) -> DataFrame:
    """Pairs of IDs in the same location whose names' n-gram Jaccard similarity is >= ``threshold``.

    Work is done on distinct (location, name) first; equal names of different
    IDs are paired afterwards.  The result is exact (every true pair, exact
    Jaccard).
    """
    rows = (current.where(F.col("NAME") != "UNKNOWN").select("ID", "NAME", *LOCATION_KEYS).distinct()
            .withColumn("_nid", _place_hash("NAME")))
    names = (rows.select("_nid", *LOCATION_KEYS, "NAME").distinct()
             .withColumn("_g", char_ngrams(F.col("NAME"), n)).where(F.size("_g") > 0))
    grams_a, grams_b = (names.select(F.col("_nid").alias(f"_{x}"), F.col("_g").alias(f"_g{x}")) for x in "ab")
    common = F.size(F.array_intersect("_ga", "_gb"))
    similar = (_candidates(names, threshold).join(grams_a, "_a").join(grams_b, "_b")
               .select("_a", "_b", (common / (F.size("_ga") + F.size("_gb") - common)).alias("JACCARD"))
               .where(F.col("JACCARD") >= threshold))
    same = names.select(F.col("_nid").alias("_a"), F.col("_nid").alias("_b"), F.lit(1.0).alias("JACCARD"))
    ids_a, ids_b = (rows.select(F.col("_nid").alias(f"_{x}"), F.col("ID").alias(f"_i{x}")) for x in "ab")
    ids = similar.unionByName(same).join(ids_a, "_a").join(ids_b, "_b").where(F.col("_ia") != F.col("_ib"))
    return (ids.groupBy(F.least("_ia", "_ib").alias("ID_A"), F.greatest("_ia", "_ib").alias("ID_B"))
            .agg(F.max("JACCARD").alias("JACCARD")))
