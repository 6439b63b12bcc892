"""Storage behaviour of the silver, gold and bronze writers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from maltlake.plans import layers
from maltlake.schema import SILVER_SCHEMA
from maltlake.sources import storage, tables

KEYS = ["COUNTRY", "STATE", "CITY"]


def _current(spark, data_dir):
    return tables.brewery_current(spark, f"{data_dir}/sf0.001")


def test_partitioned_overwrite_replaces_whole_table(spark, data_dir, scratch):
    cur = _current(spark, data_dir)
    path = f"{scratch}/silver"
    storage.write_partitioned(cur, path, KEYS)
    one = cur.select("COUNTRY").where(F.col("COUNTRY").isNotNull()).first()[0]
    storage.write_partitioned(cur.where(F.col("COUNTRY") == one), path, KEYS)
    back = storage.scan_partitioned(spark, path, SILVER_SCHEMA)
    assert {r[0] for r in back.select("COUNTRY").distinct().collect()} == {one}


def test_append_doubles_counts(spark, data_dir, scratch):
    cur = _current(spark, data_dir)
    path = f"{scratch}/silver"
    storage.append_partitioned(cur, path, KEYS)
    storage.append_partitioned(cur, path, KEYS)
    gold = layers.silver_to_gold(spark, path, f"{scratch}/gold")
    once = cur.groupBy("BREWERY_TYPE", *KEYS).count()
    joined = gold.join(once, ["BREWERY_TYPE", *KEYS], "full")
    assert joined.where(F.col("NUMBER_OF_BREWERIES") != 2 * F.col("count")).count() == 0


def test_partition_values_keep_text_and_stray_files_are_ignored(spark, scratch):
    rows = [("x", "007"), ("y", "7"), ("z", "a/b=c%d")]
    df = spark.createDataFrame(rows, "ID string, CITY string")
    path = f"{scratch}/t"
    storage.write_partitioned(df, path, ["CITY"])
    with open(os.path.join(path, "notes.txt"), "w") as fh:
        fh.write("not data")
    back = storage.scan_partitioned(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_empty_silver_reads_as_no_rows(spark, scratch):
    path = f"{scratch}/empty"
    storage.write_partitioned(spark.createDataFrame([], SILVER_SCHEMA), path, KEYS)
    assert storage.scan_partitioned(spark, path, SILVER_SCHEMA).count() == 0


def test_scan_location_prunes_partitions(spark, data_dir, scratch):
    cur = _current(spark, data_dir)
    path = f"{scratch}/silver"
    storage.write_partitioned(cur, path, KEYS)
    r = cur.where(F.col("CITY").isNotNull()).first()
    got = storage.scan_location(spark, path, SILVER_SCHEMA, r.COUNTRY, r.STATE, r.CITY)
    want = cur.where((F.col("COUNTRY") == r.COUNTRY) & (F.col("STATE") == r.STATE) & (F.col("CITY") == r.CITY))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(*got.columns).collect()), key=repr)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "CITY" in plan
    assert storage.scan_location(spark, path, SILVER_SCHEMA, None).count() == 0


def test_single_file_gold_in_key_order(spark, data_dir, scratch):
    cur = _current(spark, data_dir)
    path = f"{scratch}/silver"
    storage.write_partitioned(cur, path, KEYS)
    for _ in range(2):
        gold = layers.silver_to_gold(spark, path, f"{scratch}/gold", drop_null_keys=True, single_file=True)
    files = [f for f in os.listdir(f"{scratch}/gold") if f.endswith(".parquet")]
    assert len(files) == 1
    rows = [tuple(r)[:4] for r in gold.collect()]
    assert rows == sorted(rows, key=lambda t: tuple(x.encode() for x in t))
    assert all(None not in r for r in rows)


def test_union_by_name_aligns_columns(spark, data_dir):
    cust = spark.createDataFrame([(1, "c", "seg")], "id int, name string, segment string")
    supp = spark.createDataFrame([("s", 2), ("s", 2)], "name string, id int")
    out = storage.union_by_name(cust, supp)
    assert out.columns == ["id", "name", "segment"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "c", "seg"), (2, "s", None), (2, "s", None)], key=repr)


def test_small_partitioned_writes_use_several_tasks_and_split_only_hot_partitions(spark, scratch):
    rows = spark.range(40_000).select(
        F.when(F.col("id") < 20_000, F.lit("HOT")).otherwise(F.concat(F.lit("C"), F.col("id") % 40)).alias("CITY"),
        F.sha2(F.col("id").cast("string"), 256).alias("NAME"))
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "200k")
    try:
        storage.write_partitioned(rows.repartition(8), f"{scratch}/t", ["CITY"])
    finally:
        spark.conf.set(setting, before)
    files = {d: os.listdir(f"{scratch}/t/{d}") for d in os.listdir(f"{scratch}/t") if d.startswith("CITY=")}
    parts = {d: [f for f in names if f.endswith(".parquet")] for d, names in files.items()}
    assert len(parts.pop("CITY=HOT")) > 1
    # Cities that share the hot city's shuffle partition may be split with it; no other is.
    bucket = F.pmod(F.hash("CITY"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    buckets = {f"CITY={r[0]}": r[1] for r in rows.select("CITY", bucket).distinct().collect()}
    apart = [len(names) for d, names in parts.items() if buckets[d] != buckets["CITY=HOT"]]
    assert len(apart) > 20 and set(apart) == {1}
    assert len({name.split("-")[1] for names in parts.values() for name in names}) > 1
