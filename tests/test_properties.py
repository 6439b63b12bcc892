"""Properties: results do not depend on input partitioning, counts add up, trimming rules."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maltlake.functions import clean_text, strip_whitespace, trim_spaces
from maltlake.operators import history, quality
from maltlake.sources import tables

# Characters Python's str.isspace accepts; the strip rule removes exactly these at both ends.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    feed = tables.brewery_feed(spark, f"{data_dir}/sf0.01")
    shuffled = feed.repartition(7, "page").sortWithinPartitions(F.rand(3))
    for op in (history.gold_history, history.latest_record_per_id, history.daily_change_counts,
               quality.exact_duplicate_rows, quality.column_profile):
        assert _rows(op(feed)) == _rows(op(shuffled)), op.__name__


def test_gold_counts_sum_to_valid_rows_per_day(spark, data_dir):
    feed = tables.brewery_feed(spark, f"{data_dir}/sf0.01")
    gold = history.gold_history(feed).groupBy("INGEST_DATE").agg(F.sum("NUMBER_OF_BREWERIES").alias("n"))
    valid = quality.daily_volume(feed).select("INGEST_DATE", F.col("VALID_ROWS").alias("n"))
    assert _rows(gold) == _rows(valid)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + SPACES + "éØß", max_size=12), min_size=1, max_size=20))
def test_trim_and_strip_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select("x", trim_spaces("x").alias("t"), strip_whitespace("x").alias("s"),
                    clean_text("x").alias("c")).collect()
    for r in got:
        assert r.t == r.x.strip(" ")
        assert r.s == r.x.strip()
        assert r.c == r.x.strip(" ").upper()
