"""History over the daily snapshots: dated silver and gold, versions, changes and lifetimes.

A brewery's *record* is its 15 cleaned fields other than the ID, held as one
struct so that grouping treats NULL fields as equal.  Comparisons between
consecutive snapshot days never join a day to its predecessor row by row:
every (ID, record, day) is emitted once for its own day and once for the next
feed day, and one grouped aggregate decides added / removed / changed.  The
only windows run per brewery ID, whose size is bounded by the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltlake.operators.aggregate import count_by
from maltlake.operators.clean import clean_records, record_struct
from maltlake.schema import BREWERIES, RECORD_COLUMNS, SILVER_COLUMNS, TableSpec

DAY = "INGEST_DATE"


def silver_history(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Every valid feed row cleaned into silver form and stamped with its snapshot day."""
    return clean_records(feed, spec, keep=["ingest_date"]).withColumnRenamed("ingest_date", DAY)


def gold_history(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Gold counts by type and location for every snapshot day."""
    return count_by(silver_history(feed, spec), [DAY, *spec.group_keys], spec.count_name)


def feed_days(feed: DataFrame) -> DataFrame:
    """The distinct snapshot days with their position and the next and previous day.

    One row per day: bounded by the calendar, so ordering them in one window
    is cheap and the result is small enough to broadcast.
    """
    days = feed.select(F.col("ingest_date").alias(DAY)).distinct()
    w = Window.orderBy(DAY)
    return days.select(
        DAY,
        F.row_number().over(w).alias("DAY_INDEX"),
        F.lead(DAY).over(w).alias("NEXT_DAY"),
        F.lag(DAY).over(w).alias("PREVIOUS_DAY"),
    )


def records_by_day(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Distinct (INGEST_DATE, ID, record) of the cleaned valid rows."""
    return silver_history(feed, spec).select(DAY, "ID", record_struct().alias("REC")).distinct()


def _compare_with_previous(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Per (target day, ID): records only on the target day, only on the previous day, on both.

    Each cleaned row is emitted for its own day ('now') and for the next feed
    day ('before'); one grouping by (target day, ID, record) both removes
    repeats (map-side) and pairs the two days up.
    """
    tagged = rows.join(F.broadcast(days.select(DAY, "NEXT_DAY")), DAY)
    both = tagged.select(F.col(DAY).alias("_d"), "ID", "REC", F.lit(1).alias("_now"), F.lit(0).alias("_before")) \
        .unionByName(tagged.where(F.col("NEXT_DAY").isNotNull())
                     .select(F.col("NEXT_DAY").alias("_d"), "ID", "REC", F.lit(0).alias("_now"), F.lit(1).alias("_before")))
    per_rec = both.groupBy("_d", "ID", "REC").agg(F.max("_now").alias("_now"), F.max("_before").alias("_before"))
    return per_rec.groupBy("_d", "ID").agg(
        F.sum("_now").alias("N_NOW"),
        F.sum("_before").alias("N_BEFORE"),
        F.count_if((F.col("_now") == 1) & (F.col("_before") == 1)).alias("N_BOTH"),
    )


def change_kind(n_now, n_before, n_both):
    return (
        F.when((n_before == 0) & (n_now > 0), "added")
        .when((n_now == 0) & (n_before > 0), "removed")
        .when((n_both == n_now) & (n_both == n_before), "unchanged")
        .otherwise("changed")
    )


def daily_change_counts(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Per snapshot day after the first: breweries added, removed, changed and unchanged."""
    days = feed_days(feed)
    rows = silver_history(feed, spec).select(DAY, "ID", record_struct().alias("REC"))
    cmp = _compare_with_previous(rows, days)
    kind = change_kind(F.col("N_NOW"), F.col("N_BEFORE"), F.col("N_BOTH"))
    counts = cmp.groupBy(F.col("_d").alias(DAY)).agg(
        *[F.count_if(kind == k).alias(k.upper()) for k in ("added", "removed", "changed", "unchanged")]
    )
    later_days = days.where(F.col("PREVIOUS_DAY").isNotNull()).select(DAY)
    return later_days.join(counts, DAY, "left").select(
        DAY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("ADDED", "REMOVED", "CHANGED", "UNCHANGED")]
    )


def snapshot_diff(feed: DataFrame, day1: dt.date | str, day2: dt.date | str,
                  spec: TableSpec = BREWERIES) -> DataFrame:
    """Breweries added, removed or changed between two snapshot days (as sets of records)."""
    d1, d2 = F.lit(day1).cast("date"), F.lit(day2).cast("date")
    recs = records_by_day(feed.where(F.col("ingest_date").isin(d1, d2)), spec)
    per_rec = recs.groupBy("ID", "REC").agg(
        F.max(F.when(F.col(DAY) == d1, 1).otherwise(0)).alias("_one"),
        F.max(F.when(F.col(DAY) == d2, 1).otherwise(0)).alias("_two"),
    )
    per_id = per_rec.groupBy("ID").agg(
        F.sum("_one").cast("bigint").alias("N1"),
        F.sum("_two").cast("bigint").alias("N2"),
        F.count_if((F.col("_one") == 1) & (F.col("_two") == 1)).alias("_both"),
    )
    kind = change_kind(F.col("N2"), F.col("N1"), F.col("_both"))
    return per_id.select("ID", kind.alias("CHANGE"), "N1", "N2").where(F.col("CHANGE") != "unchanged")


def silver_history_scd2(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Validity intervals per ID and record: one row per run of consecutive feed days.

    Gaps and islands: within one (ID, record), day index minus row number is
    constant along a run of consecutive feed days.
    """
    days = feed_days(feed)
    recs = records_by_day(feed, spec).join(F.broadcast(days.select(DAY, "DAY_INDEX")), DAY)
    w = Window.partitionBy("ID", "REC").orderBy("DAY_INDEX")
    runs = (recs.withColumn("_run", F.col("DAY_INDEX") - F.row_number().over(w))
            .groupBy("ID", "REC", "_run")
            .agg(F.min("DAY_INDEX").alias("_first"), F.max("DAY_INDEX").alias("_last")))
    idx = F.broadcast(days.select(F.col("DAY_INDEX").alias("_i"), F.col(DAY).alias("_day"),
                                  F.col("NEXT_DAY").alias("_next")))
    out = (runs.join(idx.select(F.col("_i").alias("_first"), F.col("_day").alias("VALID_FROM")), "_first")
           .join(idx.select(F.col("_i").alias("_last"), F.col("_next").alias("VALID_TO")), "_last"))
    return out.select("ID", *[F.col("REC")[c].alias(c) for c in RECORD_COLUMNS], "VALID_FROM", "VALID_TO",
                      F.col("VALID_TO").isNull().alias("IS_CURRENT")).select(
        *SILVER_COLUMNS, "VALID_FROM", "VALID_TO", "IS_CURRENT")


def latest_record_per_id(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """The cleaned record of each ID's latest row by (ingest_date, fetched_at).

    A grouped ``max`` over (ingest_date, fetched_at, record) keeps one candidate
    per ID and task before the shuffle, with no window sorting whole ID groups.
    Different records sharing the latest time resolve to the greatest record,
    so a recomputed task always returns the same row.
    """
    hist = clean_records(feed, spec, keep=["ingest_date", "fetched_at"])
    latest = hist.groupBy("ID").agg(F.max(F.struct("ingest_date", "fetched_at", *RECORD_COLUMNS)).alias("_r"))
    return latest.select("ID", *[F.col("_r")[c].alias(c) for c in RECORD_COLUMNS],
                         F.col("_r.ingest_date").alias("LAST_INGEST_DATE"),
                         F.col("_r.fetched_at").alias("LAST_FETCHED_AT")).select(
        *SILVER_COLUMNS, "LAST_INGEST_DATE", "LAST_FETCHED_AT")


def brewery_lifetime(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Per ID: first and last day listed, days present, rows, and distinct record versions."""
    per_day = (silver_history(feed, spec)
               .groupBy("ID", DAY, record_struct().alias("REC")).agg(F.count(F.lit(1)).alias("_n")))
    return per_day.groupBy("ID").agg(
        F.min(DAY).alias("FIRST_SEEN"),
        F.max(DAY).alias("LAST_SEEN"),
        F.count_distinct(DAY).alias("DAYS_PRESENT"),
        F.sum("_n").cast("bigint").alias("ROWS"),
        F.count_distinct("REC").alias("VERSIONS"),
    )


def conflicting_ids(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """(day, ID) pairs carrying more than one distinct record that day."""
    per_rec = (silver_history(feed, spec)
               .groupBy(DAY, "ID", record_struct().alias("REC")).agg(F.count(F.lit(1)).alias("_n")))
    return (per_rec.groupBy(DAY, "ID").agg(F.count(F.lit(1)).alias("RECORDS"), F.sum("_n").cast("bigint").alias("ROWS"))
            .where(F.col("RECORDS") > 1))


def type_transitions(feed: DataFrame) -> DataFrame:
    """How breweries move between cleaned types on consecutive listed days."""
    from maltlake.functions.text import clean_text
    from maltlake.operators.quality import valid_id

    per_day = (feed.where(valid_id())
               .groupBy("id", "ingest_date")
               .agg(F.max(F.struct("fetched_at", clean_text("brewery_type").alias("t"))).alias("_last"))
               .select("id", "ingest_date", F.col("_last.t").alias("TO_TYPE")))
    w = Window.partitionBy("id").orderBy("ingest_date")
    pairs = (per_day.withColumn("FROM_TYPE", F.lag("TO_TYPE").over(w))
             .where(F.col("FROM_TYPE").isNotNull() & (F.col("FROM_TYPE") != F.col("TO_TYPE"))))
    return pairs.groupBy("FROM_TYPE", "TO_TYPE").agg(
        F.count(F.lit(1)).alias("TRANSITIONS"), F.count_distinct("id").alias("BREWERIES"))


def gold_day_over_day(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Per day after the first and per group present that day or the day before: counts and delta."""
    keys = list(spec.group_keys)
    gold = gold_history(feed, spec)
    days = feed_days(feed)
    now = gold.select(DAY, *keys, F.col(spec.count_name).alias("_now"), F.lit(0).cast("bigint").alias("_before"))
    before = (gold.join(F.broadcast(days.select(DAY, "NEXT_DAY")), DAY)
              .where(F.col("NEXT_DAY").isNotNull())
              .select(F.col("NEXT_DAY").alias(DAY), *keys, F.lit(0).cast("bigint").alias("_now"),
                      F.col(spec.count_name).alias("_before")))
    first = days.where(F.col("PREVIOUS_DAY").isNull()).select(DAY)
    both = now.unionByName(before).join(F.broadcast(first), DAY, "left_anti")
    return both.groupBy(DAY, *keys).agg(
        F.sum("_now").cast("bigint").alias("COUNT_NOW"), F.sum("_before").cast("bigint").alias("COUNT_BEFORE"),
    ).withColumn("DELTA", F.col("COUNT_NOW") - F.col("COUNT_BEFORE"))


def vanished_breweries(current: DataFrame, feed: DataFrame) -> DataFrame:
    """IDs of the current silver that the latest snapshot no longer lists."""
    last = feed.agg(F.max("ingest_date").alias("_l"))
    latest_ids = (feed.join(F.broadcast(last), F.col("ingest_date") == F.col("_l"))
                  .select(F.col("id").alias("ID")).distinct())
    last_seen = feed.groupBy(F.col("id").alias("ID")).agg(F.max("ingest_date").alias("LAST_SEEN"))
    cur = current.groupBy("ID").agg(F.count(F.lit(1)).alias("ROWS_IN_CURRENT"))
    return (cur.join(latest_ids, "ID", "left_anti").join(last_seen, "ID", "left")
            .select("ID", "LAST_SEEN", "ROWS_IN_CURRENT"))


def upsert_latest(current: DataFrame, feed: DataFrame, day: dt.date | str,
                  spec: TableSpec = BREWERIES) -> DataFrame:
    """Merge one day's cleaned records into the current silver by ID.

    IDs present that day carry exactly their day's distinct records; other IDs
    keep their current rows; the result is distinct, so merging twice is a no-op.
    """
    new = clean_records(feed.where(F.col("ingest_date") == F.lit(day).cast("date")), spec).distinct()
    kept = current.select(*SILVER_COLUMNS).join(new.select("ID").distinct(), "ID", "left_anti")
    return kept.select(*SILVER_COLUMNS).unionByName(new.select(*SILVER_COLUMNS)).distinct()


def field_change_counts(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Which cleaned fields change between a brewery's consecutive listed days.

    Per (ID, day) with exactly one distinct cleaned record, the record is
    compared with the same ID's record on its previous listed day (gaps
    allowed, NULL equal to NULL).  One row per field that changed at least
    once: CHANGES, the day pairs where it differs; BREWERIES, the IDs with at
    least one such change.  Days where an ID carries conflicting records are
    skipped, so a changed field is a real edit, not id reuse.  The window runs
    per ID over at most one row per listed day.
    """
    per_day = (records_by_day(feed, spec).groupBy("ID", DAY)
               .agg(F.count(F.lit(1)).alias("_k"), F.first("REC").alias("REC"))
               .where(F.col("_k") == 1).drop("_k"))
    w = Window.partitionBy("ID").orderBy(DAY)
    pairs = per_day.withColumn("_prev", F.lag("REC").over(w)).where(F.col("_prev").isNotNull())
    changed = pairs.select("ID", F.explode(F.array(*[
        F.when(~F.col("REC")[c].eqNullSafe(F.col("_prev")[c]), F.lit(c)) for c in RECORD_COLUMNS
    ])).alias("FIELD")).where(F.col("FIELD").isNotNull())
    return changed.groupBy("FIELD").agg(F.count(F.lit(1)).alias("CHANGES"), F.count_distinct("ID").alias("BREWERIES"))


def brewery_moves(feed: DataFrame, spec: TableSpec = BREWERIES) -> DataFrame:
    """Breweries whose cleaned location changed between consecutive listed days.

    Per (ID, day) with exactly one distinct cleaned record; one row per change
    of (COUNTRY, STATE, CITY), NULL equal to NULL, dated with the day the new
    location is first listed.  Such a move shifts the brewery to another
    silver partition.  The window runs per ID over at most one row per day.
    """
    per_day = (records_by_day(feed, spec).groupBy("ID", DAY)
               .agg(F.count(F.lit(1)).alias("_k"), F.first("REC").alias("REC"))
               .where(F.col("_k") == 1).drop("_k"))
    loc = F.struct(*[F.col("REC")[k].alias(k) for k in spec.partition_keys])
    w = Window.partitionBy("ID").orderBy(DAY)
    moves = (per_day.select("ID", DAY, loc.alias("_to"))
             .withColumn("_from", F.lag("_to").over(w))
             .where(F.col("_from").isNotNull() & ~F.col("_from").eqNullSafe(F.col("_to"))))
    return moves.select("ID", DAY, *[F.col("_from")[k].alias(f"FROM_{k}") for k in spec.partition_keys],
                        *[F.col("_to")[k].alias(f"TO_{k}") for k in spec.partition_keys])
