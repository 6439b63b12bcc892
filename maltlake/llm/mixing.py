"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, scaled by its quality weight
(Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006).
A source's budget is spent on complete epochs first; what remains buys
documents in key order until the budget is used up.

A running total over a whole source would put the source in one task.  The
keys are therefore cut into ranges: the totals of the ranges tell which range
a source's budget ends in, and only that range is put in order.  The answer is
one cut-off key per source, so texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.llm.common import WORD, settle

#: Ranges that a source's keys are cut into; one range of a source is ordered in one task.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sampling_key(key: Column, weight: Column, seed: int) -> Column:
    """``u ** (1 / weight)`` with u uniform in (0, 1) from a hash of ``key``: larger keys go first.

    It depends on nothing but the arguments, so reruns and retried tasks agree.
    Weights that are NULL or not positive count as the least weight, 0.001.
    """
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.pow(u, F.lit(1.0) / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(0.001)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """(source, source_size, target): the sum of all sizes shared out by weight.

    ``sizes`` has one row per source.  No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight.  Sources are
    sorted by code point, NULL last, and take ``weights`` in turn.  With the
    sources in order of how soon they are full, the level that the others share
    rises while sources fill up and falls after that, so its maximum is right.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = sizes.withColumn("weight", turn).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = full.withColumn("level", level)
    common = F.max("level").over(Window.partitionBy())
    return levels.withColumn("common", common).select(
        "source", "source_size", F.least(F.col("cap"), F.col("common") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source", weight: Column | None = None,
        weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``times``: how often the mix reads the document.

    ``size`` is a document's size in the unit of the budgets, ``weight`` its
    quality weight (1 if None).  Documents of size 0 are read once per
    complete epoch.  An empty table gives an empty mix.  Rows that repeat a
    key share its draw and are taken or left together.  Columns of ``docs``
    named like the added ones are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in {"size", "source_size", "target", "times", "_draw"}]
    keyed = docs.select(*[docs[c] for c in kept], size.cast("long").alias("size"),
                        sampling_key(docs[key], F.lit(1.0) if weight is None else weight, seed).alias("_draw"))
    slim = settle(keyed.select(F.col(source).alias("source"), "size", "_draw"), "draws")
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    plan = settle(targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9))
        .otherwise(0).cast("int")), "targets")
    ends = settle(_cut_offs(slim, plan), "cut_offs")
    once_more = F.coalesce(F.col("_draw") >= F.col("cut_off"), F.lit(False)).cast("int")
    return (keyed.join(ends, F.col(source).eqNullSafe(F.col("_source")), "left")
            .select(*kept, "size", "source_size", "target", (F.col("epochs") + once_more).alias("times")))


def _cut_offs(slim: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with the least key that what is left after complete epochs still buys (NULL: nothing is left).

    The document that the budget ends in is taken if more than half of it fits.
    """
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", "epochs", rest.alias("rest"))
    spans = slim.withColumn("span", F.floor(F.col("_draw") * RANGES).cast("int"))
    down = Window.partitionBy("source").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = (spans.groupBy("source", "span").agg(F.sum("size").alias("span_size"))
               .withColumn("before", F.sum("span_size").over(down) - F.col("span_size")))
    last = (reached.join(plan.where(F.col("rest") >= 0.5), F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("span_size") > F.col("rest")))
            .select("_source", F.col("span").alias("_span"), "before", "rest"))
    inside = spans.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("span") == F.col("_span")))
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("source", "span").orderBy(F.desc("_draw")))
    bought = F.when(so_far - F.col("size") / 2 <= F.col("rest"), F.col("_draw"))
    cut = inside.select("_source", "_span", bought.alias("bought")).groupBy("_source", "_span").agg(
        F.coalesce(F.min("bought"), (F.col("_span") + 1) / F.lit(float(RANGES))).alias("cut_off"))
    return plan.join(cut.select(F.col("_source").alias("_s"), "cut_off"), F.col("_source").eqNullSafe(F.col("_s")), "left").select(
        "_source", "source_size", "target", "epochs", "cut_off")
