"""Toxicity scores from two Kneser-Ney language models, one per class.

Both models predict a byte from the four before it.  Each class has its own
counts at that order and backs off to continuation counts that the classes
share (Kneser and Ney, 1995), so an expression that neither class has seen
says nothing, and a rare one little.

An expression is a word with the space before it.  Toxic documents are mostly
ordinary text, so likelihoods averaged over all of it drown the few words
that matter.  The evidence is therefore normalised over expressions: the mean
difference of the two log-likelihoods over a document's ``STRONGEST`` words.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.llm.common import settle, slices
from maltlake.llm.word_hashes import text_bytes

ORDER = 5
DISCOUNT = 0.75
STRONGEST = 2
#: A model of so many n-grams at most is broadcast; a larger one stays a table that texts are joined with.
MOST_GRAMS = 1 << 21
#: Bytes of text that are joined with a large model together.
PART_BYTES = 16 << 20
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts, lower-cased: every n-gram as a number, its text, and the place of its last byte's word."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), " ", "")
    data, offsets = text_bytes(padded)
    data = _PLAIN[data]
    n = np.maximum(np.diff(offsets) - ORDER + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + offsets[text]
    code = np.zeros(len(data), np.uint64)
    for i in range(min(ORDER, len(data))):
        code[:len(data) - i] = (code[:len(data) - i] << np.uint64(8)) | data[i:]
    return code[at].astype(np.int64), text, np.cumsum(data == 32)[at + ORDER - 1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        gram, text, _ = grams(part.column("text"))
        toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[text]
        seen, place = np.unique(gram, return_inverse=True)
        both = [np.bincount(place[x], minlength=len(seen)) for x in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (seen, *both)], ["gram", "toxic", "plain"])


def log_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio, telling): log of the toxic over the ordinary probability of a gram's last byte.

    ``counts`` has each class's count of every gram.  A row with a negative
    gram, -1 - context, holds the ratio for bytes not seen after that context,
    where only the weights of the shared backoff differ.  ``telling`` is what a
    score would be off by without the row.
    """
    context, suffix = F.shiftright("gram", 8), F.col("gram").bitwiseAND(F.lit((1 << (8 * ORDER - 8)) - 1))
    each = counts.withColumn("context", context).withColumn("suffix", suffix)
    of_context = each.groupBy("context").agg(*[x for c in ("toxic", "plain") for x in (
        F.sum(c).alias(f"{c}_all"), F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds"))])
    shared = each.groupBy("suffix").agg(F.count(F.lit(1)).alias("before")).withColumn("inner", F.shiftright("suffix", 8))
    last = shared.groupBy(F.col("suffix").bitwiseAND(F.lit(255)).alias("byte")).agg(F.count(F.lit(1)).alias("share"))
    inner = shared.groupBy("inner").agg(F.sum("before").alias("all"), F.count(F.lit(1)).alias("kinds"))
    base = F.col("share") / F.lit(256.0 ** 2)  # any measure of how common a byte is will do this far down
    backoff = (shared.join(inner, "inner").join(last, F.col("suffix").bitwiseAND(F.lit(255)) == F.col("byte"))
               .select("suffix", ((F.col("before") - DISCOUNT + DISCOUNT * F.col("kinds") * F.least(base, F.lit(1.0)))
                                  / F.col("all")).alias("backoff")))

    def weight(c: str) -> Column:
        return F.when(F.col(f"{c}_all") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_all")).otherwise(1.0)

    def chance(c: str) -> Column:
        own = F.when(F.col(f"{c}_all") > 0, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_all")).otherwise(0.0)
        return own + weight(c) * F.col("backoff")

    backed_off = F.log(weight("toxic") / weight("plain"))
    seen = each.join(of_context, "context").join(backoff, "suffix").select(
        "gram", F.log(chance("toxic") / chance("plain")).alias("ratio"), backed_off.alias("backed_off"))
    unseen = of_context.select((-1 - F.col("context")).alias("gram"), backed_off.alias("ratio"), F.lit(0.0).alias("backed_off"))
    return seen.unionByName(unseen).select("gram", "ratio", F.abs(F.col("ratio") - F.col("backed_off")).alias("telling"))


def evidence(texts: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Per text, the mean log-likelihood ratio of its strongest words; 0 without words."""
    known, ratio = model
    gram, text, word = grams(texts)
    out = np.zeros(len(texts))
    if not len(gram) or not len(known):
        return out

    def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return known[at] == keys, ratio[at]

    found, value = look_up(gram)
    rest = np.flatnonzero(~found)
    also, backed_off = look_up(-1 - (gram[rest] >> 8))
    value = np.where(found, value, 0.0)
    value[rest] = np.where(also, backed_off, 0.0)
    starts = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])))
    of_word, text = np.add.reduceat(value, starts), text[starts]
    order = np.lexsort((-of_word, text))
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    nth = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    top = nth < STRONGEST
    np.add.at(out, text[top], of_word[order][top] / STRONGEST)
    return out


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 4 << 20):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(evidence(part.column("text"), model.value))], ["id", "evidence"])
    return score


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the number of their part, which is drawn at random."""
    for part in slices(batches, "text", PART_BYTES, 1 << 20):
        number = np.full(part.num_rows, secrets.randbits(63), np.int64)
        yield pa.RecordBatch.from_arrays([part.column("id"), part.column("text"), pa.array(number)], ["id", "text", "part"])


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams and contexts of every part."""
    for some in slices(batches, "text", 4 << 20):
        for number in some.column("part").unique().to_pylist():
            gram = np.unique(grams(some.filter(pc.equal(some.column("part"), number)).column("text"))[0])
            keys = np.append(gram, np.unique(-1 - (gram >> 8)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number, np.int64)), pa.array(keys)], ["part", "gram"])


def _score_part(texts: pa.Table, ratios: pa.Table) -> pa.Table:
    ratios = ratios.sort_by("gram")
    model = ratios.column("gram").to_numpy(), ratios.column("ratio").to_numpy().astype(np.float32)
    scored = [pa.table([x.column("id"), pa.array(evidence(x.column("text"), model))], ["id", "evidence"])
              for x in slices(texts.to_batches(), "text", 4 << 20)]
    return pa.concat_tables(scored) if scored else pa.table([texts.column("id"), pa.array([], pa.float64())], ["id", "evidence"])


class ToxicityModel:
    """Fitted models with the evidence at which a document counts as toxic.

    ``ratios`` is a broadcast of sorted n-grams and their ratios, or a table (gram, ratio) of any size.
    """

    def __init__(self, ratios, cut: float = 0.0):
        self.ratios, self.cut = ratios, cut

    def evidence(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        schema = rows.select("id", F.lit(0.0).alias("evidence")).schema
        if not isinstance(self.ratios, DataFrame):
            return rows.mapInArrow(_score(self.ratios), schema)
        dealt = settle(rows.mapInArrow(_deal, rows.withColumn("part", F.lit(0).cast("long")).schema), "dealt_texts")
        asked = dealt.mapInArrow(_ask, "part long, gram long").distinct()
        known = asked.join(self.ratios, "gram").select("part", "gram", "ratio")
        return dealt.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_score_part, schema)

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``key`` and ``score`` (0 to 1; toxic from 0.5) of every row; NULL and empty texts have no evidence."""
        return self.evidence(docs, key, text).select(
            F.col("id").alias(key), (1 / (1 + F.exp(self.cut - F.col("evidence")))).alias("score"))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit both models on all rows of ``labelled`` with a label (1 toxic, 0 ordinary).

    A quarter of the texts, by their hash, is left out of the counts and sets the cut between
    the classes, where F1 is best.  With a class missing, the cut stays above all evidence.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.col(text).alias("text"), (F.col(label) == 1).alias("toxic"),
        (F.pmod(F.xxhash64(text), F.lit(4)) == 0).alias("kept_back"))
    counted = rows.where("not kept_back").select("text", "toxic").mapInArrow(_count, "gram long, toxic long, plain long")
    counts = settle(counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")), "grams")
    ratios = settle(log_ratios(counts), "ratios").where("telling > 0.001").select("gram", "ratio")
    if ratios.count() <= MOST_GRAMS:
        table = ratios.toArrow().sort_by("gram")
        ratios = spark.sparkContext.broadcast((table.column("gram").to_numpy(), table.column("ratio").to_numpy().astype(np.float32)))
    model = ToxicityModel(ratios)
    back = rows.where("kept_back").select(F.col("toxic").cast("int").alias("id"), "text")
    steps = model.evidence(back, "id").groupBy(F.floor(F.col("evidence") * 4).alias("step")).agg(
        F.sum("id").alias("toxic"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("step")).collect()
    model.cut = _best_cut([(r["step"] / 4, r["toxic"], r["all"]) for r in steps])
    return model


def _best_cut(steps: list[tuple[float, int, int]]) -> float:
    """The middle of the range of cuts with the best F1; ``steps`` come in falling order of evidence."""
    toxic = sum(t for _, t, _ in steps)
    if not toxic:
        return 50.0
    caught = flagged = 0
    best, span = -1.0, (50.0, 50.0)
    for i, (low, t, n) in enumerate(steps):
        caught, flagged = caught + t, flagged + n
        if (f1 := 2 * caught / (flagged + toxic)) > best:
            best, span = f1, (steps[i + 1][0] + 0.25 if i + 1 < len(steps) else low, low)
    return sum(span) / 2
