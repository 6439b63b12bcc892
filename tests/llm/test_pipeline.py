"""Which documents the stages of the corpus pipeline keep, on small made-up rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from maltlake.llm.common import settle

DOCS = "doc_id long, text string, lang string, source string"


def test_documents_stay_when_no_language_is_labelled(spark, scratch):
    docs = spark.createDataFrame([(1, "the house", None, "a"), (2, "дом", None, "a"), (3, "12 – 14 …", None, "a"), (4, None, None, "a"), (5, "", None, "a")], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, scratch).collect()) == [1, 2]


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_by_themselves(spark, scratch):
    long = " ".join(f"w{i}" for i in range(60))
    leak = " ".join(f"q{i}" for i in range(20))
    rows = [(None, "the house", "en", "a"), (None, "12 - 14", "en", "a"), (None, "The House", "en", "a"), (7, "water", "en", "a"), (7, "water", "en", "b"),
            (7, "12", "en", "a"), (7, "other water", "en", "a"), (3, "water", "en", "a"), (None, long, "en", "a"), (9, long + " x", "en", "a"),
            (9, leak, "en", "a"), (None, leak + " y", "en", "a"), (None, "", "en", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    spark.createDataFrame([("i", leak)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = settle(stage(spark, docs, scratch), "stage")
        left.append(sorted(((r.doc_id or 0, r.text.lower()) for r in docs.collect())))
    clean = [(0, "the house"), (7, "other water"), (7, "water"), (9, long + " x")]
    assert left[0] == sorted([(r[0] or 0, r[1].lower()) for r in rows if r[1] not in ("12 - 14", "12", "")])
    assert left[1] == sorted([*clean, (0, long), (0, leak + " y"), (9, leak)])
    assert left[2] == sorted([*clean, (9, leak)])
    assert left[3] == clean


def test_columns_named_like_those_that_stages_add_are_kept(spark, scratch):
    clashing = ["_row", "_digest", "_id", "_kept", "_good", "_leaked", "_draw", "_source", "doc", "id", "size", "quality", "target", "times",
                "source_size", "epochs", "cut_off", "copy", "component_id", "lang_pred"]
    docs = spark.createDataFrame([(i, f"house number {i} of the town", "en", "ab"[i % 2]) for i in range(40)], DOCS)
    docs = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in clashing], F.lit("x").alias("epoch"))
    spark.createDataFrame([("i", "no such text in any of them")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    before = sorted(docs.collect())
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert sorted(stage(spark, docs, scratch).collect()) == before, name
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert {r.epoch for r in rows} <= {1, 2, 3} and len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in clashing)
    words = {s: sum(r.source == s for r in rows) * 6 for s in "ab"}
    assert abs(words["a"] - 240 * 5 / 7) <= 6 and abs(words["b"] - 240 * 2 / 7) <= 6
