"""Learn the brewery type from the brewery name (Spark ML, trained and scored on the cluster).

Features are hashed word tokens and character 3-grams of the cleaned name, so
the feature space has a fixed width however many names there are.  The model
is multinomial naive Bayes: one distributed pass of per-class feature sums,
which held out better than a logistic regression on these names and costs a
single job instead of one per optimiser iteration.  Ids reserved for
evaluation are never used in training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.text import clean_text
from maltlake.operators.quality import valid_id
from maltlake.schema import BREWERY_TYPES


def latest_name_and_type(feed: DataFrame) -> DataFrame:
    """Per valid id, cleaned NAME and TYPE of its latest row by (ingest_date, fetched_at)."""
    latest = feed.where(valid_id()).groupBy(F.col("id").alias("ID")).agg(
        F.max(F.struct("ingest_date", "fetched_at", clean_text("name").alias("NAME"),
                       clean_text("brewery_type").alias("TYPE"))).alias("_r"))
    return latest.select("ID", "_r.NAME", "_r.TYPE")


def held_out(id_col: Column | None = None, endings: Sequence[str] = ("0", "8")) -> Column:
    """Ids reserved for evaluation: those ending in one of ``endings``."""
    id_col = F.col("ID") if id_col is None else id_col
    cond = F.lit(False)
    for e in endings:
        cond = cond | id_col.endswith(e)
    return cond


def _featurize(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import HashingTF

    words = F.split(F.regexp_replace(F.lower("NAME"), r"[^\p{L}\p{N}]+", " "), " ")
    words = F.filter(words, lambda w: w != "")
    padded = F.concat(F.lit(" "), F.lower("NAME"), F.lit(" "))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(padded) - 2, F.lit(1))),
                        lambda i: F.concat(F.lit("#"), F.substring(padded, i, 3)))
    tokens = df.withColumn("_tokens", F.concat(words, grams))
    return HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=1 << 18).transform(tokens)


def brewery_type_classifier(feed: DataFrame, types: Sequence[str] = BREWERY_TYPES,
                            smoothing: float = 1.0) -> DataFrame:
    """PREDICTED_TYPE for every valid id, learned from labelled ids not held out."""
    from pyspark.ml.classification import NaiveBayes

    spark = feed.sparkSession
    labels = spark.createDataFrame([(t, float(i)) for i, t in enumerate(types)], "TYPE string, _label double")
    data = _featurize(latest_name_and_type(feed))
    train = data.where(~held_out()).join(F.broadcast(labels), "TYPE")
    model = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                       smoothing=smoothing, modelType="multinomial").fit(train)
    names = F.array(*[F.lit(t) for t in types])
    return model.transform(data).select("ID", F.element_at(names, F.col("_pred").cast("int") + 1).alias("PREDICTED_TYPE"))
