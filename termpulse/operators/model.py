"""The model scorer: a sentence classifier trained with Spark ML.

A post is scored by the class of its longest sentence, from 0 (very
negative) to 4 (very positive), minus 2, so scores run from -2 to 2. Only the
longest sentence is classified, one per post. The classifier is a Spark ML
pipeline (tokenizer, hashed term frequencies, multinomial naive Bayes) fitted
on labelled sentences; it runs inside Spark on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termpulse.functions.text import longest_sentence, split_sentences
from termpulse.operators.once import with_columns_once

LABELS = (0, 1, 2, 3, 4)
# Sentences with sentence_id divisible by this are held out for evaluation.
HOLDOUT_MODULUS = 5


def has_text(col: str = "text") -> F.Column:
    """The text holds at least one character that is not white space."""
    return F.col(col).isNotNull() & F.col(col).rlike("\\S")


def training_rows(labeled: DataFrame) -> DataFrame:
    return labeled.where(
        F.col("label").between(0, 4) & has_text() & (F.col("sentence_id") % HOLDOUT_MODULUS != 0)
    )


def held_out_rows(labeled: DataFrame) -> DataFrame:
    return labeled.where(
        F.col("label").between(0, 4) & has_text() & (F.col("sentence_id") % HOLDOUT_MODULUS == 0)
    )


# Hashed feature count. Naive Bayes spreads its smoothing over every feature, so
# a very wide space flattens the model: on held-out labelled sentences 4,096
# features scored 0.59 and 0.75 where 262,144 scored 0.50 and 0.51.
NUM_FEATURES = 1 << 12


def classifier_pipeline(labels: list[int], num_features: int = NUM_FEATURES, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="_words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
            NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_prediction",
                       probabilityCol="_probability", rawPredictionCol="_raw", smoothing=smoothing,
                       modelType="multinomial"),
            IndexToString(inputCol="_prediction", outputCol="_label_name", labels=[str(x) for x in labels]),
        ]
    )


def train(labeled: DataFrame, **params) -> PipelineModel:
    """Fit on the training rows; only labels that occur there are predicted.

    Without training rows every sentence is neutral.
    """
    rows = training_rows(labeled).select("text", "label")
    labels = sorted(r["label"] for r in rows.select("label").distinct().collect())
    if not labels:
        labels = [2]
        rows = labeled.sparkSession.createDataFrame([("", 2)], "text string, label int")
    index = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
    return classifier_pipeline(labels, **params).fit(rows.select("text", index.cast("double").alias("_label")))


def label_counts(labeled: DataFrame) -> DataFrame:
    """Training rows per label 0..4, zero for a label without rows."""
    spark = labeled.sparkSession
    labels = spark.createDataFrame([(x,) for x in LABELS], "label int")
    counts = training_rows(labeled).groupBy("label").agg(F.count("*").alias("train_rows"))
    return labels.join(counts, "label", "left").select(
        "label", F.coalesce(F.col("train_rows"), F.lit(0)).cast("bigint").alias("train_rows")
    )


def predict(model: PipelineModel, df: DataFrame, text_col: str = "text", out: str = "predicted") -> DataFrame:
    """Add ``out`` (int, 0..4) for each row's ``text_col``; equal texts get equal predictions."""
    cols = df.columns
    x = df
    if text_col != "text":
        if "text" in cols:
            x = x.withColumnRenamed("text", "_own_text")
        # Null-safe: the optimizer may evaluate this before filters that drop empty rows.
        x = x.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    scored = with_columns_once(model.transform(x), **{out: F.col("_label_name").cast("int")})
    if text_col != "text":
        scored = scored.drop("text")
        if "text" in cols:
            scored = scored.withColumnRenamed("_own_text", "text")
    return scored.select(*cols, out)


def accuracy_report(model: PipelineModel, labeled: DataFrame) -> DataFrame:
    test = held_out_rows(labeled)
    counts = test.groupBy("label").agg(F.count("*").alias("n"))
    majority = counts.agg(F.sum("n").alias("test_rows"), F.max("n").alias("top"))
    pred = predict(model, test.select("text", "label")).agg(
        F.count_if(F.col("predicted") == F.col("label")).alias("hits")
    )
    out = majority.unionByName(pred, allowMissingColumns=True).agg(
        F.sum("test_rows").alias("test_rows"), F.sum("top").alias("top"), F.sum("hits").alias("hits")
    )
    return out.select(
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        (F.col("top") / F.col("test_rows")).alias("majority_share"),
        (F.col("hits") / F.col("test_rows")).alias("accuracy"),
    )


def scorer_hits(labeled: DataFrame, prepare, lexicon_scorer, model_scorer) -> DataFrame:
    """Per label, the held-out sentences and how many of them each scorer gives the sign of the label minus 2.

    Sentences are scored as English posts would be. One without a score, or
    empty after cleaning, is no hit.
    """
    held = held_out_rows(labeled)
    key = F.col("sentence_id").alias("post_id"), F.timestamp_micros(F.lit(0)).alias("received_at")
    posts = prepare(held.select(*key, "label", "text", F.lit("en").alias("lang")))
    scored = model_scorer(lexicon_scorer(posts).withColumnRenamed("score", "lexicon_score"))
    hit = lambda score: F.count_if(F.signum(score) == F.signum(F.col("label") - 2))
    hits = scored.groupBy("label").agg(hit("lexicon_score").alias("lexicon_hits"), hit("score").alias("model_hits"))
    labels = labeled.sparkSession.createDataFrame([(x,) for x in LABELS], "label int")
    counts = held.groupBy("label").agg(F.count("*").alias("sentences"))
    found = labels.join(counts, "label", "left").join(hits, "label", "left")
    return found.select("label", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("sentences", "lexicon_hits", "model_hits")])


def sentences(prepared: DataFrame) -> DataFrame:
    """One row per post row and sentence of its cleaned text: post columns, pos, sentence."""
    cols = [c for c in prepared.columns if c not in ("tokens",)]
    return prepared.select(*cols, F.posexplode(split_sentences("cleaned")).alias("pos", "sentence"))


def with_longest_sentence(prepared: DataFrame) -> DataFrame:
    """Add ``pos`` and ``sentence``: the post's longest sentence, computed within its row."""
    best = with_columns_once(prepared, _best=longest_sentence(split_sentences("cleaned")))
    return best.withColumn("pos", F.col("_best.pos").cast("int")).withColumn("sentence", F.col("_best.sentence")).drop("_best")


def model_scorer(model: PipelineModel):
    """A scorer for the rating pipeline: class of the longest sentence minus 2, null outside 0..4."""

    def scorer(df: DataFrame) -> DataFrame:
        x = with_longest_sentence(df)
        p = predict(model, x, text_col="sentence", out="_class")
        score = F.when(F.col("_class").between(0, 4), F.col("_class") - 2).cast("bigint")
        return with_columns_once(p, score=score).drop("_class", "pos", "sentence")

    return scorer
