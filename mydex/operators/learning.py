"""Models trained with Spark ML on the shopping tables.

``product_category_model`` learns top-level categories from product names:
names become character bigrams plus words, hashed into a sparse vector, and
a multinomial naive Bayes model is fit in one distributed pass.
``next_month_spend`` fits a per-buyer linear trend with SQL regression
aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mydex import labels


def name_tokens(name) -> F.Column:
    """Character bigrams and blank-separated words of the lower-cased name."""
    n = F.lower(F.coalesce(F.col(name) if isinstance(name, str) else name, F.lit("")))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(n) - 1, F.lit(1))),
                        lambda i: F.substring(n, i, 2))
    words = F.filter(F.split(n, r"\s+"), lambda w: w != "")
    return F.concat(grams, words)


def _with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", name_tokens("name"))


def _counted(lines: DataFrame) -> DataFrame:
    """(name, category1, lines): equal lines once, with their number, spread over all tasks."""
    return _spread(lines.groupBy("name", "category1").agg(F.count(F.lit(1)).cast("double").alias("lines")))


def _spread(names: DataFrame) -> DataFrame:
    """Names take little room and long to handle, so their size says too little about how many tasks they need."""
    return names.repartition(names.sparkSession.sparkContext.defaultParallelism)


def fit_product_category(train: DataFrame, num_features: int = 1 << 18) -> PipelineModel:
    """Fit on (name, category1) rows.  Equal rows are read once and weigh as many as they are."""
    indexer = StringIndexer(inputCol="category1", outputCol="label", handleInvalid="skip").fit(train)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True),
        NaiveBayes(featuresCol="features", labelCol="label", weightCol="lines", modelType="multinomial", smoothing=0.1),
    ])
    model = pipeline.fit(_with_tokens(indexer.transform(_counted(train))))
    return PipelineModel(stages=model.stages + [
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)])


def predict_category(model: PipelineModel, names: DataFrame) -> DataFrame:
    """(name, predicted, confidence) for each row of ``names``."""
    out = model.transform(_with_tokens(_spread(names)))
    return out.select("name", "predicted",
                      F.array_max(vector_to_array("probability")).alias("confidence"))


def training_split(lines: DataFrame, holdout_modulus: int = 10):
    """Labelled lines split into (training, hold-out) by submission id."""
    labelled = lines.filter(F.col("name").isNotNull() & F.col("category1").isNotNull())
    held = (F.col("sub_id") % holdout_modulus) == 0
    return labelled.filter(~held), labelled.filter(held)


def holdout_accuracy(model: PipelineModel, train: DataFrame, holdout: DataFrame) -> float:
    """Accuracy on hold-out lines whose name never occurs in training lines."""
    unseen = holdout.join(train.select("name").distinct(), "name", "left_anti")
    right = model.transform(_with_tokens(_counted(unseen))).agg(
        F.sum(F.when(F.col("predicted") == F.col("category1"), F.col("lines")).otherwise(0.0)) / F.sum("lines")).first()[0]
    return float("nan") if right is None else right


def unlabelled_names(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("category1").isNull() & F.col("name").isNotNull()).select("name").distinct()


def next_month_spend(orders: DataFrame) -> DataFrame:
    """Forecast each buyer's payment for the month after their last active month.

    A least-squares line over (month index, paid) of the buyer's month-total
    rows, clamped at 0; with one month the forecast is that month's payment.
    """
    m = (orders.filter((F.col("name_market") == labels.MONTH_TOTAL)
                       & F.col("year").rlike("^[0-9]{4}$") & F.col("month").rlike("^(0[1-9]|1[0-2])$"))
         .withColumn("t", F.col("year").cast("int") * 12 + F.col("month").cast("int") - 1))
    g = m.groupBy("proposal", "id").agg(
        F.count(F.lit(1)).alias("months_observed"), F.avg("o_payment").alias("mean_paid"),
        F.max_by("o_payment", "t").alias("last_paid"), F.max("t").alias("_last"),
        F.regr_slope("o_payment", "t").alias("_slope"), F.regr_intercept("o_payment", "t").alias("_icpt"))
    nxt = F.col("_last") + 1
    trend = F.col("_icpt") + F.col("_slope") * nxt
    forecast = F.when(F.col("months_observed") >= 2, F.greatest(F.coalesce(trend, F.col("mean_paid")), F.lit(0.0))) \
        .otherwise(F.col("last_paid"))
    return g.select("proposal", "id",
                    F.lpad((F.floor(nxt / 12)).cast("string"), 4, "0").alias("next_year"),
                    F.lpad((nxt % 12 + 1).cast("string"), 2, "0").alias("next_month"),
                    "months_observed", "mean_paid", "last_paid", forecast.alias("forecast"))
