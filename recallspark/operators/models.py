"""Learned models on the recalls fact, with Spark ML.

* Reason categories: a multinomial naive Bayes text classifier trained on the
  reasons the regex rules do label, used to suggest a named category for the
  reasons they leave in the residual category. Tokens are hashed into a fixed
  number of features, so the model (classes x features) has a size bound
  independent of the data when it is shipped to executors.
* Resolution time: a linear regression of days to termination on class,
  reason category, state and the firm's history: the number and mean resolution
  time of its recalls that had ended before the row's recall began. Outcomes are
  summed per firm and day first, so no window gathers a large firm's recalls.

Both models split train and test rows by a hash of the recall number, so the
held-out evaluation is repeatable.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallspark import rules
from recallspark.functions import days_between
from recallspark.operators.clusters import firm_key

TEXT_FEATURES = 1 << 16


def holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (train, test): three in sixteen recalls, by a digest of their number, are held out."""
    held = F.coalesce(F.substring(F.md5(F.col("recall_number").cast("binary")), 1, 1).isin("0", "1", "2"), F.lit(False))
    return df.where(~held), df.where(held)


# ----------------------------------------------------------------- reason text


def _reason_text() -> F.Column:
    return F.coalesce(F.col("reason_for_recall"), F.lit(""))


def fit_reason_model(labelled: DataFrame) -> PipelineModel:
    """Fit tokeniser, hashed term counts, label index and naive Bayes."""
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=TEXT_FEATURES),
        StringIndexer(inputCol="reason_category", outputCol="_label"),
        NaiveBayes(featuresCol="_tf", labelCol="_label", modelType="multinomial", smoothing=1.0,
                   predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw"),
    ])
    return pipeline.fit(labelled.withColumn("_text", _reason_text()))


def _predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    labels = model.stages[2].labels
    scored = model.transform(rows.withColumn("_text", _reason_text()))
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("_pred").cast("int") + 1)
    confidence = F.array_max(vector_to_array(F.col("_prob")))
    return scored.withColumn("predicted_category", label_of).withColumn("confidence", confidence)


def rule_labelled(recalls: DataFrame) -> DataFrame:
    return recalls.where(
        (F.col("reason_category") != F.lit(rules.RESIDUAL_CATEGORY)) & F.col("reason_for_recall").isNotNull()
    )


def reason_category_model(recalls: DataFrame) -> DataFrame:
    """Suggested named categories for the recalls the rules leave as 'Other'."""
    model = fit_reason_model(rule_labelled(recalls))
    residual = recalls.where(F.col("reason_category") == F.lit(rules.RESIDUAL_CATEGORY))
    return _predict(model, residual).select(
        "recall_number", "reason_for_recall", "predicted_category", F.col("confidence").cast("double")
    )


def reason_model_accuracy(recalls: DataFrame) -> DataFrame:
    """Held-out accuracy of the text model against the rule labels, next to that of
    always naming the most frequent category. NULL if either side has no rows."""
    train, test = holdout(rule_labelled(recalls))
    sizes = train.groupBy("reason_category").count().orderBy(F.desc("count"), "reason_category").collect()  # a row for each category
    none = F.lit(None).cast("string")
    scored = _predict(fit_reason_model(train), test) if sizes else test.withColumn("predicted_category", none)
    share = lambda guess: F.avg((guess == F.col("reason_category")).cast("double"))
    return scored.agg(
        F.lit(sum(r["count"] for r in sizes)).cast("long").alias("train_rows"),
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        share(F.lit(sizes[0]["reason_category"]) if sizes else none).alias("majority_accuracy"),
        share(F.col("predicted_category")).alias("accuracy"),
    )


# ----------------------------------------------------------------- resolution time


def _resolution_rows(recalls: DataFrame) -> DataFrame:
    return recalls.select(
        "recall_number",
        F.coalesce("classification", F.lit("(none)")).alias("classification"),
        "reason_category",
        F.coalesce("state", F.lit("(none)")).alias("state"),
        firm_key(F.col("recalling_firm")).alias("_firm"),
        F.col("recall_initiation_date").alias("_day"),
        "termination_date",
        days_between("recall_initiation_date", "termination_date").cast("double").alias("days_to_termination"),
    )


def resolution_features(recalls: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Recalls with days to termination and what was known of the firm when each
    began: how many of its other recalls had ended, and how long those took.

    ``known`` holds the recalls whose outcomes may be used (all by default)."""
    base, past = _resolution_rows(recalls), _resolution_rows(recalls if known is None else known)
    dated = F.col("_firm").isNotNull() & F.col("_day").isNotNull()
    # Repeated filings of a recall are one outcome.
    outcome = F.struct("_firm", F.col("termination_date").alias("_day"), "days_to_termination")
    outcomes = (
        past.where(dated & F.col("recall_number").isNotNull()).groupBy("recall_number")
        .agg(F.max(F.when(F.col("days_to_termination").isNotNull(), outcome)).alias("_o"), F.max("_day").alias("_last"))
        .where(F.col("_o").isNotNull())
    )
    # One row per firm and day, so a firm's window is bounded by the calendar.
    asked = base.where(dated).select("_firm", "_day").distinct()
    daily = outcomes.select("_o.*").unionByName(asked, allowMissingColumns=True).groupBy("_firm", "_day").agg(
        F.count("days_to_termination").alias("_n"), F.sum("days_to_termination").alias("_sum")
    )
    before = Window.partitionBy("_firm").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select("_firm", "_day", F.sum("_n").over(before).alias("_n"), F.sum("_sum").over(before).alias("_sum"))
    # The few recalls that ended before a copy of them began would count for themselves.
    own = outcomes.where(F.col("_o._day") < F.col("_last")).select("recall_number", F.col("_o").alias("_own"))
    # Rows without a firm or a date have no history to join.
    joined = base.where(dated).join(history, ["_firm", "_day"]).join(own, "recall_number", "left").unionByName(
        base.where(~dated), allowMissingColumns=True
    )
    itself = F.coalesce((F.col("_own._firm") == F.col("_firm")) & (F.col("_own._day") < F.col("_day")), F.lit(False))
    n = F.coalesce("_n", F.lit(0)) - itself.cast("int")
    days = F.col("_sum") - F.when(itself, F.col("_own.days_to_termination")).otherwise(0.0)
    return joined.select(
        "recall_number", "classification", "reason_category", "state", "days_to_termination",
        (n > 0).cast("double").alias("firm_known"),
        F.log1p(n.cast("double")).alias("firm_prior_recalls"),
        F.when(n > 0, days / n).otherwise(0.0).alias("firm_mean_days"),
    )


def fit_resolution_model(features: DataFrame) -> PipelineModel:
    cats = ["classification", "reason_category", "state"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"_{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"_{c}_i" for c in cats], outputCols=[f"_{c}_v" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"_{c}_v" for c in cats] + ["firm_known", "firm_prior_recalls", "firm_mean_days"],
                        outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol="days_to_termination", predictionCol="predicted_days",
                         regParam=0.1, elasticNetParam=0.0),
    ])
    return pipeline.fit(features.where(F.col("days_to_termination").isNotNull()))


def resolution_time_model(recalls: DataFrame) -> DataFrame:
    """Predicted days to termination for every recall (actual days alongside, NULL if open)."""
    features = resolution_features(recalls)
    model = fit_resolution_model(features)
    return model.transform(features).select(
        "recall_number", "classification", F.col("days_to_termination").cast("int").alias("days_to_termination"),
        F.col("predicted_days").cast("double"),
    )


def resolution_model_error(recalls: DataFrame) -> DataFrame:
    """Held-out error, in days, of the model and of always predicting the training
    mean. The model and its firm histories know only training rows."""
    ended = recalls.where(F.col("recall_initiation_date").isNotNull() & F.col("termination_date").isNotNull())
    known, _ = holdout(ended)
    train, test = holdout(resolution_features(ended, known))
    size, mean = train.agg(F.count(F.lit(1)), F.avg("days_to_termination")).first()
    scored = fit_resolution_model(train).transform(test) if size else test.withColumn("predicted_days", F.lit(None).cast("double"))
    error = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("days_to_termination"), 2)))
    return scored.agg(
        F.lit(size).cast("long").alias("train_rows"),
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        error(F.lit(mean).cast("double")).alias("mean_rmse"),
        error(F.col("predicted_days")).alias("model_rmse"),
    )
