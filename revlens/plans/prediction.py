"""Closure prediction: how likely each business that is still open is to close, from the bad
reviews it receives and from who writes them.

Features per business, all built with grouped aggregations over the raw reviews:

* ``log_reviews`` - log(1 + review rows);
* ``bad_share`` - share of rated reviews strictly below three stars;
* ``avg_stars`` - mean rating (3 when the business has no rated review);
* ``log_bad_reviewers`` - log(1 + distinct users who rated it badly);
* ``harbinger_share`` - among its bad reviewers, the share who also rated *another*
  closed business badly, and ``harbinger_depth`` - their mean number of such other
  closures. Each reviewer's count leaves the scored business itself out, so a business's
  own closure never leaks into its features;
* ``harsh_share`` - among its bad reviewers with a profile, the share whose average
  rating is below three stars (habitually harsh reviewers say less about a business),
  and ``reviewer_fans`` - their mean log(1 + fans).

What there is to learn is in the log of closings, which runs on after the last review: an open
business counts as closing when the log has a closing of it after that day. Whether a
business had closed before says little about who closes next, so closed ones are left out; a
business is closed when any of its listings says so. Those of unknown status are scored but
not trained on. A logistic regression (Spark ML) is trained on a stable 80% of the labelled
businesses, chosen by a hash of the business id, and the other 20% are held out to measure it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import storage
from revlens.functions.reviews import as_day, is_bad
from revlens.sources import raw

FEATURES = (
    "log_reviews", "bad_share", "avg_stars", "log_bad_reviewers", "harbinger_share", "harbinger_depth",
    "harsh_share", "reviewer_fans",
)

# One in this many labelled businesses (by id hash) is held out from training.
HOLDOUT_EVERY = 5


def business_features(businesses: DataFrame, reviews: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One row per business id: whether it is closed (1, 0 or null) and the model features."""
    listings = businesses.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.max(F.when(F.col("is_open") == 0, 1).when(F.col("is_open").isNotNull(), 0)).alias("closed"),
        F.count_if(F.col("is_open") == 0).alias("closed_listings"),
    )
    per_business = reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("stars").alias("rated"),
        F.count_if(is_bad(F.col("stars"))).alias("bad"),
        F.avg("stars").alias("avg_stars"),
    )
    pairs = (
        reviews.where(is_bad(F.col("stars")) & F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .select("business_id", "user_id")
        .distinct()
        .join(listings.select("business_id", "closed_listings"), "business_id", "left")
        .withColumn("closed_listings", F.coalesce("closed_listings", F.lit(0)))
    )
    per_user = pairs.groupBy("user_id").agg(F.sum("closed_listings").alias("user_closures"))
    if users is None:
        users = reviews.sparkSession.createDataFrame([], "user_id string, average_stars double, fans long")
    # Repeated user rows are exact copies, so one row per id keeps every profile value.
    profiles = users.select("user_id", "average_stars", "fans").where(F.col("user_id").isNotNull()).dropDuplicates(
        ["user_id"]
    )
    reviewer_signal = (
        pairs.join(per_user, "user_id")
        .join(profiles, "user_id", "left")
        .withColumn("elsewhere", F.col("user_closures") - F.col("closed_listings"))
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("bad_reviewers"),
            F.avg((F.col("elsewhere") > 0).cast("double")).alias("harbinger_share"),
            F.avg("elsewhere").alias("harbinger_depth"),
            F.avg((F.col("average_stars") < 3).cast("double")).alias("harsh_share"),
            F.avg(F.log1p(F.greatest(F.col("fans"), F.lit(0)))).alias("reviewer_fans"),
        )
    )
    return (
        listings.join(per_business, "business_id", "left")
        .join(reviewer_signal, "business_id", "left")
        .select(
            "business_id",
            F.col("closed").cast("double").alias("closed"),
            F.log1p(F.coalesce("review_rows", F.lit(0))).alias("log_reviews"),
            F.coalesce(F.col("bad") / F.when(F.col("rated") > 0, F.col("rated")), F.lit(0.0)).alias("bad_share"),
            F.coalesce("avg_stars", F.lit(3.0)).alias("avg_stars"),
            F.log1p(F.coalesce("bad_reviewers", F.lit(0))).alias("log_bad_reviewers"),
            F.coalesce("harbinger_share", F.lit(0.0)).alias("harbinger_share"),
            F.coalesce("harbinger_depth", F.lit(0.0)).cast("double").alias("harbinger_depth"),
            F.coalesce("harsh_share", F.lit(0.0)).alias("harsh_share"),
            F.coalesce("reviewer_fans", F.lit(0.0)).alias("reviewer_fans"),
        )
    )


def closings_to_come(features: DataFrame, closures: DataFrame, last_day: date | None) -> DataFrame:
    """The businesses of ``features`` that aren't closed yet, with ``closed`` telling whether the
    log ``(business_id, closed_on)`` has them close after ``last_day``."""
    later = (
        closures.where(as_day(F.col("closed_on")) > F.lit(last_day))
        .select("business_id", F.lit(1.0).alias("later"))
        .distinct()
    )
    to_come = F.when(F.col("closed") == 0, F.coalesce("later", F.lit(0.0)))
    return (
        features.where(F.col("closed").isNull() | (F.col("closed") == 0))
        .join(later, "business_id", "left")
        .select("business_id", to_come.alias("closed"), *FEATURES)
    )


def _split(df: DataFrame) -> DataFrame:
    holdout = F.pmod(F.xxhash64("business_id"), F.lit(HOLDOUT_EVERY)) == 0
    return df.withColumn("split", F.when(holdout, F.lit("holdout")).otherwise(F.lit("train")))


def score_closures(features: DataFrame) -> DataFrame:
    """Train on the labelled training split and score every row of ``features``.

    Columns: business_id, closed (label or null), closure_probability, predicted_closed
    (probability at least one half), split. Scoring is a
    plain column expression of the fitted coefficients (a logistic of a weighted sum),
    so it runs in generated code and ships no model object to the tasks.
    """
    data = _split(features)
    train = data.where((F.col("split") == "train") & F.col("closed").isNotNull())
    fitted = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(labelCol="closed", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    model = fitted.stages[-1]
    weighted = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray()):
        weighted = weighted + F.lit(float(weight)) * F.col(name)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-weighted))
    scored = data.withColumn("closure_probability", probability)
    return scored.select(
        "business_id",
        "closed",
        "closure_probability",
        (F.col("closure_probability") >= 0.5).alias("predicted_closed"),
        "split",
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the labelled held-out businesses."""
    held = scored.where((F.col("split") == "holdout") & F.col("closed").isNotNull())
    return BinaryClassificationEvaluator(
        rawPredictionCol="closure_probability", labelCol="closed", metricName="areaUnderROC"
    ).evaluate(held)


def closure_prediction(spark: SparkSession, input_path: str) -> DataFrame:
    """Closure probability for every business still open, from its reviews and reviewers."""
    reviews = raw.read_reviews(spark, input_path)
    last_day = reviews.agg(F.max(as_day(F.col("date")))).first()[0]
    features = closings_to_come(
        business_features(raw.read_businesses(spark, input_path), reviews, raw.read_users(spark, input_path)),
        raw.read_closures(spark, input_path),
        last_day,
    )
    # The fit and the scores both read the features: they are written once.
    folder = storage.new_run_folder(spark, "closure-features")
    return score_closures(storage.kept_frame(spark, folder, "features", lambda: features))
