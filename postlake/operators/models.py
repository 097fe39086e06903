"""Models over the lake: an engagement forecast and a post-language classifier.

The forecast is a per-topic linear trend with weekday intercepts, fitted in
closed form from grouped sums, so fitting is a few aggregations however
many topics there are. The classifier is a Spark ML pipeline (character n-grams,
hashed term frequencies, multinomial naive Bayes) trained and applied on
the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.dates import weekday
from postlake.operators.engagement import daily_engagement


def fit_trend_weekday(daily: DataFrame, target: str) -> DataFrame:
    """Per topic, the least-squares fit of ``target`` on a day index plus one
    intercept per weekday.

    By the Frisch-Waugh theorem the slope is that of the series with its
    weekday means removed, and each weekday's intercept is its mean less
    slope times its mean day index; every step is a grouped aggregate.
    Returns ``(topic, weekday, t0, b, c)``: the fit is ``c + b * (date - t0)``.
    """
    d = daily.where(F.col(target).isNotNull()).withColumn("y", F.col(target).cast("double"))
    t0 = d.groupBy("topic").agg(F.min("create_date").alias("t0"))
    d = (d.join(t0, "topic").withColumn("t", F.datediff("create_date", "t0").cast("double"))
         .withColumn("weekday", weekday("create_date")))
    means = d.groupBy("topic", "weekday").agg(F.avg("t").alias("mt"), F.avg("y").alias("my"))
    c = d.join(means, ["topic", "weekday"])
    slope = (c.groupBy("topic").agg(
        F.sum((F.col("t") - F.col("mt")) * (F.col("y") - F.col("my"))).alias("sty"),
        F.sum((F.col("t") - F.col("mt")) ** 2).alias("stt"))
        .select("topic", F.when(F.col("stt") > 0, F.col("sty") / F.col("stt")).otherwise(0.0).alias("b")))
    return (means.join(slope, "topic").join(t0, "topic")
            .select("topic", "weekday", "t0", "b", (F.col("my") - F.col("b") * F.col("mt")).alias("c")))


def forecast_daily(posts: DataFrame, horizon: int = 7) -> DataFrame:
    """Next ``horizon`` days of likes and distinct authors per topic after its last date."""
    daily = (daily_engagement(posts, keys=["topic"]).where("create_date IS NOT NULL")
             .select("topic", "create_date", F.coalesce("n_like", F.lit(0)).alias("n_like"), "n_usuarios"))
    last = daily.groupBy("topic").agg(F.max("create_date").alias("last_date"))
    ahead = last.select("topic", F.explode(F.sequence(F.date_add("last_date", 1),
                                                       F.date_add("last_date", horizon))).alias("forecast_date"))
    out = ahead.withColumn("weekday", weekday("forecast_date"))
    for target, name in (("n_like", "pred_like"), ("n_usuarios", "pred_authors")):
        fit = fit_trend_weekday(daily, target)
        # a weekday that the topic has not had yet gets the mean of those it has had
        usual = fit.groupBy("topic").agg(F.first("t0").alias("t0"), F.first("b").alias("b"), F.avg("c").alias("usual"))
        level = F.coalesce("c", "usual") + F.col("b") * F.datediff("forecast_date", "t0")
        out = (out.join(fit.select("topic", "weekday", "c"), ["topic", "weekday"], "left").join(usual, "topic", "left")
               .withColumn(name, F.greatest(F.lit(0.0), level)).drop("t0", "b", "c", "usual"))
    return out.select("topic", "forecast_date", "weekday", "pred_like", "pred_authors")


def set_language(lang: str = "lang") -> F.Column:
    """A declared language, trimmed and lower-cased; null where the service was unsure
    (``und``) or found no words (``qme``)."""
    code = F.lower(F.trim(lang))
    return F.when(~code.isin("", "und", "qme"), code)


def language_pipeline(n: int = 3, features: int = 1 << 18) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="lang", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="chars", pattern=".", gaps=False, toLowercase=True),
        NGram(n=n, inputCol="chars", outputCol="grams"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


def classify_languages(posts: DataFrame) -> DataFrame:
    """Learn from posts whose language is set; predict it for the others.

    ``posts`` needs ``row_id, text, lang``. Returns ``row_id`` and ``predicted_lang``, one
    row for each post whose language isn't set. Equal texts get equal predictions, null and
    empty ones the most frequent language; without any language to learn from, all get null.
    """
    data = posts.select("row_id", F.coalesce("text", F.lit("")).alias("text"), set_language().alias("lang"))
    known, unknown = data.where("lang IS NOT NULL"), data.where("lang IS NULL")
    if known.isEmpty():
        return unknown.select("row_id", F.lit(None).cast("string").alias("predicted_lang"))
    model = language_pipeline().fit(known)
    to_lang = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=model.stages[0].labels)
    return to_lang.transform(PipelineModel(stages=model.stages[1:]).transform(unknown)).select("row_id", "predicted_lang")
