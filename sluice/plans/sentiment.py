"""Posts and their sentiment: which titles they mention, and a model that tells the sentiment from the words."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import features as FX
from sluice.operators import text as TX
from sluice.plans.catalog import title_index_table
from sluice.plans.run import Run
from sluice.plans.text import read_posts, read_stopwords
from sluice.schemas import DEFAULT_EMPTY_TEXT

SENTIMENTS = ("positive", "negative", "neutral")


def words_of(text: Column) -> Column:
    """The lowercased runs of letters and digits of a text; an empty array for null."""
    runs = F.split(F.coalesce(text, F.lit("")), r"[^\p{L}\p{Nd}]+")
    return F.transform(F.filter(runs, lambda w: w != ""), F.lower)


def phrases_of(words: Column, lengths: list[int]) -> Column:
    """The distinct stretches of ``lengths`` words in a row, joined by spaces."""

    def of_length(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    return F.array_distinct(F.concat(*map(of_length, lengths)))


def title_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """How many posts mention each title of the index, by sentiment.

    A post mentions a title if it has the title's words in a row. Posts are counted per phrase before they meet the
    titles, so a phrase that many posts hold is added up where the posts are read.
    """
    named = F.when(F.col("type") == "movie", F.col("title")).when(F.col("type") == "tvseries", F.col("name"))
    titles = title_index_table(spark, tables).select("id", "type", named.alias("title")).where(F.col("title") != DEFAULT_EMPTY_TEXT)
    titles = titles.withColumn("words", words_of(F.col("title"))).where(F.size("words") > 0)
    # As many lengths as the longest title has words, at most.
    lengths = sorted(r[0] for r in titles.select(F.size("words")).distinct().collect())
    titles = titles.withColumn("phrase", F.array_join("words", " ")).drop("words")

    posts = read_posts(spark, tables).distinct().select(F.lower(F.trim("sentiment")).alias("sentiment"), words_of(F.col("content")).alias("words"))
    phrases = phrases_of(F.col("words"), lengths) if lengths else F.array().cast("array<string>")
    counts = [F.count("*").alias("posts"), *(F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS)]
    mentions = posts.select("sentiment", F.explode(phrases).alias("phrase")).groupBy("phrase").agg(*counts)
    return titles.join(mentions, "phrase").select("id", "type", "title", "posts", *SENTIMENTS)


def fit_sentiment(posts: DataFrame, text_col: str = "cleaned_content", label_col: str = "sentiment", penalty: float = 0.01,
                  width: int = FX.DEFAULT_WIDTH) -> PipelineModel | None:
    """A model from text to ``predicted`` and ``probability`` (a vector), for posts with a ``text_col`` free of nulls.

    Word weights come from all posts, the multinomial logistic regression from those with a label; null and empty
    labels are none. Returns None if there are no labels.
    """
    if posts.where(F.col(label_col) != "").isEmpty():
        return None
    stages = []
    for stage in FX.tfidf_stages(text_col, width):
        stages.append(stage.fit(posts) if hasattr(stage, "fit") else stage)
        posts = stages[-1].transform(posts)
    labelled = posts.where(F.col(label_col) != "")
    labels = StringIndexer(inputCol=label_col, outputCol="label").fit(labelled)
    regression = LogisticRegression(
        featuresCol="tfidf_vector", family="multinomial", regParam=penalty, standardization=False, maxIter=1000, tol=1e-10
    )
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    return PipelineModel([*stages, regression.fit(labels.transform(labelled)), names])


def sentiment_with_model(spark: SparkSession, tables: str, penalty: float = 0.01) -> tuple[DataFrame, PipelineModel | None]:
    """Every post with its most probable sentiment, and the fitted model for new posts."""
    cleaned = TX.text_clean(read_posts(spark, tables), read_stopwords(spark, tables))
    posts = FX.fill_text(cleaned, "cleaned_content", None).select("post_id", "sentiment", "cleaned_content")
    model = fit_sentiment(posts, penalty=penalty)
    if model is None:
        nothing = {"predicted": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")}
        return posts.select("post_id", "sentiment").withColumns(nothing), None
    scored = model.transform(posts)
    return scored.select("post_id", "sentiment", "predicted", F.array_max(vector_to_array("probability")).alias("probability")), model


def sentiment_model(spark: SparkSession, tables: str, penalty: float = 0.01) -> DataFrame:
    """The predicted sentiment of every post, labelled or not."""
    return sentiment_with_model(spark, tables, penalty)[0]


def sentiment_evaluation(spark: SparkSession, tables: str, folds: int = 5, out: str | None = None) -> DataFrame:
    """How well the sentiment model predicts labelled posts that it was not trained on, per sentiment.

    Posts are dealt to folds by their id, so copies of a post stay together, and each fold is scored by a model of the
    others: ``posts`` with the sentiment, posts ``predicted`` to have it, those ``correct`` and the mean ``probability``
    that posts with the sentiment get for it. A sentiment that the training posts lack has probability 0.
    """
    run = Run(spark, out, "sentiment_evaluation")
    cleaned = TX.text_clean(read_posts(spark, tables), read_stopwords(spark, tables))
    labelled = FX.fill_text(cleaned, "cleaned_content", None).where(F.col("sentiment") != "")
    labelled = labelled.select("sentiment", "cleaned_content", F.pmod("post_id", F.lit(folds)).alias("fold"))
    posts = run.write_and_read(labelled, "posts")
    for fold in range(folds):
        held_out = posts.where(F.col("fold") == fold)
        model = fit_sentiment(posts.where(F.col("fold") != fold))
        if model is None:
            scored = held_out.select("sentiment", F.lit(None).cast("string").alias("predicted"), F.lit(0.0).alias("probability"))
        else:
            place = F.array_position(F.array(*map(F.lit, model.stages[-1].getLabels())), F.col("sentiment")).cast("int")
            own = F.when(place > 0, F.get(vector_to_array("probability"), place - 1)).otherwise(0.0)
            scored = model.transform(held_out).select("sentiment", "predicted", own.alias("probability"))
        run.write(scored, "scored", mode="append")
    scored = spark.read.parquet(run.path("scored"))
    # Each post counts for the sentiment that it has and for the one that it was predicted to have.
    has = F.struct(F.col("sentiment"), F.lit(1).alias("posts"), F.lit(0).alias("predicted"), F.col("sentiment").eqNullSafe(F.col("predicted")).cast("int").alias("correct"), "probability")
    was = F.struct(F.col("predicted").alias("sentiment"), F.lit(0).alias("posts"), F.lit(1).alias("predicted"), F.lit(0).alias("correct"), F.lit(None).cast("double").alias("probability"))
    counted = scored.select(F.explode(F.array(has, was)).alias("c")).select("c.*").where(F.col("sentiment").isNotNull())
    return counted.groupBy("sentiment").agg(*(F.sum(c).alias(c) for c in ("posts", "predicted", "correct")), F.avg("probability").alias("probability"))
