"""Topic modelling for low-scoring reviews."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import percent
from starloom.functions.orders import is_delivered, timing_columns
from starloom.functions.text import word_array_literal
from starloom.models.topics import fit_topics
from starloom.operators.joins import lookup
from starloom.reports.reviews import LOW_SCORE
from starloom.session import materialize
from starloom.sources.raw import open_raw

TOPICS = 5
TOP_WORDS = 10
OUTCOMES = ("late", "punctual", "undelivered")


def extract_complaint_words(
    reviews: DataFrame, orders: DataFrame, language: str
) -> DataFrame:
    """Return the distinct `words` and delivery `outcome` for each low-scoring review with text.

    Tokenizes the full title and message, removing the language's stop words. Duplicate reviews
    count once.
    """
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}']++"), 0)
    stop_words = word_array_literal(StopWordsRemover.loadDefaultStopWords(language))
    complaints = (
        reviews.filter((F.col("review_score") <= LOW_SCORE) & text.rlike(r"\S"))
        .select(
            "review_id", "order_id", F.array_except(words, stop_words).alias("words")
        )
        .distinct()
    )
    is_late = timing_columns()["is_late"] == 1
    outcome = (
        F.when(is_late, "late")
        .when(is_delivered(), "punctual")
        .otherwise("undelivered")
    )
    return lookup(
        complaints, orders.select("order_id", outcome.alias("outcome")), "order_id"
    )


def count_by_topic(complaints: DataFrame, num_topics: int = TOPICS) -> DataFrame:
    """Fit `num_topics` topics and count `complaints` by topic and `outcome`.

    Each topic is labelled with its `top_words`. Complaints with no words have a null topic.
    """
    documents = materialize(
        complaints.withColumn("text", F.monotonically_increasing_id()), "texts"
    )
    doc_words = materialize(
        documents.select("text", F.explode("words").alias("word")), "word_uses"
    )
    topics, weights = fit_topics(doc_words, num_topics)

    topic_words = weights.select(
        "word", F.posexplode("weights").alias("topic", "weight")
    )
    rank_window = Window.partitionBy("topic").orderBy(
        F.round("weight", 9).desc(), "word"
    )
    ranked = topic_words.withColumn("place", F.row_number().over(rank_window))
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], ", "
    )
    top_words = ranked.filter(F.col("place") <= TOP_WORDS)
    topic_labels = top_words.groupBy("topic").agg(label.alias("top_words"))
    groups = documents.join(topics, "text", "left").groupBy("topic", "outcome")
    return groups.agg(F.count("*").alias("complaints")).join(
        topic_labels, "topic", "left"
    )


def compare_topics(counts: DataFrame) -> DataFrame:
    """Return one row per topic, ranked largest first, with its share of each outcome's complaints."""
    global_window = Window.partitionBy()

    def build_metrics(name: str, count: Column) -> list[Column]:
        share = percent(count, F.sum(count).over(global_window))
        return [count.alias(f"{name}_complaints"), share.alias(f"{name}_share_pct")]

    def count_for_outcome(name: str) -> Column:
        return F.sum(F.when(F.col("outcome") == name, F.col("complaints")).otherwise(0))

    rank_window = global_window.orderBy(F.sum("complaints").desc(), "top_words")
    outcome_metrics = (
        build_metrics(name, count_for_outcome(name)) for name in OUTCOMES
    )
    summary = counts.groupBy("top_words").agg(
        F.row_number().over(rank_window).cast("bigint").alias("topic_no"),
        *build_metrics("all", F.sum("complaints")),
        *(metric for pair in outcome_metrics for metric in pair),
    )
    return summary.select("topic_no", *summary.drop("topic_no").columns)


def review_complaint_topics(
    spark: SparkSession, source: str, topics: int = TOPICS, language: str = "english"
) -> DataFrame:
    """Extract topics from low-scoring reviews and compare them across delivery outcomes."""
    raw = open_raw(spark, source)
    complaints = extract_complaint_words(raw.reviews, raw.orders, language)
    return compare_topics(count_by_topic(complaints, topics))
