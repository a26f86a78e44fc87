"""Entry points that run the models with default settings on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.functions.dates import month_bounds
from threadloom.models import embeddings, predictions, topics
from threadloom.sources.tables import read_comments, read_name_list, read_submissions
from threadloom.store.dataset import Dataset

# Prediction models are trained on all data before 2022.
CUTOFF = month_bounds(2022, 1)[0]


def predict_controversial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each comment from 2022 onward is controversial."""
    return predictions.predict_controversial(read_comments(spark, data_dir), CUTOFF)


def predict_thread_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ln(1 + num_comments) for each submission from 2022 onward."""
    return predictions.predict_thread_size(read_submissions(spark, data_dir), CUTOFF)


def classify_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the community of each comment from 2022 onward in the ``study`` communities."""
    subreddits = read_name_list(spark, data_dir, "study")
    return predictions.classify_community(
        read_comments(spark, data_dir), subreddits, CUTOFF
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model and return the dominant topic of each submission."""
    return topics.discover_topics(
        Dataset.scratch(spark), read_submissions(spark, data_dir)
    )


def community_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16-dimensional embeddings that are close for communities with similar audiences."""
    return embeddings.community_embeddings(read_comments(spark, data_dir))
