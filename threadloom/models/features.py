"""Feature preparation for the models: time-based splits, tokenization and feature hashing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import extract_words
from threadloom.runtime import Saved, clone_session, repartition_small_input


@dataclass(frozen=True)
class TimeSplit:
    """A training set and the later holdout rows to score."""

    train: DataFrame
    later: DataFrame
    n_train: int


def split_by_time(df: DataFrame, cutoff: int) -> TimeSplit:
    """Split on ``created_utc``, dropping rows where it is null. The input is computed only once."""
    is_train = F.col("created_utc") < cutoff
    saved = Saved(df.where("created_utc IS NOT NULL"), n_train=F.count_if(is_train))
    # A fitted model references its training session, and both are serialized to the executors.
    # That fails for a session that has observed metrics, so train in a fresh one.
    train = saved.read_in(clone_session(df.sparkSession, {})).where(is_train)
    return TimeSplit(
        repartition_small_input(train, "id"),
        saved.rows.where(~is_train),
        saved.measured["n_train"],
    )


def tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase words. Null yields an empty array."""
    return extract_words(F.lower(F.coalesce(text, F.lit(""))))


def category_token(name: str, value: Column | str) -> Column:
    """Encode a categorical value, including null, as a token that cannot collide with a word."""
    return F.concat(
        F.lit(f"{name}="), F.coalesce(F.concat(value, F.lit("")), F.lit(""))
    )


def make_feature_hasher(n_features: int) -> HashingTF:
    """Create a transformer that hashes ``tokens`` into ``n_features`` binary ``features``."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    )
