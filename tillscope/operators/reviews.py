"""What customers write in reviews."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillscope.operators.ranking import attach_row


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Lower-case texts with every accent as part of its letter; Spark has no function for that."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t.lower()), na_action="ignore")


def complaint_words(reviews: DataFrame, low_score: int = 2) -> DataFrame:
    """How much more often each word stands in reviews with a low score than in all reviews.

    Words are runs of letters and combining marks of ``review_comment_message``; a review counts once per
    word.  ``lift`` is NULL when no review with a text has a low score.
    """
    used = reviews.where("review_comment_message is not null").withColumn("low", F.col("review_score") <= low_score)
    words = F.array_distinct(F.regexp_extract_all(composed("review_comment_message"), F.lit(r"([\p{L}\p{M}]+)")))
    counted = used.select("low", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews")
    )
    totals = used.agg(F.count(F.lit(1)).alias("all_reviews"), F.count_if("low").alias("all_low"))
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    lift = F.try_divide(share("low_reviews", "all_low"), share("reviews", "all_reviews"))
    return attach_row(counted, totals).select("word", "reviews", "low_reviews", lift.alias("lift"))
