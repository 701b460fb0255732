"""What texts say and how they are spelt: words of complaints and spellings of cities."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.cleaning import CLEAN_SQL, with_sql

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """For every word, the low (score 1 or 2) and other reviews that hold it, and the odds ratio between them.

    Half a review is added to each count, so the ratio exists for words that
    only one side uses.  Repeated review rows and repeated words count once.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower))
    told = reviews.select("review_id", "review_score", "review_comment_message").distinct()
    told = told.select((F.col("review_score") <= 2).alias("low"), words.alias("words")).where(F.size("words") > 0)
    # Each review is also counted under a NULL word, which gives the totals in the same pass.
    counted = (
        told.select("low", F.explode(F.array_append("words", F.lit(None))).alias("word"))
        .groupBy("word")
        .agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews"))
        .checkpoint()
    )
    total = counted.where(F.col("word").isNull()).first()
    low, other = (total.low_reviews, total.other_reviews) if total else (0, 0)
    odds = ((F.col("low_reviews") + 0.5) * (other - F.col("other_reviews") + 0.5)) / ((low - F.col("low_reviews") + 0.5) * (F.col("other_reviews") + 0.5))
    return counted.where(F.col("word").isNotNull()).withColumn("odds_ratio", odds)


def city_spelling_map(places: DataFrame) -> DataFrame:
    """Map each (state, city) to the most frequent spelling of that city in its state; ties go to the smallest.

    Only distinct spellings are compared, so the work on text does not grow
    with the number of rows that mention a city.
    """

    def plain_spelling(city: str) -> str:
        """The name without case, accents and extra white space."""
        letters = (c for c in unicodedata.normalize("NFD", city) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).casefold().split())

    # A nested function travels to the workers by itself, so they need not have this package.
    plain = F.pandas_udf(lambda cities: cities.map(plain_spelling), "string")
    mentions = places.where(F.col("state").isNotNull() & F.col("city").isNotNull()).groupBy("state", "city").agg(F.count("*").alias("mention_rows"))
    spelt = mentions.withColumn("plain", plain("city"))
    best = spelt.groupBy("state", "plain").agg(F.min(F.struct(-F.col("mention_rows"), F.col("city").alias("standard_city"))).alias("best"))
    return spelt.join(best, ["state", "plain"]).select("state", "city", "best.standard_city", "mention_rows")


# SQL stating the same results.
REVIEW_COMPLAINT_WORDS_SQL = with_sql(CLEAN_SQL, r"""
, r AS (SELECT DISTINCT review_id, review_score, review_comment_message AS m FROM c_order_reviews
        WHERE regexp_matches(review_comment_message, '[\p{L}\p{M}\p{Nd}]')),
w AS (SELECT review_score <= 2 AS low, unnest(list_distinct(list_transform(regexp_extract_all(m, '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x)))) AS word FROM r),
t AS (SELECT count(*) FILTER (review_score <= 2) AS l, count(*) FILTER (review_score > 2) AS o FROM r),
c AS (SELECT word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS other_reviews FROM w GROUP BY 1)
SELECT word, low_reviews, other_reviews,
       ((low_reviews + 0.5::DOUBLE) * (o - other_reviews + 0.5::DOUBLE)) / ((l - low_reviews + 0.5::DOUBLE) * (other_reviews + 0.5::DOUBLE)) AS odds_ratio
FROM c, t
""")

CITY_SPELLING_MAP_SQL = with_sql(CLEAN_SQL, r"""
, p AS (SELECT state, city FROM c_geolocation UNION ALL SELECT customer_state, customer_city FROM c_customers
        UNION ALL SELECT seller_state, seller_city FROM c_sellers),
m AS (SELECT state, city, count(*) AS mention_rows, trim(regexp_replace(lower(strip_accents(city)), '\s+', ' ', 'g')) AS plain
      FROM p WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2)
SELECT state, city, first_value(city) OVER (PARTITION BY state, plain ORDER BY mention_rows DESC, city) AS standard_city, mention_rows
FROM m
""")
