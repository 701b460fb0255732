"""Models trained with Spark ML: low-review risk and zip regions.

Training and scoring run on the executors; only model parameters (a
coefficient vector, twenty cluster centres) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import whole_days
from marketlake.settings import timestamp_literal

REVIEW_FEATURES = (
    "delivery_days",
    "delay_days",
    "promised_days",
    "late",
    "very_late",
    "item_count",
    "price_total",
    "freight_total",
)


def review_examples(orders: DataFrame, reviews: DataFrame, items: DataFrame) -> DataFrame:
    """One row per distinct (review_id, order_id) of delivered orders: delivery features and the low label."""
    delivered = orders.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    per_order = delivered.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchase"),
        F.max("order_delivered_customer_date").alias("delivered"),
        F.max("order_estimated_delivery_date").alias("estimated"),
    )
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("price_total"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight_total"),
    )
    pairs = (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("review_id", "order_id")
        .agg(F.min("review_score").alias("min_score"))
    )
    joined = pairs.join(per_order, "order_id", "inner").join(basket, "order_id", "left")
    delay = whole_days("delivered", "estimated").cast("double")
    return joined.select(
        "review_id",
        "order_id",
        "purchase",
        whole_days("delivered", "purchase").cast("double").alias("delivery_days"),
        delay.alias("delay_days"),
        whole_days("estimated", "purchase").cast("double").alias("promised_days"),
        (F.col("delivered") > F.col("estimated")).cast("double").alias("late"),
        (delay >= 7).cast("double").alias("very_late"),
        F.coalesce(F.col("item_count"), F.lit(0)).cast("double").alias("item_count"),
        F.coalesce(F.col("price_total"), F.lit(0.0)).alias("price_total"),
        F.coalesce(F.col("freight_total"), F.lit(0.0)).alias("freight_total"),
        F.col("min_score").between(1, 2).cast("double").alias("label"),
    )


def train_low_review_model(examples: DataFrame) -> PipelineModel:
    """Logistic regression on scaled delivery and basket features."""
    steps = 50
    while True:
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=list(REVIEW_FEATURES), outputCol="raw_features"),
                StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
                LogisticRegression(featuresCol="features", labelCol="label", maxIter=steps, regParam=0.001),
            ]
        )
        model = pipeline.fit(examples)
        if model.stages[-1].summary.totalIterations < steps:
            return model
        steps *= 4  # stopped before it converged


def low_review_scores(
    orders: DataFrame, reviews: DataFrame, items: DataFrame, model_path: str, split_at="2024-01-01 00:00:00"
) -> DataFrame:
    """Train on orders purchased before ``split_at``, save the model, and score the later examples."""
    examples = review_examples(orders, reviews, items)
    cut = timestamp_literal(split_at)
    model = train_low_review_model(examples.where(F.col("purchase") < cut))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(examples.where(F.col("purchase") >= cut))
    return scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("p_low"))


def _nearest(centers: list[tuple[float, float]]):
    dists = [
        (F.col("lat") - F.lit(float(a))) * (F.col("lat") - F.lit(float(a)))
        + (F.col("lng") - F.lit(float(b))) * (F.col("lng") - F.lit(float(b)))
        for a, b in centers
    ]
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def zip_region_clusters(centroids: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Group zip centroids into ``k`` regions by k-means, refined to an exact fixed point.

    Spark ML's k-means (k-means|| start) places the centres; Lloyd rounds
    then continue, each one a distributed assignment by built-in expressions
    and a grouped mean, until no zip changes cluster, so every centre is the
    mean of its zips and every zip sits at its nearest centre.  A cluster
    left empty is restarted at the zip farthest from its centre.
    """
    points = centroids.select(
        "zip_code_prefix", F.col("avg_lat").cast("double").alias("lat"), F.col("avg_lng").cast("double").alias("lng")
    ).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    points = points.cache()
    distinct_points = points.select("lat", "lng").distinct().count()
    k = min(k, distinct_points)
    if k == 0:
        return points.select(
            "zip_code_prefix",
            F.lit(None).cast("int").alias("cluster_id"),
            F.lit(None).cast("double").alias("center_lat"),
            F.lit(None).cast("double").alias("center_lng"),
        )
    features = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(features)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while True:
        assigned = points.withColumn("cluster_id", _nearest(centers))
        stats = {
            r["cluster_id"]: (r["lat"], r["lng"])
            for r in assigned.groupBy("cluster_id").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")).collect()
        }
        if len(stats) < k:
            # Restart each empty cluster at the point farthest from its own centre.
            far = (
                assigned.withColumn(
                    "_d",
                    F.pow(F.col("lat") - F.element_at(F.array(*[F.lit(c[0]) for c in centers]), F.col("cluster_id") + 1), 2)
                    + F.pow(F.col("lng") - F.element_at(F.array(*[F.lit(c[1]) for c in centers]), F.col("cluster_id") + 1), 2),
                )
                .orderBy(F.desc("_d"), "zip_code_prefix")
                .select("lat", "lng")
                .limit(k - len(stats))
                .collect()
            )
            spare = iter(far)
            centers = [stats[i] if i in stats else tuple(next(spare)) for i in range(k)]
            continue
        centers = [stats[i] for i in range(k)]
        if assigned.where(F.col("cluster_id") != _nearest(centers)).isEmpty():
            break
    result = points.withColumn("cluster_id", _nearest(centers))
    lat_arr = F.array(*[F.lit(c[0]) for c in centers])
    lng_arr = F.array(*[F.lit(c[1]) for c in centers])
    return result.select(
        "zip_code_prefix",
        "cluster_id",
        F.element_at(lat_arr, F.col("cluster_id") + 1).alias("center_lat"),
        F.element_at(lng_arr, F.col("cluster_id") + 1).alias("center_lng"),
    )


def category_revenue_forecast(category_monthly: DataFrame, last_year: int = 2024, last_month: int = 2, months: int = 6) -> DataFrame:
    """Forecast each category's revenue for the months after the last known one.

    A category's level is its mean month over the last year.  It moves with
    half the yearly growth of all categories together, since growth seldom
    lasts in full and a single category has too few sales to tell its own.
    Months without sales count as 0.
    """
    last = last_year * 12 + last_month - 1
    age = F.lit(last) - (F.col("year") * 12 + F.col("month") - 1)
    revenue = F.col("revenue").cast("double")
    levels = (
        category_monthly.where(age >= 0)
        .groupBy("category")
        .agg(F.sum(F.when(age < 12, revenue).otherwise(0)).alias("recent"), F.sum(F.when(age.between(12, 23), revenue).otherwise(0)).alias("earlier"))
        .checkpoint()
    )
    recent, earlier = levels.agg(F.sum("recent"), F.sum("earlier")).first()
    growth = (recent / earlier) ** 0.5 if recent and earlier and recent > 0 and earlier > 0 else 1.0
    ahead = F.col("ahead")
    at = F.lit(last) + ahead
    # The mean month lies 5.5 months before the last one.
    forecast = F.greatest(F.col("recent") / 12 * F.pow(F.lit(growth), (ahead + 5.5) / 12), F.lit(0.0))
    return levels.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months)))).select(
        F.floor(at / 12).cast("int").alias("year"), (at % 12 + 1).cast("int").alias("month"), "category", forecast.alias("forecast_revenue")
    )
