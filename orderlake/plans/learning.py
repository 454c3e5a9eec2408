"""Machine-learning jobs on Spark MLlib: buyer clusters, late-delivery and review-score
classifiers, and a daily order forecast.

Training and scoring run as distributed MLlib pipelines; held-out rows are
chosen by a hash of their key (or by time for the forecast and the late
classifier), so a rerun splits the data the same way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timestamps import calendar_days_between
from orderlake.operators.days import DAY_COLUMN
from orderlake.plans.timeseries import daily_orders
from orderlake.workspace import stored


def rfm_kmeans_clusters(values: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster buyers on standardised recency, log frequency and log monetary value (k-means).

    The values are stored first, since every step of the training reads them again.
    """
    feats = stored(values, "buyer-values").withColumns(
        {
            "_r": F.col("recency_days").cast("double"),
            "_f": F.log1p(F.col("frequency").cast("double")),
            "_m": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
        }
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    scored = pipe.fit(feats).transform(feats)
    return scored.select(
        "customer_unique_id",
        F.col("cluster").cast("int").alias("cluster"),
        "recency_days",
        "frequency",
        "monetary",
    )


# ---------------------------------------------------------- late deliveries


def late_delivery_features(
    facts: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame, sellers: DataFrame, distances: DataFrame
) -> DataFrame:
    """Per order, what is known at purchase time, plus the ``late`` label where delivered.

    ``distances`` has ``order_id`` and ``distance_km`` of every order line; the longest counts.
    """
    way = distances.groupBy("order_id").agg(F.max("distance_km").alias("distance_km"))
    weights = items.join(products.select("product_id", "product_weight_g"), "product_id", "left")
    seller_state = sellers.select("seller_id", F.upper(F.trim("seller_state")).alias("seller_state"))
    lines = weights.join(seller_state, "seller_id", "left").groupBy("order_id").agg(
        F.sum(F.coalesce("product_weight_g", F.lit(0))).cast("double").alias("weight_g"),
        F.countDistinct("seller_id").cast("double").alias("sellers"),
        F.max(F.coalesce("seller_state", F.lit("?"))).alias("seller_state"),
    )
    ts = F.col("order_purchase_timestamp")
    # The order's type of payment is that of its largest one.
    largest = F.max(F.struct("payment_value", "payment_type"))["payment_type"]
    paid = payments.groupBy("order_id").agg(
        F.max("payment_installments").cast("double").alias("installments"), largest.alias("payment_type")
    )
    known = facts.join(lines, "order_id", "left").join(paid, "order_id", "left").join(way, "order_id", "left")
    f = known.where(F.col("order_estimated_delivery_date").isNotNull())
    return f.select(
        "order_id",
        DAY_COLUMN,
        calendar_days_between("order_estimated_delivery_date", ts).cast("double").alias("promised_days"),
        F.hour(ts).cast("double").alias("hour"),
        F.dayofweek(ts).cast("double").alias("weekday"),
        F.month(ts).cast("double").alias("month"),
        F.col("item_count").cast("double").alias("items"),
        F.log1p(F.col("items_price")).alias("log_price"),
        F.log1p(F.col("freight_total")).alias("log_freight"),
        F.log1p(F.coalesce("weight_g", F.lit(0.0))).alias("log_weight"),
        F.coalesce("sellers", F.lit(0.0)).alias("sellers"),
        F.log1p(F.coalesce("distance_km", F.lit(0.0))).alias("log_distance"),
        F.log1p(F.col("payment_total")).alias("log_paid"),
        F.col("payment_count").cast("double").alias("payments"),
        F.coalesce("installments", F.lit(0.0)).alias("installments"),
        F.coalesce("payment_type", F.lit("?")).alias("payment_type"),
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        F.when(
            F.col("order_delivered_customer_date").isNotNull(),
            (calendar_days_between("order_delivered_customer_date", "order_estimated_delivery_date") > 0).cast("double"),
        ).alias("label"),
    )


def late_delivery_classifier(features: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Train on the earlier delivered orders, score every order; returns probabilities and the split.

    The split is by purchase day: the latest ``holdout_share`` of days are held
    out, as a model used at purchase time only ever sees the past. The features
    are stored first, since every step of the training reads them again.
    """
    features = stored(features, "order-features")
    labelled = features.where(F.col("label").isNotNull())
    cut_day = labelled.select(F.percentile_approx(F.unix_date(F.to_date(DAY_COLUMN)), 1 - holdout_share, 10_000))
    cutoff = F.date_from_unix_date(cut_day.scalar())
    train = labelled.where(F.to_date(DAY_COLUMN) < cutoff)
    numeric = ["promised_days", "hour", "weekday", "month", "items", "log_price", "log_freight", "log_weight", "sellers", "log_distance"]
    numeric += ["log_paid", "payments", "installments"]
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCols=["customer_state", "seller_state", "payment_type"], outputCols=["_cs", "_ss", "_pt"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cs", "_ss", "_pt"], outputCols=["_csv", "_ssv", "_ptv"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["_csv", "_ssv", "_ptv"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    scored = model.transform(features)
    return scored.select(
        "order_id",
        DAY_COLUMN,
        F.col("label").cast("boolean").alias("late"),
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") > 0.5).alias("predicted_late"),
        (F.to_date(DAY_COLUMN) >= cutoff).alias("holdout"),
    )


# ------------------------------------------------------------ review scores


def review_score_classifier(
    reviews: DataFrame, holdout_buckets: int = 5, word_buckets: int = 1 << 18, min_reviews: int = 1
) -> DataFrame:
    """Predict a review's score from its comment words (TF-IDF and multinomial logistic regression).

    Reviews with a score and a comment are split by a hash of their key: one
    in ``holdout_buckets`` is held out. Every such review is scored. Words share
    ``word_buckets`` hashed features; those found in fewer than ``min_reviews`` are ignored.
    """
    r = reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
    r = r.withColumns(
        {
            "label": (F.col("review_score") - 1).cast("double"),
            "holdout": F.pmod(F.xxhash64("review_id", "order_id"), F.lit(holdout_buckets)) == 0,
        }
    )
    pipe = Pipeline(
        stages=[
            RegexTokenizer(inputCol="review_comment_message", outputCol="_words", pattern=r"[^\p{L}]+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=word_buckets),
            IDF(inputCol="_tf", outputCol="features", minDocFreq=min_reviews),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=60, regParam=0.3, family="multinomial"),
        ]
    )
    model = pipe.fit(r.where(~F.col("holdout")))
    scored = model.transform(r)
    return scored.select(
        "review_id",
        "order_id",
        "review_score",
        (F.col("prediction") + 1).cast("bigint").alias("predicted_score"),
        "holdout",
    )


# ---------------------------------------------------------------- forecast


def _calendar_features(day_col: str, start_col: str) -> dict:
    d = F.to_date(day_col)
    thanksgiving_friday = (F.month(d) == 11) & (F.dayofweek(d) == 6) & F.dayofmonth(d).between(23, 29)
    return {
        "t": F.datediff(d, F.to_date(start_col)).cast("double"),
        "dow": F.dayofweek(d).cast("string"),
        "moy": F.month(d).cast("string"),
        "peak": thanksgiving_friday.cast("double"),
    }


def daily_order_forecast(silver: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Orders per day for ``horizon_days`` after the last day, from the daily history.

    A linear model of log orders on trend, weekday, month of year and the
    November shopping peak (the Friday after the fourth Thursday), fitted by
    MLlib on the calendar series. Returns history (fitted) and future rows.
    """
    daily = daily_orders(silver)
    first = daily.select(F.min("day")).scalar()
    last = daily.select(F.max("day")).scalar()
    hist = daily.withColumn("start", first)
    future = silver.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(F.to_date(last), F.col("id").cast("int")).cast("string").alias("day"),
        F.lit(None).cast("bigint").alias("orders"),
        first.alias("start"),
    )
    allrows = hist.unionByName(future)
    feats = allrows.withColumns(_calendar_features("day", "start"))
    feats = feats.withColumn("label", F.log1p(F.col("orders").cast("double")))
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCols=["dow", "moy"], outputCols=["_dow", "_moy"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_dow", "_moy"], outputCols=["_dowv", "_moyv"], handleInvalid="keep"),
            VectorAssembler(inputCols=["t", "peak", "_dowv", "_moyv"], outputCol="features"),
            LinearRegression(labelCol="label", featuresCol="features", regParam=0.01),
        ]
    )
    model = pipe.fit(feats.where(F.col("orders").isNotNull()))
    out = model.transform(feats)
    return out.select(
        "day",
        "orders",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_orders"),
        F.col("orders").isNull().alias("is_future"),
    )
