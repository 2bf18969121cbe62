"""Learned estimates: product categories from text, and lead times of open orders.

Both train and score with Spark (``pyspark.ml`` and grouped aggregations), so the
work is partitioned like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import stage

HOLD_OUT_MODULUS = 5
TEXT_FEATURES = 1 << 18


def product_type_classifier(product: DataFrame) -> DataFrame:
    """Predict each product's type from its name and description.

    Labelled products with ``product_id % 5 == 0`` are held out of training; every
    product, labelled or not, gets a prediction drawn from the seen types.
    Features are the words of the name (counted twice) and of the description,
    hashed and TF-IDF weighted; the model is multinomial naive Bayes.
    """
    text = F.concat_ws(
        " ", F.coalesce("product_name", F.lit("")), F.coalesce("product_name", F.lit("")),
        F.coalesce("product_description", F.lit("")),
    )
    rows = product.select(
        "product_id",
        "product_type",
        text.alias("text"),
        (F.col("product_type").isNotNull() & (F.col("product_id") % HOLD_OUT_MODULUS == 0)).alias("held_out"),
    )
    train = rows.where(F.col("product_type").isNotNull() & ~F.col("held_out"))
    labels = StringIndexer(inputCol="product_type", outputCol="label").fit(train)
    labelled = labels.transform(train)
    featurize = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=TEXT_FEATURES),
            IDF(inputCol="tf", outputCol="features"),
        ]
    ).fit(labelled)
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1).fit(
        featurize.transform(labelled)
    )
    scored = model.transform(featurize.transform(rows))
    decode = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels.labels)
    return decode.transform(scored).select("product_id", "held_out", "predicted_type")


OPEN_STATUSES = ["created", "in progress", "delivery"]
MIN_SUPPORT = 5
SHRINK = 5.0


def _normal_status(status) -> F.Column:
    return F.regexp_replace(F.lower(F.trim(status)), "_", " ")


def lead_time_forecast(detail: DataFrame, as_of: F.Column) -> DataFrame:
    """Forecast days from creation to completion of each open order from completed orders.

    A completed order (completed strictly after creation) contributes its lead time
    to four groups: craftsman and product, craftsman and product type, craftsman,
    and product type with calendar month.  An open order (created, in progress or in
    delivery, spelled loosely, with no completion date) has been open since its creation
    until the date ``as_of``, so only completed orders that took at least as long tell
    how it will go on.  The forecast is their mean in the most specific group with at
    least five of them, shrunk toward the overall mean by a prior of five orders;
    ``basis`` names the group used.  If no completed order took that long, the forecast
    is one day more than the time passed, and the basis is ``age``.
    """
    month = F.month("order_created_date")
    done = detail.where(F.col("lead_time_days").isNotNull()).withColumn("month", month)
    counts = stage(
        done.groupBy("craftsman_id", "product_id", "product_type", "month", "lead_time_days").agg(
            F.count(F.lit(1)).alias("n")
        ),
        "lead_time_counts",
    )
    scored = stage(
        detail.where(
            F.col("order_completion_date").isNull() & _normal_status(F.col("order_status")).isin(OPEN_STATUSES)
        )
        .withColumn("month", month)
        .withColumn("_age", F.greatest(F.datediff(as_of, "order_created_date"), F.lit(0)))
        .withColumn("_every", F.lit(1)),
        "open_orders",
    )

    def as_long(keys: list[str], name: str) -> DataFrame:
        """Number and summed lead time of a group's orders that took at least as long, for each age asked for.

        A group has at most one row per day of its longest lead time and one per age of its open orders.
        """
        took = F.col("lead_time_days").cast("long")
        days = counts.withColumn("_every", F.lit(1)).groupBy(*keys, F.col("lead_time_days").alias("_age")).agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * took).alias("total"), F.lit(False).alias("asked")
        )
        none = F.lit(0).cast("long")
        asked = scored.select(*keys, "_age").distinct().select("*", none.alias("n"), none.alias("total"), F.lit(True).alias("asked"))
        longest_first = Window.partitionBy(*keys).orderBy(F.desc("_age")).rangeBetween(Window.unboundedPreceding, 0)
        upto = [F.sum(c).over(longest_first).alias(f"{name}_{c}") for c in ("n", "total")]
        return days.unionByName(asked).select(*keys, "_age", "asked", *upto).where("asked").drop("asked")

    levels = {
        "craftsman_product": ["craftsman_id", "product_id"],
        "craftsman_type": ["craftsman_id", "product_type"],
        "craftsman": ["craftsman_id"],
        "type_month": ["product_type", "month"],
    }
    found = scored
    for name, keys in {**levels, "overall": ["_every"]}.items():
        found = found.join(as_long(keys, name), [*keys, "_age"], "left")
    found = found.withColumn("_mean", F.when(F.col("overall_n") > 0, F.col("overall_total") / F.col("overall_n")))
    forecast = F.coalesce("_mean", F.col("_age") + 1.0)
    basis = F.when(F.col("_mean").isNotNull(), "overall").otherwise("age")
    for name in reversed(levels):
        n, total = F.col(f"{name}_n"), F.col(f"{name}_total")
        forecast = F.when(n >= MIN_SUPPORT, (total + SHRINK * F.col("_mean")) / (n + SHRINK)).otherwise(forecast)
        basis = F.when(n >= MIN_SUPPORT, name).otherwise(basis)
    return found.select(
        "order_id", "customer_id", "craftsman_id", "product_id", "product_type", "order_created_date",
        "order_status", F.round(forecast, 1).alias("forecast_lead_time_days"), basis.alias("basis"),
    )
