"""Chance that a customer comes back within a quarter, learned from the quarter before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import shared_dir
from tablewise.sources.tables import replace_table

HABITS = ("recent_days", "earlier_days", "absence")


def habits(days: DataFrame, until: dt.date, quarter: int) -> DataFrame:
    """How often and how lately each customer bought before ``until``, on a log scale.

    ``days`` has one row per customer and day.  Only the last two quarters are counted,
    so that customers of any date are described alike, however far the data reaches back.
    """
    ago = F.date_diff(F.lit(until), F.col("order_date"))
    return (days.where(ago > 0).groupBy("customer_id")
            .agg(F.log1p(F.count_if(ago <= quarter)).alias("recent_days"),
                 F.log1p(F.count_if(ago.between(quarter + 1, 2 * quarter))).alias("earlier_days"),
                 F.log1p(F.min(ago)).alias("absence")))


def return_predictions(purchases: DataFrame, target: str, start: dt.date, end: dt.date) -> DataFrame:
    """Customers known at ``start``: whether they bought before ``end``, and the predicted chance.

    The model sees purchases made and recorded before ``start`` only.  It learns who came
    back in the period of equal length that ends there, from what was bought before that, and applies
    this to the habits of today.  With nothing to learn from, the chance is a half; where
    all or no customers came back, it is near 1 or 0.  The predictions replace the table at ``target``.
    """
    spark = purchases.sparkSession
    shared_dir(spark)
    length = end - start
    recorded = F.floor(F.unix_micros("recorded_at") / 86_400_000_000)    # days in UTC
    known = (purchases.where((F.col("order_date") < F.lit(start)) & (recorded < (start - dt.date(1970, 1, 1)).days))
             .select("customer_id", "order_date").distinct().checkpoint())
    vector = VectorAssembler(inputCols=list(HABITS), outputCol="features")
    came = known.where(F.col("order_date") >= F.lit(start - length)).select("customer_id").distinct()
    # Customers with equal habits make one weighted row, so the fit's passes are short.
    lessons = (habits(known, start - length, length.days)
               .join(came.withColumn("came", F.lit(1.0)), "customer_id", "left")
               .groupBy(*HABITS, F.coalesce("came", F.lit(0.0)).alias("label"))
               .agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint())
    n, came_back = lessons.agg(F.coalesce(F.sum("n"), F.lit(0.0)),
                               F.coalesce(F.sum(F.col("n") * F.col("label")), F.lit(0.0))).first()
    today = habits(known, start, length.days)
    if 0 < came_back < n:
        model = LogisticRegression(weightCol="n", regParam=1e-4, maxIter=50).fit(vector.transform(lessons))
        today = (model.transform(vector.transform(today))
                 .withColumn("probability", vector_to_array("probability")[1]))
    else:
        today = today.withColumn("probability", F.lit((came_back + 0.5) / (n + 1)))
    back = (purchases.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
            .select("customer_id").distinct().withColumn("returned", F.lit(True)))
    predictions = today.join(back, "customer_id", "left").select(
        "customer_id", F.coalesce("returned", F.lit(False)).alias("returned"), "probability")
    replace_table(predictions, target)
    return spark.read.schema(predictions.schema).parquet(target)
