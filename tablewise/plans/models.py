"""Learned analyses: medal prediction, demand forecasting and customer segments.

All three run as distributed Spark jobs: feature preparation is built-in
expressions, model fitting uses Spark ML (logistic regression, k-means) or
closed-form least squares computed with aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.columns import is_medal, whole_number
from tablewise.operators.measures import priced
from tablewise.plans.loyalty.recommendations import item_recommendations
from tablewise.session import run_folder, shared_dir
from tablewise.sources.tables import Tables

NUMERIC_BODY = ("age", "height", "weight")


def _measure(text: str) -> Column:
    """A body measure from export text: a number, else null ('NA' or garbage)."""
    c = F.col(text)
    return F.when(c.rlike(r"^[0-9]+([.][0-9]+)?\z"), c.try_cast("double"))


def medal_features(entries: DataFrame) -> DataFrame:
    """Athlete, label and raw features per entry: sex, age, height, weight, sport, season.

    Unknown measures become 0 with a separate "known" indicator, so the
    model can learn from the absence of a value instead of dropping rows.
    """
    cols = [F.col("id"), is_medal("medal").cast("double").alias("label"),
            F.coalesce(F.col("sex"), F.lit("?")).alias("sex"),
            F.coalesce(F.col("sport"), F.lit("?")).alias("sport"),
            F.coalesce(F.col("season"), F.lit("?")).alias("season")]
    for m in NUMERIC_BODY:
        value = whole_number(m).cast("double") if m == "age" else _measure(m)
        cols += [F.coalesce(value, F.lit(0.0)).alias(m),
                 value.isNotNull().cast("double").alias(f"{m}_known")]
    return entries.select(*cols)


def medal_classifier(entries: DataFrame, test_fraction: float = 0.2, seed: int = 7,
                     max_iter: int = 30) -> DataFrame:
    """Fit a logistic regression for "entry wins a medal"; report held-out quality.

    All entries of an athlete fall on the same side, so the model is not judged on
    athletes that it knows.  Returns one row per split (train, test) with rows, medal
    rate, area under the ROC curve and accuracy at a 0.5 threshold, next to
    the accuracy of always predicting "no medal".
    """
    spark = entries.sparkSession
    shared_dir(spark)
    # The fit and the evaluation make several passes; each reads this narrow,
    # checkpointed feature table instead of re-deriving it from the entries.
    data = medal_features(entries).checkpoint()
    tested = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1000)) < 1000 * test_fraction
    train, test = data.where(~tested), data.where(tested)
    categorical = ["sex", "sport", "season"]
    stages = [StringIndexer(inputCols=categorical,
                            outputCols=[f"{c}_idx" for c in categorical],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_vec" for c in categorical]
                              + [c for m in NUMERIC_BODY for c in (m, f"{m}_known")],
                              outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=False),
              LogisticRegression(maxIter=max_iter, regParam=0.001)]
    model = Pipeline(stages=stages).fit(train)
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    rows = []
    for split, part in (("train", train), ("test", test)):
        scored = model.transform(part)
        auc = evaluator.evaluate(scored)
        stats = scored.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("label").alias("medal_rate"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        ).first()
        rows.append((split, stats["rows"], float(stats["medal_rate"] or 0.0), float(auc),
                     float(stats["accuracy"] or 0.0), 1.0 - float(stats["medal_rate"] or 0.0)))
    schema = ("split string, rows bigint, medal_rate double, area_under_roc double, "
              "accuracy double, baseline_accuracy double")
    return spark.createDataFrame(rows, schema)


# Width of the classes that a body measure is put into, so that any shape of its
# influence can be learned: years, centimetres and kilograms.
CLASS_WIDTHS = {"age": 2, "height": 4, "weight": 4}
MEDAL_INPUTS = ("sex", "season", "sport", *CLASS_WIDTHS)


def medal_inputs(entries: DataFrame) -> DataFrame:
    """``id``, ``games``, ``event``, ``won`` and the inputs as text, unknown measures as ``?``."""
    def classed(name: str) -> Column:
        value = _measure(name)
        return F.coalesce(F.floor(value / CLASS_WIDTHS[name]).cast("string"), F.lit("?")).alias(name)

    return entries.select(
        "id", "games", "event", F.coalesce(is_medal("medal"), F.lit(False)).alias("won"),
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in ("sex", "season", "sport")],
        *map(classed, CLASS_WIDTHS))


def medal_predictions(entries: DataFrame, target: str, folds: int = 2, max_iter: int = 25) -> DataFrame:
    """Every entry with its predicted medal chance, learned from other athletes only.

    Athletes are dealt into ``folds`` by their id.  Each fold is predicted by a logistic
    regression fitted on all the others, so no medal of an athlete reaches the model that
    judges them.  An input's values are hashed to features, which needs no pass over
    the data and no list of them.  Where the other folds hold no entry the chance is
    0.5, and where all or none of them won it is 1 or 0.  The predictions are written to
    the new folder ``target``, by fold, and returned as written.
    """
    spark = entries.sparkSession
    shared_dir(spark)
    hasher = FeatureHasher(inputCols=list(MEDAL_INPUTS), outputCol="features", numFeatures=1 << 14)
    fold = F.pmod(F.xxhash64("id"), F.lit(folds)).cast("int")
    rows = medal_inputs(entries).withColumn("fold", fold)
    # The fits pass over this table many times; each reads one row per combination of inputs.
    cells = (rows.groupBy("fold", "won", *MEDAL_INPUTS).agg(F.count(F.lit(1)).cast("double").alias("n"))
             .withColumn("label", F.col("won").cast("double")).checkpoint())
    totals = {r["fold"]: (r["n"], r["wins"]) for r in cells.groupBy("fold").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("wins")).collect()}
    parts = []
    for own in range(folds):
        n, wins = (sum(t[i] for f, t in totals.items() if f != own) for i in (0, 1))
        part = rows.where(F.col("fold") == own)
        if 0 < wins < n:
            model = LogisticRegression(maxIter=max_iter, regParam=1e-4, weightCol="n").fit(
                hasher.transform(cells.where(F.col("fold") != own)))
            part = (model.transform(hasher.transform(part))
                    .withColumn("chance", vector_to_array("probability")[1]))
        else:
            part = part.withColumn("chance", F.lit(wins / n if n else 0.5))
        parts.append(part.select("id", "games", "event", "won", F.col("chance").alias("probability"), "fold"))
    every = reduce(DataFrame.unionByName, parts)
    every.write.partitionBy("fold").parquet(target)
    return spark.read.schema(every.schema).parquet(target).drop("fold")


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _index_to_month(index: Column) -> Column:
    return F.make_date((F.floor(index / 12)).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def seasonal_factors(monthly: DataFrame) -> DataFrame:
    """How far each calendar month's units lie above the level around it: ``month``, ``factor``.

    ``monthly`` has the month index ``t`` and units ``y`` of any number of products.  The
    level is the mean of the twelve months around a month, half of the first and the
    thirteenth included.  Months of the year that no full window covers have no factor.
    """
    totals = monthly.groupBy("t").agg(F.sum("y").alias("y"))        # one row per month
    order = Window.orderBy("t")
    before, behind = order.rangeBetween(-6, 5), order.rangeBetween(-5, 6)
    full = (F.count("y").over(before) == 12) & (F.count("y").over(behind) == 12)
    level = (F.avg("y").over(before) + F.avg("y").over(behind)) / 2
    # Exact decimals, so that means do not depend on the order of rows.
    ratio = F.when(full & (level > 0), F.col("y") / level).cast("decimal(34,16)")
    ratios = totals.select("t", ratio.alias("ratio"))
    return (ratios.groupBy((F.col("t") % 12).alias("month")).agg(F.avg("ratio").cast("double").alias("factor"))
            .where(F.col("factor") > 0))


def forecast_months(facts: DataFrame, last: Column, horizon: int,
                    history_months: int | None = None) -> DataFrame:
    """``product_code``, month index ``t`` and ``forecast_units`` for the months after index ``last``.

    A least-squares line through each product's units, seasonal factors taken out, from its
    first month on, and the factors put back for the months ahead.  Months without
    rows count as zero.  The zeros are never materialised: the sums over month indexes
    come from closed forms, and only observed months contribute to the sums over
    units.  A forecast is at least zero and, before the factor, at most twice the
    product's best month, so that a steep start does not run away.
    """
    monthly = (facts.groupBy("product_code", _month_index(F.col("date")).alias("t"))
               .agg(F.coalesce(F.sum("sold_quantity"), F.lit(0)).cast("double").alias("y")))
    factors = F.broadcast(seasonal_factors(monthly))        # twelve rows at most
    factor = F.coalesce("factor", F.lit(1.0))
    level = (monthly.withColumn("month", F.col("t") % 12).join(factors, "month", "left")
             .select("product_code", "t", (F.col("y") / factor).cast("decimal(26,12)").alias("y")))
    first_t = monthly.groupBy("product_code").agg(F.min("t").alias("_first"))
    start = F.col("_first") if history_months is None else F.greatest(
        F.col("_first"), last - (history_months - 1))
    windowed = (level.join(first_t, "product_code").withColumn("_a", start)
                .where(F.col("t") >= F.col("_a")))
    sums = windowed.groupBy("product_code", "_a").agg(
        F.sum("y").cast("double").alias("sy"), F.sum(F.col("t") * F.col("y")).cast("double").alias("sty"),
        F.max("y").cast("double").alias("best"))
    a, b = F.col("_a").cast("double"), last.cast("double")
    n = b - a + 1
    st = (a + b) * n / 2
    stt = (b * (b + 1) * (2 * b + 1) - (a - 1) * a * (2 * a - 1)) / 6
    denom = n * stt - st * st
    slope = F.when(denom > 0, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(0.0)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = (sums.select("product_code", slope.alias("slope"), "best",
                         ((F.col("sy") - slope * st) / n).alias("intercept"), (last + 0).alias("_last"))
             .select("*", steps).withColumn("t", F.col("_last") + F.col("step")))
    line = F.least(F.col("intercept") + F.col("slope") * F.col("t"), 2 * F.col("best"))
    return (ahead.withColumn("month", F.col("t") % 12).join(factors, "month", "left")
            .select("product_code", "t", F.greatest(line * factor, F.lit(0.0)).alias("forecast_units")))


def demand_forecast(facts: DataFrame, products: DataFrame, horizon: int = 3,
                    history_months: int | None = None) -> DataFrame:
    """Forecast units per product for the ``horizon`` months after the data ends.

    Every product sold has a forecast; ``history_months`` limits the model, and the
    products, to the last so many months.  ``forecast_backtest`` judges the model.
    """
    last = facts.agg(F.max(_month_index(F.col("date")))).scalar()
    names = products.select("product_code", "product")
    return (forecast_months(facts, last, horizon, history_months).join(names, "product_code", "left")
            .select("product_code", "product", _index_to_month(F.col("t")).alias("month"), "forecast_units"))


def forecast_backtest(facts: DataFrame, first_month: str = "2022-09-01", months: int = 12) -> DataFrame:
    """Forecasts for ``months`` from ``first_month`` on beside the units really sold.

    The model sees facts dated before ``first_month`` only.  Every product that has one is
    judged in every month, with 0 units where it sold nothing; returns subtract.
    """
    start = F.lit(first_month).cast("date")
    ahead = forecast_months(facts.where(F.col("date") < start), _month_index(start) - 1, months)
    sold = (facts.where((F.col("date") >= start) & (F.col("date") < F.add_months(start, months)))
            .groupBy("product_code", F.trunc("date", "month").alias("date"))
            .agg(F.sum("sold_quantity").alias("actual_units")))
    return (ahead.withColumn("date", _index_to_month(F.col("t"))).join(sold, ["product_code", "date"], "left")
            .select("product_code", "date", F.coalesce("actual_units", F.lit(0)).cast("bigint").alias("actual_units"),
                    "forecast_units"))


def customer_features(facts: DataFrame, prices: DataFrame, deductions: DataFrame) -> DataFrame:
    """Average yearly gross sales and average discount per customer code.

    Customers whose valued rows all lack a quantity get zero sales; those
    without a deduction row get a zero discount.
    """
    yearly = (priced(facts, prices, ("product_code", "fiscal_year"))
              .groupBy("customer_code", "fiscal_year")
              .agg(F.sum("value").alias("_gross")))
    gross = yearly.groupBy("customer_code").agg(
        F.coalesce(F.avg("_gross").cast("double"), F.lit(0.0)).alias("yearly_gross_sales"))
    discount = (deductions.groupBy("customer_code")
                .agg(F.avg("pre_invoice_discount_pct").cast("double").alias("discount_pct")))
    return (gross.join(discount, "customer_code", "left")
            .withColumn("discount_pct", F.coalesce("discount_pct", F.lit(0.0))))


def customer_segments(facts: DataFrame, prices: DataFrame, deductions: DataFrame,
                      k: int = 4, seed: int = 11, max_iter: int = 40) -> DataFrame:
    """Cluster customer codes by yearly gross sales and discount with k-means.

    Features are standardised so that money and rates weigh alike; segment
    numbers are ordered by the cluster's mean sales (0 = smallest).
    """
    shared_dir(facts.sparkSession)
    # One row per customer, but derived from every fact row: checkpoint it so
    # that scaling, the k-means passes and the final join reuse it.
    feats = customer_features(facts, prices, deductions).checkpoint()
    assembled = VectorAssembler(inputCols=["yearly_gross_sales", "discount_pct"],
                                outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter).fit(scaled)
    clustered = model.transform(scaled).withColumnRenamed("prediction", "_cluster")
    order = (clustered.groupBy("_cluster").agg(F.avg("yearly_gross_sales").alias("_m"))
             .select("_cluster", F.row_number().over(Window.orderBy("_m"))
                 .alias("segment")))
    return (clustered.join(order, "_cluster")
            .select("customer_code", "yearly_gross_sales", "discount_pct",
                    (F.col("segment") - 1).cast("int").alias("segment")))


def games_medal_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return medal_classifier(Tables(spark, folder).athlete_events)


def sales_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return demand_forecast(t.fact_sales_monthly, t.dim_product)


def sales_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_segments(t.fact_sales_monthly, t.fact_gross_price,
                             t.fact_pre_invoice_deductions)


def loyalty_item_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    return item_recommendations(t.purchases, t.menu, k)


def games_medal_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write every entry's predicted medal chance; returns the predictions as written."""
    return medal_predictions(Tables(spark, folder).athlete_events, run_folder(spark, "medal-predictions"))


def sales_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_backtest(Tables(spark, folder).fact_sales_monthly)
