"""Structured Streaming jobs over the raw feeds.

Feeds are folders (or globs) where Parquet files land; files are taken in
arrival order.  Every job keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off:

* appending jobs use the file sink, whose commit log makes each micro-batch
  visible exactly once;
* running totals use update mode and ``foreachBatch``: each micro-batch
  writes the totals it changed into its own folder, ``batch=<id>``,
  overwriting it when a batch is retried, and readers take the newest
  total per key.  ``compact_totals`` folds the batches into a snapshot so
  that reads stay proportional to the keys, not to the number of batches.
  State lives in the state store of the checkpoint.

``run_until_caught_up`` drives a job with an available-now trigger (process
what has arrived, then stop), the way a scheduled job runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewise.functions.columns import MEDALS, is_medal, reward_points
from tablewise.plans.games.analyses import MEDAL_NAMES
from tablewise.sources.schemas import ATHLETE_EVENTS, FACT_SALES_MONTHLY, PURCHASES
from tablewise.sources.tables import feed_pattern, read_if_exists

PURCHASE_COLUMNS = tuple(PURCHASES.fieldNames())


def read_feed(spark: SparkSession, source: str, schema: StructType,
              files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``source`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_pattern(source))


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def append_to_table(stream: DataFrame, target: str, checkpoint: str,
                    partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append every row of ``stream`` to the Parquet table ``target`` exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(target)


def upsert_totals(totals: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Maintain a streaming aggregation as per-batch folders of changed totals.

    Batch ``n`` writes the totals it changed to ``target/batches/batch=n``,
    overwriting that folder if the batch is retried after a failure.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batches/batch={batch_id}")

    return (totals.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(write_batch).start())


def _newest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    values = [c for c in rows.columns if c not in list(keys) + [order]]
    newest = F.max_by(F.struct(*values), F.col(order)).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _current_rows(spark: SparkSession, target: str) -> tuple[DataFrame | None, int | None]:
    """The latest snapshot plus the batches after it, ordered by a ``batch`` column."""
    snapshots = read_if_exists(spark, f"{target}/_finished")
    upto = None if snapshots is None else snapshots.agg(F.max("upto")).first()[0]
    parts = []
    if upto is not None:
        snapshot = spark.read.parquet(f"{target}/snapshots/upto={upto}")
        parts.append(snapshot.withColumn("batch", F.lit(upto)))
    batches = read_if_exists(spark, f"{target}/batches")
    if batches is not None:
        parts.append(batches if upto is None else batches.where(F.col("batch") > upto))
    if not parts:
        return None, upto
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows, upto


def read_totals(spark: SparkSession, target: str, keys: Sequence[str],
                schema: StructType | None = None) -> DataFrame:
    """The newest total per key from a table written by ``upsert_totals``.

    Reads the latest snapshot (if ``compact_totals`` made one) and only the
    batch folders written after it, which partition pruning selects.
    """
    rows, _ = _current_rows(spark, target)
    if rows is None:
        raise ValueError(f"no totals written below {target}")
    latest = _newest_per_key(rows, keys, "batch")
    if schema is not None:
        latest = latest.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return latest


def compact_totals(spark: SparkSession, target: str, keys: Sequence[str]) -> int | None:
    """Write the newest total per key as a snapshot; return the last batch it covers.

    The snapshot goes to ``target/snapshots/upto=<n>``; later reads start
    from it and skip the batch folders it covers, so their cost no longer
    grows with the number of batches.  Nothing is deleted; rerunning
    rewrites the same snapshot.
    """
    rows, upto = _current_rows(spark, target)
    if rows is None:
        return upto
    last = rows.agg(F.max("batch")).first()[0]
    if last is None or last == upto:
        return upto
    (_newest_per_key(rows, keys, "batch")
     .write.mode("overwrite").parquet(f"{target}/snapshots/upto={last}"))
    # Readers use a snapshot only once it is listed, so never a half-written one.
    (spark.range(1).select(F.lit(last).alias("upto"))
     .write.mode("append").parquet(f"{target}/_finished"))
    return last


def _with_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    return purchases.join(menu.select("product_id", "product_name", "price"),
                          "product_id", "inner")


def ingest_purchases(spark: SparkSession, source: str, target: str,
                     checkpoint: str) -> StreamingQuery:
    """Append the purchase feed to a purchases table, every row exactly once."""
    return append_to_table(read_feed(spark, source, PURCHASES), target, checkpoint)


def dedupe_submissions(spark: SparkSession, source: str, target: str,
                       checkpoint: str) -> StreamingQuery:
    """Write each distinct till submission once, dropping re-submissions.

    A submission is all four columns, ``recorded_at`` included, so its copies
    share an arrival month.  Each micro-batch is compared with what earlier ones
    wrote for its own months, however long ago; no submission is ever too late.
    A retried batch replaces its own folder, ``batch=<id>``.
    """
    def write_batch(rows: DataFrame, batch: int) -> None:
        session = rows.sparkSession
        new = rows.distinct().withColumn("arrival_month", _utc_month("recorded_at"))
        if batch:
            months = rows.select(_utc_month("recorded_at").alias("arrival_month")).distinct()
            old = (_submissions(session, target).where(F.col("batch") < batch)
                   .join(months, "arrival_month", "left_semi").alias("old"))
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in PURCHASE_COLUMNS]
            new = new.alias("new").join(old, same, "left_anti")
        # In ranges, tasks share few months, so there are about as many files as tasks
        # and months together; a large month still spreads over several tasks.
        (new.repartitionByRange("arrival_month", "recorded_at", "customer_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("arrival_month").parquet(f"{target}/batch={batch}"))

    return (read_feed(spark, source, PURCHASES).writeStream
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(write_batch).start())


def _utc_month(time: str) -> Column:
    """Year and month in UTC, whatever the session's time zone; ``unknown`` for nulls."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("unknown"))


def _submissions(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType([*PURCHASES.fields]).add("batch", "long").add("arrival_month", "string")
    return spark.read.schema(schema).parquet(target)


def read_submissions(spark: SparkSession, target: str) -> DataFrame:
    """The distinct submissions written by ``dedupe_submissions``."""
    return _submissions(spark, target).select(*PURCHASE_COLUMNS)


def member_flags(spark: SparkSession, source: str, menu: DataFrame, members: DataFrame,
                 target: str, checkpoint: str) -> StreamingQuery:
    """Append each arriving purchase of a known item with its member flag."""
    joined = (_with_menu(read_feed(spark, source, PURCHASES), menu)
              .join(members.select("customer_id", "join_date"), "customer_id", "left"))
    member = F.when(F.coalesce(F.col("order_date") >= F.col("join_date"), F.lit(False)),
                    F.lit("Y")).otherwise(F.lit("N"))
    flagged = joined.select("customer_id", "order_date", "product_name", "price",
                            member.alias("member"))
    return append_to_table(flagged, target, checkpoint)


def loyalty_points(spark: SparkSession, source: str, menu: DataFrame, target: str,
                   checkpoint: str, bonus_item: str = "sushi") -> StreamingQuery:
    """Keep points per customer current: ten per unit of price, doubled for the bonus item."""
    earned = reward_points("price", F.col("product_name") == bonus_item)
    totals = (_with_menu(read_feed(spark, source, PURCHASES), menu)
              .groupBy("customer_id")
              .agg(F.sum(earned).cast("decimal(38,2)").alias("total_points")))
    return upsert_totals(totals, target, checkpoint)


def daily_revenue(spark: SparkSession, source: str, menu: DataFrame, target: str,
                  checkpoint: str) -> StreamingQuery:
    """Revenue and purchases per order date, however late a record arrives.

    The state holds one row per calendar day, so no day ever needs to be closed.
    """
    totals = (_with_menu(read_feed(spark, source, PURCHASES), menu).groupBy("order_date")
              .agg(F.sum("price").cast("decimal(22,2)").alias("revenue"),
                   F.count(F.lit(1)).alias("purchases")))
    return upsert_totals(totals, target, checkpoint)


def sales_month_units(spark: SparkSession, source: str, target: str,
                      checkpoint: str) -> StreamingQuery:
    """Running units and row counts per stored fiscal year and month of the fact feed."""
    totals = (read_feed(spark, source, FACT_SALES_MONTHLY)
              .groupBy("fiscal_year", "date")
              .agg(F.sum("sold_quantity").cast("bigint").alias("units"),
                   F.count(F.lit(1)).alias("fact_rows")))
    return upsert_totals(totals, target, checkpoint)


def medal_table(spark: SparkSession, source: str, regions: DataFrame, target: str,
                checkpoint: str) -> StreamingQuery:
    """Maintain gold, silver and bronze entry counts per region as entries arrive."""
    medals = (read_feed(spark, source, ATHLETE_EVENTS).where(is_medal("medal"))
              .join(regions.select("noc", "region"), "noc", "inner"))
    counts: list[Column] = [F.count_if(F.col("medal") == m).alias(n)
                            for m, n in zip(MEDALS, MEDAL_NAMES)]
    return upsert_totals(medals.groupBy("region").agg(*counts), target, checkpoint)

