"""Report jobs: run a whole family of analyses and write every result set.

Each report writes one Parquet folder per analysis below a target folder
and returns (analysis, rows) read back from what was written, so the
summary reflects stored results, not a second computation.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.plans.games import analyses as G
from tablewise.plans.loyalty import analyses as L
from tablewise.plans.sales import analyses as S
from tablewise.session import run_folder
from tablewise.sources import ingest
from tablewise.sources.schemas import ATHLETE_EVENTS, NOC_REGIONS
from tablewise.sources.tables import Tables, table_path


def write_results(spark: SparkSession, results: dict[str, Callable[[], DataFrame]],
                  target: str, parallel_jobs: int = 4) -> DataFrame:
    """Write each named result below ``target``; return (analysis, rows).

    The analyses are independent, so up to ``parallel_jobs`` of them are
    submitted at once from driver threads; Spark schedules their tasks side
    by side, which keeps executors busy while small stages finish.
    """
    def write(name: str) -> str:
        path = f"{target}/{name}"
        results[name]().write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        paths = dict(zip(results, pool.map(write, results)))
    summaries = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(name).alias("analysis"), "rows")
                 for name, path in paths.items()]
    return reduce(DataFrame.unionByName, summaries)


def sales_report(spark: SparkSession, folder: str, target: str, base: int = 2020,
                 current: int = 2021, customer: str = "Ixarel Mart", region: str = "AsiaPac",
                 market: str = "Galiqania", pattern: str = "%Orbix Exclusive%") -> DataFrame:
    """The ten standard sales analyses with their parameters."""
    t = Tables(spark, folder)
    facts, products, customers = t.fact_sales_monthly, t.dim_product, t.dim_customer
    prices = t.fact_gross_price
    results = {
        "customer_markets": lambda: S.customer_markets(customers, customer, region),
        "product_growth": lambda: S.product_growth(facts, products, base, current),
        "segment_products": lambda: S.segment_products(products),
        "segment_growth": lambda: S.segment_growth(facts, products, base, current),
        "cost_extremes": lambda: S.cost_extremes(t.fact_manufacturing_cost, products),
        "top_discounts": lambda: S.top_discounts(t.fact_pre_invoice_deductions, customers,
                                                 current, market),
        "monthly_gross": lambda: S.monthly_gross(facts, customers, prices, pattern),
        "quarter_quantity": lambda: S.quarter_quantity(facts, base),
        "channel_share": lambda: S.channel_share(facts, customers, prices, current),
        "top_products": lambda: S.top_products(facts, products, current),
    }
    return write_results(spark, results, target)


def games_report(spark: SparkSession, folder: str, target: str, season: str = "summer",
                 region: str = "Solelaania", sport: str = "Hockey") -> DataFrame:
    """Load the entries and the lookup, then run the thirteen participation analyses."""
    ingest.load_athlete_events(spark, table_path(folder, "athlete_events"),
                               f"{target}/loaded/athlete_events")
    ingest.load_noc_regions(spark, table_path(folder, "noc_regions"),
                            f"{target}/loaded/noc_regions")
    entries = ingest.valid_rows(spark, f"{target}/loaded/athlete_events", ATHLETE_EVENTS)
    regions = ingest.valid_rows(spark, f"{target}/loaded/noc_regions", NOC_REGIONS)
    results = {
        "ever_present_regions": lambda: G.ever_present_regions(entries, regions),
        "ever_present_sports": lambda: G.ever_present_sports(entries, season),
        "sex_ratio": lambda: G.sex_ratio(entries),
        "oldest_gold_limit": lambda: G.oldest_gold_limit(entries),
        "oldest_gold_ties": lambda: G.oldest_gold_ties(entries),
        "top_gold_athletes": lambda: G.top_gold_athletes(entries),
        "top_regions": lambda: G.top_regions(entries, regions),
        "medal_table": lambda: G.medal_table(entries, regions),
        "sport_counts": lambda: G.sport_counts(entries),
        "medal_table_by_games": lambda: G.medal_table_by_games(entries, regions),
        "regions_without_gold": lambda: G.regions_without_gold(entries, regions),
        "best_sport": lambda: G.best_sport(entries, regions, region),
        "sport_history": lambda: G.sport_history(entries, regions, region, sport),
    }
    return write_results(spark, results, f"{target}/results")


def loyalty_report(spark: SparkSession, folder: str, target: str, bonus_item: str = "sushi",
                   cutoff: str = "2021-01-31") -> DataFrame:
    """The twelve purchase and loyalty analyses."""
    t = Tables(spark, folder)
    p, m, s = t.purchases, t.menu, t.members
    results = {
        "total_spend": lambda: L.total_spend(p, m),
        "visit_days": lambda: L.visit_days(p),
        "first_items": lambda: L.first_items(p, m),
        "top_item": lambda: L.top_item(p, m),
        "favourite_items": lambda: L.favourite_items(p, m),
        "first_after_join": lambda: L.first_after_join(p, m, s),
        "last_before_join": lambda: L.last_before_join(p, m, s),
        "spend_before_join": lambda: L.spend_before_join(p, m, s),
        "points": lambda: L.points(p, m, bonus_item),
        "promo_points": lambda: L.promo_points(p, m, s, bonus_item, cutoff),
        "member_flag": lambda: L.member_flag(p, m, s),
        "member_ranking": lambda: L.member_ranking(p, m, s),
    }
    return write_results(spark, results, target)


def sales_insights_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales_report(spark, folder, run_folder(spark, "sales_insights_report"))


def games_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return games_report(spark, folder, run_folder(spark, "games_history_report"))


def restaurant_loyalty_report(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty_report(spark, folder, run_folder(spark, "restaurant_loyalty_report"))
