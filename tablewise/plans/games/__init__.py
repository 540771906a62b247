"""Participation and medal analyses, runnable against a folder of raw tables.

Each ``games_*`` function reads ``athlete_events`` (and ``noc_regions`` where
regions matter) from ``folder`` with declared schemas and returns the lazy
result of one analysis from ``analyses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.plans.games import analyses as A
from tablewise.plans.games import completion
from tablewise.session import run_folder
from tablewise.sources.tables import Tables


def games_ever_present_regions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.ever_present_regions(t.athlete_events, t.noc_regions)


def games_ever_present_sports(spark: SparkSession, folder: str,
                              season: str = "summer") -> DataFrame:
    return A.ever_present_sports(Tables(spark, folder).athlete_events, season)


def games_sex_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return A.sex_ratio(Tables(spark, folder).athlete_events)


def games_oldest_gold_limit(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    return A.oldest_gold_limit(Tables(spark, folder).athlete_events, k)


def games_oldest_gold_ties(spark: SparkSession, folder: str) -> DataFrame:
    return A.oldest_gold_ties(Tables(spark, folder).athlete_events)


def games_top_gold_athletes(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return A.top_gold_athletes(Tables(spark, folder).athlete_events, n)


def games_top_regions(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    return A.top_regions(t.athlete_events, t.noc_regions, n)


def games_medal_table(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.medal_table(t.athlete_events, t.noc_regions)


def games_sport_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.sport_counts(Tables(spark, folder).athlete_events)


def games_medal_table_by_games(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.medal_table_by_games(t.athlete_events, t.noc_regions)


def games_regions_without_gold(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.regions_without_gold(t.athlete_events, t.noc_regions)


def games_best_sport(spark: SparkSession, folder: str, region: str = "Solelaania") -> DataFrame:
    t = Tables(spark, folder)
    return A.best_sport(t.athlete_events, t.noc_regions, region)


def games_sport_history(spark: SparkSession, folder: str, region: str = "Solelaania",
                        sport: str = "Hockey") -> DataFrame:
    t = Tables(spark, folder)
    return A.sport_history(t.athlete_events, t.noc_regions, region, sport)


def games_medal_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.medal_share_by_region(t.athlete_events, t.noc_regions)


def games_athlete_careers(spark: SparkSession, folder: str) -> DataFrame:
    return A.athlete_careers(Tables(spark, folder).athlete_events)


def games_age_profile_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    return A.age_profile_by_sport(Tables(spark, folder).athlete_events)


def games_medals_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return A.medals_by_decade(Tables(spark, folder).athlete_events)


def games_unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.unmatched_codes(t.athlete_events, t.noc_regions)


def games_approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_age_quantiles(Tables(spark, folder).athlete_events)


def games_host_city_medals(spark: SparkSession, folder: str) -> DataFrame:
    return A.host_city_medals(Tables(spark, folder).athlete_events)


def games_athlete_multi_sport(spark: SparkSession, folder: str) -> DataFrame:
    return A.athlete_multi_sport(Tables(spark, folder).athlete_events)


def games_event_podiums(spark: SparkSession, folder: str) -> DataFrame:
    return A.event_podiums(Tables(spark, folder).athlete_events)


def games_completed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Write all entries with unknown measures filled in; returns them as written."""
    return completion.write_completed_entries(Tables(spark, folder).athlete_events,
                                              run_folder(spark, "completed-entries"))
