"""Participation and medal analyses over multi-sport games entries.

Entries are the raw export: ``age``, ``height``, ``weight`` and ``medal``
are text and ``'NA'`` means unknown.  Medals count entries, so a team medal
counts once per athlete row and repeated rows count each time.  The
committee-code lookup is a small fixed table; Spark broadcasts it from its
measured size, which also keeps the committee code that holds far more
entries than the rest from skewing a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.columns import MEDALS, is_medal, whole_number
from tablewise.operators.measures import (category_ratio, never_but_some, pivot_counts,
                                          share_of_total)
from tablewise.operators.ranking import first_row, top_ranks
from tablewise.operators.sets import present_in_all

ENTRY_COLUMNS = ("id", "name", "sex", "age", "height", "weight", "team", "noc", "games",
                 "year", "season", "city", "sport", "event", "medal")
MEDAL_NAMES = ("gold", "silver", "bronze")


def with_region(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Entries joined to the lookup on ``noc``; codes without a lookup row drop."""
    return entries.join(regions.select("noc", "region"), "noc", "inner")


def ever_present_regions(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Regions present at every games seen among entries with a lookup row."""
    joined = with_region(entries, regions)
    return present_in_all(joined, "region", "games",
                          count_col="no_of_times_country_participated")


def ever_present_sports(entries: DataFrame, season: str = "summer") -> DataFrame:
    """Sports held at every games of the seasons matching ``season`` (any case)."""
    matching = entries.where(F.col("season").ilike(f"%{season}%"))
    return present_in_all(matching, "sport", "games", count_col="no_of_times")


def sex_ratio(entries: DataFrame) -> DataFrame:
    """Male to female entries with a name, to two decimals; null without 'F' entries."""
    return category_ratio(entries, "sex", "M", "F", counted="name")


def _gold_candidates(entries: DataFrame) -> DataFrame:
    return (entries.where(F.col("medal") == "Gold")
            .withColumn("_age", whole_number("age"))
            .where(F.col("_age").isNotNull()))


def oldest_gold_limit(entries: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` oldest gold entries of known age.

    Equal ages are ordered by the other columns in table order, ascending;
    the age text itself is not a tie-break (``'064'`` and ``'64'`` are one age).
    """
    candidates = _gold_candidates(entries)
    order = [F.col("_age").desc()] + [F.col(c).asc_nulls_last() for c in ENTRY_COLUMNS
                                      if c != "age"]
    return candidates.orderBy(*order).limit(k).select(*ENTRY_COLUMNS)


def oldest_gold_ties(entries: DataFrame) -> DataFrame:
    """Every gold entry at the greatest known age, with ``d_rnk`` = 1."""
    candidates = _gold_candidates(entries)
    oldest = candidates.agg(F.max("_age")).scalar()
    return (candidates.where(F.col("_age") == oldest)
            .select(*ENTRY_COLUMNS, F.lit(1).cast("int").alias("d_rnk")))


def top_gold_athletes(entries: DataFrame, n: int = 5) -> DataFrame:
    """Names in the top ``n`` dense ranks of gold entries (namesakes merge)."""
    golds = (entries.where(F.col("medal") == "Gold").groupBy("name")
             .agg(F.count(F.lit(1)).alias("no_of_gold_medals")))
    return top_ranks(golds, "no_of_gold_medals", n, rank_col="d_rnk")


def _medal_entries(entries: DataFrame, regions: DataFrame) -> DataFrame:
    return with_region(entries.where(is_medal("medal")), regions)


def top_regions(entries: DataFrame, regions: DataFrame, n: int = 5) -> DataFrame:
    """Regions in the top ``n`` dense ranks of medal entries."""
    counts = (_medal_entries(entries, regions).groupBy("region")
              .agg(F.count(F.lit(1)).alias("total_medals_won")))
    return top_ranks(counts, "total_medals_won", n, rank_col="d_rnk")


def medal_table(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Gold, silver and bronze entries per region with a medal."""
    table = pivot_counts(_medal_entries(entries, regions), ["region"], "medal", MEDALS,
                         MEDAL_NAMES)
    return table.orderBy(F.col("gold").desc(), F.col("silver").desc(),
                         F.col("bronze").desc(), F.col("region").asc_nulls_last())


def sport_counts(entries: DataFrame) -> DataFrame:
    """Distinct sports per games (the column name counts games for historical reasons)."""
    return (entries.groupBy("games")
            .agg(F.count_distinct("sport").alias("no_of_games_played"))
            .orderBy(F.col("no_of_games_played").desc(), "games"))


def medal_table_by_games(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Gold, silver and bronze entries per games and region, rows whose medal is not 'NA'."""
    joined = with_region(entries.where(F.col("medal") != "NA"), regions)
    return pivot_counts(joined, ["games", "region"], "medal", MEDALS, MEDAL_NAMES)


def regions_without_gold(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Regions with a silver or bronze entry and no gold entry."""
    table = pivot_counts(_medal_entries(entries, regions), ["region"], "medal", MEDALS,
                         MEDAL_NAMES)
    return never_but_some(table, "gold", ["silver", "bronze"]).select("region")


def _region_medals(entries: DataFrame, regions: DataFrame, region: str) -> DataFrame:
    return (with_region(entries.where(F.col("medal") != "NA"), regions)
            .where(F.col("region") == region))


def best_sport(entries: DataFrame, regions: DataFrame, region: str = "Solelaania") -> DataFrame:
    """A region's one sport with the most medal entries (ties to the first name)."""
    counts = (_region_medals(entries, regions, region).groupBy("sport")
              .agg(F.count(F.lit(1)).alias("medals_won")))
    return first_row(counts, [F.col("medals_won").desc(), F.col("sport").asc()])


def sport_history(entries: DataFrame, regions: DataFrame, region: str = "Solelaania",
                  sport: str = "Hockey") -> DataFrame:
    """A region's medal entries in one sport per games, largest first."""
    return (_region_medals(entries, regions, region).where(F.col("sport") == sport)
            .groupBy("games").agg(F.count(F.lit(1)).alias("medals_won"))
            .orderBy(F.col("medals_won").desc(), "games"))


def medal_share_by_region(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region's medal entries as a percent of all matched medal entries."""
    counts = (_medal_entries(entries, regions).groupBy("region")
              .agg(F.count(F.lit(1)).alias("medals")))
    return share_of_total(counts, "medals", share_col="share_pct")


def athlete_careers(entries: DataFrame) -> DataFrame:
    """First and last year, games attended, entries and medals per athlete id."""
    return entries.groupBy("id").agg(
        F.max("name").alias("name"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("games").alias("games_count"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_medal("medal")).alias("medals"))


def age_profile_by_sport(entries: DataFrame) -> DataFrame:
    """Entries, youngest, oldest and mean age of known age per sport and sex."""
    aged = entries.withColumn("_age", whole_number("age")).where(F.col("_age").isNotNull())
    return aged.groupBy("sport", "sex").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("_age").alias("min_age"),
        F.max("_age").alias("max_age"),
        F.avg("_age").cast("double").alias("mean_age"))


def medals_by_decade(entries: DataFrame) -> DataFrame:
    """Entries and gold, silver and bronze entries per season and decade."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return entries.groupBy("season", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("entries"),
        *[F.count_if(F.col("medal") == m).alias(n) for m, n in zip(MEDALS, MEDAL_NAMES)])


def unmatched_codes(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """Committee codes missing from the lookup or mapped to no region, with entry counts.

    Entries are counted per code first, so the lookup join sees one row per
    code whatever the volume.
    """
    per_code = entries.groupBy("noc").agg(F.count(F.lit(1)).alias("entries"))
    lookup = (regions.groupBy("noc")
              .agg(F.count_if(F.col("region").isNotNull()).alias("_named")))
    joined = per_code.join(lookup, "noc", "left")
    status = (F.when(F.col("_named").isNull(), F.lit("missing"))
              .when(F.col("_named") == 0, F.lit("no_region")))
    return (joined.select("noc", status.alias("status"), "entries")
            .where(F.col("status").isNotNull()))


def approx_age_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of known ages per sport (Greenwald-Khanna sketch)."""
    aged = entries.withColumn("_age", whole_number("age")).where(F.col("_age").isNotNull())
    q = F.percentile_approx("_age", [0.25, 0.5, 0.75], accuracy)
    return (aged.groupBy("sport").agg(q.alias("_q"))
            .select("sport", F.col("_q")[0].cast("int").alias("q1"),
                    F.col("_q")[1].cast("int").alias("median"),
                    F.col("_q")[2].cast("int").alias("q3")))


def host_city_medals(entries: DataFrame) -> DataFrame:
    """Entries, medal entries and games held per host city and season.

    No lookup join: every entry counts, repeats included.
    """
    return entries.groupBy("city", "season").agg(
        F.count_distinct("games").alias("games_held"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_medal("medal")).alias("medal_entries"))


def athlete_multi_sport(entries: DataFrame) -> DataFrame:
    """Athlete ids entered in more than one sport, with entries and medal entries.

    ``name`` is the largest of the id's names.  Entries are first reduced
    to one row per (id, sport), so the distinct count needs no second
    aggregation over the raw rows.
    """
    per_sport = entries.groupBy("id", "sport").agg(
        F.max("name").alias("name"), F.count(F.lit(1)).alias("_entries"),
        F.count_if(is_medal("medal")).alias("_medals"))
    return (per_sport.groupBy("id").agg(
        F.max("name").alias("name"),
        F.count(F.lit(1)).alias("sports"),
        F.sum("_entries").cast("bigint").alias("entries"),
        F.sum("_medals").cast("bigint").alias("medals"))
        .where(F.col("sports") > 1))


def event_podiums(entries: DataFrame) -> DataFrame:
    """Committees that won gold, silver and bronze per games, sport and event.

    Each list is ascending and holds a committee once, however many members of its team
    won the medal, and is empty when nobody did.  Events without a medal are absent.
    """
    def winners(medal: str) -> Column:
        # collect_set leaves out the nulls of all other medals.
        return F.sort_array(F.collect_set(F.when(F.col("medal") == medal, F.col("noc"))))

    return (entries.where(is_medal("medal")).groupBy("games", "sport", "event")
            .agg(*[winners(medal).alias(name) for medal, name in zip(MEDALS, MEDAL_NAMES)]))
