"""Age, height and weight of all entries as numbers, with the unknown ones filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.sources.tables import replace_table

# How a known measure is written, and the type that it gets.
MEASURES = {"age": (r"^[0-9]{1,3}\z", "int"), "height": (r"^[0-9]{1,3}\z", "int"),
            "weight": (r"^[0-9]{1,3}([.][0-9])?\z", "decimal(4,1)")}


def _known(name: str) -> Column:
    written, kind = MEASURES[name]
    return F.when(F.col(name).rlike(written), F.col(name).try_cast(kind)).alias(name)


def _nearest(name: str) -> Column:
    """Year and value in ``history`` that lie nearest to the entry's year, the earlier if two do."""
    known = F.filter("history", lambda past: past[name].isNotNull())
    return F.array_min(F.transform(known, lambda past: F.struct(
        F.abs(past["year"] - F.col("year")).alias("distance"), past["year"].alias("year"),
        past[name].alias("value"))))


def athlete_histories(entries: DataFrame) -> DataFrame:
    """Each athlete's known measures by year, the smallest of several in one year.

    A history has one element per year of games, however many entries an athlete has.
    """
    known = entries.select("id", "year", *map(_known, MEASURES))
    return (known.groupBy("id", "year").agg(*[F.min(name).alias(name) for name in MEASURES])
            .groupBy("id").agg(F.collect_list(F.struct("year", *MEASURES)).alias("history")))


def completed_entries(entries: DataFrame, histories: DataFrame) -> DataFrame:
    """Every entry with its three measures and, for each, the rule that gave it.

    ``stored`` is the entry's own value; ``athlete`` the same athlete's in the nearest
    year, an age being shifted by the years between and left out where no known age is
    as low or high; ``group`` the lower median of the sport and sex; ``none`` is null.
    """
    known = entries.select("id", "games", "event", "year", "sport", "sex", *map(_known, MEASURES))
    ages = known.agg(F.min("age").alias("youngest"), F.max("age").alias("oldest"))
    medians = known.groupBy("sport", "sex").agg(*[
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {name})").cast(kind).alias(f"{name}_median")
        for name, (_, kind) in MEASURES.items()])
    near = {name: _nearest(name) for name in MEASURES}
    shifted = near["age"]["value"] + F.col("year") - near["age"]["year"]
    athlete = {"age": F.when(shifted.between(F.col("youngest"), F.col("oldest")), shifted),
               "height": near["height"]["value"], "weight": near["weight"]["value"]}
    full = (known.join(histories, "id", "left").join(medians, ["sport", "sex"], "left")
            .join(F.broadcast(ages)))    # a single row
    filled = []
    for name, (_, kind) in MEASURES.items():
        own, median = F.col(name), F.col(f"{name}_median")
        value = F.when(own.isNotNull(), own).otherwise(F.coalesce(f"{name}_athlete", median))
        source = (F.when(own.isNotNull(), "stored").when(F.col(f"{name}_athlete").isNotNull(), "athlete")
                  .when(median.isNotNull(), "group").otherwise("none"))
        filled += [value.cast(kind).alias(name), source.alias(f"{name}_source")]
    # Only entries with a gap look through the athlete's history.
    return (full.withColumns({f"{name}_athlete": F.when(F.col(name).isNull(), value)
                              for name, value in athlete.items()})
            .select("id", "games", "event", *filled))


def write_completed_entries(entries: DataFrame, target: str) -> DataFrame:
    """Replace ``target/histories`` and ``target/entries``; return the completed entries.

    The histories are written first, so that Spark knows their size before the join and
    can split the entries of an athlete who has very many.
    """
    spark = entries.sparkSession
    histories = athlete_histories(entries)
    replace_table(histories, f"{target}/histories")
    done = completed_entries(entries, spark.read.schema(histories.schema).parquet(f"{target}/histories"))
    replace_table(done, f"{target}/entries")
    return spark.read.schema(done.schema).parquet(f"{target}/entries")
