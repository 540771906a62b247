"""Small hand-built tables for golden tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tablewise.sources.schemas import ATHLETE_EVENTS, MEMBERS, MENU, NOC_REGIONS, PURCHASES

D = dt.date


def loyalty_tables(spark):
    menu = spark.createDataFrame(
        [(1, "sushi", Decimal("10.00")), (2, "curry", Decimal("15.00")),
         (3, "ramen", Decimal("12.00"))], MENU)
    members = spark.createDataFrame([("A", D(2021, 1, 10)), ("B", D(2021, 1, 12))], MEMBERS)
    rows = [("A", D(2021, 1, 3), 1), ("A", D(2021, 1, 3), 2), ("A", D(2021, 1, 10), 2),
            ("A", D(2021, 1, 13), 3), ("A", D(2021, 1, 15), 3), ("A", D(2021, 1, 15), 3),
            ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 5), 2), ("B", D(2021, 1, 8), 1),
            ("B", D(2021, 1, 14), 1), ("B", D(2021, 1, 19), 3), ("B", D(2021, 2, 3), 3),
            ("C", D(2021, 1, 4), 3), ("C", D(2021, 1, 4), 3), ("C", D(2021, 1, 9), 3)]
    stamped = [(c, d, p, dt.datetime(d.year, d.month, d.day, 12, i))
               for i, (c, d, p) in enumerate(rows)]
    purchases = spark.createDataFrame(stamped, PURCHASES)
    return purchases, menu, members


def games_tables(spark):
    lookup = spark.createDataFrame(
        [("N1", "North", None), ("N2", "North", None), ("S1", "South", None),
         ("X1", None, None)], NOC_REGIONS)
    short = [("p1", "M", "64", "N1", "2000 Summer", "Summer", "Hockey", "Gold"),
             ("p2", "F", "64", "N1", "2000 Summer", "Summer", "Hockey", "Gold"),
             ("p1", "M", "NA", "N2", "2004 Summer", "Summer", "Hockey", "Gold"),
             ("p3", "M", "9", "N1", "2002 Winter", "Winter", "Skating", "Gold"),
             ("p4", "F", "22", "S1", "2000 Summer", "Summer", "Rowing", "Silver"),
             ("p5", "M", "30", "S1", "2004 Summer", "Summer", "Hockey", "Bronze"),
             ("p6", "F", "70", "X1", "2004 Summer", "Summer", "Hockey", "NA"),
             ("p7", "M", "25", "Z9", "2006 Winter", "Winter", "Skating", "Silver")]
    rows = [(i, name, sex, age, "NA", "NA", "Team", noc, games, int(games[:4]), season,
             "City", sport, f"{sport} event", medal)
            for i, (name, sex, age, noc, games, season, sport, medal) in enumerate(short)]
    return spark.createDataFrame(rows, ATHLETE_EVENTS), lookup
