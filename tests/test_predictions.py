"""Medal predictions and the forecast's backtest, on given tables and on made-up ones."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from support import scale_dir
from tablewise.plans import models
from tablewise.sources.schemas import ATHLETE_EVENTS, FACT_SALES_MONTHLY
from tablewise.sources.tables import Tables


def entry(i, age="20", medal="NA", height="170", sport="Rowing"):
    return (i, f"n{i}", "F", age, height, "60", "T", "N1", "2000 Summer", 2000, "Summer", "C", sport, f"{sport} 1", medal)


def predicted(spark, rows, target):
    got = models.medal_predictions(spark.createDataFrame(rows, ATHLETE_EVENTS), target).collect()
    assert Counter((r.id, r.games, r.event, r.won) for r in got) == Counter(
        (r[0], r[8], r[13], r[14] in ("Gold", "Silver", "Bronze")) for r in rows)
    return got


def test_predictions_follow_the_input_that_medals_depend_on(spark, scratch_dir):
    # Medals go to the middle ages, so no straight line would find them.
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        age = rng.randint(15, 44)
        rows.append(entry(i // 2, str(age), "Gold" if (25 <= age < 35) == (rng.random() < 0.9) else "NA"))
    rows += [entry(9000, "NA"), entry(9000, "old", height="x"), entry(9000, "NA")]
    got = predicted(spark, rows, scratch_dir + "/p")
    won = [r.probability for r in got if r.won]
    lost = [r.probability for r in got if not r.won]
    assert np.mean(won) > np.mean(lost) + 0.3
    assert np.mean(won + lost) == pytest.approx(len(won) / len(got), abs=0.05)
    assert all(0 <= p <= 1 for p in won + lost)
    assert len({r.probability for r in got if r.id == 9000}) <= 2      # equal inputs, equal chances


def test_own_medals_never_reach_an_athletes_predictions(spark, scratch_dir):
    rng = random.Random(2)
    rows = [entry(i % 60, str(rng.randint(15, 40)), rng.choice(["Gold", "NA"])) for i in range(400)]
    turned = [(*r[:14], "NA" if r[14] == "Gold" else "Gold") if r[0] == 7 else r for r in rows]
    first, second = (sorted(r.probability for r in predicted(spark, table, f"{scratch_dir}/{name}") if r.id == 7)
                     for name, table in (("a", rows), ("b", turned)))
    assert first == pytest.approx(second, abs=1e-9)


def test_predictions_without_anybody_to_learn_from(spark, scratch_dir):
    assert {r.probability for r in predicted(spark, [entry(1), entry(1, medal="Gold")], scratch_dir + "/one")} == {0.5}
    assert predicted(spark, [], scratch_dir + "/none") == []


def test_backtest_covers_every_product_and_beats_the_plain_mean(spark):
    facts = Tables(spark, scale_dir("sf0.01")).fact_sales_monthly
    cut, end = dt.date(2022, 9, 1), dt.date(2023, 9, 1)
    history, sold = defaultdict(int), defaultdict(int)
    for r in facts.collect():
        units = history if r.date < cut else sold
        units[r.product_code if r.date < cut else (r.product_code, r.date)] += r.sold_quantity or 0
    got = {(r.product_code, r.date): (r.actual_units, r.forecast_units) for r in models.forecast_backtest(facts).collect()}
    months = [dt.date(2022 + (m > 12), (m - 1) % 12 + 1, 1) for m in range(9, 21)]
    assert months[-1] < end and set(got) == {(p, month) for p in history for month in months}
    assert all(actual == sold[key] and forecast >= 0 for key, (actual, forecast) in got.items())
    error = sum(abs(forecast - actual) for actual, forecast in got.values())
    plain = sum(abs(history[p] / 60 - actual) for (p, _), (actual, _) in got.items())
    assert error < plain


def test_forecast_finds_seasons_and_ignores_later_facts(spark):
    # Made-up units: a trend of 2 a month times a wave over the year.
    def units(m):
        return round((200 + 2 * m) * (1 + 0.5 * math.sin(m % 12 * math.pi / 6)))

    def row(m, quantity):
        return (dt.date(2018 + m // 12, m % 12 + 1, 1), "A", 1, quantity, 2018)

    past = [row(m, units(m)) for m in range(48)]
    later = [row(m, 9999) for m in range(48, 60)]
    forecasts = []
    for table in (past, past + later):
        got = models.forecast_backtest(spark.createDataFrame(table, FACT_SALES_MONTHLY), "2022-01-01")
        forecasts.append([r.forecast_units for r in got.orderBy("date").collect()])
    assert forecasts[0] == forecasts[1]
    assert forecasts[0] == pytest.approx([units(m) for m in range(48, 60)], rel=0.08)
