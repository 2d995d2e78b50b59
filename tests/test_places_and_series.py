"""Hot spots, weather repair and level shifts against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from hourcast.operators.hot_spots import find_hot_spots
from hourcast.operators.level_shifts import best_segments, district_level_shifts
from hourcast.operators.weather_repair import repair_weather
from hourcast.schemas import MEASURES


def test_hot_spots_equal_a_plain_loop(spark):
    rng = random.Random(1)
    cells = {(a, b): rng.randint(1, 50) for a in range(-3, 5) for b in range(4) if rng.random() < 0.7}
    cells[40, 40] = 7
    rows = spark.createDataFrame([(*c, v) for c, v in cells.items()], "cell_lat int, cell_lon int, incidents long")
    n, m = len(cells), sum(cells.values()) / len(cells)
    s = math.sqrt(sum(v * v for v in cells.values()) / n - m * m)
    found = find_hot_spots(rows).collect()
    assert {(r.cell_lat, r.cell_lon): r.incidents for r in found} == cells
    for r in found:
        near = [v for (a, b), v in cells.items() if abs(a - r.cell_lat) <= 1 and abs(b - r.cell_lon) <= 1]
        k = len(near)
        assert (r.nearby_cells, r.nearby_incidents) == (k, sum(near))
        assert r.z_score == pytest.approx((sum(near) - k * m) / (s * math.sqrt((n * k - k * k) / (n - 1))))


def test_hot_spots_need_other_and_different_cells(spark):
    cells = lambda rows: spark.createDataFrame(rows, "cell_lat int, cell_lon int, incidents long")
    for rows in ([(1, 1, 5)], [(1, 1, 5), (1, 2, 9)], [(1, 1, 5), (7, 7, 5)]):
        assert [r.z_score for r in find_hot_spots(cells(rows)).collect()] == [None] * len(rows)
    assert find_hot_spots(cells([])).collect() == []


def _weather(spark, values: dict[int, list[float | None]]):
    first = dt.date(2020, 2, 26)
    return spark.createDataFrame([(first + dt.timedelta(d), v, 1.0, None, float(d), 2.0) for d, own in values.items() for v in own],
                                 f"weather_day date, {', '.join(f'{m} double' for m in MEASURES)}")


def test_short_gaps_are_filled_and_long_ones_stay(spark):
    nan, inf = float("nan"), float("inf")
    m = MEASURES[0]
    weather = _weather(spark, {0: [3.0, 1.0, 1.0], 2: [None], 4: [6.0], 5: [nan], 6: [inf, 8.0], 11: [1.0], 12: [None, -inf], 13: [None]})
    repaired = repair_weather(weather).orderBy("weather_day")
    rows = repaired.collect()
    assert [r.weather_day for r in rows] == [dt.date(2020, 2, 26) + dt.timedelta(i) for i in range(14)]
    assert [r[m] for r in rows] == [2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, None, None, None, None, 1.0, None, None]
    assert [i for i, r in enumerate(rows) if r[f"{m}_filled"]] == [1, 2, 3, 5]
    assert {r[MEASURES[2]] for r in rows} == {None} and not any(r[f"{MEASURES[2]}_filled"] for r in rows)
    again = repair_weather(repaired.select("weather_day", *MEASURES))
    assert again.select("weather_day", *MEASURES).exceptAll(repaired.select("weather_day", *MEASURES)).isEmpty()
    assert repair_weather(weather.limit(0)).collect() == []


def _cost(n: float, w: float, penalty: float) -> float:
    return penalty - (2 * n * math.log(n / w) if n else 0)


def test_segments_are_the_best_of_all():
    rng = np.random.default_rng(3)
    for length in (1, 2, 9, 12):
        for level in (0.3, 4):
            counts = rng.poisson(level * np.where(np.arange(length) < length // 2, 1, 4)).astype(float)
            weights, penalty = rng.uniform(1, 3, length), 3 * math.log(length)
            price = lambda cuts: sum(_cost(counts[a:b].sum(), weights[a:b].sum(), penalty) for a, b in cuts)
            found = list(best_segments(counts, weights, penalty))
            assert [a for a, _ in found] == [0, *(b for _, b in found[:-1])] and found[-1][1] == length
            every = ([0, *(i for i in range(1, length) if mask >> i & 1), length] for mask in range(0, 1 << length, 2))
            assert price(found) == pytest.approx(min(price(list(zip(e, e[1:], strict=False))) for e in every))


def test_a_planted_shift_is_found_and_a_flat_district_has_none(spark):
    rng = random.Random(5)
    first = dt.datetime(2020, 1, 1, 12)
    season = lambda day: 3 if day.month in (6, 7, 8) else 1
    rows = [(d, day) for i in range(1000) for d in (3, 4, None) for day in [first + dt.timedelta(i)]
            for _ in range(season(day) * (4 if d == 3 and i >= 600 else 2) + rng.randint(0, 1))]
    incidents = spark.createDataFrame([*rows, (3, None)], "district int, crime_ts timestamp_ntz").repartition(4)
    found = sorted(district_level_shifts(incidents).collect())
    assert [r.first_day for r in found if r.district == 4] == [first.date()]
    assert len([r for r in found if r.district == 3]) == 2
    shift = next(r for r in found if r.district == 3 and r.first_day > first.date())
    assert abs((shift.first_day - first.date()).days - 600) < 10 and shift.last_day == (first + dt.timedelta(999)).date()
    assert sum(r.incidents for r in found) == sum(d is not None for d, _ in rows)
    assert district_level_shifts(incidents.limit(0)).collect() == []
