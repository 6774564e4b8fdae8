"""Small raw tables built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import os

from pricescope import schemas

D = dt.date


def _ts(day: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write raw tables with their declared schemas; absent tables are empty."""
    for name, schema in schemas.RAW.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def golden_tables() -> dict[str, list[tuple]]:
    """A five-item market in March 2024 with two models and four runs.

    Item 9 has prices but no listing; listing a1 appears twice (the first
    row wins); item 1 is pulled twice on 03-28 (the later pull wins).
    """
    catalog = [
        ("a1", 1, "Fox", "Swift", "Rare", "First Set", 1),
        ("a2", 2, "Owl", None, "Rare", "First Set", 2),
        ("a3", 3, "Elk", "Bold", "Epic", "Queen's Gate", 3),
        ("a4", 4, "Yak", "Calm", "Rare", "Promo Set 2", 4),
        ("a5", 5, "Eel", "Shy", "Rare", "First Set", 5),
        ("a1", 1, "Fox", "Duplicate", "Rare", "First Set", 6),
    ]
    prices = {
        1: [(D(2024, 3, 1), 80.0), (D(2024, 3, 24), 100.0), (D(2024, 3, 26), 104.0),
            (D(2024, 3, 27), 110.0), (D(2024, 3, 28), 90.0), (D(2024, 3, 28), 100.0),
            (D(2024, 3, 31), 120.0)],
        2: [(D(2024, 3, 1), 50.0), (D(2024, 3, 20), 40.0), (D(2024, 3, 31), 30.0)],
        3: [(D(2024, 3, 24), 2.0), (D(2024, 3, 31), 4.0)],
        4: [(D(2024, 3, 10), 500.0)],
        9: [(D(2024, 3, 24), 10.0), (D(2024, 3, 31), 1.0)],
    }
    pulls, pid = [], 100
    for item, points in prices.items():
        for day, price in points:
            pid += 1
            pulls.append((pid, item, _ts(day), price))
    runs = [(1, _ts(D(2024, 3, 24), 5)), (2, _ts(D(2024, 3, 25), 5)),
            (3, _ts(D(2024, 3, 26), 5)), (4, _ts(D(2024, 3, 31), 5))]
    a = [
        (1, 1, D(2024, 3, 25), 101.0), (1, 1, D(2024, 3, 26), 102.0), (1, 1, D(2024, 3, 27), 99.0),
        (1, 2, D(2024, 3, 26), 106.0), (1, 2, D(2024, 3, 28), 108.0),
        (1, 3, D(2024, 3, 27), 121.0), (1, 3, D(2024, 3, 28), 95.0), (1, 3, D(2024, 3, 30), 108.0),
        (1, 4, D(2024, 4, 1), 122.0), (1, 4, D(2024, 4, 30), 132.0),
        (2, 3, D(2024, 4, 25), 33.0),
    ]
    chronos = [(i + 1, str(item), day, p, p - 1.0, p + 1.0, run)
               for i, (item, run, day, p) in enumerate(a)]
    gru = [(1, "1.0", _ts(D(2024, 4, 30), 0), 120.0, 4),
           (2, "3", _ts(D(2024, 4, 30), 12), 5.0, 4)]
    return {"card_catalog": catalog, "price_pulls": pulls, "model_runs": runs,
            "chronos_predictions": chronos, "gru_predictions": gru}


def series_tables(values: list[float], end: dt.date, item: int = 7) -> dict[str, list[tuple]]:
    """One item with one price per day ending on ``end``."""
    start = end - dt.timedelta(days=len(values) - 1)
    pulls = [(i + 1, item, _ts(start + dt.timedelta(days=i)), v) for i, v in enumerate(values)]
    return {"price_pulls": pulls}
