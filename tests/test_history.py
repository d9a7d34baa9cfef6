"""The history of rows as validity periods. All rows are made up."""

from __future__ import annotations

import pytest

from cutover.operators.history import history, load_dates, rows_on

# Rows of each date; 20230201 has none.
DAYS = {
    "20230130": [("a", "1"), ("b", None)],
    "20230131": [("a", "1"), ("a", "1"), ("b", None), ("b", "")],
    "20230201": [],
    "20230202": [("a", "1"), ("b", None)],
    "20230303": [("a", "1"), ("c", "3")],
}
PERIODS = {
    ("a", "1", "20230130", "20230131", False), ("a", "1", "20230202", "20230303", True), ("b", None, "20230130", "20230131", False),
    ("b", "", "20230131", "20230131", False), ("b", None, "20230202", "20230202", False), ("c", "3", "20230303", "20230303", True),
}


def load(spark, days, dates, target):
    rows = [(d, *row) for d in dates for row in days[d]]
    load_dates(
        spark.createDataFrame(rows, "day string, id string, v string"), spark.createDataFrame([(d,) for d in dates], "day string"), "day", ["id", "v"], target
    )


def periods(spark, target):
    rows = [tuple(r) for r in history(spark, target, ["id", "v"]).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("order", [
    [list(DAYS)],
    [[d] for d in sorted(DAYS, reverse=True)],
    [["20230303", "20230130"], ["20230201"], ["20230131", "20230202"], ["20230131"]],
])
def test_dates_load_in_any_order(spark, work, order):
    target = f"{work}/history-{len(order)}"
    for dates in order:
        load(spark, DAYS, dates, target)
    assert periods(spark, target) == PERIODS
    for date, rows in DAYS.items():
        assert sorted(map(repr, map(tuple, rows_on(spark, target, ["id", "v"], date).collect()))) == sorted(map(repr, set(rows)))


def test_a_date_sent_again_replaces_what_it_brought(spark, work):
    target = f"{work}/history-again"
    wrong = DAYS | {"20230131": [("x", "9")], "20230303": [("b", None)]}
    load(spark, wrong, list(DAYS), target)
    load(spark, DAYS, ["20230131"], target)
    load(spark, DAYS, ["20230303"], target)
    assert periods(spark, target) == PERIODS


def test_a_history_may_lose_all_rows(spark, work):
    target = f"{work}/history-empty"
    load(spark, DAYS, ["20230130"], target)
    load(spark, {"20230130": []}, ["20230130"], target)
    assert periods(spark, target) == set()
