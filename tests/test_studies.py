"""Leave-year-out folds of the month-end studies."""

from __future__ import annotations

import datetime as dt

from hydroframe.plans import studies


def _month_ends(spark, years):
    rows = []
    for y in years:
        for m in range(1, 13):
            nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
            rows.append(("s", nxt - dt.timedelta(days=1)))
    return spark.createDataFrame(rows, "station_id string, date date")


def test_leave_one_year_out_trains_on_all_other_years(spark):
    folds = studies._leave_one_year_out_folds(_month_ends(spark, [2001, 2002, 2003])).collect()
    for year in (2001, 2002, 2003):
        train = {r["date"].year for r in folds if r["fold"] == year and r["role"] == "train"}
        test = [r for r in folds if r["fold"] == year and r["role"] == "test"]
        assert train == {2001, 2002, 2003} - {year}
        assert len(test) == 12 and all(r["date"].year == year for r in test)


def test_year_folds_encode_size(spark):
    folds = studies._year_folds(_month_ends(spark, [2001, 2002, 2003])).collect()
    train = {r["date"].year for r in folds if r["fold"] == 2001 * studies.YEAR_FOLD + 1 and r["role"] == "train"}
    assert train == {2003}
