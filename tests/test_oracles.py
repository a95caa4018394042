"""Jobs whose result plain SQL can state, checked against DuckDB on the same tables."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck
from frames import assert_same_rows
from hydroframe.plans import telemetry as tel
from hydroframe.plans import verification as ver

CASES = {
    "ingest": (tel.ingest_gauge_readings, tel.DAILY_DISCHARGE_SQL, ["station_id", "date"]),
    "quarantine": (tel.quarantine_gauge_readings, tel.QUARANTINE_SQL, ["reading_id"]),
    "record_gaps": (tel.gauge_record_gaps, tel.RECORD_GAPS_SQL, ["station_id"]),
    "resample_monthly": (tel.resample_monthly, tel.RESAMPLE_MONTHLY_SQL, ["station_id", "month"]),
    "discharge_band": (tel.discharge_band, tel.DISCHARGE_BAND_SQL, ["station_id", "doy"]),
    "verification": (ver.forecast_verification, ver.FORECAST_VERIFICATION_SQL, ["station_id", "date", "lead"]),
    "r2_by_lead": (ver.r2_by_lead, ver.R2_BY_LEAD_SQL, ["station_id", "series"]),
    "rmse_by_lead": (ver.rmse_by_lead, ver.RMSE_BY_LEAD_SQL, ["station_id", "lead"]),
    "smape": (ver.smape, ver.SMAPE_SQL, ["station_id", "lead"]),
    "dedupe_forecasts": (ver.dedupe_issued_forecasts, ver.DEDUPE_ISSUED_FORECASTS_SQL,
                         ["station_id", "issue_date", "lead_days"]),
    "dedupe_modelled": (ver.dedupe_modelled, ver.DEDUPE_MODELLED_SQL, ["station_id", "date"]),
    "ensemble_mean": (ver.ensemble_mean, ver.ENSEMBLE_MEAN_SQL, ["station_id", "issued", "lead", "series"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    job, sql, key = CASES[name]
    root = data_dir(folder)
    got = job(spark, root).toPandas()
    expected = duck(root).execute(sql).df()[list(got.columns)]
    assert_same_rows(got, expected, key, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_low_flow_scores(spark, folder):
    """Strict threshold counts, scored by SQL on the same verification rows."""
    root = data_dir(folder)
    verif = ver.forecast_verification(spark, root).toPandas()
    got = ver.low_flow_skill(spark, root).toPandas()
    con = duck(root)
    con.register("v", verif)
    expected = con.execute(ver.LOW_FLOW_SCORES_SQL).df()[list(got.columns)]
    assert_same_rows(got, expected, ["station_id", "lead"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_climatology_scores(spark, folder):
    """Low days and r2 per season, scored by SQL on the same band rows."""
    from hydroframe.operators.verification import climatology_band_rows
    root = data_dir(folder)
    rows = climatology_band_rows(tel.daily(spark, root)).select(
        "station_id", "date", "observed", "clim_mean", "clim_q25").toPandas()
    got = ver.climatology_skill_by_season(spark, root).toPandas()
    con = duck(root)
    con.register("r", rows)
    expected = con.execute(ver.CLIMATOLOGY_SCORES_SQL).df()[list(got.columns)]
    assert_same_rows(got, expected, ["station_id", "season"])
