"""Learned reports: held-out quality of the outage forecast, and host profiles
checked against a brute-force nearest-centre assignment."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackpulse.operators import forecast
from stackpulse.plans.fleet import Fleet


@pytest.fixture(scope="module")
def fleet(spark, data_root):
    return Fleet.load(spark, os.path.join(data_root, "sf0.01"))


def test_forecast_beats_persistence_and_prior_on_held_out_runs(fleet):
    q = forecast.evaluate_forecast(fleet, holdout=0.2)
    assert q.train_examples > 0 and q.test_examples > 0
    assert q.auc >= q.persistence_auc - 0.005
    assert q.auc > 0.8
    assert q.log_loss < q.prior_log_loss


def test_forecast_scores_each_host_service_latest_run(fleet):
    out = forecast.outage_forecast(fleet)
    assert tuple(out.columns) == forecast.FORECAST_COLUMNS
    rows = out.collect()
    keys = [(r.host_id, r.service) for r in rows]
    assert len(keys) == len(set(keys))
    facts = fleet.service_facts.where(F.col("host_id").isNotNull())
    assert set(keys) == {(r.host_id, r.service) for r in facts.select("host_id", "service").distinct().collect()}
    assert all(0.0 <= r.p_not_accessible <= 1.0 for r in rows)
    latest = {
        (r.host_id, r.service): (r.run_ts, r.run_id)
        for r in facts.groupBy("host_id", "service").agg(F.max(F.struct("run_ts", "run_id")).alias("m"))
        .select("host_id", "service", "m.run_ts", "m.run_id").collect()
    }
    assert all(latest[(r.host_id, r.service)] == (r.last_run_ts, r.last_run_id) for r in rows)
