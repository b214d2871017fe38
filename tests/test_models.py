import numpy as np
import pytest

from support import assert_same_rows, duck

from tapekit.operators import models as md
from tapekit.sources.dataset import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_forecast_equals_least_squares(spark, request, folder):
    root = request.getfixturevalue(folder)
    preloads = read_table(spark, root, "payment_preloads")
    series = md.daily_preload_series(preloads).toPandas()
    series["t"] = [(d - series["imp_date"].min()).days for d in series["imp_date"]]
    base = series["imp_date"].min()
    got = md.forecast_preloads(preloads).toPandas()
    assert len(got) == 5
    for _, row in got.iterrows():
        weekday = [d for d in series["imp_date"] if d.weekday() == row.imp_date.weekday()]
        part = series[series["imp_date"].isin(weekday)]
        t = (row.imp_date - base).days
        for col, out in (("payments", "forecast_payments"), ("amount", "forecast_amount")):
            if len(part) > 1:
                b, a = np.polyfit(part["t"].astype(float), part[col].astype(float), 1)
                want = max(0.0, a + b * t)
            else:
                want = max(0.0, float(part[col].iloc[0]))
            assert row[out] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_default_model_beats_chance_on_held_out_days(spark, data_dir):
    tape = read_table(spark, f"{data_dir}/sf0.01", "loan_tape")
    trained = md.train_default_model(tape)
    assert trained.train_rows > 0 and trained.holdout_rows > 0
    assert trained.holdout_auc > 0.7
    scored = md.score_latest(trained.model, tape)
    assert scored.count() == tape.select("orderid").distinct().count()
    assert scored.where("default_probability < 0 OR default_probability > 1").count() == 0


def test_auc_matches_pairwise_count(spark):
    rows = [(1.0, 0.9), (1.0, 0.4), (0.0, 0.4), (0.0, 0.1), (1.0, 0.8), (0.0, 0.85)]
    df = spark.createDataFrame(rows, "label double, score double")
    pos = [s for label, s in rows if label == 1.0]
    neg = [s for label, s in rows if label == 0.0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert md.binary_auc(df) == pytest.approx(want)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_forecast_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(md.preload_volume_forecast_job(spark, root), duck(root), md.PRELOAD_VOLUME_FORECAST_SQL)
