"""Held-out checks of the outcome model and the completes forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.operators import files, history, models
from fieldwork.sources.tables import Tables


def test_outcome_model_beats_majority_on_held_out_respondents(spark, sf001):
    t = Tables(spark, sf001)
    features = models.snapshot_features(files.daily_files(t.export_files), t.export_rows, t.sample_sheet)
    labelled = models.training_rows(features)
    held = F.pmod(F.xxhash64(*history.RESPONDENT), F.lit(4)) == 0
    train, test = labelled.where(~held), labelled.where(held)
    scored = models.predict_outcomes(models.fit_outcome_model(train), test)
    accuracy = scored.agg(F.avg((F.col("predicted_status") == F.col("final_status")).cast("double"))).first()[0]
    majority = train.groupBy("final_status").count().orderBy(F.desc("count")).first()["final_status"]
    baseline = test.agg(F.avg((F.col("final_status") == majority).cast("double"))).first()[0]
    assert test.count() > 50
    assert accuracy >= baseline


def test_forecast_backtest_beats_zero_forecast(spark, sf001):
    t = Tables(spark, sf001)
    completes = models.daily_completes(files.daily_files(t.export_files), t.export_rows, t.wave_ledger, settings.CURRENT_WAVE)
    row = models.backtest_forecast(completes, holdout_days=7).first()
    assert row["forecast_mae"] <= row["zero_mae"]


def test_forecast_covers_every_source_and_day(spark, sf001):
    t = Tables(spark, sf001)
    completes = models.daily_completes(files.daily_files(t.export_files), t.export_rows, t.wave_ledger, settings.CURRENT_WAVE)
    out = models.forecast_completes(completes, horizon_days=5)
    sources = completes.select("sample_source").distinct().count()
    assert out.count() == 5 * sources
    assert out.where(F.col("forecast_completes") < 0).count() == 0
