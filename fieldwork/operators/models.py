"""Outcome prediction and completes forecasting from the export history.

Both are count-based models, fitted with aggregations so that training
scales with the history like any other report:

* the outcome model estimates P(final outcome | feed, sample source,
  part one done, days in field) from respondents who finished, with
  additive smoothing and a back-off to (feed, part one done) for sparse
  cells;
* the forecast projects each sample source's recent daily completes (a
  trailing mean) over the remaining fieldwork days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork import settings
from fieldwork.operators import history

OUTCOMES = (settings.STATUS_COMPLETED, settings.STATUS_DISQUALIFIED, settings.STATUS_OVER_QUOTA)
OUTCOME_NAMES = {settings.STATUS_COMPLETED: "completed", settings.STATUS_DISQUALIFIED: "disqualified",
                 settings.STATUS_OVER_QUOTA: "over_quota"}
# Days-in-field buckets: 0, 1, 2-3, 4-7, 8-14, 15+.
DAY_BUCKET_EDGES = (1, 2, 4, 8, 15)


def day_bucket(days: Column) -> Column:
    expr = F.lit(len(DAY_BUCKET_EDGES))
    for i, edge in reversed(list(enumerate(DAY_BUCKET_EDGES))):
        expr = F.when(days < edge, F.lit(i)).otherwise(expr)
    return expr


def snapshot_features(daily: DataFrame, export_rows: DataFrame, sample: DataFrame) -> DataFrame:
    """One row per respondent and daily file, with model features and the final outcome.

    The final outcome is the first final status (1, 2 or 3) the respondent
    reached in any later snapshot, NULL while still in progress.
    """
    rows = history.respondent_rows(daily, export_rows)
    ids = history.timeline_of(rows).select(*history.RESPONDENT, "first_seen", "id_temp")
    sources = (
        sample.where(F.col("ID").isNotNull())
        .groupBy(F.col("feed").alias("_sheet_feed"), F.col("ID").alias("_sheet_id"))
        .agg(F.min("SampleSource").alias("sample_source"))
    )
    final = rows.where(F.col("status").isin(*OUTCOMES)).groupBy(*history.RESPONDENT).agg(
        F.min_by("status", F.col("name_date")).alias("final_status"), F.min("name_date").alias("final_on")
    )
    return (
        rows.join(ids, list(history.RESPONDENT))
        .join(final, list(history.RESPONDENT), "left")
        .join(sources, (F.col("feed") == F.col("_sheet_feed")) & (F.col("id_temp") == F.col("_sheet_id")), "left")
        .select(
            *history.RESPONDENT,
            "name_date",
            "status",
            F.coalesce(F.col("sample_source"), F.lit("")).alias("sample_source"),
            (F.col("EndPartCode") == 1).alias("part_one"),
            day_bucket(F.datediff("name_date", "first_seen")).alias("day_bucket"),
            "final_status",
            "final_on",
        )
    )


def training_rows(features: DataFrame) -> DataFrame:
    """In-progress snapshots of respondents who later finished, labelled by that outcome."""
    return features.where(
        (F.col("status") == settings.STATUS_PARTIAL) & F.col("final_status").isNotNull() & (F.col("name_date") < F.col("final_on"))
    )


def fit_outcome_model(train: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Outcome counts per fine cell and per back-off cell."""
    fine_keys = ["feed", "sample_source", "part_one", "day_bucket"]
    coarse_keys = ["feed", "part_one"]
    counts = [F.count_if(F.col("final_status") == s).cast("double").alias(OUTCOME_NAMES[s]) for s in OUTCOMES]
    return train.groupBy(*fine_keys).agg(*counts), train.groupBy(*coarse_keys).agg(*counts)


def predict_outcomes(model: tuple[DataFrame, DataFrame], rows: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Probabilities of each final outcome and the most likely one, per row.

    A fine cell's counts are blended with its back-off cell's shares
    (weight ``smoothing`` per outcome), so unseen cells fall back to the
    coarser estimate and sparse cells lean on it.
    """
    fine, coarse = model
    names = [OUTCOME_NAMES[s] for s in OUTCOMES]
    coarse_share = coarse.select(
        "feed", "part_one", *[
            ((F.col(n) + smoothing) / (sum(F.col(m) for m in names) + smoothing * len(names))).alias(f"_prior_{n}")
            for n in names
        ]
    )
    joined = rows.join(fine, ["feed", "sample_source", "part_one", "day_bucket"], "left").join(
        coarse_share, ["feed", "part_one"], "left"
    )
    k = smoothing * len(names)
    total = sum(F.coalesce(F.col(n), F.lit(0.0)) for n in names)
    probs = {
        f"p_{n}": (F.coalesce(F.col(n), F.lit(0.0)) + k * F.coalesce(F.col(f"_prior_{n}"), F.lit(1.0 / len(names))))
        / (total + k)
        for n in names
    }
    scored = joined.withColumns(probs)
    best = F.greatest(*[F.col(f"p_{n}") for n in names])
    predicted = None
    for s in OUTCOMES:
        cond = F.col(f"p_{OUTCOME_NAMES[s]}") == best
        predicted = F.when(cond, F.lit(s)) if predicted is None else predicted.when(cond, F.lit(s))
    return scored.withColumns({"predicted_status": predicted.cast("int"), "probability": best}).withColumn(
        "support", total.cast("long")
    )


def predict_final_status(daily: DataFrame, export_rows: DataFrame, sample: DataFrame) -> DataFrame:
    """Predicted final outcome of every respondent still in progress at their last snapshot."""
    features = snapshot_features(daily, export_rows, sample)
    model = fit_outcome_model(training_rows(features))
    last = Window.partitionBy(*history.RESPONDENT)
    latest = features.withColumn("_last", F.max("name_date").over(last)).where(
        (F.col("name_date") == F.col("_last")) & (F.col("status") == settings.STATUS_PARTIAL)
    )
    scored = predict_outcomes(model, latest)
    return scored.select(
        *history.RESPONDENT,
        F.col("name_date").alias("as_of"),
        F.nullif(F.col("sample_source"), F.lit("")).alias("sample_source"),
        "part_one",
        "predicted_status",
        "probability",
        *[f"p_{OUTCOME_NAMES[s]}" for s in OUTCOMES],
        "support",
    )


def daily_completes(daily: DataFrame, export_rows: DataFrame, ledger: DataFrame, wave: str) -> DataFrame:
    """New completes per sample source and day, from each respondent's first completed snapshot.

    The sample source comes from the stored ledger of ``wave`` (by respondent
    ID); respondents it does not know form the NULL group.
    """
    tl = history.timeline(daily, export_rows).where(F.col("completed_on").isNotNull())
    sources = ledger.where(F.col("wave") == wave).select(
        F.col("respondent_id").alias("id_temp"), "sample_source"
    )
    return (
        tl.join(sources, "id_temp", "left")
        .groupBy("sample_source", F.col("completed_on").alias("day"))
        .agg(F.count(F.lit(1)).alias("completes"))
    )


def forecast_completes(completes: DataFrame, horizon_days: int = 14, window_days: int = 7) -> DataFrame:
    """Forecast each sample source's completes for the ``horizon_days`` after the history.

    The rate is the mean of the last ``window_days`` calendar days up to the
    last observed day (days without a complete count as zero). Each forecast
    row carries the running projected total from the observed total on.
    """
    last_day = completes.agg(F.max("day")).scalar()
    window_start = F.date_sub(last_day, window_days - 1)
    recent = completes.where(F.col("day") >= window_start)
    rates = completes.groupBy("sample_source").agg(
        F.sum("completes").alias("observed_total"),
        (F.coalesce(F.sum(F.when(F.col("day") >= window_start, F.col("completes"))), F.lit(0)) / F.lit(float(window_days))).alias(
            "daily_rate"
        ),
    )
    steps = F.sequence(F.lit(1), F.lit(horizon_days))
    return rates.select(
        "sample_source",
        "observed_total",
        F.coalesce(F.col("daily_rate"), F.lit(0.0)).alias("daily_rate"),
        F.explode(steps).alias("_step"),
    ).select(
        "sample_source",
        F.date_add(F.lit(last_day), F.col("_step")).alias("day"),
        F.col("daily_rate").alias("forecast_completes"),
        (F.col("observed_total") + F.col("daily_rate") * F.col("_step")).alias("projected_total"),
        F.lit(f"trailing {window_days}-day mean").alias("method"),
    )


def backtest_forecast(completes: DataFrame, holdout_days: int = 7, window_days: int = 7) -> DataFrame:
    """Mean absolute error of the forecast on the last ``holdout_days``, and of a zero forecast."""
    last_day = completes.agg(F.max("day")).scalar()
    cut = F.date_sub(last_day, holdout_days)
    train = completes.where(F.col("day") <= cut)
    forecast = forecast_completes(train, holdout_days, window_days)
    actual = completes.where(F.col("day") > cut)
    joined = forecast.join(
        actual.withColumnRenamed("sample_source", "_s").withColumnRenamed("day", "_d"),
        F.col("sample_source").eqNullSafe(F.col("_s")) & (F.col("day") == F.col("_d")),
        "left",
    )
    err = F.abs(F.col("forecast_completes") - F.coalesce(F.col("completes"), F.lit(0)))
    return joined.agg(
        F.avg(err).alias("forecast_mae"), F.avg(F.coalesce(F.col("completes"), F.lit(0))).alias("zero_mae")
    )
