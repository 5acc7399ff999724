"""Forecast each listed player's attendance probability so that hosts can plan seats and food."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.config import DEFAULTS, Timeframe
from rollcall.functions.dates import in_timeframe
from rollcall.functions.participation import held, is_host
from rollcall.functions.ratios import log_odds
from rollcall.schemas import LEDGER_KEY, PLAYER_KEY
from rollcall.storage import materialize

# Baseline weight in equivalent training rows; keeps small-sample predictions near the baseline.
_BASELINE_WEIGHT = 200
_RECENT_GAMES = 8
_BASE_COLUMNS = [*LEDGER_KEY, "attended", "baseline"]


def attendance_forecast(
    ledger: DataFrame, season_start: date = DEFAULTS.season_start
) -> DataFrame:
    """Predict ``p_attend`` for every row of a game held on or after ``season_start``.

    A logistic regression is trained on earlier rows and its predictions are shrunk towards
    ``baseline``, the player's smoothed historical attendance rate. The output also includes
    ``baseline`` and the actual outcome, ``attended``.
    """
    history = materialize(_build_features(ledger))
    in_season = in_timeframe(Timeframe("forecast", season_start))
    p_attend = _fit(history.filter(~in_season))
    return history.filter(in_season).select(*_BASE_COLUMNS, p_attend.alias("p_attend"))


def _build_features(ledger: DataFrame) -> DataFrame:
    """Build features for each row of a held game from its venue and the player's earlier rows.

    Features are rounded to one decimal place to bound the number of distinct combinations.
    """
    player_window = Window.partitionBy(*PLAYER_KEY).orderBy("game_date")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    attended = F.col("attended").cast("int")
    attendance = ledger.filter(held()).select(
        *LEDGER_KEY,
        F.col("attend").eqNullSafe(True).alias("attended"),
        F.col("attend").isNull().alias("silent"),
        is_host().alias("hosts"),
    )
    history = attendance.withColumns(
        {
            "listed": F.row_number().over(player_window) - 1,
            "came": F.count_if("attended").over(history_window),
            "unanswered": F.count_if("silent").over(history_window),
            "came_last": F.lag(attended, 1).over(player_window),
            "came_before_last": F.lag(attended, 2).over(player_window),
            "came_lately": F.avg(attended).over(
                player_window.rowsBetween(-_RECENT_GAMES, -1)
            ),
        }
    ).withColumn("baseline", (F.col("came") + 1) / (F.col("listed") + 2))
    features = {
        "habit": log_odds(F.col("baseline")),
        "last": F.col("came_last") - 0.5,
        "before_last": F.col("came_before_last") - 0.5,
        "trend": F.col("came_lately") - F.col("baseline"),
        "silence": F.col("unanswered") / (F.col("listed") + 2),
        "newness": 1 / (F.col("listed") + 1),
        "hosts": F.col("hosts").cast("double"),
    }
    rounded = (
        F.zeroifnull(F.rint(expr * 10) / 10).alias(name)
        for name, expr in features.items()
    )
    return history.select(*_BASE_COLUMNS, *rounded)


def _fit(training: DataFrame) -> Column:
    """Fit the model and return its probability as a column, so scoring needs no model object.

    Identical rows are aggregated into one weighted example, so the ledger is scanned once rather
    than on every iteration.
    """
    features = training.drop(*_BASE_COLUMNS).columns
    label = F.col("attended").cast("double").alias("label")
    examples = materialize(training.groupBy(*features, label).count())
    num_rows = examples.agg(F.zeroifnull(F.sum("count"))).first()[0]
    # Add one all-zero example per class to keep the fit finite on any sample.
    prior_columns = {**dict.fromkeys(features, F.lit(0.0)), "count": F.lit(1)}
    prior = (
        training.sparkSession.range(0, 2, 1, 1).toDF("label").withColumns(prior_columns)
    )
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    regression = LogisticRegression(
        weightCol="count", regParam=1 / (num_rows + 2), tol=1e-4
    )
    model = regression.fit(assembler.transform(examples.unionByName(prior)))
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    model_weight = num_rows / (num_rows + _BASELINE_WEIGHT)
    return model_weight * probability + (1 - model_weight) * F.col("baseline")
