"""Tests that compare approximate aggregates to exact results and score models on held-out data."""

from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.models.forecast import attendance_forecast
from rollcall.models.odds import winner_odds
from rollcall.models.segments import RATES, segment_players
from rollcall.plans import models, seasons
from rollcall.plans.common import TAGGED_LEDGER_SQL
from rollcall.schemas import LEDGER_KEY
from rollcall.sources.tables import read_table
from tests.support.compare import (
    collect_arrow_rows,
    assert_matches_sql,
    collect_sorted_rows,
)
from tests.support.tables import create_dataframe, run_sql

ACTIVE_PLAYERS_SQL = """
SELECT d.game_date, count(player), count(DISTINCT (league_id, player)) FILTER (attend)
FROM (SELECT DISTINCT game_date FROM game_ledger) d
LEFT JOIN (FROM game_ledger WHERE game_on AND attend) g
  ON g.game_date BETWEEN d.game_date - 90 AND d.game_date
GROUP BY ALL
"""

FORECAST_BASELINE_SQL = """
SELECT league_id, game_date, player, attend IS TRUE AS attended,
       (count(*) FILTER (attend) OVER earlier + 1) / (count(*) OVER earlier + 2) AS baseline
FROM game_ledger WHERE game_on
WINDOW earlier AS (PARTITION BY league_id, player ORDER BY game_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY game_date >= '2018-09-13'
"""

ODDS_BASELINE_SQL = """
WITH seats AS (
  FROM game_ledger WHERE game_on AND attend
  WINDOW game AS (PARTITION BY league_id, game_date, venue, winner)
  QUALIFY count(*) OVER game > 1 AND bool_or(player = winner) OVER game),
weighted AS (
  SELECT *, (count(*) FILTER (player = winner) OVER earlier + 1) / (count(*) OVER earlier + 6) AS w
  FROM seats WINDOW earlier AS (PARTITION BY league_id, player ORDER BY game_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT league_id, game_date, player, player = winner AS won,
       w / sum(w) OVER (PARTITION BY league_id, game_date, venue, winner) AS baseline
FROM weighted WHERE game_date >= '2018-09-13'
"""

RATES_SQL = """
SELECT league_id, player, count(*) FILTER (attend) / count(*) AS attend_rate,
       count(*) FILTER (attend IS NULL) / count(*) AS no_reply_rate,
       count(*) FILTER (attend AND eat) / count(*) AS eat_rate
FROM game_ledger WHERE game_on GROUP BY ALL
"""


def test_approx_active_players_are_within_five_percent(spark, tables):
    estimates = collect_sorted_rows(seasons.approx_active_players(spark, tables))
    exact_rows = collect_arrow_rows(run_sql(tables, ACTIVE_PLAYERS_SQL))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_rows]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact_rows], rel=0.05
    )


def test_approx_quantile_rank_error_is_within_one_percentage_point(spark, tables):
    sql = f"""
    SELECT timeframe, list(rate) FROM (
      SELECT timeframe, count(*) FILTER (attend) / count(*) AS rate FROM ({TAGGED_LEDGER_SQL})
      WHERE game_on GROUP BY timeframe, league_id, player) GROUP BY ALL"""
    rates_by_timeframe = {
        timeframe: np.array(rates)
        for timeframe, rates in collect_arrow_rows(run_sql(tables, sql))
    }
    estimates = collect_sorted_rows(seasons.approx_attendance_quantiles(spark, tables))
    assert [row[:2] for row in estimates] == list(
        product(rates_by_timeframe, [10, 25, 50, 75, 90, 99])
    )
    for timeframe, percentile, player_count, rate in estimates:
        rates = rates_by_timeframe[timeframe]
        assert player_count == len(rates)
        assert rate in rates
        assert 100 * np.mean(rates <= rate) >= percentile - 1
        assert 100 * np.mean(rates < rate) <= percentile + 1


def test_forecast_returns_valid_probabilities_for_full_season(spark, tables):
    forecast_df = models.attendance_forecast(spark, tables)
    assert_matches_sql(forecast_df.drop("p_attend"), tables, FORECAST_BASELINE_SQL)
    assert all(0 <= p <= 1 for (p,) in collect_sorted_rows(forecast_df, "p_attend"))


def test_forecast_beats_baseline_on_held_out_season(spark, stored):
    forecast_pdf = models.attendance_forecast(spark, stored).toPandas()
    assert len(forecast_pdf) > 1000
    brier_scores = {
        name: np.mean((forecast_pdf[name] - forecast_pdf.attended) ** 2)
        for name in ("p_attend", "baseline")
    }
    assert brier_scores["p_attend"] < brier_scores["baseline"]


def test_forecast_falls_back_to_baseline_without_training_data(spark, odd):
    forecast_df = attendance_forecast(
        read_table(spark, odd, "game_ledger"), date(1900, 1, 1)
    )
    assert all(
        p == baseline
        for p, baseline in collect_sorted_rows(forecast_df, "p_attend", "baseline")
    )


def test_odds_cover_full_season_and_sum_to_one_per_game(spark, tables):
    odds_df = models.winner_odds(spark, tables)
    assert_matches_sql(odds_df.drop("p_win"), tables, ODDS_BASELINE_SQL)
    participants_df = odds_df.join(read_table(spark, tables, "game_ledger"), LEDGER_KEY)
    grouped_by_game = participants_df.groupBy(
        "league_id", "game_date", "venue", "winner"
    )
    for *_, total_probability, min_probability in collect_sorted_rows(
        grouped_by_game.agg(F.sum("p_win"), F.min("p_win"))
    ):
        assert total_probability == pytest.approx(1, abs=1e-9)
        assert min_probability > 0


def test_odds_beat_baseline_on_held_out_season(spark, stored):
    winners_pdf = models.winner_odds(spark, stored).where("won").toPandas()
    assert len(winners_pdf) > 300
    assert -np.log(winners_pdf.p_win).mean() < -np.log(winners_pdf.baseline).mean()


@pytest.mark.parametrize(
    ("model", "chance", "rewritten"),
    [
        (attendance_forecast, "p_attend", {"attend": "NOT attend", "eat": "NULL"}),
        (winner_odds, "p_win", {"winner": "max(if(attend, player, NULL)) OVER game"}),
    ],
)
def test_predictions_do_not_leak_same_day_or_future_outcomes(
    spark, stored, model, chance, rewritten
):
    ledger_df = read_table(spark, stored, "game_ledger")
    game_window = "(PARTITION BY league_id, game_date, venue, winner)"
    modified_df = ledger_df.withColumns(
        {
            name: F.expr(
                f"if(game_date >= '2019-01-10', {sql.replace(' game', game_window)}, {name})"
            )
            for name, sql in rewritten.items()
        }
    )

    def predict_for_cutoff_date(df):
        predictions_df = model(df).where("game_date = '2019-01-10'")
        return {
            row[:3]: row[3]
            for row in collect_sorted_rows(predictions_df, *LEDGER_KEY, chance)
        }

    before = predict_for_cutoff_date(ledger_df)
    after = predict_for_cutoff_date(modified_df)
    assert before
    assert {key: after[key] for key in before} == pytest.approx(before, abs=1e-6)


def test_segmentation_converges_to_compact_clusters(spark, tables):
    segments_df = models.player_segments(spark, tables)
    assert_matches_sql(segments_df.drop("segment"), tables, RATES_SQL)
    players_pdf = segments_df.toPandas()
    features = players_pdf[RATES]

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    above_mean = features > features.mean()
    assert set(players_pdf.segment) <= {0, 1, 2, 3}
    assert (players_pdf.groupby(RATES).segment.nunique() == 1).all()
    assert compute_inertia(players_pdf.segment) <= compute_inertia(
        [above_mean.attend_rate, above_mean.eat_rate]
    )
    centroids = features.groupby(players_pdf.segment).mean()
    nearest_segments = [
        ((centroids - point) ** 2).sum(axis=1).idxmin() for point in features.to_numpy()
    ]
    assert np.sum(nearest_segments == players_pdf.segment) >= 0.99 * len(players_pdf)


def test_identical_players_share_a_segment(spark):
    rows = [(1, date(2018, 9, 13), None, True, player, True, True) for player in "ABC"]
    assert (
        collect_sorted_rows(
            segment_players(create_dataframe(spark, "game_ledger", rows)), "segment"
        )
        == [(0,)] * 3
    )


def test_finds_four_segments_when_attend_and_eat_rates_are_equal(spark):
    rows = [
        (
            1,
            date(2018, 9, day),
            None,
            True,
            f"Came {games_attended} times",
            day <= games_attended,
            True,
        )
        for games_attended in range(13)
        for day in range(1, 13)
    ]
    segments_df = segment_players(create_dataframe(spark, "game_ledger", rows))
    assert set(collect_sorted_rows(segments_df, "segment")) == {(0,), (1,), (2,), (3,)}
