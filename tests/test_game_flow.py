"""Leads, shots, lineups, ratings and win probabilities against hand-worked and brute-force results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hoopflow.plans import team_ratings, win_probability
from hoopflow.plans.layers import Layers
from tests.oracle import data_dir

SCORES = "game_id bigint, event_num int, home_score smallint, away_score smallint"
GAMES = (
    "game_id bigint, season smallint, home_team_id bigint, away_team_id bigint, home_points smallint, away_points smallint, "
    "game_type_id tinyint, status_code tinyint"
)


def test_ratings_agree_with_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    # A ring of teams, a chain of three, and a pair that met once.
    met = [(i, (i + 1) % 12) for i in range(12)] + [(20, 21), (21, 22), (30, 31)]
    rows = [(n, 2024, *(pair if n % 2 else pair[::-1]), int(a), int(b), 1, 3) for n, (pair, a, b) in enumerate(
        zip(met * 3, rng.integers(80, 130, 45), rng.integers(80, 130, 45)))]
    ignored = [(90, 2024, 1, 1, 9, 0, 1, 3), (91, 2024, 1, 2, 9, None, 1, 3), (92, 2024, 1, 2, 9, 0, 3, 3), (93, 2024, 1, 2, 9, 0, 1, 2)]
    example = [(99, 2023, 1, 2, 100, 90, 1, 3)]
    found = {(r.season, r.team_id): r for r in team_ratings.team_ratings(spark.createDataFrame(rows + ignored + example, GAMES)).collect()}
    assert [round(found[2023, team].rating, 6) for team in (1, 2)] == [5, -5]
    ids = sorted({team for pair in met for team in pair})
    system, margins = np.zeros((len(ids), len(ids))), np.zeros(len(ids))
    for _, _, home, away, home_points, away_points, _, _ in rows:
        h, a = ids.index(home), ids.index(away)
        system[[h, a], [h, a]] += 1
        system[[h, a], [a, h]] -= 1
        margins[[h, a]] += np.array([1, -1]) * (home_points - away_points)
    # The least-squares solution of smallest norm has the mean 0 in each linked group.
    expected = np.linalg.lstsq(system, margins, rcond=None)[0]
    assert [found[2024, team].rating for team in ids] == pytest.approx(expected, abs=1e-6)
    for row in found.values():
        assert row.rating == pytest.approx(row.avg_margin + row.schedule_strength, abs=1e-6)


def test_win_probability_on_held_out_games(spark):
    layers = Layers(spark, data_dir("sf0.1"))
    events, games = layers.pbp.cache(), layers.games.cache()
    found = win_probability.win_probability(events, games).cache()
    measured = win_probability.held_out_error(found).first()
    assert measured.games >= 100 and measured.error <= 0.8 * measured.constant_error
    assert found.where("home_win_probability is null or home_win_probability not between 0 and 1").isEmpty()
    # What comes later in a game leaves its earlier probabilities alone.
    game = found.where("held_out").first().game_id
    cut = events.where(f"game_id <> {game} or event_num <= 100")
    later = win_probability.game_states(cut, games).where(f"game_id = {game}").select("event_num", "margin", "minutes_left")
    whole = win_probability.game_states(events, games).where(f"game_id = {game} and event_num <= 100")
    assert sorted(later.collect()) == sorted(whole.select("event_num", "margin", "minutes_left").collect())
