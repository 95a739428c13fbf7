"""Season projection, player impact and similar seasons against exhaustive and dense solutions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from hoopflow import jobs
from hoopflow.plans import similar_players as similar
from hoopflow.plans.player_impact import player_impact
from hoopflow.plans.projection import project_season
from tests.oracle import data_dir

GAMES = (
    "game_id bigint, season smallint, game_type_id tinyint, status_code tinyint, home_team_id bigint, "
    "away_team_id bigint, home_points smallint, away_points smallint"
)


def test_projection_agrees_with_all_outcomes(spark):
    results = [(1, 2, 90, 80), (2, 1, 70, 75), (3, 1, 99, 98), (2, 3, 88, 81), (3, 4, 60, 61)]
    to_play = [(1, 3), (3, 1), (2, 3), (4, 1), (2, 4), (2, 1)]
    rows = [(2024, 1, 3, *r) for r in results]
    rows += [(2024, 1, 1 + i % 2, *pair, 5 * i, None) for i, pair in enumerate(to_play)]
    # None of these count: a draw, a missing score, a cancelled game, another type, one team twice, a season that is over.
    rows += [(2024, 1, 3, 1, 2, 80, 80), (2024, 1, 3, 1, 2, 80, None), (2024, 1, 5, 1, 2, None, None), (2024, 3, 1, 1, 2, None, None)]
    rows += [(2024, 1, 1, 2, 2, None, None), (2023, 1, 3, 1, 2, 80, 70)]
    games = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], GAMES)

    wins = {t: sum((h if hp > ap else a) == t for h, a, hp, ap in results) for t in (1, 2, 3, 4)}
    played = {t: sum(t in r[:2] for r in results) for t in wins}
    strength = {t: (wins[t] + 1) / (played[t] + 2) for t in wins}
    expected, first = dict.fromkeys(wins, 0.0), dict.fromkeys(wins, 0.0)
    for winners in itertools.product(*to_play):
        chance, final = 1.0, dict(wins)
        for (home, away), winner in zip(to_play, winners):
            a, b = strength[winner], strength[home + away - winner]
            chance *= a * (1 - b) / (a * (1 - b) + b * (1 - a))
            final[winner] += 1
        best = [t for t in final if final[t] == max(final.values())]
        for t in final:
            expected[t] += chance * final[t]
            first[t] += chance / len(best) * (t in best)

    projected = project_season(games)
    found = {r.team_id: r for r in projected.collect()}
    assert {t: (r.season, r.wins, r.losses, r.remaining) for t, r in found.items()} == {
        t: (2024, wins[t], played[t] - wins[t], sum(t in g for g in to_play)) for t in wins
    }
    assert {t: r.expected_wins for t, r in found.items()} == pytest.approx(expected)
    assert {t: r.first_chance for t, r in found.items()} == pytest.approx(first, abs=0.02)
    assert sum(r.first_chance for r in found.values()) == pytest.approx(1)
    assert {r.team_id: r for r in projected.repartition(3).collect()} == found
    assert project_season(games.where("false")).count() == 0


def test_impact_agrees_with_dense_solution(spark):
    rng = random.Random(3)
    games, lines = [], []
    for i in range(60):
        home, away = rng.sample([1, 2, 3, 4], 2)
        games.append((i, 2023 + i % 2, 1, 3, home, away, rng.randrange(80, 120), rng.randrange(80, 120)))
        for team in (home, away):
            # Player 99 appears for every team.
            for player in [*rng.sample(range(10 * team, 10 * team + 9), 6), *([99] if team == home else [])]:
                lines.append((i, team, player, round(rng.uniform(0.5, 40), 2)))
    good = list(lines)
    # None of these count: no playing time, a team that is not in the game, a game where only one side has lines.
    lines += [(0, games[0][4], 77, 0.0), (0, games[0][4], 77, None), (0, 9, 77, 20.0), (60, 1, 77, 20.0)]
    games.append((60, 2023, 1, 3, 1, 2, 100, 90))
    played = spark.createDataFrame(lines, "game_id bigint, team_id bigint, player_id bigint, minutes double")
    schedule = spark.createDataFrame(games, GAMES)
    found = {(r.season, r.player_id): r for r in player_impact(played, schedule, penalty=20).collect()}

    solved = {}
    for season in (2023, 2024):
        own = [g for g in games[:60] if g[1] == season]
        players = sorted({p for g, _, p, _ in good if games[g][1] == season})
        inputs = np.zeros((len(own), len(players) + 1))
        inputs[:, -1] = 1
        for i, game in enumerate(own):
            for _, team, player, minutes in (line for line in good if line[0] == game[0]):
                inputs[i, players.index(player)] += minutes / 48 * (1 if team == game[4] else -1)
        pull = 20 * np.eye(len(players) + 1)
        pull[-1, -1] = 0
        margins = np.array([g[6] - g[7] for g in own])
        solved |= {(season, p): x for p, x in zip(players, np.linalg.solve(inputs.T @ inputs + pull, inputs.T @ margins))}
    assert {k: r.impact for k, r in found.items()} == pytest.approx(solved, abs=0.001)
    mine = [line for line in good if line[2] == 99 and games[line[0]][1] == 2023]
    assert found[2023, 99].games == len(mine) and found[2023, 99].minutes == pytest.approx(sum(line[3] for line in mine))
    assert player_impact(played.where("false"), schedule).count() == 0


@pytest.mark.parametrize("tile", [1024, 7])
def test_similar_seasons_agree_with_all_pairs(spark, tile, monkeypatch):
    monkeypatch.setattr(similar, "TILE", tile)
    rng = random.Random(8)
    rows = [(i // 3, 2020 + i % 3, *[round(rng.gauss(0, 1) + 3 * (i % 4), 1) for _ in similar.FIGURES]) for i in range(150)]
    # Repeated figures give equal distances; one figure is missing, another has no spread.
    rows += [(100 + i, 2020, *rows[5][2:]) for i in range(12)]
    rows = [(*r[:4], None if i % 9 == 0 else r[4], *r[5:-1], 0.5) for i, r in enumerate(rows)]
    schema = "player_id bigint, season smallint, " + ", ".join(f"{c} double" for c in similar.FIGURES)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in similar.similar_players(spark.createDataFrame(rows, schema)).collect()}

    figures = np.array([r[2:-1] for r in rows], dtype=float)
    points = np.nan_to_num((figures - np.nanmean(figures, axis=0)) / np.nanstd(figures, axis=0, ddof=1))
    assert len(found) == 5 * len(rows)
    for i, row in enumerate(rows):
        apart = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        best = sorted((round(apart[j], 9), *r[:2]) for j, r in enumerate(rows) if r[0] != row[0])[:5]
        assert [(round(d, 9), p, s) for p, s, d in (found[(*row[:2], k)] for k in range(1, 6))] == best


def test_few_or_no_similar_seasons(spark):
    schema = "player_id bigint, season smallint, " + ", ".join(f"{c} double" for c in similar.FIGURES)
    few = spark.createDataFrame([(p, s, *[1.0 * p] * 10) for p, s in [(1, 2020), (1, 2021), (2, 2020)]], schema)
    found = similar.similar_players(few).select("player_id", "season", "rank", "similar_player_id", "similar_season")
    assert {tuple(r) for r in found.collect()} == {(1, 2020, 1, 2, 2020), (1, 2021, 1, 2, 2020), (2, 2020, 1, 1, 2020), (2, 2020, 2, 1, 2021)}
    assert similar.similar_players(few.where("false")).count() == 0


@pytest.mark.parametrize("job", [jobs.project_season, jobs.player_impact, jobs.similar_players])
def test_jobs_run_on_odd_feeds(spark, job):
    rows = job(spark, data_dir("odd"))
    keys = [c for c in ("season", "player_id", "team_id", "rank") if c in rows.columns]
    assert 0 < rows.count() == rows.select(*keys).distinct().count()
