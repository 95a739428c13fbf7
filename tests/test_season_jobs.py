"""Efficiency, schedule conflicts and recovered box scores against hand-worked and brute-force results."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from hoopflow import jobs
from hoopflow.plans import quality, recovery, reports
from tests.oracle import data_dir

GAMES = "game_id bigint, home_team_id bigint, away_team_id bigint, venue_id int, status_code tinyint, game_datetime_est timestamp_ntz"


@pytest.mark.parametrize("hours", [3.0, 1.5, 0.0])
def test_conflicts_agree_with_all_pairs(spark, hours):
    rng = random.Random(5)
    start = datetime(2024, 12, 31, 20)
    rows = [
        (i, rng.choice([1, 2, 3, None]), rng.choice([1, 4, 5]), rng.choice([7, 8, None]), rng.choice([1, 3, 3, 4, 5, None]),
         rng.choice([None, *[start + timedelta(minutes=30 * rng.randrange(60))] * 9]))
        for i in range(60)
    ]
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[5] and b[5] and not {a[4], b[4]} & {4, 5}:
                apart = abs((a[5] - b[5]).total_seconds()) / 3600
                if apart < hours:
                    expected |= {("team", t, a[0], b[0]): apart for t in {a[1], a[2]} & {b[1], b[2]} - {None}}
                    if a[3] and a[3] == b[3]:
                        expected["venue", a[3], a[0], b[0]] = apart
    found = [tuple(r) for r in quality.schedule_conflicts(spark.createDataFrame(rows, GAMES), hours).collect()]
    assert {r[:4]: r[4] for r in found} == expected and len(found) == len(expected)
    assert bool(expected) == (hours > 0)


def test_efficiency_uses_totals_of_complete_games(spark):
    names = reports.EFFICIENCY_FIGURES
    lines = [
        (1, 5, 6, 240, 100, 40, 80, 10, 10, 25, 11, 30, 10),
        (1, 6, 5, 240, 90, 35, 90, 5, 15, 0, 10, 29, 20),
        (2, 5, 6, 265, 110, 40, 100, 10, 20, 0, 9, 30, 9),
        (2, 6, 5, 265, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        # The opponent's missing figure leaves the whole game out.
        (3, 5, 6, 240, 70, 40, 80, 10, 10, 25, 11, 30, 10),
        (3, 6, 5, 240, 90, 35, 90, 5, 15, 0, None, 29, 20),
        (4, 5, None, 240, 70, 40, 80, 10, 10, 25, 11, 30, 10),
    ]
    schema = "game_id bigint, team_id bigint, opp_team_id bigint, " + ", ".join(f"{n} int" for n in names)
    games = spark.createDataFrame(lines, schema).selectExpr("*", "2024S as season", "1Y as game_type_id")
    found = {r.team_id: r for r in reports.team_efficiency(games).collect()}
    own, theirs = 80 + 11 - 11 + 10 + 100 - 9 + 9, 90 - 10 + 20
    five = found[5]
    assert five.games == 2 and set(found) == {5, 6}
    assert five.pace == pytest.approx(48 * (own + theirs) / 2 / (505 / 5))
    assert (five.off_rating, five.def_rating) == pytest.approx((100 * 210 / own, 100 * 90 / theirs))
    assert five.net_rating == pytest.approx(five.off_rating - five.def_rating)
    assert (five.efg_pct, five.tov_pct) == pytest.approx((90 / 180, 19 / own))
    assert (five.oreb_pct, five.ft_rate) == pytest.approx((20 / 49, 30 / 180))
    assert found[6].oreb_pct == pytest.approx(10 / 70)


def test_lines_are_recovered_for_sides_without_any(spark):
    games = spark.createDataFrame([(1, 5, 6, 9, 3, None), (2, 5, 6, 9, 1, None), (3, 5, None, 9, 3, None)], GAMES)
    lines = spark.createDataFrame([(1, 6, 60)], "game_id bigint, team_id bigint, player_id bigint")
    names = ["2pt", "3pt", "freethrow", "rebound", "steal", "foul"]
    types = spark.createDataFrame(list(enumerate(names, 1)), "event_msg_type_id tinyint, event_msg_type string")
    actions = spark.createDataFrame([(0, "offensive"), (1, "defensive")], "event_action_type_id tinyint, event_action_type string")
    told = [
        (1, 5, 50, 51, "2pt", None, "Made"), (1, 5, 50, None, "3pt", None, "Made"), (1, 5, 50, 52, "3pt", None, "Missed"),
        (1, 5, 50, 51, "freethrow", None, "Made"), (1, 5, 51, None, "freethrow", None, "Missed"), (1, 5, 51, None, "rebound", 0, None),
        (1, 5, 51, None, "rebound", 1, None), (1, 5, 51, None, "rebound", None, None), (1, 5, 50, None, "foul", None, None),
        (1, 5, None, None, "steal", None, None), (1, 6, 60, None, "2pt", None, "Made"), (2, 5, 50, None, "2pt", None, "Made"),
    ]
    events = spark.createDataFrame(
        [(g, t, a, b, names.index(k) + 1, s, r) for g, t, a, b, k, s, r in told],
        "game_id bigint, team_id bigint, player1_id bigint, player2_id bigint, event_msg_type tinyint, "
        "event_action_type tinyint, shot_result string",
    )
    rows = recovery.recover_box_scores(games, lines, events, types, actions).collect()
    found = {r.player_id: {k: v for k, v in r.asDict().items() if v and not k.endswith("_id")} for r in rows}
    assert {(r.game_id, r.team_id) for r in rows} == {(1, 5)} and len(rows) == 3
    assert found == {
        50: {"pts": 6, "fgm": 2, "fga": 3, "fg3m": 1, "fg3a": 2, "ftm": 1, "fta": 1, "pf": 1},
        51: {"fta": 1, "oreb": 1, "dreb": 1, "reb": 3, "ast": 1},
        52: {},
    }


@pytest.mark.parametrize("job", [jobs.team_efficiency, jobs.schedule_conflicts, jobs.recover_box_scores])
def test_jobs_run_on_odd_feeds(spark, job):
    rows = job(spark, data_dir("odd"))
    keys = [c for c in rows.columns if c.endswith("_id") or c in ("kind", "season")]
    assert rows.count() == rows.select(*keys).distinct().count()
