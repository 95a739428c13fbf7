"""Top-n reports checked against a brute-force pandas computation over the same silver tables."""

from __future__ import annotations

import pandas as pd
import pytest

from hoopflow.plans import reports
from hoopflow.plans.layers import Layers
from tests.oracle import data_dir


def _recap_expected(pbp: pd.DataFrame, scoring_only: bool) -> pd.DataFrame:
    e = pbp.copy()
    e["description"] = e["home_description"].combine_first(e["visitor_description"]).combine_first(e["neutral_description"])
    e["_period_missing"] = e["period"].isna()
    e["_period"] = e["period"].fillna(0)
    e = e.sort_values(["game_id", "_period_missing", "_period", "pc_time", "event_num"], ascending=[True, True, True, False, True])
    head = e.groupby("game_id", sort=False).head(100)
    if scoring_only:
        low = head["description"].fillna("").str.lower()
        scoring = low.str.contains("makes", regex=False) | low.str.contains("miss", regex=False)
        head = head[head["home_score"].notna() & head["away_score"].notna() & scoring]
    return head.groupby("game_id", sort=False).head(20)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("scoring_only", [False, True])
def test_game_recap_matches_brute_force(spark, sf, scoring_only):
    layers = Layers(spark, data_dir(sf))
    pbp = layers.pbp.select(
        "game_id", "event_num", "period", "pc_time", "home_description", "visitor_description", "neutral_description",
        "home_score", "away_score",
    ).toPandas()
    expected = _recap_expected(pbp, scoring_only)
    got = reports.game_recap(layers.pbp, scoring_only=scoring_only).toPandas()
    key = ["game_id", "event_num"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, expected[key].values.tolist()))


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_player_recent_form_matches_brute_force(spark, sf):
    layers = Layers(spark, data_dir(sf))
    lines = layers.gold_player_boxscore.where("played_flag").select(
        "player_id", "team_id", "game_id", "game_datetime_est", "pts", "reb", "ast"
    ).toPandas()
    games = set(layers.games.select("game_id").toPandas()["game_id"])
    lines = lines[lines["game_id"].isin(games)].copy()
    lines["_missing"] = lines["game_datetime_est"].isna()
    lines = lines.sort_values(
        ["player_id", "team_id", "_missing", "game_datetime_est", "game_id"], ascending=[True, True, True, False, False]
    )
    last10 = lines.groupby(["player_id", "team_id"], sort=False).head(10)
    expected = last10.groupby(["player_id", "team_id"]).agg(
        games=("game_id", "size"), pts_mean=("pts", "mean"), reb_mean=("reb", "mean"), ast_mean=("ast", "mean")
    )
    log = reports.player_game_log(layers.gold_player_boxscore, layers.games, layers.teams)
    got = reports.player_recent_form(log).toPandas().set_index(["player_id", "team_id"]).sort_index()
    expected = expected.sort_index()
    assert list(got.index) == list(expected.index)
    assert (got["games"].values == expected["games"].values).all()
    for c in ("pts_mean", "reb_mean", "ast_mean"):
        pd.testing.assert_series_equal(got[c].astype(float), expected[c].astype(float), check_names=False, rtol=1e-9)


def _one_decimal(x):
    from decimal import ROUND_HALF_UP, Decimal

    return None if x is None or pd.isna(x) else Decimal(repr(float(x))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_stat_leaders_match_brute_force(spark, sf):
    layers = Layers(spark, data_dir(sf))
    report = reports.box_score_report(layers.playerboxscore, layers.players, layers.teams)
    lines = report.select(
        "game_id", "team_id", "player_id", "minutes", "pts", "reb", "ast", "stl", "blk", "tov", "fg_pct", "fg3_pct", "ft_pct"
    ).toPandas()
    for c in ("minutes", "fg_pct", "fg3_pct", "ft_pct"):
        lines[c] = lines[c].map(_one_decimal)
    got = reports.stat_leaders(report).toPandas().set_index(["game_id", "team_id", "player_id"]).sort_index()
    groups = lines.groupby(["game_id", "team_id"])
    expected = lines.set_index(["game_id", "team_id", "player_id"])[[]].copy()
    for c in ("minutes", "pts", "reb", "ast", "stl", "blk", "fg_pct", "fg3_pct", "ft_pct"):
        best = groups[c].transform(lambda s: s.dropna().max() if s.notna().any() else None)
        expected[f"lead_{c}"] = ((lines[c] == best) & lines[c].notna()).values
    low = groups["tov"].transform(lambda s: s.dropna().min() if s.notna().any() else None)
    expected["lead_tov"] = ((lines["tov"] == low) & lines["tov"].notna()).values
    expected = expected.sort_index()
    assert list(got.index) == list(expected.index)
    for c in expected.columns:
        assert got[c].astype(bool).tolist() == expected[c].astype(bool).tolist(), c
