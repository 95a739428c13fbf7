"""Declared columns of the four raw feeds, which stand in where a feed is absent."""

from __future__ import annotations

from pyspark.sql.types import StructType

_SCHEDULE_SIDE = (
    "{0}Team_teamId bigint, {0}Team_score int, {0}Team_teamName string, {0}Team_teamCity string, "
    "{0}Team_teamSlug string, {0}Team_teamTricode string"
)

# Counted per team and per player; teams have four more.
_STATISTICS = [
    "points", "fieldGoalsMade", "fieldGoalsAttempted", "threePointersMade", "threePointersAttempted", "freeThrowsMade",
    "freeThrowsAttempted", "reboundsOffensive", "reboundsDefensive", "reboundsTotal", "assists", "steals", "blocks",
    "turnovers", "foulsPersonal",
]
_TEAM_STATISTICS = [*_STATISTICS, "pointsInThePaint", "pointsSecondChance", "pointsFastBreak", "pointsFromTurnovers"]

_PLAYER = (
    "array<struct<personId: bigint, name: string, firstName: string, familyName: string, nameI: string, jerseyNum: string, "
    "position: string, starter: string, played: string, status: string, oncourt: string, notPlayingReason: string, "
    "notPlayingDescription: string, order: int, statistics: struct<minutes: string, "
    + ", ".join(f"{name}: int" for name in [*_STATISTICS, "plusMinusPoints"])
    + ", fieldGoalsPercentage: double, threePointersPercentage: double, freeThrowsPercentage: double>>>"
)


def _document_side(side: str) -> str:
    statistics = ", ".join(f"{side}Team_statistics_{name} int" for name in _TEAM_STATISTICS)
    return f"{side}Team_teamId bigint, {side}Team_statistics_minutes string, {statistics}, {side}Team_players {_PLAYER}"


_FEED_DDL = {
    "schedule": (
        "gameId string, season int, seasonType string, gameStatus int, gameDateTimeEst string, gameTimeUTC string, gameDate int, "
        f"arenaName string, arenaState string, arenaCity string, {_SCHEDULE_SIDE.format('home')}, {_SCHEDULE_SIDE.format('away')}, "
        "pointsLeaders array<struct<personId: bigint, firstName: string, lastName: string, teamId: bigint, teamCity: string, "
        "teamName: string, teamTricode: string, points: double>>"
    ),
    "rosters": (
        "playerId bigint, teamId bigint, firstName string, lastName string, playerSlug string, jerseyNum string, position string, "
        "height string, weight string, birthdate string, country string, lastAffiliation string, rosterStatus int, "
        "seasonExperience int, fromYear int, toYear int, draftYear int, draftRound int, draftNumber int, isTwoWay boolean, "
        "isTenDay boolean"
    ),
    "box_scores": f"gameId string, {_document_side('home')}, {_document_side('away')}",
    "play_events": (
        "gameId string, actionNumber int, clock string, timeActual string, period int, teamId bigint, personId bigint, "
        "assistPersonId bigint, jumpBallWonPersonId bigint, actionType string, subType string, description string, "
        "scoreHome string, scoreAway string, shotResult string, side string, pointsTotal int, foulPersonalTotal int, "
        "turnoverTotal int, shotDistance double, x double, y double"
    ),
}


def feed_schema(name: str) -> StructType:
    """The declared columns of a feed. Needs a running Spark session, which parses them."""
    return StructType.fromDDL(_FEED_DDL[name])
