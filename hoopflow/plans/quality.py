"""Data-quality checks and profiles that return their findings as DataFrames.

Checks never collect rows to the driver: every finding is a row of a lazy
DataFrame, and a thin `raise_on_findings` turns a non-empty report into
one error that names the written report.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopflow.operators import profiling
from hoopflow.operators.keys import duplicate_keys, orphan_keys
from hoopflow.session import output_dir


class ValidationError(RuntimeError):
    """A validation report had findings: all are in the table at `report_path`, the first ones in `findings`."""

    def __init__(self, message: str, findings: list, report_path: str):
        super().__init__(message)
        self.findings = findings
        self.report_path = report_path


def raise_on_findings(report: DataFrame, what: str, shown: int = 1000) -> None:
    """Fail once if `report` has any row.

    The whole report is written to shared storage first. The error names that table and the
    number of findings, and lists up to `shown` of them.
    """
    path = output_dir(report.sparkSession, "findings", uuid.uuid4().hex)
    report.write.parquet(path)
    findings = report.sparkSession.read.schema(report.schema).parquet(path)
    total = findings.count()
    if total:
        rows = findings.limit(shown).collect()
        lines = "\n".join(", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in rows)
        raise ValidationError(f"{what} failed with {total} findings, all written to {path}:\n{lines}", rows, path)


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values seen more than once, with their count; nulls compare equal."""
    return duplicate_keys(df, keys).select(*keys, F.col("occurrences").cast("bigint"))


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-null child values absent from the parent, with their child row count.

    Nothing is reported when either table is empty.
    """
    return orphan_keys(child, child_col, parent, parent_col, skip_if_empty=True).select(
        child_col, F.col("occurrences").cast("bigint")
    )


# Primary keys of the silver tables.
SILVER_PRIMARY_KEYS = [
    ("venues", ["venue_id"]),
    ("teams", ["team_id"]),
    ("draftpicks", ["draftpick_id"]),
    ("players", ["player_id"]),
    ("games", ["game_id"]),
    ("gameteamtotals", ["game_id", "team_id"]),
    ("playerboxscore", ["game_id", "player_id"]),
    ("pbp", ["game_id", "event_num"]),
]

# Foreign keys checked when the silver layer is built: (child, column, parent, parent column).
SILVER_FOREIGN_KEYS = [
    ("games", "venue_id", "venues", "venue_id"),
    ("games", "home_team_id", "teams", "team_id"),
    ("games", "away_team_id", "teams", "team_id"),
    ("gameteamtotals", "game_id", "games", "game_id"),
    ("playerboxscore", "game_id", "games", "game_id"),
    ("pbp", "game_id", "games", "game_id"),
    ("players", "team_id", "teams", "team_id"),
]

# Every declared reference between published tables: (child, column, parent, parent column).
DECLARED_FOREIGN_KEYS = [
    ("games", "venue_id", "venues", "venue_id"),
    ("games", "home_team_id", "teams", "team_id"),
    ("games", "away_team_id", "teams", "team_id"),
    ("games", "game_type_id", "gametypes", "game_type_id"),
    ("games", "status_code", "status_codes", "status_code"),
    ("players", "team_id", "teams", "team_id"),
    ("players", "position_id", "positions", "position_id"),
    ("players", "country_id", "countries", "country_id"),
    ("players", "affiliation_id", "affiliationtypes", "affiliation_id"),
    ("players", "draftpick_id", "draftpicks", "draftpick_id"),
    ("gameteamtotals", "game_id", "games", "game_id"),
    ("gameteamtotals", "team_id", "teams", "team_id"),
    ("playerboxscore", "game_id", "games", "game_id"),
    ("playerboxscore", "player_id", "players", "player_id"),
    ("playerboxscore", "team_id", "teams", "team_id"),
    ("playerboxscore", "position_id", "positions", "position_id"),
    ("playerboxscore", "dnp_reason_code", "dnp_reasons", "dnp_reason_code"),
    ("pbp", "game_id", "games", "game_id"),
    ("pbp", "team_id", "teams", "team_id"),
    ("pbp", "player1_id", "players", "player_id"),
    ("pbp", "player2_id", "players", "player_id"),
    ("pbp", "player3_id", "players", "player_id"),
    ("pbp", "event_msg_type", "event_types", "event_msg_type_id"),
    ("pbp", "event_action_type", "event_actions", "event_action_type_id"),
    ("gold_games", "game_id", "games", "game_id"),
    ("gold_games", "team_id", "teams", "team_id"),
    ("gold_game_summary", "game_id", "games", "game_id"),
    ("gold_player_info", "player_id", "players", "player_id"),
    ("gold_player_boxscore", "game_id", "games", "game_id"),
    ("gold_player_boxscore", "player_id", "players", "player_id"),
    ("gold_player_averages", "player_id", "players", "player_id"),
]


def _as_text(cols: Sequence[str]):
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def validate_silver(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All primary and foreign key violations of the silver tables, in one report."""
    parts = []
    for table, keys in SILVER_PRIMARY_KEYS:
        dups = duplicate_keys(tables[table], keys)
        parts.append(
            dups.select(
                F.lit("primary_key").alias("check"),
                F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("columns"),
                _as_text(keys).alias("value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    for child, col, parent, pcol in SILVER_FOREIGN_KEYS:
        orphans = orphan_keys(tables[child], col, tables[parent], pcol, skip_if_empty=True)
        parts.append(
            orphans.select(
                F.lit(f"foreign_key:{parent}").alias("check"),
                F.lit(child).alias("table_name"),
                F.lit(col).alias("columns"),
                F.col(col).cast("string").alias("value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_gold(gold_games: DataFrame, gold_player_boxscore: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Cross-layer checks: team-game rows against games and teams, player lines against games."""
    checks = [
        ("games_game", gold_games, "game_id", games, "game_id"),
        ("games_team", gold_games, "team_id", teams, "team_id"),
        ("boxscore_game", gold_player_boxscore, "game_id", games, "game_id"),
    ]
    parts = [
        orphan_keys(child, col, parent, pcol, skip_if_empty=False).select(
            F.lit(name).alias("check"), F.col(col).cast("string").alias("value"), F.col("occurrences").cast("bigint")
        )
        for name, child, col, parent, pcol in checks
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def audit_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of every declared foreign key among the given published tables."""
    parts = []
    for child, col, parent, pcol in DECLARED_FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        orphans = orphan_keys(tables[child], col, tables[parent], pcol, skip_if_empty=False)
        parts.append(
            orphans.select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.col(col).cast("string").alias("value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_summary(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Per column: type and null percentage, with table-level counts repeated on every row.

    `duplicate_rows` is rows minus distinct rows over all columns.
    """
    cols = df.columns
    missing = ",".join(c for c in required if c not in cols)
    counts = profiling.column_counts(df, "t")
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    j = counts.withColumn("_distinct", distinct_rows)
    return j.select(
        "column_name",
        "data_type",
        "null_pct",
        F.col("rows").cast("bigint"),
        F.lit(len(cols)).cast("int").alias("columns"),
        F.lit(missing).alias("missing_required"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
    )


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a null in any column, all columns kept, and their share of all rows."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(f"`{c}`").isNull()
    flagged = df.withColumn("_has_null", any_null)
    share = flagged.agg((F.count_if("_has_null") / F.count(F.lit(1))).alias("null_row_share"))
    return flagged.where("_has_null").drop("_has_null").withColumn("null_row_share", share.scalar())


def profile_tables(tables: Mapping[str, DataFrame], approximate: bool = False) -> DataFrame:
    """Column profiles of several tables in one report."""
    parts = [profiling.profile(df, name, approximate=approximate) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_frequencies(tables: Mapping[str, DataFrame], max_distinct: int = 20, top: int = 10) -> DataFrame:
    parts = [profiling.value_frequencies(df, name, max_distinct, top) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_summary(columns: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Moments and quartiles of numeric columns: {table: (DataFrame, columns)}."""
    parts = [profiling.numeric_summary(df, name, cols) for name, (df, cols) in columns.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "ValidationError",
    "raise_on_findings",
    "check_primary_key",
    "check_foreign_key",
    "validate_silver",
    "validate_gold",
    "audit_references",
    "quality_summary",
    "rows_with_nulls",
    "profile_tables",
    "value_frequencies",
    "numeric_summary",
]


# Cross-checks stated over the raw feeds (DuckDB SQL).
CHECK_PRIMARY_KEY_SQL = """
SELECT gameId, actionNumber, count(*) AS occurrences FROM play_events GROUP BY gameId, actionNumber HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT gameId, count(*) AS occurrences FROM play_events
WHERE gameId IS NOT NULL AND gameId NOT IN (SELECT gameId FROM schedule WHERE gameId IS NOT NULL)
  AND (SELECT count(*) FROM schedule) > 0
GROUP BY gameId
"""


# Roster rows with a null in any column and the share of such rows, for `rows_with_nulls` over rosters.
ROWS_WITH_NULLS_SQL = """
WITH flagged AS (
  SELECT *,
    (playerId IS NULL OR teamId IS NULL OR firstName IS NULL OR lastName IS NULL OR playerSlug IS NULL
     OR jerseyNum IS NULL OR position IS NULL OR height IS NULL OR weight IS NULL OR birthdate IS NULL
     OR country IS NULL OR lastAffiliation IS NULL OR rosterStatus IS NULL OR seasonExperience IS NULL
     OR fromYear IS NULL OR toYear IS NULL OR draftYear IS NULL OR draftRound IS NULL OR draftNumber IS NULL
     OR isTwoWay IS NULL OR isTenDay IS NULL OR TEAM_ID IS NULL OR TEAM_NAME IS NULL OR TEAM_CITY IS NULL
     OR TEAM_SLUG IS NULL OR TEAM_TRICODE IS NULL OR TEAM_ABBREVIATION IS NULL OR IS_DEFUNCT IS NULL) AS has_null
  FROM rosters
)
SELECT playerId, teamId, lastName,
       (SELECT avg(CASE WHEN has_null THEN 1.0 ELSE 0.0 END) FROM flagged) AS null_row_share
FROM flagged WHERE has_null
"""


POSTPONED_OR_CANCELLED = (4, 5)


def _micros(time: Column) -> Column:
    """Microseconds from 1970 to a time without zone, whatever the session's zone."""
    whole = F.unix_date(F.to_date(time)).cast("bigint") * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def schedule_conflicts(games: DataFrame, min_hours: float = 3.0) -> DataFrame:
    """Pairs of games that book a team or a venue less than `min_hours` apart, one row per pair and subject.

    Postponed and cancelled games and those without a tip-off time are left out. Bookings are matched within
    stretches of `min_hours` and the two next to them, so a subject with many games is spread over many keys.
    """
    played = games.where(~F.coalesce(F.col("status_code").isin(*POSTPONED_OR_CANCELLED), F.lit(False)))
    teams = F.transform(
        F.array_distinct(F.array("home_team_id", "away_team_id")), lambda t: F.struct(F.lit("team").alias("kind"), t.alias("subject_id"))
    )
    venue = F.array(F.struct(F.lit("venue").alias("kind"), F.col("venue_id").cast("bigint").alias("subject_id")))
    stretch = int(min_hours * 3_600_000_000)
    if stretch <= 0:
        played, stretch = played.limit(0), 1
    booked = (
        played.select("game_id", _micros(F.col("game_datetime_est")).alias("at"), F.inline(F.concat(teams, venue)))
        .where("at is not null and subject_id is not null")
        .withColumn("stretch", F.floor(F.col("at") / F.lit(stretch)).cast("bigint"))
    )
    first = booked.withColumnsRenamed({"game_id": "first_game_id", "at": "first_at"})
    near = F.explode(F.array(*[F.col("stretch") + step for step in (-1, 0, 1)]))
    second = booked.withColumnsRenamed({"game_id": "second_game_id", "at": "second_at"}).withColumn("stretch", near)
    apart = F.abs(F.col("first_at") - F.col("second_at"))
    pairs = first.join(second, ["kind", "subject_id", "stretch"]).where(
        (F.col("first_game_id") < F.col("second_game_id")) & (apart < stretch)
    )
    return pairs.select("kind", "subject_id", "first_game_id", "second_game_id", (apart / 3_600_000_000).alias("hours_apart"))
