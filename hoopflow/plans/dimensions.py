"""Dimension and code tables of the silver layer.

Every dictionary is numbered by an unpartitioned window, but only over the
distinct labels of a column, whose number is bounded by the vocabulary and
does not grow with the fact rows. The distinct step itself is a map-side
combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hoopflow.functions import action_label, country_name, hash_key, strip_ws
from hoopflow.operators.dictionary import number_labels, seed_labels
from hoopflow.operators.ordering import FILE_ORDER
from hoopflow.sources.feeds import col_or, has

# Standard position codes, in the order they are numbered.
STANDARD_POSITIONS = ["C", "PF", "SF", "SG", "PG", "F", "G", "C-F", "F-C", "F-G", "G-F"]

# Affiliation entries present in every affiliation table.
STANDARD_AFFILIATIONS = ["None", "High School", "International"]

# Event types present in every event type table.
SEED_EVENT_TYPES = [
    "2pt", "3pt", "freethrow", "rebound", "steal", "block", "turnover", "jumpball",
    "foul", "violation", "instantreplay", "game", "period", "timeout", "substitution", "memo",
]

# Event subtypes present in every subtype table (the empty string is id 0).
SEED_EVENT_ACTIONS = [
    "",
    "1of1", "1of2", "2of2", "1of3", "2of3", "3of3",
    "dunk", "hook", "jumpshot", "layup",
    "badpass", "lostball", "outofbounds", "shotclock", "traveling",
    "delayofgame", "kickedball", "lane", "offensivegoaltending",
    "personal", "technical", "offensivefoul",
    "offensive", "defensive", "recovered",
    "start", "end", "in", "out", "full", "challenge", "request", "altercationrequest",
]

# Fixed code tables: game types, game status and did-not-play reasons.
GAME_TYPES = [(0, "Pre Season"), (1, "Regular Season"), (2, "All-Star"), (3, "Playoffs")]
STATUS_CODES = [(1, "Scheduled"), (2, "In Progress"), (3, "Final"), (4, "Postponed"), (5, "Cancelled")]
DNP_REASONS = [
    (0, "Played"), (1, "Coach Decision"), (2, "Injury"), (3, "Rest"), (4, "Personal Reasons"),
    (5, "Suspension"), (6, "Illness"), (7, "Load Management"), (8, "Not With Team"),
    (9, "G League Assignment"), (10, "Other"),
]

# The team that free agents belong to.
FREE_AGENT_TEAM = (0, "free-agents", "Free", "Free Agents", "FA", "FA", False)


def _code_table(spark: SparkSession, rows, id_name: str, label: str, id_type: str) -> DataFrame:
    schema = StructType([StructField(id_name, LongType(), False), StructField(label, StringType(), False)])
    df = spark.createDataFrame(rows, schema)
    return df.select(F.col(id_name).cast(id_type), F.col(label))


def game_types(spark: SparkSession) -> DataFrame:
    return _code_table(spark, GAME_TYPES, "game_type_id", "game_type", "tinyint")


def status_codes(spark: SparkSession) -> DataFrame:
    return _code_table(spark, STATUS_CODES, "status_code", "status_name", "tinyint")


def dnp_reasons(spark: SparkSession) -> DataFrame:
    return _code_table(spark, DNP_REASONS, "dnp_reason_code", "dnp_reason", "tinyint")


def dim_venues(schedule: DataFrame) -> DataFrame:
    """Distinct (arena name, state, city) with no null part, keyed by the arena hash."""
    triples = (
        schedule.select(
            F.col("arenaName").alias("venue_name"),
            F.col("arenaState").alias("venue_state"),
            F.col("arenaCity").alias("venue_city"),
        )
        .dropna()
        .distinct()
    )
    return triples.select(hash_key("venue_name", "venue_state", "venue_city").alias("venue_id"), "*")


def venue_keys(schedule: DataFrame) -> DataFrame:
    """The arena key text and hashed id of every distinct arena triple."""
    v = dim_venues(schedule)
    return v.select(
        F.col("venue_name").alias("arenaName"),
        F.col("venue_state").alias("arenaState"),
        F.col("venue_city").alias("arenaCity"),
        F.concat_ws("_", "venue_name", "venue_state", "venue_city").alias("key_text"),
        "venue_id",
    )


_TEAM_ATTRS = ["team_slug", "team_city", "team_name", "team_abbreviation", "tricode"]
_TEAM_TYPES = [("team_id", "bigint"), *[(name, "string") for name in _TEAM_ATTRS], ("is_defunct", "boolean")]


def _schedule_sightings(schedule: DataFrame, side: str, priority: int) -> DataFrame:
    p = f"{side}Team_"
    return schedule.select(
        F.col(f"{p}teamId").cast("bigint").alias("team_id"),
        F.struct(F.lit(priority).alias("source"), F.col(FILE_ORDER).alias("row")).alias("_seen"),
        col_or(schedule, f"{p}teamSlug", "string").alias("team_slug"),
        col_or(schedule, f"{p}teamCity", "string").alias("team_city"),
        col_or(schedule, f"{p}teamName", "string").alias("team_name"),
        col_or(schedule, f"{p}teamTricode", "string").alias("team_abbreviation"),
        col_or(schedule, f"{p}teamTricode", "string").alias("tricode"),
        F.lit(None).cast("boolean").alias("is_defunct"),
    )


def _roster_sightings(rosters: DataFrame, priority: int) -> DataFrame:
    return rosters.select(
        col_or(rosters, "TEAM_ID", "bigint").cast("bigint").alias("team_id"),
        F.struct(F.lit(priority).alias("source"), F.col(FILE_ORDER).alias("row")).alias("_seen"),
        col_or(rosters, "TEAM_SLUG", "string").alias("team_slug"),
        col_or(rosters, "TEAM_CITY", "string").alias("team_city"),
        col_or(rosters, "TEAM_NAME", "string").alias("team_name"),
        col_or(rosters, "TEAM_ABBREVIATION", "string").alias("team_abbreviation"),
        col_or(rosters, "TEAM_TRICODE", "string").alias("tricode"),
        col_or(rosters, "IS_DEFUNCT", "boolean").cast("boolean").alias("is_defunct"),
    )


def dim_teams(spark: SparkSession, schedule: DataFrame, rosters: DataFrame) -> DataFrame:
    """One row per team from home, away and roster sightings, plus the free-agent team 0.

    `schedule` and `rosters` must carry `_file_order`. Each attribute is the
    first non-null value by (source, file order): the minimum of a
    (sighting, value) struct over rows where the value is set, which Spark
    combines map-side, so a team seen in a third of all rows costs one
    partial buffer per task.
    """
    sightings = (
        _schedule_sightings(schedule, "home", 0)
        .unionByName(_schedule_sightings(schedule, "away", 1))
        .unionByName(_roster_sightings(rosters, 2))
        .where(F.col("team_id").isNotNull() & (F.col("team_id") != 0))
    )
    # The free agents' team is one more sighting, so the result is an aggregate with unique keys and
    # Spark leaves out joins to it where no team column is used.
    free = spark.range(1).select(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(FREE_AGENT_TEAM, _TEAM_TYPES)])
    sightings = sightings.unionByName(free.withColumn("_seen", F.lit(None).cast(sightings.schema["_seen"].dataType)))
    aggs = [
        F.coalesce(F.min(F.when(F.col(a).isNotNull(), F.struct(F.col("_seen"), F.col(a).alias("v"))))["v"], F.lit("")).alias(a)
        for a in _TEAM_ATTRS
    ]
    aggs.append(F.coalesce(F.bool_or(F.col("is_defunct")), F.lit(False)).alias("is_defunct"))
    return sightings.groupBy("team_id").agg(*aggs)


def dim_positions(spark: SparkSession, rosters: DataFrame) -> DataFrame:
    """Position codes: standard codes present in fixed order, then others by first appearance.

    `rosters` must carry `_file_order` when it has a position column.
    """
    if not has(rosters, "position"):
        labels = seed_labels(spark, STANDARD_POSITIONS, "position_code")
        rank = F.array_position(F.array(*[F.lit(x) for x in STANDARD_POSITIONS]), F.col("position_code"))
        return number_labels(labels, "position_code", "position_id", [rank], id_type="tinyint")
    labels = (
        rosters.where(F.col("position").isNotNull())
        .groupBy(F.col("position").alias("position_code"))
        .agg(F.min(FILE_ORDER).alias("_first"))
    )
    rank = F.array_position(F.array(*[F.lit(x) for x in STANDARD_POSITIONS]), F.col("position_code"))
    order = [F.when(rank > 0, F.lit(0)).otherwise(F.lit(1)), rank, F.col("_first")]
    return number_labels(labels, "position_code", "position_id", order, id_type="tinyint")


def dim_countries(rosters: DataFrame) -> DataFrame:
    """Normalised country names, United States first, then ascending by code point."""
    names = rosters.select(country_name("country").alias("country_name")).where(F.col("country_name").isNotNull()).distinct()
    order = [F.col("country_name") != F.lit("United States"), F.col("country_name")]
    return number_labels(names, "country_name", "country_id", order, id_type="smallint")


def dim_affiliations(spark: SparkSession, rosters: DataFrame) -> DataFrame:
    """Stripped roster affiliations (no blank, nan or none) plus the standard entries, sorted."""
    t = strip_ws("lastAffiliation")
    seen = rosters.select(t.alias("affiliation_type")).where(
        F.col("affiliation_type").isNotNull()
        & (F.col("affiliation_type") != "")
        & ~F.lower(F.col("affiliation_type")).isin("nan", "none")
    )
    labels = seen.unionByName(seed_labels(spark, STANDARD_AFFILIATIONS, "affiliation_type")).distinct()
    return number_labels(labels, "affiliation_type", "affiliation_id", id_type="smallint")


def dim_event_types(spark: SparkSession, play_events: DataFrame) -> DataFrame:
    """Seed event types united with observed action types, sorted, ids from 1."""
    seen = play_events.select(F.col("actionType").alias("event_msg_type")).where(F.col("event_msg_type").isNotNull())
    labels = seen.unionByName(seed_labels(spark, SEED_EVENT_TYPES, "event_msg_type")).distinct()
    return number_labels(labels, "event_msg_type", "event_msg_type_id", id_type="tinyint")


def dim_event_actions(spark: SparkSession, play_events: DataFrame) -> DataFrame:
    """Seed subtypes united with normalised observed subtypes, sorted, ids from 0."""
    # Spellings repeat over and over, so only different ones are normalised.
    seen = play_events.select("subType").distinct().select(action_label("subType").alias("event_action_type"))
    labels = seen.unionByName(seed_labels(spark, SEED_EVENT_ACTIONS, "event_action_type")).distinct()
    return number_labels(labels, "event_action_type", "event_action_type_id", start=0, id_type="tinyint")


def dim_draft_picks(rosters: DataFrame) -> DataFrame:
    """One row per drafted player, keyed by draft year * 1000 + pick number (999 for a missing pick).

    A player listed with different draft values keeps those of the last listing in file order that has a
    draft year. `rosters` must carry `_file_order`.
    """
    pick = F.max_by(F.struct("draftYear", "draftRound", "draftNumber"), FILE_ORDER)
    drafted = rosters.where(F.col("draftYear") > 0).groupBy(F.col("playerId").cast("bigint").alias("player_id"))
    number = F.coalesce(F.col("pick.draftNumber").cast("bigint"), F.lit(999))
    return drafted.agg(pick.alias("pick")).select(
        (F.col("pick.draftYear").cast("bigint") * 1000 + number).cast("int").alias("draftpick_id"),
        "player_id",
        F.col("pick.draftYear").cast("smallint").alias("draft_year"),
        F.col("pick.draftRound").cast("tinyint").alias("draft_round"),
        F.col("pick.draftNumber").cast("smallint").alias("draft_number"),
    )


# Cross-checks stated over the raw feeds (DuckDB SQL).
HASH_KEYS_SQL = """
SELECT arenaName, arenaState, arenaCity, key_text,
  CAST(('0x' || substr(md5(key_text), 1, 8))::UBIGINT % 1000000 AS INTEGER) AS venue_id
FROM (SELECT DISTINCT arenaName, arenaState, arenaCity, arenaName || '_' || arenaState || '_' || arenaCity AS key_text
      FROM schedule WHERE arenaName IS NOT NULL AND arenaState IS NOT NULL AND arenaCity IS NOT NULL)
"""

DIM_EVENT_TYPES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_msg_type) AS TINYINT) AS event_msg_type_id, event_msg_type
FROM (
  SELECT actionType AS event_msg_type FROM play_events WHERE actionType IS NOT NULL
  UNION
  SELECT unnest(['2pt', '3pt', 'freethrow', 'rebound', 'steal', 'block', 'turnover', 'jumpball',
                 'foul', 'violation', 'instantreplay', 'game', 'period', 'timeout', 'substitution', 'memo'])
)
"""

DIM_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country_name <> 'United States', country_name) AS SMALLINT) AS country_id, country_name
FROM (
  SELECT DISTINCT CASE WHEN t IS NULL OR t = '' THEN 'United States'
       WHEN t IN ('USA', 'US', 'United States of America') THEN 'United States'
       WHEN t IN ('UK', 'Great Britain') THEN 'United Kingdom' ELSE t END AS country_name
  FROM (SELECT regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS t FROM rosters)
)
"""

DIM_AFFILIATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY affiliation_type) AS SMALLINT) AS affiliation_id, affiliation_type
FROM (
  SELECT t AS affiliation_type FROM (SELECT regexp_replace(lastAffiliation, '^\\s+|\\s+$', '', 'g') AS t FROM rosters)
  WHERE t IS NOT NULL AND t <> '' AND lower(t) NOT IN ('nan', 'none')
  UNION SELECT unnest(['None', 'High School', 'International'])
)
"""

DIM_VENUES_SQL = """
SELECT CAST(('0x' || substr(md5(arenaName || '_' || arenaState || '_' || arenaCity), 1, 8))::UBIGINT % 1000000 AS INTEGER)
         AS venue_id,
       arenaName AS venue_name, arenaState AS venue_state, arenaCity AS venue_city
FROM (SELECT DISTINCT arenaName, arenaState, arenaCity FROM schedule
      WHERE arenaName IS NOT NULL AND arenaState IS NOT NULL AND arenaCity IS NOT NULL)
"""

DIM_DRAFT_PICKS_SQL = """
SELECT CAST(draftYear * 1000 + coalesce(draftNumber, 999) AS INTEGER) AS draftpick_id, playerId AS player_id,
       draftYear::SMALLINT AS draft_year, draftRound::TINYINT AS draft_round, draftNumber::SMALLINT AS draft_number
FROM (SELECT *, row_number() OVER () AS rn FROM rosters) WHERE draftYear > 0
QUALIFY row_number() OVER (PARTITION BY playerId ORDER BY rn DESC) = 1
"""

# Team table merged from schedule sides and roster team copies: first non-null
# attribute by source (home, away, roster), then row order; plus team 0.
DIM_TEAMS_SQL = """
WITH sched AS (SELECT *, row_number() OVER () AS rn FROM schedule),
ros AS (SELECT *, row_number() OVER () AS rn FROM rosters),
sightings AS (
  SELECT homeTeam_teamId AS team_id, 0 AS src, rn, homeTeam_teamSlug AS slug, homeTeam_teamCity AS city,
         homeTeam_teamName AS name, homeTeam_teamTricode AS abbr, homeTeam_teamTricode AS tri, NULL::BOOLEAN AS defunct FROM sched
  UNION ALL
  SELECT awayTeam_teamId, 1, rn, awayTeam_teamSlug, awayTeam_teamCity, awayTeam_teamName, awayTeam_teamTricode,
         awayTeam_teamTricode, NULL FROM sched
  UNION ALL
  SELECT TEAM_ID, 2, rn, TEAM_SLUG, TEAM_CITY, TEAM_NAME, TEAM_ABBREVIATION, TEAM_TRICODE, IS_DEFUNCT FROM ros
)
SELECT team_id,
       coalesce(arg_min(slug, src * 1000000000 + rn) FILTER (WHERE slug IS NOT NULL), '') AS team_slug,
       coalesce(arg_min(city, src * 1000000000 + rn) FILTER (WHERE city IS NOT NULL), '') AS team_city,
       coalesce(arg_min(name, src * 1000000000 + rn) FILTER (WHERE name IS NOT NULL), '') AS team_name,
       coalesce(arg_min(abbr, src * 1000000000 + rn) FILTER (WHERE abbr IS NOT NULL), '') AS team_abbreviation,
       coalesce(arg_min(tri, src * 1000000000 + rn) FILTER (WHERE tri IS NOT NULL), '') AS tricode,
       coalesce(bool_or(defunct), false) AS is_defunct
FROM sightings WHERE team_id IS NOT NULL AND team_id <> 0 GROUP BY team_id
UNION ALL SELECT 0, 'free-agents', 'Free', 'Free Agents', 'FA', 'FA', false
"""
