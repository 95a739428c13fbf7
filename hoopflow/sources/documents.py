"""File-level sources: feed folders with lineage, and box-score game documents.

Listing uses Spark's own file sources (the binary-file reader with only
its `path` column, so no file content is read), never a driver-side walk
of the folder contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hoopflow.sources.schemas import feed_schema


def list_files(spark: SparkSession, paths: str) -> DataFrame:
    """(path, file_name) of every file that matches the path glob, those in matching folders included."""
    listed = spark.read.format("binaryFile").load(paths).select("path")
    return listed.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))


def _unreadable(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Those of the files (path, file_name), all without a row, that are no whole Parquet files.

    A Parquet file ends with its format's name, also if it has no rows.
    """
    suspects = [row["path"] for row in files.select("path").collect()]
    if not suspects:
        return files
    ends = spark.read.format("binaryFile").load(suspects).select("path", F.expr("substring(content, -4, 4)").alias("end"))
    return files.join(ends.where(F.col("end") != F.lit(b"PAR1")).select("path"), "path", "left_semi")


def scan_with_lineage(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> tuple[DataFrame, DataFrame]:
    """Rows of every readable Parquet file or folder matching `pattern`, tagged with `source_file`.

    Columns are aligned by name across files (missing ones are null). What
    cannot be read is skipped, and the second result reports it: one row
    (file_name, rows_expected, rows_read) per file that cannot be read at all or gave fewer
    rows than its footer promises. Computing the report reads every column once.
    """
    paths = f"{folder.rstrip('/')}/{pattern}"
    rows = spark.read.option("mergeSchema", True).option("ignoreCorruptFiles", True).parquet(paths)
    tagged = rows.withColumn("source_file", F.col("_metadata.file_name"))
    by_file = tagged.groupBy(F.col("source_file").alias("file_name"))
    # Without columns, rows are counted from footers alone; the hash makes Spark read every column.
    expected = by_file.agg(F.count("*").alias("rows_expected"))
    content = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    read = by_file.agg((F.count_if(content >= 0) + F.count_if(content < 0)).alias("rows_read"))
    partly = expected.join(read, "file_name", "left").withColumn("rows_read", F.coalesce("rows_read", F.lit(0)))
    rowless = _unreadable(spark, list_files(spark, paths).join(expected, "file_name", "left_anti"))
    none = rowless.select("file_name", F.lit(None).cast("bigint").alias("rows_expected"), F.lit(0).alias("rows_read"))
    return tagged, partly.where("rows_read < rows_expected").unionByName(none)


def read_game_documents(spark: SparkSession, folder: str, one_per_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Game documents of a folder that holds some as Parquet and some as JSON, and a report of unreadable files.

    Both kinds get the declared columns and types of the box-score feed; `source_format` tells them apart,
    and a field absent from a JSON document is null. JSON files hold a document per line or, with
    `one_per_file`, one over several lines. The report has a row (file_name, problem, documents_read) per file
    that was skipped, whole or in part.
    """
    schema = feed_schema("box_scores")
    source = spark.read.option("ignoreCorruptFiles", True).option("pathGlobFilter", "*.parquet").schema(schema).parquet(folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder).select("path")
    files = files.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))
    with_rows = source.select(F.col("_metadata.file_name").alias("file_name")).distinct()
    damaged = _unreadable(spark, files.join(with_rows, "file_name", "left_anti"))

    json_schema = StructType([*schema.fields, StructField("_unread", StringType())])
    lines = (
        spark.read.schema(json_schema)
        .option("columnNameOfCorruptRecord", "_unread")
        .option("multiLine", one_per_file)
        .option("pathGlobFilter", "*.json")
        .json(folder)
        .withColumn("_file", F.col("_metadata.file_name"))
    )
    by_file = lines.groupBy(F.col("_file").alias("file_name"))
    broken = by_file.agg(F.count("_unread").alias("unread"), F.count("gameId").alias("documents_read")).where("unread > 0")
    none = damaged.select("file_name", F.lit("not a Parquet file").alias("problem"), F.lit(0).alias("documents_read"))
    report = none.unionByName(broken.select("file_name", F.lit("not a JSON document").alias("problem"), "documents_read"))
    documents = source.withColumn("source_format", F.lit("parquet")).unionByName(
        lines.where("_unread is null").drop("_unread", "_file").withColumn("source_format", F.lit("json"))
    )
    return documents, report


def document_summary(documents: DataFrame) -> DataFrame:
    """One row per game that arrives as exactly one document: teams, points, list lengths and the players' points."""
    points = [
        F.coalesce(F.transform(f"{side}Team_players", lambda p: p["statistics"]["points"]), F.array().cast("array<int>"))
        for side in ("home", "away")
    ]
    scored = F.filter(F.concat(*points), lambda p: p.isNotNull())
    total = F.aggregate(scored, F.lit(0).cast("bigint"), lambda so_far, p: so_far + p)
    return single_game_documents(documents).select(
        "gameId",
        "source_format",
        "homeTeam_teamId",
        "awayTeam_teamId",
        "homeTeam_statistics_points",
        "awayTeam_statistics_points",
        *[
            F.when(F.col(f"{side}Team_players").isNotNull(), F.size(f"{side}Team_players")).alias(f"{side}_players")
            for side in ("home", "away")
        ],
        F.when(F.size(scored) > 0, total).alias("player_points"),
    )


def single_game_documents(documents: DataFrame) -> DataFrame:
    """Documents whose gameId arrives exactly once; null or empty ids are dropped.

    Repeated ids are found from the id column alone, so documents are not moved.
    """
    valid = documents.where(F.col("gameId").isNotNull() & (F.col("gameId") != ""))
    repeated = valid.groupBy(F.col("gameId").alias("_repeated")).count().where("count > 1").select("_repeated")
    return valid.join(repeated, F.col("gameId") == F.col("_repeated"), "left_anti")


# Documents of game ids that arrive exactly once, for `scan_game_documents`.
SCAN_GAME_DOCUMENTS_SQL = """
SELECT gameId, homeTeam_teamId, awayTeam_teamId, homeTeam_statistics_points, awayTeam_statistics_points FROM box_scores
WHERE gameId IS NOT NULL AND gameId <> ''
  AND gameId IN (SELECT gameId FROM box_scores GROUP BY gameId HAVING count(*) = 1)
"""


# Every play event tagged with the file it came from, for `scan_with_lineage` over the event feed.
SCAN_WITH_LINEAGE_SQL = """
SELECT gameId, actionNumber, description, 'play_events.parquet' AS source_file FROM play_events
"""
