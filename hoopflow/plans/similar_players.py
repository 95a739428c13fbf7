"""Similar players: for every player's season, the nearest seasons of other players."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopflow.session import shared_dir

FIGURES = ("mpg", "ppg", "rpg", "apg", "spg", "bpg", "tpg", "fg_pct", "three_pct", "ft_pct")
# Most cells that rows are dealt into, and most rows and searches that meet in one task's comparison, on average.
MOST_CELLS, TILE = 512, 1024
ROW = "player_id bigint, season smallint, point array<double>"
FOUND = "player_id bigint, season smallint, similar_player_id bigint, similar_season smallint, distance double"


def scaled_points(averages: DataFrame) -> DataFrame:
    """player_id, season and `point`: the ten figures in standard deviations from their means.

    A null stands at the mean; a figure without spread is 0 everywhere and so adds nothing to a distance.
    """
    spread = averages.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev(c).alias("std")).alias(c) for c in FIGURES]).first()
    scaled = [
        F.coalesce((F.col(c) - spread[c]["mean"]) / spread[c]["std"], F.lit(0.0)) if spread[c]["std"] else F.lit(0.0) for c in FIGURES
    ]
    return averages.select("player_id", "season", F.array(*scaled).alias("point"))


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each row of `some` to each of `others`, summed figure by figure so that equal points give equal distances."""
    squares = np.zeros((len(some), len(others)))
    for i in range(some.shape[1]):
        squares += (some[:, i, None] - others[None, :, i]) ** 2
    return np.sqrt(squares)


def _dealt(sizes: dict[int, int]) -> Column:
    """Number of parts that a cell with so many rows is cut into."""
    pairs = [F.lit(x) for cell, n in sizes.items() for x in (cell, -(-n // TILE))]
    return F.create_map(*pairs)[F.col("cell")]


def _nearest_in_cells(searches: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """The n nearest rows of other players that each search finds in each part of the cell it visits.

    Large cells are cut into parts on both sides, and every part of the searches meets every part of the rows.
    """
    sizes = [{r["cell"]: r["count"] for r in side.groupBy("cell").count().collect()} for side in (searches, rows)]
    if not all(sizes):
        return rows.sparkSession.createDataFrame([], FOUND)
    own, every = F.pmod(F.xxhash64("player_id", "season"), F.lit(1 << 30)), F.sequence(F.lit(0), F.col("_parts") - 1)
    searches = searches.withColumn("_parts", F.coalesce(_dealt(sizes[1]), F.lit(0))).where("_parts > 0")
    searches = searches.select("*", F.explode(every).alias("row_part")).withColumn("search_part", (own % _dealt(sizes[0])).cast("int"))
    rows = rows.withColumn("_parts", F.coalesce(_dealt(sizes[0]), F.lit(0))).where("_parts > 0")
    rows = rows.select("*", F.explode(every).alias("search_part")).withColumn("row_part", (own % _dealt(sizes[1])).cast("int"))

    def compare(searching: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if searching.empty or there.empty:
            return pd.DataFrame(columns=["player_id", "season", "similar_player_id", "similar_season", "distance"])
        # Among equal distances, a stable sort keeps this order.
        there = there.sort_values(["player_id", "season"])
        apart = _distances(np.stack(searching["point"]), np.stack(there["point"]))
        apart[searching["player_id"].to_numpy()[:, None] == there["player_id"].to_numpy()] = np.inf
        best = np.argsort(apart, axis=1, kind="stable")[:, :n]
        searcher = np.repeat(np.arange(len(searching)), best.shape[1])
        found = pd.DataFrame(
            {
                "player_id": searching["player_id"].to_numpy()[searcher],
                "season": searching["season"].to_numpy()[searcher],
                "similar_player_id": there["player_id"].to_numpy()[best.ravel()],
                "similar_season": there["season"].to_numpy()[best.ravel()],
                "distance": np.take_along_axis(apart, best, axis=1).ravel(),
            }
        )
        return found[np.isfinite(found["distance"])]

    tile = ["cell", "search_part", "row_part"]
    return searches.groupBy(*tile).cogroup(rows.groupBy(*tile)).applyInPandas(compare, FOUND)


def similar_players(averages: DataFrame, n: int = 5) -> DataFrame:
    """Per player and season, the n nearest rows of other players: rank, similar_player_id, similar_season, distance.

    `averages` has one row per player and season with the ten figures. Of equal distances, the lower player_id and
    then the lower season comes first.

    The search is exact. Rows are dealt into cells around some of them. Each row first searches its own cell. The
    distance of its n-th match then rules out all cells that lie farther away, and only the others are searched.
    """
    shared_dir(averages.sparkSession)
    points = scaled_points(averages.where("player_id is not null and season is not null")).checkpoint()
    cells = min(MOST_CELLS, int(points.count() ** 0.5) + 1)
    chosen = points.orderBy(F.xxhash64("player_id", "season"), "player_id", "season").limit(cells).select("point").collect()
    if not chosen:
        return averages.sparkSession.createDataFrame([], FOUND).withColumn("rank", F.lit(1))
    centres = np.unique(np.array([r["point"] for r in chosen]), axis=0)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart = _distances(np.stack(batch["point"]), centres)
                yield batch.assign(cell=apart.argmin(axis=1), from_centre=apart.min(axis=1))

    rows = points.mapInPandas(settle, ROW + ", cell int, from_centre double").checkpoint()
    radius = np.full(len(centres), -np.inf)
    for cell in rows.groupBy("cell").agg(F.max("from_centre").alias("radius")).collect():
        radius[cell["cell"]] = cell["radius"]
    between = _distances(centres, centres)
    np.fill_diagonal(between, np.inf)

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            apart, own = _distances(np.stack(batch["point"]), centres), batch["cell"].to_numpy()
            # A cell's rows lie within its radius, and on its own side of the plane halfway to any other centre.
            beyond_plane = (apart**2 - batch["from_centre"].to_numpy()[:, None] ** 2) / (2 * between[own])
            at_least = np.maximum(apart - radius, beyond_plane) - 1e-9
            visits = at_least <= batch["limit"].fillna(np.inf).to_numpy()[:, None]
            visits &= np.isfinite(radius)
            visits[np.arange(len(batch)), own] = False
            searcher, cell = np.nonzero(visits)
            yield batch[["player_id", "season", "point"]].iloc[searcher].assign(cell=cell)

    here = _nearest_in_cells(rows.drop("from_centre"), rows.drop("from_centre"), n)
    nearest = Window.partitionBy("player_id", "season").orderBy("distance", "similar_player_id", "similar_season")
    here = here.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n).checkpoint()
    limits = here.where(F.col("rank") == n).select("player_id", "season", F.col("distance").alias("limit"))
    visits = rows.join(limits, ["player_id", "season"], "left").mapInPandas(reach, ROW + ", cell int").checkpoint()
    there = _nearest_in_cells(visits, rows.drop("from_centre"), n)
    found = here.drop("rank").unionByName(there).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n)
    return found.select("player_id", "season", "rank", "similar_player_id", "similar_season", "distance")
