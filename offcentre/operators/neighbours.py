"""An exact nearest-neighbour join between two tables, neither of which needs to be small.

A sample of the targets divides the space into small cells. Every task holds that sample and a bounded number of
outlying targets, and the nearest of those is a query's first answer. Only the cells whose true bounding box is as
near can improve on it, so only their targets are shuffled, and a query goes once to each region of such cells.
Crowded regions are split into tiles on both sides, each tile is searched in one task, and the best answer wins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from offcentre import limits
from offcentre.functions.boxes import BoxTree
from offcentre.functions.features import Features
from offcentre.functions.kernels import Block, as_block
from offcentre.functions.names import column
from offcentre.operators.joins import grouped_for_heavy_work
from offcentre.operators.ranking import top_n_per_group
from offcentre.workspace import (
    checkpoint_table,
    new_temp_path,
    distribute_package,
    materialize_to_parquet,
)

# Distinct target vectors that every task holds. Half are drawn at random, and up to half are outliers.
_MIN_HELD_PLACES = 8192
_SAMPLED_VECTORS_PER_REGION = 32

_CELLS_PER_REGION = 64
_TILE_KEYS = ("region", "query_tile", "target_tile")

# Queries whose cells are listed at once. This bounds a task's memory even if they can rule out no cell.
_QUERIES_PER_BATCH = 128


def find_nearest_targets(
    queries: DataFrame,
    query_id: str,
    targets: DataFrame,
    target_id: str,
    features: Features,
    barred: str | None = None,
) -> DataFrame:
    """Return ``query_id``, the ``target_id`` of a nearest target, and the ``sq_dist`` between them.

    Both tables need finite features. There is one row per query id; without targets it has two nulls.
    ``barred`` names a column of the queries with a target id that must not be chosen. A query to which that
    leaves no target has no row.
    """
    distribute_package(queries.sparkSession)
    vector = features.vector().alias("vector")
    barred_id = (
        column(barred) if barred else lit(None).cast(targets.schema[target_id].dataType)
    )
    asking = queries.select(
        column(query_id).alias("query_id"), vector, barred_id.alias("barred_id")
    ).distinct()
    places = targets.select(vector, column(target_id).alias("target_id"))
    schema = StructType([asking.schema["query_id"], places.schema["target_id"]]).add(
        "sq_dist", "double"
    )
    if not (n_places := places.agg(_approx_distinct_vectors()).first()[0]):
        nothing = (lit(None).cast(field.dataType) for field in schema.fields[1:])
        return asking.select("query_id", *nothing).toDF(query_id, target_id, "sq_dist")

    # Of the targets in one place, only the first can be chosen, or the second if that one is barred.
    n_per_place = 2 if barred else 1
    sample, grid, cells_per_region = _partition_space(
        places, n_places, n_per_place, features.width
    )
    located = materialize_to_parquet(
        _with_cell(places, grid), new_temp_path(places.sparkSession, "located-targets")
    )
    # Outliers are the nearest to most remote queries, and they would stretch the boxes of their cells.
    is_outlier = _is_outlier(located, sample.num_rows)
    outliers = _limit_targets_per_vector(
        located.filter(is_outlier).select(places.columns), n_per_place
    ).toArrow()
    # A sampled outlier is held only once, or its second copy could not be barred.
    sample = sample.filter(_target_indices(sample["target_id"], outliers) < 0).cast(
        outliers.schema
    )
    held = pa.concat_tables([outliers, sample]).sort_by("target_id")
    others = located.filter(~is_outlier)
    grid = _with_exact_bounds(grid, _compute_cell_bounds(others, features.width))
    planned = checkpoint_table(
        _with_candidate_cells(asking, held, places.schema["target_id"], grid)
    )

    def region_of(cell: Column) -> Column:
        return floor(cell / cells_per_region)

    regions = array_distinct(transform("cells", region_of))
    visits = planned.select(
        *asking.columns, "sq_reach", explode(regions).alias("region")
    )
    # There are at most SEARCH_CELLS cells. Targets in those that no query visits stop here, before any shuffle.
    visited = others.join(
        broadcast(planned.select(explode("cells").alias("cell")).distinct()),
        "cell",
        "left_semi",
    )
    visited = visited.select(*places.columns, region_of(col("cell")).alias("region"))
    sides = _tiles(
        visits, checkpoint_table(_limit_targets_per_vector(visited, n_per_place))
    )
    query_tiles, target_tiles = (
        grouped_for_heavy_work(side, _TILE_KEYS) for side in sides
    )

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = np.full(asked.num_rows, -1)
        sq_dists = asked["sq_reach"].to_numpy()
        if offered.num_rows:
            offered = offered.sort_by("target_id")
            tree = BoxTree.of(as_block(offered["vector"], features.width))
            skipped = _target_indices(asked["barred_id"], offered)
            found, sq_dists = tree.nearest(
                as_block(asked["vector"], features.width), sq_dists, skipped
            )
        hits = np.flatnonzero(found >= 0)
        answers = [
            asked["query_id"].take(hits),
            offered["target_id"].take(found[hits]),
            sq_dists[hits],
        ]
        return pa.table(answers, schema.names)

    best = F.min(struct("sq_dist", "target_id"))
    first_answers = planned.filter("is_answered").select(
        "query_id", "target_id", "sq_reach"
    )
    answers = (
        query_tiles.cogroup(target_tiles)
        .applyInArrow(search, schema)
        .union(first_answers)
    )
    winners = answers.groupBy("query_id").agg(best["target_id"], best["sq_dist"])
    return winners.toDF(query_id, target_id, "sq_dist")


def _target_indices(ids: pa.Array | pa.ChunkedArray, targets: pa.Table) -> np.ndarray:
    """Return where each id is among the targets, or -1."""
    return (
        pc.index_in(ids, targets["target_id"], skip_nulls=True).fill_null(-1).to_numpy()
    )


def _approx_distinct_vectors() -> Column:
    """About how many distinct vectors there are. The estimate only sizes the search, and changes no answer."""
    return approx_count_distinct(xxhash64("vector"))


def _limit_targets_per_vector(places: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(places, ["vector"], [col("target_id")], n).drop("rank_no")


def _partition_space(
    places: DataFrame, n_places: int, n_per_place: int, width: int
) -> tuple[pa.Table, BoxTree, int]:
    """Return a bounded sample of the targets, a tree with a leaf per cell, and how many adjacent cells are a region."""
    parallelism = places.sparkSession.sparkContext.defaultParallelism
    n_regions = min(
        limits.SEARCH_CELLS,
        max(2 * parallelism, 4 * n_places // limits.SEARCH_TILE_ROWS),
    )
    n_sampled = max(_MIN_HELD_PLACES, _SAMPLED_VECTORS_PER_REGION * n_regions) // 2
    # Drawn by hash, a place has the same chance however many targets it holds.
    is_sampled = pmod(xxhash64("vector"), lit(n_places)) < n_sampled
    sample = _limit_targets_per_vector(places.filter(is_sampled), n_per_place).toArrow()
    n_cells = min(limits.SEARCH_CELLS, _CELLS_PER_REGION * n_regions)
    grid = BoxTree.of(as_block(sample["vector"], width), max_leaves=n_cells)
    return sample, grid, max(1, grid.n_leaves >> (n_regions - 1).bit_length())


def _with_cell(places: DataFrame, grid: BoxTree) -> DataFrame:
    """Add the ``cell``, and as ``remoteness`` the magnitude of the gap to its sampled box, or null inside that."""

    @arrow_udf("cell bigint, sq_gap double")
    def locate(vectors: pa.Array) -> pa.Array:
        block = as_block(vectors, len(grid.lows))
        cells = grid.leaf_of(block)
        return pa.StructArray.from_arrays(
            [cells, grid.sq_dists_to_leaves(block, cells)], ["cell", "sq_gap"]
        )

    # Marked so that the function is not evaluated once for each field.
    located = places.withColumn("location", locate.asNondeterministic()("vector"))
    return located.select(
        *places.columns,
        "location.cell",
        floor(log2("location.sq_gap")).alias("remoteness"),
    )


def _is_outlier(located: DataFrame, n_places: int) -> Column:
    """Flag the targets above the least remoteness that about ``n_places`` places exceed at most."""
    remoteness, n_outliers = col("remoteness"), 0
    histogram = (
        located.filter(remoteness.isNotNull())
        .groupBy(remoteness)
        .agg(_approx_distinct_vectors())
        .collect()
    )
    for level, n_more in sorted(histogram, reverse=True):
        n_outliers += n_more
        if n_outliers > n_places:
            return remoteness.isNotNull() & (remoteness > level)
    return remoteness.isNotNull()


def _compute_cell_bounds(places: DataFrame, width: int) -> DataFrame:
    coordinates = [col("vector")[position] for position in range(width)]
    return places.groupBy("cell").agg(
        array(*map(F.min, coordinates)).alias("low"),
        array(*map(F.max, coordinates)).alias("high"),
    )


def _with_exact_bounds(grid: BoxTree, cells: DataFrame) -> BoxTree:
    lows = np.full((len(grid.lows), grid.n_leaves), np.inf)
    highs = -lows
    for cell, low, high in cells.select("cell", "low", "high").collect():
        lows[:, cell], highs[:, cell] = low, high
    return grid.with_boxes(lows, highs)


def _with_candidate_cells(
    asking: DataFrame, held: pa.Table, target_id: StructField, grid: BoxTree
) -> DataFrame:
    """Add the nearest held ``target_id``, its squared distance as ``sq_reach``, and the ``cells`` within that.

    ``is_answered`` is false, and the reach infinite, if no held target may be chosen.
    """
    fields = StructType(
        [
            target_id,
            *StructType.fromDDL(
                "is_answered boolean, sq_reach double, cells array<int>"
            ),
        ]
    )

    def cells_within(block: Block, sq_reach: np.ndarray) -> Iterator[pa.Array]:
        for first in range(0, len(sq_reach), _QUERIES_PER_BATCH):
            some = slice(first, first + _QUERIES_PER_BATCH)
            visitors, cells = grid.leaves_within(block[:, some], sq_reach[some])
            offsets = visitors.searchsorted(np.arange(len(sq_reach[some]) + 1))
            yield pa.ListArray.from_arrays(offsets, cells.astype(np.int32))

    @arrow_udf(fields)
    def plan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tree = BoxTree.of(as_block(held["vector"], len(grid.lows)))
        ids = held["target_id"].combine_chunks()
        for vectors, barred_ids in batches:
            block = as_block(vectors, len(grid.lows))
            found, sq_reach = tree.nearest(
                block, barred=_target_indices(barred_ids, held)
            )
            nearest = ids.take(pa.array(found, mask=found < 0))
            cells = pa.concat_arrays(list(cells_within(block, sq_reach)))
            yield pa.StructArray.from_arrays(
                [nearest, found >= 0, sq_reach, cells], fields.names
            )

    planned = asking.withColumn(
        "plan", plan.asNondeterministic()("vector", "barred_id")
    )
    return planned.select(*asking.columns, "plan.*")


def _tiles(visits: DataFrame, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of each region, so that every query meets every target of the region in one tile."""
    n_targets = places.groupBy("region").agg(count("*").alias("n_targets"))
    sizes = visits.groupBy("region").count().join(n_targets, "region")
    layout = checkpoint_table(
        sizes.select(
            "region",
            ceil(col("count") / limits.SEARCH_TILE_ROWS).alias("n_query_tiles"),
            ceil(col("n_targets") / limits.SEARCH_TILE_ROWS).alias("n_target_tiles"),
        )
    )

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        # The layout has at most SEARCH_CELLS rows.
        return rows.join(broadcast(layout), "region").select(
            *rows.columns,
            pmod(xxhash64(f"{own}_id"), col(f"n_{own}_tiles")).alias(f"{own}_tile"),
            explode(sequence(lit(0), col(f"n_{other}_tiles") - 1)).alias(
                f"{other}_tile"
            ),
        )

    return spread(visits, "query", "target"), spread(places, "target", "query")
