"""Join regions of any size, recursively partitioning those too large for one task on the cluster.

A region member is a row of `region`, `set_id`, `size`, the binary `shingles` and a `host` flag.
A region only has to find the links (similar pairs) that include at least one host.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.nested import named_struct
from chartlake.llm import ragged
from chartlake.llm.jaccard.shingles import Sets
from chartlake.llm.jaccard.voronoi import RegionJoin, is_worth_partitioning
from chartlake.operators.joins import lookup
from chartlake.operators.ranking import top_n_per_group
from chartlake.operators.sets import union_all
from chartlake.scratch import materialize, materialize_with_metric
from chartlake.sources.storage import Location

_LINKS = "source long, target long"
_MEMBER = ("region", "set_id", "size", "shingles", "host")
_PLACED = (
    "region long, set_id long, size long, shingles binary, host boolean, "
    "cells array<int>, open boolean"
)
# Sets compared with only a few others are split into chunks of this load to balance the tasks.
_SMALL_LOAD = 1 / 16


@dataclass(frozen=True)
class TaskLimits:
    """Maximum numbers of sets and shingles compared in memory at once. The shingle limit is approximate."""

    sets: int = 1000
    shingles: int = 1_000_000

    @property
    def load(self) -> Column:
        """The fraction of a task's capacity that one member uses."""
        return F.greatest(F.col("size") / self.shingles, F.lit(1 / self.sets))


def join_regions(
    members: DataFrame, join: RegionJoin, limits: TaskLimits, scratch: Location
) -> DataFrame:
    """Return the links within each region as `source` and `target` set ids, possibly with duplicates."""
    links = []
    while True:
        oversized, count = materialize_with_metric(
            _find_oversized_regions(members, limits), F.count("*"), scratch
        )
        if not count:
            return union_all([*links, _join_in_memory(members, join)])
        links.append(
            _join_in_memory(lookup(members, oversized, ["region"], "anti"), join)
        )
        partitioned = materialize(
            _partition_by_pivots(lookup(members, oversized, ["region"], "inner"), join),
            scratch,
        )
        links.append(partitioned.select("source", "target").dropna())

        assignments = partitioned.filter(F.col("set_id").isNotNull())
        plans = materialize(_plan_region_splits(assignments, limits), scratch)
        unsplittable = lookup(
            assignments, plans.filter("NOT pays"), ["region"], "inner"
        )
        links.append(_compare_tiles(unsplittable, join))
        members = (
            lookup(assignments, plans.filter("pays"), ["region"], "semi")
            .withColumn("cell", F.explode("cells"))
            .select(F.xxhash64("region", "cell").alias("region"), *_MEMBER[1:])
        )


def _find_oversized_regions(members: DataFrame, limits: TaskLimits) -> DataFrame:
    """Return the regions that exceed the task limits and their number of `chunks` for pivot comparison."""
    loads = (
        members.groupBy("region")
        .agg(F.sum(limits.load).alias("load"))
        .filter("load > 1")
    )
    return loads.select("region", F.ceil(F.col("load") / _SMALL_LOAD).alias("chunks"))


def _with_pivot_priority(members: DataFrame) -> DataFrame:
    """Add the pivot priority `lot`, lowest first: the region's seed, if any, then the rest by hash."""
    is_seed = F.col("set_id") == F.col("region")
    priority = F.when(is_seed, -1).otherwise(
        F.shiftrightunsigned(F.xxhash64("region", "set_id"), 1)
    )
    return members.withColumn("lot", priority)


def _to_sorted_sets(members: pa.Table) -> Sets:
    return Sets.of(members.sort_by([("lot", "ascending"), ("set_id", "ascending")]))


def _links_to_table(links: np.ndarray) -> pa.Table:
    return pa.table({"source": links[0], "target": links[1]})


def _join_in_memory(members: DataFrame, join: RegionJoin) -> DataFrame:
    def join_region(region: pa.Table) -> pa.Table:
        return _links_to_table(join.join(_to_sorted_sets(region)))

    prioritized = _with_pivot_priority(members.select("region", "set_id", "shingles"))
    return prioritized.groupBy("region").applyInArrow(join_region, _LINKS)


def _partition_by_pivots(members: DataFrame, join: RegionJoin) -> DataFrame:
    """Assign members to Voronoi cells by comparing each of a region's `chunks` with its pivots.

    Each output row is either a link or a non-pivot member with its `cells` and an `open` flag,
    which marks it as unresolved.
    """

    def partition_chunk(chunk: pa.Table, pivots: pa.Table) -> pa.Table:
        sets = Sets.of(chunk)
        links, cells, is_resolved = join.divide(sets, _to_sorted_sets(pivots))
        offsets = ragged.offsets_of(cells.sum(axis=1))
        cell_ids = cells.nonzero()[1].astype(np.int32)
        assignments = (
            chunk.select(_MEMBER)
            .append_column("cells", pa.ListArray.from_arrays(offsets, cell_ids))
            .append_column("open", pa.array(~is_resolved))
            .filter(~np.isin(sets.ids, pivots["set_id"]))
        )
        return pa.concat_tables(
            [assignments, _links_to_table(links)], promote_options="default"
        )

    chunks = members.withColumn("chunk", F.pmod(F.xxhash64("set_id"), "chunks"))
    pivots = top_n_per_group(
        _with_pivot_priority(members),
        ["region"],
        ["lot", "set_id"],
        join.pivots,
        "rank",
    )
    replicated_pivots = pivots.withColumn(
        "chunk", F.explode(_exclusive_range(F.lit(0), F.col("chunks")))
    )
    return _self_cogroup(chunks, replicated_pivots, ["region", "chunk"]).applyInArrow(
        partition_chunk, f"{_PLACED}, {_LINKS}"
    )


def _plan_region_splits(assignments: DataFrame, limits: TaskLimits) -> DataFrame:
    """Decide whether to partition each unfinished region (`pays`), and how to split it into blocks if not.

    Every remaining link includes an open member and a host. The smaller of those two groups becomes
    the `active` members, and only they have to be compared with the whole region.
    """

    def build_block_plan(flag_col: str) -> Column:
        is_active = F.col(flag_col)
        active_load = F.sum(F.when(is_active, limits.load))
        other_load = F.sum(F.when(is_active, 0).otherwise(limits.load))
        # Keep tiles roughly square, so replicating a few active members to many tiles is cheap.
        block_load = F.greatest(F.least(active_load, F.lit(1)), F.lit(_SMALL_LOAD))
        return named_struct(
            active_sets=F.count_if(is_active),
            active=F.lit(flag_col),
            active_blocks=F.ceil(active_load),
            other_blocks=F.ceil(other_load / block_load),
        )

    totals = (
        assignments.groupBy("region")
        .agg(
            F.count("*").alias("sets"),
            F.least(build_block_plan("open"), build_block_plan("host")).alias("fewer"),
        )
        .select("region", "sets", "fewer.*")
    )
    split_costs = (
        assignments.select("region", F.explode("cells").alias("cell"))
        .groupBy("region", "cell")
        .count()
        .groupBy("region")
        .agg(F.sum(F.pow("count", 2)).alias("squares"))
    )
    should_split = is_worth_partitioning(
        F.col("squares"), F.col("active_sets"), F.col("sets")
    )
    return (
        totals.filter("active_sets > 0")
        .join(split_costs, "region")
        .select(
            "region",
            should_split.alias("pays"),
            "active",
            "active_blocks",
            "other_blocks",
        )
    )


def _compare_tiles(members: DataFrame, join: RegionJoin) -> DataFrame:
    """Compare active members with all members of each unsplittable region in a block nested-loop join."""

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return _links_to_table(join.compare(Sets.of(left), Sets.of(right)))

    is_active = F.when(F.col("active") == "host", F.col("host")).otherwise(
        F.col("open")
    )
    id_hash = F.xxhash64("set_id")
    active_blocks = F.col("active_blocks")
    block = F.col("block")
    other_block = active_blocks + F.pmod(id_hash, "other_blocks")
    with_blocks = members.withColumn(
        "block",
        F.when(is_active, F.pmod(id_hash, active_blocks)).otherwise(other_block),
    )
    tile_column = F.explode(
        _exclusive_range(block, active_blocks + F.col("other_blocks"))
    )
    tile_row = F.explode(_exclusive_range(F.lit(0), F.least(block + 1, active_blocks)))
    columns = ["region", "set_id", "shingles"]
    left = with_blocks.filter(is_active).select(
        *columns, block.alias("row"), tile_column.alias("column")
    )
    right = with_blocks.select(*columns, tile_row.alias("row"), block.alias("column"))
    tiles = _self_cogroup(left, right, ["region", "row", "column"])
    return tiles.applyInArrow(compare_tile, _LINKS)


def _exclusive_range(start: Column, stop: Column) -> Column:
    return F.sequence(start, stop - 1)


def _self_cogroup(left: DataFrame, right: DataFrame, keys: list[str]):
    """Cogroup two views of one DataFrame, re-aliasing the right side to avoid ambiguous columns."""
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))
