"""Distributed Voronoi similarity join: split large regions iteratively, then join each small one in a single task.

A regions DataFrame has one row per member: ``region``, ``inner``, ``is_home`` (see ``voronoi``), ``set_id``, the
number of ``copies`` of that set, its ``shingles``, and ``parent_work``, the estimated cost of the parent region.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from spindlewatch.llm.voronoi import MAX_PIVOTS, Region, SetSpace, merge_labels
from spindlewatch.operators.joins import Lookup
from spindlewatch.operators.reshape import alias_columns
from spindlewatch.sources.storage import store

# A row's load is its shingle count plus a fixed overhead, which limits a task to 2,000 sets or a million shingles.
MAX_REGION_LOAD = 1_000_000
_ROW_LOAD_EXPR = "size(shingles) + 500"
# A cell retaining more than this fraction of its parent's work is too dense or too sparse for further pivot splits.
_STALL_RATIO = 0.8

_MEMBER_COLUMNS = ("region", "inner", "is_home", "set_id", "copies", "shingles")
_CELL_SCHEMA = (
    "region string, inner boolean, is_home boolean, set_id long, copies long, shingles array<long>, "
    "parent_work double, core_pivot long"
)


def _build_set_space(table: pa.Table, threshold_percent: int) -> SetSpace:
    return SetSpace(table["shingles"].to_numpy(), threshold_percent)


def _build_region(table: pa.Table, members: np.ndarray) -> Region:
    is_home = table["is_home"].to_numpy()[members]
    return Region(members[is_home], members[~is_home], table["inner"][0].as_py())


def _make_region_joiner(threshold_percent: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that joins one region, emitting only a link count and component label per linked member."""

    def join_region(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_id")
        set_ids = table["set_id"].to_numpy()
        copies = table["copies"].to_numpy()
        labels = np.arange(len(table))
        n_links = np.zeros(len(table), np.int64)
        for left, right in _build_set_space(table, threshold_percent).links(
            _build_region(table, np.arange(len(table)))
        ):
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            merge_labels(labels, left, right)
        return pa.table(
            {"set_id": set_ids, "reaches": set_ids[labels], "n_links": n_links}
        ).filter(n_links > 0)

    return join_region


def _make_region_splitter(
    threshold_percent: int, core_percent: float
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that splits a region's shard into cells. Shared pivot candidates keep shards consistent."""

    def split_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_id")
        space = _build_set_space(table, threshold_percent)
        is_candidate = table["is_candidate"].to_numpy()
        pivots = space.choose_pivots(np.flatnonzero(is_candidate))
        *cells, outer = space.cells(
            _build_region(table, np.flatnonzero(~is_candidate)), pivots
        )
        parts = [(outer, None)]
        for pivot, cell in zip(pivots, cells):
            core, *rest = cell.around(space.near(pivot, cell.members, core_percent))
            parts += [
                (core, table["set_id"][pivot].as_py()),
                *((part, None) for part in rest),
            ]
        return pa.concat_tables(
            _cell_rows(table, cell_index, *part)
            for cell_index, part in enumerate(parts)
        )

    return split_shard


def _cell_rows(
    parent: pa.Table, cell_index: int, cell: Region, core_pivot: int | None
) -> pa.Table:
    rows = parent.take(cell.members)
    return pa.table(
        {
            "region": pa.repeat(f"{parent['region'][0]}/{cell_index}", len(rows)),
            "inner": pa.repeat(cell.inner, len(rows)),
            "is_home": np.arange(len(rows)) < len(cell.homes),
            **{name: rows[name] for name in ("set_id", "copies", "shingles")},
            "parent_work": rows["work"],
            "core_pivot": pa.repeat(pa.scalar(core_pivot, pa.int64()), len(rows)),
        }
    )


def _split_regions(
    oversized: DataFrame, threshold_percent: int, core_percent: float, max_load: int
) -> DataFrame:
    """Split regions into cells, hash-sampling pivot candidates from home rows and replicating them to every shard."""
    n_shards = ceil(col("load") / max_load)
    row_hash = xxhash64("region", "set_id")
    sampled = (
        oversized.filter("is_home")
        .groupBy("region", pmod(row_hash, lit(MAX_PIVOTS)))
        .agg(F.min(row_hash).alias("lot"))
    )
    candidates = Lookup(sampled.select("region", "lot"), ["region", "lot"]).attach_to(
        oversized.withColumn("lot", row_hash)
    )
    replicated = candidates.drop("lot").withColumn(
        "share", explode(sequence(lit(0), n_shards - 1))
    )
    sharded = oversized.withColumns(
        {"share": pmod(row_hash, n_shards), "is_candidate": lit(False)}
    )
    grouped = sharded.unionByName(
        replicated.withColumn("is_candidate", lit(True))
    ).groupBy("region", "share")
    return grouped.applyInArrow(
        _make_region_splitter(threshold_percent, core_percent), _CELL_SCHEMA
    )


def _tile_regions(regions: DataFrame, max_load: int) -> DataFrame:
    """Hash-partition home and guest rows into blocks and create a region for each pair of blocks to compare."""
    with_block_counts = regions.withColumns(
        {
            "home_blocks": ceil(2 * col("home_load") / max_load),
            "guest_blocks": ceil(2 * (col("load") - col("home_load")) / max_load),
        }
    )
    first_block = "if(is_home AND NOT inner, home_blocks, 0)"
    last_block = "home_blocks + if(is_home, guest_blocks, 0) - 1"
    block_pairs = with_block_counts.selectExpr(
        "*",
        "if(is_home, 0, home_blocks) + pmod(xxhash64(set_id), if(is_home, home_blocks, guest_blocks)) AS own",
        f"explode(sequence({first_block}, {last_block})) AS other",
    )
    return block_pairs.selectExpr(
        "concat(region, ':', least(own, other), ':', greatest(own, other)) AS region",
        "own = other AS inner",
        "own <= other AS is_home",
        *_MEMBER_COLUMNS[3:],
    )


def _core_links(cores: DataFrame) -> DataFrame:
    """Connect core members to their pivot. Link counts use home and guest totals and are only valid for cliques."""
    totals = alias_columns(
        homes="sum(if(is_home, copies, 0))", guests="sum(if(is_home, 0, copies))"
    )
    with_totals = Lookup(cores.groupBy("region").agg(*totals), ["region"]).attach_to(
        cores
    )
    n_links = "if(is_home, guests + if(inner, homes - copies, 0), homes) AS n_links"
    return with_totals.selectExpr("set_id", "core_pivot AS reaches", n_links)


def _find_oversized_regions(regions: DataFrame, max_load: int) -> DataFrame:
    """Return regions over ``max_load`` with their estimated pairwise comparison cost (``work``) and next ``step``.

    If one side fits in a single block, tiling only partitions the other side, and pivot splitting cannot do better.
    """
    loads = alias_columns(
        load=f"sum({_ROW_LOAD_EXPR})",
        home_load=f"sum(if(is_home, {_ROW_LOAD_EXPR}, 0))",
    )
    step = f"""CASE
        WHEN work = 0 THEN 'skip'
        WHEN 2 * if(inner, home_load, least(home_load, load - home_load)) <= {max_load} THEN 'tile'
        WHEN work > {_STALL_RATIO} * parent_work THEN 'tile'
        ELSE 'divide'
    END"""
    work = "home_load * (load - home_load / if(inner, 2, 1))"
    oversized = (
        regions.groupBy("region", "inner", "parent_work")
        .agg(*loads)
        .filter(col("load") > max_load)
    )
    return oversized.select(
        "region", "load", "home_load", *alias_columns(work=work, step=step)
    )


def join_regions(
    regions: DataFrame,
    threshold_percent: int,
    count_links: bool,
    max_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Return ``set_id``, a connected set (``reaches``) and ``n_links``, a partial count of links to other sets' copies.

    Sets close to a pivot (its core) are never compared pairwise, so the cost stays linear for large clusters of
    near-duplicates. With ``count_links``, the core radius is half the link distance, which makes the core a clique.
    Otherwise the core contains every set linked to the pivot, and ``n_links`` is not meaningful.
    """
    core_percent = (100 + threshold_percent) / 2 if count_links else threshold_percent
    leaf_regions, core_links = [], []
    while True:
        oversized = Lookup(_find_oversized_regions(regions, max_load), ["region"])
        steps = {row.step for row in oversized.rows.select("step").distinct().collect()}
        leaf_regions.append(
            oversized.attach_to(regions, "anti").select(*_MEMBER_COLUMNS)
        )
        if "tile" in steps:
            leaf_regions.append(
                _tile_regions(
                    oversized.attach_to(regions).filter("step = 'tile'"), max_load
                )
            )
        if "divide" not in steps:
            break
        cells = store(
            _split_regions(
                oversized.attach_to(regions).filter("step = 'divide'"),
                threshold_percent,
                core_percent,
                max_load,
            )
        )
        core_links.append(_core_links(cells.filter("core_pivot IS NOT NULL")))
        regions = cells.filter("core_pivot IS NULL").drop("core_pivot")

    by_region = reduce(DataFrame.union, leaf_regions).groupBy("region")
    joined = by_region.applyInArrow(
        _make_region_joiner(threshold_percent),
        "set_id long, reaches long, n_links long",
    )
    return reduce(DataFrame.union, [joined, *core_links])
