"""Group similar rows into connected components without materializing every pair.

Exact duplicates collapse into one *node*. Nodes are partitioned into blocks of bounded size, and a
*tile* compares one block with itself or with another. Each tile emits one row per linked node, with
its link count and the smallest node reachable within that tile. Those rows are merged into groups.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.llm.rows import key_type
from tripmart.runtime.scratch import IterationCheckpoint, materialize


def collapse_exact_duplicates(members: DataFrame) -> DataFrame:
    """Return one row per ``content``, with its number of ``copies`` and its minimum ``key``.

    Other columns of ``members`` are preserved and must be functionally dependent on ``content``.
    """
    extra_columns = [name for name in members.columns if name not in ("key", "content")]
    return members.groupBy("content").agg(
        F.min("key").alias("key"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in extra_columns),
    )


def tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's ``low`` block and of its ``high`` block."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    return np.flatnonzero(block == low), np.flatnonzero(block == high)


def tile_pair_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of pairs to compare: all across two blocks, the upper triangle within one."""
    if np.array_equal(left, right):
        return left[:, None] < right
    return np.ones((len(left), len(right)), bool)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _summarize_tile(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    roots = tile["key"].take(_find_component_roots(len(tile), src, dst))
    return pa.table({"key": tile["key"], "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def compare_tiles(
    df: DataFrame,
    tile_columns: list[str],
    find_links: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return ``key``, ``root`` and ``n_links`` per tile and node.

    ``find_links`` takes a tile and returns the row indices of its linked pairs.
    """
    schema = StructType.fromDDL(
        f"key {key_type(df)}, root {key_type(df)}, n_links BIGINT"
    )
    arrow_schema = to_arrow_schema(schema)

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        return _summarize_tile(tile, *find_links(tile)).cast(arrow_schema)

    return df.groupBy(tile_columns).applyInArrow(compare_tile, schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every key with a root has exactly one and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, key, true, root, false) AS (end, has_root)")
    is_unresolved = expr("any(has_root) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("end").agg(is_unresolved).where("tangled").count() == 0


def find_connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Map each non-root ``key`` to its ``root``, the minimum key in its connected component.

    ``edges`` must be materialized. Each iteration takes a key's minimum root as its parent,
    reattaches its other roots to that parent, and points the key at its grandparent (pointer
    jumping). Path lengths halve every iteration, and the edge count never grows.
    """
    edges = edges.where("key != root")
    edges = edges.selectExpr("greatest(key, root) AS key", "least(key, root) AS root")
    parent_checkpoint = IterationCheckpoint("parents", folder)
    edge_checkpoint = IterationCheckpoint("edges", folder)
    while not _is_star_forest(edges):
        # Materialize both sides of the joins so Spark can split a huge group's skewed partition.
        parents = parent_checkpoint.store(
            edges.groupBy("key").agg(F.min("root").alias("parent"))
        )
        reattached = (
            edges.join(parents, "key").where("root != parent").select("root", "parent")
        )
        grandparents = parents.join(parents.toDF("parent", "next"), "parent", "left")
        shortcuts = grandparents.selectExpr("key", "coalesce(next, parent) AS root")
        edges = edge_checkpoint.store(shortcuts.union(reattached).distinct())
    return edges


def assign_duplicate_groups(
    members: DataFrame, nodes: DataFrame, tile_results: DataFrame, folder: str
) -> DataFrame:
    """Return ``rows``, ``n_links`` and the group ``leader`` for each ``key`` in ``members``.

    The leader is the group's minimum key. Exact duplicates count as linked to each other. Other
    columns of ``members`` are preserved and must be functionally dependent on ``key``.
    """
    links = materialize(tile_results, "links", folder)
    groups_by_content = (
        nodes.join(
            links.groupBy("key").agg(F.sum("n_links").alias("n_links")), "key", "left"
        )
        .join(find_connected_components(links, folder), "key", "left")
        .selectExpr(
            "content",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(root, key) AS leader",
        )
    )
    member_counts = members.groupBy(*members.columns).agg(count("*").alias("rows"))
    return member_counts.join(groups_by_content, "content").drop("content")
