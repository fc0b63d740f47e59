"""Generate similarity join candidates from a prefix index and assign them to tiles (block pairs).

Texts with the same most frequent prefix shingle form a candidate group (the ``crowd`` column),
which keeps near-duplicates together. The index is self-joined by group rather than by text, so a
million near-duplicates take one entry in a shingle's posting list. Large groups are split into
blocks only when their tiles are built.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    sequence,
    struct,
    xxhash64,
)

from tripmart.operators.joins import prefilter_by_keys
from tripmart.runtime.scratch import materialize, materialize_with_metrics

# Shingles per block slot. Longer texts count as multiple slots towards the block size.
_SHINGLES_PER_PLACE = 512
_CANDIDATE_COLUMNS = ("key", "copies", "crowd", "piece", "other", "first", "last")


def assign_candidate_groups(
    nodes: DataFrame, threshold: Fraction, folder: str
) -> DataFrame:
    """Return nodes that may have a match, with their ``shared`` shingles and group (``crowd``).

    The ``rarest`` shingles are in the prefix of every text that contains them, so those that are
    not shared cannot contribute to any overlap. This bounds ``largest_partner``, the maximum size
    at which another text can still reach the similarity threshold.
    """
    postings = nodes.select("node", explode("prefix").alias("shingle"))
    shared = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Materialize so Spark can split join partitions skewed by very common shingles.
    shared = materialize(shared, "shared_shingles", folder).hint("shuffle_hash")
    numer, denom = threshold.as_integer_ratio()
    return (
        postings.join(shared, "shingle")
        .groupBy("node")
        .agg(
            F.max(struct("holders", "shingle"))["shingle"].alias("crowd"),
            collect_list("shingle").alias("shared"),
        )
        .join(nodes, "node")
        .withColumn("overlap", expr("size - greatest(rarest - size(shared), 0)"))
        .filter(f"overlap * {denom} >= size * {numer}")
        .withColumn(
            "largest_partner", expr(f"overlap * {numer + denom} DIV {numer} - size")
        )
        .select(
            "key", "copies", "size", "matches", "largest_partner", "crowd", "shared"
        )
    )


def assign_blocks(
    members: DataFrame, block_size: int, folder: str
) -> tuple[DataFrame, bool]:
    """Add each member's block index (``piece``) and its group's block count (``pieces``).

    Also return whether any group was split into multiple blocks.
    """
    members = materialize(members, "crowds", folder)
    num_slots = F.sum(ceil(col("size") / _SHINGLES_PER_PLACE))
    num_blocks = least(ceil(num_slots / block_size), count("*"))
    groups = members.groupBy("crowd").agg(num_blocks.alias("pieces"))
    large_groups, metrics = materialize_with_metrics(
        groups.filter("pieces > 1"),
        "large_crowds",
        count("*").alias("count"),
        folder=folder,
    )
    joined = members.join(large_groups, "crowd", "left").fillna(1, "pieces")
    return (
        joined.withColumn("piece", expr("pmod(xxhash64(key), pieces)")),
        metrics["count"] > 0,
    )


def partners(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return group pairs (``crowd``, ``other``) that may hold similar texts, including self-pairs.

    A pair of texts needs the smaller of its two ``matches`` counts, and more as their sizes get
    closer. Groups use the lowest requirement of any of their texts with a shared shingle. Only the
    few texts that could be the smaller side of a pair probe the index. The other group's block
    indices run from ``first`` to ``last``.
    """
    index = (
        members.withColumn("shingle", explode("shared"))
        .groupBy("shingle", "crowd", "pieces")
        .agg(
            count("*").alias("texts"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.max("largest_partner").alias("largest_partner"),
            F.min("matches").alias("matches"),
        )
    )
    numer, denom = threshold.as_integer_ratio()
    margin = (
        f"greatest(a.least * {denom} - least(b.most, a.largest_partner) * {numer}, 0)"
    )
    required = f"least(a.matches, b.matches) + {margin} * {numer} DIV {denom * (numer + denom)}"
    symmetric_pairs = ", ".join(
        f"struct({x}.crowd, {y}.crowd other, {y}.pieces, {x == 'a'} smaller, {required} needed)"
        for x, y in ("ab", "ba")
    )
    has_required_matches = " OR ".join(
        f"count_if({side}) >= min(needed) FILTER (WHERE {side})"
        for side in ("smaller", "NOT smaller")
    )
    return (
        index.filter("largest_partner >= least")
        .alias("a")
        .join(index.alias("b"), "shingle")
        .filter("a.crowd != b.crowd OR a.texts > 1")
        .filter(
            "b.least <= a.largest_partner AND a.least <= least(b.most, b.largest_partner)"
        )
        .selectExpr(f"inline(array({symmetric_pairs}))")
        .groupBy("crowd", "other", "pieces")
        .agg(expr(has_required_matches).alias("enough"))
        .filter("enough")
        .selectExpr("crowd", "other", "0L AS first", "pieces - 1 AS last")
    )


def in_tiles(texts: DataFrame, candidates: DataFrame, folder: str) -> DataFrame:
    """Join nodes to their texts, with one row per paired group's block ``first`` to ``last``."""
    candidates, metrics = materialize_with_metrics(
        candidates.select(*_CANDIDATE_COLUMNS),
        "meetings",
        count("*").alias("count"),
        folder=folder,
    )
    block = xxhash64("crowd", "piece")
    other_block = xxhash64("other", "other_piece")
    return (
        prefilter_by_keys(texts, candidates, ["key"], metrics["count"])
        .join(candidates.hint("shuffle_hash"), "key")
        .dropDuplicates(["key", "other"])
        .withColumn("other_piece", explode(sequence("first", "last")))
        .select(
            "key",
            "copies",
            "text",
            block.alias("block"),
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
        )
    )
