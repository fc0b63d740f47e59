"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus to order them by ascending frequency.
2. Select a prefix of rare shingles for each distinct text, choosing its length by estimated cost.
3. Put texts with overlapping prefixes in candidate groups (``crowd``), split into bounded blocks.
4. Pair blocks into tiles if their groups share enough prefix shingles for some text pair to match.
5. Count shared prefix shingles per pair in each tile; verify qualifying pairs on their full sets.

Only prefixes are indexed, and only texts assigned to a tile are read again. Each pair is evaluated
in a single tile and is never materialized as a row.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from tripmart.llm.batches import list_array, counts_to_offsets, map_texts
from tripmart.llm.crowds import (
    assign_blocks,
    assign_candidate_groups,
    in_tiles,
    partners,
)
from tripmart.llm.frequencies import DEFAULT_COUNTER_BITS, count_hashes
from tripmart.llm.groups import (
    compare_tiles,
    find_connected_components,
    collapse_exact_duplicates,
    assign_duplicate_groups,
    tile_pair_mask,
    tile_sides,
)
from tripmart.llm.prefixes import PrefixFilter, distinct_shingles
from tripmart.llm.rows import (
    digest,
    select_keyed_texts,
    deduplicate_by_key,
    row_key,
    join_results,
    exclude_keys,
)
from tripmart.runtime.scratch import materialize, scratch_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_TEXTS = 512

_PROFILE_SCHEMA = "size BIGINT, matches INT, rarest INT, prefix ARRAY<BIGINT>"


def _profile_texts(prefix_filter: PrefixFilter, texts: pa.Array) -> pa.Array:
    shingle_sets = prefix_filter.sets_of(texts)
    prefixes = [shingle_set.prefix for shingle_set in shingle_sets]
    fields = [
        pa.array(
            [len(shingle_set.shingles) for shingle_set in shingle_sets], pa.int64()
        ),
        pa.array([shingle_set.matches for shingle_set in shingle_sets], pa.int32()),
        pa.array([shingle_set.rarest for shingle_set in shingle_sets], pa.int32()),
        list_array(
            np.concatenate(prefixes), counts_to_offsets(list(map(len, prefixes)))
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["size", "matches", "rarest", "prefix"])


def _find_similar_pairs(
    prefix_filter: PrefixFilter, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    shingle_sets, (left, right) = prefix_filter.sets_of(
        tile["text"].combine_chunks()
    ), tile_sides(tile)
    return prefix_filter.similar_pairs(
        shingle_sets, left, right, tile_pair_mask(left, right)
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Finds similarity links between materialized nodes and returns them as tile results."""

    texts: DataFrame
    prefix_filter: PrefixFilter
    block_texts: int
    folder: str

    def links(self, nodes: DataFrame, count_links: bool) -> DataFrame:
        threshold = self.prefix_filter.threshold
        members = assign_candidate_groups(nodes, threshold, self.folder).withColumn(
            "connected", lit(False)
        )
        assignments, any_split = assign_blocks(members, self.block_texts, self.folder)
        known_links = []
        if any_split and not count_links:
            known_links = [self._links_of_adjacent_blocks(assignments)]
            regrouped = self._with_connected_crowds(
                assignments.drop("pieces", "piece"), *known_links
            )
            assignments, _ = assign_blocks(regrouped, self.block_texts, self.folder)
        group_pairs = partners(assignments, threshold)
        candidates = assignments.join(group_pairs, "crowd").filter(
            "NOT connected OR crowd != other"
        )
        return reduce(DataFrame.union, known_links, self._compared(candidates))

    def _links_of_adjacent_blocks(self, assignments: DataFrame) -> DataFrame:
        """Compare each block with itself and the next to connect near-duplicates in linear time."""
        candidates = assignments.filter("pieces > 1").selectExpr(
            "*",
            "crowd other",
            "greatest(piece - 1, 0) first",
            "least(piece + 1, pieces - 1) last",
        )
        return materialize(self._compared(candidates), "adjacent_links", self.folder)

    def _with_connected_crowds(self, members: DataFrame, links: DataFrame) -> DataFrame:
        """Make each large connected component a candidate group that skips internal comparisons."""
        roots = find_connected_components(links, self.folder)
        large_components = (
            roots.groupBy("root").count().filter(col("count") >= self.block_texts)
        )
        return (
            members.join(roots, "key", "left")
            .withColumn("root", coalesce("root", "key"))
            .join(
                materialize(large_components, "connected", self.folder), "root", "left"
            )
            .withColumn("connected", col("count").isNotNull())
            .withColumn("crowd", expr("IF(connected, xxhash64(root), crowd)"))
            .select(members.columns)
        )

    def _compared(self, candidates: DataFrame) -> DataFrame:
        tiles = in_tiles(self.texts, candidates, self.folder)
        return compare_tiles(
            tiles, ["low", "high"], partial(_find_similar_pairs, self.prefix_filter)
        )


def similar_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    block_texts: int = BLOCK_TEXTS,
    counter_bits: int = DEFAULT_COUNTER_BITS,
) -> DataFrame:
    """Return ``key``, ``size``, ``rows``, ``n_links`` and ``leader`` per distinct (id, text).

    Two rows are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. Text is tokenized on ASCII whitespace, A to Z are lowercased, and
    shingles are compared by 64-bit hash. A text shorter than ``shingle_words`` forms a single
    shingle, and texts with no words are omitted.

    Counting links compares every near-duplicate pair, in tiles distributed across the cluster. If
    ``count_links`` is false, ``n_links`` is omitted and already connected texts aren't compared.

    ``block_texts`` bounds per-task memory. ``counter_bits`` sizes the frequency table; more
    counters give more selective prefixes in a large corpus. Neither affects the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must be in (0, 1], and a shingle needs a word")
    texts = select_keyed_texts(docs, id_column, text_column)
    frequencies = count_hashes(
        texts,
        lambda batch: np.concatenate(distinct_shingles(batch, shingle_words)),
        counter_bits,
    )
    threshold_fraction = Fraction(threshold).limit_denominator(10_000)
    prefix_filter = PrefixFilter(shingle_words, threshold_fraction, frequencies)
    with scratch_folder(docs.sparkSession) as folder:
        profile = map_texts(
            partial(_profile_texts, prefix_filter), _PROFILE_SCHEMA, "text"
        )
        members = texts.select(
            "key", digest("text").alias("content"), profile.alias("profile")
        )
        members = members.select("key", "content", "profile.*").filter("size > 0")
        members = materialize(members, "profiles", folder)
        # Numeric ids keep the index small. They are nondeterministic, so materialize before use.
        nodes = collapse_exact_duplicates(members).withColumn(
            "node", monotonically_increasing_id()
        )
        nodes = materialize(nodes, "nodes", folder)
        links = _SimilaritySearch(texts, prefix_filter, block_texts, folder).links(
            nodes, count_links
        )
        groups = assign_duplicate_groups(
            members.select("key", "content", "size"), nodes, links, folder
        )
        return materialize(
            groups if count_links else groups.drop("n_links"), "similar_groups"
        )


def jaccard_join(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id`` to ``docs``; see ``similar_groups``.

    ``n_links`` counts the other directly linked rows, including duplicates. ``component_id`` is
    the minimum id in the connected component; it is null only if all of those ids are null. A text
    that is null or has no words has no shingles and no links.
    """
    return join_results(
        docs,
        row_key(id_column, text_column),
        similar_groups(docs, id_column, text_column, count_links=True, **options),
        lambda result: {
            "n_shingles": coalesce(result["size"], lit(0)),
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": coalesce(result["leader"]["id"], col(id_column)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) from each of the ``similar_groups``.

    Duplicate rows are reduced to one. Rows with no words belong to no group and are all kept.
    """
    key = row_key(id_column, text_column)
    groups = similar_groups(docs, id_column, text_column, count_links=False, **options)
    unique_docs = exclude_keys(docs, key, groups.filter("key != leader OR rows > 1"))
    return unique_docs.union(
        deduplicate_by_key(docs, key, groups.filter("key = leader AND rows > 1"))
    )
