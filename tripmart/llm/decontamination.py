"""Detect benchmark contamination in training documents, including edited or reworded copies.

1. Count word frequencies over the corpus. An item's *seeds* are its bigrams and trigrams that are
   unlikely to occur by chance. Rarity is estimated from word frequencies rather than n-gram counts,
   so an item that leaked a million times keeps its seeds. More common bigrams are added until no
   copy that meets the score threshold can lose them all through substitutions or deletions.
2. Prefilter the corpus n-grams with a fixed-size, single-hash Bloom filter and join the remaining
   ones to the seeds. Both tables stay distributed.
3. Select passages with a rare seed hit, or a quorum of more common ones, and align each passage
   with its item.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    percent_rank,
    rank,
    size,
    sort_array,
    struct,
)

from tripmart.llm.alignment import MATCH_SCORE, align_with_min_score
from tripmart.llm.batches import (
    enumerate_groups,
    list_array,
    counts_to_offsets,
    map_texts,
    iter_sliced_batches,
)
from tripmart.llm.frequencies import HashCounts, count_hashes
from tripmart.llm.rows import (
    digest,
    key_type,
    select_keyed_texts,
    row_key,
    join_results,
    exclude_keys,
)
from tripmart.llm.words import ngrams, tokenize_alphanumeric
from tripmart.operators.joins import prefilter_by_keys
from tripmart.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

SEED_WIDTHS = (2, 3)
# An n-gram is rare if its probability under a unigram model is at most this value.
RARE_PROBABILITY = 1e-8
FILTER_BITS = 25

MIN_SCORE = 0.4
MIN_WORDS = 8
CONFIDENT_MATCH_WORDS = 25

_NGRAM_SCHEMA = "item BINARY, seed BIGINT, width BIGINT, place BIGINT, n_words BIGINT, log_chance DOUBLE"
_ALIGNMENT_TYPE = pa.struct([(name, pa.int64()) for name in ("points", "start", "end")])


def _extract_item_ngrams(
    batches: Iterator[pa.RecordBatch], frequencies: HashCounts
) -> Iterator[pa.RecordBatch]:
    total = frequencies.counters.sum(dtype=np.float64)
    for batch in iter_sliced_batches(batches):
        words = tokenize_alphanumeric(batch["text"])
        log_probs = np.log((frequencies.of(words.hashes) + 1.0) / (total + 1))
        for width in SEED_WIDTHS:
            item_ngrams = ngrams(words, width)
            row_idx, positions = enumerate_groups(np.diff(item_ngrams.offsets))
            starts = words.offsets[row_idx] + positions
            yield pa.record_batch(
                {
                    "item": batch["item"].take(row_idx),
                    "seed": item_ngrams.hashes,
                    "width": np.full(len(row_idx), width),
                    "place": positions,
                    "n_words": np.diff(words.offsets)[row_idx],
                    "log_chance": sum(log_probs[starts + i] for i in range(width)),
                }
            )


def _select_seeds(
    items: DataFrame, frequencies: HashCounts, min_raw_score: Column
) -> DataFrame:
    """Select each item's ``rare`` n-grams, plus enough bigrams that a copy retains a ``quorum``.

    Regardless of word frequency, the rarest half of an item's longest n-grams and the rarest third
    of the rest count as rare. Seeds are selected independently per item, so a passage counts for
    every item that shares it.
    """
    ngrams_df = items.mapInArrow(
        partial(_extract_item_ngrams, frequencies=frequencies), _NGRAM_SCHEMA
    )
    by_item = Window.partitionBy("item")
    by_rarity = Window.partitionBy("item", "width").orderBy("log_chance")
    among_rarest = percent_rank().over(by_rarity) <= expr("IF(longest, 1 / 2, 1 / 3)")
    # Each contiguous matching span has one fewer bigram than words, and each gap between spans
    # costs a word plus a 0.5 penalty. A copy that scores enough retains at least this many bigrams.
    min_intact = greatest(ceil((4 * min_raw_score - col("n_words") - 3) / 3), lit(1))
    quorum = least(ceil(min_intact / 2), greatest(ceil(min_intact / 4), lit(2)))
    # A copy's hits may be split across two adjacent buckets, one of which must reach the quorum.
    slack = min_intact - (2 * quorum - 1)
    is_quorum_seed = (col("width") == 2) & (
        rank().over(by_rarity) < col("n_words") - slack
    )
    return (
        ngrams_df.withColumn("longest", col("width") == F.max("width").over(by_item))
        .withColumn("rare", (exp("log_chance") <= RARE_PROBABILITY) | among_rarest)
        .withColumn("for_quorum", is_quorum_seed)
        .filter("rare OR for_quorum")
        .select("seed", "item", "place", "n_words", "rare", quorum.alias("quorum"))
    )


def _build_seed_filter(seeds: DataFrame, filter_bits: int) -> np.ndarray:
    """Build an int64-packed bitmap of ``2 ** filter_bits`` bits, indexed by each seed's low bits."""
    bitmap = np.zeros(max((1 << filter_bits) // 64, 1), np.int64)
    masks = (
        seeds.groupBy(expr(f"shiftright(seed, 6) & {len(bitmap) - 1}").alias("index"))
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[masks["index"].to_numpy()] = masks["bits"].to_numpy()
    return bitmap


def _find_candidate_hits(
    batches: Iterator[pa.RecordBatch], seed_filter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in iter_sliced_batches(batches):
        words = tokenize_alphanumeric(batch["text"])
        for width in SEED_WIDTHS:
            hashes, offsets = ngrams(words, width)
            bits = seed_filter[(hashes >> 6) & (len(seed_filter) - 1)]
            hit_idx = np.flatnonzero((bits >> (hashes & 63)) & 1)
            row_idx = np.searchsorted(offsets, hit_idx, "right") - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_idx),
                    "seed": hashes[hit_idx],
                    "position": hit_idx - offsets[row_idx],
                }
            )


def _locate_passages(hits: DataFrame) -> DataFrame:
    """Group hits into candidate word spans per document, padded by the item length on each side."""
    item_start = col("position") - col("place")
    return (
        hits.groupBy("key", "item", "n_words", floor(item_start / col("n_words")))
        .agg(
            greatest(F.min(item_start) - col("n_words"), lit(0)).alias("start"),
            (F.max(item_start) + 2 * col("n_words")).alias("end"),
            expr("any(rare) OR count(*) >= min(quorum) AS enough"),
        )
        .filter("enough")
        .groupBy("key")
        .agg(collect_list(struct("item", "start", "end")).alias("marks"))
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_sliced_batches(batches):
        words = tokenize_alphanumeric(batch["text"]).split()
        spans = batch["marks"].flatten()
        row_idx, _ = enumerate_groups(batch["marks"].value_lengths().to_numpy())
        bounds = zip(
            row_idx, spans.field("start").to_pylist(), spans.field("end").to_pylist()
        )
        passages = [words[row][start:end] for row, start, end in bounds]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                "item": spans.field("item"),
                "offset": spans.field("start"),
                "passage": list_array(
                    np.concatenate(passages),
                    counts_to_offsets(list(map(len, passages))),
                ),
            }
        )


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, filter_bits: int, folder: str
) -> DataFrame:
    """Return each tokenized candidate ``passage`` with its ``item`` and word ``offset``."""
    key_ddl = f"key {key_type(texts)}"
    hits = texts.mapInArrow(
        partial(
            _find_candidate_hits, seed_filter=_build_seed_filter(seeds, filter_bits)
        ),
        f"{key_ddl}, seed BIGINT, position BIGINT",
    ).join(seeds, "seed")
    spans, metrics = materialize_with_metrics(
        _locate_passages(hits), "marked", count("*").alias("count"), folder=folder
    )
    return (
        prefilter_by_keys(texts, spans, ["key"], metrics["count"])
        .join(spans.hint("shuffle_hash"), "key")
        .mapInArrow(
            _extract_passages,
            f"{key_ddl}, item BINARY, offset BIGINT, passage ARRAY<BIGINT>",
        )
    )


def _align_all(items: pa.Array, passages: pa.Array, points: pa.Array) -> pa.Array:
    rows = zip(items.to_numpy(False), passages.to_numpy(False), points.to_pylist())
    return pa.array(
        [tuple(align_with_min_score(*row)) for row in rows], _ALIGNMENT_TYPE
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_score: float = MIN_SCORE,
    min_words: int = MIN_WORDS,
    sure_words: int = CONFIDENT_MATCH_WORDS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Return ``key``, ``item_id``, ``score``, ``start_word`` and ``end_word`` for each item match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Case and punctuation are ignored. The
    raw alignment score adds 1 per matching word and subtracts 0.5 per substitution, insertion or
    deletion. ``score`` is the raw score divided by the item's word count, or 1 for a verbatim copy.
    A match requires ``min_score`` and a raw score of at least ``min_words``; shorter items must
    match verbatim. A raw score of ``sure_words`` is always sufficient, which catches excerpts of
    long items. Ties are broken by earliest position. Only passages with seed hits are aligned, so a
    copy that preserves almost no bigrams (e.g. with an insertion after every word) can be missed.

    Items that are null or have fewer than two words never match. Repeated items are deduplicated.
    ``filter_bits`` is log2 of the filter size and doesn't affect the result; allow at least ten
    bits per seed.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    items_with_ids = select_keyed_texts(benchmark, "item_id", "text").select(
        col("key.id").alias("item_id"), digest("text").alias("item"), "text"
    )
    items = items_with_ids.select("item", "text").distinct()
    item_words = map_texts(
        lambda batch: list_array(*tokenize_alphanumeric(batch)), "ARRAY<BIGINT>", "text"
    )
    align_udf = arrow_udf(_align_all, "points BIGINT, start BIGINT, end BIGINT")
    raw_score = col("found.points") / MATCH_SCORE
    n_words = col("n_words")
    min_raw_score = greatest(
        least(min_score * n_words, lit(sure_words)), lit(min_words)
    )
    min_raw_score = least(min_raw_score, n_words)
    span = struct(
        (col("offset") + col("found.start")).alias("start_word"),
        (col("offset") + col("found.end")).alias("end_word"),
    )
    frequencies = count_hashes(texts, lambda batch: tokenize_alphanumeric(batch).hashes)
    with scratch_folder(docs.sparkSession) as folder:
        seeds = materialize(
            _select_seeds(items, frequencies, min_raw_score), "seeds", folder
        )
        tokenized = materialize(
            items.select("item", item_words.alias("words")), "items", folder
        )
        matches = (
            _find_candidate_passages(texts, seeds, filter_bits, folder)
            .join(tokenized, "item")
            # Repartition to avoid alignment skew when one item appears in many documents.
            .repartition("key", "item", "offset")
            .withColumn("n_words", size("words"))
            .withColumn(
                "found",
                align_udf.asNondeterministic()(
                    "words", "passage", min_raw_score * MATCH_SCORE
                ),
            )
            .filter(raw_score >= min_raw_score)
            .groupBy("key", "item")
            .agg(
                F.max(raw_score / n_words).alias("score"),
                min_by(span, struct(-raw_score, span)).alias("place"),
            )
            .join(items_with_ids.select("item", "item_id").distinct(), "item")
        )
        return materialize(
            matches.select("key", "item_id", "score", "place.*"), "matches"
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches`` from ``find_benchmark_matches``, sorted by item.

    Null or empty texts never match. Each row is evaluated on its own text, regardless of its ID.
    """
    match = struct("item_id", "score", "start_word", "end_word")
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, id_column, text_column, **options)
        .groupBy("key")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    return join_results(
        docs,
        row_key(id_column, text_column),
        matches_by_doc,
        lambda result: {
            "contaminated": result["matches"].isNotNull(),
            "matches": coalesce(result["matches"], array()),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_benchmark_matches`` finds no match."""
    matches = find_benchmark_matches(docs, benchmark, id_column, text_column, **options)
    return exclude_keys(docs, row_key(id_column, text_column), matches)
