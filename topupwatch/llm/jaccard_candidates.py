"""Candidate generation for the Jaccard similarity join, with no false negatives.

Based on prefix filtering: given any global ordering of shingles, if two sets share at least ``k``
shingles and each drops its last ``k - m``, the remaining prefixes still share at least ``m``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    row_number,
    size,
)

from topupwatch.llm.shingles import compute_set_digests, compute_shingle_sets
from topupwatch.llm.tasks import (
    make_batch_udf,
    list_array,
    list_lengths,
    iter_text_slices,
)
from topupwatch.operators.joins import prefilter_by_key_bitmap, skew_join
from topupwatch.session import Materializer

# Prefixes are sized so that similar sets share at least this fraction of the required overlap.
_SCREENED_OVERLAP = Fraction(1, 5)
_SHINGLES_PER_BUCKET = 1 << 22
_MIN_BUCKETS = 1024
# Each text slice emits one row per bucket, so use larger slices than usual to pack rows better.
_SLICE_BYTES = 4 << 20
_POSTINGS_SCHEMA = "bucket long, shingles array<int>, holders array<long>, sharers array<long>, shares array<int>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the inclusive Jaccard ``threshold`` for similar texts."""

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def fingerprint_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and shingle set hash as two 64-bit columns."""

    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(batch, similarity.width)
        columns = [list_lengths(sets), *compute_set_digests(sets).T]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_key", "set_check"]
        )

    fingerprint_udf = make_batch_udf(
        fingerprint_batch, "n_shingles long, set_key long, set_check long"
    )
    return texts.select("doc_id", fingerprint_udf("text").alias("set")).select(
        "doc_id", "set.*"
    )


def filter_candidates(
    texts: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the distinct sets in ``classes`` that overlap enough with the union of all other sets.

    Prefixes are taken in hash order. Shingles are packed into one array per bucket for the shuffle,
    and a text slice emits each shingle at most twice, however many of its documents contain it.
    """
    total_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, math.ceil(total_shingles / _SHINGLES_PER_BUCKET))

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield _build_postings(
                    compute_shingle_sets(text_slice, similarity.width),
                    similarity.ratio,
                    n_buckets,
                )

    shared_counts = (
        texts.select("text")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_shared_shingles, "set_key long, n_shared long")
        .groupBy("set_key")
        .agg(F.sum("n_shared").alias("n_shared"))
    )
    # The lower bound comes from the smallest possible match, which is ``ratio`` times the set size.
    min_shared_ratio = similarity.ratio**2 * _SCREENED_OVERLAP
    has_min_overlap = F.col("n_shared") >= floor(
        F.col("n_shingles") * float(min_shared_ratio)
    )
    return (
        classes.join(shared_counts, "set_key").filter(has_min_overlap).drop("n_shared")
    )


def compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute each candidate's ``shingles`` from its text, which is smaller than the set."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(batch, similarity.width)
        return pa.StructArray.from_arrays(
            [compute_set_digests(sets)[:, 0], sets], ["key", "shingles"]
        )

    set_col = make_batch_udf(shingle_batch, "key long, shingles array<long>")(
        "text"
    ).alias("found")
    candidate_texts = prefilter_by_key_bitmap(texts, candidates, "doc_id").join(
        candidates, "doc_id"
    )
    sets = candidate_texts.select("doc_id", "set_key", set_col).groupBy("doc_id")
    matching_shingles = expr("if(found.key = set_key, found.shingles, NULL)")
    return sets.agg(first(matching_shingles, ignorenulls=True).alias("shingles"))


def build_prefix_index(
    sets: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Index enough of each set's rarest shingles that any two similar sets share at least one.

    Shingles that occur in only one set are excluded. Each row has ``doc_id``, ``n_shingles``,
    ``shingle``, its document frequency ``n_holders``, and its ``rank`` within the set by descending
    frequency. ``anchor`` is the minimum ``doc_id`` containing the set's most frequent indexed
    shingle, so near-duplicates tend to have the same anchor.
    """
    postings = sets.select("doc_id", size("shingles").alias("n_shingles"), "shingles")
    postings = postings.select(
        "doc_id", "n_shingles", explode("shingles").alias("shingle")
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("n_holders"), F.min("doc_id").alias("first_holder")
    )
    shared_shingles = store(doc_frequencies.filter("n_holders > 1"))
    postings = skew_join(
        postings, shared_shingles, ["shingle"], "inner", counted="n_holders"
    )

    freq_window = Window.partitionBy("doc_id").orderBy(desc("n_holders"), "shingle")
    ranked = postings.withColumn("rank", row_number().over(freq_window).cast("long"))
    ratio = similarity.ratio
    prefixes = ranked.filter(
        f"rank * {ratio.denominator} >= n_shingles * {ratio.numerator}L"
    )
    anchor = first("first_holder").over(
        freq_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return store(prefixes.withColumn("anchor", anchor).drop("first_holder"))


def _ceil_multiply(values: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-values * ratio.numerator // ratio.denominator)


def _build_postings(
    sets: pa.ListArray, ratio: Fraction, n_buckets: int
) -> pa.RecordBatch:
    """Build bucketed postings for prefix shingles, plus per-set counts of overflow postings."""
    sizes = list_lengths(sets)
    keys = compute_set_digests(sets)[:, 0]
    min_overlaps = _ceil_multiply(sizes, ratio)
    prefix_lengths = (
        sizes - min_overlaps + _ceil_multiply(min_overlaps, _SCREENED_OVERLAP)
    )
    unique_idx = np.unique(keys, return_index=True)[1]
    values = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    prefixes = [values[offsets[i] : offsets[i] + prefix_lengths[i]] for i in unique_idx]
    hashes = np.concatenate([values[:0], *prefixes])

    # Identify shingles by 31 hash bits within a bucket. Collisions can only cause false positives.
    codes = hashes % n_buckets << 32 | hashes >> 24 & 0x7FFFFFFF
    codes, set_keys, overflow = _truncate_postings(
        codes, np.repeat(keys[unique_idx], prefix_lengths[unique_idx])
    )
    overflow_keys, overflow_counts = np.unique(overflow, return_counts=True)
    order = np.argsort(overflow_keys % n_buckets)
    overflow_keys = overflow_keys[order]
    overflow_counts = overflow_counts[order]
    buckets = np.union1d(codes >> 32, overflow_keys % n_buckets)

    def group_by_bucket(bucket_ids: np.ndarray, items: np.ndarray) -> pa.ListArray:
        return list_array(
            np.diff(np.searchsorted(bucket_ids, buckets), append=len(items)), items
        )

    return pa.record_batch(
        {
            "bucket": buckets,
            "shingles": group_by_bucket(codes >> 32, codes.astype(np.int32)),
            "holders": group_by_bucket(codes >> 32, set_keys),
            "sharers": group_by_bucket(overflow_keys % n_buckets, overflow_keys),
            "shares": group_by_bucket(
                overflow_keys % n_buckets, overflow_counts.astype(np.int32)
            ),
        }
    )


def _count_shared_shingles(
    bucket: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the shingles in a bucket that each set shares with another set.

    At most two postings per shingle are carried between batches, so hot keys use no extra memory.
    """
    codes = set_keys = np.zeros(0, np.int64)
    for batch in bucket:
        columns = batch.select(["shingles", "holders", "sharers", "shares"]).columns
        shingles, batch_keys, overflow_keys, overflow_counts = (
            col.flatten().to_numpy() for col in columns
        )
        codes = np.append(codes, shingles)
        set_keys = np.append(set_keys, batch_keys)
        codes, set_keys, overflow = _truncate_postings(codes, set_keys)
        yield _count_by_set_key(
            np.append(overflow, np.repeat(overflow_keys, overflow_counts))
        )
    is_second = np.diff(codes, prepend=-1) == 0
    yield _count_by_set_key(set_keys[is_second | np.roll(is_second, -1)])


def _truncate_postings(
    codes: np.ndarray, set_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep at most two distinct set keys per shingle code, enough to prove that it is shared.

    Return the sorted codes, their set keys, and the set keys of the overflow postings.
    """
    order = np.argsort(codes)
    codes, set_keys = codes[order], set_keys[order]
    is_first = np.diff(codes, prepend=-1) != 0
    dedup_mask = is_first | (set_keys != set_keys[is_first][np.cumsum(is_first) - 1])
    codes = codes[dedup_mask]
    set_keys = set_keys[dedup_mask]
    is_first = is_first[dedup_mask]
    keep_mask = is_first | np.roll(is_first, 1)
    return codes[keep_mask], set_keys[keep_mask], set_keys[~keep_mask]


def _count_by_set_key(set_keys: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [*np.unique(set_keys, return_counts=True)], ["set_key", "n_shared"]
    )
