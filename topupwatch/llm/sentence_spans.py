"""Passage-level corpus deduplication using a sliding window of sentences.

A span starts at every sentence. All spans are hashed and joined to the first occurrence of each
hash, and sentences within later occurrences are removed. The join uses only hashes and word
offsets; document text is shuffled at most once, to join it with the ranges to remove.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from topupwatch.llm.tasks import make_batch_udf, make_row_udf
from topupwatch.llm.words import merge_ranges
from topupwatch.operators.joins import skew_join
from topupwatch.session import materialize, scratch_tables

# A sentence ends at a newline, a full-width terminator, or a terminator followed by whitespace.
_SENTENCE_END_RE = re.compile(r"""[.!?…]["')\]»”’]*\s+|[。！？\n]\s*""")
_WORD_RE = re.compile(r"\S+")
_DIGEST_BYTES = 12
_SPANS_TYPE = (
    "array<struct<digest: binary, start: int, stop: int, seen_in_text: boolean>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "digest": pa.binary(),
            "start": pa.int32(),
            "stop": pa.int32(),
            "seen_in_text": pa.bool_(),
        }
    )
)
_RANGES_TYPE = "array<struct<start: int, stop: int>>"
_MAX_ID_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings. A span is ``sentences`` consecutive sentences, adjusted for word count.

    Spans are extended to at least ``min_words``, since very short sentences recur by chance. They
    end early on reaching ``enough_words``, so passages of one or two long sentences also match.

    A passage pasted mid-sentence may not contain a complete span. To detect it, spans longer than
    ``edge_words`` are also matched on a prefix of that length, and longer sentences on a suffix
    and on interior windows. This finds every duplicate passage longer than twice ``edge_words``.
    If ``edge_words`` is ``None``, only whole sentences are compared and removed.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    edge_words: int | None = 25

    def __post_init__(self) -> None:
        min_words_limit = min(self.enough_words, self.edge_words or self.enough_words)
        if self.sentences < 1 or not 1 <= self.min_words <= min_words_limit:
            raise ValueError(
                "a span needs a sentence, and min_words must be its least size"
            )

    def spans(self, text: str) -> Iterator[tuple[bytes, int, int, bool]]:
        """Yield each span's hash, its word range, and whether it occurs earlier in ``text``."""
        sentences = [
            text[a:b].lower().split()
            for a, b in pairwise(find_sentence_boundaries(text))
        ]
        words = list(chain.from_iterable(sentences))
        seen = set()
        for start, stop in sorted(
            set(self._ranges(words, [0, *accumulate(map(len, sentences))]))
        ):
            digest = xxh3_128_digest(" ".join(words[start:stop]).encode())[
                :_DIGEST_BYTES
            ]
            yield digest, start, stop, digest in seen
            seen.add(digest)

    def _ranges(self, words: list[str], bounds: list[int]) -> Iterator[tuple[int, int]]:
        window_size = self.edge_words or len(words) + 1
        for i, (start, stop) in enumerate(pairwise(bounds)):
            end_idx = max(
                i + self.sentences, bisect_left(bounds, start + self.min_words)
            )
            end_idx = min(end_idx, bisect_left(bounds, start + self.enough_words))
            if end_idx < len(bounds):
                yield start, bounds[end_idx]
            if start + window_size <= bounds[min(end_idx, len(bounds) - 1)]:
                yield start, start + window_size
            if stop - start > window_size:
                yield stop - window_size, stop
            if stop - start > 2 * window_size:
                anchors = (
                    start + pos
                    for pos in _find_minimizers(
                        words[start : stop - window_size], window_size
                    )
                )
                yield from ((pos, pos + window_size) for pos in anchors)


def _find_minimizers(words: list[str], window_size: int) -> list[int]:
    """Return the distinct positions of the minimum-hash word in each sliding window (winnowing)."""
    windows = sliding_window_view(
        np.array([crc32(word.encode()) for word in words], np.uint32), window_size
    )
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows))).tolist()


def find_sentence_boundaries(text: str) -> list[int]:
    """Return sentence start offsets and the final end offset. Sentences keep trailing whitespace."""
    start = len(text) - len(text.lstrip())
    bounds = [start, *(match.end() for match in _SENTENCE_END_RE.finditer(text, start))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def remove_repeated_spans(
    docs: DataFrame,
    config: SpanConfig = SpanConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate spans from ``text`` and record their ranges in a ``removed`` column.

    Matching ignores case and whitespace. The occurrence kept is the earliest one in the document
    with the lowest integer id; null ids sort last, and tied rows each keep their own. ``removed``
    holds ``start`` and ``stop`` as code point offsets into the original text.

    All rows are preserved, including duplicates. Text that is null, empty or shorter than a span
    is unchanged, and fully duplicated text becomes empty. Other columns are preserved, but an
    existing ``removed`` column is replaced.
    """
    doc_key = struct(
        coalesce(col(doc_id).cast("long"), lit(_MAX_ID_SENTINEL)).alias("place"),
        xxhash64(text).alias("text_hash"),
    ).alias("owner")
    ranges_df = _find_duplicate_ranges(
        docs.select(doc_key, col(text).alias("text")), config
    )
    joined_df = docs.select(struct("*").alias("doc"), doc_key).join(
        ranges_df, "owner", "left"
    )

    original_text = col("doc")[text]
    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF in a downstream text filter.
    remove_udf = make_row_udf(
        _remove_ranges, f"text string, removed {_RANGES_TYPE}"
    ).asNondeterministic()
    joined_df = joined_df.withColumn(
        "cut", remove_udf(when(col("cuts").isNotNull(), original_text), "cuts")
    )
    columns: dict[str, Column] = {
        name: col("doc")[name] for name in docs.drop("removed").columns
    }
    # Spark resolves column names case-insensitively, so resolve the column to replace the same way.
    (resolved_name,) = set(docs.columns) - set(docs.drop(text).columns)
    columns |= {
        resolved_name: coalesce("cut.text", original_text),
        "removed": col("cut.removed"),
    }
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))


def _find_duplicate_ranges(docs: DataFrame, config: SpanConfig) -> DataFrame:
    """Return the word ranges of duplicate spans for each ``owner`` that has any."""
    spans_udf = make_batch_udf(
        lambda batch: pa.array(
            [list(config.spans(t)) for t in batch.to_pylist()], _ARROW_SPANS_TYPE
        ),
        _SPANS_TYPE,
    )
    with scratch_tables(docs.sparkSession, "sentence-spans") as store:
        spans_df = store(docs.select("owner", inline(spans_udf("text"))))
        counts_df = spans_df.groupBy("digest").agg(
            count("*").alias("occurrences"), F.min("owner.place").alias("first_place")
        )
        repeated_digests_df = store(counts_df.filter("occurrences > 1"))
        matched_df = skew_join(
            spans_df, repeated_digests_df, ["digest"], "inner", counted="occurrences"
        )
        duplicates_df = matched_df.filter("owner.place > first_place OR seen_in_text")
        ranges_df = duplicates_df.groupBy("owner").agg(
            collect_set(struct("start", "stop")).alias("cuts")
        )
        return materialize(store(ranges_df), "span-cuts")


def _remove_ranges(
    text: str | None, cuts: list[dict[str, int]] | None
) -> tuple[str | None, list[tuple]]:
    if not cuts:
        return None, []
    sentences = pairwise(find_sentence_boundaries(text))
    offsets = [
        word.start()
        for bounds in sentences
        for word in _WORD_RE.finditer(text, *bounds)
    ]
    offsets.append(len(text))
    word_ranges = merge_ranges((span["start"], span["stop"]) for span in cuts)
    char_ranges = [(offsets[start], offsets[stop]) for start, stop in word_ranges]

    segments, position = [], 0
    for start, stop in char_ranges:
        segment = text[position:start]
        removed_text = text[start:stop]
        if stop == len(text):
            segment = segment.rstrip()
        elif segment.strip() and "\n" in removed_text and not segment.endswith("\n"):
            # Preserve the line break so that separate lines aren't joined.
            segment = segment.rstrip() + "\n"
        segments.append(segment)
        position = stop
    return "".join([*segments, text[position:]]), char_ranges
