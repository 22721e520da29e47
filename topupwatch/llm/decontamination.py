"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

All word n-grams of all benchmark items are added to one automaton. Each document is normalised and
scanned once, map-side and without a shuffle, and the matches are mapped back to offsets in the
original text.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate, repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from topupwatch.llm.tasks import WorkerResource, make_row_udf, with_struct_fields
from topupwatch.llm.words import folded_words, merge_ranges, word_offsets
from topupwatch.operators.joins import lookup_join
from topupwatch.session import materialize, scratch_tables

# An automaton uses about 150 times its input size in memory, in every Python worker.
AUTOMATON_TEXT_BYTES = 2 << 20

# A word is encoded as its frequency rank in 7-bit digits, with flags on the first and last digits.
_DIGIT_BITS = 7
_FIRST_DIGIT = 0x80
_LAST_DIGIT = 0x100
_UNKNOWN_WORD_CODE = chr(0x200)

_HITS_TYPE = "array<struct<first_word: long, end_word: long, start: long, stop: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hits {_HITS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 13,
    least_share: float = 0.05,
    text_col: str = "text",
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``fields`` of ``benchmark`` items.

    An n-gram is ``ngram_size`` consecutive words from one field, such as a question or an answer,
    or the entire field if it is shorter. Matching ignores ASCII case and ASCII punctuation.
    The added columns are:

    ``n_words``, ``n_hit``  the word count, and the number of words covered by a matching n-gram.
    ``item_ids``            the ``item_id`` of each matched item, as sorted strings.
    ``hits``                the matched spans, as end-exclusive word and code point offsets.
    ``contaminated``        whether the matched word ratio is nonzero and at least ``least_share``.

    Null and empty texts have no words, in both inputs. Items with a null id match but aren't
    listed, and duplicate items count once. Duplicate documents are preserved, as are other columns
    unless an output column shares their name.

    The benchmark's size is checked before broadcasting. If it exceeds ``automaton_text_bytes``, it
    is hash-partitioned into shards of about that size, which doesn't affect the result. Each shard
    takes one pass over the texts and persists only its hits. The documents are shuffled at most
    once, to join with those hits.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(1, math.ceil(total_bytes / automaton_text_bytes))

    def build_scanner(shard: int) -> WorkerResource:
        in_shard = pmod(xxhash64("text"), lit(n_shards)) == shard
        shard_items = items.filter(in_shard & (col("text") != "")).distinct().collect()
        return WorkerResource(
            spark, _BenchmarkScanner, [tuple(item) for item in shard_items], ngram_size
        )

    scanner = build_scanner(0)
    scanned = _scan(docs, scanner, text_col)
    if n_shards > 1:
        digest = sha2(text_col, 256).alias("digest")
        texts = docs.select(digest, col(text_col).alias("text"))
        prior_hits = _find_hits_by_digest(texts, map(build_scanner, range(1, n_shards)))
        joined = lookup_join(
            docs.select(digest, struct("*").alias("doc")), prior_hits, ["digest"]
        )
        findings = _scan(joined, scanner, col("doc")[text_col], "item_ids", "hits")
        result_cols = findings.drop("digest", "doc").columns
        scanned = findings.select(
            *(
                c if c in result_cols else col("doc")[c].alias(c)
                for c in scanned.columns
            )
        )
    return scanned.withColumn("contaminated", _meets_threshold(least_share))


def _find_hits_by_digest(
    texts: DataFrame, scanners: Iterable[WorkerResource]
) -> DataFrame:
    """Combine ``item_ids`` and ``hits`` across all scanners for each ``digest`` with a match."""
    with scratch_tables(texts.sparkSession, "benchmark-parts") as write_scratch:
        shard_hits = (
            _scan(texts, scanner, "text").filter("n_hit > 0") for scanner in scanners
        )
        staged = (
            write_scratch(df.select("digest", "item_ids", "hits").distinct())
            for df in shard_hits
        )
        agg_exprs = (
            flatten(collect_list(name)).alias(name) for name in ("item_ids", "hits")
        )
        hits_by_digest = (
            reduce(DataFrame.union, staged).groupBy("digest").agg(*agg_exprs)
        )
        return materialize(hits_by_digest, "benchmark-hits")


def _scan(
    docs: DataFrame, scanner: WorkerResource, *columns: Column | str
) -> DataFrame:
    scan_udf = make_row_udf(
        lambda *values: scanner.get().scan(*values), _FINDINGS_SCHEMA
    )
    return with_struct_fields(docs, scan_udf(*columns), _FINDINGS_SCHEMA)


def _meets_threshold(least_share: float) -> Column:
    """Check the matched word ratio, using integer arithmetic so the exact threshold qualifies."""
    threshold = Fraction(least_share).limit_denominator(1_000_000)
    n_hit = col("n_hit")
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )


def _encode_word_rank(rank: int) -> str:
    """Encode ``rank`` as a self-synchronizing code, so matches always align with whole words."""
    shifts = range(0, max(rank.bit_length(), 1), _DIGIT_BITS)
    digits = [(rank >> shift) % (1 << _DIGIT_BITS) for shift in shifts]
    digits[0] |= _FIRST_DIGIT
    digits[-1] |= _LAST_DIGIT
    return "".join(map(chr, digits))


class _BenchmarkScanner:
    """An Aho-Corasick matcher for a set of benchmark items.

    Words are mapped to variable-length codes, shortest for the most frequent. This needs a quarter
    of the states that raw text would, and no state has more than 256 transitions to search.
    """

    def __init__(self, items: list[tuple[str | None, str]], ngram_size: int) -> None:
        counts = Counter(word for _, text in items for word in folded_words(text))
        self._codes = {
            word: _encode_word_rank(rank)
            for rank, (word, _) in enumerate(counts.most_common())
        }
        # The payload holds an n-gram's length and first item id; few n-grams occur in other items.
        self._automaton = ahocorasick.Automaton()
        self._other_items = defaultdict(set)
        for item_id, text in items:
            codes = self._coded(text)
            payload = min(ngram_size, len(codes)), item_id
            for start in range(max(len(codes) - ngram_size + 1, 1) if codes else 0):
                ngram = "".join(codes[start : start + ngram_size])
                if self._automaton.exists(ngram):
                    self._other_items[ngram].add(item_id)
                else:
                    self._automaton.add_word(ngram, payload)
        self._automaton.make_automaton()

    def scan(
        self,
        text: str | None,
        prior_item_ids: Sequence[str] | None = None,
        prior_hits: Sequence[dict] | None = None,
    ) -> tuple:
        """Scan one text and merge its matches with those from earlier passes."""
        codes = self._coded(text)
        spans = [(hit["first_word"], hit["end_word"]) for hit in prior_hits or ()]
        matches = list(self._automaton.iter("".join(codes))) if self._codes else []
        if not matches and not spans:
            return len(codes), 0, [], []

        code_offsets = list(accumulate(map(len, codes), initial=0))
        item_by_ngram = {}
        for last_char_index, (length, item_id) in matches:
            end = bisect_left(code_offsets, last_char_index + 1)
            spans.append((end - length, end))
            item_by_ngram["".join(codes[end - length : end])] = item_id
        other_item_ids = (self._other_items.get(ngram, ()) for ngram in item_by_ngram)
        item_ids = set(item_by_ngram.values()).union(
            prior_item_ids or (), *other_item_ids
        ) - {None}
        offsets = word_offsets(text)
        hits = [
            (a, b, offsets[a][0], offsets[b - 1][1]) for a, b in merge_ranges(spans)
        ]
        return (
            len(codes),
            sum(end - start for start, end, _, _ in hits),
            sorted(item_ids),
            hits,
        )

    def _coded(self, text: str | None) -> list[str]:
        return list(
            map(self._codes.get, folded_words(text), repeat(_UNKNOWN_WORD_CODE))
        )
