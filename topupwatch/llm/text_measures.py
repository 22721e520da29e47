"""Text quality metrics built from native Spark functions. Null text is treated as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    char_length,
    coalesce,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from topupwatch.llm.expressions import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3


def build_text_metrics(text: Column) -> dict[str, Column]:
    """Return metric expressions for ``text``, keyed by name. Each is evaluated only where used.

    ``n_words``, ``word_chars``  words delimited by ASCII whitespace, and their total code points.
    ``n_symbols``                characters typical of markup rather than prose.
    ``n_lines``                  lines containing at least one word.
    ``n_dup_lines``              non-blank lines that duplicate an earlier line.
    ``n_repeat_words``           words covered by a trigram that occurs more than once.
    """
    text = coalesce(text, lit(""))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": size(words),
        "word_chars": char_length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": let(words, _repeated_words),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    For speed, n-grams are sorted by hash first. Only those sharing a hash are then sorted by text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("wording"), start.alias("start")
        )

    hashed = transform(
        sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE), pack_hash_and_start
    )
    candidates = _filter_duplicates_by_key(
        hashed, lambda packed: shiftright(packed, 32)
    )
    starts = transform(
        candidates, lambda packed: packed.bitwiseAND(0x7FFFFFFF).cast("int")
    )
    repeats = _filter_duplicates_by_key(
        transform(starts, build_ngram_struct), lambda ngram: ngram.wording
    )
    covered = transform(
        repeats.start, lambda start: sequence(start, start + REPEAT_NGRAM_SIZE - 1)
    )
    n_covered = size(array_distinct(flatten(covered)))
    return when(size(words) > REPEAT_NGRAM_SIZE, n_covered).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep elements whose ``key`` occurs more than once. Elements must sort by their key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
