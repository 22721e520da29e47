"""Quality rules, applied as a cascade that short-circuits on the first rejection.

Rule order affects the cost but not whether a document passes. Rules are therefore profiled on a
sample and ordered by rejections per unit cost. The cascade is a single ``CASE`` expression of
built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    exists,
    lit,
    lower,
    rand,
    reflect,
    regexp_count,
    struct,
    when,
)

from topupwatch.llm.expressions import let
from topupwatch.llm.text_measures import build_text_metrics

# Common English insults. Rejection is based on their density, not on a single occurrence.
INSULTS = (
    "bastard clown cretin disgusting dumb idiot imbecile jerk loser moron pathetic scum stupid "
    "trash worthless"
).split()


class Rule(NamedTuple):
    """A named predicate that rejects a document when true. Null is treated as false."""

    name: str
    rejects: Column


class CascadeStep(NamedTuple):
    """A rule with its time per document and its rejection rate on the documents that reach it."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


def build_base_rules(measures: Mapping[str, Column]) -> list[Rule]:
    """Build the minimum quality rules: at least 50 words, of which at most half are repeats."""
    return [
        Rule("too_few_words", measures["n_words"] < 50),
        Rule("repeated_phrases", 2 * measures["n_repeat_words"] > measures["n_words"]),
    ]


def build_standard_rules(
    text: str = "text", measures: Mapping[str, Column] | None = None
) -> list[Rule]:
    """Build quality rules for prose in any language with space-delimited words.

    ``measures`` defaults to the output of ``build_text_metrics``; pass precomputed columns to
    reuse them.
    """
    content = col(text)
    measures = measures or build_text_metrics(content)
    length = char_length(content).cast("long")

    def count_matches(pattern: str) -> Column:
        return regexp_count(content, lit(pattern)).cast("long")

    def exceeds_density(count: Column, min_count: int, words_per_match: int) -> Column:
        return let(
            count,
            lambda n: (n >= min_count) & (n * words_per_match > measures["n_words"]),
        )

    lowercase_text = lower(content)
    has_insult = let(
        lowercase_text, lambda s: exists(lit(INSULTS), lambda word: s.contains(word))
    )
    n_insults = count_matches(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b")
    return [
        *build_base_rules(measures),
        Rule("repeated_lines", 2 * measures["n_dup_lines"] > measures["n_lines"]),
        Rule(
            "many_symbols",
            exceeds_density(measures["n_symbols"], min_count=10, words_per_match=5),
        ),
        Rule("overlong_words", length > 20 * measures["n_words"]),
        Rule("mostly_capitals", 5 * count_matches(r"\p{Lu}") > 2 * length),
        Rule("mostly_digits", 2 * count_matches("[0-9]") > length),
        Rule("placeholder_text", lowercase_text.contains("lorem ipsum")),
        Rule(
            "insults",
            has_insult & exceeds_density(n_insults, min_count=3, words_per_match=100),
        ),
    ]


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per unit cost, measured on about ``sample_rows`` documents.

    Rules are chosen greedily, each scored on the documents that pass the earlier ones, so
    redundant rules run later. Rules that reject nothing are ordered by cost. If the input is
    empty, the original order is preserved.
    """
    if not rules:
        return []
    # Unlike ``sample``, a filter is applied before any derived columns in ``docs`` are computed.
    sample_df = docs.filter(rand(seed=0) * docs.count() < sample_rows)
    trials_df = sample_df.select(
        array(*(_evaluate_with_timing(rule) for rule in rules)).alias("trials")
    )
    timing_aggs = (F.sum(col("trials")[i].nanoseconds) for i in range(len(rules)))
    outcomes = (
        trials_df.groupBy(col("trials.rejected"))
        .agg(F.count("*"), array(*timing_aggs))
        .collect()
    )

    remaining = Counter({tuple(rejected): n_docs for rejected, n_docs, _ in outcomes})
    costs = {
        i: max(
            1.0,
            sum(elapsed_ns[i] for _, _, elapsed_ns in outcomes)
            / max(remaining.total(), 1),
        )
        for i in range(len(rules))
    }
    steps = []
    while costs:
        rejections = {
            k: sum(n for rejected, n in remaining.items() if rejected[k]) for k in costs
        }
        best = min(costs, key=lambda k: (-rejections[k] / costs[k], costs[k]))
        steps.append(
            CascadeStep(
                rules[best],
                costs.pop(best),
                rejections[best] / max(remaining.total(), 1),
            )
        )
        remaining = Counter(
            {rejected: n for rejected, n in remaining.items() if not rejected[best]}
        )
    return steps


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = 2000
) -> DataFrame:
    """Add the ``kept`` (true if the document passes every rule) and ``rejected_by`` columns.

    ``rejected_by`` names the first failed rule. Rule order depends on measured timings, so it can
    vary between runs when a document fails several rules; ``kept`` is deterministic. The standard
    rules reject null and empty texts. Duplicate rows are preserved and get the same result.
    Input columns are preserved unless an output column has the same name.
    """
    steps = plan_cascade(
        docs, build_standard_rules() if rules is None else rules, sample_rows
    )
    cascade = when(lit(False), lit(""))
    for step in steps:
        cascade = cascade.when(step.rule.rejects, step.rule.name)
    evaluated_df = docs.withColumn("rejected_by", cascade)
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def _evaluate_with_timing(rule: Rule) -> Column:
    """Return a struct of the rule's result and its evaluation time, measured by the JVM clock."""

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    rejected = coalesce(rule.rejects, lit(False)).alias("rejected")
    return let(
        nano_time(),
        lambda start_ns: struct(
            rejected, (nano_time() - start_ns).alias("nanoseconds")
        ),
    )
