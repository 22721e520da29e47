import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    read_sample_column,
    add_conflicting_columns,
)
from topupwatch.llm import quality_rules
from topupwatch.llm.quality_rules import (
    Rule,
    CascadeStep,
    apply_rules,
    plan_cascade,
    build_standard_rules,
)
from topupwatch.llm.queries import quality_verdicts
from topupwatch.llm.text_measures import build_text_metrics

GOOD_TEXT = prose("good", 90)
# Synthetic test data: one text per rule, deliberately constructed to violate it.
REJECTED_TEXT_BY_RULE = {
    "too_few_words": prose(1, 49),
    "repeated_phrases": f"{GOOD_TEXT} {GOOD_TEXT}",
    "repeated_lines": GOOD_TEXT + "".join(f"\nMenu\nMenu\nMenu\n{i}" for i in range(5)),
    "many_symbols": GOOD_TEXT.replace(" ", "# "),
    "overlong_words": f"{GOOD_TEXT} {'x' * 3000}",
    "mostly_capitals": GOOD_TEXT.upper(),
    "mostly_digits": " ".join(str(i**5) for i in range(80)),
    "placeholder_text": f"{GOOD_TEXT} Lorem ipsum dolor.",
    "insults": f"Idiot! {GOOD_TEXT} You stupid clowns.",
}


def brute_force_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def collect_verified_verdicts(spark, data_dir):
    result_df = quality_verdicts(spark, data_dir)
    assert not re.search("Python|Exchange", get_executed_plan(result_df))
    rows_by_id = collect_by_id(result_df)
    texts = read_sample_column(data_dir, "documents", "text")
    expected = {doc_id: brute_force_measures(text) for doc_id, text in texts.items()}
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == expected
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    return rows_by_id


def test_sample_metrics_are_exact_and_low_quality_documents_are_rejected(
    spark, sample_dir
):
    rows_by_id = collect_verified_verdicts(spark, sample_dir)
    quality, toxic = (
        read_sample_column(sample_dir, "labels", name) for name in ("quality", "toxic")
    )
    clean_ids = [
        i
        for i in quality
        if quality[i] and not toxic[i] and not rows_by_id[i].base_failed
    ]
    low_quality_ids = [i for i in quality if not quality[i]]
    assert sum(rows_by_id[i].kept for i in clean_ids) >= 0.99 * len(clean_ids)
    assert sum(rows_by_id[i].kept for i in low_quality_ids) <= 0.05 * len(
        low_quality_ids
    )


def test_metrics_are_exact_for_edge_case_repetitive_and_long_texts(spark, tmp_path):
    rng = random.Random(0)
    repetitive_texts = [" ".join(rng.choices("abc", k=length)) for length in range(40)]
    # The long text has enough trigrams to cause 32-bit hash collisions.
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, prose("long", 300_000), prose(1, 50)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    accepted_ids = [
        doc_id
        for doc_id, row in collect_verified_verdicts(spark, str(tmp_path)).items()
        if row.kept
    ]
    assert sorted(accepted_ids) == [len(texts) - 2, len(texts) - 1]


def test_each_rule_rejects_its_violation_and_accepts_valid_text(spark):
    docs_df = documents(spark, [*REJECTED_TEXT_BY_RULE.values(), GOOD_TEXT])
    rows_by_id = collect_by_id(
        docs_df.select(
            "doc_id", *(r.rejects.alias(r.name) for r in build_standard_rules())
        )
    )
    assert [
        name for i, name in enumerate(REJECTED_TEXT_BY_RULE) if rows_by_id[i][name]
    ] == rows_by_id[0].__fields__[1:]
    assert [row.text for row in apply_rules(docs_df).filter("kept").collect()] == [
        GOOD_TEXT
    ]


def test_orders_rules_by_marginal_rejection_rate_per_cost(spark):
    docs_df = documents(spark, [prose(seed, 3000) for seed in range(100)])
    slow_predicate = build_text_metrics(col("text"))["n_repeat_words"] >= 0
    rules = [
        Rule("slow", slow_predicate & (col("doc_id") < 90)),
        Rule("idle", col("doc_id") < 0),
        Rule("quick", col("doc_id") < 50),
    ]
    steps = plan_cascade(docs_df, rules)
    rates = [(step.rule.name, step.rejection_rate) for step in steps]
    assert rates == [("quick", 0.5), ("slow", 0.8), ("idle", 0.0)]


def test_rejection_short_circuits_later_rules(spark, monkeypatch):
    rules = [Rule("first", col("doc_id") == 0), Rule("second", 1 / col("doc_id") > 0.7)]
    monkeypatch.setattr(
        quality_rules, "plan_cascade", lambda *_: [CascadeStep(r, 1, 0) for r in rules]
    )
    rows_by_id = collect_by_id(apply_rules(documents(spark, ["a", "b", "c"]), rules))
    assert [rows_by_id[doc_id].rejected_by for doc_id in range(3)] == [
        "first",
        "second",
        None,
    ]


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(None, GOOD_TEXT)] * 2), "kept", "n_words", "trials"
    )
    assert [(row.kept, row.n_words) for row in apply_rules(docs_df).collect()] == [
        (True, "mine")
    ] * 2
    assert apply_rules(documents(spark, [])).collect() == []
    assert apply_rules(documents(spark, [None]), []).first().kept
