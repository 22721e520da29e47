import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)
from topupwatch.llm.decontamination import find_contamination
from topupwatch.llm.queries import benchmark_overlap
from topupwatch.operators import joins

QUESTION = prose("question", 15, sentence_words=15)


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_sample_matches_reference_sql(spark, sample_dir):
    result = benchmark_overlap(spark, sample_dir)
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("EvalPython") == 1
    )
    assert_matches_sql(result, "benchmark_overlap", sample_dir)
    assert not result.where("contaminated").isEmpty()


def test_edge_case_texts_in_both_inputs_match_reference_sql(spark, tmp_path):
    documents(spark, [*EDGE_CASE_TEXTS, QUESTION]).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, QUESTION),
        (100, QUESTION),
        (20, QUESTION),
        (21, "LA"),
    ]
    benchmark(spark, *items).toPandas().to_parquet(tmp_path / "benchmark.parquet")
    assert_matches_sql(
        benchmark_overlap(spark, str(tmp_path)), "benchmark_overlap", tmp_path
    )


def test_hit_offsets_map_to_original_text(spark):
    reformatted = QUESTION.upper().replace(" ", " -\n ").rstrip(".")
    text = f"Ünïcödé 🙂 first... {reformatted}! And more."
    (row,) = find_contamination(
        documents(spark, [text]), benchmark(spark, (1, QUESTION))
    ).collect()
    (hit,) = row.hits
    assert (hit.first_word, hit.end_word, text[hit.start : hit.stop]) == (
        3,
        18,
        reformatted,
    )


def test_contamination_requires_13_whole_words_and_5_percent_overlap(spark):
    words = QUESTION.split()
    ngram = " ".join(words[:13])
    texts = [
        " ".join(words[:12]),
        f"x{ngram}",
        f"{ngram} {prose(1, 247)}",
        f"{ngram} {prose(1, 248)}",
        f"{prose(2, 200_000)} {ngram}",
    ]
    rows = collect_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, (1, QUESTION)))
    )
    actual = [(rows[n].n_hit, rows[n].contaminated) for n in range(5)]
    assert actual == [(0, False), (0, False), (13, True), (13, False), (13, False)]


def test_matches_question_and_answer_fields_separately(spark):
    columns = ["item_id", "question", "answer"]
    items = spark.createDataFrame([("q1", QUESTION, "forty two")], columns)
    docs = documents(spark, ["It is Forty-Two.", "It is forty."])
    rows = collect_by_id(find_contamination(docs, items, fields=["question", "answer"]))
    assert (rows[0].item_ids, rows[1].item_ids) == (["q1"], [])


def test_short_items_have_no_false_positives_with_large_vocabulary(spark):
    words = [f"w{n}" for n in range(20_000)]
    unigrams = dict(enumerate(words[::7]))
    items = benchmark(spark, (-1, " ".join(words)), *unigrams.items())
    shuffled = random.Random(0).sample(words, len(words))
    (row,) = find_contamination(
        documents(spark, [" and ".join(shuffled)]), items
    ).collect()
    assert {shuffled[hit.first_word // 2] for hit in row.hits} == set(unigrams.values())
    assert (row.n_hit, row.item_ids) == (len(unigrams), sorted(map(str, unigrams)))


@pytest.mark.parametrize("hits_fit", [True, False])
def test_multi_pass_scan_matches_single_pass(spark, monkeypatch, hits_fit):
    monkeypatch.setattr(joins, "fits_broadcast", lambda _: hits_fit)
    items = benchmark(spark, *((n, prose(n, 20)) for n in range(9)), (9, prose(3, 16)))
    texts = [f"{prose(n, 20)} {prose(n + 1, 16)} and so on" for n in range(12)]
    docs = documents(spark, [*texts, *texts, *EDGE_CASE_TEXTS])
    docs = add_conflicting_columns(docs, "hits", "item_ids", "digest", "doc")
    multi_pass = find_contamination(docs, items, automaton_text_bytes=500)
    single_pass = find_contamination(docs, items)
    assert multi_pass.dtypes == single_pass.dtypes
    assert collect_by_id(multi_pass) == collect_by_id(single_pass)


def test_multi_pass_scan_materializes_hits_without_copying_corpus(spark):
    items = benchmark(spark, *((n, prose(n, 20)) for n in range(9)))
    docs = documents(spark, [prose(n, 20) for n in range(200)])
    result = find_contamination(docs, items, automaton_text_bytes=500)
    stored_hits = spark.read.parquet(*result.inputFiles())
    assert (
        stored_hits.columns == ["digest", "item_ids", "hits"]
        and 0 < stored_hits.count() <= 9
    )


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [(None, QUESTION)] * 2), "hits", "n_words", "item_id"
    )
    rows = find_contamination(docs, benchmark(spark, (None, QUESTION))).collect()
    assert [(row.n_hit, row.item_ids, row.item_id) for row in rows] == [
        (15, [], "mine")
    ] * 2


def test_handles_empty_tables(spark):
    (row,) = find_contamination(
        documents(spark, [QUESTION]), benchmark(spark)
    ).collect()
    assert (row.n_words, row.contaminated) == (15, False)
    assert find_contamination(
        documents(spark, []), benchmark(spark, (1, QUESTION))
    ).isEmpty()


def test_repeating_decimal_threshold_is_applied_exactly(spark):
    question = prose("question", 900)
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = documents(
        spark, [f"{question} {prose('own', n_words)}" for n_words in (1800, 1801)]
    )
    rows = collect_by_id(find_contamination(docs, items, least_share=1 / 3))
    assert [rows[n].contaminated for n in range(2)] == [True, False]
