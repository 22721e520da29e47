import pytest
from pyspark.sql.functions import length, raise_error
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from corpus_pipeline import STAGES, main, run, run_resumable_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from topupwatch.llm.queries import PIECE_MODEL
from topupwatch.llm.word_cache import tokenizer_file

QUESTION = prose("question", 18)
PASSAGE = prose("passage", 54)
CONFLICTING_COLUMNS = (
    "kept",
    "rejected_by",
    "row",
    "rank",
    "component_id",
    "removed",
    "contaminated",
    "ids",
)


@pytest.fixture
def data_dir(spark, tmp_path):
    items = spark.createDataFrame(
        [(1, QUESTION), (2, None)], "item_id long, text string"
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    unique_texts = [prose(seed, 90) for seed in range(6)]
    texts = {
        1: unique_texts[0].upper(),
        2: unique_texts[0],
        3: unique_texts[0],
        4: f"{unique_texts[0]} One more sentence.",
        5: f"{unique_texts[1]} {PASSAGE}",
        6: f"{PASSAGE} {unique_texts[2]}",
        7: PASSAGE,
        8: f"{unique_texts[3]} {QUESTION}",
        9: None,
        10: unique_texts[4],
    }
    documents(spark, texts.items()).write.parquet(f"{data_dir}/documents.parquet")
    decode = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL))).decode
    rows = run(spark, data_dir).collect()
    assert sorted((row.doc_id, decode(row.ids), row.lossless) for row in rows) == [
        (2, unique_texts[0], True),
        (5, texts[5], True),
        (6, unique_texts[2], True),
        (10, unique_texts[4], True),
    ]


@pytest.mark.parametrize(
    ("name", "n_kept"),
    [
        ("quality_rules", 4),
        ("near_duplicates", len(EDGE_CASE_TEXTS) + 2),
        ("repeated_passages", len(EDGE_CASE_TEXTS) + 3),
        ("decontamination", len(EDGE_CASE_TEXTS) + 4),
        ("sentencepiece", len(EDGE_CASE_TEXTS) + 4),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, data_dir, name, n_kept
):
    long_text = f"{prose('long', 100_000)} {PASSAGE}"
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (50, PASSAGE),
            (50, PASSAGE),
            (None, PASSAGE),
            (60, long_text),
        ],
    )
    docs = add_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long")), *CONFLICTING_COLUMNS
    )
    result = dict(STAGES)[name](spark, docs, data_dir)
    rows = result.collect()
    assert len(rows) == n_kept
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }
        assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_handles_empty_input(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).collect() == []


def test_resumes_after_failure_and_reruns_when_input_changes(
    spark, data_dir, output_dir, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            should_fail = len(calls) == 2
            return docs.filter(
                raise_error("lost").isNull() if should_fail else docs.doc_id != doc_id
            )

        return stage

    def run_and_collect_ids():
        result = spark.read.parquet(
            run_resumable_pipeline(spark, data_dir, output_dir)["second"]
        )
        return sorted(row.doc_id for row in result.collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(0)), ("second", make_drop_stage(1))],
    )
    documents(spark, ["a", "b", "c"]).write.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(Exception, match="lost"):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [2] and calls == [0, 1, 1]
    documents(spark, [(3, "d")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert run_and_collect_ids() == [2, 3] and calls == [0, 1, 1, 0, 1]


def test_cli_reports_row_count_per_stage(spark, data_dir, output_dir, capsys):
    texts = [f"{prose(1, 90)} {PASSAGE}"] * 2 + [
        None,
        PASSAGE,
        f"{prose(2, 90)} {QUESTION}",
    ]
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    main([data_dir, output_dir])
    report = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert report == [[name, n_kept] for (name, _), n_kept in zip(STAGES, "43211")]
