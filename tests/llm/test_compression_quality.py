import zlib

import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_column,
    add_conflicting_columns,
)
from topupwatch.llm.compression_quality import fit_classifier
from topupwatch.llm.queries import quality_scores, read_corpus_table

LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(seed, n_words=120):
    """Generate synthetic spam by corrupting prose."""
    return prose(seed, n_words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [prose(n, 120) if n % 2 else make_spam_text(n) for n in range(60)] + [None]
    labels = [(n, n % 2) for n in range(62)] + [(1, 1), (None, 1), (2, None)]
    return fit_classifier(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    labels = read_sample_column(sample_dir, "labels", "quality")
    rows = collect_by_id(quality_scores(spark, sample_dir))
    assert rows.keys() == read_sample_column(sample_dir, "documents", "text").keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows.values())
    test_set = [(rows[n], label) for n, label in labels.items() if rows[n].held_out]
    assert sum(row.predicted == label for row, label in test_set) >= 0.95 * len(
        test_set
    )
    assert sum((row.score - label) ** 2 for row, label in test_set) <= 0.04 * len(
        test_set
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped = when(held_out, 1 - col("quality")).otherwise(col("quality"))
    labels = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_corpus_table(spark, sample_dir, "documents").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rescored, original = (
        collect_by_id(quality_scores(spark, str(d))) for d in (tmp_path, sample_dir)
    )
    assert all(
        rescored[n].score == pytest.approx(row.score) for n, row in original.items()
    )


def test_scores_long_texts_without_truncation(spark, classifier):
    texts = [
        prose("x", 300) + make_spam_text("y", 100_000),
        make_spam_text("x", 300) + prose("y", 100_000),
    ]
    rows = collect_by_id(classifier.score(documents(spark, texts)))
    assert (rows[0].predicted, rows[1].predicted) == (0, 1)


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, classifier):
    docs = documents(spark, [*EDGE_CASE_TEXTS, (None, "twice"), (None, "twice")])
    rows = classifier.score(add_conflicting_columns(docs, "score", "label")).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1


def test_training_sample_respects_byte_and_row_limits(spark):
    docs = documents(spark, [prose(n, 50) for n in range(40)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    byte_limited = fit_classifier(docs, labels, bytes_per_label=1000)
    assert all(
        500 < len(dictionary) <= 1000 for dictionary in byte_limited.dictionaries
    )
    row_limited = fit_classifier(docs, labels, rows_per_label=1)
    assert all(0 < len(dictionary) < 500 for dictionary in row_limited.dictionaries)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(0, 0), (1, 0)], 0, 0.4)]
)
def test_handles_single_class_or_empty_labels(spark, labels, low, high):
    docs = documents(spark, [prose(n, 50) for n in range(3)])
    model = fit_classifier(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert low <= collect_by_id(model.score(docs))[2].score <= high
    assert model.score(documents(spark, [])).collect() == []
