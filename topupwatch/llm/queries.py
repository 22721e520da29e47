"""Queries that run the corpus operators on a data directory, with one summary row per input row.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``. Token ids and
lists are reported as checksums so that results can be compared across runs or systems.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    char_length,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from topupwatch.llm.compression_quality import fit_classifier
from topupwatch.llm.decontamination import find_contamination
from topupwatch.llm.host_extraction import extract_main_text
from topupwatch.llm.jaccard_join import find_similarity_components
from topupwatch.llm.license_templates import NAME_TEMPLATES
from topupwatch.llm.licenses import scan_licenses
from topupwatch.llm.piece_encoding import SentencePieceCodec
from topupwatch.llm.quality_rules import (
    apply_rules,
    build_base_rules,
    build_standard_rules,
)
from topupwatch.llm.sentence_spans import remove_repeated_spans
from topupwatch.llm.text_measures import build_text_metrics
from topupwatch.llm.token_store import TokenStore
from topupwatch.llm.word_cache import tokenizer_file
from topupwatch.session import new_work_folder
from topupwatch.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_EOS_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus the removed ranges."""
    deduped_df = remove_repeated_spans(_read_document_texts(spark, data_dir))
    n_removed_chars = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return deduped_df.select(
        "doc_id", "text", n_removed_chars.alias("n_removed_chars"), "removed"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, with a third held out for testing."""
    docs = _read_document_texts(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    classifier = fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlap size, item count and match positions."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_document_texts(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hits",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The ``base`` columns cover only license name matches."""
    template_names = [template.name for template in NAME_TEMPLATES]
    name_matches = F.filter(
        "matches", lambda match: match.template.isin(template_names)
    )
    return scan_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(name_matches).alias("n_base"),
        array_min(name_matches.first_word).alias("first_word"),
        array_max(name_matches.first_word).alias("last_word"),
        array_join(array_sort(array_distinct(name_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and read back each document's location and checksum."""
    store = TokenStore.write(
        _read_document_texts(spark, data_dir),
        output_dir or new_work_folder(spark, "tokens"),
        tokenizer_file(WORD_TOKENIZER),
        WORD_EOS_ID,
    )
    return store.documents(crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, with flags for failing a base rule and passing all rules."""
    metrics = build_text_metrics(col("text"))
    metrics_df = _read_document_texts(spark, data_dir).withColumns(metrics)
    metric_cols = {name: col(name) for name in metrics}
    return apply_rules(metrics_df, build_standard_rules(measures=metric_cols)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        reduce(or_, (rule.rejects for rule in build_base_rules(metric_cols))).alias(
            "base_failed"
        ),
        "kept",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_similarity_components(_read_document_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        char_length("text").cast("long").alias("n_chars"),
        "content_path",
        "by_consensus",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's SentencePiece token ids and decoded text."""
    codec = SentencePieceCodec(spark, tokenizer_file(PIECE_MODEL))
    return codec.round_trip(_read_document_texts(spark, data_dir)).select(
        "doc_id", *piece_checksums()
    )


def piece_checksums() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for a round trip."""
    return [
        _array_size("ids").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
