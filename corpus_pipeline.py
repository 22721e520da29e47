"""Preprocess raw documents into token IDs for training.

Each stage reads the previous stage's output and is materialized to the shared directory before the
next one starts. Cheap filters run first to reduce the join input. Every stage except the last
preserves its input columns. The first stage drops null and empty texts, and the second drops
duplicate rows and rows with a null ID. Empty input produces an empty result.

When run as a script, the pipeline persists each stage's output and can resume after a failure:

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    size,
    struct,
    when,
)

from topupwatch.llm.decontamination import find_contamination
from topupwatch.llm.jaccard_join import find_similarity_components
from topupwatch.llm.piece_encoding import SentencePieceCodec
from topupwatch.llm.quality_rules import apply_rules
from topupwatch.llm.queries import PIECE_MODEL, piece_checksums, read_corpus_table
from topupwatch.llm.sentence_spans import remove_repeated_spans
from topupwatch.llm.word_cache import tokenizer_file
from topupwatch.session import build_session, materialize, scratch_tables
from topupwatch.storage.files import Location


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped."""
    return apply_rules(_wrap_input_rows(docs)).filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    If several rows share an ID, the one with the longest text is kept. Rows with a null ID cannot
    represent a cluster and are dropped. A text with no words forms its own cluster.
    """
    canonical_ids = (
        find_similarity_components(docs)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    length_window = Window.partitionBy("doc_id").orderBy(
        octet_length("text").desc(), F.hash("text")
    )
    canonical_docs = _wrap_input_rows(docs).join(canonical_ids, "doc_id", "semi")
    return (
        canonical_docs.withColumn("rank", row_number().over(length_window))
        .filter("rank = 1")
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and drop documents that become empty as a result.

    ``n_chars``, if present, is updated for shortened texts. Null and empty input texts are kept.
    """
    has_removed_spans = size("removed") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = char_length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(has_removed_spans, length).otherwise(
            col("row.n_chars")
        )
    wrapped_docs = _wrap_input_rows(docs).withColumn(
        "row", col("row").dropFields("text")
    )
    deduplicated_docs = remove_repeated_spans(wrapped_docs).filter(
        ~has_removed_spans | (col("text") != "")
    )
    return deduplicated_docs.select(
        *(updated_columns.get(c, col("row")[c]).alias(c) for c in docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        find_contamination(_wrap_input_rows(docs), benchmark)
        .filter("NOT contaminated")
        .select("row.*")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, their checksums, and whether the round trip is lossless.

    A null or empty text encodes to just the end-of-sequence ID.
    """
    encoded = SentencePieceCodec(spark, tokenizer_file(PIECE_MODEL)).round_trip(docs)
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id", *piece_checksums(), "ids", lossless.alias("lossless")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (name, encode) = STAGES
    with scratch_tables(spark, "corpus-stages") as checkpoint:
        for _, stage in filters:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir), name)


def run_resumable_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, str]:
    """Run the stages not yet completed in ``output_dir`` and return each stage's output path.

    A stage is complete once a marker file points to its table, so partial output is never read.
    Markers are scoped to an input fingerprint: any change to the input files reruns all stages.
    Nothing in ``output_dir`` is overwritten or deleted. Use a new directory after changing a stage.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    inputs = (docs, read_corpus_table(spark, data_dir, "benchmark"))
    run_dir = f"{output_dir}/{'-'.join(map(_hash_file_metadata, inputs))}"
    paths = {}
    for name, stage in STAGES:
        marker = Location(spark, f"{run_dir}/{name}.done")
        if not marker.exists():
            table_name = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(f"{run_dir}/{table_name}")
            marker.create_text(table_name)
        paths[name] = f"{run_dir}/{marker.read_text()}"
        docs = spark.read.parquet(paths[name])
    return paths


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the tables of the stages")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    for name, path in run_resumable_pipeline(
        spark, options.data, options.output
    ).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _hash_file_metadata(table: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files containing rows of ``table``."""
    file_hashes = table.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS h"
    )
    return file_hashes.distinct().selectExpr("hex(coalesce(bit_xor(h), 0))").first()[0]


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs plus a ``row`` struct that protects all columns from overwrites."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
