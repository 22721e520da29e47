"""Storage for a tokenized corpus as wavelet matrices, with one compressed file per shard.

The same files support sequential reads for training and access, count and locate queries for
inspection. Spark range-partitions and sorts the documents by id; each task then tokenizes its
partition and splits it into shards at document boundaries.

``shards/`` contains one single-row, zstd-compressed Parquet file per shard, with the bit-planes,
document ids and document end offsets. ``manifest/`` records each shard's start offset in the corpus
and is written last. Both use Spark's commit protocol, so executor loss leaves no partial shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topupwatch.llm.tasks import (
    WorkerResource,
    list_array,
    list_lengths,
    iter_text_slices,
)
from topupwatch.llm.text_encoder import TextEncoder
from topupwatch.llm.wavelet_matrix import WaveletMatrix
from topupwatch.llm.word_cache import TOKEN_IDS, append_end_id
from topupwatch.operators.joins import broadcast_if_small
from topupwatch.operators.ordering import integer_block, with_running_aggregates
from topupwatch.session import estimate_size_bytes

SHARD_TOKENS = 1 << 21
_TASK_INPUT_BYTES = 128 << 20
# Each text slice requires a pass over the word cache, so use larger slices than the default.
_SLICE_BYTES = 16 << 20
_SHARD_SCHEMA = (
    "n_tokens long, doc_ids array<long>, doc_ends array<long>, planes array<binary>"
)
_MANIFEST_SCHEMA = "shard long, shard_start long, shard_tokens long"
_SHARD_FILE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#planes.list.element": "false",
}


class _Shard(NamedTuple):
    matrix: WaveletMatrix
    doc_ids: pa.Array
    # Start offset of each document within the shard, followed by the last document's end offset.
    bounds: np.ndarray
    wanted: np.ndarray | None


class TokenStore:
    """A corpus stored in ``folder`` as a single token sequence, in ascending ``doc_id`` order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._shards = spark.read.schema(f"shard long, {_SHARD_SCHEMA}").parquet(
            f"{folder}/shards"
        )
        self._manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/manifest"
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str | Path,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
        doc_id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Self:
        """Tokenize each document in full, append ``end_id``, and write a new store to ``folder``.

        ``tokenizer_file`` is a local file in the ``tokenizers`` format. A shard ends with the first
        document that brings it to at least ``shard_tokens`` tokens. Null or empty text is encoded
        as just ``end_id``. Null ids sort first, and rows with duplicate ids are all kept, ordered
        by text hash. Empty input produces an empty store. Other columns are ignored.
        """
        spark = docs.sparkSession
        encoder = WorkerResource(
            spark, TextEncoder, Path(tokenizer_file).read_text("utf-8")
        )

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded = (
                (
                    batch["doc_id"][row_slice],
                    append_end_id(encoder.get().encode(texts), end_id),
                )
                for batch in batches
                for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES)
            )
            return (
                _build_shard_row(*shard)
                for shard in _regroup_into_shards(encoded, shard_tokens)
            )

        texts = docs.select(
            col(doc_id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
        )
        n_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            min(
                math.ceil(estimate_size_bytes(docs) / _TASK_INPUT_BYTES),
                100 * len(docs.inputFiles()),
            ),
        )
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_docs = texts.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shards = sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA)
        shards = shards.withColumn("shard", monotonically_increasing_id())
        shards.write.options(**_SHARD_FILE_OPTIONS).parquet(f"{folder}/shards")

        sizes = spark.read.schema("shard long, n_tokens long").parquet(
            f"{folder}/shards"
        )
        end_offsets = with_running_aggregates(
            sizes, [], integer_block("shard"), ["shard"], stop=(F.sum, "n_tokens")
        )
        manifest = end_offsets.selectExpr(
            "shard", "stop - n_tokens AS shard_start", "n_tokens"
        )
        manifest.withColumnRenamed("n_tokens", "shard_tokens").write.parquet(
            f"{folder}/manifest"
        )
        return cls(spark, folder)

    def documents(self, content: Column | str = "ids") -> DataFrame:
        """Return each document's ``doc_id``, corpus ``start`` offset, ``n_tokens`` and ``content``.

        ``content`` is an expression over ``ids``, the document's tokens as little-endian unsigned
        32-bit integers. It is evaluated before any shuffle, so a digest avoids shuffling tokens.
        """

        def decode_shard(shard: _Shard) -> list:
            buffers = (shard.bounds * 4).astype(np.int32), shard.matrix.decode().astype(
                "<u4"
            )
            ids = pa.Array.from_buffers(
                pa.binary(), len(shard.doc_ids), [None, *map(pa.py_buffer, buffers)]
            )
            return [shard.doc_ids, shard.bounds[:-1], np.diff(shard.bounds), ids]

        schema = "doc_id long, start long, n_tokens long, ids binary"
        docs = _map_shards(self._shards, decode_shard, schema)
        return self._in_corpus(docs.select(*docs.drop("ids").columns, content), "start")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each requested ``token``. An empty store returns no rows."""
        tokens = sorted(set(tokens))
        shard_counts = _map_shards(
            self._shards,
            lambda shard: [tokens, [shard.matrix.count(token) for token in tokens]],
            "token long, occurrences long",
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each corpus ``position`` of ``token`` with its ``doc_id`` and ``doc_position``."""

        def locate(shard: _Shard) -> list:
            positions = shard.matrix.locate(token)
            doc_idx = np.searchsorted(shard.bounds, positions, side="right") - 1
            return [
                positions,
                shard.doc_ids.take(doc_idx),
                positions - shard.bounds[doc_idx],
            ]

        matches = _map_shards(
            self._shards, locate, "position long, doc_id long, doc_position long"
        )
        return self._in_corpus(matches, "position")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct ``position``, dropping out-of-range positions."""
        shard_buckets = self._manifest.selectExpr(
            "*",
            f"explode(sequence(shard_start DIV {SHARD_TOKENS}, "
            f"(shard_start + shard_tokens - 1) DIV {SHARD_TOKENS})) AS cell",
        )
        requested = positions.selectExpr(
            "position", f"position DIV {SHARD_TOKENS} AS cell"
        ).distinct()
        local_offset = col("position") - col("shard_start")
        offsets_by_shard = (
            requested.join(shard_buckets, "cell")
            .where((local_offset >= 0) & (local_offset < col("shard_tokens")))
            .groupBy("shard")
            .agg(collect_list(local_offset).alias("wanted"))
        )
        tokens = _map_shards(
            self._shards.join(broadcast_if_small(offsets_by_shard), "shard"),
            lambda shard: [shard.wanted, shard.matrix.access(shard.wanted)],
            "position long, token long",
        )
        return self._in_corpus(tokens, "position")

    def _in_corpus(self, df: DataFrame, position_col: str) -> DataFrame:
        """Convert ``position_col`` from a shard-local offset to a global corpus offset."""
        shard_starts = broadcast_if_small(self._manifest.select("shard", "shard_start"))
        global_offset = col("shard_start") + col(position_col)
        joined = df.join(shard_starts, "shard").withColumn(position_col, global_offset)
        return joined.drop("shard", "shard_start")


def _regroup_into_shards(
    encoded_batches: Iterable[tuple[pa.Array, pa.ListArray]], shard_tokens: int
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Regroup documents into shards; all but the last have at least ``shard_tokens`` tokens."""
    doc_ids = pa.array([], pa.int64())
    ids = pa.array([], TOKEN_IDS)
    for batch_doc_ids, batch_ids in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        ids = pa.concat_arrays([ids, batch_ids])
        while (
            n_docs := np.searchsorted(list_lengths(ids).cumsum(), shard_tokens) + 1
        ) <= len(ids):
            yield doc_ids[:n_docs], ids[:n_docs]
            doc_ids, ids = doc_ids[n_docs:], ids[n_docs:]
    if len(ids):
        yield doc_ids, ids


def _build_shard_row(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(ids.flatten().to_numpy())
    planes = pa.array([plane.data for plane in matrix.planes], pa.binary())
    list_fields = {
        "doc_ids": doc_ids,
        "doc_ends": list_lengths(ids).cumsum(),
        "planes": planes,
    }
    columns = {
        name: list_array([len(values)], values) for name, values in list_fields.items()
    }
    return pa.record_batch({"n_tokens": [matrix.length], **columns})


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard and prepend the shard id to the columns it returns."""
    output_schema = StructType.fromDDL(f"shard long, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            matrix = WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())
            bounds = np.append(0, row["doc_ends"].values)
            requested_offsets = (
                row["wanted"].values.to_numpy() if "wanted" in row else None
            )
            columns = func(
                _Shard(matrix, row["doc_ids"].values, bounds, requested_offsets)
            )
            shard_ids = pa.repeat(row["shard"], len(columns[0]))
            yield pa.record_batch([shard_ids, *columns], schema=arrow_schema)

    return shards.mapInArrow(process_batches, output_schema)
