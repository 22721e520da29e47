"""SentencePiece BPE with vectorised encoding and lookup-table decoding.

The uncached words in a batch are stored in one flat symbol array. Each round uses a segmented
minimum to find the best-ranked pair in every word (leftmost on ties), merges those pairs at once
and compacts the array, until no mergeable pairs remain. The sentencepiece library only loads the
model and normalises text. Encoding is a narrow transformation and requires no shuffle.
"""

from __future__ import annotations

import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from topupwatch.llm.tasks import (
    WorkerResource,
    make_batch_udf,
    list_array,
    make_row_udf,
    with_struct_fields,
)
from topupwatch.llm.word_cache import WordCache, append_end_id

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_PAIR = 2**31 - 1
_LOW_32_BITS_MASK = 2**32 - 1
# Each round merges only one pair per word, so longer symbol sequences fall back to a heap.
_MAX_VECTORISED_LENGTH = 256
# Re-encoding a word costs little more than a cache lookup, so cache only frequent words.
_CACHE_BYTES = 8 << 20
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")
_ROUND_TRIP_SCHEMA = "ids array<int>, decoded string"


class SentencePieceCodec:
    """A column encoder and decoder whose output exactly matches the sentencepiece library.

    The model must be BPE with byte fallback and no user-defined pieces; other models are rejected.
    It is loaded on the driver and broadcast. Null text is treated as empty and encodes to just the
    EOS id, and null ids decode to an empty string. Duplicate rows are preserved. Input columns are
    preserved unless an output column has the same name.
    """

    def __init__(self, spark: SparkSession, model_file: str | Path) -> None:
        model_bytes = Path(model_file).read_bytes()
        PieceModel(model_bytes).verify()
        self._model = WorkerResource(spark, PieceModel, model_bytes)

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add an ``ids`` column with the token ids of the full text, followed by the EOS id."""
        model = self._model
        encode_udf = make_batch_udf(
            lambda texts: model.get().encode(texts), "array<int>"
        )
        return docs.withColumn("ids", encode_udf(text))

    def decode(self, df: DataFrame, ids: str = "ids") -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column. Out-of-range ids raise an error."""
        model = self._model
        decode_udf = make_row_udf(
            lambda token_ids: model.get().decode(token_ids or []), "string"
        )
        return df.withColumn("decoded", decode_udf(ids))

    def round_trip(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the ``ids`` and ``decoded`` columns in a single pass."""
        model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = model.get().encode(texts)
            decoded = pa.array(
                [model.get().decode(row.values) for row in ids], pa.string()
            )
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return with_struct_fields(
            docs,
            make_batch_udf(encode_and_decode, _ROUND_TRIP_SCHEMA)(text),
            _ROUND_TRIP_SCHEMA,
        )


class PieceModel:
    """An array-backed SentencePiece model.

    A symbol is a piece id or, for an out-of-vocabulary character, vocabulary size plus code point.
    """

    def __init__(self, model_bytes: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model_bytes)
        self._size = processor.vocab_size()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        if not processor.is_byte(int(self._byte_ids[0])):
            raise ValueError("the model has no byte fallback")
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(self._size)
            if not any(check(piece_id) for check in special_token_checks)
        }

        char_ids = {
            piece: piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._symbols = np.arange(self._size, self._size + 0x110000, dtype=np.int32)
        self._symbols[list(map(ord, char_ids))] = list(char_ids.values())
        symbols = {c: int(self._symbols[ord(c)]) for c in set("".join(vocab))} | vocab
        self._merges = BpeMergeTable(
            [
                (
                    symbols[piece[:split]],
                    symbols[piece[split:]],
                    piece_id,
                    processor.get_score(piece_id),
                )
                for piece, piece_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in symbols and piece[split:] in symbols
            ]
        )
        self._neighbours = np.unique(
            [
                symbols[a] << 32 | symbols[b]
                for piece in vocab
                for a, b in pairwise(piece)
            ]
        )

        piece_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        self._opens_word = {
            piece_id for piece_id, data in piece_bytes.items() if data.startswith(b" ")
        }
        piece_bytes |= {
            int(piece_id): bytes([b]) for b, piece_id in enumerate(self._byte_ids)
        }
        piece_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._surfaces = pa.array(
            [piece_bytes.get(i, b"") for i in range(self._size)], pa.binary()
        )
        self._cache = WordCache(self._encode_words, _CACHE_BYTES)

    def verify(self) -> None:
        """Raise if individual or concatenated pieces encode differently than in sentencepiece."""
        texts = [self._library.id_to_piece(piece_id) for piece_id in range(self._size)]
        texts += [
            "".join(texts[start : start + 20]) for start in range(0, self._size, 20)
        ]
        expected = self._library.encode(texts, add_eos=True, num_threads=1)
        if self.encode(pa.array(texts)).to_pylist() != expected:
            raise ValueError(
                "the model is not plain BPE with pieces that stay within words"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, followed by the EOS id."""
        normalized = (
            self._library.normalize(t).replace(_SPACE_MARK, " ")
            for t in texts.to_pylist()
        )
        words = _split_before_spaces(pa.array(normalized, pa.string()))
        return append_end_id(self._cache.encode(words), self._library.eos_id())

    def decode(self, ids: pa.Array | list[int]) -> str:
        """Decode one sequence of token ids, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = np.asarray(ids, np.int32)
        offsets, data = _get_string_buffers(self._surfaces.take(ids))
        # Control tokens produce no text, but a multi-byte character cannot span one.
        is_control = offsets[1:] == offsets[:-1]
        bounds = [0, *offsets[:-1][is_control].tolist(), len(data)]
        text = "".join(
            _decode_utf8(data[start:stop].tobytes()) for start, stop in pairwise(bounds)
        )
        return (
            text[1:]
            if text and int(ids[is_control.argmin()]) in self._opens_word
            else text
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        offsets, data = _get_string_buffers(words)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        symbols = self._symbols[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        # Also split words at character bigrams that occur in no piece, since no merge can cross them.
        is_word_start = np.ones(len(symbols), bool)
        is_word_start[1:] = ~_search_sorted(
            self._neighbours, _pack_pair_keys(symbols[:-1], symbols[1:])
        )[1]
        is_word_start[np.searchsorted(char_offsets, offsets[:-1])] = True
        merged = self._merges.merge(symbols, is_word_start)

        # Store each piece id at its first byte offset; use byte fallback for unknown characters.
        ids = np.full(len(data), -1, np.int32)
        ids[char_offsets] = merged
        is_unknown = np.repeat(
            merged >= self._size, np.diff(char_offsets, append=len(data))
        )
        ids[is_unknown] = self._byte_ids[data[is_unknown]]
        positions = np.flatnonzero(ids >= 0)
        return list_array(np.diff(np.searchsorted(positions, offsets)), ids[positions])


class BpeMergeTable:
    """A lookup table of BPE merge rules, built from ``(left, right, merged, score)`` entries."""

    def __init__(self, entries: list[tuple[int, int, int, float]]) -> None:
        left, right, merged, scores = map(np.array, zip(*sorted(entries)))
        self._pairs = _pack_pair_keys(left, right)
        self._merged = merged.astype(np.int32)
        self._ranks = np.unique(-scores, return_inverse=True)[1]
        self._by_pair = dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), merged.tolist()))
        )

    def merge(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Apply BPE merges within each word, using ``is_word_start`` as the boundary mask.

        The result holds each final symbol at its original start position, and -1 elsewhere.
        """
        result = np.full(len(symbols), -1, np.int32)
        starts = np.flatnonzero(is_word_start)
        lengths = np.diff(starts, append=len(symbols))
        is_short = lengths <= _MAX_VECTORISED_LENGTH
        for start, stop in zip(starts[~is_short], (starts + lengths)[~is_short]):
            result[start:stop] = self._merge_by_heap(symbols[start:stop].tolist())

        positions = np.flatnonzero(np.repeat(is_short, lengths))
        symbols = symbols[positions]
        lengths = lengths[is_short]
        ranks, merged = self._pairs_at(symbols, np.arange(len(symbols)))
        while len(symbols):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_PAIR
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - lengths
            )
            has_merge = best_pairs >> 32 != _NO_PAIR
            merge_idx = best_pairs[has_merge] & _LOW_32_BITS_MASK
            symbols[merge_idx] = merged[merge_idx]

            keep_mask = np.repeat(has_merge, lengths)
            result[positions[~keep_mask]] = symbols[~keep_mask]
            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            ranks = ranks[keep_idx]
            merged = merged[keep_idx]
            lengths = lengths[has_merge] - 1
            # Only pairs adjacent to a merge need to be recomputed.
            merge_idx += np.cumsum(lengths) + 1 - ends[has_merge]
            changed_idx = np.concatenate([merge_idx[merge_idx > 0] - 1, merge_idx])
            ranks[changed_idx], merged[changed_idx] = self._pairs_at(
                symbols, changed_idx
            )
        return result

    def _pairs_at(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and merged symbol of each pair starting at ``positions``."""
        keys = _pack_pair_keys(
            symbols[positions], symbols.take(positions + 1, mode="clip")
        )
        indices, found = _search_sorted(self._pairs, keys)
        return np.where(found, self._ranks[indices], _NO_PAIR), self._merged[indices]

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        heap = []

        def push_pair(left: int) -> None:
            if left >= 0 and (right := next_idx[left]) < size:
                if entry := self._by_pair.get(symbols[left] << 32 | symbols[right]):
                    heapq.heappush(
                        heap, (entry[0], left, right, next_idx[right], entry[1])
                    )

        for position in range(size):
            push_pair(position)
        while heap:
            _, left, right, end, merged = heapq.heappop(heap)
            if (
                symbols[left] >= 0
                and next_idx[left] == right
                and next_idx[right] == end
            ):
                symbols[left], symbols[right] = merged, -1
                next_idx[left], prev_idx[end] = end, left
                push_pair(prev_idx[left])
                push_pair(left)
        return symbols


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _search_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted table, returning clipped indices and a mask of the keys found."""
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return indices, table[indices] == keys


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data buffer of an Arrow string array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _split_before_spaces(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into words, keeping each word's leading spaces."""
    offsets, data = _get_string_buffers(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return list_array(np.diff(np.searchsorted(bounds, offsets)), words)
