"""Word shingling for batches of texts, with shingles represented as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from topupwatch.llm.tasks import list_array

# Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    word_hashes, n_words = _hash_words(texts)
    # Zero-pad each text so shingles don't cross text boundaries and short texts fill one shingle.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(n_words), width - 1), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29

    starts = np.cumsum(n_words + width - 1) - (n_words + width - 1)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    signed_hashes = hashes.view(np.int64)
    sets = [
        _distinct(signed_hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]
    return list_array(
        [len(shingles) for shingles in sets], np.concatenate([signed_hashes[:0], *sets])
    )


def compute_set_digests(sets: pa.ListArray) -> np.ndarray:
    """Return a 128-bit hash of each set as a row of two int64 values."""
    values = sets.values.to_numpy()
    digests = (
        xxh3_128_digest(values[a:b]) for a, b in pairwise(sets.offsets.to_pylist())
    )
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    hashes = hashes[encoded.indices.to_numpy()]
    # Drop the empty tokens produced by leading or trailing whitespace.
    nonempty_idx = np.flatnonzero(hashes != np.uint64(xxh3_64_intdigest(b"")))
    return hashes[nonempty_idx], np.diff(
        np.searchsorted(nonempty_idx, words.offsets.to_numpy())
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
