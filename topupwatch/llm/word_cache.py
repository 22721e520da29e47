"""Per-word tokenization cache for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from topupwatch.llm.tasks import list_array, list_lengths

TOKEN_IDS = pa.list_(pa.int32())
CACHE_BYTES = 48 << 20


def tokenizer_file(name: str) -> Path:
    """Resolve a vocabulary file name against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


class WordCache:
    """An Arrow-backed cache of token ids by word, limited to roughly ``capacity`` bytes."""

    def __init__(
        self,
        encode_words: Callable[[pa.StringArray], pa.ListArray],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids for each text, given as a list of words."""
        # Arrow's allocator would otherwise retain hash table memory from earlier calls.
        pa.default_memory_pool().release_unused()
        n_cached = len(self._words)
        # Put cached words first so they keep their dictionary indices and new words are appended.
        dict_array = pa.concat_arrays(
            [self._words, texts.flatten()]
        ).dictionary_encode()
        words = dict_array.dictionary
        ids = pa.concat_arrays([self._ids, self._encode_words(words[n_cached:])])
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        n_retained = (
            len(words) // 2
            if words.nbytes + ids.nbytes > self._capacity
            else len(words)
        )
        self._words, self._ids = words[:n_retained], ids[:n_retained]

        ids_by_word = ids.take(dict_array.indices[n_cached:])
        text_offsets = np.append(0, np.cumsum(list_lengths(texts)))
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )


def append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Append ``end_id`` to each list."""
    lengths = list_lengths(ids)
    return list_array(
        lengths + 1, np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
    )
