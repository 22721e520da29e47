"""A wrapper around the ``tokenizers`` library that caches token ids per word."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topupwatch.llm.word_cache import TOKEN_IDS, WordCache

_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha())
_PUNCTUATION = ".,;:!?"
_SIMPLE_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")
_SPACING_PROBE = " It's 42,  naïve\tWords!\n\nAnd more\r\n"


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode``, without special tokens, truncation or padding.

    Normalisation and pre-tokenization dominate the library's run time. If the tokenizer discards
    whitespace, only uncached words are encoded, and words of Latin letters are passed directly to
    its model. If this fast path changes the ids of any probe text, the encoder falls back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_model_input(letter) for letter in _LETTERS
        }
        self._stop_ids = {
            suffix: self._ids_of(suffix) for suffix in ("", *_PUNCTUATION)
        }
        self._cache = WordCache(self._encode_words)
        probes = pa.array(self._probes())
        can_encode_by_word = self._encode_by_word(probes) == self._encode_whole(probes)
        self.encode = self._encode_by_word if can_encode_by_word else self._encode_whole

    def _probes(self) -> Iterator[str]:
        yield _SPACING_PROBE
        yield " ".join(map("".join, product(_LETTERS, _LETTERS + _PUNCTUATION)))
        yield from map(str, self._tokenizer.get_added_tokens_decoder().values())

    def _as_model_input(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids_of, texts.to_pylist()), TOKEN_IDS)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(pc.ascii_split_whitespace(texts.cast(pa.string())))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            if match := _SIMPLE_WORD.fullmatch(word):
                ids += [
                    token.id for token in tokenize(match[1].translate(self._spelling))
                ]
                ids += self._stop_ids[match[2]]
            else:
                ids += self._ids_of(word)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
