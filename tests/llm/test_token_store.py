import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_column,
    add_conflicting_columns,
)
from topupwatch.llm.queries import WORD_TOKENIZER, stored_tokens
from topupwatch.llm.text_encoder import TextEncoder
from topupwatch.llm.token_store import TokenStore
from topupwatch.llm.wavelet_matrix import WaveletMatrix
from topupwatch.llm.word_cache import TOKEN_IDS, WordCache, tokenizer_file

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(i, 40 * i) for i in range(20)),
    prose("long", 100_000),
]


def encode_with_reference_tokenizer(texts, tokenizer_name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def read_token_ids(store):
    rows = sorted(store.documents().collect(), key=lambda row: row.start)
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    docs_df = documents(spark, list(enumerate(TEXTS))[::-1])
    TokenStore.write(
        docs_df, path, tokenizer_file(WORD_TOKENIZER), 1, shard_tokens=2000
    )
    return path


@settings(deadline=None, max_examples=60)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3000]),
    st.integers(0, 18),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_raw_array(length, n_bits, seed):
    ids = np.random.default_rng(seed).zipf(1.2, length) % 2**n_bits
    matrix = WaveletMatrix(
        [plane.data for plane in WaveletMatrix.of(ids).planes], length
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {-1, 0, 1, 2**n_bits, *ids[:5].tolist()}:
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.locate(token).tolist() == np.flatnonzero(ids == token).tolist()


@pytest.fixture(scope="module")
def encoders():
    path = tokenizer_file(WORD_TOKENIZER)
    return TextEncoder(path.read_text("utf-8")), Tokenizer.from_file(str(path))


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("aAstÉéßµªİΣ\u0301 \n\x0b\x1c\xa0.,!'1"))
def test_encoder_fast_paths_match_reference_tokenizer(encoders, text):
    encoder, reference_tokenizer = encoders
    expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_stored_sample_tokens_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_sample_column(sample_dir, "documents", "text").items())
    )
    ids = encode_with_reference_tokenizer(texts)
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert sorted(map(tuple, stored_tokens(spark, sample_dir).collect())) == list(
        expected
    )


def test_edge_case_and_long_texts_round_trip_with_one_file_per_shard(spark, folder):
    assert read_token_ids(TokenStore(spark, folder)) == list(
        enumerate(encode_with_reference_tokenizer(TEXTS))
    )
    shard_metadata = [
        pq.read_metadata(path) for path in Path(folder, "shards").glob("*.parquet")
    ]
    assert len(shard_metadata) > 8 and {
        metadata.num_rows for metadata in shard_metadata
    } == {1}


def test_counts_locates_and_accesses_stored_tokens(spark, folder):
    store = TokenStore(spark, folder)
    ids_by_doc = encode_with_reference_tokenizer(TEXTS)
    tokens = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(ids_by_doc)
        for offset, token in enumerate(ids)
    ]
    target_id = ids_by_doc[-1][-2]
    occurrences = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(tokens)
        if token == target_id
    ]
    assert sorted(map(tuple, store.occurrences(target_id).collect())) == occurrences
    assert dict(store.counts([target_id, 10**6]).collect()) == {
        target_id: len(occurrences),
        10**6: 0,
    }
    positions_df = spark.range(-997, len(tokens) + 2000, 997).toDF("position")
    expected = {pos: tokens[pos][2] for pos in range(0, len(tokens), 997)}
    assert dict(store.tokens_at(positions_df).collect()) == expected


def test_whitespace_preserving_tokenizer_receives_unsplit_texts(spark, output_dir):
    tokenizer_name = "byte_bpe_50k.json"
    store = TokenStore.write(
        documents(spark, EDGE_CASE_TEXTS), output_dir, tokenizer_file(tokenizer_name), 1
    )
    assert read_token_ids(store) == list(
        enumerate(encode_with_reference_tokenizer(EDGE_CASE_TEXTS, tokenizer_name))
    )


def test_handles_null_ids_duplicates_and_conflicting_columns(spark, output_dir):
    docs_df = add_conflicting_columns(
        documents(spark, [(5, "b"), (None, "a"), (5, "b")]), "shard", "ids"
    )
    store = TokenStore.write(docs_df, output_dir, tokenizer_file(WORD_TOKENIZER), 1)
    assert read_token_ids(store) == list(
        zip([None, 5, 5], encode_with_reference_tokenizer("abb"))
    )


def test_handles_empty_input(spark, output_dir):
    store = TokenStore.write(
        documents(spark, []), output_dir, tokenizer_file(WORD_TOKENIZER), 1
    )
    assert read_token_ids(store) == store.counts([1]).collect() == []


def test_word_cache_eviction_preserves_token_ids():
    def encode_as_bytes(words):
        return pa.array([list(word.encode()) for word in words.to_pylist()], TOKEN_IDS)

    cache = WordCache(encode_as_bytes, capacity=500)
    for seed in [1, 2, 1, 3, 2]:
        texts = [prose(seed, 30).split(), [], prose(0, 5).split()]
        assert cache.encode(pa.array(texts)) == encode_as_bytes(
            pa.array(map("".join, texts))
        )
