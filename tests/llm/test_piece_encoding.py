from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    prose,
    read_sample_column,
    add_conflicting_columns,
)
from topupwatch.llm.piece_encoding import SentencePieceCodec, PieceModel
from topupwatch.llm.queries import PIECE_MODEL, piece_round_trip
from topupwatch.llm.word_cache import tokenizer_file

TIE_PRONE_TEXTS = st.text(" ▁\naeth-=.01é汉", max_size=60)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_file(PIECE_MODEL).read_bytes())


@pytest.fixture(scope="module")
def codec(spark):
    return SentencePieceCodec(spark, tokenizer_file(PIECE_MODEL))


def test_sample_checksums_match_sentencepiece(spark, sample_dir, library):
    result_df = piece_round_trip(spark, sample_dir)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("EvalPython") == 1
    )
    rows_by_id = collect_by_id(result_df)
    for doc_id, text in read_sample_column(sample_dir, "documents", "text").items():
        ids = library.encode(text, add_eos=True)
        checksum_inputs = (" ".join(map(str, ids)), library.decode(ids))
        checksums = (sha256(value.encode()).hexdigest() for value in checksum_inputs)
        assert rows_by_id.pop(doc_id)[1:] == (len(ids), *checksums)
    assert not rows_by_id


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | TIE_PRONE_TEXTS | TIE_PRONE_TEXTS.map(lambda text: text[:3] * 200),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece_for_arbitrary_texts(
    model, library, texts
):
    ids = model.encode(pa.array(texts)).to_pylist()
    assert ids == library.encode(texts, add_eos=True)
    assert [model.decode(token_ids) for token_ids in ids] == library.decode(ids)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12))
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    assert model.decode(ids) == library.decode(ids)


def test_control_token_separates_adjacent_byte_tokens(model, library):
    ids = [
        library.piece_to_id("<0xC3>"),
        library.eos_id(),
        library.piece_to_id("<0xA9>"),
    ]
    assert model.decode(ids) == library.decode(ids)


def test_edge_case_and_long_texts_match_sentencepiece(spark, codec, library):
    long_text = prose("long", 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", ""),
        " " * 100_000 + "the",
        "ab" * 100_000,
    ]
    rows_by_id = collect_by_id(codec.decode(codec.encode(documents(spark, texts))))
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert (rows_by_id[doc_id].ids, rows_by_id[doc_id].decoded) == (
            ids,
            library.decode(ids),
        )


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark, codec):
    docs_df = add_conflicting_columns(
        documents(spark, [(None, None)] * 2), "ids", "decoded"
    )
    assert [(row.ids, row.decoded) for row in codec.round_trip(docs_df).collect()] == [
        ([2], "")
    ] * 2
    assert (
        codec.decode(spark.createDataFrame([(None,)], "ids array<int>")).first().decoded
        == ""
    )
    assert codec.round_trip(documents(spark, [])).collect() == []
