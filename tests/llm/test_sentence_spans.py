import random
import re
from itertools import pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_column,
    add_conflicting_columns,
)
from topupwatch.llm.queries import deduplicated_passages, read_corpus_table
from topupwatch.llm.sentence_spans import (
    SpanConfig,
    remove_repeated_spans,
    find_sentence_boundaries,
)
from topupwatch.operators import joins

PASSAGE = prose("passage", 54)


def brute_force_removed_offsets(texts):
    """Return the code point offsets removed from each text, scanning the corpus once in ID order."""
    seen, removed_offsets = set(), {}
    for doc_id, text in sorted(texts.items()):
        removed_offsets[doc_id] = set()
        sentences = list(pairwise(find_sentence_boundaries(text or "")))
        for i, (start, _) in enumerate(sentences):
            for n_sentences, (_, stop) in enumerate(sentences[i:], 1):
                words = tuple(text[start:stop].lower().split())
                if len(words) >= 30 or (len(words) >= 20 and n_sentences >= 3):
                    removed_offsets[doc_id] |= (
                        set(range(start, stop)) if words in seen else set()
                    )
                    seen.add(words)
                    break
    return removed_offsets


def deduplicate_texts(spark, texts):
    rows_by_id = collect_by_id(remove_repeated_spans(documents(spark, texts)))
    return [rows_by_id[doc_id].text for doc_id in sorted(rows_by_id)]


def get_removed_offsets(row):
    return {offset for span in row.removed for offset in range(*span)}


def test_whole_sentence_removal_matches_brute_force(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    expected = brute_force_removed_offsets(texts)
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    rows_by_id = collect_by_id(
        remove_repeated_spans(docs_df, SpanConfig(edge_words=None))
    )
    assert {
        doc_id: get_removed_offsets(row) for doc_id, row in rows_by_id.items()
    } == expected
    assert any(expected.values())


def test_removes_only_duplicates_and_leaves_no_long_duplicate_intact(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    required_offsets = brute_force_removed_offsets(texts)
    seen_hashes = set()
    rows_by_id = collect_by_id(deduplicated_passages(spark, sample_dir))
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        row, removed_offsets = rows_by_id[doc_id], get_removed_offsets(
            rows_by_id[doc_id]
        )
        assert removed_offsets >= required_offsets[
            doc_id
        ] and row.n_removed_chars == len(removed_offsets)
        remaining_text = "".join(
            character
            for offset, character in enumerate(text)
            if offset not in removed_offsets
        )
        assert row.text.split() == remaining_text.split()

        words = text.lower().split()
        repeated_indices = set()
        removed_indices = {
            i
            for i, word in enumerate(re.finditer(r"\S+", text))
            if word.start() in removed_offsets
        }
        for ngram_size in (20, 51):
            for start in range(len(words) - ngram_size + 1):
                if (
                    ngram_hash := hash(tuple(words[start : start + ngram_size]))
                ) in seen_hashes:
                    repeated_indices.update(range(start, start + ngram_size))
                    assert ngram_size == 20 or removed_indices.intersection(
                        range(start, start + ngram_size)
                    )
                seen_hashes.add(ngram_hash)
        assert removed_indices <= repeated_indices


def test_detects_duplicate_passage_over_fifty_words_at_any_offset(spark):
    rng, texts = random.Random(5), []
    for seed in range(200):
        source_words = prose(seed, 200, sentence_words=rng.randint(1, 120)).split()
        passage = " ".join(source_words[rng.randrange(140) :][:51])
        for copy_index in range(2):
            prefix, suffix = (
                prose(f"{seed}{copy_index}{side}", rng.randint(1, 40)) for side in "ab"
            )
            texts.append(f"{prefix.rstrip('.')} {passage} {suffix}")
    removed_counts = [
        len(a.split()) - len(b.split())
        for a, b in zip(texts, deduplicate_texts(spark, texts))
    ]
    assert set(removed_counts[0::2]) == {0} and all(
        20 <= count <= 51 for count in removed_counts[1::2]
    )


def test_keeps_only_first_occurrence_of_passage(spark):
    a, b, c, d = (prose(seed, 27) for seed in "abcd")
    reformatted_passage = PASSAGE.upper().replace(" ", "  ")
    texts = [
        (7, f"{a} {reformatted_passage}\n{b}"),
        (3, f"{c}\n{PASSAGE}"),
        (9, PASSAGE),
        (8, d),
    ]
    assert deduplicate_texts(spark, texts) == [f"{c}\n{PASSAGE}", f"{a}\n{b}", d, ""]


def test_removes_long_duplicate_sentence_but_keeps_spans_below_min_words(spark):
    long_sentence = prose("long", 51, sentence_words=51)
    short_sentences = "Yes. No. Maybe. Thanks."
    a, b = prose("a", 27), prose("b", 27)
    texts = [
        f"{long_sentence} {a} {short_sentences}",
        f"{short_sentences} {b} {long_sentence}",
    ]
    assert deduplicate_texts(spark, texts) == [texts[0], f"{short_sentences} {b}"]


def test_deduplicates_within_long_document(spark):
    assert deduplicate_texts(spark, [" ".join([PASSAGE] * 3000)]) == [PASSAGE]


def test_deduplicates_frequent_passage_with_skew_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "LEAST_HOT_ROWS", 20)
    unique_texts = [prose(seed, 27) for seed in range(60)]
    assert (
        deduplicate_texts(spark, [f"{text} {PASSAGE}" for text in unique_texts])[1:]
        == unique_texts[1:]
    )


def test_edge_case_texts_are_unchanged_except_for_internal_duplicates(spark):
    expected = ["la" if text == "la " * 400 else text for text in EDGE_CASE_TEXTS]
    assert deduplicate_texts(spark, EDGE_CASE_TEXTS) == expected


def test_handles_ties_null_ids_and_conflicting_columns(spark):
    other_text = prose("other", 27)
    docs_df = documents(
        spark,
        [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (2, other_text), (None, other_text)],
    )
    rows = remove_repeated_spans(
        add_conflicting_columns(docs_df, "removed", "owner", "cuts", "doc")
    ).collect()
    actual = sorted(((row.doc_id or 9, row.text) for row in rows))
    assert actual == [(1, PASSAGE), (1, PASSAGE), (2, ""), (2, other_text), (9, "")]
    assert {(row.owner, row.cuts, row.doc, row["a.b c"]) for row in rows} == {
        ("mine",) * 4
    }


def test_replaces_text_column_case_insensitively(spark):
    result_df = remove_repeated_spans(
        documents(spark, [PASSAGE, PASSAGE]).toDF("DOC_ID", "Text")
    )
    assert result_df.columns == ["DOC_ID", "Text", "removed"]
    assert sorted(row[:2] for row in result_df.collect()) == [(0, PASSAGE), (1, "")]


def test_handles_empty_input(spark):
    assert deduplicate_texts(spark, []) == []


def test_rejects_invalid_span_config():
    with pytest.raises(ValueError):
        SpanConfig(min_words=40, enough_words=30)
