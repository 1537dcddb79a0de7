"""Tests that suffix automaton parsing matches substring search and identifies languages."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import language_id
from footfall.llm.language_id import (
    count_phrases,
    train_language_model,
    build_suffix_automaton,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

# Synthetic languages; the first two share an alphabet.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im en us", "cc": "ст ов ни ра же"}
small_alphabet_bytes = st.text("abc ", max_size=60).map(str.encode)


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"aa": 300, "bb": 4, "cc": 20}
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    return documents(
        spark, [*rows, (1, "unlabelled", None), (2, None, "dd"), (3, "123", "ee")]
    )


@given(
    small_alphabet_bytes,
    st.lists(st.text("abcd ", max_size=40).map(str.encode), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_substring_search(training_text, texts):
    def count_by_brute_force(text: bytes) -> int:
        num_phrases = start = 0
        while start < len(text):
            ends = [
                end
                for end in range(start, len(text) + 1)
                if text[start:end] in training_text
            ]
            num_phrases, start = num_phrases + 1, max(start + 1, *ends)
        return num_phrases

    columns = np.array([list(text.ljust(40, b"\0")) for text in texts], np.uint8).T
    assert list(count_phrases(build_suffix_automaton(training_text), columns)) == list(
        map(count_by_brute_force, texts)
    )


def test_classifies_unseen_texts_despite_class_imbalance(spark, labelled):
    model = train_language_model(
        with_conflicting_columns(labelled), sample_documents=100
    )
    assert model.languages == ("aa", "bb", "cc")
    assert max(model.lengths) <= 100 * (language_id.EXCERPT_CHARS + 1)
    cases = [
        (generate_text(n, 12, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in (901, 902)
    ]
    cases += [
        (generate_text(903, 12, SYLLABLES["cc"]).upper().replace(" ", "!! "), "cc"),
        (
            f"{generate_text(904, 2000, SYLLABLES['aa'])} {generate_text(905, 90_000, SYLLABLES['bb'])}",
            "bb",
        ),
        *((text, "und") for text in (None, "", " 12 ?! ", "😀 ½ _")),
        ("語", "bb"),
    ]
    docs = documents(spark, [(0, *case) for case in cases])
    prediction = model.identify("text")
    for text, lang, lang_pred, score in to_tuples(
        docs.select("text", "lang", prediction.lang, prediction.score)
    ):
        assert lang_pred == lang
        assert score == 0 if lang == "und" or text == "語" else 0.1 < score < 1


def test_sampling_is_invariant_to_partitioning_and_duplicates(labelled):
    baseline = train_language_model(labelled, sample_documents=10)
    retrained = train_language_model(
        labelled.union(labelled).repartition(5), sample_documents=10
    )
    assert all(map(np.array_equal, baseline.automata, retrained.automata))


def test_filter_returns_matching_rows_unchanged(spark, labelled):
    rows = [(1, "kalo"), (1, "kalo"), (2, "1"), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered = language_id.filter_by_language_score(
        docs, train_language_model(labelled, sample_documents=5)
    )
    assert_same_rows(filtered, docs.filter("doc_id = 1"))


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    assert to_tuples(docs.select(train_language_model(docs).identify("text").lang)) == [
        ("und",)
    ]


def test_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(labelled, sample_documents=1, max_languages=2)
