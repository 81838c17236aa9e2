import numpy as np
import pytest

from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from vigilake.llm.language_id import (
    fit_language_filters,
    ngram_hashes,
    identify_languages,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def test_identifies_language_of_unseen_texts_and_edge_case_rows(spark):
    labelled_rows = [
        (seed, generate_text(seed, 80, language), language)
        for seed in range(30)
        for language in SYLLABLES
    ]
    noisy_rows = [
        (1, None, "west"),
        (2, "unlabelled", None),
        (3, "undetermined", "und"),
        (4, generate_text(99, 20), "south"),
    ]
    filters = fit_language_filters(
        with_conflicting_columns(
            make_df(spark, labelled_rows + noisy_rows, DOCS_SCHEMA)
        ),
        20,
    )
    assert filters.languages == ["south", "east", "north"]

    unseen_rows = [
        (seed, generate_text(seed, 6, language).upper(), language)
        for seed in range(50, 80)
        for language in SYLLABLES
    ]
    unseen_rows += [
        (80, f"{generate_text(1, 300)} {generate_text(2, 900, 'south')}", "south"),
        (81, "ελληνικά", "south"),
    ]
    docs = make_df(
        spark, [*unseen_rows, *((*row, None) for row in EDGE_CASE_ROWS)], DOCS_SCHEMA
    )
    predictions = records(identify_languages(with_conflicting_columns(docs), filters))
    assert_conflicting_columns_preserved(predictions, replaced=("Score",))
    assert (
        all(row["lang_pred"] == row["lang"] for row in predictions[:92])
        and predictions[91]["score"] == 0
    )
    assert min(row["score"] for row in predictions[:90]) > 0.7 and len(
        predictions
    ) == 92 + len(EDGE_CASE_ROWS)
    for row in predictions:
        assert (row["lang_pred"] != "und") == any(
            map(str.isalpha, row["text"] or "")
        ) and 0 <= row["score"] <= 1


def test_corrects_for_false_positives_in_saturated_filters_with_many_languages(spark):
    def shift_alphabet(text: str, alphabet_index: int) -> str:
        return text.translate(
            {
                code_point: 0x4E00 + 200 * alphabet_index + code_point
                for code_point in range(97, 123)
            }
        )

    texts = [
        shift_alphabet(generate_text(i, 3000 if i == 0 else 30), i) for i in range(11)
    ]
    docs = make_df(
        spark, [(i, text, f"l{i:02}") for i, text in enumerate(texts)], DOCS_SCHEMA
    )
    filters = fit_language_filters(docs, slot_bits=10)
    assert filters.false_positive_rates[0] > 0.4
    assert [filters.identify(text) for text in texts] == [
        (language, pytest.approx(1)) for language in filters.languages
    ]
    unknown_script_text = "".join(
        map(chr, np.random.default_rng(0).integers(0xAC00, 0xD000, 5000))
    )
    assert filters.coverage(ngram_hashes(unknown_script_text)).max() < 0.1


def test_language_is_undetermined_without_training_labels(spark):
    filters = fit_language_filters(make_df(spark, [], DOCS_SCHEMA))
    assert (
        filters.identify("words") == ("und", 0)
        and identify_languages(make_df(spark, []), filters).isEmpty()
    )
