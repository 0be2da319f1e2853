import random

import numpy as np
import pytest

from coverstar.errors import CoverstarError
from coverstar.llm import language
from coverstar.llm.language import (
    BUCKET_BITS,
    NGramCounts,
    fit_language_model,
    identify_language,
)
from coverstar.llm.queries import predicted_languages
from coverstar.llm.tables import read_corpus_table
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    to_binary_array,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)

RNG = random.Random(0)
EXAMPLES = [(lang, generate_prose(RNG, 50, lang)) for lang in ("aa", "aa", "bb") * 10]
SCHEMA = "lang string, text string"


def dense_bucket_counts(text):
    buckets = np.concatenate(
        [
            buckets.ravel()
            for _, _, buckets in NGramCounts(to_binary_array([text])).blocks()
        ]
    )
    return np.bincount(buckets, minlength=1 << BUCKET_BITS)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(
            spark, [*EXAMPLES, (None, "no label"), ("cc", None)], SCHEMA
        ).repartition(3)
    )


def test_batch_predictions_match_per_text_dense_naive_bayes(model):
    counts = (
        np.array(
            [
                sum(
                    dense_bucket_counts(text)
                    for label, text in EXAMPLES
                    if label == lang
                )
                for lang in ("aa", "bb")
            ]
        )
        + 0.1
    )
    texts = [
        text
        for text in [*EDGE_CASE_TEXTS, "s", "ka szy", "szybrz"]
        if any(map(str.isalpha, text or ""))
    ]
    ngram_counts = np.array([dense_bucket_counts(text) for text in texts])
    scores = ngram_counts @ np.log(counts.T / counts.sum(axis=1)) + np.log(
        [2 / 3, 1 / 3]
    )
    log_evidence = np.logaddexp.reduce(
        [*scores.T, ngram_counts.sum(axis=1) * np.log(1 / len(ngram_counts.T))]
    )
    predictions = model.predict(to_binary_array(texts))
    assert model.languages == ("aa", "bb")
    assert predictions["lang_pred"].tolist() == [
        model.languages[index] for index in scores.argmax(axis=1)
    ]
    assert predictions["lang_score"] == pytest.approx(
        np.exp(scores.max(axis=1) - log_evidence), abs=1e-4
    )


def test_ngrams_depend_only_on_letters_and_word_boundaries():
    assert (
        dense_bucket_counts("12 KAlo, **Mi**!") == dense_bucket_counts("kalo mi")
    ).all()
    assert (dense_bucket_counts("kalo mi") != dense_bucket_counts("kalomi")).any()


def test_prediction_does_not_truncate_long_text(model):
    text = f"{generate_prose(RNG, 15_000, 'aa')} {generate_prose(RNG, 30_000, 'bb')}"
    assert model.predict(to_binary_array([text]))["lang_pred"].tolist() == ["bb"]


def test_edge_case_rows_without_letters_are_undetermined(spark, model):
    predictions = identify_language(
        with_conflicting_columns(
            make_texts_df(spark, EDGE_CASE_ROWS), "lang_pred", "lang"
        ),
        model,
    )
    actual = predictions.selectExpr(
        "doc_id", "lang", "lang_pred = 'und'", "lang_score <= int(lang_pred <> 'und')"
    )
    expected_flags = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        (doc_id, "mine", has_no_letters, True)
        for doc_id, has_no_letters in expected_flags
    )


def test_unseen_language_scores_low(spark):
    model = fit_language_model(make_df(spark, EXAMPLES * 30, SCHEMA))
    scores = model.predict(
        to_binary_array(["совершенно выдуманный текст", "kalo mitu"])
    )["lang_score"]
    assert scores == pytest.approx([0, 1], abs=0.01)


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(spark, [("zz", "same"), ("yy", "same")], SCHEMA)
    )
    assert [
        values[0] for values in tied_model.predict(to_binary_array(["same"])).values()
    ] == ["yy", 0.5]


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(CoverstarError, match="more than 1 values"):
        fit_language_model(make_df(spark, EXAMPLES, SCHEMA))


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = predicted_languages(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )


def test_language_is_undetermined_without_training_data(spark, tmp_path):
    assert predicted_languages(spark, write_corpus(tmp_path)).collect() == []
    # The only labelled document is held out, so the training set is empty.
    data_dir = write_corpus(
        tmp_path, documents=[{"doc_id": 5, "text": "kalo", "lang": "aa"}]
    )
    assert collect_sorted_rows(predicted_languages(spark, data_dir)) == [
        (5, True, "und", 0.0)
    ]
