import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverstar.llm.quality import fit_line_labeller, evaluate_quality
from coverstar.llm.queries import quality_verdicts
from coverstar.llm.tables import read_corpus_table
from tests.helpers import make_df, get_executed_plan, collect_sorted_rows, setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_binary_array,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FOOTER = "All rights reserved by the made-up owner."


def by_hand(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    text = text or ""
    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_menu_text(rng, num_words):
    return " | ".join(generate_prose(rng, num_words).split())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    high_quality_texts = [
        generate_prose(rng, 100) + f"\n{FOOTER}" * (n % 3 == 0) for n in range(150)
    ]
    low_quality_texts = [
        f"{generate_menu_text(rng, num_words)}\n{generate_prose(rng, 20)}\n{generate_menu_text(rng, 40)}"
        for num_words in range(5, 35)
    ]
    labels = make_df(
        spark, [(n, int(n < 150)) for n in range(180)], "doc_id bigint, quality int"
    )
    return fit_line_labeller(
        make_texts_df(spark, list(enumerate(high_quality_texts + low_quality_texts))),
        labels,
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text("aab  \n\n\r\x0b\xa0|\U0001f600", max_size=40), min_size=1, max_size=8
    )
)
def test_counts_match_reference(model, texts):
    metrics = model.measure(to_binary_array(texts))
    assert list(zip(*(metrics[name] for name in COUNT_COLUMNS))) == list(
        map(by_hand, texts)
    )


def test_rejects_short_documents_and_low_content_share(spark, model):
    rng = random.Random(1)
    navigation = generate_menu_text(rng, 8)
    listing = generate_menu_text(rng, 90)
    texts = [
        f"{navigation}\n{generate_prose(rng, 200)}\n\n{FOOTER}",
        f"{generate_prose(rng, 30)}\n{listing}",
        generate_prose(rng, 49),
    ]
    article, index_page, short_doc = (
        evaluate_quality(make_texts_df(spark, list(enumerate(texts))), model)
        .sort("doc_id")
        .collect()
    )
    assert [
        article.text[span.start : span.end] for span in article.boilerplate_spans
    ] == [navigation, FOOTER]
    assert [
        (row.base_failed, row.kept) for row in (article, index_page, short_doc)
    ] == [(0, 1), (0, 0), (1, 0)]
    assert (
        index_page.content_share
        < 0.5
        < article.content_share
        < short_doc.content_share
        == 1
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_templates_are_counted_across_labelled_and_unlabelled_documents(
    spark, broadcast_limit
):
    rng = random.Random(2)
    # These synthetic footers look like ordinary body text.
    (
        frequent_footer,
        rare_footer,
        duplicate_doc_footer,
        near_duplicate_footer,
        *training_footers,
    ) = (generate_prose(rng, 12).replace("\n", " ") for _ in range(24))
    labelled = [
        f"{generate_prose(rng, 100)}\n{footer}"
        for footer in training_footers * 3 + [""] * 90
    ]
    body = generate_prose(rng, 100)
    oversized_footer = generate_prose(rng, 26).replace("\n", " ")
    unlabelled = [
        f"{generate_prose(rng, 100)}\n{footer}"
        for footer in [frequent_footer] * 3 + [rare_footer] * 2 + [oversized_footer] * 3
    ]
    unlabelled += [f"{generate_prose(rng, 100)}\n{duplicate_doc_footer}"] * 3
    unlabelled += [
        f"{body}\n{generate_prose(rng, 9)}\n{near_duplicate_footer}" for _ in range(3)
    ]
    docs = make_texts_df(spark, list(enumerate(labelled + unlabelled)))
    labels = make_df(spark, [(n, 1) for n in range(150)], "doc_id bigint, quality int")
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        labeller = fit_line_labeller(docs, labels)
        evaluated = evaluate_quality(docs.filter("doc_id >= 150"), labeller).collect()
    assert [
        row.text[span.start : span.end]
        for row in evaluated
        for span in row.boilerplate_spans
    ] == [frequent_footer] * 3
    assert labeller.templates.count() == len(training_footers) + 1


def test_template_join_fallback_matches_broadcast_results(spark, model):
    rng = random.Random(3)
    rows = [
        (n, generate_prose(rng, 1000) + f"\n{FOOTER}" * (n % 50 == 49))
        for n in range(200)
    ] + [(7, FOOTER)] * 500
    docs = with_conflicting_columns(
        make_texts_df(spark, rows + EDGE_CASE_ROWS).coalesce(1),
        "row",
        "line",
        "text_hash",
        "origin",
        "a.b",
    )
    expected = evaluate_quality(docs, model).collect()
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = evaluate_quality(docs, replace(model))
        assert "Join" in get_executed_plan(joined)
        assert Counter(map(repr, joined.collect())) == Counter(map(repr, expected))


def test_edge_case_rows_match_reference(spark, model):
    evaluated = evaluate_quality(
        with_conflicting_columns(
            make_texts_df(spark, EDGE_CASE_ROWS), "kept", "N_WORDS", "a.b"
        ),
        model,
    )
    expected = [
        (doc_id, "mine", *by_hand(text), by_hand(text)[0] >= 50)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        evaluated.select("doc_id", "`a.b`", *COUNT_COLUMNS, "kept")
    ) == collect_sorted_rows(expected)


def test_predictions_agree_with_labels_on_held_out_sample_documents(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    evaluated = evaluate_quality(
        docs, fit_line_labeller(docs, labels.filter("doc_id % 3 > 0"))
    )
    held_out = evaluated.join(labels.filter("doc_id % 3 = 0"), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out.select("quality", "kept")))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_only_base_rules_apply_without_labels(spark, tmp_path):
    assert quality_verdicts(spark, write_corpus(tmp_path)).collect() == []
    half_repeated_text = " ".join([*map(str, range(25)), *["again"] * 25])
    docs = [
        {"doc_id": 1, "text": half_repeated_text},
        {"doc_id": 2, "text": f"{half_repeated_text} again"},
    ]
    result = quality_verdicts(spark, write_corpus(tmp_path, documents=docs))
    assert collect_sorted_rows(result.select("doc_id", "base_failed", "kept")) == [
        (1, False, True),
        (2, True, False),
    ]
