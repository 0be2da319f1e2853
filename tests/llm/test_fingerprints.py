import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverstar.llm import fingerprints as fp
from tests.helpers import (
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    collect_values,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_texts_df, with_conflicting_columns


def reference_fingerprint(text):
    checksums = np.zeros(8, np.int64)
    sign_sums = np.zeros(256, np.int64)
    for paragraph in re.findall(r"[^\r\n]+", text or ""):
        digest_words = np.frombuffer(
            hashlib.sha512(paragraph.encode()).digest(), ">u4"
        ).astype(np.int64)
        checksums += digest_words[:8]
        sign_sums += 2 * (digest_words[8:, None] >> np.arange(32) & 1).ravel() - 1
    return (
        checksums.astype(">u4").tobytes().hex()
        + sign_sums.astype(">u2").tobytes().hex()
    )


def collect_hex_fingerprints(df, *columns):
    return collect_sorted_rows(df.select(*columns, fp.to_hex(F.col("fingerprint"))))


def of(text):
    return fp.fingerprint(F.lit(text).cast("string"))


def test_edge_case_fingerprints_match_reference(spark):
    fingerprinted = fp.fingerprint_documents(
        with_conflicting_columns(
            make_texts_df(spark, EDGE_CASE_ROWS), "fingerprint", "x"
        )
    )
    assert collect_hex_fingerprints(
        fingerprinted, "doc_id", "x"
    ) == collect_sorted_rows(
        (doc_id, "mine", reference_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\r\n\r\na\nb\n", "a\na\nb\nc", "a\nb c", "a\n" * 2**16, ""]
    fingerprinted = fp.fingerprint_documents(
        make_texts_df(spark, list(enumerate(texts)))
    )
    actual = [
        hex_fingerprint
        for _, hex_fingerprint in collect_hex_fingerprints(fingerprinted, "doc_id")
    ]
    assert actual[0] == actual[1]
    assert len(set(actual)) == 5
    assert actual[4] == reference_fingerprint(texts[4])


def test_fingerprints_add_subtract_and_round_trip_through_hex(spark):
    identities = [
        fp.add(of("a\nb"), of("c")) == of("c\nb\na"),
        fp.subtract_fingerprints(of("a\nb\nb"), of("b")) == of("a\nb"),
        fp.from_hex(fp.to_hex(of("a\nb\nc"))) == of("a\nb\nc"),
        fp.add(fp.from_hex(F.lit(None).cast("string")), of("a")) == of("a"),
    ]
    assert all(spark.range(1).select(*identities).first())


def test_edits_update_fingerprint_without_original_text(spark, no_broadcast):
    docs = fp.fingerprint_documents(
        make_texts_df(spark, [(1, "a\nb"), (2, None), (3, "c"), (None, "d")])
    ).drop("text")
    edits = [
        (1, "b", -1),
        (1, "x\ny", 1),
        (2, "z", 1),
        (2, "z", 1),
        (3, "q", None),
        (None, "q", 1),
        (9, "q", 1),
    ]
    edits = make_df(spark, edits, "doc_id bigint, text string, copies int")
    edited = fp.apply_edits(with_conflicting_columns(docs, "row", "change"), edits)
    expected = [(1, "a\nx\ny"), (2, "z\nz"), (3, "c"), (None, "d")]
    assert collect_hex_fingerprints(edited, "doc_id", "change") == collect_sorted_rows(
        (doc_id, "mine", reference_fingerprint(text)) for doc_id, text in expected
    )


def test_shards_with_same_paragraphs_have_same_fingerprint_sum(spark):
    rows = [
        ("old", "a\nb"),
        ("old", "c"),
        ("old", None),
        ("new", "c\na"),
        ("new", "b"),
        (None, "a"),
        (None, "a"),
    ]
    totals = fp.sum_fingerprints(
        fp.fingerprint_documents(make_df(spark, rows, "pos string, text string")),
        ["pos"],
    )
    assert collect_hex_fingerprints(totals, "pos") == [
        (None, reference_fingerprint("a\na")),
        ("new", reference_fingerprint("a\nb\nc")),
        ("old", reference_fingerprint("a\nb\nc")),
    ]


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    def make_text(start):
        return "\n".join(map(str, range(start, start + 100)))

    pairs = [(make_text(0), make_text(shift)) for shift in (0, 25, 50, 100)] + [
        (None, ""),
        ("", "a"),
    ]
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    similarities = collect_values(
        pairs_df,
        fp.estimate_cosine_similarity(
            fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))
        ),
        "n",
    )
    assert similarities[:4] == pytest.approx([1, 0.75, 0.5, 0], abs=0.13)
    assert (similarities[0], *similarities[4:]) == (1, 1, 0)


def test_fingerprinting_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    plan = get_executed_plan(
        fp.fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert fp.sum_fingerprints(
        fp.fingerprint_documents(make_texts_df(spark, [])), ["doc_id"]
    ).isEmpty()
