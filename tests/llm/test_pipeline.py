import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coverstar.llm.tables import read_corpus_table
from coverstar.scratch import materialize
from tests.helpers import collect_sorted_rows, collect_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    insert_insults,
    reference_token_ids,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)

TOXIC = set(range(0, 300, 7))
LETTERLESS = {300, 301}
COPIES = {302, 303}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    texts = [
        generate_prose(rng, 3000 if n == 1 else 80, rng.choice(["aa", "bb"]))
        for n in range(300)
    ]
    texts = [
        insert_insults(rng, text) if n in TOXIC else text
        for n, text in enumerate(texts)
    ]
    texts += [None, "12 + 34", texts[2], f"{texts[1]} ka"]
    docs = [
        {
            "doc_id": n,
            "text": text,
            "lang": "bb" if "z" in (text or "") else "aa",
            "source": "web" if n % 5 else "news",
        }
        for n, text in enumerate(texts)
    ]
    labels = [{"doc_id": n, "toxic": int(n in TOXIC)} for n in range(200)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


def test_stages_remove_expected_documents_and_pack_the_rest(spark, corpus_dir):
    docs, removed_ids = read_corpus_table(spark, corpus_dir, "documents"), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, corpus_dir))
        assert filtered_docs.dtypes == docs.dtypes
        assert set(collect_sorted_rows(filtered_docs)) < set(collect_sorted_rows(docs))
        removed_ids.append(
            set(collect_values(docs, "doc_id"))
            - set(collect_values(filtered_docs, "doc_id"))
        )
        docs = filtered_docs
    assert removed_ids[:3] == [LETTERLESS, TOXIC, COPIES]
    assert all(doc_id % 5 for doc_id in removed_ids[3])
    dropped_tokens = sum(3001 if doc_id == 1 else 81 for doc_id in removed_ids[3])
    assert dropped_tokens == pytest.approx((3001 + 256 * 81) / 3, abs=81)

    packed_lengths = (
        corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("length")
    )
    assert collect_sorted_rows(packed_lengths) == collect_sorted_rows(
        (row.doc_id, len(reference_token_ids(row.text, 0))) for row in docs.collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    docs = make_texts_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", F.lit(None).cast("string")
    )
    docs = with_conflicting_columns(
        docs, "document", "lang_score", "is_toxic", "simhash", "row", "epoch", "group"
    )
    result = stage(spark, docs, corpus_dir)
    if name == "packing":
        assert sum(collect_values(result, "length")) == sum(
            len(reference_token_ids(text, 0)) for _, text in EDGE_CASE_ROWS
        )
    else:
        assert result.columns == docs.columns
        assert (
            Counter()
            < Counter(collect_sorted_rows(result))
            <= Counter(collect_sorted_rows(docs))
        )
    assert stage(spark, docs.filter(F.lit(False)), corpus_dir).collect() == []
