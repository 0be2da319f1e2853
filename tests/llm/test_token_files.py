import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverstar.errors import SourceError
from coverstar.llm.elias_fano import EliasFano
from coverstar.llm.queries import stored_token_ids
from coverstar.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.helpers import collect_sorted_rows, setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.integers(0, 9), st.integers(0, 10**6), st.integers(0, 2**64 - 1)),
        max_size=400,
    )
)
def test_elias_fano_round_trips_sorted_values(values):
    encoded = EliasFano.from_bytes(EliasFano.encode(sorted(values)).to_bytes())
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    lengths = np.random.default_rng(0).geometric(1 / 1000, 100_000)
    lengths[500] = 10**7
    encoded = EliasFano.encode(lengths.cumsum())
    assert 8 * len(encoded.to_bytes()) / len(lengths) < np.log2(lengths.mean()) + 2.5
    assert (encoded.take(np.arange(len(lengths))) == lengths.cumsum()).all()


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).take([2])


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    output_dir = tmp_path / "token files 100%"
    docs_df = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_ROWS), "tie", "ids", "start"
    )
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = (
            write_token_files(docs_df, str(output_dir), end_id=2, shard_tokens=6)
            .orderBy("shard")
            .collect()
        )
    (output_dir / "shards" / "left-by-a-lost-task.tokens").write_bytes(b"torn")

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = collect_sorted_rows(
        (doc_id, reference_token_ids(text, 2)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(actual) == expected
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    assert [entry.shard for entry in manifest] == list(range(len(manifest)))
    assert len(manifest) > 8
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), end_id=2)


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shard_supports_memory_mapping_and_per_document_access(
    spark, tmp_path, end_id, id_type
):
    texts = ["first text", None, "the third one"]
    [entry] = write_token_files(
        make_texts_df(spark, list(enumerate(texts))), str(tmp_path), end_id
    ).collect()
    path = tmp_path / "shards" / entry.file
    expected = [reference_token_ids(text, end_id) for text in texts]
    assert np.memmap(path, id_type, "r", shape=entry.n_tokens).tolist() == sum(
        expected, []
    )
    with pa.memory_map(str(path)) as file:
        assert [ids.tolist() for ids in TokenShard(file)] == expected
    with pytest.raises(SourceError):
        TokenShard(pa.BufferReader(path.read_bytes()[:-1]))


def test_query_reports_offsets_and_checksums_across_read_batches(spark, tmp_path):
    rng = random.Random(0)
    docs = [
        {"doc_id": 3 * n, "text": generate_prose(rng, n % 4)} for n in range(20_000)
    ]
    tokenized_docs = [reference_token_ids(doc["text"], 2) for doc in docs]
    offsets = accumulate(map(len, tokenized_docs), initial=0)
    expected = [
        (3 * n, next(offsets), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for n, ids in enumerate(tokenized_docs)
    ]
    assert (
        collect_sorted_rows(
            stored_token_ids(
                spark, write_corpus(tmp_path, documents=rng.sample(docs, len(docs)))
            )
        )
        == expected
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert stored_token_ids(spark, write_corpus(tmp_path)).collect() == []
