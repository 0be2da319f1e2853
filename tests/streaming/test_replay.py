from coverstar.streaming.extracts import stream_warehouse_load
from coverstar.streaming.replay import replay
from coverstar.streaming.sink import create_store_writer
from tests.helpers import generate_raw_rows, collect_sorted_rows, setting, work_done


def test_replay_splits_rows_into_micro_batches_without_sorting(spark):
    def build_copy_writer(stream_df, store):
        return create_store_writer(
            stream_df,
            store,
            "copy",
            {},
            lambda batch, release: release.append("rows", batch),
        )

    raw_df = generate_raw_rows(spark, 9000)
    with work_done(spark) as metrics:
        snapshot = replay(build_copy_writer, [raw_df], "src_id")
    assert metrics["held"] == 0
    assert len(snapshot.folders("rows")) == 3
    assert collect_sorted_rows(snapshot.read("rows")) == collect_sorted_rows(raw_df)


def test_streaming_warehouse_load_limits_shuffle_and_output_bytes_without_customer_broadcast(
    spark, tmp_path
):
    raw_df = generate_raw_rows(spark, 60_000)
    raw_df.write.parquet(str(tmp_path / "raw_rows.parquet"))
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}), work_done(
        spark
    ) as metrics:
        facts_df = stream_warehouse_load(spark, str(tmp_path))
    assert metrics["shuffled"] + metrics["written"] < 140 * 60_000
    stored_df = facts_df.drop("customer_id", "region_id").withColumnRenamed(
        "region_name", "region"
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        raw_df.select(stored_df.columns)
    )
