import random
from datetime import timedelta
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coverstar.errors import ConstraintError, CoverstarError
from coverstar.operators.batches import in_batch
from coverstar.operators.enrichment import enrich
from coverstar.plans.daily.load import load, load_warehouse
from coverstar.plans.reports.export import export_segment
from coverstar.plans.reports.regions import avg_charges_by_region
from coverstar.plans.warehouse import star
from coverstar.plans.warehouse.enforcement import (
    REJECT_TABLES,
    enforce_warehouse_constraints,
)
from coverstar.plans.warehouse.guarded import (
    BATCH_OUTCOMES,
    GUARDED_FACTS,
    load_guarded,
)
from coverstar.plans.warehouse.incremental import (
    append_fact_claims,
    append_new_batches,
    extend_star,
    upsert_dim_customers,
)
from coverstar.plans.warehouse.integrity import (
    check_foreign_keys,
    check_not_null,
    check_text_lengths,
    check_unique_keys,
    reconcile_warehouse,
)
from coverstar.plans.warehouse.refresh import refresh_dimension, refresh_star
from coverstar.plans.warehouse.region_names import suggest_region_fixes
from coverstar.plans.warehouse.repair import merge_duplicate_customers
from coverstar.plans.warehouse.star import CUSTOMERS, FACTS, REGIONS, StarCounts
from coverstar.sources.store import Release, TableStore
from coverstar.streaming.extracts import stream_warehouse_load
from tests.helpers import (
    BATCH_TS,
    RUN_TIME,
    assert_same_rows,
    make_df,
    generate_raw_rows,
    run_query,
    make_raw_row,
    collect_sorted_rows,
    setting,
    collect_values,
    work_done,
    write_tables,
)

NEXT_DAY = BATCH_TS + timedelta(days=1)
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}
ROWS = [
    make_raw_row(30, region="islands"),
    make_raw_row(10, age=61, sex="male"),
    make_raw_row(20, charges=20_000.0),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    warehouse = TableStore(spark, str(tmp_path_factory.mktemp("filled")))
    counts = load(enrich(make_df(spark, ROWS, "raw_rows")), warehouse, RUN_TIME)
    assert counts == StarCounts(
        {CUSTOMERS: 2, REGIONS: 2, FACTS: 3}, bad_ids=0, orphans=0
    )
    return warehouse


def test_create_star_creates_three_empty_tables(warehouse):
    star.create_star(warehouse)
    row_counts = {
        name: warehouse.read(name).count() for name in warehouse.snapshot().table_names
    }
    assert row_counts == dict.fromkeys(star.STAR_SCHEMAS, 0)


def test_create_star_preserves_existing_rows(filled):
    star.create_star(filled)
    assert filled.read(FACTS).count() == 3


def test_load_maps_columns_by_name_and_assigns_ids_in_arrival_order(filled):
    assert collect_sorted_rows(filled.read(CUSTOMERS)) == [
        (1, 61, "senior", "male", 24.0, "normal", "no", 1, BATCH_TS),
        (2, 30, "adult", "female", 24.0, "normal", "no", 1, BATCH_TS),
    ]
    assert collect_sorted_rows(filled.read(REGIONS)) == [(1, "plains"), (2, "islands")]
    assert collect_sorted_rows(filled.read(FACTS)) == [
        (1, 1, 1, 4000.0, "low", 19.4, "1.0.0", RUN_TIME, 10),
        (2, 2, 1, 20_000.0, "high", 13.2, "1.0.0", RUN_TIME, 20),
        (3, 2, 2, 4000.0, "low", 13.2, "1.0.0", RUN_TIME, 30),
    ]


def test_integrity_checks_pass_on_loaded_warehouse(spark, filled):
    warehouse_dir = str(filled.path)
    assert collect_sorted_rows(reconcile_warehouse(spark, warehouse_dir)) == [
        (2, 2, 3, 0, 0, 2, 2, 4000.0)
    ]
    assert check_unique_keys(spark, warehouse_dir).isEmpty()
    assert check_foreign_keys(spark, warehouse_dir).isEmpty()
    assert collect_values(check_not_null(spark, warehouse_dir), "passed") == [True] * 20
    assert (
        collect_values(check_text_lengths(spark, warehouse_dir), "table_name")
        == [CUSTOMERS] * 4 + [REGIONS] + [FACTS] * 2
    )


def test_refresh_rejects_dimension_referenced_by_facts(spark, filled):
    with pytest.raises(ConstraintError, match="facts refer to dim_regions"):
        refresh_dimension(
            star.REGION_DIMENSION, make_df(spark, ROWS[:1], "raw_rows"), filled
        )
    assert filled.read(REGIONS).count() == 2


def test_refresh_limits_shuffle_bytes_when_customers_exceed_broadcast_threshold(
    spark, warehouse
):
    with setting(spark, LOW_BROADCAST_THRESHOLD_CONF), work_done(spark) as metrics:
        refresh_star(generate_raw_rows(spark, 60_000), warehouse, RUN_TIME)
    assert warehouse.read(FACTS).count() == 60_000
    assert metrics["shuffled"] < 90 * 60_000


@pytest.mark.parametrize("repeated_src_ids", [False, True])
def test_broadcast_and_shuffle_joins_produce_same_tables(
    spark, tmp_path, repeated_src_ids
):
    raw_df = generate_raw_rows(spark, 9000)
    raw_df = (
        raw_df.union(raw_df.filter("src_id % 11 = 0")) if repeated_src_ids else raw_df
    )

    def load_and_collect(name):
        warehouse = TableStore(spark, str(tmp_path / name))
        refresh_star(raw_df.filter(in_batch(NEXT_DAY)), warehouse, RUN_TIME)
        append_new_batches(raw_df, warehouse, RUN_TIME)
        return {
            table: collect_sorted_rows(warehouse.read(table))
            for table in star.STAR_SCHEMAS
        }

    with setting(spark, LOW_BROADCAST_THRESHOLD_CONF):
        shuffle_result = load_and_collect("shuffled")
    assert shuffle_result == load_and_collect("broadcast")
    assert len(shuffle_result[FACTS]) == raw_df.count()


CORRUPTIONS = {
    "repeated key": lambda facts: facts.withColumn("claim_id", F.lit(1)),
    "null key": lambda facts: facts.withColumn("region_id", F.lit(None)),
    "unresolved key": lambda facts: facts.withColumn(
        "customer_id", F.col("customer_id") + 1
    ),
    "lost row": lambda facts: facts.filter("claim_id > 1"),
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_constraint_violation_leaves_warehouse_unchanged(
    spark, filled, monkeypatch, damage
):
    before = filled.snapshot()
    claim_facts = star.claim_facts
    monkeypatch.setattr(
        star, "claim_facts", lambda *args: CORRUPTIONS[damage](claim_facts(*args))
    )
    with pytest.raises(ConstraintError):
        load(
            enrich(make_df(spark, [make_raw_row(1), make_raw_row(2)], "raw_rows")),
            filled,
            RUN_TIME,
        )
    assert filled.snapshot().number == before.number
    assert star.count_star(filled.snapshot()) == StarCounts(
        {CUSTOMERS: 2, REGIONS: 2, FACTS: 3}, 0, 0
    )


@pytest.mark.parametrize("damage", CORRUPTIONS)
def test_append_rejects_invalid_facts(spark, warehouse, monkeypatch, damage):
    claim_facts = star.claim_facts
    monkeypatch.setattr(
        star, "claim_facts", lambda *args: CORRUPTIONS[damage](claim_facts(*args))
    )
    with pytest.raises(ConstraintError):
        append_new_batches(
            make_df(spark, [make_raw_row(1), make_raw_row(2)], "raw_rows"),
            warehouse,
            RUN_TIME,
        )
    assert warehouse.last_release() == 0


@pytest.mark.parametrize("loader", [star.replace_star, extend_star])
def test_load_rejects_null_values(spark, warehouse, loader):
    unscored_df = enrich(make_df(spark, ROWS, "raw_rows")).withColumn(
        "risk_score", F.lit(None)
    )
    with pytest.raises(
        ConstraintError, match="3 rows lack"
    ), warehouse.release() as release:
        loader(release, unscored_df, RUN_TIME)


@pytest.mark.parametrize("first_job", [load_warehouse, stream_warehouse_load])
def test_append_after_another_loader_yields_one_fact_per_row(
    spark, odd_dir, warehouse, first_job
):
    first_job(spark, odd_dir, str(warehouse.path))
    facts = append_fact_claims(spark, odd_dir, str(warehouse.path), rehearse_retry=True)
    assert collect_values(facts, "src_id") == sorted(
        run_query("FROM valid_rows", odd_dir).src_id
    )


def test_catalog_tables_track_latest_release_and_reject_other_stores(
    spark, warehouse, tmp_path
):
    def read_catalog_src_ids():
        return collect_values(spark.table("reporting.fact_claims"), "src_id")

    for _ in range(2):
        star.register_star(warehouse, "reporting")
    table_names = {
        table.name
        for table in spark.catalog.listTables("reporting")
        if not table.isTemporary
    }
    assert table_names == set(star.STAR_SCHEMAS)
    assert read_catalog_src_ids() == []
    refresh_star(make_df(spark, ROWS, "raw_rows"), warehouse, RUN_TIME)
    assert read_catalog_src_ids() == [10, 20, 30]
    append_new_batches(
        make_df(spark, [make_raw_row(40, batch_ts=NEXT_DAY)], "raw_rows"),
        warehouse,
        RUN_TIME,
    )
    assert read_catalog_src_ids() == [10, 20, 30, 40]
    refresh_star(make_df(spark, [make_raw_row(50)], "raw_rows"), warehouse, RUN_TIME)
    with pytest.raises(CoverstarError, match="does not belong"):
        star.register_star(TableStore(spark, str(tmp_path / "other")), "reporting")
    assert read_catalog_src_ids() == [50]


def test_constraint_enforcement_recovers_from_failed_load_and_is_idempotent(
    spark, tmp_path, warehouse, monkeypatch
):
    facts = [(claim_id, 1, 1, 5.0, "0.9", BATCH_TS) for claim_id in (1, 1, None)]
    customer = (1, 30, "male", 20.0, "no", 0, BATCH_TS)
    data_dir = write_tables(
        tmp_path / "in", wh_customers=[customer], wh_regions=[(1, "a")], wh_claims=facts
    )

    def enforce():
        return collect_sorted_rows(
            enforce_warehouse_constraints(
                spark, data_dir, str(warehouse.path), fact_loads=1
            )
        )

    append = Release.append
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Release,
            "append",
            lambda *args: 1 / 0 if args[1] == REJECT_TABLES[FACTS] else append(*args),
        )
        enforce()
    assert (warehouse.read(CUSTOMERS).count(), warehouse.read(FACTS).count()) == (1, 0)
    assert enforce() == enforce()
    assert collect_sorted_rows(warehouse.read(REJECT_TABLES[FACTS])) == [
        (*facts[2], "null_value"),
        (*facts[1], "repeated_key"),
    ]
    assert check_unique_keys(spark, str(warehouse.path)).isEmpty()
    assert all(collect_values(check_not_null(spark, str(warehouse.path)), "passed"))
    append_new_batches(
        make_df(spark, [make_raw_row(7)], "raw_rows"), warehouse, RUN_TIME
    )
    assert collect_sorted_rows(warehouse.read(FACTS).select("claim_id", "src_id")) == [
        (1, None),
        (2, 7),
    ]


def test_legacy_rows_get_backfilled_bands_and_pass_null_checks_despite_missing_columns(
    spark, tmp_path, warehouse
):
    legacy_tables = {
        "wh_customers": [(1, 60, "male", 30.0, "no", 0, BATCH_TS)],
        "wh_regions": [(1, "a")],
    }
    data_dir = write_tables(
        tmp_path / "in",
        raw_rows=ROWS,
        wh_claims=[(1, 1, 1, 5.0, "0.9", BATCH_TS)],
        **legacy_tables,
    )
    upsert_dim_customers(spark, data_dir, str(warehouse.path))
    assert collect_sorted_rows(warehouse.read(CUSTOMERS))[0][:6] == (
        1,
        60,
        "senior",
        "male",
        30.0,
        "obese",
    )
    assert all(collect_values(check_not_null(spark, str(warehouse.path)), "passed"))


def test_append_loads_each_batch_once_and_continues_id_sequences(spark, warehouse):
    next_batch = [
        make_raw_row(40, batch_ts=NEXT_DAY),
        make_raw_row(50, batch_ts=NEXT_DAY, sex=None, region="mountain"),
    ]
    assert append_new_batches(
        make_df(spark, ROWS, "raw_rows"), warehouse, RUN_TIME
    ) == [BATCH_TS]
    assert append_new_batches(
        make_df(spark, ROWS + next_batch, "raw_rows"), warehouse, RUN_TIME
    ) == [NEXT_DAY]
    assert (
        append_new_batches(
            make_df(spark, ROWS + next_batch, "raw_rows"), warehouse, RUN_TIME
        )
        == []
    )
    ids = warehouse.read(FACTS).select("claim_id", "src_id", "customer_id", "region_id")
    assert collect_sorted_rows(ids) == [
        (1, 10, 1, 1),
        (2, 20, 2, 1),
        (3, 30, 2, 2),
        (4, 40, 2, 1),
        (5, 50, 3, 3),
    ]


def test_small_append_after_refresh_skips_loaded_batches(spark, warehouse):
    first_batch = [make_raw_row(n, bmi=20 + n / 1000) for n in range(1, 3001)]
    next_batch = [
        make_raw_row(4000, batch_ts=NEXT_DAY, bmi=19.0),
        make_raw_row(4001, batch_ts=NEXT_DAY, bmi=21.0),
    ]
    refresh_star(make_df(spark, first_batch, "raw_rows"), warehouse, RUN_TIME)
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        assert append_new_batches(
            make_df(spark, first_batch[:2] + next_batch, "raw_rows"),
            warehouse,
            RUN_TIME,
        ) == [NEXT_DAY]
    appended_df = (
        warehouse.read(FACTS)
        .filter("claim_id > 3000")
        .select("claim_id", "src_id", "customer_id")
    )
    assert collect_sorted_rows(appended_df) == [(3001, 4000, 3001), (3002, 4001, 1000)]


def test_append_preserves_legacy_tables_and_orphaned_facts(spark, tmp_path, warehouse):
    orphan = {"claim_id": 7, "customer_id": 90, "region_id": 80}
    data_dir = write_tables(
        tmp_path / "in",
        raw_rows=[make_raw_row(1)],
        wh_claims=[orphan],
        wh_regions=[(None, "plains")],
    )
    before = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    assert collect_sorted_rows(
        append_fact_claims(spark, data_dir, str(warehouse.path))
    ) == [(8, 1, 91, 81, 4000.0)]
    assert collect_values(warehouse.read(FACTS), "claim_id") == [7, 8]
    assert collect_sorted_rows(warehouse.read(REGIONS)) == [
        (None, "plains"),
        (81, "plains"),
    ]
    assert {path: path.read_bytes() for path in Path(data_dir).iterdir()} == before


def test_customer_upsert_is_idempotent(spark, odd_dir, warehouse):
    upsert_dim_customers(spark, odd_dir, str(warehouse.path))
    initial_df = warehouse.read(CUSTOMERS)
    rerun_df = upsert_dim_customers(spark, odd_dir, str(warehouse.path))
    assert_same_rows(warehouse.read(CUSTOMERS), initial_df)
    assert set(collect_values(rerun_df, "change_kind")) == {"kept", "updated"}


def test_guarded_load_aborts_batch_until_region_is_known(spark, warehouse):
    next_batch = [
        make_raw_row(2, batch_ts=NEXT_DAY),
        make_raw_row(3, batch_ts=NEXT_DAY, region="New "),
    ]
    raw_df = make_df(spark, [make_raw_row(1), *next_batch], "raw_rows")
    regions = [(5, "plains"), (4, "plains"), (None, "new")]

    load_guarded(raw_df, make_df(spark, regions, "wh_regions"), warehouse)
    assert collect_sorted_rows(warehouse.read(BATCH_OUTCOMES)) == [
        (BATCH_TS, 1, 0, "published"),
        (NEXT_DAY, 2, 1, "aborted"),
    ]
    assert collect_sorted_rows(
        warehouse.read(GUARDED_FACTS).select("src_id", "region_id")
    ) == [(1, 4)]

    load_guarded(
        raw_df, make_df(spark, [*regions, (6, "new")], "wh_regions"), warehouse
    )
    assert (
        collect_values(warehouse.read(BATCH_OUTCOMES), "outcome") == ["published"] * 2
    )
    assert collect_sorted_rows(
        warehouse.read(GUARDED_FACTS).select("src_id", "region_id")
    ) == [(1, 4), (2, 4), (3, 6)]


def test_customer_merge_removes_all_duplicates_without_losing_or_orphaning_facts(
    spark, data_dir, warehouse
):
    warehouse_dir = str(warehouse.path)
    duplicates_df = merge_duplicate_customers(spark, data_dir, warehouse_dir)
    before = reconcile_warehouse(spark, data_dir).first()
    after = reconcile_warehouse(spark, warehouse_dir).first()
    assert (after.fact_rows, after.customer_orphans) == (
        before.fact_rows,
        before.customer_orphans,
    )
    assert (
        after.customer_rows
        <= before.customer_rows - duplicates_df.count()
        < before.customer_rows
    )
    assert merge_duplicate_customers(spark, warehouse_dir).isEmpty()
    for job in (avg_charges_by_region, check_foreign_keys):
        assert_same_rows(job(spark, warehouse_dir), job(spark, data_dir))
    for job in (check_not_null, check_text_lengths, check_unique_keys, export_segment):
        assert not job(spark, warehouse_dir).isEmpty()


@cache
def edit_distance(first: str, second: str) -> int:
    if not first or not second:
        return len(first + second)
    substitution_cost = edit_distance(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost,
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
    )


def test_region_suggestions_match_brute_force_search(spark, tmp_path):
    # Generate names from a small alphabet to get many near matches, and add some deliberate misspellings.
    rng = random.Random(0)
    names = sorted(
        {"".join(rng.choices("abí-\t", k=rng.randrange(7))) for _ in range(300)}
    )
    regions = list(enumerate([*rng.sample(names, 12), "río verde", "southeast"]))
    names += ["ri\u0301o\xa0verde", "south east", "high desert", "x" * 2000]
    rows = [make_raw_row(n, region=name) for n, name in enumerate(names)] + [
        make_raw_row(-1, region="invalid", age=0)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_rows=rows,
        wh_regions=[*regions, (None, "high desert"), (99, None)],
    )

    def get_expected_suggestion(name):
        normalized = {
            text: "".join(filter(str.isalnum, text))
            for text in (name, *dict(regions).values())
        }
        candidates = [
            (n, region)
            for n, region in regions
            if normalized[region] and 0 < len(normalized[name]) < 20
        ]
        matches = [
            (edit_distance(normalized[name], normalized[region]), n, region)
            for n, region in candidates
        ]
        distance, region_id, region = min(
            (match for match in matches if match[0] <= 1), default=(None, None, None)
        )
        return name, 1, 1, region_id, region, distance

    expected = [
        get_expected_suggestion(name)
        for name in names
        if name not in dict(regions).values()
    ]
    assert {
        ("south east", 1, 1, 13, "southeast", 0),
        ("high desert", 1, 1, None, None, None),
    } < set(expected)
    assert_same_rows(suggest_region_fixes(spark, data_dir), expected)
