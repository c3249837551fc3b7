"""Tests for the physical plan properties that the jobs need in order to scale on a large cluster."""

import re
from pathlib import Path

import pytest

from hazledger import Reports
from hazledger.analytics import orders, stock
from hazledger.analytics.dashboard import TILES, Dashboard
from hazledger.named import get_named_queries, build_standalone_sql
from hazledger.operators.joins import MAX_SALTED_KEYS, join_skewed
from hazledger.plans.last_run import LastRun
from hazledger.plans.refresh import refresh, summary_of_published
from hazledger.reports.shipping import build_shipment_summary
from hazledger.reports.tables import SHIPMENT_SUMMARY
from hazledger.settings import PINNED_SETTINGS
from hazledger.sources.store import Store
from tests.builders import make_reports, make_source_tables, write_extracts
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates large data: auto-broadcast is off and AQE size thresholds are in kilobytes."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.maxMetadataStringLength": "2000",
    }.items():
        session.conf.set(name, value)
    return session


def planned(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(rows):
    rows.collect()
    return planned(rows).partition("== Initial Plan ==")[0]


def get_shuffle_columns(rows):
    """Return the set of column names for each shuffle in the plan."""

    def collect_exchange_columns(node):
        column_sets = [
            columns
            for i in range(node.children().size())
            for columns in collect_exchange_columns(node.children().apply(i))
        ]
        return (
            column_sets + [set(node.schema().fieldNames())]
            if node.nodeName() == "Exchange"
            else column_sets
        )

    return collect_exchange_columns(
        rows._jdf.queryExecution().executedPlan().executedPlan()
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(as_if_large, kind):
    facts_df = as_if_large.range(90_000, numPartitions=8).selectExpr(
        "id", f"{kind}(if(id % 3 = 0, 0, id)) AS key"
    )
    lookup_df = (
        as_if_large.range(90_000).selectExpr(f"{kind}(id DIV 2) AS key").distinct()
    )
    assert "skew=true" not in get_executed_plan(
        facts_df.join(lookup_df, "key").distinct()
    )
    assert "skew=true" in get_executed_plan(
        join_skewed(facts_df, lookup_df, "key").distinct()
    )


@pytest.mark.parametrize(
    ("join", "hash_limit"), [("SortMergeJoin", "0"), ("ShuffledHashJoin", "64m")]
)
def test_shipping_report_splits_skewed_item_bin_order_and_warehouse_keys(
    as_if_large, sample_dir, join, hash_limit
):
    as_if_large.conf.set(
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", hash_limit
    )
    reports = Reports.from_folder(as_if_large, sample_dir, PINNED_SETTINGS)
    log_df = reports.sources["tran_log"]
    pick_df = log_df.where(
        log_df.tran_log_id == reports.shipping.first().tran_log_id
    ).drop("tran_log_id")
    skewed_log_df = log_df.unionByName(
        pick_df.selectExpr("*", "explode(sequence(1L, 40000L)) AS tran_log_id")
    ).repartition(8)
    plan = get_executed_plan(
        Reports(
            reports.sources.replacing(tran_log=skewed_log_df), PINNED_SETTINGS
        ).shipping
    )
    assert plan.count(f"{join}(skew=true)") == 4


def test_picks_are_deduplicated_before_first_shuffle(spark, as_if_large, sample_dir):
    for session in (spark, as_if_large):
        plan = planned(
            Reports.from_folder(session, sample_dir, PINNED_SETTINGS).shipping
        )
        pre_shuffle_plan = plan[: plan.index("/tran_log.parquet")].rpartition(
            "Exchange hashpartitioning"
        )[2]
        assert "HashAggregate" in pre_shuffle_plan.splitlines()[1]


def test_picks_are_shuffled_three_times_when_neither_bins_nor_orders_are_broadcast(
    as_if_large, large_sample_dir
):
    def count_shuffles(node):
        """Return the number of exchanges between this node and each tran_log scan below it."""
        if node.children().isEmpty():
            return [0] * ("/tran_log.parquet" in node.toString())
        child_counts = [
            count
            for i in range(node.children().size())
            for count in count_shuffles(node.children().apply(i))
        ]
        return [count + (node.nodeName() == "Exchange") for count in child_counts]

    as_if_large.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    plan = (
        Reports.from_folder(as_if_large, large_sample_dir, PINNED_SETTINGS)
        .shipping._jdf.queryExecution()
        .executedPlan()
    )
    # The second branch of the plan only handles picks that are logged for multiple bins.
    assert count_shuffles(plan.executedPlan()) == [3, 4]


@pytest.mark.parametrize("name", ["idle_hazmat_stock", "picks_from_unrecorded_bins"])
@pytest.mark.parametrize("threshold", ["400", "10m"])
def test_log_queries_filter_non_hazmat_before_aggregation(
    as_if_large, sample_dir, name, threshold
):
    as_if_large.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = planned(get_named_queries()[name](as_if_large, sample_dir))
    pre_shuffle_plan = plan[: plan.index("/tran_log.parquet")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)


def test_dashboard_month_filter_prunes_shipment_summary_partitions(spark, store):
    refresh(make_reports(spark), store, [SHIPMENT_SUMMARY])
    plan = planned(
        Dashboard(store).ask(TILES["largest_orders"], {"month": ["2023-11-01"]})
    )
    assert re.search(r"PartitionFilters: \[[^]]*tran_date", plan)


def test_reports_force_broadcast_only_for_bounded_salted_key_list(
    as_if_large, sample_dir
):
    reports = Reports.from_folder(as_if_large, sample_dir, PINNED_SETTINGS)
    for df in (reports.stock, reports.shipping):
        assert "Broadcast" not in planned(df)
    for plan in map(
        planned,
        (
            reports.suppliers,
            build_shipment_summary(reports.shipping, reports.inventory),
        ),
    ):
        assert (
            plan.count("BroadcastExchange")
            == plan.count(f"TakeOrderedAndProject(limit={MAX_SALTED_KEYS}")
            > 0
        )


@pytest.mark.parametrize(
    ("report", "facts", "definition"),
    [
        ("shipping", "tran_log", "shipping_details"),
        ("stock", "inventory_quantity", "quantity_on_hand"),
    ],
)
def test_bloom_filter_drops_non_hazmat_before_first_shuffle_when_items_exceed_broadcast_threshold(
    as_if_large, sample_dir, report, facts, definition
):
    as_if_large.conf.set("spark.sql.autoBroadcastJoinThreshold", "400")
    report_df = getattr(
        Reports.from_folder(as_if_large, sample_dir, PINNED_SETTINGS), report
    )
    plan = planned(report_df)
    pre_shuffle_plan = plan[: plan.index(f"/{facts}.parquet")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("BroadcastHashJoin .*_word.* LeftSemi", pre_shuffle_plan)
    assert_matches_sql(report_df, build_standalone_sql(definition), sample_dir)


def test_scans_use_predicate_pushdown_and_column_pruning(as_if_large, sample_dir):
    reports = Reports.from_folder(as_if_large, sample_dir, PINNED_SETTINGS)

    def parse_scan(rows, table):
        return re.search(
            rf"/{table}\.parquet.*PushedFilters: (.*), ReadSchema: (.*)", planned(rows)
        ).groups()

    pushed_filters, read_schema = parse_scan(reports.shipping, "tran_log")
    assert (
        "EqualTo(tran_type,301)" in pushed_filters
        and "GreaterThanOrEqual(start_tran_date" in pushed_filters
    )
    assert "loaded_at" not in read_schema
    assert "In(type_id" in parse_scan(reports.shipping, "wms_order")[0]
    assert (
        parse_scan(reports.shipping, "hazmat_classification")[1]
        == "struct<sprid:bigint>"
    )
    assert (
        "GreaterThan(qtyinwarehouse,0)"
        in parse_scan(reports.stock, "inventory_quantity")[0]
    )
    assert "In(wh_id" in parse_scan(reports.locations, "stored_item")[0]


def test_incremental_scan_skips_previously_loaded_data(
    as_if_large, sample_dir, tmp_path
):
    def get_new_rows(previous, current):
        return LastRun.of(Reports(previous, PINNED_SETTINGS)).missed(
            LastRun.of(Reports(current, PINNED_SETTINGS)), current
        )

    sources = Reports.from_folder(as_if_large, sample_dir).sources
    log_df = sources["tran_log"]
    new_by_load_time_df = get_new_rows(
        sources.replacing(tran_log=log_df.where("loaded_at < '2024-01-31'")),
        sources.replacing(tran_log=log_df),
    )
    assert (
        "GreaterThanOrEqual(loaded_at"
        in planned(new_by_load_time_df)
        .partition("PushedFilters")[2]
        .partition("ReadSchema")[0]
    )

    snapshots = []
    for file_name in ("first", "second"):
        (tmp_path / file_name).write_bytes(Path(sources.path("tran_log")).read_bytes())
        snapshots.append(sources.relocating(tran_log=str(tmp_path)))
        snapshots[-1].check(["tran_log"])
    new_by_file_df = get_new_rows(*snapshots).where("start_tran_date < '2024-01-01'")
    assert (
        new_by_file_df.count() == log_df.where("start_tran_date < '2024-01-01'").count()
    )
    assert re.search(r"DataFilters: \[[^]]*file_path", planned(new_by_file_df))


def test_location_report_reuses_bin_exchange_for_count_and_join(spark, sample_dir):
    plan = get_executed_plan(
        Reports.from_folder(spark, sample_dir, PINNED_SETTINGS).inventory
    )
    assert re.search(r"ReusedExchange \[wh_id#\w+, sprid#\w+, location_id#\w+\]", plan)


def test_rankings_apply_window_group_limit_before_shuffle(as_if_large, sample_dir):
    reports = Reports.from_folder(as_if_large, sample_dir, PINNED_SETTINGS)
    for df in (
        stock.top_items(reports.stock),
        orders.sample_orders_for_audit(reports.shipping),
    ):
        assert re.search("WindowGroupLimit .* Partial", planned(df))


@pytest.mark.parametrize(
    "name",
    [
        "shared_bin_groups",
        "stock_value_by_supplier_family",
        "stock_value_pareto",
        "shipment_audit_sample",
    ],
)
def test_result_is_unchanged_after_losing_shuffle_output_and_cached_blocks(
    uncoalesced, messy_dir, name
):
    result_df = get_named_queries()[name](uncoalesced, messy_dir)
    expected = result_df.collect()
    java_context = uncoalesced.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows_equal(result_df, expected)


def test_summary_write_excludes_labels_and_attributes_from_pick_shuffles(
    as_if_large, store
):
    refresh(make_reports(store.spark), store, [SHIPMENT_SUMMARY])
    large_store = Store(as_if_large, store.root)
    output_df, _ = large_store._laid_out(
        SHIPMENT_SUMMARY, summary_of_published(large_store)
    )
    pick_shuffles = [
        columns
        for columns in get_shuffle_columns(output_df)
        if "tran_log_id" in columns
    ]
    assert len(pick_shuffles) == 2 and not set.union(*pick_shuffles) & {
        "month_name",
        "hazmat_sprid",
        "prname",
    }
    assert_rows_equal(output_df, store.read(SHIPMENT_SUMMARY).collect())


def test_non_hazmat_is_filtered_before_first_shuffle_when_only_bins_exceed_broadcast_threshold(
    as_if_large, tmp_path
):
    tables = make_source_tables(
        bin_location=[{"location_id": f"B{n}"} for n in range(20_000)]
    )
    as_if_large.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    plan = planned(
        Reports.from_folder(
            as_if_large, write_extracts(tmp_path, tables), PINNED_SETTINGS
        ).shipping
    )
    pre_shuffle_plan = plan[: plan.index("/tran_log.parquet")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("BroadcastHashJoin .* LeftSemi", pre_shuffle_plan)


@pytest.mark.parametrize("report", ["inventory", "suppliers"])
def test_declarations_are_shuffled_once_for_count_and_join(
    as_if_large, tmp_path, report
):
    tables = make_source_tables(
        hazmat_classification=[{"clid": 20}, {"clid": 21}],
        stored_item=[{"location_id": "A"}, {"location_id": "B"}],
        product=[{"clids": [20, 21]}],
    )
    report_df = getattr(
        Reports.from_folder(
            as_if_large, write_extracts(tmp_path, tables), PINNED_SETTINGS
        ),
        report,
    )
    as_if_large.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(sprid#\w+, prsku#", planned(report_df)
            )
        )
        == 1
    )
    assert len(report_df.collect()) == 4


def test_chained_string_key_joins_split_hot_key_without_shuffling_hash_column(
    as_if_large,
):
    facts_df = as_if_large.range(90_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )
    sizes_df, ranks_df = (
        as_if_large.range(90_000).selectExpr("string(id) AS key", f"id AS {n}")
        for n in ("size", "rank")
    )
    joined_df = join_skewed(
        join_skewed(facts_df, sizes_df, "key"), ranks_df, "key", "left"
    )
    assert sorted(map(len, get_shuffle_columns(joined_df))) == [2, 2, 2, 3]
    assert get_executed_plan(joined_df).count("skew=true") == 2
