from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from hazledger import Reports, Sources
from hazledger.quality.sources import profile_columns
from hazledger.settings import PINNED_SETTINGS
from hazledger.sources.schemas import SOURCE_COLUMNS, SchemaError
from hazledger.sources.scratch import (
    IterationCheckpointer,
    materialize,
    shared_root,
    staged,
)
from tests.builders import make_arrow_table, make_source_tables, write_extracts
from tests.comparison import assert_rows_equal


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    data_dir = write_extracts(tmp_path, {})
    pq.write_table(
        make_arrow_table({"sprid": "string", "item_id": "bigint"}, []),
        tmp_path / "stock_product.parquet",
    )
    pq.write_table(
        make_arrow_table({"wh_id": "string"}, []), tmp_path / "bin_location.parquet"
    )
    with pytest.raises(SchemaError) as exc_info:
        profile_columns(Sources.from_folder(spark, data_dir))
    for message in (
        "stock_product.sprid is string",
        "stock_product.sprprsku is missing",
        "bin_location.location_id",
    ):
        assert message in str(exc_info.value)


def test_schema_error_names_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="source table product"):
        Sources.from_folder(spark, str(tmp_path))["product"]


def test_accepts_extra_columns_and_ignores_column_order_and_case(spark, tmp_path):
    columns = {
        "note": "string",
        "Item_ID": "bigint",
        "SprPrSKU": "string",
        "SprID": "bigint",
    }
    pq.write_table(
        make_arrow_table(columns, [dict(zip(columns, ("x", 101, "P1", 1)))]),
        tmp_path / "stock_product.parquet",
    )
    products_df = Sources.from_folder(spark, str(tmp_path))["stock_product"]
    assert products_df.columns == ["sprid", "sprprsku", "item_id"]
    assert_rows_equal(products_df, [(1, "P1", 101)])


def test_reads_sources_from_non_parquet_catalog_tables(spark, tmp_path):
    file_sources = Sources.from_folder(
        spark, write_extracts(tmp_path, make_source_tables())
    )
    spark.sql("CREATE DATABASE extracts")
    for name in SOURCE_COLUMNS:
        file_sources[name].write.format("orc").saveAsTable(f"extracts.{name}")
    assert_rows_equal(
        Reports(Sources.from_catalog(spark, "extracts"), PINNED_SETTINGS).shipping,
        Reports(file_sources, PINNED_SETTINGS).shipping,
    )
    with pytest.raises(SchemaError, match="source table product"):
        Sources.from_catalog(spark)["product"]


def test_reopened_catalog_source_reads_files_added_by_another_writer(spark, tmp_path):
    def add_file(name):
        arrow_table = make_arrow_table(
            SOURCE_COLUMNS["wms_order"], make_source_tables()["wms_order"]
        )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")

    add_file("first")
    spark.sql("CREATE DATABASE growing")
    spark.catalog.createTable("growing.wms_order", str(tmp_path), "parquet")
    sources = Sources.from_catalog(spark, "growing").replacing(tran_log=spark.range(0))
    assert sources["wms_order"].count() == 1
    add_file("second")
    assert (sources["wms_order"].count(), sources.reopened()["wms_order"].count()) == (
        1,
        2,
    )


def test_staged_data_is_written_under_shared_root_and_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), staged(
        spark, spark.range(3), "trial"
    ) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists() and staged_file.is_relative_to(
            shared_root(spark).removeprefix("file:")
        )
        raise ZeroDivisionError
    assert not staged_file.exists()


def test_previous_checkpoint_is_deleted_after_next_iteration_is_written(spark):
    checkpointer = IterationCheckpointer("trial")
    first_df = checkpointer.write(spark.range(3))
    checkpoint_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert_rows_equal(
        checkpointer.write(first_df.selectExpr("id + 1 AS id")), [(1,), (2,), (3,)]
    )
    assert not checkpoint_file.exists()


def test_compute_deletes_step_scratch_data_and_keeps_preexisting_data(spark):
    existing_df = materialize(spark.range(3), "earlier")
    intermediate_dfs = []

    def run_step():
        intermediate_dfs.append(materialize(existing_df, "within"))
        return intermediate_dfs[0]

    assert_rows_equal(IterationCheckpointer("trial").compute(run_step), existing_df)
    assert not Path(
        intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
    ).exists()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
