from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazledger.operators.grouping import summarize
from hazledger.sources import files
from hazledger.sources import store as store_module
from hazledger.sources.schemas import SchemaError
from hazledger.sources.store import LostPartitionsError, Partitioning, Store, Table
from tests.builders import make_arrow_table, simulate_interrupted_swap, make_df
from tests.comparison import assert_rows_equal

COLUMNS = {"name": "string", "day": "date", "units": "bigint"}
UNPARTITIONED_TABLE = Table("plain", COLUMNS)
MONTHLY_TABLE = Table("monthly", COLUMNS, Partitioning.monthly("day"), key=("name",))
HASHED_TABLE = Table("hashed", COLUMNS, Partitioning.hashed("name"), key=("name",))
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
INITIAL_ROWS = [("a", JAN, 1), (None, FEB, 2), ("c", MAR, 3)]


@pytest.fixture
def rows(spark):
    return lambda values: make_df(spark, values, **COLUMNS)


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, MONTHLY_TABLE], ids=lambda table: table.name
)
class TestReplace:
    def test_overwrites_all_existing_rows(self, store, rows, table):
        for records in ([], INITIAL_ROWS, [("d", FEB, 4)], [], INITIAL_ROWS):
            store.replace(table, rows(records))
            assert_rows_equal(store.read(table), records)

    def test_failed_job_preserves_existing_rows_and_leaves_no_temp_files(
        self, store, rows, table
    ):
        store.replace(table, rows(INITIAL_ROWS))
        paths_before = sorted(Path(store.root).rglob("*"))
        failing_df = (
            rows(INITIAL_ROWS)
            .repartition(3)
            .selectExpr(
                "name", "day", "if(units = 3, raise_error('lost'), units) AS units"
            )
        )
        with pytest.raises(Exception, match="lost"):
            store.replace(table, failing_df)
        assert_rows_equal(store.read(table), INITIAL_ROWS)
        assert sorted(Path(store.root).rglob("*")) == paths_before

    def test_preserves_unrelated_files_under_store_root(self, store, rows, table):
        unrelated_file = Path(store.root, "notes.txt")
        unrelated_file.parent.mkdir()
        unrelated_file.write_text("keep")
        for records in (INITIAL_ROWS, []):
            store.replace(table, rows(records))
        assert unrelated_file.read_text() == "keep"

    def test_can_overwrite_table_it_reads_from(self, store, rows, table):
        store.replace(table, rows(INITIAL_ROWS))
        store.replace(table, store.read(table).where("units > 1"))
        assert_rows_equal(store.read(table), INITIAL_ROWS[1:])

    def test_rejects_mismatched_column_type(self, store, rows, table):
        with pytest.raises(SchemaError, match="units is double"):
            store.replace(
                table,
                rows(INITIAL_ROWS).selectExpr("name", "day", "units / 2 AS units"),
            )


def test_replace_partitions_overwrites_or_clears_only_selected_partitions(store, rows):
    store.replace(MONTHLY_TABLE, rows(INITIAL_ROWS))
    march_version = store.version(MONTHLY_TABLE, MAR)
    store.replace_partitions(
        MONTHLY_TABLE, rows([("x", JAN, 9), ("y", MAR, 9)]), [JAN, FEB]
    )
    assert_rows_equal(store.read(MONTHLY_TABLE), [("x", JAN, 9), ("c", MAR, 3)])
    assert store.version(MONTHLY_TABLE, MAR) == march_version
    assert store.partitions(MONTHLY_TABLE) == [JAN, MAR]


def test_partition_lost_in_interrupted_swap_blocks_merges_until_restored(store, rows):
    store.replace(MONTHLY_TABLE, rows(INITIAL_ROWS))
    simulate_interrupted_swap(store, MONTHLY_TABLE, FEB)
    store.replace_partitions(MONTHLY_TABLE, rows(INITIAL_ROWS), [JAN])
    for merge in (store.upsert, store.append_missing):
        with pytest.raises(LostPartitionsError, match="2024-02-01"):
            merge(MONTHLY_TABLE, rows([("d", FEB, 4)]))
    store.restore(MONTHLY_TABLE, lambda: rows(INITIAL_ROWS))
    store.upsert(MONTHLY_TABLE, rows([("d", FEB, 4)]))
    assert_rows_equal(store.read(MONTHLY_TABLE), [*INITIAL_ROWS, ("d", FEB, 4)])


def test_full_overwrite_clears_lost_partitions(store, rows):
    store.replace(MONTHLY_TABLE, rows(INITIAL_ROWS))
    simulate_interrupted_swap(store, MONTHLY_TABLE, FEB)
    store.replace(MONTHLY_TABLE, rows(INITIAL_ROWS[:1]))
    assert store.lost_partitions(MONTHLY_TABLE) == []


def test_append_adds_only_missing_rows(store, rows):
    for batch in (INITIAL_ROWS[:2], INITIAL_ROWS[1:], INITIAL_ROWS, []):
        store.append_missing(MONTHLY_TABLE, rows(batch))
    assert_rows_equal(store.read(MONTHLY_TABLE), INITIAL_ROWS)


def test_append_ignores_uncommitted_task_output_from_killed_writer(store, rows):
    uncommitted_dir = Path(
        store.path(MONTHLY_TABLE),
        "_temporary/0/task_202401010000_0001_m_000000/month=2024-01-01",
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(COLUMNS, [dict(zip(COLUMNS, INITIAL_ROWS[0]))]),
        uncommitted_dir / "part-0.parquet",
    )
    store.append_missing(MONTHLY_TABLE, rows(INITIAL_ROWS))
    assert_rows_equal(store.read(MONTHLY_TABLE), INITIAL_ROWS)


@pytest.mark.parametrize(
    "table", [MONTHLY_TABLE, HASHED_TABLE], ids=lambda table: table.name
)
def test_upsert_inserts_updates_moves_and_deletes(store, rows, table):
    store.upsert(table, rows(INITIAL_ROWS))
    changes_df = rows(
        [("a", None, None), (None, MAR, 20), ("d", JAN, 4), ("absent", None, None)]
    )
    for _ in range(2):
        store.upsert(table, changes_df, deleted="units IS NULL")
        assert_rows_equal(
            store.read(table), [(None, MAR, 20), ("c", MAR, 3), ("d", JAN, 4)]
        )


def test_upsert_rewrites_only_changed_partitions(store, rows):
    store.upsert(MONTHLY_TABLE, rows(INITIAL_ROWS))
    versions_before = {
        month: store.version(MONTHLY_TABLE, month) for month in (JAN, FEB, MAR)
    }
    store.upsert(MONTHLY_TABLE, rows([("c", MAR, 30)]))
    assert [
        month
        for month, version in versions_before.items()
        if store.version(MONTHLY_TABLE, month) != version
    ] == [MAR]


def test_append_upserts_merge_on_read_table_and_compaction_bounds_file_count(
    store, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "SPARE_FILES", 2)
    merge_on_read_table = replace(
        HASHED_TABLE,
        merge=lambda df: summarize(df, "name", day="max(day)", units="max(units)"),
    )
    store.append(merge_on_read_table, rows(INITIAL_ROWS))
    file_counts = []
    for units in range(8):
        store.append(merge_on_read_table, rows([(None, JAN, units), ("c", None, None)]))
        file_counts.append(
            max(
                len(list(bucket_dir.glob("part-*")))
                for bucket_dir in Path(store.path(merge_on_read_table)).glob("bucket=*")
            )
        )
    assert file_counts == [2, 3, 4, 1, 2, 3, 4, 1]
    assert_rows_equal(
        store.read(merge_on_read_table), [("a", JAN, 1), (None, FEB, 7), ("c", MAR, 3)]
    )


def test_large_unfragmented_partitions_are_not_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "SPARE_FILES", 2)
    store = Store(spark.newSession(), str(tmp_path))
    store.spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    store.replace(MONTHLY_TABLE, make_df(store.spark, INITIAL_ROWS * 4, **COLUMNS))
    files_before = set(tmp_path.rglob("part-*"))
    store.append(MONTHLY_TABLE, make_df(store.spark, INITIAL_ROWS[:1], **COLUMNS))
    assert len(files_before) == 12 and files_before < set(tmp_path.rglob("part-*"))


def test_ordered_table_writes_sorted_files_and_compares_full_rows_only_on_sort_key_match(
    spark, store
):
    columns = {"time": "timestamp_ntz", "id": "bigint", "units": "bigint"}
    ordered_table = Table(
        "ordered", columns, Partitioning.monthly("time"), order=("time", "id")
    )
    existing_rows = [
        (datetime(2024, 1, 31) - timedelta(hours=7 * i), i or None, 1)
        for i in range(100)
    ]
    new_rows = [
        (*existing_rows[0][:2], 2),
        (datetime(2024, 1, 20, 23, 59, 59, 999_999), 5, None),
        (datetime(2024, 1, 1), 5, 1),
    ]
    store.replace(ordered_table, make_df(spark, existing_rows, **columns))
    for _ in range(2):
        store.append_missing(
            ordered_table, make_df(spark, existing_rows[::9] + new_rows, **columns)
        )
    assert_rows_equal(store.read(ordered_table), existing_rows + new_rows)
    for part_file in Path(store.path(ordered_table)).glob("*/part-*"):
        timestamps = pq.read_table(part_file, columns=["time"])["time"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_fingerprint_covers_every_batch_of_long_file_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "NAMES_AT_ONCE", 2)
    fingerprints = {files.fingerprint(spark, str(tmp_path))}
    for i in range(5):
        (tmp_path / f"part-{i}").touch()
        fingerprints.add(files.fingerprint(spark, str(tmp_path)))
    assert (
        len(fingerprints) == 6
        and None in fingerprints
        and files.fingerprint(spark, str(tmp_path)) in fingerprints
    )
