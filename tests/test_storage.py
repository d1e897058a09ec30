from concurrent.futures import ThreadPoolExecutor
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from airstrata.plans.maintenance import compact
from airstrata.schemas import (
    BIGINT,
    DATE,
    TIMESTAMP,
    SchemaMismatch,
    columns,
    from_values,
)
from airstrata.storage import files
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.marts import Mart
from airstrata.storage.scratch import materialize, scratch_folder
from airstrata.storage.tables import Table, TableSpec
from tests.rows import day, hour, values
from tests.stops import Stopped, stop_before_commit

SCHEMA = columns(id=BIGINT, day=DATE)
DAILY_SPEC = TableSpec("numbers", SCHEMA, daily_by="day")
MONTHLY_SPEC = TableSpec("numbers", SCHEMA, monthly_by="day")
UNPARTITIONED_SPEC = TableSpec("numbers", SCHEMA)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from an ``{id: day offset}`` mapping."""
    return lambda day_offsets: from_values(
        spark, SCHEMA, [(key, day(n)) for key, n in day_offsets.items()]
    )


def test_new_table_is_empty_with_declared_schema(lake):
    df = Table(lake, DAILY_SPEC).read()
    assert df.dtypes == [("id", "bigint"), ("day", "date")]
    assert df.isEmpty()


def test_overwrite_replaces_or_clears_only_target_partitions(lake, rows):
    table = Table(lake, DAILY_SPEC)
    table.overwrite(rows({1: 0, 2: 1, 3: 2}))
    original_files = table.read([day(0)]).inputFiles()
    table.overwrite(rows({4: 1}), [day(1), day(2)])
    assert values(table.read(), "id") == [1, 4]
    assert table.read([day(0)]).inputFiles() == original_files
    assert table.version().partitions() == [day(0), day(1)]
    assert table.version().changed_since(1) == [day(1), day(2)]
    assert values(table.read(version=table.version(1)), "id") == [1, 2, 3]


def test_any_date_resolves_to_its_monthly_partition(lake, rows):
    table = Table(lake, MONTHLY_SPEC)
    table.overwrite(rows({1: 0, 2: 30, 3: 31}))
    assert table.version().partitions() == [date(2025, 3, 1), date(2025, 4, 1)]
    assert values(table.read([day(9)]), "id") == [1, 2]


def test_overwrite_rejects_out_of_partition_rows_and_schema_mismatch(lake, rows):
    table = Table(lake, DAILY_SPEC)
    with pytest.raises(ValueError, match="outside the partitions"):
        table.overwrite(rows({1: 0}), [day(1)])
    with pytest.raises(SchemaMismatch):
        table.overwrite(rows({1: 0}).withColumn("id", lit("one")))
    assert table.version().number == 0


def test_interrupted_write_preserves_rows_and_commit_metadata(lake, rows):
    table = Table(lake, DAILY_SPEC)
    table.overwrite(rows({1: 0}), step=1)
    with stop_before_commit("numbers"):
        table.overwrite(rows({2: 0, 3: 1}), step=2)
    reopened = Table(lake, DAILY_SPEC)
    assert values(reopened.read(), "id") == [1]
    assert reopened.version().notes == {"step": 1}
    assert len(reopened.unused_folders()) == 2


def test_insert_new_is_idempotent_including_null_keys(lake, rows):
    table = Table(lake, DAILY_SPEC)
    table.insert_new(rows({1: 0, None: 0}), ["id"])
    for _ in range(2):
        table.insert_new(rows({1: 0, None: 0, 2: 1}), ["id"])
    assert values(table.read(), "id") == [1, 2, None]
    assert table.version().number == 2


def test_read_span_prunes_partitions_and_skips_out_of_range_files(spark, lake):
    schema = columns(id=BIGINT, at=TIMESTAMP)
    table = Table(lake, TableSpec("times", schema, monthly_by="at"))
    for hour_offset in (-1, 4, 5, 800, 801, 2000):
        table.append(from_values(spark, schema, [(hour_offset, hour(hour_offset))]))
    span = table.time_span(from_values(spark, schema, [(0, hour(5)), (0, hour(800))]))
    result_df = table.read_span(span)
    assert sorted(row.id for row in result_df.collect()) == [5, 800]
    assert len(result_df.inputFiles()) == 4
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2


@pytest.mark.parametrize(("rival_day", "attempts"), [(0, 2), (1, 1)])
def test_rewrite_retries_only_on_concurrent_write_to_same_partition(
    lake, rows, rival_day, attempts
):
    calls = []

    def add_row_with_concurrent_write(existing_df):
        if not calls:
            Table(lake, DAILY_SPEC).append(rows({2: rival_day}))
        calls.append(existing_df)
        return existing_df.union(rows({1: 0}))

    table = Table(lake, DAILY_SPEC)
    table.rewrite([day(0)], add_row_with_concurrent_write)
    assert values(table.read(), "id") == [1, 2]
    assert len(calls) == attempts


def test_rewrite_succeeds_after_repeated_commit_conflicts(lake, rows, monkeypatch):
    def add_row_with_conflicts(existing_df):
        if table.version().number < 12:
            Table(lake, DAILY_SPEC).append(rows({2: 0}))
        return existing_df.union(rows({1: 0}))

    retry_delays = []
    monkeypatch.setattr(
        "airstrata.storage.tables.time", SimpleNamespace(sleep=retry_delays.append)
    )
    table = Table(lake, DAILY_SPEC)
    table.rewrite([day(0)], add_row_with_conflicts)
    assert values(table.read(), "id") == [1] + [2] * 12
    assert len(retry_delays) == 12


def test_exactly_one_concurrent_writer_claims_each_folder(spark, tmp_path):
    def claim(writer_id):
        return files.claim_folder(
            spark, f"{tmp_path}/{writer_id // 8}", "note", f"writer {writer_id}"
        )

    with ThreadPoolExecutor(8) as pool:
        owner_ids = [
            writer_id
            for writer_id, claimed in enumerate(pool.map(claim, range(80)))
            if claimed
        ]
    assert [writer_id // 8 for writer_id in owner_ids] == list(range(10))
    assert all(
        (tmp_path / f"{w // 8}/note").read_text() == f"writer {w}" for w in owner_ids
    )


def test_cleanup_removes_only_unused_folders_written_by_current_process(
    lake, rows, monkeypatch
):
    previous_writer = Table(lake, DAILY_SPEC)
    current_writer = Table(lake, DAILY_SPEC)
    previous_writer.overwrite(rows({1: 0}))
    previous_folders = previous_writer.version().folders
    # Simulate a new process, which has no record of earlier writes.
    monkeypatch.setattr("airstrata.storage.tables._own_writes", {})
    current_writer.overwrite(rows({2: 0, 3: 1}))
    current_writer.overwrite(rows({4: 0}), [day(0)])
    freed_files, freed_bytes = Table(lake, DAILY_SPEC).remove_own_unused()
    assert freed_files == 1 and freed_bytes > 0
    assert current_writer.unused_folders() == previous_folders
    assert values(current_writer.read(), "id") == [3, 4]


@pytest.mark.parametrize("spec", [DAILY_SPEC, UNPARTITIONED_SPEC])
def test_compaction_preserves_rows_and_commit_metadata(lake, rows, spec):
    table = Table(lake, spec)
    for key in range(3):
        table.append(rows({key: 0}), last=key)
    assert not compact(table, max_writes=3)
    assert len(compact(table, max_writes=2)) == len(table.version().folders) == 1
    assert values(table.read(), "id") == [0, 1, 2]
    assert table.version().notes == {"last": 2}


@pytest.mark.parametrize("spec", [MONTHLY_SPEC, UNPARTITIONED_SPEC])
def test_view_updates_atomically_with_snapshot_isolation(spark, lake, rows, spec):
    mart = Mart(lake, spec)
    assert spark.table(mart.view).isEmpty()
    mart.overwrite(rows({1: 0, 2: 40}))
    snapshot_df = spark.table(mart.view)
    with stop_before_commit("numbers"):
        mart.overwrite(rows({3: 0}))
    assert values(spark.table(mart.view), "id") == [1, 2]
    mart.overwrite(rows({4: 0}))
    assert spark.table(mart.view).dtypes == [("id", "bigint"), ("day", "date")]
    assert (values(spark.table(mart.view), "id"), values(snapshot_df, "id")) == (
        [4],
        [1, 2],
    )


def test_mart_rejects_undeclared_column(lake, rows):
    with pytest.raises(SchemaMismatch, match="extra"):
        Mart(lake, UNPARTITIONED_SPEC).overwrite(
            rows({1: 0}).withColumn("extra", lit(1))
        )


def test_failed_validation_does_not_publish_staged_rows(lake, rows):
    def fail_validation(existing_df, staged_df):
        assert (values(existing_df, "id"), values(staged_df, "id")) == ([], [1])
        raise Stopped

    mart = Mart(lake, UNPARTITIONED_SPEC)
    with pytest.raises(Stopped):
        mart.rewrite(None, lambda existing_df: rows({1: 0}), fail_validation)
    assert mart.visible().isEmpty()


def test_published_rows_are_readable_from_new_namespace(spark, lake, rows):
    Mart(lake, UNPARTITIONED_SPEC).overwrite(rows({1: 0}))
    reopened_lake = Lakehouse(spark, f"{lake.namespace}_again", lake.location)
    assert values(Mart(reopened_lake, UNPARTITIONED_SPEC).visible(), "id") == [1]


def test_namespace_requires_valid_identifier_and_single_location(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="identifier"):
        Lakehouse(spark, "a; b", str(tmp_path))
    with pytest.raises(ValueError, match="already lies"):
        Lakehouse(spark, lake.namespace, str(tmp_path))


def test_lakehouse_supports_paths_with_spaces(spark, rows, tmp_path):
    mart = Mart(Lakehouse(spark, "spaced", str(tmp_path / "air quality")), MONTHLY_SPEC)
    mart.overwrite(rows({1: 0}))
    assert values(mart.visible(), "id") == [1]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (path,) = materialize(rows({1: 0}).coalesce(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_cleanup_preserves_in_progress_write(lake, rows):
    table = Table(lake, DAILY_SPEC)
    table.rewrite(
        [day(0)], lambda _: rows({1: 0}), lambda *_: table.remove_own_unused()
    )
    assert values(table.read(), "id") == [1]


def test_table_and_view_return_latest_appended_row_per_key(spark, lake):
    schema = columns(SCHEMA, edition=BIGINT)
    mart = Mart(
        lake, TableSpec("numbers", schema, "day", key=["id"], newest_by=["edition"])
    )
    mart.append(
        from_values(spark, schema, [(1, day(0), 1), (2, day(0), 1), (3, day(1), 1)])
    )
    mart.append(from_values(spark, schema, [(1, day(0), 2)]))
    for _ in range(2):
        for df in (mart.read(), mart.visible()):
            assert values(df, "id", "edition") == [(1, 2), (2, 1), (3, 1)]
        compact(mart, max_writes=1)
        mart.remove_own_unused()
    assert mart.scan(mart.all_folders()).count() == 3
    assert spark.sql(f"SHOW PARTITIONS {mart.view}_folders").count() == 2


def test_compaction_merges_small_folders_and_skips_large_one(spark, lake, rows):
    table = Table(lake, DAILY_SPEC)
    table.append(spark.range(10, 20_000).withColumn("day", lit(day(0))))
    (large_folder,) = table.version().folders
    for key in range(2):
        table.append(rows({key: 0}))
    assert compact(table, max_writes=2) == [day(0)]
    assert len(table.version().folders) == 2 and large_folder in table.version().folders
