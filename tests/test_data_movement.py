"""Verify how often jobs shuffle data by inspecting the physical plans of their writes."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count_distinct, input_file_name, udf

from airstrata.operators import day_ranges
from airstrata.operators.compare import checksums_match
from airstrata.plans.analyst_marts import publish_analyst_marts
from airstrata.plans.backfill import Backfill
from airstrata.plans.maintenance import compact
from airstrata.plans.quality_marts import publish_quality_marts
from airstrata.plans.reprocess import reprocess, create_station_tickets
from airstrata.plans.restatement import roll_out_rules, diff_silver
from airstrata.plans.transform import Transform
from airstrata.quality.gate import Run
from airstrata.silver.cleaning import get_valid_readings
from airstrata.silver.layer import SilverLayer
from airstrata.silver.store import SilverTable
from airstrata.sources.file_index import reading_file_index
from airstrata.sources.inputs import Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.streaming.readings import LiveHourly, TransformOnArrival
from tests.rows import day, hour, write_input_file, make_reading, readings, values
from tests.shuffles import get_shuffle_row_counts

RUN = Run("test", hour(99), max_age=None)
BATCH = [
    *[make_reading(1, hour(0), 1.0)] * 2,
    *[make_reading(2, hour(0.5), 2.0)] * 2,
    make_reading(3, hour(24), 3.0, parameter="no2", unit="ppb"),
    make_reading(4, hour(48), -1.0),
]


class WriteRecorder(list):
    """Records the output path and physical plan of each write."""

    def plans(self, folder):
        return "".join(plan for path, plan in self if f"/{folder}" in path)

    def shuffles(self, folder):
        """Count shuffles in writes to a folder, ignoring lookup shuffles (up to three columns)."""
        column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", self.plans(folder))
        return sum(int(column_count) > 3 for column_count in column_counts)


@pytest.fixture
def writes(monkeypatch):
    recorder = WriteRecorder()
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path, *args, **kwargs):
        with redirect_stdout(StringIO()) as plan:
            writer._df.explain("formatted")
        recorder.append((path, plan.getvalue()))
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(day_ranges, "MIN_RANGE_ROWS", 2)
    return recorder


def test_merge_shuffles_readings_once(spark, lake, rules, writes):
    silver = SilverTable(lake)
    for merge_count in (1, 2):
        silver.merge(get_valid_readings(readings(spark, *BATCH), rules))
        assert writes.shuffles("silver_readings") == merge_count
        assert values(silver.scan(silver.all_folders()), "reading_id") == [2, 3]


def test_repartition_splits_large_day_and_colocates_duplicates(spark, monkeypatch):
    monkeypatch.setattr(day_ranges, "MAX_RANGE_ROWS", 100)
    rows = [make_reading(i, hour(0) if i % 10 else None, 1.0) for i in range(500)]
    partitioned_df = day_ranges.repartition_by_day_range(
        readings(spark, *rows, *rows), "ts_utc", ["reading_id"]
    )
    assert max(values(partitioned_df.groupBy(day_ranges.RANGE).count(), "count")) < 200
    assert (partitioned_df.count(), partitioned_df.distinct().count()) == (1000, 500)


def test_skewed_hour_is_preaggregated_before_ranking(
    spark, lake, rules, writes, monkeypatch
):
    monkeypatch.setattr(day_ranges, "MAX_RANGE_ROWS", 3)
    layer = SilverLayer(lake, rules)
    layer.load(readings(spark, make_reading(0, hour(0), 9.0)))
    layer.load(readings(spark, *BATCH))
    assert "partial_max" in writes.plans("silver_readings")
    assert values(layer.silver.read(), "reading_id") == [2, 3]
    assert values(layer.quarantine.read(), "reading_id", "copies") == [
        (0, 1),
        (1, 2),
        (4, 1),
    ]


def test_quarantine_shuffles_rejected_readings_once(spark, lake, rules, writes):
    layer = SilverLayer(lake, rules)
    for load_count in (1, 2):
        layer.load(readings(spark, *BATCH))
        assert writes.shuffles("quarantined_readings") == load_count
        assert values(layer.quarantine.read(), "reading_id", "copies") == [
            (1, 2),
            (4, 1),
        ]


def test_valid_reading_redelivered_as_invalid_stays_only_in_silver(spark, lake, rules):
    layer = SilverLayer(lake, rules)
    for value in (1.0, -1.0):
        layer.load(readings(spark, make_reading(1, hour(0), value)))
    assert values(layer.silver.read(), "value") == [1.0]
    assert layer.quarantine.read().isEmpty()


def test_transform_shuffles_once_per_table(spark, lake, rules, writes):
    transform = Transform(lake, rules)
    transform.run(readings(spark, *BATCH), RUN)
    tables = (transform.silver, transform.quarantine)
    assert [writes.shuffles(table.spec.name) for table in tables] == [1, 1]
    assert transform.silver.unused_folders() == []
    assert values(transform.gold.visible(), "mean_value") == [2.0, 3 * 1.9125]


def test_reprocessing_shuffles_only_incoming_rows(spark, lake, rules, writes, tmp_path):
    layer = SilverLayer(lake, rules)
    layer.load(readings(spark, *BATCH, make_reading(5, hour(5), 5.0)))
    write_input_file(
        tmp_path,
        "raw_readings",
        "late",
        make_reading(6, hour(5), 6.0, load_ts=hour(70)),
    )
    tickets_df = create_station_tickets(layer.silver.read(), hour(5), hour(6))
    writes.clear()
    reprocess(layer, reading_file_index(lake, Inputs(spark, str(tmp_path))), tickets_df)
    plan = writes.plans("silver_readings")
    assert plan.index("Union") < plan.index("Exchange")
    assert values(layer.silver.read(), "reading_id") == [2, 3, 6]


def test_rollout_shuffles_only_affected_series(spark, lake, rules, writes):
    transform = Transform(lake, rules)
    transform.run(readings(spark, *BATCH, make_reading(5, hour(24), 5.0)), RUN)
    before_df = transform.silver.read()
    writes.clear()
    roll_out_rules(lake, rules, rules.replace(1.9125, 2.0, "factor"), RUN)
    plan = writes.plans("silver_readings")
    assert plan.index("Union") < plan.index("Exchange")
    assert transform.silver.version().changed_since(1) == [day(1)]
    changes_df = diff_silver(before_df, transform.silver.read())
    assert values(changes_df, "old_reading_id", "new_value", "action") == [
        (2, 2.0, "unchanged"),
        (3, 6.0, "changed"),
        (5, 5.0, "unchanged"),
    ]


@pytest.mark.parametrize(
    "edit",
    [
        lambda rules: rules.replace("no2", "pm10", "pollutant"),
        lambda rules: rules.where("parameter != 'o3'"),
    ],
    ids=["another pollutant", "other reasons only"],
)
def test_rollout_matches_full_rebuild(spark, lake, rules, edit):
    extra_rows = [
        make_reading(0, hour(24), 5.0),
        make_reading(6, hour(1), 6.0, parameter="o3", unit="ppb"),
    ]
    batch_df = readings(spark, *BATCH, *extra_rows)
    restated_layer = SilverLayer(lake, rules)
    rebuilt_layer = SilverLayer(Lakehouse.scratch(spark, "fresh"), edit(rules))
    for layer in (restated_layer, rebuilt_layer):
        layer.load(batch_df)
    roll_out_rules(lake, rules, edit(rules), RUN)
    assert checksums_match(restated_layer.silver.read(), rebuilt_layer.silver.read())
    assert checksums_match(
        restated_layer.quarantine.read(), rebuilt_layer.quarantine.read()
    )


def test_compaction_partitions_by_hour_for_ranking(spark, lake, rules, writes):
    silver = SilverTable(lake)
    for reading_id in (1, 2):
        silver.merge(
            get_valid_readings(
                readings(spark, make_reading(reading_id, hour(0), 1.0)), rules
            )
        )
    writes.clear()
    compact(silver, max_writes=1)
    assert re.search(
        r"hashpartitioning\(hour_utc#\d+, \d+\)", writes.plans("silver_readings")
    )
    assert values(silver.scan(silver.version().folders), "reading_id") == [2]


def test_quality_marts_reconcile_all_readings_in_one_shuffle(
    spark, lake, rules, writes
):
    SilverLayer(lake, rules).load(readings(spark, *BATCH))
    publish_quality_marts(lake, readings(spark, *BATCH), rules, RUN)
    assert writes.shuffles("tally") == 1
    daily_quality_df = spark.table(f"{lake.namespace}.gold_quality_days")
    assert values(daily_quality_df, "input_count", "balanced") == [
        (1, True),
        (1, True),
        (2, True),
    ]


def test_backfill_deduplicates_and_partitions_in_one_shuffle(
    spark, lake, rules, writes, tmp_path
):
    write_input_file(tmp_path, "raw_readings", "history", *BATCH)
    job = Backfill(lake, reading_file_index(lake, Inputs(spark, str(tmp_path))), rules)
    job.run(day(0), day(3))
    assert writes.shuffles("bronze_readings") == 1
    assert values(job.raw.read(), "reading_id") == [1, 2, 3, 4]


def test_new_days_are_audited_and_published_without_semi_join(
    spark, lake, rules, writes
):
    transform = Transform(lake, rules)
    transform.run(readings(spark, make_reading(1, hour(0), 1.0)), RUN)
    transform.run(
        readings(spark, make_reading(2, hour(24), 2.0)), Run("next", hour(25))
    )
    assert "LeftSemi" not in writes.plans("audit_results") + writes.plans(
        "gold_daily_readings"
    )
    assert values(transform.gold.visible(), "run_id") == ["next", "test"]


def test_subsequent_micro_batch_skips_scratch_materialization(
    spark, lake, rules, writes
):
    job = TransformOnArrival(lake, lake.path("inbox"), rules)
    job.process(readings(spark, *BATCH), 0)
    writes.clear()
    job.process(readings(spark, make_reading(5, hour(0), 5.0, load_ts=hour(90))), 1)
    assert all(path.startswith(lake.location) for path, _ in writes)
    assert writes.shuffles("silver_readings") == 1
    assert values(job.transform.quarantine.read(), "reading_id") == [1, 2, 4]


def test_batch_is_validated_only_for_silver_and_quarantine(spark, lake, rules):
    job = TransformOnArrival(lake, lake.path("inbox"), rules)
    job.process(readings(spark, *BATCH), 0)
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(value):
        read_count.add(1)
        return value

    batch_df = readings(spark, make_reading(5, hour(0), 5.0, load_ts=hour(90)))
    count_reads_udf = udf(count_reads, "double").asNondeterministic()
    job.process(batch_df.withColumn("raw_value", count_reads_udf("raw_value")), 1)
    assert read_count.value == 2
    assert values(job.transform.quarantine.read(), "reading_id") == [1, 2, 4]


def test_late_reading_reranks_only_affected_station_day(spark, lake, rules):
    transform = Transform(lake, rules)
    initial_rows = [make_reading(i, hour(0), 1.0, location_id=i) for i in range(20)]
    transform.run(readings(spark, *initial_rows), RUN)
    transform.load(
        readings(spark, make_reading(20, hour(0), 7.0, location_id=3, load_ts=hour(90)))
    )
    affected_df = transform._touched_hours(transform.silver.version())
    assert max(get_shuffle_row_counts(affected_df)) == 2
    assert values(affected_df, "location_id", "value") == [(3, 7.0)]


def test_replay_splits_landed_files_for_parallel_reads(spark, lake, rules, monkeypatch):
    monkeypatch.setattr(
        "airstrata.streaming.job.MAX_LANDED_FILE_ROWS", 2, raising=False
    )
    job = TransformOnArrival(lake, lake.path("inbox"), rules)
    gold_df = job.replay(
        readings(spark, *BATCH).coalesce(1), col("load_ts"), deliveries=1
    )
    landed_df = spark.read.parquet(job.inbox).select("_metadata.file_path")
    assert values(landed_df.groupBy("file_path").count(), "count") == [2, 2, 2]
    assert values(gold_df, "mean_value") == [2.0, 3 * 1.9125]


def test_analyst_marts_pipeline_shuffles_silver_once(
    spark, lake, rules, writes, awkward_dir
):
    Transform(lake, rules).run(readings(spark, *BATCH), RUN)
    publish_analyst_marts(
        lake, Inputs(spark, awkward_dir), RUN, names=["gold_station_months"]
    )
    assert writes.shuffles("silver_readings") == 1
    assert values(
        spark.table(f"{lake.namespace}.gold_station_months"), "hour_count"
    ) == [1, 1]


def test_live_hourly_shuffles_once_per_table(spark, lake, rules, writes):
    job = LiveHourly(lake, lake.path("inbox"), rules)
    job.process(job.prepare(readings(spark, *BATCH)), 0)
    assert (
        writes.shuffles("live_counted_readings") == writes.shuffles("live_hours") == 1
    )
    assert values(job.result(), "reading_count") == [1, 2]


def test_large_day_is_split_by_station_and_skewed_station_by_hour(
    spark, lake, rules, monkeypatch
):
    monkeypatch.setattr(day_ranges, "MAX_RANGE_ROWS", 100)
    station_hours = [
        (station, offset)
        for station in [*range(20), *[77] * 10]
        for offset in range(24)
    ]
    rows = [
        make_reading(i, hour(offset), 1.0, location_id=station)
        for i, (station, offset) in enumerate(station_hours)
    ]
    layer = SilverLayer(lake, rules)
    layer.load(readings(spark, *rows))
    silver_df = layer.silver.read().withColumn("file", input_file_name())
    file_counts_df = silver_df.groupBy("location_id").agg(
        count_distinct("file").alias("files")
    )
    assert values(file_counts_df.where("files > 1"), "location_id") == [77]
    assert (silver_df.count(), layer.quarantine.read().count()) == (21 * 24, 9 * 24)


def test_gold_is_aggregated_and_written_with_one_shuffle(spark, lake, rules, writes):
    transform = Transform(lake, rules)
    transform.run(readings(spark, *BATCH), RUN)
    assert writes.shuffles("gold_daily_readings") == 1
    assert len(transform.gold.read().inputFiles()) == len(
        transform.gold.version().folders
    )
