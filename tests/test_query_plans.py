"""Check the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from airstrata.named_queries import named_queries
from airstrata.silver.cleaning import silver_from_inputs
from airstrata.sources import inputs, small_files
from airstrata.sources.inputs import Inputs

REPORTS = named_queries("ingest", "silver", "quality", "stations", "marts", "anomalies")


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture(scope="module")
def cautious(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(cautious, tiny_dir, plan_of, name):
    plan = plan_of(REPORTS[name](cautious, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert "remark" not in plan
    assert not re.search(r"(partitioning\(|Keys \[).*payload#", plan)


def test_silver_is_preaggregated_before_its_only_shuffle(cautious, tiny_dir, plan_of):
    plan = plan_of(silver_from_inputs(Inputs(cautious, tiny_dir)))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert plan.index("partial_max") < plan.index(") Exchange")
    assert "IsNotNull(ts_utc)" in plan


def test_rules_are_broadcast_only_within_size_limit(
    cautious, tiny_dir, plan_of, monkeypatch
):
    assert "BroadcastHashJoin" in plan_of(
        silver_from_inputs(Inputs(cautious, tiny_dir))
    )
    monkeypatch.setattr(inputs, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in plan_of(silver_from_inputs(Inputs(cautious, tiny_dir)))


def test_payloads_are_repartitioned_only_for_single_small_file(
    spark, tiny_dir, tmp_path, plan_of, monkeypatch
):
    single_file_inputs = Inputs(spark, tiny_dir)
    directory_inputs = Inputs(spark, str(tmp_path))
    single_file_inputs.api_pages.write.parquet(directory_inputs.path("api_pages"))
    assert "Exchange" in plan_of(single_file_inputs.pages_to_parse)
    assert "Exchange" not in plan_of(directory_inputs.pages_to_parse)
    monkeypatch.setattr(small_files, "MAX_SPREAD_BYTES", 10)
    assert "Exchange" not in plan_of(single_file_inputs.pages_to_parse)
