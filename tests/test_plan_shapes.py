"""Tests for query plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from matchform.operators.features import build_side_features
from matchform.plans import audits, evaluation, log, shooting
from matchform.plans.inputs import load_clean_log
from matchform.sources.stored import StoredTable
from tests.support import session_settings


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_features_scan_log_once_without_python_udfs(spark, sample_dir):
    with session_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_executed_plan(build_side_features(load_clean_log(spark, sample_dir)))
    [scan] = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "round_label" in line
    ]
    assert "notes" not in scan
    assert count_shuffles(plan) == 4
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(load_clean_log(spark, sample_dir))
    assert count_shuffles(plan) == 1
    assert plan.index("- Exchange ") < plan.index("partial_max(")


def test_reports_need_one_shuffle(spark, sample_dir):
    for job in (
        evaluation.classification_report,
        evaluation.confusion_matrix,
        audits.missing_measures,
    ):
        assert count_shuffles(get_executed_plan(job(spark, sample_dir))) == 1


def test_top_n_limit_is_applied_per_partition_before_merge(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        log.match_log_preview(spark, sample_dir)
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(evaluation.top_candidates(spark, sample_dir)),
    )


def test_shooting_coverage_avoids_joins(spark, sample_dir):
    assert "Join" not in get_executed_plan(
        shooting.shooting_coverage(spark, sample_dir)
    )


def test_cleaning_prunes_unused_columns(spark, sample_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(audits.mirror_audit(spark, sample_dir)),
    )
    assert scans
    assert not re.search(r"\b(xg|poss|sot|dist|notes)#", " ".join(scans))


def test_stored_table_scans_only_requested_partitions(spark, sample_dir, out):
    table = StoredTable.create(load_clean_log(spark, sample_dir), out, shards=1)
    assert {
        file.split("/")[-3] for file in table.read(["season=2025/shard=0"]).inputFiles()
    } == {"season=2025"}


@pytest.mark.parametrize("job", [log.clean_match_log])
def test_cleaning_with_quarantine_scans_raw_log_twice(
    spark, sample_dir, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    job(spark, sample_dir)
    assert len(re.findall(r"Relation \[log_id#.*round_label#", "\n".join(plans))) == 2
