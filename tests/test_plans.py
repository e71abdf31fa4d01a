"""The physical plans have the shape the jobs rely on at scale."""

import os

import pytest

from ratingflow.plans import batch


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_rollup_broadcasts_the_catalog_and_stays_in_the_jvm(spark, folder):
    frame = batch.rating_rollup(spark, folder)
    text = frame._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "SortMergeJoin" not in text


def test_message_scan_reads_only_needed_columns(spark, folder):
    frame = batch.parse_rating_messages(spark, folder)
    scan = frame._jdf.queryExecution().executedPlan().toString()
    schema_line = [line for line in scan.splitlines() if "ReadSchema" in line][0]
    assert "value" in schema_line and "timestamp" not in schema_line and "key:" not in schema_line


def test_report_is_a_top_k_not_a_full_sort(spark, folder):
    text = plan(batch.newest_rollup_rows(spark, folder))
    assert "TakeOrderedAndProject" in text


def test_sliding_windows_use_range_frames_over_daily_totals(spark, folder):
    frame = batch.rating_anomalies_quiet(spark, folder)
    text = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "RangeFrame, currentrow" in text
    # Ratings are never copied into windows: no Expand, and the only generator
    # (candidate window starts) sits above the daily aggregate.
    assert "Expand" not in text
    generate = text.index("Generate")
    assert text.index("Aggregate", generate) > generate


def test_no_job_uses_python_evaluation(spark, folder):
    for name in ("rating_rollup", "rating_anomalies_weekly", "rating_lateness_profile",
                 "offset_gap_report", "alert_feed_parse", "latest_results_report"):
        text = plan(getattr(batch, name)(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


@pytest.mark.parametrize("name", ["sliding_rating_stats", "anomaly_preset_comparison",
                                  "alert_feed_reconciliation", "rating_lateness_profile",
                                  "late_rating_impact", "offset_gap_report"])
def test_the_topic_is_scanned_once(spark, folder, name):
    frame = getattr(batch, name)(spark, folder)
    frame.collect()
    text = frame._jdf.queryExecution().executedPlan().toString()
    final = text[:text.index("== Initial Plan ==")] if "== Initial Plan ==" in text else text
    assert final.count("rating_messages.parquet") == 1
