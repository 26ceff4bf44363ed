"""Spark jobs against their reference SQL run by DuckDB over the same tables."""

import math
import os
from datetime import datetime

import duckdb
import pytest

from fleetlife.plans import scoring, telemetry, telemetry_sql

TABLES = ["telemetry_points", "job_requests", "model_ranges", "model_codebooks"]

CASES = {
    "classified_events": (telemetry.classified_events, telemetry_sql.CLASSIFIED_EVENTS),
    "split_meas_fault": (telemetry.split_meas_fault, telemetry_sql.SPLIT_MEAS_FAULT),
    "fault_episodes": (telemetry.fault_episodes, telemetry_sql.FAULT_EPISODES),
    "scoring_view": (telemetry.scoring_view, telemetry_sql.SCORING_VIEW),
    "number_runs": (telemetry.number_runs, telemetry_sql.NUMBER_RUNS),
    "device_bucket_means": (telemetry.device_bucket_means, telemetry_sql.DEVICE_BUCKET_MEANS),
    "labelled_buckets": (telemetry.labelled_buckets, telemetry_sql.LABELLED_BUCKETS),
    "scan_time_range": (telemetry.scan_time_range, telemetry_sql.SCAN_TIME_RANGE),
    "filter_devices": (telemetry.filter_devices, telemetry_sql.FILTER_DEVICES),
    "telemetry_quality_report": (telemetry.telemetry_quality_report, telemetry_sql.TELEMETRY_QUALITY_REPORT),
    "calibration_table": (scoring.calibration_table, scoring.CALIBRATION_TABLE_SQL),
}


def norm(v):
    if isinstance(v, datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    df = job(spark, root)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    expected = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert canon(df.collect()) == canon(expected)
