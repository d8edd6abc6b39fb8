"""Intake jobs: SQL for the application table, a brute-force JSON reader for payloads."""

import json
import math
import os

import pytest

from gradwise.plans import intake
from gradwise.sources.tables import read_table
from oracle import assert_same


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", [(intake.ingest_applications, intake.INGEST_APPLICATIONS_SQL),
                                     (intake.scan_application_months, intake.SCAN_APPLICATION_MONTHS_SQL)],
                         ids=["ingest", "scan"])
def test_matches_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), root, sql, digits=6)


def test_scan_prunes_partitions(spark, data_dir):
    df = intake.scan_application_months(spark, os.path.join(data_dir, "sf0.001"), 6, 6)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert {r["month"] for r in df.select("month").distinct().collect()} <= {6}


def _files(folder):
    return {str(p) for p in folder.rglob("*.parquet")}


def _num(v, kind):
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    try:
        x = float(str(v).strip())
    except ValueError:
        return None
    if kind == "double":
        return x
    if math.isnan(x) or math.isinf(x):
        return None
    return int(x)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_payloads_match_python_json(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = {r["request_id"]: r for r in intake.parse_payloads(spark, root).collect()}
    want = {}
    for r in read_table(spark, root, "payloads").collect():
        body = (r["body"] or "").strip()
        try:
            obj = json.loads(body)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        tid = obj.get("transaction_id")
        want[r["request_id"]] = (
            UNKNOWN if tid is None else (tid if isinstance(tid, str) else json.dumps(tid)),
            _num(obj.get("income"), "double"), _num(obj.get("credit_risk_score"), "bigint"),
            _num(obj.get("velocity_6h"), "bigint"), obj.get("device_os"),
            _num(obj.get("proposed_credit_limit"), "bigint"))
    assert set(got) == set(want)
    for rid, w in want.items():
        g = got[rid]
        assert g["transaction_id"] == w[0]
        assert (g["income"] is None and w[1] is None) or g["income"] == pytest.approx(w[1])
        assert (g["credit_risk_score"], g["velocity_6h"], g["proposed_credit_limit"]) == (w[2], w[3], w[5])
        assert g["device_os"] == (w[4] if isinstance(w[4], str) or w[4] is None else json.dumps(w[4]))


UNKNOWN = "UNKNOWN_ID"
