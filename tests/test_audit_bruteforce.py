"""Audit jobs without reference SQL, checked against plain-Python versions over the tables."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from reference_json import py_json_equal, py_policy_equal, strict_load

from tillroll.plans import config


def load(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def match_name(resource_type, name):
    return name.replace("-", "_") if resource_type == "external_location" else name


def current_rows(actual):
    best = {}
    for r in actual:
        key = (r["resource_type"], r["identifier"])
        if key not in best or r["captured_at"] > best[key]["captured_at"]:
            best[key] = r
    return best


def py_drift(desired, current):
    out = {}
    for d in desired:
        cur = current.get((d["resource_type"], match_name(d["resource_type"], d["resource_name"])))
        if cur is None:
            status = "missing"
        else:
            props = py_json_equal(d["properties"], cur["properties"]) is True
            both_none = d["policy"] is None and cur["policy"] is None
            pol = both_none or (
                d["policy"] is not None and cur["policy"] is not None and py_policy_equal(d["policy"], cur["policy"]) is True
            )
            status = "in_sync" if props and pol else "drifted"
        out[d["resource_id"]] = (d["resource_type"], d["resource_name"], status, cur)
    return out


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_json_and_policy_checks(spark, folder):
    desired, actual = load(spark, folder, "config_desired"), load(spark, folder, "config_actual")
    current = current_rows(actual)
    props, pols = {}, {}
    for d in desired:
        cur = current.get((d["resource_type"], match_name(d["resource_type"], d["resource_name"])))
        if cur is None:
            continue
        props[d["resource_id"]] = py_json_equal(d["properties"], cur["properties"])
        if d["policy"] is not None and cur["policy"] is not None:
            pols[d["resource_id"]] = py_policy_equal(d["policy"], cur["policy"])
    got_props = {r[0]: r[1] for r in config.config_json_equal(spark, folder).collect()}
    got_pols = {r[0]: r[1] for r in config.policy_equal_check(spark, folder).collect()}
    assert props and pols
    assert got_props == props
    assert got_pols == pols


def test_drift_report_summary_and_exports(spark, folder):
    desired, actual = load(spark, folder, "config_desired"), load(spark, folder, "config_actual")
    drift = py_drift(desired, current_rows(actual))
    report = config.drift_report(spark, folder).collect()
    got = {r["resource_id"]: (r["resource_type"], r["resource_name"], r["status"]) for r in report}
    assert got == {k: v[:3] for k, v in drift.items()}
    summary = Counter((v[0], v[2]) for v in drift.values())
    got_summary = {(r[0], r[1]): r[2] for r in config.drift_summary(spark, folder).collect()}
    assert got_summary == dict(summary)
    exports = {k: (v[1], v[3]["identifier"], v[3]["arn"]) for k, v in drift.items() if v[2] == "in_sync"}
    got_exports = {r[0]: (r[1], r[2], r[3]) for r in config.resource_exports(spark, folder).collect()}
    assert got_exports == exports


def test_reconcile(spark, folder):
    desired, actual = load(spark, folder, "config_desired"), load(spark, folder, "config_actual")
    current = current_rows(actual)
    drift = py_drift(desired, current)
    table = {k: (v["properties"], v["policy"], False) for k, v in current.items()}
    for d in desired:
        if drift[d["resource_id"]][2] != "in_sync":
            table[(d["resource_type"], match_name(d["resource_type"], d["resource_name"]))] = (d["properties"], d["policy"], True)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in config.reconcile_to_desired(spark, folder, database="bf_config").collect()}
    assert got == table


def test_permission_assignments(spark, folder):
    desired, actual = load(spark, folder, "config_desired"), load(spark, folder, "config_actual")
    groups = {d["resource_id"] for d in desired if d["resource_type"] == "group"}
    expected = Counter()
    for a in actual:
        if a["resource_type"] != "permission_assignment":
            continue
        value, ok = strict_load(a["properties"])
        if not ok or not isinstance(value, dict):
            continue
        principal = value.get("principal")
        pid = principal.get("principal_id") if isinstance(principal, dict) else None
        if not isinstance(pid, Decimal) or pid not in groups:
            continue
        text = json.dumps(value["permissions"], separators=(",", ":"), default=float) if "permissions" in value else None
        expected[(int(pid), a["identifier"], a["captured_at"], text)] += 1
    got = Counter(tuple(r) for r in config.permission_assignments_for_group(spark, folder).collect())
    assert expected
    assert got == expected


def test_patch_documents(spark, folder):
    desired = load(spark, folder, "config_desired")
    got = {r[0]: r[1] for r in config.patch_documents(spark, folder).collect()}
    for d in desired:
        props, ok_p = strict_load(d["properties"])
        pol, ok_pol = strict_load(d["policy"])
        tags, ok_t = strict_load(d["tags"])
        if not (ok_p and isinstance(props, dict) and ok_t and (d["policy"] is None or ok_pol)):
            assert got[d["resource_id"]] is None
            continue
        expected = [
            {"op": "replace", "path": "/" + k.replace("~", "~0").replace("/", "~1"), "value": props[k]}
            for k in sorted(props)
        ]
        if d["policy"] is not None:
            expected.append({"op": "replace", "path": "/Policy", "value": pol})
        expected.append({"op": "replace", "path": "/Tags", "value": tags})
        assert json.loads(got[d["resource_id"]], parse_float=Decimal, parse_int=Decimal) == expected


def test_malformed_counts(spark, folder):
    expected = defaultdict(int)
    sources = [
        ("desired", "config_desired", "resource_name", ("properties", "policy", "tags")),
        ("actual", "config_actual", "identifier", ("properties", "policy")),
        ("changes", "config_changes", "resource_name", ("properties", "policy")),
    ]
    for source, table, name, columns in sources:
        for r in load(spark, folder, table):
            for c in columns:
                if r[c] is not None and not strict_load(r[c])[1]:
                    expected[(source, r["resource_type"], r[name], c)] += 1
    got = {tuple(r[:4]): r[4] for r in config.malformed_config_json(spark, folder, database="bf_config").collect()}
    assert expected, "the tables hold at least one malformed document"
    assert got == dict(expected)
    assert spark.table("bf_config.config_json_quarantine").count() == sum(expected.values())
