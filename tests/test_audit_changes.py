"""Patches, policy scopes, capture audits and access reviews against plain-Python versions."""

import datetime
import itertools
import json
import random
import re

import pytest
from pyspark.sql import functions as F
from reference_json import py_json_equal, py_policy_equal, strict_load
from test_audit_bruteforce import current_rows, load, match_name, py_drift

from tillroll.functions import jsonpatch
from tillroll.operators import audit
from tillroll.operators.asof import with_latest_event
from tillroll.plans import config


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


# --- patches -----------------------------------------------------------------------


def patched(value, operations):
    """The value after a patch that adds, removes and replaces object members."""
    box = {"": json.loads(json.dumps(value))}
    for operation in operations:
        parts = [p.replace("~1", "/").replace("~0", "~") for p in operation["path"].split("/")]
        *above, last = parts
        place = box
        for part in above:
            place = place[part]
        assert (last in place) != (operation["op"] == "add")
        if operation["op"] == "remove":
            del place[last]
        else:
            place[last] = operation["value"]
    return box[""]


def random_json(rng, depth=3):
    kind = rng.random()
    if depth and kind < 0.6:
        return {rng.choice(["a", "b", "c/d", "~", ""]): random_json(rng, depth - 1) for _ in range(rng.randint(0, 4))}
    if depth and kind < 0.7:
        return [random_json(rng, depth - 1) for _ in range(rng.randint(0, 2))]
    return rng.choice([0, 1, 1.0, True, False, None, "", "é"])


def test_a_patch_turns_one_tree_into_the_other():
    rng = random.Random(9)
    for _ in range(3000):
        old, new = random_json(rng), random_json(rng)
        operations = jsonpatch.difference(old, new)
        assert py_json_equal(json.dumps(patched(old, operations)), json.dumps(new))
        assert [o["path"] for o in operations] == sorted({o["path"] for o in operations})
        assert bool(operations) != py_json_equal(json.dumps(old), json.dumps(new))


def test_numbers_keep_their_digits():
    text = '{"a":12345678901234567890.12345678901234567890,"b":[1E+400,true,null,"\\""]}'
    assert jsonpatch.write_json(jsonpatch.read_json(text)) == text


def test_patches_bring_drifted_resources_in_sync(spark, folder):
    desired = {r["resource_id"]: r for r in load(spark, folder, "config_desired")}
    labelled = py_drift(desired.values(), current_rows(load(spark, folder, "config_actual")))
    found = {r.resource_id: json.loads(r.patch) for r in config.drift_patches(spark, folder).collect()}
    expected = set()
    for resource_id, (_, _, status, current) in labelled.items():
        row = desired[resource_id]
        given = [row["properties"], row["policy"], *(current and (current["properties"], current["policy"]) or ())]
        if status == "drifted" and all(t is None or strict_load(t)[1] for t in given) and current["properties"] is not None:
            expected.add(resource_id)
            operations = found[resource_id]
            policy = [operations.pop()] if operations and operations[-1]["path"] == "/Policy" else []
            assert operations or policy
            assert py_json_equal(json.dumps(patched(json.loads(current["properties"]), operations)), row["properties"])
            same = row["policy"] == current["policy"] or None not in (row["policy"], current["policy"]) and py_policy_equal(row["policy"], current["policy"])
            assert bool(policy) != bool(same)
            if policy and policy[0]["op"] != "remove":
                assert py_json_equal(json.dumps(policy[0]["value"]), row["policy"])
    assert found.keys() == expected and expected


# --- policy scopes -------------------------------------------------------------------


def grants(policy, request):
    """Whether a policy grants one request, read off its statements."""
    (kind, name), action, resource, met = request

    def matches(patterns, text):
        wanted = patterns if isinstance(patterns, list) else [patterns]
        return any(re.fullmatch(re.escape(p).replace(r"\*", ".*").replace(r"\?", "."), text) for p in wanted)

    def covers(s):
        principal = s.get("Principal", "*")
        who = principal == "*" or kind in principal and matches(principal[kind], name)
        condition = "Condition" not in s or json.dumps(s["Condition"]) in met
        return who and matches(s.get("Action", "*"), action) and matches(s.get("Resource", "*"), resource) and condition

    effects = {s["Effect"] for s in policy["Statement"] if covers(s)}
    return effects == {"Allow"}


def random_policy(rng):
    def patterns():
        found = ["".join(rng.choice("ab*?") for _ in range(rng.randint(0, 2))) for _ in range(rng.randint(1, 2))]
        return found if rng.random() < 0.5 else found[0]

    statements = []
    for _ in range(rng.randint(0, 3)):
        statement = {"Effect": rng.choice(["Allow", "Allow", "Deny"]), "Action": patterns()}
        if rng.random() < 0.3:
            statement["Resource"] = patterns()
        if rng.random() < 0.4:
            statement["Principal"] = rng.choice(["*", {"K": "a"}, {"K": "*"}, {"K": ["a", "b"], "L": "a"}])
        if rng.random() < 0.3:
            statement["Condition"] = rng.choice([{"x": 1}, {"y": 1}])
        statements.append(statement)
    return {"Statement": statements}


def test_scopes_agree_with_policy_equality(spark, folder):
    scopes = {r.resource_id: r.scope for r in config.policy_scopes(spark, folder).collect()}
    equal = {r.resource_id: r.policy_equal for r in config.policy_equal_check(spark, folder).collect() if r.policy_equal is not None}
    assert scopes.keys() == equal.keys()
    assert all(scopes[i] in ("equal", "undecided") for i, same in equal.items() if same)


# --- as-of join and capture audit ------------------------------------------------------


@pytest.mark.parametrize("split_by", ["hour", "month", "year"])
def test_as_of_join_equals_a_search_through_all_events(spark, split_by):
    rng = random.Random(2)

    def moment():
        return datetime.datetime(2020, 1, 1) + datetime.timedelta(hours=rng.randint(0, 24 * 90))

    events = [(rng.choice("aab") if rng.random() < 0.95 else None, moment(), i) for i in range(300)]
    rows = [(rng.choice(["a", "a", "b", "c", None]), rng.choice([moment(), moment(), None]), i, "clash") for i in range(400)]
    found = with_latest_event(
        spark.createDataFrame(rows, "k string, t timestamp, row int, number string"),
        spark.createDataFrame(events, "k string, t timestamp, number int"), ["k"], "t", split_by,
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        before = [(t, n) for k, t, n in events if None not in (k, r.k, r.t) and k == r.k and t <= r.t]
        assert r.latest == (max(before) if before else None)


def test_capture_audit_equals_a_search_through_the_log(spark, folder):
    shift = datetime.timedelta(days=20)
    actual = spark.read.parquet(f"{folder}/config_actual.parquet").withColumn("captured_at", F.col("captured_at") + F.lit(shift))
    changes = spark.read.parquet(f"{folder}/config_changes.parquet")
    log = {}
    for c in changes.collect():
        if c.action in ("create", "update", "delete"):
            log.setdefault((c.resource_type, match_name(c.resource_type, c.resource_name)), []).append(c)
    captures = {(r.resource_type, r.identifier, r.captured_at): r for r in actual.collect()}
    found = audit.capture_audit(actual, changes.unionByName(changes)).collect()
    assert len(found) == len(captures)
    for r in found:
        capture = captures[r.resource_type, r.identifier, r.captured_at]
        before = [c for c in log.get((r.resource_type, r.identifier), ()) if c.changed_at <= r.captured_at]
        last = max(before, key=lambda c: (c.changed_at, c.change_id), default=None)
        if last is None or last.action == "delete":
            assert (r.change_id, r.status) == (None, "deleted" if last else "unlogged")
            continue
        no_policies = last.policy is None and capture.policy is None
        same = py_json_equal(last.properties, capture.properties) and (no_policies or py_policy_equal(last.policy, capture.policy))
        if None in (last.properties, capture.properties) or (last.policy is None) != (capture.policy is None):
            same = False
        assert (r.change_id, r.status) == (last.change_id, "same" if same else "different")


def test_access_review_equals_a_search_through_all_tables(spark, folder):
    desired, users = load(spark, folder, "config_desired"), load(spark, folder, "account_users")
    requests = {(r["group_name"], r["account_id"], r["user_name"]) for r in load(spark, folder, "group_requests")}
    counts = {}
    for (kind, _), row in current_rows(load(spark, folder, "config_actual")).items():
        properties = strict_load(row["properties"])[0] if kind == "permission_assignment" else None
        if isinstance(properties, dict) and isinstance(properties.get("permissions"), list):
            who = properties.get("principal", {}).get("principal_id")
            for permission in {p for p in properties["permissions"] if isinstance(p, str)}:
                counts[who, permission] = counts.get((who, permission), 0) + 1
    expected = {
        (u["user_id"], g["resource_id"], permission, u["user_name"], u["active"], n)
        for g in desired if g["resource_type"] == "group"
        for u in users if u["account_id"] == g["account_id"] and (g["resource_name"], g["account_id"], u["user_name"]) in requests
        for (who, permission), n in counts.items() if who == g["resource_id"]
    }
    found = config.access_review(spark, folder).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
