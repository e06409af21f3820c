import json

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    canonical_json,
    json_equal,
    json_is_malformed,
    json_number_at,
    json_string_at,
    json_value_at,
    patch_document,
    policy_equal,
)
from reference_json import py_json_equal, py_policy_equal, strict_load

from tillroll.operators import config as ops

FIXTURE_CASES = [
    ('{"Statement":[{"Effect":"Allow","Action":"a"}]}', '{"Statement": [{"Action": "a", "Effect": "Allow"}]}', True, True),
    ('{"Statement":[{"Effect":"Allow","Action":"a"}]}', '{"Statement":[{"Effect":"Allow","Action":["a"]}]}', False, True),
    ('{"Statement":[{"Action":["a","b"]}]}', '{"Statement":[{"Action":["b","a"]}]}', False, True),
    ('{"Statement":[{"Effect":"Allow"}]}', '{"Statement":[{"Effect":"Deny"}]}', False, False),
    ('{"Statement":[{"NotAction":"a"}]}', '{"Statement":[{"NotAction":"b"}]}', False, False),
    ("{bad", '{"Statement":[]}', None, None),
    ('{"Version":"1","Statement":{"Action":"a"}}', '{"Statement":[{"Action":["a"]}],"Version":"1"}', False, True),
    ('{"Statement":[{"A":"x"},{"A":"x"}]}', '{"Statement":[{"A":"x"}]}', False, False),
    ('{"Statement":[{"A":"x"},{"B":"y"}]}', '{"Statement":[{"B":"y"},{"A":["x"]}]}', False, True),
    ('{"a":1e2,"b":[2.50,-3]}', '{"b":[2.5e0,-3.0],"a":100}', True, True),
    ('{"a":1e-7,"s":"1e2"}', '{"a":0.0000001,"s":"1e2"}', True, True),
    ('{"a":1.5E+3}', '{"a":1500.00}', True, True),
    ('{"s":"100.0"}', '{"s":"100"}', False, False),
    ('{"a":1}', '{"a":true}', False, False),
    ('{"a":1}', '{"a":"1"}', False, False),
    ('{"Statement":{"Sid":1e0,"Action":"a"}}', '{"Statement":[{"Action":["a"],"Sid":1}]}', False, True),
]


@pytest.mark.parametrize("a,b,r3,r4", FIXTURE_CASES)
def test_json_and_policy_equality_cases(spark, a, b, r3, r4):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(json_equal("a", "b"), policy_equal("a", "b")).first()
    assert (row[0], row[1]) == (r3, r4)
    assert py_json_equal(a, b) == r3
    assert py_policy_equal(a, b) == r4


# Made-up malformed documents for the validity check.
MALFORMED = [
    '{"a":1} x', '{"a":1}}', '{"a":1} {"b":2}', "[1] 2", '{"a":1', "{'a':1}",
    "[01]", "NaN", '{"a":1,"a":2}', "", "1 2", '"a" "b"',
]
VALID = ['  {"b":[1,"}"]}  ', '"s"', "12", "[]", "{}", '{"x":"\\"}"}', "null", "true", '{"a":{"b":[{"c":null}]}}']


def test_malformed_detection(spark):
    rows = [(t,) for t in MALFORMED + VALID] + [(None,)]
    got = spark.createDataFrame(rows, "t string").select(json_is_malformed("t")).collect()
    assert [r[0] for r in got] == [True] * len(MALFORMED) + [False] * len(VALID) + [False]
    for t in MALFORMED:
        assert strict_load(t)[1] is False
    for t in VALID:
        assert strict_load(t)[1] is True


def test_canonical_json_ignores_key_order_and_space(spark):
    df = spark.createDataFrame([('{"b": 1, "a": [2, 1]}', '{"a":[2,1],"b":1}')], "x string, y string")
    row = df.select(canonical_json("x"), canonical_json("y")).first()
    assert row[0] == row[1] == '{"a":[2,1],"b":1}'


def test_equality_matches_python_on_the_data(spark, odd_dir, small_dir):
    for folder in (small_dir, odd_dir):
        desired = spark.read.parquet(f"{folder}/config_desired.parquet")
        current = ops.latest_actual(spark.read.parquet(f"{folder}/config_actual.parquet"))
        pairs = ops.with_current(desired, current).select(
            "properties", "cur_properties", "policy", "cur_policy",
            json_equal("properties", "cur_properties").alias("props_eq"),
            policy_equal("policy", "cur_policy").alias("pol_eq"),
        ).collect()
        assert pairs
        for r in pairs:
            assert r["props_eq"] == py_json_equal(r["properties"], r["cur_properties"])
            if r["policy"] is not None and r["cur_policy"] is not None:
                assert r["pol_eq"] == py_policy_equal(r["policy"], r["cur_policy"])


def test_malformed_matches_python_on_the_data(spark, odd_dir):
    actual = spark.read.parquet(f"{odd_dir}/config_actual.parquet")
    rows = actual.select("properties", json_is_malformed("properties").alias("bad")).collect()
    for r in rows:
        assert r["bad"] == (r["properties"] is not None and not strict_load(r["properties"])[1])


def test_paths(spark):
    df = spark.createDataFrame(
        [('{"deployment_name": "ws-1", "principal": {"principal_id": 5300000000006}, "permissions": ["USER", "ADMIN"]}',),
         ('{"deployment_name": 7, "principal": {"principal_id": "5300000000006"}}',),
         ("{bad",)],
        "p string",
    )
    rows = df.select(
        json_string_at("p", "$.deployment_name"),
        json_number_at("p", "$.principal.principal_id").cast("bigint"),
        json_value_at("p", "$.permissions"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("ws-1", 5300000000006, '["USER","ADMIN"]'),
        (None, None, None),
        (None, None, None),
    ]


def test_patch_document(spark):
    df = spark.createDataFrame(
        [('{"b":1,"a/x":{"k":[1,2]},"c~":null}', '{"S":1}', '[{"Key":"k"}]'),
         ('{"a":1}', None, "[]"),
         ('{"a":1', None, "[]"),
         ('{"a":1}', "{bad", "[]")],
        "p string, q string, t string",
    )
    got = [r[0] for r in df.select(patch_document("p", "q", "t")).collect()]
    assert json.loads(got[0]) == [
        {"op": "replace", "path": "/a~1x", "value": {"k": [1, 2]}},
        {"op": "replace", "path": "/b", "value": 1},
        {"op": "replace", "path": "/c~0", "value": None},
        {"op": "replace", "path": "/Policy", "value": {"S": 1}},
        {"op": "replace", "path": "/Tags", "value": [{"Key": "k"}]},
    ]
    assert json.loads(got[1]) == [{"op": "replace", "path": "/a", "value": 1}, {"op": "replace", "path": "/Tags", "value": []}]
    assert got[2] is None and got[3] is None


def test_filter_json_path(spark):
    df = spark.createDataFrame(
        [('{"k": 69, "s": "x", "b": true}',), ('{"k": "69", "s": "y"}',), ('{"k": 69.0}',), ("{bad",), (None,)], "props string"
    )
    assert ops.filter_json_path(df, "props", "$.k", 69).count() == 2
    assert ops.filter_json_path(df, "props", "$.s", "y").count() == 1
    assert ops.filter_json_path(df, "props", "$.b", True).count() == 1
    fine = spark.createDataFrame([('{"k": 0.123457}',), ('{"k": 0.1234567}',)], "props string")
    assert [r.props for r in ops.filter_json_path(fine, "props", "$.k", 0.1234567).collect()] == ['{"k": 0.1234567}']
    assert [r.props for r in ops.filter_json_path(fine, "props", "$.k", 0.123457).collect()] == ['{"k": 0.123457}']


# Made-up documents.
@pytest.mark.parametrize(
    ("a", "b", "equal"),
    [
        ('{"a":0.00123456789012345,"b":1e2}', '{"a":0.00123456789012345,"b":100}', True),
        ('{"a":0.00123456789012345,"b":1e2}', '{"a":0.00123456789012346,"b":100}', False),
        ("1e22", "10000000000000000000000", True),
        ("1.5e1", "15", True),
        ("2.50", "2.5", True),
    ],
)
def test_numbers_compare_by_value(spark, a, b, equal):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(json_equal("a", "b")).first()[0] is equal


def test_policy_lists_with_null_keep_their_order(spark):
    policy = '{"Statement":[{"Action":%s}]}'
    rows = [(policy % '["a",null]', policy % '[null,"a"]'), (policy % '["a","b"]', policy % '["b","a"]')]
    df = spark.createDataFrame(rows, "a string, b string")
    assert [r[0] for r in df.select(policy_equal("a", "b")).collect()] == [False, True]


def test_number_finer_than_its_scale_is_not_rounded(spark):
    df = spark.createDataFrame([('{"id":5.0000001}',), ('{"id":5}',)], "j string")
    assert [r[0] for r in df.select(json_number_at("j", "$.id")).collect()] == [None, 5]


def test_lists_of_named_policies_are_multisets(spark):
    # Made-up policies.
    a = '{"PolicyName":"a","PolicyDocument":{"Statement":{"Action":["x","y"]}}}'
    a2 = '{"PolicyDocument":{"Statement":[{"Action":["y","x"]}]},"PolicyName":"a"}'
    b = '{"PolicyName":"b","PolicyDocument":{"Statement":[]}}'
    pairs = [(f"[{a},{b}]", f"[{b},{a2}]", True), (f"[{a}]", f"[{a},{a}]", False), (f"[{a}]", f"[{b}]", False), ("[1,2]", "[2,1]", False), ("[]", "[]", True)]
    df = spark.createDataFrame(pairs, "l string, r string, same boolean")
    assert df.where(policy_equal("l", "r") != F.col("same")).count() == 0


def test_named_policies_of_roles(spark):
    from tillroll.operators.config import role_policy_drift

    # Made-up policies.
    declared = [
        (1, '{"Version":"1","Statement":[{"Sid":"p","Action":["x","y"]},{"Sid":"q","Action":"x"},{"Sid":"r"},{"Action":"z"}]}'),
        (2, None),
        (3, "{"),
        (4, '{"Statement":{"Sid":"p","Action":"x"}}'),
    ]
    reported = [
        ("1", '{"Statement":[{"Sid":"s"},{"Action":"y","Sid":"q"},{"Action":["y","x"],"Sid":"p"}],"Version":"1"}'),
        ("2", '{"Statement":{"Sid":"p"}}'),
        ("3", None),
        ("4", '{"Version":"1","Statement":[{"Sid":"p","Action":["x"]}]}'),
    ]
    desired = spark.createDataFrame(declared, "resource_id long, policy string").selectExpr(
        "*", "'role' AS resource_type", "CAST(resource_id AS string) AS resource_name"
    )
    current = spark.createDataFrame(reported, "identifier string, policy string").withColumn("resource_type", F.lit("role"))
    assert {tuple(r) for r in role_policy_drift(desired, current).collect()} == {
        (1, "p", "same"), (1, "q", "changed"), (1, "r", "missing"), (1, "s", "added"), (2, "p", "added"), (4, "p", "changed"),
    }
