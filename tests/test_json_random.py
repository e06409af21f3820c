"""JSON equality on generated documents: re-spelled copies are equal, changed ones are not."""

import json
import random

from reference_json import py_json_equal

from tillroll.functions import json_equal


def random_value(rng, depth=0):
    kind = rng.choice(["int", "dec", "str", "bool", "null", "list", "obj"] if depth < 3 else ["int", "dec", "str", "bool"])
    if kind == "int":
        return rng.choice([0, 1, 7, 42, -3, 3600, 5300000000006])
    if kind == "dec":
        return rng.choice(["2.5", "0.125", "-1.75", "100.5"])
    if kind == "str":
        return rng.choice(["a", "x-1", "1e2", "100.0", "", "Allow", 'q"uote'])
    if kind == "bool":
        return rng.choice([True, False])
    if kind == "null":
        return None
    if kind == "list":
        return [random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    keys = rng.sample(["a", "b", "c", "Key", "Value", "n"], rng.randint(0, 4))
    return {k: random_value(rng, depth + 1) for k in keys}


def spell_number(rng, value):
    if isinstance(value, int):
        return rng.choice([str(value), f"{value}.0", f"{value}e0", f"{value}.00", f"{value * 10}e-1"])
    text = value
    digits = text.replace("-", "").replace(".", "")
    exponent = len(text.replace("-", "").split(".")[0])
    sign = "-" if text.startswith("-") else ""
    return rng.choice([text, text + "0", f"{sign}0.{digits}e{exponent}"])


def spell(rng, value):
    space = lambda: rng.choice(["", " ", "\n  "])
    if isinstance(value, bool) or value is None:
        return json.dumps(value)
    if isinstance(value, (int,)):
        return spell_number(rng, value)
    if isinstance(value, str) and value in ("2.5", "0.125", "-1.75", "100.5"):
        return spell_number(rng, value)
    if isinstance(value, str):
        return json.dumps(value)
    if isinstance(value, list):
        return "[" + ",".join(space() + spell(rng, v) + space() for v in value) + "]"
    items = list(value.items())
    rng.shuffle(items)
    return "{" + ",".join(f"{space()}{json.dumps(k)}{space()}:{space()}{spell(rng, v)}" for k, v in items) + "}"


def changed(rng, value):
    if isinstance(value, dict) and value:
        key = rng.choice(list(value))
        return {**value, key: changed(rng, value[key])}
    if isinstance(value, list) and len(value) > 1 and value[0] != value[-1]:
        return list(reversed(value))
    if isinstance(value, bool):
        return not value
    if isinstance(value, int):
        return value + 1
    return {"x": value}


def test_respelled_documents_compare_by_value(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(400):
        value = {"a": random_value(rng), "b": random_value(rng)}
        other = value if rng.random() < 0.5 else changed(rng, value)
        pairs.append((spell(rng, value), spell(rng, other)))
    got = spark.createDataFrame(pairs, "x string, y string").select(json_equal("x", "y")).collect()
    mismatches = [(x, y, g[0]) for (x, y), g in zip(pairs, got) if g[0] != py_json_equal(x, y)]
    assert not mismatches, mismatches[:3]
    assert sum(1 for g in got if g[0]) > 100
