"""Plain-Python reference semantics for JSON values and access policies, used by the tests."""

import json
from collections import Counter
from decimal import Decimal


def _reject_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def strict_load(text):
    if text is None:
        return None, False
    try:
        value = json.loads(
            text, object_pairs_hook=_reject_duplicates, parse_constant=_reject_constant, parse_float=Decimal, parse_int=Decimal
        )
        return value, True
    except ValueError:
        return None, False


def tagged(v):
    if isinstance(v, bool):
        return ("b", v)
    if v is None:
        return ("z",)
    if isinstance(v, Decimal):
        return ("n", v.normalize())
    if isinstance(v, str):
        return ("s", v)
    if isinstance(v, list):
        return ("a", tuple(tagged(x) for x in v))
    return ("o", tuple(sorted((k, tagged(x)) for k, x in v.items())))


def py_json_equal(a, b):
    va, oka = strict_load(a)
    vb, okb = strict_load(b)
    if not (oka and okb):
        return None
    return tagged(va) == tagged(vb)


def _statement_value(v):
    if isinstance(v, str):
        return ("S", tuple(sorted([v])))
    if isinstance(v, list) and v and all(isinstance(x, str) for x in v):
        return ("S", tuple(sorted(v)))
    return ("J", tagged(v))


def _statement(s):
    if not isinstance(s, dict):
        return ("J", tagged(s))
    return tuple(sorted((k, _statement_value(v)) for k, v in s.items()))


def py_policy_equal(a, b):
    va, oka = strict_load(a)
    vb, okb = strict_load(b)
    if not (oka and okb):
        return None

    def canon(p):
        if not isinstance(p, dict):
            return ("J", tagged(p))
        others = tuple(sorted((k, tagged(v)) for k, v in p.items() if k != "Statement"))
        if "Statement" not in p:
            return (others, None)
        stmts = p["Statement"] if isinstance(p["Statement"], list) else [p["Statement"]]
        return (others, tuple(sorted(Counter(_statement(s) for s in stmts).items())))

    return canon(va) == canon(vb)
