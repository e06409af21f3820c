"""The difference of two JSON trees as a patch (RFC 6902).

Trees have any depth, which column expressions can't follow, so this runs in
Python on Arrow batches.
"""

from __future__ import annotations

import json
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def read_json(text: str) -> Any:
    """A JSON value whose numbers keep every digit."""
    return json.loads(text, parse_float=Decimal)


def write_json(value: Any) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{write_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(write_json, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value, ensure_ascii=False)


def same_json(a: Any, b: Any) -> bool:
    """Equal as JSON values: numbers by value, true and false only to themselves."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_json(v, b[k]) for k, v in a.items())
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same_json, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def difference(reported: Any, declared: Any) -> list[dict]:
    """Operations that turn the reported value into the declared one, by path.

    Objects are compared member by member at every depth, everything else is
    replaced whole.
    """
    found, open_pairs = [], [("", reported, declared)]
    while open_pairs:
        path, old, new = open_pairs.pop()
        if not (isinstance(old, dict) and isinstance(new, dict)):
            if not same_json(old, new):
                found.append({"op": "replace", "path": path, "value": new})
            continue
        for key in old.keys() | new.keys():
            below = f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
            if key not in new:
                found.append({"op": "remove", "path": below})
            elif key not in old:
                found.append({"op": "add", "path": below, "value": new[key]})
            else:
                open_pairs.append((below, old[key], new[key]))
    return sorted(found, key=lambda operation: operation["path"])


@F.pandas_udf(StringType())
def drift_patch(reported: pd.Series, declared: pd.Series, policy_change: pd.Series, policy: pd.Series) -> pd.Series:
    """The patch from reported to declared properties, then the policy's change (`add`, `remove`, `replace` or NULL).

    All texts must be valid JSON; only the policy may be NULL.
    """

    def patch(old: str, new: str, change: str | None, new_policy: str | None) -> str:
        operations = difference(read_json(old), read_json(new))
        if change:
            value = {} if change == "remove" else {"value": read_json(new_policy)}
            operations.append({"op": change, "path": "/Policy"} | value)
        return write_json(operations)

    return pd.Series([patch(*row) for row in zip(reported, declared, policy_change, policy, strict=True)], dtype=object)
