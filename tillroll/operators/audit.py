"""Audits that explain a difference: what to patch, who gained rights, which version a capture shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.jsonpatch import drift_patch
from tillroll.functions.jsonvalues import json_is_malformed, parse_json_strict, policy_equal
from tillroll.functions.policyscope import policy_scope
from tillroll.operators import config as ops
from tillroll.operators.asof import with_latest_event


def drift_patches(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Per drifted resource, the JSON patch that turns its reported configuration into the declared one.

    Properties are compared at every depth; a differing policy is one last
    operation at /Policy. Resources with invalid JSON on either side or without
    reported properties have no patch.
    """
    drifted = ops.drift(desired, current).where(F.col("status") == ops.DRIFTED)
    for column in ("properties", "policy", "cur_properties", "cur_policy"):
        drifted = drifted.where(~json_is_malformed(column))
    change = F.when(F.col("cur_policy").isNull(), "add").when(F.col("policy").isNull(), "remove").otherwise("replace")
    policy_change = F.when(~ops.same_policy("policy", "cur_policy"), change)
    return drifted.where("properties IS NOT NULL AND cur_properties IS NOT NULL").select(
        "resource_id", drift_patch("cur_properties", "properties", policy_change, "policy").alias("patch")
    )


def policy_scopes(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Per declared policy that is also reported, both valid JSON, how much the reported one grants next to it."""
    both = ops.with_current(desired, current).where("policy IS NOT NULL AND cur_policy IS NOT NULL")
    comparable = both.where(policy_equal("policy", "cur_policy").isNotNull())
    return comparable.select("resource_id", policy_scope("policy", "cur_policy").alias("scope"))


def capture_audit(actual: DataFrame, changes: DataFrame) -> DataFrame:
    """Per capture, the logged version that was valid at its time and whether the capture shows it.

    status: `unlogged` before the resource's first logged change, `deleted`
    after a delete, `same` when properties and policy equal the version's, else
    `different`. Repeated captures and redelivered changes count once.
    """
    key = ["resource_type", "identifier"]
    captures = ops.latest_per_key(actual, [*key, "captured_at"], ["properties"], [*key, "captured_at", "properties", "policy"])
    logged = ops.change_keys(changes).where(F.col("action").isin("create", "update", "delete"))
    events = logged.select(*key, F.col("changed_at").alias("at"), "change_id", "action", "properties", "policy")
    met = with_latest_event(captures.withColumn("at", F.col("captured_at")), events, key, "at").select(
        *key, "captured_at", "properties", "policy", "latest.change_id", "latest.action",
        F.col("latest.properties").alias("logged_properties"), F.col("latest.policy").alias("logged_policy"),
    )
    same = ops.same_properties("properties", "logged_properties") & ops.same_policy("policy", "logged_policy")
    status = F.when(F.col("action").isNull(), "unlogged").when(F.col("action") == "delete", "deleted").when(same, "same").otherwise("different")
    version = F.when(F.col("action") != "delete", F.col("change_id"))
    return met.select(*key, "captured_at", version.alias("change_id"), status.alias("status"))


def access_review(desired: DataFrame, current: DataFrame, requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per user, declared group and permission that the group's current assignments give: how many give it.

    `current` has one row per reported resource. An assignment gives the
    strings in its JSON list of permissions, each once; anything else gives
    nothing.
    """
    listed = F.try_variant_get(parse_json_strict("permissions"), "$", "array<variant>")
    strings = F.filter(listed, lambda v: F.schema_of_variant(v) == "STRING")
    permissions = F.array_distinct(F.transform(strings, lambda v: F.try_variant_get(v, "$", "string")))
    given = (
        ops.permission_assignments(desired, current)
        .select("group_id", F.explode(permissions).alias("permission"))
        .groupBy("group_id", "permission")
        .agg(F.count("*").alias("n_assignments"))
    )
    groups = desired.where(F.col("resource_type") == "group").select(
        F.col("resource_id").alias("group_id"), F.col("resource_name").alias("group_name"), "account_id"
    )
    members = groups.join(ops.requested_members(requests, users), ["group_name", "account_id"])
    return members.join(given, "group_id").select("user_id", "group_id", "permission", "user_name", "active", "n_assignments")
