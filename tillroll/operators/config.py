"""Configuration audit: declared resources against the provider's reported state.

The desired manifest (`config_desired`), provider snapshots
(`config_actual`) and a change log (`config_changes`) are ordinary tables,
so every audit is a join, an anti join or a per-key aggregation. Per-key
"latest row" reductions use `max(struct(...))`, which aggregates partially
on each partition before the shuffle, so a resource captured millions of
times never lands in one task as a group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.jsonvalues import (
    json_equal,
    json_is_malformed,
    json_number_at,
    json_string_at,
    json_value_at,
    parse_json_strict,
    patch_document,
    policies_by_name,
    policy_equal,
)

ACTUAL_COLUMNS = (
    "identifier",
    "resource_type",
    "account_id",
    "region",
    "properties",
    "policy",
    "arn",
    "captured_at",
)

REPORT_COLUMNS = ("resource_id", "resource_type", "resource_name", "status")

CONFIG_COLUMNS = ("resource_type", "identifier", "properties", "policy")

# The provider names external locations with underscores where the
# manifest uses hyphens.
UNDERSCORED_TYPES = ("external_location",)

IN_SYNC, DRIFTED, MISSING = "in_sync", "drifted", "missing"

# The message type of a change to a group in the SCIM protocol (RFC 7644).
PATCH_SCHEMAS = '["urn:ietf:params:scim:api:messages:2.0:PatchOp"]'

# Name of the table holding the current configuration.
CONFIG_TABLE = "configuration"


def provider_name(resource_type: Column | str, name: Column | str) -> Column:
    """The identifier the provider reports for a declared name."""
    resource_type = F.col(resource_type) if isinstance(resource_type, str) else resource_type
    name = F.col(name) if isinstance(name, str) else name
    return F.when(resource_type.isin(*UNDERSCORED_TYPES), F.translate(name, "-", "_")).otherwise(name)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the row greatest by `order`, with `columns`.

    Computed as `max(struct(order..., columns...))` so the reduction is
    partial on every partition before the shuffle.
    """
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    reduced = df.groupBy(*keys).agg(best)
    return reduced.select(*[F.col(k) for k in keys], *[F.col("__best")[c].alias(c) for c in order + rest]).select(
        *columns
    )


def latest_actual(actual: DataFrame) -> DataFrame:
    """The current capture of every reported (resource_type, identifier)."""
    return latest_per_key(actual, ["resource_type", "identifier"], ["captured_at"], list(ACTUAL_COLUMNS))


def desired_keys(desired: DataFrame) -> DataFrame:
    """Declared resources with the provider identifier they should carry."""
    return desired.withColumn("match_name", provider_name("resource_type", "resource_name"))


def existence(desired: DataFrame, actual: DataFrame) -> DataFrame:
    """Per declared resource, the number of reported rows matching it (every capture counted)."""
    counts = actual.groupBy("resource_type", "identifier").agg(F.count(F.lit(1)).alias("n_actual"))
    d = desired_keys(desired)
    joined = d.join(
        counts,
        (d["resource_type"] == counts["resource_type"]) & (d["match_name"] == counts["identifier"]),
        "left",
    )
    n = F.coalesce(counts["n_actual"], F.lit(0)).cast("bigint")
    return joined.select(d["resource_id"], d["resource_type"], d["resource_name"], n.alias("n_actual"), (n > 0).alias("exists"))


def external_location_match(desired: DataFrame, actual: DataFrame) -> DataFrame:
    """Declared external locations, their underscore name and matching reported rows."""
    d = desired.where(F.col("resource_type") == "external_location").select(
        "resource_id", "resource_name", F.translate("resource_name", "-", "_").alias("location_name")
    )
    counts = (
        actual.where(F.col("resource_type") == "external_location")
        .groupBy(F.col("identifier").alias("location_name"))
        .agg(F.count(F.lit(1)).alias("n_actual"))
    )
    joined = d.join(counts, "location_name", "left")
    n = F.coalesce("n_actual", F.lit(0)).cast("bigint")
    return joined.select("resource_id", "resource_name", "location_name", n.alias("n_actual"), (n > 0).alias("exists"))


def with_current(desired: DataFrame, current: DataFrame, how: str = "inner") -> DataFrame:
    """Declared resources joined to the current row of their provider resource.

    `current` has one row per (resource_type, identifier); its columns come
    back prefixed with `cur_`.
    """
    d = desired_keys(desired)
    c = current.select(*[F.col(x).alias(f"cur_{x}") for x in current.columns])
    return d.join(
        c,
        (d["resource_type"] == c["cur_resource_type"]) & (d["match_name"] == c["cur_identifier"]),
        how,
    )


def properties_equal(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Per matched declared resource: are the properties equal as JSON values?"""
    m = with_current(desired, current)
    return m.select("resource_id", json_equal("properties", "cur_properties").alias("properties_equal"))


def policies_equal(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Per declared policy whose current capture also has one: do they grant the same?"""
    m = with_current(desired, current).where(F.col("policy").isNotNull() & F.col("cur_policy").isNotNull())
    return m.select("resource_id", policy_equal("policy", "cur_policy").alias("policy_equal"))


def role_policy_drift(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Per declared role, its named policies labelled missing, added, same or changed at the provider.

    A policy's statements are grouped by their name (`Sid`). Roles with a
    malformed policy on either side are left out.
    """
    roles = with_current(desired.where(F.col("resource_type") == "role"), current).select(
        "resource_id", policies_by_name("policy").alias("declared"), policies_by_name("cur_policy").alias("reported")
    )
    names = F.array_union(F.map_keys("declared"), F.map_keys("reported"))
    here, there = F.element_at("declared", F.col("policy_name")), F.element_at("reported", F.col("policy_name"))
    status = (
        F.when(there.isNull(), "missing").when(here.isNull(), "added").when(here == there, "same").otherwise("changed")
    )
    return roles.withColumn("policy_name", F.explode(names)).select("resource_id", "policy_name", status.alias("status"))


def same_properties(a: str, b: str) -> Column:
    """Whether two columns hold JSON-equal values; false for NULL or invalid text."""
    return F.coalesce(json_equal(a, b), F.lit(False))


def same_policy(a: str, b: str) -> Column:
    """Whether two columns both hold no policy or policies that grant the same; false for invalid text."""
    return (F.col(a).isNull() & F.col(b).isNull()) | F.coalesce(policy_equal(a, b), F.lit(False))


def drift(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Every declared resource labelled missing, drifted or in_sync, with its current row.

    in_sync needs JSON-equal properties and either no policy on both sides
    or policy-equal policies; invalid JSON on either side is drift.
    """
    m = with_current(desired, current, "left")
    properties_ok = same_properties("properties", "cur_properties")
    status = (
        F.when(F.col("cur_identifier").isNull(), F.lit(MISSING))
        .when(properties_ok & same_policy("policy", "cur_policy"), F.lit(IN_SYNC))
        .otherwise(F.lit(DRIFTED))
    )
    return m.withColumn("status", status)


def drift_report(desired: DataFrame, current: DataFrame) -> DataFrame:
    return drift(desired, current).select(*REPORT_COLUMNS)


def drift_summary(report: DataFrame) -> DataFrame:
    return report.groupBy("resource_type", "status").agg(F.count(F.lit(1)).alias("n_resources"))


def exports(desired: DataFrame, current: DataFrame) -> DataFrame:
    """In-sync declared resources with the identifier and arn of their current capture."""
    d = drift(desired, current).where(F.col("status") == IN_SYNC)
    return d.select("resource_id", "resource_name", F.col("cur_identifier").alias("identifier"), F.col("cur_arn").alias("arn"))


def _declared(desired: DataFrame) -> DataFrame:
    return desired_keys(desired).select("resource_type", F.col("match_name").alias("identifier")).distinct()


def unmanaged(current: DataFrame, desired: DataFrame) -> DataFrame:
    """Reported resources no manifest entry declares."""
    return current.join(_declared(desired), ["resource_type", "identifier"], "left_anti").select(
        "resource_type", "identifier", "account_id", "captured_at"
    )


def teardown(current: DataFrame, desired: DataFrame) -> DataFrame:
    """The configuration without every declared resource."""
    return current.select(*CONFIG_COLUMNS).join(_declared(desired), ["resource_type", "identifier"], "left_anti")


def change_keys(changes: DataFrame) -> DataFrame:
    """Change rows keyed like the configuration: (resource_type, identifier)."""
    return changes.withColumn("identifier", provider_name("resource_type", "resource_name"))


def apply_deletes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The configuration without resources a delete change names."""
    removals = change_keys(changes).where(F.col("action") == "delete").select("resource_type", "identifier").distinct()
    return current.select(*CONFIG_COLUMNS).join(removals, ["resource_type", "identifier"], "left_anti")


def deciding_changes(changes: DataFrame, actions: tuple[str, ...]) -> DataFrame:
    """Per key, the change with the greatest (changed_at, change_id) among `actions`."""
    keyed = change_keys(changes).where(F.col("action").isin(*actions))
    return latest_per_key(
        keyed,
        ["resource_type", "identifier"],
        ["changed_at", "change_id"],
        ["resource_type", "identifier", "changed_at", "change_id", "action", "properties", "policy"],
    )


def merge_changes(current: DataFrame, deciding: DataFrame) -> DataFrame:
    """Start rows overlaid with deciding changes; deletes remove their key.

    Keys with a deciding create or update take its properties and policy
    (a NULL policy replaces) and its change_id as last_change_id.
    """
    start = current.select(*CONFIG_COLUMNS)
    d = deciding.select(
        "resource_type",
        "identifier",
        F.col("action").alias("chg_action"),
        F.col("properties").alias("chg_properties"),
        F.col("policy").alias("chg_policy"),
        F.col("change_id").alias("chg_id"),
    )
    merged = start.join(d, ["resource_type", "identifier"], "full_outer")
    has_change = F.col("chg_id").isNotNull()
    return merged.where(F.coalesce(F.col("chg_action") != "delete", F.lit(True))).select(
        "resource_type",
        "identifier",
        F.when(has_change, F.col("chg_properties")).otherwise(F.col("properties")).alias("properties"),
        F.when(has_change, F.col("chg_policy")).otherwise(F.col("policy")).alias("policy"),
        F.col("chg_id").alias("last_change_id"),
    )


def apply_upserts(current: DataFrame, changes: DataFrame) -> DataFrame:
    return merge_changes(current, deciding_changes(changes, ("create", "update")))


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    return merge_changes(current, deciding_changes(changes, ("create", "update", "delete")))


def reconcile(labelled: DataFrame, current: DataFrame) -> DataFrame:
    """The configuration brought to the manifest, by the declared resources that `drift` labelled.

    Missing and drifted declared resources are written with the declared
    texts (`changed` true); everything else keeps its current values.
    """
    writes = labelled.where(F.col("status") != IN_SYNC).select(
        "resource_type",
        F.col("match_name").alias("identifier"),
        F.col("properties").alias("new_properties"),
        F.col("policy").alias("new_policy"),
        F.lit(True).alias("changed"),
    )
    merged = current.select(*CONFIG_COLUMNS).join(writes, ["resource_type", "identifier"], "full_outer")
    changed = F.coalesce("changed", F.lit(False))
    return merged.select(
        "resource_type",
        "identifier",
        F.when(changed, F.col("new_properties")).otherwise(F.col("properties")).alias("properties"),
        F.when(changed, F.col("new_policy")).otherwise(F.col("policy")).alias("policy"),
        changed.alias("changed"),
    )


def requested_members(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The users whose account and exact login were requested for a group: group_name and the user's columns, each once."""
    asked = requests.select("group_name", "account_id", "user_name").distinct()
    return asked.join(users.dropDuplicates(["user_id"]), ["account_id", "user_name"])


def group_members(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Per requested (group, account): JSON list of the requested users' ids.

    A user belongs when its account and exact login were requested for the
    group; each user id once, ascending; `[]` when nobody matches.
    """
    req = requests.select("group_name", "account_id", "user_name")
    groups = req.select("group_name", "account_id").distinct()
    pairs = req.distinct().join(users.select("account_id", "user_name", "user_id"), ["account_id", "user_name"])
    ids = pairs.groupBy("group_name", "account_id").agg(F.array_sort(F.collect_set("user_id")).alias("ids"))
    joined = groups.join(ids, ["group_name", "account_id"], "left")
    members = F.coalesce(F.col("ids"), F.array().cast("array<bigint>"))
    return joined.select(
        "group_name",
        "account_id",
        F.to_json(F.transform(members, lambda i: F.struct(i.alias("value")))).alias("members"),
        F.size(members).cast("bigint").alias("n_members"),
    )


def filter_json_path(df: DataFrame, column: str, path: str, value) -> DataFrame:
    """Rows whose JSON text holds `value` at `path` (strings exactly, numbers by value)."""
    if isinstance(value, bool):
        found = F.try_variant_get(parse_json_strict(column), path, "variant")
        return df.where((F.schema_of_variant(found) == "BOOLEAN") & (F.try_variant_get(found, "$", "boolean") == value))
    if isinstance(value, (int, float)):
        exact = Decimal(str(value))
        scale = min(37, max(6, -exact.as_tuple().exponent))
        return df.where(json_number_at(column, path, scale) == F.lit(str(exact)).try_cast(f"decimal(38,{scale})"))
    return df.where(json_string_at(column, path) == F.lit(value))


def workspace_urls(desired: DataFrame, prefix: str = "https://", suffix: str = ".cloud.example.test") -> DataFrame:
    """Declared workspaces with their deployment name and the web address built from it."""
    ws = desired.where(F.col("resource_type") == "workspace")
    name = json_string_at("properties", "$.deployment_name")
    return ws.select(
        "resource_id",
        name.alias("deployment_name"),
        F.concat(F.lit(prefix), name, F.lit(suffix)).alias("workspace_url"),
    )


def patches(desired: DataFrame) -> DataFrame:
    """Per declared resource, the JSON patch list setting its properties, policy and tags."""
    return desired.select("resource_id", patch_document("properties", "policy", "tags").alias("patch"))


def permission_assignments(desired: DataFrame, actual: DataFrame) -> DataFrame:
    """Reported permission assignments whose principal id names a declared group."""
    groups = desired.where(F.col("resource_type") == "group").select(
        F.col("resource_id").alias("group_id"), F.col("resource_id").cast("decimal(38,6)").alias("__group_key")
    )
    assigned = actual.where(F.col("resource_type") == "permission_assignment").select(
        "identifier",
        "captured_at",
        json_number_at("properties", "$.principal.principal_id").alias("__principal"),
        json_value_at("properties", "$.permissions").alias("permissions"),
    )
    joined = assigned.join(groups, F.col("__principal") == F.col("__group_key"))
    return joined.select("group_id", "identifier", "captured_at", "permissions")


def malformed_cells(desired: DataFrame, actual: DataFrame, changes: DataFrame) -> DataFrame:
    """Every configuration value that is not one valid JSON value, with where it came from.

    Columns: source (`desired`, `actual` or `changes`), resource_type, name,
    column_name and the raw value.
    """

    def cells(df: DataFrame, source: str, name: str, columns: tuple[str, ...]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        return df.select(
            F.lit(source).alias("source"), "resource_type", F.col(name).alias("name"), F.explode(pairs).alias("cell")
        ).select("source", "resource_type", "name", "cell.column_name", "cell.value")

    stacked = (
        cells(desired, "desired", "resource_name", ("properties", "policy", "tags"))
        .unionByName(cells(actual, "actual", "identifier", ("properties", "policy")))
        .unionByName(cells(changes, "changes", "resource_name", ("properties", "policy")))
    )
    return stacked.where(json_is_malformed("value"))


def malformed_counts(cells: DataFrame) -> DataFrame:
    """Malformed values counted per (source, resource_type, name, column)."""
    return cells.groupBy("source", "resource_type", "name", "column_name").agg(F.count(F.lit(1)).alias("n_rows"))


def malformed_json(desired: DataFrame, actual: DataFrame, changes: DataFrame) -> DataFrame:
    return malformed_counts(malformed_cells(desired, actual, changes))


def config_history(changes: DataFrame) -> DataFrame:
    """Every version a resource's configuration had, with the time it held.

    Of several changes at one time the one with the greatest change_id counts.
    A delete ends the version before it and starts none.
    """
    keyed = change_keys(changes).where(F.col("action").isin("create", "update", "delete"))
    columns = ["resource_type", "identifier", "change_id", "action", "properties", "policy", "changed_at"]
    counted = latest_per_key(keyed, ["resource_type", "identifier", "changed_at"], ["change_id"], columns)
    following = F.lead("changed_at").over(Window.partitionBy("resource_type", "identifier").orderBy("changed_at"))
    return (
        counted.withColumn("valid_to", following)
        .where(F.col("action") != "delete")
        .select(*columns[:3], "properties", "policy", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def group_patches(desired: DataFrame, members: DataFrame) -> DataFrame:
    """Per declared group with requested members, the patch that replaces its member list.

    `members` holds the JSON member list of each (group_name, account_id).
    """
    groups = desired.where(F.col("resource_type") == "group").select(
        F.col("resource_id").alias("group_id"), F.col("resource_name").alias("group_name"), "account_id"
    )
    operations = F.concat(F.lit('[{"op":"replace","path":"members","value":'), "members", F.lit("}]"))
    return groups.join(members, ["group_name", "account_id"]).select(
        "group_id", "account_id", F.lit(PATCH_SCHEMAS).alias("schemas"), operations.alias("operations")
    )


def storage_exports(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Identifier and arn of declared storage configurations whose reported row names the same bucket."""
    bucket = json_string_at("properties", "$.root_bucket_info.bucket_name").alias("bucket_name")
    of_type = F.col("resource_type") == "storage_configuration"
    declared = desired.where(of_type).select("resource_id", F.col("resource_name").alias("identifier"), "account_id", bucket)
    reported = current.where(of_type).select("identifier", "account_id", "arn", bucket)
    return declared.join(reported, ["identifier", "account_id", "bucket_name"]).select(
        "resource_id", "bucket_name", "identifier", "arn"
    )
