"""Configuration audit jobs over `config_desired`, `config_actual`, `config_changes`,
`account_users` and `group_requests` stored as Parquet in `source_dir`.

Jobs that change the configuration publish the result as the table
`configuration` in `database`; quarantine jobs publish their own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit
from tillroll.operators import config as ops
from tillroll.sources import catalog
from tillroll.sources.catalog import Listener
from tillroll.sources.tables import read_source

CONFIG_DATABASE = "config_audit"
CONFIG_TABLE = ops.CONFIG_TABLE


def _desired(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "config_desired")


def _actual(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "config_actual")


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "config_changes")


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.latest_actual(_actual(spark, source_dir))


def _store(df: DataFrame, database: str, name: str, listener: Listener | None) -> DataFrame:
    catalog.publish_table(df, database, name, listener)
    return df.sparkSession.table(catalog.qualified(database, name))


def latest_actual_config(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current capture of each reported resource, all eight columns."""
    return _current(spark, source_dir)


def resource_existence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declared resource, the count of matching reported rows; zero means missing."""
    return ops.existence(_desired(spark, source_dir), _actual(spark, source_dir))


def external_location_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared external locations matched to reported ones by the underscore rule."""
    return ops.external_location_match(_desired(spark, source_dir), _actual(spark, source_dir))


def config_json_equal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per matched declared resource, whether reported properties equal the declared ones."""
    return ops.properties_equal(_desired(spark, source_dir), _current(spark, source_dir))


def policy_equal_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declared policy, whether the reported policy grants the same."""
    return ops.policies_equal(_desired(spark, source_dir), _current(spark, source_dir))


def drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared resource labelled missing, drifted or in_sync."""
    return ops.drift_report(_desired(spark, source_dir), _current(spark, source_dir))


def role_policy_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which named policies of each declared role are missing, changed or added at the provider."""
    return ops.role_policy_drift(_desired(spark, source_dir), _current(spark, source_dir))


def drift_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared resources counted per type and drift status."""
    return ops.drift_summary(drift_report(spark, source_dir))


def resource_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider identifier and arn of every in-sync declared resource."""
    return ops.exports(_desired(spark, source_dir), _current(spark, source_dir))


def unmanaged_resources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported resources that no manifest entry declares."""
    return ops.unmanaged(_current(spark, source_dir), _desired(spark, source_dir))


def teardown_config(
    spark: SparkSession, source_dir: str, database: str = CONFIG_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Stores the configuration without every declared resource."""
    result = ops.teardown(_current(spark, source_dir), _desired(spark, source_dir))
    return _store(result, database, CONFIG_TABLE, listener)


def apply_config_deletes(
    spark: SparkSession, source_dir: str, database: str = CONFIG_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Stores the configuration without the resources delete changes name."""
    result = ops.apply_deletes(_current(spark, source_dir), _changes(spark, source_dir))
    return _store(result, database, CONFIG_TABLE, listener)


def apply_config_upserts(
    spark: SparkSession, source_dir: str, database: str = CONFIG_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Stores the configuration with create and update changes merged in."""
    result = ops.apply_upserts(_current(spark, source_dir), _changes(spark, source_dir))
    return _store(result, database, CONFIG_TABLE, listener)


def apply_config_changes(
    spark: SparkSession, source_dir: str, database: str = CONFIG_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Stores the configuration after the whole change log, latest change per key deciding.

    The result is recomputed from the starting capture and the full log, so
    a rerun, or a run after a stop, cannot apply a change twice.
    """
    result = ops.apply_changes(_current(spark, source_dir), _changes(spark, source_dir))
    return _store(result, database, CONFIG_TABLE, listener)


def reconcile_to_desired(
    spark: SparkSession, source_dir: str, database: str = CONFIG_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Writes every missing or drifted declared resource into the configuration.

    The labelled resources are stored first; `drift_before_reconcile` shows
    their status, and the configuration is built from them.
    """
    current = _current(spark, source_dir)
    labelled = ops.drift(_desired(spark, source_dir), current).select(*ops.REPORT_COLUMNS, "match_name", "properties", "policy")
    catalog.ensure_database(spark, database)
    name = "drift_before_reconcile"
    stored = catalog.write_version(labelled, database, name, listener=listener)
    catalog.point_view(spark, database, name, stored, ops.REPORT_COLUMNS)
    catalog.drop_other_versions(spark, database, name, keep=stored)
    result = ops.reconcile(spark.table(catalog.qualified(database, stored)), current)
    return _store(result, database, CONFIG_TABLE, listener)


def group_member_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per requested group and account, the JSON member list of requested users."""
    return ops.group_members(read_source(spark, source_dir, "group_requests"), read_source(spark, source_dir, "account_users"))


def workspace_urls(
    spark: SparkSession, source_dir: str, prefix: str = "https://", suffix: str = ".cloud.example.test"
) -> DataFrame:
    """Declared workspaces with deployment name and web address."""
    return ops.workspace_urls(_desired(spark, source_dir), prefix, suffix)


def patch_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declared resource, the JSON patch list for its properties, policy and tags."""
    return ops.patches(_desired(spark, source_dir))


def permission_assignments_for_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported permission assignments naming each declared group as principal."""
    return ops.permission_assignments(_desired(spark, source_dir), _actual(spark, source_dir))


def malformed_config_json(
    spark: SparkSession, source_dir: str, database: str = CONFIG_DATABASE, listener: Listener | None = None
) -> DataFrame:
    """Quarantines configuration values that are not valid JSON and counts them.

    The malformed values, with source, type, name and column, are stored as
    `config_json_quarantine`; the result counts them per source, type, name
    and column.
    """
    cells = ops.malformed_cells(_desired(spark, source_dir), _actual(spark, source_dir), _changes(spark, source_dir))
    quarantined = _store(cells, database, "config_json_quarantine", listener)
    return ops.malformed_counts(quarantined)


def config_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which configuration each resource had at any time, from the change log."""
    return ops.config_history(_changes(spark, source_dir))


def group_membership_patches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declared group with requested members, the patch replacing its member list."""
    return ops.group_patches(_desired(spark, source_dir), group_member_lists(spark, source_dir))


def storage_configuration_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider identifiers of declared storage configurations, found by their bucket name."""
    return ops.storage_exports(_desired(spark, source_dir), _current(spark, source_dir))


def drift_patches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per drifted resource, the JSON patch that changes only what differs from the manifest."""
    return audit.drift_patches(_desired(spark, source_dir), _current(spark, source_dir))


def policy_scopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the reported policy of each declared one grants more, less or the same."""
    return audit.policy_scopes(_desired(spark, source_dir), _current(spark, source_dir))


def capture_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which logged version each provider capture should have shown, and whether it did."""
    return audit.capture_audit(_actual(spark, source_dir), _changes(spark, source_dir))


def access_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who hold workspace permissions through a declared group, inactive ones included."""
    requests, users = read_source(spark, source_dir, "group_requests"), read_source(spark, source_dir, "account_users")
    return audit.access_review(_desired(spark, source_dir), _current(spark, source_dir), requests, users)
