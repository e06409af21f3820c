"""Publishing tables to the catalog so readers never see a half-written table.

Every table this library writes is published in two steps:

1. the rows are written as a new managed Parquet table with a versioned
   physical name (`<name>__v<token>`);
2. the public name is (re)pointed at it with `CREATE OR REPLACE VIEW`, a
   single catalog operation.

Readers of the public name therefore see either the old rows or the new
ones, never a partial write. Rewriting a table from itself (deduplicating
in place) needs no special case, a job stopped at any point leaves the old
version readable, and a rerun drops the unreferenced physical versions a
stopped run left behind. One writer per database is assumed, as for any
catalog table.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

DATA_PROPERTY = "tillroll.data"
VERSION_MARK = "__v"

Listener = Callable[[str, str], None]

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
# A version token is the write time in milliseconds (11 hex digits, so
# tokens sort by age) followed by 5 random hex digits.
_TOKEN_LENGTH = 16
_VERSION_NAME = re.compile(rf"^(?P<family>.+){VERSION_MARK}(?P<token>[0-9a-f]{{{_TOKEN_LENGTH}}})$")


class PublishError(ValueError):
    """Raised before anything is written when a table name is unusable."""


def check_identifier(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise PublishError(f"not a valid table name: {name!r}")
    return name


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def equals_condition(column: str, value: str) -> str:
    """SQL text of `column = value` with the column quoted and the value escaped."""
    return f"{_quote(column)} = {_sql_string(value)}"


def ensure_database(spark: SparkSession, database: str) -> str:
    check_identifier(database)
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    return database


def qualified(database: str, name: str) -> str:
    return f"{_quote(database)}.{_quote(name)}"


def _notify(listener: Listener | None, event: str, name: str) -> None:
    if listener is not None:
        listener(event, name)


def _names(spark: SparkSession, database: str, kind: str, like: str | None = None) -> list[str]:
    """Names of the database's tables or views (`SHOW TABLES` / `SHOW VIEWS`), temporary ones left out.

    Listing names only, without reading each table's metadata, stays safe
    while another job of the same session replaces or drops tables.
    """
    statement = f"SHOW {kind} IN {_quote(database)}" + (f" LIKE {_sql_string(like)}" if like else "")
    column = "viewName" if kind == "VIEWS" else "tableName"
    return [r[column] for r in spark.sql(statement).collect() if not r["isTemporary"]]


def _views_and_tables(spark: SparkSession, database: str) -> tuple[list[str], list[str]]:
    views = set(_names(spark, database, "VIEWS"))
    tables = [t for t in _names(spark, database, "TABLES") if t not in views]
    return sorted(views), tables


_UNKNOWN = object()


def _view_source(spark: SparkSession, database: str, view: str):
    """The physical version a view points at; `_UNKNOWN` when the view is being replaced."""
    try:
        rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, view)}").collect()
    except AnalysisException:
        return _UNKNOWN
    for row in rows:
        if row["key"] == DATA_PROPERTY:
            return row["value"]
    return None


def _new_token() -> str:
    return f"{int(time.time() * 1000):011x}{uuid.uuid4().hex[:5]}"


def _token(table: str) -> str:
    found = _VERSION_NAME.match(table)
    return found.group("token") if found else ""


def version_family(table: str) -> str | None:
    """The public family of a physical version name written by this module, else None."""
    found = _VERSION_NAME.match(table)
    return found.group("family") if found else None


def drop_unreferenced_versions(spark: SparkSession, database: str, family: str | None = None) -> list[str]:
    """Drops physical versions no published view points at (leftovers of stopped runs).

    Only tables named like this module's versions are considered.
    """
    views, tables = _views_and_tables(spark, database)
    candidates = [t for t in tables if version_family(t) is not None and (family is None or version_family(t) == family)]
    if not candidates:
        return []
    referenced = {_view_source(spark, database, v) for v in views}
    if _UNKNOWN in referenced:
        # A view is being replaced right now; decide on the next publish.
        return []
    dropped = []
    for t in candidates:
        if t in referenced:
            continue
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, t)}")
        dropped.append(t)
    return dropped


def _create_table(
    spark: SparkSession, database: str, name: str, schema: StructType, partition_by: Sequence[str], path: str | None = None
) -> None:
    """Declares an empty Parquet table, at `path` if one is given. An overwrite replaces only partitions it has rows for."""
    columns = StructType([StructField(f.name, f.dataType) for f in schema.fields]).toDDL()
    by = ", ".join(_quote(c) for c in partition_by)
    partitioned = f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({by})" if partition_by else ""
    location = f" LOCATION {_sql_string(path)}" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, name)} ({columns}) USING parquet{partitioned}{location}")


def write_version(
    df: DataFrame,
    database: str,
    family: str,
    partition_by: Sequence[str] = (),
    listener: Listener | None = None,
) -> str:
    """Writes the rows as a new physical version of `family`; returns its name.

    The version is in the catalog before its first row is written, so a later
    run finds and drops what a killed write left.
    """
    check_identifier(family)
    physical = f"{family}{VERSION_MARK}{_new_token()}"
    _create_table(df.sparkSession, database, physical, df.schema, partition_by)
    writer = df.write.format("parquet").mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _notify(listener, "writing", family)
    writer.saveAsTable(f"{database}.{physical}")
    _notify(listener, "written", family)
    return physical


def point_view(
    spark: SparkSession,
    database: str,
    name: str,
    physical: str,
    columns: Sequence[str],
    where: str | None = None,
) -> None:
    """Points the public name at a physical version in one catalog operation."""
    check_identifier(name)
    target = qualified(database, name)
    select = ", ".join(_quote(c) for c in columns)
    clause = f" WHERE {where}" if where else ""
    statement = (
        f"CREATE OR REPLACE VIEW {target} TBLPROPERTIES ({_sql_string(DATA_PROPERTY)} = "
        f"{_sql_string(physical)}) AS SELECT {select} FROM {qualified(database, physical)}{clause}"
    )
    try:
        spark.sql(statement)
    except AnalysisException:
        table = spark.catalog.getTable(f"{database}.{name}")
        if table.tableType == "VIEW":
            raise
        raise PublishError(
            f"{database}.{name} is a table this library did not publish; rename or drop it first"
        ) from None


def drop_other_versions(spark: SparkSession, database: str, family: str, keep: str) -> list[str]:
    """Drops the versions of a single-view family older than `keep`.

    Only the public table named like the family points at its versions, so
    no view needs to be inspected. Newer versions are left alone: they
    belong to a publish still in progress, which cleans up after itself.
    """
    dropped = []
    for name in _names(spark, database, "TABLES", like=f"{family}{VERSION_MARK}*"):
        if name == keep or version_family(name) != family or _token(name) > _token(keep):
            continue
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
        dropped.append(name)
    return dropped


def publish_table(
    df: DataFrame,
    database: str,
    name: str,
    listener: Listener | None = None,
) -> str:
    """Replaces the rows and schema of `database.name` with `df`, atomically for readers."""
    spark = df.sparkSession
    ensure_database(spark, database)
    check_identifier(name)
    physical = write_version(df, database, name, listener=listener)
    point_view(spark, database, name, physical, df.columns)
    _notify(listener, "published", name)
    drop_other_versions(spark, database, name, keep=physical)
    return f"{database}.{name}"


def replace_table_as(spark: SparkSession, database: str, name: str, query: str, listener: Listener | None = None) -> str:
    """Replaces a table's rows and schema with the result of a SQL query."""
    return publish_table(spark.sql(query), database, name, listener)


def rewrite_table(
    spark: SparkSession,
    database: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    listener: Listener | None = None,
) -> str:
    """Replaces a table with a transformation of its own rows.

    The new rows are written as a new version before the name switches, so
    the table is never read and overwritten at once and stays readable if
    the transformation fails.
    """
    current = spark.table(qualified(database, name))
    return publish_table(transform(current), database, name, listener)


def publish_views(
    df: DataFrame,
    database: str,
    family: str,
    views: dict[str, tuple[Sequence[str], str | None]],
    partition_by: Sequence[str] = (),
    listener: Listener | None = None,
) -> list[str]:
    """Writes `df` once and points several public names at it.

    `views` maps each public name to the columns it shows and an optional
    SQL filter. All names switch to the new rows together with the write;
    each switch is one catalog operation.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    for name in views:
        check_identifier(name)
    physical = write_version(df, database, family, partition_by=partition_by, listener=listener)
    for name, (columns, where) in views.items():
        point_view(spark, database, name, physical, columns, where)
        _notify(listener, "published", name)
    drop_unreferenced_versions(spark, database, family=family)
    return [f"{database}.{name}" for name in views]


def publish_split(
    df: DataFrame,
    database: str,
    family: str,
    key: str,
    names: dict[str, str],
    listener: Listener | None = None,
) -> dict[str, str]:
    """Writes `df` once, partitioned by `key`, and publishes one table per key value.

    `names` maps each requested key value to its public table name. Every
    requested value gets its table, an empty one when no row carries it.
    The single partitioned write lets each public table read only its own
    partition.
    """
    views = {
        table: (list(df.columns), equals_condition(key, value)) for value, table in names.items()
    }
    publish_views(df, database, family, views, partition_by=[key], listener=listener)
    return {value: f"{database}.{table}" for value, table in names.items()}


def publish_partitioned(
    df: DataFrame, database: str, name: str, partition_by: Sequence[str], listener: Listener | None = None
) -> str:
    """Replaces `database.name` with `df`, stored in one folder per value of `partition_by`.

    Rows of one value are brought together first, so a value has few files;
    adaptive execution splits values with many rows.
    """
    balanced = df.hint("rebalance", *partition_by)
    return publish_views(balanced, database, name, {name: (df.columns, None)}, partition_by, listener)[0]


def partition_columns(spark: SparkSession, database: str, name: str) -> list[str]:
    """The columns that the stored rows of a published table are partitioned by; none if it doesn't exist."""
    if name not in _names(spark, database, "VIEWS", like=name):
        return []
    physical = _view_source(spark, database, name)
    return [c.name for c in spark.catalog.listColumns(f"{database}.{physical}") if c.isPartition]


def replace_partitions(df: DataFrame, database: str, name: str, listener: Listener | None = None) -> None:
    """Replaces the partitions of a published table that `df` has rows for; all others keep their files.

    `df` must not read the table. Each partition changes at once, but not all
    together: a run stopped midway leaves some replaced, and repeating it
    replaces the rest.
    """
    spark = df.sparkSession
    physical = _view_source(spark, database, name)
    stored = spark.table(qualified(database, physical))
    by = partition_columns(spark, database, name)
    _notify(listener, "writing", name)
    df.select(*stored.columns).hint("rebalance", *by).write.mode("overwrite").insertInto(f"{database}.{physical}")
    _notify(listener, "written", name)


def create_sink_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    path: str,
    partition_by: Sequence[str] = (),
) -> str:
    """Declares an external Parquet table at a streaming sink's path.

    The table exists, empty, before the first rows arrive. Reads go
    through the sink's commit log, so files of an unfinished batch are
    never seen.
    """
    ensure_database(spark, database)
    check_identifier(name)
    _create_table(spark, database, name, schema, partition_by, path)
    return f"{database}.{name}"


def table_names(spark: SparkSession, database: str) -> Iterable[str]:
    """Names of the database's tables and views."""
    return _names(spark, database, "TABLES")
