"""Reading the source tables and the customer CSV drop."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import blank_to_null

# Header of the customer CSV drop, in file order.
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "state",
    "city",
    "postcode",
    "street",
    "loyalty_segment",
    "units_purchased",
    "valid_from",
    "valid_to",
)

CUSTOMER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CUSTOMER_COLUMNS])

# Options of the CSV dialect the drop uses: a header line, fields quoted
# with double quotes and quotes doubled inside them, nothing trimmed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def source_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as Parquet at `<source_dir>/<name>.parquet`."""
    return spark.read.parquet(source_path(source_dir, name))


def blanks_to_nulls(df: DataFrame) -> DataFrame:
    """Every string column with empty strings turned into NULL, as a CSV reader gives them."""
    exprs = {
        f.name: blank_to_null(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(exprs) if exprs else df


def read_customers(spark: SparkSession, source_dir: str, states=None) -> DataFrame:
    """The customer drop as the loader reads it: all text, empty strings as NULL.

    With `states`, only customers whose raw state is one of them are read;
    the condition is on the stored column, so it reaches the Parquet scan.
    """
    customers = read_source(spark, source_dir, "customer_drop")
    if states is not None:
        customers = customers.where(F.col("state").isin(list(states)))
    return blanks_to_nulls(customers)


def exact_names(spark: SparkSession) -> SparkSession:
    """A session on the same catalog that tells column names apart by case, as the header check must."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def read_csv_drop(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Reads a directory of CSV files that each start with a header line.

    Every file's header must name the schema's columns in order and case; a
    file whose header differs fails the read instead of being misread by
    position. Store the rows before joining them: the check holds in the
    session that the result belongs to. Empty fields become NULL; outer spaces and tabs are kept.
    `multi_line` allows quoted fields with line breaks, at the cost of
    reading each file in one task.
    """
    reader = exact_names(spark).read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return blanks_to_nulls(reader.csv(path))


def read_customer_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Reads the customer CSV drop with its fixed ten-column text schema."""
    return read_csv_drop(spark, path, CUSTOMER_SCHEMA, multi_line)


def read_csv_rows(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Every row of a directory of CSV files, sound or not, header lines included.

    Columns: those of the schema by position, is_whole (the row has as many
    fields as the schema), raw (the text of a row that isn't whole), file_name
    and place (ascending within a file, not by one). Store the rows before
    counting them: a reader that leaves out columns doesn't notice short rows.
    """
    options = CSV_OPTIONS | {"header": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "raw"}
    reader = spark.read.options(**options).schema(T.StructType([*schema.fields, T.StructField("raw", T.StringType())]))
    rows = reader.option("multiLine", multi_line).csv(path)
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return blanks_to_nulls(
        rows.select("*", F.col("raw").isNull().alias("is_whole"), F.col("_metadata.file_name").alias("file_name"), place.alias("place"))
    )


# Schemas of the source tables, needed up front when they are read as streams.
SALE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("total_price", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PROMO_INFO_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("promo_code", T.StringType()),
            T.StructField("promo_disc", T.DoubleType()),
            T.StructField("promo_qty", T.LongType()),
        ]
    )
)

SALES_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_number", T.LongType()),
        T.StructField("order_datetime", T.StringType()),
        T.StructField("number_of_line_items", T.StringType()),
        T.StructField("promo_info", PROMO_INFO_TYPE),
    ]
)

CONFIG_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("properties", T.StringType()),
        T.StructField("policy", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)
