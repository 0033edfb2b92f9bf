"""Readers for the raw and published tables.

Every reader applies an explicit schema, so a column that changes type in an
export fails loudly instead of being re-inferred, and Catalyst can prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoprec.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one named Parquet table of a data folder with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads a headed CSV export with a declared schema (never inferred).

    Columns are matched by the header names, so an export may order them differently; its
    files must share one order. Quoted values may hold line breaks, so a file is read whole
    by one task: large exports come as many files.
    """
    names = spark.read.option("header", True).csv(path).columns
    ordered = StructType([schema[name] for name in names])
    return (
        spark.read.schema(ordered)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .select(*schema.names)
    )


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw export of a folder, as ``<name>.parquet`` or as a headed ``<name>.csv``."""
    if fmt == "csv":
        return read_csv(spark, f"{root.rstrip('/')}/{name}.csv", schemas.TABLES[name])
    return read_table(spark, root, name)


def read_item_properties(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Both property exports appended by column name; repeated rows are kept."""
    part1 = read_raw(spark, root, "item_props_part1", fmt)
    part2 = read_raw(spark, root, "item_props_part2", fmt)
    return union_property_parts(part1, part2)


def union_property_parts(*parts: DataFrame) -> DataFrame:
    """Appends property exports by column name (the exports order columns differently)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select("timestamp", "itemid", "property", "value")
