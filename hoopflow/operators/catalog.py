"""Catalog tables of the three stored tables, and discovery of the raw
documents' nested structure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from hoopflow.operators.sinks import JDBC_TABLES
from hoopflow.schemas import STORED, VARCHAR_WIDTHS


def table_ddl(name: str) -> str:
    """Column definitions of stored table ``name``: text columns as
    ``VARCHAR(n)`` of the database widths, the rest as their Spark types."""
    widths = VARCHAR_WIDTHS[name]
    cols = [
        f"{f.name} VARCHAR({widths[f.name]})" if f.name in widths else f"{f.name} {f.dataType.simpleString().upper()}"
        for f in STORED[name].fields
    ]
    return ", ".join(cols)


def create_tables(spark: SparkSession, location: str) -> list[str]:
    """Create the schemas ``game_facts`` and ``teams_dimensions`` and the
    three stored tables in the session catalog if they are missing, as
    Parquet tables under ``location``.  Spark enforces the ``VARCHAR``
    widths on every write to them.  Returns the table names."""
    root = location.rstrip("/")
    names = []
    for name, qualified in JDBC_TABLES.items():
        schema = qualified.split(".")[0]
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{root}/{schema}.db'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({table_ddl(name)}) USING parquet "
            f"LOCATION '{root}/{schema}.db/{qualified.split('.')[1]}'"
        )
        names.append(qualified)
    return names


def _split_fields(body: str) -> list[str]:
    """Split ``a: T, b: U`` at top-level commas."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(body):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(body[start:i].strip())
            start = i + 1
    if body[start:].strip():
        parts.append(body[start:].strip())
    return parts


def type_paths(type_text: str, path: str = "$") -> list[tuple[str, str]]:
    """Flatten a variant type name (``OBJECT<k: T, ...>``, ``ARRAY<T>``,
    scalars) into ``(path, type)`` pairs, arrays written as ``[*]``."""
    if type_text.startswith("OBJECT<") and type_text.endswith(">"):
        out = [(path, "OBJECT")]
        for field in _split_fields(type_text[len("OBJECT<"):-1]):
            key, _, inner = field.partition(": ")
            out += type_paths(inner, f"{path}.{key.strip('`')}")
        return out
    if type_text.startswith("ARRAY<") and type_text.endswith(">"):
        return [(path, "ARRAY")] + type_paths(type_text[len("ARRAY<"):-1], f"{path}[*]")
    return [(path, type_text)]


def _document_parts(files: DataFrame, members: list[str]) -> DataFrame:
    """The JSON bodies of ``files`` as variants ``v``: whole where a variant can
    hold them, else one with the top-level ``members`` besides ``events`` and
    one for each event, every part under its own path in the document."""
    whole = F.try_parse_json("body")
    large = files.where(whole.isNull() & F.json_object_keys("body").isNotNull())
    parts = [files.select(whole.alias("v"))]
    others = [name for name in members if name != "events"]
    if others:
        head = StructType([StructField(name, VariantType()) for name in others])
        parts.append(large.select(F.to_variant_object(F.from_json("body", head)).alias("v")))
    events = large.select(F.from_json("body", "events array<variant>")["events"].alias("events"))
    parts.append(events.select(F.explode("events").alias("event")).select(F.to_variant_object(F.struct(F.array("event").alias("events"))).alias("v")))
    return reduce(DataFrame.unionAll, parts)


def discover_schema(files: DataFrame) -> DataFrame:
    """The nested structure of the JSON bodies of ``files``: one row per
    path (``$.events[*].moments[*]`` style) with the merged type found
    there.  The per-document types are merged by one distributed aggregate
    (partial merges per task); only the merged type name, one short string,
    reaches the driver to be flattened.  Documents that one variant
    can't hold, such as very large ones, are read event by event."""
    whole = F.try_parse_json("body")
    found = files.select(whole.alias("v"), F.when(whole.isNull(), F.json_object_keys("body")).alias("members")).agg(
        F.schema_of_variant_agg("v").alias("t"), F.array_distinct(F.flatten(F.collect_set("members"))).alias("members")
    ).first()
    merged = found["t"]
    if found["members"]:
        merged = _document_parts(files, found["members"]).select(F.schema_of_variant_agg("v").alias("t")).first()["t"]
    spark = files.sparkSession
    rows = type_paths(merged) if merged else []
    return spark.createDataFrame(rows, "path string, type string")
