"""Manage schemas, external Parquet tables and views in the session catalog.

A relation is altered in place while its fingerprint is unchanged, so readers never find it missing.
"""

import hashlib
import threading
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from quotelake.schemas import Columns, to_ddl

# Maps partition column values to the partition location.
Partitions = Mapping[tuple[str, ...], str]

# Table property keys for a relation's definition fingerprint, persistence flag and synced version.
_SHAPE = "quotelake.shape"
_LASTING = "quotelake.lasting"
_VERSION = "quotelake.version"

_catalog_lock = threading.Lock()


def quote_name(name: str) -> str:
    """Quote a possibly qualified identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_text(text: str) -> str:
    """Quote a string literal for use in SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(
    spark: SparkSession,
    name: str,
    columns: Columns,
    location: str,
    partitioned_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an external Parquet table at `location`. Dropping it does not delete the files."""
    partitioning = ", ".join(map(quote_name, partitioned_by))
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({to_ddl(columns)}) USING parquet"
        + (f" PARTITIONED BY ({partitioning})" if partitioning else "")
        + f" LOCATION {quote_text(location)}"
        + (f" {_properties_clause(properties)}" if properties else "")
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    columns: Columns,
    location: str,
    lasting: bool = False,
) -> None:
    """Create the external table `schema.table`, or update its location, in a single statement.

    A `lasting` table belongs to a persistent lake and cannot be replaced by a temporary lake.
    """
    properties = _build_table_properties(lasting, "table", to_ddl(columns))
    with _catalog_lock:
        if _reuse_or_drop_relation(spark, name, properties):
            spark.sql(
                f"ALTER TABLE {quote_name(name)} SET LOCATION {quote_text(location)}"
            )
        else:
            create_external_table(spark, name, columns, location, properties=properties)


def sync_partitions(
    spark: SparkSession,
    name: str,
    columns: Columns,
    location: str,
    partitioned_by: Sequence[str],
    version: int,
    get_partitions: Callable[[int], Partitions],
    lasting: bool = False,
    keep_old: bool = False,
) -> None:
    """Sync an external table's partitions to the given version.

    The last synced version is stored as a table property, so only changed partitions are altered.
    """

    def format_spec(values: tuple[str, ...]) -> str:
        pairs = zip(map(quote_name, partitioned_by), map(quote_text, values))
        return f"PARTITION ({', '.join(map(' = '.join, pairs))})"

    def alter_partitions(table: str, old: Partitions, new: Partitions) -> None:
        alter = f"ALTER TABLE {quote_name(table)}"
        if added := [
            f"{format_spec(key)} LOCATION {quote_text(new[key])}"
            for key in new.keys() - old
        ]:
            spark.sql(f"{alter} ADD IF NOT EXISTS {' '.join(added)}")
        for key in (key for key in new if old.get(key, new[key]) != new[key]):
            spark.sql(f"{alter} {format_spec(key)} SET LOCATION {quote_text(new[key])}")
        if not keep_old and (removed := old.keys() - new):
            spark.sql(f"{alter} DROP IF EXISTS {', '.join(map(format_spec, removed))}")

    # A partition path from version 1 distinguishes this table from earlier ones at this location.
    definition = (
        to_ddl(columns),
        location,
        *partitioned_by,
        min(get_partitions(1).values(), default=""),
    )
    properties = _build_table_properties(lasting, *definition) | {
        _VERSION: str(version)
    }
    with _catalog_lock:
        if current_properties := _reuse_or_drop_relation(spark, name, properties):
            alter_partitions(
                name,
                get_partitions(int(current_properties[_VERSION])),
                get_partitions(version),
            )
            spark.sql(
                f"ALTER TABLE {quote_name(name)} SET {_properties_clause(properties)}"
            )
        else:
            temp_table = f"{name}_{uuid4().hex}"
            create_external_table(
                spark, temp_table, columns, location, partitioned_by, properties
            )
            alter_partitions(temp_table, {}, get_partitions(version))
            spark.sql(
                f"ALTER TABLE {quote_name(temp_table)} RENAME TO {quote_name(name)}"
            )


def replace_view(
    spark: SparkSession, name: str, query: str, lasting: bool = False
) -> None:
    """Create the view `schema.view`, or replace its query in a single statement."""
    properties = _build_table_properties(lasting, "view")
    with _catalog_lock:
        if _reuse_or_drop_relation(spark, name, properties):
            spark.sql(f"ALTER VIEW {quote_name(name)} AS {query}")
        else:
            spark.sql(
                f"CREATE VIEW {quote_name(name)} {_properties_clause(properties)} AS {query}"
            )


def _build_table_properties(lasting: bool, *definition: str) -> dict[str, str]:
    fingerprint = hashlib.sha256(repr((lasting, definition)).encode()).hexdigest()
    return {_SHAPE: fingerprint, _LASTING: str(lasting)}


def _reuse_or_drop_relation(
    spark: SparkSession, name: str, expected_properties: Mapping[str, str]
) -> dict[str, str] | None:
    """Return the relation's properties if its fingerprint matches; otherwise drop it if present."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_name(name.rpartition('.')[0])}")
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect())
    if properties.get(_SHAPE) == expected_properties[_SHAPE]:
        return properties
    if (properties.get(_LASTING), expected_properties[_LASTING]) == ("True", "False"):
        raise ValueError(
            f"{name} belongs to a lake: run queries in a catalog of their own"
        )
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table: replacing it would delete its data"
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {quote_name(name)}")
    return None


def _properties_clause(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{quote_text(key)} = {quote_text(value)}" for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"
