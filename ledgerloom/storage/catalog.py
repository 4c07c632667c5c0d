"""Register tables in the Spark catalog for SQL-only consumers.

The data files are registered as a regular external Parquet table, partitioned by write ID. A view
on top selects the partitions of a single version and is redefined atomically.
"""

import hashlib
from collections import defaultdict
from collections.abc import Sequence

from ledgerloom.storage.filesystem import FileSystem
from ledgerloom.storage.table import NULL_LABEL, Table


def publish_view(
    table: Table, database: str, name: str, columns: Sequence[str]
) -> None:
    """Create or update the view ``database.name`` over ``columns`` of the current table version."""
    spark, version = table.spark, table.latest()
    root = FileSystem(spark, table.path).qualified(table.path)
    schema_ddl = table.read_partitions(()).select(*columns).schema.toDDL()
    partition_col = version.partition_by if version.partition_by in columns else None
    view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    fingerprint = hashlib.sha256(f"{root} {schema_ddl}".encode()).hexdigest()[:8]
    external_table = f"{_quote_identifier(database)}.{_quote_identifier(f'{name}_files_{fingerprint}')}"

    db_location = _quote_literal(f"{root.rpartition('/')[0]}/_catalog")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {db_location}"
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({schema_ddl}, write STRING) USING parquet
        PARTITIONED BY (write{f", {partition_col}" if partition_col else ""}) LOCATION {_quote_literal(f"{root}/data")}"""
    )
    partition_clauses = []
    partitions_by_write = defaultdict(list)
    for folder in version.folders:
        value = (
            "NULL"
            if folder.partition == NULL_LABEL
            else _quote_literal(folder.partition)
        )
        spec = f"write = {_quote_literal(folder.write)}" + (
            f", {partition_col} = {value}" if partition_col else ""
        )
        partition_clauses.append(
            f"PARTITION ({spec}) LOCATION {_quote_literal(f'{root}/{folder.path}')}"
        )
        partitions_by_write[folder.write].append(_quote_literal(folder.partition))
    if partition_clauses:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )

    version_filter = " OR ".join(
        f"write = {_quote_literal(write_id)} AND {table.label} IN ({', '.join(partition_values)})"
        for write_id, partition_values in partitions_by_write.items()
    )
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    select_list = ", ".join(map(_quote_identifier, columns))
    spark.sql(
        f"{command} VIEW {view} AS SELECT {select_list} FROM {external_table} WHERE {version_filter or 'false'}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
