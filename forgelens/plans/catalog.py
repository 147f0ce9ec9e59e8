"""Warehouse catalog: a plain SQL script for querying tables by name without this library.

Each completed refresh writes ``<warehouse>/catalog/<number>.sql``, with one ``CREATE VIEW`` per
line over the Parquet folders it wrote. Readers run the latest script, so they never see a partial
refresh.
"""

from pyspark.sql import SparkSession

from forgelens.models.descriptions import COLUMN_DESCRIPTIONS, RELATION_DESCRIPTIONS
from forgelens.sources.folders import Folder
from forgelens.sources.tables import Table, Warehouse, remove_if_owned


def write_catalog(warehouse: Warehouse) -> None:
    """Write a new catalog script for the relations currently stored in the warehouse."""
    tables = {name: warehouse.table(name) for name in RELATION_DESCRIPTIONS}
    script = "".join(
        _build_view_ddl(name, table) for name, table in tables.items() if table.version
    )
    folder = _catalog_folder(warehouse)
    folder.create_text(_script_name(_get_latest_script_number(folder) + 1), script)


def read_catalog(warehouse: Warehouse) -> str:
    """Return the latest catalog script, or an empty string if there is none."""
    folder = _catalog_folder(warehouse)
    script_number = _get_latest_script_number(folder)
    return folder.read_text(_script_name(script_number)) if script_number else ""


def register_catalog(spark: SparkSession, warehouse: Warehouse, database: str) -> None:
    """Run the latest catalog script in ``database``. The views persist if a metastore is used."""
    session = spark.newSession()
    location = _quote_sql_literal(f"{_catalog_folder(warehouse).uri}/database")
    session.sql(
        f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({_quote_sql_literal(database)}) LOCATION {location}"
    )
    session.catalog.setCurrentDatabase(database)
    for statement in read_catalog(warehouse).splitlines():
        session.sql(statement)


def find_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """Return the data folders not referenced by any table or by the latest catalog script."""
    script = read_catalog(warehouse)
    unused_folders = (
        folder for table in warehouse.tables() for folder in table.unused_folders()
    )
    return [
        folder for folder in unused_folders if folder.rpartition("/")[2] not in script
    ]


def remove_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """Delete the unreferenced folders this process wrote, and return those from earlier processes."""
    return [
        folder
        for folder in find_unreferenced_folders(warehouse)
        if not remove_if_owned(folder)
    ]


def _catalog_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.location}/catalog")


def _script_name(script_number: int) -> str:
    return f"{script_number:010d}.sql"


def _get_latest_script_number(folder: Folder) -> int:
    stems = (name.removesuffix(".sql") for name in folder.names(""))
    return max((int(stem) for stem in stems if stem.isdigit()), default=0)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_view_ddl(name: str, table: Table) -> str:
    (location,) = table.locations()
    columns = table.schema.names
    column_ddl = ", ".join(
        f"{column} COMMENT {_quote_sql_literal(COLUMN_DESCRIPTIONS[column])}"
        for column in columns
    )
    return (
        f"CREATE OR REPLACE VIEW {name} ({column_ddl}) COMMENT {_quote_sql_literal(RELATION_DESCRIPTIONS[name])} "
        f"AS SELECT {', '.join(columns)} FROM parquet.`{location.replace('`', '``')}`;\n"
    )
