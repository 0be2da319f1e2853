"""Register a store's tables in the Spark catalog so they can be queried by name."""

from collections.abc import Sequence
from os.path import commonprefix

from coverstar.errors import CoverstarError
from coverstar.paths import SharedPath

_OWNER_PROPERTY = "coverstar.store"


def set_table_location(
    root: SharedPath, database: str, name: str, schema: str, folders: Sequence[str]
) -> None:
    """Point an external table at exactly these Parquet folders of the store at `root`, creating it if needed.

    The switch is a single location update. Multiple folders are passed as a glob pattern, which Spark expands.
    Dropping the table deletes no data. Raises if a table with this name exists but is not owned by this store.
    """
    spark = root.spark
    table = f"`{database}`.`{name}`"
    location = _sql_string_literal(
        _glob_pattern(folders) if folders else str(root / name / "empty")
    )
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_string_literal(str(root / '_database'))}"
        )
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"""CREATE TABLE {table} ({schema}) USING parquet OPTIONS (recursiveFileLookup true)
                LOCATION {location} TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_sql_string_literal(str(root))})"""
        )
    elif dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
        _OWNER_PROPERTY
    ) == str(root):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    else:
        raise CoverstarError(f"the catalog's table {table} does not belong to {root}")


def _glob_pattern(folders: Sequence[str]) -> str:
    if len(folders) == 1:
        return folders[0]
    parent = commonprefix(folders).rpartition("/")[0] + "/"
    return (
        parent + "{" + ",".join(folder.removeprefix(parent) for folder in folders) + "}"
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
