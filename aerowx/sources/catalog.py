"""External catalog tables over staged Parquet folders.

Tables are declared with their column list, types and a comment per column;
the data files stay where they are (dropping such a table removes only the
declaration).  Queries then scan them by name, and Parquet's schema
resolution shows exactly the declared columns: a declared column missing
from the files reads as NULL, undeclared file columns stay hidden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_external_table(spark: SparkSession, name: str, schema: T.StructType,
                           comments: dict[str, str], location: str, database: str | None = None,
                           table_comment: str | None = None) -> str:
    """(Re)declare ``name`` as an external Parquet table at ``location``."""
    qualified = f"{_quote(database)}.{_quote(name)}" if database else _quote(name)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    cols = ", ".join(
        f"{_quote(f.name)} {f.dataType.simpleString()} COMMENT {_literal(comments.get(f.name, ''))}"
        for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    ddl = f"CREATE TABLE {qualified} ({cols}) USING parquet LOCATION {_literal(location)}"
    if table_comment:
        ddl += f" COMMENT {_literal(table_comment)}"
    spark.sql(ddl)
    return qualified


def table(spark: SparkSession, qualified: str) -> DataFrame:
    return spark.table(qualified)
