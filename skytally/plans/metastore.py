"""Register the output directories as catalog tables so any session can query them with SQL."""

import hashlib
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.text import PLAIN_DECIMAL_PATTERN
from skytally.plans.config import EtlConfig
from skytally.plans.indicators import INDICATORS, get_indicator_table
from skytally.schemas import DISTANCE
from skytally.session import run_concurrently
from skytally.sources.folders import qualify_path
from skytally.sources.tables import SnapshotTable

# Table property that marks a table as created by skytally and stores a hash of its definition.
_DEFINITION_PROPERTY = "skytally.definition"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _text(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(table: SnapshotTable, database: str, name: str) -> None:
    """Register `table` in the catalog and sync its partitions with the stored snapshots.

    The table is external, so dropping it keeps the files. It is recreated only if its location or
    schema has changed, e.g. after a purge. A table that skytally did not create is never replaced.
    """
    spark = table.spark
    full_name = _quote_identifier(database, name)
    table.create()
    options = {**table.read_options(), "path": unquote(qualify_path(spark, table.path))}
    definition = (
        f"({table.schema.toDDL()}) USING {table.format} PARTITIONED BY (date, hour)"
        f" OPTIONS ({', '.join(f'{key} {_text(value)}' for key, value in options.items())})"
    )
    digest = hashlib.sha256(definition.encode()).hexdigest()
    if spark.catalog.tableExists(full_name):
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect())
        if _DEFINITION_PROPERTY not in properties:
            raise ValueError(f"The catalog has another table named {full_name}")
        if properties[_DEFINITION_PROPERTY] != digest:
            spark.sql(f"DROP TABLE {full_name}")
    properties_clause = (
        f"TBLPROPERTIES ({_text(_DEFINITION_PROPERTY)} = {_text(digest)})"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} {definition} {properties_clause}"
    )
    spark.sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")


def sync_catalog(spark: SparkSession, config: EtlConfig, database: str) -> None:
    """Register or refresh the `flight` table and the five indicator tables in `database`."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    tables = {
        name: get_indicator_table(spark, config.transform_output, name)
        for name in INDICATORS
    }
    tables["flight"] = config.flights.open(spark)
    run_concurrently(
        spark,
        [partial(register_table, tables[name], database, name) for name in tables],
    )


def catalog_inventory(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count and total value per registered table and snapshot."""
    distance_expr = f"regexp_extract({DISTANCE}, {_text(PLAIN_DECIMAL_PATTERN)}, 0)"
    value_exprs = {
        name: indicator.reading["value"] for name, indicator in INDICATORS.items()
    }
    queries = [
        f"SELECT {_text(name)} AS table_name, date, hour, count(*) AS row_count,"
        f" sum(try_cast({value_expr} AS DOUBLE)) AS total"
        f" FROM {_quote_identifier(database, name)} GROUP BY date, hour"
        for name, value_expr in {"flight": distance_expr, **value_exprs}.items()
    ]
    return spark.sql(" UNION ALL ".join(queries))
