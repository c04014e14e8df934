"""Column profiling and referential integrity audits for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.joins import union_all
from reelstats.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from reelstats.sources.tables import Source, Tables, open_tables

# (child, parent) tables of each foreign key. The child column shares the parent key's name.
FOREIGN_KEYS = (
    ("film_category", "category"),
    ("film_category", "film"),
    ("film_actor", "actor"),
    ("film_actor", "film"),
    ("inventory", "film"),
    ("rental", "inventory"),
    ("rental", "rental_customer"),
    ("payment", "rental"),
    ("rental_customer", "address"),
    ("address", "city"),
)


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each table's schema and compute exact row, null and distinct counts per column."""
    tables = open_tables(spark, source)
    return union_all(
        _profile_table(table, tables.read(table)) for table in SNAPSHOT_TABLES
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    stats_sql = ", ".join(
        f"""struct('{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
                   count_if({column} IS NULL) AS num_nulls,
                   count(DISTINCT {column}) AS num_distinct)"""
        for column in df.columns
    )
    return df.selectExpr(f"array({stats_sql}) AS figures").selectExpr("inline(figures)")


def join_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that an inner join would silently drop on either side of each foreign key."""
    tables = open_tables(spark, source)
    return union_all(
        _audit_foreign_key(tables, child, parent) for child, parent in FOREIGN_KEYS
    )


def _audit_foreign_key(tables: Tables, child: str, parent: str) -> DataFrame:
    """Count both sides by key in a single aggregation, avoiding skew from hot or null keys."""
    key = SCHEMAS[parent].names[0]
    child_keys = tables.read(child, key).selectExpr(
        f"{key} AS id", "1 AS uses", "0 AS parents"
    )
    parent_keys = tables.read(parent, key).selectExpr(
        f"{key} AS id", "0 AS uses", "1 AS parents"
    )
    return (
        child_keys.unionByName(parent_keys)
        .groupBy("id")
        .agg(F.sum("uses").alias("uses"), F.sum("parents").alias("parents"))
        .selectExpr(
            f"'{child}' AS child_table",
            f"'{parent}' AS parent_table",
            "coalesce(sum(uses), 0) AS num_rows",
            "coalesce(sum(uses) FILTER (WHERE id IS NULL), 0) AS num_null",
            "coalesce(sum(uses) FILTER (WHERE id IS NOT NULL AND parents = 0), 0) AS num_orphans",
            "coalesce(sum(parents) FILTER (WHERE uses = 0), 0) AS num_unused_parents",
        )
    )
