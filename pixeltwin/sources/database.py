"""Read and upsert vector tables in a SQL database over JDBC.

Executors load a staging table in parallel, which the database then merges into the target in one
transaction. Rows are keyed by the SHA-256 hash of their key, because databases differ in maximum key length,
case sensitivity and trailing-space handling. Arrays are stored as JSON and timestamps as epoch microseconds.
"""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _to_jdbc_column(column: StructField) -> Column:
    convert = {ArrayType: F.to_json, TimestampType: F.unix_micros}.get(
        type(column.dataType), F.col
    )
    return convert(column.name).alias(column.name)


def _from_jdbc_column(column: StructField) -> Column:
    if isinstance(column.dataType, ArrayType):
        return F.from_json(column.name, column.dataType).alias(column.name)
    if isinstance(column.dataType, TimestampType):
        return F.timestamp_micros(F.col(column.name).cast("bigint")).alias(column.name)
    return F.col(column.name).cast(column.dataType)


def _build_merge_statements(
    target: str, staging: str, columns: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    supersedes = "1 = 1"
    for column in reversed(order_by):
        supersedes = f's."{column}" > {target}."{column}" OR s."{column}" = {target}."{column}" AND ({supersedes})'
    key_matches = f's."row_key" = {target}."row_key"'
    return [
        f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {key_matches} AND ({supersedes}))",
        f"INSERT INTO {target} ({_quote_columns(columns)}) SELECT {_quote_columns(columns)} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {key_matches}) "
        f'AND NOT EXISTS (SELECT 1 FROM {staging} t WHERE t."row_key" = s."row_key" AND t."token" < s."token")',
    ]


@dataclass(frozen=True)
class VectorDatabase:
    """A JDBC vector store, configured by URL, table name prefix and options such as ``user`` and ``password``."""

    url: str
    prefix: str = "image_"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def prepare(self, table: str, template_df: DataFrame) -> None:
        """Create a table for the schema of ``template_df`` if it does not exist."""
        with suppress(AnalysisException):
            jdbc_df = template_df.select(
                F.lit("").alias("row_key"), *map(_to_jdbc_column, template_df.schema)
            )
            self._create(jdbc_df, self.prefix + table, ["row_key"])

    def upsert(
        self, table: str, df: DataFrame, key_col: str, order_by: Sequence[str] = ()
    ) -> None:
        """Upsert rows that are unique by key. An existing row is kept only if it sorts later by ``order_by``."""
        self.prepare(table, df)
        df = df.select(
            F.sha2(F.col(key_col).cast("string"), 256).alias("row_key"),
            *map(_to_jdbc_column, df.schema),
        )
        target = self.prefix + table
        staging = f"{self.prefix}{table}_{uuid.uuid4().hex[:12]}"
        # Retried or speculative tasks may stage duplicates. The merge keeps the copy with the smallest token.
        staged_df = df.selectExpr(
            "*", "reflect('java.util.UUID', 'randomUUID') AS token"
        )
        self._create(staged_df, staging, ["row_key", "token"])
        try:
            staged_df.write.jdbc(
                self.url,
                staging,
                "append",
                {**self.options, "numPartitions": str(self.connections)},
            )
            self._execute(
                df.sparkSession,
                _build_merge_statements(target, staging, df.columns, order_by),
            )
        finally:
            self._execute(df.sparkSession, [f"DROP TABLE {staging}"])

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table with the given schema in parallel, partitioned into 16 key ranges."""
        predicates = [f""""row_key" LIKE '{digit:x}%'""" for digit in range(16)]
        jdbc_df = spark.read.jdbc(
            self.url,
            self.prefix + table,
            predicates=predicates,
            properties=dict(self.options),
        )
        return jdbc_df.coalesce(self.connections).select(
            *map(_from_jdbc_column, schema)
        )

    def _create(
        self, template_df: DataFrame, table: str, key_cols: Sequence[str]
    ) -> None:
        options = {
            **self.options,
            "createTableColumnTypes": ", ".join(
                f"{column} VARCHAR(64)" for column in key_cols
            ),
        }
        template_df.limit(0).write.jdbc(self.url, table, "errorifexists", options)
        index = f"{table.rpartition('.')[2]}_key"
        self._execute(
            template_df.sparkSession,
            [f"CREATE UNIQUE INDEX {index} ON {table} ({_quote_columns(key_cols)})"],
        )

    def _execute(self, spark: SparkSession, statements: list[str]) -> None:
        properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()
