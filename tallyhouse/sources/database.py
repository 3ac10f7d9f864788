"""Reads source tables from a relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Relation:
    """A database table or view. ``columns`` maps schema column names to database column names where they differ."""

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)


class DatabaseTables:
    """Reads source tables over JDBC, for use as a store's history. Requires the database's JDBC driver jar.

    Each table is read in ``connections`` parallel range partitions on its first column, which is its numeric key.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        relations: Mapping[str, Relation],
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._relations = relations
        self._properties = {"fetchsize": "10000", **(properties or {})}
        self._connections = connections

    @classmethod
    def described(cls, spark: SparkSession, config: Mapping) -> DatabaseTables:
        """Build from a JSON config of constructor arguments: ``{"url": ..., "relations": {"app_users": {"name": ...}}}``."""
        relations = {
            table: Relation(**relation)
            for table, relation in config["relations"].items()
        }
        return cls(spark, **{**config, "relations": relations})

    def __contains__(self, name: str) -> bool:
        return name in self._relations

    def __getitem__(self, name: str) -> DataFrame:
        relation = self._relations[name]
        schema = StructType.fromDDL(SCHEMAS[name])
        source_columns = {
            column: relation.columns.get(column, column) for column in schema.names
        }
        key_column = source_columns[schema.names[0]]
        min_key, max_key = self._read(
            f"(SELECT min({key_column}) AS low, max({key_column}) AS high FROM {relation.name}) bounds"
        ).first()
        df = self._read(
            relation.name,
            column=key_column,
            lowerBound=min_key or 0,
            upperBound=(max_key or 0) + 1,
            numPartitions=self._connections,
        )
        return df.select(
            *(
                col(source_columns[column.name])
                .cast(column.dataType)
                .alias(column.name)
                for column in schema
            )
        )

    def _read(self, table: str, **partition_options: object) -> DataFrame:
        return self._spark.read.jdbc(
            self._url, table, properties=self._properties, **partition_options
        )
