"""JDBC source for the shop tables. Requires the database's JDBC driver on the Spark classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowlore import shop
from rowlore.shop import ShopTable


@dataclass(frozen=True)
class Database:
    """A JDBC source read over ``connections`` parallel connections. Pass credentials in ``options``.

    The connections don't share a transaction. This is safe as long as the change log starts
    before the read, because logged changes always take precedence over snapshot rows.
    """

    url: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: ShopTable) -> DataFrame:
        """Read a table partitioned by id range and cast its columns to their declared types."""
        # The name is quoted because ``order`` is a reserved word.
        qualified_name = f'{shop.DATABASE_SCHEMA}."{table.name}"'
        properties = {"fetchsize": "10000", **self.options}
        bounds_query = f"(SELECT min(id) AS lowest, max(id) AS highest FROM {qualified_name}) AS bounds"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            self.url,
            qualified_name,
            column="id",
            lowerBound=min_id or 0,
            upperBound=(max_id or 0) + 1,
            numPartitions=self.connections,
            properties=properties,
        )
        return df.select(
            *(col(column).cast(dtype) for column, dtype in table.columns.items())
        )
