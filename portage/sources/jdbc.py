"""JDBC sources and sinks for databases on either side of a migration.

Reads are split into parallel range queries on a numeric or date column, with
bounds taken from one MIN/MAX query pushed down to the database.  Writes
replace a table by truncating it (the table definition is kept) or append to
it; each executor writes its own partitions in batches.  ``Database`` changes
tables in transactions, for loads that readers must never see half done.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, url: str, table: str, options: dict | None):
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {}))


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                     options: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on ``column``.

    The bounds only shape the ranges; rows outside them still land in the
    first or last partition, so every row is read exactly once.
    """
    bounds = (_reader(spark, url, table, options).option("pushDownAggregate", "true").load()
              .agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first())
    if bounds.lo is None or partitions <= 1:
        return _reader(spark, url, table, options).load()
    return (_reader(spark, url, table, options)
            .option("partitionColumn", column).option("lowerBound", str(bounds.lo))
            .option("upperBound", str(bounds.hi)).option("numPartitions", str(partitions)).load())


def write_replace(df: DataFrame, url: str, table: str, options: dict | None = None,
                  batch_size: int = 10000) -> None:
    """Replace the rows of ``table`` with ``df``, keeping the table definition."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
       .option("batchsize", str(batch_size)).options(**(options or {})).mode("overwrite").save())


def write_append(df: DataFrame, url: str, table: str, options: dict | None = None,
                 batch_size: int = 10000) -> None:
    """Append ``df`` to ``table`` by column name."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("batchsize", str(batch_size)).options(**(options or {})).mode("append").save())


MARKS = "load_marks"


@dataclass(frozen=True)
class Database:
    """A database that holds targets and, in the table ``load_marks``, how far each was loaded.

    ``rename`` is its statement for a new table name.  Replacing a target in one
    step needs a database whose transactions cover such statements.
    """

    url: str
    options: dict[str, str] = field(default_factory=dict)
    rename: str = "ALTER TABLE {old} RENAME TO {new}"

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        jvm = spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, MARKS, jvm.org.apache.spark.api.python.PythonUtils.toScalaMap(self.options))
        connection = self._dialect(spark).createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def transaction(self, spark: SparkSession, statements: list[tuple[str, list[str | None]]]) -> None:
        """Runs (statement, text parameters) in order; all take effect, or none does."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for sql, values in statements:
                    prepared = connection.prepareStatement(sql)
                    for k, value in enumerate(values, 1):
                        prepared.setString(k, value)
                    prepared.executeUpdate()
                    prepared.close()
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def exists(self, spark: SparkSession, table: str) -> bool:
        with self._connection(spark) as connection:
            try:
                connection.prepareStatement(self._dialect(spark).getTableExistsQuery(table)).executeQuery().close()
                return True
            except Py4JJavaError:
                return False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return _reader(spark, self.url, table, self.options).load()

    def count(self, spark: SparkSession, table: str) -> int:
        """The number of rows, counted by the database."""
        return int(_reader(spark, self.url, f"(SELECT COUNT(*) AS n FROM {table}) counted", self.options).load().first()[0])

    def mark(self, spark: SparkSession, table: str) -> tuple[str, str] | None:
        """(column, value) up to which ``table`` was loaded."""
        if not self.exists(spark, MARKS):
            return None
        row = self.read(spark, MARKS).toDF("table_name", "mark_column", "mark").where(F.col("table_name") == table).first()
        return (row.mark_column, row.mark) if row else None

    def publish(self, spark: SparkSession, staged: str, table: str, columns: list[str], append: bool,
                mark: tuple[str, str] | None) -> None:
        """Gives ``table`` the rows of ``staged`` and its new mark in one transaction; ``staged`` is gone then."""
        if mark and not self.exists(spark, MARKS):
            self.transaction(spark, [(f"CREATE TABLE {MARKS} (table_name VARCHAR(128) NOT NULL PRIMARY KEY, "
                                      "mark_column VARCHAR(128), mark VARCHAR(128))", [])])
        names = ", ".join(self._dialect(spark).quoteIdentifier(c) for c in columns)
        if append:
            steps = [(f"INSERT INTO {table} ({names}) SELECT {names} FROM {staged}", []), (f"DROP TABLE {staged}", [])]
        else:
            steps = [(f"DROP TABLE {table}", [])] if self.exists(spark, table) else []
            steps.append((self.rename.format(old=staged, new=table), []))
        if mark:
            steps += [(f"DELETE FROM {MARKS} WHERE table_name = ?", [table]),
                      (f"INSERT INTO {MARKS} (table_name, mark_column, mark) VALUES (?, ?, ?)", [table, *mark])]
        self.transaction(spark, steps)
