"""Publish tables with primary and foreign keys to a relational database over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from pitchside.operators.constraints import ColumnSpec, TableSpec
from pitchside.sources.catalog import DEFAULT_SCHEMA
from pitchside.sources.storage import to_local_path
from pitchside.workspace import run_concurrently

JDBC_CONF_PREFIX = "spark.pitchside.jdbc."

_DERBY_PREFIX = "jdbc:derby:"
_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
}


@dataclass(frozen=True)
class Database:
    """JDBC settings for the target database.

    ``connections`` limits the connections per table. Credentials are required unless the database is embedded.
    """

    url: str | None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str = DEFAULT_SCHEMA
    connections: int = 8
    batch_rows: int = 10_000

    def __post_init__(self) -> None:
        required = ["url"] if self.is_embedded else ["url", "user", "password"]
        if missing := [name for name in required if not getattr(self, name)]:
            raise ValueError(f"Missing database settings: {', '.join(missing)}")
        if not self.schema.isidentifier():
            raise ValueError(f"Not a plain schema name: {self.schema!r}")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Load settings from ``spark.pitchside.jdbc.url``, ``.user`` and ``.password``; return None if all are unset."""
        settings = [
            spark.conf.get(JDBC_CONF_PREFIX + name, None)
            for name in ("url", "user", "password")
        ]
        return cls(*settings) if any(settings) else None

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Configure an embedded Derby database in ``folder``. It opens no port, so only the driver JVM can access it."""
        if (directory := to_local_path(spark, folder)) is None:
            raise ValueError(f"An embedded database needs a local folder, not {folder}")
        spark._jvm.java.io.File(directory).mkdirs()
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{directory}/derby.log"
        )
        return cls(f"{_DERBY_PREFIX}{directory}/database;create=true", connections=2)

    @property
    def is_derby(self) -> bool:
        return (self.url or "").startswith(_DERBY_PREFIX)

    @property
    def is_embedded(self) -> bool:
        return self.is_derby and "://" not in self.url

    @property
    def login(self) -> dict[str, str]:
        return {"user": self.user, "password": self.password} if self.user else {}

    def table(self, spec: TableSpec) -> str:
        return f"{self.schema}.{spec.name}"

    def stored_name(self, name: str) -> str:
        """Convert an unquoted identifier to the case the database stores it in."""
        return name.upper() if self.is_derby else name.lower()

    def column_definition(self, column: ColumnSpec) -> str:
        if column.length is None:
            sql_type = _SQL_TYPES[column.dtype.simpleString()]
        else:
            # Derby measures VARCHAR length in UTF-16 code units, and one character can take two.
            sql_type = f"VARCHAR({column.length * (2 if self.is_derby else 1)})"
        return f"{column.name} {sql_type}{' NOT NULL' if column.required else ''}"

    def rename_statement(self, table: str, new_name: str) -> str:
        return (
            f"RENAME TABLE {table} TO {new_name}"
            if self.is_derby
            else f"ALTER TABLE {table} RENAME TO {new_name}"
        )

    def key_definitions(self, spec: TableSpec) -> list[str]:
        constraints = [f"PRIMARY KEY ({spec.key})"]
        if spec.parent:
            constraints.append(
                f"FOREIGN KEY ({spec.parent.key}) REFERENCES {self.table(spec.parent)} ({spec.parent.key})"
            )
        return constraints


class _Transaction:
    """Execute statements on a single connection.

    Existence checks use JDBC metadata because not every database supports ``IF EXISTS``.
    """

    def __init__(self, connection: JavaObject, database: Database):
        self._connection = connection
        self._metadata = connection.getMetaData()
        self._stored = database.stored_name

    def execute(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def count(self, table: str) -> int:
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result_set.next()
            return result_set.getLong(1)

    def ensure_schema(self, schema: str) -> None:
        with closing(
            self._metadata.getSchemas(None, self._stored(schema))
        ) as result_set:
            schema_exists = result_set.next()
        if not schema_exists:
            self.execute(f"CREATE SCHEMA {schema}")

    def drop_if_present(self, table: str) -> None:
        with closing(
            self._metadata.getTables(None, *self._stored(table).split("."), None)
        ) as result_set:
            table_exists = result_set.next()
        if table_exists:
            self.execute(f"DROP TABLE {table}")


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator[_Transaction]:
    """Open a transaction that commits on success and rolls back on any exception."""
    connect = spark._jvm.java.sql.DriverManager.getConnection
    with closing(connect(database.url, *database.login.values())) as connection:
        connection.setAutoCommit(False)
        try:
            yield _Transaction(connection, database)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise


def publish_tables(
    spark: SparkSession,
    database: Database,
    specs: Sequence[TableSpec],
    tables: Mapping[str, DataFrame],
) -> None:
    """Recreate and load the tables in ``specs`` with their constraints. Parent tables must be listed first.

    Executors write to staging tables without key constraints, because a task retried after its commit writes
    duplicate rows. A single transaction then deduplicates the staged rows and atomically swaps the tables in,
    so readers see either all the old tables or all the new ones.
    """
    staging_tables = {spec.name: f"{database.table(spec)}_staging" for spec in specs}
    column_ddl = {
        spec.name: ", ".join(map(database.column_definition, spec.columns))
        for spec in specs
    }
    with transaction(spark, database) as txn:
        txn.ensure_schema(database.schema)
        for spec in specs:
            txn.drop_if_present(staging_tables[spec.name])
            txn.execute(
                f"CREATE TABLE {staging_tables[spec.name]} ({column_ddl[spec.name]})"
            )

    def write_staging_table(spec: TableSpec) -> int:
        df = tables[spec.name].to(spec.schema)
        renamed_df = df.toDF(*map(database.stored_name, spec.names))
        writer = renamed_df.write.options(
            batchsize=database.batch_rows, numPartitions=database.connections
        )
        writer.jdbc(database.url, staging_tables[spec.name], "append", database.login)
        return df.select(spec.key).distinct().count()

    expected_counts = run_concurrently(
        spark, *[partial(write_staging_table, spec) for spec in specs]
    )
    with transaction(spark, database) as txn:
        for spec in reversed(specs):
            txn.drop_if_present(database.table(spec))
        for spec, expected_count in zip(specs, expected_counts):
            target_table, staging_table = (
                database.table(spec),
                staging_tables[spec.name],
            )
            if txn.count(staging_table) == expected_count:
                txn.execute(database.rename_statement(staging_table, spec.name))
            else:
                txn.execute(f"CREATE TABLE {target_table} ({column_ddl[spec.name]})")
                txn.execute(
                    f"INSERT INTO {target_table} SELECT DISTINCT * FROM {staging_table}"
                )
                txn.execute(f"DROP TABLE {staging_table}")
            for constraint in database.key_definitions(spec):
                txn.execute(f"ALTER TABLE {target_table} ADD {constraint}")


def read_published_table(
    spark: SparkSession, database: Database, spec: TableSpec
) -> DataFrame:
    """Read a published table in parallel, partitioned by primary key range."""
    table = database.table(spec)
    bounds_query = f"(SELECT MIN({spec.key}) AS low_key, MAX({spec.key}) AS high_key FROM {table}) key_range"
    lower_bound, upper_bound = spark.read.jdbc(
        database.url, bounds_query, properties=database.login
    ).first()
    partition_options = {
        "column": database.stored_name(spec.key),
        "lowerBound": lower_bound or 0,
        "upperBound": upper_bound or 0,
        "numPartitions": database.connections,
    }
    return spark.read.jdbc(
        database.url, table, properties=database.login, **partition_options
    ).toDF(*spec.names)
