"""Serving tables backed by a relational database.

Spark's JDBC writer commits per task, so a retried task writes duplicates and a failed job leaves
a partial write. Executors therefore write in parallel to a staging table. A single database
transaction then moves the deduplicated rows into the target table and records the write in a
ledger, which is used to detect replayed batches. Target tables are never dropped, so they keep
their keys and column types.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from thermotide.schemas import MAX_TEXT_LENGTH, TIME_TYPE, TableSpec
from thermotide.settings import DatabaseSettings
from thermotide.sources.files import is_local_mode
from thermotide.sources.frames import create_empty_dataframe, materialize

logger = logging.getLogger(__name__)

LEDGER_TABLE = "write_ledger"

_LEDGER_COLUMNS = """
    table_name VARCHAR(100) NOT NULL, write_number BIGINT NOT NULL, label VARCHAR(200) NOT NULL,
    first_id BIGINT, last_id BIGINT, row_total BIGINT NOT NULL,
    PRIMARY KEY (table_name, write_number)
"""


def create_embedded_database(spark: SparkSession, db_path: str) -> DatabaseSettings:
    """Configure a Derby test database, on disk if ``db_path`` is local and in memory otherwise."""
    if not is_local_mode(spark):
        raise ValueError(
            "executors on a cluster cannot reach an embedded database; use a server"
        )
    uri = urlparse(db_path)
    on_disk = uri.scheme in ("", "file")
    if on_disk:
        spark._jvm.System.setProperty("derby.stream.error.file", f"{uri.path}.log")
    subprotocol = "directory" if on_disk else "memory"
    return DatabaseSettings(
        f"jdbc:derby:{subprotocol}:{uri.path};create=true", max_connections=4
    )


class Transaction:
    """Executes SQL statements on a single open JDBC connection."""

    def __init__(self, connection):
        self._connection = connection

    def _prepare(self, sql: str, params: tuple):
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setObject(index, value)
        return closing(statement)

    def execute(self, sql: str, *params: object) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepare(sql, params) as statement:
            return statement.executeLargeUpdate()

    def value(self, sql: str, *params: object):
        """Return the first column of the query's first row, or None if there are no rows."""
        with self._prepare(sql, params) as statement:
            statement.setMaxRows(1)
            result_set = statement.executeQuery()
            return result_set.getObject(1) if result_set.next() else None

    def stored_name(self, name: str) -> str:
        """Normalize a table or column name to the database's identifier case."""
        return (
            name.upper()
            if self._connection.getMetaData().storesUpperCaseIdentifiers()
            else name
        )

    def has_table(self, name: str) -> bool:
        connection = self._connection
        table_identifier = (
            connection.getCatalog(),
            connection.getSchema(),
            self.stored_name(name),
        )
        with closing(
            connection.getMetaData().getTables(*table_identifier, None)
        ) as tables:
            return tables.next()


class Database:
    """Manages JDBC connections and SQL type mappings for one database."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self.spark = spark
        self.settings = settings
        self._is_derby = settings.url.startswith("jdbc:derby:")
        jvm_timezone = spark._jvm.java.util.TimeZone.getDefault()
        if jvm_timezone.getRawOffset() or jvm_timezone.useDaylightTime():
            logger.warning(
                "JDBC may shift times by the JVM's zone, %s; run Spark with -Duser.timezone=UTC",
                jvm_timezone.getID(),
            )

    @property
    def properties(self) -> dict[str, str]:
        settings = self.settings
        props = {"user": settings.user, "password": settings.password}
        if settings.require_tls:
            props |= {"ssl": "true", "sslmode": "require"}
        return {k: v for k, v in props.items() if v is not None} | dict(
            settings.options
        )

    def spark_options(self) -> dict[str, str]:
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        if self._is_derby:
            # Derby ignores trailing spaces in string comparisons, so disable predicate pushdown.
            defaults["pushDownPredicate"] = "false"
        return (
            defaults
            | {"numPartitions": str(self.settings.max_connections)}
            | self.properties
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        class_name = self.settings.options.get("driver")
        if class_name is None:
            return jvm.java.sql.DriverManager.getConnection(
                self.settings.url, properties
            )
        # A jar added with --packages is visible only to Spark's own class loader.
        driver_class = (
            jvm.Thread.currentThread().getContextClassLoader().loadClass(class_name)
        )
        return driver_class.newInstance().connect(self.settings.url, properties)

    def columns_of(self, spec: TableSpec) -> dict[str, str]:
        """Map the table's database column names to their Spark types."""
        aliases = {"event_time": self.settings.time_column}
        return {
            aliases.get(name, name): data_type
            for name, data_type in spec.columns.items()
        }

    def column_definitions(self, spec: TableSpec, keyed: bool) -> str:
        # Derby measures string length in UTF-16 code units, and a character may need two.
        varchar_type = f"VARCHAR({MAX_TEXT_LENGTH * (2 if self._is_derby else 1)})"
        sql_types = {"string": varchar_type, TIME_TYPE: "TIMESTAMP"}
        columns = self.columns_of(spec)
        definitions = [
            f"{name} {sql_types.get(data_type, data_type)} NOT NULL"
            for name, data_type in columns.items()
        ]
        if keyed:
            primary_key = list(spec.key)
            if self._is_derby and "city" in primary_key:
                # Prevent key collisions between city names that differ only in trailing spaces.
                definitions.append(
                    "city_length INT NOT NULL GENERATED ALWAYS AS (LENGTH(city))"
                )
                primary_key.append("city_length")
            definitions.append(f"PRIMARY KEY ({', '.join(primary_key)})")
        return ", ".join(definitions)


def _build_id_range_predicates(
    min_id: int, max_id: int, num_partitions: int
) -> list[str]:
    """Build partition predicates for ID ranges of roughly equal size.

    Unlike Spark's built-in JDBC partitioning, every predicate is a bounded range scan on the key.
    """
    stride = (max_id - min_id) // num_partitions + 1
    starts = range(min_id, max_id + 1, stride)
    return [
        f"id BETWEEN {start} AND {min(start + stride - 1, max_id)}" for start in starts
    ]


class DatabaseTable:
    """A JDBC serving table with the same read/write interface as ``ParquetTable``."""

    def __init__(self, database: Database, spec: TableSpec):
        self.spark = database.spark
        self.spec = spec
        self._database = database
        self._columns = ", ".join(database.columns_of(spec))
        self._staging = f"{spec.name}_staging"
        self._newest_first = f"{database.settings.time_column} DESC, id DESC"

    def exists(self) -> bool:
        with self._database.transaction() as txn:
            return txn.has_table(self.spec.name)

    def create(self) -> None:
        """Create the target, staging and ledger tables if they do not exist."""
        definitions = {
            self.spec.name: self._database.column_definitions(self.spec, keyed=True),
            self._staging: self._database.column_definitions(self.spec, keyed=False)
            + ", attempt BIGINT NOT NULL",
        }
        with self._database.transaction() as txn:
            for name, columns in definitions.items():
                if not txn.has_table(name):
                    txn.execute(f"CREATE TABLE {name} ({columns})")
                    if name == self.spec.name and "event_time" in self.spec.columns:
                        txn.execute(
                            f"CREATE INDEX {name}_newest ON {name} ({self._newest_first})"
                        )
            if not txn.has_table(LEDGER_TABLE):
                txn.execute(f"CREATE TABLE {LEDGER_TABLE} ({_LEDGER_COLUMNS})")
                txn.execute(
                    f"CREATE INDEX {LEDGER_TABLE}_label ON {LEDGER_TABLE} (table_name, label)"
                )

    def _from_ledger(self, select_expr: str, clauses: str = "", *params: object):
        with self._database.transaction() as txn:
            if not txn.has_table(LEDGER_TABLE):
                return None
            query = f"SELECT {select_expr} FROM {LEDGER_TABLE} WHERE table_name = ? {clauses}"
            return txn.value(query, self.spec.name, *params)

    def holds(self, label: str) -> bool:
        return self._from_ledger("write_number", "AND label = ?", label) is not None

    @property
    def version(self) -> int:
        return self._from_ledger("MAX(write_number)") or 0

    def newest_label(self, prefix: str = "") -> str | None:
        return self._from_ledger(
            "label", "AND label LIKE ? ORDER BY write_number DESC", f"{prefix}%"
        )

    def _aggregate(self, agg_expr: str, clauses: str = "") -> int | None:
        with self._database.transaction() as txn:
            if not txn.has_table(self.spec.name):
                return None
            return txn.value(f"SELECT {agg_expr} FROM {self.spec.name} {clauses}")

    def highest_id(self) -> int:
        """Return the maximum ``id`` in the table or the ledger, or 0 if none is positive."""
        return max(
            0, self._aggregate("MAX(id)") or 0, self._from_ledger("MAX(last_id)") or 0
        )

    def count(self, last_id: int) -> int:
        """Count the rows with ``id <= last_id``, pushing the count down to the database."""
        return self._aggregate("COUNT(*)", f"WHERE id <= {last_id}") or 0

    def newest(self, limit: int, last_id: int) -> DataFrame:
        """Return the latest ``limit`` rows with ``id <= last_id``, selected in the database."""
        if not limit or not self.exists():
            return create_empty_dataframe(self.spark, self.spec.columns)
        top_n_clause = f"ORDER BY {self._newest_first} FETCH FIRST {limit} ROWS ONLY"
        return materialize(
            self._select(f"WHERE id <= {last_id} {top_n_clause}", ["1 = 1"])
        )

    def first_id_since(self, version: int, label_prefix: str = "") -> int | None:
        """Return the minimum ID written after ``version`` under a label with the given prefix."""
        clauses = "AND write_number > ? AND label LIKE ?"
        return self._from_ledger("MIN(first_id)", clauses, version, f"{label_prefix}%")

    def read(
        self, first_id: int | None = None, last_id: int | None = None
    ) -> DataFrame:
        """Read the current rows in parallel, partitioned by ID range.

        If the table does not exist, return an empty DataFrame with its schema.
        """
        if not self.exists():
            return create_empty_dataframe(self.spark, self.spec.columns)
        if "id" not in self.spec.columns:
            return self._select("", ["1 = 1"])
        min_id = self._aggregate("MIN(id)") if first_id is None else first_id
        max_id = self._aggregate("MAX(id)")
        if max_id is not None and last_id is not None:
            max_id = min(max_id, last_id)
        if min_id is None or max_id is None or min_id > max_id:
            return create_empty_dataframe(self.spark, self.spec.columns)
        return self._select(
            "",
            _build_id_range_predicates(
                min_id, max_id, self._database.settings.max_connections
            ),
        )

    def _select(self, clauses: str, predicates: list[str]) -> DataFrame:
        df = self.spark.read.jdbc(
            self._database.settings.url,
            f"(SELECT {self._columns} FROM {self.spec.name} {clauses}) chosen",
            predicates=predicates,
            properties=self._database.spark_options(),
        ).toDF(*self.spec.columns)
        return df.select(
            *(
                col(name).cast(data_type)
                for name, data_type in self.spec.columns.items()
            )
        )

    def read_label(self, label: str) -> DataFrame:
        """Read the rows in the ID range written under ``label``."""
        min_id, max_id = (
            self._from_ledger(c, "AND label = ?", label)
            for c in ("first_id", "last_id")
        )
        return (
            create_empty_dataframe(self.spark, self.spec.columns)
            if min_id is None
            else self.read(min_id, max_id)
        )

    def appended_since(
        self, version: int, last_batch_df: DataFrame | None = None
    ) -> DataFrame | None:
        """Return rows appended after ``version``, or None if their IDs interleave with older ones.

        If there was only one append, return ``last_batch_df``, when provided, to avoid rereading it.
        """
        if last_batch_df is not None and self.version == version + 1:
            return last_batch_df
        first_id = self.first_id_since(version)
        if first_id is None:
            return create_empty_dataframe(self.spark, self.spec.columns)
        expected_count = self._from_ledger(
            "SUM(row_total)", "AND write_number > ?", version
        )
        with self._database.transaction() as txn:
            actual_count = txn.value(
                f"SELECT COUNT(*) FROM {self.spec.name} WHERE id >= ?", first_id
            )
        return self.read(first_id) if actual_count == expected_count else None

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` unless a write with this label has already been committed."""
        if not self.holds(label):
            self._write(rows, label, replace=False)

    def append_batch(self, rows: DataFrame, label: str) -> None:
        self.append(rows, label)

    def merge_due(self) -> None:
        """No-op: database tables do not need small-file compaction."""

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite all rows in a single transaction."""
        self._write(rows, label, replace=True)

    def _write(self, rows: DataFrame, label: str, replace: bool) -> None:
        self.create()
        attempt_id = self._stage(rows)
        table_name = self.spec.name
        columns = self._columns
        from_staging = f"FROM {self._staging} WHERE attempt = {attempt_id}"
        entry = {
            "table_name": table_name,
            "write_number": self.version + 1,
            "label": label,
        }
        with self._database.transaction() as txn:
            if replace:
                txn.execute(f"DELETE FROM {table_name}")
            entry["row_total"] = txn.execute(
                f"INSERT INTO {table_name} ({columns}) SELECT {columns}"
                f" FROM (SELECT DISTINCT {columns}, LENGTH(city) AS city_length {from_staging}) once"
            )
            if "id" in self.spec.columns and entry["row_total"]:
                entry["first_id"] = txn.value(f"SELECT MIN(id) {from_staging}")
                entry["last_id"] = txn.value(f"SELECT MAX(id) {from_staging}")
            placeholders = ", ".join("?" * len(entry))
            txn.execute(
                f"INSERT INTO {LEDGER_TABLE} ({', '.join(entry)}) VALUES ({placeholders})",
                *entry.values(),
            )
            txn.execute(f"DELETE {from_staging}")

    def _stage(self, rows: DataFrame) -> int:
        """Write ``rows`` to the staging table and return their unique attempt ID.

        The ID distinguishes them from rows left behind by other attempts.
        """
        attempt_id = uuid.uuid4().int >> 65
        staging_df = rows.select(
            *(
                col(name).cast(data_type)
                for name, data_type in self.spec.columns.items()
            ),
            lit(attempt_id).cast("bigint"),
        )
        with self._database.transaction() as txn:
            column_names = (*self._database.columns_of(self.spec), "attempt")
            staging_df = staging_df.toDF(*map(txn.stored_name, column_names))
        url = self._database.settings.url
        options = self._database.spark_options()
        staging_df.write.jdbc(url, self._staging, "append", options)
        return attempt_id
