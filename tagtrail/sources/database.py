"""Relational database tables accessed over JDBC.

Executors always read and write rows in parallel. Spark's JDBC writer can only append, so each write bulk-loads a
temp table first and then modifies the target table in a single transaction.

String equality varies between databases: some ignore case, others trailing spaces. Tables created by this module
therefore have an extra column, a digest of the string key columns, which replaces them in the primary key.

Pre-existing tables are used as is, and their schema is never altered. Any columns they lack, such as each row's arrival
time, are stored under the same key in a companion table, `<name>_extra`, which is updated in the same transaction.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, sha2, substring, to_json

from tagtrail.functions.times import Span, time_range_filter
from tagtrail.schemas import conform_to_schema, to_ddl, empty, with_missing_columns
from tagtrail.session import checkpoint
from tagtrail.sources.dialects import DIALECTS, NON_FINITE_COLUMN, Dialect
from tagtrail.sources.tables import BatchToken, Table, TableSpec

DIGEST_COLUMN = "key_digest"
_DIGEST_LENGTH = 32


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: `url`, `properties` such as user and password, and the max concurrent `connections`."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def __post_init__(self) -> None:
        if not self.url.startswith(tuple(f"jdbc:{name}:" for name in DIALECTS)):
            raise ValueError(f"The database must be one of: {', '.join(DIALECTS)}.")

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        return DIALECTS[self.url.split(":")[1]]


class _TableMetadata(NamedTuple):
    """Metadata for a physical table: `columns` maps lowercase to actual names, and `clobs` holds the CLOB columns."""

    name: str
    columns: Mapping[str, str]
    clobs: frozenset[str] = frozenset()

    def __str__(self) -> str:
        return f'"{self.name}"'

    def column(self, name: str) -> str:
        return f'{self}."{self.columns[name]}"'


class DatabaseTable(Table):
    """A JDBC-backed table. Keys make every write idempotent, so batch tokens are ignored.

    `adopt` is the path of existing Parquet data used to seed the table when it is first created.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        spec: TableSpec,
        adopt: str | None = None,
    ) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain table name.")
        self.spec = spec
        self.name = name
        self._spark = spark
        self._database = database
        self._adopt = adopt
        self._key = [
            DIGEST_COLUMN,
            *(column for column in spec.key if spec.schema[column] != "string"),
        ]
        non_finite_schema = (
            {NON_FINITE_COLUMN: "bigint"} if database.dialect.refuses_non_finite else {}
        )
        self._schema = {**spec.schema, **non_finite_schema}

    def create(self) -> None:
        tables = self._stored()
        if not tables:
            self._create_own()
        elif len(tables) == 1 and (missing_columns := self._lacking(tables[0])):
            columns = dict.fromkeys(
                filter(None, [*self.spec.key, self.spec.time, *missing_columns])
            )
            self._execute(
                self._definition(f"{self.name}_extra", columns),
                *self._indexes(f"{self.name}_extra"),
            )

    def read(self, time_ranges: Sequence[Span] | None = None) -> DataFrame:
        if self._adopt is not None:
            self.create()
        if not (tables := self._stored()):
            return empty(self._spark, self.spec.schema)
        join_keys = list(self.spec.key)
        df = self._scan(tables[0])
        for companion in tables[1:]:
            df = df.join(
                self._scan(companion).select(*join_keys, *self._lacking(tables[0])),
                join_keys,
                "left",
            )
        df = self._database.dialect.restored(
            conform_to_schema(with_missing_columns(df, self._schema), self._schema)
        )
        return (
            df
            if time_ranges is None
            else df.filter(time_range_filter(self.spec.time, time_ranges))
        )

    def append(self, df: DataFrame, batch_token: BatchToken | None = None) -> None:
        self.create()
        with self._loaded(df) as temp_table:
            self._execute(*self._inserts(temp_table, self._stored(), only_missing=True))

    def add_missing(self, staging: Self) -> None:
        self.create()
        staging_tables = staging._stored()
        if len(staging_tables) == 1 and DIGEST_COLUMN in staging_tables[0].columns:
            self._execute(
                *self._inserts(staging_tables[0], self._stored(), only_missing=True)
            )
        else:
            self.append(staging.read())

    def upsert(
        self,
        df: DataFrame,
        batch_token: BatchToken | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        self.create()
        input_dfs = (
            [df]
            if removed is None
            else [
                df,
                with_missing_columns(removed.select(*self.spec.key), self.spec.schema),
            ]
        )
        with ExitStack() as stack:
            tables = self._stored()
            temp_tables = [
                stack.enter_context(self._loaded(input_df)) for input_df in input_dfs
            ]
            for temp_table in temp_tables:
                self._execute(*self._probing_indexes(temp_table, tables))
            pairs = [
                (table, temp_table) for table in tables for temp_table in temp_tables
            ]
            deletes = [
                f"DELETE FROM {table} WHERE {self._matched_in(temp_table, table)}"
                for table, temp_table in pairs
            ]
            self._execute(*deletes, *self._inserts(temp_tables[0], tables))

    def replace(self, df: DataFrame) -> None:
        """Truncate and reload a staging table created by this module. For other tables, apply only the diff, by key."""
        self.create()
        table, *companions = self._stored()
        if self.spec.staging and DIGEST_COLUMN in table.columns and not companions:
            self._execute(f"TRUNCATE TABLE {table}")
            self._load(df, table)
            return
        new_df = checkpoint(conform_to_schema(df, self.spec.schema))
        current_df = checkpoint(self.read())
        self.upsert(
            new_df.subtract(current_df),
            removed=current_df.join(new_df, list(self.spec.key), "left_anti"),
        )

    def expire(self, before: datetime, received_before: datetime | None = None) -> None:
        self.create()
        tables = self._stored()
        with self._transaction() as connection:
            for table in tables:
                sql = f"DELETE FROM {table} WHERE {table.column(self.spec.time)} < ?"
                if received_before is not None:
                    arrival_table = next(
                        candidate
                        for candidate in tables
                        if "received_at" in candidate.columns
                    )
                    arrival_col = arrival_table.column("received_at")
                    is_recent = f"{arrival_col} IS NOT NULL AND {arrival_col} >= ?"
                    sql += f" AND NOT ({is_recent if arrival_table is table else self._matched_in(arrival_table, table, is_recent)})"
                statement = connection.prepareStatement(sql)
                for position, cutoff in enumerate(
                    filter(None, (before, received_before)), start=1
                ):
                    statement.setTimestamp(position, cutoff)
                statement.executeUpdate()

    def _create_own(self) -> None:
        table_ddl = self._definition(self.name, self._schema)
        index_ddls = self._indexes(self.name)
        if self._adopt is None:
            self._execute(table_ddl, *([] if self.spec.staging else index_ddls))
            return
        with self._loaded(
            self._spark.read.schema(to_ddl(self.spec.schema)).parquet(self._adopt)
        ) as temp_table:
            if self._database.dialect.embedded:
                # No row can have been loaded twice, so rename the temp table instead of copying it to deduplicate.
                self._execute(
                    f'RENAME TABLE {temp_table} TO "{self.name}"', *index_ddls
                )
            else:
                self._execute(
                    table_ddl,
                    *self._inserts(temp_table, [temp_table._replace(name=self.name)]),
                    *index_ddls,
                )

    def _lacking(self, table: _TableMetadata) -> list[str]:
        return [column for column in self._schema if column not in table.columns]

    def _definition(self, name: str, columns: Sequence[str]) -> str:
        dialect = self._database.dialect
        types = {
            column: dialect.type_of(self._schema[column], column in self.spec.key)
            for column in columns
        }
        types[DIGEST_COLUMN] = f"CHAR({_DIGEST_LENGTH})"
        column_defs = [
            f'"{column}" {sql_type}{" NOT NULL" if column in self._key else ""}'
            for column, sql_type in types.items()
        ]
        return f'CREATE TABLE "{name}" ({", ".join(column_defs)})'

    def _indexes(self, name: str) -> list[str]:
        """Return the DDL for the primary key and for the time index used by retention."""
        time_index = (
            [f'CREATE INDEX "{name}_time" ON "{name}" ("{self.spec.time}")']
            if self.spec.time
            else []
        )
        return [
            f'ALTER TABLE "{name}" ADD PRIMARY KEY ({_format_column_list(self._key)})',
            *time_index,
        ]

    def _probing_indexes(
        self, temp_table: _TableMetadata, tables: Sequence[_TableMetadata]
    ) -> list[str]:
        """Return DDL to index a temp table in an embedded database, which otherwise scans it once per target row."""
        keys = {
            tuple(self._key if DIGEST_COLUMN in table.columns else self.spec.key)
            for table in tables
        }
        index_ddls = [
            f'CREATE INDEX "{temp_table.name}_{i}" ON {temp_table} ({_format_column_list(key)})'
            for i, key in enumerate(keys)
        ]
        return index_ddls if self._database.dialect.embedded else []

    def _inserts(
        self,
        source: _TableMetadata,
        tables: Sequence[_TableMetadata],
        only_missing: bool = False,
    ) -> list[str]:
        """Return INSERTs that copy `source` into `tables`: companion first, while the main table lacks the new keys."""
        # DISTINCT drops duplicates from tasks retried after their commit. Executor loss cannot occur in embedded mode.
        select = "SELECT" if self._database.dialect.embedded else "SELECT DISTINCT"
        where = (
            f" WHERE NOT {self._matched_in(tables[0], source)}" if only_missing else ""
        )
        statements = []
        for table in reversed(tables):
            common_columns = [
                column for column in source.columns if column in table.columns
            ]
            target_columns = _format_column_list(
                [table.columns[column] for column in common_columns]
            )
            statements.append(
                f"INSERT INTO {table} ({target_columns}) {select} {_format_column_list(common_columns)} FROM {source}{where}"
            )
        return statements

    def _matched_in(
        self, inner: _TableMetadata, outer: _TableMetadata, *conditions: str
    ) -> str:
        dialect = self._database.dialect
        key_conditions = []
        for name in (
            self._key
            if DIGEST_COLUMN in inner.columns and DIGEST_COLUMN in outer.columns
            else self.spec.key
        ):
            operands = (
                (
                    f"CAST({table.column(name)} AS {dialect.key_string})"
                    if name in table.clobs
                    else table.column(name)
                )
                for table in (inner, outer)
            )
            key_conditions.append(
                (
                    dialect.same_text
                    if self._schema.get(name) == "string"
                    else "{0} = {1}"
                ).format(*operands)
            )
        return f"EXISTS (SELECT 1 FROM {inner} WHERE {' AND '.join([*key_conditions, *conditions])})"

    def _scan(self, table: _TableMetadata) -> DataFrame:
        """Read a table in parallel, range-partitioned by key digest or, if it has none, its first timestamp column."""
        database = self._database
        options = {
            **database.dialect.read_options,
            **database.properties,
            "fetchsize": str(database.batch_size),
        }
        columns = [column for column in self._schema if column in table.columns]
        time_col = next(
            (column for column in columns if self._schema[column] == "timestamp"), None
        )
        predicates = (
            _digest_range_predicates(database.connections)
            if DIGEST_COLUMN in table.columns
            else None
        )
        if time_col and not predicates:
            with self._transaction() as connection:
                sql = f"SELECT MIN({table.column(time_col)}), MAX({table.column(time_col)}) FROM {table}"
                bounds = connection.createStatement().executeQuery(sql)
                if bounds.next() and bounds.getString(1):
                    options |= {
                        "partitionColumn": table.columns[time_col],
                        "numPartitions": str(database.connections),
                    }
                    options |= {
                        "lowerBound": bounds.getString(1),
                        "upperBound": bounds.getString(2),
                    }
        df = self._spark.read.jdbc(
            database.url, str(table), predicates=predicates, properties=options
        )
        return df.selectExpr(
            *(f"`{table.columns[column]}` AS `{column}`" for column in columns)
        )

    def _load(self, df: DataFrame, table: _TableMetadata) -> None:
        database = self._database
        string_keys = array(
            *(
                column
                for column in self.spec.key
                if self.spec.schema[column] == "string"
            )
        )
        digest = substring(
            sha2(to_json(string_keys.cast("array<string>")), 256), 1, _DIGEST_LENGTH
        )
        # Repartition rather than coalesce, so the connection limit does not also cap upstream parallelism.
        keyed_df = (
            conform_to_schema(df, self.spec.schema)
            .repartition(database.connections)
            .withColumn(DIGEST_COLUMN, digest)
        )
        properties = {**database.properties, "batchsize": str(database.batch_size)}
        database.dialect.storable(keyed_df).write.jdbc(
            database.url, str(table), "append", properties
        )

    @contextmanager
    def _loaded(self, df: DataFrame) -> Iterator[_TableMetadata]:
        """Bulk-load `df` into a new temp table, yield its metadata, and drop the table on exit."""
        temp_table = _TableMetadata(
            f"load_{uuid.uuid4().hex}",
            {column: column for column in [*self._schema, DIGEST_COLUMN]},
        )
        self._execute(self._definition(temp_table.name, self._schema))
        try:
            self._load(df, temp_table)
            yield temp_table
        finally:
            if self._describe(temp_table.name):
                self._execute(f"DROP TABLE {temp_table}")

    def _stored(self) -> list[_TableMetadata]:
        """Return metadata for the main table and its companion, omitting any that do not exist."""
        if not (table := self._describe(self.name)):
            return []
        if missing_keys := [
            column for column in self.spec.key if column not in table.columns
        ]:
            raise ValueError(f"The table {table} lacks the key columns {missing_keys}.")
        companion = self._lacking(table) and self._describe(f"{self.name}_extra")
        return [table, companion] if companion else [table]

    def _describe(self, name: str) -> _TableMetadata | None:
        """Look up table metadata. Also tries upper and lower case, since databases case-fold unquoted identifiers."""
        with self._transaction() as connection:
            for candidate in dict.fromkeys([name, name.upper(), name.lower()]):
                result_set, types = (
                    connection.getMetaData().getColumns(
                        None, connection.getSchema(), candidate, None
                    ),
                    {},
                )
                while result_set.next():
                    # Require an exact match: getColumns treats an underscore as a single-character wildcard.
                    if result_set.getString("TABLE_NAME") == candidate:
                        types[result_set.getString("COLUMN_NAME")] = (
                            result_set.getString("TYPE_NAME")
                        )
                if types:
                    clobs = frozenset(
                        column.lower()
                        for column, sql_type in types.items()
                        if sql_type == "CLOB"
                    )
                    return _TableMetadata(
                        candidate, {column.lower(): column for column in types}, clobs
                    )
        return None

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for sql in statements:
                connection.createStatement().executeUpdate(sql)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self._database.properties))
        connection = java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _digest_range_predicates(num_partitions: int) -> list[str]:
    """Return predicates that split a table into key digest ranges, one per read partition."""
    boundaries = [
        f"{0x10000 * i // num_partitions:04x}" for i in range(1, num_partitions)
    ]
    lower_bounds = [
        "1 = 1",
        *(f""""{DIGEST_COLUMN}" >= '{boundary}'""" for boundary in boundaries),
    ]
    upper_bounds = [
        *(f""""{DIGEST_COLUMN}" < '{boundary}'""" for boundary in boundaries),
        "1 = 1",
    ]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]
