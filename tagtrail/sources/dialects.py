"""SQL dialects for the supported databases: type mappings, string comparison and unsupported values."""

import math
from collections.abc import Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    nvl,
    when,
)

from tagtrail.functions.text import escaped, unescaped

# If a database does not support non-finite numbers, they are stored as null and encoded in a separate column. Its n-th
# digit from the right is the code for the n-th double column: 1, 2 or 3, a 1-based index into _NON_FINITE_NUMBERS.
NON_FINITE_COLUMN = "non_finite"
_NON_FINITE_NUMBERS = (math.inf, -math.inf, math.nan)


class Dialect(NamedTuple):
    """A database's Spark-to-SQL type mapping and the conversions needed to round-trip values losslessly.

    `same_text` is a SQL template for exact string equality, including case and trailing spaces. `key_string` is the
    type for string keys when the `string` type is not comparable. An `embedded` database runs in-process.
    """

    string: str
    double: str
    timestamp: str
    same_text: str = "{0} = {1}"
    key_string: str = ""
    refused_characters: str = ""
    refuses_non_finite: bool = False
    read_options: Mapping[str, str] = MappingProxyType({})
    embedded: bool = False

    def type_of(self, spark_type: str, is_key: bool = False) -> str:
        """Return the SQL type for a Spark type. Integer types have the same name in every dialect."""
        if is_key and spark_type == "string" and self.key_string:
            return self.key_string
        return self._asdict().get(spark_type, spark_type.upper())

    def storable(self, df: DataFrame) -> DataFrame:
        """Encode values the database rejects, since a single one would fail the whole batch on every retry."""
        updates = {}
        if self.refused_characters:
            updates |= {
                name: escaped(name, self.refused_characters)
                for name in _columns_of_type(df, "string")
            }
        if self.refuses_non_finite:
            non_finite_values = lit(list(_NON_FINITE_NUMBERS))
            codes = {
                name: nvl(array_position(non_finite_values, col(name)), lit(0))
                for name in _columns_of_type(df, "double")
            }
            packed_codes = sum(
                (code * 10**i for i, code in enumerate(codes.values())),
                lit(0).cast("bigint"),
            )
            updates |= {
                name: when(code == 0, col(name)) for name, code in codes.items()
            }
            updates[NON_FINITE_COLUMN] = when(packed_codes > 0, packed_codes)
        return df.withColumns(updates)

    def restored(self, df: DataFrame) -> DataFrame:
        """Decode values encoded by `storable`."""
        updates = {}
        if self.refused_characters:
            updates |= {
                name: unescaped(name, self.refused_characters)
                for name in _columns_of_type(df, "string")
            }
        for i, name in enumerate(
            _columns_of_type(df, "double") if self.refuses_non_finite else ()
        ):
            code = expr(f"int({NON_FINITE_COLUMN} div {10**i} % 10)")
            updates[name] = coalesce(
                get(lit(list(_NON_FINITE_NUMBERS)), code - 1), name
            )
        return df.withColumns(updates).drop(NON_FINITE_COLUMN)


def _columns_of_type(df: DataFrame, spark_type: str) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == spark_type]


DIALECTS = {
    "postgresql": Dialect(
        "TEXT", "DOUBLE PRECISION", "TIMESTAMP WITH TIME ZONE", refused_characters="\0"
    ),
    "sqlserver": Dialect(
        "NVARCHAR(MAX) COLLATE Latin1_General_100_BIN2",
        "FLOAT",
        "DATETIME2(6)",
        same_text="{0} = {1} COLLATE Latin1_General_100_BIN2 AND LEN({0} + '.') = LEN({1} + '.')",
        refuses_non_finite=True,
    ),
    # Spark binds null strings as CLOBs. Derby accepts those only in CLOB columns, which it cannot filter on.
    "derby": Dialect(
        "CLOB",
        "DOUBLE",
        "TIMESTAMP",
        same_text="{0} = {1} AND LENGTH({0}) = LENGTH({1})",
        key_string="VARCHAR(32672)",
        refuses_non_finite=True,
        read_options={"pushDownPredicate": "false"},
        embedded=True,
    ),
}
