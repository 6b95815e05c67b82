"""The storage-independent table interface used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from tagtrail.functions.times import Span
from tagtrail.schemas import Schema


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, its primary `key`, and the `time` column used for retention.

    A `staging` table is reloaded before each use, so its writes need not be atomic. If `period` is set, a file-based
    table is partitioned by its time column, which must be part of the key to support upserts. Its files are sorted
    by `order` and then by time to enable data skipping.
    """

    schema: Schema
    key: tuple[str, ...]
    time: str | None = None
    staging: bool = False
    period: timedelta | None = None
    order: tuple[str, ...] = ()


class BatchToken(NamedTuple):
    """Idempotency token for one micro-batch of one stream, so that a sink can detect a replay after a restart."""

    stream_id: str
    batch_no: int


class Table(ABC):
    """A table with atomic, idempotent writes. Only one process may write to it at a time."""

    spec: TableSpec

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist. An existing table keeps its rows."""

    @abstractmethod
    def read(self, spans: Sequence[Span] | None = None) -> DataFrame:
        """Read the table, optionally pruned to `spans` (rows between spans may remain). A missing table is empty."""

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows with these keys. The table is not shuffled if `keys` is small enough to broadcast."""
        return self.read().join(keys, list(self.spec.key), "left_semi")

    @abstractmethod
    def append(self, rows: DataFrame, receipt: BatchToken | None = None) -> None:
        """Append rows with new keys. Repeating the call with the same batch token is a no-op."""

    @abstractmethod
    def add_missing(self, staging: Self) -> None:
        """Insert the rows of a staging table whose keys are not yet in this table."""

    @abstractmethod
    def upsert(
        self,
        rows: DataFrame,
        receipt: BatchToken | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the keys in `removed` and upsert `rows` by key, unless the batch token is already committed."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""

    @abstractmethod
    def expire(self, before: datetime, received_before: datetime | None = None) -> None:
        """Delete the rows whose time is strictly before `before`. Rows with a null time are retained.

        If `received_before` is set, rows whose message arrived at or after that time are also retained.
        """

    def close(self) -> None:
        """Delete the data that this run wrote and later replaced. DataFrames read before a write may become invalid."""
