"""Tables backed by plain Parquet files.

Spark can neither overwrite a directory that it is reading nor roll back a partial append. Every write therefore goes
to new subdirectories, called parts, and is committed by adding them to a small index file. A failed write has no effect.

In a time-partitioned table each part holds one period, so reads, upserts and retention touch only the relevant
partitions, and reads need no join. Other tables use merge-on-read: an upsert adds a part that supersedes older rows.

A part removed from the index is deleted only by the run that wrote it. `unused_paths` lists the remaining orphans.
"""

import math
import re
import threading
import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, regexp_extract

from tagtrail.functions.times import (
    EPOCH,
    Span,
    micros,
    is_within_retention,
    period_index,
    time_range_filter,
)
from tagtrail.operators.history import find_missing_rows, get_hourly_time_spans
from tagtrail.operators.relational import top_n_per_key, union_all
from tagtrail.schemas import conform_to_schema, to_ddl, empty
from tagtrail.sources.files import Folder, Journal
from tagtrail.sources.tables import BatchToken, Table, TableSpec

# When a partition has more parts than this, the small ones are compacted.
MAX_PARTS = 16

# How long replaced parts are retained for in-flight queries that are still reading them.
READER_GRACE = timedelta(minutes=10)

# A part's name encodes its period and write mode: append, or upsert (supersedes earlier rows with the same key).
_APPEND_PREFIX = "added"
_UPSERT_PREFIX = "upserted"
_MANAGED_PART_PATTERN = (
    rf"(?:{_APPEND_PREFIX}|{_UPSERT_PREFIX})-[0-9a-f]{{32}}(?:/period=[^/]+)?"
)

# Metadata column in every part: the index version at the time the part was written.
_VERSION_COLUMN = "_version"


class ParquetTable(Table):
    """A table stored as Parquet files in a directory.

    `adopt` is the path of existing Parquet data that seeds a new table. That data is read in place and never copied,
    modified or deleted. Missing columns are read as null. The partition period is fixed when the table is created.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, adopt: str | None = None
    ) -> None:
        self.spec = spec
        self._spark = spark
        self._folder = Folder(spark, path)
        parts = [f"./{adopt}" if "/" not in adopt else adopt] if adopt else []
        period = spec.period and micros(spec.period)
        initial_index = {
            "schema": to_ddl(spec.schema),
            "period": period,
            "parts": parts,
            "receipts": {},
        }
        self._index = Journal(spark, self._folder.path_of("_index"), initial_index)
        self._period = period and (self._index.read().get("period") or period)
        self._retired_at: dict[str, float] = {}
        self._rewriting = threading.RLock()

    def create(self) -> None:
        if self._index.version() == 0:
            self._index.update(lambda index: index)

    def read(self, spans: Sequence[Span] | None = None) -> DataFrame:
        if spans is None:
            return self._merged(self._parts())
        return self._merged(self._parts_in(spans)).filter(
            time_range_filter(self.spec.time, spans)
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        versions = self._scan(self._parts()).join(
            keys, list(self.spec.key), "left_semi"
        )
        return top_n_per_key(
            versions, self.spec.key, [desc(_VERSION_COLUMN)]
        ).selectExpr(*self.spec.schema)

    def append(self, rows: DataFrame, receipt: BatchToken | None = None) -> None:
        if not self.has_seen(receipt):
            self._commit(self._write(rows, _APPEND_PREFIX), receipt=receipt)
            self._compact()

    def add_missing(self, staging: Self) -> None:
        staged = staging.read()
        self.append(
            find_missing_rows(
                self.read(get_hourly_time_spans(staged, self.spec.time)),
                staged,
                list(self.spec.key),
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        receipt: BatchToken | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        if self.has_seen(receipt):
            return
        if self._period or removed is not None:
            self._substitute(self._write(rows, _APPEND_PREFIX), removed, receipt)
        else:
            self._commit(self._write(rows, _UPSERT_PREFIX), receipt=receipt)
        self._compact()

    def replace(self, rows: DataFrame) -> None:
        with self._rewriting:
            self._commit(
                self._write(rows, _APPEND_PREFIX, unless_empty=False),
                instead_of=self._parts(),
            )

    def expire(self, before: datetime, received_before: datetime | None = None) -> None:
        is_expired, is_retained = col(self.spec.time) < lit(
            before
        ), is_within_retention(self.spec.time, before)
        if received_before is not None:
            is_pending = col("received_at") >= lit(received_before)
            is_expired, is_retained = (
                is_expired & (col("received_at").isNull() | ~is_pending),
                is_retained | is_pending,
            )
        cutoff = micros(before - EPOCH)
        with self._rewriting:
            parts = self._parts_in([(-math.inf, cutoff - 1)])
            expired_parts = [part for part in parts if self._span(part)[1] < cutoff]
            mixed_parts = [part for part in parts if part not in expired_parts]
            if not any(map(_is_upsert_part, mixed_parts)):
                mixed_parts = self._holding(
                    mixed_parts, lambda df: df.filter(is_expired)
                )
            # Fully expired partitions are dropped without a scan, unless they may contain pending rows.
            to_rewrite = (
                mixed_parts
                if received_before is None
                else [*expired_parts, *mixed_parts]
            )
            if expired_parts or mixed_parts:
                self._commit(
                    (
                        self._write(
                            self._merged(to_rewrite).filter(is_retained), _APPEND_PREFIX
                        )
                        if to_rewrite
                        else []
                    ),
                    [*expired_parts, *mixed_parts],
                )

    def close(self) -> None:
        self._release(grace=timedelta(0))

    def has_seen(self, receipt: BatchToken | None) -> bool:
        """Return whether this micro-batch, or a later one from the same stream, has been committed."""
        return (
            receipt is not None
            and self._index.read()["receipts"].get(receipt.stream_id, -1)
            >= receipt.batch_no
        )

    def unused_paths(self) -> list[str]:
        """List the parts and index files that the table no longer references.

        They are safe to delete while the table has no active writer.
        """
        referenced, unused = set(self._parts()), []
        for name in filter(_is_managed_part, self._folder.names()):
            parts = self._periods_under(name) or [name]
            unused += (
                [name] if referenced.isdisjoint(parts) else set(parts) - referenced
            )
        return sorted(map(self._folder.path_of, unused)) + self._index.outdated_files()

    def _parts(self) -> list[str]:
        return self._index.read()["parts"]

    def _span(self, part: str) -> Span:
        """Return the time range that a part covers."""
        period_match = _is_managed_part(part) and re.search(r"=(-?\d+)$", part)
        start = period_match and int(period_match[1]) * self._period
        return (
            (start, start + self._period - 1) if period_match else (-math.inf, math.inf)
        )

    def _parts_in(self, spans: Sequence[Span]) -> list[str]:
        @cache
        def overlaps(start: float, end: float) -> bool:
            return any(
                start <= span_end and span_start <= end
                for span_start, span_end in spans
            )

        return [part for part in self._parts() if overlaps(*self._span(part))]

    def _periods_under(self, name: str) -> list[str]:
        return [
            f"{name}/{entry}"
            for entry in self._folder.names(name)
            if entry.startswith("period=")
        ]

    def _scan(self, parts: Sequence[str], *extra_columns: Column) -> DataFrame:
        """Read parts without applying upserts. Adopted data is scanned separately, since it may be partitioned."""
        schema = {**self.spec.schema, _VERSION_COLUMN: "bigint"}
        managed_paths = [
            self._folder.path_of(part) for part in parts if _is_managed_part(part)
        ]
        groups = [
            paths
            for paths in (
                managed_paths,
                [part for part in parts if not _is_managed_part(part)],
            )
            if paths
        ]
        scans = [
            self._spark.read.schema(to_ddl(schema))
            .parquet(*paths)
            .select(*schema, *extra_columns)
            for paths in groups
        ]
        return union_all(scans) if scans else empty(self._spark, schema)

    def _merged(self, parts: Sequence[str]) -> DataFrame:
        """Read parts, given oldest first, and drop the rows superseded by a later upsert."""
        rows = self._scan(parts)
        if upsert_parts := list(filter(_is_upsert_part, parts[1:])):
            latest = (
                self._scan(upsert_parts)
                .groupBy(*self.spec.key)
                .agg(F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN))
            )
            same_key = " AND ".join(
                f"stored.{name} = newest.{name}" for name in self.spec.key
            )
            is_superseded = expr(
                f"{same_key} AND coalesce(stored.{_VERSION_COLUMN}, -1) < newest.{_VERSION_COLUMN}"
            )
            rows = rows.alias("stored").join(
                latest.alias("newest"), is_superseded, "left_anti"
            )
        return rows.selectExpr(*self.spec.schema)

    def _holding(
        self, parts: Sequence[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the parts that contain at least one row matched by `filter_fn`."""
        matched = [
            part
            for part in parts
            if not _is_managed_part(part)
            and not filter_fn(self._scan([part])).isEmpty()
        ]
        if managed_parts := list(filter(_is_managed_part, parts)):
            part = regexp_extract(
                "_metadata.file_path", f"({_MANAGED_PART_PATTERN})/[^/]+$", 1
            ).alias("_part")
            matched += [
                name
                for (name,) in filter_fn(self._scan(managed_parts, part))
                .select("_part")
                .distinct()
                .collect()
            ]
        return matched

    def _substitute(
        self,
        new_parts: list[str],
        removed: DataFrame | None,
        receipt: BatchToken | None,
    ) -> None:
        """Commit a copy-on-write upsert, rewriting only the existing parts that contain an upserted or removed key."""
        key_columns = list(self.spec.key)
        keys = union_all(
            df.select(*key_columns)
            for df in (self._scan(new_parts), removed)
            if df is not None
        )
        with self._rewriting:
            stale_parts = self._parts()
            if self._period and stale_parts:
                spans = [
                    *map(self._span, new_parts),
                    *(
                        []
                        if removed is None
                        else get_hourly_time_spans(removed, self.spec.time)
                    ),
                ]
                stale_parts = self._holding(
                    self._parts_in(spans),
                    lambda df: df.join(keys, key_columns, "left_semi"),
                )
            rewritten_parts = (
                self._write(
                    self._merged(stale_parts).join(keys, key_columns, "left_anti"),
                    _APPEND_PREFIX,
                )
                if stale_parts
                else []
            )
            self._commit([*rewritten_parts, *new_parts], stale_parts, receipt)

    def _compact(self) -> None:
        """Compact a partition's newest parts, stopping at one that is larger than all newer parts combined.

        Part sizes then grow geometrically with age, so each row is rewritten only a logarithmic number of times.
        """
        parts_by_period = defaultdict(list)
        small_parts = []
        # Skip compaction rather than block on another thread's rewrite; a later write can do it.
        if not self._rewriting.acquire(blocking=False):
            return
        try:
            for part in filter(_is_managed_part, self._parts()):
                parts_by_period[self._span(part)].append(part)
            for parts in (
                parts for parts in parts_by_period.values() if len(parts) > MAX_PARTS
            ):
                sizes = [self._folder.size(part) for part in parts]
                small_parts += parts[
                    next(
                        (
                            i
                            for i in range(len(parts))
                            if sizes[i] <= sum(sizes[i + 1 :])
                        ),
                        -2,
                    ) :
                ]
            if small_parts:
                kind = (
                    _UPSERT_PREFIX
                    if any(map(_is_upsert_part, small_parts))
                    else _APPEND_PREFIX
                )
                self._commit(
                    self._write(self._merged(small_parts), kind), instead_of=small_parts
                )
        finally:
            self._rewriting.release()

    def _write(
        self, rows: DataFrame, kind: str, unless_empty: bool = True
    ) -> list[str]:
        """Write rows to new, uncommitted parts and return the part names."""
        name = self._folder.reserve(kind)
        versioned = conform_to_schema(rows, self.spec.schema).selectExpr(
            "*", f"{self._index.version()}L AS {_VERSION_COLUMN}"
        )
        writer = versioned.write
        if self._period:
            with_period = versioned.withColumn(
                "period",
                period_index(self.spec.time, timedelta(microseconds=self._period)),
            )
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            ordered = with_period.hint("rebalance", "period").sortWithinPartitions(
                "period", *self.spec.order, self.spec.time
            )
            writer = ordered.write.partitionBy("period")
        try:
            writer.parquet(self._folder.path_of(name))
        except Exception:
            self._folder.discard(name)
            raise
        parts = self._periods_under(name) if self._period else [name]
        if not parts or (
            unless_empty and not self._period and self._scan(parts).isEmpty()
        ):
            self._folder.discard(name)
            return []
        self._folder.own.update(parts)
        return parts

    def _commit(
        self,
        parts: Sequence[str],
        instead_of: Sequence[str] = (),
        receipt: BatchToken | None = None,
    ) -> None:
        def update_index(index: dict[str, Any]) -> dict[str, Any]:
            retained_parts = [name for name in index["parts"] if name not in instead_of]
            committed_batches = index["receipts"] | (dict([receipt]) if receipt else {})
            return index | {
                "period": self._period,
                "parts": [*retained_parts, *parts],
                "receipts": committed_batches,
            }

        self._index.update(update_index)
        if instead_of:
            self._retired_at |= dict.fromkeys(instead_of, time.monotonic())
            self._release(READER_GRACE)

    def _release(self, grace: timedelta) -> None:
        """Delete the parts written by this run that were replaced at least `grace` ago."""
        with self._rewriting:
            to_delete = [
                part
                for part, retired_at in self._retired_at.items()
                if time.monotonic() - retired_at >= grace.total_seconds()
            ]
            for part in to_delete:
                del self._retired_at[part]
                self._folder.discard(part)
            for name in {
                part.partition("/")[0] for part in filter(_is_managed_part, to_delete)
            }:
                if not self._periods_under(name):
                    self._folder.discard(name)


def _is_managed_part(part: str) -> bool:
    return re.fullmatch(_MANAGED_PART_PATTERN, part) is not None


def _is_upsert_part(part: str) -> bool:
    return part.startswith(_UPSERT_PREFIX) and _is_managed_part(part)
