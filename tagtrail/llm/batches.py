"""Utilities for processing Arrow batches of text within a Spark task, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

# Fixed per-row overhead, so that chunks of empty strings are also bounded.
ROW_BYTES = 64

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 4_000_000


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `limit` bytes (or list elements) of `column`. Rows are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = (
            length_fn(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots and backticks are allowed."""
    return col(f"`{name.replace('`', '``')}`")


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with low memory usage, supporting column names it would otherwise parse as nested fields.

    Sets a small Arrow batch size if the session has none configured, since several copies of each batch are in memory.
    """
    column_names = df.columns
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _DEFAULT_BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batch.rename_columns(column_names) for batch in batches)
        # Python workers are reused across tasks and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.toDF(*(f"column_{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def get_passthrough_columns(
    columns: Iterable[str], added_schema: StructType
) -> list[str]:
    """Return the columns that are not replaced by a column in `added_schema`."""
    return [name for name in columns if name.lower() not in added_schema.names]


def add_computed_columns(
    df: DataFrame,
    source_col: str,
    added_ddl: str,
    compute_factory: Callable[[], Callable[[pa.Array], Sequence]],
    keep: Sequence[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in `added_ddl`, computed from `source_col` without a shuffle.

    Each task calls `compute_factory` once to get a function that maps a chunk of `source_col` to one array per added
    column. The output starts with the `keep` columns (default: all). An added column replaces one with the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough = get_passthrough_columns(
        df.columns if keep is None else keep, added_schema
    )
    input_df = df.select(*map(named, dict.fromkeys([*passthrough, source_col])))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compute = None
        for chunk in chunks(batches, source_col, chunk_bytes):
            compute = compute or compute_factory()
            arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(
                    compute(chunk[source_col]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*chunk.columns[: len(passthrough)], *arrays],
                names=[*passthrough, *added_schema.names],
            )

    return map_batches(
        input_df,
        process_partition,
        StructType([*input_df.schema.fields[: len(passthrough)], *added_schema.fields]),
    )


def flatten_values(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat NumPy view of a string or binary array without nulls, and the offsets of its values."""
    _, offsets_buffer, data_buffer = (
        large_values := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def unflatten_values(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a flat NumPy array and offsets. This is the inverse of `flatten_values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class WordCache:
    """Caches per-word conversions so that only cache misses are converted. Evicts the least frequently used words.

    Each call scans all cached words, so pass chunks of about `CHUNK_BYTES` to amortize the cost.
    """

    CAPACITY_BYTES = 24 << 20
    CHUNK_BYTES = 2 << 20

    # Fraction of the capacity retained after eviction.
    _KEPT_SHARE = 0.75

    def __init__(self) -> None:
        self._words = self._translations = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)

    def translate(
        self, words: pa.ListArray, convert: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Map each word through `convert` and concatenate the results for each list of words."""
        if self._words.nbytes + self._translations.nbytes > self.CAPACITY_BYTES:
            self._make_room()
        encoded = words.flatten().dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.binary())
        # Build the hash table on this chunk's distinct words and probe with the cache; it is far smaller this way.
        chunk_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        converted = pa.array(
            convert(new_words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._translations = pa.concat_arrays([self._translations, converted])
        self._uses = np.concatenate(
            [self._uses + (chunk_indices >= 0), np.ones(len(new_words), np.float32)]
        )
        flat, byte_offsets = flatten_values(
            self._translations.take(cache_indices)
            .cast(pa.large_binary())
            .take(encoded.indices)
        )
        list_offsets = words.offsets.to_numpy()
        return unflatten_values(flat, byte_offsets[list_offsets - list_offsets[0]])

    def _make_room(self) -> None:
        """Evict the words used by the fewest calls, and decay the remaining counts to adapt to vocabulary drift."""
        usage_order = np.argsort(-self._uses, kind="stable")
        offset_bytes = np.dtype(np.int32).itemsize
        sizes = sum(
            pc.binary_length(array).to_numpy() + offset_bytes
            for array in (self._words, self._translations)
        )
        retained_indices = np.sort(
            usage_order[
                np.cumsum(sizes[usage_order]) <= self._KEPT_SHARE * self.CAPACITY_BYTES
            ]
        )
        self._words, self._translations = self._words.take(
            retained_indices
        ), self._translations.take(retained_indices)
        self._uses = self._uses[retained_indices] * self._KEPT_SHARE


@lru_cache(maxsize=1)
def worker_cache(conversion: str) -> WordCache:
    """Return the Python worker's word cache, which is reused across tasks until the `conversion` key changes."""
    return WordCache()
