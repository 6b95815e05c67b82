"""Searching a sharded vector index: every block of queries visits every shard, and the best hits are merged.

An index is a table with one row per shard and vector length: `shard`, `dims`, and arrays that only its kind of index
understands. A task holds one shard and one block at a time, and both are bounded whatever the data looks like,
because rows are dealt out by a hash of their id.
"""

from collections.abc import Callable, Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tagtrail.llm.tables import Workspace
from tagtrail.operators.relational import top_n_per_key

ROWS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 4096

Arrays = Mapping[str, np.ndarray]

# The places of some queries in their block, the ids that they found, and the scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def filter_valid_vectors(vectors: DataFrame, allow_zero: bool) -> DataFrame:
    """Return `vec_id` and `embedding` as doubles, for the rows that can take part in a search.

    Those are the ones with an id and with components, all finite. Of rows that share an id the least vector counts.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    has_components = (
        size(embedding) > 0 if allow_zero else exists(embedding, lambda x: x != 0)
    )
    rows = vectors.select(col("vec_id").cast("bigint"), embedding.cast("array<double>"))
    return top_n_per_key(
        rows.filter(col("vec_id").isNotNull() & is_finite & has_components),
        ["vec_id"],
        [embedding],
    )


def build_shards(
    vectors: DataFrame,
    n_shards: int,
    build: Callable[[np.ndarray, np.ndarray], Arrays],
    arrays: str,
) -> DataFrame:
    """Store an index of usable vectors. `build` turns a shard's ascending ids and its matrix into `arrays` (DDL)."""

    def index(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = (
            pc.list_flatten(rows["embedding"]).to_numpy().reshape(rows.num_rows, -1)
        )
        built = build(rows["vec_id"].to_numpy(), matrix)
        lists = {
            name: pa.ListArray.from_arrays([0, values.size], values.ravel())
            for name, values in built.items()
        }
        return pa.table({"shard": rows["shard"][:1], "dims": rows["dims"][:1], **lists})

    shards = _repartition_vectors(vectors, "shard", n_shards).groupBy("shard", "dims")
    return Workspace(vectors.sparkSession).save(
        shards.applyInArrow(index, f"shard bigint, dims int, {arrays}")
    )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    n_blocks: int,
    search: Callable[[Arrays, np.ndarray, np.ndarray], Hits],
    score_type: str,
    k: int,
) -> DataFrame:
    """Return for each usable query the `k` highest scores that `search` finds in any shard of its length.

    `search` gets a shard's arrays, and the ids and matrix of a block of queries. The result has `query_id`, `rank`
    (from 1), `vec_id` and `score`; ties go to the smaller id.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            for row, block in enumerate(tiles["queries"]):
                shard = {
                    name: tiles[name][row].values.to_numpy()
                    for name in tiles.schema.names
                    if name != "queries"
                }
                asking = block.values.sort(by="vec_id")
                ids = asking.field("vec_id").to_numpy()
                matrix = (
                    asking.field("embedding").flatten().to_numpy().reshape(len(ids), -1)
                )
                place, found, score = search(shard, ids, matrix)
                yield pa.record_batch(
                    {"query_id": ids[place], "vec_id": found, "score": score}
                )

    def every(count: int):
        return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = _repartition_vectors(queries, "block", n_blocks).groupBy("block", "dims")
    blocks = blocks.agg(collect_list(struct("vec_id", "embedding")).alias("queries"))
    # Tiles are costly for their size, so their number of tasks is not left to be chosen by bytes.
    tile = ["shard", "block", "dims"]
    tasks = n_shards * ceil(n_blocks / 16)
    left = index.withColumn("block", every(n_blocks)).repartition(tasks, *tile)
    right = blocks.withColumn("shard", every(n_shards)).repartition(tasks, *tile)
    tiles = left.join(right.hint("merge"), tile).drop(*tile)
    hits = tiles.mapInArrow(
        visit, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def compute_num_partitions(rows: DataFrame, rows_per_part: int) -> int:
    """Return into how many parts a table must be dealt."""
    return max(1, ceil(rows.count() / rows_per_part))


def _repartition_vectors(vectors: DataFrame, name: str, parts: int) -> DataFrame:
    dealt = vectors.withColumns(
        {name: pmod(xxhash64("vec_id"), lit(parts)), "dims": size("embedding")}
    )
    return dealt.repartition(parts, name)
