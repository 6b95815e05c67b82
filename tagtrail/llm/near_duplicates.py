"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Index each document by the coordinate-value pairs (tokens) of its signature and count the posting list lengths.
   Documents with identical shingle sets are deduplicated to one representative.
2. Apply prefix filtering: two signatures that reach the match threshold must share a token in their prefixes (the
   rarest tokens of each). Most documents share no prefix token and are pruned here.
3. Group the remaining documents into candidate clusters (families), each led by the most central document of a prefix
   posting list. Each family is split into bounded-size work units (tiles), within which `collisions` merges the
   posting lists, counts collisions and verifies links against the full shingle sets.
4. Skip posting lists that fall within a single component or tile. For the rest, compare the blocks of documents that
   share a list in a second round of tiles, so that splitting families loses no links.

Candidate pairs are never materialized as rows: a tile returns only the links that merge components.
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tagtrail.llm.batches import (
    add_computed_columns,
    lengths_to_offsets,
    chunks,
    map_batches,
    named,
    rebatch_by_key,
)
from tagtrail.llm.collisions import SimilarityConfig, link_documents
from tagtrail.llm.shingles import compute_shingle_sets
from tagtrail.llm.tables import Workspace, broadcast_if_small
from tagtrail.operators.components import connected_components
from tagtrail.operators.relational import (
    top_n_per_key,
    join_aggregated,
    with_group_aggregates,
)

BLOCK_BYTES = 4 << 20

# Overhead of a document's signature and postings in a tile, in equivalent bytes of text.
_SIGNATURE_OVERHEAD_BYTES = 512

# Small enough for a chunk's hashes to stay in the CPU cache across all permutations.
_SIGNATURE_CHUNK_BYTES = 1 << 18

# The document id and the text hash, which distinguishes rows with the same id.
_KEY_COLUMNS = ["doc_id", "variant"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components of near duplicates.

    Returns one row per id: `doc_id`, `n_shingles`, `component_id` (the minimum id in its component), `kept` (whether it
    is that id) and `n_rows` (the number of input rows with the id). Each task compares about twice `block_bytes` of
    text at a time; this setting does not affect the result.

    Null texts and texts without words have no shingles and are never linked. Long texts are not truncated.
    Rows with a null id are dropped. Rows with the same id count as one document, using the text with the lowest
    `xxhash64`. Other columns are ignored, and empty input gives an empty result.
    """
    workspace = Workspace(docs.sparkSession)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("variant"), "text"
    )
    signatures = workspace.save(_compute_signatures(texts, similarity))
    exact_groups = workspace.save(_group_exact_duplicates(signatures))
    prefixes = workspace.save(
        _compute_prefixes(signatures, exact_groups, similarity, workspace)
    )
    workspace.keep_only(exact_groups, prefixes)
    components = _find_connected_components(
        texts, prefixes, similarity, block_bytes, workspace
    )
    workspace.keep_only(exact_groups)
    component_id = coalesce("root", "node")
    return exact_groups.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, with all its columns. Rows with a null id are also kept."""
    duplicates = find_near_duplicates(docs, similarity).filter(
        ~col("kept") | (col("n_rows") > 1)
    )
    duplicates = Workspace(docs.sparkSession).save(duplicates.select("doc_id", "kept"))
    result = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        rows = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        ).select(struct("*").alias("row"))
        order_by = [xxhash64("row.text"), to_json("row")]
        result = result.unionByName(
            top_n_per_key(rows, ["row.doc_id"], order_by).select("row.*")
        )
    return result.select(*map(named, docs.columns))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def minhash_chunk(chunk: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(chunk, similarity.shingle_words)
        offsets = lengths_to_offsets((shingle_sets.sizes > 0) * similarity.coordinates)
        tokens = pa.ListArray.from_arrays(
            offsets, shingle_sets.signatures(similarity.coordinates).ravel()
        )
        return [shingle_sets.sizes, shingle_sets.fingerprints(), tokens]

    weighted_texts = texts.withColumn(
        "weight", octet_length("text") + _SIGNATURE_OVERHEAD_BYTES
    )
    added_schema = "n_shingles bigint, fingerprint binary, signature array<bigint>"
    return add_computed_columns(
        weighted_texts,
        "text",
        added_schema,
        lambda: minhash_chunk,
        [*_KEY_COLUMNS, "weight"],
        _SIGNATURE_CHUNK_BYTES,
    )


def _group_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return one row per id with `node`, the minimum id that has the same shingle set."""
    documents = (
        signatures.groupBy("doc_id")
        .agg(
            F.min(struct("variant", "fingerprint", "n_shingles")).alias("chosen"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "chosen.*", "n_rows")
    )
    exact_groups = with_group_aggregates(
        documents, ["fingerprint"], F.min("doc_id").alias("node")
    )
    node = when(col("n_shingles") > 0, col("node")).otherwise(col("doc_id"))
    return exact_groups.select(
        *_KEY_COLUMNS, "n_shingles", "n_rows", node.alias("node")
    )


def _compute_prefixes(
    signatures: DataFrame,
    exact_groups: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the representatives that can reach the match threshold, with the shared tokens of their prefix."""
    threshold = similarity.min_collisions
    postings = signatures.select("doc_id", explode("signature").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("n"), F.min("doc_id").alias("doc_id")
    )
    # Compute the frequency of each shared token and the number of singleton tokens per document in a single pass.
    is_singleton = col("n") == 1
    singleton_doc_id = when(is_singleton, col("doc_id"))
    shared_token = when(~is_singleton, col("token"))
    counts = workspace.save(
        token_stats.groupBy(
            singleton_doc_id.alias("doc_id"), shared_token.alias("token")
        ).agg(F.sum("n").alias("n"))
    )
    candidates = workspace.save(
        exact_groups.filter((col("doc_id") == col("node")) & (col("n_shingles") > 0))
        .join(counts.select("doc_id", "n"), "doc_id", "left")
        .filter(
            (col("n_rows") > 1)
            | (coalesce("n", lit(0)) <= similarity.coordinates - threshold)
        )
        .select(*_KEY_COLUMNS)
    )
    return (
        signatures.join(broadcast_if_small(candidates), _KEY_COLUMNS, "left_semi")
        .select(*_KEY_COLUMNS, "weight", explode("signature").alias("token"))
        .join(counts.select("token", "n"), "token")
        .groupBy(*_KEY_COLUMNS, "weight")
        .agg(
            sort_array(collect_set(struct("n", "token"))).alias("lists"),
            F.sum("n").alias("centrality"),
        )
        .filter(size("lists") >= threshold)
        .withColumn("prefix", F.slice("lists.token", 1, size("lists") - threshold + 1))
        .drop("lists")
    )


def _find_connected_components(
    texts: DataFrame,
    prefixes: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Map each linked representative (`node`) to the minimum id in its connected component (`root`)."""
    families = _assign_blocks(
        workspace.save(_assign_families(prefixes)), "family", block_bytes
    )
    members = workspace.save(
        families.select(
            *_KEY_COLUMNS, "weight", "family", xxhash64("family", "block").alias("tile")
        )
    )
    member_texts = texts.join(
        broadcast_if_small(members.select(*_KEY_COLUMNS)), _KEY_COLUMNS, "left_semi"
    )
    member_texts = workspace.save(
        top_n_per_key(member_texts, ["doc_id"], ["variant"]).drop("variant")
    )

    # Replicate each family's leader to all of the family's tiles to connect them.
    tile_assignments = members.select(
        explode(array("doc_id", "family")).alias("doc_id"), "tile"
    ).distinct()
    tile_assignments = tile_assignments.withColumns(
        {"component": col("doc_id"), "side": col("doc_id")}
    )
    components = connected_components(
        workspace.save(_find_links(tile_assignments, member_texts, similarity))
    )

    labelled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.select(
        "doc_id",
        "weight",
        "family",
        "tile",
        coalesce("root", "doc_id").alias("component"),
    )
    unresolved = workspace.save(
        _find_unresolved_documents(
            workspace.save(labelled.join(prefixes.select("doc_id", "prefix"), "doc_id"))
        )
    )
    if unresolved.isEmpty():
        return components
    tile_assignments = _assign_cross_group_tiles(unresolved, block_bytes, workspace)
    return connected_components(
        components.unionByName(
            workspace.save(_find_links(tile_assignments, member_texts, similarity))
        )
    )


def _assign_families(prefixes: DataFrame) -> DataFrame:
    """Set `family` to the most central member of each document's longest shared prefix posting list.

    Documents that share no prefix token are dropped.
    """
    postings = prefixes.select(
        *_KEY_COLUMNS,
        "weight",
        "centrality",
        posexplode("prefix").alias("place", "token")
    )
    leaders = (
        postings.groupBy("token")
        .agg(
            F.max(struct("centrality", "doc_id"))["doc_id"].alias("leader"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    postings_with_leader = join_aggregated(postings, leaders, ["token"])
    return postings_with_leader.groupBy(*_KEY_COLUMNS, "weight").agg(
        max_by("leader", "place").alias("family")
    )


def _assign_blocks(
    members: DataFrame, group_column: str, block_bytes: int
) -> DataFrame:
    """Hash-partition the documents of each group into `n_blocks` blocks of about `block_bytes` each."""
    with_block_counts = with_group_aggregates(
        members, [group_column], F.ceil(F.sum("weight") / block_bytes).alias("n_blocks")
    )
    return with_block_counts.withColumn(
        "block", pmod(xxhash64("doc_id"), col("n_blocks"))
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _find_unresolved_documents(labelled: DataFrame) -> DataFrame:
    """Return the documents whose prefix tokens span multiple components and multiple tiles, with those `tokens`."""
    postings = labelled.withColumn("token", explode("prefix")).drop("prefix")
    token_status = postings.groupBy("token").agg(
        (_has_multiple_values("component") & _has_multiple_values("tile")).alias("open")
    )
    unresolved_postings = join_aggregated(
        postings, token_status.filter("open").select("token"), ["token"], "left_semi"
    )
    return unresolved_postings.groupBy(*postings.columns[:-1]).agg(
        collect_list("token").alias("tokens")
    )


def _assign_cross_group_tiles(
    unresolved: DataFrame, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Assign each document to one tile per block of every group with which it shares an unresolved token.

    Each large component forms its own group, whose blocks need not be compared with each other. The remaining documents
    are hashed by family into groups of about one block, to avoid replicating a document once per small family.
    """
    n_groups = ceil(unresolved.agg(F.sum("weight")).first()[0] / block_bytes)
    members = with_group_aggregates(
        unresolved, ["component"], (2 * F.sum("weight") > block_bytes).alias("solid")
    )
    family_bucket = pmod(xxhash64("family"), lit(n_groups))
    group = xxhash64(
        "solid", when(col("solid"), col("component")).otherwise(family_bucket)
    )
    members = workspace.save(
        _assign_blocks(members.withColumn("group", group), "group", block_bytes)
    )
    postings = members.withColumn("token", explode("tokens"))
    groups_by_token = (
        postings.groupBy("token", "group", "n_blocks")
        .agg(
            (_has_multiple_values("component") & _has_multiple_values("tile")).alias(
                "meets_itself"
            )
        )
        .groupBy("token")
        .agg(
            sort_array(collect_list(struct("group", "n_blocks", "meets_itself"))).alias(
                "hosts"
            )
        )
    )
    target_groups = F.filter(
        flatten(collect_set("hosts")),
        lambda target: (target.group != col("group")) | target.meets_itself,
    )
    replicas = (
        join_aggregated(postings, groups_by_token, ["token"])
        .groupBy("doc_id", "component", "tile", "group", "block")
        .agg(
            array_distinct(
                transform(
                    target_groups, lambda target: target.dropFields("meets_itself")
                )
            ).alias("hosts")
        )
        .withColumn("host", explode("hosts"))
        .withColumn("host_block", explode(sequence(lit(0), col("host.n_blocks") - 1)))
    )
    source_block = xxhash64("group", "block")
    target_block = xxhash64("host.group", "host_block")
    tile = xxhash64(
        least(source_block, target_block), greatest(source_block, target_block)
    )
    side = xxhash64(
        tile, when(source_block == target_block, col("tile")).otherwise(source_block)
    )
    return replicas.select(
        "doc_id", "component", side.alias("side"), tile.alias("tile")
    )


def _find_links(
    tile_assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small tiles are batched together. This is safe because links found across tiles are equally valid.
        for tile_batch in rebatch_by_key(chunks(batches, "text"), "tile"):
            yield link_documents(tile_batch, similarity)

    tiles = (
        tile_assignments.join(texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return map_batches(tiles, link_partition, "node bigint, root bigint")
