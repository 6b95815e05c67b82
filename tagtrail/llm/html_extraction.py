"""Extract the main text of web pages using wrappers inferred from each host's own pages."""

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_extract,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtrail.llm.batches import chunks, map_batches
from tagtrail.llm.html_tokens import parse_blocks
from tagtrail.llm.main_text import article_fingerprint, extract_article_text
from tagtrail.llm.tables import Workspace
from tagtrail.llm.wrappers import (
    Pattern,
    build_wrapper_from_counts,
    from_json,
    generalise,
    hash_key,
    build_page_pattern,
    count_parts,
)

# A wrapper with more parts than this is too large to join onto every page, so it is stored as one row per part.
MAX_WRAPPER_PARTS = 2000

MAX_BROADCAST_BYTES = 32 << 20

# A host's shapes are first aligned in this many buckets (lanes), so that a large host does not skew a single task.
_NUM_LANES = 64

# Maximum number of pattern parts that a task buffers before flushing.
_MAX_PARTS_IN_MEMORY = 100_000

_SHAPE_SCHEMA = (
    "host string, article bigint, shape bigint, n_pages bigint, wrapper string"
)
_PART_SCHEMA = """host string, article bigint, part bigint,
    repeated boolean, pages bigint, articles bigint, chars bigint, link_chars bigint"""
_TEXT_SCHEMA = "page_id bigint, url string, text string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host from all its pages (`url`, `html`), and return the materialised table.

    The table has `host`, `n_pages`, a human-readable `expression`, and `wrapper` for `extract_main_text`. Pages with the
    same shape are merged map-side, so only patterns are shuffled. Shapes are aligned in a fixed order, so the result
    does not depend on the input partitioning. Pages without a host or without text are ignored.
    Duplicates of an article are merged first, and count once as evidence that a text belongs to the template.

    If a host has more than `MAX_WRAPPER_PARTS` parts, its row has a null expression and wrapper. Each of its parts then
    gets an additional row with counts aggregated over all its pages, keyed by `part`, which is otherwise null.
    """
    host_pages = _with_hosts(pages).where(col("host") != "").select("host", "html")
    page_shapes = map_batches(
        host_pages, _compute_page_shapes, _SHAPE_SCHEMA
    ).repartition("host", "article")
    article_shapes = map_batches(
        page_shapes.sortWithinPartitions("host", "article", "shape"),
        _compute_article_shapes,
        _SHAPE_SCHEMA,
    )
    lane_wrappers = _align_patterns(
        article_shapes.withColumn("lane", col("shape") % _NUM_LANES)
    )
    host_wrappers = _align_patterns(
        lane_wrappers.withColumns({"shape": col("lane"), "lane": lit(0)})
    )
    workspace = Workspace(pages.sparkSession)
    wrappers = workspace.save(
        host_wrappers.drop("lane").withColumn("part", lit(None).cast("bigint"))
    )
    if not (large_hosts := _filter_large_hosts(wrappers)).isEmpty():
        part_counts = _aggregate_part_counts(
            host_pages.join(_broadcast_if_small(large_hosts), "host", "left_semi")
        )
        wrappers = workspace.save(
            wrappers.unionByName(part_counts, allowMissingColumns=True)
        )
        workspace.keep_only(wrappers)
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and `text`, the article extracted from each page's full `html` with boilerplate removed.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces. `wrappers` are
    inferred from these pages unless given. They are joined on host, with a broadcast hint if they are small enough.
    For a wrapper stored as one row per part, each page is joined only to the parts that it contains.

    Returns one row per input row, including duplicates. A null or empty page, or one without an article, has an empty
    text. If a page's url is null or its host has no wrapper, extraction falls back to the page's own structure. Other
    columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    host_wrappers = wrappers.where(col("part").isNull()).select(
        "host", "wrapper", isnull("wrapper").alias("is_large")
    )
    host_pages = _with_hosts(pages).select(
        col("page_id").cast("bigint"), "url", "html", "host"
    )
    joined_df = host_pages.join(
        _broadcast_if_small(host_wrappers), "host", "left"
    ).where(~col("is_large").eqNullSafe(True))
    texts = map_batches(
        joined_df.select("page_id", "url", "html", "wrapper"),
        _extract_by_wrapper,
        _TEXT_SCHEMA,
    )
    if (large_hosts := _filter_large_hosts(wrappers)).isEmpty():
        return texts
    large_host_pages = _with_part_counts(
        host_pages.join(_broadcast_if_small(large_hosts), "host", "left_semi"), wrappers
    )
    return texts.unionByName(
        map_batches(large_host_pages, _extract_by_counts, _TEXT_SCHEMA)
    )


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or an empty string if it has none."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return coalesce(lower(host), lit(""))


def _with_hosts(pages: DataFrame) -> DataFrame:
    return pages.drop("wrapper").withColumns(
        {"host": extract_host(col("url")), "html": col("html").cast("binary")}
    )


def _filter_large_hosts(wrappers: DataFrame) -> DataFrame:
    return wrappers.where(col("wrapper").isNull()).select("host", "wrapper")


def _broadcast_if_small(wrappers: DataFrame) -> DataFrame:
    size_bytes = (
        wrappers.agg(F.sum(octet_length(concat_ws("", "host", "wrapper")))).first()[0]
        or 0
    )
    return broadcast(wrappers) if size_bytes <= MAX_BROADCAST_BYTES else wrappers


def _parse_page_pattern(html: bytes | None) -> Pattern:
    return build_page_pattern(parse_blocks((html or b"").decode(errors="replace")))


def _count_nodes(pattern: Pattern) -> int:
    return sum(1 for _ in pattern.walk())


def _compute_page_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_samples() -> Iterator[tuple]:
        for page in (
            row for chunk in chunks(batches, "html") for row in chunk.to_pylist()
        ):
            if (pattern := _parse_page_pattern(page["html"])).children:
                fingerprint = article_fingerprint(pattern)
                for part in pattern.walk():
                    part.texts.clear()
                yield page["host"], fingerprint, pattern, 1

    return _merge_equal_shapes(iter_samples())


def _compute_article_shapes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align the duplicates of each article, then reset the article key to 0, as it is no longer needed."""

    def iter_samples() -> Iterator[tuple]:
        rows = (
            row for chunk in chunks(batches, "wrapper") for row in chunk.to_pylist()
        )
        for (host, _), duplicates in groupby(rows, itemgetter("host", "article")):
            pattern, n_pages = _merge_by_shape(duplicates)
            for part in pattern.walk() if pattern else ():
                part.articles = 1
            yield host, 0, pattern, n_pages

    return _merge_equal_shapes(iter_samples())


def _merge_equal_shapes(
    samples: Iterable[tuple[str, int, Pattern | None, int]],
) -> Iterator[pa.RecordBatch]:
    """Merge (host, article, pattern, page count) samples that share the same host, article and shape."""
    buffer: dict[tuple[str, int, int], tuple[Pattern | None, int]] = {}

    def flush() -> pa.RecordBatch:
        rows = [
            (*key, n_pages, pattern and pattern.to_json())
            for key, (pattern, n_pages) in buffer.items()
        ]
        buffer.clear()
        *other_columns, wrappers = zip(*rows, strict=True)
        columns = [*map(pa.array, other_columns), pa.array(wrappers, pa.string())]
        return pa.record_batch(
            columns, names=["host", "article", "shape", "n_pages", "wrapper"]
        )

    n_buffered_parts = 0
    for host, article, pattern, n_pages in samples:
        key = host, article, hash_key(pattern and pattern.expression())
        if key in buffer:
            buffer[key] = _merged([buffer[key], (pattern, n_pages)])
        else:
            buffer[key], n_buffered_parts = (pattern, n_pages), n_buffered_parts + (
                _count_nodes(pattern) if pattern else 1
            )
        if n_buffered_parts > _MAX_PARTS_IN_MEMORY:
            n_buffered_parts = 0
            yield flush()
    if buffer:
        yield flush()


def _merged(
    samples: Iterable[tuple[Pattern | None, int]],
) -> tuple[Pattern | None, int]:
    """Align patterns and sum their page counts. None represents a pattern that exceeds `MAX_WRAPPER_PARTS`."""
    wrapper, n_pages = None, 0
    for sample, pages in samples:
        if wrapper and sample:
            generalise(wrapper, sample)
        else:
            wrapper = None if n_pages else sample
        if wrapper and _count_nodes(wrapper) > MAX_WRAPPER_PARTS:
            wrapper = None
        n_pages += pages
    return wrapper, n_pages


def _merge_by_shape(rows: Iterable[dict]) -> tuple[Pattern | None, int]:
    def parse_sample(row: dict) -> tuple[Pattern | None, int]:
        return row["wrapper"] and from_json(row["wrapper"]), row["n_pages"]

    return _merged(
        _merged(map(parse_sample, group))
        for _, group in groupby(rows, itemgetter("shape"))
    )


def _align_patterns(patterns: DataFrame) -> DataFrame:
    """Align the patterns of each (host, lane) group sequentially, ordered by shape."""
    output_schema = (
        "host string, lane bigint, n_pages bigint, expression string, wrapper string"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for chunk in chunks(batches, "wrapper") for row in chunk.to_pylist()
        )
        for (host, lane), group in groupby(rows, itemgetter("host", "lane")):
            wrapper, n_pages = _merge_by_shape(group)
            wrapper_fields = (
                {"expression": wrapper.expression(), "wrapper": wrapper.to_json()}
                if wrapper
                else {}
            )
            yield pa.RecordBatch.from_pylist(
                [{"host": host, "lane": lane, "n_pages": n_pages, **wrapper_fields}],
                arrow_schema,
            )

    partitioned_df = patterns.select(
        "host", "lane", "shape", "n_pages", "wrapper"
    ).repartition("host", "lane")
    return map_batches(
        partitioned_df.sortWithinPartitions("host", "lane", "shape"),
        align_partition,
        output_schema,
    )


def _aggregate_part_counts(pages: DataFrame) -> DataFrame:
    """Aggregate per-page part counts by host and part."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PART_SCHEMA))

    def extract_part_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            rows = []
            for page in chunk.to_pylist():
                if (pattern := _parse_page_pattern(page["html"])).children:
                    page_fields = {
                        "host": page["host"],
                        "article": article_fingerprint(pattern),
                    }
                    rows += [
                        {**page_fields, "part": key, **stats}
                        for key, stats in count_parts(pattern, page["host"]).items()
                    ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sums = [F.sum(name).alias(name) for name in ("pages", "chars", "link_chars")]
    counts = struct(
        F.max("repeated").alias("repeated"),
        count_distinct("article").alias("articles"),
        *sums,
    )
    grouped_parts = map_batches(
        pages.select("host", "html"), extract_part_counts, _PART_SCHEMA
    ).groupBy("host", "part")
    return grouped_parts.agg(
        F.sum("pages").alias("n_pages"), to_json(counts).alias("wrapper")
    )


def _with_part_counts(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add `counts`, the stored rows for each page's parts. Pages with the same parts share one lookup key."""

    def add_part_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            keys_per_page = [
                list(count_parts(_parse_page_pattern(page["html"]), page["host"]))
                for page in chunk.to_pylist()
            ]
            with_parts = chunk.append_column(
                "parts", pa.array(keys_per_page, pa.list_(pa.int64()))
            )
            yield with_parts.append_column(
                "lookup",
                pa.array([hash_key(*keys) for keys in keys_per_page], pa.int64()),
            )

    output_schema = "page_id bigint, url string, html binary, host string, parts array<bigint>, lookup bigint"
    keyed_pages = map_batches(
        pages.select("page_id", "url", "html", "host"), add_part_keys, output_schema
    )
    required_parts = keyed_pages.select(
        "lookup", explode("parts").alias("part")
    ).distinct()
    grouped_parts = required_parts.join(
        wrappers.select("part", "wrapper"), "part"
    ).groupBy("lookup")
    part_counts = Workspace(pages.sparkSession).save(
        grouped_parts.agg(collect_list(struct("part", "wrapper")).alias("counts"))
    )
    return keyed_pages.drop("parts").join(part_counts.hint("merge"), "lookup", "left")


def _extract_by_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_text(page: dict) -> str:
        pattern = _parse_page_pattern(page["html"])
        part_counts = {
            row["part"]: json.loads(row["wrapper"]) for row in page["counts"] or ()
        }
        return extract_article_text(
            pattern, build_wrapper_from_counts(pattern, page["host"], part_counts)
        )

    for chunk in chunks(batches, "html"):
        texts = pa.array(map(extract_text, chunk.to_pylist()), pa.string())
        yield chunk.select(["page_id", "url"]).append_column("text", texts)


def _extract_by_wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "html"):
        encoded = chunk["wrapper"].dictionary_encode()
        wrappers = dict(enumerate(map(from_json, encoded.dictionary.to_pylist())))
        pages = zip(chunk["html"].to_pylist(), encoded.indices.to_pylist(), strict=True)
        texts = pa.array(
            [
                extract_article_text(_parse_page_pattern(html), wrappers.get(idx))
                for html, idx in pages
            ],
            pa.string(),
        )
        yield chunk.select(["page_id", "url"]).append_column("text", texts)
