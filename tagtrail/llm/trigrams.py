"""A trigram inverted index, and translation of regular expressions into Boolean trigram queries.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is partitioned by document:
each row is a segment that stores a batch of documents with their posting lists, so a search needs no shuffle, however
common a trigram is. A trigram is three UTF-8 bytes, with ASCII letters lower-cased, packed into one integer.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from functools import reduce
from re import _parser as regex_syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from tagtrail.llm.batches import chunks, flatten_values, map_batches

# A query is a trigram or an (operator, operands) pair. An AND with no operands matches every document.
Query = int | tuple[str, tuple]
AND, OR = "and", "or"
MATCH_ALL: Query = (AND, ())

# A subpattern that can match more strings than this is treated as unknown, which only makes the query less selective.
_MAX_EXACT_STRINGS = 32
_UNKNOWN = (regex_syntax.ANY, None)


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build a trigram index over the `text` column. The result can be persisted and searched repeatedly.

    Each segment has `documents` (the input rows), `postings` (a map from trigram to the positions of the documents
    containing it) and `complete` (whether all trigrams are indexed). If `trigrams` is given, only those are indexed,
    and a query for any other trigram matches every document.
    """
    base_schema = StructType.fromDDL("postings map<int, array<int>>, complete boolean")
    schema = base_schema.add("documents", ArrayType(docs.schema))
    return map_batches(
        docs, lambda batches: build_index_segments(batches, trigrams), schema
    )


def build_index_segments(
    batches: Iterator[pa.RecordBatch], trigrams: Collection[int] | None
) -> Iterator[pa.RecordBatch]:
    """Build the index segments for one partition of documents. See `build_index` for the schema."""
    selected = None if trigrams is None else np.array(sorted(trigrams), np.int64)
    trigram_mask = np.zeros(1 << 24, bool)
    trigram_mask[slice(None) if selected is None else selected] = True
    for chunk in chunks(batches, "text"):
        codes, doc_indices = _build_postings(chunk["text"], trigram_mask)
        keys = np.unique(codes) if selected is None else selected
        posting_lists = pa.ListArray.from_arrays(
            np.append(np.searchsorted(codes, keys), len(codes)), doc_indices
        )
        yield pa.record_batch(
            {
                "postings": pa.MapArray.from_arrays(
                    [0, len(keys)], pa.array(keys, pa.int32()), posting_lists
                ),
                "complete": [selected is None],
                "documents": pa.ListArray.from_arrays(
                    [0, chunk.num_rows], chunk.to_struct_array()
                ),
            }
        )


def find_candidates(segment: pa.StructScalar, query: Query) -> np.ndarray:
    """Evaluate a query against a segment's posting lists and return the positions of the matching documents."""
    keys, posting_lists = segment["postings"].values.flatten()
    all_docs = np.arange(len(segment["documents"]))
    default_postings = all_docs[:0] if segment["complete"].as_py() else all_docs

    def evaluate(subquery: Query) -> np.ndarray:
        if isinstance(subquery, int):
            key_index = keys.index(subquery).as_py()
            return (
                posting_lists[key_index].values.to_numpy()
                if key_index >= 0
                else default_postings
            )
        shortest_first = sorted(map(evaluate, subquery[1]), key=len) or [all_docs]
        return reduce(
            np.intersect1d if subquery[0] == AND else np.union1d, shortest_first
        )

    return evaluate(query)


def build_trigram_query(pattern: str) -> Query:
    """Return a query satisfied by every text that matches `pattern`, or `MATCH_ALL` if no trigram is required.

    The pattern is parsed as a Python regular expression with `re.ASCII`.
    """
    return _analyse_sequence(regex_syntax.parse(pattern, re.ASCII))[1]


def trigrams_of(query: Query) -> set[int]:
    """Return the trigrams referenced by a query."""
    return (
        {query} if isinstance(query, int) else set().union(*map(trigrams_of, query[1]))
    )


def _build_postings(
    texts: pa.Array, trigram_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (trigram, document position) pairs for the trigrams selected by `trigram_mask`."""
    data, offsets = flatten_values(pc.ascii_lower(texts.fill_null("")))
    data = data.astype(np.int32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    starts = np.flatnonzero(trigram_mask.take(codes))
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    pairs = np.unique(
        (codes[starts].astype(np.int64) << 32 | doc_indices)[
            starts + 3 <= offsets[doc_indices + 1]
        ]
    )
    return pairs >> 32, pairs.astype(np.int32)


def _combine_queries(operator: str, queries: Iterable[Query]) -> Query:
    distinct = list(dict.fromkeys(queries))
    if operator == OR and MATCH_ALL in distinct:
        return MATCH_ALL
    operands = tuple(query for query in distinct if query != MATCH_ALL)
    return operands[0] if len(operands) == 1 else (operator, operands)


def _build_any_of_query(strings: set[bytes]) -> Query:
    """Build a query requiring all trigrams of at least one string. Strings that contain another are redundant."""
    minimal = sorted(
        text for text in strings if not any(other in text for other in strings - {text})
    )
    conjunctions = (
        _combine_queries(
            AND, (int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        )
        for text in minimal
    )
    return _combine_queries(OR, conjunctions)


def _analyse_sequence(nodes: Iterable[tuple]) -> tuple[set[bytes] | None, Query]:
    """Return the exact set of strings a sequence of regex nodes can match (None if unknown) and its trigram query."""
    current_strings, required_queries, is_exact = {b""}, [], True
    for node in _unroll_repeats(nodes):
        node_strings, query = _part(*node)
        if (
            node_strings is None
            or len(current_strings) * len(node_strings) > _MAX_EXACT_STRINGS
        ):
            required_queries += [_build_any_of_query(current_strings), query]
            current_strings, is_exact = node_strings or {b""}, False
        else:
            current_strings = {
                prefix + suffix for prefix in current_strings for suffix in node_strings
            }
    return current_strings if is_exact else None, _combine_queries(
        AND, [*required_queries, _build_any_of_query(current_strings)]
    )


def _unroll_repeats(nodes: Iterable[tuple]) -> Iterator[tuple]:
    """Unroll the required iterations of each repetition, up to three, which is enough to cover all its trigrams."""
    for operator, value in nodes:
        if operator not in (
            regex_syntax.MAX_REPEAT,
            regex_syntax.MIN_REPEAT,
            regex_syntax.POSSESSIVE_REPEAT,
        ):
            yield operator, value
        elif value[:2] == (0, 1):
            yield regex_syntax.BRANCH, (None, [[], value[2]])
        else:
            n_repeats = min(value[0], 3)
            yield from _unroll_repeats(list(value[2]) * n_repeats)
            if value[1] != n_repeats:
                yield _UNKNOWN


def _part(operator: int, value: object) -> tuple[set[bytes] | None, Query]:
    match operator:
        case regex_syntax.LITERAL:
            return {chr(value).encode(errors="surrogatepass").lower()}, MATCH_ALL
        case regex_syntax.RANGE if value[1] - value[0] < _MAX_EXACT_STRINGS:
            return _analyse_alternation(
                [
                    _part(regex_syntax.LITERAL, code)
                    for code in range(value[0], value[1] + 1)
                ]
            )
        case regex_syntax.IN:
            return _analyse_alternation([_part(*member) for member in value])
        case regex_syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case regex_syntax.SUBPATTERN if not value[1] & re.UNICODE:
            return _analyse_sequence(value[3])
        case regex_syntax.AT | regex_syntax.ASSERT | regex_syntax.ASSERT_NOT:
            return {b""}, MATCH_ALL
    return None, MATCH_ALL


def _analyse_alternation(
    alternatives: list[tuple[set[bytes] | None, Query]],
) -> tuple[set[bytes] | None, Query]:
    string_sets, queries = zip(*alternatives, strict=True)
    strings = None if None in string_sets else set().union(*string_sets)
    return (
        strings if strings and len(strings) <= _MAX_EXACT_STRINGS else None
    ), _combine_queries(OR, queries)
