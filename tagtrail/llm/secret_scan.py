"""Detect and mask credentials in documents using a trigram index."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtrail.llm.batches import get_passthrough_columns, map_batches, named
from tagtrail.llm.trigrams import (
    find_candidates,
    build_index_segments,
    build_trigram_query,
    trigrams_of,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret, defined by the leftmost non-overlapping matches of `pattern`.

    Capture group `group` holds the secret value. Matches whose secret is shorter than `min_length` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules, followed by the published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", 1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@<>]+)@", 1, 3),
)

# No rule matches the mask, either on its own or combined with the surrounding text.
MASK = "<SECRET>"

_SPANS_SCHEMA = "secrets array<struct<kind string, start bigint, end bigint>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    keep: Sequence[str] | None = None,
    mask: str | None = None,
) -> DataFrame:
    """Index documents on only the trigrams that `rules` require, then search the index. See `search_index`.

    Each segment is searched as soon as it is built, so its texts are transferred from the JVM to Python only once.
    """
    required_trigrams = set().union(
        *(trigrams_of(build_trigram_query(rule.pattern)) for rule in rules)
    )
    input_df = (
        docs
        if keep is None
        else docs.select(*map(named, dict.fromkeys([*keep, "text"])))
    )
    search, output_schema = _make_searcher(input_df.schema, rules, keep, mask)
    return map_batches(
        input_df,
        lambda batches: search(build_index_segments(batches, required_trigrams)),
        output_schema,
    )


def search_index(
    index: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    keep: Sequence[str] | None = None,
    mask: str | None = None,
) -> DataFrame:
    """Return every document in a trigram index with a `secrets` column of match spans (`kind`, `start`, `end`).

    Each rule's regex runs only on the candidates selected by its trigram query, or on all documents if it has no
    required trigram. Spans are end-exclusive code point offsets, ordered by start and then by rule. If `mask` is
    given, also add `masked_text`, in which each secret or run of overlapping secrets is replaced by the mask.

    Returns one row per document, including duplicates. Columns in `keep` (default: all) are passed through unless an
    added column has the same name. Null or empty text has no secrets and is unchanged. Long texts are searched in full.
    """
    return map_batches(
        index,
        *_make_searcher(
            index.schema["documents"].dataType.elementType, rules, keep, mask
        ),
    )


def _make_searcher(
    doc_schema: StructType,
    rules: Sequence[SecretRule],
    keep: Sequence[str] | None,
    mask: str | None,
) -> tuple[Callable[[Iterator], Iterator], StructType]:
    """Return a function that searches a partition's index segments, and its output schema."""
    added_schema = StructType.fromDDL(
        _SPANS_SCHEMA if mask is None else f"{_SPANS_SCHEMA}, masked_text string"
    )
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_cols = get_passthrough_columns(
        doc_schema.names if keep is None else keep, added_schema
    )
    queries = [build_trigram_query(rule.pattern) for rule in rules]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            docs = segment["documents"].values
            texts = [
                text and text.decode(errors="replace")
                for text in docs.field("text").cast(pa.binary()).tolist()
            ]
            matches_by_doc = _find_matches(
                texts, rules, [find_candidates(segment, query) for query in queries]
            )
            added_arrays = [
                pa.array(
                    [
                        [(rule.kind, *match.span()) for rule, match in matches]
                        for matches in matches_by_doc
                    ],
                    arrow_types[0],
                )
            ]
            if mask is not None:
                added_arrays.append(
                    pa.array(
                        [
                            _mask_secrets(*pair, mask)
                            for pair in zip(texts, matches_by_doc, strict=True)
                        ],
                        arrow_types[1],
                    )
                )
            yield pa.record_batch(
                [*map(docs.field, passthrough_cols), *added_arrays],
                names=[*passthrough_cols, *added_schema.names],
            )

    return search, StructType(
        [*(doc_schema[name] for name in passthrough_cols), *added_schema.fields]
    )


def _find_matches(
    texts: list, rules: Sequence[SecretRule], candidates_by_rule: list[np.ndarray]
) -> list[list[tuple[SecretRule, re.Match]]]:
    """Run each rule's regex on its candidate texts and return each text's matches, sorted by start offset."""
    matches_by_doc = [[] for _ in texts]
    for rule, candidates in zip(rules, candidates_by_rule, strict=True):
        pattern = re.compile(rule.pattern, re.ASCII)
        for doc_index in candidates:
            for match in pattern.finditer(texts[doc_index] or ""):
                if len(match[rule.group] or "") >= rule.min_length:
                    matches_by_doc[doc_index].append((rule, match))
    return [
        sorted(matches, key=lambda pair: pair[1].start()) for matches in matches_by_doc
    ]


def _mask_secrets(
    text: str | None, matches: list[tuple[SecretRule, re.Match]], mask: str
) -> str | None:
    parts, last_end = [], 0
    for start, end in sorted(match.span(rule.group) for rule, match in matches):
        if start >= last_end:
            parts += [text[last_end:start], mask]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]]) if matches else text
