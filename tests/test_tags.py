"""Tests for decoding and encoding tags and resolving them to product codes."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tagtrail import schemas
from tagtrail.functions import sgtin
from tagtrail.operators.labels import allocate_serials, commission_tags
from tagtrail.operators.product_codes import CodeMode, assign_product_codes
from tagtrail.operators.tags import decode_tags, filter_sgtin_tags, with_sgtin_code
from tagtrail.sources.inputs import Source, read_item_file
from tests.support import at, create_df, collect_sorted_tuples

# (hex, URI, product code) of known tags: one per SGTIN partition value, then those whose code is not a plain UPC.
VALID_TAG_CASES = [
    ("3020000000C0E40000000000", "1.000000012345.0.0", "000000123457"),
    ("302400000607204000000001", "1.00000012345.01.1", "000001234510"),
    ("302800003039008000000002", "1.0000012345.002.2", "000012345021"),
    ("302C0003039000C000000003", "1.000012345.0003.3", "000123450034"),
    ("303000181C80010000000004", "1.00012345.00004.4", "001234500045"),
    ("30340789000C0E42DFDC1C35", "1.0123456.012345.12345678901", "123456123458"),
    ("30380C0E4000018000000006", "1.012345.0000006.6", "123450000069"),
    ("3074257BF7194E4000001A85", "3.0614141.812345.6789", "6141418123456"),
    ("30340789006DB64000000001", "1.0123456.112345.1", "1234561123451"),
    ("30344B5A040C0E4000000001", "1.1234561.012345.1", "1234561123451"),
    ("3020000000C0E64000000000", "1.000000012345.9.0", "000000123457"),
    ("30F7FFFFFFFFFFFFFFFFFFFF", "7.16777215.1048575.274877906943", "1677721510485754"),
]

# Synthetic values covering each way a tag can be malformed.
INVALID_TAGS = [
    None,
    "",
    "...",
    "31340789000C0E42DFDC1C35",
    "303C0789000C0E42DFDC1C35",
    "30340789000C0E42DFDC1CZZ",
    "30340789000C0E42DFDC1C35\n",
    "8.0123456.012345.1",
    "1.0123456.12345.1",
    "1.0123456.012345.274877906944",
    "1x.0123456.012345.1",
    "1.0123456.012345.１",
    "URN:EPC:TAG:SGTIN-96:1.0123456.012345.1",
]


def tags(spark, values):
    return create_df(
        spark, [{"epc_nbr": value} for value in values], {"epc_nbr": "string"}
    )


def test_decodes_valid_tags_and_drops_invalid_tags(spark):
    tags_df = tags(spark, [row[0] for row in VALID_TAG_CASES] + INVALID_TAGS)
    decoded_df = with_sgtin_code(decode_tags(tags_df), "code").select(
        sgtin.as_hex(), sgtin.as_uri(), "code"
    )
    assert collect_sorted_tuples(decoded_df) == sorted(
        (tag, sgtin.URI_PREFIX + uri, code) for tag, uri, code in VALID_TAG_CASES
    )
    assert collect_sorted_tuples(filter_sgtin_tags(tags_df)) == sorted(
        row[:1] for row in VALID_TAG_CASES
    )


def test_only_partition_value_seven_is_invalid_regardless_of_hex_case(spark):
    tag_by_byte = {byte: f"30{byte:02x}{0:020}" for byte in range(256)}
    byte_by_tag = {
        variant: byte
        for byte, tag in tag_by_byte.items()
        for variant in (tag, tag.upper())
    }
    assert collect_sorted_tuples(
        decode_tags(tags(spark, byte_by_tag)),
        "epc_nbr",
        "filter_value",
        "partition_value",
    ) == sorted(
        (tag, byte >> 5, byte >> 2 & 7)
        for tag, byte in byte_by_tag.items()
        if byte >> 2 & 7 != 7
    )


@st.composite
def uris(draw):
    digits = f"{draw(st.integers(0, 10**13 - 1)):013}"
    prefix_len = draw(st.integers(6, 12))
    filter_value = draw(st.integers(0, 7))
    serial = draw(st.integers(0, sgtin.SERIAL_LIMIT - 1))
    return f"{sgtin.URI_PREFIX}{filter_value}.{digits[:prefix_len]}.{digits[prefix_len:]}.{serial}"


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(uris(), min_size=30, max_size=60))
def test_uri_round_trips_through_hex(spark, values):
    hex_df = decode_tags(tags(spark, values)).select(sgtin.as_hex().alias("epc_nbr"))
    assert collect_sorted_tuples(
        decode_tags(hex_df).select(sgtin.as_uri().alias("uri"))
    ) == sorted(zip(values))


def test_item_file_order_determines_prefix_precedence(spark, tmp_path):
    path = tmp_path / "items.csv"
    lines = [
        "long,E2001234567\r",
        "short,E200",
        "no comma",
        "",
        "short,E201,extra",
        "long,E20112345",
    ]
    path.write_text("\n".join([*lines, "five,E2041", "hex,3034"]))
    item_file_df = read_item_file(spark, Source(str(path), "text"))
    tags_df = tags(
        spark,
        [
            "30340789000C0E42DFDC1C35",
            "E2",
            "E2001234567xx",
            "E2011234567xx",
            "E2041234567xx",
        ],
    )
    custom_codes = [
        ("E2", "fallback"),
        ("E2001234567", "listed"),
        ("E201", "listed"),
        ("E2041234567", "fallback"),
    ]

    def collect_codes(*args):
        return collect_sorted_tuples(
            assign_product_codes(tags_df, item_file_df, *args), "upc_nbr", "method"
        )

    assert collect_sorted_tuples(item_file_df)[:3] == [
        (1, "long", "E2001234567"),
        (2, "short", "E200"),
        (5, "short", "E201"),
    ]
    assert collect_codes(CodeMode.SGTIN) == [("123456123458", "sgtin")]
    assert collect_codes(CodeMode.AUTO) == [("123456123458", "sgtin"), *custom_codes]
    assert collect_codes(CodeMode.CUSTOM) == [("3034", "listed"), *custom_codes]
    assert ("E2041", "listed") in collect_codes(CodeMode.CUSTOM, [5])


def test_commissioned_label_decodes_to_original_barcode(spark):
    requests = [
        {
            "order_no": 1,
            "barcode": barcode,
            "prefix_len": length,
            "serial_no": 2**38 - 1,
        }
        for barcode in ("123456123458", "00123456123458")
        for length in range(6, 13)
    ]
    labels_df = commission_tags(create_df(spark, requests, schemas.LABEL_REQUEST))
    decoded_df = with_sgtin_code(
        decode_tags(labels_df.selectExpr("epc_hex AS epc_nbr", "epc_uri")), "code"
    )
    assert (
        collect_sorted_tuples(
            decoded_df.filter(sgtin.as_uri() == decoded_df.epc_uri), "code"
        )
        == [("123456123458",)] * 14
    )
    assert labels_df.select("epc_hex").distinct().count() == 7


def test_large_order_of_identical_labels_gets_consecutive_serials(spark):
    request = {"order_no": 2, "barcode": "123456123458", "requested_at": at(0)}
    other_requests = [
        request | {"serial_no": 100},
        request | {"order_no": 1, "requested_at": None},
    ]
    allocated_df = allocate_serials(
        create_df(spark, [request] * 25_000 + other_requests, schemas.LABEL_REQUEST)
    )
    assert collect_sorted_tuples(allocated_df, "serial_no", "order_no") == [
        *((serial, 2) for serial in range(101, 25_101)),
        (25_101, 1),
    ]
