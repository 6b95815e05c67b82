"""Column expressions for SGTIN-96 tags, as defined by the GS1 EPC Tag Data Standard.

From most to least significant, the 96 bits are: header (8), filter (3), partition (3), company prefix and item
reference (44 combined) and serial number (38). A tag is encoded as 24 hex digits or as a URI. Spark has no integer
type that wide, so the bits after the header are split into two longs: `front` (13 hex digits, ending with the serial
number's top two bits) and `back` (9 hex digits, holding the rest of the serial number).

A decoded tag consists of the five columns in FIELDS, which the encoding expressions read by name.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lpad,
    shiftleft,
    shiftright,
    struct,
    substring,
    substring_index,
    when,
)

from tagtrail.functions.text import zero_pad

FIELDS = (
    "filter_value",
    "partition_value",
    "company_prefix",
    "item_reference",
    "serial_no",
)

HEADER = 0x30
URI_PREFIX = "urn:epc:tag:sgtin-96:"
SERIAL_LIMIT = 2**38

# Company prefix and item reference share 44 bits and 13 digits. COMPANY_BITS is indexed by partition value (0-6).
PRODUCT_BITS = 44
PRODUCT_DIGITS = 13
COMPANY_BITS = (40, 37, 34, 30, 27, 24, 20)
MIN_COMPANY_DIGITS, MAX_COMPANY_DIGITS = 6, 12

_LOW_BITS = 36
_URI_PATTERN = rf"\A(?:{URI_PREFIX})?[0-9]++(?:\.[0-9]++){{3}}\z"


@cache
def tag_class(tag: str) -> Column:
    """Return 'valid_hex', 'valid_uri' or the first validation error. Tags containing a dot are treated as URIs."""
    return when(col(tag).contains("."), _classify_uri(tag)).otherwise(hex_class(tag))


@cache
def hex_class(tag: str) -> Column:
    """Validate a tag as a hex SGTIN and return 'valid_hex' or the first validation error."""
    tag_col = col(tag)
    # Partition 7 is invalid. The partition is the last bit of the third hex digit and the first two of the fourth.
    valid_pattern = rf"\A{HEADER:02X}(?![13579BDFbdf][C-Fc-f])[0-9A-Fa-f]{{22}}\z"
    return (
        when(tag_col.rlike(valid_pattern), "valid_hex")
        .when(length(tag_col) != 24, "hex_length")
        .when(tag_col.rlike("[^0-9A-Fa-f]"), "hex_characters")
        .when(~tag_col.startswith(f"{HEADER:02X}"), "hex_header")
        .when(tag_col.isNotNull(), "hex_partition")
    )


def _classify_uri(tag: str) -> Column:
    filter_value, company, item, serial = _split_uri_fields(tag)
    company_digits = length(company)
    has_valid_lengths = company_digits.between(
        MIN_COMPANY_DIGITS, MAX_COMPANY_DIGITS
    ) & (company_digits + length(item) == PRODUCT_DIGITS)
    # Cast to double, which accepts digit strings of any length and is exact up to the limits checked here.
    return (
        when(~col(tag).rlike(_URI_PATTERN), "uri_syntax")
        .when(filter_value.try_cast("double") > 7, "uri_filter")
        .when(~has_valid_lengths, "uri_digits")
        .when(serial.try_cast("double") >= SERIAL_LIMIT, "uri_serial")
        .otherwise("valid_uri")
    )


def _split_uri_fields(tag: str) -> list[Column]:
    uri_body = substring_index(tag, ":", -1)
    return [
        substring_index(substring_index(uri_body, ".", count), ".", -1)
        for count in (1, 2, 3, 4)
    ]


@cache
def hex_halves(tag: str) -> Column:
    """Split a valid hex tag into a struct of two longs, `front` and `back`."""
    halves = {"front": substring(tag, 3, 13), "back": substring(tag, 16, 9)}
    return struct(
        *(
            conv(digits, 16, 10).cast("bigint").alias(name)
            for name, digits in halves.items()
        )
    )


@cache
def fields_from_halves(halves: str) -> Column:
    """Decode a `hex_halves` column into a struct of FIELDS."""
    front = col(halves)["front"]
    back = col(halves)["back"]
    partition = shiftright(front, PRODUCT_BITS + 2).bitwiseAND(7).cast("int")
    product = shiftright(front, 2).bitwiseAND(2**PRODUCT_BITS - 1)
    item_bits = _item_bits(partition)
    return _fields(
        shiftright(front, PRODUCT_BITS + 5).cast("int"),
        partition,
        call_function("shiftright", product, item_bits),
        product.bitwiseAND(call_function("shiftleft", lit(1), item_bits) - 1),
        shiftleft(front.bitwiseAND(3), _LOW_BITS) + back,
    )


@cache
def fields_from_uri(tag: str) -> Column:
    """Parse a valid URI into a struct of FIELDS."""
    filter_value, company, item, serial = _split_uri_fields(tag)
    numeric_fields = (field.cast("bigint") for field in (company, item, serial))
    return _fields(filter_value.cast("int"), length(item) - 1, *numeric_fields)


def _fields(*values: Column) -> Column:
    return struct(
        *(value.alias(name) for name, value in zip(FIELDS, values, strict=True))
    )


def _item_bits(partition: Column) -> Column:
    return PRODUCT_BITS - get(lit(list(COMPANY_BITS)), partition)


@cache
def as_hex() -> Column:
    """Encode a decoded tag as 24 uppercase hex digits."""
    filter_value, partition, company, item, serial = map(col, FIELDS)
    product = call_function("shiftleft", company, _item_bits(partition)) + item
    leading_bits = (filter_value * 8 + partition).cast("bigint")
    front = (
        shiftleft(leading_bits, PRODUCT_BITS + 2)
        + shiftleft(product, 2)
        + shiftright(serial, _LOW_BITS)
    )
    back = serial.bitwiseAND(2**_LOW_BITS - 1)
    return concat(
        lit(f"{HEADER:02X}"), lpad(F.hex(front), 13, "0"), lpad(F.hex(back), 9, "0")
    )


@cache
def as_uri() -> Column:
    """Format a decoded tag as its canonical URI."""
    filter_value, partition, company, item, serial = map(col, FIELDS)
    padded_fields = zero_pad(company, MAX_COMPANY_DIGITS - partition), zero_pad(
        item, partition + 1
    )
    return concat(lit(URI_PREFIX), concat_ws(".", filter_value, *padded_fields, serial))


@cache
def code_stem() -> Column:
    """Return a decoded tag's product code without its check digit.

    One leading zero is stripped from both the company prefix and the item reference, leaving the 11 digits of a UPC.
    A field with no leading zero is kept in full, which lengthens the code. Partition 0 contributes no item digits.
    """
    _, partition, company, item, _ = map(col, FIELDS)
    item_digits = when(partition > 0, zero_pad(item, partition)).otherwise("")
    return concat(zero_pad(company, MAX_COMPANY_DIGITS - 1 - partition), item_digits)
