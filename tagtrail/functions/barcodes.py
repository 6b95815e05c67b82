"""Column expressions for GS1 barcodes (GTIN-8, UPC-A, EAN-13 and GTIN-14)."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import call_function, length, lit, lpad, pmod, when

BARCODE_LENGTHS = (8, 12, 13, 14)

# GS1 check digit weights for the first 13 digits of a GTIN-14, left to right.
_CHECK_DIGIT_WEIGHTS = (3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3)


@cache
def check_digit(body: str) -> Column:
    """Compute the GS1 check digit from a numeric column holding a barcode body of up to 13 digits."""
    terms = [
        call_function("div", body, lit(10**power)) * weight
        for power, weight in enumerate(_CHECK_DIGIT_WEIGHTS[::-1])
    ]
    # Only the last digit of each quotient matters; the higher digits add multiples of 10, which the modulo removes.
    return pmod(-sum(terms[1:], terms[0]), lit(10)).cast("int")


def gtin14(barcode: Column) -> Column:
    """Normalize a well-formed barcode to GTIN-14 by left-padding with zeros."""
    return lpad(barcode, 14, "0")


def barcode_format_error(barcode: Column) -> Column:
    """Return the barcode's format error ('missing', 'non_numeric' or 'wrong_length'), or null if well-formed."""
    return (
        when(barcode.isNull(), "missing")
        .when(barcode.rlike("[^0-9]"), "non_numeric")
        .when(~length(barcode).isin(*BARCODE_LENGTHS), "wrong_length")
    )
