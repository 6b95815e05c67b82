"""Location names and naming conventions that the reports depend on."""

# The two sides of an exterior door.
INSIDE = "IN"
OUTSIDE = "OUT"

# Name suffix that identifies a store's customer exit.
EXIT_SUFFIX = "/EXIT"

STOCKROOM = "STOCKROOM"
CHECKOUT = "CHECKOUT"

# Name substring that identifies a shipping door.
SHIPPING_MARKER = "/SHIP"
