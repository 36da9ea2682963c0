"""Text normalisation and number parsing as Spark column expressions.

Exported lines carry every business column as text. These expressions turn
that text into typed values the same way everywhere (cleaning, ingestion and
request scoring), so that a value parsed in one job equals the value parsed
in another.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces included).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Words such as NaN or inf do not match.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# The same number between optional edge white space, captured as group 1, so
# one regular expression both trims and validates a value.
_PADDED_NUMBER = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _edges_between(text: Column, low: str, high: str) -> Column:
    """Whether the first and last characters are ASCII characters from ``low`` to ``high``."""
    return (text >= low) & (text < chr(ord(high) + 1)) & F.substring(text, -1, 1).between(low, high)


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    text = col_of(c)
    # Nearly all values have no white space at their edges: these need no regular expression.
    return F.when(_edges_between(text, "!", "~"), text).otherwise(F.regexp_replace(text, _EDGE_WHITESPACE, ""))


def parse_number(c) -> Column:
    """Trimmed text to double; anything that is not a plain number is NULL."""
    text = col_of(c)
    # From digit to digit, the cast takes the same numbers as the pattern, and hexadecimal ones.
    plain = _edges_between(text, "0", "9") & ~text.contains("x") & ~text.contains("X")
    # Without a match the text is empty, which casts to NULL.
    return F.when(plain, text).otherwise(F.regexp_extract(text, _PADDED_NUMBER, 1)).try_cast("double")


def whole_int(x: Column) -> Column:
    """A double to int when it is a whole number in int range, else NULL."""
    return F.when((x % 1) == 0, x.try_cast("int"))


def parse_whole_int(c) -> Column:
    """Trimmed text to int when it parses to a whole number, else NULL."""
    return whole_int(parse_number(c))


def normalize_type(c) -> Column:
    """Transaction type: trimmed, upper-cased; a NULL type becomes 'NAN'."""
    return F.upper(trim_ws(F.coalesce(col_of(c), F.lit("NAN"))))


def normalize_name(c) -> Column:
    """Account name: trimmed of white space, case kept, NULL kept."""
    return trim_ws(col_of(c))
