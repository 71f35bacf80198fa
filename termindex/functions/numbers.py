"""Number parsing and the three number formats of the index, report and export.

* Index records and term-table cells show a mean with two decimals, rounding
  the exact binary value of the double half-even (9/8 gives ``1.12``).
* Report records round the mean's decimal value half-up (9/8 gives ``1.13``).
  It is computed from the integer counts, so no floating-point error enters.
* Exports print a double in its shortest round-trip form: plain notation when
  ``0.001 <= |x| < 10^7`` or ``x == 0``, scientific (``1.0E7``) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored cell value is a number when, after trimming blanks, it is an optional
# sign, digits with at most one '.', at least one digit, and an optional
# exponent. This is stricter than a cast, which would also accept "1d",
# "Infinity" or "NaN".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Blanks around a stored number: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def two_decimals_half_even(x: Column) -> Column:
    """``x`` with two decimals, half-even on its exact binary value, no grouping."""
    return F.call_function("format_number", x, F.lit("0.00"))


def two_decimals_half_up(cf: Column, df: Column) -> Column:
    """``cf / df`` with two decimals, rounded half-up, from integer arithmetic."""
    hundredths = F.call_function("div", F.lit(200) * cf + df, F.lit(2) * df)
    return F.concat(
        F.call_function("div", hundredths, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
    )


def shortest_double(x: Column) -> Column:
    """Shortest round-trip text of a double (``1.5``, ``3.0``, ``0.035``, ``1.0E7``)."""
    plain = x.cast("string")
    # The JVM prints some large and small doubles with more digits than they
    # need. Up to 16 digits, the shorter form is right if it reads back equal.
    found = plain
    for digits in (15, 14):
        short = F.format_string(f"%.{digits}E", x)
        tidy = F.regexp_replace(F.regexp_replace(short, r"(\.[0-9])([0-9]*?)0*E", "$1$2E"), r"E([+-])0*", "E$1")
        tidy = F.replace(tidy, F.lit("E+"), F.lit("E"))
        found = F.when(short.cast("double") == x, tidy).otherwise(found)
    return F.when(plain.contains("E"), found).otherwise(plain)


def trimmed(value: Column) -> Column:
    """Cell text with surrounding blanks removed."""
    return F.btrim(value, F.lit(BLANKS))


def is_number(value: Column) -> Column:
    """True when the trimmed cell text is a plain decimal or E-notation number."""
    return F.coalesce(trimmed(value).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(value: Column, what: Column | None = None) -> Column:
    """Parse trimmed cell text as a double, failing the job on anything else."""
    message = F.concat(F.lit("cell value is not a number: '"), F.coalesce(value, F.lit("null")), F.lit("'"))
    if what is not None:
        message = F.concat(message, F.lit(" at "), what)
    return F.when(is_number(value), trimmed(value).cast("double")).otherwise(F.raise_error(message))
