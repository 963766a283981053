"""Column expressions for handling missing values and parsing numbers, dates and labels."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, regexp_replace, stddev_pop, when

# Placeholder category for missing strings.
MISSING_TEXT = "nan"

# Spark's cast also accepts "1d", "NaN", hexadecimal and tabs, so validate against these patterns first.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def as_number(value: Column) -> Column:
    """Cast to double, replacing NaN with null."""
    return nanvl(value.cast("double"), lit(None))


def as_text(value: Column) -> Column:
    """Cast to string, replacing null with `MISSING_TEXT`."""
    return coalesce(value.cast("string"), lit(MISSING_TEXT))


def as_label(target: Column) -> Column:
    """Convert the target to a 0/1 label. Any other value, such as NaN or a code like -1, becomes null."""
    return when(target == 1, 1).when(target == 0, 0)


def parse_double(text: Column) -> Column:
    """Parse a finite ASCII decimal such as 7, 7., .5 or -7.4e1; return null for anything else."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return when(
        text.rlike(_DECIMAL_PATTERN),
        nanvl(text.try_cast("double") % math.inf, lit(None)),
    )


def parse_bigint(text: Column) -> Column:
    """Parse a signed ASCII integer that fits in 64 bits; return null for anything else."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd or MM/dd/yyyy format; return null for anything else."""
    iso_date = regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return when(
        iso_date.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        iso_date.try_cast("date"),
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. The conditions must not be null."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Return 0 if the absolute value is below `tolerance`, to suppress floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def population_stddev(value: Column) -> Column:
    """Return an aggregate for the population standard deviation that is exactly 0 when all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))
