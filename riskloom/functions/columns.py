"""Helpers for selecting columns by name and type."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskloom.errors import InputError


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quote_identifier(name))


def array_element(array: str, index: int) -> Column:
    return expr(f"{array}[{index}]")


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array from SQL expressions. For wide arrays, one parse is much faster than many Column API calls."""
    return expr(f"array({', '.join(expressions)})")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an `array<double>` literal. The values must be finite."""
    return array_of(f"{value}D" for value in values).cast("array<double>")


def require_columns(df: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Raise `InputError` if any columns are missing, listing them and what they are needed for."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in available]
    if missing:
        raise InputError(f"The input lacks {', '.join(missing)}, needed {purpose}")


def split_columns_by_type(
    df: DataFrame, names: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Split features into string and numeric (or boolean) columns, rejecting other types such as dates and structs."""
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    string_cols, numeric_cols = [], []
    for name in names:
        data_type = column_types[name.lower()]
        if isinstance(data_type, StringType):
            string_cols.append(name)
        elif isinstance(data_type, NumericType | BooleanType):
            numeric_cols.append(name)
        else:
            raise InputError(
                f"Feature {name} is {data_type.simpleString()}; features must be text or numbers"
            )
    return string_cols, numeric_cols
