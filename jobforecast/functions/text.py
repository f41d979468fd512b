"""Column expressions for delimited strings, such as an ad's source and state lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "

# Delimiter pattern used to split a source list in each tokenization mode.
TOKEN_SEPARATORS = {"whitespace": r"\s", "list": LIST_SEPARATOR}

ASCII_WHITESPACE = " \t\n\v\f\r"


def concat_sorted(values: Column) -> Column:
    """Join an array in code point order, so that equal sets produce identical strings."""
    return F.array_join(F.sort_array(values), LIST_SEPARATOR)


def concat_distinct(value: Column | str) -> Column:
    """Concatenate a group's distinct non-null values; return an empty string if there are none."""
    return concat_sorted(F.collect_set(value))


def tokenize(text: Column, mode: str = "whitespace") -> Column:
    """Split a source list into lowercase tokens.

    ``whitespace`` mode splits on whitespace and leaves commas attached; ``list`` mode splits on
    the list separator. Only trailing empty tokens are dropped. Null input returns an empty array.
    """
    separator = TOKEN_SEPARATORS[mode]
    normalized = F.regexp_replace(F.lower(text), rf"(?:{separator})+\z", "")
    return F.coalesce(F.split(F.nullif(normalized, F.lit("")), separator), F.array())


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(ASCII_WHITESPACE)), F.lit(""))
