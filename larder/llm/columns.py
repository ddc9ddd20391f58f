"""Column expressions shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(
        regexp_replace(null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>``, sent to Spark as a single literal regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    df: DataFrame, keys: dict[str, Column], lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup``, which must have one row per key, to ``df`` on ``keys``.

    The join is null-safe, and the added columns replace those of the same name. Both sides are read
    directly from a shuffle, so adaptive query execution can split a skewed key across tasks.
    """
    lookup_col = unique_column_name(df, "found")
    conditions = [
        value.eqNullSafe(col(lookup_col)[name]) for name, value in keys.items()
    ]
    joined = df.join(lookup.select(F.struct("*").alias(lookup_col)), conditions, how)
    value_cols = [
        col(lookup_col)[name].alias(name) for name in lookup.columns if name not in keys
    ]
    return with_struct_fields(joined, F.struct(*value_cols)).drop(lookup_col)
