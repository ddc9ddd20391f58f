"""Read and write CSV with a header, preserving commas, quotes, line breaks and whitespace inside values."""

from pyspark.sql import DataFrame, SparkSession

from larder.sources.filesystem import Folder
from larder.sources.tables import Table

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the value.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    df: DataFrame, output_dir: str, name: str, mode: str = "overwrite"
) -> str:
    """Write ``df`` to ``output_dir/name.csv``, a directory of part files with headers, and return its path."""
    path = f"{output_dir}/{name}.csv"
    Folder(df.sparkSession, path).require_replaceable()
    df.write.options(**DIALECT).mode(mode).csv(path)
    return path


def read_lookup_csv(
    spark: SparkSession, path: str, table: Table | None = None
) -> DataFrame:
    """Read a CSV file or a directory of part files. Empty strings are read as null.

    If ``table`` is given, columns are matched to its schema by header name, and a missing column or a type
    mismatch raises an error instead of silently producing nulls. Otherwise, the schema is inferred.
    """
    reader = spark.read.options(**DIALECT, multiLine="true", mode="FAILFAST")
    if table is None:
        return reader.csv(path, inferSchema=True)

    column_types = table.column_types
    headers = reader.csv(path).columns
    column_names = [table.former_names.get(header, header) for header in headers]
    if missing_columns := [name for name in column_types if name not in column_names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    schema = ", ".join(
        f"`{header}` {column_types.get(name, 'string')}"
        for header, name in zip(headers, column_names)
    )
    return (
        reader.csv(path, schema=schema, enforceSchema=False)
        .toDF(*column_names)
        .select(*column_types)
    )
