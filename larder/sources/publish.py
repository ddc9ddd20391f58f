"""Write and read published tables: plain zstd Parquet, one directory per table under an output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from larder.session import new_shared_path, one_listing_task_per_core, tasks_sized_for
from larder.sources.filesystem import Folder
from larder.sources.tables import MissingInputError

COMPRESSION = "zstd"

# Row-level tables that are queried by date are partitioned by day, at the cost of an extra shuffle.
# The clean POS table is looked up by business key, and deduplication already sorts its files by that key.
PARTITION_COLUMNS = {"sales_lines": "business_date", "clean_telemetry": "dt"}


def partitioned_writer(
    rows: DataFrame, column: str, sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that partitions by ``column`` into few, large files, splitting large partitions across tasks."""
    rebalanced = rows.hint("rebalance", column).sortWithinPartitions(column, *sort_by)
    return rebalanced.write.partitionBy(column).option("compression", COMPRESSION)


def write_partitioned(rows: DataFrame, path: str, column: str) -> None:
    """Append rows to a Parquet table partitioned by ``column``, keeping existing files."""
    partitioned_writer(rows, column).mode("append").parquet(path)


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with a known schema, returning all columns, including the partition column, in schema order."""
    with one_listing_task_per_core(spark):
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def publish_table(
    rows: DataFrame, name: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table ``output_dir/name`` and read it back for downstream steps.

    If ``output_dir`` is omitted, the table is written to a new directory under ``spark.checkpoint.dir``.
    """
    spark = rows.sparkSession
    path = f"{output_dir or new_shared_path(spark, 'published')}/{name}"
    column = PARTITION_COLUMNS.get(name)
    Folder(spark, path).require_replaceable(column)
    writer = (
        partitioned_writer(rows, column)
        if column
        else rows.write.option("compression", COMPRESSION)
    )
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)
    published = scan_table(spark, path, rows.schema)
    if column and published.isEmpty():
        # An empty partitioned write produces no data files, so readers would be unable to infer the schema.
        published.write.mode("append").parquet(path)
    return published


def publish_sized_by_source(
    source: DataFrame, rows: DataFrame, name: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`publish_table` with parallelism sized to ``source``, for rows that require a full sort of it."""
    with tasks_sized_for(rows.sparkSession, source.count()):
        return publish_table(rows, name, output_dir)


def list_published_tables(spark: SparkSession, output_dir: str) -> list[str]:
    """List the tables in an output directory, excluding CSV exports, journals and quarantined files."""

    def is_table(name: str) -> bool:
        entries = Folder(spark, f"{output_dir}/{name}").names()
        return any("=" in entry or entry.endswith(".parquet") for entry in entries)

    names = Folder(spark, output_dir).names()
    return [
        name
        for name in names
        if name.isidentifier() and not name.startswith("_") and is_table(name)
    ]


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a published table, raising ``MissingInputError`` if it does not exist."""
    if not Folder(spark, output_dir).exists(name):
        raise MissingInputError(f"{name} has not been published to {output_dir}")
    with one_listing_task_per_core(spark):
        return spark.read.parquet(f"{output_dir}/{name}")
