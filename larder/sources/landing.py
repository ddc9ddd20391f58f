"""The landing zone for raw input files, which downstream jobs treat as read-only.

Directory layout::

    raw/<event feed>/<partition column>=YYYY-MM-DD/*.parquet
    raw/erp_cdc/<change log>/extract_date=YYYY-MM-DD/*.parquet
    reference/<lookup>.csv
    _manifest/expected_partitions.csv
"""

import json
import re
from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    replace,
    sort_array,
    substring_index,
    to_json,
    url_decode,
)
from pyspark.sql.types import StructType

from larder.operators.combine import union_all
from larder.session import one_listing_task_per_core, tasks_sized_for
from larder.sources.csv_files import export_csv, read_lookup_csv
from larder.sources.filesystem import Folder
from larder.sources.inventory import (
    is_hidden,
    is_unfinished,
    list_files,
    partition_date,
    read_files,
)
from larder.sources.publish import write_partitioned
from larder.sources.tables import (
    CHANGE_LOGS,
    EVENT_FEEDS,
    MANIFEST,
    POS,
    MissingInputError,
    Table,
)

# The POS feed's schema changed on this ingest date: one column was renamed and two were added.
POS_SCHEMA_CHANGE = date(2025, 10, 1)
POS_OLD_COLUMNS = ("qty",)
POS_NEW_COLUMNS = ("quantity_units", "uom", "loyalty_id")

GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def read_feed(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Read a partitioned Parquet directory.

    Columns are matched by name, and the partition column comes from the directory names. Without a ``schema``,
    the file schemas are merged. A corrupt file fails the job; ``ignoreCorruptFiles`` would silently skip it.
    """
    reader = spark.read.options(basePath=root, pathGlobFilter="*.parquet")
    with one_listing_task_per_core(spark):
        return (
            reader.schema(schema) if schema else reader.option("mergeSchema", True)
        ).parquet(root)


def read_audited(
    spark: SparkSession, root: str, table: Table, inventory_df: DataFrame
) -> DataFrame:
    """Read every readable file in a feed's inventory, adding the source file's ``relative_path`` to each row.

    Writers that infer types cause schema drift: all-null columns get the void type, and integer columns
    containing nulls become doubles. A single scan cannot read such files together with the rest, so each
    schema variant is read separately.

    Scans are planned per directory, not per file. Spark reads a partition natively if its non-hidden files
    are all readable, share one schema variant and are not nested. Files in other partitions, and hidden
    files, are read individually on the executors.
    """
    data_columns = [
        column
        for column in table.column_types.items()
        if column[0] != table.partition_column
    ]
    declared_types = create_map(
        *[lit(item) for column in data_columns for item in column]
    )
    drift = map_entries(
        map_filter(
            "column_types",
            lambda name, actual_type: declared_types[name] != actual_type,
        )
    )
    files_df = inventory_df.where(
        (col("feed") == table.name) & ~is_unfinished()
    ).withColumns(
        {
            "top": substring_index("relative_path", "/", 1),
            "drift": to_json(map_from_entries(sort_array(drift))),
        }
    )
    is_scannable = col("readable") & col("folder").rlike(
        f"^{table.partition_column}=[^/]*$"
    )
    groups = (
        files_df.select(
            "top", "drift", is_hidden().alias("hidden"), is_scannable.alias("plain")
        )
        .distinct()
        .collect()
    )
    visible_counts = Counter(group.top for group in groups if not group.hidden)
    native_groups = {
        group
        for group in groups
        if group.plain and not group.hidden and visible_counts[group.top] == 1
    }
    fallback_files_df = files_df.where(
        is_hidden() | ~col("top").isin([group.top for group in native_groups])
    )

    dfs = [spark.createDataFrame([], f"{table.schema}, relative_path string").limit(0)]
    for variant in sorted({group.drift for group in groups} - {None}):
        drifted_types = json.loads(variant)
        column_types = {
            name: dtype
            for name, dtype in (table.column_types | drifted_types).items()
            if dtype != "void"
        }
        schema = StructType.fromDDL(
            ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        )
        if folders := [group.top for group in native_groups if group.drift == variant]:
            dfs.append(
                _widen_to_schema(
                    _scan_folders(spark, root, folders, schema), table, drifted_types
                )
            )
        if any(
            group.drift == variant and group not in native_groups for group in groups
        ):
            df = read_files(fallback_files_df.where(col("drift") == variant), schema)
            partition_value = coalesce(
                partition_date(table.partition_column), table.partition_column
            )
            dfs.append(
                _widen_to_schema(
                    df.withColumn(table.partition_column, partition_value),
                    table,
                    drifted_types,
                )
            )
    return union_all(dfs)


def _scan_folders(
    spark: SparkSession, root: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    escaped_paths = [
        f"{root}/" + GLOB_CHARACTER.sub(r"\\\g<0>", folder)
        for folder in sorted(folders)
    ]
    with one_listing_task_per_core(spark):
        df = (
            spark.read.options(basePath=root, pathGlobFilter="*.parquet")
            .schema(schema)
            .parquet(*escaped_paths)
        )
    encoded_path = replace(
        substring_index("_metadata.file_path", "/", -2), lit("+"), lit("%2B")
    )
    return df.withColumn("relative_path", url_decode(encoded_path))


def _widen_to_schema(
    df: DataFrame, table: Table, drifted_types: dict[str, str]
) -> DataFrame:
    """Cast drifted columns to or from string; unparseable values become null. The union widens numeric types."""
    target_types = {
        name: "string" if table.column_types[name] == "string" else "double"
        for name in drifted_types
    }
    to_cast = [
        name
        for name, dtype in drifted_types.items()
        if dtype != "void" and "string" in (dtype, target_types[name])
    ]
    return df.withColumns(
        {name: col(name).try_cast(target_types[name]) for name in to_cast}
    )


class LandingZone:
    """Read and write access to the tables under a landing zone root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def folder(self, table: Table) -> str:
        """Return the directory containing a table's partitions or its CSV file."""
        if table in EVENT_FEEDS:
            return f"{self.root}/raw/{table.name}"
        if table in CHANGE_LOGS:
            return f"{self.root}/raw/erp_cdc/{table.name}"
        return (
            f"{self.root}/_manifest" if table is MANIFEST else f"{self.root}/reference"
        )

    def land(self, table: Table, df: DataFrame) -> None:
        """Append rows to a feed, a change log or the manifest as new files, or overwrite a lookup table.

        POS files are written with the schema version in effect on their ingest date.
        """
        if table.partition_column is None:
            export_csv(
                df,
                self.folder(table),
                table.name,
                "append" if table is MANIFEST else "overwrite",
            )
            return
        output_dfs = [df]
        if table is POS:
            ingest_date = col(POS.partition_column)
            is_legacy = ingest_date.isNotNull() & (ingest_date < POS_SCHEMA_CHANGE)
            output_dfs = [
                df.where(is_legacy).drop(*POS_NEW_COLUMNS),
                df.where(~is_legacy).drop(*POS_OLD_COLUMNS),
            ]
        with tasks_sized_for(self.spark, df.count()):
            for output_df in output_dfs:
                write_partitioned(output_df, self.folder(table), table.partition_column)

    def read(self, table: Table, inventory_df: DataFrame | None = None) -> DataFrame:
        """Read a table. With ``inventory_df``, include every readable file, even if hidden or schema-drifted.

        Without it, Spark's native scan skips hidden files and requires the rest to match the declared schema.
        """
        path = (
            self.folder(table)
            if table.partition_column
            else f"{self.folder(table)}/{table.name}.csv"
        )
        if not Folder(self.spark, path).exists():
            raise MissingInputError(f"The landing zone has no {table.name} at {path}")
        if table.partition_column is None:
            return read_lookup_csv(self.spark, path, table)
        if inventory_df is None:
            return read_feed(self.spark, path, table.schema)
        return read_audited(self.spark, path, table, inventory_df).drop("relative_path")

    def files(self, tables: Sequence[Table] = EVENT_FEEDS) -> DataFrame:
        """List the files of the given partitioned tables without opening them."""
        return list_files(
            self.spark, {table.name: self.folder(table) for table in tables}
        )

    def hidden_files(self, table: Table) -> DataFrame:
        """List a table's committed files that Spark's native scan skips as hidden."""
        return self.files([table]).where(is_hidden() & ~is_unfinished())
