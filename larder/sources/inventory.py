"""Inventory of landed Parquet files, built on the executors by reading only the file footers.

A regular Spark scan cannot provide this: a corrupt footer either fails the scan or is silently skipped,
and files with no rows never appear in the result.
"""

import shutil
from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import cache
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace, substring_index
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from larder.session import materialize, register_pickle_by_value, shuffle_partitions
from larder.sources.filesystem import Folder

register_pickle_by_value(__name__)

# A Parquet file ends with a 4-byte footer length followed by these magic bytes.
PARQUET_MAGIC = b"PAR1"
TRAILER_BYTES = 8

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

LISTING_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "root": pa.string(),
        "relative_path": pa.string(),
        "bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)
FOOTER_FIELDS = {
    "row_count": pa.int64(),
    "column_types": pa.map_(pa.string(), pa.string()),
    "error_text": pa.string(),
}
PROBE_SCHEMA = pa.schema([*LISTING_SCHEMA, *FOOTER_FIELDS.items()])


def open_root(root: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority = urlsplit(root).netloc
    filesystem, base_path = pafs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, base_path.rstrip("/") + rest.removeprefix(f"//{authority}")


def list_files(spark: SparkSession, feed_roots: Mapping[str, str]) -> DataFrame:
    """Return one row per ``.parquet`` file under each feed's root, listing directories recursively in parallel."""
    entries = []
    for feed, root in feed_roots.items():
        folder = Folder(spark, root)
        location = {"feed": feed, "root": folder.qualified()}
        entries += [location | {"relative_path": name} for name in folder.names()]
    return spark.createDataFrame(
        pa.Table.from_pylist(entries, LISTING_SCHEMA)
    ).mapInArrow(_walk, from_arrow_schema(LISTING_SCHEMA))


def audit_files(listing_df: DataFrame) -> DataFrame:
    """Build an inventory of the listed files, materialized so that later file changes do not affect it.

    A file is ``readable`` if its footer can be parsed; it then has a ``row_count`` and ``column_types``, and
    otherwise an ``error_text``. Data pages are not validated. ``folder`` is the file's parent directory relative
    to the root, and ``partition_name`` is that directory's base name.

    The listing is repartitioned to avoid skew when one partition directory contains many files.
    """
    inventory_df = (
        listing_df.select(*LISTING_SCHEMA.names)
        .repartition(
            listing_df.sparkSession.sparkContext.defaultParallelism,
            "feed",
            "relative_path",
        )
        .mapInArrow(_probe_footers, from_arrow_schema(PROBE_SCHEMA))
        .withColumn("folder", regexp_replace("relative_path", "/?[^/]*$", ""))
        .withColumns(
            {
                "partition_name": substring_index("folder", "/", -1),
                "file_name": substring_index("relative_path", "/", -1),
                "readable": col("error_text").isNull(),
            }
        )
    )
    return materialize(inventory_df, "inventory")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cached_open_root = cache(open_root)
    for batch in batches:
        for entry in batch.to_pylist():
            filesystem, root = cached_open_root(entry["root"])
            entry_info = filesystem.get_file_info(f"{root}/{entry['relative_path']}")
            selector = pafs.FileSelector(
                entry_info.path, allow_not_found=True, recursive=True
            )
            files = [
                entry
                | {
                    "relative_path": file.path[len(root) + 1 :],
                    "bytes": file.size,
                    "modified_ns": file.mtime_ns,
                }
                for file in (
                    [entry_info]
                    if entry_info.is_file
                    else filesystem.get_file_info(selector)
                )
                if file.is_file and file.path.endswith(".parquet")
            ]
            yield pa.RecordBatch.from_pylist(files, LISTING_SCHEMA)


def _probe_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cached_open_root = cache(open_root)
    for batch in batches:
        files = batch.to_pylist()
        for file in files:
            filesystem, root = cached_open_root(file["root"])
            # Fetch outside the try block: a storage outage must fail the task, not mark the file as corrupt.
            footer = _fetch_footer(filesystem, f"{root}/{file['relative_path']}")
            try:
                metadata = pq.read_metadata(pa.BufferReader(footer))
                file["column_types"] = list(
                    _spark_types(metadata.schema.to_arrow_schema())
                )
                file["row_count"] = metadata.num_rows
            except (pa.ArrowException, OSError) as error:
                file["error_text"] = f"{type(error).__name__}: {error}".strip()
        yield pa.RecordBatch.from_pylist(files, PROBE_SCHEMA)


def _spark_types(schema: pa.Schema) -> Iterator[tuple[str, str]]:
    for field in schema:
        # Skip types with no Spark equivalent; the scan will either accept or reject them.
        with suppress(PySparkTypeError):
            yield field.name, from_arrow_type(
                field.type, prefer_timestamp_ntz=True
            ).simpleString()


def _fetch_footer(filesystem: pafs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        file.seek(max(file.size() - TRAILER_BYTES, 0))
        trailer = file.read()
        if not trailer.endswith(PARQUET_MAGIC):
            return trailer
        file.seek(
            max(file.size() - TRAILER_BYTES - int.from_bytes(trailer[:4], "little"), 0)
        )
        return file.read()


def is_hidden() -> Column:
    """Return a predicate for files that Spark skips because a path component starts with ``_`` or ``.``."""
    return col("relative_path").rlike(r"(^|/)[_.]")


def is_unfinished() -> Column:
    """Return a predicate for uncommitted files in a writer's temporary or staging directory."""
    return col("relative_path").rlike(r"(^|/)(_temporary|\.spark-staging[^/]*)/")


def read_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Read the listed files, including hidden ones, and add ``relative_path``. Missing columns are null.

    Each task reads its own partition of the listing, so the file list is never collected to the driver.
    """
    output_schema = to_arrow_schema(schema).append(
        pa.field("relative_path", pa.string())
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_open_root = cache(open_root)
        for file in (file for batch in batches for file in batch.to_pylist()):
            filesystem, root = cached_open_root(file["root"])
            with pq.ParquetFile(
                f"{root}/{file['relative_path']}", filesystem=filesystem
            ) as parquet_file:
                present_columns = set(parquet_file.schema_arrow.names) & set(
                    schema.names
                )
                for rows in parquet_file.iter_batches(
                    columns=list(present_columns), use_threads=False
                ):
                    columns = [
                        rows[name] if name in present_columns else pa.nulls(len(rows))
                        for name in schema.names
                    ]
                    path_column = pa.repeat(file["relative_path"], len(rows))
                    yield pa.record_batch(
                        [*columns, path_column], output_schema.names
                    ).cast(output_schema)

    paths_df = files_df.select("root", "relative_path").repartition(
        shuffle_partitions(files_df.sparkSession), "relative_path"
    )
    return paths_df.mapInArrow(
        read_partition, from_arrow_schema(output_schema, prefer_timestamp_ntz=True)
    )


def partition_date(column: str) -> Column:
    """Extract the date from a file's top-level ``column=date`` directory, or null if it is not in one."""
    return regexp_extract("relative_path", f"^{column}=([^/]+)/", 1).try_cast("date")


def copy_files(inventory_df: DataFrame, target_dir: str) -> int:
    """Copy the listed files to ``target_dir/feed/relative_path`` and return the number of files copied.

    Files that already exist with the expected size are skipped; incomplete copies are overwritten.
    """
    spark = inventory_df.sparkSession
    target_root = Folder(spark, target_dir).qualified()

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_open_root = cache(open_root)
        target_fs, target_base_path = cached_open_root(target_root)
        for batch in batches:
            for index, file in enumerate(batch.to_pylist()):
                target_path = (
                    f"{target_base_path}/{file['feed']}/{file['relative_path']}"
                )
                if target_fs.get_file_info(target_path).size == file["bytes"]:
                    continue
                source_fs, root = cached_open_root(file["root"])
                target_fs.create_dir(target_path.rpartition("/")[0])
                with source_fs.open_input_file(
                    f"{root}/{file['relative_path']}"
                ) as source_stream:
                    with target_fs.open_output_stream(target_path) as target_stream:
                        shutil.copyfileobj(source_stream, target_stream)
                yield batch.slice(index, 1)

    files_df = inventory_df.select(*LISTING_SCHEMA.names).repartition(
        spark.sparkContext.defaultParallelism, "relative_path"
    )
    return files_df.mapInArrow(copy_partition, files_df.schema).count()
