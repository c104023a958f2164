"""Read files that external tools deliver to a table's directory, where flag column types can vary by file.

A streaming DataFrame has a single schema, so this module streams file paths instead of rows and reads each
micro-batch in groups of files with matching footer schemas.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from posixpath import split

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamReader

from snapferry.sources.files import Folder
from snapferry.sources.parquet import table_path
from snapferry.spec import TableSpec

BATCH_BYTES_PER_CORE = 256 << 20

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_MAX_CONCURRENT_FOOTER_READS = 32
# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"


class UnreadableFileError(RuntimeError):
    """Raised when a delivered file is not readable Parquet or is missing declared columns."""


def stream_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    """Stream the rows of a table that has no flag columns. Files that arrive together share a micro-batch."""
    return _load_stream(
        spark.readStream.format("parquet").schema(spec.schema), base_dir, spec
    )


def stream_files(
    spark: SparkSession,
    base_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the path, URI and length of a table's files, listing recursively without opening them.

    Micro-batches are capped by `files_per_batch` if set, otherwise by `BATCH_BYTES_PER_CORE`, to keep retries cheap.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return _load_stream(reader, base_dir, spec).selectExpr(
        "path", "_metadata.file_path AS uri", "length"
    )


def read_files(
    spark: SparkSession, base_dir: str, spec: TableSpec, files_df: DataFrame
) -> list[DataFrame]:
    """Read a `stream_files` micro-batch into one DataFrame per distinct file schema.

    Each DataFrame uses the declared schema, except that flag columns keep their stored types. A file with a missing
    column is rejected, because Spark would silently read that column as null.
    """
    files = files_df.collect()
    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for file, types in zip(
            files,
            pool.map(partial(_read_column_types, spark, spec), files),
            strict=True,
        ):
            paths_by_schema[types].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path))

    def read_group(
        types: tuple[pa.DataType | None, ...], paths: list[str]
    ) -> DataFrame:
        reader = spark.read.schema(spec.schema_for(spark.read.parquet(paths[0]).schema))
        if None in types:
            reader = reader.option("basePath", table_path(base_dir, spec))
        return reader.parquet(*paths).select(*spec.columns)

    return [read_group(*group) for group in paths_by_schema.items()]


def _load_stream(reader: DataStreamReader, base_dir: str, spec: TableSpec) -> DataFrame:
    # By default, the file source skips files more than a week older than the latest one. It also rejects a
    # single-file path unless it is given as a glob; this glob matches either a file or a directory.
    return reader.option("maxFileAge", "36500d").load(
        f"{str(base_dir).rstrip('/')}/{{{spec.name}.parquet}}"
    )


def _read_column_types(
    spark: SparkSession, spec: TableSpec, file: Row
) -> tuple[pa.DataType | None, ...]:
    """Return the stored type of each declared column, or None for a partition column such as `poll_no=7`."""
    try:
        types = {
            field.name.lower(): field.type
            for field in pq.read_schema(pa.BufferReader(_read_footer(spark, file)))
        }
    except (OSError, ValueError, Py4JJavaError) as error:
        raise UnreadableFileError(
            f"{file.uri} cannot be read: {getattr(error, 'java_exception', error)}"
        ) from None
    if missing := [
        name
        for name in spec.columns
        if name not in types and f"/{name}=" not in file.path
    ]:
        raise UnreadableFileError(f"{file.uri} lacks the columns {', '.join(missing)}")
    return tuple(map(types.get, spec.columns))


def _read_footer(spark: SparkSession, file: Row) -> bytes:
    parent_dir, file_name = split(file.path)
    folder = Folder(spark, parent_dir)
    trailer = folder.read_file(file_name, start=max(file.length - 8, 0))
    footer_offset = file.length - 8 - int.from_bytes(trailer[:4], "little")
    if trailer[4:] != _PARQUET_MAGIC or footer_offset < len(_PARQUET_MAGIC):
        raise ValueError("it is cut off, or no Parquet file")
    return _PARQUET_MAGIC + folder.read_file(file_name, start=footer_offset)
