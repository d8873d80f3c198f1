"""Executor-side file I/O for the few operations that Spark's readers and writers do not support.

Each factory returns a function for ``mapInArrow``. The module is pickled by value and shipped with the task,
so executors need PyArrow installed but not this library.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

FILE_SCHEMA = "file_name string, content binary"
FOOTER_SCHEMA = (
    "file_name string, row_group int, n_rows bigint, schema string, error string"
)
WRITE_RESULT_SCHEMA = "files bigint"
PRICE_WRITE_RESULT_SCHEMA = "is_catch_up boolean"

_FOOTER_ARROW_TYPES = {
    "file_name": "string",
    "row_group": "int32",
    "n_rows": "int64",
    "schema": "string",
    "error": "string",
}
_ROWS_PER_BATCH = 50_000
_BYTES_PER_BATCH = 4 * 2**20


def file_reader(input_dir: str) -> BatchFunction:
    """Return a function that reads the binary ``content`` of each ``file_name``. Directories yield empty content."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(input_dir)

        def read_content(path: str) -> bytes:
            if fs.get_file_info(path).type == FileType.Directory:
                return b""
            with fs.open_input_file(path) as file:
                return file.read()

        buffer, buffered_bytes = [], 0
        for name in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in batches
        ):
            buffer.append(
                {"file_name": name, "content": read_content(f"{root}/{name}")}
            )
            buffered_bytes += len(buffer[-1]["content"])
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return read


def footer_reader(input_dir: str) -> BatchFunction:
    """Return a function that reads Parquet footers.

    It emits one row per file and one per row group, each with the row count and the Spark schema as JSON.
    An unreadable file yields a single error row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(input_dir)

        def read_footer(name: str) -> list[dict[str, str | int]]:
            try:
                footer = pq.read_metadata(f"{root}/{name}", filesystem=fs)
                file_row = {
                    "file_name": name,
                    "n_rows": footer.num_rows,
                    "schema": _to_spark_schema(footer.schema).json(),
                }
            except (OSError, TypeError, pa.ArrowException) as error:
                return [{"file_name": name, "error": str(error)}]
            indices = range(footer.num_row_groups)
            return [
                file_row,
                *(
                    file_row | {"row_group": i, "n_rows": footer.row_group(i).num_rows}
                    for i in indices
                ),
            ]

        for batch in batches:
            rows = [
                row
                for name in batch["file_name"].to_pylist()
                for row in read_footer(name)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(_FOOTER_ARROW_TYPES))

    return read


def row_group_reader(input_dir: str, schema: StructType) -> BatchFunction:
    """Return a function that reads the Parquet row groups identified by ``file_name`` and ``row_group``.

    The last column of ``schema`` is populated with the file name.
    """
    arrow_schema = to_arrow_schema(schema)

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(input_dir)
        for batch in batches:
            for name, row_group in zip(
                batch["file_name"].to_pylist(), batch["row_group"].to_pylist()
            ):
                with fs.open_input_file(f"{root}/{name}") as file:
                    reader = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
                    for chunk in reader.iter_batches(
                        _ROWS_PER_BATCH, [row_group], use_threads=False
                    ):
                        columns = [
                            chunk[field.name].cast(field.type, safe=False)
                            for field in list(arrow_schema)[:-1]
                        ]
                        yield pa.record_batch(
                            [*columns, pa.repeat(name, chunk.num_rows)],
                            schema=arrow_schema,
                        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for chunk in read_chunks(batches):
            buffer.append(chunk)
            buffered_rows += chunk.num_rows
            if buffered_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return read


def price_file_writer(output_dir: str) -> BatchFunction:
    """Return a function that writes one Parquet price file per ``file_name``.

    Input must be sorted by ``file_name``, with catch-up rows first. Catch-up rows have ``time_text`` instead of
    ``timestamp``, and a file that contains any of them stores all its timestamps as strings. The function yields
    the distinct ``is_catch_up`` values of the files it wrote.
    """

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_name"])
            for name, (start, end) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                yield name, batch[start:end]

    def to_output_batch(batch: pa.RecordBatch, is_catch_up: bool) -> pa.RecordBatch:
        columns = {
            "quote_id": batch["quote_id"],
            "timestamp": batch["timestamp"],
            "price_usd": batch["price_usd"],
        }
        if is_catch_up:
            formatted_ts = pc.utf8_rtrim(
                pc.utf8_rtrim(batch["timestamp"].cast(batch["time_text"].type), "0"),
                ".",
            )
            columns["timestamp"] = pc.coalesce(batch["time_text"], formatted_ts)
            columns["venue"] = batch["venue"]
        return pa.record_batch(columns | {"received_at": batch["received_at"]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), catch_up_flags = _resolve_filesystem(output_dir), set()
        for name, chunks in groupby(split_by_file(batches), itemgetter(0)):
            first_batch = next(chunks)[1]
            catch_up_flags.add(is_catch_up := first_batch["is_catch_up"][0].as_py())
            first_batch = to_output_batch(first_batch, is_catch_up)
            with fs.open_output_stream(f"{root}/{name}") as file, pq.ParquetWriter(
                file, first_batch.schema
            ) as writer:
                for batch in chain(
                    [first_batch],
                    (to_output_batch(chunk, is_catch_up) for _, chunk in chunks),
                ):
                    writer.write_batch(batch)
        yield pa.record_batch({"is_catch_up": pa.array(catch_up_flags, pa.bool_())})

    return write


def text_file_writer(output_dir: str) -> BatchFunction:
    """Return a function that writes each row's ``content`` to ``file_name``, byte for byte."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(output_dir)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
                    file.write(content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    return write


def json_array_writer(output_dir: str, name_format: str) -> BatchFunction:
    """Return a function that writes each batch of ``json`` values to its own file as a JSON array.

    Files are numbered by partition ID and batch index.
    """

    def to_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        json_arrays = (f"[{', '.join(batch['json'].to_pylist())}]" for batch in batches)
        for index, json_array in enumerate(
            chain([next(json_arrays, "[]")], json_arrays)
        ):
            name = name_format.format(f"{TaskContext.get().partitionId()}{index:06d}")
            yield pa.record_batch({"file_name": [name], "content": [json_array]})

    return lambda batches: text_file_writer(output_dir)(to_file_batches(batches))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _to_spark_schema(schema: pq.ParquetSchema) -> StructType:
    """Convert a Parquet schema to a Spark schema, dropping null-typed, pandas index and ``file_name`` columns.

    Timezone-aware timestamps are read as ``timestamp_ntz`` in UTC.
    """
    fields = []
    for field in schema.to_arrow_schema():
        if pa.types.is_timestamp(field.type):
            fields.append(StructField(field.name, TimestampNTZType()))
        elif not pa.types.is_null(field.type) and not re.match(
            r"__index_level_|file_name$", field.name
        ):
            fields.append(StructField(field.name, from_arrow_type(field.type)))
    return StructType(fields)
