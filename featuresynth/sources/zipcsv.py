"""Zipped CSV input, decompressed on the executors.

Spark reads a ``.zip`` as opaque bytes, so each archive is loaded with the ``binaryFile``
source and unpacked by a vectorized ``mapInArrow`` function. A member is decompressed and parsed
as a stream of record batches, so a task holds the compressed archive and one block of text,
however large the member is. An unquoted empty field is NULL and a quoted ``""`` the empty string.

An archive cannot be split, so work is spread by archive; ``binaryFile`` takes up to 2 GiB each.
A damaged or cut-off archive fails the job: its directory is missing or a member's checksum
differs. ``.csv.gz`` input needs none of this: Spark reads it directly.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


BLOCK_BYTES = 1 << 23


def _unzip_batches(columns: Sequence[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = pacsv.ReadOptions(column_names=list(columns), block_size=BLOCK_BYTES)
    parse = pacsv.ParseOptions(newlines_in_values=True, quote_char='"', double_quote=True)
    convert = pacsv.ConvertOptions(
        column_types={c: pa.string() for c in columns}, strings_can_be_null=True,
        quoted_strings_can_be_null=False, null_values=[""])
    for batch in batches:
        for content in batch.column("content"):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                for member in archive.infolist():
                    if member.is_dir() or not member.file_size:
                        continue
                    with archive.open(member) as text:
                        header = 1  # the first line, which names the columns
                        for part in pacsv.open_csv(text, read_options=read, parse_options=parse,
                                                   convert_options=convert):
                            yield part.slice(header)
                            header = 0 if part.num_rows else header
                        # Reading to the end compares the checksum, also of what the parser left.
                        while text.read(BLOCK_BYTES):
                            pass


def read_zipped_csv(spark: SparkSession, path_glob: str, columns: Sequence[str]) -> DataFrame:
    """Rows of every CSV member of the matching zip archives, every column as text.

    Each member must start with a header line; it is skipped and columns bind by position.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("content")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    cols = list(columns)
    return files.mapInArrow(lambda it: _unzip_batches(cols, it), schema)
