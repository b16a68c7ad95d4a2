"""Read stored tables directly in executor tasks so that the data never passes through the driver."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile


def read_parts(uris: Iterable[str]) -> Iterator[pa.Table]:
    """Yield one Arrow table per Parquet file, given URIs as returned by ``inputFiles`` or ``input_file_name``."""
    for uri in uris:
        fs, path = resolve(unquote(uri))
        with fs.open_input_file(path) as file:
            table = ParquetFile(file, pre_buffer=False).read(use_threads=False)
        yield table


def resolve(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    # Spark paths look like URIs but are not percent-encoded, and use the s3a scheme where Arrow expects s3.
    is_uri = re.match(r"\w+:/", path)
    path = re.sub("^s3a:", "s3:", path)
    return FileSystem.from_uri(quote(path, safe="/:@") if is_uri else path)
