"""File I/O that Spark lacks: reading and writing one named file per row, and listings that include empty files.

These functions run on executors via ``mapInArrow``. The module is pickled by value, so
executors need PyArrow installed but not this package.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_BATCH = 64
# Length limits for a path segment (local file systems) and for the path relative to the root (object stores).
LONGEST_NAME, LONGEST_LOCATION = 255, 768

# Encoded names never contain a bare percent sign or start with a dot, so these markers cannot collide with them.
_EMPTY_NAME = "%"
_NO_EXTENSION = "%."
_LONG_PATH = "%long-"
_DRAFT, _PATH_NOTE = ".draft-", ".path"


def write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its athlete's ``path``, and yield the rows with file metadata instead of content.

    If a path is too long, the file goes in a directory named by the path's hash, with the path in a sidecar file.
    """
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        locations = []
        sizes = []
        digests = []
        mtimes_ms = []
        for file, content in zip(
            batch.select(["athlete_id", "path"]).to_pylist(), batch["content"]
        ):
            directory = f"athlete_id={file['athlete_id']}"
            name = _encode_path(file["path"])
            data = content.as_buffer()
            if (
                len(name) > LONGEST_LOCATION
                or max(map(len, name.split("/"))) > LONGEST_NAME
            ):
                directory = f"{directory}/{_LONG_PATH}{hashlib.sha256(name.encode()).hexdigest()}"
                name = "content"
                _write_atomically(
                    fs, f"{root}/{directory}/{_PATH_NOTE}", file["path"].encode()
                )
            _write_atomically(fs, f"{root}/{directory}/{name}", data)
            info = fs.get_file_info(f"{root}/{directory}/{name}")
            locations.append(f"{directory}/{name}")
            sizes.append(info.size)
            digests.append(hashlib.md5(data, usedforsecurity=False).hexdigest())
            mtimes_ms.append(info.mtime_ns // 1_000_000)
        yield (
            batch.drop_columns("content")
            .append_column("location", pa.array(locations, pa.string()))
            .append_column("size_bytes", pa.array(sizes, pa.int64()))
            .append_column("content_md5", pa.array(digests, pa.string()))
            .append_column("written_ms", pa.array(mtimes_ms, pa.int64()))
        )


def read_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each row's file into ``content``; null if the file is missing or its size or checksum does not match."""
    fs, root = FileSystem.from_uri(root_uri)

    def read_verified(
        location: str, size_bytes: int, content_md5: str | None
    ) -> bytes | None:
        try:
            data = _read(fs, f"{root}/{location}")
        except FileNotFoundError:
            return None
        digest = hashlib.md5(data, usedforsecurity=False).hexdigest()
        return (
            data if len(data) == size_bytes and content_md5 in (None, digest) else None
        )

    for batch in batches:
        for offset in range(0, batch.num_rows, FILES_PER_BATCH):
            files = batch.slice(offset, FILES_PER_BATCH)
            metadata = files.select(
                ["location", "size_bytes", "content_md5"]
            ).to_pylist()
            yield files.append_column(
                "content",
                pa.array([read_verified(**file) for file in metadata], pa.binary()),
            )


def list_athletes(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``athlete_id`` of every athlete directory under the root, once per input batch."""
    fs, root = FileSystem.from_uri(root_uri)
    for _ in batches:
        entries = fs.get_file_info(FileSelector(root, allow_not_found=True))
        dir_names = [info.base_name for info in entries if not info.is_file]
        ids = [
            int(match[1])
            for name in dir_names
            if (match := re.fullmatch("athlete_id=(0|-?[1-9][0-9]*)", name))
        ]
        yield pa.record_batch({"athlete_id": pa.array(ids, pa.int64())})


def list_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files in each input athlete's directory."""
    fs, root = FileSystem.from_uri(root_uri)

    def list_athlete_files(athlete_id: int) -> Iterator[dict]:
        directory = f"{root}/athlete_id={athlete_id}"
        for info in fs.get_file_info(
            FileSelector(directory, allow_not_found=True, recursive=True)
        ):
            if (
                info.is_file
                and not info.base_name.startswith(_DRAFT)
                and info.base_name != _PATH_NOTE
            ):
                name = info.path.removeprefix(f"{directory}/")
                sidecar = f"{info.path.rpartition('/')[0]}/{_PATH_NOTE}"
                yield {
                    "athlete_id": athlete_id,
                    "path": (
                        _read(fs, sidecar).decode()
                        if name.startswith(_LONG_PATH)
                        else _decode_path(name)
                    ),
                    "location": info.path.removeprefix(f"{root}/"),
                    "size_bytes": info.size,
                    "written_ms": info.mtime_ns // 1_000_000,
                }

    for batch in batches:
        for offset in range(0, batch.num_rows, FILES_PER_BATCH):
            athlete_ids = batch["athlete_id"].slice(offset, FILES_PER_BATCH).to_pylist()
            if files := [
                file
                for athlete_id in athlete_ids
                for file in list_athlete_files(athlete_id)
            ]:
                yield pa.RecordBatch.from_pylist(files)


def _encode_path(path: str) -> str:
    """Percent-encode each segment of an untrusted upload path.

    Paths like ``dt=2026-08-16/export.csv`` are unchanged. Dots in directory names are escaped to prevent
    ``..`` path traversal. File names always contain a dot, so they cannot collide with directory names.
    """
    *dir_names, file_name = (quote(segment, safe="=") for segment in path.split("/"))
    file_name = re.sub(r"^\.", "%2E", file_name)
    dir_names = [name.replace(".", "%2E") or _EMPTY_NAME for name in dir_names]
    return "/".join(
        [*dir_names, file_name if "." in file_name else file_name + _NO_EXTENSION]
    )


def _decode_path(location: str) -> str:
    segments = location.removesuffix(_NO_EXTENSION).split("/")
    return "/".join(
        "" if segment == _EMPTY_NAME else unquote(segment) for segment in segments
    )


def _read(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _write_atomically(fs: FileSystem, path: str, data: bytes | pa.Buffer) -> None:
    """Write to a temporary file and rename it, so failed or duplicate tasks never leave a partial file at ``path``."""
    directory = path.rpartition("/")[0]
    temp_path = f"{directory}/{_DRAFT}{uuid4().hex}"
    fs.create_dir(directory)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    fs.move(temp_path, path)
