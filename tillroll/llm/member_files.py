"""Multi-member gzip files that tasks write to shared storage and read back by byte range."""

import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 3


class MemberWriter:
    """Writes gzip members to a hidden temp file, then renames it to its content hash when complete.

    A failed task leaves no visible partial file. A task that runs twice either rewrites the same
    file or creates a separate one, so the bytes that an index points to never change.
    """

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_filesystem(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._stream = self._files.open_output_stream(self._draft, compression=None)
        self._content, self._size = hashlib.sha256(), 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append `data` as a gzip member and return the member's offset and length."""
        member = zlib.compress(data, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._content.update(member)
        self._size += len(member)
        return self._size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash plus `suffix`, and return the filename."""
        self._stream.close()
        filename = self._content.hexdigest()[:32] + suffix
        self._files.move(self._draft, f"{self._folder}/{filename}")
        return filename


def open_file(location: str) -> pa.NativeFile:
    """Open a file for range reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read and decompress one gzip member. Raises zlib.error if it is corrupt."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))
