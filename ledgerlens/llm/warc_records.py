"""Encode WARC 1.1 records as individual gzip members, and read and write them on shared storage."""

import gzip
import string
import uuid
from collections.abc import Mapping
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"


def compress(data: bytes) -> bytes:
    """Compress ``data`` into a gzip member that can be decompressed independently."""
    return gzip.compress(data, compresslevel=3, mtime=0)


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters in ``url``. Return `UNKNOWN_URL` if None or empty."""
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URL


def make_record_id(*key_parts: object) -> str:
    """Build a deterministic record id from ``key_parts`` so that other tasks can reference the record."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a record, omitting ``fields`` whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE)


def decode_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a compressed record into its header fields and content block."""
    header, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("These bytes are not one whole WARC record.")
    return fields, body[: -len(_BLANK_LINE)]


def build_http_header(content_length: int) -> bytes:
    """Build the HTTP status line and response headers for a page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


class MemberWriter:
    """Writes gzip members to a new file in the directory ``uri``.

    Each task attempt writes to a unique file name. A file is only read once a table committed by Spark
    references it, so orphan files from failed or duplicate attempts are ignored.
    """

    def __init__(self, uri: str, suffix: str):
        fs, directory = FileSystem.from_uri(uri)
        fs.create_dir(directory)
        self.name = uuid.uuid4().hex + suffix
        self.size = 0
        self._stream = fs.open_output_stream(
            f"{directory}/{self.name}", compression=None, buffer_size=1 << 20
        )

    def append(self, member: bytes) -> tuple[str, int, int]:
        """Write ``member`` and return its file name, offset and length."""
        self._stream.write(member)
        self.size += len(member)
        return self.name, self.size - len(member), len(member)

    def close(self) -> None:
        """Flush and close the file."""
        self._stream.close()


class MemberReader:
    """Reads byte ranges from files in the directory ``uri``, with an LRU cache of open file handles."""

    def __init__(self, uri: str):
        fs, directory = FileSystem.from_uri(uri)

        @lru_cache(64)
        def open_file(name: str) -> pa.NativeFile:
            return fs.open_input_file(f"{directory}/{name}")

        self._opened = open_file

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read the member at a location returned by `MemberWriter.append`."""
        return self._opened(name).read_at(length, offset)
