"""A two-level index of the captures in a web archive.

The index is a sorted list of ``<url key> <page id> <JSON>`` lines, range-partitioned into shards.
Each shard file stores its lines in compressed blocks, followed by a sparse directory with the first and
last key of each block. A lookup binary-searches the shards, one directory and then one block, and
reads only those byte ranges.
"""

import gzip
import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.warc_records import MemberReader, MemberWriter, compress, target_uri

BLOCK_LINES = 1000
MAX_SHARDS = 10_000
MAX_KEY_LENGTH = 512

EXTENT_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)

_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*?)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


class Extent(NamedTuple):
    """The key range and byte range of an index block or of a shard's block directory."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int


def url_key(url: str | None) -> str:
    """Build a SURT-style key so that the pages of a site and its subdomains sort together.

    ``https://www.Example.com/a?y=1&x=2#top`` becomes ``com,example)/a?x=2&y=1``. Keys longer than
    `MAX_KEY_LENGTH` are truncated and suffixed with a digest.
    """
    scheme, host, port, path, query = _URL_PATTERN.fullmatch(
        target_uri(url).lower()
    ).groups()
    site = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    if port and port != _DEFAULT_PORTS.get(scheme):
        site += f":{port}"
    key = f"{site}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )
    return (
        key
        if len(key) <= MAX_KEY_LENGTH
        else key[: MAX_KEY_LENGTH - 64] + hashlib.sha256(key.encode()).hexdigest()
    )


def capture_key(url: str | None, page_id: int | str | None) -> str:
    """Return the index line prefix for a page's capture."""
    return f"{url_key(url)} {'-' if page_id is None else page_id} "


def format_index_line(
    url: str | None, page_id: int | None, location: tuple[str, int, int]
) -> str:
    """Format the index line for the record at ``location`` (file, offset, length)."""
    return capture_key(url, page_id) + json.dumps({"url": url, "place": location})


def _parse_key(line: str) -> str:
    return line[: line.index(" ", line.index(" ") + 1) + 1]


def _write_shard(lines: Iterator[str], uri: str, block_lines: int) -> Extent:
    with closing(MemberWriter(uri, ".cdxj.gz")) as writer:
        extents = []
        while block := list(islice(lines, block_lines)):
            location = writer.append(
                compress("".join(f"{line}\n" for line in block).encode())
            )
            extents.append(
                Extent(_parse_key(block[0]), _parse_key(block[-1]), *location)
            )
        return Extent(
            extents[0].first_key,
            extents[-1].last_key,
            *writer.append(compress(json.dumps(extents).encode())),
        )


def write_index(
    lines: DataFrame, uri: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Write the sorted ``line`` column to ``uri`` in at most `MAX_SHARDS` shards.

    Returns one `EXTENT_SCHEMA` row per shard. The write is lazy and runs when the result is evaluated.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_lines = chain.from_iterable(
            batch["line"].to_pylist() for batch in batches
        )
        for first in sorted_lines:
            yield pa.RecordBatch.from_pylist(
                [_write_shard(chain([first], sorted_lines), uri, block_lines)._asdict()]
            )

    num_shards = min(
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SHARDS
    )
    return (
        lines.repartitionByRange(num_shards, "line")
        .sortWithinPartitions("line")
        .mapInArrow(write_partition, EXTENT_SCHEMA)
    )


def _find_extents_for_prefix(
    extents: Sequence[Extent], prefix: str
) -> Sequence[Extent]:
    """Binary-search the sorted ``extents`` for those that may contain a key starting with ``prefix``."""
    start = bisect_left(extents, prefix, key=lambda extent: extent.last_key)
    return extents[
        start : bisect_right(
            extents, prefix, start, key=lambda extent: extent.first_key[: len(prefix)]
        )
    ]


class IndexReader:
    """A per-task index reader with LRU caches for directories and blocks."""

    def __init__(self, uri: str, shards: Sequence[Extent]):
        self._shards, reader = shards, MemberReader(uri)

        def read_extent(extent: Extent) -> str:
            return gzip.decompress(
                reader.read(extent.file, extent.offset, extent.length)
            ).decode()

        self._directory = lru_cache(16)(
            lambda shard: [Extent(*block) for block in json.loads(read_extent(shard))]
        )
        self._lines = lru_cache(64)(lambda block: read_extent(block).splitlines())

    def blocks(self, prefix: str) -> Iterator[Extent]:
        """Yield the blocks that may contain keys starting with ``prefix``."""
        for shard in _find_extents_for_prefix(self._shards, prefix):
            yield from _find_extents_for_prefix(self._directory(shard), prefix)

    def captures(self, block: Extent, prefix: str) -> Iterator[dict]:
        """Yield the ``url`` and ``place`` of each capture in ``block`` whose key starts with ``prefix``."""
        lines = self._lines(block)
        start = bisect_left(lines, prefix)
        for line in lines[
            start : bisect_right(
                lines, prefix, start, key=lambda line: line[: len(prefix)]
            )
        ]:
            yield json.loads(line.split(" ", 2)[2])
