"""Write pages to WARC files with a capture index, and retrieve them using range reads.

Tasks access the files directly through PyArrow file systems, so the archive directory must be on
storage accessible to all executors: a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, struct, when

from ledgerlens.llm.batches import map_records, persist_as_table, encode_utf8
from ledgerlens.llm.capture_index import (
    BLOCK_LINES,
    EXTENT_SCHEMA,
    Extent,
    IndexReader,
    capture_key,
    format_index_line,
    url_key,
    write_index,
)
from ledgerlens.llm.warc_records import (
    REVISIT_PROFILE,
    MemberReader,
    MemberWriter,
    decode_record,
    encode_record,
    build_http_header,
    extract_http_payload,
    make_record_id,
    target_uri,
)
from ledgerlens.runtime import broadcast_if_small
from ledgerlens.sources.files import Location

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30

CAPTURE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with ``payload``, ``digest`` and, for revisits, the ``original`` page they duplicate."""
    payloads_df = pages.select(
        col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", sha2("payload", 256))
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    originals_df = (
        payloads_df.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined_df = payloads_df.join(
        broadcast_if_small(persist_as_table(originals_df.drop("copies"), "originals")),
        "digest",
        "left",
    )
    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    return joined_df.withColumn("original", when(~is_original, col("original")))


def _encode_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    header = build_http_header(len(page["payload"]))
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(
            date, page["page_id"], page["url"], page["digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return encode_record(fields, header + page["payload"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(
            date, original["page_id"], original["url"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(fields | revisit_fields, header)


def _write_file(
    pages: Iterable[dict], uri: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write pages to one WARC file until it reaches ``file_bytes``, yielding their index lines."""
    with closing(MemberWriter(uri, ".warc.gz")) as writer:
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": make_record_id(writer.name),
            "WARC-Date": date,
            "WARC-Filename": writer.name,
            "Content-Type": "application/warc-fields",
        }
        writer.append(
            encode_record(
                warcinfo_fields,
                b"software: ledgerlens\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for page in pages:
            yield {
                "line": format_index_line(
                    page["url"],
                    page["page_id"],
                    writer.append(_encode_page_record(page, date)),
                )
            }
            if writer.size >= file_bytes:
                return


class _RecordReader:
    """Resolves index entries to `CAPTURE_SCHEMA` rows. A second index lookup finds a revisit's original response."""

    def __init__(self, uri: str, index: IndexReader):
        self._files = member_reader = MemberReader(uri)

        @lru_cache(16)
        def read_original_payload(key: str, record_id: str) -> bytes:
            for entry in chain.from_iterable(
                index.captures(block, key) for block in index.blocks(key)
            ):
                fields, block = decode_record(member_reader.read(*entry["place"]))
                if fields["WARC-Record-ID"] == record_id:
                    return extract_http_payload(block)
            raise ValueError(f"The archive lacks the response {record_id}.")

        self._original_payload = read_original_payload

    def capture(self, entry: dict) -> dict:
        fields, block = decode_record(self._files.read(*entry["place"]))
        page_id = fields.get("WARC-Page-ID")
        refers_to = fields.get("WARC-Refers-To-Page-ID")
        if fields["WARC-Type"] == "revisit":
            key = capture_key(fields["WARC-Refers-To-Target-URI"], refers_to)
            payload = self._original_payload(key, fields["WARC-Refers-To"])
        else:
            payload = extract_http_payload(block)
        digest = hashlib.sha256(payload).hexdigest()
        if fields["WARC-Payload-Digest"] != f"sha256:{digest}":
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} does not match its digest."
            )
        return {
            "page_id": page_id and int(page_id),
            "url": entry["url"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_digest": digest,
            "payload": payload,
        }


class WebArchive:
    """A directory with WARC files in ``warc``, their capture index in ``index``, and the ``shards`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.uri = Location(spark, folder).uri()

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        block_lines: int = BLOCK_LINES,
    ) -> "WebArchive":
        """Write one record per row of ``pages``, with UTF-8 ``html`` as the payload. Archives are write-once.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
        ``page_id`` becomes a response and the rest become revisits with no payload. The ``shards`` table
        is committed last and marks the archive as complete.

        Null HTML becomes an empty payload, and long HTML is never truncated. Null or empty URLs are indexed
        under ``about:invalid``; all URLs round-trip unchanged. A null id is never treated as the smallest.
        Rows tied on the smallest id, such as duplicate rows, all become responses. Other columns are
        ignored, and empty input produces an empty archive.
        """
        uri = self.uri
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for first_row in rows:
                yield from _write_file(
                    chain([first_row], rows), f"{uri}/warc", date, file_bytes
                )

        if Location(self.spark, self.folder).has("shards"):
            raise FileExistsError(f"{self.folder} already holds an archive.")
        # Range partitioning evaluates its input twice, so persist the index lines first.
        lines_df = persist_as_table(
            map_records(
                _with_originals(pages, min_revisit_bytes),
                write_partition,
                "line string",
            ),
            "captures",
        )
        write_index(lines_df, f"{uri}/index", block_lines).write.parquet(
            f"{self.folder}/shards"
        )
        return self

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return one `CAPTURE_SCHEMA` row per page whose `url_key` matches that of any requested ``url``."""

        def to_prefixes(rows: Iterator[dict]) -> Iterator[dict]:
            return ({"prefix": url_key(row["url"]) + " "} for row in rows)

        return self.scan(
            map_records(urls.select("url"), to_prefixes, "prefix string").distinct()
        )

    def scan(self, prefixes: DataFrame) -> DataFrame:
        """Scan the index for each ``prefix`` and return `CAPTURE_SCHEMA` rows with full, digest-verified payloads.

        ``com,example)`` matches a site, ``com,example,`` its subdomains, and the empty string everything.
        Reads are partitioned by index block, so even a single prefix or hot URL is spread across all tasks.
        """
        uri = self.uri
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        shard_rows = (
            self.spark.read.schema(EXTENT_SCHEMA)
            .parquet(f"{self.folder}/shards")
            .toArrow()
            .to_pylist()
        )
        shards = sorted(Extent(**shard) for shard in shard_rows)

        def locate_blocks(rows: Iterator[dict]) -> Iterator[dict]:
            index = IndexReader(f"{uri}/index", shards)
            return (
                row | block._asdict()
                for row in rows
                for block in index.blocks(row["prefix"])
            )

        def read_captures(rows: Iterator[dict]) -> Iterator[dict]:
            index = IndexReader(f"{uri}/index", shards)
            record_reader = _RecordReader(f"{uri}/warc", index)
            for row in rows:
                prefix = row.pop("prefix")
                yield from map(
                    record_reader.capture, index.captures(Extent(**row), prefix)
                )

        blocks_df = map_records(
            prefixes.select("prefix").dropna().sort("prefix"),
            locate_blocks,
            f"prefix string, {EXTENT_SCHEMA}",
        )
        partitioned_df = blocks_df.repartition(
            num_partitions, "file", "offset"
        ).sortWithinPartitions("file", "offset")
        return map_records(partitioned_df, read_captures, CAPTURE_SCHEMA)
