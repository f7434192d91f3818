"""Read and write WARC 1.1 files with each record compressed as a separate gzip member."""

import gzip
import hashlib
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_MAX_RECORDS_PER_FILE = 50_000
_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 8 << 20

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = INDEX_SCHEMA.append(pa.field("payload", pa.binary()))


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", folder))
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield from batch.slice(start, _MAX_BATCH_ROWS).to_pylist()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    record = (
        _encode_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _build_page_member(page: dict, date: str) -> bytes:
    digest = page["payload_digest"]
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    if page["record_type"] == "revisit":
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    return _build_gzip_member(
        warc_headers,
        _encode_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b""),
    )


def write(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to ``folder``, yielding one :data:`INDEX_SCHEMA` batch per file.

    Each file is written to a temporary path and renamed to its content hash once complete, so a
    task retry cannot change the data referenced by another attempt's index rows.
    """
    fs, root = _resolve_filesystem(folder)
    pages = _rows(batches)
    for first_page in pages:
        fs.create_dir(root)
        temp_path, content_hash, index = (
            f"{root}/_{uuid.uuid4().hex}",
            hashlib.sha256(),
            [],
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for page in chain([first_page], pages):
                member = _build_page_member(page, date)
                index.append(
                    page
                    | {"offset": file.tell(), "length": len(member), "payload": None}
                )
                file.write(member)
                content_hash.update(member)
                if file.tell() >= max_file_bytes or len(index) == _MAX_RECORDS_PER_FILE:
                    break
        file_name = f"{content_hash.hexdigest()[:32]}.warc.gz"
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": file_name} for entry in index], INDEX_SCHEMA
        )


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def coalesce(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group index entries into single range reads. Input must be sorted by file and offset."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(entry) - group[0]["offset"] > max_read
            or len(group) == _MAX_RECORDS_PER_FILE
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_member(member: bytes, entry: dict) -> dict:
    warc_headers, body = _split_headers(gzip.decompress(member))
    http_headers, payload = _split_headers(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    is_payload_valid = is_revisit or hashlib.sha256(payload).hexdigest() == digest
    if not is_payload_valid or digest != entry["payload_digest"]:
        raise ValueError(
            f"Wrong digest in {entry['file']} at offset {entry['offset']}."
        )
    page_id, refers_to = (
        warc_headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return entry | {
        "page_id": page_id and int(page_id),
        "record_type": warc_headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def read(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    """Read and verify records for sorted index rows, yielding :data:`RECORDS_SCHEMA` batches."""
    fs, root = _resolve_filesystem(folder)
    records, buffered_bytes = [], 0
    for group in coalesce(_rows(batches), max_gap, max_read):
        start = group[0]["offset"]
        with fs.open_input_file(f"{root}/{group[0]['file']}") as file:
            data = file.read_at(_end_offset(group[-1]) - start, start)
        for entry in group:
            records.append(
                _parse_member(
                    data[entry["offset"] - start : _end_offset(entry) - start], entry
                )
            )
            buffered_bytes += entry["length"] + records[-1]["payload_bytes"]
            if buffered_bytes >= _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
