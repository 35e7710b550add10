"""Serialize and parse WARC 1.1 records, one per gzip member."""

import zlib
from collections.abc import Mapping

from tillhouse.llm.zip_directory import ArchiveError

GZIP = 16 + zlib.MAX_WBITS
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def serialize_record(
    headers: Mapping[str, object], payload: bytes, payload_size: int
) -> bytes:
    """Serialize an HTTP response as a gzipped WARC record.

    Headers set to None are omitted. A revisit record has an empty payload.
    """
    block = _HTTP_HEADER_TEMPLATE % payload_size + _BLANK_LINE + payload
    fields = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(raw_headers + _BLANK_LINE + block + _BLANK_LINE, wbits=GZIP)


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers, keyed by lowercase name, and its payload.

    For an HTTP message, the payload is the body with any chunked transfer encoding removed.
    """
    try:
        record = (
            content if content.startswith(b"WARC/") else zlib.decompress(content, GZIP)
        )
    except zlib.error as error:
        raise ArchiveError(f"a record cannot be decompressed: {error}") from error
    version, headers, body = _split_message(record)
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("an index entry does not point at a whole WARC record")
    payload = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_message(payload)
        if http_headers.get("transfer-encoding", "").lower() == "chunked":
            payload = _decode_chunked_body(payload)
    return headers, payload


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in fields}, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it cannot be parsed.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, pos = [], 0
    try:
        while (
            size := int(
                body[pos : (end := body.index(b"\r\n", pos))].split(b";")[0], 16
            )
        ) > 0:
            chunks.append(body[end + 2 : end + 2 + size])
            pos = end + size + 4
    except ValueError:
        return body
    return b"".join(chunks)
