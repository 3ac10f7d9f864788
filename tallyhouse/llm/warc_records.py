"""Format and parse WARC/1.1 records (ISO 28500), and format their CDXJ index lines."""

import json
import re
import uuid
import zlib
from datetime import datetime
from urllib.parse import quote

from tallyhouse.llm.zip_directory import ArchiveError

GZIP = zlib.MAX_WBITS | 16

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_URL_PATTERN = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")


def format_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. A null or empty URL becomes ``about:blank``."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else "about:blank"


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference its response without a lookup."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {format_target_uri(url)} {digest}')}>"


def format_record(page: dict, captured_at: datetime) -> bytes:
    """Serialize a page as a response record with its ``payload``, or as a revisit record if it has an ``original``."""
    original = page["original"]
    digest = page["digest"]
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if original else page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["url"], digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = record_id(
            original["page_id"], original["url"], digest
        )
        headers["WARC-Refers-To-Target-URI"] = format_target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = headers["WARC-Date"]
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return head.encode() + _BLANK_LINE + block + _BLANK_LINE


def format_index_line(
    page: dict, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line with a SURT-style key (host reversed), so that sorting the index groups URLs by site."""
    url = format_target_uri(page["url"])
    url_match = _URL_PATTERN.match(url.lower())
    key = (
        f"{','.join(reversed(url_match[1].split('.')))})/{url_match[2]}"
        if url_match
        else url.lower()
    )
    mime = "warc/revisit" if page["original"] else "text/html"
    fields = {
        "url": url,
        "mime": mime,
        "status": "200",
        "digest": f"sha256:{page['digest']}",
    }
    location = {"length": str(length), "offset": str(offset), "filename": filename}
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields | location)}\n"


def parse_record(stored: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an optionally gzipped record into its headers (with lowercase names) and payload."""
    try:
        record = (
            zlib.decompress(stored, GZIP) if stored.startswith(b"\x1f\x8b") else stored
        )
    except zlib.error as error:
        raise ArchiveError(f"A record cannot be decompressed: {error}") from error
    head, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError(
            "The index points at something that is not a whole WARC record"
        )
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block
