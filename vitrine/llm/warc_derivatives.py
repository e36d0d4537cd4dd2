"""Metadata and plain-text records derived from WARC response records.

A response record holds what a server answered: status line, headers and body.
From each are derived a ``metadata`` record that describes it and a
``conversion`` record with its readable text. Both name the response in
WARC-Refers-To, carry its target, date and payload digest on, and have
identifiers computed from its own, so that a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "source_record_id string, record_type string, record_id string, refers_to string, target_uri string, "
    "warc_date string, content_type string, block_digest string, source_payload_digest string, "
    "source_headers map<string,string>, content string"
)

_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|head)\b.*?(?:</\1\s*>|$)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title|$)", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_BREAK = re.compile(
    r"<\s*/?\s*(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|"
    r"hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b"
    r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""",
    re.I,
)
_TAG = re.compile(r"""</?[a-zA-Z!?](?:[^>"']|"[^"]*"|'[^']*')*+>?""")
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    """SHA-1 in the notation of WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def readable_text(markup: str) -> str:
    """Visible text of an HTML page: one line per block, entities resolved, blank lines left out."""
    body = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", markup).replace("\n", " ")))
    lines = (" ".join(line.split()) for line in html.unescape(body).split("\n"))
    return "\n".join(line for line in lines if line)


def parsed_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name (repeated ones joined by commas) and body of an HTTP response.

    A header line that starts with white space continues the one before.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("latin-1")).split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, body


def unchunked(body: bytes) -> bytes:
    """A chunked body joined, as far as it was received; one that does not start with a chunk is returned as it is."""
    parts, at = [], 0
    while (size := _CHUNK.match(body, at)) and int(size[1], 16):
        end = size.end() + int(size[1], 16)
        parts.append(body[size.end() : end])
        at = end + 2 if body[end : end + 2] == b"\r\n" else end + 1
    return b"".join(parts) if parts or size else body


def _inflated(data: bytes, window: int) -> bytes:
    parts = []
    while data:
        stream = zlib.decompressobj(window)
        try:
            parts.append(stream.decompress(data))
        except zlib.error:
            if not parts:
                raise
            break  # what follows the last member is padding
        data = stream.unused_data
    return b"".join(parts)


def _decompressed(data: bytes, coding: str) -> bytes:
    if coding in ("gzip", "x-gzip"):
        return _inflated(data, 16 + zlib.MAX_WBITS)
    if coding == "deflate":  # sent with or without the zlib header
        try:
            return _inflated(data, zlib.MAX_WBITS)
        except zlib.error:
            return _inflated(data, -zlib.MAX_WBITS)
    if coding in ("br", "zstd"):
        return pa.CompressedInputStream(pa.BufferReader(data), {"br": "brotli"}.get(coding, coding)).read()
    return data


def without_codings(named: str, body: bytes) -> bytes:
    """``body`` with the codings of a Transfer-Encoding or Content-Encoding header undone, the last one first.

    Archives often store a body decoded under its old headers, so one that does
    not have the named coding stays as it is.
    """
    for coding in reversed([c.strip().lower() for c in named.split(",")]):
        try:
            body = unchunked(body) if coding == "chunked" else _decompressed(body, coding)
        except (zlib.error, OSError, ValueError):
            pass
    return body


def decoded_body(headers: dict[str, str], body: bytes) -> str:
    """The body in the character set of its Content-Type, or of the page itself, or UTF-8."""
    named = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derived(record_id: str, target_uri: str | None, warc_date: str | None, block: bytes | None) -> list[dict]:
    """The metadata record of a response, and its conversion record if it holds readable text."""
    status, headers, sent = parsed_response(block or b"")
    payload = without_codings(headers.get("transfer-encoding", ""), sent)
    body = without_codings(headers.get("content-encoding", ""), payload)
    kind = headers.get("content-type", "").lower()
    markup = decoded_body(headers, body) if not kind or "html" in kind or kind.startswith("text/") else ""
    plain = markup.strip() if kind.startswith("text/plain") else readable_text(markup)
    title = _TITLE.search(markup)
    fields = [("http-status", status), *headers.items(), ("payload-length", str(len(payload)))]
    if title:
        fields.append(("title", " ".join(html.unescape(title[1]).split())))
    links = dict.fromkeys(html.unescape(next(filter(None, found), "")) for found in _LINK.findall(markup))
    fields += [("outlink", " ".join(link.split())) for link in links if link.strip()]
    contents = [("metadata", "application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields))]
    if plain:
        contents.append(("conversion", "text/plain; charset=utf-8", plain))
    return [
        {
            "source_record_id": record_id,
            "record_type": record_type,
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {record_id}')}>",
            "refers_to": record_id,
            "target_uri": target_uri,
            "warc_date": warc_date,
            "content_type": content_type,
            "block_digest": digest(content.encode("utf-8", "replace")),
            "source_payload_digest": digest(payload),
            "source_headers": headers,
            "content": content,
        }
        for record_type, content_type, content in contents
    ]


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses`` (record_id, target_uri, warc_date, block).

    ``block`` is the response as it was received, in bytes. Its payload, of
    which length and digest are given, is the body without transfer encoding;
    text is read after undoing the content encoding too. Every response with
    a record_id has a metadata record, also if its block is NULL or empty; one
    without readable text has no conversion record. Repeated responses give
    repeated records.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in SCHEMA.replace("map<string,string>", "map").split(", ")]
        for batch in batches:
            rows = [
                record
                for row in zip(batch["record_id"], batch["target_uri"], batch["warc_date"], batch["block"])
                for record in derived(*row)
            ]
            yield pd.DataFrame(rows, columns=columns)

    rows = responses.select("record_id", "target_uri", "warc_date", "block").where("record_id IS NOT NULL")
    return rows.mapInPandas(records, SCHEMA)


def serialized() -> Column:
    """A derived record as it stands in a WARC file, without the two line ends that close it."""
    named = (
        ("WARC-Type", "record_type"),
        ("WARC-Record-ID", "record_id"),
        ("WARC-Refers-To", "refers_to"),
        ("WARC-Target-URI", "target_uri"),
        ("WARC-Date", "warc_date"),
        ("WARC-Block-Digest", "block_digest"),
        ("WARC-Source-Payload-Digest", "source_payload_digest"),
        ("Content-Type", "content_type"),
    )
    lines = [F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n")) for name, column in named]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], length, F.col("content"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records to gzipped WARC files in a new folder, one file per partition."""
    text = records.select(serialized().alias("record"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
