import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from vitrine.llm.warc_derivatives import derive_records, derived, readable_text, write_warc
from vitrine.session import new_work_dir

PAGE = (
    "<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><script>x='</p>'</script>"
    "<p>Café &lt;one&gt;</p><p title='a>b'>two <b>bold</b> words</p><a href='/x?a=1&amp;b=2'>link</a></body></html>"
)
RESPONSES = "record_id string, target_uri string, warc_date string, block binary, content string"


def response(kind, body):
    return f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nX-Other: 1\r\nServer: a\r\nServer: b\r\n\r\n".encode() + body


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def responses(spark):
    blocks = [
        response("text/html; charset=latin-1", PAGE.encode("latin-1")),
        response("image/png", b"\x89PNG\x00"),
        response("text/plain", b"just text\n"),
        b"",
        None,
    ]
    rows = [(f"<urn:uuid:{i}>", f"http://a.example/{i}", "2026-01-01T00:00:00Z", b, "x") for i, b in enumerate(blocks)]
    return spark.createDataFrame([*rows, (None, "http://a.example", None, b"", "x")], RESPONSES)


def test_records_refer_to_their_response(spark):
    got = {(r.refers_to, r.record_type): r for r in derive_records(responses(spark)).collect()}
    assert sorted(got) == sorted(
        [(f"<urn:uuid:{i}>", "metadata") for i in range(5)] + [(f"<urn:uuid:{i}>", "conversion") for i in (0, 2)]
    )
    page, text = got["<urn:uuid:0>", "metadata"], got["<urn:uuid:0>", "conversion"]
    assert text.content == "Café <one>\ntwo bold words\nlink"
    assert text.block_digest == sha1(text.content.encode())
    assert text.source_payload_digest == page.source_payload_digest == sha1(PAGE.encode("latin-1"))
    assert page.source_headers == {"content-type": "text/html; charset=latin-1", "x-other": "1", "server": "a, b"}
    assert "title: A & B\r\n" in page.content and "outlink: /x?a=1&b=2\r\n" in page.content
    assert len({r.record_id for r in got.values()}) == len(got)


def test_written_files_hold_the_records(spark):
    path = new_work_dir(spark, "warc-test")
    records = derive_records(responses(spark))
    write_warc(records, path)
    data = b"".join(gzip.decompress(f.read_bytes()) for f in Path(path.removeprefix("file:")).glob("part-*.gz"))
    found = {}
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        found[fields["WARC-Record-ID"]] = (fields["WARC-Refers-To"], fields["WARC-Source-Payload-Digest"], data[:size].decode())
        assert data[size : size + 4] == b"\r\n\r\n"
        data = data[size + 4 :]
    assert found == {r.record_id: (r.refers_to, r.source_payload_digest, r.content) for r in records.collect()}


def chunked(data):
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(data[i : i + 50]), data[i : i + 50]) for i in range(0, len(data), 50)) + b"0\r\n\r\n"


def brotli(data):
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "brotli") as out:
        out.write(data)
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize(
    "coding, encode", [("gzip", gzip.compress), ("deflate", zlib.compress), ("br", brotli), ("gzip", bytes), ("identity", bytes)]
)
def test_encoded_bodies_are_read(coding, encode):
    payload = encode(PAGE.encode())
    for transfer, body in (("chunked", chunked(payload)), ("chunked", payload), ("identity", payload)):
        head = f"HTTP/1.1 200 OK\r\nContent-Encoding: {coding}\r\nTransfer-Encoding: {transfer}\r\nDate: today,\r\n  noon\r\n\r\n"
        page, text = derived("<urn:uuid:1>", None, None, head.encode() + body)
        assert text["content"] == "Café <one>\ntwo bold words\nlink"
        assert text["source_payload_digest"] == sha1(payload)
        assert page["source_headers"] == {"content-encoding": coding, "transfer-encoding": transfer, "date": "today, noon"}


def test_broken_markup_and_no_responses(spark):
    assert readable_text("a < b <p>c<script>never closed") == "a < b\nc"
    assert readable_text("<p " + "x" * 200_000) == ""
    assert derive_records(responses(spark).limit(0)).count() == 0
