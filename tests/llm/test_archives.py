"""ARC files through WARC files and back.  All pages and archives are made up here."""

import gzip
import os
import tempfile

import pytest

from quarry.llm.archives import archived_pages, payload_digest, read_arc, read_warc, write_warc

PAGES = [(3, b"<p>same</p>"), (1, b"<p>same</p>"), (7, b""), (5, b""), (8, b"WARC/1.0\r\n\r\nhttp://x 1 2 3 4\n"), (9, b"\n\r\n\xff\x00\n"),
         (10, b"<p>" + b"long line " * 200_000), (11, b"line\n" * 30_000), (2, b"<p>same</p>")]


def arc(version, records):
    """An ARC file: its version block, then records of (address, body)."""
    more = "200 - - 0 name.arc " if version == 2 else ""
    about = f"{version} 0 made-up\nURL IP-address ...\n\n".encode()
    lines = [f"filedesc://made-up.arc 0.0.0.0 20010203 text/plain {more}{len(about)}\n".encode() + about]
    lines += [f"{url} 10.0.0.1 20010203040506 text/html {more}{len(body)}\n".encode() + body for url, body in records]
    return b"\n".join(lines) + b"\n"


def http(page, payload):
    return b"HTTP/1.0 200 OK\r\nx-page-ID:  %d \r\n\r\n" % page + payload


def folder(files):
    path = tempfile.mkdtemp(prefix="quarry-arc-")
    for name, content in files.items():
        with gzip.open(os.path.join(path, name + ".gz"), "wb") as file:
            file.write(content)
    return path


def test_every_page_returns_with_its_first_copy(spark):
    records = [(f"http://example.org/a b/{page}", http(page, payload)) for page, payload in PAGES]
    path = folder({"one.arc": arc(1, records[:4]), "two.arc": arc(2, records[4:])})
    found = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, path, path + "/warc").collect()}
    first = {payload: min(p for p, other in PAGES if other == payload) for _, payload in PAGES}
    assert found == {p: (len(payload), payload_digest(payload), *(("response", None) if first[payload] == p else ("revisit", first[payload])))
                     for p, payload in PAGES}


def test_records_keep_address_time_type_and_content(spark):
    path = folder({"a.arc": arc(1, [("http://example.org/x y", http(1, b"<p>\n")), ("dns:example.org", b"10.0.0.1\n")])})
    write_warc(read_arc(spark, path), path + "/warc", ["date"])
    page, name = sorted(read_warc(spark, path + "/warc").collect(), key=lambda r: r.type, reverse=True)[0:2]
    assert (page.type, page.url, page.date, page.payload, page.intact) == ("response", "http://example.org/x y", "2001-02-03T04:05:06Z", b"<p>\n", True)
    assert (name.type, name.url, name.payload, name.http, name.intact) == ("resource", "dns:example.org", b"10.0.0.1\n", b"", True)
    assert page.record_id.startswith("<urn:uuid:") and len({page.record_id, name.record_id}) == 2


def test_small_payloads_may_stay_responses(spark):
    path = folder({"a.arc": arc(1, [("u", http(1, b"ab")), ("u", http(2, b"ab"))])})
    write_warc(read_arc(spark, path), path + "/warc", ["number"], least_bytes=3)
    assert [r.type for r in read_warc(spark, path + "/warc").collect()] == ["response", "response"]


def test_archives_without_records(spark):
    path = folder({"a.arc": arc(2, [])})
    assert read_arc(spark, path).count() == 0
    assert archived_pages(spark, path, path + "/warc").count() == 0


def test_a_file_that_breaks_off_is_an_error(spark):
    whole = arc(1, [("http://example.org/", http(1, b"<p>text\n" * 9))])
    with pytest.raises(Exception, match="ends inside a record"):
        read_arc(spark, folder({"a.arc": whole[:-30]})).collect()
