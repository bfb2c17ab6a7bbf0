"""Archives are written, read back and checked."""

import io

import pytest
import zstandard

from linkscope.llm import warc


def test_round_trip_with_revisits(spark, scratch):
    html = ["<p>one</p>" * 50, None, "", "<p>one</p>" * 50, "é" * 3000, "<p>one</p>" * 50, "x"]
    pages = spark.createDataFrame([(10 - i, f"http://a.test/{i}\r\nX: y", h, "extra") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    records = warc.read_archives(warc.write_archives(warc.mark_revisits(pages), scratch + "/new")).collect()
    found = {int(r.record_id.split(":")[-1]): r for r in records}
    assert len(records) == len(html)
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), found[10 - i]
        first = min(10 - n for n, h in enumerate(html) if (h or "") == (text or ""))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.sha1_base32(payload))
        assert row.record_type == ("response" if first == 10 - i else "revisit")
        assert row.refers_to == (None if first == 10 - i else warc.page_uri(first))
        assert row.payload == (payload if first == 10 - i else b"")


def test_damaged_archives_are_refused():
    record = warc.record(1, "http://a.test/", b"text", None, "2020-01-01T00:00:00Z")
    frame = zstandard.ZstdCompressor().compress(record)
    assert [warc.parse_record(x)[0]["warc-type"] for x in warc.frames(io.BytesIO(frame * 2))] == ["response"] * 2
    with pytest.raises(ValueError):
        list(warc.frames(io.BytesIO(frame[:-5])))
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"text", b"tex"))
    with pytest.raises(ValueError):
        warc.parse_record(b"HTTP/1.1 200 OK\r\n\r\n")
