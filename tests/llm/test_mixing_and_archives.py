"""Shares of the mix, and archives read back after conversion."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from fieldwork.llm import archives, mixing


def test_weights_meet_all_targets(spark, tmp_path):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", None, 20)], "source string, lang string, tokens bigint")
    targets = {
        "source": spark.createDataFrame([("a", 0.6), ("b", 0.4)], "source string, share double"),
        "lang": spark.createDataFrame([("x", 0.5), ("y", 0.3), (None, 0.2)], "lang string, share double"),
    }
    rows = mixing.rake(cells, targets, str(tmp_path)).collect()
    for column, wanted in (("source", {"a": 0.6, "b": 0.4}), ("lang", {"x": 0.5, "y": 0.3, None: 0.2})):
        for value, share in wanted.items():
            assert sum(r.weight for r in rows if r[column] == value) / 1000 == pytest.approx(share, abs=2e-3)


def test_sample_has_the_wanted_size(spark):
    rows = [(i, "word " * (1 + i % 40), "big" if i % 3 else f"s{i % 5}", None if i % 7 == 0 else "en", "clash") for i in range(6000)]
    rows += [(7000, None, None, None, None), (7001, "", "big", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, weight string")
    mixed = mixing.mixing_probabilities(mixing.measured(docs.withColumn("topic", mixing.topic(F.col("text"))))).collect()
    assert len(mixed) == len(rows) and all(0 <= r._probability <= 1 for r in mixed)
    assert sum(r._tokens for r in mixed if r._kept) / sum(r._tokens for r in mixed) == pytest.approx(0.8, abs=0.03)
    assert all(r._kept for r in mixed if r.doc_id >= 7000)
    empty = docs.limit(0).withColumn("topic", F.lit("prose"))
    assert mixing.mixing_probabilities(mixing.measured(empty)).count() == 0


def test_archives_come_back(spark, tmp_path):
    """Pages of both versions of the old format, made up for the test; one payload is there three times."""
    long = b"<p>\xc3\xa9 page</p>\r\n\r\nWARC/1.0\n" * 60
    pages = [("http://a/1", b"short"), ("http://a/with space", long), ("http://b/", b""), ("http://c/", long), ("http://d/", long)]
    files = []
    for version, more in ((b"1", b""), (b"2", b" 200 - - 0 x.arc")):
        about = version + b" 0 made\nnames of fields\n\n"
        content = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(about) + about
        for url, body in pages:
            block = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n" + body
            content += b"\n%s 1.2.3.4 20020304 text/html%s %d\n" % (url.encode(), more, len(block)) + block
        files.append((f"{version.decode()}.arc", content))
    records = archives.convert_arc(spark.createDataFrame([*files, ("none.arc", None)], "path string, content binary"))
    archives.write_warc(archives.mark_revisits(records, F.col("uri")), str(tmp_path / "warc"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    bodies = dict(pages)
    assert sorted(r.uri for r in got) == sorted([*bodies, *bodies])
    for row in got:
        assert row.digest == hashlib.sha1(bodies[row.uri]).hexdigest() and row.payload_bytes == len(bodies[row.uri])
        assert row.date == "2002-03-04T00:00:00Z"
    revisits = [r for r in got if r.kind == "revisit"]
    assert len(revisits) == 5 and {r.refers_to_uri for r in revisits} == {"http://d/"}
    assert {r.refers_to for r in revisits} <= {r.record_id for r in got if r.kind == "response"}


def test_bare_line_feeds_and_broken_files(spark, tmp_path):
    """Records made up for the test: heads that end their lines in the old way, and files with one fault each."""
    body = b"<p>one</p>\n\n<p>two</p>\r\n\r\n" * 50
    about = b"filedesc://x 0 20010101000000 text/plain 9\n1 0 made\n"
    block = b"HTTP/1.0 200 OK\nA: b\n\n" + body
    fine = about + b"http://a/ 0 2001 text/html %d\n" % len(block) + block
    files = [("fine.arc", fine), ("line.arc", fine + b"\nno record line\n"), ("none.arc", b"no archive"), ("zip.arc", gzip.compress(fine)[:-20])]
    records = archives.convert_arc(spark.createDataFrame(files, "path string, content binary"))
    archives.write_warc(archives.mark_revisits(records, F.col("record_id")), str(tmp_path / "warc"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    assert sorted((r.kind, r.uri) for r in got) == [
        ("metadata", "line.arc"), ("metadata", "none.arc"), ("metadata", "zip.arc"), ("response", "http://a/"), ("revisit", "http://a/"),
    ]
    assert {(r.payload_bytes, r.digest) for r in got if r.uri == "http://a/"} == {(len(body), hashlib.sha1(body).hexdigest())}


def test_broken_archives_are_errors():
    with pytest.raises(ValueError, match="not an ARC file"):
        list(archives.arc_records(b"something else\n"))
    cut = b"filedesc://x 0 20010101000000 text/plain 8\n1 0 made\n" + b"http://a/ 0 2001 text/html 99\nshort"
    with pytest.raises(ValueError, match="broken record line"):
        list(archives.arc_records(cut.replace(b"99", b"x9")))
    (_, _, block, truncated), = archives.arc_records(cut)
    assert (block, truncated) == (b"short", True)
