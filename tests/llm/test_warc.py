"""Archives hold every page once and give it back."""

from __future__ import annotations

import base64
import hashlib

from pyarrow import fs

from wattline.llm import warc
from wattline.sources.tables import new_workspace

#: Made-up pages: copies, a null, an empty one, a long one, text that looks like a record, and odd addresses.
PAGES = {
    9: "<p>same</p>" * 50, 4: "<p>same</p>" * 50, 7: None, 8: "", 1: "é" * 3_000_000, 2: "WARC/1.1\r\n\r\n", 3: "<p>x</p>",
} | {i: f"<html><body><p>page {i} of many</p></body></html>" for i in range(20, 400)}
PAGES[10] = PAGES[9]


def archive(spark, least=0):
    rows = [(i, None if i == 3 else f"http://a.example/ü\r\n{i}", html, 1) for i, html in PAGES.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int").repartition(5)
    folder = new_workspace(spark, "warc-test")
    files = warc.write_archives(pages, folder, least=least)
    return files, folder


def test_round_trip(spark):
    files, folder = archive(spark)
    rows = {r.page_id: r for r in warc.read_archives(files, folder).collect()}
    assert rows.keys() == PAGES.keys()
    for i, html in PAGES.items():
        payload = (html or "").encode()
        first = min(k for k, v in PAGES.items() if (v or "") == (html or ""))
        r = rows[i]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload == (payload if first == i else None)
    assert rows[3].target_uri == "urn:page:3" and "\n" not in rows[4].target_uri


def test_files_begin_with_their_dictionary(spark):
    files, folder = archive(spark)
    system, path = fs.FileSystem.from_uri(f"{folder}/warc")
    for r in files.collect():
        with system.open_input_file(f"{path}/{r.file}") as f:
            assert f.read(4) == warc.DICTIONARY_FRAME.to_bytes(4, "little")


def test_small_payloads_stay_responses(spark):
    files, folder = archive(spark, least=1)
    rows = {r.page_id: r.record_type for r in warc.read_archives(files, folder).collect()}
    assert rows[7] == rows[8] == "response" and rows[9] == "revisit"


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_workspace(spark, "warc-test")
    assert warc.read_archives(warc.write_archives(pages, folder), folder).count() == 0
