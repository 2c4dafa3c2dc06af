"""Archives and their index: exact round trips and a globally ordered merge."""

import gzip
import hashlib
import itertools
import random
from pathlib import Path

from meteolake.llm import warc
from meteolake.llm.run_merge import merge_runs


def test_merging_equals_sorting():
    rng = random.Random(5)
    for k in range(9):
        runs = [sorted(rng.choices(range(50), k=rng.randrange(30))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(itertools.chain(*runs))


def test_archives_give_back_every_page(spark, scratch_dir):
    """Made-up pages: repeated payloads, payloads that look like records, odd line ends."""
    long = "<p>é" * 60
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\nx\r\n\r\n" * 5
    pages = [(5, "http://b.org/x", long), (2, "https://www.a.org:81/y?q=1#f", long), (9, None, long), (1, "http://a.org/\r\ny", "short")]
    pages += [(3, "http://a.org/y", "short"), (4, "x", None), (6, "http://c.org", tricky), (7, "http://c.org", "\r\n\r\n\r\n"), (7, "http://c.org", "\r\n\r\n\r\n")]
    rows = [(i, u, h, f"2026-01-0{i}T00:00:00Z", "x") for i, u, h in pages]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at string, digest string").repartition(3)
    path, runs = f"{scratch_dir}/archives", f"{scratch_dir}/runs"
    name = warc.write_archives(table, path)
    read = warc.read_archives(spark, path, name)
    found = read.collect()
    assert sorted(r.page_id for r in found) == sorted(i for i, _, _ in pages)
    html = {i: h or "" for i, _, h in pages}
    for r in found:
        revisit = r.page_id in (5, 9)
        assert (r.record_type, r.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert r.payload == ("" if revisit else html[r.page_id])
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id].encode()), hashlib.sha256(html[r.page_id].encode()).hexdigest())
        data = gzip.decompress((Path(path) / r.archive).read_bytes())  # the index leads to the record
        assert f"<urn:page:{r.page_id}>".encode() in data[r.record_offset :].split(b"\r\n\r\n")[0]
    warc.write_index_runs(read, runs)
    merged = [(r.url_key, r.captured_at, r.page_id) for r in warc.merge_index(spark, runs).collect()]
    assert merged == sorted((r.url_key, r.captured_at, r.page_id) for r in found)
    assert ("org,a):81/y?q=1", "2026-01-02T00:00:00Z", 2) in merged


def test_no_pages(spark, scratch_dir):
    table = spark.createDataFrame([], "page_id long, url string, html string, captured_at string")
    name = warc.write_archives(table, f"{scratch_dir}/archives")
    warc.write_index_runs(warc.read_archives(spark, f"{scratch_dir}/archives", name), f"{scratch_dir}/runs")
    assert warc.merge_index(spark, f"{scratch_dir}/runs").collect() == []
