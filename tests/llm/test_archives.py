"""Archives written and read back, byte for byte the same each time."""

import base64
import gzip
import hashlib
import os
import tempfile
from collections import defaultdict

import pytest

from lendlake.llm.archives import read_archives, write_archives

PAGES = [(i, f"http://a.example/{i} ä\r\nX: y", f"<p>{i % 40}</p>" * (i % 7 + 1)) for i in range(300)]
PAGES += [(1000, None, None), (1001, "", ""), (1002, "u", ""), (2000, "u", "é" * 400_000), (2001, "u", "WARC/1.1\r\n\r\n"), (None, "u", "<p>1</p><p>1</p>")]
REPEATED = [(3000, "u", "<b>twice</b>")] * 2


def written(spark, rows, **options):
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, payload string")
    folder = f"{tempfile.mkdtemp(prefix='warc-')}/archives"
    write_archives(pages.repartition(3), folder, **options)
    return folder


def files_of(folder):
    return {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder) if name.endswith(".warc.gz")}


@pytest.mark.parametrize("least", [0, 12])
def test_pages_read_back(spark, least):
    folder = written(spark, PAGES, revisit_bytes=least)
    by_payload = defaultdict(list)
    for page_id, _, html in PAGES:
        by_payload[(html or "").encode()].append(page_id)
    rows = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for payload, ids in by_payload.items():
        kept = max(i for i in ids if i is not None)
        for page_id in ids:
            row, alone = rows[page_id], page_id == kept or len(payload) < least
            assert (row.record_type, row.refers_to) == (("response", None) if alone else ("revisit", kept))
            assert row.payload_bytes == len(payload) and row.payload == (payload if alone else None)
            assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert rows[5].url == "http://a.example/5%20%C3%A4%0D%0AX:%20y"
    assert sorted(os.listdir(folder))[-1] == "manifest" and not [name for name in os.listdir(folder) if "unfinished" in name]


def test_the_same_pages_give_the_same_files(spark):
    once, again = (files_of(written(spark, rows, file_bytes=2000)) for rows in (PAGES, PAGES[::-1]))
    assert once == again and len(once) > 32
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for data in once.values())


def test_repeated_rows_empty_tables_and_damage(spark):
    folder = written(spark, REPEATED)
    assert sorted((r.record_type, r.refers_to) for r in read_archives(spark, folder).collect()) == [("response", None), ("revisit", 3000)]
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(REPEATED, "page_id long, url string, html string"), folder)
    name, data = files_of(folder).popitem()
    with open(f"{folder}/{name}", "wb") as file:
        file.write(data[: len(data) // 2])
    with pytest.raises(Exception):
        read_archives(spark, folder).collect()
    assert read_archives(spark, written(spark, [(None, None, None)])).count() == 1
    empty = f"{tempfile.mkdtemp(prefix='warc-')}/archives"
    assert write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty).count() == 0
    assert read_archives(spark, empty).count() == 0
