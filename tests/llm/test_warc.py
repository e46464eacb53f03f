"""Archives: exact payloads back, and each payload stored once."""

from __future__ import annotations

import base64
import glob
import gzip
import random
from hashlib import sha1

import pytest

from tallyframe.llm import warc
from tallyframe.llm.warc import read_archives, write_archives

PAGES = "page_id long, url string, html string, id string, size int, origin double"


def odd_pages():
    """Made-up pages: gaps and record marks inside payloads, repeats, nulls, long and empty ones."""
    rnd = random.Random(3)
    texts = [None, "", "é", "a" * 300_000, "x\r\n\r\n", "\r\n", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nno", "é", "é", ""]
    texts += ["".join(rnd.choice(["\r\n", "\r", "\n", "b"]) for _ in range(rnd.choice([3, 50, 2000]))) for _ in range(60)]
    rows = [(i, f"http://h/{i}\r\nX: y" if i % 5 else None, t, "clash", 1, 0.5) for i, t in enumerate(texts)]
    return [*rows[::-1], rows[2], rows[7], (None, None, "é", None, None, None), (None, None, None, None, None, None)]


@pytest.mark.parametrize("least", [0, 2, 3])
def test_round_trip_keeps_each_payload_once(spark, tmp_out, least):
    rows = odd_pages()
    write_archives(spark.createDataFrame(rows, PAGES), f"{tmp_out}/a", min_bytes=least)
    got = read_archives(spark, f"{tmp_out}/a").collect()
    first = {}
    for key, _, html, *_ in rows:
        if key is not None:
            first[html or ""] = min(key, first.get(html or "", key))
    want = []
    for key, _, html, *_ in rows:
        data = (html or "").encode()
        origin = first.get(html or "") if key is not None and len(data) >= least else key
        digest = base64.b32encode(sha1(data).digest()).decode()
        revisit = origin != key
        want.append((str(key), "revisit" if revisit else "response", str(origin if revisit else None), digest, len(data),
                     None if revisit else data))
    order = lambda found: sorted(found, key=str)
    assert order((str(r.id), r.type, str(r.refers_to), r.digest, r.size,
                  None if r.payload is None else bytes(r.payload)) for r in got) == order(want)
    assert all("\n" not in (r.url or "") for r in got)


def test_records_state_their_length_and_empty_tables_have_none(spark, tmp_out):
    pages = spark.createDataFrame([(2, "u", "same"), (1, "v", "same")], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{tmp_out}/a")
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_out}/a/*.gz")).decode()
    assert text.count("WARC/1.1\r\n") == 2 and text.count("same") == 1
    assert "WARC-Refers-To: <urn:record:1>\r\nWARC-Refers-To-Target-URI: v" in text
    write_archives(pages.limit(0), f"{tmp_out}/b")
    assert read_archives(spark, f"{tmp_out}/b").count() == 0


def test_records_do_not_run_over_the_end_of_a_file():
    head = b"WARC/1.1\r\nContent-Length: 9"
    found = warc._records(iter([("a", head), ("a", b"cut"), ("b", head), ("b", b"whole one")]))
    assert [content for _, content in found] == [b"whole one"]
