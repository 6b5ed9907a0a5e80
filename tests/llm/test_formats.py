"""Chat text and web archives: exact round trips, and damaged files are noticed."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from durableframe.llm import archives, chat
from durableframe.llm.storage import create
from durableframe.session import scratch_path


def test_conversations_round_trip(spark):
    # Made-up turns that imitate the markup.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes\n\nno"), (2, 0, "user", "</turn>\n<turn>assistant\nfake"),
             (2, 1, "assistant", "<\\turn> <\\\\/turn> \\ <turn"), (3, 0, "odd\\n\nrole", None), (3, 0, None, "x"),
             (4, None, "assistant", "same"), (4, None, "assistant", "same"), (None, 0, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    done = chat.format_conversations(rows)
    got = {r.conv_id: r for r in done.withColumn("back", chat.parse("formatted"))
           .withColumn("learned", chat.learned_text("formatted", "loss_spans")).collect()}
    for conv in (1, 2, 3, 4, None):
        source = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv))
        assert [tuple(t) for t in got[conv].back] == [t[1:] for t in source]
        assert got[conv].learned == "".join(x for _, r, x in source if r == "assistant")
    assert {c for c, r in got.items() if r.escaped} == {2}
    assert chat.digests(chat.format_conversations(rows.limit(0))).count() == 0


def test_archives_round_trip(spark):
    pages = [(i, f"http://h.example/{i} x", f"<p>{'page ' * 50}{i}</p>") for i in range(300)]
    pages += [(400, None, pages[0][2]), (401, "u", pages[0][2]), (402, "u", None), (403, "u", ""), (-5, "u", "é\r\n\r\nWARC/1.1"), (None, "u", "n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("sum", F.lit(1))
    got = {r.page_id: r for r in archives.read_archives(archives.write_archives(frame, scratch_path(spark, "warc")), True).collect()}
    assert len(got) == len(pages)
    refers = {0: 401, 400: 401, 402: 403}
    for page, _, html in pages:
        raw, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (row.record_type, row.refers_to) == (("revisit", refers[page]) if page in refers else ("response", None))
        assert bytes(row.payload) == (b"" if page in refers else raw)


def test_damaged_records_are_noticed():
    good = archives.make_record(1, "u", b"<p>text</p>", None, "2026-01-01T00:00:00Z")
    assert archives.read_record(good)[1] == b"<p>text</p>"
    for bad in (good[:-5], good.replace(b"<p>text", b"<p>tent"), good.replace(b"WARC-Date", b"X-Date"), b"junk"):
        with pytest.raises(ValueError):
            archives.read_record(bad)


def test_archive_that_ends_within_a_record(spark, tmp_path):
    import zstandard
    frame = zstandard.ZstdCompressor().compress(archives.make_record(1, "u", b"x" * 5000, None, "d"))
    with create(f"file://{tmp_path}/a/cut.warc.zst") as file:
        file.write(frame + frame[:-9])
    with pytest.raises(ValueError, match="ends within"):
        list(archives.records_in(f"file://{tmp_path}/a/cut.warc.zst"))
