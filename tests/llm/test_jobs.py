"""The corpus jobs on whole tables, against plain Python for every document or page."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import STRICT, _valid
from tunedata.llm import archive, jobs, personal_data, sharding


@pytest.fixture(scope="module")
def texts(data_root):
    table = pq.read_table(data_root / "odd" / "documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*(table[c].to_pylist() for c in ("doc_id", "text"))))


def test_personal_data_digests(spark, odd, texts):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, odd).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = sorted(
            (m.start(), k, m.end()) for k, kind in enumerate(personal_data.KINDS)
            for m in re.finditer(STRICT[kind], text or "") if _valid(kind, m.group())
        )
        written = [f"{personal_data.KINDS[k]}:{start}:{end}" for start, k, end in spans]
        row = found[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert set(written) <= set(row.spans.split(","))


def test_archived_pages_come_back(spark, odd, data_root):
    pages = pq.read_table(data_root / "odd" / "pages.parquet", columns=["page_id", "html"]).to_pylist()
    latest = defaultdict(int)
    for page in pages:
        latest[page["html"] or ""] = max(latest[page["html"] or ""], page["page_id"])
    want = []
    for page in pages:
        payload, last = (page["html"] or "").encode(), latest[page["html"] or ""]
        again = len(payload) >= 1000 and page["page_id"] != last
        want.append((page["page_id"], len(payload), hashlib.sha1(payload).hexdigest(),
                     "revisit" if again else "response", last if again else None))
    assert sorted(map(tuple, jobs.archive_pages(spark, odd).collect()), key=repr) == sorted(want, key=repr)


def test_a_damaged_payload_is_never_returned(spark, tmp_out):
    archive.write_archive(spark.createDataFrame([(1, "u", "whole")], "page_id long, url string, html string"), f"{tmp_out}/a")
    stored = spark.read.parquet(f"{tmp_out}/a/payloads")
    # The stored bytes are deliberately corrupted for the test.
    stored.selectExpr("content_sha256", "content_bytes", "encode('broke', 'UTF-8') AS payload", "response_id").write.parquet(f"{tmp_out}/b/payloads")
    spark.read.parquet(f"{tmp_out}/a/records").write.parquet(f"{tmp_out}/b/records")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, f"{tmp_out}/b").selectExpr("sha1(payload)").collect()


def _jump(key: int, shards: int) -> int:
    """The published loop of jump consistent hashing."""
    at, following = -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return at


def test_jump_hash_matches_the_published_loop():
    keys = [0, 1, 2**63, 2**64 - 1, *(zlib.crc32(bytes([k])) << 20 for k in range(200))]
    for shards in (1, 2, 24, 1000):
        assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == [_jump(k, shards) for k in keys]


def test_shards_move_only_into_an_added_one(spark, odd, texts):
    rows = jobs.shard_documents(spark, odd).collect()
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data)) and r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r.grown_shard == 24 for r in rows) < 3 * len(rows) / 25


def test_quality_counts(spark, odd, texts):
    for r in jobs.quality_verdicts(spark, odd).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_all_pipeline_stages_on_a_small_table(spark, sf0001, data_root):
    given = set(pq.read_table(data_root / "sf0.001" / "documents.parquet", columns=["doc_id"])["doc_id"].to_pylist())
    rows = corpus_pipeline.run(spark, sf0001).collect()
    lengths = defaultdict(int)
    for r in rows:
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        lengths[r.sequence_id] += r.length
    kept = {r.doc_id for r in rows}
    assert kept < given and len(kept) > len(given) / 2 and max(lengths.values()) <= 1024
