"""The corpus operators against brute-force versions, exact round trips and held-out accuracy.

All documents here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import LONG, odd_rows as _rows
from tunedata.llm import (
    archive, packing, passages, personal_data, quality_model, quality_rules, sharding, simhash, token_counts,
    token_files,
)
from tunedata.llm.token_ids import TextEncoder

def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_and_counter_match_the_library_on_random_text(tokenizer_json, encode):
    draw = random.Random(1)
    texts = ["".join(draw.choice("abstl \n.,'|!)%_\té漢ɐª😀0\x00") for _ in range(draw.randint(0, 40))) for _ in range(4000)]
    encoder = TextEncoder(tokenizer_json)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == [encode(t) for t in texts]
    assert token_counts.TokenCounter(tokenizer_json).count(texts) == [len(encode(t)) for t in texts]


def test_token_counts(docs, empty, tokenizer_json, encode):
    got = Counter(map(tuple, token_counts.count_tokens(docs, tokenizer_json).collect()))
    want = Counter((r[0], len((r[1] or "").encode()), n := len(encode(r[1])), n > 1024) for r in _rows())
    assert got == want
    assert token_counts.count_tokens(empty, tokenizer_json).count() == 0


def test_archive_gives_every_record_back(spark, tmp_out):
    big, small = "é" * 600, "same"
    pages = [(1, "u1", big), (2, None, big), (3, "u\r\n3", small), (4, "u4", small), (5, "u5", None), (None, "u", big)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_out}/a")
    got = {r.page_id: r for r in archive.read_archive(spark, f"{tmp_out}/a").collect()}
    assert len(got) == 6 and spark.read.parquet(f"{tmp_out}/a/payloads").count() == 3
    for page_id, _, html in pages:
        data = (html or "").encode()
        row = got[page_id]
        assert bytes(row.payload) == data and row.payload_sha1 == hashlib.sha1(data).hexdigest()
        assert (row.record_type, row.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n")
        assert block == (b"" if page_id == 1 else data) + b"\r\n\r\n"


def test_packing_places_every_id_once(docs, empty, tokenizer_json, encode):
    rows = packing.pack_documents(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer_json,
                                  max_tokens=64, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == _crc(r.ids) and r.length == len(r.ids)
    for k, text, *_ in _rows()[:-2]:
        pieces = sorted(by_doc[k], key=lambda r: r.start)
        assert [i for p in pieces for i in p.ids] == [*encode(text), 0]
        assert {p.doc_tokens for p in pieces} == {len(encode(text)) + 1}
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    assert packing.pack_documents(empty, tokenizer_json).count() == 0


def test_pipeline_result_holds_the_ids_of_every_document(spark, tmp_out, encode):
    texts = {1: LONG * 200, 2: "A short text.", 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    _, pack = corpus_pipeline.STAGES[-1]
    pieces = defaultdict(list)
    for r in sorted(pack(spark, docs, tmp_out).collect(), key=lambda r: r.start):
        pieces[r.doc_id] += r.ids
    assert pieces == {k: [*encode(t), 0] for k, t in texts.items()}


def test_pack_plan_uses_every_piece_and_wastes_little():
    draw = random.Random(2)
    histogram = Counter(draw.randint(1, 1024) for _ in range(20_000))
    plan = packing.plan_packs(histogram, 1024)
    used = Counter()
    for packs, lengths in plan:
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] += packs
    assert used == histogram
    assert sum(k * n for k, n in histogram.items()) > 0.98 * 1024 * sum(packs for packs, _ in plan)


def test_shards_are_gapless_and_grow_into_the_new_one_only(docs, empty):
    rows = sharding.assign_shards(docs.crossJoin(docs.sparkSession.range(20)).withColumn("doc_id", F.col("id")), 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == 20 * len(_rows())
    assert len({(r.doc_id, r.shard) for r in rows}) == 20
    assert sharding.assign_shards(empty).count() == 0


def test_near_duplicates_match_all_pairs(spark, empty):
    draw = random.Random(3)
    base = [draw.choice("abcdefghijklmnop") * 3 + str(draw.randint(0, 99)) for _ in range(150)]
    texts = [None, "", "x", "X y"]
    for k in range(120):
        words = list(base) if k % 3 else [str(draw.random()) for _ in range(30)]
        words[k % 150 if k % 3 else 0] = "changed"
        texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(frame).collect()}
    prints = [simhash.fingerprint(t) & (2**64 - 1) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [got[k].component_id for k in range(len(texts))] == group
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    kept = simhash.keep_one_per_group(frame, simhash.near_duplicates(frame))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_quality_rules(docs, empty):
    rows = quality_rules.apply_quality_rules(docs).collect()
    assert len(rows) == len(_rows())
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].n_words == 0 and by_id[0].base_failed and not by_id[0].kept
    assert by_id[7].n_words == 12 and by_id[7].kept
    assert by_id[11].n_repeat_words == by_id[11].n_words == 4800 and not by_id[11].kept
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_quality_limits_follow_the_group(spark):
    draw, long_words = random.Random(9), " ".join(["wonderful"] * 3 + [f"lengthy{k:03}" for k in range(30)])

    def text(longest):
        return " ".join("abcdefghijklmnop"[: draw.randint(1, longest)] + chr(97 + k % 26) for k in range(40))

    rows = [(k, text(4 if k % 2 else 16), "en", f"s{k % 2}") for k in range(1000)]
    rows += [(2000, long_words, "en", "s0"), (2001, long_words, "en", "s1")]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id: r.kept for r in found.collect()}
    assert kept[2000] and not kept[2001]
    assert sum(kept[k] for k in range(1000)) >= 990


def test_distinct_words_are_counted_to_the_end_of_a_text():
    start = [f"w{k}" for k in range(200)]
    plain, junk = (quality_model.statistics(" ".join(start + tail)) for tail in ([f"v{k}" for k in range(150)], ["a1", "b1"] * 75))
    at = quality_model.STATISTICS.index("distinct")
    assert junk[at] > plain[at]


def test_repeated_words_match_a_plain_count():
    draw = random.Random(4)
    for _ in range(300):
        words = [draw.choice([b"a", b"b"]) for _ in range(draw.randint(0, 30))]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        hit = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert quality_rules.repeat_words(words) == len(hit)
    assert quality_rules.text_counts("a b\n\na b\n \nc")[3] == 1


def test_token_files_round_trip(spark, docs, empty, tokenizer_json, encode, tmp_out):
    token_files.write_token_files(docs, tokenizer_json, f"{tmp_out}/ids")
    stored = [(r.doc_id, r.ids) for r in token_files.read_token_files(spark, f"{tmp_out}/ids").collect()]
    want = [(r[0], [*encode(r[1]), 2]) for r in _rows()]
    assert sorted(stored, key=repr) == sorted(want, key=repr)
    found = sorted(token_files.describe_token_files(spark, f"{tmp_out}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in _rows()), key=lambda k: -1 if k is None else k)
    at = 0
    for r in found:
        assert r.start == at
        at += r.n_tokens
    assert Counter(r.ids_crc32 for r in found) == Counter(_crc(ids) for _, ids in want)
    token_files.write_token_files(empty, tokenizer_json, f"{tmp_out}/none")


def test_passages_match_a_plain_search():
    draw = random.Random(5)

    def text(most):
        return " ".join(draw.choice("abc,") for _ in range(draw.randint(0, most)))

    for _ in range(200):
        size = draw.randint(1, 5)
        items = [(str(k), text(9)) for k in range(draw.randint(0, 4))]
        texts = [passages.words_of(text(40)) for _ in range(draw.randint(0, 6))]
        phrases = defaultdict(set)
        for item, own in items:
            words = passages.words_of(own)
            for k in range(max(len(words) - size, 0) + 1) if words else ():
                phrases[tuple(words[k : k + size])].add(item)
        for words, (spans, found) in zip(texts, passages.Phrases(items, size).find(texts)):
            at = [(k, p) for k in range(len(words)) for p in phrases if tuple(words[k : k + len(p)]) == p]
            assert {j for a, b in spans for j in range(a, b)} == {k + j for k, p in at for j in range(len(p))}
            assert found == {i for _, p in at for i in phrases[p]}


def test_remove_passages_in_several_blocks(spark, docs, empty):
    items = [(1, LONG), (2, "call +1 (234) 555-1234 NOW"), (None, None), (3, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in passages.find_passages(docs, bench, block_bytes=10).collect()}
    assert (found[7].n_words, found[7].n_hit, found[7]["items"]) == (12, 12, ["1"])
    assert found[12]["items"] == ["2"] and found[4].n_hit == 0 and found[0].n_words == 0
    left = passages.remove_passages(docs, bench, block_bytes=10)
    assert left.columns == docs.columns and left.count() == len(_rows())
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[9] == ". end" and texts[12] == "Mail a.b@c.example.org or " and texts[0] is None
    assert passages.find_passages(empty, bench).count() == 0


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_certain_spans_match_plain_patterns(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choice("a1234567890..@@-- +()_%\né😀") for _ in range(draw.randint(0, 60))) for _ in range(1500)]
    texts += ["x a@b.c_d@e.f é +1 (234) 555-1234", "4111 1111 1111 1111", "1.2.3.4.5.6.7.8"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in frame.select("doc_id", F.array_sort(personal_data.certain_spans(F.col("text"))).alias("s")).collect():
        want = sorted(
            (m.start(), k, m.end()) for k, kind in enumerate(personal_data.KINDS)
            for m in re.finditer(STRICT[kind], texts[r.doc_id]) if _valid(kind, m.group())
        )
        assert [(s.start, s.kind, s.end) for s in r.s] == want, texts[r.doc_id]


def test_redaction_keeps_everything_else(docs, empty):
    left = personal_data.redact_personal_data(docs)
    texts = {r.doc_id: r.text for r in left.collect()}
    assert left.columns == docs.columns
    assert texts[12] == "Mail [EMAIL] or call [PHONE] now" and texts[13] == "[CARD] and 10.0.0.300"
    assert all(texts[k] == t for k, t, *_ in _rows() if k not in (12, 13))
    assert personal_data.find_personal_data(empty).count() == 0


def test_unusual_spellings_are_redacted_in_tables_of_any_size(spark):
    # Numbers and addresses are made up for the test.
    texts = {
        "In 2024 (212) 555-0134 was ours.": "In 2024 [PHONE] was ours.",
        "Or 212-555-0134. 12 people": "Or [PHONE]. 12 people",
        "ask (017) 555-7713 first": "ask [PHONE] first",
        "call me at 2125550134": "call me at [PHONE]",
        "so +1 (826) 555-4081 190.137.223.204": "so [PHONE] [IP]",
        "so jo.doe [at] mail [dot] org it is": "so [EMAIL] it is",
        "card 4111.1111.1111.1111 and host 10-0-0-12": "card [CARD] and host [IP]",
    }
    kept = ["on 2024-01-15 10 left", "order 2125550134", "key a2125550134f", "sum 1.234.567.890", "10-20-30-40"]
    texts |= dict(zip(kept, kept))
    for copies in (1, 300):
        rows = [(f"{k} {text}", f"{k} {want}") for k in map("x".__mul__, range(1, copies + 1)) for text, want in texts.items()]
        got = personal_data.redact_personal_data(spark.createDataFrame(rows, "text string, want string"))
        assert {r.want: r.text for r in got.collect() if r.text != r.want} == {}


def test_most_respelled_spans_are_found_again(spark):
    # Addresses and numbers are made up for the test; the table also holds the same data in strict spelling.
    draw = random.Random(7)

    def number(k):
        return "".join(draw.choice("23456789") for _ in range(k))

    rows = []
    for k in range(400):
        phone, host, name = f"({number(3)}) {number(3)}-{number(4)}", draw.choice(["mail.org", "post.example.com", "x.de"]), f"n{k}"
        word = draw.choice(["so", "and", "she said", "reach us:"])
        rows.append((k, f"{word} {name}@{host} or +1 {phone} it is", None))
        rows.append((1000 + k, f"{word} {name} [at] {host.replace('.', ' [dot] ')} or {phone} it is", 2))
        rows.append((2000 + k, f"{word} 20{number(2)}-0{number(1)}-1{number(1)} {number(3)} or order {number(10)} it is", 0))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, want int")).collect()
    taken = {r.doc_id: len(r.spans) for r in found}
    assert sum(taken[1000 + k] for k in range(400)) >= 0.9 * 800
    assert sum(taken[2000 + k] for k in range(400)) <= 0.02 * 800
    assert all(taken[k] == 2 for k in range(400))


def test_long_texts_full_of_numbers_take_no_longer(spark):
    draw = random.Random(8)
    texts = {
        1: " ".join(str(draw.randint(0, 9999)) for _ in range(200_000)), 2: "; ".join(["+1 (234) 555-1234"] * 20_000),
        3: "a@b.co " * 20_000, 4: "x" * 1_000_000,
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    started = time.monotonic()
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame).collect()}
    assert time.monotonic() - started < 60
    assert [len(found[k].certain) for k in (2, 3, 4)] == [20_000, 20_000, 0]
    assert all(texts[2][s.start : s.end] == "+1 (234) 555-1234" for s in found[2].certain)


def test_quality_classifier_on_held_out_documents(spark, data_root, docs, empty):
    folder = data_root / "sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_model.score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
    assert quality_model.score_quality(docs, labels.limit(0)).count() == len(_rows())
    assert quality_model.score_quality(empty, labels).count() == 0
    assert quality_model.keep_good(docs, labels).columns == docs.columns
