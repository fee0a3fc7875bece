"""Properties of the DataFrame operators, each checked against a brute-force version."""

from __future__ import annotations

import glob
import json
import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tunedata.operators import sampling
from tunedata.operators.encoding import ByteTokenizer, JsonTokenizer, causal_examples, tokenize
from tunedata.sources.dataset import load_folder, write_dataset
from tunedata.plans.replies import final_attempt_per_prompt
from tunedata.sources.instructions import MalformedInstructionFile, parse_files, read_instructions
from tunedata.sources.tables import KeyedTable

# Test transports below run in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.mark.parametrize("n,used,train,test", [(699, 699, 629, 70), (293, 293, 263, 30), (1000, 1000, 900, 100),
                                               (11, 11, 9, 2), (2, 2, 1, 1)])
def test_exact_split_sizes(spark, n, used, train, test):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    s = sampling.exact_split(df, 0.1, 42, "row_id")
    counts = {r.split: r.c for r in s.groupBy("split").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts.get("train", 0) == train and counts.get("test", 0) == test
    assert sampling.test_count(n, 0.1) == test


def test_exact_split_is_partitioning_independent_and_matches_a_global_sort(spark, monkeypatch):
    base = spark.range(0, 30000, 7).withColumnRenamed("id", "row_id")
    a = sampling.exact_split(base.repartition(1), 0.1, 42, "row_id")
    b = sampling.exact_split(base.repartition(13), 0.1, 42, "row_id")
    # Force several radix levels, as on a very large table.
    monkeypatch.setattr(sampling, "_DIRECT_RANK_ROWS", 3)
    c = sampling.exact_split(base.repartition(5), 0.1, 42, "row_id")
    def test_of(d):
        return {r.row_id for r in d.filter("split = 'test'").collect()}

    k = sampling.test_count(base.count(), 0.1)
    brute = base.withColumn("h", sampling.seeded_hash("row_id", 42)).orderBy("h", "row_id").limit(k)
    want = {r.row_id for r in brute.collect()}
    assert test_of(a) == test_of(b) == test_of(c) == want
    other = sampling.exact_split(base, 0.1, 7, "row_id")
    assert test_of(other) != want


def test_seeded_sample_per_group(spark):
    # Group "a" holds most rows, as a hot key would.
    rows = [(i, "a" if i % 10 else ("b" if i % 20 else "c")) for i in range(5000)] + [(9000, "d")]
    df = spark.createDataFrame(rows, "reply_id long, preset string")
    s1 = sampling.seeded_sample_per_group(df.repartition(1), "preset", 20, 7, "reply_id")
    s2 = sampling.seeded_sample_per_group(df.repartition(9), "preset", 20, 7, "reply_id")
    got1 = sorted(tuple(r) for r in s1.collect())
    assert got1 == sorted(tuple(r) for r in s2.collect())
    per = {}
    for _, p in got1:
        per[p] = per.get(p, 0) + 1
    assert per == {"a": 20, "b": 20, "c": 20, "d": 1}
    plan = s2._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cap_rows_keeps_first_rows(spark):
    df = spark.range(5000).select((F.col("id") * 3).alias("row_id")).repartition(7)
    assert [r.row_id for r in sampling.cap_rows(df, 10).collect()] == [i * 3 for i in range(10)]
    assert sampling.cap_rows(df, None).count() == 5000


# Made-up prompts: multi-byte text, emoji, an empty string and a null.
PROMPTS = ["用户：狗狗咳嗽\n助手：多喝水。", "abc", "", None, "😀" * 3]


def test_byte_tokenizer(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PROMPTS)], "row_id int, prompt string").repartition(3)
    got = {r.row_id: r.ids for r in tokenize(df, "prompt", ByteTokenizer()).collect()}
    for i, p in enumerate(PROMPTS):
        assert got[i] == (None if p is None else [*p.encode("utf-8"), 256])


def _byte_level_tokenizer_json() -> str:
    from tokenizers import Tokenizer, models, pre_tokenizers

    # Byte-level BPE with no merges, so each id is the byte value; <eos> is 256
    # and <pad> 257. Byte-level vocabularies spell byte b as chr(b) when it is
    # printable and as chr(256 + n) for the n-th unprintable byte.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    vocab, extra = {}, 0
    for b in range(256):
        if b in printable:
            vocab[chr(b)] = b
        else:
            vocab[chr(256 + extra)] = b
            extra += 1
    assert set(vocab) == set(pre_tokenizers.ByteLevel.alphabet())
    tok = Tokenizer(models.BPE(vocab=vocab, merges=[]))
    tok.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tok.add_special_tokens(["<eos>", "<pad>"])
    return tok.to_str()


def test_json_tokenizer_matches_byte_tokenizer(spark):
    jt = JsonTokenizer(_byte_level_tokenizer_json(), "<eos>", "<pad>")
    assert (jt.eos_id, jt.pad_id) == (256, 257)
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PROMPTS)], "row_id int, prompt string")
    a = {r.row_id: r.ids for r in tokenize(df, "prompt", jt).collect()}
    b = {r.row_id: r.ids for r in tokenize(df, "prompt", ByteTokenizer()).collect()}
    assert a == b


def test_causal_examples_laws(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(PROMPTS) if p is not None], "row_id int, prompt string")
    ex = causal_examples(tokenize(df, "prompt", ByteTokenizer()), "ids", 257, 8).collect()
    for r in ex:
        assert len(r.input_ids) == len(r.attention_mask) == len(r.labels) == 8
        assert r.labels == r.input_ids
        assert sum(r.attention_mask) == min(len(r.ids), 8)


def test_tokenize_runs_python_once(spark):
    df = spark.createDataFrame([(1, "a")], "row_id int, prompt string")
    t = tokenize(df, "prompt", ByteTokenizer()).filter(F.size("ids") > 0).select("row_id", "ids")
    plan = t._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("PythonMapInArrow") >= 1
    assert plan.count("ArrowEvalPython") == 0
    assert plan.count("MapInArrow") == 1


@pytest.mark.parametrize("max_ids", [1, 4, 256])
def test_byte_windows_need_no_python_worker(spark, max_ids):
    # Made-up texts: the prompts above, a zero byte, spaces and characters of one to four bytes.
    texts = [*PROMPTS, "\0", " \n ", "".join(map(chr, range(1, 2048, 7))), "é€😀" * 40, "a" * 255, "a" * 256]
    df = spark.createDataFrame(list(enumerate(texts)), "row_id int, prompt string")
    t = tokenize(df, "prompt", ByteTokenizer(), max_ids=max_ids, keep_text=False)
    assert t.columns == ["row_id", "ids"]
    plan = t._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan
    want = {i: None if x is None else [*x.encode("utf-8"), 256][:max_ids] for i, x in enumerate(texts)}
    assert {r.row_id: r.ids for r in t.collect()} == want


def _write_lines(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        for r in records:
            f.write(json.dumps(r, ensure_ascii=False) + "\n")


def test_read_instructions_orders_and_numbers_rows(spark, tmp_out):
    # Made-up instruction records, including odd ones (missing keys, blanks, a lone space).
    big = [{"instruction": f"问题{i}", "input": "" if i % 3 else " ", "output": f"答{i}" * (i % 7), "system": None} for i in range(4000)]
    _write_lines(f"{tmp_out}/b/big.jsonl", big)
    small = [{"instruction": "Q", "output": "A"}, {"instruction": "  ", "input": None, "output": ""}]
    os.makedirs(f"{tmp_out}/a", exist_ok=True)
    with open(f"{tmp_out}/a/arr.json", "w", encoding="utf-8") as f:
        json.dump(small, f, ensure_ascii=False, indent=1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_instructions(spark, tmp_out, {"b/big.jsonl": "lines", "a/arr.json": "array"})
        rows = sorted(df.collect(), key=lambda r: r.row_id)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("a/arr.json", r) for r in small] + [("b/big.jsonl", r) for r in big]
    assert [r.row_id for r in rows] == list(range(len(expected)))
    for r, (src, rec) in zip(rows, expected):
        assert r.source_file == src
        assert [r.instruction, r.input, r.output, r.system] == [rec.get(k) for k in ("instruction", "input", "output", "system")]
    assert {r.file_size for r in rows if r.source_file == "a/arr.json"} == {os.path.getsize(f"{tmp_out}/a/arr.json")}


def test_read_instructions_rejects_malformed_file(spark, tmp_out):
    _write_lines(f"{tmp_out}/ok.jsonl", [{"instruction": "Q", "output": "A"}])
    with open(f"{tmp_out}/bad.jsonl", "w", encoding="utf-8") as f:
        # A deliberately cut-off record, made up for the test.
        f.write('{"instruction": "Q", "output": "A"}\n{"instruction": "Q", "out\n')
    with pytest.raises(MalformedInstructionFile, match="bad.jsonl"):
        read_instructions(spark, tmp_out, {"ok.jsonl": "lines", "bad.jsonl": "lines"})


def test_write_dataset_round_trip(spark, sf001, tmp_out):
    rows = spark.read.parquet(f"{sf001}/instruction_rows.parquet")
    files = spark.read.parquet(f"{sf001}/source_files.parquet")
    m = write_dataset(rows, f"{tmp_out}/ds", files)
    back = spark.read.schema(rows.schema).parquet(f"{tmp_out}/ds/data").select(*rows.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    sizes = {r.source_file: r.num_bytes for r in files.collect()}
    for r in m.collect():
        assert r.download_size == sizes.get(r.source_file)
        assert r.size_in_bytes == (None if r.download_size is None else r.download_size + r.dataset_size)


def test_keyed_table_merge(spark, tmp_out):
    t = KeyedTable(spark, f"{tmp_out}/kt", ["k"], ["ts", "id"], sums=["n"])
    t.merge(spark.createDataFrame([(1, 10, 1, 1), (2, 10, 2, 1)], "k int, ts int, id int, n int"), version=0)
    # A later batch with an older row for key 1 and a newer one for key 2.
    t.merge(spark.createDataFrame([(1, 5, 3, 1), (2, 11, 4, 2)], "k int, ts int, id int, n int"), version=1)
    # Replaying version 1 changes nothing.
    t.merge(spark.createDataFrame([(1, 99, 9, 5)], "k int, ts int, id int, n int"), version=1)
    got = sorted(tuple(r) for r in t.current().collect())
    assert got == [(1, 10, 1, 2), (2, 11, 4, 3)]


def test_keyed_table_compaction_matches_brute_force(spark, tmp_out):
    import random

    rnd = random.Random(7)
    batches = [
        [(rnd.randint(0, 5), rnd.choice([None, 1, 2, 3]), i * 10 + j, rnd.randint(0, 3)) for j in range(6)]
        for i in range(7)
    ]
    schema = "k int, ts int, id int, n int"
    compacted = KeyedTable(spark, f"{tmp_out}/kc", ["k"], ["ts", "id"], sums=["n"], compact_every=3)
    for i, b in enumerate(batches):
        compacted.merge(spark.createDataFrame(b, schema), version=i)
    rows = [r for b in batches for r in b]
    want = []
    for k in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == k]
        # null ts sorts before any value; id breaks ties
        last = max(mine, key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        want.append((k, last[1], last[2], sum(r[3] for r in mine)))
    got = sorted(tuple(r) for r in compacted.current().collect())
    assert got == want
    assert any(name.startswith("base=") for name in os.listdir(f"{tmp_out}/kc"))


class RecordingService:
    """A made-up service: 200 for even keys, 500 for keys divisible by 3, raises for 5."""

    def send(self, request_json, key, attempt):
        if key == 5:
            raise TimeoutError("read timed out")
        if key % 3 == 0:
            return 500, '{"error": "boom"}'
        return 200, "reply to " + json.loads(request_json)["messages"][0]["content"]


class CrashOnceService:
    """A made-up service that logs every call to a file and kills its task once, at key 40."""

    def __init__(self, folder):
        self.folder = folder

    def send(self, request_json, key, attempt):
        with open(os.path.join(self.folder, "calls.txt"), "a") as f:
            f.write(f"{key}\n")
        marker = os.path.join(self.folder, "crashed")
        if key == 40 and not os.path.exists(marker):
            open(marker, "w").close()
            raise KeyboardInterrupt("task lost")
        return 200, f"ok {key}"


RECORD = '{"instruction":"q","input":"","output":"a","system":null}'


@pytest.mark.parametrize("layout, text", [
    ("array", "\n".join([RECORD] * 3)),
    ("array", f"[{RECORD}] garbage"),
    ("array", f"[{RECORD}"),
    ("array", f'[{RECORD}],"x":1'),
    ("lines", RECORD + RECORD),
    ("lines", f"{RECORD}\n{RECORD} garbage"),
    ("lines", f"[{RECORD}]"),
    ("lines", f'{RECORD},"x":1'),
])
def test_read_instructions_names_every_malformed_file(spark, tmp_out, layout, text):
    for name, content in (("bad.json", text), ("good.jsonl", RECORD + "\n\n" + RECORD)):
        with open(f"{tmp_out}/{name}", "w") as f:
            f.write(content)
    with pytest.raises(MalformedInstructionFile, match=r": bad\.json$"):
        read_instructions(spark, tmp_out, {"bad.json": layout, "good.jsonl": "lines"})


@pytest.mark.parametrize("fault", ['{"instruction":"q"","output":"a"}', '{"instruction":{"output":"a"}'])
def test_a_file_with_a_stray_quote_or_missing_brace_is_never_put_together(spark, tmp_out, fault):
    # Made-up files: one character too many or too few, early in a long file.
    files = {"bad.jsonl": [RECORD, fault, *[RECORD] * 20_000], "good.jsonl": [RECORD] * 10}
    os.makedirs(f"{tmp_out}/in")
    for name, lines in files.items():
        with open(f"{tmp_out}/in/{name}", "w") as f:
            f.write("\n".join(lines))
    records, found = parse_files(spark, f"{tmp_out}/in", [f"{tmp_out}/in"], f"{tmp_out}/out", max_record_bytes=100_000)
    assert {r.source_file: r.layout for r in found.collect()} == {"bad.jsonl": None, "good.jsonl": "lines"}
    assert {r.source_file for r in records.collect()} == {"good.jsonl"}
    with pytest.raises(MalformedInstructionFile, match=r": bad\.jsonl$"):
        read_instructions(spark, f"{tmp_out}/in")


def test_load_folder_finds_every_layout(spark, tmp_out):
    # Made-up records with braces, quotes and line breaks inside strings.
    draw = random.Random(1)

    def text():
        return "".join(draw.choice('{}[]",\\\n é问a') for _ in range(draw.randint(0, 12)))

    records = [{"instruction": text(), "output": text()} for _ in range(400)]
    plain = {"ensure_ascii": False}
    nested = [{**r, "extra": {"more": {}, "list": [{text(): k}, {}]}} for k, r in enumerate(records)]
    files = {
        "a+b c.json": ("array", records, json.dumps(records, **plain)),
        "deep/er/indented": ("array", records[:50], "\n" + json.dumps(records[:50], indent=2, **plain) + "\n"),
        "lines": ("lines", records, "\n".join(json.dumps(r, **plain) for r in records)),
        "nested": ("array", nested, json.dumps(nested)),
        "nested-lines": ("lines", nested, "".join(json.dumps(r) + "\n" for r in nested)),
        "none": ("array", [], " [ ] "),
    }
    for name, (_, _, content) in files.items():
        os.makedirs(os.path.dirname(f"{tmp_out}/in/{name}"), exist_ok=True)
        with open(f"{tmp_out}/in/{name}", "w", encoding="utf-8") as f:
            f.write(content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        manifest = {r.source_file: r for r in load_folder(spark, f"{tmp_out}/in", f"{tmp_out}/out").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert manifest.keys() == files.keys()
    for name, (layout, own, content) in files.items():
        row, size = manifest[name], sum(len((r["instruction"] + r["output"]).encode()) for r in own)
        assert (row.layout, row.num_examples, row.dataset_size) == (layout, len(own), size)
        assert row.download_size == len(content.encode()) == row.size_in_bytes - size
        assert [tuple(f) for f in row.features] == [("instruction", "string"), ("output", "string")] * bool(own)
    stored = spark.read.parquet(f"{tmp_out}/out/dataset").orderBy("row_id").collect()
    want = [(name, r["instruction"], r["output"]) for name in sorted(files) for r in files[name][1]]
    assert [(r.source_file, r.instruction, r.output) for r in stored] == want
    assert [r.row_id for r in stored] == list(range(len(want)))


def test_final_attempts_stay_the_same_when_merged_again(spark, tmp_out, sf0001):
    runs = [sorted(map(tuple, final_attempt_per_prompt(spark, sf0001, tmp_out).collect()), key=repr) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text()), max_size=40), st.integers(0, 5))
def test_byte_tokenizer_arrow_matches_utf8_bytes(texts, skip):
    arr = pa.array(texts, type=pa.string()).slice(min(skip, len(texts)))
    got = ByteTokenizer(eos_id=300).encode_arrow(arr).to_pylist()
    want = [None if t is None else [*t.encode("utf-8"), 300] for t in arr.to_pylist()]
    assert got == want
