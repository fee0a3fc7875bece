"""Streaming jobs over small arrival files, stopped and resumed from their checkpoints."""

from __future__ import annotations

import datetime as dt
import glob
import os
import sys

from pyspark import cloudpickle

from tunedata.functions.routing import route_by_input
from tunedata.streaming import jobs

PROMPT_SCHEMA = (
    "prompt_id long, session_id long, text string, preference string, task string, model string, "
    "received_at timestamp, ingested_at timestamp"
)
RATING_SCHEMA = (
    "rating_id long, reply_id long, rater string, relevance double, language_quality double, "
    "generation_speed double, rated_at timestamp"
)
T0 = dt.datetime(2026, 3, 1, 8, 0, 0)

# The test service below runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prompt(pid, text, pref=None, minute=0):
    at = T0 + dt.timedelta(minutes=minute)
    return (pid, 100 + pid % 3, text, pref, None, "m", at, at + dt.timedelta(seconds=5))


# Made-up prompt log: copies of a prompt are identical rows, some in the same
# arrival file, some after the restart; odd rows include a null text, an empty
# text and preferences that name no preset.
PHASE_ONE = [
    [_prompt(1, "请详细解释犬瘟热的症状", minute=0), _prompt(2, "简单说说", "fast", 1), _prompt(2, "简单说说", "fast", 1)],
    [_prompt(3, None, minute=2), _prompt(4, "写一首关于猫的诗", "nonsense", 3), _prompt(5, "", "high_quality", 4)],
]
PHASE_TWO = [
    [_prompt(1, "请详细解释犬瘟热的症状", minute=0), _prompt(6, "x" * 120, minute=10)],
    [_prompt(5, "", "high_quality", 4), _prompt(7, "How are you", "FAST", 11), _prompt(6, "x" * 120, minute=10)],
]


def _publish(spark, rows, schema, source_dir, name, scratch):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}")
    for n, part in enumerate(sorted(glob.glob(f"{scratch}/{name}/part-*.parquet"))):
        os.replace(part, f"{source_dir}/{name}-{n}.parquet")


def _drain(spark, source_dir, schema, start):
    stream = jobs.read_arrivals(spark, source_dir, spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
    q = start(stream)
    q.awaitTermination()
    assert q.exception() is None


def _run_two_phases(spark, tmp_out, phases, schema, start):
    source_dir, scratch = f"{tmp_out}/arrivals", f"{tmp_out}/scratch"
    os.makedirs(source_dir)
    for p, files in enumerate(phases):
        for i, rows in enumerate(files):
            _publish(spark, rows, schema, source_dir, f"p{p}-{i}", scratch)
        _drain(spark, source_dir, schema, start)


def test_route_prompts_each_prompt_once_across_restart(spark, tmp_out):
    out = f"{tmp_out}/out"
    _run_two_phases(
        spark, tmp_out, [PHASE_ONE, PHASE_TWO], PROMPT_SCHEMA,
        lambda s: jobs.start_route_prompts(s, out),
    )
    got = sorted((r.prompt_id, r.preset) for r in jobs.routed_prompts_table(spark, out).collect())
    rows = {r[0]: r for files in (PHASE_ONE, PHASE_TWO) for f in files for r in f}
    want_df = spark.createDataFrame(list(rows.values()), PROMPT_SCHEMA)
    want = sorted(
        (r.prompt_id, r.preset)
        for r in want_df.select("prompt_id", route_by_input("text", "preference").alias("preset")).collect()
    )
    assert got == want
    assert len(got) == 7


def _rating(rid, reply, rater, score, minute):
    return (rid, reply, rater, score, score, None, T0 + dt.timedelta(minutes=minute))


def test_rating_upsert_keeps_latest_whatever_the_arrival_order(spark, tmp_out):
    # Made-up ratings: newer ratings arrive before older ones, and two share a time.
    phases = [
        [[_rating(10, 1, "a", 0.9, 30), _rating(11, 1, "b", 0.1, 5)], [_rating(12, 2, "a", 0.5, 7)]],
        [[_rating(3, 1, "a", 0.2, 1), _rating(13, 2, "a", 0.6, 7)], [_rating(14, 1, "b", None, 6)]],
    ]
    out = f"{tmp_out}/out"
    _run_two_phases(spark, tmp_out, phases, RATING_SCHEMA, lambda s: jobs.start_rating_upsert(s, out))
    got = sorted((r.reply_id, r.rater, r.rating_id, r.relevance) for r in jobs.rating_upsert_table(spark, out).collect())
    every = [r for p in phases for f in p for r in f]
    want = []
    for key in sorted({(r[1], r[2]) for r in every}):
        last = max((r for r in every if (r[1], r[2]) == key), key=lambda r: (r[6], r[0]))
        want.append((last[1], last[2], last[0], last[3]))
    assert got == want


def test_truncation_monitor_counts_every_reply_once(spark, tmp_out):
    schema = "reply_id long, status_code int, body string, replied_at timestamp"
    at = [T0 + dt.timedelta(minutes=m) for m in (0, 20, 70, 130)]
    # Made-up replies: complete and cut-off answers, a failed call and a null body.
    phases = [
        [[(1, 200, "这是一个完整的回答。", at[0]), (2, 200, "因为", at[1])], [(3, 500, None, at[1])]],
        [[(4, 200, "The dog should rest and drink water.", at[2]), (5, 200, None, at[3])],
         [(6, 200, "还需要注意饮食，", at[0])]],
    ]
    out = f"{tmp_out}/out"
    _run_two_phases(spark, tmp_out, phases, schema, lambda s: jobs.start_truncation_monitor(s, out))
    got = {r.window_start: (r.replies, r.truncated) for r in jobs.truncation_monitor_table(spark, out).collect()}
    assert got == {
        T0: (3, 2),
        T0 + dt.timedelta(hours=1): (1, 0),
    }


def _lose_last_commit(out, name):
    """Leave the checkpoint as a crash does between a batch's write and its commit."""
    commits = f"{out}/_checkpoints/{name}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for f in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{f}"):
            os.remove(f"{commits}/{f}")


def _restart_after_lost_commit(spark, tmp_out, phases, schema, start, table, name):
    """Results before and after a restart that replays the last batch and reads one more."""
    out = f"{tmp_out}/out"
    _run_two_phases(spark, tmp_out, phases, schema, lambda s: start(s, out))
    before = sorted(map(tuple, table(spark, out).collect()), key=repr)
    _lose_last_commit(out, name)
    _drain(spark, f"{tmp_out}/arrivals", schema, lambda s: start(s, out))
    return before, sorted(map(tuple, table(spark, out).collect()), key=repr)


def test_monitor_and_manifest_restart_after_a_lost_commit(spark, tmp_out):
    schema = "reply_id long, status_code int, body string, replied_at timestamp"
    phases = [[[(1, 200, "因为", T0)]], [[(2, 200, "这是一个完整的回答。", T0)]]]  # made-up replies
    before, after = _restart_after_lost_commit(
        spark, f"{tmp_out}/a", phases, schema, jobs.start_truncation_monitor, jobs.truncation_monitor_table, "windows"
    )
    assert before == after == [(T0, 2, 1)]
    schema = "source_file string, instruction string, input string, output string, system string, loaded_at timestamp"
    phases = [[[("f", "q", "", "a", None, T0)]], [[("f", "qq", "", "a", None, T0)]]]  # made-up records
    before, after = _restart_after_lost_commit(
        spark, f"{tmp_out}/b", phases, schema, jobs.start_manifest_refresh, jobs.manifest_refresh_table, "files"
    )
    assert before == after == [("f", 2, 5, T0)]


class CountingService:
    """A made-up service that logs each call's key to a file and echoes the prompt."""

    def __init__(self, folder):
        self.folder = folder

    def send(self, request_json, key, attempt):
        with open(os.path.join(self.folder, "calls.txt"), "a") as f:
            f.write(f"{key}\n")
        return 200, "ok"


def test_chat_dispatch_calls_each_prompt_once_across_restart(spark, tmp_out):
    calls = f"{tmp_out}/svc"
    os.makedirs(calls)

    def factory():
        return CountingService(calls)

    out = f"{tmp_out}/out"
    _run_two_phases(
        spark, tmp_out, [PHASE_ONE, PHASE_TWO], PROMPT_SCHEMA, lambda s: jobs.start_chat_dispatch(s, out, factory)
    )
    with open(os.path.join(calls, "calls.txt")) as f:
        sent = sorted(int(x) for x in f.read().split())
    with_text = sorted({r[0] for files in (PHASE_ONE, PHASE_TWO) for fl in files for r in fl if r[2] is not None})
    assert sent == with_text
    got = sorted((r.prompt_id, r.status_code) for r in jobs.chat_dispatch_table(spark, out).collect())
    assert got == [(k, 200) for k in with_text]


def test_chat_dispatch_restarts_after_a_lost_commit_without_new_sends(spark, tmp_out):
    calls = f"{tmp_out}/svc"
    os.makedirs(calls)

    def start(stream, out):
        return jobs.start_chat_dispatch(stream, out, lambda: CountingService(calls))

    before, after = _restart_after_lost_commit(
        spark, tmp_out, [PHASE_ONE, PHASE_TWO], PROMPT_SCHEMA, start, jobs.chat_dispatch_table, "dispatch"
    )
    assert before == after
    with open(os.path.join(calls, "calls.txt")) as f:
        assert len(f.read().split()) == len(before)


def test_incremental_encoding_appends_each_row_once(spark, tmp_out):
    schema = "row_id long, instruction string, input string, output string, system string"
    # Made-up records, including a null output, an empty input and a long answer.
    phases = [
        [[(1, "Q1", "", "A1", None), (2, "Q2", " ", None, None)], [(3, "问", "上下文", "答" * 200, None)]],
        [[(4, "Q4", None, "A4", "sys")], [(5, "", "", "", None)]],
    ]
    out = f"{tmp_out}/out"
    _run_two_phases(spark, tmp_out, phases, schema, lambda s: jobs.start_incremental_encoding(s, out, max_length=16))
    got = {r.row_id: r for r in jobs.incremental_encoding_table(spark, out).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert jobs.incremental_encoding_table(spark, out).count() == 5
    for rid, ins, inp, outp, _ in (r for p in phases for f in p for r in f):
        prompt = "用户：" + ins + (("\n" + inp) if inp else "") + "\n助手：" + (outp if outp is not None else "None")
        ids = [*prompt.encode("utf-8"), 256][:16]
        ids += [257] * (16 - len(ids))
        assert got[rid].input_ids == ids == got[rid].labels
        assert got[rid].attention_mask == [1 if i < min(len(prompt.encode("utf-8")) + 1, 16) else 0 for i in range(16)]
