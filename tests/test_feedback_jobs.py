"""Jobs that turn chats, ratings and configs into next steps, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tunedata.functions.adapter_config import comparable
from tunedata.operators.conversations import answered_turns, fitting_turns, place_turns
from tunedata.operators.ratings import SCORES
from tunedata.operators.similar_texts import character_pairs, unlike_all
from tunedata.operators.timeline import with_previous
from tunedata.plans import adapters, prompts, ratings
from tunedata.sources.instructions import read_instructions

SCALES = ["sf0.001", "odd"]


def _rows(folder, name) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _prompts(folder) -> dict[int, dict]:
    return {p["prompt_id"]: p for p in _rows(folder, "chat_prompts")}


def _latest_ratings(folder) -> list[dict]:
    latest = {}
    for r in sorted(_rows(folder, "reply_ratings"), key=lambda r: (r["rated_at"], r["rating_id"])):
        latest[r["reply_id"], r["rater"]] = r
    return list(latest.values())


@pytest.mark.parametrize("scale", SCALES)
def test_conversation_requests(spark, data_root, scale):
    folder = str(data_root / scale)
    asked = {k: p for k, p in _prompts(folder).items() if p["text"] is not None}
    best = {}
    for r in sorted(_rows(folder, "chat_replies"), key=lambda r: (r["attempt"], r["reply_id"])):
        p = asked.get(r["prompt_id"])
        if p and r["status_code"] == 200 and r["body"] is not None and r["replied_at"] and r["replied_at"] >= p["received_at"]:
            best[r["prompt_id"]] = r
    sessions = defaultdict(list)
    for r in sorted(best.values(), key=lambda r: (r["replied_at"], r["reply_id"])):
        sessions[asked[r["prompt_id"]]["session_id"]].append((r["replied_at"], asked[r["prompt_id"]]["text"], r["body"]))
    want = {}
    for k, p in asked.items():
        used, kept = len(p["text"].encode()) + 512, []
        for at, text, body in reversed(sessions[p["session_id"]]):
            if at < p["received_at"]:
                used += len(text.encode()) + len(body.encode())
                if used > 2048:
                    break
                kept = [{"role": "user", "content": text}, {"role": "assistant", "content": body}, *kept]
        messages = [*kept, {"role": "user", "content": p["text"]}]
        want[k] = (len(kept) // 2, len(p["text"].encode()) + 512 <= 2048, {"model": p["model"], "messages": messages})
    rows = prompts.build_conversation_requests(spark, folder).collect()
    assert len(rows) == len(want)
    assert {r.prompt_id: (r.turns, r.fits_context, json.loads(r.request_json)) for r in rows} == want


def test_history_of_one_long_session(spark):
    """Made-up session whose turns have sizes from zero bytes to more than the room, many at equal times."""
    start, count = dt.datetime(2026, 1, 1), 400
    at = [start + dt.timedelta(minutes=7 * (k // 2)) for k in range(count)]
    texts = ["x" * (k * 37 % 90 if k % 11 else 0) for k in range(count)]
    asked = [(k, 1, at[k], texts[k]) for k in range(count)]
    bodies = ["" if k % 5 == 0 else "y" * (k * 53 % 260) for k in range(count)]
    answers = [(1000 + k, k, 1, 200, at[k] + dt.timedelta(minutes=k % 3 * 7), bodies[k]) for k in range(count)]
    p = spark.createDataFrame(asked, "prompt_id long, session_id long, received_at timestamp, text string")
    r = spark.createDataFrame(
        answers, "reply_id long, prompt_id long, attempt int, status_code int, replied_at timestamp, body string"
    )
    got = defaultdict(set)
    for row in fitting_turns(place_turns(p, answered_turns(p, r)), p, 900).collect():
        assert row.reply_id not in got[row.prompt_id]
        got[row.prompt_id].add(row.reply_id)
    in_order = sorted(answers, key=lambda a: (a[4], a[0]))
    for k in range(count):
        used, kept = len(texts[k]), set()
        for reply, prompt, _, _, replied, body in reversed(in_order):
            if replied < at[k]:
                used += len(texts[prompt]) + len(body)
                if used > 900:
                    break
                kept.add(reply)
        assert got[k] == kept, k
    assert max(map(len, got.values())) > 5


@pytest.mark.parametrize("scale", SCALES)
def test_feedback_records(spark, data_root, tmp_out, scale):
    folder = str(data_root / scale)
    given = defaultdict(list)
    for r in _latest_ratings(folder):
        given[r["reply_id"]].append(r)
    asked, best = _prompts(folder), {}
    for r in _rows(folder, "chat_replies"):
        text, t = asked.get(r["prompt_id"], {}).get("text"), r["body"]
        if r["status_code"] != 200 or r["reply_id"] not in given or not text or text.isspace() or not t:
            continue
        seen = t.rstrip()[-1:]
        if (
            t[-1] not in "。！？.!?" or seen in "，,：:；;的地得在是一二三四五六七八九十而且但因为所以" or (t.count('"') + t.count("'")) % 2
            or any(t.count(a) != t.count(b) for a, b in ("()", "（）", "[]", "【】")) or len(t.strip()) < 10 or "..." in t or "。。。" in t
        ):
            continue
        score = 60.0
        for name, weight in zip(SCORES, (20, 10, 10)):
            marks = [x[name] for x in given[r["reply_id"]] if x[name] is not None]
            score += weight * (sum(marks) / len(marks) if marks else 0)
        if round(score, 6) >= 80:
            best[text] = max(best.get(text, (0,)), (round(score, 6), -r["reply_id"], t))
    rows = ratings.collect_feedback_records(spark, folder, out_dir=f"{tmp_out}/feedback").collect()
    assert all(r.input == r.system == "" for r in rows)
    assert sorted((r.instruction, r.score, -r.reply_id, r.output) for r in rows) == sorted((k, *v) for k, v in best.items())
    loaded = read_instructions(spark, f"{tmp_out}/feedback/records").select("instruction", "input", "output", "system")
    assert Counter(map(tuple, loaded.collect())) == Counter((k, "", v[2], "") for k, v in best.items()) and best


@pytest.mark.parametrize("scale", SCALES)
def test_rater_adjusted_scores(spark, data_root, scale):
    folder = str(data_root / scale)
    latest = _latest_ratings(folder)
    want = {r["reply_id"]: [None] * len(SCORES) for r in latest}
    for n, name in enumerate(SCORES):
        rows = [r for r in latest if r[name] is not None]
        replies, raters = ({x: i for i, x in enumerate(sorted({r[c] for r in rows}))} for c in ("reply_id", "rater"))
        y = np.array([r[name] for r in rows])
        design = np.zeros((len(rows), len(replies) + len(raters)))
        for i, r in enumerate(rows):
            design[i, replies[r["reply_id"]]] = design[i, len(replies) + raters[r["rater"]]] = 1
        effects = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (y - y.mean()))
        for reply, i in replies.items():
            want[reply][n] = y.mean() + effects[i]
    got = {r.reply_id: list(r)[1:] for r in ratings.rater_adjusted_scores(spark, folder).collect()}
    assert got.keys() == want.keys()
    for reply, scores in want.items():
        assert got[reply] == pytest.approx(scores, abs=1e-9), reply


def _plain(text: str) -> str:
    return "".join(text.lower().split())


def _pairs(text: str) -> set[str]:
    return {text[i : i + 2] for i in range(len(text) - 1)}


def _alike(a: set[str], b: set[str]) -> bool:
    return 2 * len(a & b) >= len(a | b)


@pytest.mark.parametrize("scale", SCALES)
def test_questions_missing_from_corpus(spark, data_root, scale):
    folder = str(data_root / scale)
    known = [_pairs(t) for t in {_plain(r["instruction"]) for r in _rows(folder, "instruction_rows") if r["instruction"]}]
    asked = Counter(_plain(p["text"]) for p in _prompts(folder).values() if p["text"])
    want = {t: n for t, n in asked.items() if len(t) > 1 and not any(_alike(_pairs(t), k) for k in known)}
    rows = prompts.questions_missing_from_corpus(spark, folder).collect()
    assert len(rows) == len(want) and {r.question: r.prompts for r in rows} == want and want


def test_similar_texts_at_the_limit(spark, tmp_out):
    """Short made-up texts over few characters: many are exactly half alike."""
    words = ["".join("abç😀"[k // 4 ** i % 4] for i in range(2 + k % 4)) for k in range(0, 1024, 3)]
    texts = sorted(set(words))
    new, known = texts[::2], texts[1::9]
    schema = "id long, text string"
    got = unlike_all(
        spark.createDataFrame(list(enumerate(new)), schema), spark.createDataFrame(list(enumerate(known)), schema), f"{tmp_out}/pairs"
    )
    want = {t for t in new if not any(_alike(_pairs(t), _pairs(k)) for k in known)}
    assert {r.text for r in got.collect()} == want and want and len(want) < len(new)
    pairs = spark.createDataFrame([(t,) for t in [*texts, "", "a"]], "text string").select("text", character_pairs("text"))
    assert all(set(p) == _pairs(t) and len(p) == len(set(p)) for t, p in pairs.collect())


def _same(a, b) -> bool:
    """Equality of parsed JSON, in which true is no number."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_same, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def _changes(configs) -> dict:
    runs, want = defaultdict(list), {}
    for c in sorted(configs, key=lambda c: (c["written_at"], c["config_id"])):
        try:
            value = json.loads(c["config_json"] or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            runs[c["run_name"]].append((c["config_id"], value))
    for run, steps in runs.items():
        for (_, old), (config, new) in zip(steps, steps[1:]):
            for key in old.keys() | new.keys():
                if key not in old or key not in new or not _same(old[key], new[key]):
                    change = "added" if key not in old else "removed" if key not in new else "changed"
                    want[config, key] = (run, change, old.get(key, "absent"), new.get(key, "absent"))
    return want


def _found(rows) -> dict:
    def value(text):
        return "absent" if text is None else json.loads(text)

    found = {(r.config_id, r.setting): (r.run_name, r.change, value(r.old_value), value(r.new_value)) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_config_changes(spark, data_root, scale):
    folder = str(data_root / scale)
    want = _changes(_rows(folder, "adapter_configs"))
    assert _found(adapters.config_changes_per_run(spark, folder).collect()) == want and want


def test_config_changes_by_value(spark, tmp_out):
    """Made-up configs whose settings differ in spelling, in depth, in order and in presence."""
    texts = [
        '{"r": 8, "rate": 1e-4, "n": null, "o": {"a": 1, "b": [1, 2.50]}, "s": "8.0", "R": 1, "z": -0.0}',
        '{"o": {"b": [1.0, 2.5], "a": 1}, "rate": 0.0001, "r": 8.0, "s": "8", "r ": 1, "z": 0}',
        "[1]", None, "{broken",
        '{"o": {"b": [2.5, 1], "a": 1}, "rate": 1.0E-3, "r": 80, "s": "8 \\" 1e1, [", "r ": true, "n": null, "z": 100}',
        '{"o": {"b": [2.5, 1], "a": 1}, "rate": 0.001, "r": 8e1, "s": "8 \\" 10, [", "r ": 1, "n": 0, "z": 1E+2}',
    ]
    at = dt.datetime(2026, 1, 1)
    rows = [dict(config_id=k, run_name="a", written_at=at + dt.timedelta(hours=9 * (k // 2)), config_json=t) for k, t in enumerate(texts)]
    rows.append(dict(config_id=99, run_name="b", written_at=at, config_json="{}"))
    schema = "config_id long, run_name string, written_at timestamp, config_json string"
    spark.createDataFrame([tuple(r.values()) for r in rows], schema).write.parquet(f"{tmp_out}/adapter_configs.parquet")
    assert _found(adapters.config_changes_per_run(spark, tmp_out).collect()) == _changes(rows)
    long = '["' + 'a\\"' * 50_000 + '",1.0]'
    assert spark.range(1).select(comparable(F.lit(long))).head()[0] == long.replace("1.0", "1e1")


def test_previous_row_of_each_group(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(k, k * k % 3, at + dt.timedelta(hours=k * 17 % 60 // 5 * 5)) for k in range(80)]
    df = spark.createDataFrame(rows, "id long, team long, at timestamp")
    want = {}
    for team in range(3):
        ids = [k for _, k in sorted((t, k) for k, g, t in rows if g == team)]
        want |= dict(zip(ids, [None, *ids]))
    assert {r.id: r.before for r in with_previous(df, "team", "at", "id", "before").collect()} == want
