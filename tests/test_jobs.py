"""Whole jobs at sf0.01 whose results are open or approximate: checked by their laws
and against brute-force computations in pandas or Python."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import functions as F

from tunedata.plans import adapters, audit, instructions, prompts, replies


def _pdf(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").toPandas()


def _rank_ok(values, got, q, n):
    """``got`` is a value whose rank is within 1% of n of the exact q-quantile rank."""
    v = np.sort(np.asarray(values, dtype=float))
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    target = q * n
    return (lo - 0.01 * n - 1) <= target <= (hi + 0.01 * n + 1)


def test_latency_quantiles(spark, sf001):
    r = _pdf(spark, sf001, "chat_replies")
    r = r[(r.status_code == 200) & r.replied_at.notna()]
    r = r.assign(lat=(r.replied_at - r.sent_at).dt.total_seconds() * 1000.0)
    got = replies.latency_quantiles_by_preset(spark, sf001).toPandas()
    for _, row in got.iterrows():
        g = r[r.preset.isna()] if row.preset is None else r[r.preset == row.preset]
        assert row.replies == len(g)
        for q, c in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert _rank_ok(g.lat, row[c], q, len(g))


def test_token_length_quantiles(spark, sf001):
    got = instructions.token_length_quantiles(spark, sf001).toPandas()
    rows = _pdf(spark, sf001, "instruction_rows")

    def n_ids(r):
        ins = "None" if r.instruction is None else r.instruction
        out = "None" if r.output is None else r.output
        inp = "\n" + r.input if isinstance(r.input, str) and r.input != "" else ""
        return len(("用户：" + ins + inp + "\n助手：" + out).encode("utf-8")) + 1

    rows["n"] = rows.apply(n_ids, axis=1)
    for _, row in got.iterrows():
        g = rows[rows.source_file == row.source_file]
        assert row.rows == len(g)
        for q, c in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(g.n, row[c], q, len(g))


def test_approx_sessions(spark, sf001):
    p = _pdf(spark, sf001, "chat_prompts").drop_duplicates("prompt_id")
    p["day"] = p.received_at.dt.date
    exact = p.groupby("day").agg(s=("session_id", "nunique"), n=("prompt_id", "count"))
    got = prompts.approx_sessions_by_day(spark, sf001).toPandas().set_index("day")
    assert set(got.index) == set(exact.index)
    for d, row in got.iterrows():
        assert row.prompts == exact.loc[d, "n"]
        assert abs(row.sessions - exact.loc[d, "s"]) <= 0.05 * exact.loc[d, "s"]


def test_split_train_test(spark, sf001):
    s = instructions.split_train_test(spark, sf001)
    n = spark.read.parquet(f"{sf001}/instruction_rows.parquet").count()
    got = {r.split: r.c for r in s.groupBy("split").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got["test"] == math.ceil(0.1 * n) and got["train"] + got["test"] == n
    assert s.select("row_id").distinct().count() == n
    again = instructions.split_train_test(spark, sf001)
    assert s.exceptAll(again).count() == 0


def test_review_sample(spark, sf001):
    r = _pdf(spark, sf001, "chat_replies")
    pop = r[(r.status_code == 200) & r.preset.notna()]
    got = replies.review_sample_by_preset(spark, sf001).toPandas()
    assert got.reply_id.is_unique
    want = pop.groupby("preset").size().clip(upper=20)
    assert got.groupby("preset").size().to_dict() == want.to_dict()
    m = got.merge(pop[["reply_id", "preset"]], on=["reply_id", "preset"])
    assert len(m) == len(got)


def test_prepare_sft_dataset(spark, sf001, tmp_out):
    out = instructions.prepare_sft_dataset(spark, sf001, out_dir=tmp_out).toPandas()
    rows = _pdf(spark, sf001, "instruction_rows").sort_values("row_id").head(1000)
    assert sorted(out.row_id) == sorted(rows.row_id)
    assert (out.split == "test").sum() == 100 and (out.split == "train").sum() == 900
    by_id = rows.set_index("row_id")
    for _, r in out.sample(50, random_state=1).iterrows():
        rec = by_id.loc[r.row_id]
        inp = "\n" + rec.input if isinstance(rec.input, str) and rec.input != "" else ""
        ins = "None" if rec.instruction is None else rec.instruction
        outp = "None" if rec.output is None else rec.output
        ids = [*("用户：" + ins + inp + "\n助手：" + outp).encode("utf-8"), 256][:256]
        want = ids + [257] * (256 - len(ids))
        assert list(r.input_ids) == want and list(r.labels) == want
        assert list(r.attention_mask) == [1] * len(ids) + [0] * (256 - len(ids))


def _strict_json(text):
    """Python's reading of a config: the parsed value, or None when not strict JSON."""
    if text is None:
        return None

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(_):
        raise ValueError("not JSON")

    try:
        return json.loads(text, object_pairs_hook=no_dupes, parse_constant=no_constants)
    except ValueError:
        return None


def test_adapter_configs_against_python(spark, sf001, odd, tmp_out):
    for folder in (sf001, odd):
        cfg = _pdf(spark, folder, "adapter_configs")
        parsed = {r.config_id: _strict_json(r.config_json) for r in cfg.itertuples()}
        inv = {r.config_id: r.reason for r in adapters.invalid_adapter_configs(spark, folder).collect()}
        for r in cfg.itertuples():
            v = parsed[r.config_id]
            want = "null" if r.config_json is None else ("malformed" if v is None else (None if isinstance(v, dict) else "not_object"))
            assert inv.get(r.config_id) == want
        fixed = {r.config_id: r for r in adapters.repair_adapter_configs(spark, folder, out_dir=f"{tmp_out}/{len(folder)}").collect()}
        objs = {k: v for k, v in parsed.items() if isinstance(v, dict)}
        assert set(fixed) == set(objs)
        for k, v in objs.items():
            want = {kk: vv for kk, vv in v.items() if kk not in ("corda_config", "eva_config")}
            assert json.loads(fixed[k].fixed_json) == want
            assert fixed[k].dropped == len(v) - len(want)


def test_chat_requests_parse(spark, odd, tmp_out):
    p = _pdf(spark, odd, "chat_prompts").drop_duplicates("prompt_id")
    p = p[p.text.notna()].set_index("prompt_id")
    got = prompts.build_chat_requests(spark, odd).toPandas()
    assert len(got) == len(p)
    for r in got.itertuples():
        assert json.loads(r.request_json) == {"model": p.loc[r.prompt_id, "model"],
                                              "messages": [{"role": "user", "content": p.loc[r.prompt_id, "text"]}]}
    prep = prompts.prepare_chat_requests(spark, odd, out_dir=tmp_out).toPandas().set_index("prompt_id")
    routes = prompts.route_prompts_by_input(spark, odd).toPandas().set_index("prompt_id")
    presets = _pdf(spark, odd, "decoding_presets").set_index("preset")
    for pid, r in prep.iterrows():
        assert r.preset == routes.loc[pid, "preset"]
        assert r.max_new_tokens == presets.loc[r.preset, "max_new_tokens"]
        assert r.fits_context == (len(p.loc[pid, "text"].encode("utf-8")) + r.max_new_tokens <= 2048)


def test_lookup_joins_broadcast(spark, sf001):
    plan = replies.attach_preset_params(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    plan = prompts.route_prompts_by_task(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_no_python_outside_encoding(spark, sf001):
    for job in (replies.final_attempt_per_prompt, prompts.routing_drift, adapters.adapter_settings_summary):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_output_audit_evaluates_rules_once(spark, sf001):
    plan = audit.instruction_output_audit(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The rules use rtrim; no filter may evaluate them again below the projection.
    assert not [line for line in plan.splitlines() if "Filter" in line and "rtrim(" in line]
    assert "Generate" in plan


def test_task_disagreement_routes_each_prompt_once(spark, sf001):
    plan = prompts.router_task_disagreement(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The input router lower-cases the text; only one projection may run it,
    # not a filter or a join condition as well.
    uses = [line.strip() for line in plan.splitlines() if "lower(" in line]
    assert len(uses) == 1 and "Project" in uses[0], uses
