"""Split counts and preset parameters against plain Python over the same tables."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from tunedata.plans import instructions, replies

#: The decoding parameters of every preset, in the order of ``replies.PRESET_PARAMS``.
PRESETS = {
    "standard": (512, 0.7, True, 0.9, 50, 1.1, 1.0, 3, False, 1, None, None),
    "high_quality": (768, 0.6, True, 0.85, 40, 1.15, 1.2, 4, False, 2, 1, 0.0),
    "fast": (256, 0.8, True, 0.95, 60, 1.05, 0.9, 2, True, 1, None, None),
    "creative": (512, 0.9, True, 0.92, 80, 1.08, 1.1, 3, False, 1, None, None),
    "analytical": (640, 0.5, True, 0.8, 30, 1.2, 1.3, 4, False, 2, None, None),
    "long_form": (1024, 0.65, True, 0.88, 45, 1.12, 1.4, 5, False, 1, None, None),
}


def test_split_counts(spark, data_root):
    for scale in ("sf0.001", "sf0.01", "odd"):
        total = pq.read_metadata(data_root / scale / "instruction_rows.parquet").num_rows
        used = min(total, 1000)
        test = math.ceil(0.1 * used)
        row = instructions.split_counts(spark, str(data_root / scale)).collect()
        assert [tuple(r) for r in row] == [(total, used, used - test, test)]


def test_every_reply_gets_the_parameters_of_its_preset(spark, odd, data_root):
    table = pq.read_table(data_root / "odd" / "chat_replies.parquet", columns=["reply_id", "preset"]).to_pylist()
    found = {r["reply_id"]: r for r in replies.attach_preset_params(spark, odd).collect()}
    assert len(found) == len(table) and {r["preset"] for r in table} >= {*PRESETS, None}
    for reply in table:
        want = PRESETS.get(reply["preset"], (None,) * 12)
        assert tuple(found[reply["reply_id"]][p] for p in replies.PRESET_PARAMS) == want
