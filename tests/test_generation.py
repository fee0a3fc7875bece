"""Offline generation against a plain version that scores one position at a time."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tunedata.operators import finetuning


def _allowed(model, ids, setting):
    """Ids that may follow ``ids``, with some slack at the borders."""
    x = np.array([model["embed_tokens"][i] + model["embed_positions"][t] for t, i in enumerate(ids)])
    weight = np.exp([model["k_proj"] @ one @ (model["q_proj"] @ x[-1]) / np.sqrt(x.shape[1]) for one in x])
    mixed = sum(w * (model["v_proj"] @ one) for w, one in zip(weight / weight.sum(), x))
    scores = model["lm_head"] @ (x[-1] + model["o_proj"] @ mixed)
    for i in set(ids):
        scores[i] *= setting["repetition_penalty"] if scores[i] < 0 else 1 / setting["repetition_penalty"]
    size = setting["no_repeat_ngram_size"]
    runs = {tuple(ids[k : k + size]) for k in range(len(ids) - size + 1)} if size else set()
    scores[[i for i in range(258) if i == 257 or size and (*ids[len(ids) - size + 1 :], i) in runs]] = -np.inf
    if not setting["do_sample"]:
        return set(np.flatnonzero(scores >= scores.max() - 1e-9))
    order = np.argsort(-scores)[: setting["top_k"] or None]
    share = np.exp((scores[order] - scores[order[0]]) / setting["temperature"])
    share /= share.sum()
    return {int(i) for i, before in zip(order, np.cumsum(share) - share) if before < setting["top_p"] + 1e-9}


def test_gradients_match_small_changes_of_the_loss():
    draw = np.random.default_rng(2)
    shapes = {"embed_tokens": (9, 4), "embed_positions": (6, 4), "lm_head": (9, 4)}
    model = {name: draw.normal(size=shapes.get(name, (4, 4))) for name in [*shapes, "q_proj", "k_proj", "v_proj", "o_proj"]}
    ids = draw.integers(0, 9, (3, 6))
    mask = np.array([[1] * 6, [1, 1, 1, 0, 0, 0], [0] * 6])
    labels = np.where(draw.random(ids.shape) < 0.2, finetuning.IGNORED, ids)
    _, count, gradients = finetuning.loss_and_gradients(model, ids, mask, labels)
    assert count == (labels[:, 1:] != finetuning.IGNORED).sum()
    for name in finetuning.ADAPTED:
        for place in np.ndindex(4, 4):
            sides = []
            for change in (1e-5, -1e-5):
                moved = {**model, name: model[name].copy()}
                moved[name][place] += change
                sides.append(finetuning.loss_and_gradients(moved, ids, mask, labels)[0])
            assert gradients[name][place] == pytest.approx((sides[0] - sides[1]) / 2e-5, abs=1e-6)
