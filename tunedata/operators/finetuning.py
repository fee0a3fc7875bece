"""Training low-rank adapter weights of the small causal language model on encoded examples.

Every step is one pass of all tasks over their own examples. A task returns the sums of its
losses and gradients, a few thousand numbers however many examples it holds; Spark adds
them up, and the driver moves the adapter by the total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedata.operators.generation import ADAPTER_ALPHA, Matrices, merge_adapter

#: Matrices that get an adapter.
ADAPTED = ["q_proj", "v_proj"]
#: Label of a position that doesn't count.
IGNORED = -100
#: Examples worked on together in one task.
GROUP = 16


def loss_and_gradients(
    model: Matrices, ids: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[float, int, Matrices]:
    """Summed loss, number of predicted labels, and summed gradients of the ``ADAPTED`` matrices.

    All arrays are examples by positions; position ``t`` predicts the label at ``t + 1``.
    """
    x = model["embed_tokens"][ids] + model["embed_positions"][: ids.shape[1]]
    q, k, v = (x @ model[name].T for name in ("q_proj", "k_proj", "v_proj"))
    scale = 1 / np.sqrt(x.shape[2])
    visible = np.tril(np.ones((ids.shape[1],) * 2, bool)) & (mask[:, None, :] != 0)
    # Padding in front of all text sees itself only.
    visible |= np.eye(ids.shape[1], dtype=bool)
    weight = np.where(visible, q @ k.transpose(0, 2, 1) * scale, -np.inf)
    weight = np.exp(weight - weight.max(axis=2, keepdims=True))
    weight /= weight.sum(axis=2, keepdims=True)
    scores = (x + weight @ v @ model["o_proj"].T)[:, :-1] @ model["lm_head"].T
    scores -= scores.max(axis=2, keepdims=True)
    chance = np.exp(scores)
    total = chance.sum(axis=2, keepdims=True)
    wanted = labels[:, 1:]
    row, at = np.nonzero(wanted != IGNORED)
    loss = float((np.log(total[row, at, 0]) - scores[row, at, wanted[row, at]]).sum())

    error = chance / total
    error[row, at, wanted[row, at]] -= 1
    error[wanted == IGNORED] = 0
    to_mixed = np.zeros_like(x)
    to_mixed[:, :-1] = error @ model["lm_head"] @ model["o_proj"]
    to_weight = to_mixed @ v.transpose(0, 2, 1)
    to_match = weight * (to_weight - (to_weight * weight).sum(axis=2, keepdims=True))
    to_q, to_v = to_match @ k * scale, weight.transpose(0, 2, 1) @ to_mixed
    return loss, len(row), {
        "q_proj": np.einsum("nti,ntj->ij", to_q, x), "v_proj": np.einsum("nti,ntj->ij", to_v, x)
    }


def total_loss(examples: DataFrame, model: Matrices) -> tuple[float, int, Matrices]:
    """``loss_and_gradients`` over all ``examples`` (``input_ids``, ``attention_mask``, ``labels``)."""
    shapes = [model[name].shape for name in ADAPTED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + sum(a * b for a, b in shapes))
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                arrays = [np.array(c.slice(at, GROUP).to_pylist()) for c in batch.columns]
                loss, count, gradients = loss_and_gradients(model, *arrays)
                total += np.concatenate([[loss, count], *(gradients[name].ravel() for name in ADAPTED)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "part"])

    sums = (
        examples.select("input_ids", "attention_mask", "labels").mapInArrow(run, "place int, part double")
        .groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()
    )
    values = np.array([r["total"] for r in sums]) if sums else np.zeros(2 + sum(a * b for a, b in shapes))
    ends = np.cumsum([2, *(a * b for a, b in shapes)])
    gradients = {
        name: values[a:b].reshape(shape) for name, shape, a, b in zip(ADAPTED, shapes, ends[:-1], ends[1:])
    }
    return float(values[0]), int(values[1]), gradients


def train_adapter(
    examples: DataFrame, model: Matrices, *, steps: int = 15, rate: float = 0.02, rank: int = 8,
    alpha: float = ADAPTER_ALPHA, seed: int = 42,
) -> tuple[Matrices, list[float]]:
    """An adapter for ``ADAPTED``, and the mean loss before each step.

    Each step uses all examples and moves every weight by about ``rate`` at most, less
    where its gradient changes sign (Adam). The adapter starts without effect.
    """
    draw = np.random.default_rng(seed)
    adapter = {}
    for name in ADAPTED:
        rows, columns = model[name].shape
        adapter[f"{name}.lora_A"] = draw.normal(scale=columns**-0.5, size=(rank, columns))
        adapter[f"{name}.lora_B"] = np.zeros((rows, rank))
    mean = {key: np.zeros_like(m) for key, m in adapter.items()}
    square = {key: np.zeros_like(m) for key, m in adapter.items()}
    losses = []
    for step in range(1, steps + 1):
        loss, count, gradients = total_loss(examples, merge_adapter(model, adapter, alpha))
        if not count:
            break
        losses.append(loss / count)
        moves = {}
        for name in ADAPTED:
            whole = gradients[name] * alpha / rank / count
            moves[f"{name}.lora_A"] = adapter[f"{name}.lora_B"].T @ whole
            moves[f"{name}.lora_B"] = whole @ adapter[f"{name}.lora_A"].T
        for key, move in moves.items():
            mean[key] = 0.9 * mean[key] + 0.1 * move
            square[key] = 0.99 * square[key] + 0.01 * move**2
            size = np.sqrt(square[key] / (1 - 0.99**step)) + 1e-8
            adapter[key] = adapter[key] - rate * mean[key] / (1 - 0.9**step) / size
    return adapter, losses
