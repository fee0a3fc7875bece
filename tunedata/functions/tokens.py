"""Fixed-length training windows over token id arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunedata.functions.text import _col

# Training window of the fine-tuning job, in token ids.
MAX_LENGTH = 256


def truncate_ids(ids: Column | str, max_length: int = MAX_LENGTH) -> Column:
    """Keep the first ``max_length`` ids (right truncation)."""
    return F.slice(_col(ids), 1, max_length)


def pad_ids(ids: Column | str, pad_id: int, max_length: int = MAX_LENGTH) -> Column:
    """Truncate to ``max_length`` and right-pad with ``pad_id`` to exactly that length."""
    kept = truncate_ids(ids, max_length)
    gap = F.greatest(F.lit(max_length) - F.size(kept), F.lit(0))
    return F.concat(kept, F.array_repeat(F.lit(pad_id), gap))


def attention_mask(ids: Column | str, max_length: int = MAX_LENGTH) -> Column:
    """1 for each kept real id, 0 for each pad position, ``max_length`` long."""
    n = F.least(F.size(_col(ids)), F.lit(max_length))
    return F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.lit(max_length) - n))


def fits_context(prompt_tokens: Column | str, max_new_tokens: Column | str, limit: int = 2048) -> Column:
    """True when the prompt plus the generation budget fits the served context."""
    return (_col(prompt_tokens) + _col(max_new_tokens)) <= F.lit(limit)


def context_overflow(prompt_tokens: Column | str, max_new_tokens: Column | str, limit: int = 2048) -> Column:
    """Tokens by which prompt plus budget exceed the context, 0 when it fits."""
    over = _col(prompt_tokens) + _col(max_new_tokens) - F.lit(limit)
    return F.when(over.isNull(), F.lit(None)).when(over > 0, over).otherwise(F.lit(0)).cast("int")
