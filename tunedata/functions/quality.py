"""Weighted 0-100 quality score of a reply."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunedata.functions.text import SENTENCE_END, _col, char_in, last_char, strip_ws

# Weights of the six quality components; they sum to 100.
QUALITY_WEIGHTS = {
    "has_content": 20,
    "sufficient_length": 20,
    "completeness": 20,
    "relevance": 20,
    "language_quality": 10,
    "generation_speed": 10,
}


def has_content_score(t: Column | str) -> Column:
    """1.0 when the text has a non-whitespace character, else 0.0 (null text: 0)."""
    return F.when(F.length(strip_ws(t)) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def sufficient_length_score(t: Column | str, min_chars: int = 10) -> Column:
    """1.0 when at least ``min_chars`` characters remain after stripping whitespace."""
    return F.when(F.length(strip_ws(t)) >= min_chars, F.lit(1.0)).otherwise(F.lit(0.0))


def completeness_score(t: Column | str) -> Column:
    """1.0 when the very last character ends a sentence."""
    return F.when(char_in(last_char(_col(t)), SENTENCE_END), F.lit(1.0)).otherwise(F.lit(0.0))


def quality_score(components: dict[str, Column], weights: dict[str, int] = QUALITY_WEIGHTS) -> Column:
    """Sum of ``weight * component`` with components in [0, 1]; a missing or null component counts 0."""
    total = F.lit(0.0)
    for name, w in weights.items():
        c = components.get(name)
        if c is not None:
            total = total + F.lit(float(w)) * F.coalesce(c.cast("double"), F.lit(0.0))
    return total
