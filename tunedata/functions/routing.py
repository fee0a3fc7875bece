"""Choosing a decoding preset for a prompt."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunedata.functions.text import _col

# The six decoding presets a client may ask for.
PRESET_NAMES = ["standard", "high_quality", "fast", "creative", "analytical", "long_form"]

# Keyword groups in priority order: the first group with a keyword that occurs
# in the lower-cased prompt chooses the preset.
KEYWORD_GROUPS = [
    ("creative", ["写", "创作", "诗", "故事", "想象", "创意"]),
    ("analytical", ["解释", "分析", "比较", "原理", "为什么", "如何"]),
    ("long_form", ["详细", "完整", "全面", "深入", "具体"]),
    ("fast", ["简单", "快速", "简要", "概括"]),
]

# Length rule for prompts with no keyword: above 100 code points analytical,
# above 50 standard, otherwise fast.
LONG_PROMPT = (100, "analytical")
MEDIUM_PROMPT = (50, "standard")
SHORT_PROMPT = "fast"

# Task label to preset, for clients that send a task instead of a preference.
TASK_ROUTES = {
    "自我介绍": "analytical",
    "知识解释": "analytical",
    "旅行规划": "standard",
    "创意写作": "creative",
    "诗歌创作": "creative",
    "问题分析": "analytical",
    "故事创作": "creative",
    "技术解答": "analytical",
    "日常对话": "standard",
    "长篇内容": "long_form",
}


def valid_preference(preference: Column | str, presets: list[str] = PRESET_NAMES) -> Column:
    """True when the preference is exactly a preset name (case and spaces matter)."""
    return _col(preference).isin(presets)


def route_by_input(
    text: Column | str,
    preference: Column | str | None = None,
    presets: list[str] = PRESET_NAMES,
) -> Column:
    """Pick a preset: a valid preference, else keywords, else prompt length.

    Null text without a valid preference gives null. Length counts code points
    of the untrimmed text, as Spark's ``length`` does.
    """
    t = _col(text)
    lowered = F.lower(t)
    chain = None
    if preference is not None:
        p = _col(preference)
        chain = F.when(valid_preference(p, presets), p)
    chain = (F.when(t.isNull(), F.lit(None)) if chain is None else chain.when(t.isNull(), F.lit(None)))
    for preset, words in KEYWORD_GROUPS:
        hit = None
        for w in words:
            c = F.contains(lowered, F.lit(w))
            hit = c if hit is None else (hit | c)
        chain = chain.when(hit, F.lit(preset))
    n = F.length(t)
    chain = chain.when(n > LONG_PROMPT[0], F.lit(LONG_PROMPT[1]))
    chain = chain.when(n > MEDIUM_PROMPT[0], F.lit(MEDIUM_PROMPT[1]))
    return chain.otherwise(F.lit(SHORT_PROMPT)).cast("string")


def route_by_task(task: Column | str, routes: dict[str, str] = TASK_ROUTES) -> Column:
    """Preset for a task label by exact match in a literal map; null when unknown."""
    m = F.create_map(*[F.lit(x) for kv in routes.items() for x in kv])
    return F.try_element_at(m, _col(task))
