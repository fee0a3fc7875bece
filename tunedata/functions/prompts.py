"""The user/assistant training template."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunedata.functions.text import _col

# Role labels of the template, each followed by a full-width colon (U+FF1A).
USER_PREFIX = "用户："
ASSISTANT_PREFIX = "\n助手："
# What a missing instruction or output renders as, as Python's str() of None.
NULL_TEXT = "None"


def format_prompt(
    instruction: Column | str, input_: Column | str, output: Column | str
) -> Column:
    """Render ``用户：{instruction}[\\n{input}]\\n助手：{output}``.

    The input line appears only when ``input`` is neither null nor ``''``; a
    single space keeps its line. A null instruction or output renders as the
    text ``None``, exactly as string formatting of a missing value would.
    """
    ins = F.coalesce(_col(instruction), F.lit(NULL_TEXT))
    out = F.coalesce(_col(output), F.lit(NULL_TEXT))
    inp = _col(input_)
    input_line = F.when(inp.isNotNull() & (inp != ""), F.concat(F.lit("\n"), inp)).otherwise(
        F.lit("")
    )
    return F.concat(F.lit(USER_PREFIX), ins, input_line, F.lit(ASSISTANT_PREFIX), out)
