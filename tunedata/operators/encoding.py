"""Encoding prompts to token ids and building fixed-length causal examples.

Token ids are produced in Arrow batches by ``mapInArrow``: each Python worker
receives a column of prompts, encodes the whole batch at once and hands back
a ``list<int32>`` column, with no per-row round trip between the JVM and
Python. Byte ids for a training window need no Python: they are a JVM
expression, as are truncation, padding, masks and labels.

Tokenizers are small picklable objects shipped with the task closure:

* :class:`ByteTokenizer` - one id per UTF-8 byte plus an end-of-sequence id.
  Its lengths have a closed form, so length statistics need no Python at all.
* :class:`JsonTokenizer` - any ``tokenizer.json`` (the Hugging Face
  ``tokenizers`` format), loaded once per worker process.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tunedata.functions import tokens as T


def _to_list_array(chunks: list[np.ndarray | None]) -> pa.ListArray:
    sizes = np.fromiter((0 if c is None else len(c) for c in chunks), dtype=np.int64, count=len(chunks))
    offsets = np.zeros(len(chunks) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    present = [c for c in chunks if c is not None and len(c)]
    values = np.concatenate(present).astype(np.int32) if present else np.zeros(0, dtype=np.int32)
    mask = pa.array([c is None for c in chunks], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=mask)


class ByteTokenizer:
    """Byte-level tokenizer: each UTF-8 byte is its own id (0-255).

    ``eos_id`` is appended to every encoded text; ``pad_id`` fills training
    windows. It needs no vocabulary file and is exact for any Unicode text.
    """

    def __init__(self, eos_id: int = 256, pad_id: int | None = 257):
        self.eos_id = eos_id
        self.pad_id = pad_id

    def encode_arrow(self, texts: pa.Array) -> pa.ListArray:
        """Ids read straight from the UTF-8 bytes of the Arrow column, with no per-row Python."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        n = len(texts)
        present = texts.is_valid().to_numpy(zero_copy_only=False)
        # Null texts become empty strings, so the data buffer holds exactly the
        # bytes of the present texts, back to back and in row order.
        filled = pc.fill_null(texts.cast(pa.large_string()), "")
        raw = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + n + 1]
        data_buf = filled.buffers()[2]
        data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, dtype=np.uint8)
        body = data[raw[0] : raw[-1]] if n else data[:0]
        sizes = np.where(present, np.diff(raw) + 1, 0)
        offsets = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(sizes, out=offsets[1:])
        out = np.empty(int(offsets[-1]), dtype=np.int32)
        eos_pos = offsets[1:][present] - 1
        is_body = np.ones(len(out), dtype=bool)
        is_body[eos_pos] = False
        out[is_body] = body
        out[eos_pos] = self.eos_id
        return pa.ListArray.from_arrays(
            pa.array(offsets.astype(np.int32)), pa.array(out), mask=pa.array(~present)
        )

    def length_expr(self, text: Column) -> Column:
        """Encoded length including the end-of-sequence id, computed in the JVM."""
        return (F.octet_length(text) + F.lit(1)).cast("int")

    def window_expr(self, text: Column, max_ids: int) -> Column:
        """The first ``max_ids`` ids, computed in the JVM.

        In Latin-1 every byte is the character with its own number.
        """
        head = F.substring(text.cast("binary"), 1, max_ids)
        ids = F.transform(F.split(F.decode(head, "ISO-8859-1"), ""), lambda c: F.ascii(c))
        # An empty text splits into one empty string, which has no id.
        body = F.slice(ids, 1, F.length(head))
        return F.slice(F.concat(body, F.array(F.lit(self.eos_id))), 1, max_ids)


_LOADED: dict[str, object] = {}


class JsonTokenizer:
    """A tokenizer from ``tokenizer.json`` text, with explicit end and pad tokens.

    The end-of-sequence id is appended after encoding, which matches appending
    the end token's text for any prompt that does not itself contain it.
    """

    def __init__(self, tokenizer_json: str, eos_token: str, pad_token: str | None = None):
        self.tokenizer_json = tokenizer_json
        self.digest = hashlib.sha1(tokenizer_json.encode("utf-8")).hexdigest()
        tok = self._load()
        self.eos_id = tok.token_to_id(eos_token)
        if self.eos_id is None:
            raise ValueError(f"end token {eos_token!r} is not in the vocabulary")
        self.pad_id = None if pad_token is None else tok.token_to_id(pad_token)

    def _load(self):
        tok = _LOADED.get(self.digest)
        if tok is None:
            from tokenizers import Tokenizer

            tok = Tokenizer.from_str(self.tokenizer_json)
            _LOADED[self.digest] = tok
        return tok

    def __getstate__(self):
        return {"tokenizer_json": self.tokenizer_json, "digest": self.digest,
                "eos_id": self.eos_id, "pad_id": self.pad_id}

    def __setstate__(self, state):
        self.__dict__.update(state)

    def encode_arrow(self, texts: pa.Array) -> pa.ListArray:
        vals = texts.to_pylist()
        idx = [i for i, t in enumerate(vals) if t is not None]
        encoded = self._load().encode_batch([vals[i] for i in idx], add_special_tokens=False)
        chunks: list[np.ndarray | None] = [None] * len(vals)
        eos = np.array([self.eos_id], dtype=np.int32)
        for i, e in zip(idx, encoded):
            chunks[i] = np.concatenate([np.asarray(e.ids, dtype=np.int32), eos])
        return _to_list_array(chunks)

    def length_expr(self, text: Column) -> Column | None:
        return None

    def window_expr(self, text: Column, max_ids: int) -> Column | None:
        return None


def tokenize(df: DataFrame, text_col: str, tokenizer, out_col: str = "ids", *, max_ids: int | None = None,
             keep_text: bool = True) -> DataFrame:
    """Append ``out_col``: the ids of ``text_col`` followed by the end id (null text: null).

    With ``max_ids`` only the first so many ids are kept, and a tokenizer that can give them
    as a JVM expression does so, without moving texts and ids through Python workers. Every
    input column passes through unchanged, but for the text unless ``keep_text``. Otherwise
    the encoder runs once per row inside one Python map stage, so filtering or projecting on
    ``out_col`` afterwards never encodes a row twice.
    """
    window = None if max_ids is None else tokenizer.window_expr(F.col(text_col), max_ids)
    if window is not None:
        kept = [c for c in df.columns if keep_text or c != text_col]
        return df.select(*kept, window.alias(out_col))
    fields = [f for f in df.schema.fields if keep_text or f.name != text_col]
    fields.append(StructField(out_col, ArrayType(IntegerType()), True))
    schema = StructType(fields)
    names = [f.name for f in fields]
    pos = df.columns.index(text_col)
    tok = tokenizer

    def encode(batches):
        for b in batches:
            ids = tok.encode_arrow(b.column(pos))
            if max_ids is not None:
                ids = pc.list_slice(ids, 0, max_ids, return_fixed_size_list=False)
            kept = [c for k, c in enumerate(b.columns) if keep_text or k != pos]
            yield pa.RecordBatch.from_arrays([*kept, ids], names=names)

    return df.mapInArrow(encode, schema)


def encoded_length(df: DataFrame, text_col: str, tokenizer, out_col: str = "n") -> DataFrame:
    """Append the encoded length (end id included) of ``text_col``.

    Uses the tokenizer's closed-form JVM expression when it has one, and
    otherwise encodes in Arrow batches and keeps only the sizes.
    """
    expr = tokenizer.length_expr(F.col(text_col))
    if expr is not None:
        return df.withColumn(out_col, expr)
    return tokenize(df, text_col, tokenizer, "_ids").withColumn(out_col, F.size("_ids")).drop("_ids")


def pad_value(tokenizer) -> int:
    """Pad id of the tokenizer, or its end id when it has no pad token."""
    return tokenizer.pad_id if tokenizer.pad_id is not None else tokenizer.eos_id


def causal_examples(
    df: DataFrame, ids_col: str, pad_id: int, max_length: int = T.MAX_LENGTH
) -> DataFrame:
    """Add ``input_ids``, ``attention_mask`` and ``labels`` for causal fine-tuning.

    Ids are cut to ``max_length`` (a long example loses its end id) and padded
    on the right. Labels equal the padded ids: prompt and padding included,
    nothing masked and no shift.
    """
    ids = F.col(ids_col)
    return df.withColumns(
        {
            "input_ids": T.pad_ids(ids, pad_id, max_length),
            "attention_mask": T.attention_mask(ids, max_length),
        }
    ).withColumn("labels", F.col("input_ids"))
