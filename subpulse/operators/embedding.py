"""Distributed batch inference: tokenizing, token states and text vectors.

Each job crosses from the JVM into Python once per Arrow batch; the model is
loaded once per worker (:func:`~subpulse.functions.encoders.load_encoder`)
and every UDF is marked non-deterministic so that the optimizer never runs
the model twice for one row (e.g. when a filter on its output is pushed).
Padding and the attention mask are built with SQL array functions from the
token count, not from ids, since the pad id is also a real token's id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.encoders import StandInSpec, load_encoder
from ..functions.vectors import norm
from ..session import ship_package

DEFAULT_SPEC = StandInSpec()
SEQUENCE_LENGTH = 160
BATCH_SIZE = 64


def _tokenize_udf(spec):
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def tokenize(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = load_encoder(spec)
        for texts in batches:
            yield pd.Series([None if t is None else enc.tokenize(t) for t in texts])
    return tokenize.asNondeterministic()


def _in_batches(texts: pd.Series, embed) -> pd.Series:
    """``embed`` called on ``BATCH_SIZE`` texts at a time; null stays null."""
    held, out = texts[texts.notna()], [None] * len(texts)
    places = np.flatnonzero(texts.notna())
    for at in range(0, len(held), BATCH_SIZE):
        for place, vector in zip(places[at:at + BATCH_SIZE], embed(held.iloc[at:at + BATCH_SIZE].tolist()), strict=True):
            out[place] = vector
    return pd.Series(out, dtype=object)


def _last_token_udf(spec):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def last_token(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = load_encoder(spec)
        for texts in batches:
            yield _in_batches(texts, lambda some: enc.last_token_states([enc.tokenize(t) for t in some]))
    return last_token.asNondeterministic()


def _embed_text_udf(spec):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = load_encoder(spec)
        for texts in batches:
            yield _in_batches(texts, enc.embed_texts)
    return embed.asNondeterministic()


def _answer_udf(spec):
    @F.pandas_udf(T.StringType())
    def answer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_encoder(spec)
        for texts in batches:
            yield _in_batches(texts, model.answer_texts)
    return answer.asNondeterministic()


def tokenize_fixed(df: DataFrame, text_col: str, spec=DEFAULT_SPEC,
                   length: int = SEQUENCE_LENGTH, pad_id: int = 0,
                   keep=("prompt_id",)) -> DataFrame:
    """Token ids cut or right-padded to ``length``, with mask and a
    ``truncated`` flag."""
    ship_package(df.sparkSession)
    ids = _tokenize_udf(spec)(F.col(text_col))
    n = F.size("_ids")
    pad = F.greatest(F.lit(length) - n, F.lit(0))
    return (df.select(*keep, ids.alias("_ids"))
            .select(*keep,
                    F.concat(F.slice("_ids", 1, length), F.array_repeat(F.lit(pad_id), pad)).alias("input_ids"),
                    F.concat(F.array_repeat(F.lit(1), F.least(n, F.lit(length))),
                             F.array_repeat(F.lit(0), pad)).alias("attention_mask"),
                    (n > length).alias("truncated")))


def token_states(tokens: DataFrame, spec=DEFAULT_SPEC, batch_size: int = BATCH_SIZE,
                 key: str = "prompt_id", extra=("truncated",)) -> DataFrame:
    """Last-layer state at every position of fixed-length token rows.

    Rows are re-batched to exactly ``batch_size`` rows per model call inside
    each task (Arrow batch boundaries do not matter); the key is carried.
    """
    extra = tuple(c for c in extra if c in tokens.columns)
    fields = [T.StructField(key, tokens.schema[key].dataType),
              T.StructField("states", T.ArrayType(T.ArrayType(T.FloatType())))]
    fields += [tokens.schema[c] for c in extra]
    schema = T.StructType(fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = load_encoder(spec)
        pending: list[pd.DataFrame] = []
        held = 0

        def flush(frame: pd.DataFrame) -> pd.DataFrame:
            ids = np.stack([np.asarray(v, dtype=np.int64) for v in frame["input_ids"]])
            mask = np.stack([np.asarray(v, dtype=np.int64) for v in frame["attention_mask"]])
            states = enc.token_states(ids, mask)
            out = pd.DataFrame({key: frame[key].to_numpy(),
                                "states": [list(s) for s in states]})
            for c in extra:
                out[c] = frame[c].to_numpy()
            return out

        for pdf in batches:
            pending.append(pdf)
            held += len(pdf)
            while held >= batch_size:
                buf = pd.concat(pending, ignore_index=True)
                yield flush(buf.iloc[:batch_size])
                rest = buf.iloc[batch_size:]
                pending, held = ([rest], len(rest)) if len(rest) else ([], 0)
        if held:
            yield flush(pd.concat(pending, ignore_index=True))

    ship_package(tokens.sparkSession)
    cols = [key, "input_ids", "attention_mask", *extra]
    return tokens.select(*cols).mapInPandas(run, schema)


def embed_last_token(df: DataFrame, text_col: str, spec=DEFAULT_SPEC) -> DataFrame:
    """Adds ``embedding``: the state at the last token of the whole text."""
    ship_package(df.sparkSession)
    return df.withColumn("embedding", _last_token_udf(spec)(F.col(text_col)))


def embed_texts(df: DataFrame, text_col: str, spec=DEFAULT_SPEC) -> DataFrame:
    """Adds ``embedding``: one vector per text, pooled by the backend."""
    ship_package(df.sparkSession)
    return df.withColumn("embedding", _embed_text_udf(spec)(F.col(text_col)))


def answer_texts(df: DataFrame, text_col: str, spec) -> DataFrame:
    """Adds ``answer``: what a generating or classifying model says to the whole text."""
    ship_package(df.sparkSession)
    return df.withColumn("answer", _answer_udf(spec)(F.col(text_col)))


def with_model(df: DataFrame, spec=DEFAULT_SPEC) -> DataFrame:
    """Adds ``model_id`` and ``norm`` (Euclidean, of the stored floats)."""
    return df.withColumn("model_id", F.lit(spec.model_id)).withColumn("norm", norm("embedding"))
