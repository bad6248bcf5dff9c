"""Stored vectors: decoding, validation, printing, shape and norm summaries.

The vector store holds one typed row per stored vector: key, model id,
``array<float>`` embedding and its Euclidean norm, so that search never
parses text and never recomputes corpus norms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import decode_vector, encode_vector, norm, sum_squares
from ..session import materialize


def decode_vectors(df: DataFrame, text_col: str = "embedding",
                   keep=("vector_id", "name", "model_id")) -> DataFrame:
    """Printed vectors to ``array<double>``; text that does not decode gives
    NULL (see :func:`vector_rejects`)."""
    return df.select(*keep, decode_vector(F.col(text_col)).alias("embedding"),
                     F.col(text_col).alias("_text"))


def encode_vectors(decoded: DataFrame, key: str = "vector_id") -> DataFrame:
    """Decoded vectors printed back as bracketed text that decodes to the
    same doubles."""
    return (decoded.where(F.col("embedding").isNotNull())
            .select(key, encode_vector("embedding").alias("embedding_text")))


def model_widths(decoded: DataFrame) -> DataFrame:
    """Per model, the most frequent decoded length (ties to the larger).

    A partial aggregate per (model, width), then one row per model: the
    result has as many rows as there are models.  Write it before joining it
    back: Spark then knows that it is small, and need not bring all vectors of a
    model into one task.
    """
    counts = (decoded.where(F.col("embedding").isNotNull())
              .groupBy("model_id", F.size("embedding").alias("width")).count())
    return counts.groupBy("model_id").agg(
        F.max_by("width", F.struct("count", "width")).alias("model_width"))


def classify_vectors(decoded: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Adds ``reason``: NULL for a valid row, else 'null', 'unparsable' or
    'width'.  ``widths`` (``model_id, model_width``) defaults to the most
    frequent width of each model in ``decoded``."""
    widths = materialize(model_widths(decoded), "model-widths") if widths is None else widths
    return (decoded.join(widths, "model_id", "left")
            .withColumn("reason",
                        F.when(F.col("_text").isNull(), F.lit("null"))
                         .when(F.col("embedding").isNull(), F.lit("unparsable"))
                         .when(F.size("embedding") != F.col("model_width"), F.lit("width"))))


def vector_table(decoded: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Valid vectors as ``array<float>`` with their norm (of the floats, in double)."""
    ok = classify_vectors(decoded, widths).where(F.col("reason").isNull())
    floats = F.col("embedding").cast("array<float>")
    return (ok.select("vector_id", "name", "model_id", floats.alias("embedding"))
              .withColumn("norm", norm("embedding")))


def vector_rejects(decoded: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Rows that are not valid vectors, with their text and a reason."""
    return (classify_vectors(decoded, widths).where(F.col("reason").isNotNull())
            .select("vector_id", "name", "model_id", F.col("_text").alias("embedding"), "reason"))


def vector_shape(corpus_decoded: DataFrame, query_decoded: DataFrame) -> DataFrame:
    """Row count and width range of decoded vectors per side and model."""
    def side(df, label):
        return (df.where(F.col("embedding").isNotNull())
                  .groupBy("model_id")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.min(F.size("embedding")).alias("min_width"),
                       F.max(F.size("embedding")).alias("max_width"))
                  .select(F.lit(label).alias("side"), "model_id", "n_rows",
                          "min_width", "max_width"))
    return side(corpus_decoded, "corpus").unionByName(side(query_decoded, "query"))


def corpus_norm(store: DataFrame) -> DataFrame:
    """Frobenius norm of all vectors of each model (one partial aggregate)."""
    return (store.groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n_vectors"),
                 F.sqrt(F.sum(sum_squares("embedding"))).alias("norm")))


def valid_query_vectors(queries: DataFrame, widths: DataFrame) -> DataFrame:
    """Query vectors that decode, are finite and have their model's width,
    as ``array<double>`` with their norm."""
    q = (queries.select("query_id", "model_id", decode_vector("embedding").alias("embedding"))
         .join(widths, "model_id", "inner")
         .where(F.col("embedding").isNotNull()
                & (F.size("embedding") == F.col("model_width"))
                & F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))))
    return q.select("query_id", "model_id", "embedding", norm("embedding").alias("norm"))
