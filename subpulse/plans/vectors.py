"""Jobs over stored community vectors and search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation
from ..operators import retrieval as R
from ..operators import vectors as V
from ..operators.records import latest_community_records
from ..session import fresh_dir, materialize, materialize_once
from ..sources.store import LatestRows
from ..sources.tables import read_table, table_path

STORE_COLUMNS = ("vector_id", "name", "model_id", "embedding", "norm")


def decoded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.decode_vectors(read_table(spark, data_dir, "community_vectors"))


def corpus_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stored vectors as typed arrays with norm, written once for each
    version of the table (searches scan typed floats and never parse text)."""
    return _validated(spark, data_dir)[0]


def _validated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vector store, model widths), each written once for each version of the table."""
    widths = model_widths(spark, data_dir)
    valid = V.vector_table(decoded_corpus(spark, data_dir), widths)
    return materialize_once(valid, "vector-store", table_path(data_dir, "community_vectors")), widths


def model_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The width of each model's stored vectors, written once for each version of the table."""
    return materialize_once(V.model_widths(decoded_corpus(spark, data_dir)), "model-widths", table_path(data_dir, "community_vectors"))


def query_vectors(spark: SparkSession, data_dir: str, widths: DataFrame | None = None) -> DataFrame:
    if widths is None:
        widths = _validated(spark, data_dir)[1]
    return V.valid_query_vectors(read_table(spark, data_dir, "search_queries"), widths)


def decode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed vectors decoded; rows that do not decode are written to a
    rejects table and keep a NULL embedding here."""
    decoded = decoded_corpus(spark, data_dir)
    rejects = decoded.where(F.col("embedding").isNull()).select(
        "vector_id", "name", "model_id", F.col("_text").alias("embedding"))
    rejects.write.mode("overwrite").parquet(fresh_dir(spark, "vector-decode-rejects"))
    return decoded.select("vector_id", "name", "model_id", "embedding")


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.encode_vectors(decoded_corpus(spark, data_dir))


def vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated vector store, written as typed arrays; invalid rows are
    quarantined with a reason.  Returns the stored table."""
    decoded, widths = decoded_corpus(spark, data_dir), model_widths(spark, data_dir)
    base = fresh_dir(spark, "vector-table")
    V.vector_table(decoded, widths).write.mode("overwrite").parquet(f"{base}/store")
    V.vector_rejects(decoded, widths).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/store")


def vector_store(spark: SparkSession, path: str) -> LatestRows:
    """One current vector per (name, model_id): the largest vector_id wins."""
    return LatestRows(spark, path, ("name", "model_id", "vector_id", "embedding", "norm"),
                      key=("name", "model_id"), order="vector_id")


def upsert_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid vectors added to a store of current vectors."""
    store = vector_store(spark, fresh_dir(spark, "vector-upsert"))
    store.append(corpus_store(spark, data_dir))
    return store.read()


def vector_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = decoded_corpus(spark, data_dir)
    queries = V.decode_vectors(read_table(spark, data_dir, "search_queries"),
                               keep=("query_id", "model_id"))
    return V.vector_shape(corpus, queries)


def corpus_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.corpus_norm(V.vector_table(decoded_corpus(spark, data_dir), model_widths(spark, data_dir)))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    store, widths = _validated(spark, data_dir)
    return R.score_pairs(query_vectors(spark, data_dir, widths), store)


def topk_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    store, widths = _validated(spark, data_dir)
    return R.topk_cosine(query_vectors(spark, data_dir, widths), store, k=5)


def topk_scaled_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    store, widths = _validated(spark, data_dir)
    return R.topk_scaled_dot(query_vectors(spark, data_dir, widths), store,
                             V.corpus_norm(store), k=5)


def ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    store, widths = _validated(spark, data_dir)
    q = materialize(query_vectors(spark, data_dir, widths), "query-vectors")
    return R.ranking_agreement(R.topk_cosine(q, store, k=5),
                               R.topk_scaled_dot(q, store, V.corpus_norm(store), k=5))


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well both rankings find the communities that people judged relevant."""
    store, widths = _validated(spark, data_dir)
    queries = materialize(query_vectors(spark, data_dir, widths), "query-vectors")
    hits = (R.topk_cosine(queries, store, k=5).withColumn("ranking", F.lit("cosine"))
            .unionByName(R.topk_scaled_dot(queries, store, V.corpus_norm(store), k=5).withColumn("ranking", F.lit("scaled_dot"))))
    return evaluation.retrieval_quality(hits, queries, read_table(spark, data_dir, "relevance_judgments"), k=5)


def attach_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = topk_cosine(spark, data_dir)
    records = latest_community_records(read_table(spark, data_dir, "community_files"))
    return R.attach_rows(hits, records).orderBy("query_id", "rank")


def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.similar_vectors(corpus_store(spark, data_dir), k=5)
