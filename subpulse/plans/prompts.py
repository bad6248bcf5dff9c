"""Prompt and embedding jobs."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoders import CallableEncoderSpec, StandInAnswers, StandInSpec
from ..functions.prompts import clean_prompt
from ..operators import embedding as E
from ..operators import prompts as P
from ..operators import retrieval as R
from ..operators.answers import PromptAnswers, answer_from_hits
from ..operators.records import latest_community_records
from ..operators.text_vectors import PostVectors, TextVectors, search_records
from ..session import checkpoint_root, fresh_dir, materialize_once
from ..sources.store import LatestRows
from ..sources.tables import read_table, table_path

STAND_IN = StandInSpec()


def _prompts(spark, data_dir):
    return read_table(spark, data_dir, "prompt_rows")


def _files(spark, data_dir):
    return read_table(spark, data_dir, "community_files")


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.render_prompts(_files(spark, data_dir))


def prepare_prompt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All archived rows as one table with their prompt, written and read back."""
    table = P.with_prompt(_files(spark, data_dir))
    path = fresh_dir(spark, "prompt-table")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_prompts(_prompts(spark, data_dir))


def split_prompt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.split_prompt_lines(_prompts(spark, data_dir))


def decode_prompt_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.decode_prompt_lists(_prompts(spark, data_dir))


def _clean_rows(spark, data_dir):
    return (_prompts(spark, data_dir).where(F.col("prompt").isNotNull())
            .withColumn("prompt_clean", clean_prompt(F.col("prompt"))))


def tokenize_fixed(spark: SparkSession, data_dir: str, spec=STAND_IN) -> DataFrame:
    return E.tokenize_fixed(_clean_rows(spark, data_dir), "prompt_clean", spec)


def token_states(spark: SparkSession, data_dir: str, spec=STAND_IN) -> DataFrame:
    tokens = E.tokenize_fixed(_clean_rows(spark, data_dir), "prompt_clean", spec)
    return E.token_states(tokens, spec, extra=()).select("prompt_id", "states")


def token_state_batches(spark: SparkSession, data_dir: str, spec=STAND_IN) -> DataFrame:
    """Clean, tokenize to 160 ids and run the model in batches of 64 rows in
    prompt_id order; the states table is written and read back."""
    rows = (_clean_rows(spark, data_dir).repartitionByRange("prompt_id")
            .sortWithinPartitions("prompt_id"))
    tokens = E.tokenize_fixed(rows, "prompt_clean", spec)
    states = E.token_states(tokens, spec, batch_size=E.BATCH_SIZE)
    path = fresh_dir(spark, "token-states")
    states.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def embed_last_token(spark: SparkSession, data_dir: str, spec=STAND_IN) -> DataFrame:
    return E.embed_last_token(_clean_rows(spark, data_dir), "prompt_clean", spec).select(
        "prompt_id", "embedding")


def embed_records(spark: SparkSession, data_dir: str, spec=STAND_IN) -> DataFrame:
    prompts = P.render_prompts(_files(spark, data_dir))
    return E.embed_texts(prompts, "prompt", spec).select("source_file", "name", "embedding")


def embed_queries(spark: SparkSession, data_dir: str, spec=STAND_IN) -> DataFrame:
    q = read_table(spark, data_dir, "search_queries").where(F.col("text").isNotNull())
    return E.embed_last_token(q, "text", spec).select("query_id", "embedding")


# ------------------------------------------------------------ prompt store

def prompt_vector_store(spark: SparkSession, path: str) -> LatestRows:
    """One vector per prompt and model."""
    return LatestRows(spark, path, ("prompt_id", "name", "model_id", "embedding", "norm"),
                      key=("prompt_id", "model_id"), order="norm")


def embed_into_store(prompts: DataFrame, store: LatestRows, spec) -> None:
    """Embed the prompts the store does not hold yet and add their vectors."""
    todo = prompts.where(F.col("prompt").isNotNull()).select("prompt_id", "name", "prompt").dropDuplicates(["prompt_id"])
    if store.exists():
        done = store.history().where(F.col("model_id") == spec.model_id).select("prompt_id")
        todo = todo.join(done, "prompt_id", "left_anti")
    cleaned = todo.withColumn("prompt_clean", clean_prompt(F.col("prompt")))
    store.append(E.with_model(E.embed_last_token(cleaned, "prompt_clean", spec), spec))


def embed_community_prompts(spark: SparkSession, data_dir: str, spec=STAND_IN) -> DataFrame:
    """Embed every stored prompt into a vector store keyed by prompt and model."""
    store = prompt_vector_store(spark, fresh_dir(spark, "prompt-vectors"))
    embed_into_store(_prompts(spark, data_dir), store, spec)
    return store.read()


def semantic_search_communities(spark: SparkSession, data_dir: str, spec=STAND_IN,
                                k: int = 5) -> DataFrame:
    """Top-k prompts per query text by cosine, with the prompt rows.  Prompts are
    embedded once for each version of their table; later searches read the vectors."""
    corpus = E.with_model(E.embed_last_token(_clean_rows(spark, data_dir), "prompt_clean", spec), spec)
    corpus = materialize_once(corpus.select("prompt_id", "model_id", "embedding", "norm"),
                              f"prompt-vectors-{sha256(repr(spec.cache_key()).encode()).hexdigest()[:12]}",
                              table_path(data_dir, "prompt_rows"))
    q = read_table(spark, data_dir, "search_queries").where(F.col("text").isNotNull())
    qv = E.with_model(E.embed_last_token(q, "text", spec), spec)
    left = qv.select(F.col("query_id").alias("id"), "model_id", F.col("embedding").alias("vec"), "norm")
    right = corpus.select(F.col("prompt_id").alias("id"), "model_id", F.col("embedding").alias("vec"), "norm")
    hits = R.block_topk(left, right, k, "cosine")
    rows = _prompts(spark, data_dir).select(F.col("prompt_id").alias("right_id"), "name", "prompt")
    return hits.join(rows, "right_id").select(
        F.col("left_id").alias("query_id"), F.col("rank").cast("int"),
        F.col("right_id").alias("prompt_id"), "name", "prompt", "score")


def search_stored_records(spark: SparkSession, data_dir: str, spec=STAND_IN, path: str | None = None,
                          k: int = 5) -> DataFrame:
    """The five archived communities closest to each query text, with their records.

    Vectors are kept in ``path``, by default below the checkpoint folder, and later
    runs embed only records that are new or have changed."""
    vectors = TextVectors(spark, path or f"{checkpoint_root(spark)}/subpulse/record-vectors", spec)
    records = latest_community_records(_files(spark, data_dir)).drop("run_date", "size_class")
    return search_records(records, read_table(spark, data_dir, "search_queries").select("query_id", "text"), vectors, k)


def answer_queries(spark: SparkSession, data_dir: str, spec=STAND_IN, path: str | None = None,
                   model=CallableEncoderSpec("stand-in-md5", StandInAnswers)) -> DataFrame:
    """A language model's answer to each search query, given the records found for it.

    Answers are kept in ``path``, by default below the checkpoint folder, and later runs
    ask the model only prompts that are new or have changed."""
    answers = PromptAnswers(spark, path or f"{checkpoint_root(spark)}/subpulse/query-answers", model)
    return answer_from_hits(search_stored_records(spark, data_dir, spec),
                            read_table(spark, data_dir, "search_queries").select("query_id", "text"), answers)


def embed_posts(spark: SparkSession, data_dir: str, spec=STAND_IN) -> DataFrame:
    """One current vector for every post and comment of the dump."""
    store = PostVectors(spark, fresh_dir(spark, "post-vectors"), spec)
    store.add(read_table(spark, data_dir, "posts"))
    return store.read()
