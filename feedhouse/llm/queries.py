"""Predefined corpus queries over a directory of input tables, each taking ``(spark, data_dir)``.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Where a job's full output is large, its query returns digests instead, which are cheap to store and
compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    length,
    row_number,
    sha2,
    size,
    transform,
)

from feedhouse.llm import bpe
from feedhouse.llm.embedding_dedup import embedding_duplicates
from feedhouse.llm.exact_dedup import exact_duplicates
from feedhouse.llm.main_text import extract_main_text
from feedhouse.llm.mixing import plan_mix
from feedhouse.llm.near_dedup import near_duplicates
from feedhouse.llm.near_links import SimilarityConfig
from feedhouse.llm.secret_rules import RULE_KINDS
from feedhouse.llm.secret_scan import scan_secrets, train_secret_tagger
from feedhouse.llm.token_shards import read_token_shards, write_token_shards
from feedhouse.llm.tokenizing import TextEncoder
from feedhouse.llm.toxicity import (
    REJECT_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from feedhouse.llm.vocabulary import Vocabulary
from feedhouse.sources.scratch import work_folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of rule matches.

    Rule spans cover the whole regex match, so an assignment's span includes the key name.
    """
    documents = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scan_secrets(
        documents, train_secret_tagger(documents), whole_matches=True
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ],
        sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on four-word shingles."""
    similarity = SimilarityConfig(shingle_words=4, threshold=0.8)
    return near_duplicates(read_table(spark, data_dir, "documents"), similarity)


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, and read back each document's location and checksum."""
    shard_dir = work_folder(spark, "tokens")
    encoder = TextEncoder(tokenizer_file(WORD_TOKENIZER))
    write_token_shards(
        read_table(spark, data_dir, "documents"), encoder, shard_dir, END_OF_DOCUMENT
    )
    return (
        read_token_shards(spark, shard_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix as large as the corpus."""
    documents = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(documents, rotating_weights(documents)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity threshold of 0.9."""
    return embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding 25% out of training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    model = train_without_held_out(documents, read_table(spark, data_dir, "labels"))
    predicted = (col("score") >= REJECT_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def train_without_held_out(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the 25% holdout set."""
    return train_toxicity_model(documents, labels.filter(~_is_held_out()))


def rotating_weights(documents: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3 round-robin to the sources in code point order, nulls last."""
    # The unpartitioned window is safe because it processes only one row per source.
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        documents.select("source").distinct().withColumn("weight", source_idx % 3 + 1)
    )


def encode_and_decode(documents: DataFrame) -> DataFrame:
    """Return each row's byte-level BPE ``ids``, token count, and ID and decoded-byte digests."""
    vocabulary = Vocabulary.from_file(tokenizer_file(BYTE_VOCABULARY))
    return bpe.encode(documents, vocabulary, also_decode=True).select(
        "doc_id",
        (length("ids") / bpe.TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
