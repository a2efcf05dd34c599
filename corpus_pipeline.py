"""Convert raw documents to token IDs: filter toxic text, deduplicate, mix sources and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input directory. Every stage
except the last preserves the ``documents`` schema.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedhouse.llm import queries
from feedhouse.llm.exact_dedup import drop_exact_duplicates
from feedhouse.llm.mixing import apply_mix, plan_mix
from feedhouse.llm.near_dedup import drop_near_duplicates
from feedhouse.llm.near_links import SimilarityConfig
from feedhouse.llm.toxicity import drop_toxic
from feedhouse.session import start_local_session, start_session
from feedhouse.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on labelled documents and drop documents scoring 0.3 or more."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, queries.train_without_held_out(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity; keep the smallest ID in each."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source to match its target weight."""
    return apply_mix(docs, plan_mix(docs, queries.rotating_weights(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE token IDs, with digests of the IDs and decoded text."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    args = parser.parse_args(argv)
    spark = start_local_session(args.local) if args.local else start_session()
    run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
