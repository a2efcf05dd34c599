"""Synthetic corpora and reference implementations shared by the corpus tests."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from feedhouse.session import create_small_dataframe
from tests.support import sample_dir

DOCUMENTS = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row node size kept ids member digest copies lot identity capture".split()
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable, schema=DOCUMENTS, parts=3) -> DataFrame:
    return create_small_dataframe(spark, rows, DataType.fromDDL(schema)).repartition(
        parts
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def generate_text(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    syllables = "an be co du el fa gi ho in ju ka le mo nu or pa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def get_min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "oNE"),
    (5, "oNE"),
    (5, "another text under the same id"),
    (None, "a text without an id"),
    (None, "one"),
    (-7, "É é İ ß ΑΣ 漢字 🙂 é a b c\x00d \x01 <|endoftext|>"),
    (2**62, "It's  they'll\n\n 'tis 12,345.6 x'S 's's ''d   "),
    (8, generate_text(60_000, "long")),
    (9, "ab" * 40_000),
]
