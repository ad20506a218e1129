"""Helpers for building small test corpus tables. All texts, URLs and vectors are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na mi ro".split(),
    "sv": "sk ör äng str ve ll da ös".split(),
    "zh": "ши жа ко ня ст во ра ё".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """a b block blocks chance component_id content copies decoded fingerprint held_out host id identity layout
    length node number origin page path payload rank rows rule score shard site size slab target token_ids unit value
    vector verdict word _salt _identity _unit""".split()


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named schema; missing trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def frame(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``rows``, with an extra column for every name that the operators use internally."""
    return spark.createDataFrame(table(name, rows)).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_tables(output_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all three tables as Parquet; those missing from ``rows_by_table`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_reference_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def generate_text(seed: Hashable, num_words: int, language: str = "ka") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def brute_force_components(
    ids: Sequence[int], adjacency: Sequence[Sequence[bool]]
) -> list[int]:
    """Return the smallest ID in each row's connected component."""
    component_ids: dict[int, int] = {}
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += [
                    other
                    for other, linked in enumerate(adjacency[node])
                    if linked and other not in component_ids
                ]
    return [component_ids[node] for node in range(len(ids))]
