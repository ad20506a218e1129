"""Build a tokenised training mix from raw documents: language filtering, near-deduplication, mixing and encoding.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where TABLES contains ``documents.parquet`` and OUTPUT
must not already exist. Each stage's output is materialised to shared storage as Parquet and read by the next stage.
A stage's intermediate files are deleted as soon as its output is written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.runtime import read_table
from skyledger.llm.stages import (
    keep_known_languages,
    keep_one_of_each_group,
    mix_to_weights,
    tokenise,
)
from skyledger.operators.reuse import materialise, releasing_intermediates
from skyledger.session import build_session

STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages and return each document's token IDs, once per occurrence in the training mix."""
    documents_df = read_table(spark, tables_dir, "documents")
    for stage_name, stage in STAGES:
        with releasing_intermediates():
            documents_df = materialise(
                stage(spark, documents_df, tables_dir), stage_name, keep=True
            )
    return documents_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
