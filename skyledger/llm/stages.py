"""Pipeline stages that transform the ``documents`` table into a tokenised training mix.

Each stage takes the session, the previous stage's output and the dataset directory. All but the last return
rows of ``docs`` with all their columns. See the underlying operators for edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import settings
from skyledger.llm.bpe import SPLIT_PATTERN, encode_texts
from skyledger.llm.bpe_tree import BytePairCodec
from skyledger.llm.language import filter_by_language, train_language_model
from skyledger.llm.mixing import cyclic_weights, mix_sources
from skyledger.llm.runtime import in_fold, repartition_if_small
from skyledger.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels in ``docs`` and drop documents that match no known language.

    Documents are dropped if they contain no letters or score below the confidence threshold. Unlabelled documents
    are classified like the rest, but if no document is labelled, the result is empty.
    """
    model = train_language_model(
        docs.filter(~in_fold("doc_id", *settings.LANGUAGE_FOLD))
    )
    return filter_by_language(
        repartition_if_small(docs), model, settings.MIN_LANGUAGE_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(
        repartition_if_small(docs),
        shingle_words=settings.SHINGLE_WORDS,
        max_distance=settings.MAX_BIT_DISTANCE,
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their ``doc_id``."""
    return mix_sources(
        docs,
        cyclic_weights(settings.SOURCE_WEIGHT_CYCLE),
        settings.BUDGET_FRACTION,
        settings.MAX_COPIES,
    )


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``.

    The digests are computed over the comma-separated decimal token ids and the decoded bytes, respectively.
    """
    ranks_path = settings.resolve_tokenizer_path(
        settings.BYTE_PAIR_RANKS, tokenizer_dir
    )
    codec = BytePairCodec.from_rank_file(ranks_path, SPLIT_PATTERN)
    return encode_texts(
        repartition_if_small(docs).select("doc_id", "text"),
        codec,
        decoded_col="decoded",
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
