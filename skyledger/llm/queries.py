"""Queries that run each operator with production parameters on a full table from the dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import settings
from skyledger.llm.archive import read_archive_inventory, archive_pages
from skyledger.llm.cosine_links import link_embeddings
from skyledger.llm.language import identify_languages, train_language_model
from skyledger.llm.lattice import PieceModel
from skyledger.llm.likelihood import score_texts
from skyledger.llm.mixing import cyclic_weights, plan_mix
from skyledger.llm.nearest import nearest_by_inner_product
from skyledger.llm.runtime import in_fold, read_table, repartition_if_small
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.stages import tokenise
from skyledger.llm.style_tree import extract_main_text
from skyledger.llm.urls import apply_url_rules, create_rule_table
from skyledger.operators.reuse import new_scratch_path


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with source weights cycling 1, 2, 3."""
    weights = cyclic_weights(settings.SOURCE_WEIGHT_CYCLE)
    return plan_mix(
        read_table(spark, sf_dir, "documents"),
        weights,
        settings.BUDGET_FRACTION,
        settings.MAX_COPIES,
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files in a new directory on shared storage, then read back their inventory."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(
        read_table(spark, sf_dir, "pages"), archive_dir, settings.MIN_REVISIT_BYTES
    )
    return read_archive_inventory(spark, archive_dir)


def lattice_likelihood(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under whole-word and subword lattice models, with a 10% holdout."""
    model = PieceModel.from_sentencepiece(
        settings.resolve_tokenizer_path(settings.PIECE_VOCABULARY, tokenizer_dir)
    )
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    return score_texts(docs, model, in_fold("doc_id", *settings.SCORING_FOLD))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link same-label embeddings by cosine similarity and return each one's link count, component and keep flag."""
    return link_embeddings(
        read_table(spark, sf_dir, "embeddings"), settings.MIN_COSINE, label_col="label"
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    groups = near_duplicate_groups(
        docs,
        shingle_words=settings.SHINGLE_WORDS,
        max_distance=settings.MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def forest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % settings.QUERY_ID_STEP == 0)
    return nearest_by_inner_product(embeddings, queries, settings.NEIGHBOURS)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page URL. Unmatched URLs are allowed."""
    return apply_url_rules(
        read_table(spark, sf_dir, "pages"), create_rule_table(spark, settings.URL_RULES)
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(repartition_if_small(read_table(spark, sf_dir, "pages")))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, with 25% held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold("doc_id", *settings.LANGUAGE_FOLD)
    predictions = identify_languages(
        repartition_if_small(docs), train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_pair_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return tokenise(
        spark, read_table(spark, sf_dir, "documents"), sf_dir, tokenizer_dir
    ).drop("token_ids")
