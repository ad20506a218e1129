"""Fixtures for the sample, edge-case and empty corpus directories."""

import math

import pytest

from tests.llm.corpus import SYLLABLES, generate_text, write_tables


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    languages = list(SYLLABLES) * 12
    documents = [
        (n, generate_text(n, 30 + 7 * n, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(languages)
    ]
    edge_case_texts = [
        None,
        "",
        " \t\n",
        "12 34 !!",
        "ONE",
        "one",
        "a\x00b\u00a0c\x1cd",
        "x" * 5000,
        documents[0][1],
    ]
    documents += [
        (100 + n, text, None if n % 2 else "ka", None if n % 3 else "é")
        for n, text in enumerate(edge_case_texts)
    ]
    documents.append((-7, generate_text("long", 40_000), "ka", "s0"))
    urls = [
        None,
        "",
        "net/",
        "http://NET/",
        "http://a.net",
        "x://b.Example.net/en/?q=/de/",
        "http://example.net:80/",
    ]
    urls += [
        "http://notexample.com/de/",
        "http://example.com/de",
        "http://a.org/fr/://b.net/",
        "://#x",
        "h://.net/\n",
    ]
    htmls = [
        None,
        "",
        "<p>é</p>",
        "<p>é</p>",
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        "<p>" + "long " * 100_000,
    ]
    pages = [(5 - n, url, htmls[n % len(htmls)]) for n, url in enumerate(urls)]
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0],
        [1, 0],
        [9, 1],
        [9, 2.5],
        [1, 0, 0],
    ]
    vectors += [[3e38, 0], [1e-44, 0], [-1, 0]]
    embeddings = [
        (20 * n + (label or 0), vector, label)
        for n, vector in enumerate(vectors)
        for label in (None, 1, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        documents=documents,
        pages=pages,
        embeddings=embeddings,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so that a test can check which rows would share a task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
