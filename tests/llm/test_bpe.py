"""Test tree-reduction BPE encoding against tiktoken, and decoding with exact round trips."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from skyledger.llm import bpe_tree, settings
from skyledger.llm.bpe import SPLIT_PATTERN, decode_ids, encode_texts
from skyledger.llm.bpe_tree import BytePairCodec
from skyledger.llm.queries import byte_pair_round_trip
from skyledger.llm.splitting import split_text
from tests.llm.corpus import frame
from tests.support import sorted_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
no_deadline = hypothesis_settings(deadline=None)


def make_reference_encoder(codec: BytePairCodec):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_rank_file(
        settings.resolve_tokenizer_path(settings.BYTE_PAIR_RANKS), SPLIT_PATTERN
    )


@pytest.fixture(scope="module")
def expected_ids(codec):
    return make_reference_encoder(codec)


@no_deadline
@given(text=st.text() | st.text(" \n\t\x1c\x85\xa0'stle1é"))
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    ids = codec.encode(text)
    assert (
        ids.tolist() == expected_ids(text)
        and codec.decode(pa.array(ids)) == text.encode()
    )


@pytest.mark.parametrize(
    "unit", ["a", " ", "ab", "the", "=", "0", "é", "😀", "<|endoftext|>"]
)
def test_long_repeated_sequences_match_tiktoken(codec, expected_ids, unit):
    text = " " + unit * 3001
    ids = codec.encode(text)
    assert (
        ids.tolist() == expected_ids(text)
        and codec.decode(pa.array(ids)) == text.encode()
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    all_chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=SINGLE_BYTES, special_tokens={}
    )
    expected = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert not set(split_text(regex.compile(kind), all_chars)) ^ set(expected)


@pytest.mark.parametrize("character", ["\u088f", "\ua7ce", "\U00011de0", "\U000323b0"])
def test_recently_assigned_code_points_match_tiktoken(codec, expected_ids, character):
    text = f"a{character}'s 1{character}'t {character}\uffff."
    ids = codec.encode(text)
    assert (
        ids.tolist() == expected_ids(text)
        and codec.decode(pa.array(ids)) == text.encode()
    )


@pytest.mark.parametrize("seed", range(10))
def test_window_expansion_handles_random_merge_ranks(monkeypatch, seed):
    monkeypatch.setattr(bpe_tree, "MEMO_ENTRIES", 50)
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    codec = BytePairCodec(
        SINGLE_BYTES | {token: 256 + rank for rank, token in enumerate(tokens)},
        SPLIT_PATTERN,
    )
    texts = ["".join(rng.choices("ab", [1, seed + 1], k=size)) for size in range(200)]
    assert [codec.encode(text).tolist() for text in texts] == list(
        map(make_reference_encoder(codec), texts)
    )


@no_deadline
@given(parts=st.tuples(*[st.text("aehnt ").map(str.encode)] * 3))
def test_join_is_associative(codec, parts):
    first, second, third = map(codec.encode_bytes, parts)
    expected = codec.encode_bytes(b"".join(parts))
    assert (
        codec.join(codec.join(first, second), third)
        == codec.join(first, codec.join(second, third))
        == expected
    )


@pytest.mark.parametrize("ids", [[10**6], [-1], [1, None]])
def test_decode_rejects_unknown_token_ids(codec, ids):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array(ids))


def test_digests_match_tiktoken(spark, corpus_dir, expected_ids):
    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    docs = sorted_rows(
        pq.read_table(f"{corpus_dir}/documents.parquet"), "doc_id", "text"
    )
    assert sorted_rows(byte_pair_round_trip(spark, corpus_dir)) == [
        (id_, *compute_digests(text or "")) for id_, text in docs
    ]


def test_encodes_and_decodes_columns_in_separate_steps(spark, codec):
    docs_df = frame(
        spark, "documents", [(None, "héllo wörld"), (1, None), (2, ""), (2, "")]
    )
    decoded_df = decode_ids(encode_texts(docs_df, codec), codec)
    assert decoded_df.columns == docs_df.columns
    assert sorted_rows(decoded_df, "doc_id", "decoded") == [
        (None, "héllo wörld".encode()),
        (1, b""),
        (2, b""),
        (2, b""),
    ]
    assert sorted_rows(
        decode_ids(spark.sql("SELECT cast(NULL AS array<int>) AS token_ids"), codec),
        "decoded",
    ) == [(b"",)]
