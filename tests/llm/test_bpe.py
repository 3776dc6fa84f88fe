from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm import corpus
from wardlens.llm import bpe, jobs
from wardlens.session import create_small_df

BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary(spark):
    return jobs.load_vocabulary(spark)


def build_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def reference_encode_piece(piece: bytes, ranks) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([value]) for value in piece]
    while pairs := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_ties_merge_leftmost_first():
    assert bpe.encode_piece(b"aaaaa", BYTE_RANKS | {b"aa": 256}) == [256, 256, 97]


@settings(max_examples=300, deadline=None)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_segment_tree_merge_matches_linear_scan(piece, tokens):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert bpe.encode_piece(piece.encode(), ranks) == reference_encode_piece(
        piece.encode(), ranks
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    expected = bytes(build_reference_encoder(BYTE_RANKS, kind)(all_chars)).decode()
    assert not set(bpe.split_pieces(all_chars, regex.compile(kind))) ^ set(expected)


def test_pattern_with_capture_groups_returns_full_matches():
    assert bpe.split_pieces("it's", regex.compile(r"'(s|t)|\p{L}+")) == ["it", "'s"]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    long_texts = [
        "ab" * 50_000,
        " " * 20_000 + "x",
        corpus.generate_random_text(1, 20_000),
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *long_texts,
        "<|endoftext|>",
        "again",
        "again",
        "a\u088f's",
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, texts, [None] * len(texts))
    )
    docs = docs.withColumn("token_ids", F.lit("replaced"))
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    reference_encode = build_reference_encoder(vocabulary.ranks)
    actual = result.collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.token_ids == reference_encode(row.text or "")
        assert row.decoded == (row.text or "").encode()
    corpus.assert_conflicting_columns_preserved(result)


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [-1], [256], [10**6], [255]]
    tokens_df = create_small_df(
        spark, enumerate(token_id_lists), "n int, token_ids array<int>"
    )
    decoded = bpe.decode(tokens_df, bpe.Vocabulary(BYTE_RANKS)).orderBy("n").collect()
    assert [row.decoded for row in decoded] == [b"hi", b"", *[None] * 5, b"\xff"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded = bpe.encode(corpus.documents(spark, []), vocabulary)
    assert bpe.decode(encoded, vocabulary).collect() == []


def test_job_digests_match_tiktoken(spark, small, vocabulary):
    encode = build_reference_encoder(vocabulary.ranks)
    expected = set()
    for doc in corpus.read_parquet_rows(small, "documents"):
        token_ids = encode(doc["text"])
        joined_ids = ",".join(map(str, token_ids))
        digests = (
            sha256(text.encode()).hexdigest() for text in (joined_ids, doc["text"])
        )
        expected.add((doc["doc_id"], len(token_ids), *digests))
    assert set(rows(jobs.token_digests(spark, str(small)))) == expected
