import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, rows, run_sql
from tests.llm import corpus
from wardlens.llm import chunking, jobs, jobs_sql
from wardlens.llm.chunking import ChunkedText, ChunkCache, find_chunk_boundaries
from wardlens.llm.infill import InfillConfig, fill_in_middle, restore_text

UNIT_PATTERNS = {
    "code points": r"(?s).",
    "words": r"(?a)\S+\s*|\s+",
    "lines": r".*\n|.+",
}


def reference_infill(
    doc_id: int | None, text: str | None, config: InfillConfig
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_ints = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(map(text.__contains__, config.markers))
        or random_ints[2] % 100 >= config.percent
    ):
        return doc_id, text, "plain", len(units), None, None
    start, stop = sorted(value % (len(units) + 1) for value in random_ints[:2])
    parts = ["".join(part) for part in (units[:start], units[stop:], units[start:stop])]
    marked_parts = dict(zip("psm", map(str.__add__, config.markers, parts)))
    form = "spm" if random_ints[3] % 100 < config.suffix_first_percent else "psm"
    return (
        doc_id,
        "".join(map(marked_parts.get, form)),
        form,
        len(units),
        len(parts[0]),
        len(parts[2]),
    )


def test_chunk_boundaries_match_rolling_hash_and_respect_size_limits():
    text = corpus.generate_random_text(1, 60_000).encode() + b"a" * 20_000
    expected = [0]
    rolling_hash = 0
    gear_table = chunking._GEAR_TABLE.tolist()
    for end, byte in enumerate(text, start=1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**32
        size = end - expected[-1]
        is_boundary = (
            rolling_hash >> 32 - chunking.BOUNDARY_BITS == 0
            and size >= chunking.MIN_CHUNK_BYTES
        )
        if is_boundary or size == chunking.MAX_CHUNK_BYTES or end == len(text):
            expected.append(end)
    assert find_chunk_boundaries(text) == expected and find_chunk_boundaries(b"") == [0]


def test_shared_passage_hits_cache_at_different_offset():
    cache = ChunkCache("words")
    passage = corpus.generate_random_text(1, 5_000)
    ChunkedText(passage.encode(), cache)
    n_chunks = cache.misses
    shifted = ChunkedText(
        f"{corpus.generate_random_text(2, 7)} é {passage} the end".encode(), cache
    )
    assert shifted.n_units == 5_010 and n_chunks > 30 and cache.hits >= n_chunks - 3


@settings(max_examples=60, deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from(list(UNIT_PATTERNS)),
    st.booleans(),
)
def test_locate_returns_correct_offsets_despite_hash_collisions(
    rng, unit, force_collisions
):
    cache = ChunkCache(unit, 3_000, (lambda chunk: 0) if force_collisions else hash)
    text = "".join(
        rng.choices("aé日😀 \n", [rng.random() ** 4 for _ in range(6)], k=900)
    )
    for variant in (text, "x " + text):
        units, chunked = re.findall(UNIT_PATTERNS[unit], variant), ChunkedText(
            variant.encode(), cache
        )
        assert chunked.n_units == len(units)
        near_boundaries = {
            n + delta for n in chunked.units_before for delta in (-1, 0, 1)
        }
        for n in near_boundaries & set(range(len(units) + 1)):
            prefix = "".join(units[:n])
            assert chunked.locate(n) == (len(prefix.encode()), len(prefix))
    assert sum(len(content) for content, _ in cache.entries.values()) <= 3_000


@pytest.mark.parametrize(
    "infill",
    [
        InfillConfig(),
        InfillConfig(100, 50, "words", ("«pre»", "«suf»", "«mid»"), 7),
        InfillConfig(unit="lines"),
    ],
    ids=lambda config: config.unit,
)
def test_edge_case_rows_match_reference_and_round_trip(spark, infill):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a <M> b",
        "«suf»",
        "<<P<S<M",
        "P>S>M>",
        " two\nlines \n",
    ] * 8
    docs = [*enumerate(texts), (None, "no id at all"), *[(500, "a repeated row")] * 2]
    docs += [
        (501, corpus.generate_random_text(1, 200_000, "abé😀\n")),
        (502, "é" * 50_000),
    ]
    df = corpus.with_conflicting_columns(
        corpus.documents(spark, *list(zip(*docs))[::-1])
    )
    result = fill_in_middle(
        df.withColumns({"_cuts": F.lit(1), "form": F.lit(2)}), infill
    )

    actual = rows(
        result.select(
            "doc_id", "text", "form", "n_units", "prefix_chars", "middle_chars"
        )
    )
    assert Counter(actual) == Counter(reference_infill(*doc, infill) for doc in docs)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    restored = rows(
        result.select(
            "doc_id", restore_text(F.col("text"), F.col("form"), infill), "_cuts"
        )
    )
    assert Counter(restored) == Counter(
        (doc_id, text or "", 1) for doc_id, text in docs
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_invalid_utf8_is_restored_byte_for_byte(spark):
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8 = b"\x80ab\xff\xc3 \xf0\x9f<" * 5
    docs = spark.range(40).select(
        F.col("id").alias("doc_id"), F.lit(invalid_utf8).alias("text")
    )
    result = fill_in_middle(docs.withColumn("text", F.col("text").cast("string")))
    restored = result.select(restore_text(F.col("text"), F.col("form")).cast("binary"))
    assert rows(restored) == [(invalid_utf8,)] * 40


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<b>"), ("##", "s", "m"), ("ab", "bc", "d")]
)
def test_overlapping_markers_are_rejected(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillConfig(markers=markers)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(corpus.documents(spark, [])).collect() == []


def test_job_matches_reference_sql_in_one_pass_without_shuffle(spark, medium):
    result = jobs.infill_digests(spark, str(medium))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert_tables_equal(result, run_sql(medium, jobs_sql.INFILL_DIGESTS))
