from collections import Counter
from fractions import Fraction
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm import corpus
from tests.sessions import NO_COALESCE_CONF
from wardlens.llm import jobs, mixing
from wardlens.session import settings, create_small_df

SCHEMA = "doc_id long, source string, text string"


def collect_source_targets(spark, sizes: dict, weight, **config_kwargs) -> dict:
    sizes_df = create_small_df(spark, sizes.items(), "source string, size long")
    targets = mixing.compute_source_targets(
        sizes_df, weight, mixing.MixConfig(**config_kwargs)
    )
    return {row.source: row.target for row in targets.collect()}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order, the weights are B 5, a 2, é 1, null 5. Of the 1,500-word budget,
    # B is capped at 20 and then null at 580; the remaining 900 are split 2:1.
    sizes = {"a": 400, "B": 10, "é": 300, None: 290}
    actual = collect_source_targets(spark, sizes, mixing.cycle_weights([5, 2, 1]))
    assert actual == pytest.approx({"B": 20, None: 580, "a": 600, "é": 300})


def test_unweighted_and_empty_sources_get_zero_target_even_if_budget_is_unmet(spark):
    weight = F.when(F.col("source") != "off", 1)
    actual = collect_source_targets(spark, {"on": 10, "off": 90, "empty": 0}, weight)
    assert actual == {"on": 20, "off": 0, "empty": 0}


def test_blocks_are_apportioned_by_highest_quotient(spark):
    targets = {1: 53, 2: 24, 3: 24, 4: 99}
    max_blocks = {1: 99, 2: 99, 3: 99, 4: 3}
    allocated = Counter()
    expected = []
    for position in range(40):
        eligible = [
            source for source in targets if allocated[source] < max_blocks[source]
        ]
        selected = max(
            eligible,
            key=lambda source: Fraction(targets[source], 2 * allocated[source] + 1),
        )
        expected.append((selected, allocated[selected], position // 7, position % 7))
        allocated[selected] += 1
    source_rows = [
        (source, float(targets[source]), max_blocks[source]) for source in targets
    ]
    with settings(spark, NO_COALESCE_CONF):
        sources_df = create_small_df(
            spark, source_rows, "source_no int, target double, bids long"
        )
        assert sorted(rows(mixing.apportion_blocks(sources_df, 40, 7))) == sorted(
            expected
        )


def test_edge_case_rows_are_planned_and_mixed(spark):
    input_rows = [(n, "hot", corpus.generate_random_text(n, 30)) for n in range(20)]
    input_rows += [(50, None, "one\ttwo\nthree  four ")] * 3 + [
        (None, "long", corpus.generate_random_text(99, 20_000))
    ]
    input_rows += [
        (60, "blank", None),
        (60, "blank", None),
        (61, "blank", ""),
        (62, "hot", " \n"),
    ]
    docs = corpus.with_conflicting_columns(create_small_df(spark, input_rows, SCHEMA))
    config = mixing.MixConfig(block_words=4, shard_blocks=1_000)
    mix = mixing.plan_mix(docs, mixing.cycle_weights([5, 2, 1]), config)

    plan = mix.documents.drop("document").toPandas().fillna({"source": "null"})
    assert len(plan) == len(input_rows)
    per_source = plan.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert per_source.target.to_dict() == {
        "blank": 0,
        "hot": 1200,
        "long": 29_694,
        "null": 24,
    }
    assert (per_source.taken == per_source.target).all()

    blocks_per_shard = (
        mix.quotas.groupBy("shard").sum("n_blocks").orderBy("shard").collect()
    )
    assert [row[1] for row in blocks_per_shard] == [1_000] * 7 + [730]
    words_per_block = rows(mix.pieces.groupBy("shard", "slot").sum("n_words"))
    assert Counter(n_words for *_, n_words in words_per_block) == {
        4: 7_729,
        29_694 % 4: 1,
    }

    mixed = mixing.apply_mix(docs, mix)
    text_by_id = {doc_id: text for doc_id, _, text in input_rows}
    word_counts = Counter()
    for row in mixed.collect():
        assert text_by_id[row.doc_id].startswith(row.text)
        word_counts[row.source or "null"] += len(row.text.split())
    assert word_counts == Counter(per_source.taken.to_dict())
    assert mixed.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(mixed)
    corpus.assert_no_python_udfs(mixed)


def test_written_shards_match_reference_sainte_lague_allocation(spark, tmp_path):
    input_rows = [
        (n, "abc"[n % 3], corpus.generate_random_text(n, 5 + n % 60))
        for n in range(150)
    ]
    docs = create_small_df(spark, input_rows, SCHEMA)
    config = mixing.MixConfig(block_words=50, shard_blocks=16)
    mix = mixing.plan_mix(docs, mixing.cycle_weights([5, 2, 1]), config)
    mixing.write_shards(docs, mix, f"{tmp_path}/shards")
    mixing.apply_mix(docs, mix).write.parquet(f"{tmp_path}/whole")

    targets = dict(rows(mix.documents.select("source", "target").distinct()))
    remaining = {source: int(targets[source] + 0.5) for source in targets}
    allocated = Counter()
    expected = []
    while eligible := [source for source in targets if remaining[source] > 0]:
        selected = max(
            eligible, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        expected.append(
            (*divmod(len(expected), 16), selected, min(remaining[selected], 50))
        )
        allocated[selected], remaining[selected] = (
            allocated[selected] + 1,
            remaining[selected] - 50,
        )

    def read_rows(output_dir):
        return pq.read_table(
            sorted(output_dir.glob("*.parquet")), partitioning=None
        ).to_pylist()

    actual = []
    words_by_source = {source: [] for source in targets}
    for shard in range(len(list(tmp_path.glob("shards/shard=*")))):
        shard_rows = read_rows(tmp_path / "shards" / f"shard={shard}")
        for (slot, source), block in groupby(
            shard_rows, lambda row: (row["slot"], row["source"])
        ):
            words_by_source[source] += (
                block_words := " ".join(row["text"] for row in block).split()
            )
            actual.append((shard, slot, source, len(block_words)))
    assert actual == expected and actual[-1][0] > 5

    mixed_rows = read_rows(tmp_path / "whole")
    for source in targets:
        source_texts = [row["text"] for row in mixed_rows if row["source"] == source]
        assert " ".join(source_texts).split() == words_by_source[source]
    assert all(
        previous["doc_id"] != current["doc_id"]
        for previous, current in pairwise(mixed_rows)
    )
    assert {row["source"] for row in mixed_rows[:20]} == set(targets)


def test_small_sources_meet_targets_under_skew(spark):
    sizes = {"one word": 1, "tiny": 100, "over a block": 700, "light": 900}
    input_rows = [
        (n, source, corpus.generate_random_text(n, size))
        for n, (source, size) in enumerate(sizes.items())
    ]
    hot_source_df = spark.range(10, 4_010).select(
        "id", F.lit("hot"), F.lit("word " * 1_000)
    )
    docs = create_small_df(spark, input_rows, SCHEMA).union(hot_source_df)
    mix = mixing.plan_mix(docs, F.when(F.col("source") == "light", 1e-5).otherwise(1))

    planned_counts = dict(rows(mix.documents.groupBy("source").sum("taken")))
    assert planned_counts.pop("hot") == pytest.approx(1.5 * 4_001_701 - 1_662, abs=0.5)
    assert planned_counts == {
        "one word": 2,
        "tiny": 200,
        "over a block": 1_400,
        "light": 60,
    }
    word_counts = Counter()
    for row in mixing.apply_mix(docs, mix).where("source != 'hot'").collect():
        word_counts[row.source] += len(row.text.split())
    assert word_counts == planned_counts


@pytest.mark.parametrize("given", [[], [(1, "a", None)]], ids=["no rows", "no words"])
def test_corpus_without_words_produces_empty_mix(spark, given):
    docs = create_small_df(spark, given, SCHEMA)
    mix = mixing.plan_mix(docs, F.lit(1))
    assert [row.taken for row in mix.documents.collect()] == [0] * len(given)
    assert mixing.apply_mix(docs, mix).collect() == []


def test_job_meets_targets_and_is_independent_of_partitioning(spark, small):
    result = jobs.mix_sources(spark, str(small))
    plan = result.toPandas()
    docs = corpus.read_parquet_rows(small, "documents")
    sizes = {doc["doc_id"]: len(doc["text"].split()) for doc in docs}
    assert dict(zip(plan.doc_id, plan["size"])) == sizes
    assert plan.taken.between(0, 2 * plan["size"]).all()
    assert plan.groupby("source").target.max().sum() == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for _, source_plan in plan.groupby("source"):
        assert source_plan.taken.sum() == pytest.approx(
            source_plan.target.max(), rel=0.01
        )
        assert (source_plan.taken % source_plan["size"] > 0).sum() <= 1
    with settings(spark, NO_COALESCE_CONF):
        assert rows(jobs.mix_sources(spark, str(small))) == rows(result)
