"""All sites and verdicts in this file are synthetic."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm import corpus
from wardlens.llm import jobs, url_filter
from wardlens.llm.url_filter import ALLOW, BLOCK, MiningConfig
from wardlens.session import create_small_df

LABELS_SCHEMA = "url string, verdict string"


@pytest.fixture(scope="module")
def no_rules(spark):
    return url_filter.mine_rules(create_small_df(spark, [], LABELS_SCHEMA))


def test_longest_matching_site_rule_takes_precedence(spark, no_rules):
    expected = [
        (
            "http://WWW.Example.ORG/es/1?a=/b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/15#top",
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?x=/es/", "example.org", "", None, ALLOW),
        ("://com/de/x\ny", "com", "/de/x\ny", "com/de/", BLOCK),
        ("a://É.com:80/de/?u=http://b.org/", "É.com:80", "/de/", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    pages_df = create_small_df(spark, [row[:1] for row in expected], "url string")
    pages_df = corpus.with_conflicting_columns(pages_df).withColumn(
        "verdict", F.lit("replaced")
    )
    classified_df = url_filter.classify_urls(pages_df, no_rules, jobs.SITE_RULES)
    actual = rows(classified_df.select("url", "host", "path", "rule", "verdict"))
    assert sorted(actual, key=str) == sorted(expected, key=str)
    corpus.assert_conflicting_columns_preserved(classified_df)
    corpus.assert_no_python_udfs(classified_df)


@pytest.mark.parametrize("tree_tokens", [8, 3, 0])
def test_mined_rules_and_verdicts_match_brute_force(spark, tree_tokens):
    rng = random.Random(3)
    words = ["free", "bets", "news", "shop", "wiki", "pills"]
    samples = []
    for _ in range(400):
        tokens = set(rng.sample(words, rng.randint(1, 4)))
        is_blocked = (
            {"free", "bets"} <= tokens or "pills" in tokens and rng.random() < 0.9
        )
        samples.append((tokens, BLOCK if is_blocked else ALLOW))
    candidate_rules = {}
    for verdict in (ALLOW, BLOCK):
        for itemset in (
            itemset for n in range(1, 5) for itemset in combinations(sorted(words), n)
        ):
            matched_labels = [
                label for tokens, label in samples if set(itemset) <= tokens
            ]
            if (
                support_count := matched_labels.count(verdict)
            ) >= 8 and support_count / len(matched_labels) >= 0.6:
                candidate_rules[itemset, verdict] = (
                    support_count / len(matched_labels),
                    support_count / 400,
                )
    expected = {
        (itemset, verdict): metrics
        for (itemset, verdict), metrics in candidate_rules.items()
        if not any(
            set(other_itemset) < set(itemset)
            and other_verdict == verdict
            and other_metrics[0] >= metrics[0]
            for (other_itemset, other_verdict), other_metrics in candidate_rules.items()
        )
    }

    urls = [("http://1/" + "-".join(tokens), verdict) for tokens, verdict in samples]
    labelled_df = create_small_df(
        spark, [*urls, ("http://1/free", None)], LABELS_SCHEMA
    ).repartition(3)
    config = MiningConfig(min_support=0.02, min_confidence=0.6, tree_tokens=tree_tokens)
    rules_df = url_filter.mine_rules(labelled_df, config)
    assert expected == {
        (tuple(token[5:] for token in row.antecedent), row.verdict): (
            row.confidence,
            row.support,
        )
        for row in rules_df.collect()
    }
    assert expected[("bets", "free"), BLOCK][0] == 1

    for row in url_filter.classify_urls(
        labelled_df, rules_df, default="unsure"
    ).collect():
        path_tokens = set(re.findall("[a-z]+", row.path))
        matched_rules = [
            (*metrics, label)
            for (itemset, label), metrics in expected.items()
            if set(itemset) <= path_tokens
        ]
        assert row.verdict == max(matched_rules, default=["unsure"])[-1]


def test_long_repeated_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://spam.example/" + corpus.generate_random_text(1, 3_000).replace(
        " ", "/"
    )
    labelled_df = create_small_df(
        spark, [(url, BLOCK), ("http://fine.example/", ALLOW)] * 5, LABELS_SCHEMA
    )
    classified_df = url_filter.classify_urls(
        labelled_df, url_filter.mine_rules(labelled_df), default="unsure"
    )
    assert rows(classified_df.select("url", "verdict")) == rows(labelled_df)


def test_long_url_with_conflicting_labels_yields_only_single_token_rules(spark):
    url = "http://spam.example/" + corpus.generate_random_text(1, 1_000).replace(
        " ", "/"
    )
    rules_df = url_filter.mine_rules(
        create_small_df(spark, [(url, BLOCK)] * 19 + [(url, ALLOW)], LABELS_SCHEMA)
    )
    assert rows(rules_df.select(F.size("antecedent"), "confidence").distinct()) == [
        (1, 0.95)
    ]


def test_finds_predictive_pair_among_individually_uninformative_tokens(spark):
    base_url = "http://1/" + "/".join(
        f"a{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"
    )
    urls = [
        (f"{base_url}/x/y", BLOCK),
        (f"{base_url}/x", ALLOW),
        (f"{base_url}/y", ALLOW),
        (base_url, ALLOW),
    ]
    (rule,) = url_filter.mine_rules(
        create_small_df(spark, urls * 5, LABELS_SCHEMA)
    ).collect()
    assert (rule.antecedent, rule.verdict, rule.support) == (
        ["path:x", "path:y"],
        BLOCK,
        0.25,
    )


def test_urls_without_frequent_tokens_do_not_lower_support_threshold(spark):
    single_token_urls = [
        (f"http://1/{word}", verdict) for word in "xy" for verdict in (ALLOW, BLOCK)
    ]
    urls = single_token_urls * 3 + [("http://1/x/y", BLOCK)] + [(None, ALLOW)] * 80
    assert (
        url_filter.mine_rules(create_small_df(spark, urls, LABELS_SCHEMA)).collect()
        == []
    )


def test_empty_input_returns_no_rules_or_verdicts(spark, no_rules):
    assert no_rules.collect() == []
    assert (
        url_filter.classify_urls(
            create_small_df(spark, [], LABELS_SCHEMA), no_rules
        ).collect()
        == []
    )


def test_job_generalizes_site_rules_to_unlisted_sites(spark, medium):
    classified_pdf = jobs.judge_page_urls(spark, str(medium)).toPandas()
    assert classified_pdf.page_id.is_unique and len(classified_pdf) == len(
        corpus.read_parquet_rows(medium, "pages")
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in jobs.SITE_RULES}
    matched_pdf = classified_pdf[classified_pdf.rule.notna()]
    unmatched_pdf = classified_pdf[classified_pdf.rule.isna()]
    assert (matched_pdf.verdict == matched_pdf.rule.map(verdict_by_rule)).all()
    assert set(unmatched_pdf.verdict[unmatched_pdf.path.str.startswith("/fr/")]) == {
        ALLOW
    }
    assert BLOCK in set(
        unmatched_pdf.verdict[unmatched_pdf.path.str.startswith("/es/")]
    )
