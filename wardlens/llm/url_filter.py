"""Classify URLs with site rules and association rules, using only DataFrame operations.

FP-growth mines the itemsets of URL tokens that are associated with a label. Rules that meet the
support and confidence thresholds are stored in an inverted index by token. Mining and matching both
run on token sets, which many URLs share, and the verdicts are then joined back to the rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arrays import let
from wardlens.llm.texts import text_or_empty
from wardlens.operators.columns import unused_name
from wardlens.operators.joins import lookup_join
from wardlens.session import ScratchScope, materialize, repartition_for_compute

ALLOW, BLOCK = "allow", "block"


class SiteRule(NamedTuple):
    """A verdict for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must correctly classify at least ``min_count`` URLs, a ``min_support`` fraction of all
    labelled URLs, and a ``min_confidence`` fraction of the URLs it matches.

    FP-growth enumerates all ``2**n`` itemsets of a frequent URL with ``n`` tokens, so URLs with
    more than ``tree_tokens`` frequent tokens are mined level-wise instead. This setting does not
    affect the resulting rules.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.9
    tree_tokens: int = 8


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    host = F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column | str) -> Column:
    """Return the sorted, distinct words of host, path and query, prefixed with their component."""
    query = F.regexp_extract(text_or_empty(url), "://[^?#]*([^#]*)", 1)

    def tokenize(component: Column, prefix: str) -> Column:
        lower = F.translate(component, ascii_uppercase, ascii_lowercase)
        words = F.regexp_extract_all(lower, F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    parts = (
        tokenize(url_host(url), "host"),
        tokenize(url_path(url), "path"),
        tokenize(query, "query"),
    )
    return F.sort_array(F.array_distinct(F.concat(*parts)))


def match_site_rule(url: Column | str, rules: Sequence[SiteRule]) -> Column:
    """Return the longest matching site rule's name and verdict, or null. Ties use list order."""

    def find_longest_match(parts: Column) -> Column:
        matches = [
            F.when(
                parts["host"].endswith(f".{rule.host}")
                & parts["path"].startswith(rule.path),
                F.struct(
                    F.lit(rule.host + rule.path).alias("rule"),
                    F.lit(rule.verdict).alias("verdict"),
                ),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ]
        return F.coalesce(
            *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
        )

    dotted_host = F.concat(F.lit("."), url_host(url))
    return let(
        F.struct(dotted_host.alias("host"), url_path(url).alias("path")),
        find_longest_match,
    )


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose antecedent is a subset of ``tokens``, as struct ``fit``.

    Rules are indexed by their rarest token, so a row joins to few rules and to each at most once.
    """
    index = rules.select(F.col("rarest").alias("token"), F.struct("*").alias("fit"))
    joined = lookup_join(
        token_sets.withColumn("token", F.explode("tokens")), index, ["token"]
    )
    return joined.filter(F.size(F.array_except("fit.antecedent", "tokens")) == 0).drop(
        "token"
    )


def _frequent_tokens(examples: DataFrame, min_freq: float) -> DataFrame:
    """Return tokens seen at least ``min_freq`` times with one verdict, and their total ``uses``."""
    return materialize(
        examples.select("verdict", "n", F.explode("tokens").alias("token"))
        .groupBy("token", "verdict")
        .agg(F.sum("n").alias("n"))
        .groupBy("token")
        .agg(F.sum("n").alias("uses"), F.max("n").alias("agreeing"))
        .filter(F.col("agreeing") >= min_freq)
    )


def _build_baskets(
    examples: DataFrame, frequent: DataFrame, tree_tokens: int
) -> DataFrame:
    """Keep each example's frequent ``tokens``, flagging it ``wide`` above ``tree_tokens``."""
    occurrences = examples.select(
        "case", "verdict", "n", F.explode("tokens").alias("token")
    )
    return materialize(
        lookup_join(occurrences, frequent, ["token"])
        .groupBy("case", "verdict", "n")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .withColumn("wide", F.size("tokens") > tree_tokens)
    )


def _with_rarest_token(itemsets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Deduplicate the itemsets and add the ``rarest`` token of each ``antecedent``."""
    exploded = itemsets.withColumn("token", F.explode("antecedent"))
    rarest = F.min(F.struct("uses", "token"))["token"].alias("rarest")
    return (
        lookup_join(exploded, frequent, ["token"]).groupBy(itemsets.columns).agg(rarest)
    )


def _mine_with_fp_growth(baskets: DataFrame, min_freq: float) -> DataFrame:
    """Use FP-growth to find itemsets that occur at least ``min_freq`` times with one verdict."""
    # Subtract 0.5 so that rounding does not drop itemsets exactly at the support threshold.
    support = min((min_freq - 0.5) / (baskets.agg(F.sum("n")).first()[0] or 1), 1.0)
    repeated = F.array_repeat(F.array_append("tokens", F.col("verdict")), "n")
    items = repartition_for_compute(baskets, "case").select(
        F.explode(repeated).alias("items")
    )
    itemsets = FPGrowth(minSupport=support).fit(items).freqItemsets
    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
    return itemsets.filter(F.size(tokens) < F.size("items")).select(
        tokens.alias("antecedent")
    )


def _extend_itemsets(matches: DataFrame, min_freq: float) -> DataFrame:
    """Return the next frequent itemsets of wide baskets that match fewer URLs than every subset.

    ``matches`` pairs each basket with every current itemset it contains. An extended itemset is
    ``open`` if its URLs differ in both their verdicts and their tokens.
    """
    new_token = F.explode(F.array_except("tokens", "fit.antecedent")).alias("token")
    extended = F.sort_array(F.array_append("fit.antecedent", F.col("token"))).alias(
        "antecedent"
    )
    n_blocked = F.sum(F.when(F.col("verdict") == BLOCK, F.col("n")).otherwise(0))
    return materialize(
        matches.select(
            "fit",
            "verdict",
            "n",
            "wide",
            "tokens",
            F.xxhash64("tokens").alias("token_set"),
        )
        .select("fit", "verdict", "n", "wide", "token_set", new_token)
        .groupBy("fit", "token")
        .agg(
            F.sum("n").alias("urls"),
            F.greatest(n_blocked, F.sum("n") - n_blocked).alias("agreeing"),
            F.max("wide").alias("wide"),
            (F.min("token_set") != F.max("token_set")).alias("varied"),
        )
        .filter(F.expr("wide AND urls < fit.urls") & (F.col("agreeing") >= min_freq))
        .groupBy(extended, "urls", F.expr("varied AND agreeing < urls").alias("open"))
        .agg(F.count("*").alias("parts"))
        .filter("parts = size(antecedent)")
    )


def _mine_levelwise(
    baskets: DataFrame, frequent: DataFrame, min_freq: float
) -> Iterator[DataFrame]:
    """Yield the candidate itemsets of wide baskets, one token longer at each level.

    An itemset that is not ``open`` cannot gain confidence, and one that matches the same URLs as
    one of its subsets is redundant. Neither is extended, which avoids enumerating every combination
    of tokens that always co-occur.
    """
    if baskets.filter("wide").isEmpty():
        return
    empty_itemset = F.array().cast("array<string>").alias("antecedent")
    matches = baskets.withColumn(
        "fit", F.struct(empty_itemset, F.lit(inf).alias("urls"))
    )
    while True:
        level = _extend_itemsets(matches, min_freq)
        yield level.select("antecedent")
        frontier = level.filter("open").select("antecedent", "urls")
        if frontier.isEmpty():
            return
        matches = _match_rules(
            repartition_for_compute(baskets, "case"),
            _with_rarest_token(frontier, frequent),
        )


def _generate_candidate_itemsets(
    baskets: DataFrame, frequent: DataFrame, min_freq: float
) -> DataFrame:
    """Return all candidate itemsets: level-wise if in any wide basket, otherwise via FP-growth."""
    itemsets = _mine_with_fp_growth(baskets.filter("NOT wide"), min_freq)
    itemsets = reduce(
        DataFrame.union, _mine_levelwise(baskets, frequent, min_freq), itemsets
    )
    return materialize(_with_rarest_token(itemsets, frequent))


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine association rules from ``url`` and its ``verdict`` label, ``allow`` or ``block``.

    Each rule has an ``antecedent`` of tokens, a ``verdict``, a ``support`` and a ``confidence``. A
    rule is pruned if a rule on a subset of its tokens is at least as confident. Rows with any other
    verdict are ignored, and duplicate rows each count. Without labelled rows the result is empty.
    """
    valid_df = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
    with ScratchScope() as scratch:
        # Count per input partition so that a hot site stays spread out and does not cause skew.
        examples = materialize(
            valid_df.select(url_tokens("url").alias("tokens"), "verdict")
            .withColumn("part", F.spark_partition_id())
            .groupBy("part", "tokens", "verdict")
            .agg(F.count("*").cast("int").alias("n"))
            .withColumn("case", F.monotonically_increasing_id())
        )
        total = examples.agg(F.sum("n")).first()[0] or 0
        min_freq = max(config.min_support * total, config.min_count, 1)

        frequent = _frequent_tokens(examples, min_freq)
        baskets = _build_baskets(examples, frequent, config.tree_tokens)
        n_correct = F.col("right")
        rules = materialize(
            _match_rules(
                baskets, _generate_candidate_itemsets(baskets, frequent, min_freq)
            )
            .groupBy("fit", "verdict")
            .agg(F.sum("n").alias("right"))
            .withColumn(
                "confidence",
                n_correct / F.sum(n_correct).over(Window.partitionBy("fit")),
            )
            .filter(
                (n_correct >= min_freq) & (F.col("confidence") >= config.min_confidence)
            )
            .select(
                "fit.*",
                "verdict",
                (n_correct / max(total, 1)).alias("support"),
                "confidence",
            )
        )
        redundant = _match_rules(
            rules.withColumn("tokens", F.col("antecedent")), rules
        ).filter(
            (F.col("fit.antecedent") != F.col("antecedent"))
            & (F.col("fit.verdict") == F.col("verdict"))
            & (F.col("fit.confidence") >= F.col("confidence"))
        )
        return scratch.keep(rules.subtract(redundant.select(rules.columns)))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule``, ``confidence`` and ``verdict``.

    A matching site rule takes precedence and is named in ``rule``. Otherwise the best matching
    mined rule applies, ranked by confidence, then support, then ``block`` over ``allow``. If no
    rule matches, the verdict is ``default``. A URL that is null or has no ``://`` has an empty host
    and path and no tokens. Duplicate rows are preserved, and each gets a verdict.
    """
    token_sets = pages.select(url_tokens("url").alias("tokens")).distinct()
    priority = F.struct(
        "fit.confidence", "fit.support", "fit.verdict", "fit.antecedent"
    )
    tokens_col, best_col, site_col = (
        unused_name(pages, name) for name in ("_tokens", "_best", "_site")
    )
    best_rules = _match_rules(token_sets, mined_rules).groupBy(
        F.col("tokens").alias(tokens_col)
    )
    best_rules = materialize(best_rules.agg(F.max(priority).alias(best_col)))

    keyed = pages.withColumns(
        {tokens_col: url_tokens("url"), site_col: match_site_rule("url", site_rules)}
    )
    output_cols = {
        "host": url_host("url"),
        "path": url_path("url"),
        "rule": F.col(site_col)["rule"],
        "verdict": F.coalesce(
            F.col(site_col)["verdict"], F.col(best_col)["verdict"], F.lit(default)
        ),
        "mined_rule": F.array_join(F.col(best_col)["antecedent"], " "),
        "confidence": F.col(best_col)["confidence"],
    }
    return (
        lookup_join(keyed, best_rules, [tokens_col], "left")
        .withColumns(output_cols)
        .drop(tokens_col, best_col, site_col)
    )
