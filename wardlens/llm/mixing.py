"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are concatenated in a seeded random order, once per allowed pass, and this
stream is split into blocks with equal word counts. Block ``j`` of a source has the quotient
``target / (2j + 1)``, and blocks fill the shards in descending quotient order. Each shard thus has
an integer quota per source, and every prefix of the shards is itself a Sainte-Laguë apportionment,
so a training run that stops early has still seen the intended mix.

Planning uses only document sizes. Sorts and running totals are range-partitioned, so a source that
makes up most of the corpus does not cause partition skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.arrays import let
from wardlens.functions.draws import random_sort_key
from wardlens.llm.texts import document_key, word_count
from wardlens.operators.columns import unused_name
from wardlens.operators.groups import dedup_by_key
from wardlens.operators.ordering import assign_index, running_totals
from wardlens.session import materialize, get_parallelism

# The sources table is sorted in a single task and broadcast, so its size must be limited.
MAX_SOURCES = 100_000

_QUOTIENTS_PER_ROW = 10_000
_MAX_WRITE_TASKS = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding parameters for a mix.

    The mix has ``share`` times the corpus's word count and uses each word at most ``max_passes``
    times. A block has ``block_words`` words, except that each source's last block is truncated to
    meet its target exactly. A shard has ``shard_blocks`` blocks.
    """

    share: float = 1.5
    max_passes: int = 2
    block_words: int = 1_024
    shard_blocks: int = 4_096
    seed: int = 42

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_passes, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"The share must not be negative, nor any count below 1: {self}."
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``quotas`` has the number of blocks per shard and source. ``pieces`` maps each slot of each
    shard to word ranges of documents. ``documents`` has one row per input row, with its ``size``,
    its source's ``source_size`` and ``target``, and the number of words ``taken`` from it.
    """

    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame
    n_blocks: int
    shard_blocks: int


def cycle_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with null last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_idx % len(weights)]


def compute_source_targets(
    sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Allocate target word counts by weight, redistributing any shortfall from small sources.

    This is water-filling: sources are exhausted in order of supply per unit weight. Assuming the
    first 0, 1, 2, ... are exhausted gives a candidate level of words per unit weight in each case,
    and the maximum is the actual level.
    """
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources.")

    supply = F.col("source_size") * config.max_passes
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(
        F.try_divide(supply, "weight").asc_nulls_last(), "source_no"
    )
    exhausted_words = (
        F.sum(supply).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - supply
    )
    desc_window = Window.orderBy(
        F.try_divide(supply, "weight").desc(), F.desc("source_no")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * float(config.share) - exhausted_words
    )
    level = F.when(
        F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
    ).otherwise(0.0)
    target = F.least(
        supply.cast("double"), F.col("weight") * F.max("level").over(global_window)
    )
    return materialize(
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
        )
        .withColumn("level", level)
        .select("source", "source_no", "source_size", target.alias("target"))
    )


def apportion_blocks(sources: DataFrame, n_blocks: int, shard_blocks: int) -> DataFrame:
    """Allocate ``n_blocks`` by highest quotient and return one row per block, with shard and slot.

    ``sources`` has ``source_no``, ``target`` and ``bids``, the source's maximum number of blocks.
    Ties go to the lower ``source_no``.
    """
    last_block = F.col("bids") - 1
    block_range = F.sequence(
        "first", F.least(F.col("first") + _QUOTIENTS_PER_ROW - 1, last_block)
    )
    candidates = (
        sources.filter("bids > 0")
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_block, F.lit(_QUOTIENTS_PER_ROW))),
        )
        .repartition("source_no", "first")
        .select("source_no", "target", F.explode(block_range).alias("block"))
    )
    quotient = F.col("target") / (2 * F.col("block") + 1)
    allocated = assign_index(candidates, [-quotient, "source_no"], "seat").filter(
        F.col("seat") < n_blocks
    )
    return allocated.selectExpr(
        "source_no",
        "block",
        f"seat div {shard_blocks} AS shard",
        f"seat % {shard_blocks} AS slot",
    )


def _split_into_blocks(
    stream: DataFrame, block_words: int, max_passes: int
) -> DataFrame:
    """Return one row per document and source block that it overlaps, across all passes.

    Each source's stream is truncated after ``target_words`` words.
    """
    start = F.col("start")
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    piece_stop = F.least(
        start + F.col("size"), block_start + block_words, "target_words"
    )
    blocks = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    return (
        stream.filter("size > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
        .withColumn("start", F.expr("pass * source_size + words_so_far - size"))
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {"first_word": piece_start - start, "n_words": piece_stop - piece_start}
        )
        .filter("n_words > 0")
    )


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs``, reading only ``doc_id``, ``source`` and ``text``.

    ``weight`` is an expression over ``source`` and ``source_size``; null or negative values count
    as 0. A null source is treated like any other. A text without words has size 0 and is never
    selected. Duplicate rows are counted and returned separately. All documents of a source are used
    once before any is repeated, and at most one per source is truncated. The plan is deterministic
    for a given seed, regardless of partitioning or row order.
    """
    sizes = materialize(
        docs.select(
            document_key().alias("document"), "source", word_count().alias("size")
        )
    )
    target_words = F.round("target").cast("long")
    block_words = config.block_words
    targets = compute_source_targets(sizes, weight, config).withColumn(
        "target_words", target_words
    )
    sources = targets.withColumn("bids", F.ceil(F.col("target_words") / block_words))
    n_blocks = sources.agg(F.sum("bids")).first()[0] or 0
    allocated = apportion_blocks(sources, n_blocks, config.shard_blocks)

    target_lookup = F.broadcast(targets.withColumnRenamed("source", "name"))
    rows = sizes.join(target_lookup, F.col("source").eqNullSafe(F.col("name")))
    rows = rows.withColumn("draw", random_sort_key("mix", config.seed, "document"))
    running_sums = {"words_so_far": F.col("size"), "place": F.lit(1)}
    stream = materialize(
        running_totals(rows, ["source_no"], ["draw", "document"], running_sums)
    )

    pieces = _split_into_blocks(stream, block_words, config.max_passes)
    pieces = pieces.join(allocated, ["source_no", "block"])
    words_taken = pieces.groupBy("source_no", "place").agg(
        F.sum("n_words").alias("taken")
    )
    documents = stream.join(words_taken, ["source_no", "place"], "left").fillna(
        0, "taken"
    )
    quotas = allocated.join(F.broadcast(targets), "source_no").groupBy(
        "shard", "source"
    )
    doc_cols = ("document", "document.doc_id", "source", "size")
    return MixPlan(
        quotas=quotas.agg(F.count("*").alias("n_blocks")),
        pieces=pieces.select(
            "shard", "slot", *doc_cols, "pass", "place", "first_word", "n_words"
        ),
        documents=documents.select(*doc_cols, "source_size", "target", "taken"),
        n_blocks=n_blocks,
        shard_blocks=config.shard_blocks,
    )


def _arrange_in_training_order(
    docs: DataFrame, plan: MixPlan, pieces: DataFrame, position_col: str
) -> DataFrame:
    """Return one row per piece, with its words in ``text`` and shard and slot in ``position_col``.

    Each partition holds a contiguous range of slots, so output files are in training order.
    """
    key_col = unused_name(docs, "_key")
    spans_col = unused_name(docs, "_uses")
    position = F.struct("shard", "slot", "pass", "place").alias("seat")
    n_words = F.nullif("n_words", "size").cast("int").alias("n_words")
    span = F.struct(
        position, F.col("first_word").cast("int").alias("first_word"), n_words
    )
    doc_spans = pieces.groupBy(F.struct("document", "source").alias(key_col))
    doc_spans = materialize(doc_spans.agg(F.collect_list(span).alias(spans_col)))

    def extract_spans(words: Column) -> Column:
        def extract_span(span: Column) -> Column:
            part = F.array_join(
                F.slice(words, span["first_word"] + 1, span["n_words"]), ""
            )
            return F.struct(span["seat"].alias("seat"), part.alias("part"))

        return F.transform(spans_col, extract_span)

    needs_split = F.exists(F.col(spans_col)["n_words"], F.isnotnull)
    parts = let(F.when(needs_split, F.split("text", r"(?<=\S)(?=\s)")), extract_spans)
    keyed = docs.withColumn(
        key_col, F.struct(document_key().alias("document"), "source")
    )
    exploded = (
        dedup_by_key(keyed, [key_col], [key_col])
        .join(doc_spans, key_col)
        .withColumn(spans_col, F.explode(parts))
    )
    updates = {
        "text": F.coalesce(F.col(spans_col)["part"], "text"),
        position_col: F.col(spans_col)["seat"],
    }

    n_shards = plan.n_blocks // plan.shard_blocks + 1
    n_tasks = max(get_parallelism(docs.sparkSession), min(n_shards, _MAX_WRITE_TASKS))
    block = (
        F.col(position_col)["shard"] * plan.shard_blocks + F.col(position_col)["slot"]
    )
    partition_id = F.floor(block / (plan.n_blocks // n_tasks + 1)).cast("int")
    partitioned = (
        exploded.withColumns(updates)
        .drop(key_col, spans_col)
        .repartitionById(n_tasks, partition_id)
    )
    return partitioned.sortWithinPartitions(position_col)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mixed corpus in training order, with all columns and one row per document use.

    A document is placed at the slot holding its first word, so sources are interleaved and repeats
    are a full pass apart. A partially used document is truncated after its last selected word. Rows
    with the same id, source and text are treated as interchangeable.
    """
    start = F.min(F.struct("shard", "slot", "first_word")).alias("start")
    spans = plan.pieces.groupBy("document", "source", "size", "pass", "place")
    spans = spans.agg(start, F.sum("n_words").alias("n_words")).select("*", "start.*")
    position_col = unused_name(docs, "_seat")
    return _arrange_in_training_order(docs, plan, spans, position_col).drop(
        position_col
    )


def write_shards(docs: DataFrame, plan: MixPlan, path: str) -> None:
    """Write the mixed corpus to a new directory as Parquet, partitioned by ``shard``.

    Texts are split at block boundaries, so each shard matches its quotas exactly. Rows have all
    input columns plus ``slot``, and are sorted by slot within and across a shard's numbered files.
    """
    position_col = unused_name(docs, "_seat")
    rows = _arrange_in_training_order(docs, plan, plan.pieces, position_col)
    rows = rows.withColumns(
        {name: F.col(position_col)[name] for name in ("shard", "slot")}
    )
    rows.sortWithinPartitions("shard", position_col).drop(position_col).write.parquet(
        path, partitionBy="shard"
    )
