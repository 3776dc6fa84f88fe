"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its exact inverse.

Each text is split at two random positions and its middle is moved to the end, so that a left-to-right
model learns infilling. Split points are located by :mod:`wardlens.llm.chunking`, with one cache per
task. Python returns only offsets; the parts are reordered in the JVM. No shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.chunking import UNIT_STARTS, ChunkedText, ChunkCache
from wardlens.llm.texts import arrow_schema, hash_doc_id, text_or_empty, utf8_bytes
from wardlens.operators.columns import unused_name

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_CUTS_SCHEMA = (
    "n_units long, start_byte int, start_char long, stop_byte int, stop_char long"
)


@dataclass(frozen=True)
class InfillConfig:
    """Sampling rates, split unit and sentinel markers for the FIM transformation.

    ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those start with the
    suffix. ``unit`` is 'code points', 'words' or 'lines'. The ``markers`` precede the prefix, suffix
    and middle. They must not overlap, or adjacent text could form a spurious marker.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    unit: str = "code points"
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 1

    def __post_init__(self):
        if self.unit not in UNIT_STARTS:
            raise ValueError(f"The unit must be one of: {', '.join(UNIT_STARTS)}.")
        has_nested_marker = any(a in b for a, b in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(f"The markers {self.markers} overlap.")


def _find_cuts(unit: str, first_hash: Column, second_hash: Column) -> Column:
    """Return the text's unit count and the middle's start and stop offsets, chosen by two hashes."""
    result_type = pa.struct(arrow_schema(_CUTS_SCHEMA))

    def compute_offsets(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = ChunkCache(unit)
        for texts, first_hashes, second_hashes in batches:
            rows = []
            for text, *hashes in zip(
                texts, first_hashes.to_pylist(), second_hashes.to_pylist()
            ):
                chunked = ChunkedText(text.as_py(), cache)
                start, stop = sorted(value % (chunked.n_units + 1) for value in hashes)
                rows.append(
                    (chunked.n_units, *chunked.locate(start), *chunked.locate(stop))
                )
            yield pa.array(rows, result_type)

    # Marked non-deterministic only to stop Spark from re-evaluating the UDF for each use of its result.
    return F.arrow_udf(compute_offsets, _CUTS_SCHEMA).asNondeterministic()(
        utf8_bytes(), first_hash, second_hash
    )


def fill_in_middle(docs: DataFrame, config: InfillConfig = InfillConfig()) -> DataFrame:
    """Apply FIM to ``text`` and add ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is 'psm' or 'spm', giving the order of prefix, suffix and middle, any of which may be
    empty. It is 'plain', with the text unchanged and both lengths null, for texts that are not
    sampled, are empty, or already contain a marker. A null text becomes an empty string.

    Texts are never truncated and are split only at unit boundaries. All randomness derives from
    ``doc_id`` and the seed, so duplicate rows get the same result, and a null id hashes like an
    empty one. Other columns pass through, and an empty input returns no rows.
    """
    first_hash, second_hash, sample_hash, form_hash = hash_doc_id(config.seed, 4)
    cuts_col = unused_name(docs, "_cuts")
    text = text_or_empty()
    cuts, prefix_marker, suffix_marker, middle_marker = F.col(cuts_col), *map(
        F.lit, config.markers
    )

    start = cuts["start_byte"]
    stop = cuts["stop_byte"]
    prefix = prefix_marker, F.substr(utf8_bytes(), F.lit(1), start).cast("string")
    middle = middle_marker, F.substr(utf8_bytes(), start + 1, stop - start).cast(
        "string"
    )
    suffix = suffix_marker, F.substr(utf8_bytes(), stop + 1).cast("string")

    has_marker = (
        text.contains(prefix_marker)
        | text.contains(suffix_marker)
        | text.contains(middle_marker)
    )
    should_transform = (sample_hash % 100 < config.percent) & (text != "") & ~has_marker
    sampled_form = F.when(form_hash % 100 < config.suffix_first_percent, SUFFIX_FIRST)
    form = F.col("form")
    transformed_text = (
        F.when(form == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    output_columns = {
        "text": transformed_text,
        "n_units": cuts["n_units"],
        "prefix_chars": F.when(form != PLAIN, cuts["start_char"]),
        "middle_chars": F.when(form != PLAIN, cuts["stop_char"] - cuts["start_char"]),
    }
    return (
        docs.withColumn(cuts_col, _find_cuts(config.unit, first_hash, second_hash))
        .withColumn(
            "form",
            F.when(should_transform, sampled_form.otherwise(PREFIX_FIRST)).otherwise(
                PLAIN
            ),
        )
        .withColumns(output_columns)
        .drop(cuts_col)
    )


def restore_text(
    text: Column, form: Column, config: InfillConfig = InfillConfig()
) -> Column:
    """Invert :func:`fill_in_middle` using only the transformed text and its form."""
    prefix_marker, suffix_marker, middle_marker = config.markers

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return F.substring_index(
            F.substring_index(text, end_marker, 1), start_marker, -1
        )

    middle = F.substring_index(text, middle_marker, -1)
    psm_parts = (
        extract_between(prefix_marker, suffix_marker),
        middle,
        extract_between(suffix_marker, middle_marker),
    )
    spm_parts = (
        extract_between(prefix_marker, middle_marker),
        middle,
        extract_between(suffix_marker, prefix_marker),
    )
    return (
        F.when(form == PREFIX_FIRST, F.concat(*psm_parts))
        .when(form == SUFFIX_FIRST, F.concat(*spm_parts))
        .otherwise(text)
    )
