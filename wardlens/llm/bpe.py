"""Byte-level BPE encoding and decoding with a vocabulary of merge ranks.

Both are row-wise transformations that need no shuffle. Only the vocabulary is broadcast.
"""

import base64
import re
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.texts import map_slices, utf8_bytes
from wardlens.operators.columns import with_fields
from wardlens.sources.filesystem import read_bytes

# Pre-tokenization into separately encoded pieces: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, the version used by tiktoken's pre-tokenizer.
_POST_UNICODE_16_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_POST_UNICODE_16_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

_POST_UNICODE_16_CHARS = re.sub(
    r"\s*(\w+)",
    lambda match: chr(int(match[1], 16)),
    f"{_POST_UNICODE_16_LETTERS} {_POST_UNICODE_16_NUMBERS}",
)
# Matching one broad range followed by a lookbehind is several times faster than testing every range.
_POST_UNICODE_16_PATTERN = re.compile(f"[^\\x00-\\xff](?<=[{_POST_UNICODE_16_CHARS}])")
_UNASSIGNED_CHAR = "\uffff"

NO_RANK = 2**31

# Limits for the piece-to-token-IDs cache, which uses about 100 MB per Python worker when full.
MAX_CACHED_PIECES = 650_000
MAX_CACHED_PIECE_CHARS = 32


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token IDs, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in read_bytes(spark, path).splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )


def split_pieces(text: str, pattern: "regex.Pattern") -> list[str]:
    """Pre-tokenize text with ``pattern``, using Unicode 16 definitions of letters and numbers."""
    masked, n_masked = _POST_UNICODE_16_PATTERN.subn(_UNASSIGNED_CHAR, text)
    if not n_masked and not pattern.groups:
        return pattern.findall(text)
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]


def _update_segment_tree(tree: list[int], node: int, key: int) -> None:
    """Set a leaf of a min segment tree and update its ancestors until one is unchanged."""
    while node and tree[node] != key:
        tree[node] = key
        if tree[node ^ 1] < key:
            key = tree[node ^ 1]
        node >>= 1


def encode_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece by merging adjacent tokens, lowest rank first and leftmost on ties.

    Runs in O(n log n) using a segment tree with one leaf per byte position. The leaf at a token's
    first byte stores the rank of merging it with the next token, packed with the position, so the
    root identifies the next merge. Each merge updates three leaves: those of the two merged tokens
    and that of the preceding token.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    no_merge_key = NO_RANK * size
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    leaves = [
        get_rank(piece[pos : pos + 2], NO_RANK) * size + pos for pos in range(size - 1)
    ]
    tree = [no_merge_key] * size + leaves + [no_merge_key]
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while size and tree[1] < no_merge_key:
        start = tree[1] % size
        right_start = next_pos[start]
        prev_start = prev_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        next_rank = (
            get_rank(piece[start : next_pos[end]], NO_RANK) if end < size else NO_RANK
        )
        _update_segment_tree(tree, size + right_start, no_merge_key)
        if start:
            _update_segment_tree(
                tree,
                size + prev_start,
                get_rank(piece[prev_start:end], NO_RANK) * size + prev_start,
            )
        _update_segment_tree(tree, size + start, next_rank * size + start)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.ListArray]:
    split_pattern = regex.compile(vocabulary.pattern)
    # Workers reuse broadcast values across tasks, so the piece cache stored here persists too.
    broadcast_state = spark.sparkContext.broadcast((dict(vocabulary.ranks), {}))

    def encode_batch(texts: pa.Array) -> pa.ListArray:
        ranks, cache = broadcast_state.value

        def encode_and_cache(piece: str) -> bytes:
            ids = array("i", encode_piece(piece.encode(), ranks)).tobytes()
            if len(cache) >= MAX_CACHED_PIECES:
                # Frequent pieces tend to be cached early, so evict the newest entries.
                for _ in range(MAX_CACHED_PIECES // 4):
                    cache.popitem()
            if len(piece) <= MAX_CACHED_PIECE_CHARS:
                cache[piece] = ids
            return ids

        def encode_text(raw: bytes) -> np.ndarray:
            pieces = split_pieces(raw.decode(errors="replace"), split_pattern)
            packed_ids = [
                cache.get(piece) or encode_and_cache(piece) for piece in pieces
            ]
            return np.frombuffer(b"".join(packed_ids), np.int32)

        return pa.array(
            [encode_text(raw) for raw in texts.to_pylist()], pa.list_(pa.int32())
        )

    return encode_batch


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.ListArray], pa.Array]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )
    broadcast_tokens = spark.sparkContext.broadcast(tokens)

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = broadcast_tokens.value.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = np.r_[0, np.cumsum(id_lists.value_lengths().fill_null(0))].astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    return decode_batch


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add a ``token_ids`` column with each text's full BPE encoding, without special tokens.

    Null or empty text produces an empty array, and duplicate rows are each encoded. Letters and
    digits follow Unicode 16, as in tiktoken; newer characters are treated as symbols.
    """
    ids = map_slices(
        utf8_bytes(text), _make_encoder(docs.sparkSession, vocabulary), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from each row's token IDs.

    The bytes may not be valid UTF-8 unless the IDs encode a complete text. The result is null if
    the array is null or contains a null or out-of-vocabulary ID.
    """
    decoded = map_slices(
        F.col(ids), _make_decoder(docs.sparkSession, vocabulary), "binary"
    )
    return docs.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    encoder, decoder = (
        factory(docs.sparkSession, vocabulary)
        for factory in (_make_encoder, _make_decoder)
    )

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])

    result_schema = "struct<token_ids: array<int>, decoded: binary>"
    return with_fields(
        docs, map_slices(utf8_bytes(text), encode_and_decode, result_schema)
    )
