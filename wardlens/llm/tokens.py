"""Encode text to token ids using a ``tokenizers`` file and a per-worker word cache."""

import json
import re
from collections.abc import Sequence
from itertools import batched, chain, islice, pairwise

import numpy as np
from tokenizers import Tokenizer

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-worker cache limits on word count and word length. A full cache uses about 200 MB.
MAX_CACHED_WORDS = 1_300_000
MAX_CACHED_WORD_CHARS = 32

_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
_WORDS_PER_CALL = 128


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the tokenizer always has a token boundary between a word and a space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        is_byte_level
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


class CachingEncoder:
    """Tokenizer wrapper that returns the same ids as encoding full texts without special tokens.

    Byte-level BPE encodes each word independently, so token ids can be cached per word. Other
    tokenizers fall back to encoding the full text. Padding and truncation are disabled.
    """

    def __init__(self, tokenizer_json: bytes, cached_words: int = MAX_CACHED_WORDS):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _splits_before_spaces(json.loads(tokenizer_json))
        self.known: dict[str, bytes] = {}
        self.cached_words = cached_words

        byte_lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self.token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self.token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the token ids of each text, serialized as ``ID_TYPE`` bytes."""
        if not self.by_words:
            return [self._encode_whole(text).tobytes() for text in texts]
        words_per_text = list(map(_SPACE_AFTER_WORD.split, texts))
        middle_ids_iter = iter(
            self._look_up(
                list(chain.from_iterable(words[1:-1] for words in words_per_text))
            )
        )
        encoded = []
        for first_word, *rest in words_per_text:
            # The first word has no leading space and the last may have trailing whitespace, so
            # both bypass the cache.
            last_ids = [self._encode_whole(" " + word) for word in rest[-1:]]
            middle_ids = islice(middle_ids_iter, len(rest) - len(last_ids))
            encoded.append(
                b"".join([self._encode_whole(first_word), *middle_ids, *last_ids])
            )
        return encoded

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _look_up(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self.known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        new_entries = {}
        for batch in batched({words[i] for i in cache_misses}, _WORDS_PER_CALL):
            new_entries.update(zip(batch, self._encode_words(batch)))
        for i in cache_misses:
            encoded[i] = new_entries[words[i]]
        if len(self.known) < self.cached_words:
            self.known.update(
                entry
                for entry in new_entries.items()
                if len(entry[0]) <= MAX_CACHED_WORD_CHARS
            )
        return encoded

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Encode space-prefixed words in one call, then split the ids per word by byte offset."""
        ids = self._encode_whole(" " + " ".join(words))
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        token_ends = np.searchsorted(self.token_bytes[ids].cumsum(), word_ends, "right")
        id_bytes = ids.tobytes()
        offsets = [0, *(token_ends * ID_TYPE.itemsize).tolist()]
        return [id_bytes[start:stop] for start, stop in pairwise(offsets)]
