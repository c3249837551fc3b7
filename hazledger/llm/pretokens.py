"""Pre-tokenize texts according to a `tokenizers` file, so that its model runs once per distinct pre-token.

A pre-token is the unit that the library passes to its model, typically a word. A text's tokens are the concatenated
tokens of its pre-tokens. Results match the library's `encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hazledger.llm.arrays import (
    strings_to_buffers,
    dictionary_encode_lists,
    expand_codes,
    build_list_array,
    lengths_to_offsets,
    split_before_spaces,
    buffers_to_strings,
)

# Configuration of tokenizers that lowercase text, drop whitespace and split letters from punctuation.
WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# With that configuration, a run of Latin-1 letters and a trailing run of this punctuation are always one pre-token each.
PUNCTUATION = '!"#$%&()*,./:;?|-'
LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
PLAIN_WORD_PATTERN = f"^[{LETTERS}]*[{PUNCTUATION}]*$"
# Prefix that distinguishes an added token from ordinary text that normalizes to the same string.
ADDED_TOKEN_MARKER = "\x00"
# Limits of the per-task token id cache: approximate number of entries, and maximum length of a cached pre-token.
CACHE_ENTRIES, CACHE_LENGTH = 400_000, 40


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file to the executors. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class PreTokenizer:
    """Per-task pre-tokenizer and encoder, built from the contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ) or (
            tokenizer.normalizer and any(token["normalized"] for token in added_tokens)
        ):
            raise ValueError(
                "added tokens that depend on their surroundings or on normalisation are not supported"
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        self._added_ids = {
            ADDED_TOKEN_MARKER + token["content"]: token["id"] for token in added_tokens
        }
        added_contents = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_contents)) or '(?!)'})"
        )
        self._cache: dict[str, bytes] = {}

        # Split texts into words first only when that is known to leave every pre-token and added token intact.
        all_bracketed = all(
            re.fullmatch(r"<\S+>", content) for content in added_contents
        )
        splitter_config = config["pre_tokenizer"] or {}
        self._word_level = all_bracketed and all(
            config[name] == value for name, value in WORD_LEVEL_CONFIG.items()
        )
        self._space_led = (
            all_bracketed
            and not tokenizer.normalizer
            and splitter_config.get("type") == "ByteLevel"
            and splitter_config.get("use_regex")
        )

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, pa.StringArray]:
        """Return each text as a list of dictionary codes, and the distinct pre-tokens that the codes index."""
        texts = texts.cast(pa.string())
        if self._word_level:
            words = pc.ascii_split_whitespace(texts)
        else:
            words = (
                split_before_spaces(texts)
                if self._space_led
                else build_list_array(np.arange(len(texts) + 1), texts)
            )
        word_codes, distinct_words = dictionary_encode_lists(words)
        word_pretokens = (
            self._split_words(distinct_words)
            if self._word_level
            else self._split_by_library(distinct_words)
        )
        pretoken_codes, pretokens = dictionary_encode_lists(word_pretokens)
        return expand_codes(word_codes, pretoken_codes), pretokens

    def count_pieces(self, pretoken: str) -> int:
        return 1 if pretoken in self._added_ids else len(self._model.tokenize(pretoken))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        codes, pretokens = self.split(texts)
        if len(self._cache) > CACHE_ENTRIES:
            self._cache.clear()
        get_cached = self._cache.get
        packed = [
            get_cached(pretoken) or self._packed_ids(pretoken)
            for pretoken in pretokens.to_numpy(zero_copy_only=False)
        ]
        offsets, data = strings_to_buffers(pa.array(packed, pa.binary()))
        return expand_codes(codes, build_list_array(offsets // 4, data.view(np.int32)))

    def _packed_ids(self, pretoken: str) -> bytes:
        added_id = self._added_ids.get(pretoken)
        ids = (
            [token.id for token in self._model.tokenize(pretoken)]
            if added_id is None
            else [added_id]
        )
        packed = array("i", ids).tobytes()
        if len(pretoken) <= CACHE_LENGTH:
            self._cache[pretoken] = packed
        return packed

    def _split_words(self, words: pa.StringArray) -> pa.ListArray:
        """Split plain words with vectorized operations, and fall back to the library for the rest."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = pc.utf8_lower(words.filter(is_plain))
        offsets, data = strings_to_buffers(plain_words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            offsets[:-1]
            + pc.binary_length(pc.ascii_rtrim(plain_words, PUNCTUATION)).to_numpy()
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        plain_pretokens = build_list_array(
            np.searchsorted(boundaries, offsets),
            _to_byte_level_alphabet(boundaries, data),
        )
        combined = pa.concat_arrays(
            [plain_pretokens, self._split_by_library(words.filter(~is_plain))]
        )
        return combined.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _split_by_library(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [self._pretokens(text) for text in texts.to_numpy(zero_copy_only=False)],
            pa.list_(pa.string()),
        )

    def _pretokens(self, text: str) -> list[str]:
        pretokens = []
        for position, part in enumerate(self._added_pattern.split(text)):
            if position % 2:
                pretokens.append(ADDED_TOKEN_MARKER + part)
            elif part:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                with_offsets = (
                    self._splitter.pre_tokenize_str(part)
                    if self._splitter
                    else [(part, None)]
                )
                pretokens += [pretoken for pretoken, _ in with_offsets]
        return pretokens


def _to_byte_level_alphabet(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    """Map strings to the byte-level alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 and up."""
    byte_values = np.arange(256)
    is_unprintable = (
        (byte_values <= 0x20)
        | ((byte_values >= 0x7F) & (byte_values <= 0xA0))
        | (byte_values == 0xAD)
    )
    code_points = np.where(
        is_unprintable, 0xFF + np.cumsum(is_unprintable), byte_values
    ).astype("<u2")[data]
    return buffers_to_strings(
        offsets + lengths_to_offsets(code_points >= 0x80)[offsets],
        code_points.tobytes().decode("utf-16-le").encode(),
    )
