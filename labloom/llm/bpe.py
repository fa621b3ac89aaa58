"""Encode text to token ids and back using a byte-level BPE vocabulary in tokenizer JSON format.

Text is split into pre-tokens by the normaliser and pre-tokeniser configured in the file. Both run
through the ``tokenizers`` library so that its Unicode tables apply; words made up only of Latin
letters bypass them. BPE merges are applied here using tree concatenation, once per distinct word
in each chunk of rows. No shuffle is required.
"""

import hashlib
import json
import re
from dataclasses import dataclass, replace
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from labloom.llm.arrays import lengths_to_offsets
from labloom.llm.batches import (
    append_columns,
    to_binary_array,
    build_list_array,
    row_chunk_slices,
    to_python_strings,
    to_utf8_buffer,
)
from labloom.llm.merges import INSIDE, Merges

# Byte-level vocabularies map printable bytes to themselves and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_TO_CODE_POINT = np.array(
    [ord(character) for character in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)]
)
# Matches a space followed by UTF-8 encoded ASCII or Latin-1 letters.
_LATIN_WORD = r"^ (?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PROBE_TEXT = f"It's 12 o'clock,  isn't it? a \n b\t c \u0301d é.,\n 3.4 - x.y,z {_LATIN_LETTERS * 3} "
_WORD_CHUNK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Codec:
    """A BPE encoder and decoder whose ids match ``encode(text, add_special_tokens=False)``.

    ``symbols`` maps each byte's character to its token id, both inside a pre-token and at its end.
    Each added token is a pre-token of one placeholder character beyond that range. ``spellings``
    maps each id to its decoded bytes.

    ``by_word`` is true if pre-tokens never cross word boundaries. If a Latin word forms a single
    pre-token, ``latin`` records whether it keeps its leading space and its case.
    """

    splitter_json: str
    added: dict[str, str]
    symbols: np.ndarray
    merges: Merges
    spellings: pa.Array
    separator: bytes
    by_word: bool = False
    latin: tuple[bool, bool] | None = None

    @classmethod
    def load(cls, path: str | Path) -> "Codec":
        """Load a tokenizer file. Truncation and padding are not applied."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_settings(settings)
        model = settings["model"]
        added_tokens = {t["content"]: t["id"] for t in settings["added_tokens"]}
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        placeholders = {token: chr(0x200 + i) for i, token in enumerate(added_tokens)}
        symbols = np.zeros((2, 0x200 + len(added_tokens)), np.int32)
        symbols[:, 0x200:] = list(added_tokens.values())
        for character in _CHAR_TO_BYTE:
            symbols[:, ord(character)] = vocab[character], vocab[character + suffix]

        has_decoder = settings["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        token_bytes = [
            _token_to_bytes(id_to_token.get(token_id), has_decoder)
            for token_id in range(max(id_to_token) + 1)
        ]
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        codec = cls(
            json.dumps(settings | empty_model),
            placeholders,
            symbols,
            Merges.of(merge_pairs, vocab),
            pa.array(token_bytes, pa.binary()),
            b"" if has_decoder else b" ",
        )
        # Enable a fast path only if it matches the general path on a probe text of edge cases.
        probe = pa.array([_PROBE_TEXT + " ".join(added_tokens)])
        expected = codec.encode(probe)
        latin_modes = [*product([True, False], repeat=2), None]
        fast_codecs = (replace(codec, by_word=True, latin=mode) for mode in latin_modes)
        return next(
            (
                candidate
                for candidate in fast_codecs
                if candidate.encode(probe).equals(expected)
            ),
            codec,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, word_offsets = _split_words(texts, self.by_word)
        words = words.dictionary_encode()
        is_latin = np.asarray(pc.match_substring_regex(words.dictionary, _LATIN_WORD))
        is_latin = is_latin & (self.latin is not None)
        chunks = []
        for mask, encode_fn in (
            (~is_latin, self._encode_any),
            (is_latin, self._encode_latin),
        ):
            group = words.dictionary.filter(mask)
            chunks += [
                encode_fn(group[row_slice]) for row_slice in row_chunk_slices(group)
            ]
        indices = is_latin.argsort(kind="stable").argsort(kind="stable")[
            words.indices.to_numpy()
        ]
        encoded = (
            pa.chunked_array(chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(indices)
        )
        return build_list_array(
            encoded.values, np.diff(encoded.offsets.to_numpy()[word_offsets])
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, including special tokens."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.spellings))
        token_bytes = self.spellings.take(pa.array(flat_ids, mask=is_unknown))
        if token_bytes.null_count:
            lengths = np.diff(
                lengths_to_offsets(token_bytes.is_valid())[lengths_to_offsets(lengths)]
            )
        joined = pc.binary_join(
            build_list_array(token_bytes.drop_null(), lengths), self.separator
        )
        # Raw bytes may end mid-character, whereas token strings are always valid UTF-8.
        return (
            joined.cast("string")
            if self.separator
            else pa.array(to_python_strings(joined), "string")
        )

    def _pieces(self, texts: list[str]) -> list[list[str]]:
        """Split on added tokens, then normalise and pre-tokenise the text between them."""
        tokenizer = Tokenizer.from_str(self.splitter_json)
        normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.added, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        result = []
        for text in texts:
            result.append(pretokens := [])
            for part in filter(None, added_token_pattern.split(text)):
                if part in self.added:
                    pretokens.append(self.added[part])
                else:
                    pretokens += [
                        pretoken for pretoken, _ in pre_tokenise(normalise(part))
                    ]
        return result

    def _encode_any(self, words: pa.Array) -> pa.Array:
        pretokens_by_word = self._pieces(to_python_strings(words))
        pretokens = list(chain.from_iterable(pretokens_by_word))
        code_points = np.frombuffer("".join(pretokens).encode("utf-32-le"), "<u4")
        pretoken_offsets = lengths_to_offsets(list(map(len, pretokens)))
        return self._merge(
            code_points,
            pretoken_offsets,
            pretoken_offsets[lengths_to_offsets(list(map(len, pretokens_by_word)))],
        )

    def _encode_latin(self, words: pa.Array) -> pa.Array:
        keeps_space, keeps_case = self.latin
        pretokens = pc.ascii_ltrim(
            words.cast(pa.large_string()), "" if keeps_space else " "
        )
        data, offsets = to_utf8_buffer(
            pretokens if keeps_case else pc.utf8_lower(pretokens)
        )
        return self._merge(_BYTE_TO_CODE_POINT[data], offsets, offsets)

    def _merge(
        self,
        code_points: np.ndarray,
        pretoken_offsets: np.ndarray,
        word_offsets: np.ndarray,
    ) -> pa.Array:
        """Apply BPE merges to each pre-token and return the token ids grouped by word."""
        symbols = self.symbols[0][code_points]
        last_indices = pretoken_offsets[1:] - 1
        symbols[last_indices] = self.symbols[1][code_points[last_indices]]
        tokens = self.merges.encode(symbols, np.diff(pretoken_offsets))
        return build_list_array(
            tokens[tokens != INSIDE],
            np.diff(lengths_to_offsets(tokens != INSIDE)[word_offsets]),
        )


def encode(docs: DataFrame, codec: Codec, text: str = "text") -> DataFrame:
    """Tokenise each text and add ``ids`` and ``n_tokens``, overwriting them if they exist.

    Null text is treated as empty, and invalid UTF-8 as U+FFFD. Each row is encoded independently
    and in full; text with no split points takes ``O(n log n)`` time in the worst case.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, ids.value_lengths().cast(pa.int64())]

    return append_columns(
        docs, text, encode_batch, "ids array<int>, n_tokens long", _WORD_CHUNK_BYTES
    )


def decode(encoded: DataFrame, codec: Codec, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column, treating null lists as empty and skipping null or unknown ids."""
    return append_columns(
        encoded, ids, lambda batch: [codec.decode(batch)], "decoded string"
    )


def round_trip_digests(docs: DataFrame, codec: Codec, text: str = "text") -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Use these to compare two tokenised copies of a corpus. Ids are hashed as little-endian uint32.
    """

    def compute_digests(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        id_digests = _sha256_digests(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )
        return [
            ids.value_lengths().cast(pa.int64()),
            id_digests,
            _sha256_digests(*to_utf8_buffer(codec.decode(ids))),
        ]

    added_schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return append_columns(docs, text, compute_digests, added_schema, _WORD_CHUNK_BYTES)


def _sha256_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(values[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
    )


def _split_words(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and the index of each text's first word.

    A word starts at a space that follows printable ASCII or U+00C0 to U+07FF (neither range
    contains whitespace), or at a comma or full stop that follows an ASCII letter.
    """
    data, offsets = to_utf8_buffer(texts)
    boundaries = np.zeros(len(data) + 1, bool)
    if by_word:
        boundaries[1:] = (data > 0x20) & (data < 0x7F)
        boundaries[2:] |= (
            (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & (data[1:] >> 6 == 2)
        )
        boundaries[:-1] &= data == ord(" ")
        is_letter = (data[:-1] | 0x20) - ord("a") < 26
        boundaries[1:-1] |= is_letter & (
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _token_to_bytes(token: str | None, has_decoder: bool) -> bytes | None:
    if token is None:
        return None
    if has_decoder and all(character in _CHAR_TO_BYTE for character in token):
        return bytes(_CHAR_TO_BYTE[character] for character in token)
    return token.encode()


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    component_types = [
        config.get("type")
        for config in (model, last_step, settings["decoder"] or last_step)
    ]
    if component_types != ["BPE", "ByteLevel", "ByteLevel"]:
        raise ValueError(
            "The tokenizer must be byte-level BPE, with a byte-level decoder or none"
        )
    unsupported = ["dropout", "continuing_subword_prefix", "ignore_merges"]
    unsupported += ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        settings["normalizer"]
    )
    configs = [model, *settings["added_tokens"]]
    if enabled := [
        option
        for option in unsupported
        if any(config.get(option) for config in configs)
    ]:
        raise ValueError(f"Cannot use a tokenizer with {', '.join(enabled)}")
