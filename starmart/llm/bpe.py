"""BPE encoding and decoding that matches the output of the `tokenizers` library.

Token ids are stored as binary values of little-endian uint32, the format that training data loaders read.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from pathlib import Path
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.arrays import lengths_to_offsets, pack, unpack_binary_array
from starmart.llm.backtracking import BacktrackingEncoder
from starmart.llm.columns import iter_slices, stream_slices, text_or_empty

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
# Words are deduplicated within batches of this size, so each distinct word is encoded once per batch.
ENCODE_BATCH_BYTES = 8 << 20

# Normalizer and pre-tokenizer configs required in a vocabulary file, as serialised by `tokenizers`.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    BYTE_PRE_TOKENIZER | {"use_regex": False},
]

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 0x100)
)

# Fast path: chunks with only printable ASCII (except the apostrophe) and Latin-1 letters can be split bytewise.
_SPECIAL_CHAR_PATTERN = r"[^!-&(-~À-ÖØ-öø-ÿ]"
_LETTER, _DIGIT, _OTHER = range(3)
_BYTE_CLASSES = np.full(0x100, _OTHER, np.uint8)
_BYTE_CLASSES[[*ascii_letters.encode(), *range(0x80, 0x100)]] = _LETTER
_BYTE_CLASSES[[*digits.encode()]] = _DIGIT
_IS_VISIBLE = np.array([0x20 < byte < 0x7F for byte in range(0x100)])
_IS_SPACE = np.array([chr(byte) in whitespace for byte in range(0x100)])


class Bpe(ABC):
    """Base class for byte-level BPE vocabularies. Subclasses define pre-tokenization and decoding.

    Args:
        path: A `tokenizers` JSON file, read once at construction. Executors receive the derived lookup tables.
    """

    def __init__(self, path: str | Path):
        merges = self._read(path)
        self._encoder = BacktrackingEncoder(
            [*self._inner_symbol.tolist(), *self._last_symbol.tolist()], merges
        )

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids."""

    @abstractmethod
    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each token id sequence to text."""

    @abstractmethod
    def _check_rules(self, config: dict) -> None:
        """Raise `ValueError` if the tokenizer config does not match the text processing this class implements."""

    @abstractmethod
    def _spell(self, token: str) -> bytes:
        """Return the bytes that a token decodes to."""

    def _read(self, path: str | Path) -> list[tuple[int, int, int]]:
        """Load the normalizer, pre-tokenizer and lookup tables from a vocabulary file and return its merges."""
        tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        self._check_rules(config)
        _validate_options(config)
        self._normalizer, self._pre_tokenizer = (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )

        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        self._inner_symbol = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_symbol = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or r"\b\B"
        )
        tokens = (
            tokenizer.id_to_token(token_id)
            for token_id in range(max((vocab | self._special).values()) + 1)
        )
        self._spellings = pa.array(
            [self._spell(text) if text else b"" for text in [*tokens, None]],
            pa.large_binary(),
        )
        return [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in config["model"]["merges"]
        ]

    def _spelled_out(self, encoded: pa.Array) -> pa.Array:
        """Look up each token's bytes in the decoding table and concatenate them per id sequence."""
        ids, offsets = unpack_binary_array(encoded, ID_TYPE)
        return _concat_segments(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1)), offsets
        )

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        """Encode arbitrary chunks, normalised and split by `tokenizers` because its Unicode tables define letters."""
        words, special_ids, offsets = [], [], [0]
        for chunk in chunks.to_pylist():
            for part in re.split(f"({self._special_pattern})", chunk):
                if part in self._special:
                    words.append(b"")
                    special_ids.append(np.array(self._special[part], ID_TYPE).tobytes())
                    continue
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    words.append(word.translate(_CODEPOINT_TO_BYTE).encode("latin-1"))
                    special_ids.append(None)
            offsets.append(len(words))
        word_ids = self._encode_words(pa.array(words, pa.large_binary()))
        return _concat_segments(
            pc.coalesce(pa.array(special_ids, pa.large_binary()), word_ids),
            np.array(offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        data, offsets = unpack_binary_array(dict_array.dictionary)
        symbols = self._inner_symbol[data]
        last_indices = offsets[offsets > 0] - 1
        symbols[last_indices] = self._last_symbol[data[last_indices]]
        tokens, offsets = self._encoder.encode(symbols, offsets)
        return pack(tokens.astype(ID_TYPE), offsets).take(dict_array.indices)


class WordBpe(Bpe):
    """BPE vocabulary with an end-of-word suffix. Lowercases text and drops whitespace.

    Args:
        path: Defaults to `DEFAULT_VOCABULARY` in the `$TOKENIZER_DIR` directory.
    """

    def __init__(self, path: str | Path | None = None):
        super().__init__(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text. Words never span whitespace, so each distinct whitespace-split chunk is encoded once."""
        chunks = pc.ascii_split_whitespace(texts)
        dict_array = chunks.flatten().dictionary_encode()
        use_fallback = pc.match_substring_regex(
            dict_array.dictionary, f"{_SPECIAL_CHAR_PATTERN}|{self._special_pattern}"
        )
        plain_ids = self._encode_plain(
            dict_array.dictionary.filter(pc.invert(use_fallback))
        )
        fallback_ids = self._encode_any(dict_array.dictionary.filter(use_fallback))
        use_fallback = use_fallback.to_numpy(zero_copy_only=False)
        positions = (
            np.where(
                use_fallback,
                len(plain_ids) + use_fallback.cumsum(),
                (~use_fallback).cumsum(),
            )
            - 1
        )
        chunk_ids = pa.concat_arrays([plain_ids, fallback_ids]).take(positions)
        return _concat_segments(
            chunk_ids.take(dict_array.indices), chunks.offsets.to_numpy()
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each id sequence to its tokens, joined by single spaces."""
        data, offsets = unpack_binary_array(self._spelled_out(encoded))
        nonempty = np.diff(offsets) > 0
        return pack(
            np.delete(data, offsets[1:][nonempty] - 1),
            offsets - lengths_to_offsets(nonempty),
            pa.large_string(),
        )

    def _encode_plain(self, chunks: pa.Array) -> pa.Array:
        data, offsets = unpack_binary_array(pc.utf8_lower(chunks))
        byte_classes = _BYTE_CLASSES[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) | (
            byte_classes[1:] == _DIGIT
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return _concat_segments(
            self._encode_words(pack(data, bounds)), np.searchsorted(bounds, offsets)
        )

    def _check_rules(self, config: dict) -> None:
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers")
        is_supported = (config["normalizer"] or {}).get(
            "normalizers"
        ) == NORMALIZERS and steps == WORD_PRE_TOKENIZERS
        if (
            not is_supported
            or config["decoder"]
            or not config["model"].get("end_of_word_suffix")
        ):
            raise ValueError(
                "Expected a lower-casing byte-level BPE vocabulary with word ends"
            )

    def _spell(self, token: str) -> bytes:
        return f"{token} ".encode()


class ByteBpe(Bpe):
    """Lossless BPE vocabulary that preserves case and whitespace, so every text round-trips exactly."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text. Whitespace can only start a word, so split there and encode each distinct chunk once."""
        data, offsets = unpack_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_VISIBLE[data[:-1]] & _IS_SPACE[data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = pack(data, bounds, pa.large_string()).dictionary_encode()
        return _concat_segments(
            self._encode_any(chunks.dictionary).take(chunks.indices),
            np.searchsorted(bounds, offsets),
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each id sequence to text. Incomplete UTF-8 sequences are replaced with U+FFFD."""
        texts = [
            data.decode(errors="replace")
            for data in self._spelled_out(encoded).to_pylist()
        ]
        return pa.array(texts, pa.large_string())

    def _check_rules(self, config: dict) -> None:
        pipeline = (
            config["normalizer"],
            config["pre_tokenizer"],
            (config["decoder"] or {}).get("type"),
        )
        if pipeline != (None, BYTE_PRE_TOKENIZER, "ByteLevel") or config["model"].get(
            "end_of_word_suffix"
        ):
            raise ValueError(
                "Expected a byte-level BPE vocabulary that leaves texts as they are"
            )

    def _spell(self, token: str) -> bytes:
        return (
            token.encode()
            if token in self._special
            else token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        )


def read_vocabulary(path: str | Path) -> Bpe:
    """Load a `tokenizers` JSON file as `WordBpe` if it has an end-of-word suffix, otherwise as `ByteBpe`."""
    word_suffix = json.loads(Path(path).read_bytes())["model"].get("end_of_word_suffix")
    return WordBpe(path) if word_suffix else ByteBpe(path)


def encode(
    df: DataFrame, vocabulary: Bpe, text_col: str = "text", name: str = "ids"
) -> DataFrame:
    """Add each text's token ids as binary column `name`, without truncation or a shuffle.

    No special tokens are added, but any that appear literally in a text map to their ids. Null, empty or blank
    texts produce no ids. All rows and columns are preserved, except that an existing column `name` is replaced.
    """
    return df.withColumn(
        name,
        stream_slices(
            vocabulary.encode, text_or_empty(text_col), "binary", ENCODE_BATCH_BYTES
        ),
    )


def decode(
    df: DataFrame, vocabulary: Bpe, ids_col: str = "ids", name: str = "decoded"
) -> DataFrame:
    """Decode each id sequence, including special tokens, into string column `name`.

    Null or empty sequences decode to an empty string, and unknown ids are skipped. All rows and columns are
    preserved, except that an existing column `name` is replaced.
    """
    return df.withColumn(
        name,
        stream_slices(vocabulary.decode, F.coalesce(ids_col, F.lit(b"")), "string"),
    )


def encode_and_decode(
    df: DataFrame, vocabulary: Bpe, text_col: str = "text", name: str = "tokens"
) -> DataFrame:
    """Add a struct of `ids` and `decoded`, running `encode` and `decode` in one worker to halve memory usage."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        decoded = pa.concat_arrays(
            [vocabulary.decode(ids_slice) for ids_slice in iter_slices(ids)]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return_type = "struct<ids: binary, decoded: string>"
    return df.withColumn(
        name,
        stream_slices(
            round_trip, text_or_empty(text_col), return_type, ENCODE_BATCH_BYTES
        ),
    )


def token_count(ids_col: str | Column) -> Column:
    """Return the number of token ids in each binary value."""
    return (F.octet_length(ids_col) / ID_TYPE.itemsize).cast("long")


def _concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive offsets, without copying."""
    data, value_offsets = unpack_binary_array(values)
    return pack(data, value_offsets[offsets])


def _validate_options(config: dict) -> None:
    unsupported = [
        config["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            re.search(r"\s", token["content"]),
        ]
        unsupported += [token["normalized"] and config["normalizer"]]
    if any(unsupported):
        raise ValueError(
            "Dropout, subword prefixes, skipped merges and context-bound special tokens are not supported"
        )
