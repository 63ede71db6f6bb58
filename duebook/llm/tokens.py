"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer
from tokenizers import Tokenizer

from duebook.llm.batches import (
    sizes_to_offsets,
    iter_chunk_slices,
    from_raw_bytes,
    make_list_array,
    chunked_text_udf,
    concat_ranges,
    to_raw_bytes,
    make_struct_array,
)
from duebook.llm.words import WordCache, split_words

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_WHITESPACE_SAMPLE = " It's  two\twords,\nor 12 (more).\r\n"
# Rare in real text, and encodes to a single token in a byte-level vocabulary.
_WORD_SEPARATOR = "\x01"
_ENCODE_CHUNK_BYTES = 2**14


def token_pieces(
    docs: DataFrame, tokenizer_file: Path, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``max_tokens``.

    ``tokenizer_file`` is in the ``tokenizers`` library format. Returns one row per piece:
    ``doc_id``, the zero-based ``piece`` index, the ``start`` token offset within the document,
    ``length``, and ``ids`` packed as little-endian uint32. A null or empty text yields only
    ``end_id``. Duplicate rows and rows with a null ``doc_id`` are kept. Other columns are ignored.

    If the tokenizer drops whitespace, texts are encoded word by word and frequent words are cached
    per worker. Trailing punctuation is split off first where that does not change the token ids.
    Other tokenizers encode whole texts.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    tokenizer = _load_tokenizer(tokenizer_json.value)
    by_word = _drops_whitespace(tokenizer)
    encode_uncached = _encode_concatenated if by_word else _encode
    cache = WordCache(
        spark, lambda: partial(encode_uncached, _load_tokenizer(tokenizer_json.value))
    )
    if by_word:
        encode = partial(
            _encode_by_word, memo=cache, word_ends=_word_delimiters(tokenizer)
        )
    else:
        encode = partial(_encode_by_text, memo=cache)
    kernel = partial(
        _encode_and_split, encode=encode, end_id=end_id, max_tokens=max_tokens
    )
    return docs.select(
        "doc_id",
        inline_outer(chunked_text_udf(kernel, _PIECES_SCHEMA, 4 * 2**20)("text")),
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Each Spark task has one core, so a thread per machine core would only waste memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    full_text = pa.array([_WHITESPACE_SAMPLE])
    words = pa.array(_WHITESPACE_SAMPLE.split())
    return (
        _encode(tokenizer, full_text)
        .flatten()
        .equals(_encode(tokenizer, words).flatten())
    )


def _word_delimiters(tokenizer: Tokenizer) -> str:
    """Return punctuation that can be split from a preceding letter without changing token ids.

    Characters in added tokens are excluded, because added tokens are matched before splitting.
    """
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )

    def encode_probes(suffix: str) -> pa.Array:
        probes = [
            f"{letter}{suffix} ab{letter}{suffix}s" for letter in string.ascii_letters
        ]
        return _encode(tokenizer, pa.array(probes))

    candidates = (char for char in string.punctuation if char not in added_token_chars)
    return "".join(
        char
        for char in candidates
        if encode_probes(char).equals(encode_probes(f" {char}"))
    )


def _insert_delimiter_spaces(texts: pa.Array, word_ends: str) -> pa.Array:
    """Insert a space before each ``word_ends`` character that follows an ASCII letter."""
    data, offsets = to_raw_bytes(texts)
    is_delimiter, is_letter = (
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (word_ends, string.ascii_letters)
    )
    delimiter_positions = np.flatnonzero(is_delimiter[data[1:]]) + 1
    insert_positions = delimiter_positions[is_letter[data[delimiter_positions - 1]]]
    new_offsets = offsets + np.searchsorted(insert_positions, offsets)
    return from_raw_bytes(
        np.insert(data, insert_positions, ord(" ")), new_offsets, pa.large_string()
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode texts in small chunks to limit memory, as encodings are much larger than the text."""

    def encode_chunk(chunk: pa.Array) -> pa.Array:
        strings = chunk.to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    return pa.concat_arrays(
        [
            encode_chunk(texts[rows])
            for rows in iter_chunk_slices(texts, _ENCODE_CHUNK_BYTES)
        ]
    )


def _encode_concatenated(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words at about half the cost of :func:`_encode`. The tokenizer must drop whitespace.

    Each chunk is encoded as one string with a separator after every word, and the token ids are
    split on the separator. If a word itself produces the separator's id, that chunk falls back to
    encoding each word individually.
    """
    separator_ids = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids
    if len(separator_ids) != 1:
        return _encode(tokenizer, words)

    def encode_chunk(chunk: pa.Array) -> pa.Array:
        joined_text = f" {_WORD_SEPARATOR} ".join(
            [*chunk.to_numpy(zero_copy_only=False), ""]
        )
        (encoding,) = tokenizer.encode_batch_fast(
            [joined_text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, _TOKEN_ID_DTYPE)
        separator_positions = np.flatnonzero(ids == separator_ids[0])
        if len(separator_positions) != len(chunk):
            return _encode(tokenizer, chunk)
        return make_list_array(
            np.append(0, separator_positions - np.arange(len(chunk))),
            np.delete(ids, separator_positions),
        )

    return pa.concat_arrays(
        [
            encode_chunk(words[rows])
            for rows in iter_chunk_slices(words, _ENCODE_CHUNK_BYTES)
        ]
    )


def _flat_ids(
    memo: WordCache, dictionary: pa.Array, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    encoded = memo.values(dictionary).take(indices)
    return encoded.flatten().to_numpy(), encoded.offsets.to_numpy().astype(np.int64)


def _encode_by_word(
    texts: pa.Array, memo: WordCache, word_ends: str
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(_insert_delimiter_spaces(texts, word_ends))
    ids, offsets = _flat_ids(memo, words.vocabulary, words.ids)
    return ids, offsets[words.bounds]


def _encode_by_text(texts: pa.Array, memo: WordCache) -> tuple[np.ndarray, np.ndarray]:
    dict_encoded = texts.dictionary_encode()
    return _flat_ids(memo, dict_encoded.dictionary, dict_encoded.indices.to_numpy())


def _encode_and_split(
    texts: pa.Array,
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    end_id: int,
    max_tokens: int,
) -> pa.Array:
    ids, offsets = encode(texts)
    ids = np.insert(ids.astype(_TOKEN_ID_DTYPE, copy=False), offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // max_tokens)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        np.repeat(token_counts, piece_counts) - piece_indices * max_tokens, max_tokens
    )
    packed_ids = from_raw_bytes(
        ids,
        sizes_to_offsets(piece_lengths) * _TOKEN_ID_DTYPE.itemsize,
        pa.large_binary(),
    )
    return make_list_array(
        sizes_to_offsets(piece_counts),
        make_struct_array(
            piece=piece_indices.astype(np.int32),
            start=piece_indices * max_tokens,
            length=piece_lengths,
            ids=packed_ids.cast(pa.binary()),
        ),
    )
