"""Tokenize documents with the tokenizers library and split them into pieces that fit a sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    split_batches,
    unpack_binary,
)
from wardlens.llm.documents import (
    Columns,
    deduplicate_by_id,
    map_batches,
    share,
    select_texts,
)
from wardlens.llm.vocabularies import ID_TYPE, SegmentCache

_SEGMENTS_PER_CALL = 200


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``max_length`` ids.

    Only a document's first piece can be shorter than ``max_length``. Returns ``doc_id``, the
    zero-based ``piece`` index, the ``start`` offset within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers.

    Null or empty text yields only EOS; invalid UTF-8 is replaced with U+FFFD. Document ids are
    handled as in ``deduplicate_by_id``; other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    # Workers reuse broadcast values across tasks, so each loads the tokenizer only once.
    tokenizer = share(
        docs.sparkSession, MemoizedTokenizer(Path(tokenizer_path).read_text("utf-8"))
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            data, offsets = unpack_binary(
                pc.binary_join_element_wise(
                    tokenizer.value.encode(batch["text"]), eos_bytes, b""
                )
            )
            n_tokens = np.diff(offsets) // ID_TYPE.itemsize
            piece_offsets = lengths_to_offsets(-(-n_tokens // max_length))
            doc_idx = offsets_to_segment_ids(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            lengths = np.where(
                piece_idx == 0, (n_tokens[doc_idx] - 1) % max_length + 1, max_length
            )
            token_offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": token_offsets[:-1] - token_offsets[piece_offsets[doc_idx]],
                "length": lengths,
                "ids": pack_binary(data, token_offsets * ID_TYPE.itemsize),
            }

    corpus = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", make_valid_utf8("text")
    )
    return map_batches(
        corpus,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class MemoizedTokenizer:
    """Tokenizer wrapper that caches ids per distinct word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, and every tokenizer thread would retain its own cache indefinitely.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._memo = SegmentCache() if _splits_at_words(tokenizer) else None
        # A byte-level token has one character per byte.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        if self._memo is None:
            return pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in self._ask(texts)]
            )
        data, offsets = unpack_binary(texts)
        return self._memo.encode(data, offsets, _word_ends(data), self._encode_segments)

    def _ask(self, texts: pa.Array) -> Iterator[list[int]]:
        strings = texts.cast(pa.string()).to_pylist()
        encodings = self._library.encode_batch_fast(strings, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _encode_segments(self, segments: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each segment.

        Tokenizer calls are expensive, so segments are concatenated wherever no token can span the
        boundary.
        """
        data, offsets = unpack_binary(pa.array(segments, pa.binary()))
        is_chunk_start = np.ones(len(offsets), bool)
        is_chunk_start[1:-1] = ~_word_ends(data)[offsets[1:-1] - 1]
        is_chunk_start[::_SEGMENTS_PER_CALL] = True
        ids = np.fromiter(
            chain.from_iterable(self._ask(pack_binary(data, offsets[is_chunk_start]))),
            ID_TYPE,
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return (
            pack_binary(ids, token_offsets * ID_TYPE.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes after which the byte-level pre-tokenizer always splits.

    It splits between a visible character and a space, and between a letter and a comma or period.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # There are no whitespace characters from U+00C0 to U+07FF.
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    return is_visible & (after == 0x20) | is_letter & (
        (after == ord(",")) | (after == ord("."))
    )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether ``_word_ends`` is valid for this tokenizer and all of its added tokens."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii()
            and not (token.lstrip or token.rstrip or token.single_word)
            and not set(token.content) & set(" ,.")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
