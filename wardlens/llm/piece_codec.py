"""Encode and decode text with a SentencePiece BPE model.

Encoding starts from single characters. A priority queue holds every adjacent pair that forms a
vocabulary piece, ordered by highest score and then leftmost position, and pairs are merged until
the queue is empty. Two bytes that are never adjacent in any piece cannot be merged, so texts are
split between them, and each task runs the merge loop once per distinct segment.

The sentencepiece library is used to load the model, normalize text and verify the results.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from wardlens.llm.arrays import pack_binary, split_batches, unpack_binary
from wardlens.llm.documents import Columns, map_batches, share, select_texts
from wardlens.llm.vocabularies import ID_TYPE, SPACE_MARK, SegmentCache, text_pieces

_SLICE_BYTES = 2**21
_PROBE_SEGMENTS = 50


def encode_texts(
    docs: DataFrame, model_path: str, with_decoded: bool = False, verify: bool = True
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and ``ids``, including BOS and EOS.

    ``ids`` is binary: little-endian unsigned 32-bit integers, matching the token file format.
    ``with_decoded`` adds ``decoded``, the round-tripped text. With ``verify``, the first text and
    all newly encoded segments of each batch are checked against sentencepiece, and any mismatch
    fails the job.

    Null or empty text yields only BOS and EOS; invalid UTF-8 is replaced with U+FFFD. Rows are
    processed independently, so duplicate rows and null ids pass through. Other columns are ignored.
    Long texts are not truncated, and empty input returns an empty DataFrame.
    """
    codec_broadcast = _broadcast_codec(docs, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = codec_broadcast.value
        encoder = Encoder(codec)
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            ids = encoder.encode(batch["text"].to_pylist())
            if verify:
                encoder.verify(batch["text"][0].as_py())
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(unpack_binary(ids)[1]) // ID_TYPE.itemsize,
                "ids": ids,
                "decoded": codec.decode(ids) if with_decoded else None,
            }

    return map_batches(
        select_texts(docs).withColumn("text", make_valid_utf8("text")),
        encode_batches,
        "doc_id long, n_tokens long, ids binary"
        + (", decoded string" if with_decoded else ""),
    )


def decode_ids(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and packed ``ids`` into ``doc_id`` and ``text``.

    Null or empty ``ids`` decode to an empty string. Each byte piece that is not part of a valid
    UTF-8 character decodes to U+FFFD.
    """
    codec_broadcast = _broadcast_codec(encoded_df, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "ids", _SLICE_BYTES):
            yield {
                "doc_id": batch["doc_id"],
                "text": codec_broadcast.value.decode(batch["ids"]),
            }

    ids_df = encoded_df.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


def _broadcast_codec(df: DataFrame, model_path: str) -> Broadcast:
    return share(df.sparkSession, PieceCodec(Path(model_path).read_bytes()))


def _pack_ids(*ids: int) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceCodec:
    """Lookup tables for BPE merging and decoding, from a serialized model with byte fallback."""

    def __init__(self, serialized: bytes) -> None:
        self.serialized = serialized
        model = self.library()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("The model must have a piece for every byte.")
        pieces = text_pieces(model)
        self.begin = _pack_ids(model.bos_id())
        self.end = _pack_ids(model.eos_id())
        self._costs = {
            text: -model.get_score(piece_id) for text, piece_id in pieces.items()
        }
        self._ids = {text: _pack_ids(piece_id) for text, piece_id in pieces.items()}
        self._byte_ids = [_pack_ids(piece_id) for piece_id in byte_ids]

        # Indexed by the bytes on either side of a split. 0x80 to 0xBF are UTF-8 continuation bytes.
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for raw in map(str.encode, pieces) for pair in zip(raw, raw[1:])
        }
        for left, right in byte_pairs:
            self.may_cut[left, right] = False

        # The first piece of a text is decoded without the prefix space added during encoding.
        leading_bytes = [
            model.decode([piece_id]).encode() for piece_id in range(model.vocab_size())
        ]
        for byte, piece_id in enumerate(byte_ids):
            leading_bytes[piece_id] = bytes([byte])
        inner_bytes = leading_bytes.copy()
        for text, piece_id in pieces.items():
            inner_bytes[piece_id] = text.encode()
        self._spellings = pa.array(inner_bytes + leading_bytes, pa.binary())
        self._is_visible = np.array([bool(piece_bytes) for piece_bytes in inner_bytes])

    def library(self) -> sentencepiece.SentencePieceProcessor:
        """Load the same model as a ``SentencePieceProcessor``."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.serialized)

    def merge(self, segment: str) -> bytes:
        """Apply BPE merges to a non-empty, normalized segment and return its packed token ids."""
        get_cost, size = self._costs.get, len(segment)
        # A symbol is a range of the segment. An end of 0 marks one merged into its left neighbour.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (cost, start, start + 1, start + 2)
            for start, cost in enumerate(map(get_cost, map(add, segment, segment[1:])))
            if cost is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            prev_start = prev_starts[start]
            next_end = ends[end]
            if start and (cost := get_cost(segment[prev_start:end])) is not None:
                heappush(heap, (cost, prev_start, start, end))
            if end < size and (cost := get_cost(segment[start:next_end])) is not None:
                heappush(heap, (cost, start, end, next_end))

        ids, start = [], 0
        while start < size:
            symbol, start = segment[start : ends[start]], ends[start]
            ids.append(self._ids.get(symbol) or self._as_bytes(symbol))
        return b"".join(ids)

    def _as_bytes(self, symbol: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in symbol.encode())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token ids to text."""
        data, offsets = unpack_binary(packed_ids)
        ids = data.view(ID_TYPE).astype(np.int32)
        offsets = offsets // ID_TYPE.itemsize
        visible_idx = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        leading_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        ids[leading_idx[leading_idx < offsets[1:]]] += len(self._is_visible)
        decoded_bytes, piece_offsets = unpack_binary(self._spellings.take(ids))
        raw = pack_binary(decoded_bytes, piece_offsets[offsets])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])


class Encoder:
    """Per-task encoder that caches encoded segments."""

    def __init__(self, codec: PieceCodec) -> None:
        self._codec = codec
        self._library = codec.library()
        self._memo = SegmentCache()
        self._unverified: list[str] = []

    def encode(self, raw_texts: list[str]) -> pa.Array:
        """Return the packed token ids for each text."""
        normalized = [
            self._library.normalize(text).replace(SPACE_MARK, " ") for text in raw_texts
        ]
        data, offsets = unpack_binary(pa.array(normalized, pa.string()))
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        self._unverified = []
        ids = self._memo.encode(
            data, offsets, self._codec.may_cut.take(byte_pairs), self._merge
        )
        return pc.binary_join_element_wise(self._codec.begin, ids, self._codec.end, b"")

    def _merge(self, segments: list[bytes]) -> Iterator[bytes]:
        self._unverified = [segment.decode() for segment in segments]
        return map(self._codec.merge, self._unverified)

    def verify(self, text: str) -> None:
        """Check ``text`` and the cache misses of the last ``encode`` call against sentencepiece."""
        new_segments = self._unverified
        samples = [text] + [
            "\n".join(new_segments[start : start + _PROBE_SEGMENTS])
            for start in range(0, len(new_segments), _PROBE_SEGMENTS)
        ]
        expected = self._library.encode(
            samples, add_bos=True, add_eos=True, num_threads=1
        )
        actual = self.encode(samples)
        for sample, actual_ids, expected_ids in zip(
            samples, actual.to_pylist(), expected
        ):
            if actual_ids != _pack_ids(*expected_ids):
                raise ValueError(
                    f"The library encodes this differently: {sample[:200]!r}"
                )
        if self._codec.decode(actual[:1])[0].as_py() != self._library.decode(
            expected[0]
        ):
            raise ValueError(f"The library decodes this differently: {text[:200]!r}")
