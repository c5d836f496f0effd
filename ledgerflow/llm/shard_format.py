"""File format for bit-packed token ids, with random access by document or token offset.

All values are little-endian, and all except the token ids are signed 64-bit integers::

    blocks   token ids of whole documents, ``bits`` bits each; blocks are byte-aligned
    index    byte offset of each block, then token offset of each block,
             id of each document, then exclusive end token offset of each document
    footer   bits, number of blocks, number of documents, and the 8 bytes of MAGIC
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerflow.llm.arrays import sizes_to_offsets

MAGIC = b"TOKPACK1"
_FOOTER_BYTES = 32
# A group of eight ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8


def required_bit_width(vocab_size: int) -> int:
    """Return the minimum number of bits needed to store any id in the vocabulary."""
    return max(1, (vocab_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids of up to 32 bits, LSB first, padding to a multiple of eight ids."""
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), bits + 8), np.uint8)
    for lane, (window, shift) in enumerate(_iter_lanes(packed, bits)):
        window |= groups[:, lane].astype(np.uint64) << shift
    return packed[:, :bits].tobytes()


def unpack_ids(data: bytes, bits: int) -> np.ndarray:
    """Unpack the output of :func:`pack_ids`. The result includes the padding."""
    packed = np.pad(np.frombuffer(data, np.uint8).reshape(-1, bits), ((0, 0), (0, 8)))
    groups = np.empty((len(packed), _IDS_PER_GROUP), "<u4")
    for lane, (window, shift) in enumerate(_iter_lanes(packed, bits)):
        groups[:, lane] = (window >> shift) & np.uint64((1 << bits) - 1)
    return groups.ravel()


class ShardWriter:
    """Writes one shard to ``stream``, block by block."""

    def __init__(self, stream: pa.NativeFile, bits: int) -> None:
        self._stream, self._bits = stream, bits
        self._first_bytes: list[int] = []
        self._first_tokens: list[int] = []
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_tokens = 0

    def add_block(
        self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Append a block of documents, given their token counts and concatenated token ``ids``."""
        self._first_bytes.append(self._stream.tell())
        self._first_tokens.append(self.n_tokens)
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(lengths)
        self._stream.write(pack_ids(ids, self._bits))
        self.n_tokens += len(ids)

    def finish(self) -> np.ndarray:
        """Write the index and footer, and return the document ids. Requires at least one block."""
        doc_ids = np.concatenate(self._doc_ids)
        doc_ends = sizes_to_offsets(np.concatenate(self._lengths))[1:]
        footer = [self._bits, len(self._first_bytes), len(doc_ids)]
        metadata = np.concatenate(
            [self._first_bytes, self._first_tokens, doc_ids, doc_ends, footer]
        )
        self._stream.write(metadata.astype("<i8").tobytes() + MAGIC)
        return doc_ids


class ShardReader:
    """Loads the index of an open shard, then reads only the requested byte ranges."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        index_end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(index_end, 0))
        if index_end < 0 or not footer.endswith(MAGIC):
            raise ValueError("This is not a complete token shard.")
        self.bits, n_blocks, n_documents = np.frombuffer(footer, "<i8", 3).tolist()
        index_bytes = 16 * (n_blocks + n_documents)
        index = np.frombuffer(file.read_at(index_bytes, index_end - index_bytes), "<i8")
        sections = np.split(index, np.cumsum([n_blocks, n_blocks, n_documents]))
        self._first_bytes, block_starts, self.doc_ids, doc_ends = sections
        self._block_bounds = np.append(block_starts, doc_ends[-1])
        self.bounds = np.append(0, doc_ends)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, clamping ``end`` to the shard length."""
        chunks = [np.empty(0, "<u4")]
        end = min(end, self.bounds[-1])
        while start < end:
            block = np.searchsorted(self._block_bounds, start, side="right") - 1
            count = min(end, self._block_bounds[block + 1]) - start
            group, offset = divmod(start - self._block_bounds[block], _IDS_PER_GROUP)
            n_bytes = -(-(offset + count) // _IDS_PER_GROUP) * self.bits
            data = self._file.read_at(
                n_bytes, self._first_bytes[block] + group * self.bits
            )
            chunks.append(unpack_ids(data, self.bits)[offset : offset + count])
            start += count
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of one document."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.bounds[doc_index], self.bounds[doc_index + 1])

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, their token offsets in the shard, and token ids."""
        for start, end in pairwise(np.searchsorted(self.bounds, self._block_bounds)):
            offsets = self.bounds[start : end + 1]
            yield self.doc_ids[start:end], offsets, self.tokens(offsets[0], offsets[-1])


def _iter_lanes(
    packed: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """For each position in a group, yield a 64-bit view of it across all groups and its bit shift."""
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bits, 8)
        yield packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], np.uint64(
            shift
        )
