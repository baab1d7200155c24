"""A static rANS entropy coder (Duda, 2013) with interleaved lanes (Giesen, 2014).

A segment of token ids is split into equal-length blocks that share one frequency table. Within a
block, ids are assigned round-robin to 32 lanes. Each lane has a 64-bit coder state and emits 32-bit
words to a shared stream. A block can be decoded and verified independently, given its checkpoint
and the frequency table.

Binary layout of a segment (little-endian):

=========== ===================================================================================
header      magic, table precision in bits, counts of symbols, blocks, steps, ids, table bytes
table       delta-encoded symbols, followed by their frequencies; uint32, zlib-compressed
checkpoints per block: end offset in words, CRC-32 of the ids, and initial decoder lane states
checksum    CRC-32 of all preceding sections
words       concatenated block streams
=========== ===================================================================================
"""

import math
import struct
import zlib
from dataclasses import dataclass

import numpy as np

MAGIC = b"rANS\x01"
N_LANES = 32
BLOCK_IDS = 32_768

_HEADER_FORMAT = "<5sBIIIQI"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_CHECKPOINT_DTYPE = np.dtype(
    [("end", "<u8"), ("crc", "<u4"), ("states", "<u8", N_LANES)]
)
_STATE_LOWER_BOUND = 1 << 32
_MAX_SYMBOL = (1 << 24) - 1


class CorruptSegmentError(ValueError):
    """Raised when a segment fails a format, length or checksum check."""


def encode_segment(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Compress a non-empty array of ids in [0, 2^24 - 1], in blocks of about ``block_ids`` ids."""
    if not len(ids) or ids.min() < 0 or ids.max() > _MAX_SYMBOL:
        raise ValueError(f"a segment holds one or more ids from 0 to {_MAX_SYMBOL}")
    n_steps = math.ceil(len(ids) / math.ceil(len(ids) / block_ids) / N_LANES)
    n_blocks = math.ceil(len(ids) / (n_steps * N_LANES))
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    precision = max(16, len(symbols).bit_length() + 4)
    frequency = np.zeros(len(counts), np.uint64)
    frequency[symbols] = _quantise_frequencies(counts[symbols], 1 << precision)

    # Pad the last block with the most frequent symbol, which takes the fewest bits to encode.
    padded = np.full(n_blocks * n_steps * N_LANES, counts.argmax(), "<u4")
    padded[: len(ids)] = ids
    blocks = padded.reshape(n_blocks, n_steps, N_LANES)
    checkpoints = np.zeros(n_blocks, _CHECKPOINT_DTYPE)
    checkpoints["states"], checkpoints["end"], words = _encode_blocks(
        blocks, frequency, precision
    )
    checkpoints["crc"] = list(map(zlib.crc32, blocks))

    table = np.concatenate(
        [np.diff(symbols, prepend=0), frequency[symbols].astype(np.int64)]
    )
    table = zlib.compress(table.astype("<u4"))
    sizes = len(symbols), n_blocks, n_steps, len(ids), len(table)
    metadata = (
        struct.pack(_HEADER_FORMAT, MAGIC, precision, *sizes)
        + table
        + checkpoints.tobytes()
    )
    return metadata + zlib.crc32(metadata).to_bytes(4, "little") + words.tobytes()


@dataclass(frozen=True)
class Segment:
    """An encoded segment whose header has been verified."""

    precision: int
    n_steps: int
    n_ids: int
    symbols: np.ndarray
    frequency: np.ndarray
    checkpoints: np.ndarray
    words: np.ndarray

    @classmethod
    def parse(cls, data: bytes) -> "Segment":
        if len(data) < _HEADER_SIZE or data[: len(MAGIC)] != MAGIC:
            raise CorruptSegmentError("these bytes are not a segment of token ids")
        _, precision, *sizes = struct.unpack_from(_HEADER_FORMAT, data)
        n_symbols, n_blocks, n_steps, n_ids, table_size = sizes
        table_end = _HEADER_SIZE + table_size
        crc_offset = table_end + n_blocks * _CHECKPOINT_DTYPE.itemsize
        if data[crc_offset : crc_offset + 4] != zlib.crc32(data[:crc_offset]).to_bytes(
            4, "little"
        ):
            raise CorruptSegmentError(
                "the checksum of the segment's header does not match"
            )
        table = np.frombuffer(zlib.decompress(data[_HEADER_SIZE:table_end]), "<u4")
        checkpoints = np.frombuffer(data, _CHECKPOINT_DTYPE, n_blocks, table_end)
        if len(data) != crc_offset + 4 + 4 * int(checkpoints["end"][-1]):
            raise CorruptSegmentError(
                "the segment is not as long as its checkpoints say"
            )
        words = np.frombuffer(data, "<u4", offset=crc_offset + 4)
        symbols = table[:n_symbols].cumsum(dtype="<u4")
        frequency = table[n_symbols:]
        return cls(precision, n_steps, n_ids, symbols, frequency, checkpoints, words)

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the blocks that contain them."""
        start, stop, _ = slice(start, stop).indices(self.n_ids)
        ids_per_block = self.n_steps * N_LANES
        block_indices = np.arange(
            start // ids_per_block, math.ceil(stop / ids_per_block)
        )
        blocks = self._decode_blocks(block_indices)
        for block_index, block in zip(block_indices, blocks):
            if zlib.crc32(block) != self.checkpoints["crc"][block_index]:
                raise CorruptSegmentError(
                    f"the checksum of block {block_index} does not match"
                )
        return blocks.ravel()[start % ids_per_block :][: max(0, stop - start)]

    def _decode_blocks(self, block_indices: np.ndarray) -> np.ndarray:
        """Decode blocks into a [block, step, lane] array, vectorised over blocks and lanes."""
        frequency = self.frequency.astype(np.uint64)
        cum_frequency = frequency.cumsum() - frequency
        slot_to_entry = np.arange(len(frequency), dtype=np.int32).repeat(self.frequency)
        cursor = np.append(0, self.checkpoints["end"].astype(np.int64))[block_indices]
        states = self.checkpoints["states"][block_indices].ravel()
        # A corrupt block may read past the end of the stream; its checksum catches this later.
        words = np.append(self.words, np.uint32(0))
        blocks = np.empty((len(block_indices), self.n_steps, N_LANES), "<u4")
        for step in range(self.n_steps):
            slot = states & ((1 << self.precision) - 1)
            entry = slot_to_entry.take(slot.view(np.int64)).astype(np.intp)
            blocks[:, step] = self.symbols.take(entry).reshape(-1, N_LANES)
            remainder = slot - cum_frequency.take(entry)
            states = frequency.take(entry) * (states >> self.precision) + remainder

            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            n_read = np.bincount(renorm_lanes // N_LANES, minlength=len(block_indices))
            cursor += n_read
            offsets = (cursor - n_read.cumsum()).repeat(n_read) + np.arange(
                len(renorm_lanes)
            )
            states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
                offsets, mode="clip"
            )
        return blocks


def _quantise_frequencies(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale ``counts`` to positive integer frequencies that sum to ``total``."""
    frequency = 1 + counts * (total - len(counts)) // counts.sum()
    frequency[counts.argmax()] += total - frequency.sum()
    return frequency


def _encode_blocks(
    blocks: np.ndarray, frequency: np.ndarray, precision: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode blocks and return the final lane states, block end offsets and word stream.

    rANS is last-in, first-out, so encoding runs in reverse to let the decoder read forwards.
    """
    cum_frequency = frequency.cumsum() - frequency
    states = np.full((len(blocks), N_LANES), _STATE_LOWER_BOUND, np.uint64)
    low_words = np.empty(blocks.shape, "<u4")
    is_emitted = np.empty(blocks.shape, bool)
    for step in reversed(range(blocks.shape[1])):
        symbol = blocks[:, step].astype(np.intp)
        symbol_frequency = frequency.take(symbol)
        needs_renorm = states >> (64 - precision) >= symbol_frequency
        low_words[:, step], is_emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            states >> needs_renorm * np.uint64(32), symbol_frequency
        )
        states = (quotient << precision) + remainder + cum_frequency.take(symbol)
    end_offsets = np.cumsum(list(map(np.count_nonzero, is_emitted)))
    return states, end_offsets, low_words.ravel().take(np.flatnonzero(is_emitted))
