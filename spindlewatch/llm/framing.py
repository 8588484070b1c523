"""TFRecord framing: payload length, masked CRC-32C of the length, payload, masked CRC-32C of the payload."""

from collections.abc import Sequence
from itertools import islice

import numpy as np

# The reversed Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_BLOCK_BYTES = 256


class Crc32c:
    """Vectorised CRC-32C over a batch of messages; the standard library provides only the IEEE CRC-32.

    CRCs are linear, so the blocks of all messages are checksummed together and then combined per message.
    """

    def __init__(self) -> None:
        self._after_two_bytes = np.arange(1 << 16, dtype=np.uint32)
        for _ in range(16):
            self._after_two_bytes = _shift_bit(self._after_two_bytes)
        self._start_after = [0xFFFFFFFF]
        for _ in range(8 * _BLOCK_BYTES):
            self._start_after.append(_shift_bit(self._start_after[-1]))
        single_byte_blocks = np.zeros((4 * 256, _BLOCK_BYTES // 4), np.uint32)
        single_byte_blocks[:, 0] = [
            byte << shift for shift in (0, 8, 16, 24) for byte in range(256)
        ]
        self._after_block = (
            self._sum_blocks(single_byte_blocks).reshape(4, 256).tolist()
        )

    def _sum_blocks(self, blocks: np.ndarray) -> np.ndarray:
        state = np.zeros(len(blocks), np.uint32)
        for word in np.ascontiguousarray(blocks.T):
            state ^= word
            for _ in range(2):
                state = self._after_two_bytes.take(state & 0xFFFF) ^ (state >> 16)
        return state

    def __call__(self, messages: Sequence[bytes]) -> list[int]:
        """Return each message's checksum. Messages are left-padded with zeros, which leave a zero state unchanged."""
        padded = b"".join(
            bytes(_BLOCK_BYTES - len(message) % _BLOCK_BYTES) + message
            for message in messages
        )
        block_crcs = iter(
            self._sum_blocks(
                np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4)
            ).tolist()
        )
        lut0, lut1, lut2, lut3 = self._after_block
        checksums = []
        for message in messages:
            full_blocks, leading_bytes = divmod(len(message), _BLOCK_BYTES)
            crc = self._start_after[8 * leading_bytes] ^ next(block_crcs)
            for block_crc in islice(block_crcs, full_blocks):
                crc = (
                    lut0[crc & 255]
                    ^ lut1[crc >> 8 & 255]
                    ^ lut2[crc >> 16 & 255]
                    ^ lut3[crc >> 24]
                    ^ block_crc
                )
            checksums.append(crc ^ 0xFFFFFFFF)
        return checksums


def _shift_bit(state: np.ndarray | int) -> np.ndarray | int:
    return (state >> 1) ^ (state & 1) * _POLYNOMIAL


def _mask_checksum(checksum: int) -> bytes:
    return (((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def frame_records(payloads: Sequence[bytes], crc: Crc32c) -> list[bytes]:
    """Wrap each payload in a TFRecord frame."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    return [
        length + _mask_checksum(length_crc) + payload + _mask_checksum(payload_crc)
        for length, length_crc, payload, payload_crc in zip(
            lengths, crc(lengths), payloads, crc(payloads)
        )
    ]


def unframe_records(records: Sequence[bytes], crc: Crc32c) -> list[bytes | None]:
    """Return each record's payload, or None if its length or either checksum is invalid."""
    payloads = [
        record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES] for record in records
    ]
    reframed = frame_records(payloads, crc)
    return [
        payload if record == expected else None
        for payload, record, expected in zip(payloads, records, reframed)
    ]
