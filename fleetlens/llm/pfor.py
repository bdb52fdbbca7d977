"""Token file format using patched frame-of-reference (PFOR) compression (Zukowski et al., 2006).

Token IDs are split into blocks of 256. Each ID is stored as a delta from the block minimum,
bit-packed at the width required by a given percentile of the deltas. The few deltas that exceed
this width are *exceptions*: their positions and high bits are stored separately and patched in
during decoding. All numbers are little-endian. A file contains the following sections:

1. One ``HEADER_DTYPE`` record.
2. One ``DOCUMENT_DTYPE`` record per document, with null document IDs first.
3. Block index for random access: one ``BLOCK_DTYPE`` record per block, plus one for end offsets.
4. Packed blocks: one 32-byte bit plane per bit of width, least significant bit first.
5. Exception positions within their blocks, one byte each.
6. Exception high bits, ``exception_bytes`` bytes each.
"""

from collections.abc import Sequence

import numpy as np

from fleetlens.llm.batches import lengths_to_offsets

MAGIC = b"PFOR1"
BLOCK_SIZE = 256
PLANE_BYTES = BLOCK_SIZE // 8

HEADER_DTYPE = np.dtype(
    [
        ("magic", "S5"),
        ("exception_bytes", "u1"),
        ("documents", "<u4"),
        ("null_ids", "<u4"),
    ]
)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("tokens", "<u4")])
BLOCK_DTYPE = np.dtype(
    [("minimum", "<u4"), ("first_plane", "<u4"), ("first_exception", "<u4")]
)


def encode(
    doc_ids: Sequence[int | None],
    lengths: Sequence[int],
    token_ids: np.ndarray,
    percentile: float,
) -> bytes:
    """Encode a token file from concatenated ``token_ids`` and per-document ``lengths``."""
    padding = np.repeat(token_ids[-1:], -len(token_ids) % BLOCK_SIZE)
    deltas = np.concatenate([token_ids, padding], dtype=np.uint32).reshape(
        -1, BLOCK_SIZE
    )
    minimums = deltas.min(axis=1)
    deltas -= minimums[:, None]
    rank = int(np.ceil(percentile * BLOCK_SIZE)) - 1
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(np.uint32)

    plane_offsets = lengths_to_offsets(widths)
    planes = np.empty((plane_offsets[-1], PLANE_BYTES), np.uint8)
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        active_blocks = np.flatnonzero(widths > bit)
        planes[plane_offsets[active_blocks] + bit] = np.packbits(
            delta_bytes[active_blocks] & (1 << bit % 8), axis=1
        )

    deltas >>= widths[:, None]
    blocks, positions = np.nonzero(deltas)
    high_bits = deltas[blocks, positions]
    exception_bytes = np.min_scalar_type(high_bits.max(initial=0)).itemsize
    exception_offsets = lengths_to_offsets(np.bincount(blocks, minlength=len(widths)))

    null_id_count = sum(doc_id is None for doc_id in doc_ids)
    sections = (
        np.array((MAGIC, exception_bytes, len(doc_ids), null_id_count), HEADER_DTYPE),
        np.array(
            [(doc_id or 0, n) for doc_id, n in zip(doc_ids, lengths)], DOCUMENT_DTYPE
        ),
        np.rec.fromarrays(
            [np.append(minimums, 0), plane_offsets, exception_offsets], BLOCK_DTYPE
        ),
        planes,
        positions.astype(np.uint8),
        high_bits.astype(f"<u{exception_bytes}"),
    )
    return b"".join(section.tobytes() for section in sections)


class TokenFile:
    """Reader for a token file buffer, optionally memory-mapped. Raises ``ValueError`` if truncated.

    ``doc_ids`` lists the document IDs. ``offsets`` holds their start offsets plus the end offset.
    """

    def __init__(self, content):
        self._content, self._read = content, 0
        header = self._section(HEADER_DTYPE, 1)[0]
        if header["magic"] != MAGIC:
            raise ValueError("not a token file")
        documents = self._section(DOCUMENT_DTYPE, header["documents"])
        null_id_count = int(header["null_ids"])
        self.doc_ids = [None] * null_id_count + documents["doc_id"][
            null_id_count:
        ].tolist()
        self.offsets = lengths_to_offsets(documents["tokens"])
        self._index = self._section(BLOCK_DTYPE, -(-self.offsets[-1] // BLOCK_SIZE) + 1)
        _, plane_count, exception_count = self._index[-1].tolist()
        self._planes = self._section("u1", plane_count * PLANE_BYTES).reshape(
            -1, PLANE_BYTES
        )
        self._positions = self._section("u1", exception_count)
        self._remainders = self._section(
            f"<u{header['exception_bytes']}", exception_count
        )

    def _section(self, dtype, count: int) -> np.ndarray:
        section = np.frombuffer(self._content, dtype, int(count), self._read)
        self._read += section.nbytes
        return section

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, decoding only the blocks that contain them."""
        start, stop, _ = slice(start, stop).indices(self.offsets[-1])
        first_block = start // BLOCK_SIZE
        index = self._index[first_block : -(-max(start, stop) // BLOCK_SIZE) + 1]
        widths = np.diff(index["first_plane"])
        delta_bytes = np.zeros((4, len(widths), BLOCK_SIZE), np.uint8)
        for bit in range(widths.max(initial=0)):
            active_blocks = np.flatnonzero(widths > bit)
            plane = np.unpackbits(
                self._planes[index["first_plane"][active_blocks] + bit], axis=1
            )
            delta_bytes[bit // 8, active_blocks] |= plane * (1 << bit % 8)
        values = np.stack(delta_bytes, axis=2).view("<u4")[:, :, 0]

        exception_slice = slice(
            index["first_exception"][0], index["first_exception"][-1]
        )
        blocks = np.repeat(np.arange(len(widths)), np.diff(index["first_exception"]))
        values[blocks, self._positions[exception_slice]] |= (
            self._remainders[exception_slice] << widths[blocks]
        )
        values += index["minimum"][:-1, None]
        return values.ravel()[start - first_block * BLOCK_SIZE :][
            : max(0, stop - start)
        ]
