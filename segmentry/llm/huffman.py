"""Length-limited canonical Huffman coding, vectorized over batches of documents."""

import numpy as np

from segmentry.llm.batches import lengths_to_offsets, concat_ranges, run_starts

# A code plus its bit offset within the first byte must fit in a single 32-bit read.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge; 0 for unused symbols."""
    used = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used) > 2**max_bits:
        raise ValueError(f"cannot code {len(used)} symbols in {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(used) - 2)
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_selected].sum())
        lengths[used[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class CanonicalHuffmanCode:
    """Canonical Huffman code for the given code lengths, ordered by length and then by symbol.

    Bits are packed most significant first. Each document is byte-aligned, and every
    ``block_size`` symbols a checkpoint records the bit offset from the start of the document.
    """

    def __init__(self, lengths: np.ndarray, block_size: int):
        self._lengths = lengths
        self._block_size = block_size
        self._width = int(lengths.max(initial=1))
        symbols = np.argsort(lengths, kind="stable")[np.sum(lengths == 0) :]
        spans = 1 << (self._width - lengths[symbols].astype(np.int64))
        self._high_codes = np.zeros(len(lengths), np.uint64)
        self._high_codes[symbols] = lengths_to_offsets(spans)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        # Lookup table from the next ``width`` bits to the leading symbol and its code length.
        self._table = np.repeat(
            (symbols << 5 | lengths[symbols]).astype(np.uint32), spans
        )

    def _blocks(self, n_symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block count per document and the index of each block's first symbol."""
        n_blocks = -(-n_symbols // self._block_size)
        doc_starts = np.repeat(lengths_to_offsets(n_symbols)[:-1], n_blocks)
        return n_blocks, doc_starts + self._block_size * concat_ranges(0, n_blocks)

    def encode(
        self, symbols: np.ndarray, n_symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Encode a batch of documents, each of which must be non-empty.

        Returns the encoded bytes, the byte count per document, the checkpoints, and the checkpoint
        count per document.
        """
        doc_bounds = lengths_to_offsets(n_symbols)
        widths = self._lengths[symbols]
        n_bits = np.add.reduceat(widths, doc_bounds[:-1], dtype=np.int64)
        widths[doc_bounds[1:] - 1] += (-n_bits % 8).astype(np.uint8)
        offsets = lengths_to_offsets(widths)[:-1]
        # Codes starting in the same 32-bit word fit in 64 bits without overlap, so a sum packs them.
        shifted = self._high_codes[symbols] >> (offsets & 31).view(np.uint64)
        word_pairs = np.add.reduceat(shifted, run_starts(offsets >> 5))
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        n_blocks, block_starts = self._blocks(n_symbols)
        checkpoints = offsets[block_starts] - np.repeat(
            offsets[doc_bounds[:-1]], n_blocks
        )
        return (
            words.astype(">u4").view(np.uint8),
            -(-n_bits // 8),
            checkpoints,
            n_blocks,
        )

    def decode(
        self,
        data: np.ndarray,
        n_bytes: np.ndarray,
        checkpoints: np.ndarray,
        n_symbols: np.ndarray,
    ) -> np.ndarray:
        """Decode all symbols. Blocks are independent, so each step decodes one symbol per block."""
        n_blocks, block_starts = self._blocks(n_symbols)
        sizes = np.diff(block_starts, append=n_symbols.sum())
        longest_first = np.argsort(-sizes, kind="stable")
        offsets = (
            checkpoints + np.repeat(8 * lengths_to_offsets(n_bytes)[:-1], n_blocks)
        )[longest_first]
        block_starts = block_starts[longest_first]
        padded = data.tobytes() + bytes(3)
        windows = np.ndarray(len(data), ">u4", padded, strides=1).astype(np.uint32)
        symbols = np.empty(n_symbols.sum(), np.uint32)
        for step, n_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        ):
            cursors = offsets[:n_active]
            lookahead = windows[cursors >> 3] << (cursors & 7).astype(np.uint32)
            entries = self._table.take(lookahead >> (32 - self._width))
            symbols[block_starts[:n_active] + step] = entries >> 5
            cursors += entries & 31
        return symbols
