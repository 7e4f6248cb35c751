"""Adaptive range coder for token ids below 65,536, over many blocks at once.

Ids are first replaced by their rank in the segment, from the most frequent on; the segment
begins with that list.  Every block starts with fresh statistics and can be read alone with it.  The
blocks of a segment advance together, one id each per step, so a step is a handful of array
operations however many blocks there are.

Three models share the probability of the next id.  The order-2 and order-1 models
each name one id, the last that followed the two or one ids before it; it gets a share
that grows with how often in a row this context was right.  The order-0 model spreads the
rest over all ids by counts of id sizes in bits, evenly within a size.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
MAX_BLOCK_IDS = 32_000  # counts take 16 bits
MAGIC = b"IDB2"

_SLOTS = 512                    # remembered contexts per block and order
_BITS = 34                      # probabilities are shares of 2**34
_SIZES = 17                     # ids by bit length, 0 to 16
_LOWEST = np.where(np.arange(_SIZES) > 0, 1 << np.maximum(np.arange(_SIZES) - 1, 0), 0)
_COLUMNS = np.arange(_SIZES + 1, dtype=np.int8)[:, None]
_BIT_LENGTH = np.zeros(1 << 16, dtype=np.int64)
for _size in range(1, _SIZES):
    _BIT_LENGTH[1 << (_size - 1):1 << _size] = _size
_TOP, _SMALL = np.uint64(1 << 48), np.uint64((1 << 48) - 1)
_16, _48 = np.uint64(16), np.uint64(48)


# Share of a named id, of 2**34, by how often in a row its context was right.
_SHARES = (np.array([0.03, 0.3, 0.5, 0.65, 0.75, 0.82, 0.88, 0.92]) * (1 << (_BITS - 1))).astype(np.int64)


class _Models:
    """Predictions of the next id of every block, and their update with the true one."""

    def __init__(self, blocks: int):
        self.lane = np.arange(blocks) * _SLOTS
        # By context: the id that followed last, and above its 16 bits the hits in a row.
        self.two = np.zeros(blocks * _SLOTS, dtype=np.int32)
        self.one = np.zeros(blocks * _SLOTS, dtype=np.int32)
        # Order-0 counts, summed up: a row per size, a column per block.
        self.below = np.tile(_COLUMNS.astype(np.int16), (1, blocks))
        self.total = _SIZES
        self.column = np.arange(blocks)
        self.last = np.zeros(blocks, dtype=np.int64)
        self.before = self.last

    def predict(self):
        """Guessed ids, the ends of their intervals, and what is left for order 0."""
        self.at_one = self.lane + (self.last & (_SLOTS - 1))
        self.at_two = self.lane + ((self.last * 40503 + self.before * 30011 >> 3) & (_SLOTS - 1))
        self.known_two, self.known_one = self.two.take(self.at_two), self.one.take(self.at_one)
        named_two, named_one = self.known_two & 0xFFFF, self.known_one & 0xFFFF
        first = _SHARES.take(self.known_two >> 16)
        # Where both name one id, the order-1 share goes unused but for a trace.
        second = first + np.where(named_two == named_one, 1 << 16, _SHARES.take(self.known_one >> 16))
        return (named_two, named_one), first, second, (1 << _BITS) - second

    def update(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        for table, at, known in ((self.two, self.at_two, self.known_two),
                                 (self.one, self.at_one, self.known_one)):
            hits = np.minimum((known >> 16) + 1, 7) * ((known & 0xFFFF) == ids)
            table[at] = (hits << 16) | ids
        self.below += (_COLUMNS > sizes.astype(np.int8)).view(np.int8)
        self.total += 1
        self.before, self.last = self.last, ids

    def order0(self, sizes: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start within the rest, and width of one id, for ids of the given sizes."""
        unit = rest // self.total
        at = sizes * len(self.column) + self.column
        low = unit * self.below.take(at)
        high = unit * self.below.take(at + len(self.column))
        return low, (high - low) >> np.maximum(sizes - 1, 0)


def _quotient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole quotients; below 2**34 doubles give them exactly, and faster than integers."""
    return (a / b).astype(np.int64)


def _settled(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Blocks whose leading 16 bits are final, or whose interval got too small.

    A small interval that straddles a boundary is cut at the boundary.
    """
    same = (low ^ (low + span)) < _TOP
    small = ~same & (span < _TOP)
    if small.any():
        span[small] = (~low[small] + np.uint64(1)) & _SMALL
    return np.flatnonzero(same | small)


def encode_blocks(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """A segment: a header, its ids by frequency, the word count and check sum of every
    block, and their words."""
    if not 0 < block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    ids = np.ascontiguousarray(ids, dtype="<u2")
    counts = np.bincount(ids, minlength=1 << 16)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u2")
    ranks = np.zeros(1 << 16, dtype=np.int64)
    ranks[by_rank] = np.arange(len(by_rank))
    blocks = -(-len(ids) // block_ids)
    padded = np.zeros(blocks * block_ids, dtype=np.int64)
    padded[:len(ids)] = ranks[ids]
    columns = np.ascontiguousarray(padded.reshape(blocks, block_ids).T)
    models = _Models(blocks)
    low = np.zeros(blocks, dtype=np.uint64)
    span = np.full(blocks, ~np.uint64(0), dtype=np.uint64)
    words = np.zeros((blocks, 3 * block_ids + 8), dtype="<u2")
    used = np.zeros(blocks, dtype=np.int64)
    for column in columns:
        named, first, second, rest = models.predict()
        sizes = _BIT_LENGTH[column]
        start, width = models.order0(sizes, rest)
        start = second + start + (column - _LOWEST[sizes]) * width
        by_one, by_two = named[1] == column, named[0] == column
        start = np.where(by_two, 0, np.where(by_one, first, start)).astype(np.uint64)
        width = np.where(by_two, first, np.where(by_one, second - first, width)).astype(np.uint64)
        unit = span >> np.uint64(_BITS)
        low += unit * start
        span = unit * width
        out = _settled(low, span)
        while len(out):
            words[out, used[out]] = low[out] >> _48
            used[out] += 1
            part, size = low[out] << _16, span[out] << _16
            more = _settled(part, size)
            low[out], span[out] = part, size
            out = out[more]
        models.update(column, sizes)
    for _ in range(4):
        words[np.arange(blocks), used] = low >> _48
        used += 1
        low <<= _16
    checks = [zlib.crc32(ids[k * block_ids:(k + 1) * block_ids].tobytes()) for k in range(blocks)]
    kept = np.arange(words.shape[1]) < used[:, None]
    return b"".join([MAGIC, np.array([len(ids), block_ids, len(by_rank)], "<u8").tobytes(), by_rank.tobytes(),
                     used.astype("<u4").tobytes(), np.array(checks, "<u4").tobytes(),
                     words[kept].tobytes()])


def decode_blocks(data: bytes) -> np.ndarray:
    """The ids of a segment; a block that fails its check sum raises ``ValueError``."""
    if data[:4] != MAGIC:
        raise ValueError("not a token segment")
    length, block_ids, ranked = (int(x) for x in np.frombuffer(data, "<u8", 3, 4))
    by_rank, start = np.frombuffer(data, "<u2", ranked, 28), 28 + 2 * ranked
    blocks = -(-length // block_ids)
    used = np.frombuffer(data, "<u4", blocks, start).astype(np.int64)
    checks = np.frombuffer(data, "<u4", blocks, start + 4 * blocks)
    words = np.concatenate([np.frombuffer(data, "<u2", -1, start + 8 * blocks),
                            np.zeros(4, np.uint16)]).astype(np.uint64)
    place = np.cumsum(used) - used
    code = np.zeros(blocks, dtype=np.uint64)
    for _ in range(4):
        code = (code << _16) | words[place]
        place += 1
    models = _Models(blocks)
    low = np.zeros(blocks, dtype=np.uint64)
    span = np.full(blocks, ~np.uint64(0), dtype=np.uint64)
    columns = np.zeros((block_ids, blocks), dtype=np.int64)
    for step in range(block_ids):
        named, first, second, rest = models.predict()
        unit = span >> np.uint64(_BITS)
        value = np.minimum((code - low) // unit, np.uint64((1 << _BITS) - 1)).astype(np.int64)
        inside = value - second
        # Counts up to this one start at or before the value.
        reach = np.minimum(_quotient(np.maximum(inside, 0), rest // models.total), MAX_BLOCK_IDS)
        sizes = (models.below[1:-1] <= reach.astype(np.int16)).view(np.int8).sum(axis=0, dtype=np.int8).astype(np.int64)
        start, width = models.order0(sizes, rest)
        offset = np.clip(_quotient(inside - start, width), 0, np.maximum(_LOWEST[sizes], 1) - 1)
        by_two, by_one = value < first, (value >= first) & (value < second)
        ids = np.where(by_two, named[0], np.where(by_one, named[1], _LOWEST[sizes] + offset))
        start = np.where(by_two, 0, np.where(by_one, first, second + start + offset * width))
        width = np.where(by_two, first, np.where(by_one, second - first, width))
        low += unit * start.astype(np.uint64)
        span = unit * width.astype(np.uint64)
        out = _settled(low, span)
        while len(out):
            code[out] = (code[out] << _16) | words[np.minimum(place[out], len(words) - 1)]
            place[out] += 1
            part, size = low[out] << _16, span[out] << _16
            more = _settled(part, size)
            low[out], span[out] = part, size
            out = out[more]
        columns[step] = ids
        models.update(ids, _BIT_LENGTH[ids & 0xFFFF])
    ranks = columns.T.reshape(-1)[:length]
    if ranks.max(initial=0) >= max(ranked, 1):
        raise ValueError("a token segment is damaged")
    ids = by_rank[ranks] if length else by_rank
    for k in range(blocks):
        if zlib.crc32(ids[k * block_ids:(k + 1) * block_ids].tobytes()) != checks[k]:
            raise ValueError(f"block {k} of a token segment is damaged")
    return ids
