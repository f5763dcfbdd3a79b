"""Build one shard's suffix and longest common prefix (LCP) arrays in bounded memory.

This follows Nong, Zhang and Chan (2009) for induced sorting (SA-IS), Fischer (2011) for inducing
the LCP array, and Bingmann, Fischer and Osipov (2013) for doing both with external-memory priority
queues.

A suffix is *S-type* (``rising``) if it is smaller than the next one and *L-type* otherwise. An
*LMS* suffix (leftmost S-type, ``valley``) is an S-type suffix preceded by an L-type one. Given the
sorted LMS suffixes, an ascending pass through a priority queue induces the order of the L-type
suffixes, and a descending pass that of the S-type ones. The LMS suffixes are sorted by naming the
LMS substrings and recursing on the reduced text of names. At every recursion level, a queued suffix
stores its LCP with the previous suffix, measured in symbols of the original text.

Every array that grows with the text is memory-mapped unless it is small, and is always processed
in blocks. Unlike in the paper, a tuple does not store the symbols preceding its suffix; they are
read from the memory-mapped text.
"""

import io
import tempfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

BLOCK = 1 << 14
UNKNOWN = np.iinfo(np.uint16).max

_END = np.array([UNKNOWN], np.uint16)


class SortedSuffixes(NamedTuple):
    """Sorted suffix positions and the LCP of each suffix with the previous one."""

    positions: np.ndarray
    common: np.ndarray


class SpillAllocator(NamedTuple):
    """Allocates a task's arrays, spilling those larger than `memory_bytes` to files in `folder`.

    Spill files are anonymous, so they are cleaned up when the task ends. If no folder is set,
    everything stays in memory.
    """

    folder: str | None
    memory_bytes: int

    def file(self) -> BinaryIO:
        """Open an empty temporary file, or an in-memory buffer if no folder is set."""
        return tempfile.TemporaryFile(dir=self.folder) if self.folder else io.BytesIO()

    def contents(self, file: BinaryIO, dtype: type) -> np.ndarray:
        """Return the contents of `file` as an array that stays valid after the file is closed."""
        if self.folder and file.tell():
            file.flush()
            return np.asarray(np.memmap(file, dtype, "r"))
        file.seek(0)
        return np.frombuffer(file.read(), dtype)

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array."""
        if not self.folder or length * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


def blocks(length: int) -> Iterator[slice]:
    """Split `length` elements into consecutive slices of at most `BLOCK` elements."""
    return (
        slice(start, min(start + BLOCK, length)) for start in range(0, length, BLOCK)
    )


def sort_suffixes(
    text: np.ndarray, depth: int, allocator: SpillAllocator
) -> SortedSuffixes:
    """Return all suffixes in ascending order, with LCP values capped at `depth`.

    `text` must hold positive symbols followed by `depth` zeros. The first zero is the sentinel and
    counts as the last suffix.
    """
    if not 0 < depth < UNKNOWN:
        raise ValueError(f"depth must lie between 1 and {UNKNOWN - 1}")
    symbols = text[: len(text) - depth + 1]
    if len(symbols) == 1:
        return SortedSuffixes(np.zeros(1, np.int32), np.zeros(1, np.uint16))
    prefixes = np.lib.stride_tricks.sliding_window_view(text, depth)
    return _RecursionLevel(
        symbols, int(text.max()) + 1, None, prefixes, allocator
    ).sort()


class SuffixQueue:
    """A priority queue of (key, position, LCP) tuples, FIFO within each key.

    The number of tuples per key is known in advance, so each key gets a contiguous bucket in one
    file. Pushing appends to those buckets, and popping reads up to the first empty slot.
    """

    def __init__(self, bucket_sizes: np.ndarray, allocator: SpillAllocator):
        self._tails = allocator.zeros(len(bucket_sizes) + 1, bucket_sizes.dtype)
        np.cumsum(bucket_sizes, dtype=bucket_sizes.dtype, out=self._tails[1:])
        self._stamps = allocator.zeros(len(bucket_sizes), bucket_sizes.dtype)
        self._positions = allocator.zeros(int(self._tails[-1]), bucket_sizes.dtype)
        self._positions.fill(-1)
        self.common = allocator.zeros(len(self._positions) + 1, np.uint16)
        self.popped = 0

    def __bool__(self) -> bool:
        return self.popped < len(self._positions)

    def push(
        self, keys: np.ndarray, positions: np.ndarray, stamps: np.ndarray
    ) -> tuple:
        """Enqueue suffixes, each tagged with a stamp. `keys` must be in ascending order.

        Returns their slots in `common`, which the caller must fill, and the stamp of each one's
        predecessor in the same bucket, or 0 if there is none.
        """
        bounds = _run_boundaries(keys)
        run_starts, run_ends = bounds[:-1], bounds[1:]
        distinct_keys = keys.take(run_starts)
        offsets = self._tails.take(distinct_keys) - run_starts
        slots = offsets.repeat(run_ends - run_starts) + np.arange(len(keys))
        self._positions[slots] = positions
        self._tails[distinct_keys] = offsets + run_ends

        prev_stamps = np.empty_like(stamps)
        prev_stamps[1:] = stamps[:-1]
        prev_stamps[run_starts] = self._stamps.take(distinct_keys)
        self._stamps[distinct_keys] = stamps.take(run_ends - 1)
        return slots, prev_stamps

    def pop(self) -> SortedSuffixes:
        """Dequeue up to one block of tuples that no later push can precede, as writable views."""
        start = self.popped
        is_empty = self._positions[start : start + BLOCK] < 0
        self.popped += int(is_empty.argmax()) or len(is_empty)
        return SortedSuffixes(
            self._positions[start : self.popped], self.common[start : self.popped]
        )

    def backwards(self) -> SortedSuffixes:
        """Return all popped suffixes in reverse order."""
        return SortedSuffixes(self._positions[::-1], self.common[:0:-1])


class _RangeMinima:
    """Range minimum queries over a stream of LCP values, for ranges ending in the latest block.

    For earlier blocks it stores only, per length, the last rank with an LCP of at most that length.
    """

    def __init__(self, depth: int):
        self._lengths = np.arange(depth + 1, dtype=np.uint16)
        self._last_ranks = np.full(depth + 1, -1)

    def advance(
        self,
        start: int,
        block: np.ndarray,
        range_starts: np.ndarray,
        range_ends: np.ndarray,
    ):
        """Consume the block starting at rank `start` and return each half-open range's minimum."""
        offset = len(self._lengths) - start
        bounds = np.empty(2 * len(range_ends), np.int64)
        bounds[0::2], bounds[1::2] = range_starts + offset, range_ends + offset
        cross_block = (range_starts < start).nonzero()[0]
        bounds[2 * cross_block] = self._last_ranks.searchsorted(
            range_starts.take(cross_block)
        )

        np.maximum.at(self._last_ranks, block, np.arange(start, start + len(block)))
        np.maximum.accumulate(self._last_ranks, out=self._last_ranks)
        return np.minimum.reduceat(
            np.concatenate((self._lengths, block, _END)), bounds
        )[::2]


class _RecursionLevel:
    """One SA-IS recursion level, whose symbol i starts at `origins[i]` in the original text.

    A suffix's bucket key is twice its first symbol, plus one if it is S-type.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        alphabet_size: int,
        origins: np.ndarray | None,
        prefixes: np.ndarray,
        allocator: SpillAllocator,
    ):
        self._origins = origins
        self._prefixes = prefixes
        self._spill = allocator
        self._index = np.int32 if len(prefixes) < 1 << 30 else np.int64
        self._keys = allocator.zeros(
            len(symbols), np.uint16 if alphabet_size < 1 << 15 else self._index
        )
        self._sizes = allocator.zeros(2 * alphabet_size, self._index)
        self._upward_sizes = allocator.zeros(2 * alphabet_size, self._index)
        self._classify(symbols)
        self._valleys = self._find_valleys()

    def sort(self) -> SortedSuffixes:
        """Return all suffixes of this level in ascending order."""
        return self._induce(self._sorted_valleys(), measure=True)

    def _classify(self, symbols: np.ndarray) -> None:
        self._keys[-1] = self._sizes[1] = 1
        for block in reversed(list(blocks(len(symbols) - 1))):
            current_symbols = symbols[block]
            next_symbols = symbols[block.start + 1 : block.stop + 1]
            is_s_type = np.append(
                current_symbols < next_symbols, self._keys[block.stop] & 1
            )
            ties = (current_symbols == next_symbols).nonzero()[0]
            bounds = _run_boundaries(ties - np.arange(len(ties)))
            is_s_type[ties] = is_s_type[ties[bounds[1:] - 1] + 1].repeat(
                np.diff(bounds)
            )
            self._keys[block] = keys = (
                2 * current_symbols.astype(np.int64) + is_s_type[:-1]
            )
            np.add.at(self._sizes, keys, self._index(1))

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return self._keys.take(positions) & 1 > self._keys.take(positions - 1) & 1

    def _find_valleys(self) -> np.ndarray:
        lms_positions = self._spill.zeros(len(self._keys) // 2 + 1, self._index)
        count = 0
        self._upward_sizes[0::2] = self._sizes[0::2]
        for block in blocks(len(self._keys)):
            block_lms = (
                self._is_valley(np.arange(block.start, block.stop)).nonzero()[0]
                + block.start
            )
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
            np.add.at(self._upward_sizes, self._keys[block_lms], self._index(1))
        return lms_positions[:count]

    def _origin(self, positions: np.ndarray) -> np.ndarray:
        return positions if self._origins is None else self._origins.take(positions)

    def _sorted_valleys(self) -> Iterator[SortedSuffixes]:
        count = len(self._valleys)
        names, alphabet_size = self._name_valleys()
        if alphabet_size < count:
            origins = self._spill.zeros(count, self._index)
            for block in blocks(count):
                origins[block] = self._origin(self._valleys[block])
            order, lcp = _RecursionLevel(
                names, alphabet_size, origins, self._prefixes, self._spill
            ).sort()
        else:
            order, lcp = self._spill.zeros(count, self._index), np.broadcast_to(
                _END, count
            )
            for block in blocks(count):
                order[names[block]] = np.arange(block.start, block.stop)
        return (
            SortedSuffixes(self._valleys[order[block]], lcp[block])
            for block in blocks(count)
        )

    def _name_valleys(self) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct substrings."""
        lms_blocks = (self._valleys[block] for block in blocks(len(self._valleys)))
        seeds = (
            SortedSuffixes(
                block_lms[self._keys[block_lms].argsort()],
                np.ones(len(block_lms), np.uint16),
            )
            for block_lms in lms_blocks
        )
        positions, equals_prev = self._induce(seeds, measure=False)

        names_by_position = self._spill.zeros(len(self._keys) // 2 + 1, self._index)
        group_offset = 0
        last_group_id = -1
        alphabet_size = 0
        for block in blocks(len(positions)):
            group_ids = group_offset + np.cumsum(equals_prev[block] == 0)
            group_offset = group_ids[-1]
            block_positions = positions[block].astype(np.int64)
            if len(lms_indices := self._is_valley(block_positions).nonzero()[0]):
                ranks = alphabet_size + np.cumsum(
                    np.diff(group_ids[lms_indices], prepend=last_group_id) > 0
                )
                names_by_position[block_positions[lms_indices] >> 1] = ranks - 1
                last_group_id = group_ids[lms_indices[-1]]
                alphabet_size = int(ranks[-1])

        names = self._spill.zeros(len(self._valleys), self._index)
        for block in blocks(len(names)):
            names[block] = names_by_position[self._valleys[block] >> 1]
        return names, alphabet_size

    def _induce(
        self, lms_suffixes: Iterable[SortedSuffixes], measure: bool
    ) -> SortedSuffixes:
        """Run the L-type and S-type passes. If `measure` is false, a tuple stores, instead of an
        LCP, only whether it equals the previous one up to the next LMS position."""
        positions, lcp = self._sweep(lms_suffixes, rising=False, measure=measure)

        def select_l_type(block: slice) -> SortedSuffixes:
            indices = (self._keys.take(positions[block]) & 1 == 0).nonzero()[0]
            return SortedSuffixes(positions[block][indices], lcp[block][indices])

        return self._sweep(
            map(select_l_type, blocks(len(positions))), rising=True, measure=measure
        )

    def _sweep(
        self, seeds: Iterable[SortedSuffixes], rising: bool, measure: bool
    ) -> SortedSuffixes:
        """Run one induction pass, for S-type suffixes if `rising` and L-type suffixes otherwise.

        Pops suffixes in order and pushes each one's predecessor in the text if it has that type.
        The LCP of two consecutive suffixes in a bucket is the width of their first symbol plus the
        minimum LCP over the range between the two suffixes that induced them.
        """
        queue = SuffixQueue(
            self._sizes[::-1] if rising else self._upward_sizes, self._spill
        )
        max_key = len(self._sizes) - 1
        depth = self._prefixes.shape[1]
        for positions, lcp in seeds:
            keys = (
                max_key - self._keys.take(positions)
                if rising
                else self._keys.take(positions)
            )
            slots, prev_stamps = queue.push(
                keys, positions, np.ones(len(keys), np.int64)
            )
            queue.common[slots] = np.where(prev_stamps, lcp, UNKNOWN if measure else 0)

        range_minima = _RangeMinima(depth)
        last_position = 0
        group_offset = 0
        unrolled_until = 0
        while queue:
            start = queue.popped
            positions, lcp = queue.pop()
            predecessors = positions - np.int64(1)
            keys = self._keys.take(predecessors)
            should_induce = keys & 1 == rising
            if start < unrolled_until:
                unrolled = slice(unrolled_until - start)
                should_induce[unrolled] &= keys[unrolled] != self._keys.take(
                    positions[unrolled]
                )
            indices = should_induce.nonzero()[0]
            keys = keys.take(indices)
            keys, indices = _sort_keys(max_key - keys if rising else keys, indices)
            induced = predecessors.take(indices)
            # The sentinel has no successor, so position 0 wraps around and induces it into the last bucket.
            if rising and len(induced) and induced[-1] < 0:
                induced[-1] = len(self._keys) - 1

            if measure:
                self._measure_seams(last_position, positions, lcp)
                last_position = positions[-1]
                range_ends = indices + (start + 1)
                group_ids = None
                slots, prev_stamps = queue.push(keys, induced, range_ends)
                induced_lcp = range_minima.advance(
                    start, lcp, prev_stamps, range_ends
                ) + self._widths(induced)
                queue.common[slots] = np.where(
                    prev_stamps, np.minimum(induced_lcp, depth), UNKNOWN
                )
            else:
                group_ids = (lcp == 0).cumsum() + group_offset
                group_offset = group_ids[-1]
                group_ids = group_ids.take(indices)
                slots, prev_stamps = queue.push(keys, induced, group_ids)
                queue.common[slots] = prev_stamps == group_ids

            if len(slots) and slots[0] == queue.popped and self._ends_a_run(induced[0]):
                heads = induced[: keys.searchsorted(keys[0], "right")]
                # Skip unrolling if it would separate a head from an equal, already popped suffix.
                if measure or prev_stamps[0] != group_ids[0]:
                    unrolled_until = self._unroll_runs(queue, keys[0], heads, group_ids)
        return queue.backwards()

    def _ends_a_run(self, position: int) -> bool:
        return (
            self._keys[position] == self._keys[position - 1] == self._keys[position - 2]
        )

    def _unroll_runs(
        self,
        queue: SuffixQueue,
        key: int,
        heads: np.ndarray,
        group_ids: np.ndarray | None,
    ) -> int:
        """Batch-push the suffixes that `heads` would induce one by one along runs of their key.

        Returns the rank below which suffixes must not induce into that bucket again.
        """
        predecessors = np.maximum(
            heads - np.arange(1, BLOCK // len(heads) + 1)[:, None], -1
        )
        in_run = np.logical_and.accumulate(
            self._keys.take(predecessors) == self._keys[heads[0]]
        )
        steps, runs = in_run.nonzero()
        slots, _ = queue.push(
            np.full(len(runs), key), predecessors[in_run], np.zeros_like(runs)
        )
        if group_ids is None:
            queue.common[slots] = UNKNOWN
        else:
            queue.common[slots[1:]] = (np.diff(steps) == 0) & (
                np.diff(group_ids[runs]) == 0
            )
        return slots[-1] + 1 - in_run[-1].sum()

    def _widths(self, positions: np.ndarray) -> np.ndarray | int:
        """Return the number of original text symbols covered by the symbol at each position."""
        if self._origins is None:
            return 1
        return self._origins.take(positions + 1, mode="clip") - self._origins.take(
            positions
        )

    def _measure_seams(
        self, last_position: int, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Fill in unknown LCP values, such as at bucket boundaries, by comparing prefixes directly."""
        unknown_indices = (lcp == UNKNOWN).nonzero()[0]
        if len(unknown_indices):
            prefixes = self._prefixes[self._origin(positions[unknown_indices])]
            prev_prefixes = self._prefixes[
                self._origin(
                    np.where(
                        unknown_indices, positions[unknown_indices - 1], last_position
                    )
                )
            ]
            mismatches = np.ones((len(unknown_indices), prefixes.shape[1] + 1), bool)
            np.not_equal(prefixes, prev_prefixes, out=mismatches[:, :-1])
            lcp[unknown_indices] = mismatches.argmax(axis=1)


def _run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.empty(len(keys) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def _sort_keys(keys: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and their in-block indices as packed integers; much faster than ``argsort``."""
    packed = keys.astype(np.int64) << 16 | indices
    packed.sort()
    return packed >> 16, packed & 0xFFFF
