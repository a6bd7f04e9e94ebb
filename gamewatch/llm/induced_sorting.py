"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) in the queue-based form of Bingmann, Fischer and
Osipov (2013). A suffix is L-type if it is larger than the next suffix in the text, and S-type
otherwise. An LMS (leftmost S-type) suffix, or "valley", is smaller than both of its neighbours.
Given the sorted LMS suffixes, an ascending sweep sorts all L-type suffixes, each pushing its
predecessor into a priority queue, and a descending sweep adds the S-type suffixes. The LMS
suffixes are sorted by recursing on a reduced text of at most half the length, whose symbols are
the lexicographic names (ranks) of the LMS substrings.

A tuple packs a suffix's position and its LCP with the previous tuple into one integer. Queues and
arrays spill to disk and every step works on bounded chunks, so the text can be far larger than
memory.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from gamewatch.llm.arrays import runs
from gamewatch.llm.spill import BucketQueue, SpillBuffer, spillable_zeros

# Queues and arrays spill to disk above this many elements.
MAX_IN_MEMORY_ELEMENTS = 1 << 21

_PREFIX_BITS = 16
MAX_DEPTH = (1 << _PREFIX_BITS) - 1

_CHUNK_SIZE = 1 << 17
_BUCKETS = 64
_MIN_BUCKET_SIZE = 8192
_CELLS_PER_CALL = 4096


def suffix_array(
    data: np.ndarray, depth: int, memory: int = MAX_IN_MEMORY_ELEMENTS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of a byte array in chunks, with LCP values capped at ``depth``."""
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 1 and {MAX_DEPTH}")
    if len(data):
        yield from map(
            _unpack_tuples, _RecursionLevel(data, 256, memory).sorted_suffixes(depth)
        )


def _unpack_tuples(tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuples >> _PREFIX_BITS, tuples & MAX_DEPTH


class _RecursionLevel:
    """Suffix sorter for the text at one level of the SA-IS recursion.

    Symbols are range-partitioned into ascending buckets. A frequent symbol gets its own bucket,
    which is streamed in chunks. Rare symbols share a bucket small enough to sort in memory.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, memory: int) -> None:
        self.text = text
        self.memory = memory
        self.chunk = min(memory, _CHUNK_SIZE)
        counts = spillable_zeros(alphabet_size, np.int64, memory)
        for chunk in self._chunks(text):
            np.add.at(counts, chunk, 1)
        bucket_size = min(
            max(len(text) // _BUCKETS, _MIN_BUCKET_SIZE), max(self.chunk // 2, 1)
        )

        self.bucket_of = spillable_zeros(alphabet_size, np.int32, memory)
        self.streamed = set()
        offset = 0
        for sizes, buckets in zip(
            self._chunks(counts), self._chunks(self.bucket_of), strict=True
        ):
            ends = offset + np.cumsum(sizes)
            buckets[:] = (ends - sizes) // bucket_size * 2 + (sizes >= bucket_size)
            self.streamed.update(buckets[sizes >= bucket_size].tolist())
            offset = ends[-1]

    def sorted_suffixes(self, depth: int) -> Iterator[np.ndarray]:
        """Return the tuples of all suffixes in ascending order."""
        suffixes = self._induce(self._sorted_valleys(depth), depth)
        return self._reversed(tuples for tuples, _ in suffixes)

    def _sorted_valleys(self, depth: int) -> Iterator[np.ndarray]:
        lms_positions = self._valleys()
        names, n_names = self._names(lms_positions)
        if n_names < len(lms_positions):
            # Each name covers at least two symbols, so half the depth is enough.
            order = _RecursionLevel(names, n_names, self.memory).sorted_suffixes(
                -(-depth // 2)
            )
        else:
            inverse = spillable_zeros(n_names, np.int64, self.memory)
            for start in range(0, n_names, self.chunk):
                chunk = names[start : start + self.chunk]
                inverse[chunk] = (start + np.arange(len(chunk))) << _PREFIX_BITS
            order = self._chunks(inverse)

        last_position = len(self.text)
        for lms_indices, reduced_lcps in map(_unpack_tuples, order):
            positions = lms_positions[lms_indices]
            known_lcps = np.minimum(
                lms_positions[lms_indices + reduced_lcps] - positions, depth
            )
            previous = np.append(last_position, positions[:-1])
            last_position = positions[-1]
            extensions = self._common_prefix(
                previous + known_lcps, positions + known_lcps, depth - known_lcps
            )
            yield positions << _PREFIX_BITS | known_lcps + extensions

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions, where the symbol has just decreased and will next increase."""
        lms_positions = SpillBuffer(np.int64, self.memory)
        changes = np.zeros(0, np.int64)
        is_increase = np.zeros(0, bool)
        for start in range(0, len(self.text), self.chunk):
            chunk = self.text[start : start + self.chunk + 1]
            offsets = np.flatnonzero(chunk[1:] != chunk[:-1])
            changes = np.append(changes[-1:], start + offsets)
            is_increase = np.append(
                is_increase[-1:], chunk[offsets + 1] > chunk[offsets]
            )
            lms_positions.append(changes[:-1][~is_increase[:-1] & is_increase[1:]] + 1)
        return lms_positions.finish()

    def _names(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the name (rank) of each LMS substring and the number of distinct names."""
        lms_index_lookup = spillable_zeros(
            len(self.text) // 2 + 1, np.int64, self.memory
        )
        for start in range(0, len(lms_positions), self.chunk):
            chunk = lms_positions[start : start + self.chunk]
            lms_index_lookup[chunk // 2] = start + np.arange(len(chunk))

        def sort_lms_substrings() -> Iterator[np.ndarray]:
            by_symbol = (
                starts[_stable_argsort(self.text[starts])]
                for starts in self._chunks(lms_positions)
            )
            for tuples, is_induced in self._induce(
                (starts << _PREFIX_BITS for starts in by_symbol), depth=0
            ):
                starts = tuples >> _PREFIX_BITS
                follows_decrease = self.text.take(starts - 1) > self.text.take(starts)
                yield tuples.compress(is_induced & follows_decrease & (starts > 0))

        names = spillable_zeros(
            len(lms_positions), np.min_scalar_type(len(lms_positions)), self.memory
        )
        n_names = 0
        positions = lengths = np.zeros(1, np.int64)
        for tuples in self._reversed(sort_lms_substrings()):
            starts = tuples >> _PREFIX_BITS
            lms_indices = lms_index_lookup[starts // 2]
            # The last LMS substring gets length 1, which distinguishes it from all others.
            lengths = np.append(
                lengths[-1],
                lms_positions.take(lms_indices + 1, mode="clip") - starts + 1,
            )
            positions = np.append(positions[-1], starts)
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new = self._common_prefix(positions[:-1], starts, limits) < lengths[1:]
            names[lms_indices] = n_names + np.cumsum(is_new) - 1
            n_names += int(is_new.sum())
        return names, n_names

    def _induce(self, lms_tuples: Iterable[np.ndarray], depth: int) -> Iterator[tuple]:
        """Induce all suffixes in descending order, with a mask marking the S-type suffixes.

        If ``depth`` is 0, LCPs are not computed and L-type suffixes that induce none are dropped.
        """
        l_suffixes = (
            chunk.compress(is_induced)
            for chunk, is_induced in self._sweep(lms_tuples, 1, depth)
        )
        if not depth:
            l_suffixes = (
                chunk.compress(self._follows_rise(chunk >> _PREFIX_BITS))
                for chunk in l_suffixes
            )
        return self._sweep(self._reversed(l_suffixes), -1, depth)

    def _follows_rise(self, positions: np.ndarray) -> np.ndarray:
        return self.text.take(positions - 1) < self.text.take(positions)

    def _sweep(
        self, seeds: Iterable[np.ndarray], direction: int, depth: int
    ) -> Iterator[tuple]:
        """Yield the seeds merged with the suffixes they induce, with a mask marking the latter.

        The order is ascending if ``direction`` is 1 and descending if it is -1.
        """
        with closing(BucketQueue(self.memory)) as seed_queue, closing(
            BucketQueue(self.memory)
        ) as queue:
            for tuples in seeds:
                buckets = self.bucket_of.take(self.text.take(tuples >> _PREFIX_BITS))
                _push_runs(seed_queue, buckets, tuples)
            last_position = len(self.text)
            if direction == 1:
                queue.push(
                    self.bucket_of[self.text[-1]],
                    np.array([last_position - 1 << _PREFIX_BITS]),
                )

            for bucket in range(self.bucket_of[-1] + 1)[::direction]:
                for tuples, is_induced in self._drain(
                    bucket, queue, seed_queue, direction
                ):
                    positions, lcps = _unpack_tuples(tuples)
                    if depth:
                        # The first tuple of each push has no LCP yet, so compute it from the text.
                        missing = np.flatnonzero(lcps == 0)
                        previous = np.where(
                            missing > 0, positions[missing - 1], last_position
                        )
                        lcps[missing] = self._common_prefix(
                            previous, positions[missing], depth
                        )
                        last_position = positions[-1]
                    buckets, predecessors = self._predecessors(
                        positions, lcps, is_induced, direction, depth
                    )
                    _push_runs(
                        queue,
                        buckets,
                        predecessors,
                        None if bucket in self.streamed else bucket,
                    )
                    yield positions << _PREFIX_BITS | lcps, is_induced

    def _drain(
        self, bucket: int, queue: BucketQueue, seed_queue: BucketQueue, direction: int
    ) -> Iterator:
        """Yield one bucket in order, with each symbol's induced suffixes before its seeds."""
        if bucket in self.streamed:
            for source in (queue, seed_queue):
                while len(tuples := source.pop(bucket, self.chunk)):
                    yield tuples, np.full(len(tuples), source is queue)
            return
        queued = queue.pop(bucket, 2 * self.chunk)
        seeds = seed_queue.pop(bucket, 2 * self.chunk)
        if len(queued) or len(seeds):
            yield self._ordered(bucket, queued, seeds, direction)

    def _ordered(
        self, bucket: int, queued: np.ndarray, seeds: np.ndarray, direction: int
    ) -> tuple:
        """Sort a multi-symbol bucket, including the suffixes induced within the same bucket."""
        n_initial = len(queued) + len(seeds)
        tuples = [np.append(queued, seeds)]
        parents = [np.arange(n_initial)]
        is_induced, offset = parents[0] < len(queued), 0
        while len(positions := tuples[-1] >> _PREFIX_BITS):
            sources = np.flatnonzero(
                self.bucket_of.take(self.text.take(positions - 1)) == bucket
            )
            sources = sources[
                self._inducing(positions[sources], is_induced[sources], direction)[0]
            ]
            tuples.append(positions[sources] - 1 << _PREFIX_BITS)
            parents.append(offset + sources)
            is_induced = np.ones(len(sources), bool)
            offset = offset + len(positions)
        tuples = np.concatenate(tuples)
        parents = np.concatenate(parents)

        # Locally induced suffixes rank between the queued suffixes and the seeds, in parent order.
        priorities = np.repeat(
            [0, 2, 1], [len(queued), len(seeds), len(tuples) - n_initial]
        )
        keys = (
            self.text.take(tuples >> _PREFIX_BITS).astype(np.int64) * (3 * direction)
            + priorities
        )
        order = _stable_argsort(keys)
        ranks = np.empty(len(tuples), np.int64)
        ranks[order] = np.arange(len(order))
        local_slots = np.flatnonzero(order >= n_initial)
        local_indices = order[local_slots]
        starts, run_lengths = runs(keys[local_indices])
        while len(starts) < len(local_indices):
            ranks[local_indices] = np.repeat(local_slots[starts], run_lengths)
            rank_pairs = (
                ranks[local_indices] * len(ranks) + ranks[parents[local_indices]]
            )
            parents[local_indices] = parents[parents[local_indices]]
            refined_order = _stable_argsort(rank_pairs)
            local_indices, (starts, run_lengths) = local_indices[refined_order], runs(
                rank_pairs[refined_order]
            )
        order[local_slots] = local_indices
        return tuples.take(order), priorities.take(order) < 2

    def _inducing(
        self, positions: np.ndarray, is_induced: np.ndarray, direction: int
    ) -> tuple:
        """Return the index and preceding symbol of each suffix that induces one in this sweep."""
        previous = self.text.take(positions - 1)
        current = self.text.take(positions)
        is_ahead = previous > current if direction == 1 else previous < current
        sources = np.flatnonzero(
            (is_ahead | (previous == current) & is_induced) & (positions > 0)
        )
        return sources, previous.take(sources)

    def _predecessors(
        self,
        positions: np.ndarray,
        lcps: np.ndarray,
        is_induced: np.ndarray,
        direction: int,
        depth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets and tuples of the suffixes induced by a sorted chunk.

        The LCP of two induced suffixes with the same first symbol is one plus the minimum LCP
        between their source suffixes.
        """
        sources, symbols = self._inducing(positions, is_induced, direction)
        order = _stable_argsort(symbols)
        sources = sources.take(order)
        symbols = symbols.take(order)
        tuples = positions.take(sources) - 1 << _PREFIX_BITS
        if depth and len(sources) > 1:
            is_same_symbol = symbols[1:] == symbols[:-1]
            widths = np.maximum((sources[1:] - sources[:-1]) * is_same_symbol, 1)
            min_lcps = _range_minima(lcps, sources[1:] + 1, widths)
            tuples[1:] |= (np.minimum(min_lcps, depth - 1) + 1) * is_same_symbol
        return self.bucket_of.take(symbols), tuples

    def _common_prefix(self, left: np.ndarray, right: np.ndarray, limit) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct comparison, capped at ``limit``."""
        limit = np.minimum(limit, len(self.text) - np.maximum(left, right))
        lcps, active = np.zeros(len(left), np.int64), np.flatnonzero(limit > 0)
        while len(active):
            # Compare more symbols per step as fewer pairs remain, to amortise NumPy call overhead.
            offsets = (
                np.arange(min(_CELLS_PER_CALL // len(active) + 1, 64))[:, None]
                + lcps[active]
            )
            left_symbols, right_symbols = (
                self.text.take(starts[active] + offsets, mode="clip")
                for starts in (left, right)
            )
            matches = (
                np.logical_and.accumulate(left_symbols == right_symbols)
                if len(offsets) > 1
                else left_symbols == right_symbols
            )
            lcps[active] += matches.sum(axis=0)
            active = active.compress(matches[-1] & (offsets[-1] + 1 < limit[active]))
        return np.minimum(lcps, limit)

    def _reversed(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield tuples in reverse order, shifting each LCP to refer to the new previous tuple."""
        buffer = SpillBuffer(np.int64, self.memory)
        for tuples in chunks:
            buffer.append(tuples)
        last_lcp = 0
        for positions, lcps in map(_unpack_tuples, self._chunks(buffer.finish()[::-1])):
            yield positions << _PREFIX_BITS | np.append(last_lcp, lcps[:-1])
            last_lcp = lcps[-1]

    def _chunks(self, values: np.ndarray) -> Iterator[np.ndarray]:
        return (
            values[start : start + self.chunk]
            for start in range(0, len(values), self.chunk)
        )


def _push_runs(
    queue: BucketQueue,
    buckets: np.ndarray,
    tuples: np.ndarray,
    skip_bucket: int | None = None,
) -> None:
    starts, sizes = runs(buckets)
    for bucket, start, size in np.column_stack(
        [buckets[starts], starts, sizes]
    ).tolist():
        if bucket != skip_bucket:
            queue.push(bucket, tuples[start : start + size])


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of one chunk. Wide keys sort faster packed with their indices."""
    if keys.itemsize == 1:
        return np.argsort(keys, kind="stable")
    index_bits = len(keys).bit_length()
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def _range_minima(
    values: np.ndarray, ends: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[end - width : end]`` using a sparse table."""
    levels = np.frexp(widths.astype(np.float32))[1] - 1
    table = np.empty((levels.max() + 1, len(values)), np.uint16)
    table[0] = values
    for level in range(1, len(table)):
        step = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-step], table[level - 1, step:], out=table[level, :-step]
        )
    flat_ends = levels * len(values) + ends
    return np.minimum(
        table.take(flat_ends - widths), table.take(flat_ends - (1 << levels))
    )
