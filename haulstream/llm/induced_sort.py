"""Build one shard's suffix array and longest common prefix (LCP) array by induced sorting in external memory.

This follows eSAIS (Bingmann, Fischer and Osipov, 2013). A suffix is *L-type* if it is larger than the next one, and
*S-type* if smaller. The sorted *LMS* suffixes (S-type suffixes that follow an L-type) induce the order of all others in
two passes: when a suffix is popped from a priority queue, those just before it in the text are pushed, each carrying
its LCP with the last suffix pushed to its bucket. LMS suffixes are sorted by recursing on the LMS substring ranks.

A *bucket* holds the suffixes with the same type, first symbol and initial run length. This lets a whole run be induced
at once and rows be popped in batches. All arrays are spools, so memory use does not grow with the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from haulstream.llm.spill import PagePool, SpillQueue, Spool

# Column indices of a suffix tuple. PREFIX is the LCP with the previous tuple.
_BUCKET, POSITION, PREFIX = range(3)
# A bucket key has the symbol in the high bits, and the run length (L-type) or its complement (S-type) in the low bits.
_RUN_BITS = 30
_RUN_MASK = (1 << _RUN_BITS) - 1
_KEY_BITS = 62


def sort_suffixes(text: Spool, pool: PagePool) -> Iterator[np.ndarray]:
    """Return blocks of tuples for all suffixes in descending order. Symbols must be positive, except for a final 0."""
    links = Spool(pool, _links(text), for_lookups=True)
    lms = Spool(pool, _find_lms_positions(links, text.size))
    ranks, are_unique = _rank_lms_substrings(text, lms, pool)
    if are_unique:
        reduced = _external_sort(
            pool,
            (
                np.column_stack([-page, pos, 0 * pos])
                for page, pos in _with_positions(ranks)
            ),
        )
    else:
        reduced = sort_suffixes(ranks, pool)
    reduced = Spool(pool, (rows[:, [POSITION, PREFIX]] for rows in reduced))
    buckets, starts = (
        Spool(pool, (rows[:, col] for rows in lms), for_lookups=True)
        for col in (_BUCKET, POSITION)
    )

    def iter_sorted_lms() -> Iterator[np.ndarray]:
        """Yield sorted LMS tuples. Each LCP spans the LMS substrings of equal rank, plus part of the next one."""
        for rows, prev in with_previous(reduced):
            lms_index, reduced_lcp = rows[:, 0], rows[:, 1]
            position = starts.take(lms_index)
            known_lcp = starts.take(lms_index + reduced_lcp) - position
            lcp = _extend_common_prefixes(
                text, position, starts.take(prev[:, 0]), known_lcp
            )
            yield np.column_stack([buckets.take(lms_index), position, lcp])

    seeds = SpillQueue(pool)
    seeds.push_sorted(_reverse_with_lcp(Spool(pool, iter_sorted_lms())), starts.size)
    return _induce_suffixes(seeds, links, pool)


def with_previous(
    blocks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each non-empty block with a copy lagged by one row. The very first row is paired with itself."""
    last_row = None
    for block in filter(len, blocks):
        yield block, np.concatenate(
            [block[:1] if last_row is None else last_row, block[:-1]]
        )
        last_row = block[-1:]


def _with_positions(spool: Spool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    start = 0
    for page in spool:
        yield page, np.arange(start, start + len(page))
        start += len(page)


def _external_sort(
    pool: PagePool, blocks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    queue = SpillQueue(pool)
    for block in blocks:
        queue.push(block)
    return queue.drain()


def _links(text: Spool) -> Iterator[np.ndarray]:
    """Yield the previous run's packed symbol and length at the start of each run of equal symbols, and 0 elsewhere."""
    offset = run_start = 0
    for page, prev in with_previous(text):
        heads = np.flatnonzero(page != prev)
        links = np.zeros(len(page), np.int64)
        links[heads] = prev[heads].astype(np.int64) << _RUN_BITS | np.diff(
            heads + offset, prepend=run_start
        )
        run_start = heads[-1] + offset if len(heads) else run_start
        offset += len(page)
        yield links


def _find_lms_positions(links: Spool, size: int) -> Iterator[np.ndarray]:
    """Yield the bucket and position of each LMS suffix in text order, ending with the 0 sentinel."""
    runs = (
        np.column_stack([page, pos]).compress(page > 0, axis=0)
        for page, pos in _with_positions(links)
    )
    buffer = np.empty((0, 2), np.int64)
    for block in runs:
        buffer = np.concatenate([buffer[-2:], block])
        symbols = buffer[:, 0] >> _RUN_BITS
        link, end = (
            buffer[1:-1]
            .compress(
                (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:]), axis=0
            )
            .T
        )
        yield np.column_stack([link ^ _RUN_MASK, end - (link & _RUN_MASK)])
    yield np.array([[1 ^ _RUN_MASK, size - 1]])


def _rank_lms_substrings(text: Spool, lms: Spool, pool: PagePool) -> tuple[Spool, bool]:
    """Return each LMS substring's rank (the number of smaller ones) in text order, and whether all ranks are unique.

    Each round sorts by as many symbols as fit in a key, until every substring is fully consumed. The end marker sorts
    as the highest symbol, because the run at an LMS position is always followed by a larger symbol.
    """
    end_marker = max(int(page.max()) for page in text) + 1
    symbol_bits, rank_bits = end_marker.bit_length(), 0
    finished, pending, depth, are_unique = (
        SpillQueue(pool),
        Spool(pool, _iter_lms_substrings(lms, text.size)),
        0,
        True,
    )

    def finalize_ranks(
        ranked: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[np.ndarray]:
        """Record the final rank of each fully consumed substring and yield the rest for the next round."""
        nonlocal are_unique
        for rows, is_tied in ranked:
            rank, start, end = rows.T
            is_finished = start + depth > end
            are_unique = are_unique and not (is_finished & is_tied).any()
            finished.push(np.column_stack([start, rank]).compress(is_finished, axis=0))
            yield rows.compress(~is_finished, axis=0)

    while pending.size:
        step = (_KEY_BITS - rank_bits) // symbol_bits
        sorted_blocks = _external_sort(
            pool,
            (
                _extend_sort_keys(rows, text, range(depth, depth + step), end_marker)
                for rows in pending
            ),
        )
        depth, rank_bits = depth + step, lms.size.bit_length()
        pending = Spool(
            pool, finalize_ranks(_keys_to_ranks(sorted_blocks, step * symbol_bits))
        )
    return (
        Spool(pool, (rows[:, 1] for rows in finished.drain()), for_lookups=True),
        are_unique,
    )


def _iter_lms_substrings(lms: Spool, size: int) -> Iterator[np.ndarray]:
    """Yield (rank, start, end) rows with rank 0. Each substring includes the whole run at the next LMS position."""
    for rows, prev in with_previous(lms):
        start = prev[:, POSITION]
        end = rows[:, POSITION] + _run_length(rows[:, _BUCKET])
        yield np.column_stack([np.zeros_like(start), start, end]).compress(
            start < rows[:, POSITION], axis=0
        )
    yield np.array([[0, size - 1, size]])


def _extend_sort_keys(
    substrings: np.ndarray, text: Spool, offsets: range, end_marker: int
) -> np.ndarray:
    """Build sort keys by appending each substring's symbols at ``offsets`` to its rank."""
    key, start, end = substrings.T.copy()
    for pos in (start + offset for offset in offsets):
        key = key << end_marker.bit_length() | np.where(
            pos < end, text.take(np.minimum(pos, end - 1)), end_marker
        )
    return np.column_stack([key, start, end])


def _keys_to_ranks(
    sorted_blocks: Iterable[np.ndarray], new_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Convert sorted keys to ranks (old rank plus the number of smaller keys with that rank) and flag repeated keys."""
    offset = key_start = rank_start = 0
    for rows, prev in with_previous(sorted_blocks):
        pos = np.arange(offset, offset + len(rows))
        rank = rows[:, 0] >> new_bits
        key_starts = np.maximum.accumulate(
            np.where(rows[:, 0] != prev[:, 0], pos, key_start)
        )
        rank_starts = np.maximum.accumulate(
            np.where(rank != prev[:, 0] >> new_bits, pos, rank_start)
        )
        offset = offset + len(rows)
        key_start = key_starts[-1]
        rank_start = rank_starts[-1]
        yield np.column_stack(
            [rank + key_starts - rank_starts, rows[:, 1], rows[:, 2]]
        ), key_starts < pos


def _induce_suffixes(
    seeds: SpillQueue, links: Spool, pool: PagePool
) -> Iterator[np.ndarray]:
    """Induce L-type suffixes from the LMS seeds in an ascending pass, then S-type suffixes in a descending pass."""
    ascending = _induction_pass(seeds, links, pool, 1)
    l_type = Spool(
        pool,
        (
            rows.compress(rows[:, _BUCKET] & _RUN_MASK <= _RUN_MASK // 2, axis=0)
            for rows in ascending
        ),
    )
    queue = SpillQueue(pool)
    queue.push_sorted(_reverse_with_lcp(l_type, sign=-1), l_type.size)
    yield from _induction_pass(queue, links, pool, -1)
    yield np.array([[0, links.size - 1, 0]])


def _reverse_with_lcp(tuples: Spool, sign: int = 1) -> Iterator[np.ndarray]:
    """Yield the tuples in reverse order, shifting each LCP to refer to the new predecessor."""
    for rows, prev in with_previous(reversed(tuples)):
        rows = rows.copy()
        rows[:, _BUCKET] *= sign
        rows[:, PREFIX] = prev[:, PREFIX]
        yield rows


def _induction_pass(
    queue: SpillQueue, links: Spool, pool: PagePool, sign: int
) -> Iterator[np.ndarray]:
    """Drain the queue in ascending (``sign=1``) or descending (``sign=-1``) order, pushing the induced tuples."""
    limit = max_rows = pool.block_rows
    last_bucket, carried_lcps = -1, {}
    while queue:
        rows = queue.peek(limit)
        link = links.take(rows[:, POSITION])
        # Rows are final only up to the first one that sorts after a tuple induced by an earlier row.
        first_induced = sign * (link & ~_RUN_MASK)
        induces = (
            sign * ((link >> _RUN_BITS) - (sign * rows[:, _BUCKET] >> _RUN_BITS)) > 0
        ) & (link > 0)
        cutoff = np.where(
            induces,
            first_induced + (1 if sign > 0 else 1 - _RUN_MASK),
            rows[-1, _BUCKET],
        ).min()
        n_final = int(rows[:, _BUCKET].searchsorted(cutoff + 1))
        queue.drop(n_final)
        limit = min(
            max_rows,
            (
                5 * limit * n_final // (4 * len(rows)) + 16
                if n_final < len(rows)
                else 2 * limit
            ),
        )
        rows = rows[:n_final]
        link = link[:n_final]
        induces = induces[:n_final]

        # For the first tuple in a bucket, derive the LCP from the current and previous bucket keys.
        buckets = np.append(last_bucket, sign * rows[:, _BUCKET])
        first = np.flatnonzero(buckets[1:] != buckets[:-1])
        curr, prev = buckets[first + 1], buckets[first]
        rows[first, PREFIX] = np.minimum(_run_length(curr), _run_length(prev)) * (
            (curr ^ prev) >> _RUN_BITS == 0
        )
        last_bucket = buckets[-1]

        carried_lcps = _push_runs(
            queue, rows, np.flatnonzero(induces), link, sign, carried_lcps, max_rows
        )
        yield rows


def _push_runs(
    queue: SpillQueue,
    rows: np.ndarray,
    sources: np.ndarray,
    link: np.ndarray,
    sign: int,
    carried_lcps: dict,
    max_rows: int,
) -> dict:
    """Push a tuple for every symbol in the runs that precede ``sources``.

    The LCP of adjacent tuples in a bucket is their run length plus the minimum LCP between their source tuples.
    ``carried_lcps`` tracks that minimum across batches, for the buckets where it has not yet dropped to 0.
    """
    lcps = rows[:, PREFIX].copy()
    tail_minima = np.append(np.minimum.accumulate(lcps[::-1])[::-1], 1 << _KEY_BITS)
    batch_min = int(tail_minima[0])
    updated = (
        {bucket: min(lcp, batch_min) for bucket, lcp in carried_lcps.items()}
        if batch_min
        else {}
    )
    offset = 0
    while len(sources):
        # Process long runs in chunks, so that each iteration holds at most a few pages of tuples.
        step = max(8 * max_rows // len(sources), 1)
        remaining = (link[sources] & _RUN_MASK) - offset
        counts = np.minimum(remaining, step)
        source = sources.repeat(counts)
        run = np.arange(offset + 1, offset + 1 + len(source)) - (
            counts.cumsum() - counts
        ).repeat(counts)
        bucket = sign * (
            link[source] & ~_RUN_MASK | (run if sign > 0 else run ^ _RUN_MASK)
        )
        order = _stable_argsort(sign * (link[source] >> _RUN_BITS), run - offset, step)
        source, run, bucket = source[order], run[order], bucket[order]

        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        start = np.append(0, source[:-1] + 1)
        start[first] = 0
        source_lcps = _range_minima(lcps, start, source)
        nonzero_first = first[source_lcps[first] > 0]
        prev_minima = np.array(
            [carried_lcps.get(key, 0) for key in bucket[nonzero_first].tolist()],
            np.int64,
        )
        source_lcps[nonzero_first] = np.minimum(source_lcps[nonzero_first], prev_minima)
        last = np.append(first[1:], len(bucket)) - 1
        last = last[tail_minima[source[last] + 1] > 0]
        updated.update(
            zip(bucket[last].tolist(), tail_minima[source[last] + 1].tolist())
        )

        induced = rows.take(source, axis=0)
        induced[:, _BUCKET], induced[:, PREFIX] = bucket, run + source_lcps
        induced[:, POSITION] -= run
        queue.push_sorted([induced], len(induced))
        sources = sources[remaining > step]
        offset = offset + step
    return updated


def _run_length(buckets: np.ndarray) -> np.ndarray:
    return np.minimum(buckets & _RUN_MASK, ~buckets & _RUN_MASK)


def _stable_argsort(symbols: np.ndarray, runs: np.ndarray, max_run: int) -> np.ndarray:
    """Argsort by symbol, run length and original index, using a single packed key if all three fit in an int64."""
    index_bits = len(runs).bit_length()
    run_bits = max_run.bit_length()
    if int(np.abs(symbols).max()).bit_length() + run_bits + index_bits > _KEY_BITS:
        return np.lexsort((runs, symbols))
    return (
        np.sort((symbols << run_bits | runs) << index_bits | np.arange(len(runs)))
        & (1 << index_bits) - 1
    )


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[first : last + 1]``, using a sparse table."""
    level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
    table = np.empty(
        (level.max() + 1, len(values)), np.min_scalar_type(-values.max() - 1)
    )
    table[0] = values
    for n in range(1, len(table)):
        half_width = 1 << n - 1
        np.minimum(
            table[n - 1, :-half_width],
            table[n - 1, half_width:],
            out=table[n, :-half_width],
        )
    offset = level * len(values)
    flat_table = table.ravel()
    return np.minimum(
        flat_table[offset + first], flat_table[offset + last + 1 - (1 << level)]
    ).astype(np.int64)


def _extend_common_prefixes(
    text: Spool, left_pos: np.ndarray, right_pos: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Extend each suffix pair's known lower bound ``lcp`` to the full LCP, comparing progressively wider windows."""
    lcp, active, width = lcp.copy(), np.flatnonzero(left_pos != right_pos), 2
    while len(active):
        offsets = lcp[active, None] + np.arange(width)
        left, right = (
            text.take(np.minimum(p[active, None] + offsets, text.size - 1).ravel())
            for p in (left_pos, right_pos)
        )
        n_matched = np.logical_and.accumulate(
            (left == right).reshape(-1, width), axis=1
        ).sum(axis=1)
        lcp[active] += n_matched
        active = active[n_matched == width]
        width = min(2 * width, 4 * len(left_pos) // max(len(active), 1))
    return lcp
