"""Byte-pair merging in near-linear time, using a bucket queue keyed by merge rank."""

from collections.abc import Iterator, Mapping

# Each bitmap word covers 256 ranks, with the lowest rank in the most significant bit.
_BIT_MASKS = [1 << 255 - offset for offset in range(256)]


class RankQueue:
    """Priority queue of positions, ordered by lowest rank and then by leftmost position.

    A two-level bitmap has one bit per non-empty bucket and one summary bit per non-zero bitmap
    word. Finding the lowest rank takes one find-first-set (``bit_length``) per level.
    """

    def __init__(self, ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(ranks)]
        self._unsorted: set[int] = set()
        self._words = [0] * ((ranks + 255) // 256)
        self._word_bits = [1 << shift for shift in reversed(range(len(self._words)))]
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if bucket:
            self._unsorted.add(rank)
        elif self._words[index := rank >> 8]:
            self._words[index] |= _BIT_MASKS[rank & 255]
        else:
            self._words[index] = _BIT_MASKS[rank & 255]
            self._summary |= self._word_bits[index]
        bucket.append(position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop ``(rank, position)`` entries until empty, including any pushed during iteration."""
        buckets = self._buckets
        words = self._words
        unsorted = self._unsorted
        while self._summary:
            index = len(words) - self._summary.bit_length()
            offset = 256 - words[index].bit_length()
            rank = 256 * index + offset
            bucket = buckets[rank]
            if len(bucket) == 1:
                words[index] ^= _BIT_MASKS[offset]
                if not words[index]:
                    self._summary ^= self._word_bits[index]
            elif rank in unsorted:
                unsorted.remove(rank)
                bucket.sort(reverse=True)
            yield rank, bucket.pop()


def merge_bytes(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Encode ``piece`` as token ids by merging adjacent pairs, lowest rank first.

    Merging stops when no pair has a rank. Tokens form a doubly linked list indexed by starting byte
    offset. Queue entries invalidated by a merge are deleted lazily: they are skipped when popped.
    """
    end = len(piece)
    get_rank = ranks.get
    push = queue.push
    next_pos = list(range(1, end + 1))
    prev_pos = list(range(-1, end))
    pair_rank = [get_rank(piece[pos : pos + 2]) for pos in range(end - 1)] + [None]
    for pos, rank in enumerate(pair_rank):
        if rank is not None:
            push(rank, pos)

    for rank, pos in queue.drain():
        if pair_rank[pos] != rank:
            continue
        right_pos = next_pos[pos]
        stop = next_pos[pos] = next_pos[right_pos]
        prev_pos[stop] = pos
        pair_rank[right_pos] = None
        right_rank = pair_rank[pos] = (
            get_rank(piece[pos : next_pos[stop]]) if stop < end else None
        )
        if right_rank is not None:
            push(right_rank, pos)
        if pos:
            left_pos = prev_pos[pos]
            left_rank = pair_rank[left_pos] = get_rank(piece[left_pos:stop])
            if left_rank is not None:
                push(left_rank, left_pos)

    ids, pos = [], 0
    while pos < end:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids
