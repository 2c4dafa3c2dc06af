"""K-way merging of sorted runs with a loser tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class _End:
    """Follows every key."""

    def __lt__(self, other: object) -> bool:
        return False

    def __gt__(self, other: object) -> bool:
        return True


END = _End()


def merge_runs(runs: Sequence[Sequence]) -> Iterator:
    """The keys of all runs in ascending order; each run must be sorted.

    Inner nodes keep the loser of their match. After a key is given out, only the matches on
    its run's path to the root are played again: one comparison per level. Of equal keys,
    either may come first."""
    k = len(runs)
    iterators = [iter(run) for run in runs]
    heads = [next(it, END) for it in iterators]
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if heads[b] < heads[a] else (a, b)
    winner = winners[1] if k > 1 else 0
    while k and heads[winner] is not END:
        yield heads[winner]
        heads[winner] = next(iterators[winner], END)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
