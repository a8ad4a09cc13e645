"""The cheapest way to bring units from places that can spare them to places that lack them."""

from __future__ import annotations

import numpy as np


def cheapest_transfers(spare: np.ndarray, short: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Units to send from every giver (row) to every taker (column) at least total cost.

    ``cost`` holds a whole number for each pair.  As many units move as can.  All
    takers are served, or else all givers emptied, which is the same task with the
    sides changed.  Takers first get what their nearest givers have, as nothing can
    be cheaper.  What they still lack comes along the cheapest path to a giver with
    units left; a path may take units back from other takers, who get them elsewhere.
    """
    if short.sum() > spare.sum():
        return cheapest_transfers(short, spare, cost.T).T
    if len(short) == 1:
        near = cost[:, 0].argsort()
        before = spare[near].cumsum() - spare[near]
        sent = np.zeros(cost.shape, dtype=np.int64)
        sent[near, 0] = np.clip(short[0] - before, 0, spare[near])
        return sent
    spare, lacking = spare.copy(), short.tolist()
    offers = np.ascontiguousarray(cost.T)
    got = np.zeros(offers.shape, dtype=np.int64)
    served = [set() for _ in spare]
    for taker, giver in enumerate(offers.argmin(axis=1).tolist() if lacking else ()):
        units = min(int(spare[giver]), lacking[taker])
        if units:
            _move(got, served, giver, taker, units)
            spare[giver] -= units
            lacking[taker] -= units
    # No pair costs less than the taker's price minus the giver's, and those that trade cost just that.
    asked, paid = np.zeros(len(spare), dtype=np.int64), offers.min(axis=1) if lacking else None
    for taker in range(len(lacking)):
        while lacking[taker]:
            giver, path = _cheapest_path(taker, offers, served, spare, asked, paid)
            back = [int(got[t, g]) for (_, t), (g, _) in zip(path, path[1:])]
            units = min(int(spare[giver]), lacking[taker], *back)
            for g, t in path:
                _move(got, served, g, t, units)
            for (_, t), (g, _) in zip(path, path[1:]):
                _move(got, served, g, t, -units)
            spare[giver] -= units
            lacking[taker] -= units
    return got.T


def _move(got: np.ndarray, served: list[set], giver: int, taker: int, units: int) -> None:
    got[taker, giver] += units
    (served[giver].add if got[taker, giver] else served[giver].discard)(taker)


def _cheapest_path(
    taker: int, offers: np.ndarray, served: list[set], spare: np.ndarray, asked: np.ndarray, paid: np.ndarray
) -> tuple[int, list[tuple[int, int]]]:
    """The giver with units left that serves the taker at least cost, and who gives to whom on the way.

    Givers are visited from the cheapest on (Dijkstra's method); prices are then raised by
    what was learnt, so that no cost is ever below zero for the next search.
    """
    far = np.iinfo(np.int64).max
    extra = offers[taker] + asked - paid[taker]
    open_extra = extra.copy()
    via = np.full(len(spare), taker)
    reached, visited = {taker: (0, -1)}, []
    while not spare[giver := int(open_extra.argmin())]:
        so_far = int(extra[giver])
        visited.append(giver)
        open_extra[giver] = far
        for other in served[giver] - reached.keys():
            reached[other] = (so_far, giver)
            through = offers[other] + asked + (so_far - paid[other])
            nearer = (through < open_extra) & (open_extra < far)
            extra[nearer] = open_extra[nearer] = through[nearer]
            via[nearer] = other
    end, at, path = int(extra[giver]), giver, []
    while at >= 0:
        path.append((at, int(via[at])))
        at = reached[path[-1][1]][1]
    asked[visited] += end - extra[visited]
    for other, (so_far, _) in reached.items():
        paid[other] += end - so_far
    return giver, path
