"""A hierarchical navigable small-world graph over one shard of vectors, in numpy.

Vectors are inserted and searched many at a time: every step of a search moves all queries of a
batch at once, so the work is in array operations and not in Python loops over vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rankfold.llm.components import join_groups

QUERIES_AT_ONCE = 512


@dataclass
class Layer:
    """Neighbour lists of the nodes of one layer; -1 fills unused places."""

    nodes: np.ndarray
    links: np.ndarray  # by node number of the shard; rows of nodes outside the layer are unused


def pick_spread(vectors: np.ndarray, base: np.ndarray, found: np.ndarray, near: np.ndarray,
                width: int) -> np.ndarray:
    """The ``width`` neighbours to keep of each row: near, but in different directions.

    A candidate is passed over while a kept one is nearer to it than the row itself is; places left
    at the end go to the nearest of those. ``found`` is -1 where a row has fewer candidates.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    between = np.einsum("qcd,qed->qce", vectors[found], vectors[found])
    kept = np.zeros(found.shape, bool)
    for c in range(found.shape[1]):
        covered = (kept & (between[:, c] > near[:, c, None])).any(1)
        kept[:, c] = (found[:, c] >= 0) & ~covered & (kept.sum(1) < width)
    rank = np.argsort(np.where(kept, 0, np.where(found >= 0, 1, 2)), axis=1, kind="stable")[:, :width]
    return np.take_along_axis(found, rank, 1)


class VectorGraph:
    """The graph of unit vectors. Layer 0 holds all nodes, each higher one about a sixteenth."""

    def __init__(self, vectors: np.ndarray, width: int = 12, beam: int = 32, seed: int = 3):
        self.vectors, self.width, self.layers = vectors, width, []
        n = len(vectors)
        level = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(16)).astype(int)
        order = np.argsort(-level, kind="stable")  # nodes of high layers go in first
        for top in range(level.max(initial=0), -1, -1):
            nodes = order[:int((level >= top).sum())]
            self.layers.insert(0, Layer(nodes, np.full((n, 2 * width), -1, np.int64)))
            done = 0
            while done < len(nodes):
                new = nodes[done:done + max(64, min(done, 2048))]
                self._insert(new, nodes[:done], beam)
                done += len(new)

    def _insert(self, new: np.ndarray, old: np.ndarray, beam: int) -> None:
        """Link a batch of nodes in the lowest layer so far, with each other and with ``old``."""
        batch = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(batch, -2)
        k = min(beam // 2, len(new) - 1)
        found = np.argpartition(-batch, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(new), 0), int)
        near, found = np.take_along_axis(batch, found, 1), new[found]
        if len(old):
            seen, close = self.search(self.vectors[new], beam)
            found, near = np.hstack([found, seen]), np.hstack([near, close])
        if not found.shape[1]:
            return
        links = self.layers[0].links
        chosen = pick_spread(self.vectors, new, found, np.where(found >= 0, near, -2), self.width)
        links[new, :chosen.shape[1]] = chosen
        # The way back: each chosen node gets the new ones among its candidates and picks again.
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        value = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-value, target))
        source, target = source[order], target[order]
        touched, start, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(start, count)
        most = 2 * self.width
        back = np.full((len(touched), most), -1, np.int64)
        row = np.repeat(np.arange(len(touched)), count)
        back[row[place < most], place[place < most]] = source[place < most]
        for at in range(0, len(touched), QUERIES_AT_ONCE):
            nodes = touched[at:at + QUERIES_AT_ONCE]
            every = np.hstack([links[nodes], back[at:at + QUERIES_AT_ONCE]])
            every.sort(axis=1)
            every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
            near = np.einsum("qcd,qd->qc", self.vectors[every], self.vectors[nodes])
            links[nodes] = pick_spread(self.vectors, nodes, every, np.where(every >= 0, near, -2), most)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``beam`` nearest nodes of each query in layer 0, and their cosines."""
        parts = [self._search(queries[at:at + QUERIES_AT_ONCE], beam)
                 for at in range(0, len(queries), QUERIES_AT_ONCE)]
        return tuple(np.vstack(x) for x in zip(*parts))

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, every = len(queries), np.arange(len(queries))
        top = self.layers[-1].nodes[:1]
        best, near = np.full((n, 1), top[0]), (queries @ self.vectors[top].T)
        for depth in range(len(self.layers) - 1, -1, -1):
            width = beam if depth == 0 else max(4, beam // 8)
            links = self.layers[depth].links
            pad = ((0, 0), (0, max(0, width - best.shape[1])))
            best, near = np.pad(best, pad, constant_values=-1), np.pad(near, pad, constant_values=-2.0)
            seen = np.zeros((n, len(self.vectors)), bool)
            np.logical_or.at(seen, (np.repeat(every, best.shape[1])[best.ravel() >= 0],
                                    best.ravel()[best.ravel() >= 0]), True)
            open_ = best >= 0
            while True:
                active = np.flatnonzero(open_.any(1))
                if not len(active):
                    break
                pick = np.where(open_[active], near[active], -3).argmax(1)
                open_[active, pick] = False
                around = links[best[active, pick]]
                new = (around >= 0) & ~seen[active[:, None], around]
                seen[active[:, None], np.where(new, around, best[active, pick][:, None])] = True
                value = np.einsum("qcd,qd->qc", self.vectors[around], queries[active])
                value[~new] = -2
                both = np.hstack([near[active], value])
                keep = np.argpartition(-both, width - 1, axis=1)[:, :width]
                near[active] = np.take_along_axis(both, keep, 1)
                best[active] = np.take_along_axis(np.hstack([best[active], np.where(new, around, -1)]), keep, 1)
                open_[active] = np.take_along_axis(np.hstack([open_[active], new]), keep, 1)
        return best, near

    def within(self, queries: np.ndarray, least: float, beam: int, slack: float
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs ``(query, node)`` with a cosine of ``least`` or more, a batch of queries at a time.

        From the beam's end points the search spreads over all nodes that come within ``slack`` of
        the limit, so a query may have any number of partners.
        """
        n = len(self.vectors)
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries[at:at + QUERIES_AT_ONCE]
            best, near = self._search(part, beam)
            q, k = np.nonzero((best >= 0) & (near >= least - slack))
            node, value = best[q, k], near[q, k]
            seen = np.zeros((len(part), n), bool)
            seen[q, node] = True
            while len(q):
                hit = value >= least
                yield q[hit] + at, node[hit]
                around = self.layers[0].links[node]
                q, node = np.repeat(q, around.shape[1]), around.ravel()
                new = (node >= 0) & ~seen[q, node]
                pair = np.unique(q[new] * n + node[new])
                q, node = pair // n, pair % n
                seen[q, node] = True
                value = np.einsum("ij,ij->i", part[q], self.vectors[node])
                close = value >= least - slack
                q, node, value = q[close], node[close], value[close]

    def audit(self, queries: np.ndarray, least: float, own: bool, audited: int, seed: int
              ) -> tuple[np.ndarray, np.ndarray]:
        """Random queries that have partners, and how many: ``audited`` or more, or all there are.

        Queries are compared with the whole shard, in random order and a batch at a time.
        """
        order, picked, true = np.random.default_rng(seed).permutation(len(queries)), [], []
        for at in range(0, len(order), QUERIES_AT_ONCE):
            part = order[at:at + QUERIES_AT_ONCE]
            near = queries[part] @ self.vectors.T >= least
            if own:
                near[np.arange(len(part)), part] = False
            count = near.sum(1)
            picked.append(part[count > 0])
            true.append(count[count > 0])
            if sum(map(len, picked)) >= audited:
                break
        return np.concatenate(picked), np.concatenate(true)

    def link(self, queries: np.ndarray, least: float, copies: np.ndarray, own: bool = False,
             recall: float = 0.99, audited: int = 256, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Partners of each query, counted with their ``copies``, and the groups that links form.

        Groups are labels over the queries followed by the nodes. With ``own`` the queries are the
        nodes themselves: a node is no partner of its own, but its other copies are, found or not.
        Beams widen until the audited queries find at least ``recall`` of their partners, on average
        over queries, so that a large group does not outweigh small ones.
        """
        beam, slack, m = 16, 0.02, len(queries)
        picked, true = self.audit(queries, least, own, audited, seed)
        while True:
            found, weight = np.zeros(m, np.int64), copies - 1 if own else np.zeros(m, np.int64)
            label = np.arange(m + len(self.vectors))
            for query, node in self.within(queries, least, beam, slack):
                if own:
                    query, node = query[query != node], node[query != node]
                found += np.bincount(query, minlength=m)
                weight = weight + np.bincount(query, copies[node], m).astype(np.int64)
                label = join_groups(label, query, node + m)
            if beam >= len(self.vectors) or (found[picked] / true).sum() >= recall * len(picked):
                return weight, label
            beam, slack = 2 * beam, 1.5 * slack
