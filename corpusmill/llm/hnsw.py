"""A hierarchical navigable small-world graph over unit vectors, in numpy, searched for many queries at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LINKS = 24  # links kept per node
CANDIDATES = 48  # nearest nodes from which links are chosen
SHRINK = 16  # a layer has one node for so many of the layer below
AUDITED = 200  # nodes whose true neighbours are looked up to measure recall
PAIRS = 8_000_000  # pairs of queries and vectors that one block of queries may come to
FOLLOWED = 1_000_000  # nodes whose links are looked up at once


def _table(who: np.ndarray, node: np.ndarray, sim: np.ndarray, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, its most similar ``width`` nodes in order, padded with -1."""
    order = np.lexsort((-sim, who))
    who, node, sim = who[order], node[order], sim[order]
    rank = np.arange(len(who)) - np.searchsorted(who, who)
    near = rank < width
    nodes, sims = np.full((rows, width), -1), np.full((rows, width), -np.inf, np.float32)
    nodes[who[near], rank[near]], sims[who[near], rank[near]] = node[near], sim[near]
    return nodes, sims


class Graph:
    """Vectors are shuffled once; each upper layer is a shorter prefix of that order."""

    def __init__(self, vectors: np.ndarray, recall: float = 0.98):
        self.order = np.random.default_rng(17).permutation(len(vectors))
        self.x = np.ascontiguousarray(vectors[self.order], np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * SHRINK:
            sizes.append(sizes[-1] // SHRINK)
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.append(np.full((size, LINKS), -1))
            self._fill(self.layers[-1])
        self.beam = self._audited_beam(recall)

    def _choose(self, nodes: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Up to ``LINKS`` of the candidates per row: first those nearer to the row than to any chosen one, then the nearest."""
        out = np.full((len(nodes), LINKS), -1)
        for at in range(0, len(nodes), 512):
            some, near = nodes[at:at + 512], sims[at:at + 512]
            x = self.x[some]
            among = x @ x.transpose(0, 2, 1)
            chosen = np.zeros(some.shape, bool)
            for j in range(some.shape[1]):
                hidden = (chosen & (among[:, :, j] >= near[:, j, None])).any(axis=1)
                chosen[:, j] = ~hidden & (some[:, j] >= 0) & (chosen.sum(axis=1) < LINKS)
            first = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
            picked = np.take_along_axis(some, first, axis=1)
            out[at:at + 512, :picked.shape[1]] = picked
        return out

    def _fill(self, links: np.ndarray) -> None:
        """Insert a layer's nodes in growing batches; a batch finds neighbours in the graph so far and in itself."""
        start = 0
        while start < len(links):
            stop = min(len(links), start + min(2048, max(64, start)))
            batch = np.arange(start, stop)
            inside = self.x[batch] @ self.x[batch].T
            np.fill_diagonal(inside, -np.inf)
            near = np.argsort(-inside, axis=1)[:, :CANDIDATES]
            who, node = np.repeat(batch, near.shape[1]), (near + start).ravel()
            sim = np.take_along_axis(inside, near, axis=1).ravel()
            who, node, sim = (a[np.isfinite(sim)] for a in (who, node, sim))
            if start:
                found = self._search(self.x[batch], CANDIDATES, depth=len(self.layers), limit=start)
                who, node, sim = np.concatenate([who, found[0] + start]), np.concatenate([node, found[1]]), np.concatenate([sim, found[2]])
            nodes, sims = _table(who - start, node, sim, len(batch), CANDIDATES)
            links[batch] = self._choose(nodes, sims)
            # Links hold both ways: nodes that were chosen choose again among their old and new neighbours.
            back, new = links[batch].ravel(), np.repeat(batch, LINKS)
            back, new = back[back >= 0], new[back >= 0]
            touched, row = np.unique(back, return_inverse=True)
            old = links[touched]
            who = np.concatenate([np.repeat(np.arange(len(touched)), LINKS)[old.ravel() >= 0], row])
            node = np.concatenate([old.ravel()[old.ravel() >= 0], new])
            pairs = np.unique(who * len(links) + node)
            who, node = pairs // len(links), pairs % len(links)
            nodes, sims = _table(who, node, self._similarity(self.x, touched[who], node), len(touched), 2 * LINKS)
            links[touched] = self._choose(nodes, sims)
            start = stop

    def _similarity(self, queries: np.ndarray, who: np.ndarray, node: np.ndarray) -> np.ndarray:
        out = np.empty(len(who), np.float32)
        for at in range(0, len(who), 100_000):
            part = slice(at, at + 100_000)
            out[part] = np.einsum("ij,ij->i", queries[who[part]], self.x[node[part]])
        return out

    def _walk(self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int, hit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best-first search for all queries in step: (query, node, similarity) of each beam, and of every node at ``hit`` or above.

        A node that is a hit is never dropped and always followed, so a family
        of near-copies is walked to its end however large it is.
        """
        size, rows = len(links), len(queries)
        seen, once = np.zeros(rows * size, bool), np.empty(rows * size, np.int32)
        nodes, sims, done = np.full((rows, beam), -1), np.full((rows, beam), -np.inf, np.float32), np.ones((rows, beam), bool)
        hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        waiting = [np.empty((2, 0), int)]  # hits whose links are still to be followed
        new = np.unique((np.arange(rows)[:, None] * size + entries).ravel())
        while True:
            # Only new nodes are sorted: hits are put aside, the others compete with the beam of their query.
            seen[new] = True
            who, node = new // size, new % size
            sim = self._similarity(queries, who, node)
            hit_ = sim >= hit
            if hit_.any():
                hits.append((who[hit_], node[hit_], sim[hit_]))
                waiting.append(np.stack([who[hit_], node[hit_]]))
                who, node, sim = who[~hit_], node[~hit_], sim[~hit_]
            better = sim > sims[who, -1]
            if better.any():
                who, node, sim = who[better], node[better], sim[better]
                count = np.bincount(who, minlength=rows)
                touched = np.flatnonzero(count)
                row = (np.cumsum(count > 0) - 1)[who]
                more, near = _table(row, node, sim, len(touched), min(beam, count.max()))
                merged = np.concatenate([sims[touched], near], axis=1)
                first = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
                sims[touched] = np.take_along_axis(merged, first, axis=1)
                nodes[touched] = np.take_along_axis(np.concatenate([nodes[touched], more], axis=1), first, axis=1)
                done[touched] = np.take_along_axis(np.concatenate([done[touched], more < 0], axis=1), first, axis=1)
            follow = ~done & (np.cumsum(~done, axis=1) <= 4)
            done |= follow
            who, at = np.nonzero(follow)
            found = np.concatenate(waiting, axis=1)
            waiting = [found[:, FOLLOWED:]]
            who, node = np.r_[who, found[0, :FOLLOWED]], np.r_[nodes[who, at], found[1, :FOLLOWED]]
            if not len(who):
                break
            next_ = links[node]
            new = (who[:, None] * size + next_)[next_ >= 0]
            new = new[~seen[new]]
            place = np.arange(len(new), dtype=np.int32)
            once[new] = place
            new = new[once[new] == place]
        who, at = np.nonzero(nodes >= 0)
        return tuple(map(np.concatenate, zip((who, nodes[who, at], sims[who, at]), *hits)))

    def _blocks(self, queries: np.ndarray, beam: int, hit: float = np.inf, depth: int | None = None, limit: int | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """Walk down the first ``depth`` layers, a block of queries at a time; while a layer is filled, only its first ``limit`` nodes are linked."""
        layers = self.layers[:depth]
        block = max(64, min(1000, PAIRS // len(layers[-1])))
        for at in range(0, len(queries), block):
            part = queries[at:at + block]
            top = min(len(layers[0]), limit if len(layers) == 1 and limit else len(layers[0]))
            entries = np.argsort(-(part @ self.x[:top].T), axis=1)[:, :2]
            for layer in layers[1:-1]:
                who, node, sim = self._walk(layer, part, entries, 8, np.inf)
                entries = _table(who, node, sim, len(part), 2)[0]
            who, node, sim = self._walk(layers[-1], part, entries, beam, hit)
            yield who + at, node, sim

    def _search(self, queries: np.ndarray, beam: int, **options: int | None) -> tuple[np.ndarray, ...]:
        """What all blocks find without a hit, which is at most ``beam`` nodes per query."""
        return tuple(map(np.concatenate, zip(*self._blocks(queries, beam, **options))))

    def _audited_beam(self, recall: float) -> int:
        """The narrowest beam, doubled from 32, that finds ``recall`` of the ten true nearest neighbours of audited nodes."""
        audited = self.x[:: max(1, len(self.x) // AUDITED)][:AUDITED]
        true = np.argsort(-(audited @ self.x.T), axis=1)[:, :10]
        beam = 32
        while beam < len(self.x):
            who, node, sim = self._search(audited, beam)
            found = _table(who, node, sim, len(audited), 10)[0]
            if np.mean([len(np.intersect1d(a, b)) / len(a) for a, b in zip(true, found)]) >= recall:
                break
            beam *= 2
        return beam

    def near(self, queries: np.ndarray, hit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, vector) with a cosine of about ``hit`` or more, to be checked in double precision; in blocks of bounded size."""
        for who, node, sim in self._blocks(np.asarray(queries, np.float32), self.beam, hit):
            yield who[sim >= hit], self.order[node[sim >= hit]]
