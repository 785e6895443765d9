"""A small linear-chain conditional random field on numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class ChainField:
    """Tag weights per feature and tag-to-tag weights; tag 0 stands before and after a chain."""

    tags: list[str]
    features: dict[str, int] = field(default_factory=dict)
    emit: np.ndarray | None = None
    move: np.ndarray | None = None

    def scores(self, chains: list[list[list[str]]]) -> np.ndarray:
        """Emission scores of all items of all chains, one row each; unknown features add nothing."""
        rows, ids = [], []
        for i, item in enumerate(x for chain in chains for x in chain):
            known = [self.features[f] for f in item if f in self.features]
            ids += known
            rows += [i] * len(known)
        out = np.zeros((sum(map(len, chains)), len(self.tags)))
        np.add.at(out, rows, self.emit[ids])
        return out

    def fit(self, chains: list[list[list[str]]], tags: list[list[int]], steps: int = 150,
            rate: float = 0.3, ridge: float = 0.02) -> ChainField:
        """Maximise the penalised conditional likelihood by AdaGrad with forward-backward sums."""
        self.features = {f: i for i, f in enumerate(sorted({f for c in chains for x in c for f in x}))}
        k = len(self.tags)
        self.emit, self.move = np.zeros((len(self.features), k)), np.zeros((k, k))
        sizes = sorted(set(map(len, chains)))
        groups = []
        for n in sizes:
            own = [i for i, c in enumerate(chains) if len(c) == n]
            design = np.zeros((len(own), n, len(self.features)))
            for a, i in enumerate(own):
                for b, item in enumerate(chains[i]):
                    design[a, b, [self.features[f] for f in item]] = 1
            gold = np.eye(k)[np.array([tags[i] for i in own])]
            groups.append((design, gold))
        seen = [np.full_like(self.emit, 1e-8), np.full_like(self.move, 1e-8)]
        for _ in range(steps):
            slope = [-ridge * self.emit, -ridge * self.move]
            for design, gold in groups:
                expected, pairs = self._marginals(design @ self.emit)
                slope[0] += np.einsum("bnf,bnk->fk", design, gold - expected)
                padded = np.concatenate([np.tile(np.eye(k)[:1], (len(gold), 1, 1)), gold,
                                         np.tile(np.eye(k)[:1], (len(gold), 1, 1))], axis=1)
                slope[1] += np.einsum("bni,bnj->ij", padded[:, :-1], padded[:, 1:]) - pairs
            for weight, total, g in zip((self.emit, self.move), seen, slope):
                total += g * g
                weight += rate * g / np.sqrt(total)
        return self

    def _marginals(self, emission: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities per position and expected tag-to-tag counts, for chains of one length."""
        n = emission.shape[1]
        ahead, back = np.zeros_like(emission), np.zeros_like(emission)
        ahead[:, 0] = self.move[0] + emission[:, 0]
        for t in range(1, n):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + self.move, 1) + emission[:, t]
        back[:, -1] = self.move[:, 0]
        for t in range(n - 2, -1, -1):
            back[:, t] = _log_sum(self.move + (emission[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1] + back[:, -1], 1)[:, None]
        expected = np.exp(ahead + back - total[..., None])
        pairs = np.zeros_like(self.move)
        pairs[0] += expected[:, 0].sum(0)
        pairs[:, 0] += expected[:, -1].sum(0)
        for t in range(1, n):
            joint = (ahead[:, t - 1, :, None] + self.move
                     + (emission[:, t] + back[:, t])[:, None] - total[..., None])
            pairs += np.exp(joint).sum(0)
        return expected, pairs

    def decode(self, chains: list[list[list[str]]]) -> list[list[int]]:
        """Viterbi tags of all chains at once, one numpy step per position."""
        if not chains:
            return []
        emission = self.scores(chains)
        sizes = np.array(list(map(len, chains)))
        begin = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        sizes, begin = sizes[order], begin[order]
        best, came = self.move[0] + emission[begin], []
        for t in range(1, sizes[0]):
            live = np.searchsorted(-sizes, -t)
            paths = best[:live, :, None] + self.move
            came.append(paths.argmax(1))
            best[:live] = paths.max(1) + emission[begin[:live] + t]
        last = (best + self.move[:, 0]).argmax(1)
        tags = np.zeros(len(emission), np.int64)
        for t in range(sizes[0] - 1, -1, -1):
            live = np.searchsorted(-sizes, -t)
            tags[begin[:live] + t] = last[:live]
            if t:
                last[:live] = came[t - 1][np.arange(live), last[:live]]
        begin_of = np.cumsum([0, *map(len, chains)])
        return [tags[a:b].tolist() for a, b in zip(begin_of, begin_of[1:])]
