"""Data-parallel training of small feed-forward networks on Spark.

Rows stay on the executors, as blocks of arrays.  An epoch sends the current
weights to every task, which adds up the loss and its gradient over its blocks;
the driver takes a quasi-Newton step (L-BFGS) on the total.  So training does
not depend on how rows are spread.  The epoch with the best validation loss is
kept.  Only weights and gradients travel: their size is fixed by the
architecture, not by the data.

The network maps features ``x`` to ``eta = offset + net(x)`` with tanh hidden
layers and a linear output; the prediction is ``exp(eta)``.  Losses are the
Poisson deviance (counts with exposure in the offset) or the gamma deviance
(positive sizes).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Network:
    layers: list[tuple[np.ndarray, np.ndarray]]
    history: list[tuple[int, float, float]] = field(default_factory=list)

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in self.layers])

    def shapes(self) -> list[tuple[int, int]]:
        return [w.shape for w, _ in self.layers]


def init_network(n_in: int, hidden: Sequence[int], seed: int = 0, out_bias: float = 0.0,
                 zero_output: bool = False, outputs: int = 1) -> Network:
    rng = np.random.default_rng(seed)
    sizes = [n_in, *hidden, outputs]
    layers = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / (a + b))
        layers.append((rng.uniform(-limit, limit, size=(a, b)), np.zeros(b)))
    w, _ = layers[-1]
    layers[-1] = (np.zeros_like(w) if zero_output else w, np.full(outputs, out_bias))
    return Network(layers)


def unflatten(flat: np.ndarray, shapes) -> list[tuple[np.ndarray, np.ndarray]]:
    out, i = [], 0
    for a, b in shapes:
        w = flat[i:i + a * b].reshape(a, b)
        i += a * b
        out.append((w, flat[i:i + b].copy()))
        i += b
    return out


def forward(layers, x: np.ndarray, upto: int | None = None):
    """Activations of every layer; the last entry is the linear output (or layer ``upto``)."""
    acts = [x]
    h = x
    for k, (w, b) in enumerate(layers):
        z = h @ w + b
        h = z if k == len(layers) - 1 else np.tanh(z)
        acts.append(h)
        if upto is not None and k + 1 == upto:
            break
    return acts


def deviance_and_slope(eta, y, weight, kind: str) -> tuple[float, np.ndarray]:
    """Summed deviance of log predictions, and its derivative by each of them."""
    mu = np.exp(np.clip(eta, -30, 30))
    if kind == "poisson":
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(y > 0, y * np.log(y / mu), 0.0)
        return 2.0 * np.sum(weight * (mu - y + t)), 2.0 * weight * (mu - y)
    return 2.0 * np.sum(weight * ((y - mu) / mu + np.log(mu / y))), 2.0 * weight * (1.0 - y / mu)


def backward(layers, acts, delta: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Gradients of all layers, and by the inputs, from those by the outputs."""
    grads = []
    for k in range(len(layers) - 1, -1, -1):
        grads.append((acts[k].T @ delta, delta.sum(0)))
        delta = delta @ layers[k][0].T
        if k > 0:
            delta = delta * (1.0 - acts[k] ** 2)
    return list(reversed(grads)), delta


def loss_and_grad(layers, x, y, offset, weight, kind: str):
    """Summed loss and its gradient for a batch."""
    acts = forward(layers, x)
    loss, d = deviance_and_slope(offset + acts[-1][:, 0], y, weight, kind)
    return loss, backward(layers, acts, d[:, None])[0]


def flattened(layers) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in layers])


#: Numbers in one batch of training rows, and in all batches of one task.
BATCH_NUMBERS, TASK_NUMBERS = 1 << 18, 1 << 22
#: Rows that a feed-forward network takes at once, so that its activations stay in the processor's cache.
STEP_ROWS = 1500


def compressed(numbers: np.ndarray) -> bytes:
    """Numbers packed without loss; indicators and other repeated values take little room."""
    return pa.compress(numbers.astype(float).tobytes(), codec="lz4", asbytes=True)


def restored(data: bytes, rows: int, columns: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * rows * columns, codec="lz4")).reshape(rows, columns)


def _blocks(rows: DataFrame) -> DataFrame:
    """Training rows as packed arrays, one row per batch; every epoch reads them, so they should fit into memory.

    The rows are dealt out evenly: an epoch takes as long as its slowest task,
    however few bytes the rows have.
    """
    size = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    width = max(size[1] or 0, 1) + len(_COLUMNS)
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-size[0] * width // TASK_NUMBERS))
    most = max(BATCH_NUMBERS // width, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), most):
                batch = whole.slice(at, most)
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
                rest = [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in _COLUMNS]
                yield pa.RecordBatch.from_pylist([{"width": len(x) // len(batch), "x": compressed(x),
                                                   "rest": np.array(rest).tobytes()}])

    return rows.repartition(parts).mapInArrow(run, "width long, x binary, rest binary")


_COLUMNS = ["y", "offset", "weight", "valid"]
#: Loss and flat gradient of (weights, x, y, offset, weight).
Terms = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def descend(rows: DataFrame, terms: Terms, start: np.ndarray, epochs: int, l2: float = 1e-4, patience: int = 15,
            memory: int = 10) -> tuple[np.ndarray, list[tuple[int, float, float]]]:
    """Lower the mean loss of all training rows by L-BFGS, one step per epoch.

    ``rows`` hold ``x``, ``y``, ``offset``, ``weight`` and ``valid``.  Rows
    marked ``valid`` choose the epoch to keep, after the first one, and end
    training when they have not improved for ``patience`` epochs; without such
    rows the last epoch counts.  ``l2`` pulls weights towards their start.
    Returns the weights and (epoch, training loss, validation loss) of all epochs.
    """
    number = [F.col(c).cast("double").alias(c) for c in _COLUMNS]
    rows = rows.select(F.col("x").cast("array<double>").alias("x"), *number).persist()
    blocks = _blocks(rows).persist()

    def total(theta: np.ndarray) -> tuple[float, np.ndarray, float]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(4 + len(theta))
            for batch in batches:
                for row in batch.to_pylist():
                    y, offset, weight, valid = np.frombuffer(row["rest"]).reshape(len(_COLUMNS), -1)
                    x = restored(row["x"], len(y), row["width"])
                    for own, at in ((valid == 0, 0), (valid > 0, 2)):
                        if own.any():
                            loss, slope = terms(theta, x[own], y[own], offset[own], weight[own])
                            sums[at:at + 2] += loss, weight[own].sum()
                            sums[4:] += slope if at == 0 else 0.0
            yield pa.RecordBatch.from_pylist([{"sums": sums.tobytes()}])

        parts = blocks.mapInArrow(run, "sums binary").collect()
        sums = sum((np.frombuffer(p["sums"]) for p in parts), np.zeros(4 + len(theta)))
        size = max(sums[1], 1e-12)
        pull = theta - start
        losses.append((sums[0] / size, sums[2] / sums[3] if sums[3] else 0.0))
        return sums[0] / size + l2 * pull @ pull, sums[4:] / size + 2 * l2 * pull, float(sums[3])

    losses: list[tuple[float, float]] = []
    theta = kept = start
    value, slope, held_out = total(theta)
    rows.unpersist()
    history, best, best_epoch, steps = [(0, *map(float, losses[-1]))], np.inf, 0, []
    for epoch in range(1, epochs + 1):
        direction = _quasi_newton(slope, steps)
        if slope @ direction >= 0:
            steps, direction = [], -slope
        size = 1.0 if steps else min(1.0, 0.1 / max(np.abs(slope).max(), 1e-12))
        for _ in range(12):
            tried = theta + size * direction
            new, new_slope, _ = total(tried)
            if new <= value + 1e-4 * size * (slope @ direction):
                break
            size /= 3
        else:
            break
        steps = [*steps, (tried - theta, new_slope - slope)][-memory:]
        done = value - new < 1e-9 * abs(value)
        theta, value, slope = tried, new, new_slope
        history.append((epoch, *map(float, losses[-1])))
        if not held_out or losses[-1][1] < best:
            best, best_epoch, kept = losses[-1][1], epoch, theta
        if done or epoch - best_epoch >= patience:
            break
    blocks.unpersist()
    return kept, history


def _quasi_newton(slope: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Minus the slope times an inverse Hessian that agrees with the latest steps."""
    steps = [(s, y) for s, y in steps if s @ y > 1e-12]
    q, shares = slope.copy(), []
    for s, y in reversed(steps):
        shares.append((s @ q) / (s @ y))
        q -= shares[-1] * y
    if steps:
        s, y = steps[-1]
        q *= (s @ y) / (y @ y)
    for (s, y), share in zip(steps, reversed(shares)):
        q += (share - (y @ q) / (s @ y)) * s
    return -q


def train_network(rows: DataFrame, net: Network, kind: str = "poisson", epochs: int = 80, l2: float = 1e-4) -> Network:
    """Train a network; its history holds each epoch's mean training and validation deviance."""
    shapes = net.shapes()

    def terms(theta, x, y, offset, weight):
        layers, total, slope = unflatten(theta, shapes), 0.0, np.zeros(len(theta))
        for at in range(0, len(x), STEP_ROWS):
            part = slice(at, at + STEP_ROWS)
            loss, grads = loss_and_grad(layers, x[part], y[part], offset[part], weight[part], kind)
            total += loss
            slope += flattened(grads)
        return total, slope

    theta, history = descend(rows, terms, net.flat(), epochs, l2)
    return Network(unflatten(theta, shapes), history)


def score_network(rows: DataFrame, net: Network, keep: Sequence[str],
                  upto: int | None = None) -> DataFrame:
    """``eta`` = offset + net(x) per row (or the activations of hidden layer ``upto``)."""
    flat = net.flat()
    shapes = net.shapes()
    keep = list(keep)

    def run(batches):
        layers = unflatten(flat, shapes)
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            acts = forward(layers, x, upto)
            res = pdf[keep].copy()
            if upto is None:
                res["eta"] = pdf["offset"].to_numpy(float) + acts[-1][:, 0]
            else:
                res["hidden"] = list(acts[-1])
            yield res

    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    fields = ", ".join(f"{k} {types[k]}" for k in keep)
    extra = "eta double" if upto is None else "hidden array<double>"
    cols = list(dict.fromkeys(keep + ["x", "offset"]))
    return rows.select(*cols).mapInPandas(run, f"{fields}, {extra}")


def feature_array(cols: Sequence[Column]) -> Column:
    return F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in cols])
