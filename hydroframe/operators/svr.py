"""Support vector regression solvers used inside grouped Spark tasks.

Each task receives one station's (or one station-fold's) rows as NumPy arrays
and fits here; Spark distributes the tasks.  Two solvers:

* :func:`fit_kernel_svr` -- epsilon-insensitive SVR with an RBF kernel, solved
  in the dual by sequential minimal optimisation with second-order working
  set selection (Fan, Chen and Lin, 2005), from the coefficients of a near candidate if any.  The kernel is computed in blocks of
  rows as they are asked for, each of them once: long records have it in single precision, and what memory has no room for in files.
* :func:`fit_linear_svr` -- linear SVR with the intercept penalised like a
  weight, solved by a primal-dual interior-point method.

Also z-scoring with the population deviation and principal components.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Stopping tolerance on the maximal KKT violation of the kernel solver.
KERNEL_TOL = 1e-3
# Kernel rows computed at once, and memory for those kept; others go to temporary files.
KERNEL_BLOCK_ROWS = 256
KERNEL_CACHE_BYTES = 256 * 1024 * 1024
# Rows of a record up to which its kernel is computed in double precision.
DOUBLE_ROWS = 2048
# How often a fit in single precision may go on after its end was checked without rounding errors.
MOST_CHECKS = 5
# Relative duality gap at which the linear solver ends, and steps after which it gives up with an error.
LINEAR_TOL = 1e-5
LINEAR_STEPS = 100
_TAU = 1e-12


def zscore_params(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column means and population deviations; a constant column gets scale 1."""
    mean = a.mean(axis=0)
    scale = a.std(axis=0)
    scale = np.where(scale == 0, 1.0, scale)
    return mean, scale


def scale_gamma(z: np.ndarray) -> float:
    """``1 / (n_features * variance of all entries)``, or 1 when the variance is 0."""
    var = float(z.var())
    return 1.0 / (z.shape[1] * var) if var > 0 else 1.0


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a * a).sum(1)[:, None] + (b * b).sum(1)
    out -= 2.0 * a @ b.T
    return np.maximum(out, 0.0, out=out)


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    """Kernel matrix ``exp(-gamma |a_i - b_j|^2)``."""
    out = squared_distances(a, b)
    out *= -gamma
    return np.exp(out, out=out)


def kernel_kind(n: int) -> type:
    """Double precision for short records.  For others single precision is far closer than the fit's tolerance, and twice as fast."""
    return np.float64 if n <= DOUBLE_ROWS else np.float32


class _Blocks:
    """Rows of a square matrix, computed in blocks on demand and kept, unless ``keep`` is false.

    Steps of a fit come back to all rows, so a block given up would soon be computed again.
    """

    def __init__(self, n: int, compute: Callable[[int], np.ndarray], keep: bool = True):
        self.n, self.compute, self.keep = n, compute, keep
        self.kind = kernel_kind(n)
        self.held: dict[int, np.ndarray] = {}
        self.room = KERNEL_CACHE_BYTES

    def block(self, number: int) -> np.ndarray:
        if number in self.held:
            return self.held[number]
        rows = self.compute(number).astype(self.kind, copy=False)
        if self.keep:
            if rows.nbytes > self.room:
                with tempfile.TemporaryFile() as file:
                    filed = np.memmap(file, rows.dtype, "w+", shape=rows.shape)
                filed[:] = rows
                rows = filed
            else:
                self.room -= rows.nbytes
            self.held[number] = rows
        return rows

    def row(self, i: int) -> np.ndarray:
        return self.block(i // KERNEL_BLOCK_ROWS)[i % KERNEL_BLOCK_ROWS]

    def times(self, v: np.ndarray) -> np.ndarray:
        v = v.astype(self.kind, copy=False)  # else each block would be converted
        return np.concatenate([self.block(k) @ v for k in range(-(-self.n // KERNEL_BLOCK_ROWS))])


def training_distances(x: np.ndarray, keep: bool = False) -> _Blocks:
    """Squared distances between the training rows; keep them if kernels of several gammas are made from them."""
    x = x.astype(kernel_kind(len(x)), copy=False)
    return _Blocks(len(x), lambda number: squared_distances(x[number * KERNEL_BLOCK_ROWS:(number + 1) * KERNEL_BLOCK_ROWS], x), keep)


def training_kernel(distances: _Blocks, gamma: float) -> _Blocks:
    return _Blocks(distances.n, lambda number: np.exp(-gamma * distances.block(number)))


@dataclass
class KernelModel:
    support: np.ndarray    # indices of training rows with a nonzero coefficient
    coef: np.ndarray       # dual coefficients (alpha - alpha*) of those rows
    intercept: float
    gamma: float
    objective: float
    weights: np.ndarray    # the coefficient of every training row, zeros included
    fitted: np.ndarray     # decision values of the training rows


def fit_kernel_svr(x: np.ndarray, y: np.ndarray, c: float, epsilon: float, gamma: float,
                   tol: float = KERNEL_TOL, kernel: _Blocks | None = None,
                   start: np.ndarray | None = None) -> KernelModel:
    """Epsilon-SVR dual: min 0.5 b'Kb - y'b + eps |b|_1, sum b = 0, -C <= b <= C.

    Each step raises one coefficient and lowers another by as much as pays off, at most
    to zero or to their bound.  ``start`` holds coefficients within the bounds that sum to
    zero, such as those fitted with a near candidate.
    """
    if not np.isfinite(y).all():
        raise ValueError("the target has missing values")
    k = kernel or training_kernel(training_distances(x), gamma)
    b = np.zeros(len(y)) if start is None else start.copy()

    def lacking() -> np.ndarray:
        """What the model lacks, its intercept included."""
        return (y - k.times(b) if b.any() else y).astype(k.kind)

    # What raising and lowering coefficients costs or saves of the tube; impossible moves are infinite.
    up = np.where(b < c, np.where(b < 0, epsilon, -epsilon), -np.inf).astype(k.kind)
    down = np.where(b > -c, np.where(b > 0, -epsilon, epsilon), np.inf).astype(k.kind)
    # All vectors are of the kernel's kind, else each step would convert them.
    lacks, exact, checks = lacking(), True, MOST_CHECKS
    raising, lowering, pays, curve = (np.empty_like(lacks) for _ in range(4))
    while True:
        np.add(lacks, up, out=raising)
        np.add(lacks, down, out=lowering)
        i = int(raising.argmax())
        best = float(raising[i])
        if best - float(np.minimum.reduce(lowering)) < tol:
            if exact or k.kind is np.float64 or not checks:
                break
            # Steps in single precision add up rounding errors, so the end is judged without them.
            lacks, exact, checks = lacking(), True, checks - 1
            continue
        exact = False
        ki = k.row(i)
        # The partner that lowers the objective most; the kernel has a unit diagonal.
        np.maximum(np.subtract(best, lowering, out=pays), 0.0, out=pays)
        np.maximum(np.subtract(1.0, ki, out=curve), _TAU, out=curve)
        np.multiply(pays, pays, out=raising)
        j = int(np.divide(raising, curve, out=raising).argmax())
        bi, bj = float(b[i]), float(b[j])
        room_i, room_j = (-bi if bi < 0 else c - bi), (bj if bj > 0 else bj + c)
        by = min(float(pays[j]) / (2.0 * float(curve[j])), room_i, room_j)
        bi = (0.0 if bi < 0 else c) if by == room_i else bi + by
        bj = (0.0 if bj > 0 else -c) if by == room_j else bj - by
        np.multiply(np.subtract(ki, k.row(j), out=curve), by, out=curve)
        lacks -= curve
        for at, value in ((i, bi), (j, bj)):
            b[at] = value
            up[at] = (epsilon if value < 0 else -epsilon) if value < c else -np.inf
            down[at] = (-epsilon if value > 0 else epsilon) if value > -c else np.inf
    lacks = lacks.astype(np.float64)
    # Intercept: mean over coefficients between zero and a bound, else the middle of the feasible range.
    free = (b != 0) & (np.abs(b) < c)
    if free.any():
        intercept = float((lacks - epsilon * np.sign(b))[free].mean())
    else:
        ends = raising.max(), lowering.min()
        intercept = float(sum(ends) / 2) if np.isfinite(ends).all() else 0.0
    support = np.flatnonzero(b)
    objective = float(epsilon * np.abs(b).sum() - 0.5 * b @ (lacks + y))
    return KernelModel(support, b[support], intercept, gamma, objective, b, y - lacks + intercept)


def predict_kernel(model_x: np.ndarray, coef: np.ndarray, intercept: float, gamma: float,
                   x: np.ndarray, chunk: int = KERNEL_BLOCK_ROWS) -> np.ndarray:
    """Decision values ``sum_i coef_i K(sv_i, x) + intercept`` in row chunks, in the precision of a fit on ``model_x``."""
    kind = kernel_kind(len(model_x))
    model_x, x, coef = (a.astype(kind, copy=False) for a in (model_x, x, coef))
    out = np.full(x.shape[0], intercept, dtype=np.float64)
    for start in range(0, x.shape[0] if len(coef) else 0, chunk):
        out[start:start + chunk] += rbf(x[start:start + chunk], model_x, gamma) @ coef
    return out


def fit_linear_svr(x: np.ndarray, y: np.ndarray, c: float, epsilon: float,
                   tol: float = LINEAR_TOL) -> tuple[np.ndarray, float]:
    """Linear SVR, epsilon-insensitive loss, intercept penalised as an extra weight.

    Minimises ``0.5 (|w|^2 + b^2) + C sum max(0, |y - w.x - b| - eps)``.  A row pulls the
    weights up by ``pull[0]`` and down by ``pull[1]``, both between 0 and C; each limit has a
    multiplier of its own.  A primal-dual interior-point method moves all of them together,
    towards a barrier that follows how far pulls and multipliers still are from their
    optimum.  Each step solves one system as large as the number of features, first to see
    how far it can go and then for the step itself.  The duality gap bounds how far the
    objective is from its optimum: the fit ends when that is ``tol`` of the objective.
    """
    xa = np.hstack([x, np.ones((len(x), 1))])
    sign = np.array([[1.0], [-1.0]])
    pull = np.full((2, len(y)), c / 2)
    at_zero = np.full((2, len(y)), max(float(np.abs(y).max(initial=0.0)), epsilon, 1.0))
    at_limit = at_zero.copy()
    w = np.zeros(xa.shape[1])
    for _ in range(LINEAR_STEPS):
        residual, pulled = y - xa @ w, pull[0] - pull[1]
        # The pulls add up to the weights, but for rounding errors that related features would multiply.
        owed = xa.T @ pulled - w
        primal = 0.5 * float(w @ w) + c * float(np.maximum(np.abs(residual) - epsilon, 0).sum())
        gap = primal + 0.5 * float((w + owed) @ (w + owed)) - float(y @ pulled) + epsilon * float(np.abs(pulled).sum())
        if gap <= tol * primal:
            return w[:-1], float(w[-1])
        room = c - pull
        give = 1 / (at_zero / pull + at_limit / room)
        scaled = np.sqrt(give.sum(0))[:, None] * xa  # the product of a matrix with itself takes half the work
        system = np.eye(xa.shape[1]) + scaled.T @ scaled

        def moves(barrier, zero_term=0.0, limit_term=0.0):
            to_zero, to_limit = (barrier - zero_term) / pull, (barrier - limit_term) / room
            slope = sign * residual - epsilon + to_zero - to_limit
            change = np.linalg.solve(system, xa.T @ (give * slope * sign).sum(0) + owed)
            by = give * (slope - sign * (xa @ change))
            return change, by, to_zero - at_zero - at_zero / pull * by, to_limit - at_limit + at_limit / room * by

        def longest(by, by_zero, by_limit):
            """How far all values can go and stay positive."""
            return 1 / max(1.0, *(float((-b / v).max()) for v, b in ((pull, by), (room, -by), (at_zero, by_zero), (at_limit, by_limit))))

        apart = float((pull * at_zero + room * at_limit).mean()) / 2
        change, by, by_zero, by_limit = moves(0.0)
        ahead = longest(by, by_zero, by_limit)
        after = float(((pull + ahead * by) * (at_zero + ahead * by_zero) + (room - ahead * by) * (at_limit + ahead * by_limit)).mean()) / 2
        # A barrier far below the measured gap would only add rounding errors.
        barrier = max(apart * (after / apart)**3, 0.1 * gap / pull.size)
        change, by, by_zero, by_limit = moves(barrier, by * by_zero, -by * by_limit)
        step = 0.995 * longest(by, by_zero, by_limit)
        w, pull, at_zero, at_limit = w + step * change, pull + step * by, at_zero + step * by_zero, at_limit + step * by_limit
    raise ArithmeticError(f"the linear fit of {len(y)} rows did not reach its tolerance")


def principal_components(z: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, the ``n`` leading components (rows) and their explained variance shares.

    Uses the Gram matrix when rows are fewer than columns.
    """
    mean = z.mean(axis=0)
    zc = z - mean
    rows, cols = zc.shape
    n = min(n, rows, cols)
    if rows < cols:
        gram = zc @ zc.T
        vals, vecs = np.linalg.eigh(gram)
        order = np.argsort(vals)[::-1][:n]
        vals = np.maximum(vals[order], 0.0)
        comps = (zc.T @ vecs[:, order]) / np.sqrt(np.where(vals > 0, vals, 1.0))
        comps = comps.T
        total = float(np.trace(gram))
    else:
        cov = zc.T @ zc
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1][:n]
        vals = np.maximum(vals[order], 0.0)
        comps = vecs[:, order].T
        total = float(np.trace(cov))
    explained = vals / total if total > 0 else np.zeros_like(vals)
    return mean, comps, explained


def r2_score(obs: np.ndarray, pred: np.ndarray) -> float:
    """Coefficient of determination with the constant-observation rule (1 if perfect, else 0)."""
    if len(obs) == 0:
        return float("nan")
    ss_tot = float(((obs - obs.mean()) ** 2).sum())
    ss_res = float(((obs - pred) ** 2).sum())
    if ss_tot == 0:
        return 1.0 if ss_res == 0 else 0.0
    return 1.0 - ss_res / ss_tot
