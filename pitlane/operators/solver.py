"""Exact elastic-net solution from moments (a small numpy helper run inside Spark tasks).

Minimises, for label y and features x (p of them),

    (1/2n) sum (y - b0 - x.b)^2 + lam*alpha * sum w_j |b_j| + lam*(1-alpha)/(2*sigma) * sum w_j^2 b_j^2

where sigma is the label's population standard deviation, w_j = 1 for unscaled
features or feature j's population standard deviation when standardising, and
b0 is unpenalised (or fixed at 0 without an intercept).  In moment form this is
0.5 b'Gb - g'b + penalties, with G, g the centred (or, without an intercept,
raw) second moments.

Cyclic coordinate descent finds the active set and signs; each few sweeps the
candidate active set is solved exactly as a linear system and accepted when
it satisfies the optimality (KKT) conditions.  That reaches the true optimum
to machine precision even for unscaled, uncentred features, where plain
descent would need thousands of sweeps.  Where descent is slow, as with nearly
equal features, an active-set search takes over: it moves from one sign pattern
to a better one, so it ends in finitely many steps.
"""

from __future__ import annotations

import math

import numpy as np


def _soft(z: float, t: float) -> float:
    if z > t:
        return z - t
    if z < -t:
        return z + t
    return 0.0


def _polish(G, g, l1, l2, beta, usable, scale):
    """Solve the active set of ``beta`` exactly; return the solution if it passes KKT, else None."""
    p = beta.size
    act = np.flatnonzero((beta != 0) & usable)
    full = np.zeros(p)
    if act.size:
        s = np.sign(beta[act])
        M = G[np.ix_(act, act)] + np.diag(l2[act])
        rhs = g[act] - l1[act] * s
        d = np.sqrt(np.diag(M))
        if np.any(d <= 0):
            return None
        try:
            sol = np.linalg.solve(M / np.outer(d, d), rhs / d) / d
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(sol) != s):
            return None
        full[act] = sol
    grad = g - G @ full - l2 * full
    rest = np.setdiff1d(np.flatnonzero(usable), act)
    if rest.size and np.any(np.abs(grad[rest]) > l1[rest] * (1 + 1e-9) + 1e-13 * scale):
        return None
    return full


def _search_signs(H, g, l1, start, usable):
    """Minimise 0.5 b'Hb - g'b + sum l1_j |b_j| from ``start`` by moving between sign patterns.

    For fixed signs the minimum is a linear system.  On the way there, the first
    coefficient to reach zero leaves; at the minimum, the excluded feature that
    breaks its optimality condition most enters.  Raises if that does not settle.
    """
    d = np.where(usable, np.sqrt(np.where(usable, np.diag(H), 1.0)), 1.0)
    H, g, l1 = H / np.outer(d, d), g / d, l1 / d
    b = np.where(usable, start * d, 0.0)
    signs = np.sign(b)
    slack = 1e-11 * float(np.max(np.abs(g)))
    stuck = np.zeros(b.size, bool)  # entered and left at once: optimal up to rounding until another one moves
    for _ in range(50 * (b.size + 2) ** 2):
        act = np.flatnonzero(signs)
        if act.size:
            M, rhs = H[np.ix_(act, act)], g[act] - l1[act] * signs[act]
            target = np.linalg.lstsq(M, rhs, rcond=1e-13)[0]
            miss = rhs - M @ target
            bounded = np.max(np.abs(miss)) <= 1e3 * slack  # otherwise the cost falls along ``miss`` until a sign changes
            step = target - b[act] if bounded else miss
            falling = step * signs[act] < 0
            reach = np.where(falling, -b[act] / np.where(falling, step, 1.0), np.inf)
            first = int(np.argmin(reach))
            if reach[first] < 1 or not bounded:
                if not np.isfinite(reach[first]):
                    break
                if reach[first] > 0:
                    b[act] += reach[first] * step
                    stuck[:] = False
                stuck[act[first]] |= reach[first] == 0
                b[act[first]] = signs[act[first]] = 0.0
                continue
            stuck &= np.allclose(b[act], target, rtol=1e-12, atol=0)
            b[act] = target
        pull = g - H @ b
        excess = np.where(usable & (signs == 0), np.abs(pull) - l1 * (1 + 1e-9), -np.inf)
        worst = int(np.argmax(np.where(stuck, -np.inf, excess)))
        if stuck[worst] or excess[worst] <= slack:
            if np.max(excess) > 1e4 * slack + 1e-6 * np.max(l1):
                break
            return b / d
        signs[worst] = np.sign(pull[worst])
    raise ArithmeticError("the elastic-net fit did not reach its optimum")


def solve_elastic_net(mean: np.ndarray, cov: np.ndarray, reg_param: float, elastic_net_param: float,
                      fit_intercept: bool, standardize: bool = False, max_iter: int = 200,
                      tol: float = 1e-13) -> tuple[float, np.ndarray, int]:
    """Return (intercept, coefficients, sweeps) from moments with the label as the last variable."""
    m = mean.size
    p = m - 1
    mx, my = mean[:p], mean[p]
    cxx, cxy, vy = cov[:p, :p], cov[:p, p], cov[p, p]
    if fit_intercept:
        G, g = cxx.copy(), cxy.copy()
    else:
        G, g = cxx + np.outer(mx, mx), cxy + mx * my
    sd = np.sqrt(np.maximum(np.diag(cxx), 0.0))
    w = sd if standardize else np.ones(p)
    lam, alpha = float(reg_param), float(elastic_net_param)
    l1 = lam * alpha * w
    sigma = math.sqrt(max(vy, 0.0))
    ridge = lam * (1.0 - alpha)
    if ridge > 0 and sigma == 0:
        beta = np.zeros(p)
        return (my if fit_intercept else 0.0), beta, 0
    l2 = (ridge / sigma) * w * w if ridge > 0 else np.zeros(p)
    diag = np.diag(G) + l2
    usable = diag > 0
    if standardize:
        usable &= sd > 0
    scale = max(float(np.max(np.abs(g))) if p else 0.0, 1.0)
    beta = np.zeros(p)
    sweeps = 0
    if p and not np.any(l1[usable] > 0):
        idx = np.flatnonzero(usable)
        if idx.size:
            M = G[np.ix_(idx, idx)] + np.diag(l2[idx])
            beta[idx] = np.linalg.lstsq(M, g[idx], rcond=None)[0]
    elif p:
        norm = np.sqrt(np.where(usable, diag, 1.0))
        for sweeps in range(1, max_iter + 1):
            biggest = 0.0
            for j in range(p):
                if not usable[j]:
                    continue
                z = g[j] - G[j] @ beta + G[j, j] * beta[j]
                new = _soft(z, l1[j]) / diag[j]
                change = abs(new - beta[j]) * norm[j]
                if change:
                    beta[j] = new
                    biggest = max(biggest, change)
            converged = biggest <= tol * scale
            if converged or sweeps % 25 == 0:
                exact = _polish(G, g, l1, l2, beta, usable, scale)
                if exact is not None:
                    beta = exact
                    break
                if converged:
                    # Descent has settled but the active set is singular (collinear
                    # features): the minimiser is not unique; keep this one.
                    break
        else:
            beta = _search_signs(G + np.diag(l2), g, l1, beta, usable)
    intercept = float(my - mx @ beta) if fit_intercept else 0.0
    return intercept, beta, sweeps


def residual_mse(mean: np.ndarray, cov: np.ndarray, intercept: float, beta: np.ndarray) -> float:
    """Mean squared residual of a linear model over rows summarised by (mean, cov), label last."""
    w = np.append(-beta, 1.0)
    centred = float(w @ cov @ w)
    bias = float(mean[-1] - mean[:-1] @ beta - intercept)
    return max(centred, 0.0) + bias * bias
