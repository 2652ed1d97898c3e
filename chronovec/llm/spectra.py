"""Eigendecompositions that are kept up to date row by row.

A scatter matrix is held as its eigenvalues and eigenvectors. A further row adds a rank-one matrix; the new eigenvalues are
the roots of a secular equation, found for all eigenvalues at once. Directions that the row doesn't touch and equal
eigenvalues are deflated first: they keep their value, and only the others enter the equation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, as differences ``poles[i] - roots[j]`` and as values.

    Poles rise strictly and weights are positive, so one root lies behind each pole and before the next. Each is measured
    from the nearer pole, which keeps the small differences exact, and approached by fitting the equation with one pole on
    each side; a step that leaves the root's bracket is replaced by halving it.
    """
    n = len(poles)
    gaps = np.append(np.diff(poles), 1.5 * weights.sum())  # the last root is at most as far as the weights add up to
    apart = poles[:, None] - poles  # poles[i] seen from poles[j]
    middle = 1 + (weights[:, None] / (apart - gaps / 2)).sum(axis=0)
    from_right = (middle < 0) & (np.arange(n) < n - 1)
    origin = np.arange(n) + from_right
    apart = poles[:, None] - poles[origin]
    low = np.where(from_right, -gaps / 2, np.where(middle < 0, gaps / 2, 0.0))
    high = np.where(from_right, 0.0, np.where(middle < 0, gaps, gaps / 2))
    x = (low + high) / 2
    before_root = np.tri(n).T * weights[:, None]
    columns, following = np.arange(n), np.minimum(np.arange(n) + 1, n - 1)
    with np.errstate(all="ignore"):
        for _ in range(100):
            gap = apart - x
            near = 1 / gap
            value, negative = 1 + weights @ near, np.einsum("ij,ij->j", before_root, near)
            settled = np.abs(value) <= 8 * _EPS * n * (value - 2 * negative)
            if settled.all():
                break
            near *= near
            before, slope = np.einsum("ij,ij->j", before_root, near), weights @ near
            low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
            a, b = gap[columns, columns], gap[following, columns]
            ab = a * b
            c = value - a * before - b * (slope - before)
            p, q = (a + b) * value - ab * slope, ab * value
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0.0))
            new = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            new[-1] = x[-1] + a[-1] + a[-1] ** 2 * before[-1] / (value[-1] - a[-1] * before[-1])
            new = np.where((new > low) & (new < high), new, (low + high) / 2)
            settled |= np.abs(new - x) <= 4 * _EPS * np.abs(new)
            if settled.all():
                break
            x = np.where(settled, x, new)  # roots that are found stay, as their bracket has closed
    return apart - x, poles[origin] + x


def _merge_equal(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, active: np.ndarray, tolerance: float) -> np.ndarray:
    """Turn pairs of nearly equal eigenvalues so that only one of them is touched; return the touched ones."""
    kept = [active[0]]
    for i in active[1:]:
        last = kept[-1]
        if values[i] - values[last] > tolerance:
            kept.append(i)
            continue
        length = np.hypot(z[last], z[i])
        c, s = z[i] / length, z[last] / length
        vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
        z[last], z[i] = 0.0, length
        kept[-1] = i
    return np.array(kept)


@dataclass
class Spectrum:
    """``count`` rows with this ``mean``; their scatter around it is ``vectors * values @ vectors.T``."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _rank_one(self, row: np.ndarray, weight: float) -> None:
        """Add ``weight * row @ row.T`` to the scatter."""
        z = self.vectors.T @ row
        size = weight * float(z @ z)
        if size <= 0:
            return
        tolerance = 8 * _EPS * max(float(self.values[-1]), size)
        active = np.flatnonzero(weight * np.abs(z) * np.sqrt(size / weight) > tolerance)
        if not len(active):
            return
        if len(active) > 1 and np.diff(self.values[active]).min() <= tolerance:
            active = _merge_equal(self.values, self.vectors, z, active, tolerance)
        poles, touched = self.values[active], z[active]
        apart, roots = secular_roots(poles, weight * touched**2)
        if len(active) > 1:
            # Weights for which the computed roots are exact give eigenvectors at right angles to each other.
            between = poles[:, None] - poles
            np.fill_diagonal(between, 1.0)
            ratios = apart / between
            ratios[np.diag_indices(len(poles))] = -np.diagonal(apart)
            touched = np.copysign(np.sqrt(np.abs(np.prod(ratios, axis=1))), touched)
        turn = touched[:, None] / apart
        turn /= np.linalg.norm(turn, axis=0)
        self.values[active] = roots
        self.vectors[:, active] = self.vectors[:, active] @ turn
        order = np.argsort(self.values, kind="stable")
        if (order[1:] < order[:-1]).any():
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, row: np.ndarray) -> None:
        """Take in a row: its distance from the mean so far is the rank-one update."""
        away = row - self.mean
        self.count += 1
        self._rank_one(away, (self.count - 1) / self.count)
        self.mean = self.mean + away / self.count

    def merge(self, other: Spectrum) -> None:
        """Take in the rows of another spectrum, one update for each of its directions and one for the means."""
        if not other.count:
            return
        away, count = other.mean - self.mean, self.count + other.count
        self._rank_one(away, self.count * other.count / count)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self._rank_one(vector, float(value))
        self.mean = self.mean + away * (other.count / count)
        self.count = count

    def packed(self) -> bytes:
        return np.concatenate(([self.count], self.mean, self.values, self.vectors.ravel())).tobytes()

    @classmethod
    def unpacked(cls, raw: bytes, size: int) -> Spectrum:
        numbers = np.frombuffer(raw)
        mean, values, vectors = np.split(numbers[1:].copy(), [size, 2 * size])
        return cls(int(numbers[0]), mean, values, vectors.reshape(size, size))
