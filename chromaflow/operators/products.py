"""Products of many spectra with many others, inside one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Number of m/z classes of a profile, which holds the norm of the intensities in each class.
CLASSES = 64
#: Profiles are multiplied in single precision, which may cost a pair less than this.
ROUNDING = 1e-4


class Spectra:
    """The spectra of a table whose columns ``mz`` and ``intensity`` are arrays."""

    def __init__(self, rows: pa.Table):
        mz = rows["mz"].combine_chunks()
        self.n, self.peaks = len(mz), mz.value_lengths().to_numpy()
        self.mz, self.intensity = mz.flatten().to_numpy(), rows["intensity"].combine_chunks().flatten().to_numpy()
        self.row = np.repeat(np.arange(self.n), self.peaks)
        self.squares = np.bincount(self.row, self.intensity ** 2, self.n)
        self.norm = np.sqrt(self.squares)

    def profile(self) -> np.ndarray:
        """Per spectrum, scaled to length 1; two profiles' product is never below that of the scaled spectra."""
        classes = np.bincount(self.row * CLASSES + self.mz % CLASSES, self.intensity ** 2, self.n * CLASSES).reshape(self.n, CLASSES)
        return (np.sqrt(classes) / np.where(self.norm > 0, self.norm, 1)[:, None]).astype(np.float32)

    def over(self, mz: np.ndarray, present: bool = False) -> np.ndarray:
        """Intensities (or 1 where ``present``) at the given m/z, which are sorted, one row per spectrum."""
        x = np.zeros((self.n, len(mz)))
        if len(mz):
            column = np.searchsorted(mz, self.mz).clip(max=len(mz) - 1)
            known = mz[column] == self.mz
            x[self.row[known], column[known]] = 1 if present else self.intensity[known]
        return x


def products(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of rows ``a`` of ``x`` with rows ``b`` of ``y``; many of them are faster as one product of matrices."""
    return (x @ y.T)[a, b] if len(a) > len(x) * len(y) // 100 else np.einsum("ij,ij->i", x[a], y[b])
