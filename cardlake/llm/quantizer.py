"""Binary vector encoding with iterative quantization (ITQ; Gong and Lazebnik, 2011).

Vectors are centered and projected onto their principal components. A learned rotation then moves them close to the
vertices of the binary hypercube, so that their signs are balanced and rarely differ between similar vectors. Rotations
from different random initializations extend the code until it has enough substrings to reach the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from cardlake.llm.arrays import from_list_array

COMPONENTS = 64
ITERATIONS = 30
PROBES = 8192
MAX_TABLES = 64


@dataclass(frozen=True)
class Quantizer:
    """Hyperplanes indexed by (table, dimension, bit), and the Hamming ``radius`` within which similar vectors fall."""

    mean: np.ndarray
    planes: np.ndarray
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one binary substring per hash table."""
        return np.column_stack(
            [
                _encode_substring(unit_vectors - self.mean, planes)
                for planes in self.planes
            ]
        )


def normalize_vectors(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert finite, non-zero vectors to a float64 matrix of L2-normalized rows, zero-padded to ``width``."""
    values, lengths = from_list_array(vectors)
    matrix = np.zeros((len(vectors), width or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_quantizer(
    sample: np.ndarray, min_cosine: float, substring_bits: int, recall: float
) -> Quantizer:
    """Fit a quantizer so that a pair at exactly ``min_cosine`` shares a substring with probability ``recall``.

    Recall is estimated on sampled unit vectors and synthetic neighbors rotated in random directions. If ``MAX_TABLES``
    tables do not reach the target, retry with shorter substrings, down to zero bits, where every pair collides.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    probes = sample[rng.integers(len(sample), size=PROBES)]
    pairs = (
        np.stack([probes, _sample_neighbors_at_cosine(probes, min_cosine, rng)]) - mean
    )
    hyperplanes = _generate_hyperplanes(sample - mean, rng)
    tables = []
    has_collision = np.zeros(PROBES, bool)
    distances = np.zeros(PROBES, int)
    while has_collision.mean() < recall:
        if len(tables) == MAX_TABLES:
            return fit_quantizer(sample, min_cosine, substring_bits * 2 // 3, recall)
        tables.append(
            np.reshape(
                list(islice(hyperplanes, substring_bits)), (substring_bits, len(mean))
            ).T
        )
        probe_codes, neighbor_codes = _encode_substring(pairs, tables[-1])
        has_collision |= probe_codes == neighbor_codes
        distances += np.bitwise_count(probe_codes ^ neighbor_codes)
    return Quantizer(mean, np.stack(tables), int(distances.max()))


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternating between sign quantization and an orthogonal Procrustes update."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(ITERATIONS):
        u, _, vh = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vh
    return rotation


def _generate_hyperplanes(
    centered: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    components = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -COMPONENTS:]
    projected = centered @ components
    while True:
        yield from (components @ learn_rotation(projected, rng)).T


def _encode_substring(centered: np.ndarray, planes: np.ndarray) -> np.ndarray:
    return ((centered @ planes > 0) @ (1 << np.arange(planes.shape[1]))).astype(
        np.int32
    )


def _sample_neighbors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
