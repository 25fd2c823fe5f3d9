"""Binary codes for vectors by iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Unit vectors are centred, projected onto their principal axes and rotated to lie as close as
possible to hypercube vertices. Their signs then give balanced bits that similar vectors share.
"""

from dataclasses import dataclass

import numpy as np

CODE_BITS = 64
_ITERATIONS = 25
_MAX_CODES = 64
_RECALL_PROBES = 4000

# Cap the centre's norm: fully centring a tight cluster would give near neighbours opposite signs.
_MAX_CENTRE_LENGTH = 0.5


@dataclass(frozen=True)
class CodeIndex:
    """Maps unit vectors to keys in multi-index Hamming hash tables (Norouzi et al., 2012).

    Each matrix in ``rotations`` produces one code, and each ``key_bits``-bit substring of a code is
    the key for one table.
    """

    centre: np.ndarray
    rotations: tuple[np.ndarray, ...]
    key_bits: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's key in every hash table."""
        num_tables = CODE_BITS // self.key_bits
        bit_weights = 1 << np.arange(self.key_bits)
        centred = unit_vectors - self.centre
        codes = (
            centred @ rotation[:, : num_tables * self.key_bits] > 0
            for rotation in self.rotations
        )
        return np.hstack(
            [
                code.reshape(-1, num_tables, self.key_bits) @ bit_weights
                for code in codes
            ]
        )


def fit_index(
    unit_vectors: np.ndarray,
    key_bits: int,
    cosine: float,
    target_recall: float,
    seed: int,
) -> CodeIndex:
    """Learn codes until the index reaches ``target_recall`` on pairs with similarity ``cosine``.

    Recall is measured on a 20% holdout set by pairing each vector with a copy perturbed to exactly
    that cosine similarity. More similar pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    holdout_size = len(unit_vectors) // 5
    train_vectors = unit_vectors[holdout_size:]
    probes = rng.choice(
        unit_vectors[:holdout_size] if holdout_size else unit_vectors, _RECALL_PROBES
    )
    perturbed_probes = _perturb_directions(probes, cosine, rng)

    centre = train_vectors.mean(axis=0)
    centre /= max(1.0, np.linalg.norm(centre) / _MAX_CENTRE_LENGTH)
    axes = _principal_axes(train_vectors - centre, rng)
    projected = (train_vectors - centre) @ axes

    rotations = []
    is_matched = np.zeros(_RECALL_PROBES, bool)
    while is_matched.mean() < target_recall and len(rotations) < _MAX_CODES:
        rotations.append(axes @ learn_rotation(projected, rng))
        latest_index = CodeIndex(centre, (rotations[-1],), key_bits)
        is_matched |= (
            latest_index.keys(probes) == latest_index.keys(perturbed_probes)
        ).any(axis=1)
    if is_matched.mean() < target_recall and key_bits > 1:
        return fit_index(unit_vectors, key_bits * 3 // 4, cosine, target_recall, seed)
    return CodeIndex(centre, tuple(rotations), key_bits)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating quantisation and Procrustes steps."""
    rotation = _nearest_rotation(rng.standard_normal((points.shape[1], CODE_BITS)))
    for _ in range(iterations):
        codes = np.copysign(1.0, points @ rotation)
        # A small multiple of the previous rotation preserves axes the data does not constrain.
        rotation = _nearest_rotation(points.T @ codes + 1e-6 * rotation)
    return rotation


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _principal_axes(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Estimate up to ``CODE_BITS`` orthonormal axes of maximum variance by subspace iteration."""
    axes = rng.standard_normal((points.shape[1], min(points.shape[1], CODE_BITS)))
    for _ in range(6):
        axes, _ = np.linalg.qr(points.T @ (points @ axes) + 1e-6 * axes)
    return axes


def _perturb_directions(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
