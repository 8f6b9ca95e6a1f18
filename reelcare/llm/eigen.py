"""Mixed-precision symmetric eigendecomposition by iterative refinement (Ogita and Aishima 2018, 2019).

Single-precision eigenvectors are refined with double-precision matrix products. This resolves eigenvalues that are
distinguishable in single precision. For clustered eigenvalues it yields only the subspace, which is solved
recursively: shifting a cluster to its centre makes the relative gaps between its eigenvalues large.
"""

import numpy as np

# Eigenvalues are clustered when their gap is within this multiple of the single-precision error.
# Each refinement step then reduces the error by roughly this factor or more.
CLUSTER_MARGIN = 1_000
MAX_REFINEMENT_STEPS = 30
_EPSILON = np.finfo(np.float64).eps


def refined_eigh(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvector columns, each with its largest-magnitude entry positive."""
    eigvecs = _compute_eigenvectors(matrix, noise=_EPSILON * np.abs(matrix).max())
    eigvals = np.einsum("ij,ij->j", eigvecs, matrix @ eigvecs)
    order = np.argsort(-eigvals, kind="stable")
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(matrix))])
    return eigvals[order], (eigvecs * signs)[:, order]


def compute_correction(
    matrix: np.ndarray, eigvecs: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Return ``E`` for the refinement ``eigvecs + eigvecs @ E``. Within a cluster, it only improves orthogonality."""
    ortho_error = np.eye(len(matrix)) - eigvecs.T @ eigvecs
    projected = eigvecs.T @ matrix @ eigvecs
    # Symmetrize, since asymmetric rounding errors would be divided by the eigenvalue gaps and degrade orthogonality.
    ortho_error = (ortho_error + ortho_error.T) / 2
    projected = (projected + projected.T) / 2
    eigvals = projected.diagonal() / (1 - ortho_error.diagonal())
    is_cross_cluster = cluster_ids[:, None] != cluster_ids
    return np.divide(
        projected + eigvals * ortho_error,
        eigvals - eigvals[:, None],
        out=ortho_error / 2,
        where=is_cross_cluster,
    )


def _compute_eigenvectors(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Compute eigenvectors. Eigenvalues within ``noise`` count as equal and get an arbitrary basis of their subspace."""
    identity = np.eye(len(matrix))
    centred = (matrix + matrix.T) / 2 - matrix.diagonal().mean() * identity
    if (scale := np.abs(centred).max()) <= noise:
        return identity
    centred /= scale
    eigvals, eigvecs = (
        array.astype(np.float64) for array in np.linalg.eigh(centred.astype(np.float32))
    )
    cluster_ids = _cluster_eigenvalues(centred, eigvals, eigvecs)
    prev_delta = np.inf
    for _ in range(MAX_REFINEMENT_STEPS):
        correction = compute_correction(centred, eigvecs, cluster_ids)
        eigvecs += eigvecs @ correction
        if (delta := np.abs(correction).max()) <= _EPSILON or delta > prev_delta / 2:
            break
        prev_delta = delta
    for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
        basis = eigvecs[:, cluster_ids == cluster_id]
        shifted = centred @ basis - eigvals[cluster_ids == cluster_id].mean() * basis
        eigvecs[:, cluster_ids == cluster_id] = basis @ _compute_eigenvectors(
            basis.T @ shifted, noise / scale
        )
    return eigvecs


def _cluster_eigenvalues(
    matrix: np.ndarray, eigvals: np.ndarray, eigvecs: np.ndarray
) -> np.ndarray:
    """Assign cluster ids to ascending eigenvalues, always splitting at the largest gap so that subproblems shrink."""
    error = np.linalg.norm(matrix @ eigvecs - eigvecs * eigvals, axis=0).max()
    gaps = np.diff(eigvals)
    error = max(error, np.finfo(np.float32).eps * np.abs(eigvals).max())
    return np.concatenate(
        [[0], np.cumsum(gaps > min(CLUSTER_MARGIN * error, gaps.max() / 2))]
    )
