"""4-bit scalar quantization that compresses vectors 8x and bounds the angle between any two.

A code's `slack` is its angular quantization error. By the triangle inequality, the angle between two vectors is at
least the angle between their codes minus both slacks, so codes can prune candidate pairs with no false negatives.
"""

import numpy as np

from cardwatch.session import pickle_module_by_value

# The 16 levels are symmetric around this value. None decodes to zero, so every code has a direction.
QUANTIZATION_MIDPOINT = 7.5
# arccos amplifies rounding error near 1 to about 1e-8.
ANGLE_MARGIN = 1e-6


def encode(matrix: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Quantize each row and return its packed code and slack. Rows must be nonzero."""
    levels = np.rint(
        matrix / np.abs(matrix).max(axis=1, keepdims=True) * QUANTIZATION_MIDPOINT
        + QUANTIZATION_MIDPOINT
    ).astype(np.uint8)
    quantized = levels - QUANTIZATION_MIDPOINT
    cosines = np.einsum("ij,ij->i", matrix, quantized) / (
        np.linalg.norm(matrix, axis=1) * np.linalg.norm(quantized, axis=1)
    )
    high, low = np.hsplit(np.pad(levels, ((0, 0), (0, matrix.shape[1] % 2))), 2)
    return [row.tobytes() for row in high << 4 | low], cosines_to_angles(
        cosines
    ) + ANGLE_MARGIN


def decode(codes: list[bytes], dim: int) -> np.ndarray:
    """Unpack codes into quantized vectors, all of dimension `dim`."""
    packed = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return np.hstack([packed >> 4, packed & 15])[:, :dim] - QUANTIZATION_MIDPOINT


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles in radians, clipping to [-1, 1] to tolerate rounding error."""
    return np.arccos(cosines.clip(-1, 1))


pickle_module_by_value(__name__)
