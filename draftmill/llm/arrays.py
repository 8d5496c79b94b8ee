"""NumPy helpers shared by several operators."""

import numpy as np
import pyarrow as pa


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment `values[offsets[i]:offsets[i + 1]]`. Segments must cover all values and may be empty."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters = parameters
        self.rate = rate
        self.steps = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, *gradients: np.ndarray) -> None:
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for parameter, exp_avg, exp_avg_sq, gradient in zip(
            self.parameters, self.means, self.squares, gradients
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
