import tracemalloc

import numpy as np

from onwing.operators import quantiles


def test_counts_match_elementwise_clamping():
    rng = np.random.default_rng(0)
    for _ in range(300):
        values = np.sort(rng.integers(-9, 10, size=rng.integers(1, 60))).astype(float)
        ranges = np.sort(
            rng.choice([-np.inf, np.inf, *np.arange(-11, 11, 0.5)], size=(3, 2))
        ).tolist()
        clamped = [
            max(
                [-np.inf, *(min(value, end) for start, end in ranges if value >= start)]
            )
            for value in values
        ]
        np.testing.assert_array_equal(
            quantiles._count_clamped_values(values, ranges),
            np.unique(clamped, return_counts=True),
        )


def test_out_of_range_values_are_counted_without_copying():
    values = np.arange(1e6)
    tracemalloc.start()
    try:
        _, counts = quantiles._count_clamped_values(values, [(10, 20), (5000, 5010)])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts.sum() == len(values) and peak_bytes < values.nbytes
