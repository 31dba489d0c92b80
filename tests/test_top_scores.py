import numpy as np
import pytest

from reelwise.kernels import top_scores


@pytest.mark.parametrize("k", [1, 10, 100])
def test_top_k_on_wide_rows_is_exact_and_ranks_few_candidates(k, monkeypatch):
    scores = np.random.default_rng(k).integers(0, 900, (6, 5003)).astype(float)
    scores[0], scores[1, 3:], scores[2, -3:] = 0, -np.inf, 1000
    original_partition, widths = np.partition, []

    def spy_partition(candidates, *args, **kwargs):
        widths.append(candidates.shape[1])
        return original_partition(candidates, *args, **kwargs)

    monkeypatch.setattr(np, "partition", spy_partition)
    assert np.array_equal(
        top_scores._top_k_indices(scores, k), np.argsort(-scores, kind="stable")[:, :k]
    )
    assert max(widths) < 1000
