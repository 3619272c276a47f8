import pickle

import numpy as np

from onwing.models import boosting
from onwing.models.base import Trial
from onwing.models.data import NO_FOLD, Block
from onwing.models.passes import LocalBlockStore
from onwing.models.trees import Bins


class CacheSizeTracker(LocalBlockStore):
    """Track the peak serialised size of the state that a training pass would cache."""

    most_bytes = 0

    def add_up(self, *args):
        self.most_bytes = max(self.most_bytes, len(pickle.dumps(self.item)))
        return super().add_up(*args)


def test_cache_overhead_beyond_bins_and_residuals_is_small():
    n_rows = 50_000
    settings = boosting.GradientBoosting(n_trees=2, max_depth=6, max_leaves=8)
    x = np.random.default_rng(0).random((n_rows, 2))
    bins = Bins(32, [np.linspace(0, 1, 31)] * 2)
    block = Block(
        np.arange(n_rows, dtype=np.uint64), np.zeros(n_rows, np.int16), x, x.sum(axis=1)
    )
    booster_group = boosting._BoosterGroup(
        settings, [Trial(settings, NO_FOLD)], [NO_FOLD], np.ones(1), bins
    )
    (model,) = booster_group.fit(
        tracker := CacheSizeTracker(bins.encode(block))
    ).values()
    assert np.corrcoef(model.predict_array(x), block.labels)[0, 1] > 0.9
    assert tracker.most_bytes < 16 * n_rows
