"""Lightweight model presets. They train on every row, but need far fewer passes over the data than the defaults."""

from dataclasses import replace

from foldwise.models.boosting import BoostedTrees
from foldwise.models.network import NetworkConfig
from foldwise.models.trees import ObliqueForest, RandomForest

BOOSTER = BoostedTrees(learning_rate=0.3, patience=5, min_gain=0.0001)
FOREST = RandomForest(n_trees=12, max_depth=7, feature_share=0.6)
OBLIQUE_FOREST = ObliqueForest(n_trees=12, max_depth=7, n_combinations=8)
TREE_LEARNERS = {
    "boosted_trees": BOOSTER,
    "random_forest": FOREST,
    "oblique_forest": OBLIQUE_FOREST,
}

# The base models' logits already separate the classes, so meta-learners need shallow trees with large leaves.
META_FOREST = RandomForest(
    n_trees=20, max_depth=5, feature_share=0.25, min_leaf_rows=10, max_bins=48
)
META_LEARNERS = {
    "boosted_trees": replace(BOOSTER, max_depth=2, learning_rate=0.5),
    "random_forest": META_FOREST,
    "oblique_forest": ObliqueForest(**vars(META_FOREST), n_combinations=8),
}

NETWORK = NetworkConfig(hidden=(16, 16, 16))
