"""Train ensemble members on the sky dataset, mostly with lightweight model presets.

Unless noted otherwise, each job saves its member, writes a submission, reports metrics and returns one row per
object with its ``split`` (``oof`` or ``test``), ``id``, ``fold``, class probabilities and ``predicted`` class.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise import sky
from foldwise.models import presets
from foldwise.models.boosting import BoostedTrees
from foldwise.models.crossfit import tree_design
from foldwise.plans import (
    bagging,
    neighbors,
    networks,
    saved_networks,
    stacking,
    training,
)
from foldwise.plans.choice import choose_members
from foldwise.plans.ingest import normalize_bases
from foldwise.plans.predictor import Predictor, label_delivery
from foldwise.plans.recipe import run_recipe
from foldwise.queries import roster
from foldwise.runtime import run_concurrently, new_scratch_path, create_local_df
from foldwise.sources.prediction_files import read_manifest
from foldwise.sources.store import MemberStore
from foldwise.sources.tables import Tables
from foldwise.sources.workspace import Workspace

# One full successive halving bracket: try nine candidates, resume the top three, then train the best to full size.
SEARCH_TRIALS = 13

# Number of full-size networks, one per seed, that the saved predictor averages.
SAVED_SEEDS = 2

GRID_BOOSTER = BoostedTrees(
    max_rounds=10, learning_rate=0.5, max_depth=3, patience=None
)
GRID = {"max_leaves": (3, 8), "min_leaf_rows": (5, 40)}


def train_boosted_member(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-fit boosted trees on the shared folds."""
    return training.train_boosted(
        Tables(spark, data_dir).dataset(), Workspace.at(spark, output), presets.BOOSTER
    )


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the booster with its full default settings until it stops, and return the loss per fold and round."""
    return training.trace_boosting(
        Tables(spark, data_dir).dataset(), Workspace.at(spark, output)
    )


def train_neural_member(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-fit a class-balanced network on features engineered without target leakage."""
    return networks.train_network(
        Tables(spark, data_dir).dataset(), Workspace.at(spark, output), presets.NETWORK
    )


def train_on_given_folds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-fit the network on the folds from a training log, and return validation predictions for each epoch."""
    tables = Tables(spark, data_dir)
    folds_df = tables["epoch_predictions"].filter(
        f"config = '{networks.BASE}' AND split = 'oof'"
    )
    return networks.train_with_epoch_log(
        tables.dataset(), folds_df, Workspace.at(spark, output), presets.NETWORK
    )


def train_seed_ensemble(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-fit the network with eight random seeds and average the predictions."""
    return networks.train_seed_ensemble(
        Tables(spark, data_dir).dataset(), Workspace.at(spark, output), presets.NETWORK
    )


def train_capped_member(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-fit a forest, limiting each fit to the smaller of 400,000 rows and half the training table."""
    dataset = Tables(spark, data_dir).dataset()
    max_rows = min(training.MAX_FIT_ROWS, dataset.train.count() // 2)
    return training.train_capped(
        dataset, Workspace.at(spark, output), presets.FOREST, max_rows
    )


def auto_select_member(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search over three tree learners and their hyperparameters on a holdout set, then cross-fit the best model."""
    dataset = Tables(spark, data_dir).dataset()
    workspace = Workspace.at(spark, output)
    return training.train_selected(
        dataset, workspace, learners=presets.TREE_LEARNERS, max_trials=SEARCH_TRIALS
    )


def train_bagged_stack(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bag three tree learners, stack three meta-learners on them and combine all six into a weighted ensemble."""
    dataset = Tables(spark, data_dir).dataset()
    workspace = Workspace.at(spark, output)
    return bagging.train_bagged_stack(
        dataset, workspace, presets.TREE_LEARNERS, presets.META_LEARNERS
    )


def cross_validated_settings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune booster hyperparameters with Spark's ``CrossValidator`` on the shared folds; refit and save the best model.

    Return one row per parameter combination, with loss defined as 1 minus balanced accuracy. The result is empty if
    there are fewer than two folds.
    """
    design, cv_results = tree_design(Tables(spark, data_dir).labelled_dataset()), []
    if len(design.folds) > 1:
        cv_results, best_model = training.cross_validate(design, GRID_BOOSTER, GRID)
        best_model.model.save(
            spark, Workspace.at(spark, output).path("models", "cross_validated")
        )
    schema = "max_leaves INT, min_leaf_rows INT, mean_loss DOUBLE, loss_std DOUBLE, is_best BOOLEAN"
    return create_local_df(spark, (result.values() for result in cv_results), schema)


def train_neighbor_member(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each object with k-NN (k=15) and report its nearest labelled neighbour as ``nearest_id``."""
    predictions_df = neighbors.train_neighbors(
        Tables(spark, data_dir).dataset(), Workspace.at(spark, output)
    )
    return predictions_df.selectExpr(
        "split", "id", "fold", "nearest_id", "* EXCEPT (split, id, fold, nearest_id)"
    )


def train_capped_neighbors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-fit k-NN, limiting each reference set to the smaller of 400,000 rows and half the training table."""
    dataset = Tables(spark, data_dir).dataset()
    max_rows = min(training.MAX_FIT_ROWS, dataset.train.count() // 2)
    return neighbors.train_capped_neighbors(
        dataset, Workspace.at(spark, output), max_rows=max_rows
    )


def score_with_saved_networks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload full-size networks, then score the training table, test table and raw CSV lines."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.at(spark, output)
    saved_networks.train_and_save(tables.dataset(), workspace, n_seeds=SAVED_SEEDS)
    predictor = saved_networks.NetworkPredictor.load(
        spark, workspace.path("models", saved_networks.NAME)
    )
    return saved_networks.verify_and_score(
        tables.dataset(), tables["csv_lines"], predictor, workspace
    )


def csv_to_blended_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the seed ensemble and bagged stack from the raw CSV lines alone, then write a blended submission."""
    lines_df = Tables(spark, data_dir)["csv_lines"]
    workspace = Workspace.at(spark, output)
    stack_kwargs = {
        "learners": presets.TREE_LEARNERS,
        "second_level": presets.META_LEARNERS,
    }
    return run_recipe(lines_df, sky.SPEC, workspace, presets.NETWORK, **stack_kwargs)


def import_bases(tables: Tables, workspace: Workspace) -> stacking.Bases:
    """Import the prediction files in a data directory and return the members that pass validation."""
    entries = read_manifest(tables["base_manifest"])
    import_results = normalize_bases(
        entries, tables["csv_lines"], tables["npy_pieces"], tables.dataset(), workspace
    )
    return stacking.Bases(
        [row.member for row in import_results if row.status == "accepted"],
        workspace.bases.read(),
    )


def _load_all_bases(tables: Tables, workspace: Workspace) -> stacking.Bases:
    imported_bases = import_bases(tables, workspace)
    return stacking.gather_bases(
        imported_bases, tables["member_predictions"], roster.DISTINCT, roster.FALLBACK
    )


def stack_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stack external predictions and the two ``roster.DISTINCT`` networks with a logistic meta-model."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.at(spark, output)
    return stacking.stack_logistic(
        _load_all_bases(tables, workspace), tables.dataset(), workspace
    )


def stack_nonlinear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stack the base models of :func:`stack_logistic` with a prior-balanced forest, and compare the two stacks."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.at(spark, output)
    return stacking.stack_nonlinear(
        _load_all_bases(tables, workspace),
        tables.dataset(),
        workspace,
        presets.META_FOREST,
    )


def stack_neighbors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stack the predictions of the eight stored base models with a prior-balanced k-NN meta-model (k=50)."""
    tables = Tables(spark, data_dir)
    bases = stacking.Bases(roster.STACK_BASES, tables["member_predictions"])
    return neighbors.stack_neighbors(
        bases, tables.dataset(), Workspace.at(spark, output)
    )


def stack_direct_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one forest on the predictions of the eight stored base models and return one label per test object."""
    tables = Tables(spark, data_dir)
    bases = stacking.Bases(roster.STACK_BASES, tables["member_predictions"])
    return stacking.stack_directly(
        bases, tables.dataset(), Workspace.at(spark, output), presets.META_FOREST
    )


def choose_stack_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the pair of members that most improves a stack of the imported base models.

    Candidates come from a temporary member store that holds the stored predictions merged with later saves.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.at(spark, output)
    store = MemberStore(spark, new_scratch_path(spark, "candidates"))

    def populate_store() -> None:
        store.write(tables["member_predictions"])
        store.merge(tables["member_saves"])

    imported_bases, _ = run_concurrently(
        spark, lambda: import_bases(tables, workspace), populate_store
    )
    return choose_members(store.read(), imported_bases, tables.dataset(), workspace)


def label_delivery_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload a forest, then predict labels for the unseen raw CSV lines."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.at(spark, output)
    model_path = workspace.path("models", "predictor")
    Predictor.fit(tables.labelled_dataset(), presets.FOREST).save(spark, model_path)
    return label_delivery(
        tables["csv_lines"], Predictor.load(spark, model_path), workspace
    )
