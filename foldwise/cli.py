"""Run the jobs on the sky-object tables: ``python -m foldwise COMMAND --data FOLDER --output FOLDER``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from foldwise import sky
from foldwise.dataset import Dataset
from foldwise.models import presets
from foldwise.models.boosting import BoostedTrees
from foldwise.models.neighbors import NeighborVote
from foldwise.models.network import NetworkConfig
from foldwise.models.trees import RandomForest
from foldwise.operators.blending import BLEND_STEP, build_leaderboard
from foldwise.operators.members import (
    MissingMemberError,
    find_complete_members,
    error_correlation,
    pairwise_disagreement,
    resolve_members,
    validate_members,
)
from foldwise.operators.selection import N_PICKS
from foldwise.operators.splits import apply_predefined_folds
from foldwise.plans import (
    assessment,
    bagging,
    choice,
    ingest,
    networks,
    recipe,
    search,
    stacking,
    submission,
    training,
)
from foldwise.plans.experiments import (
    BASELINE_BOOSTER,
    feature_importance,
    screen_features,
)
from foldwise.plans.neighbors import (
    N_NEIGHBORS,
    stack_neighbors,
    train_capped_neighbors,
    train_neighbors,
)
from foldwise.plans.predictor import Predictor, label_delivery
from foldwise.plans.saved_networks import (
    NAME,
    NetworkPredictor,
    score_delivery,
    train_and_save,
    verify_and_score,
)
from foldwise.queries import (
    ensembles,
    evaluation,
    experiments,
    features,
    profiling,
    storage,
    streams,
)
from foldwise.queries import training as trainers
from foldwise.runtime import checkpoint, create_local_df
from foldwise.sources.catalog import PLACE
from foldwise.sources.files import load_table, read_lines, read_pieces
from foldwise.sources.prediction_files import read_manifest
from foldwise.sources.store import MemberStore
from foldwise.sources.tables import SCHEMAS, Tables
from foldwise.sources.workspace import Workspace

log = logging.getLogger("foldwise")

SESSION_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Jobs that fit many models reuse more generated classes than Spark's default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": 1000,
}

BUILTIN_JOBS = {
    name: job
    for module in (
        profiling,
        features,
        storage,
        evaluation,
        ensembles,
        trainers,
        experiments,
        streams,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters
}


@dataclass(frozen=True)
class Context:
    """Parsed options, input tables and workspace passed to every command."""

    options: argparse.Namespace
    tables: Tables
    workspace: Workspace

    def sized[T](self, full_config: T, light_config: T) -> T:
        """Return the full config, or the light config with ``--light``, with any ``--set`` overrides applied."""
        return replace(
            light_config if self.options.light else full_config,
            **dict(self.options.set),
        )

    def network(self) -> NetworkConfig:
        return self.sized(NetworkConfig(), presets.NETWORK)

    def tree_learners(self) -> dict:
        return {
            name: self.sized(config, presets.TREE_LEARNERS[name])
            for name, config in search.TREE_LEARNERS.items()
        }

    def dataset(self) -> Dataset:
        """Load the train and test tables, or a labelled sample with ``--quick``, and apply ``--folds`` if given."""
        sample_size, folds_path = (
            getattr(self.options, name, None) for name in ("quick", "folds")
        )
        data = (
            networks.sampled(self.tables.labelled_dataset(), sample_size)
            if sample_size
            else self.tables.dataset()
        )
        if not folds_path:
            return data
        folder, _, file_name = folds_path.rpartition("/")
        return apply_predefined_folds(
            data, load_table(data.spark, folder or ".", file_name)
        )[0]

    def store(self, *required_members: str) -> DataFrame:
        """Read members from ``--store`` (default: the workspace's store), failing if a required member is missing."""
        store = (
            MemberStore(self.workspace.spark, self.options.store)
            if self.options.store
            else self.workspace.members
        )
        if required_members:
            resolve_members(store.current_saves("oof"), required_members)
        return store.read()

    def imported(self) -> stacking.Bases:
        return stacking.Bases(
            sorted(self.workspace.bases.current_saves("oof")),
            self.workspace.bases.read(),
        )


_COMMANDS: dict[str, tuple[Callable[[Context], DataFrame | None], Sequence[tuple]]] = {}


def _command(*options: tuple):
    """Register the decorated function as a subcommand named after it, with the given options."""

    def register(handler: Callable[[Context], DataFrame | None]):
        _COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


def _option(flag: str, description: str, **kwargs) -> tuple:
    return flag, {"help": description, **kwargs}


def _assignment(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


_ASSIGNMENTS = {
    "type": _assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=JSON",
}
_INPUT = _option(
    "--input", "folder of delivered files, searched at any depth", required=True
)
_QUICK = _option(
    "--quick",
    "run on a sample of labelled rows",
    type=int,
    nargs="?",
    const=networks.QUICK_ROWS,
)
_SEEDS = _option("--seeds", "networks to average", type=int, default=networks.N_SEEDS)
_STORE = _option("--store", "folder of a member store (default: OUTPUT/members)")
_FOLDS = _option(
    "--folds", "CSV file with the columns id and fold, to use instead of dealing folds"
)
_PREDICTOR = _option(
    "--predictor",
    "folder of the predictor (default: where it is saved below OUTPUT/models)",
)
_LIGHT = _option("--light", "use small models", action="store_true")
_MODEL = (
    _FOLDS,
    _LIGHT,
    _option("--set", "change a model setting, such as hidden=[64,64]", **_ASSIGNMENTS),
)


@_command(
    _option(
        "job", "one of " + ", ".join(BUILTIN_JOBS), choices=BUILTIN_JOBS, metavar="JOB"
    )
)
def run(context: Context) -> DataFrame:
    """Run a built-in job and write its result to a table of the same name."""
    job = BUILTIN_JOBS[context.options.job]
    workspace = context.workspace
    job_kwargs = (
        {"output": workspace.folder}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    return workspace.write_table(
        context.options.job, job(workspace.spark, context.tables.folder, **job_kwargs)
    )


@_command(
    _INPUT,
    _option(
        "--by-header",
        "take all CSV files whose header names the columns",
        action="store_true",
    ),
)
def ingest_csv(context: Context) -> DataFrame:
    """Ingest train.csv and test.csv as typed tables under OUTPUT/tables, the default input for later commands."""
    workspace = context.workspace
    input_dir = context.options.input
    if not context.options.by_header:
        lines_df = read_lines(workspace.spark, input_dir, "{train,test}.csv")
        return ingest.ingest_catalog(lines_df, sky.SPEC, workspace, "sky")
    objects_df = ingest.ingest_by_header(
        read_lines(workspace.spark, input_dir), sky.SPEC, workspace
    )
    workspace.write_table(
        "sky_train", objects_df.filter("class IS NOT NULL").drop(*PLACE)
    )
    workspace.write_table(
        "sky_test", objects_df.filter("class IS NULL").drop(*PLACE, "class")
    )
    return objects_df


@_command(_INPUT)
def ingest_untyped(context: Context) -> DataFrame:
    """Ingest each CSV file as a table with an inferred schema, and quarantine lines that do not match it."""
    return ingest.ingest_inferred(
        read_lines(context.workspace.spark, context.options.input), context.workspace
    )


@_command(
    _INPUT,
    _LIGHT,
    _SEEDS,
    _option(
        "--reuse",
        "take this member from the store",
        choices=recipe.MEMBERS.values(),
        action="append",
        default=[],
    ),
    _option("--name", "name of the blend and its submission", default="final"),
)
def best_recipe(context: Context) -> DataFrame:
    """Read train.csv and test.csv, train and blend the seed ensemble and bagged stack, and write a submission."""
    options = context.options
    workspace = context.workspace
    lines_df = read_lines(workspace.spark, options.input, "{train,test}.csv")
    light_kwargs = {
        "network": presets.NETWORK,
        "learners": presets.TREE_LEARNERS,
        "second_level": presets.META_LEARNERS,
    }
    recipe_kwargs = {
        "n_seeds": options.seeds,
        "reuse": options.reuse,
        "name": options.name,
    }
    return recipe.run_recipe(
        lines_df,
        sky.SPEC,
        workspace,
        **recipe_kwargs,
        **(light_kwargs if options.light else {}),
    )


@_command(
    _INPUT,
    _option(
        "--manifest",
        "JSON lines of path, member, split, layout and class_columns",
        required=True,
    ),
)
def import_bases(context: Context) -> DataFrame:
    """Import other teams' prediction files and store the valid ones for stacking."""
    spark = context.workspace.spark
    input_dir = context.options.input
    entries = read_manifest(
        spark.read.json(
            context.options.manifest, SCHEMAS["base_manifest"], mode="FAILFAST"
        )
    )
    file_dfs = read_lines(spark, input_dir), read_pieces(spark, input_dir)
    validation_results = ingest.normalize_bases(
        entries, *file_dfs, context.dataset(), context.workspace
    )
    return create_local_df(spark, validation_results, ingest.VERDICT_SCHEMA)


@_command(*_MODEL)
def boost(context: Context) -> DataFrame:
    """Cross-fit boosted trees."""
    return training.train_boosted(
        context.dataset(),
        context.workspace,
        context.sized(BoostedTrees(), presets.BOOSTER),
    )


@_command(*_MODEL)
def importance(context: Context) -> DataFrame:
    """Rank features by their share of the total split gain in a boosted-tree baseline."""
    return feature_importance(
        context.dataset(),
        context.workspace,
        context.sized(BASELINE_BOOSTER, presets.BOOSTER),
    )


@_command(
    *_MODEL,
    _option(
        "--group",
        'a further group of SQL features, such as ug={"u_over_g":"u/g"}',
        **_ASSIGNMENTS,
    ),
)
def screen(context: Context) -> DataFrame:
    """Rank feature groups (colours, ratios, absolute magnitudes and custom groups) by gain over the raw features."""
    groups = (
        experiments.FEATURE_GROUPS
        | {"absolute": sky.ABSOLUTE_MAGNITUDES}
        | dict(context.options.group)
    )
    return screen_features(
        context.dataset(),
        groups,
        context.workspace,
        context.sized(RandomForest(), presets.FOREST),
    )


@_command(
    _FOLDS,
    _option("--k", "neighbours that vote", type=int, default=N_NEIGHBORS),
    _option(
        "--max-rows",
        "most rows in a context; the member is then named capped_neighbors",
        type=int,
    ),
)
def neighbors(context: Context) -> DataFrame:
    """Cross-fit a k-nearest-neighbours classifier."""
    options = context.options
    workspace = context.workspace
    data = context.dataset()
    if options.max_rows is None:
        return train_neighbors(data, workspace, options.k)
    return train_capped_neighbors(
        data, workspace, NeighborVote(options.k), options.max_rows
    )


@_command(
    *_MODEL,
    _option("--seed", "another seed, which also suffixes the output names", type=int),
    _option(
        "--smoke",
        "run on a sample of rows and write nothing",
        type=int,
        nargs="?",
        const=networks.SMOKE_ROWS,
    ),
)
def network(context: Context) -> DataFrame:
    """Cross-fit a class-balanced neural network."""
    options = context.options
    return networks.train_network(
        context.dataset(),
        context.workspace,
        context.network(),
        options.seed,
        options.smoke,
    )


@_command(*_MODEL, _SEEDS)
def seed_ensemble(context: Context) -> DataFrame:
    """Cross-fit the network with several seeds and average the predictions."""
    return networks.train_seed_ensemble(
        context.dataset(), context.workspace, context.network(), context.options.seeds
    )


@_command(
    *_MODEL,
    _option(
        "--max-rows",
        "most rows that one fit sees",
        type=int,
        default=training.MAX_FIT_ROWS,
    ),
    _option(
        "--max-folds",
        "run only the first folds; an incomplete run writes nothing",
        type=int,
    ),
    _option("--skip-test", "do not predict the test rows", action="store_true"),
)
def capped(context: Context) -> DataFrame:
    """Cross-fit a random forest on a capped number of rows."""
    options = context.options
    forest = context.sized(RandomForest(), presets.FOREST)
    limits = options.max_rows, options.max_folds, options.skip_test
    return training.train_capped(context.dataset(), context.workspace, forest, *limits)


@_command(
    *_MODEL,
    _option(
        "--seconds",
        "time budget of the search",
        type=float,
        default=search.SEARCH_SECONDS,
    ),
    _option("--trials", "trial budget of the search", type=int),
    _option("--dry-run", "only search", action="store_true"),
)
def select(context: Context) -> DataFrame | None:
    """Search learners and hyperparameters on a holdout set, then cross-fit the best model."""
    options = context.options
    search_kwargs = {
        "learners": context.tree_learners(),
        "seconds": options.seconds,
        "max_trials": options.trials,
    }
    return training.train_selected(
        context.dataset(), context.workspace, options.dry_run, **search_kwargs
    )


@_command(
    *_MODEL,
    _option("--seconds", "time limit", type=float, default=bagging.TIME_LIMIT_SECONDS),
)
def bagged_stack(context: Context) -> DataFrame:
    """Bag three learners, stack second-level models on them and save the weighted ensemble as one member."""
    learners = context.tree_learners()
    seconds = context.options.seconds
    return bagging.train_bagged_stack(
        context.dataset(), context.workspace, learners, seconds=seconds
    )


_VARIANT = _option(
    "--variant",
    'a named change of the base, such as long={"epochs":12}',
    **_ASSIGNMENTS,
)


@_command(*_MODEL, _QUICK, _VARIANT)
def sweep(context: Context) -> DataFrame:
    """Rank network variants using a single seed."""
    variants = dict(context.options.variant) or None
    return networks.sweep_configs(
        context.dataset(), context.workspace, context.network(), variants
    )


@_command(*_MODEL, _SEEDS, _VARIANT)
def ensemble_sweep(context: Context) -> DataFrame:
    """Rank network variants as seed ensembles. Rerun with the same output directory to resume."""
    variants = dict(context.options.variant) or None
    n_seeds = context.options.seeds
    return networks.sweep_ensembles(
        context.dataset(), context.workspace, context.network(), variants, n_seeds
    )


@_command(*_MODEL, _QUICK)
def diversity(context: Context) -> DataFrame:
    """Test whether varying the architecture gives more diverse predictions and better blends than varying the seed."""
    return networks.screen_diversity(
        context.dataset(), context.workspace, context.network()
    )


@_command(*_MODEL, _PREDICTOR)
def fit_predictor(context: Context) -> None:
    """Cross-fit a random forest and save it with all artifacts needed for inference."""
    model_dir = context.options.predictor or context.workspace.path(
        "models", "predictor"
    )
    data = context.dataset()
    Predictor.fit(data, context.sized(RandomForest(), presets.FOREST)).save(
        data.spark, model_dir
    )


@_command(_INPUT, _PREDICTOR)
def label(context: Context) -> DataFrame:
    """Predict labels for train.csv and test.csv with a saved predictor. No ingested tables are required."""
    options = context.options
    workspace = context.workspace
    predictor = Predictor.load(
        workspace.spark, options.predictor or workspace.path("models", "predictor")
    )
    return label_delivery(
        read_lines(workspace.spark, options.input, "{train,test}.csv"),
        predictor,
        workspace,
    )


@_command(*_MODEL, _SEEDS)
def fit_networks(context: Context) -> DataFrame:
    """Cross-fit the seed ensemble, save it with its fitted feature transforms, and verify scores after reloading."""
    data = context.dataset()
    workspace = context.workspace
    train_and_save(data, workspace, context.network(), context.options.seeds)
    return verify_and_score(
        data,
        None,
        NetworkPredictor.load(data.spark, workspace.path("models", NAME)),
        workspace,
    )


@_command(_INPUT, _PREDICTOR)
def score_networks(context: Context) -> DataFrame:
    """Score train.csv and test.csv with saved networks. No ingested tables are required."""
    options = context.options
    workspace = context.workspace
    predictor = NetworkPredictor.load(
        workspace.spark, options.predictor or workspace.path("models", NAME)
    )
    return score_delivery(
        read_lines(workspace.spark, options.input, "{train,test}.csv"),
        predictor,
        workspace,
    )


@_command(_STORE)
def validate(context: Context) -> DataFrame:
    """Validate the coverage, shape and score of stored members."""
    checks_df = validate_members(
        context.store(), context.dataset().objects(), sky.N_CLASSES
    )
    return context.workspace.write_table("member_checks", checks_df)


@_command(_STORE)
def disagreement(context: Context) -> DataFrame:
    """Measure how often each pair of stored members predicts different classes."""
    return context.workspace.write_table(
        "disagreement", pairwise_disagreement(context.store(), sky.N_CLASSES)
    )


@_command(_STORE)
def correlate_errors(context: Context) -> DataFrame:
    """Compute per-class error correlations between all stored members."""
    correlations_df = error_correlation(
        context.store(), context.tables.labels(), sky.CLASSES
    )
    return context.workspace.write_table("error_correlation", correlations_df)


@_command(
    _STORE,
    _option(
        "members", "names of stored members; gains are against the first", nargs="+"
    ),
)
def noise(context: Context) -> DataFrame:
    """Assess whether score differences between stored members exceed sampling noise."""
    names = context.options.members
    stats_df = assessment.score_noise(
        context.store(*names), names, context.tables.labels(), sky.N_CLASSES
    )
    return context.workspace.write_table("score_noise", stats_df)


@_command(
    _STORE,
    _FOLDS,
    _option("members", "the stored members that form the stack", nargs="+"),
    _option(
        "--add",
        "a candidate: one stored member, or several joined by +",
        action="append",
        required=True,
    ),
)
def contribution(context: Context) -> DataFrame:
    """Rank stored members by their marginal contribution to a logistic stack of other members."""
    options = context.options
    candidates = {
        "none": [],
        **{candidate: candidate.split("+") for candidate in options.add},
    }
    members_df = context.store(
        *options.members, *(name for names in candidates.values() for name in names)
    )
    return stacking.stack_contribution(
        members_df, options.members, candidates, context.dataset(), context.workspace
    )


@_command(
    _STORE,
    _FOLDS,
    _option("members", "the candidates (default: all stored members)", nargs="*"),
)
def choose(context: Context) -> DataFrame:
    """Select the member pair that most improves the imported base models, and export it with them to OUTPUT/chosen."""
    names = context.options.members or None
    return choice.choose_members(
        context.store(), context.imported(), context.dataset(), context.workspace, names
    )


@_command(
    _STORE,
    _option(
        "--baseline",
        "the member that gains are measured against",
        default="network_ensemble",
    ),
)
def rank(context: Context) -> DataFrame:
    """Rank stored members by tuned score."""
    ranking_df = checkpoint(
        build_leaderboard(
            context.store(),
            context.tables.labels(),
            sky.N_CLASSES,
            context.options.baseline,
        )
    )
    context.workspace.write_ranking("members", ranking_df)
    return ranking_df.orderBy("place")


@_command(
    _option("members", "names of stored members", nargs="+"),
    _option("--name", "name of the new member and its submission", default="blend"),
    _option("--step", "step of the grid of weights", type=float, default=BLEND_STEP),
)
def blend(context: Context) -> DataFrame:
    """Grid-search blend weights for stored members and write a submission for the best blend."""
    options = context.options
    workspace = context.workspace
    members_df = workspace.members.read()
    return submission.submit_blend(
        members_df,
        options.members,
        context.dataset(),
        workspace,
        options.name,
        options.step,
    )


@_command(
    _STORE,
    _option("members", "names of stored members, as many as you like", nargs="+"),
    _option(
        "--name", "name of the new member and its submission", default="greedy_ensemble"
    ),
    _option("--picks", "how often a member is added", type=int, default=N_PICKS),
)
def greedy(context: Context) -> DataFrame:
    """Weight stored members by forward selection with replacement and write the ensemble's submission."""
    options = context.options
    names = context.options.members
    inputs = context.store(*names), names, context.dataset(), context.workspace
    return submission.submit_greedy_ensemble(*inputs, options.name, options.picks)


@_command(
    *_MODEL,
    _option("members", "own members to stack with the imported bases", nargs="*"),
    _option("--fallback", "the member to use if one of them is missing"),
    _option(
        "--nonlinear",
        "use a prior-balanced forest instead of logistic regression",
        action="store_true",
    ),
    _option(
        "--neighbors",
        "use the prior-balanced vote of the objects judged most alike",
        action="store_true",
    ),
    _option(
        "--max-rows", "most rows that one fit of the forest or the vote sees", type=int
    ),
)
def stack(context: Context) -> DataFrame:
    """Fit a meta-model on the imported base models and the given workspace members."""
    options = context.options
    workspace = context.workspace
    data = context.dataset()
    bases = stacking.gather_bases(
        context.imported(), workspace.members.read(), options.members, options.fallback
    )
    if options.neighbors:
        return stack_neighbors(bases, data, workspace, options.max_rows)
    if not options.nonlinear:
        return stacking.stack_logistic(bases, data, workspace)
    forest = context.sized(RandomForest(), presets.META_FOREST)
    return stacking.stack_nonlinear(bases, data, workspace, forest, options.max_rows)


@_command(
    _option("member", "name of a stored member"),
    _option(
        "--single-file",
        "write one file in order of id, ready to upload",
        action="store_true",
    ),
)
def submit(context: Context) -> DataFrame:
    """Write a submission for a stored member using its tuned class multipliers."""
    members_df = context.workspace.members.read()
    member = context.options.member
    resolve_members(find_complete_members(members_df, [member]), [member])
    return submission.submit_member(
        members_df,
        member,
        context.dataset(),
        context.workspace,
        context.options.single_file,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--data", help="folder of the input tables (default: OUTPUT/tables)"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for members, submissions and reports",
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"foldwise {options.command}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    workspace = Workspace.at(spark, options.output)
    context = Context(
        options, Tables(spark, options.data or workspace.path("tables")), workspace
    )
    try:
        result = _COMMANDS[options.command][0](context)
    except (FileNotFoundError, MissingMemberError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(truncate=False)
    return 0
