"""Command-line interface. Run ``python -m tallyline <command>``, or pass ``__main__.py`` to ``spark-submit``."""

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.domain import FRAME_STEP, SAMPLE_RATE, SEED
from tallyline.execution import materialize
from tallyline.jobs import (
    dashboards,
    datasets,
    evaluation,
    promotion,
    retraining,
    reviews,
    upkeep,
    videos,
)
from tallyline.models.store import ModelStore
from tallyline.models.training import (
    FINE_TUNING_SETTINGS,
    HEAD_ONLY_SETTINGS,
    TrainingSettings,
    fit_model,
)
from tallyline.operators.reviews import (
    TRAIN,
    VALIDATION,
    build_dataset_from_csv,
    filter_by_dataset,
    to_samples,
)
from tallyline.operators.sampling import sample_random_rows
from tallyline.operators.scoring import relabel_results
from tallyline.operators.vehicle_reports import get_latest_rows
from tallyline.plugins.decoders import decode_compressed, decode_y4m
from tallyline.plugins.detectors import NeuralDetector, detect_grey_levels
from tallyline.plugins.encoders import TransformerEncoder
from tallyline.plugins.images import encode_jpeg, encode_png
from tallyline.plugins.tokenizers import SubwordTokenizer
from tallyline.schemas import (
    MESSAGES,
    SCORED_REVIEWS,
    SENTIMENT_RESULTS,
    VEHICLE_COUNTS,
)
from tallyline.session import build_session
from tallyline.sources.catalog import load_table
from tallyline.sources.folders import VersionedFolder
from tallyline.sources.samples import read_samples
from tallyline.sources.tables import FolderTable, ResultTable, open_table, save_table
from tallyline.sources.topics import open_source, open_topic
from tallyline.sources.uploads import read_review_files, read_videos
from tallyline.streaming import frames as frame_stream
from tallyline.streaming import live_view
from tallyline.streaming import reviews as review_stream
from tallyline.streaming.runner import RunLimits

# Read the database password from the environment so it does not appear in process listings.
PASSWORD_ENV_VAR = "TALLYLINE_SQL_PASSWORD"

DECODERS = {"y4m": decode_y4m, "compressed": decode_compressed}
CODECS = {"png": encode_png, "jpeg": encode_jpeg}
RESULT_SCHEMAS = {"counts": VEHICLE_COUNTS, "sentiment": SCORED_REVIEWS}

OptionGroup = Callable[[ArgumentParser], None]


def publish_videos(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a message for every nth frame of each video."""
    topic = open_topic(spark, args.topic)
    return videos.publish_videos(
        read_videos(spark, args.videos), topic, args.out, _build_video_settings(args)
    )


def consume_frames(spark: SparkSession, args: Namespace) -> None:
    """Consume the frame stream and write to the counts table."""
    source = open_source(spark, args.topic)
    table = _table(spark, args, VEHICLE_COUNTS)
    limits = _limits(args, frame_stream.LIVE_LIMITS)
    frame_stream.write_frame_counts(
        source,
        table,
        args.checkpoint,
        limits,
        fallback=_get_fallback_table(spark, args),
    )


def run_videos(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset the counts table, publish all videos, consume them and verify the table."""
    topic = open_topic(spark, args.topic)
    table = _table(spark, args, VEHICLE_COUNTS)
    return videos.run_video_application(
        read_videos(spark, args.videos),
        topic,
        table,
        args.out,
        _build_video_settings(args),
    )


def monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show frame and vehicle totals per video from the counts table."""
    return upkeep.monitor_counts(_read_result_table(spark, args, VEHICLE_COUNTS))


def vehicle_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the vehicle dashboard datasets."""
    if args.latest and not _is_parquet_path(args.table):
        counts_df = _table(spark, args, VEHICLE_COUNTS).read_latest(
            "processed_at", args.latest
        )
    else:
        counts_df = _read_result_table(spark, args, VEHICLE_COUNTS)
    if args.latest:
        counts_df = materialize(
            get_latest_rows(counts_df, args.latest).drop("position"), "latest-rows"
        )
    return dashboards.refresh_vehicle_dashboard(counts_df, args.out)["totals"]


def follow_counts(spark: SparkSession, args: Namespace) -> None:
    """Stream a directory of counts and keep the vehicle dashboard updated with the latest rows."""
    version = VersionedFolder(spark, args.table).current()
    input_path = version.path if version else args.table
    live_view.LiveView(spark, args.out).follow(
        input_path, args.checkpoint, _limits(args, live_view.LIVE)
    )


def reset(spark: SparkSession, args: Namespace) -> dict:
    """Truncate a result table and delete its streaming checkpoint."""
    return {
        "rows_removed": upkeep.reset_table(
            spark, _table(spark, args, RESULT_SCHEMAS[args.kind]), args.checkpoint
        )
    }


def publish_reviews(spark: SparkSession, args: Namespace) -> None:
    """Publish a message for each record in the CSV files."""
    reviews.publish_reviews(
        read_review_files(spark, args.files),
        open_topic(spark, args.topic),
        args.first_rows,
    )


def consume_reviews(spark: SparkSession, args: Namespace) -> None:
    """Score the review stream with the production model and write to the results table."""
    source = open_source(spark, args.topic)
    table = _table(spark, args, SCORED_REVIEWS)
    limits = _limits(args, review_stream.LIVE)
    review_stream.score_reviews(
        source,
        _store(spark, args),
        table,
        args.checkpoint,
        limits,
        _get_fallback_table(spark, args),
    )


def run_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset the results table, publish and score all reviews, then run one retraining cycle."""
    files_df = read_review_files(spark, args.files)
    labeled_df = _load_labeled_reviews(spark, args)
    topic = open_topic(spark, args.topic)
    table = _table(spark, args, SCORED_REVIEWS)
    return reviews.run_review_application(
        files_df, labeled_df, _store(spark, args), topic, table, args.out
    )


def sentiment_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the sentiment dashboard datasets."""

    def read_results() -> DataFrame:
        results_df = _read_result_table(spark, args, SENTIMENT_RESULTS)
        return (
            sample_random_rows(results_df, args.sample, args.seed).drop("position")
            if args.sample
            else results_df
        )

    return dashboards.refresh_sentiment_dashboard(spark, read_results, args.out)[
        "shares"
    ]


def rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rescore the stored results with the production model and save the output."""
    rescored_df = relabel_results(
        _read_result_table(spark, args, SENTIMENT_RESULTS),
        _store(spark, args).current(),
    )
    return (
        save_table(rescored_df, args.out)
        .groupBy("changed_labels")
        .count()
        .orderBy("changed_labels")
    )


def prepare(spark: SparkSession, args: Namespace) -> dict:
    """Write a sampled training set, the validation set and their manifest."""
    return datasets.prepare_data(
        _load_labeled_reviews(spark, args), args.out, args.rate, args.seed, args.strict
    ).manifest


def train(spark: SparkSession, args: Namespace) -> dict:
    """Fine-tune the production model and save the result as a candidate."""
    store = _store(spark, args)
    settings = _build_training_settings(
        args, HEAD_ONLY_SETTINGS if args.transformer else FINE_TUNING_SETTINGS
    )
    training_run = fit_model(_samples(spark, args, TRAIN), store.current(), settings)
    return {"model_id": store.save(training_run).model_id, **training_run.summary()}


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate a model on the validation set and write its metrics file."""
    store = _store(spark, args)
    model = store.current() if args.model is None else store.load(args.model)
    return evaluation.evaluate_to_file(
        store, _samples(spark, args, VALIDATION), model, args.out
    )


def check_candidate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Promote the pending candidate if it outperforms the production model."""
    return promotion.evaluate_candidate(
        _store(spark, args), _samples(spark, args, VALIDATION)
    )


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make and log a promotion decision for each retraining cycle in the metric_files table."""
    decisions_df = promotion.promote_from_files(
        load_table(spark, args.data, "metric_files"), args.out
    )
    return decisions_df.groupBy("status").count()


def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one retraining cycle: prepare, train, evaluate, and promote the new model if it is better."""
    store = _store(spark, args)
    cycle = retraining.run_cycle(
        store,
        _load_labeled_reviews(spark, args),
        args.rate,
        _build_training_settings(args, HEAD_ONLY_SETTINGS),
    )
    return retraining.build_cycle_report(store, cycle, cycle)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query and save its result as a table."""
    try:
        query_fn = resolve_name(f"tallyline.plans.{args.name}")
    except (AttributeError, ValueError):
        raise SystemExit(f"there is no query {args.name}") from None
    return save_table(query_fn(spark, args.data), args.out)


def _option(flag: str, help_text: str, **kwargs) -> OptionGroup:
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def _option_group(*options: OptionGroup) -> OptionGroup:
    return lambda parser: [add_option(parser) for add_option in options]


_OUT = _option("--out", "folder for the command's output", required=True)
_DATA = _option("--data", "folder of the input tables", required=True)
_TOPIC = _option(
    "--topic",
    "kafka://<servers>/<topic>, a message folder or a *.parquet archive to read",
    required=True,
)
_CHECKPOINT = _option(
    "--checkpoint", "shared folder where the stream keeps its position", required=True
)
_FILES = _option(
    "--files",
    "a CSV file, a folder of them or a *.parquet table of files",
    required=True,
)
_RATE = _option(
    "--rate", "share of the training set to draw", type=float, default=SAMPLE_RATE
)
_SEED = _option("--seed", "seed of all random choices", type=int, default=SEED)
_TABLE = _option_group(
    _option(
        "--table",
        "a table folder, jdbc:<url>#<table> or a *.parquet table to read",
        required=True,
    ),
    _option(
        "--sql-option",
        f"JDBC option as name=value; the password is ${PASSWORD_ENV_VAR}",
        action="append",
    ),
)
_VIDEOS = _option_group(
    _option(
        "--videos",
        "a video file, a folder of them or a *.parquet table of files",
        required=True,
    ),
    _option("--frame-step", "analyse every nth frame", type=int, default=FRAME_STEP),
    _option("--decoder", "how the videos are stored", choices=DECODERS, default="y4m"),
    _option(
        "--detector",
        "ONNX file of a detection network; without it, objects are marked by grey level",
    ),
    _option("--codec", "format of the thumbnails", choices=CODECS, default="png"),
)
_FALLBACK = _option(
    "--fallback",
    "folder that keeps batches whose write fails until the next run, instead of failing",
)
_CONSUMER = _option_group(
    _option(
        "--backlog",
        "work off the messages already there, then stop",
        action="store_true",
    ),
    _option(
        "--batch-limit",
        "most files or broker messages per batch; by default as suits the cluster",
        type=int,
    ),
    _option("--trigger-seconds", "time between batches", type=float),
    _option("--deadline-seconds", "stop after this long; inf never stops", type=float),
    _option(
        "--idle-seconds",
        "stop after this long without messages; inf never stops",
        type=float,
    ),
)
_STORE = _option_group(
    _DATA,
    _option("--models", "folder of the model store", required=True),
    _option(
        "--transformer",
        "use a frozen ONNX encoder",
        nargs=3,
        metavar=("NETWORK", "TOKENIZER", "WIDTH"),
    ),
)
_LABELED = _option_group(
    _option(
        "--train-csv",
        "labelled CSV file or folder to train on, instead of the labeled_reviews table",
    ),
    _option(
        "--val-csv",
        "labelled CSV file or folder to validate on, instead of the labeled_reviews table",
    ),
)
_SAMPLES = _option_group(
    _LABELED,
    _option(
        "--samples",
        "the output of prepare, or other JSON samples, to use instead of labelled reviews",
    ),
    _option(
        "--layout",
        "how those samples are stored",
        choices=("lines", "array"),
        default="lines",
    ),
)
_TRAINING = _option_group(
    _SEED,
    _option("--epochs", "passes over the samples", type=int),
    _option(
        "--batch-size",
        "mean samples per step; by default a twelfth of the samples",
        type=int,
    ),
    _option("--learning-rate", "step size for the head", type=float),
    _option(
        "--encoder-rate", "step size for the embeddings; 0 freezes them", type=float
    ),
)

COMMANDS = {
    publish_videos: (_VIDEOS, _TOPIC, _OUT),
    consume_frames: (_TOPIC, _TABLE, _CHECKPOINT, _FALLBACK, _CONSUMER),
    run_videos: (_VIDEOS, _TOPIC, _TABLE, _OUT),
    monitor: (_TABLE,),
    vehicle_dashboard: (
        _TABLE,
        _OUT,
        _option("--latest", "cover only this many of the latest rows", type=int),
    ),
    follow_counts: (
        _option("--table", "a table folder or Parquet files", required=True),
        _OUT,
        _CHECKPOINT,
        _CONSUMER,
    ),
    reset: (
        _TABLE,
        _CHECKPOINT,
        _option(
            "--kind", "what the table holds", choices=RESULT_SCHEMAS, required=True
        ),
    ),
    publish_reviews: (
        _FILES,
        _TOPIC,
        _option("--first-rows", "publish only this many records per file", type=int),
    ),
    consume_reviews: (_TOPIC, _STORE, _TABLE, _CHECKPOINT, _FALLBACK, _CONSUMER),
    run_reviews: (_FILES, _TOPIC, _STORE, _LABELED, _TABLE, _OUT),
    sentiment_dashboard: (
        _TABLE,
        _OUT,
        _SEED,
        _option("--sample", "cover only this many random rows", type=int),
    ),
    rescore: (_TABLE, _STORE, _OUT),
    prepare: (
        _option("--data", "folder of the input tables"),
        _LABELED,
        _OUT,
        _RATE,
        _SEED,
        _option(
            "--strict",
            "fail on a bad label instead of setting its row aside",
            action="store_true",
        ),
    ),
    train: (_STORE, _SAMPLES, _TRAINING),
    evaluate: (
        _STORE,
        _SAMPLES,
        _OUT,
        _option("--model", "id of the model; by default the one in service", type=int),
    ),
    check_candidate: (_STORE, _SAMPLES),
    compare: (_DATA, _OUT),
    retrain: (_STORE, _LABELED, _RATE, _TRAINING),
    query: (
        _option(
            "name",
            "module and function in tallyline.plans, such as videos.track_vehicles",
        ),
        _DATA,
        _OUT,
    ),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyline", description="Vehicle counts and review sentiment on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        _option_group(*options)(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    result = args.run(
        SparkSession.getActiveSession()
        or build_session(f"tallyline {args.run.__name__}"),
        args,
    )
    if isinstance(result, DataFrame):
        result.show(50, truncate=False)
    elif result is not None:
        print(json.dumps(result))


def _get_provided_args(args: Namespace, *names: str) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _table(spark: SparkSession, args: Namespace, schema: StructType) -> ResultTable:
    options = dict(option.split("=", 1) for option in args.sql_option or [])
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    # The frame consumer detects existing rows by key, so its SQL table does not need a load ID column.
    load_column = None if schema is VEHICLE_COUNTS else "load_id"
    return open_table(
        spark, args.table, schema, options=options, load_column=load_column
    )


def _read_result_table(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    if _is_parquet_path(args.table):
        return spark.read.parquet(args.table, mergeSchema=True)
    return _table(spark, args, schema).read()


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _limits(args: Namespace, live_limits: RunLimits) -> RunLimits:
    overrides = _get_provided_args(
        args, "batch_limit", "trigger_seconds", "deadline_seconds", "idle_seconds"
    )
    return replace(RunLimits() if args.backlog else live_limits, **overrides)


def _get_fallback_table(spark: SparkSession, args: Namespace) -> FolderTable | None:
    return FolderTable(spark, args.fallback, MESSAGES) if args.fallback else None


def _build_video_settings(args: Namespace) -> videos.VideoSettings:
    detector = NeuralDetector(args.detector) if args.detector else detect_grey_levels
    return videos.VideoSettings(
        DECODERS[args.decoder], detector, CODECS[args.codec], args.frame_step
    )


def _build_training_settings(
    args: Namespace, defaults: TrainingSettings
) -> TrainingSettings:
    return replace(
        defaults,
        **_get_provided_args(
            args, "seed", "epochs", "batch_size", "learning_rate", "encoder_rate"
        ),
    )


def _store(spark: SparkSession, args: Namespace) -> ModelStore:
    encoder = None
    if args.transformer:
        model_path, tokenizer_path, feature_width = args.transformer
        encoder = TransformerEncoder(
            SubwordTokenizer(tokenizer_path), model_path, int(feature_width)
        )
    return ModelStore(spark, args.data, args.models, encoder)


def _load_labeled_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    paths = {TRAIN: args.train_csv, VALIDATION: args.val_csv}
    split_dfs = [
        build_dataset_from_csv(read_review_files(spark, path), name)
        for name, path in paths.items()
        if path
    ]
    if split_dfs:
        # Jobs scan their input several times, so materialize it to parse the CSV files only once.
        return materialize(reduce(DataFrame.unionByName, split_dfs), "labeled-reviews")
    if not args.data:
        raise SystemExit("give --data, or --train-csv and --val-csv")
    return load_table(spark, args.data, "labeled_reviews")


def _samples(spark: SparkSession, args: Namespace, dataset: str) -> DataFrame:
    if not args.samples:
        return filter_by_dataset(
            to_samples(_load_labeled_reviews(spark, args)), dataset
        )
    version = VersionedFolder(spark, args.samples).current()
    path = f"{version.path}/samples" if version else args.samples
    samples_df = read_samples(spark, path, args.layout).fillna(dataset, ["dataset"])
    return filter_by_dataset(samples_df, dataset).withColumn(
        "review_id", F.monotonically_increasing_id()
    )
