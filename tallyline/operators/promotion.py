"""Decide which models to promote based on the metrics of their retraining cycles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.domain import NOT_PROMOTED, OVERALL, PROMOTED
from tallyline.execution import materialize
from tallyline.functions.payloads import parse_json
from tallyline.functions.times import format_compact_timestamp, format_version_name
from tallyline.operators.ordering import aggregate_preceding, first_per_key
from tallyline.schemas import (
    CYCLE,
    DOUBLE,
    LONG,
    METRICS_BY_ASPECT,
    STRING,
    make_schema,
)

CYCLE_ORDER = ("compared_at", "cycle_id")

HISTORY = make_schema(
    CYCLE,
    timestamp=STRING,
    old_f1=DOUBLE,
    new_f1=DOUBLE,
    improvement=DOUBLE,
    status=STRING,
    old_metrics_summary=METRICS_BY_ASPECT,
    new_metrics_summary=METRICS_BY_ASPECT,
    backup_number=LONG,
    backup_name=STRING,
)


def is_promotion() -> Column:
    return F.col("status") == PROMOTED


def parse_metrics(metric_files: DataFrame, overall_f1_only: bool = False) -> DataFrame:
    """Parse each cycle's metrics into ``old`` and ``new``, null if malformed. Set ``had_old`` if old metrics exist."""
    schema = (
        make_schema(**{OVERALL: make_schema(f1=DOUBLE)})
        if overall_f1_only
        else METRICS_BY_ASPECT
    )
    parsed = parse_json(
        parse_json(metric_files, "old_metrics", schema, "old"),
        "new_metrics",
        schema,
        "new",
    )
    return parsed.select(
        *CYCLE.names, F.isnotnull("old_metrics").alias("had_old"), "old", "new"
    )


def decide(cycles: DataFrame) -> DataFrame:
    """Add the old and new overall F1 scores, the ``improvement`` and the promotion ``status``.

    Only a strictly better model is promoted; the first model is compared to a baseline of 0. If an overall
    F1 is missing, the status is null and ``failure`` names the invalid metrics column.
    """
    score_cols = {
        "old_f1": F.expr(f"IF(had_old, old['{OVERALL}'].f1, 0D)"),
        "new_f1": F.expr(f"new['{OVERALL}'].f1"),
    }
    decision_cols = {
        "improvement": F.expr("new_f1 - old_f1"),
        "status": F.expr(
            f"CASE new_f1 > old_f1 WHEN true THEN '{PROMOTED}' WHEN false THEN '{NOT_PROMOTED}' END"
        ),
        "failure": F.expr(
            "CASE WHEN new_f1 IS NULL THEN 'new_metrics' WHEN old_f1 IS NULL THEN 'old_metrics' END"
        ),
    }
    return cycles.withColumns(score_cols).withColumns(decision_cols)


def count_earlier_promotions(decisions: DataFrame) -> DataFrame:
    """Add ``earlier_promotions``: the number of promotions in preceding cycles of the same deployment."""
    promoted = is_promotion().cast("long")
    with_counts = aggregate_preceding(
        decisions, ["deployment"], CYCLE_ORDER, "sum", promoted, "earlier_promotions"
    )
    return with_counts.fillna(0, ["earlier_promotions"])


def build_history_entries(decisions: DataFrame) -> DataFrame:
    """Build history entries from decisions with ``earlier_promotions``. Backup fields are set only for promotions."""
    backup_number = F.when(is_promotion(), F.col("earlier_promotions") + 1).cast("long")
    history_cols = {
        "timestamp": format_compact_timestamp(F.col("compared_at")),
        "old_metrics_summary": metrics_summary(F.col("old")),
        "new_metrics_summary": metrics_summary(F.col("new")),
        "backup_number": backup_number,
        "backup_name": format_version_name(
            F.col("deployment"), F.col("compared_at"), backup_number
        ),
    }
    return decisions.withColumns(history_cols).select(*HISTORY.names)


def metrics_summary(metrics: Column) -> Column:
    """Return the per-aspect metrics without the overall entry, or an empty map if ``metrics`` is null."""
    aspect_metrics = F.map_filter(metrics, lambda name, _: name != OVERALL)
    return F.coalesce(aspect_metrics, F.create_map().cast(METRICS_BY_ASPECT))


def summary_to_array(summary: Column) -> Column:
    """Convert a summary map to an array of (``aspect``, ``accuracy``, ``f1``) structs, sorted by aspect."""

    def flatten_entry(entry: Column) -> Column:
        return F.struct(
            entry.key.alias("aspect"),
            *(entry.value[name].alias(name) for name in ("accuracy", "f1")),
        )

    return F.sort_array(F.transform(F.map_entries(summary), flatten_entry))


def latest_per_deployment(cycles: DataFrame) -> DataFrame:
    return first_per_key(cycles, ["deployment"], [F.desc(name) for name in CYCLE_ORDER])


def compare_aspect_metrics(cycles: DataFrame) -> DataFrame:
    """Compare metrics per cycle for each aspect in either file. ``f1_change`` treats a missing old F1 as 0."""
    aspect_names = F.array_union(
        *(F.map_keys(metrics_summary(F.col(side))) for side in ("old", "new"))
    )
    return cycles.withColumn("aspect", F.explode(aspect_names)).selectExpr(
        "cycle_id",
        "aspect",
        *(
            f"{side}[aspect].{metric} AS {side}_{metric}"
            for side in ("old", "new")
            for metric in ("accuracy", "f1")
        ),
        "new[aspect].f1 - coalesce(old[aspect].f1, 0) AS f1_change",
    )


def compute_serving_periods(decisions: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per promoted model, valid from its promotion until the deployment's next one."""
    promotions = decisions.filter(is_promotion()).select(*CYCLE.names, "new_f1")
    promotions = materialize(promotions, "promotions")
    periods = aggregate_preceding(
        promotions,
        ["deployment"],
        CYCLE_ORDER,
        "min",
        F.col("compared_at"),
        "valid_to",
        descending=True,
    )
    return periods.selectExpr(
        "cycle_id",
        "deployment",
        "model_id",
        "new_f1 AS f1",
        "compared_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
