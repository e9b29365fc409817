"""DuckDB reference SQL for the model evaluation and promotion queries."""

from tallyline.plans.datasets_sql import (
    ASPECT_COLUMNS,
    ASPECT_NAMES,
    TOKENS_CTE,
    WITH_SAMPLES,
)
from tallyline.plans.frames_sql import json_object, json_value


def _valid_head_sql(head: str, num_outputs: int) -> str:
    return f"""coalesce(len({head}_weight) = {num_outputs} AND len({head}_bias) = {num_outputs}
      AND len([1 FOR weights IN {head}_weight IF len(weights) = 32]) = {num_outputs}
      AND len([1 FOR n IN flatten({head}_weight) || {head}_bias IF isfinite(n)]) = {num_outputs * 33}, false)"""


_MODELS_CTE = f"""
checked AS (
  SELECT *, {_valid_head_sql("sentiment", 24)} AS usable, {_valid_head_sql("mention", 8)} AS mention_usable FROM model_versions),
models AS (
  SELECT *, CASE
    WHEN NOT usable THEN 'broken'
    WHEN model_id = (SELECT model_id FROM checked WHERE usable AND promoted_at IS NOT NULL
                     ORDER BY promoted_at DESC, model_id DESC LIMIT 1) THEN 'current'
    WHEN promoted_at IS NOT NULL THEN 'backup'
    WHEN model_id = (SELECT model_id FROM checked WHERE usable AND promoted_at IS NULL
                     ORDER BY saved_at DESC, model_id DESC LIMIT 1) THEN 'candidate'
    ELSE 'unused' END AS state
  FROM checked)
"""


def build_scores_cte(table: str, model_filter: str = "state = 'current'") -> str:
    """Build CTEs ending in ``scores``: logits and a prediction per text in ``table``, selected model and aspect."""
    return f"""{_MODELS_CTE}, texts AS (SELECT DISTINCT text FROM {table}), {TOKENS_CTE},
features AS MATERIALIZED (
  SELECT text, count(place)::INTEGER AS tokens, (count(*) FILTER (unlisted))::INTEGER AS unknown_tokens,
         [{", ".join(f"coalesce(sum(embedding[{dim}]), 0)" for dim in range(1, 33))}] AS feature
  FROM texts LEFT JOIN tokens USING (text) LEFT JOIN token_vectors USING (token_id) GROUP BY text),
heads AS MATERIALIZED (
  SELECT model_id, state, place, {ASPECT_NAMES}[place] AS aspect,
         sentiment_weight[3 * place - 2:3 * place] AS weight, sentiment_bias[3 * place - 2:3 * place] AS bias
  FROM (SELECT *, unnest(range(1, 9)) AS place FROM models WHERE {model_filter})),
scores AS MATERIALIZED (
  SELECT text, model_id, state, place, aspect,
         [{", ".join(f"list_dot_product(weight[{c}], feature) + bias[{c}]" for c in (1, 2, 3))}] AS logits,
         list_position(logits, list_max(logits)) - 1 AS predicted, ['NEG', 'NEU', 'POS'][predicted + 1] AS sentiment
  FROM (SELECT *, unnest(range(1, 9)) AS place FROM features) JOIN heads USING (place))
"""


def _with_pairs(model_filter: str = "state = 'current'") -> str:
    return f"""{WITH_SAMPLES}, {build_scores_cte("samples", model_filter)},
pairs AS (SELECT *, [{ASPECT_COLUMNS}][place] AS label FROM samples JOIN scores USING (text))
"""


def _with_metrics(model_filter: str = "state = 'current'") -> str:
    return f"""{_with_pairs(model_filter)},
pooled AS (
  SELECT model_id, state, unnest([aspect, 'overall']) AS aspect, label, predicted FROM pairs WHERE dataset = 'val'),
classes AS (
  SELECT model_id, state, aspect, count(*) AS pairs, count(*) FILTER (label = class AND predicted = class) AS tp,
         count(*) FILTER (label <> class AND predicted = class) AS fp,
         count(*) FILTER (label = class AND predicted <> class) AS fn
  FROM (SELECT *, unnest([0, 1, 2]) AS class FROM pooled) GROUP BY model_id, state, aspect, class),
metrics AS (
  SELECT model_id, state, aspect, pairs, sum(tp) / pairs AS accuracy, avg(2 * tp / (2 * tp + fp + fn)) AS f1
  FROM classes WHERE tp + fp + fn > 0 GROUP BY model_id, state, aspect, pairs)
"""


VERSION_STATES_SQL = (
    f"WITH {_MODELS_CTE} SELECT model_id, usable, mention_usable, state FROM models"
)

CURRENT_METRICS_SQL = (
    f"{_with_metrics()} SELECT aspect, model_id, pairs, accuracy, f1 FROM metrics"
)

PENDING_METRICS_SQL = f"""
{_with_metrics("usable AND model_id NOT IN (SELECT model_id FROM metric_files WHERE new_metrics IS NOT NULL)")}
SELECT model_id, aspect, accuracy, f1 FROM metrics
"""

CANDIDATE_COMPARISON_SQL = f"""{_with_metrics("state IN ('current', 'candidate')")},
compared AS (
  SELECT aspect, a.f1 AS old_f1, b.f1 AS new_f1, a.model_id AS old_id, b.model_id AS new_id,
         bool_or(aspect = 'overall' AND b.f1 > a.f1) OVER () AS better
  FROM metrics a JOIN metrics b USING (aspect) WHERE a.state = 'current' AND b.state = 'candidate')
SELECT aspect, old_f1, new_f1, new_f1 - old_f1 AS improvement, if(better, 'UPDATED', 'SKIPPED_WORSE') AS status,
       if(better, new_id, old_id) AS serving_model_id
FROM compared
"""

CONFUSION_COUNTS_SQL = f"""{_with_pairs()}
SELECT dataset, aspect, (cell // 3)::INTEGER AS label_class, (cell % 3)::INTEGER AS predicted_class,
       count(*) FILTER (3 * label + predicted = cell) AS samples
FROM (SELECT *, unnest(range(9)) AS cell FROM pairs) GROUP BY dataset, aspect, cell
"""

LOSS_SQL = f"""{_with_pairs()}
SELECT dataset, name AS aspect, count(DISTINCT review_id) AS samples,
       avg(ln(list_sum([exp(n - list_max(logits)) FOR n IN logits])) + list_max(logits) - logits[label + 1]) AS loss
FROM (SELECT *, unnest([aspect, 'overall']) AS name FROM pairs) GROUP BY dataset, name
"""

_WITH_CYCLES = f"""
WITH documents AS MATERIALIZED (
  SELECT *, {json_object("old_metrics")} AS old_json, {json_object("new_metrics")} AS new_json FROM metric_files),
cycles AS (
  SELECT *, if(old_metrics IS NULL, 0, {json_value("old_json", "$.overall.f1", "DOUBLE")}) AS old_f1,
         {json_value("new_json", "$.overall.f1", "DOUBLE")} AS new_f1, new_f1 > old_f1 AS better
  FROM documents)
"""

_WITH_DECISIONS = f"""{_WITH_CYCLES},
numbered AS (
  SELECT *, if(better, row_number() OVER (PARTITION BY deployment, better ORDER BY compared_at, cycle_id), NULL) AS n,
         strftime(make_timestamp(epoch_us(compared_at)) + INTERVAL 7 HOUR, '%Y%m%d_%H%M%S') AS stamp
  FROM cycles WHERE better IS NOT NULL),
decisions AS (
  SELECT *, new_f1 - old_f1 AS improvement, if(better, 'UPDATED', 'SKIPPED_WORSE') AS status,
         printf('%s_%s_%02d', deployment, stamp, n) AS backup_name
  FROM numbered)
"""

DECISIONS_SQL = f"""{_WITH_DECISIONS}
SELECT cycle_id, deployment, old_f1, new_f1, improvement, status, n AS backup_number, backup_name FROM decisions
"""


def _metrics_summary_sql(json_expr: str) -> str:
    entry_expr = f"json_extract({json_expr}, '/' || name)"
    metric_fields = ", ".join(
        f"{metric} := {json_value(entry_expr, f'$.{metric}', 'DOUBLE')}"
        for metric in ("accuracy", "f1")
    )
    keys_expr = f"list_sort(coalesce(json_keys({json_expr}), []))"
    return f"[struct_pack(aspect := name, {metric_fields}) FOR name IN {keys_expr} IF name <> 'overall']"


HISTORY_SQL = f"""{_WITH_DECISIONS}
SELECT cycle_id, deployment, stamp AS time_stamp, old_f1, new_f1, improvement, status, backup_name,
       {_metrics_summary_sql("old_json")} AS old_summary, {_metrics_summary_sql("new_json")} AS new_summary
FROM decisions
"""

SERVICE_PERIODS_SQL = f"""{_WITH_CYCLES}
SELECT cycle_id, deployment, model_id, new_f1 AS f1, compared_at AS valid_from,
       lead(compared_at) OVER (PARTITION BY deployment ORDER BY compared_at, cycle_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM cycles WHERE better
"""

ASPECT_CHANGES_SQL = f"""{_WITH_CYCLES},
entries AS (
  SELECT cycle_id, aspect, json_extract(old_json, '/' || aspect) AS a, json_extract(new_json, '/' || aspect) AS b
  FROM (SELECT *, unnest(list_distinct(list_concat(json_keys(old_json), json_keys(new_json)))) AS aspect FROM cycles)
  WHERE aspect <> 'overall')
SELECT cycle_id, aspect,
       {json_value("a", "$.accuracy", "DOUBLE")} AS old_accuracy, {json_value("a", "$.f1", "DOUBLE")} AS old_f1,
       {json_value("b", "$.accuracy", "DOUBLE")} AS new_accuracy, {json_value("b", "$.f1", "DOUBLE")} AS new_f1,
       new_f1 - coalesce(old_f1, 0) AS f1_change
FROM entries
"""
