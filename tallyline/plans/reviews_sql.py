"""Expected results of the review queries, expressed in DuckDB SQL."""

from tallyline.plans.datasets_sql import (
    ASPECT_COLUMNS,
    ASPECT_NAMES,
    WORDS,
    format_per_aspect,
)
from tallyline.plans.frames_sql import json_object, json_value
from tallyline.plans.models_sql import build_scores_cte

_WITH_REVIEWS = f"""
WITH bodies AS MATERIALIZED (SELECT *, {json_object("decode(payload)")} AS body FROM review_messages),
reviews AS MATERIALIZED (
  SELECT message_id, arrived_at, body IS NOT NULL AS readable, {json_value("body", "$.id", "VARCHAR")} AS id,
         coalesce({json_value("body", "$.review", "VARCHAR")}, '') AS text,
         to_timestamp(epoch_us(arrived_at) // 5000000 * 5 + 5) AS batch_end
  FROM bodies)
"""

_LABELS_CTE = f"""
labels AS (
  SELECT text, model_id, {format_per_aspect("max(sentiment) FILTER (place = {place}) AS {column}")}
  FROM scores GROUP BY text, model_id)
"""

PARSED_REVIEWS_SQL = (
    f"{_WITH_REVIEWS} SELECT message_id, readable, id, text FROM reviews"
)

LABELED_MESSAGES_SQL = f"""{_WITH_REVIEWS}, {build_scores_cte("reviews")}, {_LABELS_CTE}
SELECT message_id, model_id, text, {ASPECT_COLUMNS} FROM reviews JOIN labels USING (text)
"""

LABELS_AS_OF_ARRIVAL_SQL = f"""{_WITH_REVIEWS}, {build_scores_cte("reviews", "state IN ('current', 'backup')")}, {_LABELS_CTE},
promotions AS (
  SELECT promoted_at, max(model_id) AS serving FROM models WHERE state IN ('current', 'backup') GROUP BY promoted_at),
served AS (
  SELECT *, coalesce(serving, (SELECT arg_min(serving, promoted_at) FROM promotions)) AS model_id
  FROM reviews ASOF LEFT JOIN promotions ON batch_end > promoted_at)
SELECT message_id, batch_end, model_id, {ASPECT_COLUMNS} FROM served JOIN labels USING (text, model_id)
"""

HOURLY_SENTIMENT_SQL = f"""{_WITH_REVIEWS}, {build_scores_cte("reviews")}
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, aspect,
       count(*) FILTER (sentiment = 'POS') AS positive, count(*) FILTER (sentiment = 'NEU') AS neutral,
       count(*) FILTER (sentiment = 'NEG') AS negative, negative / count(*) AS negative_share
FROM reviews JOIN scores USING (text) GROUP BY hour_start, aspect
"""

BURSTS_SQL = f"""{_WITH_REVIEWS},
pauses AS (SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (ORDER BY arrived_at) AS pause FROM reviews),
numbered AS (SELECT *, count(*) FILTER (pause > 120000000) OVER (ORDER BY arrived_at) AS burst FROM pauses)
SELECT min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS messages,
       count(*) FILTER (text = '') AS empty_texts
FROM numbered GROUP BY burst
"""

FEATURES_SQL = f"""{_WITH_REVIEWS}, {build_scores_cte("reviews")}
SELECT message_id, tokens, unknown_tokens, feature FROM reviews JOIN features USING (text)
"""

PROBABILITIES_SQL = f"""{_WITH_REVIEWS}, {build_scores_cte("reviews")}
SELECT message_id, aspect, odds[1] / list_sum(odds) AS p_negative, odds[2] / list_sum(odds) AS p_neutral,
       odds[3] / list_sum(odds) AS p_positive, sentiment
FROM reviews JOIN (SELECT *, [exp(n - list_max(logits)) FOR n IN logits] AS odds FROM scores) USING (text)
"""

MENTION_SCORES_SQL = f"""{_WITH_REVIEWS}, {build_scores_cte("reviews")},
head AS (SELECT mention_weight AS w, mention_bias AS b FROM models WHERE state = 'current' AND mention_usable)
SELECT message_id,
       {format_per_aspect("list_dot_product(w[{place}], feature) + b[{place}] AS {column}")}
FROM reviews JOIN (SELECT *, (SELECT w FROM head) AS w, (SELECT b FROM head) AS b FROM features) USING (text)
"""

LABEL_CHANGES_SQL = f"""{_WITH_REVIEWS}, {build_scores_cte("reviews", "state IN ('current', 'candidate')")},
moves AS (
  SELECT aspect, 3 * a.predicted + b.predicted AS cell, message_id
  FROM reviews JOIN scores a USING (text) JOIN scores b USING (text, aspect)
  WHERE a.state = 'current' AND b.state = 'candidate')
SELECT aspect, ['NEG', 'NEU', 'POS'][cell // 3 + 1] AS current_sentiment,
       ['NEG', 'NEU', 'POS'][cell % 3 + 1] AS candidate_sentiment, count(message_id) AS reviews
FROM (SELECT aspect, unnest(range(9)) AS cell FROM heads WHERE state = 'candidate') LEFT JOIN moves USING (aspect, cell)
GROUP BY aspect, cell
"""

RESCORED_RESULTS_SQL = f"""
WITH results AS (SELECT * REPLACE (coalesce(text, '') AS text) FROM sentiment_results),
{build_scores_cte("results")}, {_LABELS_CTE}
SELECT text, {format_per_aspect("labels.{column}")},
       {format_per_aspect("(results.{column} IS DISTINCT FROM labels.{column})::INTEGER", " + ")} AS changed_labels
FROM results JOIN labels USING (text)
"""

_UNPIVOTED_LABELS_SQL = f"SELECT text, unnest({ASPECT_NAMES}) AS aspect, unnest([{ASPECT_COLUMNS}]) AS label FROM sentiment_results"

SENTIMENT_COUNTS_SQL = f"""
SELECT aspect, sentiment, count(*) FILTER (label = sentiment) AS reviews
FROM (SELECT *, unnest(['POS', 'NEU', 'NEG']) AS sentiment FROM ({_UNPIVOTED_LABELS_SQL})) GROUP BY aspect, sentiment
"""

SENTIMENT_SHARES_SQL = f"""
SELECT *, labels / nullif(sum(labels) OVER (), 0) AS share
FROM (SELECT sentiment, sum(reviews)::BIGINT AS labels FROM ({SENTIMENT_COUNTS_SQL}) GROUP BY sentiment)
"""

NEGATIVE_COOCCURRENCE_SQL = f"""
WITH couples AS (SELECT a, unnest(range(a + 1, 9)) AS b FROM range(1, 9) AS places(a)),
results AS (SELECT [{ASPECT_COLUMNS}] AS labels, unnest(range(1, 9)) AS a FROM sentiment_results)
SELECT {ASPECT_NAMES}[a] AS first_aspect, {ASPECT_NAMES}[b] AS second_aspect,
       count(*) FILTER (labels[a] = 'NEG') AS first_reviews, count(*) FILTER (labels[b] = 'NEG') AS second_reviews,
       count(*) FILTER (labels[a] = 'NEG' AND labels[b] = 'NEG') AS both_reviews,
       both_reviews * count(labels) / nullif(first_reviews * second_reviews, 0) AS lift
FROM couples LEFT JOIN results USING (a) GROUP BY a, b
"""

TOP_NEGATIVE_WORDS_SQL = f"""
WITH cells AS (SELECT * FROM ({_UNPIVOTED_LABELS_SQL}) WHERE label IN ('NEG', 'NEU', 'POS')),
totals AS (
  SELECT aspect, count(*) FILTER (label = 'NEG') AS negatives, greatest(count(*) FILTER (label <> 'NEG'), 1) AS rest
  FROM cells GROUP BY aspect),
mentions AS (
  SELECT aspect, word, count(*) FILTER (label = 'NEG') AS negative_reviews,
         count(*) FILTER (label <> 'NEG') AS other_reviews
  FROM (SELECT *, unnest(list_distinct({WORDS.format("lower(text)")})) AS word FROM cells) GROUP BY aspect, word)
SELECT aspect, (row_number() OVER (PARTITION BY aspect
                ORDER BY negative_reviews * rest - other_reviews * negatives DESC, word))::INTEGER AS place,
       word, negative_reviews, other_reviews, negative_reviews / negatives - other_reviews / rest AS gap
FROM mentions JOIN totals USING (aspect) WHERE negative_reviews > 0 QUALIFY place <= 20
"""

BATCH_LOG_SQL = f"""{_WITH_REVIEWS}, {build_scores_cte("reviews")}, {_LABELS_CTE}
SELECT batch_end, count(*) AS rows_received, count(*) AS rows_written,
       list(struct_pack(message_id, text, labels := [{ASPECT_COLUMNS}]) ORDER BY arrived_at, message_id)[:5] AS preview
FROM reviews JOIN labels USING (text) GROUP BY batch_end
"""
