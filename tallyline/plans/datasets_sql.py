"""DuckDB reference SQL for the training data queries."""

from tallyline.domain import ASPECTS


def format_per_aspect(template: str, separator: str = ", ") -> str:
    """Render and join the template per aspect; ``{column}`` is its quoted name and ``{place}`` its 1-based index."""
    return separator.join(
        template.format(column=f'"{aspect}"', place=index)
        for index, aspect in enumerate(ASPECTS, 1)
    )


ASPECT_COLUMNS = format_per_aspect("{column}")
ASPECT_NAMES = str(list(ASPECTS))
WORDS = r"regexp_extract_all({}, '[\pL\pM\pN]+')"

_SPACE = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

WITH_SAMPLES = f"""
WITH judged AS (
  SELECT *, regexp_replace(coalesce(review, ''), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS text,
         coalesce({format_per_aspect("isfinite({column})", " AND ")}, false) AS labeled
  FROM labeled_reviews),
samples AS (
  SELECT review_id, dataset, text,
         {format_per_aspect("CASE trunc({column}) WHEN -1 THEN 0 WHEN 1 THEN 2 WHEN 2 THEN 2 ELSE 1 END AS {column}")}
  FROM judged WHERE text <> '' AND labeled)
"""

# Requires a preceding ``texts`` CTE of distinct texts.
TOKENS_CTE = f"""
tokens AS (
  SELECT text, place, coalesce(token_id, (SELECT token_id FROM token_vectors WHERE token = '<unk>')) AS token_id,
         token IS NULL AS unlisted
  FROM (SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT text, {WORDS.format("text")}[:64] AS words FROM texts))
  LEFT JOIN token_vectors ON word = token)
"""

SAMPLES_SQL = f"{WITH_SAMPLES} SELECT * FROM samples"

CLEANING_REPORT_SQL = f"""{WITH_SAMPLES}
SELECT dataset, count(*) AS loaded, count(*) FILTER (text = '') AS blank,
       count(*) FILTER (text <> '' AND NOT labeled) AS bad_label, count(*) FILTER (text <> '' AND labeled) AS valid,
       coalesce(sum({format_per_aspect("(trunc({column}) NOT BETWEEN -1 AND 2)::INTEGER", " + ")})
                FILTER (text <> '' AND labeled), 0)::BIGINT AS defaulted_labels,
       CASE WHEN dataset = 'train' THEN valid // 10 ELSE valid END AS sampled
FROM judged GROUP BY dataset
"""

MANIFEST_SQL = f"""{WITH_SAMPLES}
SELECT train_samples + val_samples AS total_samples, *, {ASPECT_NAMES} AS aspects
FROM (SELECT count(*) FILTER (dataset = 'train') // 10 AS train_samples,
             count(*) FILTER (dataset = 'val') AS val_samples FROM samples)
"""

EXPORTED_SAMPLES_SQL = f"""{WITH_SAMPLES}
SELECT unnest(['array', 'lines']) AS layout, * EXCLUDE (review_id) FROM samples
"""

PADDED_TOKENS_SQL = f"""{WITH_SAMPLES}, texts AS (SELECT DISTINCT text FROM samples), {TOKENS_CTE},
lists AS (SELECT text, list(token_id ORDER BY place) AS ids FROM tokens GROUP BY text),
joined AS (
  SELECT *, (SELECT token_id FROM token_vectors WHERE token = '<pad>') AS pad FROM samples LEFT JOIN lists USING (text))
SELECT review_id, [coalesce(ids[i], pad) FOR i IN range(1, 65)] AS input_ids,
       [(ids[i] IS NOT NULL)::BIGINT FOR i IN range(1, 65)] AS attention_mask, [{ASPECT_COLUMNS}]::BIGINT[] AS labels
FROM joined
"""
