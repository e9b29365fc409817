"""Reports on labelled results. Only labels that exactly match POS, NEU or NEG are counted."""

from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.domain import ASPECTS, SEED, SENTIMENTS
from tallyline.functions.text import extract_words
from tallyline.operators.sampling import sample_random_rows

# The live view samples LIVE_SAMPLE_ROWS rows and displays the last PREVIEW_ROWS of them.
LIVE_SAMPLE_ROWS = 300
PREVIEW_ROWS = 10


def count_sentiments(results: DataFrame) -> DataFrame:
    """Count reviews per aspect and sentiment, zero-filled. Skips missing aspect columns; empty input yields no rows."""
    return _count_sentiments_with_total(results).drop("table_rows")


def compute_sentiment_shares(sentiment_counts: DataFrame) -> DataFrame:
    """Return each sentiment's label count across all aspects and its share of the total."""
    label_counts = {
        sentiment: f"sum(IF(sentiment = '{sentiment}', reviews, 0))"
        for sentiment in SENTIMENTS
    }
    row_exprs = (
        f"'{sentiment}' AS sentiment, {total} AS labels, try_divide({total}, sum(reviews)) AS share"
        for sentiment, total in label_counts.items()
    )
    return (
        _aggregate_cells(sentiment_counts, row_exprs)
        .filter("table_rows > 0")
        .drop("table_rows")
    )


def sample_for_inspection(
    results: DataFrame, sample_size: int = LIVE_SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Return a random sample in random order, with the last rows flagged ``in_preview``."""
    reverse_rank = F.row_number().over(Window.orderBy(F.desc("position")))
    sample = sample_random_rows(results, sample_size, seed)
    return sample.select(
        "position", (reverse_rank <= PREVIEW_ROWS).alias("in_preview"), *results.columns
    )


def count_sampled_sentiments(
    results: DataFrame, sample_size: int = LIVE_SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Return counts and shares per aspect and sentiment for a random sample, without reading the text column."""
    sample = sample_random_rows(
        results.select(*_get_aspect_columns(results)), sample_size, seed
    )
    return _count_sentiments_with_total(sample).selectExpr(
        "aspect",
        "sentiment",
        "table_rows AS sample_rows",
        "reviews",
        "reviews / table_rows AS share",
    )


def compute_negative_cooccurrence(results: DataFrame) -> DataFrame:
    """For each aspect pair, count the reviews negative on each and on both, and compute the co-occurrence lift."""
    negative_flags = results.selectExpr(
        *(f"{aspect} <=> 'NEG' AS {aspect}" for aspect in ASPECTS)
    )
    pattern_counts = negative_flags.groupBy(*ASPECTS).count()

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, count, 0)), 0)"

    row_exprs = (
        f"'{first}' AS first_aspect, '{second}' AS second_aspect, {build_count_sql(first)} AS first_reviews,"
        f" {build_count_sql(second)} AS second_reviews, {build_count_sql(f'{first} AND {second}')} AS both_reviews,"
        " sum(count) AS reviews"
        for first, second in combinations(ASPECTS, 2)
    )
    lift = F.expr(
        "try_divide(double(both_reviews) * reviews, double(first_reviews) * second_reviews)"
    )
    return (
        _aggregate_cells(pattern_counts, row_exprs)
        .withColumn("lift", lift)
        .drop("table_rows", "reviews")
    )


def find_top_negative_words(results: DataFrame, top_n: int = 20) -> DataFrame:
    """Per aspect, return the words whose share of negative rows most exceeds their share of other labelled rows."""
    flags = {f"{aspect}_negative": f"{aspect} = 'NEG'" for aspect in ASPECTS}
    flags |= {f"{aspect}_other": f"{aspect} IN ('NEU', 'POS')" for aspect in ASPECTS}
    flagged = results.selectExpr(
        "text", *(f"{condition} AS {name}" for name, condition in flags.items())
    )
    count_exprs = [F.expr(f"count_if({name}) AS {name}") for name in flags]
    totals = flagged.agg(*count_exprs).first()

    words = flagged.withColumn(
        "word", F.explode(F.array_distinct(extract_words(F.lower("text"))))
    )
    structs = ", ".join(
        f"struct('{aspect}' AS aspect, {aspect}_negative AS negative_reviews, {aspect}_other AS other_reviews,"
        f" {totals[f'{aspect}_negative']}L AS negatives, {max(totals[f'{aspect}_other'], 1)}L AS rest)"
        for aspect in ASPECTS
    )
    word_counts = (
        words.groupBy("word")
        .agg(*count_exprs)
        .selectExpr("word", f"inline(array({structs}))")
    )
    # Rank by the gap's exact decimal numerator so that floating-point rounding cannot break ties.
    gap_numerator = F.expr(
        "CAST(negative_reviews AS DECIMAL(18)) * CAST(rest AS DECIMAL(18))"
        " - CAST(other_reviews AS DECIMAL(18)) * CAST(negatives AS DECIMAL(18))"
    )
    rank = F.row_number().over(
        Window.partitionBy("aspect").orderBy(gap_numerator.desc(), "word")
    )
    top_words = (
        word_counts.filter("negative_reviews > 0")
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
    )
    gap = "negative_reviews / negatives - other_reviews / rest AS gap"
    return top_words.selectExpr(
        "aspect", "place", "word", "negative_reviews", "other_reviews", gap
    )


def _get_aspect_columns(results: DataFrame) -> list[str]:
    return [aspect for aspect in ASPECTS if aspect in results.columns]


def _count_sentiments_with_total(results: DataFrame) -> DataFrame:
    aspects = _get_aspect_columns(results)
    if not aspects:
        return _count_sentiments_with_total(
            results.limit(0).withColumn(ASPECTS[0], F.lit(""))
        )
    row_exprs = (
        f"'{aspect}' AS aspect, '{sentiment}' AS sentiment, count_if({aspect} = '{sentiment}') AS reviews"
        for aspect, sentiment in product(aspects, SENTIMENTS)
    )
    return _aggregate_cells(results, row_exprs).filter("table_rows > 0")


def _aggregate_cells(df: DataFrame, row_exprs: Iterable[str]) -> DataFrame:
    """Aggregate in one pass, returning a row per select list in ``row_exprs``. ``table_rows`` counts the input rows."""
    structs = ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
    totals = df.selectExpr("count(*) AS table_rows", f"array({structs}) AS cells")
    return totals.select("table_rows", F.inline("cells"))
