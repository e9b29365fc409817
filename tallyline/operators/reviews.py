"""Parse reviews from uploaded CSV files and convert hand-labelled reviews into training samples."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.domain import ASPECTS, LABEL_CLASSES, NEUTRAL_CLASS, SAMPLE_RATE
from tallyline.functions.numbers import all_finite
from tallyline.functions.text import is_blank, strip_text
from tallyline.sources.csv_files import (
    find_column_index,
    read_columns,
    split_large_files,
    with_header,
)

TRAIN, VALIDATION = "train", "val"

# Required columns of a labelled file: the review text, then one label per aspect in ``ASPECTS`` order.
LABELED_HEADER = (
    "Review",
    "Price",
    "Shipping",
    "Outlook",
    "Quality",
    "Size",
    "Shop_Service",
    "General",
    "Others",
)

_DECIMAL_NUMBER = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_review_csv(files: DataFrame, first_rows: int | None = None) -> DataFrame:
    """Return each record's ``file_name``, ``id`` (position) and ``review`` (the ``text`` column, else the first)."""
    files_with_header = with_header(split_large_files(files))
    records = read_columns(
        files_with_header, ["review"], [F.coalesce(find_column_index("text"), F.lit(0))]
    )
    reviews = records.withColumnRenamed("position", "id")
    return reviews if first_rows is None else reviews.filter(F.col("id") < first_rows)


def parse_labeled_csv(files: DataFrame) -> DataFrame:
    """Parse the files that have all required columns. Labels that are not decimal numbers become null."""
    labeled_files = with_header(split_large_files(files)).filter(
        F.array_size(_missing_columns()) == 0
    )
    records = read_columns(
        labeled_files,
        ["review", *ASPECTS],
        [find_column_index(name) for name in LABELED_HEADER],
    )
    return records.withColumns(
        {
            name: F.expr(
                f"IF({name} RLIKE r'{_DECIMAL_NUMBER}', try_cast({name} AS DOUBLE), NULL)"
            )
            for name in ASPECTS
        }
    )


def build_dataset_from_csv(files: DataFrame, dataset: str) -> DataFrame:
    """Combine labelled CSV files into one dataset. ``review_id`` hashes the dataset name, file name and position."""
    review_id = F.xxhash64(F.lit(dataset), "file_name", "position")
    reviews = parse_labeled_csv(files)
    return reviews.select(
        review_id.alias("review_id"),
        F.lit(dataset).alias("dataset"),
        "review",
        *ASPECTS,
    )


def find_unlabeled_files(files: DataFrame) -> DataFrame:
    """Return the files whose header lacks required columns, with their ``missing_columns``."""
    missing_cols = _missing_columns().alias("missing_columns")
    header_checks = (
        with_header(files)
        .filter("first_position = 0")
        .select("file_name", missing_cols)
    )
    return header_checks.filter("size(missing_columns) > 0")


def to_samples(reviews: DataFrame) -> DataFrame:
    """Convert non-blank reviews with eight finite labels to stripped ``text`` and a class from 0 to 2 per aspect."""
    cases = " ".join(
        f"WHEN {label} THEN {class_id}" for label, class_id in LABEL_CLASSES.items()
    )
    classes = (
        F.expr(
            f"CASE {_truncate_label_sql(name)} {cases} ELSE {NEUTRAL_CLASS} END AS {name}"
        )
        for name in ASPECTS
    )
    valid_reviews = reviews.filter(all_finite(*ASPECTS) & ~is_blank(F.col("review")))
    return valid_reviews.select(
        "review_id", "dataset", strip_text(F.col("review")).alias("text"), *classes
    )


def find_rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Return the non-blank reviews that have a null, NaN or infinite label."""
    return reviews.filter(~all_finite(*ASPECTS) & ~is_blank(F.col("review")))


def filter_by_dataset(df: DataFrame, dataset: str) -> DataFrame:
    return df.filter(F.col("dataset") == dataset)


def label_vector() -> Column:
    """Return a sample's class labels as an array in aspect order."""
    return F.array(*ASPECTS)


def summarize_cleaning(reviews: DataFrame, rate: float = SAMPLE_RATE) -> DataFrame:
    """Count the loaded, blank, rejected, valid and sampled rows, and the unknown labels, per dataset."""
    known_labels = ", ".join(map(str, LABEL_CLASSES))
    unknown_count = " + ".join(
        f"IF({_truncate_label_sql(name)} IN ({known_labels}), 0, 1)" for name in ASPECTS
    )
    flagged = reviews.withColumns(
        {"no_text": is_blank(F.col("review")), "labeled": all_finite(*ASPECTS)}
    )
    report = flagged.groupBy("dataset").agg(
        F.expr("count(*) AS loaded"),
        F.expr("count_if(no_text) AS blank"),
        F.expr("count_if(NOT no_text AND NOT labeled) AS bad_label"),
        F.expr("count_if(NOT no_text AND labeled) AS valid"),
        F.expr(
            f"sum(IF(NOT no_text AND labeled, {unknown_count}, 0)) AS defaulted_labels"
        ),
    )
    sampled_count = F.floor(F.col("valid") * F.lit(Decimal(str(min(rate, 1))))).cast(
        "long"
    )
    return report.withColumn(
        "sampled",
        F.when(F.col("dataset") == TRAIN, sampled_count).otherwise(F.col("valid")),
    )


def _truncate_label_sql(label_col: str) -> str:
    """Build the SQL to truncate a label toward zero, giving null on integer overflow."""
    return f"try_cast({label_col} AS INT)"


def _missing_columns() -> Column:
    return F.array_except(F.lit(list(LABELED_HEADER)), "header")
