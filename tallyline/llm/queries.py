"""Queries that run each operator with its production settings, given a Spark session and a data directory.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.execution import materialize
from tallyline.llm.decontamination import flag_contaminated
from tallyline.llm.html_extraction import extract_main_text
from tallyline.llm.language_id import identify_languages, learn_profiles
from tallyline.llm.near_duplicates import group_near_duplicates
from tallyline.llm.packing import pack_documents
from tallyline.llm.quality_classifier import (
    add_features,
    fit_discriminant,
    score_quality,
)
from tallyline.llm.quality_rules import apply_quality_rules
from tallyline.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from tallyline.llm.shingles import SimilaritySettings
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_declared_links,
    filter_urls,
)
from tallyline.sources.catalog import table_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, either directly by a rule or as an alias of a blocked page."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = filter_urls(
        pages.select("page_id", "url"), URL_RULES, extract_declared_links(pages)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and removed boilerplate counts, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the benchmark items each one matches."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "min_edits")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on all labeled documents outside the holdout set."""
    docs = add_features(read_table(spark, data_dir, "documents"))
    features = materialize(
        docs.select("doc_id", _is_held_out().alias("held_out"), "features"), "features"
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", F.col("quality").alias("label"))
        .distinct()
    )
    model = fit_discriminant(features.filter("NOT held_out").join(labels, "doc_id"))
    return score_quality(features, model).drop("features")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base rule match counts, a digest of those spans, and the spans of all secrets.

    Base rule spans cover the whole match, so an assignment's span runs from the name to the end of the value.
    """
    rules = [*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    docs = find_secrets(read_table(spark, data_dir, "documents"), rules)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and flag the one to keep in each cluster."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilaritySettings(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on all documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "templated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = pack_documents(read_table(spark, data_dir, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))
