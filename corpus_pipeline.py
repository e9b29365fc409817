"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except
the last preserve the input schema. Every stage accepts an empty DataFrame.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.execution import materialize
from tallyline.llm.decontamination import flag_contaminated
from tallyline.llm.near_duplicates import drop_near_duplicates
from tallyline.llm.packing import pack_documents
from tallyline.llm.quality_rules import apply_quality_rules
from tallyline.llm.queries import read_table
from tallyline.llm.secret_scan import redact_secrets
from tallyline.session import build_session
from tallyline.sources.folders import Folder

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 1024 * 1024

_STAGE_MANIFEST_FILE = "stage.json"


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop texts that are null, too short, repetitive or mostly boilerplate.

    Documents with no source are grouped as a single source. Duplicate rows are either all kept or all dropped.
    """
    _limit_arrow_batch_size(spark)
    valid_df = apply_quality_rules(_wrap_rows(docs, "text", "source")).filter("kept")
    return _update_char_counts(
        _unwrap_rows(
            valid_df.withColumn("row", F.col("row").withField("text", F.col("text")))
        )
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-ID row per group. Texts with no words are always kept."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the ``benchmark`` table, regardless of ID. Null texts are kept."""
    _limit_arrow_batch_size(spark)
    flagged_df = flag_contaminated(
        _wrap_rows(docs, "doc_id", "text"), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(flagged_df.filter("NOT contaminated"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null texts remain null."""
    return _update_char_counts(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their token IDs and positions in the training sequences.

    A null or empty text produces only the end token.
    """
    _limit_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df


def run_resumable(spark: SparkSession, sf_dir: str, output_dir: str) -> list[dict]:
    """Like ``run``, but save each stage's output under ``output_dir`` and skip stages already completed there.

    Returns the ``stage`` name, Parquet ``path`` and number of ``rows`` for each stage. Interrupted stages are rerun.
    The input must not change between runs; resuming with a different input directory raises ``ValueError``.
    """
    source_uri = Folder(spark, sf_dir).address()
    output_folder = Folder(spark, output_dir)
    df = read_table(spark, sf_dir, "documents")
    report = []
    for name, stage in STAGES:
        if name not in output_folder.published():
            with output_folder.publishing(name) as temp_folder:
                stage(spark, df, sf_dir).write.parquet(temp_folder.child("rows").path)
                temp_folder.write_json(_STAGE_MANIFEST_FILE, {"source": source_uri})
        stage_folder = output_folder.published()[name]
        if stage_folder.read_json(_STAGE_MANIFEST_FILE)["source"] != source_uri:
            raise ValueError(
                f"{output_dir} holds the results of other tables than {sf_dir}"
            )
        path = stage_folder.child("rows").path
        df = spark.read.parquet(path)
        report.append({"stage": name, "path": path, "rows": df.count()})
    return report


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the folder for the stages' results; give it again to resume",
    )
    args = parser.parse_args()
    print(
        json.dumps(
            run_resumable(build_session("corpus-pipeline"), args.data, args.out),
            indent=2,
        )
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    By default a batch can reach tens of megabytes, and both the JVM and the worker keep off-heap copies of it.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns, so operators cannot overwrite the originals."""
    return docs.select(*columns, F.struct("*").alias("row"))


def _unwrap_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
