"""From landed documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. Its result is
written to the shared work folder and read again, so a lost executor repeats
the work of one stage at most.

Ids may be null or repeated: stages tell documents apart by their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.llm import decontamination, ngram_join, packing, personal_data, quality_rules
from ratewatch.llm.tables import read
from ratewatch.llm.tokens import default_tokenizer
from ratewatch.work import WorkTables


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows (row_id, doc) of ``docs``, written so that the numbers stay, and their texts by number as doc_id."""
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc"))
    rows = WorkTables(spark, "numbered").write(rows, "rows")
    return rows, rows.select(F.col("row_id").alias("doc_id"), "doc.text")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; one without an id only if none has one."""
    rows, texts = numbered(spark, docs)
    groups = ngram_join.near_duplicates(texts).select(F.col("doc_id").alias("row_id"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    firsts = groups.join(rows.select("row_id", "doc.doc_id"), "row_id").groupBy("component_id").agg(F.min_by("row_id", order).alias("row_id"))
    return rows.join(firsts, "row_id", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    rows, texts = numbered(spark, docs)
    found = decontamination.contamination(texts, read(spark, data_dir, "benchmark")).where("contaminated")
    return rows.join(found.select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences; a sequence is its pieces' ids in order of offset."""
    return packing.pack(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def prepare(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The cleaned documents and their packed tokens, two tables in the shared work folder."""
    work = WorkTables(spark, "pipeline")
    docs = read(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        docs = work.write(stage(spark, docs, data_dir), f"stage{i}")
        work.drop(f"stage{i - 1}")
    _, pack_all = STAGES[-1]
    return docs, work.write(pack_all(spark, docs, data_dir), "sequences")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    _, sequences = prepare(spark, data_dir)
    return sequences
