"""Cleans a folder's documents for language-model training and mixes them.

STAGES are applied in order.  Each reads what its predecessor kept and returns
documents with the same columns; the last returns the rows of the mix.  Documents
need `doc_id`, `text` and `source` and can have any other columns.  Rows stand for
themselves: null and repeated ids are kept apart.  Null and empty texts pass all
stages but the mix, which takes nothing of them.  `run`
writes every stage's result to the shared working folder, so a stage's work is
done once and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm import decontamination, mixing, near_duplicates, personal_data, toxicity
from scorelens.llm.common import with_row_key, write_table
from scorelens.sources.tables import read_table


# Columns that stages work on.
KNOWN = ("doc_id", "text", "source", "n_chars")


def _known(docs: DataFrame) -> DataFrame:
    """`docs` with numbers for the names of other columns, which then can't clash
    with those that operators add."""
    return docs.toDF(*[c if c in KNOWN else f"other_{i}" for i, c in enumerate(docs.columns)])


def _named(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` from `rows`, under their own names."""
    return rows.select(*_known(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    rows = _known(docs)
    model = toxicity.fit_on_sample(rows, labels)
    return _named(toxicity.score_toxicity(rows, model).where("score < 0.5"), docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates (five-word shingles,
    similarity 0.8): the one with the smallest id, null last."""
    rows = with_row_key(_known(docs), "doc_key")
    classes = near_duplicates.near_duplicate_classes(rows.select("doc_key", "text"), id_col="doc_key")
    shared = write_table(classes.join(classes.where("doc_key <> component_id").select("component_id").distinct(),
                                      "component_id", "left_semi").select("doc_key", "component_id"), "shared-classes")
    members = shared.join(rows.select("doc_key", "doc_id"), "doc_key")
    first = members.groupBy("component_id").agg(
        F.min_by("doc_key", F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("doc_key"))
    others = shared.join(first, ["component_id", "doc_key"], "left_anti").select("doc_key")
    return _named(rows.join(others, "doc_key", "left_anti"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    items = read_table(spark, sf_dir, "benchmark")
    rows = with_row_key(_known(docs), "doc_key")
    found = decontamination.benchmark_overlap(rows.select("doc_key", "text"), items, id_col="doc_key")
    bad = found.where(decontamination.contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_key")
    return _named(rows.join(bad, "doc_key", "left_anti"), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    rows = _known(docs)
    masked = personal_data.mask_personal_data(rows, personal_data.fit_on_sample(rows))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _named(masked, docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: sources weighted 1, 2, 3 in turn, each document at
    most three times, one row per repetition."""
    rows = _known(docs)
    others = [c for c in rows.columns if c not in ("doc_id", "source")]
    mixed = mixing.mix_sources(rows, mixing.cyclic_weights(rows), max_epochs=3, keep=others)
    return _named(mixing.repeat_documents(mixed), docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
