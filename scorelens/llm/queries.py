"""Each corpus operator applied to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm import (
    decontamination, languages, licenses, mixing, near_duplicates, personal_data, quality,
    search, substrings, toxicity, url_filter, whitening,
)
from scorelens.llm.common import write_table
from scorelens.sources.tables import read_table


# Rules for hosts and paths; the longest that fits a URL decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Parts of host names that mark a host as unwanted.
UNWANTED_HOST_TERMS = ("ads", "adult", "bets", "casino", "pills", "spam")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth
    embedding, on components in whole 256ths."""
    rows = read_table(spark, folder, "embeddings")
    rows = rows.select("vec_id", search.quantized("embedding").alias("vector"))
    return search.top_k(rows, F.col("vec_id") % 50 == 0, k=5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed: by the rules, and otherwise by
    whether its host carries an unwanted term."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.hosts_with_terms(pages, UNWANTED_HOST_TERMS))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once every byte inside a repeated string
    of 100 bytes is gone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = substrings.remove_repeats(docs, length=100)
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is set aside from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four
    fifths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_on_sample(docs, labels.where(~_held_out(5, 0)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from three quarters of the
    documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.fit_on_sample(docs.where(~_held_out(4, 2)))
    labelled = languages.label_languages(docs, model).withColumn("main", languages.main_language())
    return labelled.select("doc_id", _held_out(4, 2).alias("held_out"), F.col("main.lang").alias("lang_pred"),
                           F.col("main.score").alias("score"), "runs")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document: their names, and where they stand."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"), "notices")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and places of what the patterns
    find, and all spans with those that the tagger adds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_on_sample(docs))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")

    counts = [F.size(F.filter("base", lambda s: s.kind == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the corpus's own size takes,
    with sources weighted 1, 2, 3 in turn and at most three repetitions."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document, on shingles of two words at
    a similarity of 0.8; the first document of a class is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    classes = near_duplicates.near_duplicate_classes(docs, shingle=2, threshold=80)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words lie inside 13-word windows of
    benchmark items, and which items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    items = read_table(spark, folder, "benchmark").select("item_id", "text")
    found = decontamination.benchmark_overlap(docs, items)
    listed = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every usable embedding, one row
    each, with how far the vector lies from the mean and what each component
    explains of the variance."""
    rows = read_table(spark, folder, "embeddings")
    rows = write_table(rows.select("vec_id", whitening.whole_vectors("embedding").alias("x")).where("x is not null"),
                       "whole-vectors")
    model = whitening.fit_whitening(rows, "x", components=32)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    error = whitening.identity_error(rows, "x", model)
    explained = F.array(*[F.lit(float(v / model.total) if model.total else 0.0) for v in model.variances])
    found = whitening.whiten_vectors(rows, "x", model).select(
        "vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                        "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                        F.lit(error).alias("identity_error"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from preferences between
    the labelled ones of three quarters of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~_held_out(4, 2))
    model = quality.fit_on_sample(docs, labels)
    return quality.score_quality(docs, model, quality.share_of_bad(labels), cut=0.7).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
