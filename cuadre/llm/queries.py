"""The corpus operators applied to whole tables, one function for each job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm import alignment, language_model, lexical_search, line_dedup, mixing, near_text, near_vectors, packing, personal_data, quality, subwords, toxicity, url_rules


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that decide."""
    return quality.quality_report(_table(spark, folder, "documents"))


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once lines found in ten documents or more are gone."""
    report = line_dedup.line_report(_table(spark, folder, "documents"))
    return report.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document."""
    docs = _table(spark, folder, "documents")
    plan = mixing.mix_plan(docs, mixing.cyclic_weights(docs, (5, 2, 1)))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by runs of two words."""
    found = near_text.near_duplicates(_table(spark, folder, "documents"), width=2)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def subword_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces under merge dropout, and whether they decode to its text."""
    found = subwords.decode_documents(subwords.encode_documents(_table(spark, folder, "documents")))
    return found.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is to a language model that learns from six in seven documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.fit_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic, to a model that learns from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each text holds personal data, or words that give it away."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    matched = F.filter("spans", lambda s: s["rank"] < len(personal_data.PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in personal_data.PATTERNS), F.sha2(listed(matched), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near neighbours each embedding has, and the group they form."""
    found = near_vectors.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


#: Sites to take or leave whatever the labels say.
SITE_RULES = [url_rules.SiteRule("allow", "com", "/"), url_rules.SiteRule("block", "example.com", "/en/"), url_rules.SiteRule("allow", "www.example.com", "/en/"),
              url_rules.SiteRule("block", "net", "/es/"), url_rules.SiteRule("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take by their URL; a page's label is that of the document whose number its path holds."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    number = F.expr(r"try_cast(regexp_extract(url, '://[^/?#]*/[^?#]*?([0-9]+)', 1) as long)")
    mined = url_rules.mine_rules(pages.withColumn("doc_id", number).join(labels, "doc_id").select("url", "unwanted"))
    return url_rules.judge_urls(pages, SITE_RULES, mined)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each text."""
    found = alignment.align_tokens(_table(spark, folder, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item by their words, to find leaked items."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).withColumnRenamed("query_id", "item_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens that hold all sources in proportion."""
    found = packing.pack_documents(_table(spark, folder, "documents"))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
