"""One function per corpus job: ``(spark, tables_dir)`` to a DataFrame over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.llm import bpe, language, toxicity
from tatami.llm.decontaminate import contaminated
from tatami.llm.licenses import scan_licenses
from tatami.llm.lines import drop_boilerplate
from tatami.llm.nearest import nearest
from tatami.llm.ngram_join import near_duplicates
from tatami.llm.phrases import collocations
from tatami.llm.private import KINDS, find_private, fit_finder, sample_contexts
from tatami.llm.repeats import remove_repeats
from tatami.llm.scoring import score_texts
from tatami.sources.tables import read_table


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: a fold of the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without byte strings of 400 bytes that occur elsewhere."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE tokens, and of what they decode to."""
    ranks = bpe.read_ranks()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, ranks, packed=True)
    return coded.select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", top=20)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_language(docs.where(~_held_out(5, 0)))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "rejected")


def boilerplate_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items or near copies of them, with place and similarity."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under models of six sevenths of the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, ~_held_out(7, 2)).withColumn("held_out", _held_out(7, 2))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(4, 2))
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels))
    scored = toxicity.score_toxicity(docs, model, "score")
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, with their place and how they differ from the usual wording."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of strict finds, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_private(docs, fit_finder(sample_contexts(docs)))
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most often against chance."""
    return collocations(read_table(spark, tables_dir, "documents"), least=100, top=2000)
