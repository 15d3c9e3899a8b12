"""Predefined queries, each applying one operator to a full table in the ``sf_dir`` directory.

They return counts and digests instead of texts, so that runs are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm import recipes, tasks
from fleetlog.llm.alignment import TokenAlignment
from fleetlog.llm.decontamination import find_benchmark_contamination
from fleetlog.llm.jaccard_join import jaccard_components
from fleetlog.llm.line_dedup import remove_repeated_lines
from fleetlog.llm.neighbours import nearest_neighbours
from fleetlog.llm.pii import BASIC_KINDS, detect_pii
from fleetlog.llm.quality import score_quality
from fleetlog.llm.recipes import read_table
from fleetlog.llm.substring_dedup import remove_repeated_substrings
from fleetlog.llm.tokenization import decode_tokens, encode_texts
from fleetlog.llm.url_filter import apply_url_rules
from fleetlog.llm.warc import read_warc, write_warc
from fleetlog.sources import scratch


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize matching items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_contamination(
        docs, benchmark, recipes.BENCHMARK_WINDOW
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking those whose three-word shingles have Jaccard similarity >= 0.9."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard_components(docs, shingle_words=3, threshold=0.9)


def neighbour_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors.where(recipes.is_query_vector()), vectors, k=10)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after deduplicating long lines shared by five or more documents."""
    docs = read_table(spark, sf_dir, "documents")
    return remove_repeated_lines(docs, **recipes.LINE_DEDUP_OPTIONS).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once.

    ``has_repeated_passage`` also flags repeats of over 50 words that are shorter than 400 bytes.
    """
    docs = read_table(spark, sf_dir, "documents")
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_substrings(docs, length=400, passage_words=50).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("was_cut"),
        (F.size("passages") > 0).alias("has_repeated_passage"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's emails, IPs, cards and phone numbers, and list all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return detect_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASIC_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASIC_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, holding out 20% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(docs, recipes.build_quality_model(spark, sf_dir)).select(
        "doc_id",
        recipes.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= recipes.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the site rule or pattern that matched."""
    verdicts = apply_url_rules(
        read_table(spark, sf_dir, "pages"), recipes.SITE_RULES, recipes.GLOB_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating payloads, and read back each record's metadata."""
    warc_dir = scratch.new_scratch_path(spark)
    write_warc(read_table(spark, sf_dir, "pages"), warc_dir, min_revisit_bytes=0)
    return read_warc(spark, warc_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute document sampling rates that give languages and sources their target token shares."""
    rates = recipes.with_balanced_rates(
        read_table(spark, sf_dir, "documents"), sf_dir, keep_text=False
    )
    return rates.select(
        "doc_id", "source", "domain", "n_tokens", "rate", "copies", "totals.*"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""
    docs = tasks.repartition_if_small(read_table(spark, sf_dir, "documents"))
    bpe = recipes.load_byte_tokenizer()
    return decode_tokens(encode_texts(docs, bpe), bpe).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and measure corpus agreement."""
    docs = tasks.repartition_if_small(read_table(spark, sf_dir, "documents"))
    alignment = TokenAlignment(
        docs, recipes.load_byte_tokenizer(), recipes.load_piece_tokenizer()
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    grouped = (
        alignment.groups().withColumn("groups_sha256", digest).drop("groups", "doc_id")
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    joined = grouped.join(tasks.never_broadcast(alignment.agreement()), "row_id")
    return joined.select("doc_id", *count_cols, "groups_sha256", "n_group_links")
