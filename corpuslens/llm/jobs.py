"""Jobs that run each operator on a collection's tables with production settings.

Input tables are read from ``<name>.parquet`` in the data directory: ``documents`` (doc_id, text,
source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url) and ``embeddings`` (vec_id,
embedding). Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import ensure_min_partitions
from corpuslens.llm.bpe import PACKED_ID_DTYPE, encode_and_decode
from corpuslens.llm.exact_search import top_inner_products
from corpuslens.llm.mixing import plan_mix, word_count
from corpuslens.llm.pretokens import tokenizer_path
from corpuslens.llm.secret_scan import PATTERN_KINDS, find_secrets
from corpuslens.llm.sharding import assign_shards
from corpuslens.llm.simhash import near_duplicate_groups
from corpuslens.llm.token_counts import count_tokens
from corpuslens.llm.toxicity import TOXICITY_THRESHOLD, fit_grammar, score_toxicity
from corpuslens.llm.toxicity_grammar import Grammar
from corpuslens.llm.tree_search import nearest_neighbours
from corpuslens.llm.url_filter import RULE_SCHEMA, apply_url_rules
from corpuslens.llm.vector_blocks import is_finite
from corpuslens.operators.frames import create_small_dataframe
from corpuslens.sources.tables import Tables

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_TOTAL = 1.5
MAX_EPOCHS = 2
N_SHARDS = 8
NEIGHBOURS = 10
QUERY_EVERY = 100
QUANTISATION_STEPS = 1024
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the collection with all of its columns."""
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        _read_texts(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_DIFFERING_BITS,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, train_toxicity_grammar(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_grammar(docs: DataFrame, data_dir: str) -> Grammar:
    """Fit the toxicity grammar on an 80% training split of the collection's labels."""
    return fit_grammar(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches by quantised inner product for every 100th embedding."""
    quantised = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * QUANTISATION_STEPS)
    )
    embeddings = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_finite(F.col("embedding")))
        .select("vec_id", quantised.alias("embedding"))
    )
    return top_inner_products(_select_queries(embeddings), embeddings, NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th embedding using a k-means tree."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(_select_queries(embeddings), embeddings, NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, and its source's target."""
    plan = plan_training_mix(read_table(spark, data_dir, "documents"))
    sampled_words = F.col("copies") * F.col("size")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5x the total word count, with at most two epochs per source."""
    return plan_mix(
        docs, SOURCE_WEIGHTS, word_count(F.col("text")), MIX_TOTAL, MAX_EPOCHS
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and decoded text."""
    return tokenized(_read_texts(spark, data_dir)).drop("ids")


def tokenized(docs: DataFrame) -> DataFrame:
    """Return each document's packed ``ids``, token count, and checksums of ids and decoded text."""
    return encode_and_decode(docs, tokenizer_path(ENCODING_TOKENIZER)).select(
        "doc_id",
        (F.length("ids") / PACKED_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts.

    A document's size is its UTF-8 length plus one separator byte. Null text is treated as empty
    and has checksum 0.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    shards = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        N_SHARDS,
        size=F.length(text_bytes) + 1,
        group=F.col("text"),
        text_crc32=F.crc32(text_bytes),
    )
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a checksum of pattern matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    """Flag a 20% holdout split of the ids. Null ids have no label and are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _select_queries(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
