"""Training-data jobs. Each job takes a SparkSession and its input and output directories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    size,
    struct,
)

from claimtide.llm import (
    classifier,
    licences,
    neighbours,
    packing,
    revisits,
    rules,
    simhash,
    urls,
    warc,
)
from claimtide.llm.licence_texts import read_licences, build_standard_digests
from claimtide.llm.pieces import PieceCodec, PieceModel
from claimtide.llm.tables import read_corpus
from claimtide.llm.token_counts import TokenCountCache, count_tokens
from claimtide.llm.tokenizing import Tokenizer, tokenizer_path
from claimtide.session import materialize_as_parquet
from claimtide.sources.catalog import resolve_target

N_NEIGHBOURS = 20
QUERY_STRIDE = 20
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
NEAR_DUPLICATE_CONFIG = simhash.SimHashConfig(shingle_words=3, radius=3)
QUALITY_THRESHOLD = 0.7

# The default URL rules, as (verdict, host, path).
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors_df = materialize_as_parquet(
        neighbours.get_valid_vectors(read_corpus(spark, source, "embeddings"))
    )
    index = neighbours.build_index(vectors_df)
    queries_df = vectors_df.filter(col("id") % QUERY_STRIDE == 0)
    search_depth = neighbours.tune_search_depth(index, queries_df, N_NEIGHBOURS)
    return neighbours.search(
        index, queries_df, N_NEIGHBOURS, search_depth
    ).withColumnRenamed("id", "vec_id")


def sentence_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    codec = PieceCodec(
        spark, PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    )
    encoded_df = read_corpus(spark, source, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return encoded_df.select(
        "doc_id", size("coded.ids").cast("bigint").alias("n_tokens"), "coded.*"
    )


def url_verdicts(
    spark: SparkSession, source: str, rule_dir: str | None = None
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule. Unmatched pages are allowed.

    If ``rule_dir`` is given, its rule lists replace the default rules.
    """
    if rule_dir:
        rules_df = urls.read_rules(spark, rule_dir)
    else:
        rules_df = spark.range(1).select(
            inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
        )
    return urls.apply_url_rules(
        read_corpus(spark, source, "pages"), rules_df.toDF("verdict", "host", "path")
    )


def simhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its exact and near duplicates."""
    duplicates_df = simhash.find_near_duplicates(
        read_corpus(spark, source, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return duplicates_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(
    spark: SparkSession, source: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training.

    If ``model_dir`` is given, the model is loaded from there and the source does not need labels.
    """
    model = (
        classifier.load(spark, model_dir)
        if model_dir
        else train_quality_model(spark, source)
    )
    score = classifier.score(model, quality_inputs()).alias("score")
    scored_df = read_corpus(spark, source, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_training(spark: SparkSession, source: str, model_dir: str) -> DataFrame:
    """Train the classifier, save it to ``model_dir`` and return its confusion matrix on the held-out documents."""
    classifier.save(spark, train_quality_model(spark, source), model_dir)
    labels_df = read_corpus(spark, source, "labels").filter(
        _is_held_out() & col("quality").isin(0, 1)
    )
    predictions_df = (
        quality_scores(spark, source, model_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
        .distinct()
    )
    evaluation_df = predictions_df.join(
        labels_df.select("doc_id", "quality").distinct(), "doc_id"
    )
    return evaluation_df.groupBy("quality", "predicted").agg(
        count("*").alias("n_documents")
    )


def train_quality_model(spark: SparkSession, source: str) -> classifier.QualityModel:
    """Train the classifier on the source's labels, excluding the 25% held-out split."""
    train_labels_df = read_corpus(spark, source, "labels").filter(~_is_held_out())
    return classifier.fit(
        read_corpus(spark, source, "documents"), train_labels_df, quality_inputs()
    )


def quality_inputs() -> classifier.FeatureInputs:
    """Return the classifier's inputs: the text and its size. Scores must not depend on language or source."""
    return classifier.FeatureInputs("text", [classifier.size_class("text")])


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def quality_rules(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each document's metrics and failed rules to the rule ledger, then apply the standard policy.

    The impact of each rule under each policy is written alongside the ledger, to ``corpus/rule_ablations``.
    """
    corpus_dir = f"{resolve_target(spark, target)}/corpus"
    ledger_df = rules.overwrite_table(
        rules.evaluate(read_corpus(spark, source, "documents")),
        f"{corpus_dir}/rule_ledger",
    )
    rules.overwrite_table(
        rules.compute_ablations(ledger_df), f"{corpus_dir}/rule_ablations"
    )
    return _get_rule_verdicts(ledger_df, rules.STANDARD)


def policy_verdicts(spark: SparkSession, target: str, policy: str) -> DataFrame:
    """Apply ``policy`` to the ledger that ``quality_rules`` wrote to ``target``, without rereading the documents."""
    return _get_rule_verdicts(
        rules.load(spark, f"{target}/corpus/rule_ledger"), rules.get_policy(policy)
    )


def _get_rule_verdicts(ledger_df: DataFrame, policy: rules.Policy) -> DataFrame:
    return rules.apply_policy(ledger_df, policy).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rules.BASE.keeps(col("failure_bits"))).alias("base_failed"),
        "kept",
        "policy",
        "failure_bits",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def archive_revisits(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each revisit record in the WARC files at ``source`` to the earlier response it refers to."""
    return revisits.resolve_revisits(
        warc.parse_records(warc.read_archives(spark, source))
    )


def licence_scan(
    spark: SparkSession, source: str, licence_dir: str | None = None
) -> DataFrame:
    """Detect full-text licence matches and embedded notices, using the standard licences and any in ``licence_dir``."""
    known_digests_df = build_standard_digests(spark)
    if licence_dir:
        known_digests_df = known_digests_df.union(
            licences.compute_licence_digests(read_licences(spark, licence_dir))
        )
    return licences.detect_licences(
        read_corpus(spark, source, "documents"), known_digests_df
    )


def sequence_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into 2048-token training sequences."""
    return packing_plan(read_corpus(spark, source, "documents"), tokenizer_dir)


def training_sequences(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packed training sequences, with their token ids and the start offset of each chunk."""
    tokenizer = Tokenizer(spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    chunks_df = packing.tokenize_and_chunk(
        read_corpus(spark, source, "documents"),
        tokenizer,
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    return packing.assemble_sequences(
        packing.pack_sequences(chunks_df, SEQUENCE_LENGTH)
    )


def packing_plan(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum instead of its token ids."""
    tokenizer = Tokenizer(
        documents_df.sparkSession, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    chunks_df = packing.tokenize_and_chunk(
        documents_df, tokenizer, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def token_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens. Counts are cached in ``target``, so only new content is tokenized."""
    tokenizer = Tokenizer(spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    cache = TokenCountCache(
        spark, f"{resolve_target(spark, target)}/corpus/token_counts"
    )
    counts_df = count_tokens(read_corpus(spark, source, "documents"), tokenizer, cache)
    return counts_df.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)
