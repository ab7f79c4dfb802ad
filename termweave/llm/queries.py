"""Ready jobs over a folder of tables: each takes the session and the folder and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import (benchmark_leaks, hidden_markov, main_text, mixing, near_copies, packing, personal_data, quality,
                           repeats, sharding, token_alignment, tokens)
from termweave.session import work_folder

SHARDS = 16


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    taken = mixing.words_taken(_table(spark, tables_dir, "documents"), SHARDS)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE))
    return found.select("doc_id", *map(count, personal_data.BASE), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, with shards of near-equal bytes."""
    sized = _table(spark, tables_dir, "documents").select(
        "doc_id", sharding.byte_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(sized, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in repeated passages, and a digest of the rest."""
    rest = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.link_near_copies(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each text under a model trained on six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return hidden_markov.score_documents(_table(spark, tables_dir, "documents"), held_out)


def benchmark_leaks_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the share of it they hold."""
    leaks = benchmark_leaks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return leaks.drop("_id", "_tag")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    texts = main_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def tokenizers_aligned(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document where the tokens of two vocabularies end together, and how common these links are."""
    sources = ((tokens.byte_level_bpe, tokens.tokenizer_file("byte_bpe_50k.json", tokenizer_dir)),
               (tokens.piece_bpe, tokens.tokenizer_file("piece_bpe_32k.model", tokenizer_dir)))
    aligned = token_alignment.align_tokenizers(_table(spark, tables_dir, "documents"), *sources)
    path = work_folder(spark, "alignments")
    aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), "links",
                   F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")).write.parquet(path)
    return token_alignment.weigh_links(spark.read.parquet(path), *sources).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens."""
    encoded = packing.encode_documents(_table(spark, tables_dir, "documents"),
                                       tokens.tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return packing.pack_examples(encoded, packing.Limits()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
