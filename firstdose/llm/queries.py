"""Queries that run the corpus operators over the full tables in a folder, using the ``recipe`` settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from firstdose.llm import bpe, recipe
from firstdose.llm.corpus import read_table
from firstdose.llm.decision_list import DecisionList
from firstdose.llm.digests import member_digests
from firstdose.llm.divergence import SourceProfiles
from firstdose.llm.imatch import Lexicon, fingerprint_similarity, hash_terms
from firstdose.llm.licences import scan_licences
from firstdose.llm.mixing import plan_mix
from firstdose.llm.packing import file_order, pack
from firstdose.llm.prefix_trie import PrefixTrie
from firstdose.llm.pseudonyms import pseudonymise
from firstdose.llm.rule_ensemble import RuleEnsemble
from firstdose.llm.rules import is_held_out
from firstdose.llm.simhash import near_duplicate_groups
from firstdose.llm.token_counts import longest_prefix_within, prefix_token_counts
from firstdose.llm.vocabularies import resolve_tokenizer_path
from firstdose.llm.warc import read_archives, write_archives
from firstdose.sources.workspace import new_work_folder


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack the documents in file order and add an ``ids_crc32`` checksum to each piece."""
    tokenizer = resolve_tokenizer_path(recipe.PACKING_TOKENIZER)
    length = recipe.SEQUENCE_LENGTH
    end_id = recipe.END_OF_DOCUMENT_ID
    pieces = pack(
        docs, tokenizer, length=length, end_id=end_id, section=file_order(docs)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_position",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_with_checksums(read_table(spark, folder, "documents")).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, recipe.SOURCE_WEIGHTS, max_epochs=recipe.MAX_EPOCHS).report()


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = near_duplicate_groups(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known licences that each document matches or contains, and their most restrictive terms."""
    return scan_licences(read_table(spark, folder, "documents"))


def fingerprint_report(versions: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Fingerprint each text and its edited version, and report its similarity to that version and to the next text.

    ``versions`` holds documents from ``with_successors``, with their ``hash_terms`` as ``terms`` and the ``edited``
    text. Each input row produces one output row, and other columns are dropped.
    """
    terms = {
        "fingerprint": col("terms"),
        "edited_fingerprint": hash_terms("edited"),
        "next": col("next_terms"),
    }
    metadata = {
        "n_chars": F.length("text").cast("bigint"),
        "edited_sha256": sha2("edited", 256),
    }
    projected = versions.withColumns(metadata | terms).select(
        "doc_id", *metadata, *terms
    )
    fingerprinted = lexicon.with_fingerprints(
        projected, {name: col(name) for name in terms}
    )
    similarities = {
        "near_edited": fingerprint_similarity("fingerprint", "edited_fingerprint"),
        "near_next": fingerprint_similarity("fingerprint", "next"),
    }
    return fingerprinted.withColumns(similarities).drop("next")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality with a rule ensemble trained without ``held_out`` labels."""
    docs = read_table(spark, folder, "documents")
    scores = RuleEnsemble.learn(docs, recipe.training_labels(spark, folder)).scores(
        docs
    )
    predicted = (col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and a decision list trained on the labels."""
    docs = read_table(spark, folder, "documents")
    return DecisionList.learn(docs, recipe.training_labels(spark, folder)).verdicts(
        docs
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text, with the number and kinds of PII values replaced."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    pseudonymised = pseudonymise(
        texts, recipe.pseudonym_key(texts), kinds_column="replaced"
    )
    return pseudonymised.withColumn("n_replaced", size("replaced"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, with duplicate payloads as revisit records, then read back and list each page."""
    pages = read_table(spark, folder, "pages")
    path = new_work_folder(spark, "archives")
    write_archives(pages, path)
    archives = read_archives(spark, path).stored(content=False)
    gap = archives.gaps.first()
    if gap is not None:
        raise OSError(f"a new archive is damaged: {gap}")
    page_id, refers_to = (
        col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    return archives.captures().select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to, "url"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, flag those over the context limit, and count the code points that fit."""
    counts = prefix_token_counts(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(recipe.COUNTING_MODEL),
    )
    over_limit = (col("n_tokens") > recipe.CONTEXT_LIMIT).alias("over_limit")
    chars_in_limit = longest_prefix_within("prefix_tokens", recipe.CONTEXT_LIMIT).alias(
        "chars_in_limit"
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, chars_in_limit)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of the token ids and the decoded text."""
    tokenizer = resolve_tokenizer_path(recipe.ENCODING_TOKENIZER)
    decoded = bpe.encode(
        read_table(spark, folder, "documents"), tokenizer, round_trip=True
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report word divergence between same-language sources (``pair`` rows) and their distinctive terms (``term`` rows)."""
    profiles = SourceProfiles.of(
        read_table(spark, folder, "documents"), min_docs=recipe.MIN_TERM_DOCUMENTS
    )

    def to_report_rows(df: DataFrame, part_name: str, item_column: str) -> DataFrame:
        renamed = df.withColumnsRenamed({item_column: "item", "divergence": "value"})
        return renamed.select(
            "lang", "source", lit(part_name).alias("part"), "item", "value", "rank"
        )

    terms = profiles.telling_terms(recipe.NUM_DISTINCTIVE_TERMS)
    return to_report_rows(profiles.divergences(), "pair", "other").union(
        to_report_rows(terms, "term", "term")
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes with ``ends_sha256``, a digest of the ids of the conversations ending at each node."""
    end_digests = member_digests(trie.ends(), "node", "conv_id").hint("merge")
    digest = coalesce("digest", sha2(lit(""), 256))
    return (
        trie.nodes()
        .join(end_digests, "node", "left")
        .withColumn("ends_sha256", digest)
        .drop("node", "digest")
    )
