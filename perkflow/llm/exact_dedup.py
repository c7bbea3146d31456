"""Exact deduplication through content-defined chunk recipes.

Texts are compared with every run of ASCII white space read as one space. Each
text is cut where its content says so (a sentence end, once a chunk is long
enough), so equal texts have equal chunks and a long document is never moved
whole. The chunk dictionary proves the short chunk identifiers: it holds each
distinct chunk once and names identifiers that stand for more than one chunk,
which are then replaced by the chunk's SHA-256. Documents are equal when their
ordered identifier lists (recipes) are.

Defined results: a null text counts as empty, and empty texts equal each other.
A null id loses against any other id of its group. Of equal texts that share the
smallest id, one stays. Rows that share both id and text are judged alike, and
the filter leaves one of them. An empty table gives an empty result. Columns other than id and text are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.llm.tables import keep_judged, row_rank, written_table

# A run of white space other than a single space; single spaces need no change.
_SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# A chunk ends at a sentence end after 1,000 characters, or after 16,000 at the latest.
_CHUNK = r"(?s).{1000,16000}?[.!?](?= )|.{1,16000}"


def normalised_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")


def content_chunks(text: Column) -> Column:
    """The text cut into chunks at content-defined places; joined, they give the text back."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def ambiguous_identifiers(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row with the chunk identifiers that stand for more than one distinct chunk.

    Each distinct chunk is moved once, whatever the number of its copies. The
    expected size of the list is the number of 64-bit hash collisions, so about
    zero for billions of chunks.
    """
    dictionary = (texts.select(F.explode(content_chunks(F.col(text_col))).alias("chunk"))
                  .select(F.xxhash64("chunk").alias("chunk_id"), "chunk").distinct())
    return (dictionary.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("texts"))
            .where("texts > 1").agg(F.collect_list("chunk_id").alias("ids")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256, text_hash``.

    ``keep_id`` is the smallest id among documents of equal text, the one that
    stays; ``text_sha256`` is the digest of the normalised text. ``text_hash``, of
    the text as it is, tells rows apart that share an id.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        normalised_text(F.col(text_col)).alias("text"))
    ambiguous = ambiguous_identifiers(texts).scalar()

    def identifier(chunk: Column) -> Column:
        short = F.xxhash64(chunk)
        return F.when(F.array_contains(F.col("ambiguous"), short), F.sha2(chunk, 256)).otherwise(F.hex(short))

    recipes = (texts.withColumn("ambiguous", ambiguous)
               .select("doc_id", "text_hash", F.sha2("text", 256).alias("text_sha256"),
                       F.concat_ws("-", F.transform(content_chunks(F.col("text")), identifier)).alias("recipe")))
    recipes = written_table(recipes, "recipes")
    # Only texts with copies have a group to look up. The groups are written, so that the join
    # stands apart from their aggregation and adaptive execution can split a text with many copies.
    groups = written_table(recipes.groupBy("recipe").agg(F.min(row_rank()).alias("first"), F.count(F.lit(1)).alias("group_size"))
                           .where("group_size > 1"), "copied-texts")
    copied = F.col("group_size").isNotNull()
    return (recipes.join(groups, "recipe", "left")
            .select("doc_id", F.when(copied, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (~copied | (row_rank() == F.col("first"))).alias("kept"), "text_sha256", "text_hash"))


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text, that of the smallest id."""
    return keep_judged(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)
