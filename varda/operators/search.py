"""Text search over documents: a postings table, an index laid out by term, and any-term queries.

Tokens are maximal runs of Unicode letters or digits, lower-cased, without stemming
or stop words. The score of a document is the sum, over its fields and the distinct
query terms, of term count divided by the field's token count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varda.functions.text import tokens
from varda.sinks.warehouse import Warehouse

#: Partitions of an index; a term lies in one of them.
INDEX_BUCKETS = 64


def postings(df: DataFrame, id_col: str, fields: Mapping[str, Column]) -> DataFrame:
    """(id, field, term, term_count, field_tokens) for every term present in a field."""
    per_field = None
    for name, text in fields.items():
        part = df.select(F.col(id_col), F.lit(name).alias("field"), tokens(text).alias("_tokens"))
        per_field = part if per_field is None else per_field.unionByName(part)
    words = per_field.select(
        id_col, "field", F.size("_tokens").cast("long").alias("field_tokens"), F.explode("_tokens").alias("term")
    )
    return words.groupBy(id_col, "field", "term", "field_tokens").agg(
        F.count(F.lit(1)).alias("term_count")
    ).select(id_col, "field", "term", "term_count", "field_tokens")


def relevance(fields: Sequence[Column], query: str) -> Column:
    """Score of a row: in each field, the share of tokens that are query terms, summed.

    Shares have 20 decimal places and their sum 18, so equal scores tie. It depends on the row
    alone, so a search moves no text between tasks.
    """
    terms = F.array_distinct(tokens(F.lit(query)))
    total = F.lit(0).cast("decimal(30,20)")
    for text in fields:
        words = tokens(text)
        found = F.size(F.filter(words, lambda word: F.array_contains(terms, word)))
        share = found.cast("decimal(10,0)") / F.size(words).cast("decimal(19,0)")
        total = total + F.when(found > 0, share).otherwise(F.lit(0))
    return F.round(total, 18)


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(INDEX_BUCKETS)).cast("int")


def write_index(postings_table: DataFrame, warehouse: Warehouse, namespace: str, table: str) -> None:
    """Store postings in partitions by term, sorted, so that a search opens only those of its terms."""
    rows = postings_table.withColumn("bucket", _bucket(F.col("term"))).repartition("bucket")
    rows = rows.sortWithinPartitions("bucket", "term")
    rows.write.mode("overwrite").partitionBy("bucket").parquet(warehouse.path(namespace, table))


def search_index(warehouse: Warehouse, namespace: str, table: str, id_col: str, query: str) -> DataFrame:
    """Ids of documents that hold any term of ``query``, with the score that ``relevance`` gives (``exact``)."""
    spark = warehouse.spark
    terms = F.array_distinct(tokens(F.lit(query)))
    wanted = spark.range(1).select(F.explode(terms).alias("term")).select("term", _bucket(F.col("term")).alias("bucket")).collect()
    stored = spark.read.parquet(warehouse.path(namespace, table))
    found = stored.where(F.col("bucket").isin([r.bucket for r in wanted]) & F.col("term").isin([r.term for r in wanted]))
    fields = found.groupBy(id_col, "field").agg(F.sum("term_count").alias("n"), F.first("field_tokens").alias("words"))
    share = F.col("n").cast("decimal(10,0)") / F.col("words").cast("decimal(19,0)")
    total = F.sum(share.cast("decimal(30,20)")).cast("decimal(30,20)")
    return fields.groupBy(id_col).agg(F.round(total, 18).alias("exact"))
