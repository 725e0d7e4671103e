"""Exact token-length histogram, and what every context limit would keep of the corpus.

Documents are counted by encoded length, which leaves one row per distinct length. Suffix sums
over those rows then answer, for any limit, how many documents exceed it and how many tokens
remain if longer ones are truncated. No document is read twice, whatever the number of limits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.llm.bytepairs import encode
from lapidary.session import ensure_checkpoint_dir

#: Lengths in one block of the suffix sums; blocks are summed first, so that no task reads all lengths.
BLOCK = 1024


def histogram(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``length`` (tokens of a whole text; null and empty have 0) and ``n_docs``. Repeated rows count each time."""
    return encode(df.select(text), ranks_path, text).groupBy((F.length("ids") / 4).cast("long").alias("length")).agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(lengths: DataFrame) -> DataFrame:
    """For each distinct length, taken as a context limit, what the whole corpus keeps.

    ``n_docs`` and ``n_tokens`` of that very length; ``docs_over``, the longer documents; ``tokens_kept``,
    all tokens after each document is cut to the limit; ``tokens_total``; and ``quantile``, the share of
    documents no longer than the limit.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    lengths = lengths.checkpoint()  # read twice below, and far smaller than the texts behind it
    rows = lengths.withColumns({"n_tokens": F.col("length") * F.col("n_docs"), "_block": F.floor(F.col("length") / BLOCK)})
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("_block").agg(F.sum("n_docs").alias("_docs"), F.sum("n_tokens").alias("_tokens")).select(
        "_block",
        F.coalesce(F.sum("_docs").over(longer), F.lit(0)).alias("_docs_after"),
        F.coalesce(F.sum("_tokens").over(longer), F.lit(0)).alias("_tokens_after"),
        F.sum("_docs").over(Window.partitionBy()).alias("_all_docs"),
        F.sum("_tokens").over(Window.partitionBy()).alias("tokens_total"),
    )
    within = Window.partitionBy("_block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.join(blocks, "_block").withColumns({
        "docs_over": F.coalesce(F.sum("n_docs").over(within), F.lit(0)) + F.col("_docs_after"),
        "_tokens_over": F.coalesce(F.sum("n_tokens").over(within), F.lit(0)) + F.col("_tokens_after"),
    })
    return out.select(
        "length", "n_docs", "n_tokens", "docs_over",
        (F.col("tokens_total") - F.col("_tokens_over") + F.col("docs_over") * F.col("length")).alias("tokens_kept"),
        "tokens_total",
        (1 - F.col("docs_over") / F.col("_all_docs")).alias("quantile"),
    )


def document_context_limits(spark, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token lengths of all documents and what each context limit keeps of them.

    ``ranks_path`` defaults to the multilingual ranks in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return context_limits(histogram(spark.read.parquet(f"{tables_dir}/documents.parquet"), path))
