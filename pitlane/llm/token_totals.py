"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Every change to the corpus is a signed amount: a new document adds its tokens,
a deleted one takes them away, a recount adds the difference.  Totals are sums,
so a batch is reduced to one row per group before it is stored, and reading adds
up the batches.  A batch has a folder of its own, named after it, so committing
it again replaces it or leaves it alone, and never counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tokens import byte_bpe

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def token_count(text: str, tokenizer: str):
    """Column with the number of tokens of each whole text, NULL counting as empty."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = byte_bpe(tokenizer)
        for texts in batches:
            yield pd.Series([len(ids) // 4 for ids in bpe.encode(texts)], dtype="int64")

    return count(text)


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows for documents that leave (``before``) and enter (``after``) the totals.

    Both have ``source, lang, tokenizer, n_tokens``.  A revised count is its old row
    in ``before`` and its new one in ``after``.
    """
    signed = [df.select(*GROUP, F.lit(sign).cast("long").alias("n_docs"), (sign * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("n_tokens")) for df, sign in ((before, -1), (after, 1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].union(signed[1])


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def commit(deltas: DataFrame, path: str, batch: str) -> bool:
    """Store a batch of signed rows under its name; False if it had been committed before.

    A batch counts once its folder holds ``_SUCCESS``.  One that was interrupted
    is written anew.
    """
    folder = f"{path}/batch={batch}"
    if _committed(deltas.sparkSession, folder):
        return False
    summed = deltas.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    summed.write.mode("overwrite").parquet(folder)
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Current ``source, lang, tokenizer, n_docs, n_tokens``; groups without documents are left out.

    NULL sources and languages form groups of their own.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    listing = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [str(x.getPath()) for x in listing.listStatus(root)] if listing.exists(root) else []
    batches = [x for x in folders if _committed(spark, x)]
    rows = spark.read.schema(SCHEMA).parquet(*batches) if batches else spark.createDataFrame([], SCHEMA)
    summed = rows.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return summed.where("n_docs <> 0 or n_tokens <> 0")
