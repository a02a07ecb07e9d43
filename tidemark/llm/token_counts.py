"""Token counts of documents, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.token_cache import encoder


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for each row of ``docs``.

    ``tokenizer_path`` is a file of the ``tokenizers`` library that every executor can read.
    Texts are encoded in batches of like bytes, long ones cut between words, and only the
    counts leave the workers. Null and empty texts have no bytes and no tokens. Other columns
    are not read. No rows give no rows.
    """
    @F.pandas_udf("long")
    def lengths(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(tokenizer_path)
        for batch in texts:
            yield pd.Series([len(x) // 4 for x in own.encode(batch)], dtype="int64")

    n = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).alias("id"), n.alias("n_bytes"), lengths(text_col).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
