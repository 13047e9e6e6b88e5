"""Count tokens per document. Python workers return only the counts, and no shuffle is required."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from leasemart.llm.batches import BATCH_BYTES, arrow_column
from leasemart.llm.tokenizing import worker_encoder


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add each text's UTF-8 `n_bytes` and its `n_tokens`, counted without BOS/EOS tokens, truncation or padding.

    Texts are tokenized in similarly sized batches of up to roughly `batch_bytes`. Long texts are split across batches
    only at boundaries the tokenizer never merges across, so counts are exact; a span with no such boundary is tokenized
    whole. Null or empty texts have zero tokens. All rows are preserved, including duplicates, and existing `n_bytes`
    and `n_tokens` columns are overwritten.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(worker_encoder(tokenizer_path).lengths(texts, batch_bytes))

    n_bytes = coalesce(octet_length(text_column), lit(0)).cast("long")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": arrow_column(docs, text_column, count_batch, "long"),
        }
    )
