"""Compute exact token counts without materializing tokens, using a tokenizer compiled into a counting transducer.

Each task splits its texts into short chunks, maps each chunk's entry state to an exit state and token count, and
composes these mappings with a parallel scan. One very long text therefore parallelizes as well as many short ones. No
shuffle is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from reelwise.llm.corpus import read_tokenizer
from reelwise.llm.kernels.transducer import Transducer
from reelwise.llm.tasks import (
    make_block_udf,
    broadcast_with_worker_cache,
    to_utf8_bytes,
)

# The transducer is only reset between blocks, so keep blocks small to limit how many states each one can add.
BLOCK_BYTES = 1 << 19


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, the UTF-8 length, and ``n_tokens``, matching the count from the ``tokenizers`` library.

    No BOS or EOS token is added, and a special token's string inside a text counts as that token. Both counts are 0 for
    null and empty texts. Only the text column is read, and duplicate rows get the same counts. Existing columns with
    the output names are overwritten. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    get_transducer = broadcast_with_worker_cache(
        spark, Transducer, read_tokenizer(tokenizer_path)
    )
    count_udf = make_block_udf(
        spark,
        lambda texts: get_transducer().count_tokens(texts.to_pylist()),
        "bigint",
        BLOCK_BYTES,
    )
    n_bytes = coalesce(octet_length(text_col), lit(0)).cast("bigint")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": count_udf(to_utf8_bytes(make_valid_utf8(text_col))),
        }
    )
