"""Main content extraction from web pages using composite text density.

Each DOM node is scored by its link-adjusted characters per tag and by the sum of its children's densities. The subtree
with the highest sum is selected as the article. The minimum density on the path from it to the body is the threshold
for including other subtrees. Pages are independent, so there is no shuffle and a task holds one DOM tree at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from reelwise.llm.kernels.text_density import main_text
from reelwise.llm.tasks import make_block_udf


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add each page's article text as ``text_col``, overwriting any existing column of that name.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, runs of ASCII whitespace collapse to one space, and blocks are joined by a space.

    Null or empty HTML and pages without an article yield an empty string. Malformed markup is repaired, page length
    and nesting depth are unlimited, and ties in density sum go to the earlier subtree. Only ``html_col`` is read,
    duplicate rows get the same result, and empty input returns no rows.
    """
    extract_udf = make_block_udf(
        pages.sparkSession,
        lambda block: list(map(main_text, block.to_pylist())),
        "string",
    )
    return pages.withColumn(text_col, extract_udf(make_valid_utf8(html_col)))
