"""Detect license notices in documents by patience alignment against templates. Requires no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from reelwise.llm.kernels.patience import LicenseScanner
from reelwise.llm.license_templates import TEMPLATES
from reelwise.llm.tasks import (
    make_block_udf,
    broadcast_with_worker_cache,
    to_utf8_bytes,
)

MIN_COVERAGE = 0.9
MATCHES_TYPE = "array<struct<license: string, coverage: double, n_aligned: int, start: int, end: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``matches`` column, sorted best first, and the ``license`` and ``coverage`` of the best match.

    ``templates`` are ``(license, notice text)`` pairs. Coverage is the fraction of a template's words that align, in
    order, with a passage at most 1.5 times its length. ASCII case and punctuation are ignored. At the default
    coverage, a notice of fewer than ten words must match in full, because such licenses can differ by a single word.
    Each match reports its passage as UTF-8 byte offsets. When matches overlap, the one with more aligned words is
    kept, with ties broken by shorter passage and then by license name.

    Null or empty texts, and texts without a notice, get no matches, a null license and a coverage of 0. Only
    ``text_col`` is read, duplicate rows get identical results, existing columns with the output names are overwritten,
    and empty input returns an empty DataFrame.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The coverage must be above 0 and at most 1.")
    get_scanner = broadcast_with_worker_cache(
        docs.sparkSession,
        partial(LicenseScanner, min_coverage=min_coverage),
        list(templates),
    )
    scan_udf = make_block_udf(
        docs.sparkSession,
        lambda texts: get_scanner().scan(texts.to_pylist()),
        MATCHES_TYPE,
    )
    best_match = get("matches", 0)
    summary_cols = {
        "license": best_match["license"],
        "coverage": coalesce(best_match["coverage"], lit(0.0)),
    }
    return docs.withColumn("matches", scan_udf(to_utf8_bytes(text_col))).withColumns(
        summary_cols
    )
