"""Extract the main text of web pages, removing menus, adverts, notices, comments and markup."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length

from loadlens.llm.common.batches import sanitize_utf8, with_computed_columns
from loadlens.llm.common.frames import bounded_sample
from loadlens.llm.extraction.blocks import ARTICLE, extract_leaf_blocks
from loadlens.llm.extraction.field import Extractor, train_extractor
from loadlens.llm.extraction.layouts import generate_synthetic_pages

NUM_SYNTHETIC_PAGES = 500


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 200, max_page_bytes: int = 200_000
) -> Extractor:
    """Train on rows of ``html`` and main ``text`` (one block per line), plus `generate_synthetic_pages`.

    Samples at most ``max_pages`` rows, then drops pages larger than ``max_page_bytes``.
    If ``text`` is null, labels are derived from the page's article markup, when present.
    """
    sanitized_df = labelled_df.select(
        sanitize_utf8("html").alias("html"), make_valid_utf8("text").alias("text")
    )
    sample_df = bounded_sample(sanitized_df, max_pages, "html").filter(
        octet_length("html") <= max_page_bytes
    )
    pages = [
        (page, _extract_marked_article(page) if text is None else text)
        for page, text in sample_df.collect()
    ]
    examples = sorted((page, text) for page, text in pages if text is not None)
    return train_extractor(examples + generate_synthetic_pages(NUM_SYNTHETIC_PAGES))


def with_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a ``text`` column with the main text blocks of ``html`` in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. A page that is null
    or has no article yields an empty string. Rows are processed independently with no length limit,
    so duplicate rows get identical results and empty input produces empty output.
    """
    return with_computed_columns(
        pages,
        sanitize_utf8("html"),
        partial(_extract, extractor=extractor),
        "text string",
    )


def _extract_marked_article(page: str) -> str | None:
    blocks = extract_leaf_blocks(page)
    article_lines = [
        block.text
        for block in blocks
        if ARTICLE in block.element.tags
        and (block.element.regions == {ARTICLE} or block.element.tag == "h1")
    ]
    return "\n".join(article_lines) or None


def _extract(pages: pa.Array, extractor: Extractor) -> tuple[list[str]]:
    return (extractor.main_texts(pages.to_pylist()),)
