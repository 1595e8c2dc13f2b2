"""Extract the main text of web pages from the article slots of each host's template."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, nullif, regexp_extract

from wardflow.llm.corpus import coalesce_to_empty
from wardflow.llm.layout import Layout
from wardflow.llm.markup import Page
from wardflow.llm.tasks import map_slices
from wardflow.llm.template import Template, build_per_section, with_templates

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Static template text is removed and only the article's slots are kept. Character references are
    decoded, whitespace within a block collapses to one space, and blocks are joined by a blank
    line. A template part is learned if it appears in at least ``min_pages`` and ``min_share`` of
    the host's distinct pages. A layout below that share is learned from its own pages in the same
    way, provided they contain ``min_pages`` distinct articles. A page from a smaller host, or with
    an unparseable URL, is treated as a single slot and extracted using only its markup and text
    lengths. Ties between slots go to the first. Within the article, subheadings are kept even if
    many articles share them, as are sections of novel prose whose names only resemble boilerplate.

    Every input row produces a result, including duplicate rows and null ids. Other columns are
    ignored. Null html and pages without an article produce an empty string. There is no page size
    limit, and empty input returns no rows.
    """
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias("host")
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        host,
        coalesce_to_empty("html"),
    )
    templated = with_templates(pages_with_host, min_pages, min_share)
    return map_slices(
        templated, _extract_batch, "page_id long, url string, text string", "html"
    )


def _extract_batch(batch: pa.RecordBatch) -> dict:
    templates = build_per_section(batch, Template.of, "entries", "slots")
    texts = list(map(main_text, batch["html"].to_pylist(), templates))
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def main_text(html: str, template: Template) -> str:
    page = Page(html)
    blocks = Layout(page).article(template.fill(page.tokens), template.slots)
    return "\n\n".join(block.text for block in blocks)
