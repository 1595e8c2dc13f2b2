"""Per-host page template inference from equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of its host. Tokens generated by the same
part of a template always appear together, so they share a vector and form an equivalence class. A
class is valid if its tokens have a consistent order and its span nests inside the gaps of the other
classes. The valid classes form the template, and the gaps that hold any other text are its slots.

Vectors are aggregated as order-independent hashes, so a host of any size is distributed across all
tasks. Only its template is collected into one row, and its size is bounded by the average page's
token count divided by ``min_share``. Layouts below that share are sections of the host, with their
own templates. The number of sections is unbounded, so each page of such a host collects only the
template entries that it contains.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextvars import copy_context
from dataclasses import dataclass, field
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from wardflow.llm.corpus import workspace
from wardflow.llm.layout import Layout, SlotTextStats
from wardflow.llm.markup import HEADINGS, Page
from wardflow.llm.sections import extract_host, assign_sections
from wardflow.llm.tasks import rows_to_columns, map_slices
from wardflow.operators.joins import anti_join, semi_join, skew_join
from wardflow.sources.scratch import materialize

Built = TypeVar("Built")

# A class is valid if it is ordered and nested on at least this fraction of the pages containing it.
_MIN_VALID_FRACTION = 0.9
# Text without its own element needs more support: a few articles may just share a passage.
_MIN_PAGES_FOR_LOOSE_TEXT = 8
_PAGE_KEY = ["host", "page"]


@dataclass
class Template:
    """A section's template: its ``tags``, its ``fixed`` text, and text statistics of its ``slots``.

    Each tag maps to two flags: whether it opens and whether it closes the span of its class.
    """

    tags: dict[int, tuple[bool, bool]] = field(default_factory=dict)
    fixed: set[int] = field(default_factory=set)
    slots: dict[int, SlotTextStats] = field(default_factory=dict)

    @classmethod
    def of(
        cls, entries: list[dict] | None, slots: list[dict] | None = None
    ) -> Template:
        template = cls()
        for entry in entries or ():
            if entry["is_tag"]:
                template.tags[entry["token"]] = entry["opens"], entry["closes"]
            else:
                template.fixed.add(entry["token"])
        for slot in slots or ():
            template.slots[slot["slot"]] = SlotTextStats(
                slot["typical"], slot["novelty"]
            )
        return template

    def fill(self, tokens: Sequence[int]) -> dict[int, int]:
        """Map each non-template token to its slot.

        A slot's id is the preceding tag of the innermost enclosing class, or 0 if there is none.
        """
        slot_by_token, slot_stack = {}, [0]
        for token in tokens:
            if token in self.tags:
                opens, closes = self.tags[token]
                if not opens and len(slot_stack) > 1:
                    slot_stack.pop()
                if not closes:
                    slot_stack.append(token)
            elif token not in self.fixed:
                slot_by_token[token] = slot_stack[-1]
        return slot_by_token


def with_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Add template ``entries`` and ``slots`` to pages that have ``host`` and ``html`` columns.

    A token is considered if it occurs on at least ``min_pages`` and ``min_share`` of the distinct
    pages of the host or one of its sections. Output rows with the same ``section`` have the same
    template.
    """
    pages = pages.withColumn("source", unhex(sha2("html", 256)))
    outer_context = copy_context()
    with workspace(pages.sparkSession):
        parsed = materialize(_build_outlines(pages.where(col("host").isNotNull())))
        outlines = assign_sections(
            parsed.drop("source").dropDuplicates(_PAGE_KEY), min_pages, min_share
        )
        tokens = materialize(_find_frequent_tokens(outlines, min_pages, min_share))
        templates = materialize(_entries(tokens, _most_common_spans(outlines, tokens)))

        is_host = col("section") == col("host")
        distinct_pages = outlines.where(is_host).drop("section")
        innermost = (
            outlines.where(~is_host)
            .groupBy(_PAGE_KEY)
            .agg(F.max("section").alias("section"))
        )
        host_templates = anti_join(
            templates.select(extract_host("section"), "entries"), innermost, "host"
        )
        page_templates = materialize(
            _page_entries(distinct_pages, innermost, tokens, templates)
        )
        slots = materialize(
            _compute_slot_text_stats(
                _attach(distinct_pages, host_templates, page_templates, "page")
            )
        )

        sources = parsed.select(*_PAGE_KEY, "source").distinct()
        page_templates = skew_join(
            sources, _with_slots(page_templates, slots, _PAGE_KEY), _PAGE_KEY
        ).drop("page")
        page_templates = outer_context.run(materialize, page_templates)
        host_templates = outer_context.run(
            materialize, _with_slots(host_templates, slots, ["host"])
        )
    return _attach(pages, host_templates, page_templates, "source").drop("source")


def build_per_section(
    batch: pa.RecordBatch, factory: Callable[..., Built], *columns: str
) -> Iterator[Built]:
    """Yield ``factory`` applied to each row's ``columns``, caching the result per section.

    The columns must be constant within a section.
    """
    cache: dict[str | None, Built] = {}
    for row_index, section in enumerate(batch["section"].to_pylist()):
        if section not in cache:
            cache[section] = factory(
                *(batch[name][row_index].as_py() for name in columns)
            )
        yield cache[section]


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Reduce each page to its ``tokens``, distinct ``terms`` and ``story`` fingerprint."""

    def parse_batch(batch: pa.RecordBatch) -> dict:
        columns = {"tokens": [], "terms": [], "story": []}
        for page in map(Page, batch["html"].to_pylist()):
            layout = Layout(page)
            columns["tokens"].append(page.tokens)
            columns["terms"].append(_extract_terms(page, layout))
            columns["story"].append(_article_fingerprint(page, layout))
        return {"host": batch["host"], "source": batch["source"], **columns}

    term_type = "struct<token: long, role: long, times: int, chars: int, holder: int>"
    schema = f"host string, source binary, tokens array<long>, terms array<{term_type}>, story long"
    outlines = map_slices(
        pages.select("host", "source", "html"), parse_batch, schema, "html"
    )
    return outlines.withColumn("page", xxhash64("tokens"))


def _article_fingerprint(page: Page, layout: Layout) -> int:
    """Hash the headings and the longest article block, which duplicates of an article share."""
    article = layout.article(dict.fromkeys(page.tokens, 0), {})
    _, longest_block_token = max(
        ((block.plain, block.token) for block in article), default=(0, 0)
    )
    headings = (block for block in page.blocks if block.element.tag in HEADINGS)
    heading_tokens = [
        block.token for block in headings if layout.settings[block.element].unsuspected
    ]
    return hash((longest_block_token, *heading_tokens))


def _extract_terms(page: Page, layout: Layout) -> list[tuple]:
    blocks = {block.token: block for block in page.blocks}
    terms = []
    for token, count in Counter(page.tokens).items():
        if block := blocks.get(token):
            context = layout.settings[block.element]
            chars = 0 if context.furniture else block.plain
            terms.append(
                (token, block.element.role, count, chars, context.holder.first)
            )
        else:
            terms.append((token, max(token, ~token), count, 0, 0))
    return terms


def _find_frequent_tokens(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each frequent token with its occurrence ``vector`` hash and its ``support``."""
    vectors = (
        outlines.select("section", "page", inline("terms"))
        .groupBy("section", "token", "role")
        .agg(
            bit_xor(xxhash64("page", "times")).alias("vector"),
            F.count("*").alias("support"),
        )
        .where(col("support") >= min_pages)
    )
    with_page_counts = skew_join(
        vectors, outlines.groupBy("section").count(), "section"
    )
    is_tag = col("role").isin(col("token"), bitwise_not("token"))
    frequent_tokens = with_page_counts.where(col("support") >= min_share * col("count"))
    return frequent_tokens.drop("count").withColumn("is_tag", is_tag)


def _most_common_spans(outlines: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` tag of each class's most common token order.

    ``pages`` counts the pages on which the class is properly nested in that order.
    """

    def count_orderings(batch: pa.RecordBatch) -> dict:
        def index_by_token(members: list[dict]) -> dict[int, tuple[int, bool]]:
            return {
                member["token"]: (member["vector"], member["is_tag"])
                for member in members
            }

        page_counts: Counter[tuple] = Counter()
        sections = batch["section"].to_pylist()
        sequences = _iter_token_sequences(batch)
        class_lookups = build_per_section(batch, index_by_token, "members")
        for section, classes, sequence in zip(sections, class_lookups, sequences):
            for vector, order in find_nested_classes(sequence, classes).items():
                if tags := [token for token in order if classes[token][1]]:
                    page_counts[
                        section, vector, hash(tuple(order)), tags[0], tags[-1]
                    ] += 1
        return rows_to_columns(
            [(*key, count) for key, count in page_counts.items()], schema
        )

    schema = "section string, vector long, arrangement long, first long, last long, pages long"
    members = collect_list(struct("token", "vector", "is_tag")).alias("members")
    candidates = tokens.groupBy("section").agg(members)
    pages = skew_join(outlines.select("section", "tokens"), candidates, "section")
    ordering_counts = (
        map_slices(pages, count_orderings, schema, "tokens")
        .groupBy("section", "vector", "arrangement", "first", "last")
        .agg(F.sum("pages").alias("pages"))
    )
    most_common = F.max(struct("pages", "first", "last")).alias("usual")
    spans = ordering_counts.groupBy("section", "vector").agg(most_common)
    return spans.select("section", "vector", "usual.*")


def find_nested_classes(
    tokens: Sequence[int], classes: dict[int, tuple[int, bool]]
) -> dict[int, list[int]]:
    """Return the token order of each consistently ordered, properly nested class on a page."""
    sequence = [token for token in tokens if token in classes]
    occurrences = defaultdict(list)
    for token in sequence:
        occurrences[classes[token][0]].append(token)
    orders = {}
    for vector, class_tokens in occurrences.items():
        order = list(dict.fromkeys(class_tokens))
        if class_tokens == order * (len(class_tokens) // len(order)):
            orders[vector] = order

    open_classes = []
    for token in sequence:
        vector = classes[token][0]
        if vector in orders:
            if token == orders[vector][0]:
                open_classes.append(vector)
            while open_classes[-1] != vector:
                del orders[open_classes.pop()]
            if token == orders[vector][-1]:
                open_classes.pop()
    return orders


def _entries(tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """Collect each section's template entries. Invalid classes are split into single elements."""
    token = col("token")
    role = col("role")
    is_tag = col("is_tag")
    element_vector = col("vector").alias("around")
    elements = tokens.where(token == role).select("section", "role", element_vector)
    joined = skew_join(tokens, classes, ["section", "vector"], "left")
    joined = skew_join(joined, elements, ["section", "role"], "left")
    is_valid = col("pages") >= _MIN_VALID_FRACTION * col("support")
    has_own_element = col("around") == col("vector")
    entry = struct(
        token,
        is_tag,
        (token == when(is_valid, col("first")).otherwise(role)).alias("opens"),
        (token == when(is_valid, col("last")).otherwise(bitwise_not(role))).alias(
            "closes"
        ),
    )
    in_template = (
        is_tag
        | has_own_element
        | (is_valid & (col("support") >= _MIN_PAGES_FOR_LOOSE_TEXT))
    )
    return (
        joined.where(in_template)
        .groupBy("section")
        .agg(collect_list(entry).alias("entries"))
    )


def _page_entries(
    outlines: DataFrame, innermost: DataFrame, tokens: DataFrame, templates: DataFrame
) -> DataFrame:
    """For hosts with sections, collect the ``entries`` of any section's template on each page.

    Classes come from the page's innermost section, and tags from other sections are treated as
    single elements. Text is fixed if its total support in the sections that mark it as fixed
    exceeds half of the pages containing it. A small section alone would miss lines for which it
    has too few pages, and wrongly include lines that its articles share.
    """
    token = col("token")
    role = col("role")
    is_tag = col("is_tag")
    join_keys = ["host", "token"]
    template_tokens = templates.select("section", inline("entries")).drop("is_tag")
    votes = (
        semi_join(tokens, template_tokens, ["section", "token"])
        .groupBy(extract_host("section"), token, role, is_tag)
        .agg(F.sum("support").alias("votes"))
    )
    pages = semi_join(outlines.select(*_PAGE_KEY, "terms.token"), innermost, "host")
    section = coalesce("section", "host").alias("section")
    pages = pages.join(innermost, _PAGE_KEY, "left")
    page_tokens = pages.select(*_PAGE_KEY, section, explode(token).alias("token"))
    page_tokens = materialize(skew_join(page_tokens, votes, join_keys))
    counts = page_tokens.groupBy(*join_keys, is_tag, "votes").count()
    accepted = semi_join(
        page_tokens, counts.where(is_tag | (2 * col("votes") > col("count"))), join_keys
    )
    entry = struct(
        token,
        is_tag,
        coalesce("opens", token == role).alias("opens"),
        coalesce("closes", token == bitwise_not(role)).alias("closes"),
    )
    joined = skew_join(accepted, template_tokens, ["section", "token"], "left")
    return joined.groupBy(_PAGE_KEY).agg(collect_list(entry).alias("entries"))


def _attach(
    pages: DataFrame, host_templates: DataFrame, page_templates: DataFrame, key: str
) -> DataFrame:
    """Join each page to its page-level template on ``key``, falling back to its host's template."""
    template_cols = host_templates.drop("host").columns
    page_templates = page_templates.select(
        "host", key, struct(template_cols).alias("own")
    )
    joined = skew_join(
        skew_join(pages, page_templates, ["host", key], "left"),
        host_templates,
        "host",
        "left",
    )
    section = concat_ws("/", "host", when(col("own").isNotNull(), F.hex(key)))
    resolved_cols = {name: coalesce(f"own.{name}", name) for name in template_cols}
    return joined.withColumns({"section": section, **resolved_cols}).drop("own")


def _compute_slot_text_stats(outlines: DataFrame) -> DataFrame:
    """Compute the typical text length and the unique-text ratio of each ``slot``.

    Statistics cover all pages of the host, because a small section has too few pages to detect
    recurring text such as adverts.
    """

    def assign_slots(batch: pa.RecordBatch) -> dict:
        rows = []
        columns = (batch["host"].to_pylist(), batch["texts"].to_pylist())
        templates = build_per_section(batch, Template.of, "entries")
        for host, texts, template, sequence in zip(
            *columns, templates, _iter_token_sequences(batch)
        ):
            slot_by_token = template.fill(sequence)
            seen = set()
            for text in texts:
                if (slot := slot_by_token.get(text["token"])) is not None:
                    occurrence = slot, text["holder"]
                    rows.append(
                        (
                            host,
                            slot,
                            text["token"],
                            text["chars"],
                            occurrence not in seen,
                        )
                    )
                    seen.add(occurrence)
        return rows_to_columns(rows, schema)

    schema = "host string, slot long, token long, chars long, begins boolean"
    texts = F.filter("terms", lambda term: term["chars"] > 0).alias("texts")
    pages = outlines.select("host", "section", "entries", "tokens", texts)
    unique_text_length = F.sum("chars")
    return (
        map_slices(
            pages.where(col("entries").isNotNull()), assign_slots, schema, "tokens"
        )
        .groupBy("host", "slot", "token", "chars")
        .agg(F.count("*").alias("pages"), count_if("begins").alias("fillings"))
        .groupBy("host", "slot")
        .agg(
            (unique_text_length / F.sum("fillings")).alias("typical"),
            (unique_text_length / F.sum(col("chars") * col("pages"))).alias("novelty"),
        )
    )


def _with_slots(
    templates: DataFrame, slots: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add a ``slots`` column with the statistics of every slot that each template can reference."""
    slot_ids = explode(array_append(col("entries.token"), lit(0).cast("long"))).alias(
        "slot"
    )
    template_slots = skew_join(
        templates.select(*key_cols, slot_ids), slots, ["host", "slot"]
    )
    slot_stats = collect_list(struct("slot", "typical", "novelty")).alias("slots")
    return templates.join(
        template_slots.groupBy(key_cols).agg(slot_stats), key_cols, "left"
    )


def _iter_token_sequences(batch: pa.RecordBatch) -> Iterator[list[int]]:
    return (tokens.values.to_numpy().tolist() for tokens in batch["tokens"])
