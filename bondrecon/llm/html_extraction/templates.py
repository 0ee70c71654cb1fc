"""Infer templates per host and layout from equivalence classes (Arasu and Garcia-Molina, 2003).

A *layout* groups the pages of a host whose tag structure matches down to a given depth. Layouts
nest, and the broadest covers the whole host. Each page uses the template of its most specific
layout that has enough pages.

Tokens generated by the same part of a template occur equally often on every page, so the steps are:

1. Aggregate each token's *occurrence vector* over its layout's pages, as an additive hash.
   Duplicate articles are counted once.
2. Group tokens with equal vectors into classes, and keep the frequent ones that contain markup.
3. Validate on every page that each class is ordered and nests within the others. Each page also
   votes for the slot that contains its article.
4. Match the template against each page and extract the text in that slot.

Pages are only ever aggregated, or joined with their layout's single template row, so a host may
have any number of pages and layouts.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from bondrecon.llm.html_extraction import slots
from bondrecon.llm.html_extraction.page import Page
from bondrecon.llm.support import frames
from bondrecon.llm.support.frames import Columns
from bondrecon.llm.support.urls import extract_host

MIN_PAGES = 3

_OUTLINE_SCHEMA = (
    "host string, row long, page long, article long, layouts array<long>,"
    " token array<long>, role array<long>, n array<int>, prose array<boolean>"
)
_CLASS_MATCH_SCHEMA = (
    "row long, main_role long,"
    " classes array<struct<class_id long, token_order long, parent long>>, copied array<long>"
)


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer a template for each ``host`` and ``layout`` with at least ``min_pages`` distinct pages.

    ``members`` lists the template's tokens with their classes and the ``parent`` class each is
    nested in. ``main_role`` is the element, if any, that contains the article on most pages. A
    class that is out of order on any page is split into single elements, which are always ordered.
    """
    sources = _select_sources(pages)
    return _infer_and_assign_templates(sources, _build_outlines(sources), min_pages)[0]


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add or replace ``text`` with the article from each row's full ``html``, as a single line.

    Character entities are decoded, whitespace is collapsed, and blocks are joined in page
    order. Template text, markup, scripts, and anything the page marks as a menu, header, footer,
    sidebar, notice, advert, form or comment are excluded.

    By default, ``templates`` are inferred from ``pages``. A page without a template, such as one
    with a null ``url``, falls back to its own markup and text density. Null or empty HTML yields
    an empty string. Duplicate rows get identical text, and duplicate articles are not treated as
    boilerplate.
    """
    sources = _select_sources(pages)
    outlines = _build_outlines(sources)
    if templates is None:
        templates, assignments = _infer_and_assign_templates(
            sources, outlines, MIN_PAGES
        )
    else:
        assignments = _assign_narrowest_layout(outlines, templates)

    layout_col = frames.temp_column_name()
    template_col = frames.temp_column_name()
    keyed_pages = _with_layout(
        pages, assignments, layout_col, extract_host(col("url")), _row_key()
    )
    template_structs = templates.select(
        "layout", struct("layout", "members", "main_role").alias(template_col)
    )
    # Pages without a layout use their row key as the join key to avoid skew on null.
    joined = frames.join_results(
        keyed_pages, template_structs, layout=coalesce(layout_col, _row_key())
    )
    inputs = {
        field: col(template_col)[field] for field in ("layout", "members", "main_role")
    }
    text = frames.apply_text_udf(
        _extract_text_batch, "text string", text=col("html"), **inputs
    )
    return frames.with_struct_fields(joined, text).drop(layout_col, template_col)


def _infer_and_assign_templates(
    sources: DataFrame, outlines: DataFrame, min_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Return the templates and the ``layout`` assigned to each ``row``."""
    samples = _deduplicate_articles(outlines, min_pages)
    page_counts = (
        samples.select(explode("layouts").alias("layout")).groupBy("layout").count()
    )
    assignments = _assign_narrowest_layout(
        outlines, frames.stage(page_counts.filter(col("count") >= min_pages))
    )
    samples = samples.join(assignments.select("row", "layout"), "row")
    tokens = _frequent_tokens(samples, min_pages)
    candidates = frames.stage(_filter_markup_classes(_drop_shared_passages(tokens)))

    draft_templates = frames.stage(
        _collect_members(candidates.withColumn("copied", lit(False)))
    )
    keyed_sources = _with_layout(
        sources, assignments, "layout", col("host"), col("row")
    )
    matches = frames.map_texts(
        keyed_sources.join(draft_templates, "layout"),
        _match_classes_batch,
        _CLASS_MATCH_SCHEMA,
    )
    sample_keys = samples.select("host", "row", "layout", "layouts")
    sample_matches = frames.stage(
        matches.dropDuplicates(["row"]).join(sample_keys, "row")
    )
    classes = sample_matches.select("layout", inline("classes"))
    class_validity = classes.groupBy("layout", "class_id").agg(
        expr(
            "count(token_order) = count(*) AND min(token_order) = max(token_order)"
            " AND min(parent) = max(parent) AS valid"
        ),
        F.min("parent").alias("parent"),
    )

    # A page votes in every layout it belongs to, so rare variants are not evaluated in isolation.
    layout_matches = sample_matches.withColumn("layout", explode("layouts"))
    copy_counts = (
        layout_matches.withColumn("token", explode("copied"))
        .groupBy("layout", "token")
        .count()
    )
    flagged_tokens = (
        candidates.join(class_validity, ["layout", "class_id"])
        .join(copy_counts, ["layout", "token"], "left")
        .withColumn("copied", 2 * zeroifnull("count") >= col("pages"))
    )
    class_id = when(col("valid"), col("class_id")).otherwise(
        xxhash64("class_id", "role")
    )
    class_cols = {"class_id": class_id, "parent": when(col("valid"), col("parent"))}
    votes = layout_matches.groupBy("host", "layout", "main_role").count()
    majority_role = when(
        2 * F.max("count") > F.sum("count"), max_by("main_role", "count")
    )
    main_roles = votes.groupBy("host", "layout").agg(majority_role.alias("main_role"))
    templates = _collect_members(
        _filter_markup_classes(flagged_tokens.withColumns(class_cols)), "parent"
    )
    return frames.stage(templates.join(main_roles, "layout")), assignments


def _row_key() -> Column:
    return xxhash64("url", isnull("html"), "html")


def _select_sources(pages: DataFrame) -> DataFrame:
    columns = {"host": extract_host(col("url")), "row": _row_key(), "text": col("html")}
    return pages.select(*frames.named(columns)).filter("host != '' AND text != ''")


def _build_outlines(sources: DataFrame) -> DataFrame:
    """Return each page's keys and token counts, with an ``id`` to distinguish duplicate rows."""
    hashed = sources.withColumns({"page": xxhash64("text"), "seed": xxhash64("host")})
    outlines = frames.map_texts(hashed, _outline_batch, _OUTLINE_SCHEMA)
    return frames.stage(outlines.withColumn("id", monotonically_increasing_id()))


def _deduplicate_articles(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Keep one page per article. Hosts with too few articles for a template are deduplicated by
    page instead, since the headlines of duplicate articles still help locate the article.
    """
    has_enough_articles = (count_distinct("article") >= min_pages).alias("enough")
    hosts = frames.stage(outlines.groupBy("host").agg(has_enough_articles))
    dedup_key = when(col("enough"), col("article")).otherwise(col("page"))
    first_id = min_by("id", struct("page", "row")).alias("id")
    selected_ids = (
        outlines.join(hosts, "host")
        .groupBy("host", dedup_key)
        .agg(first_id)
        .select("id")
    )
    return outlines.join(frames.stage(selected_ids), "id", "semi")


def _assign_narrowest_layout(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign each ``row`` its most specific ``layout`` in ``layouts``, or else its broadest."""
    exploded = outlines.select(
        "host", "row", posexplode("layouts").alias("depth", "layout")
    )
    eligible_layouts = layouts.select("layout", lit(True).alias("listed"))
    candidates = exploded.join(eligible_layouts, "layout", "left").filter(
        "listed OR depth = 0"
    )
    narrowest = max_by("layout", "depth").alias("layout")
    return frames.stage(candidates.groupBy("host", "row").agg(narrowest))


def _with_layout(
    pages: DataFrame,
    assignments: DataFrame,
    layout_col: str,
    host: Column,
    row_key: Column,
) -> DataFrame:
    """Add each page's layout as ``layout_col``. Only pages outside their host's most common layout
    are joined by row key, which avoids shuffling the HTML as long as there are few of them.
    """
    page_counts = assignments.groupBy("host", "layout").count()
    defaults = frames.stage(
        page_counts.groupBy("host").agg(max_by("layout", "count").alias(layout_col))
    )
    override_col = frames.temp_column_name()
    overrides = assignments.withColumnRenamed("layout", override_col).join(
        defaults, "host"
    )
    overrides = frames.stage(
        overrides.filter(col(override_col) != col(layout_col)).select(
            "row", override_col
        )
    )
    joined = frames.join_results(
        frames.join_results(pages, defaults, host=host), overrides, row=row_key
    )
    return joined.withColumn(layout_col, coalesce(override_col, layout_col)).drop(
        override_col
    )


def _frequent_tokens(samples: DataFrame, min_pages: int) -> DataFrame:
    """Return tokens on at least ``min_pages`` pages of a layout, classed by occurrence vector hash.

    All pages in the layout are counted, but only tokens from pages assigned to it are returned,
    since the template needs no others.
    """
    assigned_layouts = frames.stage(samples.select("layout").distinct())
    exploded = samples.withColumnRenamed("layout", "own").withColumn(
        "layout", explode("layouts")
    )
    occurrences = exploded.join(assigned_layouts, "layout", "semi").select(
        "layout", "own", "page", inline(arrays_zip("token", "role", "n", "prose"))
    )
    entry_hash = xxhash64("page", "n")
    vector_hash = xxhash64(
        count("*"), bit_xor(entry_hash), F.sum(shiftright(entry_hash, 40))
    )
    token_stats = occurrences.groupBy("layout", "token", "role", "prose").agg(
        vector_hash.alias("class_id"),
        count("*").alias("pages"),
        (F.max("n") > 1).alias("repeats"),
        F.max(col("own") == col("layout")).alias("needed"),
    )
    return token_stats.filter(col("needed") & (col("pages") >= min_pages)).drop(
        "needed"
    )


def _drop_shared_passages(tokens: DataFrame) -> DataFrame:
    """Drop text tokens of classes with only prose tags, which are shared content, not template."""
    is_tag = col("token").isin(col("role"), col("role") + 1)
    has_non_prose_tag = F.max(is_tag & ~col("prose")).over(
        Window.partitionBy("layout", "class_id")
    )
    return (
        tokens.withColumn("kept", is_tag | has_non_prose_tag)
        .filter("kept")
        .drop("kept")
    )


def _filter_markup_classes(tokens: DataFrame) -> DataFrame:
    """Keep classes that contain a tag and add their ``size``. Text-only classes are quotations."""
    class_window = Window.partitionBy("layout", "class_id")
    is_tag = col("token").isin(col("role"), col("role") + 1)
    class_stats = {
        "size": count("*").over(class_window),
        "has_tag": F.max(is_tag).over(class_window),
    }
    return tokens.withColumns(class_stats).filter("has_tag").drop("has_tag")


def _collect_members(tokens: DataFrame, *extra_cols: str) -> DataFrame:
    member = struct("token", *slots.TemplateMember._fields, *extra_cols)
    return tokens.groupBy("layout").agg(collect_list(member).alias("members"))


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    sources = batch["text"].cast(pa.binary()).to_pylist()
    return (Page((source or b"").decode(errors="replace")) for source in sources)


def _parse_pages_with_templates(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Page, slots.Template]]:
    templates: dict[int | None, slots.Template] = {}
    for row_idx, (layout, page) in enumerate(
        zip(batch["layout"].to_pylist(), _parse_pages(batch))
    ):
        if layout not in templates:
            members = batch["members"].slice(row_idx, 1).flatten()
            fields = (
                members.field(name).to_pylist() for name in slots.TemplateMember._fields
            )
            tokens = members.field("token").to_pylist()
            templates[layout] = dict(zip(tokens, map(slots.TemplateMember, *fields)))
        yield page, templates[layout]


def _rows_to_columns(rows: list[tuple], names: str) -> Columns:
    return dict(zip(names.split(), zip(*rows)))


def _outline_batch(batch: pa.RecordBatch) -> Columns:
    rows = []
    for seed, page in zip(batch["seed"].to_pylist(), _parse_pages(batch)):
        role_by_token = {
            block.token: page.elements[block.element].role for block in page.blocks
        }
        counts, prose_roles = Counter(page.tokens), slots.prose_roles(page)
        roles = [role_by_token.get(token, token & ~1) for token in counts]
        token_fields = (
            list(counts),
            roles,
            list(counts.values()),
            [role in prose_roles for role in roles],
        )
        rows.append(
            (slots.article_key(page), slots.layout_keys(page, seed), *token_fields)
        )
    keys = {name: batch[name] for name in ("host", "row", "page")}
    return keys | _rows_to_columns(rows, "article layouts token role n prose")


def _match_classes_batch(batch: pa.RecordBatch) -> Columns:
    rows = []
    for page, template in _parse_pages_with_templates(batch):
        role = slots.main_role(page, template)
        copied_tokens = list(slots.find_copied_tokens(page, template, role))
        rows.append((role, list(slots.match_classes(page, template)), copied_tokens))
    return {"row": batch["row"]} | _rows_to_columns(rows, "main_role classes copied")


def _extract_text_batch(batch: pa.RecordBatch) -> Columns:
    pages = zip(_parse_pages_with_templates(batch), batch["main_role"].to_pylist())
    return {
        "text": [
            slots.get_main_text(page, template, role)
            for (page, template), role in pages
        ]
    }
