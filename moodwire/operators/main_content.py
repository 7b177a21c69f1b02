"""Extract a page's main content without relying on `<article>` or `<main>`.

Extraction combines three signals. Shallow block features, mainly link density, filter out
navigation (Kohlschütter et al., WSDM 2010). Comparing all pages of a site identifies template
blocks. From the remaining prose, the headline (or the middle block as a fallback) is chosen as the
anchor, and the selection expands through its ancestor containers to include article-like content.

Boilerplate markup never excludes the article itself: it penalizes a block during anchor selection,
and only removes blocks whose boilerplate container does not also contain the anchor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.markup import extract_text_blocks
from moodwire.functions.text import url_host
from moodwire.operators.pages import extract_text, has_page
from moodwire.operators.skew import lookup, semi_join_by_keys, repartition_evenly
from moodwire.session import SMALL_ARROW_BATCH_SETTINGS, fallback_settings
from moodwire.workspace import materialize

MAX_LINK_DENSITY = 0.5
# Content with a higher fraction of undecodable characters is treated as binary data.
MAX_UNDECODABLE_SHARE = 0.05
# A block is part of the site template if it appears on at least this number and fraction of pages.
# Code listings are exempt because articles legitimately repeat them.
TEMPLATE_MIN_PAGES = 3
TEMPLATE_MIN_SHARE = 0.3
# The core is the anchor's innermost container exceeding this much prose, or half the page's prose.
CORE_CHARS = 200
# A part outside the core is included if this fraction of its blocks is prose, and it has either
# this many prose characters or this fraction of the core's prose.
PART_PURITY = 0.75
PART_CHARS = 80
PART_SHARE = 0.2

_PAGE_KEY = ["fetch_id", "url"]


def extract_main_content(
    page_fetches: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return each usable page's main `text` (one block per line), `blocks` and `kept_blocks`.

    Pages are parsed once and materialized, using `tasks` partitions if given. Block selection uses
    only the features, so the text is not shuffled until the final join.
    """
    with fallback_settings(page_fetches.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        pages = materialize(
            _parse_pages(repartition_evenly(page_fetches.filter(has_page()), tasks)),
            "page-blocks",
        )
    article_blocks = _select_article_blocks(
        _with_anchor_proximity(_mask_template_blocks(pages))
    )
    kept_positions = F.coalesce("kept", F.array())
    return pages.join(article_blocks, _PAGE_KEY, "left").select(
        *_PAGE_KEY,
        "fetched_at",
        F.array_join(
            F.transform(kept_positions, lambda i: F.get("texts", i)), "\n"
        ).alias("text"),
        F.size("texts").alias("blocks"),
        F.size(kept_positions).alias("kept_blocks"),
    )


def extract_with_fallback(
    page_fetches: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return each usable page's main `text`, falling back to markup-based extraction if empty."""
    columns = [*_PAGE_KEY, "fetched_at", "text"]
    main_content = materialize(
        extract_main_content(page_fetches, tasks).select(*columns), "contents"
    )
    is_empty = F.col("text") == ""
    fallback = extract_text(
        semi_join_by_keys(
            page_fetches, main_content.filter(is_empty).select(*_PAGE_KEY)
        )
    )
    return main_content.filter(~is_empty).unionByName(fallback.select(*columns))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into separate columns of block texts and block features."""

    def compute_features(block: Column) -> Column:
        text = block["text"]
        char_count = F.length(block["text"])
        undecodable_count = char_count - F.length(
            F.replace(text, F.lit("\N{REPLACEMENT CHARACTER}"))
        )
        is_prose = (block["link_chars"] <= MAX_LINK_DENSITY * char_count) & (
            undecodable_count <= MAX_UNDECODABLE_SHARE * char_count
        )
        prose_chars = F.when(is_prose, char_count - block["link_chars"]).otherwise(0)
        features = block.withField("prose", prose_chars).withField(
            "text_hash", F.xxhash64(text)
        )
        return features.dropFields("text", "link_chars")

    return pages.withColumn("blocks", extract_text_blocks(F.col("html"))).select(
        *_PAGE_KEY,
        "fetched_at",
        F.xxhash64("blocks.text").alias("content"),
        F.col("blocks.text").alias("texts"),
        F.transform("blocks", compute_features).alias("features"),
    )


def _mask_template_blocks(pages: DataFrame) -> DataFrame:
    """Explode pages into blocks with a `position`, setting `prose` to 0 for template blocks."""
    site_hash = F.xxhash64(F.coalesce(url_host(F.col("url")), "url")).alias("site")
    url_hash = F.xxhash64(F.substring_index("url", "#", 1)).alias("address")
    page_features = pages.select(*_PAGE_KEY, site_hash, url_hash, "content", "features")
    blocks = page_features.select(
        "*", F.posexplode("features").alias("position", "block")
    )
    blocks = blocks.select("*", "block.*").drop("features", "block")
    # Revisions of one URL, or copies of one page at several URLs, must not count as a template.
    distinct_page_count = F.least(
        F.count_distinct("address"), F.count_distinct("content")
    )
    site_page_counts = page_features.groupBy("site").agg(
        distinct_page_count.alias("site_pages")
    )
    repeated_blocks = (
        blocks.filter((F.col("prose") > 0) & ~F.col("verbatim"))
        .groupBy("site", "text_hash")
        .agg(distinct_page_count.alias("pages"))
        .filter(F.col("pages") >= TEMPLATE_MIN_PAGES)
    )
    template_blocks = (
        lookup(repeated_blocks, site_page_counts, ["site"], "inner")
        .filter(F.col("pages") >= TEMPLATE_MIN_SHARE * F.col("site_pages"))
        .select("site", "text_hash", F.lit(0).alias("left_of_template"))
    )
    flagged_blocks = lookup(blocks, template_blocks, ["site", "text_hash"])
    return flagged_blocks.withColumn("prose", F.coalesce("left_of_template", "prose"))


def _with_anchor_proximity(blocks: DataFrame) -> DataFrame:
    """Add each page's `anchor` and `common`, the number of containers a block shares with it.

    All windows from here on are partitioned by at least the page key, so they share one shuffle.
    """
    position = F.col("position")
    anchor = F.col("anchor")
    middle = F.col("middle")
    page_window = Window.partitionBy(*_PAGE_KEY)
    weight = F.col("prose") * F.col("trust")
    is_past_half = 2 * F.sum(weight).over(page_window.orderBy(position)) > F.sum(
        weight
    ).over(page_window)
    # Prefer the last headline before the middle block, then the first one after it.
    headline_sort_key = F.struct(
        F.col("trust") == 0, position > middle, F.abs(position - middle)
    )
    headline = F.min_by(
        position, F.when(F.col("is_headline") & (F.col("prose") > 0), headline_sort_key)
    )
    depth_after_anchor = F.min(F.when(position > anchor, F.col("shared_depth"))).over(
        page_window.orderBy(position)
    )
    reverse_window = page_window.orderBy(position.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    depth_before_anchor = F.min(F.when(position <= anchor, F.col("shared_depth"))).over(
        reverse_window
    )
    return (
        blocks.withColumn("is_past_half", is_past_half)
        .withColumn(
            "middle", F.min(F.when(F.col("is_past_half"), position)).over(page_window)
        )
        .withColumn("headline", headline.over(page_window))
        .withColumn("anchor", F.coalesce("headline", middle))
        .dropna(subset="anchor")
        .withColumn(
            "common", F.coalesce(depth_after_anchor, depth_before_anchor, "depth")
        )
    )


def _select_article_blocks(blocks: DataFrame) -> DataFrame:
    """Collect the positions of each page's article blocks into `kept`.

    A level groups the blocks that have the same lowest common ancestor with the anchor, and a part
    is one child subtree within a level. The article consists of the core and the parts that meet
    the prose thresholds. If there is no headline to delimit it, prose-only levels are included too.
    """
    position = F.col("position")
    prose_chars = F.col("prose")
    common_depth = F.col("common")
    page_window = Window.partitionBy(*_PAGE_KEY)
    level_window = Window.partitionBy(*_PAGE_KEY, common_depth)
    part_window = Window.partitionBy(*_PAGE_KEY, common_depth, "part")
    half_page_chars = F.sum(prose_chars).over(page_window) / 2
    core_threshold = F.when(F.col("headline").isNull(), half_page_chars).otherwise(
        F.least(half_page_chars, F.lit(CORE_CHARS))
    )
    container_chars = F.sum(prose_chars).over(page_window.orderBy(common_depth.desc()))
    core = F.when(
        container_chars > core_threshold,
        F.struct(common_depth.alias("depth"), container_chars.alias("prose")),
    )
    starts_part = F.col("shared_depth") <= common_depth

    is_prose_level = (
        F.col("headline").isNull()
        & (common_depth > 0)
        & (F.min(prose_chars).over(level_window) > 0)
    )
    is_prose_part = (
        F.avg((prose_chars > 0).cast("int")).over(part_window) >= PART_PURITY
    ) & (
        F.sum(prose_chars).over(part_window)
        >= F.least(PART_SHARE * F.col("core.prose"), F.lit(PART_CHARS))
    )
    follows_headline = position > F.coalesce("headline", F.lit(-1))
    is_article_block = (
        (common_depth >= F.col("core.depth"))
        | is_prose_level
        | (is_prose_part & follows_headline)
    )
    return (
        blocks.withColumn(
            "prose",
            F.when(F.col("furniture_depth") > common_depth, 0).otherwise(prose_chars),
        )
        .withColumns(
            {
                "core": core,
                "part": F.count_if(starts_part).over(page_window.orderBy(position)),
            }
        )
        .withColumn("core", F.max("core").over(page_window))
        .withColumn("belongs", is_article_block)
        .filter(F.col("belongs") & (prose_chars > 0))
        .groupBy(*_PAGE_KEY)
        .agg(F.sort_array(F.collect_list(position)).alias("kept"))
    )
