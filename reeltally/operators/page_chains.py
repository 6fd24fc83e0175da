"""Traverse page token chains of arbitrary length.

A scan is one playlist in one run. Its pages form a linked list that starts at the page with a null
token and may be incomplete or cyclic. Pages are ranked by pointer doubling: each iteration doubles
both the ranked prefix of a chain and the stride of every page's pointer. Short scans are collected
into one row each and traversed as arrays. Long scans stay distributed and use iterative joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.rows import first_per_key, last_per_key, with_computed_once
from reeltally.operators.skew import skew_safe_join
from reeltally.scratch import IterationCheckpointer, save_step

SCAN_KEY = ["run_date", "playlist_id"]
SHORT_SCAN_PAGES = 4096

_VISITED_PAGE_COLUMNS = [*SCAN_KEY, "status", "page_no", "entries_before", "video_ids"]


def traverse_page_chains(
    pages: DataFrame, short_scan_pages: int = SHORT_SCAN_PAGES
) -> DataFrame:
    """Return the pages reachable from each scan's first page.

    ``pages`` has one row per scan and ``page_token``, with ``next_page_token`` and ``video_ids``;
    it is read more than once. Each visited page gets a 1-based ``page_no``, ``entries_before``,
    and the ``status`` of its scan: ``complete``, ``loop`` or ``broken``.
    """
    long_scans = (
        pages.groupBy(*SCAN_KEY)
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > short_scan_pages)
    )
    max_length = long_scans.agg(F.max("length")).first()[0]
    if max_length is None:
        return _traverse_in_row(pages)
    with_lengths = skew_safe_join(
        pages, long_scans, SCAN_KEY, spread_by=["page_token"], how="left"
    )
    short_scan_df = with_lengths.filter(F.col("length").isNull())
    long_scan_df = save_step(with_lengths.filter(F.col("length").isNotNull()))
    return _traverse_in_row(short_scan_df).unionByName(
        _traverse_with_joins(long_scan_df, max_length)
    )


def _chain_status(last_token: Column, token_has_page: Column) -> Column:
    return (
        F.when(last_token.isNull(), "complete")
        .when(token_has_page, "loop")
        .otherwise("broken")
    )


def _traverse_in_row(pages: DataFrame) -> DataFrame:
    tokens = F.col("tokens")
    page = F.struct("page_token", "next_page_token", "video_ids")
    scans = (
        pages.groupBy(*SCAN_KEY)
        .agg(F.sort_array(F.collect_list(page)).alias("pages"))
        .transform(with_computed_once, "tokens", F.col("pages.page_token"))
    )
    # Pages are identified by their 1-based array position; null means no page.
    first_pos = F.array_position(F.transform(tokens, F.isnull), True).cast("int")
    steps = F.sequence(F.floor(F.log2(F.size(tokens) + 0.5)).cast("int"), F.lit(0))

    def find_token_position(token: Column) -> Column:
        """Find a token's position in the sorted token array by binary search."""

        def search_step(pos: Column, bit: Column) -> Column:
            probe_pos = pos + F.pow(F.lit(2), bit).cast("int")
            probe = F.try_element_at(tokens, probe_pos)
            return F.when(
                (probe_pos == first_pos) | (probe <= token), probe_pos
            ).otherwise(pos)

        return F.aggregate(
            steps,
            F.lit(0),
            search_step,
            lambda pos: F.when(F.get(tokens, pos - 1) == token, pos),
        )

    next_positions = F.transform("pages.next_page_token", find_token_position)

    def double_path(state: Column, _step: Column) -> Column:
        def follow_pointers(positions: Column) -> Column:
            return F.transform(positions, lambda pos: F.element_at(state["ahead"], pos))

        path = F.concat(state["path"], follow_pointers(state["path"]))
        return F.struct(
            path.alias("path"), follow_pointers(state["ahead"]).alias("ahead")
        )

    initial_state = F.struct(
        F.array(first_pos).alias("path"), next_positions.alias("ahead")
    )
    visit_order = F.array_distinct(
        F.array_compact(F.aggregate(steps, initial_state, double_path)["path"])
    )
    traversed = with_computed_once(scans.filter(first_pos > 0), "path", visit_order)
    final_token = F.element_at("pages", F.element_at("path", -1))["next_page_token"]
    ordered = traversed.select(
        *SCAN_KEY,
        _chain_status(final_token, F.array_contains(tokens, final_token)).alias(
            "status"
        ),
        F.transform("path", lambda pos: F.element_at("pages", pos)["video_ids"]).alias(
            "visited"
        ),
    )
    window = Window.partitionBy(*SCAN_KEY).orderBy("position")
    return (
        ordered.select(
            *SCAN_KEY, "status", F.posexplode("visited").alias("position", "video_ids")
        )
        .withColumn("page_no", F.col("position").cast("bigint") + 1)
        .withColumn(
            "entries_before",
            F.sum(F.size("video_ids")).over(window) - F.size("video_ids"),
        )
        .select(*_VISITED_PAGE_COLUMNS)
    )


def _traverse_with_joins(pages: DataFrame, max_length: int) -> DataFrame:
    # The first page needs a non-null join key: use "" and prefix real tokens to avoid collisions.
    is_first = F.col("page_token").isNull()
    keyed_pages = pages.withColumns(
        {
            "page": F.when(is_first, "").otherwise(F.concat(F.lit(">"), "page_token")),
            "ahead": F.concat(F.lit(">"), "next_page_token"),
        }
    )
    links = keyed_pages.select(
        *SCAN_KEY,
        "page",
        "ahead",
        F.size("video_ids").cast("bigint").alias("entries_skipped"),
        F.when(is_first, 1).cast("bigint").alias("page_no"),
        F.when(is_first, 0).cast("bigint").alias("entries_before"),
    )
    stride, checkpointer = 1, IterationCheckpointer()
    while stride < max_length:
        links = checkpointer.advance(_double_stride(links, stride))
        stride *= 2

    ranks = links.dropna(subset=["page_no"]).drop("ahead", "entries_skipped")
    visited = keyed_pages.join(ranks, [*SCAN_KEY, "page"])
    targets = ranks.select(
        *SCAN_KEY, F.col("page").alias("ahead"), F.lit(True).alias("has_page")
    )
    statuses = (
        last_per_key(
            visited.select(*SCAN_KEY, "page_no", "ahead"), SCAN_KEY, ["page_no"]
        )
        .join(targets, [*SCAN_KEY, "ahead"], "left")
        .select(
            *SCAN_KEY, _chain_status(F.col("ahead"), F.col("has_page")).alias("status")
        )
    )
    return skew_safe_join(visited, statuses, SCAN_KEY, spread_by=["page_no"]).select(
        *_VISITED_PAGE_COLUMNS
    )


def _double_stride(links: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-doubling iteration.

    On input, the first ``stride`` pages of each chain are ranked and every page points
    ``stride`` pages ``ahead``. On output, the same holds for twice the stride. A page in a cycle
    keeps the rank of its first visit.
    """
    candidate_ranks = links.dropna(subset=["page_no", "ahead"]).select(
        *SCAN_KEY,
        F.col("ahead").alias("page"),
        (F.col("page_no") + stride).alias("arrival_no"),
        (F.col("entries_before") + F.col("entries_skipped")).alias("arrival_entries"),
    )
    min_ranks = first_per_key(candidate_ranks, [*SCAN_KEY, "page"], ["arrival_no"])
    next_hops = links.select(
        *SCAN_KEY,
        F.col("page").alias("via"),
        F.col("ahead").alias("further"),
        F.col("entries_skipped").alias("further_entries"),
    )
    # Pages with a null pointer join to themselves to avoid skew on the null join key.
    return (
        links.join(min_ranks, [*SCAN_KEY, "page"], "left")
        .withColumn("via", F.coalesce("ahead", "page"))
        .join(next_hops, [*SCAN_KEY, "via"], "left")
        .select(
            *SCAN_KEY,
            "page",
            F.col("further").alias("ahead"),
            (F.col("entries_skipped") + F.col("further_entries")).alias(
                "entries_skipped"
            ),
            F.coalesce("page_no", "arrival_no").alias("page_no"),
            F.coalesce("entries_before", "arrival_entries").alias("entries_before"),
        )
    )
