"""Derive a run's pending web API requests from its parsed responses.

A pending request has the ``ids`` to fetch, the ``page_token`` to resume from, and the
``answered_tokens`` of its earlier pages. A request with a usable response is never pending.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.responses import is_usable


def find_pending_requests(
    target_ids: DataFrame, responses: DataFrame, ids: Column
) -> DataFrame:
    """Return first-page requests for unfetched ids and next-page requests for incomplete chains.

    ``target_ids`` has a single column, and ``ids`` is the array of ids requested for each response.
    """
    pages = responses.filter(is_usable()).select(
        ids.alias("ids"), "page_token", "next_page_token"
    )
    # The task that paginates a chain also holds its tokens, for cycle detection.
    chains = pages.groupBy("ids").agg(
        F.collect_set("page_token").alias("answered_tokens"),
        F.collect_set("next_page_token").alias("next_tokens"),
    )
    next_token = F.explode(F.array_except("next_tokens", "answered_tokens")).alias(
        "page_token"
    )
    fetched_ids = chains.select(F.explode("ids").alias("id"))
    unfetched_ids = (
        target_ids.toDF("id").dropna().distinct().join(fetched_ids, "id", "left_anti")
    )
    return chains.select("ids", next_token, "answered_tokens").unionByName(
        unfetched_ids.select(F.array("id").alias("ids")), allowMissingColumns=True
    )
