"""Near-duplicate document clustering by the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated and represented by the smallest id.
2. A multi-index over MinHash signatures groups candidates into neighbourhoods.
3. Each member is compared with its neighbourhood's hub, which connects most clusters in one pass.
4. Members that are still in different components are compared in tiles of bounded size.

A pair is skipped only if its signatures are outside the Hamming radius, if its parity bits rule
out a match, or if it is already connected. Every edge is verified against the full texts.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.frames import (
    semi_join_ids,
    broadcast_or_salted_join,
    join_wide_table,
)
from reeltally.llm.hamming import MultiIndex
from reeltally.llm.memory import limit_arrow_batch_bytes
from reeltally.llm.minhash import PARITY_BYTES, sketch_texts
from reeltally.llm.pair_filters import PairFilter
from reeltally.llm.pairing import join_pair_values
from reeltally.operators.components import connected_components
from reeltally.operators.rows import first_per_key
from reeltally.scratch import save_step

_PAIR_SCHEMA = "first long, second long"
_INITIAL_CANDIDATE_LIMIT = 4
_CANDIDATE_GROWTH_FACTOR = 8
_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class NearDuplicates:
    """Links texts whose ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80
    index: MultiIndex = MultiIndex()
    block_size: int = 1024

    def group(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

        A component is identified by its smallest ``doc_id``, which is the document kept. A text
        shorter than a shingle counts as one shingle. A null, empty or blank text has no shingles
        and never matches. Rows are deduplicated by id, keeping the text with the lowest
        ``xxhash64``; rows with a null id are dropped. Other columns are ignored, and empty input
        gives empty output.
        """
        texts = documents.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long").alias("id"),
            F.xxhash64("text").alias("tie"),
            "text",
        )
        raw_sketches = sketch_texts(texts, self.width, self.index.symbols)
        with limit_arrow_batch_bytes(documents.sparkSession):
            sketches = save_step(first_per_key(raw_sketches, ["id"], ["tie"]))
        duplicate_groups = save_step(
            sketches.filter("size > 0")
            .groupBy("fingerprint")
            .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )

        def with_canonical_id(df: DataFrame) -> DataFrame:
            joined = broadcast_or_salted_join(
                df, duplicate_groups, "fingerprint", ["id"], "left"
            )
            return joined.withColumn("original", F.coalesce("original", "id"))

        canonical_docs = with_canonical_id(sketches.filter("size > 0")).filter(
            "id = original"
        )
        roots = self._roots(
            save_step(canonical_docs.select("id", "signature")), sketches, texts
        )
        members = with_canonical_id(sketches.select("id", "size", "fingerprint"))
        component_id = F.coalesce("root", "original")
        return broadcast_or_salted_join(
            members, roots.toDF("original", "root"), "original", ["id"], "left"
        ).select(
            F.col("id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            (component_id == F.col("id")).alias("kept"),
        )

    @property
    def _filter(self) -> PairFilter:
        return PairFilter(self.width, self.percent, self.index.radius)

    def _roots(
        self, signatures: DataFrame, sketches: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Map each linked id in ``signatures`` (``node``) to its connected component's ``root``."""
        members = save_step(self.index.neighbourhoods(signatures))
        candidate_ids = save_step(
            members.select(F.explode(F.array("hub", "id"))).distinct()
        )
        sketch = F.struct("size", "signature", "parity").alias("sketch")
        sketches = save_step(
            semi_join_ids(sketches, F.col("id"), candidate_ids).select("id", sketch)
        )

        row_bytes = self.index.symbols + PARITY_BYTES + _ROW_OVERHEAD
        hub_pairs = join_pair_values(
            members.toDF("first", "second"), sketches, "sketch", row_bytes
        )
        candidates = save_step(
            hub_pairs.mapInArrow(self._filter.plausible, _PAIR_SCHEMA)
        )
        roots = connected_components(self._links(candidates, texts), "first", "second")

        # A few candidates per document usually complete the components, pruning the other pairs.
        candidate_limit = _INITIAL_CANDIDATE_LIMIT
        while True:
            find_candidates = partial(self._filter.likeliest, partners=candidate_limit)
            tiles = self._tiles(members, roots, sketches)
            candidates = save_step(
                tiles.mapInArrow(
                    find_candidates, f"{_PAIR_SCHEMA}, has_more boolean, hub long"
                )
            )
            edges = self._links(candidates, texts)
            if edges.count():
                roots = connected_components(edges.union(roots), "first", "second")
            pending_hubs = candidates.filter("has_more").select("hub")
            if not pending_hubs.count():
                return roots
            members = save_step(semi_join_ids(members, F.col("hub"), pending_hubs))
            candidate_limit *= _CANDIDATE_GROWTH_FACTOR

    def _with_sketch(
        self, df: DataFrame, sketches: DataFrame, join_key: str, other_key: str
    ) -> DataFrame:
        return join_wide_table(save_step(df), sketches, join_key, [other_key])

    def _tiles(
        self, members: DataFrame, roots: DataFrame, sketches: DataFrame
    ) -> DataFrame:
        """Split each multi-component neighbourhood into blocks and return the block pairs.

        The largest component is the core if it fills at least one block. Core blocks are not
        paired with each other.
        """
        block_size = self.block_size
        labelled = broadcast_or_salted_join(
            members, roots.toDF("id", "root"), "id", ["hub"], "left"
        )
        labelled = save_step(labelled.withColumn("root", F.coalesce("root", "id")))
        block_counts = save_step(
            labelled.groupBy("hub", "root")
            .agg(F.count("*").alias("n"))
            .groupBy("hub")
            .agg(
                F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("total")
            )
            .filter("total > largest.n")
            .selectExpr(
                "hub", "total", f"IF(largest.n >= {block_size}, largest, NULL) AS core"
            )
            .selectExpr(
                "hub",
                "core.root AS core",
                f"ceil((total - zeroifnull(core.n)) / {block_size}) AS outer_blocks",
                f"ceil(zeroifnull(core.n) / {block_size}) AS core_blocks",
            )
        )
        block_assignments = broadcast_or_salted_join(
            labelled, block_counts, "hub", ["id"]
        ).selectExpr(
            "hub",
            "id",
            "root",
            "IF(root = core, outer_blocks + pmod(xxhash64(id), core_blocks),"
            " pmod(xxhash64(id), outer_blocks)) AS block",
            "outer_blocks + IF(root = core, 0, core_blocks) AS partner_blocks",
        )
        member = F.struct("block", "id", "root", "sketch")
        return (
            self._with_sketch(block_assignments, sketches, "id", "hub")
            .selectExpr("*", "explode(sequence(0, partner_blocks - 1)) AS partner")
            .groupBy("hub", F.least("block", "partner"), F.greatest("block", "partner"))
            .agg(F.sort_array(F.collect_list(member)).alias("tile"))
            .select("hub", "tile")
        )

    def _links(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Filter materialized candidate pairs by the exact Jaccard similarity of their shingles."""
        pairs = candidates.select("first", "second")
        if not pairs.count():
            return pairs
        candidate_ids = pairs.select("first").union(pairs.select("second"))
        candidate_texts = save_step(semi_join_ids(texts, F.col("id"), candidate_ids))
        (row_bytes,) = candidate_texts.agg(
            F.avg(F.octet_length("text")) + _ROW_OVERHEAD
        ).first()
        pairs = join_pair_values(
            pairs.distinct(), candidate_texts, "text", row_bytes, tie="tie"
        )
        with limit_arrow_batch_bytes(pairs.sparkSession):
            return save_step(pairs.mapInArrow(self._filter.confirmed, _PAIR_SCHEMA))
