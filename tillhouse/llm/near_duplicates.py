"""Cluster near-duplicate documents with b-bit MinHash, without materializing all pairs per bucket.

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   represents them in the later steps.
2. In each LSH bucket, every member is paired with the bucket's most central member. This connects
   a near-duplicate cluster of any size in linear time.
3. If a bucket still spans several components, members outside the largest one are paired with all
   members. Their signatures are compared in bounded-size tiles distributed across tasks, so
   buckets are never truncated and no edges are lost.

In steps 2 and 3, candidate pairs that pass the signature filter are verified on full shingle sets.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_text_columns, anti_join_documents
from tillhouse.llm.minhash import SKETCH_SCHEMA, MinHash
from tillhouse.llm.tasks import Batches, split_batches, map_batches
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize, materialize_result

# A check is a (cell, lane) group of documents to verify, with a probe side (visitor = true) and a
# build side. A cell's build rows all belong to one component, so each probe needs only one edge to
# them. The lane is a salt: a cell with many probes is replicated across several lanes.
_CHECK_SCHEMA = "cell long, lane long, doc_id long, visitor boolean"
_ROWS_PER_BATCH = 10_000


def find_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash(), tile: int = 256, check: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle, and long texts are never truncated.

    Null or blank texts have no shingles and no edges. Rows with a null id have no edges either;
    they are kept, with a null component. Rows that share an id are treated as one document, which
    can match on any of their texts. Other columns are ignored, and empty input gives empty output.

    ``tile`` and ``check`` are the approximate numbers of signatures and texts, respectively, on
    each side of a comparison block. Neither affects the result.
    """
    search = _NearDuplicateSearch(select_text_columns(documents), scheme, tile, check)
    return materialize_result(documents.sparkSession, search.run)


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    return anti_join_documents(
        documents, find_near_duplicates(documents, scheme).filter("NOT kept")
    )


def _assign_tile(num_docs: Column, docs_per_tile: int) -> Column:
    """Hash ``doc_id`` to a tile index, with about ``docs_per_tile`` documents per tile."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(num_docs / docs_per_tile))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


@dataclass(frozen=True)
class _NearDuplicateSearch:
    texts: DataFrame
    scheme: MinHash
    tile: int
    check: int

    def run(self) -> DataFrame:
        sketches = materialize(
            map_batches(self.texts, self.scheme.sketch, SKETCH_SCHEMA)
        )
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sketches = materialize(
            eligible.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.first("signature").alias("signature"),
                F.first("buckets").alias("buckets"),
            )
        )
        canonical = distinct_sketches.filter("copies > 1").selectExpr(
            "digest", "doc_id AS b"
        )
        exact_edges = lookup_join(
            eligible.selectExpr("digest", "doc_id AS a"), canonical, ["digest"]
        )

        candidates = materialize(self._candidates(distinct_sketches))
        centre_edges = self._confirm(
            self._checks_against_centres(candidates), candidates
        )
        cross_edges = self._confirm(
            self._checks_across_components(candidates, centre_edges), candidates
        )

        labels = _labels(
            exact_edges.select("a", "b").union(centre_edges).union(cross_edges)
        )
        component = F.coalesce("component", "doc_id")
        return sketches.join(labels, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    def _candidates(self, sketches: DataFrame) -> DataFrame:
        """Return documents that share a bucket, with their buckets, sizes, signature and text."""
        members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
        shared_buckets = members.groupBy("bucket").count().filter("count > 1")
        by_document = lookup_join(members, shared_buckets, ["bucket"]).groupBy("doc_id")
        return (
            by_document.agg(
                F.collect_set("bucket").alias("buckets"),
                F.sum("count").alias("centrality"),
                F.max("count").alias("largest"),
            )
            .join(sketches.select("doc_id", "signature"), "doc_id")
            .join(self.texts, "doc_id")
        )

    def _checks_against_centres(self, candidates: DataFrame) -> DataFrame:
        """Build checks that pair each bucket member with the member of highest centrality."""
        members = candidates.drop("text").withColumn("bucket", F.explode("buckets"))
        centre = F.max(F.struct("centrality", "doc_id", "largest", "signature"))
        centres = members.groupBy("bucket").agg(centre.alias("centre"))
        estimate = self.scheme.estimate(F.col("signature"), F.col("centre.signature"))
        pairs = (
            lookup_join(
                members.select("bucket", "doc_id", "signature"), centres, ["bucket"]
            )
            .filter(F.col("doc_id") != F.col("centre.doc_id"))
            .filter(estimate >= self.scheme.least_estimate)
        )
        sides = F.array(
            F.struct("doc_id", F.lit(True).alias("visitor")),
            F.struct("centre.doc_id", F.lit(False).alias("visitor")),
        )
        lane = _assign_tile(F.col("centre.largest"), self.check).alias("lane")
        return pairs.select(F.col("centre.doc_id").alias("cell"), lane, F.inline(sides))

    def _checks_across_components(
        self, candidates: DataFrame, edges: DataFrame
    ) -> DataFrame:
        """Build checks against the cells of other components that may contain a match."""
        component = F.coalesce("component", "doc_id")
        size = F.coalesce("size", F.lit(1))
        labelled = candidates.join(_labels(edges), "doc_id", "left").select(
            "doc_id",
            "signature",
            "buckets",
            component.alias("component"),
            F.xxhash64(component, _assign_tile(size, self.check)).alias("cell"),
        )
        members = (
            materialize(labelled)
            .withColumn("bucket", F.explode("buckets"))
            .drop("buckets")
        )

        counts_by_bucket = (
            members.groupBy("bucket", "component").count().groupBy("bucket")
        )
        largest = F.max(F.struct("count", "component"))
        mixed_buckets = (
            counts_by_bucket.agg(
                F.sum("count").alias("size"), largest.alias("top")
            ).selectExpr(
                "bucket",
                "size",
                "top.component AS main",
                "size - top.count AS outsiders",
            )
            # The only pair in a two-member bucket has already been checked.
            .filter("outsiders > 0 AND size > 2")
        )
        tiles = self._tiles(
            _merge_buckets_by_component(
                materialize(lookup_join(members, mixed_buckets, ["bucket"]))
            )
        )
        return map_batches(tiles, _ExecutorTasks(self.scheme).screen, _CHECK_SCHEMA)

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split each bucket's comparison matrix into tiles, and return one row per tile.

        The matrix compares members outside the largest component with all members. Tiles never
        split a lane or a cell, so each check is generated by only one tile.
        """
        outside_main = F.col("component") != F.col("main")
        lane = _assign_tile(F.col("outsiders"), self.check)
        n_rows, n_cols = (
            F.ceil(F.col(name) / self.tile) for name in ("outsiders", "size")
        )
        tile_row = lane % n_rows
        tile_col = F.pmod("cell", n_cols)

        def make_entry(row: Column, col: Column, is_probe: bool) -> Column:
            return F.struct(
                F.array(row, col).alias("tile"), F.lit(is_probe).alias("visitor")
            )

        build_side = F.transform(
            _index_range(n_rows), lambda row: make_entry(row, tile_col, False)
        )
        probe_side = F.transform(
            _index_range(n_cols), lambda col: make_entry(tile_row, col, True)
        )
        entries = F.when(outside_main, F.concat(build_side, probe_side)).otherwise(
            build_side
        )
        member = F.struct(
            "doc_id",
            "signature",
            "component",
            "cell",
            "visitor",
            outside_main.alias("outsider"),
            lane.alias("lane"),
        )
        tiles = members.select("*", F.inline(entries)).groupBy("bucket", "tile")
        return tiles.agg(F.collect_list(member).alias("members")).select("members")

    def _confirm(self, checks: DataFrame, candidates: DataFrame) -> DataFrame:
        """Run the checks on full shingle sets and return the verified edges (``a``, ``b``)."""
        joined = checks.distinct().join(
            candidates.select("doc_id", "signature", "text"), "doc_id"
        )
        ordered = joined.repartition("cell", "lane").sortWithinPartitions(
            "cell", "lane", "visitor"
        )
        return materialize(
            map_batches(ordered, _ExecutorTasks(self.scheme).confirm, "a long, b long")
        )


def _merge_buckets_by_component(members: DataFrame) -> DataFrame:
    """Merge buckets that have the same largest component, when that reduces comparisons.

    A near-duplicate cluster fills a bucket in every band and would otherwise be screened in each.
    """
    outside_main_id = F.when(F.col("component") != F.col("main"), F.col("doc_id"))
    merge_stats = members.groupBy("main").agg(
        F.approx_count_distinct("doc_id").alias("all_members"),
        F.approx_count_distinct(outside_main_id).alias("all_outsiders"),
        F.sum(F.col("outsiders").cast("double")).alias("comparisons"),
    )
    to_merge = merge_stats.filter("double(all_members) * all_outsiders < comparisons")
    merged_columns = {
        "bucket": F.expr("if(comparisons IS NULL, bucket, xxhash64(main))"),
        "size": F.coalesce("all_members", "size"),
        "outsiders": F.coalesce("all_outsiders", "outsiders"),
    }
    rebucketed = lookup_join(members, to_merge, ["main"], "left").withColumns(
        merged_columns
    )
    return rebucketed.select(*members.columns).distinct()


def _labels(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in ``edges`` with its ``component`` (smallest id) and its ``size``."""
    nodes = connected_components(edges)
    aggregates = F.min("node").alias("first"), F.count("*").alias("size")
    labelled = lookup_join(
        nodes, nodes.groupBy("component").agg(*aggregates), ["component"]
    )
    return labelled.selectExpr("node AS doc_id", "first AS component", "size")


@dataclass(frozen=True)
class _ExecutorTasks:
    """Arrow batch functions that run on executors."""

    scheme: MinHash

    def screen(self, batches: Batches) -> Batches:
        """Yield checks for the pairs in each tile whose estimated similarity is high enough."""
        for batch in batches:
            members = batch["members"].flatten()
            signatures = self.scheme.signatures(members.field("signature"))
            doc_id, component, cell, lane, is_probe, outside_main = (
                members.field(name).to_numpy(zero_copy_only=False)
                for name in (
                    "doc_id",
                    "component",
                    "cell",
                    "lane",
                    "visitor",
                    "outsider",
                )
            )
            tile_sizes = batch["members"].value_lengths().to_numpy()
            checks = set()
            for tile in np.split(np.arange(len(members)), np.cumsum(tile_sizes)[:-1]):
                probes = tile[is_probe[tile]]
                build_rows = tile[~is_probe[tile]]
                # If both are outside the largest component, only the lower component id probes.
                eligible = ~outside_main[build_rows] | (
                    component[probes, None] < component[build_rows]
                )
                estimates = self.scheme.estimates(
                    signatures[probes], signatures[build_rows]
                )
                is_candidate = eligible & (estimates >= self.scheme.least_estimate)
                has_candidate = is_candidate.any(axis=1)
                for probe, mask in zip(
                    probes[has_candidate], is_candidate[has_candidate]
                ):
                    cells = set(cell[build_rows[mask]].tolist())
                    checks.update(
                        (cell_id, lane[probe], doc_id[probe], True) for cell_id in cells
                    )
                for lane_id in set(lane[probes[has_candidate]].tolist()):
                    candidates = build_rows[
                        is_candidate[lane[probes] == lane_id].any(axis=0)
                    ]
                    checks.update(
                        (cell[i], lane_id, doc_id[i], False) for i in candidates
                    )
                if len(checks) >= _ROWS_PER_BATCH:
                    yield from _flush(checks, ["cell", "lane", "doc_id", "visitor"])
            yield from _flush(checks, ["cell", "lane", "doc_id", "visitor"])

    def confirm(self, batches: Batches) -> Batches:
        """Link each probe to at most one build row in its cell, trying higher estimates first."""
        rows = (
            row
            for chunk in split_batches(batches, "text")
            for row in zip(
                *(
                    chunk[name].to_pylist()
                    for name in ("cell", "lane", "visitor", "doc_id")
                ),
                self.scheme.signatures(chunk["signature"]),
                self.scheme.sets(chunk["text"]),
            )
        )
        edges = set()
        for _, check_rows in groupby(rows, key=lambda row: row[:2]):
            build_rows = []
            signatures = np.empty((0, self.scheme.longs), np.uint64)
            for _, _, is_probe, doc_id, signature, shingles in check_rows:
                if not is_probe:
                    build_rows.append((doc_id, shingles))
                    signatures = np.vstack([signatures, signature])
                    continue
                estimates = self.scheme.estimates(signature[None], signatures)[0]
                n_candidates = np.count_nonzero(estimates >= self.scheme.least_estimate)
                for i in np.argsort(-estimates)[:n_candidates]:
                    if self.scheme.links(shingles, build_rows[i][1]):
                        edges.add((doc_id, build_rows[i][0]))
                        break
            if len(edges) >= _ROWS_PER_BATCH:
                yield from _flush(edges, ["a", "b"])
        yield from _flush(edges, ["a", "b"])


def _flush(rows: set[tuple], names: list[str]) -> Batches:
    """Yield any buffered rows as one record batch, then clear the buffer."""
    if rows:
        yield pa.record_batch([np.array(column) for column in zip(*rows)], names=names)
        rows.clear()
