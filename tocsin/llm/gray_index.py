"""Hamming distance search over 64-bit fingerprints, using a hierarchical Gray-order index.

When sorted by Gray rank, adjacent fingerprints share long bit patterns. Each index node stores the
bits common to all fingerprints in its subtree, as masks of common ones and common zeros. The
differences between two nodes' masks give a lower bound on the distance between their fingerprints,
which can only grow with depth. Node pairs that already exceed the maximum distance are pruned.

Spark sorts the fingerprints into pages of bounded size and traverses the levels above the pages
with joins. Each remaining page pair is then searched within a task.

Sorting separates fingerprints only by their leading bits, so one tree is built for each of
``max_distance + 1`` rotations. A matching pair has an identical leading block in at least one
rotation, so each tree can prune at the first difference in that block without losing a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.scratch import stored
from tocsin.operators.ordering import with_row_number

_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class GrayIndex:
    """Finds pairs within ``max_distance`` bits. The other fields only affect performance."""

    max_distance: int = 3
    page_size: int = 4096
    fanout: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 64 or self.page_size < 1 or self.fanout < 2:
            raise ValueError(
                "Need 0 <= max_distance < 64, page_size >= 1 and fanout >= 2"
            )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``a``, ``b`` that connect distinct, near-duplicate ``fingerprint`` values.

        Each task emits a spanning forest rather than all matching pairs, preserving connectivity.
        """
        pages = self._pages(fingerprints)
        pairs = self._near_pages(pages.drop("codes"))
        for side in ("a", "b"):
            codes = pages.selectExpr(
                "rotation", f"page AS {side}", f"codes AS codes_{side}"
            )
            pairs = pairs.join(codes, ["rotation", side])
        candidates = pairs.selectExpr(
            "rotation", "codes_a", "if(a = b, NULL, codes_b) AS codes_b"
        )
        return candidates.mapInArrow(self._link_pages, "a LONG, b LONG")

    @property
    def _block_bits(self) -> int:
        return min(64 // (self.max_distance + 1), 63)

    def _pages(self, fingerprints: DataFrame) -> DataFrame:
        """Build Gray-ordered pages of rotated fingerprints with masks and leading-block ranges."""
        rotations = [i * self._block_bits for i in range(self.max_distance + 1)]
        rotated = "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, -rotation)"
        exploded = fingerprints.select(
            "fingerprint", F.explode(F.lit(rotations)).alias("rotation")
        )
        entries = exploded.selectExpr("rotation", f"{rotated} AS rank")
        # Decode the Gray code: each rank bit is the XOR of the code's bits at and above it.
        for shift in (1, 2, 4, 8, 16, 32):
            entries = entries.withColumn("rank", F.expr(f"rank ^ (rank >>> {shift})"))

        def to_gray_code(rank: Column) -> Column:
            return rank.bitwiseXOR(F.shiftrightunsigned(rank, 1))

        leading_block = F.shiftright("rank", 64 - self._block_bits)
        return stored(
            entries.orderBy("rotation", "rank")
            .withColumn(
                "page", F.expr(f"monotonically_increasing_id() DIV {self.page_size}")
            )
            .groupBy("rotation", "page")
            .agg(
                F.transform(F.sort_array(F.collect_list("rank")), to_gray_code).alias(
                    "codes"
                ),
                F.bit_and(to_gray_code(F.col("rank"))).alias("ones"),
                F.bit_and(F.bitwise_not(to_gray_code(F.col("rank")))).alias("zeros"),
                F.min(leading_block).alias("first_block"),
                F.max(leading_block).alias("last_block"),
            )
        )

    def _near_pages(self, pages: DataFrame) -> DataFrame:
        """Return the candidate page pairs ``a`` <= ``b`` that remain after top-down pruning."""
        pages = stored(with_row_number(pages, "number", "rotation", ["page"]))
        n_pages = pages.agg(F.max("number")).first()[0] or 0
        widths = [1]
        while widths[-1] * self.fanout < n_pages:
            widths.append(widths[-1] * self.fanout)

        pairs = pages.filter("number = 1").selectExpr("rotation", "0L AS a", "0L AS b")
        for width in reversed(widths):
            nodes = pages.groupBy(
                "rotation", F.expr(f"(number - 1) DIV {width} AS node")
            ).agg(
                F.struct(
                    "node",
                    F.min("page").alias("page"),
                    F.bit_and("ones").alias("ones"),
                    F.bit_and("zeros").alias("zeros"),
                    F.min("first_block").alias("first_block"),
                    F.max("last_block").alias("last_block"),
                ).alias("child")
            )
            for side, child_alias in (("a", "x"), ("b", "y")):
                parent_expr = f"node DIV {self.fanout} AS {side}"
                children = nodes.selectExpr(
                    "rotation", parent_expr, f"child AS {child_alias}"
                )
                pairs = pairs.join(children, ["rotation", side])
            candidates = pairs.filter(
                "x.node <= y.node AND y.first_block <= x.last_block AND "
                f"bit_count(x.ones & y.zeros | x.zeros & y.ones) <= {self.max_distance}"
            )
            pairs = candidates.selectExpr("rotation", "x.node AS a", "y.node AS b")
        return candidates.selectExpr("rotation", "x.page AS a", "y.page AS b")

    def _link_pages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *code_lists in zip(*batch.columns):
                pages = [
                    page.values.to_numpy().view(np.uint64)
                    for page in code_lists
                    if page.is_valid
                ]
                codes = np.concatenate(pages)
                roots = np.arange(len(codes))
                for left, right in self._near_codes(pages):
                    roots = _union_components(
                        roots, left, right + len(codes) - len(pages[-1])
                    )
                shift = rotation.as_py()
                fingerprints = (codes >> shift | codes << -shift % 64).view(np.int64)
                is_child = roots != np.arange(len(codes))
                yield pa.record_batch(
                    {"a": fingerprints[is_child], "b": fingerprints[roots[is_child]]}
                )

    def _near_codes(
        self, pages: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of matching codes within one page or across two, in bounded batches."""
        depth = (max(map(len, pages)) - 1).bit_length()
        trees = [_build_common_bits_tree(codes, depth) for codes in pages]
        stack = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            (ones_a, zeros_a), (ones_b, zeros_b) = trees[0][level], trees[-1][level]
            is_valid = (
                (a < len(ones_a)) & (b < len(ones_b)) & ((a <= b) | (len(pages) == 2))
            )
            a, b = a[is_valid], b[is_valid]
            diff_bits = ones_a[a] & zeros_b[b] | zeros_a[a] & ones_b[b]
            is_near = np.bitwise_count(diff_bits) <= self.max_distance
            is_near &= diff_bits >> 64 - self._block_bits == 0
            if level == 0:
                yield a[is_near], b[is_near]
                continue
            a = (2 * a[is_near, None] + [0, 0, 1, 1]).ravel()
            b = (2 * b[is_near, None] + [0, 1, 0, 1]).ravel()
            for start in range(0, len(a), _PAIRS_PER_BATCH):
                batch_slice = slice(start, start + _PAIRS_PER_BATCH)
                stack.append((level - 1, a[batch_slice], b[batch_slice]))


def _build_common_bits_tree(codes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Build a binary tree of common-ones and common-zeros masks for a page, leaf level first."""
    levels = [np.stack([codes, ~codes])]
    for _ in range(depth):
        left_children = np.arange(0, levels[-1].shape[1], 2)
        levels.append(np.bitwise_and.reduceat(levels[-1], left_children, axis=1))
    return levels


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise and return each element's root (component minimum)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
