"""Exact self-join of documents on the Jaccard similarity of their word shingles.

`pigeonhole` generates the candidates, and every link (similar pair) is verified on the actual words
rather than hashes. Identical texts are deduplicated first. Each member of a large near-duplicate
cluster is compared once with an anchor document, and only the pairs that remain unresolved are
compared further, in tiles of bounded size.

A text shorter than the shingle size is a single shingle. Null texts and texts without words match
nothing. Rows with a null id are dropped, and for duplicate ids the maximum text is kept.
"""

from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    mode,
    sha2,
    struct,
    unhex,
)

from txwatch.llm.frames import (
    apply_arrow_udf,
    salted_lookup_join,
    settle,
    select_document_texts,
)
from txwatch.llm.pigeonhole import ShingleConfig, build_inverted_lists, count_shingles
from txwatch.operators.graph import connected_components
from txwatch.operators.skew import join_many_to_many
from txwatch.session import shuffle_partitions

# Approximate number of shingles on each side of a tile.
_TILE_SHINGLES = 100_000

_TEAM = ("anchor_id", "is_tied")
_LINK = pa.schema(
    [("left_id", pa.int64()), ("right_id", pa.int64()), ("jaccard", pa.float64())]
)


class JaccardJoin:
    """Jaccard similarity self-join. Candidates are computed eagerly on construction."""

    def __init__(
        self,
        docs: DataFrame,
        shingling: ShingleConfig | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        self._shingling = shingling or ShingleConfig()
        self._texts = select_document_texts(docs, id_column, text_column)
        self._counts = count_shingles(self._texts, self._shingling)
        self._sets = self._distinct_texts_in_reach()
        self._candidates = self._candidates_with_anchors()

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`, the smallest connected document id."""
        anchored = self._verified_against_anchors()
        anchor_edges = anchored.filter("is_tied AND doc_id != anchor_id").select(
            "doc_id", "anchor_id"
        )
        tile_edges = self._compare_in_tiles(anchored, every_link=False).drop("jaccard")
        roots = connected_components(settle(anchor_edges.union(tile_edges))).toDF(
            "representative_id", "root"
        )
        roots_by_digest = self._representatives().join(
            roots, "representative_id", "left"
        )
        return (
            self._for_each_document(settle(roots_by_digest))
            .join(self._counts, "doc_id", "left")
            .select(
                "doc_id",
                coalesce("n_shingles", lit(0)).alias("n_shingles"),
                coalesce("root", "representative_id", "doc_id").alias("component_id"),
            )
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives as `left_id` < `right_id` and `jaccard`.

        Output is quadratic in the size of a near-duplicate cluster; `components` needs far fewer
        pairs.
        """
        anchored = self._candidates.withColumn("is_tied", lit(False))
        return self._compare_in_tiles(anchored, every_link=True).distinct()

    def membership(self) -> DataFrame:
        """Map each `doc_id` to the `representative_id` used for its text in `links`."""
        members = self._for_each_document(self._representatives())
        return members.selectExpr(
            "doc_id", "coalesce(representative_id, doc_id) representative_id"
        )

    def _distinct_texts_in_reach(self) -> DataFrame:
        numerator, denominator = self._shingling.threshold.as_integer_ratio()
        eligible = self._counts.filter(
            f"reach * {denominator} >= n_shingles * {numerator}"
        )
        return settle(
            self._texts.join(eligible, "doc_id")
            .groupBy(_text_digest())
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ("doc_id", "n_shingles", "reach", "text")
                )
            )
        )

    def _representatives(self) -> DataFrame:
        return self._sets.selectExpr("digest", "doc_id AS representative_id")

    def _for_each_document(self, digest_lookup: DataFrame) -> DataFrame:
        digests = settle(self._texts.select("doc_id", _text_digest()))
        return salted_lookup_join(digests, digest_lookup, "digest", "left", by="doc_id")

    def _candidates_with_anchors(self) -> DataFrame:
        """Return each set that shares an inverted list, with its `roles` and `anchor_id`.

        The anchor is the most frequent `head_id` across the set's lists. A role is a list id
        followed by one bit, which is set for a probe. Two sets are a candidate pair if a role of
        one differs from a role of the other only in that bit.
        """
        postings = build_inverted_lists(self._sets, self._shingling)
        list_stats = postings.groupBy("list_id").agg(
            count_if("is_listed").alias("length"),
            expr(
                "bool_or(probes) AND bool_or(is_listed) AND count(*) > 1 AS is_shared"
            ),
        )
        shared_lists = list_stats.filter("is_shared")
        postings = settle(
            salted_lookup_join(postings, shared_lists, "list_id", by="doc_id")
        )
        # Each edit removes a near-duplicate from some long lists, so the original scores highest.
        indexed = postings.filter("is_listed")
        list_heads = (
            indexed.withColumn(
                "votes", F.sum("length").over(Window.partitionBy("doc_id"))
            )
            .groupBy("list_id")
            .agg(max_by("doc_id", struct("votes", "doc_id")).alias("head_id"))
        )
        roles_expr = """concat(collect_list(shiftleft(list_id, 1)) FILTER (WHERE is_listed),
                          collect_list(shiftleft(list_id, 1) | 1) FILTER (WHERE probes)) AS roles"""
        candidates = (
            salted_lookup_join(postings, list_heads, "list_id", by="doc_id")
            .groupBy("doc_id")
            .agg(
                mode("head_id", deterministic=True).alias("anchor_id"), expr(roles_expr)
            )
        )
        return settle(candidates.join(self._sets.drop("digest"), "doc_id"))

    def _verified_against_anchors(self) -> DataFrame:
        """Return the candidates with `is_tied`, true if a set is its anchor or is similar to it."""
        anchors = self._sets.selectExpr("doc_id AS anchor_id", "text AS anchor_text")
        pairs = salted_lookup_join(self._candidates, anchors, "anchor_id", by="doc_id")
        verify = partial(_are_similar, shingling=self._shingling)
        matches_anchor = apply_arrow_udf(
            verify, "boolean", col("text"), col("anchor_text")
        )
        return settle(pairs.withColumn("is_tied", matches_anchor).drop("anchor_text"))

    def _compare_in_tiles(self, candidates: DataFrame, every_link: bool) -> DataFrame:
        """Verify each document against its groups from `_get_candidate_groups`.

        The build side (`host`) and the probe side (`guest`) are both split into bounded partitions.
        """
        candidate_groups = _get_candidate_groups(candidates)
        partition_counts = candidate_groups.groupBy("host").agg(
            expr(f"int(ceil(host.weight / {_TILE_SHINGLES})) AS host_parts"),
            expr(f"int(ceil(sum(n_shingles) / {_TILE_SHINGLES})) AS guest_parts"),
        )

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return df.selectExpr(
                "host",
                f"int(pmod(xxhash64(doc_id), {side}_parts)) AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
                f"'{side}' AS side",
                "if(is_tied, anchor_id, doc_id) AS known_with",
                *("doc_id", "n_shingles", "reach", "roles", "text"),
            )

        def verify_tile(members: pa.Table) -> pa.Table:
            return _verify_tile_candidates(
                members.drop_columns(tile_keys), shingling, every_link
            )

        counts_by_group = partition_counts.select(
            "*", *(f"host.{name}" for name in _TEAM)
        )
        build_side = salted_lookup_join(candidates, counts_by_group, _TEAM, by="doc_id")
        probe_side = salted_lookup_join(
            candidate_groups.drop("n_shingles"), partition_counts, "host", by="doc_id"
        )
        members = assign_tiles(build_side, "host", "guest").unionByName(
            assign_tiles(probe_side.join(candidates, "doc_id"), "guest", "host")
        )
        tile_keys = ["host", "host_part", "guest_part"]
        shingling = self._shingling
        tiles = members.repartition(
            shuffle_partitions(candidates.sparkSession), *tile_keys
        ).groupBy(*tile_keys)
        return tiles.applyInArrow(
            verify_tile, "left_id long, right_id long, jaccard double"
        )


def _get_candidate_groups(candidates: DataFrame) -> DataFrame:
    """Pair each `doc_id` with every candidate group (`host`) at least as large as its own group.

    A group (`team`) is the sets with the same `anchor_id` and `is_tied`. A large near-duplicate
    cluster therefore stays on the build side, and its members are never paired with each other.
    """
    candidates = candidates.withColumn("team", struct(*_TEAM))
    weights = candidates.groupBy("team").agg(F.sum("n_shingles").alias("weight"))
    roles = candidates.select(
        "doc_id", "n_shingles", "team", explode("roles").alias("role")
    )
    group_roles = salted_lookup_join(
        roles.select("team", "role").distinct(), weights, "team", by="role"
    )
    group_roles = settle(
        group_roles.select("team", "role", struct("weight", "team.*").alias("guest"))
    )
    build_roles = group_roles.selectExpr("guest AS host", "role ^ 1 AS role")
    group_pairs = join_many_to_many(
        group_roles, build_roles, ["role"], spread_by=["team"]
    ).filter("guest < host OR guest = host AND NOT team.is_tied")
    doc_group_pairs = salted_lookup_join(
        roles, group_pairs, ["team", "role"], by="doc_id"
    )
    return settle(doc_group_pairs.select("doc_id", "n_shingles", "host").distinct())


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _are_similar(
    texts: pa.Array, others: pa.Array, shingling: ShingleConfig
) -> pa.Array:
    def is_similar(text: str, other: str) -> bool:
        if text == other:
            return True
        left = shingling.exact(text)
        right = shingling.exact(other)
        return shingling.links(len(left & right), len(left), len(right))

    return pa.array(map(is_similar, texts.to_pylist(), others.to_pylist()), pa.bool_())


def _verify_tile_candidates(
    tile: pa.Table, shingling: ShingleConfig, every_link: bool
) -> pa.Table:
    """Verify each probe-side (`guest`) set against its build-side (`host`) candidates.

    Unless `every_link` is true, pairs already known to be connected are skipped.
    """
    members = tile.to_pylist()
    shingle_ids, shingle_cache, parents = {}, {}, {}

    def get_shingle_ids(member: dict) -> set[int]:
        if member["doc_id"] not in shingle_cache:
            shingle_cache[member["doc_id"]] = {
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in shingling.exact(member["text"])
            }
        return shingle_cache[member["doc_id"]]

    def find_root(member: dict) -> int:
        while member["known_with"] in parents:
            member["known_with"] = parents[member["known_with"]]
        return member["known_with"]

    inverted_index = defaultdict(list)
    for row_idx, member in enumerate(members):
        for role in member["roles"] if member["side"] == "host" else ():
            inverted_index[role ^ 1].append(row_idx)

    links = []
    for left in (member for member in members if member["side"] == "guest"):
        for row_idx in set().union(
            *(inverted_index.get(role, ()) for role in left["roles"])
        ):
            right = members[row_idx]
            passes_size_filter = (
                right["n_shingles"] <= left["reach"]
                and left["n_shingles"] <= right["reach"]
            )
            if not passes_size_filter or find_root(left) == find_root(right):
                continue
            left_shingles = get_shingle_ids(left)
            right_shingles = get_shingle_ids(right)
            overlap = len(left_shingles & right_shingles)
            if shingling.links(overlap, len(left_shingles), len(right_shingles)):
                jaccard = overlap / (len(left_shingles) + len(right_shingles) - overlap)
                links.append((*sorted([left["doc_id"], right["doc_id"]]), jaccard))
                if not every_link:
                    parents[find_root(left)] = find_root(right)
    return pa.Table.from_struct_array(pa.array(links, pa.struct(_LINK)))
