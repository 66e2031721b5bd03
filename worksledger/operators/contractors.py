"""Contractor portfolios, joint venture networks and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    count_if,
    explode,
    getbit,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    substring,
    when,
    zeroifnull,
)

from worksledger.functions.hashing import aggregate_digests, sha256
from worksledger.functions.text import holds, name_key, null_if_empty
from worksledger.operators.graph import connected_components
from worksledger.operators.joins import join_lookup, join_skewed
from worksledger.operators.ordering import with_rank
from worksledger.operators.spending import money_total
from worksledger.session import run_in_parallel
from worksledger.sources.scratch import materialize

FIRM = "contractor_source_id"
# Partner pairs are enumerated for contracts with up to this many firms. Larger ones are counted with bitmaps.
MAX_SMALL_VENTURE_SIZE = 16


def _filter_registered(members: DataFrame) -> DataFrame:
    return members.filter(col(FIRM).isNotNull())


def aggregate_portfolios(members: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate curated contracts per registered firm. A joint award counts in full for each member.

    Aggregation runs in stages to avoid skew from firms with a large share of the contracts.
    """
    detail_cols = [
        "is_joint_venture",
        "is_delayed",
        "implementing_office",
        "award_amount_php",
    ]
    registered = _filter_registered(members).select(
        "contract_id", FIRM, "contractor_name", "has_revoked_marker"
    )
    firm_contracts = join_skewed(
        registered,
        contracts.select("contract_id", *detail_cols),
        ["contract_id"],
        "inner",
    )

    names = (
        firm_contracts.groupBy(FIRM, "contractor_name")
        .agg(count("*").alias("rows"), bool_or("has_revoked_marker").alias("revoked"))
        .groupBy(FIRM)
        .agg(
            min_by("contractor_name", struct(-col("rows"), "contractor_name")).alias(
                "contractor_name"
            ),
            bool_or("revoked").alias("has_revoked_marker"),
        )
    )
    count_cols = ["contracts", "joint_ventures", "delayed"]
    totals = (
        firm_contracts.select(FIRM, "contract_id", *detail_cols)
        .distinct()
        .groupBy(FIRM, "implementing_office")
        .agg(
            count("*").alias("contracts"),
            count_if("is_joint_venture").alias("joint_ventures"),
            count_if("is_delayed").alias("delayed"),
            F.sum("award_amount_php").alias("awarded"),
        )
        .groupBy(FIRM)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            count("implementing_office").alias("offices"),
            money_total("awarded").alias("total_award"),
        )
    )
    return names.join(totals, FIRM).select(
        FIRM, "contractor_name", *totals.drop(FIRM).columns, "has_revoked_marker"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each ``node`` and its ``size``. Isolated nodes are singletons."""
    labelled = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    sizes = components.groupBy("component").agg((count("*") + 1).alias("size"))
    return join_lookup(labelled, sizes, ["component"]).fillna({"size": 1})


def build_venture_networks(members: DataFrame) -> DataFrame:
    """Return each registered firm's network of direct and indirect partners, and its direct partner count."""
    memberships = materialize(
        _filter_registered(members)
        .select("contract_id", col(FIRM).alias("node"))
        .distinct()
    )
    ventures = memberships.groupBy("contract_id").agg(
        F.min("node").alias("lead"), count("*").alias("firms")
    )
    venture_members = join_lookup(
        memberships, ventures.filter(col("firms") > 1), ["contract_id"], "inner"
    )
    # Linking each firm to one firm per contract gives the same connected components as linking every pair.
    components, partner_counts = run_in_parallel(
        members.sparkSession,
        lambda: connected_components(venture_members.select("node", "lead")),
        lambda: materialize(_partner_counts(venture_members)),
    )
    firms = memberships.select("node").distinct().join(partner_counts, "node", "left")
    return _with_component(firms, components).select(
        col("node").alias(FIRM),
        col("component").alias("network_id"),
        col("size").alias("network_size"),
        zeroifnull("partners").alias("partners"),
    )


def _partner_counts(members: DataFrame) -> DataFrame:
    """Count each firm's distinct partners exactly, without enumerating pairs in large ventures.

    Firms with the same set of large contracts share a ``circle`` key and the same partners on those
    contracts. These partners are stored as one bitmap per block of firms: the union of the contract
    bitmaps. Partners on small contracts, a bounded number per membership, are enumerated and counted
    only if their bit is not already set.
    """
    large = members.filter(col("firms") > MAX_SMALL_VENTURE_SIZE)
    small = members.filter(col("firms") <= MAX_SMALL_VENTURE_SIZE)
    small_pairs = (
        small.groupBy("contract_id")
        .agg(collect_list("node").alias("nodes"))
        .select(explode("nodes").alias("node"), "nodes")
        .select("node", explode(array_remove("nodes", col("node"))).alias("partner"))
        .distinct()
    )
    firm_groups = materialize(
        large.groupBy("node").agg(
            aggregate_digests(sha256("contract_id")).alias("circle"),
            max_by("contract_id", struct("firms", "contract_id")).alias("largest"),
        )
    )
    if firm_groups.isEmpty():
        return small_pairs.groupBy("node").agg(count("*").alias("partners"))

    # Rank firms by their largest contract so that each contract's firms span few bitmap blocks.
    ranked = with_rank(firm_groups, ["largest", "node"], "number")
    position_cols = bitmap_bucket_number("number").alias("block"), bitmap_bit_position(
        "number"
    ).alias("bit")
    firms = materialize(ranked.select("node", "circle", *position_cols))
    bitmaps = materialize(
        _partner_bitmaps(materialize(join_skewed(large, firms, ["node"])))
    )
    group_counts = bitmaps.groupBy("circle").agg(
        (F.sum(bitmap_count("firms")) - 1).alias("partners")
    )
    large_counts = join_lookup(firms, group_counts, ["circle"]).select(
        "node", "partners"
    )

    pairs = join_skewed(
        materialize(small_pairs), firms.select("node", "circle"), ["node"]
    )
    pairs = join_skewed(
        pairs, firms.select(col("node").alias("partner"), "block", "bit"), ["partner"]
    )
    byte = conv(
        F.hex(substring("firms", shiftright("bit", 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_counted = holds(getbit(byte, (col("bit") % 8).cast("int")) == 1)
    small_only_pairs = join_skewed(pairs, bitmaps, ["circle", "block"]).filter(
        ~is_counted
    )
    counts = large_counts.union(small_only_pairs.select("node", lit(1)))
    return counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _partner_bitmaps(members: DataFrame) -> DataFrame:
    """Build a bitmap per ``circle`` and ``block`` of all ``firms`` on the group's contracts, including its own."""
    contract_bitmaps = members.groupBy("contract_id", "block").agg(
        bitmap_construct_agg("bit").alias("firms")
    )
    blocks = members.groupBy("contract_id").agg(collect_set("block").alias("blocks"))
    # Co-locate each group's rows so that its bitmaps are merged before the next shuffle.
    group_contracts = (
        members.select("circle", "contract_id").distinct().hint("rebalance", "circle")
    )
    group_blocks = join_lookup(group_contracts, blocks, ["contract_id"]).withColumn(
        "block", explode("blocks")
    )
    group_bitmaps = join_lookup(
        group_blocks, contract_bitmaps, ["contract_id", "block"]
    )
    return group_bitmaps.groupBy("circle", "block").agg(
        bitmap_or_agg("firms").alias("firms")
    )


def resolve_firm_identities(members: DataFrame) -> DataFrame:
    """Group each firm's spelling variants and former names, linked by renames and registration numbers.

    Former names truncated in the source are excluded because they cannot be matched reliably.
    """
    full_former_name = when(~col("name_truncated"), col("former_name")).alias("former")
    keys = name_key("contractor_name").alias("node"), null_if_empty(
        name_key("former")
    ).alias("former")
    mentions = materialize(
        members.groupBy("contractor_name", full_former_name, FIRM)
        .count()
        .select(*keys, FIRM, "count")
        .filter(col("node") != "")
    )
    registered = _filter_registered(mentions)
    renamed_firms = (
        registered.groupBy(FIRM)
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter(col("first") != col("last"))
    )
    same_id_edges = join_lookup(
        registered, renamed_firms.drop("last"), [FIRM], "inner"
    ).select("node", "first")
    components = connected_components(
        mentions.select("node", "former").union(same_id_edges)
    )

    former_names = mentions.filter(col("former").isNotNull()).select("former", lit(0))
    name_counts = mentions.select("node", "count").union(former_names)
    names = name_counts.groupBy("node").agg(F.sum("count").alias("member_rows"))
    return _with_component(names, components).select(
        col("node").alias("name_key"),
        col("component").alias("group_key"),
        col("size").alias("group_size"),
        "member_rows",
    )
