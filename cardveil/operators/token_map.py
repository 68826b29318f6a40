"""Merge and audit operations for the token map. Keys and tokens are always compared as exact strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from cardveil.functions import cards
from cardveil.functions.columns import listed, sum_or_zero, union_all
from cardveil.operators.graph import connected_components, follow_links
from cardveil.operators.lookup import lookup_join
from cardveil.operators.tokenizer import TokenLookup, distinct_keys
from cardveil.sources.scratch import StagedTable, stage
from cardveil.sources.token_store import dedup_token_map


def _is_complete_pair() -> Column:
    return col("card_key").isNotNull() & col("token").isNotNull()


def compact_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs into the effective token map, with row and distinct token counts for each key."""
    pair_counts = (
        pairs.filter(col("card_key").isNotNull()).groupBy("card_key", "token").count()
    )
    return pair_counts.groupBy("card_key").agg(
        F.min("token").alias("token"),
        F.sum("count").alias("stored_rows"),
        count("token").alias("distinct_tokens"),
    )


def split_imports(imports: DataFrame) -> tuple[DataFrame, StagedTable]:
    """Return valid deliveries' pairs and the IDs of those rejected for a null token, which would fail all later runs."""
    rejected = stage(
        imports.filter(col("token").isNull()).select("delivery_id").distinct(),
        "refused",
    )
    pairs = imports.select("card_key", "token", "delivery_id")
    return (
        lookup_join(pairs, rejected.df, "delivery_id", rejected.rows, "left_anti")
        if rejected.rows
        else pairs
    ), rejected


def extend_token_map(pairs: DataFrame, imports: DataFrame) -> DataFrame:
    """Add each new key to the effective map, using the smallest token from the first delivery that contains it.

    Stored pairs have a null ``delivery_id`` and sort first, so one aggregation resolves every key without a join.
    """
    pairs_by_key = (
        union_all([pairs, imports])
        .filter(col("card_key").isNotNull())
        .groupBy("card_key")
    )
    first_pairs = pairs_by_key.agg(F.min(struct("delivery_id", "token")).alias("first"))
    return first_pairs.select("card_key", "first.token", "first.delivery_id")


def new_seed_rows(pairs: DataFrame, imports: DataFrame) -> DataFrame:
    """Return only the pairs that the imports would add to the token map."""
    return extend_token_map(pairs, imports).filter(col("delivery_id").isNotNull())


def token_map_integrity(**tables: DataFrame) -> DataFrame:
    """Count nulls, malformed values and one-to-one mapping violations in each named table of pairs."""
    key, token = col("card_key"), col("token")
    all_pairs = union_all(
        df.select(lit(name).alias("table_name"), key, token)
        for name, df in tables.items()
    )
    pair_counts = all_pairs.groupBy("table_name", "card_key", "token").agg(
        count(lit(1)).alias("copies")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")))

    row_counts = pair_counts.groupBy("table_name").agg(
        F.sum("copies").alias("pair_rows"),
        count_rows_where(key.isNull()).alias("null_keys"),
        count_rows_where(token.isNull()).alias("null_tokens"),
        count_rows_where(key.isNotNull() & ~cards.is_valid_key(key)).alias(
            "malformed_keys"
        ),
        count_rows_where(token.isNotNull() & ~cards.is_valid_key(token)).alias(
            "malformed_tokens"
        ),
        F.sum(col("copies") - 1).alias("repeated_rows"),
    )
    is_key = col("side") == 0
    has_multiple_mappings = col("partners") > 1
    violations = (
        pair_counts.filter(_is_complete_pair())
        .select(
            "table_name",
            (key == token).alias("to_itself"),
            posexplode(array(key, token)).alias("side", "end"),
        )
        .groupBy("table_name", "side", "end")
        .agg(count(lit(1)).alias("partners"), bool_or("to_itself").alias("to_itself"))
        .groupBy("table_name")
        .agg(
            count_if(is_key & has_multiple_mappings).alias("conflicting_keys"),
            count_if(~is_key & has_multiple_mappings).alias("shared_tokens"),
            count_if(is_key & col("to_itself")).alias("self_mapped_keys"),
        )
    )
    report = listed(all_pairs.sparkSession, "table_name", tables).join(
        row_counts, "table_name", "left"
    )
    return (
        report.join(violations, "table_name", "left")
        .fillna(0)
        .withColumn("usable", col("null_tokens") == 0)
    )


def token_collisions(pairs: DataFrame, used_keys: DataFrame) -> DataFrame:
    """Find effective tokens shared by multiple keys, with counts of the keys in use and the rows using them."""
    usage_counts = used_keys.groupBy("card_key").agg(count(lit(1)).alias("uses"))
    return (
        dedup_token_map(pairs)
        .join(usage_counts, "card_key", "left")
        .groupBy("token")
        .agg(
            count(lit(1)).alias("key_count"),
            count("uses").alias("keys_in_use"),
            sum_or_zero("uses").alias("auth_rows"),
        )
        .filter("key_count > 1")
    )


def preview_imports(imports: DataFrame, lookup: TokenLookup) -> DataFrame:
    """Dry-run each delivery independently, counting its new, confirmed, overruled and internally conflicting keys."""
    imported_keys = imports.groupBy("delivery_id", "card_key").agg(
        count(lit(1)).alias("pair_rows"),
        count_if(col("token").isNull()).alias("null_tokens"),
        F.min("token").alias("token"),
        F.max("token").alias("last_token"),
    )

    def count_keys_where(condition: Column) -> Column:
        return count_if(_is_complete_pair() & condition)

    imported_token = col("token")
    stored_token = col("in_force")
    return (
        lookup.attach(imported_keys, {"in_force": col("card_key")})
        .groupBy("delivery_id")
        .agg(
            F.sum("pair_rows").alias("pair_rows"),
            F.sum("null_tokens").alias("null_tokens"),
            (F.sum("null_tokens") > 0).alias("refused"),
            count_keys_where(stored_token.isNull()).alias("new_keys"),
            count_keys_where(imported_token == stored_token).alias("confirmed_keys"),
            count_keys_where(imported_token != stored_token).alias("overruled_keys"),
            count_keys_where(imported_token != col("last_token")).alias(
                "conflicting_keys"
            ),
        )
    )


def unused_entries(pairs: DataFrame, used_keys: DataFrame) -> DataFrame:
    """Return unused token map entries. ``reachable`` is false for malformed keys, which no lookup can match."""
    unused = dedup_token_map(pairs).join(
        distinct_keys(used_keys), "card_key", "left_anti"
    )
    return unused.withColumn("reachable", cards.is_valid_key(col("card_key")))


def resolve_token_chains(pairs: DataFrame) -> DataFrame:
    """Resolve each key whose token was re-tokenized to its final token, or flag that it leads to a cycle."""
    effective_map = stage(dedup_token_map(pairs), "map")
    targets = effective_map.df.toDF("target", "final_token")
    # Traverse only the few chained keys. Each path ends at the last key in the chain, which maps to the final token.
    edges = lookup_join(
        effective_map.df.toDF("node", "target"),
        targets,
        "target",
        effective_map.rows,
        "left_semi",
    )
    paths = follow_links(edges).withColumnRenamed("end", "target")
    return lookup_join(paths, targets, "target", effective_map.rows).select(
        col("node").alias("card_key"),
        "final_token",
        (col("hops") + 1).cast("int").alias("hops"),
        col("hops").isNull().alias("looping"),
    )


def conflict_groups(pairs: DataFrame) -> DataFrame:
    """Group keys linked by conflicting pairs into connected components, each identified by its smallest key."""
    edges = pairs.filter(_is_complete_pair()).select("card_key", "token").distinct()
    # A token's owner is its smallest key. Count the token under its owner and link its other keys to that owner.
    owners = edges.groupBy("token").agg(F.min("card_key").alias("owner"))
    owner_edges = stage(
        lookup_join(edges, owners, "token", pairs.count()).select("card_key", "owner"),
        "owned",
    ).df
    is_owner = col("card_key") == col("owner")
    components = connected_components(owner_edges.filter(~is_owner).toDF("high", "low"))
    members = (
        owner_edges.groupBy("card_key")
        .agg(count_if(is_owner).alias("tokens"))
        .join(components.withColumnRenamed("node", "card_key"), "card_key", "left")
        .withColumn("group_key", coalesce("root", "card_key"))
    )
    sizes = members.groupBy("group_key").agg(
        count(lit(1)).alias("key_count"), F.sum("tokens").alias("token_count")
    )
    conflicts = stage(sizes.filter("key_count > 1 or token_count > 1"), "tangles")
    conflicting_keys = lookup_join(
        members, conflicts.df, "group_key", conflicts.rows, "inner"
    )
    return conflicting_keys.select("card_key", "group_key", "key_count", "token_count")
