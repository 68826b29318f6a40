"""Jobs that extend, repair and audit the token map."""

from pyspark.sql import DataFrame, SparkSession

from cardveil.functions.columns import listed, union_all
from cardveil.jobs import map_upkeep
from cardveil.operators import minting, profiling, sketches, token_map
from cardveil.operators.tokenizer import distinct_keys
from cardveil.plans.warehouse import CARD_COLUMNS, Warehouse
from cardveil.services.configured import configured_ff1, configured_remote


def _auth_keys(tables: Warehouse, *columns: str) -> DataFrame:
    return profiling.card_values(
        "card_auths", tables["card_auths"], columns or CARD_COLUMNS["card_auths"]
    )


def merge_token_map(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge imported pairs into the token map (insert-only) and return it with the delivery that added each key."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return map_upkeep.merge_token_map(
        warehouse.store, warehouse["map_imports"], warehouse.reports()
    ).pairs


def compact_token_map(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the token map to one row per key and return each key's previous row and token counts."""
    return map_upkeep.compact_token_map(Warehouse(spark, data_dir, work_dir).store)


def grow_token_map(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mint and append a token for every unmapped key in the extracts' card columns and notes."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return map_upkeep.grow_token_map(
        warehouse.store, warehouse.used_keys(), warehouse.service()
    )


def mint_via_service(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fetch tokens for the authorizations' unmapped keys from the remote service and append them."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return map_upkeep.grow_token_map(
        warehouse.store, _auth_keys(warehouse), configured_remote(spark)
    )


def mint_tokens_ff1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt each distinct card key in the authorizations with FF1, using the configured secret."""
    return configured_ff1(spark).mint(
        distinct_keys(_auth_keys(Warehouse(spark, data_dir)))
    )


def mint_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged token service request returned a token for every key."""
    return minting.mint_completeness(Warehouse(spark, data_dir)["mint_batches"])


def append_minted_pairs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover pairs from complete service responses and append those missing from the token map."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return map_upkeep.append_minted_pairs(
        warehouse.store, warehouse["mint_batches"], warehouse.reports()
    )


def mint_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and requests needed to backfill each authorization delivery, and the resulting map size."""
    warehouse = Warehouse(spark, data_dir)
    return minting.mint_demand(
        warehouse["card_auths"], CARD_COLUMNS["card_auths"], warehouse["token_map"]
    )


def token_map_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, malformed, duplicate and conflicting pairs in the token map and the imports."""
    warehouse = Warehouse(spark, data_dir)
    return token_map.token_map_integrity(
        token_map=warehouse["token_map"], map_imports=warehouse["map_imports"]
    )


def token_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens shared by multiple keys and count the affected authorizations."""
    warehouse = Warehouse(spark, data_dir)
    return token_map.token_collisions(
        warehouse["token_map"], _auth_keys(warehouse, "card_no")
    )


def preview_map_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each import, counting keys that are new, match the stored token or are overridden by it."""
    warehouse = Warehouse(spark, data_dir)
    return token_map.preview_imports(warehouse["map_imports"], warehouse.token_map())


def new_seed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that merging the imports would insert, each with its delivery. Does not modify the map."""
    warehouse = Warehouse(spark, data_dir)
    accepted_df, _ = token_map.split_imports(warehouse["map_imports"])
    return token_map.new_seed_rows(warehouse["token_map"], accepted_df)


def map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored token map's hit rate for each card column."""
    warehouse = Warehouse(spark, data_dir)
    columns_df = union_all(
        profiling.list_columns(table, warehouse[table], cols)
        for table, cols in CARD_COLUMNS.items()
    )
    return profiling.map_coverage(
        warehouse.card_values(), columns_df, warehouse.token_map()
    )


def unused_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored keys that no card column or note references, to support retention decisions."""
    warehouse = Warehouse(spark, data_dir)
    return token_map.unused_entries(warehouse["token_map"], warehouse.used_keys())


def resolve_token_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each key whose token was re-tokenized to its final token, or flag its chain as cyclic."""
    return token_map.resolve_token_chains(Warehouse(spark, data_dir)["token_map"])


def token_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conflicting keys and tokens in the map and imports into connected components to repair as units."""
    warehouse = Warehouse(spark, data_dir)
    return token_map.conflict_groups(
        union_all([warehouse["token_map"], warehouse["map_imports"]])
    )


def approx_distinct_cards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save a sketch per delivery and use the sketches to estimate distinct cards per delivery, table and overall."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    sketches_df = warehouse.save(
        "card_sketches", sketches.delivery_sketches(warehouse.card_values("card_no"))
    )
    return sketches.distinct_cards(
        sketches_df, listed(spark, "table_name", CARD_COLUMNS)
    )


def approx_map_membership(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the token map and test the authorizations' keys against only that filter."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    bloom_filter_df = warehouse.save(
        "token_map_filter", sketches.build_bloom_filter(warehouse["token_map"])
    )
    return sketches.probe_bloom_filter(_auth_keys(warehouse), bloom_filter_df)
