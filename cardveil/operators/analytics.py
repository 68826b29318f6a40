"""Analytics on tokenized tables. Joins and aggregations use tokens only, never raw card numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    struct,
    substring,
    translate,
    when,
)

from cardveil.functions.columns import sum_or_zero, union_all
from cardveil.operators.graph import follow_links
from cardveil.operators.lookup import lookup_join
from cardveil.operators.ordered import (
    lead_row,
    lag_row,
    running_max,
    running_min,
    running_sum,
    with_window_measures,
)
from cardveil.settings import fits_broadcast
from cardveil.sources.scratch import StagedTable, stage

HOT_SHARE = 0.002
MENTION_WINDOW_HOURS = 168


def spend_per_token(merchant_totals: DataFrame) -> DataFrame:
    """Roll up totals by key and merchant into a row count, amount and distinct merchant count per ``token``."""
    return merchant_totals.groupBy("token").agg(
        F.sum("auth_rows").alias("auth_rows"),
        F.sum("amount").alias("total_amount"),
        count_distinct("merchant_code").alias("merchants"),
    )


def _sum_by_token(key_counts: DataFrame) -> DataFrame:
    return key_counts.groupBy("token").agg(
        *[F.sum(name).alias(name) for name in key_counts.columns if name != "token"]
    )


def find_hot_cards(key_counts: DataFrame, min_share: float = HOT_SHARE) -> DataFrame:
    """Return the tokens with at least ``min_share`` of all ``auths``, with their row counts and the overall total.

    The counts are exact. A frequency sketch of the keys could miss a token shared by many rare keys, and counting
    before the lookup costs no more than deduplicating the keys.
    """
    token_counts = stage(
        _sum_by_token(key_counts), "uses", keyed_rows=sum_or_zero("auths")
    )
    keyed_rows = token_counts.metrics["keyed_rows"]
    return token_counts.df.filter(col("auths") >= min_share * keyed_rows).select(
        "token",
        col("auths").alias("approx_rows"),
        lit(keyed_rows).cast("bigint").alias("keyed_rows"),
    )


def tokens_without_master(key_counts: DataFrame) -> DataFrame:
    """Return tokens in ``auths`` or ``notes`` that have no ``master`` record, flagging those found in ``parents``."""
    orphans = _sum_by_token(key_counts).filter("master = 0 and auths + notes > 0")
    return orphans.select(
        "token",
        col("auths").alias("auth_rows"),
        col("notes").alias("note_rows"),
        (col("parents") > 0).alias("named_as_parent"),
    )


def check_join_preservation(
    key_counts: DataFrame, links: dict[str, Sequence[str]]
) -> DataFrame:
    """Compare join cardinality on keys and on tokens for each pair of linked sources, without running either join."""

    def count_join_rows(df: DataFrame, count_column: str) -> DataFrame:
        counts = df.agg(
            *[
                sum_or_zero(col(left) * col(right)).alias(link)
                for link, (left, right) in links.items()
            ]
        )
        return counts.unpivot([], list(links), "link_name", count_column)

    key_counts = stage(key_counts, "uses").df
    joined = count_join_rows(key_counts, "pairs_by_key").join(
        count_join_rows(_sum_by_token(key_counts), "pairs_by_token"), "link_name"
    )
    return joined.withColumn("preserved", col("pairs_by_key") == col("pairs_by_token"))


def get_latest_records(master: DataFrame, *columns: str) -> DataFrame:
    """Return each card's latest record by ``updated_stamp`` (nulls lowest), breaking ties by highest ``record_id``."""
    latest = F.max(struct("updated_stamp", "record_id", *columns)).alias("latest")
    cards = (
        master.filter(col("card_token").isNotNull()).groupBy("card_token").agg(latest)
    )
    return cards.select(
        "card_token",
        *[f"latest.{name}" for name in ("record_id", *columns, "updated_stamp")],
    )


def card_status_history(master: DataFrame) -> DataFrame:
    """Build each card's status history as contiguous SCD Type 2 periods; the current one has a null ``valid_to``."""
    partition_by = ["card_token"]
    order_by = ["updated_stamp"]
    status = max_by("card_status", "record_id").alias("card_status")
    records = with_window_measures(
        master.dropna(subset=partition_by + order_by)
        .groupBy(partition_by + order_by)
        .agg(status),
        partition_by,
        order_by,
        place=running_sum(lit(1)),
        first_stamp=running_min("updated_stamp"),
        after=lead_row("updated_stamp", "card_status"),
    )
    is_period_end = col("after").isNull() | ~col("after.card_status").eqNullSafe(
        col("card_status")
    )
    period_ends = (
        records.filter(is_period_end)
        .withColumn("valid_to", col("after.updated_stamp"))
        .drop("after")
    )
    return with_window_measures(
        period_ends, partition_by, order_by, before=lag_row("place", "valid_to")
    ).select(
        "card_token",
        coalesce("before.valid_to", "first_stamp").alias("valid_from"),
        "valid_to",
        "card_status",
        (col("place") - coalesce("before.place", lit(0))).alias("record_count"),
    )


def spend_by_product(auths: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate monthly spend by the card's product as of each authorization.

    Authorizations are pre-aggregated by card and month, except in the few months when the product may have changed.
    Only these totals enter the as-of join, which matches each to the card's latest preceding product change.
    """
    changes = _get_product_changes(master)
    month = substring("stamp", 1, 6)
    card_month = concat_ws(" ", "card_token", month).alias("card_month")
    change_months = (
        changes.df.select(card_month).distinct().withColumn("unsettled", lit(True))
    )
    stamp = translate(col("auth_time").cast("string"), "-: ", "").alias("stamp")
    spend = (
        auths.select("card_token", stamp, "amount")
        .dropna(subset=["card_token", "stamp"])
        .select("*", card_month)
    )
    totals = (
        lookup_join(spend, change_months, "card_month", changes.rows)
        .groupBy(
            "card_token",
            when(col("unsettled"), col("stamp")).otherwise(month).alias("stamp"),
        )
        .agg(count(lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    )
    events = union_all([totals, changes.df]).withColumn("is_auth", isnull("record"))
    timeline = with_window_measures(
        events, ["card_token"], ["stamp", "is_auth"], in_force=running_max("record")
    )
    auth_month = concat_ws(
        "-", substring("stamp", 1, 4), substring("stamp", 5, 2)
    ).alias("auth_month")
    return (
        timeline.filter("is_auth")
        .groupBy(auth_month, "in_force.product", "card_token")
        .agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))
        .groupBy("auth_month", "product")
        .agg(
            F.sum("rows").alias("auth_rows"),
            count(lit(1)).alias("cards"),
            F.sum("amount").alias("total_amount"),
        )
    )


def _get_product_changes(master: DataFrame) -> StagedTable:
    """Stage each card's earliest ``record`` with its ``stamp``, or all its records if its product ever changes."""
    record = struct("updated_stamp", "record_id", "product").alias("record")
    records = stage(
        master.dropna(subset=["card_token", "updated_stamp"]).select(
            "card_token", record
        ),
        "records",
    )
    product = struct("record.product")
    cards = records.df.groupBy("card_token").agg(
        F.min("record").alias("record"),
        (F.min(product) != F.max(product)).alias("varies"),
    )
    changed = cards.filter("varies").select("card_token")
    unchanged = cards.filter("not varies").drop("varies")
    changes = lookup_join(
        records.df, changed, "card_token", records.rows, "left_semi"
    ).unionByName(unchanged)
    return stage(changes.withColumn("stamp", col("record.updated_stamp")), "changes")


def auths_before_mentions(
    mentions: DataFrame, auths: DataFrame, hours: int = MENTION_WINDOW_HOURS
) -> DataFrame:
    """Aggregate authorizations in the ``hours`` before ``logged_at``, per ``note_id`` and mentioned ``card_token``.

    The result is the card's running total at the note minus its running total at the start of the window, so the
    cost scales with the sum of a card's mentions and authorizations rather than their product.
    """
    deduped = stage(
        mentions.select("note_id", "card_token", "logged_at").dropna().distinct(),
        "mentions",
    )
    logged_at = col("logged_at")
    window_bounds = create_map(
        lit(-1), logged_at - make_dt_interval(hours=lit(hours)), lit(1), logged_at
    )
    boundary_events = deduped.df.select(
        "card_token", "note_id", explode(window_bounds).alias("sign", "time")
    )
    spend = auths.select("card_token", col("auth_time").alias("time"), "amount").dropna(
        subset="time"
    )
    if fits_broadcast(auths.sparkSession, deduped.rows):
        # Filtering out unmentioned cards is only worthwhile if it needs no extra shuffle.
        spend = spend.join(
            broadcast(deduped.df.select("card_token").distinct()),
            "card_token",
            "left_semi",
        )
    timeline = with_window_measures(
        union_all(
            [
                boundary_events.withColumn("is_auth", lit(0)),
                spend.withColumn("is_auth", lit(1)),
            ]
        ),
        ["card_token"],
        ["time", "is_auth"],
        rows_before=running_sum("is_auth"),
        amount_before=running_sum(col("amount").cast("decimal(20,0)")),
    )
    return (
        timeline.filter("is_auth = 0")
        .groupBy("note_id", col("card_token").alias("token"))
        .agg(
            F.sum(col("sign") * col("rows_before")).alias("auth_rows"),
            sum_or_zero(col("sign") * col("amount_before"))
            .cast("bigint")
            .alias("total_amount"),
        )
    )


def leak_exposure(leaks: DataFrame, master: DataFrame) -> DataFrame:
    """Return the leak count, number of affected deliveries and current status of each leaked ``card_token``."""
    leak_counts = (
        leaks.groupBy("card_token", "table_name", "file_name")
        .count()
        .groupBy("card_token")
        .agg(F.sum("count").alias("leaks"), count(lit(1)).alias("leaking_files"))
    )
    with_status = leak_counts.join(
        get_latest_records(master, "card_status"), "card_token", "left"
    )
    return with_status.select(
        col("card_token").alias("token"), "leaks", "leaking_files", "card_status"
    )


def card_family_roots(master: DataFrame) -> DataFrame:
    """Resolve each card to the root of its ``parent_token`` hierarchy, and count the cards in each family."""
    cards = stage(
        get_latest_records(master, "parent_token").select("card_token", "parent_token"),
        "cards",
    )
    edges = cards.df.filter("parent_token != card_token").toDF("node", "target")
    roots = cards.df.filter("parent_token is null or parent_token = card_token")
    card_roots = union_all(
        [
            follow_links(edges).toDF("card_token", "root_token", "hops"),
            roots.select(
                "card_token",
                col("card_token").alias("root_token"),
                lit(0).alias("hops"),
            ),
        ]
    )
    root = col("root_token")
    family_sizes = (
        card_roots.filter(root.isNotNull())
        .groupBy("root_token")
        .agg(count(lit(1)).alias("family_size"))
    )
    return lookup_join(card_roots, family_sizes, "root_token", cards.rows).select(
        "card_token",
        root,
        col("hops").cast("int"),
        "family_size",
        root.isNull().alias("looping"),
    )
