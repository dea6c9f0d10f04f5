"""Open attestations, token supply and wallet holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lead,
    sort_array,
    struct,
)

from sealbook.functions.measures import count_addresses, null_if_empty
from sealbook.functions.times import DAY, period_number
from sealbook.model import CLOSE_TYPES, ISSUE_TOKEN, ISSUE_TYPES, has_type_column
from sealbook.operators.calendar import date_window, fill_missing_dates
from sealbook.operators.distinct import distinct_rows
from sealbook.operators.ledger_order import last_rows
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger


def get_open_attestations(ledger: Ledger, *columns: str) -> DataFrame:
    """Return the address, type and ``columns`` of attestations whose latest event is an issue.

    Expired attestations are included.
    """
    latest_events = last_rows(
        ledger.lifecycle, ["attestation_pda"], ["instruction_type", *columns]
    )
    return latest_events.filter(has_type_column(*ISSUE_TYPES))


def token_supply(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return minted and live token counts per tokenized schema, with its latest declared maximum."""
    ledger = open_ledger(spark, source)
    limits = (
        ledger.tokenization.filter("schema_pda != ''")
        .groupBy("schema_pda")
        .agg(expr("max(struct(slot, max_size)).max_size AS max_size"))
    )
    minted_counts = (
        _get_minted_tokens(ledger, "schema_pda").groupBy("schema_pda").count()
    )
    live_counts = (
        _get_open_tokens(ledger)
        .groupBy("schema_pda")
        .agg(
            count("*").alias("live_tokens"),
            count_addresses("recipient").alias("holders"),
        )
    )
    return (
        limits.join(
            minted_counts.withColumnRenamed("count", "minted"), "schema_pda", "left"
        )
        .join(live_counts, "schema_pda", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(live_tokens, max_size) AS fill_ratio",
            "live_tokens > max_size AS over_limit",
        )
    )


def recipient_holdings(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Summarize the attestation tokens received and currently held by each wallet."""
    ledger = open_ledger(spark, source)
    received_stats = (
        _get_minted_tokens(ledger, "recipient", "credential_pda", "timestamp")
        .filter("recipient != ''")
        .groupBy("recipient")
        .agg(
            count("*").alias("tokens_received"),
            count_addresses("credential_pda").alias("credentials"),
            F.min("timestamp").alias("first_received"),
            F.max("timestamp").alias("last_received"),
        )
    )
    holdings = (
        _get_open_tokens(ledger)
        .groupBy("recipient", "token_symbol")
        .count()
        .groupBy("recipient")
        .agg(
            F.sum("count").alias("tokens"),
            sort_array(collect_list(null_if_empty("token_symbol"))).alias("symbols"),
        )
    )
    return received_stats.join(holdings, "recipient", "left").selectExpr(
        "recipient",
        "tokens_received",
        "coalesce(tokens, 0) AS tokens_held",
        "credentials",
        "coalesce(symbols, array()) AS held_symbols",
        "first_received",
        "last_received",
    )


def daily_live_attestations(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Count the attestations open at the end of each day, and how many of them have expired.

    To avoid exploding addresses to one row per day, each state emits a delta of +1 on its start
    day and -1 on its end day. The totals are running sums of these deltas.
    """
    events = open_ledger(spark, source).lifecycle.withColumn(
        "day", period_number("timestamp", DAY)
    )
    state = struct(
        "timestamp", "slot", has_type_column(*CLOSE_TYPES).alias("closed"), "expiry"
    )
    # Aggregating first limits the window input to one row per address and day.
    next_change = lead("day").over(Window.partitionBy("attestation_pda").orderBy("day"))
    states = (
        events.groupBy("attestation_pda", "day")
        .agg(F.max(state).alias("state"))
        .withColumn("until", next_change)
        .selectExpr(
            "day",
            "until",
            "int(NOT state.closed) AS opens",
            f"greatest(day, (greatest(state.expiry, 1) - 1) div {DAY}) AS expiry_day",
            "int(opens = 1 AND state.expiry > 0 AND (expiry_day < until) IS NOT FALSE) AS expires",
        )
    )
    deltas = states.selectExpr("""stack(3,
        day, opens, 0,
        if(expires = 1, expiry_day, NULL), 0, 1,
        until, -opens, -expires) AS (day, opened, expired)""")
    daily_deltas = (
        deltas.filter(col("day") <= events.agg(F.max("day")).scalar())
        .groupBy(expr("date_from_unix_date(int(day)) AS date"))
        .agg(F.sum("opened").alias("opened"), F.sum("expired").alias("expired"))
    )
    totals = fill_missing_dates(daily_deltas).select(
        "date",
        F.sum("opened").over(date_window()).alias("open_attestations"),
        F.sum("expired").over(date_window()).alias("expired_attestations"),
    )
    return totals.selectExpr(
        "*", "open_attestations - expired_attestations AS valid_attestations"
    )


def _get_minted_tokens(ledger: Ledger, *columns: str) -> DataFrame:
    """Return ``columns`` for each distinct token issue event with a non-empty attestation address."""
    return distinct_rows(ledger.token_issues.filter("attestation_pda != ''"), *columns)


def _get_open_tokens(ledger: Ledger) -> DataFrame:
    open_attestations = get_open_attestations(
        ledger, "schema_pda", "token_symbol", "recipient"
    )
    return open_attestations.filter(has_type_column(ISSUE_TOKEN))
