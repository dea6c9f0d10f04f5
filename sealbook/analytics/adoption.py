"""Attestation adoption and growth metrics. Exact duplicate rows are counted once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    log1p,
    map_keys,
    month,
    sequence,
    size,
    year,
)

from sealbook import model
from sealbook.functions.measures import count_addresses
from sealbook.functions.times import seconds_between, utc_date
from sealbook.model import has_type_sql, struct_of
from sealbook.operators.calendar import date_window, fill_missing_dates
from sealbook.operators.distinct import distinct_rows
from sealbook.operators.joins import salted_join
from sealbook.operators.ranking import median_seconds
from sealbook.session import local_frame
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import LedgerSource, open_ledger

_FUNNEL_STAGES = (
    (model.CREDENTIALS, model.CREATE_CREDENTIAL),
    (model.SCHEMAS, model.CREATE_SCHEMA),
    (model.TOKENIZATION, model.TOKENIZE_SCHEMA),
    (model.ATTESTATIONS, model.ISSUE_TOKEN),
)


def schema_adoption(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return usage counts and time to first issue for every schema and schema version."""
    ledger = open_ledger(spark, source)
    definitions = (
        ledger.definitions.filter("schema_pda != ''")
        .groupBy("schema_pda")
        .agg(F.min("timestamp").alias("defined_at"))
    )
    usage = (
        distinct_rows(ledger.issues, "schema_pda", "authority", "timestamp")
        .groupBy("schema_pda")
        .agg(
            count("*").alias("issues"),
            count_addresses("authority").alias("issuers"),
            count_distinct(utc_date()).alias("active_days"),
            F.min("timestamp").alias("first_issued"),
        )
    )
    return (
        definitions.join(usage, "schema_pda", "left")
        .fillna(0)
        .withColumn(
            "seconds_to_first_issue", seconds_between("defined_at", "first_issued")
        )
    )


def growth_trend(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return daily issues, their running total and 7-day average, and active and new issuers."""
    issues = distinct_rows(
        open_ledger(spark, source).issues, "authority", utc_date().alias("date")
    )
    # The window runs after the aggregation, on at most one row per issuer per day.
    first_issue_date = F.min("date").over(Window.partitionBy("authority"))
    daily_counts = (
        issues.groupBy("authority", "date")
        .count()
        .withColumn("is_new", col("date") == first_issue_date)
        .groupBy("date")
        .agg(
            F.sum("count").alias("issues"),
            expr("count_if(authority != '') AS active_issuers"),
            expr("count_if(authority != '' AND is_new) AS new_issuers"),
        )
    )
    return fill_missing_dates(daily_counts).select(
        "date",
        "issues",
        F.sum("issues").over(date_window()).alias("cumulative_issues"),
        avg("issues").over(date_window().rowsBetween(-6, 0)).alias("avg_issues_7d"),
        "active_issuers",
        "new_issuers",
    )


def hierarchy_rollup(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return issue totals and exact distinct counts at 'schema', 'credential' and 'total' level.

    Each measure is pre-aggregated by schema and value, and every level is rolled up from that.
    """
    issues = open_ledger(spark, source).issues
    measure_columns = ("is_tokenized", "attestation_pda", "authority", "recipient")
    unpivot_sql = """stack(4,
        'issues', string(is_tokenized), 'addresses', attestation_pda,
        'issuers', authority, 'recipients', recipient) AS (measure, value)"""
    per_schema = materialize(
        distinct_rows(issues, "credential_pda", "schema_pda", *measure_columns)
        .selectExpr("credential_pda", "schema_pda", unpivot_sql)
        .filter("value != ''")
        .groupBy("credential_pda", "schema_pda", "measure", "value")
        .agg(count("*").alias("rows"))
    )

    def roll_up(df: DataFrame, column: str) -> DataFrame:
        grouped = df.withColumn(column, lit("")).groupBy(*df.columns[:-1])
        return grouped.agg(F.sum("rows").alias("rows"))

    per_credential = roll_up(per_schema, "schema_pda")
    # A zero-count placeholder ensures there is a total row even if the ledger has no issues.
    overall = roll_up(per_credential, "credential_pda").union(
        spark.sql("SELECT '', '', '', '', 0")
    )
    levels = {"schema": per_schema, "credential": per_credential, "total": overall}
    labelled_levels = (
        df.withColumn("level", lit(level)) for level, df in levels.items()
    )
    distinct_measures = ("addresses", "issuers", "recipients")
    return (
        reduce(DataFrame.unionByName, labelled_levels)
        .groupBy("level", "credential_pda", "schema_pda")
        .agg(
            expr("sum(if(measure = 'issues', rows, 0)) AS issues"),
            expr(
                "sum(if(measure = 'issues' AND value = '1', rows, 0)) AS tokenized_issues"
            ),
            *(
                expr(f"count_if(measure = '{name}') AS {name}")
                for name in distinct_measures
            ),
        )
    )


def issuer_retention(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return monthly issuer retention, with cohorts defined by the month of first issue.

    Months are in UTC and run through the last month with any issue, including inactive months.
    """
    issues = open_ledger(spark, source).issues.filter("authority != ''")
    month_index = (year(utc_date()) * 12 + month(utc_date()) - 1).alias("month")
    # The first window runs on one row per issuer per month, the second on one row per cohort.
    cohorts = (
        issues.select("authority", month_index)
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("authority")))
        .groupBy("cohort", "month")
        .count()
        .groupBy("cohort")
        .agg(expr("map_from_entries(collect_list(struct(month, count))) AS active"))
        .withColumn(
            "last", F.max(array_max(map_keys("active"))).over(Window.partitionBy())
        )
    )
    return cohorts.withColumn("month", explode(sequence("cohort", "last"))).selectExpr(
        "make_date(int(floor(cohort / 12)), pmod(cohort, 12) + 1, 1) AS cohort_month",
        "month - cohort AS months_since",
        "active[cohort] AS cohort_issuers",
        "coalesce(active[month], 0) AS active_issuers",
        "active_issuers / cohort_issuers AS retention",
    )


def tokenization_funnel(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return the credential count, conversion rate and median wait for each funnel stage.

    The stages are credential, schema, token group and first token. A credential enters a stage at
    its first matching row at or after the time it entered the previous stage.
    """
    ledger = open_ledger(spark, source)
    stage_dfs: list[DataFrame] = []
    for stage, (table, instruction_type) in enumerate(_FUNNEL_STAGES, start=1):
        rows = ledger[table].filter(
            f"{has_type_sql(instruction_type)} AND credential_pda != ''"
        )
        times = rows.selectExpr("credential_pda", "unix_seconds(timestamp) AS time")
        if stage_dfs:
            prev_stage = stage_dfs[-1].selectExpr("credential_pda", "time AS since")
            times = salted_join(times, prev_stage, "credential_pda", "time").filter(
                "time >= since"
            )
        else:
            times = times.withColumn("since", lit(None).cast("long"))
        entry_times = times.groupBy("credential_pda", "since").agg(
            F.min("time").alias("time")
        )
        stage_dfs.append(materialize(entry_times.withColumn("stage", lit(stage))))

    waits = reduce(DataFrame.unionByName, stage_dfs).selectExpr(
        "stage", "time - since AS wait"
    )
    stage_names = [
        (stage, name) for stage, (_, name) in enumerate(_FUNNEL_STAGES, start=1)
    ]
    return (
        local_frame(
            spark, stage_names, struct_of(stage=model.INT, instruction_type=model.TEXT)
        )
        .join(
            waits.groupBy("stage").agg(count("*").alias("credentials")), "stage", "left"
        )
        .fillna(0)
        .join(median_seconds(waits.dropna(), "stage", "wait"), "stage", "left")
        .selectExpr(
            "stage",
            "instruction_type",
            "credentials",
            "try_divide(credentials, lag(credentials) OVER (ORDER BY stage)) AS conversion",
            "median AS median_wait_seconds",
        )
    )


def complexity_usage_fit(spark: SparkSession, source: LedgerSource) -> DataFrame:
    """Return the least-squares fit and correlation of ln(1 + issues) against schema field count.

    A statistic is null if zero variance in field count or usage leaves it undefined.
    """
    ledger = open_ledger(spark, source)
    field_counts = (
        ledger.created_schemas.filter("schema_pda != ''")
        .groupBy("schema_pda")
        .agg(F.max(size("field_names")).alias("x"))
    )
    usage = distinct_rows(ledger.issues, "schema_pda").groupBy("schema_pda").count()
    points = (
        field_counts.join(usage, "schema_pda", "left")
        .fillna(0)
        .withColumn("y", log1p("count"))
    )
    return points.selectExpr(
        "count(*) AS schemas",
        "if(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS slope",
        "avg(y) - slope * avg(x) AS intercept",
        "if(min(y) < max(y), slope * stddev_pop(x) / stddev_pop(y), NULL) AS correlation",
    )
