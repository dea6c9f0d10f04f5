"""Predict from historical data how likely a new attestation is to be closed within 30 days."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, transform, unix_seconds
from pyspark.sql.types import DoubleType

from sealbook.functions import claims
from sealbook.functions.times import DAY, as_of_seconds, seconds_between, utc_date
from sealbook.functions.words import words
from sealbook.model import LONG, struct_of
from sealbook.operators.joins import salted_join
from sealbook.session import local_frame
from sealbook.sinks.folders import materialize, work_folder
from sealbook.sources.ledger import Ledger, LedgerSource, open_ledger

log = logging.getLogger(__name__)

HORIZON_SECONDS = 30 * DAY
# The training cutoff is two horizons ago, leaving one horizon of labelled holdout examples.
TRAINING_AGE_SECONDS = 2 * HORIZON_SECONDS

_NUM_HASH_FEATURES = 1 << 16
# L2 penalty as a pseudo-count: a feature needs about this many examples to get its full weight.
_PRIOR_STRENGTH = 10.0
_METRICS_SCHEMA = struct_of(
    training_examples=LONG,
    held_out_examples=LONG,
    roc_area=DoubleType(),
    brier=DoubleType(),
)


def closure_risk_model(
    spark: SparkSession, source: LedgerSource, output: str | None = None
) -> DataFrame:
    """Score the 30-day closure risk of each attestation first issued in the last 60 days.

    A logistic regression is trained on all older attestations. ``closed_within_30d`` is the actual
    outcome, or null until 30 days have elapsed. Holdout metrics on those outcomes are logged and
    written to ``output``.
    """
    examples = materialize(_build_examples(open_ledger(spark, source)))
    is_training = col("age") >= TRAINING_AGE_SECONDS
    n_train, n_closed = (
        examples.filter(is_training).selectExpr("count(*)", "count_if(closed)").first()
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    features = hashing_tf.transform(examples)
    recent = features.filter(~is_training)
    if 0 < n_closed < n_train:
        classifier = LogisticRegression(
            regParam=_PRIOR_STRENGTH / n_train,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        training = features.filter(is_training)
        model = classifier.fit(
            training.selectExpr("features", "double(closed) AS label")
        )
        recent = model.transform(recent).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # With fewer than two classes in the training set, fall back to a smoothed base rate.
        recent = recent.withColumn("risk", lit((n_closed + 1) / (n_train + 2)))

    label_sql = f"if(age >= {HORIZON_SECONDS}, closed, NULL) AS closed_within_30d"
    scored = materialize(
        recent.selectExpr("attestation_pda", "issued_at", label_sql, "risk")
    )
    metrics = (n_train, *evaluate_holdout(scored))
    log.info(
        "closure risk: trained on %d, tested on %d, ROC area %s, Brier score %s",
        *metrics,
    )
    local_frame(spark, [metrics], _METRICS_SCHEMA).write.json(
        output or work_folder(spark, "risk-quality")
    )
    return scored


def evaluate_holdout(scored: DataFrame) -> tuple[int, float | None, float | None]:
    """Return the count, ROC AUC and Brier score of the scored rows with a known outcome."""
    labelled = scored.selectExpr("risk", "double(closed_within_30d) AS label").dropna()
    n_rows, n_closed, brier = labelled.selectExpr(
        "count(*)", "count_if(label = 1)", "avg(pow(risk - label, 2))"
    ).first()
    if not 0 < n_closed < n_rows:
        return n_rows, None, brier
    return (
        n_rows,
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled),
        brier,
    )


def _build_examples(ledger: Ledger) -> DataFrame:
    """Build one example per issued address, with ``issued_at``, ``age`` and ``traits``.

    The ``closed`` label is true if the address was closed within the horizon.
    """
    issues = materialize(_get_first_issues(ledger))
    as_of = as_of_seconds(None, ledger.attestations)
    return (
        salted_join(
            issues,
            _build_schema_features(ledger),
            "schema_pda",
            "attestation_pda",
            how="left",
        )
        .join(_find_closed_within_horizon(ledger, issues), "attestation_pda", "left")
        .select(
            "attestation_pda",
            "issued_at",
            (as_of - unix_seconds("issued_at")).alias("age"),
            expr(
                "array_union(traits, coalesce(schema_traits, array('undefined'))) AS traits"
            ),
            expr("closed IS TRUE AS closed"),
        )
    )


def _get_first_issues(ledger: Ledger) -> DataFrame:
    """Return each address's first issue, with the features available at that time."""
    first_issue = expr(f"""min(struct(timestamp AS issued_at, slot, schema_pda, array(
        'schema=' || schema_pda,
        'credential=' || credential_pda,
        'signer=' || authority,
        'tokenized=' || is_tokenized,
        'validity=' || if(expiry = 0, 'none', string(ceil(log2(greatest(validity / {DAY}, 1))))),
        'size=' || ceil(log2(1 + octet_length(claim_data)))
    ) AS traits)) AS first""")
    return (
        ledger.issues.filter("attestation_pda != ''")
        .withColumn("validity", claims.validity_seconds())
        .groupBy("attestation_pda")
        .agg(first_issue)
        .select("attestation_pda", "first.*")
    )


def _build_schema_features(ledger: Ledger) -> DataFrame:
    """Build features from schema and field names so the model generalizes to unseen schemas."""
    features = concat(
        transform(words("name"), lambda word: concat(lit("name="), word)),
        transform("field_names", lambda name: concat(lit("field="), name)),
    )
    schemas = ledger.first_definitions("name", "field_names")
    return schemas.select("schema_pda", features.alias("schema_traits"))


def _find_closed_within_horizon(ledger: Ledger, first_issues: DataFrame) -> DataFrame:
    """Return the addresses closed within the horizon after their first issue."""
    # The horizon is longer than a day, so checking each day's first and last close is sufficient.
    daily_closes = ledger.closes.groupBy("attestation_pda", utc_date()).agg(
        F.min("timestamp").alias("first_close"), F.max("timestamp").alias("last_close")
    )
    return (
        first_issues.join(daily_closes, "attestation_pda")
        .filter("last_close >= issued_at")
        .filter(seconds_between("issued_at", "first_close") <= HORIZON_SECONDS)
        .selectExpr("attestation_pda", "true AS closed")
        .distinct()
    )
