"""K-means clustering of issuers and schemas. Exact duplicate rows are counted once."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    array_union,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    log,
    struct,
)

from sealbook.functions.measures import count_tokenized
from sealbook.functions.words import words
from sealbook.operators.clustering import fit_best_kmeans
from sealbook.operators.distinct import distinct_rows
from sealbook.operators.ranking import top_n_per_key
from sealbook.sinks.folders import materialize
from sealbook.sources.ledger import LedgerSource, open_ledger

# SQL expressions for the features used to cluster issuers.
_BEHAVIOUR_FEATURES = (
    "ln(1 + issues)",
    "ln(1 + schemas)",
    "tokenized_share",
    "permanent_share",
)

_NUM_HASH_FEATURES = 1 << 15
_KEYWORDS_PER_CLUSTER = 5
_NAME_TERM_WEIGHT = 5


def authority_segments(
    spark: SparkSession, source: LedgerSource, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster issuing authorities by behaviour, returning each one's metrics and ``segment``.

    Issue volume, schema count, tokenized share and non-expiring share are weighted equally.
    """
    issues = open_ledger(spark, source).issues.filter("authority != ''")
    profiles = materialize(
        distinct_rows(issues, "authority", "schema_pda", "is_tokenized", "expiry")
        .groupBy("authority")
        .agg(
            count("*").alias("issues"),
            count_distinct("schema_pda").alias("schemas"),
            expr("count_if(is_tokenized = 1) / count(*) AS tokenized_share"),
            expr("count_if(expiry = 0) / count(*) AS permanent_share"),
        )
    )
    stddev_sql = "if(min({0}) < max({0}), stddev_pop({0}), 1)".format
    n_authorities, *stddevs = profiles.selectExpr(
        "count(*)", *map(stddev_sql, _BEHAVIOUR_FEATURES)
    ).first()
    if not n_authorities:
        return profiles.withColumn("segment", lit(0))
    scaled = (
        expr(feature) / stddev
        for feature, stddev in zip(_BEHAVIOUR_FEATURES, stddevs, strict=True)
    )
    features = profiles.withColumn("features", array_to_vector(array(*scaled)))
    return (
        fit_best_kmeans(features, segments, "segment", seed=seed)
        .transform(features)
        .drop("features")
    )


def schema_use_cases(
    spark: SparkSession, source: LedgerSource, use_cases: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster schemas into use cases by text similarity and return each cluster's issue volume.

    Every defined schema belongs to exactly one cluster. ``keywords`` holds the cluster's top terms,
    and ``busiest_schema`` is its most used schema with a non-empty name.
    """
    ledger = open_ledger(spark, source)
    schemas = ledger.first_definitions("name", "description", "field_names")
    usage = (
        distinct_rows(ledger.issues, "schema_pda", "is_tokenized")
        .groupBy("schema_pda")
        .agg(count("*").alias("uses"), count_tokenized().alias("tokenized"))
    )
    return (
        cluster_schemas_by_text(schemas.filter("schema_pda != ''"), use_cases, seed)
        .join(usage, "schema_pda", "left")
        .fillna(0)
        .groupBy("use_case", "keywords")
        .agg(
            count("*").alias("schemas"),
            expr("count_if(uses > 0) AS used_schemas"),
            F.sum("uses").alias("issues"),
            F.sum("tokenized").alias("tokenized_issues"),
            expr("max(struct(name != '', uses, name)).name AS busiest_schema"),
        )
        .orderBy(desc("issues"), "use_case")
    )


def cluster_schemas_by_text(
    schemas: DataFrame, groups: int, seed: int = 0
) -> DataFrame:
    """Assign each schema a ``use_case`` ID and ``keywords`` using k-means on TF-IDF vectors.

    Schema and field names are more informative than the description, regardless of its length, so
    their terms are repeated until they carry several times its weight in the vector.
    Terms are feature-hashed, so there is no limit on vocabulary size.
    """
    name_terms = array_union(words("name"), words(array_join("field_names", " ")))
    repeats_sql = (
        f"int(ceil({_NAME_TERM_WEIGHT} * sqrt((size(prose) + 1) / (size(naming) + 1))))"
    )
    documents = materialize(
        schemas.withColumns(
            {"naming": name_terms, "prose": array_distinct(words("description"))}
        )
        .withColumn(
            "words",
            expr(f"concat(flatten(array_repeat(naming, {repeats_sql})), prose)"),
        )
        .select("schema_pda", "name", "words")
    )
    if documents.filter("size(words) > 0").isEmpty():
        return documents.selectExpr(
            "schema_pda", "name", "0 AS use_case", "'' AS keywords"
        )
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=_NUM_HASH_FEATURES),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    tfidf_model = Pipeline(stages=stages).fit(documents)
    features = materialize(tfidf_model.transform(documents).drop("counts", "weights"))

    clustered = fit_best_kmeans(features, groups, "use_case", seed=seed).transform(
        features
    )
    # The keywords table has one row per cluster, so it is small enough to broadcast.
    labelled = clustered.join(
        broadcast(_extract_top_keywords(clustered, documents.count())),
        "use_case",
        "left",
    )
    return labelled.selectExpr(
        "schema_pda", "name", "use_case", "ifnull(keywords, '') AS keywords"
    )


def _extract_top_keywords(clustered: DataFrame, n_schemas: int) -> DataFrame:
    """Return each cluster's top terms by total TF-IDF weight, computed without feature hashing."""
    term_stats = (
        clustered.selectExpr("*", "size(words) AS size", "explode(words) AS word")
        .groupBy("use_case", "word")
        .agg(
            expr("sum(1 / size) AS share"), count_distinct("schema_pda").alias("users")
        )
    )
    doc_freq = F.sum("users").over(Window.partitionBy("word"))
    weighted = term_stats.withColumn(
        "weight", F.round(col("share") * log((n_schemas + 1) / doc_freq), 6)
    )
    top_terms = top_n_per_key(
        weighted, "use_case", [desc("weight"), "word"], _KEYWORDS_PER_CLUSTER
    )
    sorted_terms = array_sort(collect_list(struct("place", "word")))["word"]
    return top_terms.groupBy("use_case").agg(
        array_join(sorted_terms, ", ").alias("keywords")
    )
