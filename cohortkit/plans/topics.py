"""Text clustering jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline, lit, size, struct, when

from cohortkit.operators.kmeans import sparse
from cohortkit.operators.tfidf import Vocabulary
from cohortkit.plans import entities
from cohortkit.plans.clustering import SWEEP_KS
from cohortkit.runtime import materialize

SEED = 0


def _cluster_non_empty(
    vectors: DataFrame, id_column: str, vocabulary_size: int, k: int, seed: int
) -> DataFrame:
    """Add ``n_terms`` and ``cluster``. Empty vectors are excluded from the fit and get a null cluster."""
    has_terms = size("vector") > 0
    model = sparse.fit(vectors.filter(has_terms), id_column, vocabulary_size, k, seed)
    return model.assign(vectors, id_column).withColumns(
        {
            "n_terms": size("vector").cast("long"),
            "cluster": when(has_terms, col("cluster")),
        }
    )


def text_k_sweep(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = SWEEP_KS, seed: int = SEED
) -> DataFrame:
    """Cluster the startup descriptions for each k and report the assignments and silhouette scores."""
    vocabulary = entities.fit_startup_vocabulary(spark, data_dir).numbered()
    vectors = clustered = materialize(
        vocabulary.vectors(entities.startup_documents(spark, data_dir))
    )
    result_structs = []
    for k, model in sparse.sweep(
        vectors, "startup_id", vocabulary.size, ks, seed
    ).items():
        clustered = model.assign(clustered, "startup_id", f"cluster_{k}")
        score = lit(model.silhouette).cast("double").alias("silhouette")
        result_structs.append(
            struct(
                lit(k).alias("k"),
                "startup_id",
                col(f"cluster_{k}").alias("cluster"),
                score,
            )
        )
    return clustered.select(inline(array(*result_structs)))


def kmeans_text_topics(
    spark: SparkSession, data_dir: str, k: int = 12, seed: int = SEED
) -> DataFrame:
    """Cluster startup descriptions into topics and label each topic with its top-weighted terms."""
    vocabulary = entities.fit_startup_vocabulary(spark, data_dir).numbered()
    vectors = materialize(
        vocabulary.vectors(entities.startup_documents(spark, data_dir))
    )
    clustered = materialize(
        _cluster_non_empty(vectors, "startup_id", vocabulary.size, k, seed)
    )
    top_terms = sparse.get_top_terms(clustered, vocabulary.terms.table)
    startup_topics = clustered.join(
        broadcast(top_terms), "cluster", "left"
    )  # Broadcasts only one row per cluster.
    return startup_topics.select("startup_id", "n_terms", "cluster", "top_terms")


def cluster_faculty_profiles(
    spark: SparkSession, data_dir: str, k: int = 12, seed: int = SEED
) -> DataFrame:
    """Cluster faculty by profile text. Tokens that appear in every profile have zero weight."""
    docs = entities.read_faculty_documents(spark, data_dir, "faculty_id")
    vocabulary = Vocabulary.fit(
        docs, entities.profile_analyzer(spark, data_dir), idf_offset=0.0
    ).numbered()
    clustered = _cluster_non_empty(
        materialize(vocabulary.vectors(docs)), "row_id", vocabulary.size, k, seed
    )
    return clustered.select(
        "row_id", "faculty_id", col("n_terms").alias("n_tokens"), "cluster"
    )
