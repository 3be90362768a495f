"""Jobs that cluster numeric features and evaluate cluster quality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, sqrt

from cohortkit.operators import impute
from cohortkit.operators.features import Scaler, encode_categories, build_category_index
from cohortkit.operators.joins import zip_by_position
from cohortkit.operators.kmeans import numeric
from cohortkit.operators.kmeans.numeric import SegmentationModel
from cohortkit.operators.profile import compute_fingerprint
from cohortkit.operators.silhouette import silhouette_by_label, with_silhouettes
from cohortkit.plans.entities import (
    CAREER_MEASURES,
    COMPANY_MEASURES,
    JOB_SEEKER_MEASURES,
)
from cohortkit.runtime import run_concurrently, local_table, materialize
from cohortkit.sources.csv_files import export_csv
from cohortkit.sources.csv_records import parse_numeric_records, rejected_lines
from cohortkit.sources.layouts import CAREERS, COMPANIES, JOB_SEEKERS
from cohortkit.sources.tables import read_delivery, read_table
from cohortkit.sources.workspace import Workspace

SEED = 42
SWEEP_KS = (2, 3, 4, 5, 6, 7)
LLOYD_STEPS = 20
RANKED_COMPANY_MEASURES = ("list_rank", *COMPANY_MEASURES)

# Default career stage model: junior, dissatisfied mid-career and senior.
CAREER_STAGES = SegmentationModel(
    Scaler.dividing_by({"age": 11, "job_satisfaction": 2.3, "salary": 35_000}),
    [(2.4571, 2.8113, 1.2379), (3.6319, 1.5407, 2.0931), (4.9973, 3.2461, 3.4787)],
)


def attach_labels(
    spark: SparkSession, data_dir: str, model: SegmentationModel = CAREER_STAGES
) -> DataFrame:
    """Assign clusters to the career table using ``model``, leaving incomplete rows unlabelled."""
    labelled = model.assign(read_table(spark, data_dir, "careers"))
    return labelled.select(
        "row_id",
        *model.scaler.features,
        "cluster",
        sqrt("squared_distance").alias("distance"),
    )


def kmeans_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Segment job seekers by city development and training hours.

    Saves the scaler and centres as ``model``, then reloads that model to label the rows.
    """
    workspace = Workspace.open(spark, output_dir)
    seekers = read_table(spark, data_dir, "job_seekers").select(
        "enrollee_id", *JOB_SEEKER_MEASURES
    )
    scaler = Scaler.unit_deviation(seekers, JOB_SEEKER_MEASURES)
    workspace.save_model(
        "model", numeric.fit(seekers, scaler, "enrollee_id", k, seed).model.to_dict()
    )
    model = SegmentationModel.from_dict(workspace.load_model("model"))
    return model.assign(seekers).select(
        *seekers.columns, col("cluster").alias("prediction")
    )


def kmeans_mixed_features(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Cluster job seekers on categorical and numeric features, imputing missing values to keep every row."""
    index_columns = {
        "education_level": "education_index",
        "company_type": "company_type_index",
    }
    seekers = impute.nullify_non_finite(
        read_table(spark, data_dir, "job_seekers"), JOB_SEEKER_MEASURES
    )
    imputed = impute.fill_by_type(
        seekers, [*index_columns, *JOB_SEEKER_MEASURES]
    ).fillna(0, JOB_SEEKER_MEASURES)
    categories = materialize(build_category_index(imputed, list(index_columns)))
    features = [*index_columns.values(), *JOB_SEEKER_MEASURES]
    encoded = materialize(
        encode_categories(imputed, categories, index_columns).select(
            "enrollee_id", *features
        )
    )
    fit = numeric.fit(
        encoded, Scaler.unit_deviation(encoded, features), "enrollee_id", k, seed
    )
    return fit.model.assign(encoded).drop("squared_distance")


def kmeans_sampled_fit(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    seed: int = SEED,
    fraction: float = 0.1,
    min_points: int = 1_000,
) -> DataFrame:
    """Fit k-means on a sample of the complete career rows to reduce cost, then label all complete rows."""
    careers = read_table(spark, data_dir, "careers")
    scaler = Scaler.z_score(careers, CAREER_MEASURES)
    fit = numeric.fit_on_sample(
        careers, scaler, "row_id", k, seed, fraction, min_points
    )
    return fit.model.assign(careers.filter(scaler.accepts())).select(
        "row_id", "cluster"
    )


def kmeans_reproducible(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 3,
    n_iterations: int = LLOYD_STEPS,
) -> DataFrame:
    """Cluster the complete career rows deterministically across runs and machines.

    Centres are initialised from the first ``k`` distinct rows and checkpointed as ``progress`` after
    every iteration. A rerun on the same data resumes from the checkpoint.
    """
    workspace = Workspace.open(spark, output_dir)
    careers = read_table(spark, data_dir, "careers").select("row_id", *CAREER_MEASURES)
    checkpoint_key = {"rows": compute_fingerprint(careers), "k": k}
    checkpoint = workspace.load_model("progress")
    if (
        checkpoint
        and checkpoint["task"] == checkpoint_key
        and checkpoint["steps"] <= n_iterations
    ):
        initial_model, n_completed = (
            SegmentationModel.from_dict(checkpoint["model"]),
            checkpoint["steps"],
        )
    else:
        scaler = Scaler.z_score(careers, CAREER_MEASURES)
        initial_model, n_completed = (
            SegmentationModel(
                scaler, numeric.select_initial_centres(careers, scaler, "row_id", k)
            ),
            0,
        )

    def save_checkpoint(iteration: int, centres: list[numeric.CentreList]) -> None:
        model = replace(initial_model, centres=centres[0])
        workspace.save_model(
            "progress",
            {
                "task": checkpoint_key,
                "steps": n_completed + iteration,
                "model": model.to_dict(),
            },
        )

    (fit,) = numeric.run_lloyd_iterations(
        careers,
        initial_model.scaler,
        [initial_model.centres],
        n_iterations - n_completed,
        save_checkpoint,
    )
    labelled = fit.model.assign(careers.filter(initial_model.scaler.accepts()))
    return labelled.select(
        "row_id", "cluster", sqrt("squared_distance").alias("distance")
    )


def elbow_curve(
    spark: SparkSession,
    data_dir: str,
    k_values: Sequence[int] = SWEEP_KS,
    n_iterations: int = LLOYD_STEPS,
) -> DataFrame:
    """Compute the within-cluster sum of squares of the career rows for each k, using fixed initial centres."""
    careers = read_table(spark, data_dir, "careers")
    scaler = Scaler.z_score(careers, CAREER_MEASURES)
    initial_centres = numeric.select_initial_centres(
        careers, scaler, "row_id", max(k_values)
    )
    fits = numeric.run_lloyd_iterations(
        careers, scaler, [initial_centres[:k] for k in k_values], n_iterations
    )
    return local_table(
        spark, [(k, fit.cost) for k, fit in zip(k_values, fits)], "k int, wssse double"
    )


def cluster_centers(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Cluster companies by growth, size and age, and return the centres in scaled and original units."""
    companies = read_table(spark, data_dir, "companies")
    return numeric.fit(
        companies, Scaler.z_score(companies, COMPANY_MEASURES), "row_id", k, seed
    ).centre_table(spark)


def _fit_merged(zipped: DataFrame, k: int, seed: int) -> numeric.FitResult:
    return numeric.fit(
        zipped,
        Scaler.z_score(zipped, CAREER_MEASURES + RANKED_COMPANY_MEASURES),
        "row_pos",
        k,
        seed,
    )


def _scatter_points(zipped: DataFrame, model: SegmentationModel) -> DataFrame:
    x, y, *_ = model.scaler.scaled()
    return model.assign(zipped.filter(model.scaler.accepts())).select(
        "row_pos", x.alias("x"), y.alias("y"), "cluster"
    )


def cluster_projection(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Cluster careers and companies joined by row position; return the first two scaled features for plotting."""
    careers = read_table(spark, data_dir, "careers").select("row_id", *CAREER_MEASURES)
    companies = read_table(spark, data_dir, "companies").select(
        "row_id", *RANKED_COMPANY_MEASURES
    )
    zipped = materialize(zip_by_position(careers, companies, ["row_id"]))
    return _scatter_points(zipped, _fit_merged(zipped, k, seed).model)


def zip_and_cluster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Join career and company input records by position, cluster the complete rows and return all rows.

    Exports the zipped records, in order, to ``zipped_csv``, overwriting any previous export. Publishes
    ``careers``, ``companies``, ``rejected_lines``, ``labelled``, ``scatter`` and ``centres``.
    """
    workspace = Workspace.open(spark, output_dir)
    lines = read_delivery(spark, data_dir, CAREERS, COMPANIES)
    careers, companies, _ = workspace.publish_all(
        careers=parse_numeric_records(lines, CAREERS, CAREER_MEASURES),
        companies=parse_numeric_records(lines, COMPANIES, RANKED_COMPANY_MEASURES),
        rejected_lines=rejected_lines(lines, CAREERS, COMPANIES),
    ).values()
    line_id_columns = {"line_id_x": "career_line_id", "line_id_y": "company_line_id"}
    # Unlike writing to a table, caching preserves the row order that the export needs.
    zipped = (
        zip_by_position(careers, companies, ["line_id"])
        .withColumnsRenamed(line_id_columns)
        .persist()
    )
    try:
        fit, _ = run_concurrently(
            spark,
            lambda: _fit_merged(zipped, k, seed),
            lambda: export_csv(
                zipped.drop("row_pos", *line_id_columns.values()),
                workspace.path("zipped_csv"),
                replace=True,
            ),
        )
        labelled = workspace.publish_all(
            labelled=fit.model.assign(zipped).drop("squared_distance"),
            scatter=_scatter_points(zipped, fit.model),
            centres=fit.centre_table(spark),
        )["labelled"]
    finally:
        zipped.unpersist()
    return labelled.select(
        "row_pos",
        *line_id_columns.values(),
        col("cluster").isNotNull().alias("is_complete"),
        "cluster",
    )


def scale_and_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k_values: Sequence[int] = SWEEP_KS,
    seed: int = SEED,
) -> DataFrame:
    """Scale two features of the job seeker input records, then fit and evaluate k-means for each k.

    Publishes ``records``, ``rejected_lines``, ``incomplete_records`` and ``score_curve``, which holds
    the silhouette score and within-cluster sum of squares per k. Returns one row per k and cluster.
    """
    workspace = Workspace.open(spark, output_dir)
    lines = read_delivery(spark, data_dir, JOB_SEEKERS)
    features = ["enrollee_id", "city_development_index"]
    records = workspace.publish_all(
        records=parse_numeric_records(lines, JOB_SEEKERS, features),
        rejected_lines=rejected_lines(lines, JOB_SEEKERS),
    )["records"]
    scaler = Scaler.unit_deviation(records, features)
    fits = numeric.sweep_k(records, scaler, "line_id", k_values, seed)
    score_rows = [(k, fit.silhouette, fit.cost) for k, fit in fits.items()]
    workspace.publish_all(
        incomplete_records=records.filter(~scaler.accepts()),
        score_curve=local_table(
            spark, score_rows, "k int, silhouette double, wssse double"
        ),
    )
    cluster_rows = [
        (k, cluster, sum(fit.sizes), size, *centre, fit.silhouette)
        for k, fit in fits.items()
        for cluster, (size, centre) in enumerate(zip(fit.sizes, fit.model.centres))
    ]
    return local_table(
        spark,
        cluster_rows,
        "k int, cluster int, n_points bigint, n_members bigint, "
        "center_enrollee double, center_index double, silhouette double",
    )


def silhouette_score(
    spark: SparkSession, data_dir: str, label: str = "occupation"
) -> DataFrame:
    """Compute silhouette scores for the career rows grouped by ``label``, overall and per label value."""
    careers = read_table(spark, data_dir, "careers").filter(col(label).isNotNull())
    points = (
        Scaler.z_score(careers, CAREER_MEASURES).points(careers).select(label, "point")
    )
    return silhouette_by_label(points, label, len(CAREER_MEASURES))


def silhouette_per_row(
    spark: SparkSession, data_dir: str, n_features: int = 64
) -> DataFrame:
    """Compute each labelled embedding's silhouette score and nearest other cluster to find mislabelled rows."""
    point = col("embedding").cast("array<double>")
    is_valid_point = (F.size(point) == n_features) & forall(
        point, lambda value: F.abs(value) < float("inf")
    )
    points = read_table(spark, data_dir, "embeddings").filter(
        col("label").isNotNull() & is_valid_point
    )
    return with_silhouettes(
        points.select("vec_id", "label", point.alias("point")), "label", n_features
    ).drop("point")
