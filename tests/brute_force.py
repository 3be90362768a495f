"""Brute-force reference implementations of the library's computations, for data that fits in memory."""

import csv
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

from tests.support import read_arrow_table

CAREER_MEASURES = [
    "age",
    "years_of_experience",
    "job_satisfaction",
    "work_life_balance",
    "job_opportunities",
    "salary",
]
COMPANY_MEASURES = ["growth_pct", "previous_workers", "founded", "years_on_list"]


def read_table_rows(data_dir, name: str) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    table = read_arrow_table(data_dir, name)
    return table.sort_by(table.column_names[0]).to_pylist()


def parse_fields(text: str, separator: str = ",") -> list[str]:
    """Parse a CSV record into fields. Return an empty list if its quoting is malformed."""
    field_pattern = f'(?:"(?:[^"]|"")*"|[^"{separator}]*)'
    if not re.fullmatch(f"{field_pattern}(?:{separator}{field_pattern})*", text):
        return []
    return next(csv.reader([text], delimiter=separator)) or [""]


def read_delivered_records(
    data_dir, dataset: str, n_fields: int, separator: str = ",", multiline: bool = False
) -> dict[int, list[str]]:
    """Return the fields of a dataset's valid records in order, keyed by the id of each record's first line."""
    records, partial_records = {}, {}
    for line in read_table_rows(data_dir, "csv_lines"):
        if line["dataset"] == dataset and line["line_no"] > 0:
            line_id, text = partial_records.pop(
                line["file_name"], (line["line_id"], "")
            )
            text += line["line_text"]
            if multiline and text.count('"') % 2:
                partial_records[line["file_name"]] = line_id, text + "\n"
            elif len(fields := parse_fields(text, separator)) == n_fields:
                records[line_id] = fields
    return records


def number(text: str) -> float:
    return (
        float(text)
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        else math.nan
    )


def matrix(records, columns) -> np.ndarray:
    return np.array(
        [[record[name] for name in columns] for record in records], dtype=float
    ).reshape(-1, len(columns))


def is_complete(points: np.ndarray) -> np.ndarray:
    return np.isfinite(points).all(axis=1)


def scaled(points: np.ndarray, centred: bool) -> np.ndarray:
    """Return z-scores if centred, otherwise divide by the sample standard deviation. Constant columns become 0."""
    if len(points) < 2:
        return np.zeros_like(points)
    has_variance = np.ptp(points, axis=0) > 0
    stddevs = np.where(
        has_variance, points.std(axis=0, ddof=0 if centred else 1), np.inf
    )
    return (points - centred * points.mean(axis=0)) / stddevs


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(
        axis=1
    )
    return np.maximum(squared_norm_sums - 2 * left @ right.T, 0).round(12)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )


def nearest_centre_agreement(
    points: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> float:
    if not len(points):
        return 1.0
    distances = squared_distances(points, centroids)
    return float(
        np.mean(
            distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-9
        )
    )


def within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    groups = [points[labels == cluster] for cluster in set(labels)]
    return sum(np.square(group - group.mean(axis=0)).sum() for group in groups)


def assert_is_kmeans(
    points: np.ndarray, labels, k: int, min_agreement: float = 0.99
) -> None:
    """Assert that the labels form a valid k-means clustering.

    As many of the k clusters as possible must be non-empty, identical points must share a cluster,
    and the fraction of points assigned to their nearest centroid must be at least `min_agreement`.
    """
    assert len(points) == len(labels)
    if not len(points):
        return
    labels = np.array(labels, dtype=int)
    point_keys = [row.tobytes() for row in points.round(9) + 0.0]
    assert set(labels) == set(range(min(k, len(set(point_keys)))))
    assert len(set(zip(point_keys, labels))) == len(set(point_keys))
    assert (
        nearest_centre_agreement(points, labels, cluster_means(points, labels))
        >= min_agreement
    )


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest within-cluster SSE over several randomly initialised runs of Lloyd's algorithm."""
    distinct_points = np.unique(points, axis=0)
    costs = []
    for seed in range(n_init):
        centroids = np.random.default_rng(seed).permutation(distinct_points)[:k]
        for _ in range(50):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(within_cluster_sse(points, labels))
    return min(costs)


def mean_silhouette(points: np.ndarray, labels) -> float | None:
    labels = np.array(labels)
    if len(set(labels)) < 2:
        return None
    scores = []
    for label, distances in zip(labels, squared_distances(points, points)):
        n_others = np.count_nonzero(labels == label) - 1
        within = distances[labels == label].sum() / max(n_others, 1)
        between = min(
            distances[labels == other].mean()
            for other in range(labels.max() + 1)
            if other != label
        )
        scores.append(
            (between - within) / max(within, between)
            if n_others and within != between
            else 0.0
        )
    return float(np.mean(scores))


def stop_words(data_dir) -> set[str]:
    return set(read_arrow_table(data_dir, "stop_words")["word"].to_pylist())


def count_description_terms(data_dir, texts) -> list[Counter]:
    ignored = stop_words(data_dir)
    token_lists = (
        re.sub("[^a-z \t\n\x0b\f\r]", "", (text or "").lower()).split()
        for text in texts
    )
    return [
        Counter(token for token in tokens if len(token) > 1 and token not in ignored)
        for tokens in token_lists
    ]


def count_table_terms(
    data_dir, table: str, column: str = "description"
) -> list[Counter]:
    return count_description_terms(
        data_dir, [row[column] for row in read_table_rows(data_dir, table)]
    )


def count_profile_tokens(data_dir) -> list[Counter]:
    ignored = stop_words(data_dir) | {""}
    columns = ["job_position", "department", "expertise", "highest_qualification"]
    profiles = (
        [row[name] for name in columns if row[name] is not None]
        for row in read_table_rows(data_dir, "faculty")
    )
    token_lists = (
        re.split("[ \t\n\x0b\f\r]", " | ".join(fields).lower()) for fields in profiles
    )
    return [
        Counter(token for token in tokens if token not in ignored)
        for tokens in token_lists
    ]


def tfidf(
    corpus: list[Counter], fit_corpus: list[Counter], offset: float = 1.0
) -> np.ndarray:
    """Return dense, L2-normalised TF-IDF vectors with one column per fitted term, in alphabetical order."""
    doc_freqs = Counter(term for counts in fit_corpus for term in counts)
    vocabulary = {term: i for i, term in enumerate(sorted(doc_freqs))}
    weights = np.zeros((len(corpus), len(vocabulary)))
    for row, counts in zip(weights, corpus):
        for term in counts.keys() & vocabulary.keys():
            row[vocabulary[term]] = counts[term] * (
                math.log((1 + len(fit_corpus)) / (1 + doc_freqs[term])) + offset
            )
        row /= np.linalg.norm(row) or 1
    return weights


def sparse_dot_products(
    corpus: list[Counter], candidates: list[Counter]
) -> Iterator[np.ndarray]:
    """Yield each document's dot products with all candidates, using sparse TF-IDF vectors fitted on the corpus."""
    doc_freqs = Counter(term for counts in corpus for term in counts)
    idf = {
        term: math.log((1 + len(corpus)) / (1 + count)) + 1
        for term, count in doc_freqs.items()
    }

    def to_unit_vector(counts: Counter) -> dict[str, float]:
        weights = {
            term: count * idf[term] for term, count in counts.items() if term in idf
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    inverted_index = defaultdict(dict)
    for i, counts in enumerate(candidates):
        for term, weight in to_unit_vector(counts).items():
            inverted_index[term][i] = weight
    postings = {
        term: (np.array(list(entries)), np.array(list(entries.values())))
        for term, entries in inverted_index.items()
    }
    for counts in corpus:
        products = np.zeros(len(candidates))
        for term, weight in to_unit_vector(counts).items():
            if term in postings:
                products[postings[term][0]] += weight * postings[term][1]
        yield products
