"""Tests for model accuracy on held-out rows and for data leakage from the holdout set."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from cratebook.models.effects import EffectsModel
from cratebook.models.genres import impute_genres, taste_clusters
from cratebook.models.neighbours import similar_releases
from cratebook.models.predictions import (
    predict_dropped,
    predict_scores,
    rank_queue,
    with_score_factors,
)
from cratebook.models.recommendations import recommend_links
from cratebook.operators.validation import catalog_entries
from cratebook.sources.workspace import Workspace
from tests.builders import Delivery, master, record, row
from tests.comparing import to_mapping, run_sql, to_sorted_tuples
from tests.odd_rows import generate_edge_case_tables


def run_sql_as_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    return pd.DataFrame(run_sql(data_dir, query_name))


def assert_ranked(
    df: pd.DataFrame, group_col: str, metric_col: str, sizes: dict
) -> None:
    """Assert that each group has the expected size and is ranked 1..n by descending metric."""
    assert df.groupby(group_col).size().to_dict() == {
        key: n for key, n in sizes.items() if n
    }
    for _, ranked in df.sort_values("place").groupby(group_col):
        assert list(ranked.place) == list(range(1, len(ranked) + 1))
        assert ranked[metric_col].is_monotonic_decreasing


def test_predicted_scores_outperform_mean_baseline(spark, sample_dir):
    ratings = run_sql_as_pandas(sample_dir, "rating_matrix")
    predictions = predict_scores(spark, sample_dir).toPandas()
    assert sorted(predictions.row_id) == sorted(ratings[ratings.is_test].row_id)
    error = np.linalg.norm(predictions.score - predictions.predicted)
    assert error < 0.7 * np.linalg.norm(
        predictions.score - ratings[~ratings.is_test].score.mean()
    )


def test_reloaded_score_model_reproduces_predictions(spark, odd_dir, tmp_path):
    workspace = Workspace(spark, odd_dir, str(tmp_path))
    original = to_mapping(
        predict_scores(spark, odd_dir, workspace.out_dir), "row_id", "predicted"
    )
    entries_df = with_score_factors(catalog_entries(workspace.sheet_rows()))
    reloaded_df = EffectsModel.load(workspace.table("score_model")).predict(
        entries_df, 0.0, 10.0
    )
    assert (
        original
        and original.items() <= to_mapping(reloaded_df, "row_id", "predicted").items()
    )


@pytest.mark.parametrize(
    ("job", "label", "estimate", "relabelled"),
    [
        (predict_scores, "score", "predicted", {"score": "0"}),
        (predict_dropped, "dropped", "risk", {"score": "nope", "listened_on": ""}),
    ],
)
def test_held_out_labels_do_not_leak(spark, tmp_path, job, label, estimate, relabelled):
    rows = generate_edge_case_tables()["sheet_rows"]
    before_df = Delivery(spark, tmp_path / "first").add(sheet_rows=rows).run(job)
    held_out_ids = {r.row_id for r in before_df.collect() if r[label] is not None}
    relabelled_rows = [
        r | relabelled if r["row_id"] in held_out_ids else r for r in rows
    ]
    after_df = (
        Delivery(spark, tmp_path / "second").add(sheet_rows=relabelled_rows).run(job)
    )
    assert to_sorted_tuples(before_df, "row_id", label) != to_sorted_tuples(
        after_df, "row_id", label
    )
    assert to_sorted_tuples(before_df, "row_id", estimate) == to_sorted_tuples(
        after_df, "row_id", estimate
    )


def test_drop_risk_exceeds_auc_threshold(spark, large_dir):
    entries = run_sql_as_pandas(large_dir, "catalog_entries").sort_values("row_id")
    labelled_ids = (
        entries[entries.listened | entries.dropped].groupby("sheet_id").row_id
    )
    train_ids = {
        row_id for _, ids in labelled_ids for row_id in ids[: len(ids) - len(ids) // 5]
    }
    scored = predict_dropped(spark, large_dir).toPandas()
    assert sorted(scored.row_id) == sorted(set(entries.row_id) - train_ids)
    assert scored.risk.between(0, 1).all()

    dropped, listened = (
        scored.risk[scored.dropped == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(dropped[:, None] - listened).mean() + 1) / 2
    assert auc > 0.67


def test_rank_queue_prioritizes_highly_rated_works(spark, sample_dir):
    ratings = run_sql_as_pandas(sample_dir, "rating_matrix")
    rows = run_sql_as_pandas(sample_dir, "checked_rows")
    unrated = (
        rows[rows.code.isna() & (rows.score == "")]
        .groupby(["sheet_id", "link"])
        .row_id.min()
    )
    unrated = unrated.drop(
        ratings.set_index(["sheet_id", "link"]).index, errors="ignore"
    )
    unrated = unrated.reset_index()

    queue = rank_queue(spark, sample_dir).toPandas()
    sizes = unrated.groupby("sheet_id").size()
    assert_ranked(queue, "sheet_id", "predicted", sizes.clip(upper=10).to_dict())
    assert len(queue.merge(unrated)) == len(queue)

    candidates = unrated[unrated.sheet_id.map(sizes) > 10]
    mean_scores = candidates.link.map(ratings.groupby("link").score.mean())
    is_queued = candidates.row_id.isin(queue.row_id)
    assert mean_scores[is_queued].mean() > mean_scores[~is_queued].mean() + 0.8


@pytest.mark.parametrize(("tables", "gain"), [("odd_dir", 0.6), ("sample_dir", 1.3)])
def test_recommendations_against_popularity_baseline(spark, request, tables, gain):
    data_dir = request.getfixturevalue(tables)
    rated, held_out = defaultdict(set), set()
    for rating in run_sql(data_dir, "rating_matrix"):
        if rating["is_test"]:
            held_out.add((rating["sheet_id"], rating["link"]))
        else:
            rated[rating["sheet_id"]].add(rating["link"])
    rating_counts = Counter(link for links in rated.values() for link in links)
    ranked = sorted(rating_counts, key=lambda link: (-rating_counts[link], link))
    popular = {
        sheet: [link for link in ranked if link not in rated[sheet]][:10]
        for sheet in rated
    }

    result = recommend_links(spark, data_dir).toPandas()
    assert_ranked(
        result, "sheet_id", "strength", {s: len(links) for s, links in popular.items()}
    )
    recommended = set(zip(result.sheet_id, result.link, strict=True))
    assert len(recommended) == len(result)
    assert all(
        link in rating_counts and link not in rated[sheet]
        for sheet, link in recommended
    )
    assert len(recommended & held_out) >= gain * sum(
        link in popular[sheet] for sheet, link in held_out
    )


def test_genre_imputation_accuracy_on_held_out_works(spark, sample_dir):
    works = {
        r["link"]: r
        for r in run_sql(sample_dir, "stored_records")
        if "/master/" in r["link"]
    }
    genres = {link: set(work["genres"] or []) - {None} for link, work in works.items()}
    held_out_links = {
        link for link, work in works.items() if work["year"] in range(0, 9999, 5)
    }
    imputed_df = impute_genres(spark, sample_dir)
    assert to_mapping(imputed_df, "link", "is_test") == {
        link: bool(genres[link])
        for link in works
        if link in held_out_links or not genres[link]
    }
    assert (
        np.mean(
            [r.genre in genres[r.link] for r in imputed_df.where("is_test").collect()]
        )
        > 0.85
    )


def test_imputes_most_frequent_genre_when_features_are_unseen(delivery):
    works = [
        {"genres": ["Rock", "Jazz"], "styles": ["Bop"]},
        {"genres": ["Rock"], "year": None},
        {"genres": ["Folk"], "year": 2000, "styles": ["Reel"], "artists": None},
        {"genres": [None], "styles": ["Reel", None], "artists": []},
    ]
    delivery.add(
        catalog_records=[record(n, master(n), **work) for n, work in enumerate(works)]
    )
    imputed = to_sorted_tuples(delivery.run(impute_genres))
    assert imputed == [(master(2), True, "Rock"), (master(3), False, "Rock")]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "large_dir"])
def test_taste_clusters_converge_with_low_inertia(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    entry_genres = run_sql_as_pandas(data_dir, "catalog_entries").explode("genres")
    counts = (
        entry_genres.groupby(["sheet_id", "genres"])
        .row_id.nunique()
        .unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    clusters = (
        taste_clusters(spark, data_dir, str(tmp_path)).toPandas().set_index("sheet_id")
    )
    clusters = clusters.sort_index()
    assert (
        list(clusters.index) == list(profiles.index)
        and clusters.cluster_no.between(0, 5).all()
    )
    centroids = profiles.groupby(clusters.cluster_no).mean()
    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    )
    squared_errors = [
        distances.at[label, sheet] for sheet, label in clusters.cluster_no.items()
    ]
    assert list(clusters.distance) == pytest.approx(squared_errors, abs=1e-12)
    assert np.mean(squared_errors <= distances.min() + 1e-12) >= 0.99
    assert sum(squared_errors) < 0.62 * ((profiles - profiles.mean()) ** 2).sum().sum()

    saved_df = Workspace(spark, data_dir, str(tmp_path)).table("taste_centres").read()
    for label, sheet_count, genre, share in saved_df.collect():
        assert sheet_count == (clusters.cluster_no == label).sum()
        assert share == pytest.approx(centroids.at[label, genre])


def test_high_cardinality_genres_have_no_feature_collisions(delivery):
    rng = np.random.default_rng(0)
    counts = np.zeros((1500, 900))
    for sheet_counts in counts:
        sheet_counts[rng.choice(900, 4, replace=False)] = 1
    delivery.add(
        sheet_rows=[
            row(i, i, genres=";".join(map(str, np.flatnonzero(sheet_counts))))
            for i, sheet_counts in enumerate(counts)
        ]
    )
    clusters = delivery.run(taste_clusters).orderBy("sheet_id").toPandas()
    centroids = pd.DataFrame(counts / 4).groupby(clusters.cluster_no).mean().to_numpy()
    min_distances = ((counts[:, None] / 4 - centroids) ** 2).sum(axis=2).min(axis=1)
    assert (
        len(centroids) == 6
        and np.mean(clusters.distance <= min_distances + 1e-12) >= 0.99
    )


def test_fewer_distinct_profiles_than_clusters(delivery):
    delivery.add(
        sheet_rows=[row(1, 1, genres="Rock"), row(2, 2, genres="Rock;Rock"), row(3, 3)]
    )
    assert to_sorted_tuples(delivery.run(taste_clusters)) == [(1, 0, 0.0), (2, 0, 0.0)]


def test_cooccurring_works_are_nearest_neighbours(delivery):
    rows = [
        row(sheet_id * 10 + i, sheet_id, catalog_url=master(f"{sheet_id % 4}{i}"))
        for sheet_id in range(40)
        for i in range(5)
        if (sheet_id + i) % 7
    ]
    nearest = (
        delivery.add(sheet_rows=[*rows, row(999, 1)])
        .run(similar_releases, count=4)
        .collect()
    )
    assert len(nearest) == 20 * 4
    assert all(
        r.link[:-1] == r.similar_link[:-1] and r.link != r.similar_link for r in nearest
    )


def test_nearest_neighbours_share_genres_without_genre_features(spark, sample_dir):
    works = run_sql(sample_dir, "stored_records")
    genres = {work["link"]: set(work["genres"]) for work in works if work["genres"]}
    nearest = similar_releases(spark, sample_dir).toPandas()
    nearest = nearest[nearest.link.isin(genres) & nearest.similar_link.isin(genres)]

    def compute_genre_match_rate(other_links: pd.Series) -> float:
        pairs = zip(nearest.link, other_links, strict=True)
        return np.mean([bool(genres[link] & genres[other]) for link, other in pairs])

    random_baseline = compute_genre_match_rate(
        nearest.similar_link.sample(frac=1, random_state=1)
    )
    assert compute_genre_match_rate(nearest.similar_link) > 1.3 * random_baseline


def test_nearest_neighbour_recall_against_brute_force(spark, sample_dir, tmp_path):
    nearest = similar_releases(spark, sample_dir, str(tmp_path)).toPandas()
    saved = (
        Workspace(spark, sample_dir, str(tmp_path))
        .table("work_vectors")
        .read()
        .toPandas()
    )
    assert_ranked(nearest, "link", "similarity", dict.fromkeys(saved.link, 10))

    vectors = np.stack(saved.vector)
    cosines = vectors @ vectors.T - 9 * np.eye(len(vectors))
    index_by_link = {link: i for i, link in enumerate(saved.link)}
    query_idx = nearest.link.map(index_by_link)
    match_idx = nearest.similar_link.map(index_by_link)
    assert list(nearest.similarity) == pytest.approx(
        list(cosines[query_idx, match_idx]), abs=1e-5
    )
    tenth_best = np.sort(cosines, axis=1)[:, -10]
    assert np.mean(nearest.similarity >= tenth_best[query_idx] - 1e-5) > 0.75
