"""Every job with a SQL restatement returns the same rows as the SQL on the same tables."""

import os

import pytest

from rankfold.plans import jobs
from rankfold.plans import jobs_sql
from tests.compare import assert_same_rows, duck

CASES = {
    "select_ratings": (jobs.select_ratings, jobs_sql.SELECT_RATINGS_SQL),
    "latest_ratings": (jobs.latest_ratings, jobs_sql.LATEST_RATINGS_SQL),
    "supported_items": (jobs.supported_items, jobs_sql.SUPPORTED_ITEMS_SQL),
    "keep_supported": (jobs.keep_supported, jobs_sql.KEEP_SUPPORTED_SQL),
    "index_items": (jobs.index_items, jobs_sql.INDEX_ITEMS_SQL),
    "index_users": (jobs.index_users, jobs_sql.INDEX_USERS_SQL),
    "encode_interactions": (jobs.encode_interactions, jobs_sql.ENCODE_INTERACTIONS_SQL),
    "index_interactions": (jobs.index_interactions, jobs_sql.INDEX_INTERACTIONS_SQL),
    "prepare_interactions": (jobs.prepare_interactions_job, jobs_sql.PREPARE_INTERACTIONS_SQL),
    "dataset_stats": (jobs.dataset_stats, jobs_sql.DATASET_STATS_SQL),
    "user_item_sets": (jobs.user_item_sets, jobs_sql.USER_ITEM_SETS_SQL),
    "negative_acceptance_rate": (jobs.negative_acceptance_rate, jobs_sql.NEGATIVE_ACCEPTANCE_RATE_SQL),
    "item_support_counts": (jobs.item_support_counts, jobs_sql.ITEM_SUPPORT_COUNTS_SQL),
    "with_random_vector": (jobs.with_random_vector, jobs_sql.WITH_RANDOM_VECTOR_SQL),
    "init_user_factors": (jobs.init_user_factors, jobs_sql.INIT_USER_FACTORS_SQL),
    "init_item_factors": (jobs.init_item_factors, jobs_sql.INIT_ITEM_FACTORS_SQL),
    "draw_candidates": (jobs.draw_candidates, jobs_sql.DRAW_CANDIDATES_SQL),
    "resolve_positives": (jobs.resolve_positives, jobs_sql.RESOLVE_POSITIVES_SQL),
    "reject_seen": (jobs.reject_seen, jobs_sql.REJECT_SEEN_SQL),
    "take_batch": (jobs.take_batch, jobs_sql.TAKE_BATCH_SQL),
    "sample_triples": (jobs.sample_triples, jobs_sql.SAMPLE_TRIPLES_SQL),
    "evaluation_sample": (jobs.evaluation_sample, jobs_sql.EVALUATION_SAMPLE_SQL),
    "attach_factors": (jobs.attach_factors, jobs_sql.ATTACH_FACTORS_SQL),
    "triple_weights": (jobs.triple_weights, jobs_sql.TRIPLE_WEIGHTS_SQL),
    "triple_penalties": (jobs.triple_penalties, jobs_sql.TRIPLE_PENALTIES_SQL),
    "user_gradients": (jobs.user_gradients, jobs_sql.USER_GRADIENTS_SQL),
    "item_gradients": (jobs.item_gradients, jobs_sql.ITEM_GRADIENTS_SQL),
    "bias_gradients": (jobs.bias_gradients, jobs_sql.BIAS_GRADIENTS_SQL),
    "pool_item_gradients": (jobs.pool_item_gradients, jobs_sql.POOL_ITEM_GRADIENTS_SQL),
    "mean_bias_updates": (jobs.mean_bias_updates, jobs_sql.MEAN_BIAS_UPDATES_SQL),
    "apply_user_updates": (jobs.apply_user_updates, jobs_sql.APPLY_USER_UPDATES_SQL),
    "apply_item_updates": (jobs.apply_item_updates, jobs_sql.APPLY_ITEM_UPDATES_SQL),
    "train_step": (jobs.train_step, jobs_sql.TRAIN_STEP_SQL),
    "evaluation_loss": (jobs.evaluation_loss, jobs_sql.EVALUATION_LOSS_SQL),
    "ranking_accuracy": (jobs.ranking_accuracy, jobs_sql.RANKING_ACCURACY_SQL),
    "score_pairs": (jobs.score_pairs, jobs_sql.SCORE_PAIRS_SQL),
    "decode_user_factors": (jobs.decode_user_factors, jobs_sql.DECODE_USER_FACTORS_SQL),
    "decode_item_factors": (jobs.decode_item_factors, jobs_sql.DECODE_ITEM_FACTORS_SQL),
    "export_user_factors": (jobs.export_user_factors, jobs_sql.EXPORT_USER_FACTORS_SQL),
    "export_item_factors": (jobs.export_item_factors, jobs_sql.EXPORT_ITEM_FACTORS_SQL),
    "export_item_bias": (jobs.export_item_bias, jobs_sql.EXPORT_ITEM_BIAS_SQL),
    "save_model": (jobs.save_model, jobs_sql.SAVE_MODEL_SQL),
    "mean_vector_by_key": (jobs.mean_vector_by_key, jobs_sql.MEAN_VECTOR_BY_KEY_SQL),
    "prepare_purchase_interactions": (jobs.prepare_purchase_interactions,
                                      jobs_sql.PREPARE_PURCHASE_INTERACTIONS_SQL),
    "prepare_activity_interactions": (jobs.prepare_activity_interactions,
                                      jobs_sql.PREPARE_ACTIVITY_INTERACTIONS_SQL),
    "upsert_latest_ratings": (jobs.upsert_latest_ratings, jobs_sql.UPSERT_LATEST_RATINGS_SQL),
    "load_ratings_checked": (jobs.load_ratings_checked, jobs_sql.LOAD_RATINGS_CHECKED_SQL),
    "ratings_profile": (jobs.ratings_profile, jobs_sql.RATINGS_PROFILE_SQL),
    "orphan_ratings_report": (jobs.orphan_ratings_report, jobs_sql.ORPHAN_RATINGS_REPORT_SQL),
    "load_model_checked": (jobs.load_model_checked, jobs_sql.LOAD_MODEL_CHECKED_SQL),
    "score_requests_with_model": (jobs.score_requests_with_model, jobs_sql.SCORE_REQUESTS_WITH_MODEL_SQL),
    "evaluate_saved_model": (jobs.evaluate_saved_model, jobs_sql.EVALUATE_SAVED_MODEL_SQL),
    "recommend_top_items": (jobs.recommend_top_items, jobs_sql.RECOMMEND_TOP_ITEMS_SQL),
    "ratings_report": (jobs.ratings_report, jobs_sql.RATINGS_REPORT_SQL),
    "score_request_outcomes": (jobs.score_request_outcomes, jobs_sql.SCORE_REQUEST_OUTCOMES_SQL),
    "movies_rated_together": (jobs.movies_rated_together, jobs_sql.MOVIES_RATED_TOGETHER_SQL),
    "popularity_baseline_accuracy": (jobs.popularity_baseline_accuracy,
                                     jobs_sql.POPULARITY_BASELINE_ACCURACY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want)
