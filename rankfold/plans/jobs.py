"""Runnable jobs over a folder of input tables, one per supported query.

Each job takes ``(spark, folder)``, reads the Parquet tables it needs from ``folder`` and returns a
DataFrame. Jobs that stand a building block on real data (for example the gradients of one batch)
derive their inputs with the library's own pipeline: ratings are prepared with support threshold 1,
factors start from the keyed random initialisation with seed 42, and a batch is the step-1 batch.
Jobs that write (exports, model saves, training snapshots) use a fresh folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.config import RankConfig
from rankfold.operators import factors as FA
from rankfold.operators import gradients as G
from rankfold.operators import prepare as P
from rankfold.operators import sampling as S
from rankfold.plans.prepare import Prepared, prepare_interactions
from rankfold.plans import training as TR
from rankfold.session import materialize, new_run_dir
from rankfold.sources import sinks
from rankfold.sources.tables import activity_as_ratings, purchases_as_ratings, read_table

SEED = 42
CONFIG = RankConfig()
# Steps of the benchmark workload and of the stop-and-resume exercise, which are free to choose.
WORKLOAD_STEPS = 10


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def _latest(spark, folder) -> DataFrame:
    return P.latest_ratings(P.select_ratings(_ratings(spark, folder)))


def _prepared(spark, folder, threshold: int = 1) -> Prepared:
    return prepare_interactions(_ratings(spark, folder), threshold)


def _acceptance(p: Prepared) -> float:
    return TR.acceptance_rate(p)


def _batch(p: Prepared, step: int = 1, size: int = 1000) -> DataFrame:
    return S.sample_triples(p.interactions, p.n_interactions, p.n_items, size, SEED, step,
                            _acceptance(p))


def _bag(p: Prepared) -> DataFrame:
    size = P.eval_size(p.n_users, CONFIG.batch_size)
    return S.evaluation_sample(p.interactions, p.n_interactions, p.n_items, size, SEED,
                               _acceptance(p))


def _init(p: Prepared):
    return (FA.init_user_factors(p.user_index, CONFIG.k, SEED),
            FA.init_item_factors(p.item_index, CONFIG.k, SEED))


def _attached(p: Prepared) -> DataFrame:
    uf, itf = _init(p)
    return FA.attach_factors(_batch(p), uf, itf, CONFIG.k, CONFIG.batch_size)


def _weighted(p: Prepared) -> DataFrame:
    return G.triple_weights(_attached(p), CONFIG.k)


# ---- preparation -------------------------------------------------------------------------

def select_ratings(spark, folder):
    """Rating rows with both keys present, the five rating columns as stored."""
    return P.select_ratings(_ratings(spark, folder))


def latest_ratings(spark, folder):
    """Newest rating per (user, movie)."""
    return _latest(spark, folder)


def supported_items(spark, folder):
    """Movies with more than one distinct rating user."""
    return P.supported_items(_latest(spark, folder), 1)


def keep_supported(spark, folder):
    """Latest ratings of supported movies."""
    latest = _latest(spark, folder)
    # Written, so that a movie with very many users is split in the join.
    supported = materialize(P.supported_items(latest, 1), new_run_dir(spark, "supported"))
    return P.keep_supported(latest, supported)


def index_items(spark, folder):
    """Supported movies numbered 1..M in key order."""
    return _prepared(spark, folder).item_index


def index_users(spark, folder):
    """Remaining users numbered 1..U in key order."""
    return _prepared(spark, folder).user_index


def encode_interactions(spark, folder):
    """Kept ratings with dense user and movie numbers."""
    return _prepared(spark, folder).interactions.select("u", "i", "rating")


def index_interactions(spark, folder):
    """Encoded interactions numbered 1..N in (u, i) order."""
    return _prepared(spark, folder).interactions.select("e", "u", "i", "rating")


def prepare_interactions_job(spark, folder):
    """The full indexed interaction table of the ratings (support threshold 1)."""
    return _prepared(spark, folder).interactions


def dataset_stats(spark, folder):
    """N, U, M of the prepared ratings and the evaluation bag size at batch 1000."""
    return P.dataset_stats(_prepared(spark, folder).interactions, CONFIG.batch_size)


def user_item_sets(spark, folder):
    """Each user's sorted set of seen movie numbers and its degree."""
    return P.user_item_sets(_prepared(spark, folder).interactions)


def negative_acceptance_rate(spark, folder):
    """Chance that a uniform (interaction, movie) draw is a valid triple."""
    p = _prepared(spark, folder)
    return P.negative_acceptance(p.interactions, p.n_items)


def item_support_counts(spark, folder):
    """Per movie: events, distinct users and whether it passes threshold 1."""
    return P.item_support_counts(P.select_ratings(_ratings(spark, folder)), 1)


def prepare_purchase_interactions(spark, folder):
    """Order lines as ratings, prepared with support threshold 25."""
    ratings = purchases_as_ratings(read_table(spark, folder, "lineitem"),
                                   read_table(spark, folder, "orders"))
    return prepare_interactions(ratings, 25, "user_id", "item_id").interactions


def prepare_activity_interactions(spark, folder):
    """Events as implicit ratings, prepared with support threshold 1."""
    ratings = activity_as_ratings(read_table(spark, folder, "events"))
    return prepare_interactions(ratings, 1, "user_id", "item_id").interactions


# ---- randomness, factors and sampling ----------------------------------------------------

def with_random_vector(spark, folder):
    """The user index with a reproducible uniform vector of length 25 per row."""
    return FA.with_random_vector(_prepared(spark, folder).user_index, "id", CONFIG.k, "v",
                                 0.0, 1.0, SEED)


def init_user_factors(spark, folder):
    """Starting user vectors."""
    return _init(_prepared(spark, folder))[0]


def init_item_factors(spark, folder):
    """Starting movie vectors and zero biases."""
    return _init(_prepared(spark, folder))[1]


def draw_candidates(spark, folder):
    """One candidate draw per interaction (step 1): (n, e, j)."""
    p = _prepared(spark, folder)
    return S.draw_candidates(spark, 1, p.n_interactions, p.n_interactions, p.n_items, SEED, 1)


def resolve_positives(spark, folder):
    """The user and positive movie behind every step-1 draw."""
    p = _prepared(spark, folder)
    draws = S.draw_candidates(spark, 1, p.n_interactions, p.n_interactions, p.n_items, SEED, 1)
    return S.resolve_positives(draws, p.interactions, p.n_interactions)


def reject_seen(spark, folder):
    """Step-1 draws whose negative movie the user has not rated."""
    p = _prepared(spark, folder)
    draws = S.draw_candidates(spark, 1, p.n_interactions, p.n_interactions, p.n_items, SEED, 1)
    resolved = S.resolve_positives(draws, p.interactions, p.n_interactions)
    return S.reject_seen(resolved, p.interactions, p.n_interactions)


def take_batch(spark, folder):
    """The accepted step-1 draws split into the 1000 oldest and the rest."""
    return S.take_batch(reject_seen(spark, folder), CONFIG.batch_size)


def sample_triples(spark, folder):
    """The step-1 training batch of 1000 triples."""
    return _batch(_prepared(spark, folder))


def evaluation_sample(spark, folder):
    """The evaluation bag fixed before training."""
    return _bag(_prepared(spark, folder))


def attach_factors(spark, folder):
    """The step-1 batch with starting user and movie factors attached."""
    return _attached(_prepared(spark, folder))


def triple_weights(spark, folder):
    """Margin x and weight z of every step-1 triple."""
    return _weighted(_prepared(spark, folder))


def triple_penalties(spark, folder):
    """Penalty r of every step-1 triple."""
    return G.triple_penalties(_attached(_prepared(spark, folder)), CONFIG, CONFIG.k)


def evaluation_loss(spark, folder):
    """Loss of the starting factors on the evaluation bag."""
    p = _prepared(spark, folder)
    uf, itf = _init(p)
    bag = _bag(p)
    return G.evaluation_loss(bag, uf, itf, CONFIG, P.eval_size(p.n_users, CONFIG.batch_size))


def ranking_accuracy(spark, folder):
    """Share of evaluation triples the starting factors order correctly."""
    p = _prepared(spark, folder)
    uf, itf = _init(p)
    return G.ranking_accuracy(_bag(p), uf, itf, CONFIG.k, P.eval_size(p.n_users, CONFIG.batch_size))


def user_gradients(spark, folder):
    """Per-triple user-vector update of the step-1 batch under the starting factors."""
    return G.user_gradients(_weighted(_prepared(spark, folder)), CONFIG, CONFIG.k)


def item_gradients(spark, folder):
    """Per-triple positive and negative movie-vector updates of the step-1 batch."""
    return G.item_gradients(_weighted(_prepared(spark, folder)), CONFIG, CONFIG.k)


def bias_gradients(spark, folder):
    """Per-triple positive and negative movie-bias updates of the step-1 batch."""
    return G.bias_gradients(_weighted(_prepared(spark, folder)), CONFIG)


def _pooled(p: Prepared) -> DataFrame:
    w = _weighted(p)
    return G.pool_item_gradients(G.item_gradients(w, CONFIG, CONFIG.k), G.bias_gradients(w, CONFIG))


def pool_item_gradients(spark, folder):
    """Movie updates of the step-1 batch stacked by role ('pos' under i, 'neg' under j)."""
    return _pooled(_prepared(spark, folder))


def mean_bias_updates(spark, folder):
    """Mean bias update per movie over both roles in the step-1 batch."""
    return G.mean_bias_updates(_pooled(_prepared(spark, folder)))


def mean_vector_by_key(spark, folder):
    """Element-wise mean of saved user vectors per user key (length-25 vectors only)."""
    uv = read_table(spark, folder, "user_vectors")
    return G.mean_vector_by_key(uv, "user_id", "v", CONFIG.k, "mean", "n")


def apply_user_updates(spark, folder):
    """Starting user vectors after adding each user's mean step-1 update."""
    p = _prepared(spark, folder)
    uf, _ = _init(p)
    grads = G.user_gradients(_weighted(p), CONFIG, CONFIG.k)
    return G.apply_user_updates(uf, G.user_mean_updates(grads, CONFIG.k), CONFIG.k, CONFIG.batch_size)


def apply_item_updates(spark, folder):
    """Starting movie vectors and biases after adding each movie's mean step-1 updates."""
    p = _prepared(spark, folder)
    _, itf = _init(p)
    upd = G.item_mean_updates(_pooled(p), CONFIG.k)
    return G.apply_item_updates(itf, upd, CONFIG.k, 2 * CONFIG.batch_size)


def train_step(spark, folder):
    """Both factor tables (entity, id, v, b) after one synchronous step on the step-1 batch."""
    p = _prepared(spark, folder)
    uf, itf = _init(p)
    return G.train_step(_batch(p), FA.combine_factors(uf, itf), CONFIG, CONFIG.batch_size)


def score_pairs(spark, folder):
    """Score p_u . q_i + b_i of every interaction pair under the starting factors."""
    p = _prepared(spark, folder)
    uf, itf = _init(p)
    return FA.score_pairs(p.interactions.select("u", "i"), uf, itf, CONFIG.k)


def decode_user_factors(spark, folder):
    """Starting user vectors under the original user keys."""
    p = _prepared(spark, folder)
    return FA.decode_user_factors(_init(p)[0], p.user_index)


def decode_item_factors(spark, folder):
    """Starting movie vectors and biases under the original movie keys."""
    p = _prepared(spark, folder)
    return FA.decode_item_factors(_init(p)[1], p.item_index)


def export_user_factors(spark, folder):
    """User vectors written as JSON records, read back."""
    out = new_run_dir(spark, "export_user_factors")
    sinks.export_user_factors(decode_user_factors(spark, folder), out)
    return sinks.read_user_factors(spark, out)


def export_item_factors(spark, folder):
    """Movie vectors written as JSON records, read back."""
    out = new_run_dir(spark, "export_item_factors")
    sinks.export_item_factors(decode_item_factors(spark, folder), out)
    return sinks.read_item_factors(spark, out)


def export_item_bias(spark, folder):
    """Movie biases written as JSON records under string keys, read back."""
    out = new_run_dir(spark, "export_item_bias")
    sinks.export_item_bias(decode_item_factors(spark, folder), out)
    return sinks.read_item_bias(spark, out)


def save_model(spark, folder):
    """A model saved under <root>/model (three outputs), read back and stacked."""
    p = _prepared(spark, folder)
    uf, itf = _init(p)
    root = new_run_dir(spark, "save_model")
    model = sinks.save_model(uf, itf, p.user_index, p.item_index, root)
    return sinks.read_saved_model(spark, model)


# ---- training ----------------------------------------------------------------------------

def train_bpr(spark, folder, steps: int = CONFIG.steps):
    """Loss history of ``steps`` steps from the starting factors on the ratings."""
    p = _prepared(spark, folder)
    cfg = CONFIG.with_(steps=steps, seed=SEED)
    uf, itf, bag, run_dir = TR.start_run(p, cfg)
    return TR.train(p, uf, itf, bag, cfg, run_dir).history


def fit_bpr_model(spark, folder, steps: int = CONFIG.steps):
    """Train on the ratings, save the model under the original keys, return the loss history."""
    from rankfold.plans.fit import fit
    cfg = CONFIG.with_(steps=steps, seed=SEED)
    result = fit(_ratings(spark, folder), cfg, model_root=new_run_dir(spark, "fit_bpr_model"))
    return result.history


def fit_purchases_model(spark, folder, steps: int = WORKLOAD_STEPS, batch_size: int = 1000):
    """Train on order lines (customers x parts, threshold 25); return the loss history."""
    from rankfold.plans.fit import fit
    ratings = purchases_as_ratings(read_table(spark, folder, "lineitem"),
                                   read_table(spark, folder, "orders"))
    cfg = CONFIG.with_(steps=steps, seed=SEED, batch_size=batch_size, support_threshold=25)
    result = fit(ratings, cfg, "user_id", "item_id", model_root=new_run_dir(spark, "fit_purchases"))
    return result.history


def resume_training(spark, folder, steps: int = WORKLOAD_STEPS):
    """Stop a run half way, resume it from its snapshot, return the full loss history."""
    p = _prepared(spark, folder)
    cfg = CONFIG.with_(steps=steps, seed=SEED)
    uf, itf, bag, run_dir = TR.start_run(p, cfg)
    TR.train(p, uf, itf, bag, cfg, run_dir, stop_after=steps // 2)
    result = TR.resume(p, cfg, run_dir)
    sinks.save_model(result.user_factors, result.item_factors, p.user_index, p.item_index, run_dir)
    return result.history


def warm_start_fit(spark, folder, steps: int = CONFIG.steps):
    """Retrain on the ratings starting from the saved vectors where they are valid."""
    from rankfold.plans.fit import warm_start_fit as warm
    cfg = CONFIG.with_(steps=steps, seed=SEED)
    result = warm(_ratings(spark, folder), read_table(spark, folder, "user_vectors"),
                  read_table(spark, folder, "item_vectors"), cfg,
                  model_root=new_run_dir(spark, "warm_start_fit"))
    return result.history


# ---- rating maintenance, profiles and approximate counts ---------------------------------

def upsert_latest_ratings(spark, folder):
    """Latest ratings of ``ratings`` merged with the later batch ``new_ratings``."""
    from rankfold.operators.upsert import LatestTable
    table = LatestTable(spark, new_run_dir(spark, "latest_ratings_table"))
    table.initialise(_ratings(spark, folder))
    table.merge(read_table(spark, folder, "new_ratings"))
    return table.read()


def load_ratings_checked(spark, folder):
    """Rating rows read with the declared schema, each marked 'ok' or 'null_key'.

    The number of rows per status is written as a table beside them.
    """
    from rankfold.sources.checked import load_ratings_checked as load
    out = new_run_dir(spark, "ratings_checked")
    result = load(spark, f"{folder.rstrip('/')}/ratings.parquet", f"{out}/rows")
    sinks.write_figures(spark, result.counts, f"{out}/counts")
    return result.rows


def ratings_profile(spark, folder):
    """Per stored type value: rows, distinct ids, null counts and time range."""
    from rankfold.operators.profile import ratings_profile as profile
    return profile(_ratings(spark, folder))


def orphan_ratings_report(spark, folder):
    """Rated movie keys missing from the catalog, with counts and first/last time."""
    from rankfold.operators.profile import orphan_ratings_report as report
    return report(_ratings(spark, folder), read_table(spark, folder, "movies"))


def ratings_report(spark, folder):
    """Ratings and users by type, month and score, with all subtotals and the grand total."""
    from rankfold.operators.profile import ratings_report as report
    return report(_ratings(spark, folder))


def keep_core_ratings(spark, folder, threshold: int = 1):
    """Latest ratings among users and movies that all keep more than ``threshold`` of each other."""
    from rankfold.plans.prepare import keep_core
    return keep_core(_latest(spark, folder), threshold)


def approx_item_support(spark, folder):
    """Estimated distinct users per movie from HyperLogLog++ sketches."""
    from rankfold.operators.profile import approx_item_support as est
    return est(_ratings(spark, folder))


def approx_dataset_stats(spark, folder):
    """Estimated distinct pairs, users and movies from sketches."""
    from rankfold.operators.profile import approx_dataset_stats as est
    return est(_ratings(spark, folder))


def approx_popular_items(spark, folder):
    """Movies with a large share of rating rows, from heavy-hitter summaries."""
    from rankfold.operators.profile import approx_popular_items as est
    return est(_ratings(spark, folder))


def approx_user_degree_quantiles(spark, folder):
    """Approximate quantiles of distinct movies per user."""
    from rankfold.operators.profile import approx_user_degree_quantiles as est
    return est(_ratings(spark, folder))


# ---- saved-model serving and evaluation --------------------------------------------------

def _model(spark, folder):
    from rankfold.operators import serving as SV
    users = SV.valid_users(read_table(spark, folder, "user_vectors"), CONFIG.k)
    items = SV.valid_items(read_table(spark, folder, "item_vectors"), CONFIG.k)
    return users, items


def load_model_checked(spark, folder):
    """Every saved-model row with its status (duplicate, null_vector, bad_length, nan, null_bias, ok).

    Usable rows are also written as model tables and the others to a quarantine table.
    """
    from rankfold.operators.serving import model_row_status, write_model_checked
    uv, iv = read_table(spark, folder, "user_vectors"), read_table(spark, folder, "item_vectors")
    write_model_checked(uv, iv, new_run_dir(spark, "model_checked"), CONFIG.k)
    return model_row_status(uv, iv, CONFIG.k)


def score_requests_with_model(spark, folder):
    """Each distinct request scored with the saved model, or the reason it cannot be."""
    from rankfold.operators.serving import score_requests, write_scores
    out = new_run_dir(spark, "scored_requests")
    # Written, so that a movie with very many requests is split in the join.
    users, items = (materialize(x, f"{out}/{name}") for name, x in zip(("users", "items"), _model(spark, folder)))
    write_scores(score_requests(read_table(spark, folder, "score_requests"), users, items, CONFIG.k), f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def evaluate_saved_model(spark, folder):
    """AUC per user of the saved model: rated movies against never-rated ones.

    The mean over all users is written as a table beside the result.
    """
    from rankfold.operators.serving import evaluate_model, rated_pairs
    users, items = _model(spark, folder)
    return evaluate_model(users, items, rated_pairs(_ratings(spark, folder)),
                          new_run_dir(spark, "model_evaluation"), CONFIG.k)


def recommend_top_items(spark, folder):
    """Ten best never-rated movies per known user under the saved model."""
    from rankfold.operators.serving import rated_pairs, recommend_top_items as top
    users, items = _model(spark, folder)
    return top(users, items, rated_pairs(_ratings(spark, folder)), 10, CONFIG.k)


def _finite_model(spark, folder):
    """The saved model's usable rows whose numbers are all finite."""
    users, items = _model(spark, folder)
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return users.where(finite), items.where(finite & (F.abs("b") < float("inf")))


def fold_in_new_users(spark, folder):
    """A vector for every user whom the saved model does not know, from the movies they rated.

    The model's user factors with the new ones added are written beside the result.
    """
    from rankfold.operators.fold_in import fold_in_users, write_with_new_users
    from rankfold.operators.serving import rated_pairs
    users, items = _finite_model(spark, folder)
    both = _ratings(spark, folder).unionByName(read_table(spark, folder, "new_ratings"))
    out = new_run_dir(spark, "fold_in_new_users")
    new = materialize(fold_in_users(users, items, rated_pairs(both), CONFIG.k), f"{out}/new_users")
    write_with_new_users(users, new, f"{out}/user_factors")
    return new


def similar_movies(spark, folder):
    """The ten movies most like each movie of the saved model.

    The share of comparisons that a bound made needless is written beside the result.
    """
    from rankfold.operators.similar import similar_movies as similar, usable_vectors
    found = similar(usable_vectors(read_table(spark, folder, "item_vectors"), CONFIG.k))
    sinks.write_figures(spark, {"skipped": found.skipped}, new_run_dir(spark, "similar-movies-figures"))
    return found.rows


# Steps of the runs that compare models; their batches grow with the ratings, to one pass in all.
COMPARED_STEPS = 10


def _one_pass(ratings: DataFrame, steps: int) -> RankConfig:
    from rankfold.operators.serving import rated_pairs
    return CONFIG.with_(seed=SEED).one_pass(rated_pairs(ratings).count(), steps)


def heldout_ranking_accuracy(spark, folder, steps: int = COMPARED_STEPS):
    """How a model ranks each user's newest pair, which it did not see, above never-rated movies.

    Accuracy, mean AUC and the number of pairs it cannot score are written beside the result.
    """
    from rankfold.plans.judging import heldout_accuracy
    ratings = _ratings(spark, folder)
    return heldout_accuracy(ratings, _one_pass(ratings, steps)).pairs


def retrain_and_publish(spark, folder, steps: int = COMPARED_STEPS):
    """Retrain with the new ratings; publish the model if it ranks later ratings no worse."""
    from rankfold.plans.judging import retrain_and_publish as retrain
    ratings, new = _ratings(spark, folder), read_table(spark, folder, "new_ratings")
    return retrain(ratings, new, *_model(spark, folder), read_table(spark, folder, "user_vectors"),
                   read_table(spark, folder, "item_vectors"), new_run_dir(spark, "published"),
                   _one_pass(ratings.unionByName(new), steps))


def training_throughput_report(spark, folder, steps: int = 3):
    """Seconds a step, triples a second and snapshot size of training on order lines, for small and
    large batches."""
    from rankfold.plans.fit import training_throughput
    ratings = purchases_as_ratings(read_table(spark, folder, "lineitem"), read_table(spark, folder, "orders"))
    cfg = CONFIG.with_(steps=steps, seed=SEED, support_threshold=25)
    return training_throughput(ratings, cfg, (1000, 100_000), "user_id", "item_id")


def tune_hyperparameters(spark, folder, steps: int = 5):
    """Compare vector lengths, learning rates and regularizations by held-out ranking accuracy."""
    from rankfold.plans.tune import tune
    ratings = _ratings(spark, folder)
    return tune(ratings, _one_pass(ratings, steps), ks=(8, 25), learning_rates=(0.05, 0.5), reg_scales=(0.1, 1.0))


def popularity_baseline_accuracy(spark, folder):
    """Share of evaluation triples the popularity scorer (distinct users per movie) orders right."""
    p = _prepared(spark, folder)
    return G.popularity_accuracy(_bag(p), p.interactions)


def score_request_outcomes(spark, folder):
    """What each score request's user had rated last, and when they then rated the requested movie."""
    from rankfold.operators.in_time import request_outcomes
    ratings = _ratings(spark, folder).unionByName(read_table(spark, folder, "new_ratings"))
    return request_outcomes(read_table(spark, folder, "score_requests"), ratings)


def movies_rated_together(spark, folder):
    """Pairs of movies that users rated within an hour of each other, with the number of users."""
    from rankfold.operators.in_time import rated_together
    return rated_together(_ratings(spark, folder))
