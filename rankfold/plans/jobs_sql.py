"""The registered jobs restated in plain SQL (DuckDB dialect) over the same input tables.

They state what each job returns without Spark, and the tests compare the two. Sampling and
initialisation restate the keyed MD5 hash, so random draws are reproduced exactly. DuckDB lists are
1-based, so position d of a vector is ``v[d + 1]`` here. Vector sums are unrolled in position order,
as in the Spark expressions.
"""

from __future__ import annotations

K = 25
SEED = 42
BATCH = 1000
# Draws per step in the SQL restatement of sampling; far more than a batch of 1000 needs.
DRAWS = 20000
TWO_POW_52 = "4503599627370496.0"


def _h(tag: str, a: str, b: str) -> str:
    return f"CAST(('0x' || substr(md5(concat_ws(':', '{SEED}', '{tag}', {a}, {b})), 1, 13)) AS BIGINT)"


def _rand_vector(tag: str, key: str) -> str:
    return "[" + ", ".join(f"({_h(tag, key, str(d))} / {TWO_POW_52})" for d in range(K)) + "]"


def _dot(a: str, b_elem) -> str:
    text = f"({a}[1] * {b_elem(1)})"
    for d in range(2, K + 1):
        text = f"({text} + ({a}[{d}] * {b_elem(d)}))"
    return text


def _sq(a: str) -> str:
    return _dot(a, lambda d: f"{a}[{d}]")


def _arr(elem) -> str:
    return "[" + ", ".join(elem(d) for d in range(1, K + 1)) + "]"


# Preparation of the ratings with support threshold 1, as common table expressions.
PREPARED_CTES = f"""
sel AS (
  SELECT user_id, movie_id, rating, type, rating_timestamp FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
latest AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT user_id, movie_id, rating, row_number() OVER (
      PARTITION BY user_id, movie_id
      ORDER BY rating_timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM sel) WHERE rn = 1),
supported AS (
  SELECT movie_id, count(*) AS n_users FROM latest GROUP BY movie_id HAVING count(*) > 1),
kept AS (
  SELECT l.user_id, l.movie_id, l.rating FROM latest l
  WHERE l.movie_id IN (SELECT movie_id FROM supported)),
items AS (
  SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS id FROM supported),
users AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) AS id
  FROM (SELECT DISTINCT user_id FROM kept)),
inter AS (
  SELECT row_number() OVER (ORDER BY us.id, it.id) AS e, us.id AS u, it.id AS i,
         k.user_id, k.movie_id, k.rating
  FROM kept k JOIN users us ON k.user_id = us.user_id JOIN items it ON k.movie_id = it.movie_id),
stats AS (
  SELECT count(*) AS n_interactions, count(DISTINCT u) AS n_users, count(DISTINCT i) AS n_items
  FROM inter),
ufac AS (SELECT id, {_rand_vector('user', 'id')} AS v FROM users),
ifac AS (SELECT id, {_rand_vector('item', 'id')} AS v, 0.0::DOUBLE AS b FROM items)"""


def _sample_ctes(name: str, step: str, size: str) -> str:
    """Triples of one step: the first ``size`` accepted draws in draw order."""
    return f"""
{name}_cand AS (
  SELECT t.n, 1 + ({_h('pos', step, 't.n')} % s.n_interactions) AS e,
         1 + ({_h('neg', step, 't.n')} % s.n_items) AS j
  FROM range(1, {DRAWS} + 1) t(n), stats s),
{name}_res AS (
  SELECT c.n, x.u, x.i, c.j FROM {name}_cand c JOIN inter x ON x.e = c.e),
{name}_acc AS (
  SELECT r.* FROM {name}_res r
  WHERE NOT EXISTS (SELECT 1 FROM inter x WHERE x.u = r.u AND x.i = r.j)),
{name} AS (
  SELECT row_number() OVER (ORDER BY n) AS n, u, i, j FROM (
    SELECT * FROM {name}_acc ORDER BY n LIMIT {size}))"""


BATCH_CTES = _sample_ctes("batch", "1", str(BATCH))
BAG_CTES = _sample_ctes(
    "bag", "-1",
    f"(SELECT CAST(ceil(floor(100 * sqrt(n_users)) / {BATCH}) * {BATCH} AS BIGINT) FROM stats)")

ATTACHED_CTE = """
attached AS (
  SELECT b.n, b.u, b.i, b.j, uf.v AS uv, pi.v AS iv, pi.b AS ib, nj.v AS jv, nj.b AS jb
  FROM batch b JOIN ufac uf ON uf.id = b.u JOIN ifac pi ON pi.id = b.i JOIN ifac nj ON nj.id = b.j)"""

_MARGIN = f"(({_dot('uv', lambda d: f'(iv[{d}] - jv[{d}])')} + ib) - jb)"
WEIGHTED_CTE = f"""
weighted AS (
  SELECT *, 1.0 / (1.0 + exp(x)) AS z FROM (SELECT *, {_MARGIN} AS x FROM attached))"""

_PENALTY = (f"(((0.005 * {_sq('uv')}) + (0.003 * {_sq('iv')})) + (0.0003 * {_sq('jv')}))"
            f" + (0.002 * ((ib * ib) + (jb * jb)))")
_DU = _arr(lambda d: f"(0.05 * ((z * (iv[{d}] - jv[{d}])) - (0.005 * uv[{d}])))")
_DI = _arr(lambda d: f"(0.05 * ((z * uv[{d}]) - (0.003 * iv[{d}])))")
_DJ = _arr(lambda d: f"(0.05 * (((- z) * uv[{d}]) - (0.0003 * jv[{d}])))")
_DBI = "(0.05 * (z - (0.002 * ib)))"
_DBJ = "(0.05 * ((- z) - (0.002 * jb)))"

POOLED_CTE = f"""
pooled AS (
  SELECT n, 'pos' AS role, i AS id, {_DI} AS dv, {_DBI} AS db FROM weighted
  UNION ALL
  SELECT n, 'neg' AS role, j AS id, {_DJ} AS dv, {_DBJ} AS db FROM weighted)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SELECT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, type, rating_timestamp FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""

LATEST_RATINGS_SQL = _with(PREPARED_CTES) + "\nSELECT user_id, movie_id, rating FROM latest"
SUPPORTED_ITEMS_SQL = _with(PREPARED_CTES) + "\nSELECT movie_id, n_users FROM supported"
KEEP_SUPPORTED_SQL = _with(PREPARED_CTES) + "\nSELECT user_id, movie_id, rating FROM kept"
INDEX_ITEMS_SQL = _with(PREPARED_CTES) + "\nSELECT movie_id, id FROM items"
INDEX_USERS_SQL = _with(PREPARED_CTES) + "\nSELECT user_id, id FROM users"
ENCODE_INTERACTIONS_SQL = _with(PREPARED_CTES) + "\nSELECT u, i, rating FROM inter"
INDEX_INTERACTIONS_SQL = _with(PREPARED_CTES) + "\nSELECT e, u, i, rating FROM inter"
PREPARE_INTERACTIONS_SQL = _with(PREPARED_CTES) + "\nSELECT e, u, i, user_id, movie_id, rating FROM inter"
DATASET_STATS_SQL = _with(PREPARED_CTES) + f"""
SELECT n_interactions, n_users, n_items,
       CAST(ceil(floor(100 * sqrt(n_users)) / {BATCH}) * {BATCH} AS BIGINT) AS eval_size FROM stats"""
USER_ITEM_SETS_SQL = _with(PREPARED_CTES) + """
SELECT u, list_sort(list(DISTINCT i)) AS items, count(DISTINCT i) AS degree FROM inter GROUP BY u"""
NEGATIVE_ACCEPTANCE_RATE_SQL = _with(PREPARED_CTES) + """
SELECT s.n_interactions, s.n_items, d.sq AS sum_sq_degree,
       1.0 - d.sq / (s.n_interactions::DOUBLE * s.n_items::DOUBLE) AS acceptance
FROM stats s, (SELECT CAST(sum(c * c) AS BIGINT) AS sq FROM (SELECT count(*) AS c FROM inter GROUP BY u)) d"""
ITEM_SUPPORT_COUNTS_SQL = """
SELECT movie_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) > 1 AS supported
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id"""

WITH_RANDOM_VECTOR_SQL = _with(PREPARED_CTES) + f"""
SELECT user_id, id, {_rand_vector('v', 'id')} AS v FROM users"""
INIT_USER_FACTORS_SQL = _with(PREPARED_CTES) + "\nSELECT id, v FROM ufac"
INIT_ITEM_FACTORS_SQL = _with(PREPARED_CTES) + "\nSELECT id, v, b FROM ifac"

_ALL_DRAWS = f"""
draws AS (
  SELECT t.n, 1 + ({_h('pos', '1', 't.n')} % s.n_interactions) AS e,
         1 + ({_h('neg', '1', 't.n')} % s.n_items) AS j
  FROM stats s, range(1, (SELECT n_interactions FROM stats) + 1) t(n)),
resolved AS (SELECT d.n, x.u, x.i, d.j FROM draws d JOIN inter x ON x.e = d.e),
accepted AS (
  SELECT r.* FROM resolved r WHERE NOT EXISTS (SELECT 1 FROM inter x WHERE x.u = r.u AND x.i = r.j))"""
DRAW_CANDIDATES_SQL = _with(PREPARED_CTES, _ALL_DRAWS) + "\nSELECT n, e, j FROM draws"
RESOLVE_POSITIVES_SQL = _with(PREPARED_CTES, _ALL_DRAWS) + "\nSELECT n, u, i, j FROM resolved"
REJECT_SEEN_SQL = _with(PREPARED_CTES, _ALL_DRAWS) + "\nSELECT n, u, i, j FROM accepted"
TAKE_BATCH_SQL = _with(PREPARED_CTES, _ALL_DRAWS) + f"""
SELECT n, u, i, j, CASE WHEN row_number() OVER (ORDER BY n) <= {BATCH} THEN 'batch' ELSE 'rest' END AS part
FROM accepted"""

SAMPLE_TRIPLES_SQL = _with(PREPARED_CTES, BATCH_CTES) + "\nSELECT n, u, i, j FROM batch"
EVALUATION_SAMPLE_SQL = _with(PREPARED_CTES, BAG_CTES) + "\nSELECT n, u, i, j FROM bag"
ATTACH_FACTORS_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE) + """
SELECT n, u, i, j, uv, iv, ib, jv, jb FROM attached"""
TRIPLE_WEIGHTS_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE, WEIGHTED_CTE) + """
SELECT n, u, i, j, uv, iv, ib, jv, jb, x, z FROM weighted"""
TRIPLE_PENALTIES_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE) + f"""
SELECT n, {_PENALTY} AS r FROM attached"""
USER_GRADIENTS_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE, WEIGHTED_CTE) + f"""
SELECT n, u, {_DU} AS du FROM weighted"""
ITEM_GRADIENTS_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE, WEIGHTED_CTE) + f"""
SELECT n, i, j, {_DI} AS di, {_DJ} AS dj FROM weighted"""
BIAS_GRADIENTS_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE, WEIGHTED_CTE) + f"""
SELECT n, i, j, {_DBI} AS dbi, {_DBJ} AS dbj FROM weighted"""
POOL_ITEM_GRADIENTS_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE, WEIGHTED_CTE, POOLED_CTE) + """
SELECT n, role, id, dv, db FROM pooled"""
MEAN_BIAS_UPDATES_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE, WEIGHTED_CTE, POOLED_CTE) + """
SELECT id, count(*) AS n, avg(db) AS db FROM pooled GROUP BY id"""



def _AVG_LIST(col: str) -> str:
    return _arr(lambda d: f"avg({col}[{d}])")


APPLY_USER_UPDATES_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE, WEIGHTED_CTE) + f""",
grads AS (SELECT u AS id, {_DU} AS du FROM weighted),
upd AS (SELECT id, {_AVG_LIST('du')} AS dv FROM grads GROUP BY id)
SELECT f.id, CASE WHEN upd.dv IS NULL THEN f.v ELSE {_arr(lambda d: f"(f.v[{d}] + upd.dv[{d}])")} END AS v
FROM ufac f LEFT JOIN upd ON upd.id = f.id"""
APPLY_ITEM_UPDATES_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE, WEIGHTED_CTE, POOLED_CTE) + f""",
upd AS (SELECT id, {_AVG_LIST('dv')} AS dv, avg(db) AS db FROM pooled GROUP BY id)
SELECT f.id, CASE WHEN upd.dv IS NULL THEN f.v ELSE {_arr(lambda d: f"(f.v[{d}] + upd.dv[{d}])")} END AS v,
       CASE WHEN upd.db IS NULL THEN f.b ELSE f.b + upd.db END AS b
FROM ifac f LEFT JOIN upd ON upd.id = f.id"""
TRAIN_STEP_SQL = _with(PREPARED_CTES, BATCH_CTES, ATTACHED_CTE, WEIGHTED_CTE, POOLED_CTE) + f""",
ugrads AS (SELECT u AS id, {_DU} AS du FROM weighted),
uupd AS (SELECT id, {_AVG_LIST('du')} AS dv FROM ugrads GROUP BY id),
iupd AS (SELECT id, {_AVG_LIST('dv')} AS dv, avg(db) AS db FROM pooled GROUP BY id)
SELECT 'user' AS entity, f.id,
       CASE WHEN uupd.dv IS NULL THEN f.v ELSE {_arr(lambda d: f"(f.v[{d}] + uupd.dv[{d}])")} END AS v,
       CAST(NULL AS DOUBLE) AS b
FROM ufac f LEFT JOIN uupd ON uupd.id = f.id
UNION ALL
SELECT 'item' AS entity, f.id,
       CASE WHEN iupd.dv IS NULL THEN f.v ELSE {_arr(lambda d: f"(f.v[{d}] + iupd.dv[{d}])")} END AS v,
       CASE WHEN iupd.db IS NULL THEN f.b ELSE f.b + iupd.db END AS b
FROM ifac f LEFT JOIN iupd ON iupd.id = f.id"""

_BAG_ATTACHED = """
bag_attached AS (
  SELECT b.n, uf.v AS uv, pi.v AS iv, pi.b AS ib, nj.v AS jv, nj.b AS jb
  FROM bag b JOIN ufac uf ON uf.id = b.u JOIN ifac pi ON pi.id = b.i JOIN ifac nj ON nj.id = b.j)"""
EVALUATION_LOSS_SQL = _with(PREPARED_CTES, BAG_CTES, _BAG_ATTACHED) + f"""
SELECT sum(1.0 / (1.0 + exp({_MARGIN}))) AS ranking_loss, sum({_PENALTY}) AS penalty,
       sum(1.0 / (1.0 + exp({_MARGIN}))) + 0.5 * sum({_PENALTY}) AS loss
FROM bag_attached"""
RANKING_ACCURACY_SQL = _with(PREPARED_CTES, BAG_CTES, _BAG_ATTACHED) + f"""
SELECT count(*) AS n_triples, CAST(sum(CASE WHEN {_MARGIN} > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       sum(CASE WHEN {_MARGIN} > 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS accuracy
FROM bag_attached"""

SCORE_PAIRS_SQL = _with(PREPARED_CTES) + f"""
SELECT x.u, x.i, ({_dot('uf.v', lambda d: f'it.v[{d}]')} + it.b) AS score
FROM inter x JOIN ufac uf ON uf.id = x.u JOIN ifac it ON it.id = x.i"""
DECODE_USER_FACTORS_SQL = _with(PREPARED_CTES) + """
SELECT us.user_id, f.v FROM users us JOIN ufac f ON f.id = us.id"""
DECODE_ITEM_FACTORS_SQL = _with(PREPARED_CTES) + """
SELECT it.movie_id, f.v, f.b FROM items it JOIN ifac f ON f.id = it.id"""
EXPORT_USER_FACTORS_SQL = DECODE_USER_FACTORS_SQL
EXPORT_ITEM_FACTORS_SQL = _with(PREPARED_CTES) + """
SELECT it.movie_id, f.v FROM items it JOIN ifac f ON f.id = it.id"""
EXPORT_ITEM_BIAS_SQL = _with(PREPARED_CTES) + """
SELECT it.movie_id, f.b FROM items it JOIN ifac f ON f.id = it.id"""
SAVE_MODEL_SQL = _with(PREPARED_CTES) + """
SELECT 'user_factors' AS output, us.user_id AS key, f.v, CAST(NULL AS DOUBLE) AS b
FROM users us JOIN ufac f ON f.id = us.id
UNION ALL
SELECT 'item_factors', it.movie_id, f.v, CAST(NULL AS DOUBLE) FROM items it JOIN ifac f ON f.id = it.id
UNION ALL
SELECT 'item_bias', it.movie_id, CAST(NULL AS DOUBLE[]), f.b FROM items it JOIN ifac f ON f.id = it.id"""

MEAN_VECTOR_BY_KEY_SQL = f"""
SELECT user_id, count(*) AS n, {_AVG_LIST('v')} AS mean
FROM user_vectors WHERE v IS NOT NULL AND len(v) = {K} GROUP BY user_id"""


def _purchase_prepare(view: str, threshold: int) -> str:
    return f"""
WITH sel AS (SELECT * FROM {view} WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
latest AS (
  SELECT user_id, item_id, rating FROM (
    SELECT user_id, item_id, rating, row_number() OVER (
      PARTITION BY user_id, item_id ORDER BY rating_timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM sel) WHERE rn = 1),
supported AS (SELECT item_id FROM latest GROUP BY item_id HAVING count(*) > {threshold}),
kept AS (SELECT * FROM latest WHERE item_id IN (SELECT item_id FROM supported)),
items AS (SELECT item_id, row_number() OVER (ORDER BY item_id) AS id FROM supported),
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS id FROM (SELECT DISTINCT user_id FROM kept))
SELECT row_number() OVER (ORDER BY us.id, it.id) AS e, us.id AS u, it.id AS i, k.user_id, k.item_id, k.rating
FROM kept k JOIN users us ON k.user_id = us.user_id JOIN items it ON k.item_id = it.item_id"""


PREPARE_PURCHASE_INTERACTIONS_SQL = _purchase_prepare("""(
  SELECT o.o_custkey AS user_id, l.l_partkey AS item_id, CAST(ceil(l.l_quantity / 5.0) AS DOUBLE) AS rating,
         l.l_returnflag AS type, l.l_shipdate AS rating_timestamp
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey)""", 25)
PREPARE_ACTIVITY_INTERACTIONS_SQL = _purchase_prepare("""(
  SELECT user_id, CASE WHEN regexp_full_match(json_extract_string(try_cast(props AS JSON), '$.k'), '-?[0-9]+')
                       THEN TRY_CAST(json_extract_string(try_cast(props AS JSON), '$.k') AS BIGINT) END AS item_id,
         value AS rating, event_type AS type, ts AS rating_timestamp
  FROM events)""", 1)


UPSERT_LATEST_RATINGS_SQL = """
WITH allr AS (
  SELECT user_id, movie_id, rating, rating_timestamp FROM ratings
  UNION ALL SELECT user_id, movie_id, rating, rating_timestamp FROM new_ratings),
sel AS (SELECT * FROM allr WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT user_id, movie_id, rating, rating_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rating_timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM sel) WHERE rn = 1"""

LOAD_RATINGS_CHECKED_SQL = """
SELECT rating_id, user_id, movie_id, rating, type, rating_timestamp,
       CASE WHEN user_id IS NOT NULL AND movie_id IS NOT NULL THEN 'ok' ELSE 'null_key' END AS status
FROM ratings"""

RATINGS_PROFILE_SQL = """
SELECT type, count(*) AS n_rows, count(DISTINCT rating_id) AS n_ids,
       count(*) FILTER (WHERE user_id IS NULL) AS n_null_user,
       count(*) FILTER (WHERE movie_id IS NULL) AS n_null_movie,
       count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
       count(*) FILTER (WHERE rating_timestamp IS NULL) AS n_null_ts,
       min(rating_timestamp) AS min_ts, max(rating_timestamp) AS max_ts
FROM ratings GROUP BY type"""

ORPHAN_RATINGS_REPORT_SQL = """
SELECT r.movie_id, count(*) AS n_rows, count(DISTINCT r.user_id) AS n_users,
       min(r.rating_timestamp) AS first_ts, max(r.rating_timestamp) AS last_ts
FROM ratings r
WHERE r.movie_id IS NOT NULL AND r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
GROUP BY r.movie_id"""

_STATUS = """CASE WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'duplicate'
            WHEN v IS NULL THEN 'null_vector'
            WHEN len(v) <> {k} THEN 'bad_length'
            WHEN list_bool_or(list_transform(v, lambda x: isnan(x))) THEN 'nan'
            {bias}ELSE 'ok' END"""

_USER_STATUS = _STATUS.format(key="user_id", k=K, bias="")
_ITEM_STATUS = _STATUS.format(key="movie_id", k=K, bias="WHEN b IS NULL THEN 'null_bias'\n            ")

LOAD_MODEL_CHECKED_SQL = f"""
SELECT 'user' AS entity, user_id AS key, {_USER_STATUS} AS status FROM user_vectors
UNION ALL
SELECT 'item' AS entity, movie_id AS key, {_ITEM_STATUS} AS status FROM item_vectors"""

VALID_MODEL_CTES = f"""
vu AS (SELECT user_id, v FROM (SELECT user_id, v, {_USER_STATUS} AS status FROM user_vectors)
       WHERE status = 'ok'),
vi AS (SELECT movie_id, v, b FROM (SELECT movie_id, v, b, {_ITEM_STATUS} AS status FROM item_vectors)
       WHERE status = 'ok')"""

SCORE_REQUESTS_WITH_MODEL_SQL = _with(VALID_MODEL_CTES) + f""",
req AS (SELECT DISTINCT request_id, user_id, movie_id FROM score_requests)
SELECT r.request_id, r.user_id, r.movie_id,
       CASE WHEN vu.v IS NOT NULL AND vi.v IS NOT NULL THEN {_dot('vu.v', lambda d: f'vi.v[{d}]')} + vi.b END AS score,
       CASE WHEN vu.v IS NULL THEN 'no_user' WHEN vi.v IS NULL THEN 'no_item' END AS reason
FROM req r LEFT JOIN vu ON vu.user_id = r.user_id LEFT JOIN vi ON vi.movie_id = r.movie_id"""

_SCORED_ALL = _with(VALID_MODEL_CTES) + f""",
rated AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
sc AS (
  SELECT vu.user_id, vi.movie_id, {_dot('vu.v', lambda d: f'vi.v[{d}]')} + vi.b AS s,
         r.user_id IS NOT NULL AS pos
  FROM vu CROSS JOIN vi
  LEFT JOIN rated r ON r.user_id = vu.user_id AND r.movie_id = vi.movie_id)"""

EVALUATE_SAVED_MODEL_SQL = _SCORED_ALL + """,
cnt AS (SELECT user_id, count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg
        FROM sc GROUP BY user_id),
w AS (SELECT p.user_id, sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END) AS w
      FROM sc p JOIN sc q ON p.user_id = q.user_id AND p.pos AND NOT q.pos GROUP BY p.user_id)
SELECT c.user_id, c.n_pos, c.n_neg, w.w / (c.n_pos * c.n_neg) AS auc
FROM cnt c JOIN w ON w.user_id = c.user_id WHERE c.n_pos > 0 AND c.n_neg > 0"""

RECOMMEND_TOP_ITEMS_SQL = _SCORED_ALL + """
SELECT user_id, rk AS rank, movie_id, s AS score FROM (
  SELECT user_id, movie_id, s, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, movie_id) AS rk
  FROM sc WHERE NOT pos AND user_id IN (SELECT user_id FROM rated)) WHERE rk <= 10"""

# Exact values the approximate jobs estimate (used by tolerance tests, not as equality checks).
EXACT_ITEM_SUPPORT_SQL = """
SELECT movie_id, count(DISTINCT user_id) AS n_users FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id"""
EXACT_DATASET_STATS_SQL = """
SELECT count(DISTINCT (user_id, movie_id)) AS n_pairs, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""
EXACT_MOVIE_ROWS_SQL = """
SELECT movie_id, count(*) AS n_rows FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""
EXACT_USER_DEGREES_SQL = """
SELECT user_id, count(DISTINCT movie_id) AS degree FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id"""

POPULARITY_BASELINE_ACCURACY_SQL = _with(PREPARED_CTES, BAG_CTES) + """,
pop AS (SELECT i, count(*) AS p FROM inter GROUP BY i)
SELECT count(*) AS n_triples,
       CAST(sum(CASE WHEN coalesce(pi.p, 0) > coalesce(pj.p, 0) THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       sum(CASE WHEN coalesce(pi.p, 0) > coalesce(pj.p, 0) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS accuracy
FROM bag b LEFT JOIN pop pi ON pi.i = b.i LEFT JOIN pop pj ON pj.i = b.j"""

RATINGS_REPORT_SQL = """
WITH once AS (
  SELECT DISTINCT rating_id, user_id, type,
         CAST(date_trunc('month', CAST(rating_timestamp AS TIMESTAMP)) AS DATE) AS month,
         CASE WHEN NOT isnan(rating) THEN floor(rating) END AS score
  FROM ratings)
SELECT grouping(type) = 0 AS by_type, grouping(month) = 0 AS by_month, grouping(score) = 0 AS by_score,
       type, month, score, count(DISTINCT rating_id) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM once GROUP BY CUBE (type, month, score)
"""

SCORE_REQUEST_OUTCOMES_SQL = """
WITH rated AS (
  SELECT user_id, movie_id, rating_timestamp AS t FROM ratings
  UNION SELECT user_id, movie_id, rating_timestamp FROM new_ratings),
requests AS (SELECT DISTINCT request_id, user_id, movie_id, requested_at FROM score_requests),
before AS (
  SELECT request_id, e.movie_id, e.t FROM requests r JOIN rated e ON e.user_id = r.user_id AND e.t < r.requested_at
  WHERE e.movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.t DESC, e.movie_id DESC) = 1),
later AS (
  SELECT request_id, min(e.t) AS t FROM requests r
  JOIN rated e ON e.user_id = r.user_id AND e.movie_id = r.movie_id AND e.t >= r.requested_at GROUP BY request_id)
SELECT r.request_id, r.user_id, r.movie_id, r.requested_at, b.movie_id AS last_movie_id,
       b.t AS last_rated_at, l.t AS rated_at
FROM requests r LEFT JOIN before b USING (request_id) LEFT JOIN later l USING (request_id)
"""

MOVIES_RATED_TOGETHER_SQL = """
WITH rated AS (SELECT DISTINCT user_id, movie_id, rating_timestamp AS t FROM ratings)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(DISTINCT a.user_id) AS n_users
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  AND b.t BETWEEN a.t - INTERVAL 1 HOUR AND a.t + INTERVAL 1 HOUR
GROUP BY a.movie_id, b.movie_id
"""
