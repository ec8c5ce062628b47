"""DuckDB SQL equivalents of the queries in ``evaluation``."""

from tierline.queries.inputs_sql import FEATURE_LIST, GOLD_CTES, percent, rounded_ratio

_OUTCOMES_CTES = f"""{GOLD_CTES},
    outcomes AS (
        SELECT model_name, split, id, price, probabilities, tiered.tier_code AS t, tiers.tier_code AS p
        FROM model_scores JOIN tiered ON listing_id = id JOIN tiers ON predicted_tier = tiers.tier),
    tested AS (FROM outcomes WHERE split = 'test')"""


def _build_scored_ctes(source: str) -> str:
    """Build the confusion matrix (``grid``), per-tier metric (``per_tier``) and per-model metric (``scored``) CTEs.

    ``source`` must have ``model_name``, ``id``, and the true and predicted tier codes ``t`` and ``p``.
    """
    return f"""
    grid AS (
        SELECT model_name, t, p, count(id) AS n, abs(t - p)::INT AS distance,
            sum(n) OVER (PARTITION BY model_name, t)::BIGINT AS support,
            sum(n) OVER (PARTITION BY model_name, p)::BIGINT AS n_predicted,
            sum(n) OVER (PARTITION BY model_name)::BIGINT AS n_test,
            sum(if(t <> p, n, 0)) OVER (PARTITION BY model_name)::BIGINT AS n_errors,
            (SELECT tier FROM tiers WHERE tier_code = t) AS true_tier,
            (SELECT tier FROM tiers WHERE tier_code = p) AS predicted_tier
        FROM (
            SELECT model_name, i // 4 AS t, i % 4 AS p
            FROM (SELECT model_name, unnest(range(16)) AS i FROM {source} GROUP BY model_name))
        LEFT JOIN {source} USING (model_name, t, p) GROUP BY model_name, t, p),
    per_tier AS (
        SELECT *, coalesce(n / nullif(n_predicted, 0), 0) AS precision, coalesce(n / nullif(support, 0), 0) AS recall,
            coalesce(2 * n / nullif(support + n_predicted, 0), 0) AS f1
        FROM grid WHERE t = p),
    averages AS (
        SELECT model_name, avg(precision) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
            weighted_avg(precision, support) AS weighted_precision, weighted_avg(recall, support) AS weighted_recall,
            weighted_avg(f1, support) AS weighted_f1
        FROM per_tier WHERE support + n_predicted > 0 GROUP BY model_name),
    agreement AS (
        SELECT model_name, n_test, sum(n) FILTER (t = p) / n_test AS accuracy,
            1 - n_test * sum(n * distance ** 2) / nullif(sum(support * n_predicted * distance ** 2), 0)
                AS quadratic_weighted_kappa,
            1 - n_test * sum(n * distance) / nullif(sum(support * n_predicted * distance), 0) AS linear_weighted_kappa,
            sum(n) FILTER (distance <= 1) / n_test AS adjacent_accuracy, sum(n * distance) / n_test AS tier_mae
        FROM grid GROUP BY model_name, n_test),
    scored AS (FROM averages JOIN agreement USING (model_name))"""


_SCORED_CTES = f"{_OUTCOMES_CTES}, {_build_scored_ctes('tested')}"

TIER_LABEL_CHECK = f"""
    WITH {GOLD_CTES}
    SELECT model_name, predicted_tier, tier_code, count(*) AS n_rows, tier_code IS NOT NULL AS declared
    FROM model_scores LEFT JOIN tiers ON predicted_tier = tier GROUP BY ALL"""

CONFUSION_MATRIX = f"""
    WITH {_SCORED_CTES}
    SELECT model_name, true_tier, predicted_tier, n AS n_rows, coalesce({rounded_ratio("n", "support", 4)}, 0) AS row_share
    FROM grid"""

PER_TIER_METRICS = f"""
    WITH {_SCORED_CTES} SELECT model_name, true_tier AS tier, support, n_predicted, precision, recall, f1 FROM per_tier"""

MODEL_METRIC_SUMMARY = f"""
    WITH {_SCORED_CTES},
    trained AS (
        SELECT model_name, count(*) AS n_train, avg((t = p)::INT) AS train_accuracy
        FROM outcomes WHERE split = 'train' GROUP BY model_name)
    SELECT model_name, n_test, coalesce(n_train, 0) AS n_train, accuracy, train_accuracy,
        train_accuracy - accuracy AS overfitting_gap, macro_precision, macro_recall, macro_f1, weighted_precision,
        weighted_recall, weighted_f1
    FROM scored LEFT JOIN trained USING (model_name)"""

ORDINAL_AGREEMENT = f"""
    WITH {_SCORED_CTES}
    SELECT model_name, n_test, quadratic_weighted_kappa, linear_weighted_kappa, adjacent_accuracy, tier_mae
    FROM scored"""

ERROR_DISTANCE_PROFILE = f"""
    WITH {_SCORED_CTES}
    SELECT model_name, distance, sum(n)::BIGINT AS n_rows, n_test - n_errors AS n_correct, n_errors,
        coalesce({rounded_ratio("n_rows", "n_errors", 4)}, 0) AS share_of_errors,
        {rounded_ratio("n_rows", "n_test", 4)} AS share_of_all, {rounded_ratio("n_errors", "n_test", 4)} AS error_rate
    FROM grid WHERE distance > 0 GROUP BY model_name, distance, n_test, n_errors"""

TOP_CONFUSIONS = f"""
    WITH {_SCORED_CTES}
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY n DESC, t, p)::INT AS position, true_tier,
        predicted_tier, n AS n_rows, distance, coalesce({rounded_ratio("n", "n_errors", 4)}, 0) AS share_of_errors
    FROM grid WHERE t <> p QUALIFY position <= 5"""

WEAK_TIER_REPORT = f"""
    WITH {_SCORED_CTES},
    weakest AS (FROM per_tier QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY recall, t) = 1),
    luxury AS (
        SELECT model_name, sum(n)::BIGINT AS luxury_rows, max(n) FILTER (p = 3) AS luxury_correct,
            max(n) FILTER (p = 2) AS luxury_as_premium,
            coalesce(100 * luxury_as_premium / nullif(luxury_rows, 0), 0) AS luxury_as_premium_pct
        FROM grid WHERE t = 3 GROUP BY model_name)
    SELECT model_name, true_tier AS weakest_tier, recall AS weakest_recall, support AS weakest_support,
        luxury.* EXCLUDE model_name
    FROM weakest JOIN luxury USING (model_name)"""

MODEL_LEADERBOARD = f"""
    WITH {_OUTCOMES_CTES},
    guess AS (SELECT t FROM outcomes WHERE split = 'train' GROUP BY t ORDER BY count(DISTINCT id) DESC, t LIMIT 1),
    entrants AS (
        SELECT '+' || model_name AS model_name, id, t, p FROM tested
        UNION ALL SELECT DISTINCT '-majority_baseline', id, t, coalesce((FROM guess), 0) FROM tested),
    {_build_scored_ctes("entrants")}
    SELECT (row_number() OVER ranking - 1)::INT AS position, model_name[2:] AS model_name, n_test, macro_f1, accuracy,
        quadratic_weighted_kappa, adjacent_accuracy, tier_mae,
        macro_f1 - first(macro_f1) OVER ranking AS vs_baseline, position = 1 AS is_best
    FROM scored
    WINDOW ranking AS (ORDER BY scored.model_name[1] = '+', round(macro_f1, 12) DESC,
        round(quadratic_weighted_kappa, 12) DESC NULLS LAST, scored.model_name)"""

_CURVE_POINTS_CTES = f"""{_OUTCOMES_CTES},
    scores AS (
        SELECT model_name, t, unnest(range(4)) AS tier_code, unnest(probabilities) AS score FROM tested
        WHERE len(probabilities) = 4 AND len(list_filter(probabilities, lambda x: isfinite(x))) = 4),
    points AS (
        SELECT model_name, tier_code, score, count(*) FILTER (t = tier_code) AS pos, count(*) - pos AS neg,
            sum(pos) OVER sweep AS tp, sum(neg) OVER sweep AS fp,
            sum(pos) OVER curve AS all_pos, sum(neg) OVER curve AS all_neg
        FROM scores GROUP BY model_name, tier_code, score
        WINDOW curve AS (PARTITION BY model_name, tier_code),
            sweep AS (PARTITION BY model_name, tier_code ORDER BY score DESC))"""


def _build_area_query(metric_name: str, agg_expr: str) -> str:
    return f"""
    WITH {_CURVE_POINTS_CTES},
    areas AS (
        SELECT model_name, tier, coalesce(sum(pos), 0)::BIGINT AS support, {agg_expr} AS {metric_name}
        FROM (SELECT model_name, unnest(range(4)) AS tier_code FROM tested GROUP BY model_name)
        JOIN tiers USING (tier_code) LEFT JOIN points USING (model_name, tier_code) GROUP BY model_name, tier)
    FROM areas
    UNION ALL SELECT model_name, 'macro', sum(support)::BIGINT, if(count({metric_name}) = 4, avg({metric_name}), NULL)
    FROM areas GROUP BY model_name
    UNION ALL SELECT model_name, 'weighted', sum(support)::BIGINT,
        if(count({metric_name}) = 4, weighted_avg({metric_name}, support), NULL)
    FROM areas GROUP BY model_name"""


ROC_AUC_BY_TIER = _build_area_query(
    "auc", "sum(pos * (all_neg - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0)"
)
AVERAGE_PRECISION_BY_TIER = _build_area_query(
    "average_precision", "sum(pos / nullif(all_pos, 0) * tp / (tp + fp))"
)


def _build_curve_query(
    x_name: str, y_name: str, x_count: str, x_total: str, y_expr: str, y_start: int
) -> str:
    return f"""
    WITH {_CURVE_POINTS_CTES},
    complete AS (FROM points QUALIFY min(all_pos) OVER (PARTITION BY model_name) > 0),
    corners AS (
        SELECT model_name, tier_code, score, 499 * {x_count} AS x, {x_total} AS whole, {y_expr} AS y FROM complete
        UNION ALL SELECT DISTINCT model_name, tier_code, 'inf'::DOUBLE, 0, {x_total}, {y_start} FROM complete),
    segments AS (
        SELECT *, lead(x) OVER sweep AS next_x, lead(y) OVER sweep AS next_y FROM corners
        WINDOW sweep AS (PARTITION BY model_name, tier_code ORDER BY score DESC) QUALIFY x IS DISTINCT FROM next_x),
    steps AS (
        SELECT model_name, tier_code, grid_index, grid_index * whole AS at_x
        FROM (SELECT model_name, tier_code, whole, unnest(range(500))::INT AS grid_index FROM corners GROUP BY 1, 2, 3))
    SELECT s.model_name, grid_index, grid_index / 499 AS {x_name},
        avg(y + coalesce((next_y - y) * (at_x - x) / (next_x - x), 0)) AS {y_name}
    FROM steps s ASOF JOIN segments g ON s.model_name = g.model_name AND s.tier_code = g.tier_code AND at_x >= x
    GROUP BY 1, 2"""


ROC_CURVE_GRID = _build_curve_query(
    "false_positive_rate", "true_positive_rate", "fp", "all_neg", "tp / all_pos", 0
)
PRECISION_RECALL_GRID = _build_curve_query(
    "recall", "precision", "tp", "all_pos", "tp / (tp + fp)", 1
)

BOUNDARY_EFFECT = f"""
    WITH {_OUTCOMES_CTES},
    placed AS (
        SELECT model_name, t <> p AS wrong, unnest([5, 10, 20]) AS band_pct,
            list_min(list_transform([8000, 20000, 40000], lambda edge: [abs(price - edge), edge])) AS nearest,
            nearest[1] / nearest[2] AS distance
        FROM tested),
    bands AS (
        SELECT model_name, band_pct, count(*) AS n, count(*) FILTER (wrong) AS errors,
            count(*) FILTER (distance <= band_pct / 100) AS near_rows,
            count(*) FILTER (wrong AND distance <= band_pct / 100) AS near_errors,
            median(distance) FILTER (NOT wrong) AS median_distance_correct,
            median(distance) FILTER (wrong) AS median_distance_errors
        FROM placed GROUP BY model_name, band_pct)
    SELECT model_name, band_pct, near_rows, {rounded_ratio("near_rows", "n", 4)} AS share_of_test,
        {rounded_ratio("near_errors", "near_rows", 4)} AS error_rate_near,
        {rounded_ratio("errors - near_errors", "n - near_rows", 4)} AS error_rate_elsewhere,
        {rounded_ratio("near_errors", "errors", 4)} AS share_of_errors_near, median_distance_correct, median_distance_errors
    FROM bands WHERE near_rows > 0 AND near_rows < n"""

MEMORISATION_CHECK = f"""
    WITH {_OUTCOMES_CTES},
    signed AS (
        SELECT model_name, split = 'test' AS is_test, t <> p AS wrong, [{FEATURE_LIST}] AS signature,
            bool_or(split = 'train') OVER (PARTITION BY model_name, signature) AS seen
        FROM outcomes JOIN gold USING (id) WHERE split IN ('train', 'test')),
    counts AS (
        SELECT model_name, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
            count(DISTINCT signature) FILTER (NOT is_test) AS signatures,
            count(*) FILTER (is_test AND seen) AS alike, count(*) FILTER (is_test AND seen AND wrong) AS alike_wrong,
            test_rows - alike AS others, count(*) FILTER (is_test AND wrong) - alike_wrong AS others_wrong
        FROM signed GROUP BY model_name)
    SELECT model_name, train_rows, test_rows, signatures AS distinct_train_signatures,
        {percent("train_rows - signatures", "train_rows")} AS train_redundancy_pct, alike AS test_rows_matching,
        {percent("alike", "test_rows")} AS test_duplicate_pct,
        {rounded_ratio("alike_wrong", "alike", 4)} AS error_rate_on_duplicated,
        {rounded_ratio("others_wrong", "others", 4)} AS error_rate_on_unique,
        {rounded_ratio("others_wrong * alike - alike_wrong * others", "alike * others", 4)} AS memorisation_advantage
    FROM counts WHERE train_rows > 0 AND test_rows > 0"""

_PROBABILITY_CTES = """
    chances AS (
        SELECT *, coalesce(isfinite(above_budget) AND isfinite(above_mid_range) AND isfinite(above_premium), false)
                AS usable,
            [1 - above_budget, above_budget - above_mid_range, above_mid_range - above_premium, above_premium] AS raw,
            list_transform(raw, lambda part: greatest(part, 0)) AS clipped,
            list_position(raw, list_max(raw)) AS best
        FROM ordinal_scores)"""

ORDINAL_DECODE = f"""
    WITH {_PROBABILITY_CTES}
    SELECT score_id, listing_id, model_name,
        list_transform(clipped, lambda part: part / list_sum(clipped)) AS probabilities,
        ['Budget', 'Mid-Range', 'Premium', 'Luxury'][best] AS predicted_tier,
        clipped[best] / list_sum(clipped) AS confidence, list_min(raw) < 0 AS inverted
    FROM chances WHERE usable"""

ORDINAL_VIOLATION_RATE = f"""
    WITH {_PROBABILITY_CTES}
    SELECT model_name, count(*) FILTER (usable) AS n_rows, count(*) - n_rows AS n_skipped,
        count(*) FILTER (usable AND list_min(raw) < 0) AS n_inverted, n_inverted / nullif(n_rows, 0) AS violation_rate
    FROM chances GROUP BY model_name"""
