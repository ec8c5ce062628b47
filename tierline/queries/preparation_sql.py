"""DuckDB SQL equivalents of the ``preparation`` queries."""

from tierline.queries.inputs_sql import FEATURE_LIST, SPLIT_CTES

STRATIFIED_SPLIT = f"WITH {SPLIT_CTES} SELECT id, tier, split FROM dealt"

BALANCED_CLASS_WEIGHTS = f"""
    WITH {SPLIT_CTES}
    SELECT id, tier, count(*) OVER () / (count(DISTINCT tier) OVER () * count(*) OVER (PARTITION BY tier)) AS weight
    FROM dealt WHERE split = 'train'"""

MAJORITY_BASELINE = f"""
    WITH {SPLIT_CTES},
    counts AS (
        SELECT tier, tier_code, count(*) FILTER (split = 'train') AS train, count(*) FILTER (split = 'test') AS test,
            abs(tier_code - first(tier_code) OVER (ORDER BY train DESC, tier_code)) AS distance,
            if(distance = 0, 2 * test / nullif(test + sum(test) OVER (), 0), 0) AS f1
        FROM tiers LEFT JOIN dealt USING (tier, tier_code) GROUP BY tier, tier_code)
    SELECT arg_min(tier, distance) AS predicted_tier, list(train ORDER BY tier_code) AS train_counts,
        sum(test)::BIGINT AS n_test, sum(test) FILTER (distance = 0) / nullif(n_test, 0) AS accuracy,
        avg(f1) FILTER (test > 0 OR distance = 0) AS macro_f1, sum(f1 * test) / nullif(n_test, 0) AS weighted_f1,
        if(accuracy < 1, 0::DOUBLE, NULL) AS quadratic_weighted_kappa,
        sum(test) FILTER (distance <= 1) / nullif(n_test, 0) AS adjacent_accuracy,
        sum(test * distance) / nullif(n_test, 0) AS tier_mae
    FROM counts"""


def _fit(prefix: str, condition: str) -> str:
    """Build the CTEs for ``<prefix>_fit``, the preprocessing parameters fitted on cells matching ``condition``."""
    return f"""
    {prefix}_filled AS (
        SELECT *, avg(x) OVER (PARTITION BY feature) AS mean, avg(x) OVER in_tier AS tier_mean,
            min(x) OVER in_tier = max(x) OVER in_tier AS constant_in_tier
        FROM (
            SELECT *, median(value) OVER (PARTITION BY feature) AS fill_value, coalesce(value, fill_value) AS x
            FROM cells WHERE {condition})
        WINDOW in_tier AS (PARTITION BY feature, tier_code)),
    {prefix}_measured AS (
        SELECT feature, place, count(split) - count(value) AS n_null, any_value(fill_value) AS fill_value,
            var_pop(x) AS variance, coalesce(variance > 0.01, false) AS kept,
            quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS centre, quantile_cont(x, 0.75) AS q3,
            if(q1 = q3, 1, q3 - q1) AS scale, count(DISTINCT tier_code) AS k,
            fsum(if(constant_in_tier, 0, (x - tier_mean) ** 2)) AS inside,
            CASE WHEN NOT kept OR k < 2 OR k = count(x) THEN NULL WHEN inside = 0 THEN 'inf'::DOUBLE
                ELSE fsum((tier_mean - mean) ** 2) / (k - 1) / (inside / (count(x) - k)) END AS f_score
        FROM feature_order LEFT JOIN {prefix}_filled USING (feature) GROUP BY feature, place),
    {prefix}_fit AS (
        SELECT *, row_number() OVER (
                ORDER BY kept DESC, printf('%.8e', f_score)::DOUBLE DESC NULLS LAST, place DESC)::INT AS f_rank,
            kept AND f_rank <= 25 AS selected
        FROM {prefix}_measured)"""


_TRAIN_FIT = SPLIT_CTES + "," + _fit("train", "split = 'train'")

IMPUTE_VARIANCE_FIT = f"WITH {_TRAIN_FIT} SELECT feature, n_null, fill_value, variance, kept FROM train_fit"

ANOVA_FEATURE_RANKING = f"WITH {_TRAIN_FIT} SELECT feature, f_score, f_rank, selected FROM train_fit WHERE kept"

ROBUST_SCALER_FIT = f"""
    WITH {_TRAIN_FIT}
    SELECT feature, row_number() OVER (ORDER BY place)::INT AS position, q1, centre, q3, scale
    FROM train_fit WHERE selected"""

PREPARED_MATRIX = f"""
    WITH {_TRAIN_FIT},
    long_form AS (
        SELECT id, split, tier_code, unnest(range(1, 50)) AS place, unnest([{FEATURE_LIST}]) AS value FROM dealt)
    SELECT id, split, tier_code,
        coalesce(list((coalesce(value, fill_value) - centre) / scale ORDER BY place) FILTER (selected), []) AS features
    FROM long_form JOIN train_fit USING (place) GROUP BY id, split, tier_code"""

LEAKY_FIT_COMPARISON = f"""
    WITH {_TRAIN_FIT}, {_fit("all", "true")}
    SELECT feature, t.fill_value AS train_fill, a.fill_value AS all_fill, t.f_score AS train_f_score,
        a.f_score AS all_f_score, t.selected AS train_selected, a.selected AS all_selected,
        t.selected <> a.selected AS selection_differs
    FROM train_fit t JOIN all_fit a USING (feature)"""

LEAKAGE_SCAN = f"""
    WITH {SPLIT_CTES}, filled AS (SELECT *, median(value) OVER (PARTITION BY feature) AS fill_value FROM cells)
    SELECT feature, fill_value,
        nullif(abs(corr(coalesce(value, fill_value), tier_code)), 'nan') AS abs_correlation,
        coalesce(abs_correlation > 0.95, false) AS offender
    FROM feature_order LEFT JOIN filled USING (feature) GROUP BY feature, fill_value"""
