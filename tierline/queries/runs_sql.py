"""DuckDB SQL equivalents of the ``runs`` queries. JSON objects are assumed to have no duplicate keys."""

from tierline.queries.inputs_sql import percent

LINEAGE_DROP_GUARD = f"""
    SELECT record_id, run_id, stage, rows_in - rows_out AS rows_dropped,
        if(rows_in = 0, 0 * rows_out, {percent("rows_dropped::HUGEINT", "rows_in::HUGEINT", 4)}) AS pct_dropped,
        stage = 'drop_invalid_price' AS whitelisted,
        CASE WHEN rows_out IS NULL THEN 'unreported'
            WHEN rows_in > 0 AND 4 * rows_dropped::HUGEINT > rows_in AND NOT whitelisted THEN 'violation'
            ELSE 'ok' END AS verdict,
        bool_or(verdict <> 'ok') OVER (PARTITION BY run_id) AS run_failed
    FROM lineage_log"""

LINEAGE_CHAIN_CHECK = """
    SELECT record_id, run_id, stage, lag(stage) OVER run AS previous_stage,
        if(previous_stage IS NULL, 'wrong_start', 'gap') AS problem, rows_in,
        if(previous_stage IS NULL, declared_rows, lag(rows_out) OVER run) AS expected_rows,
        rows_in - expected_rows AS difference
    FROM lineage_log WINDOW run AS (PARTITION BY run_id ORDER BY record_id)
    QUALIFY difference <> 0 OR problem = 'gap' AND expected_rows IS NULL"""

_DOCUMENTS = """
    documents AS (
        SELECT run_id, try_cast(payload AS JSON) AS document FROM run_reports WHERE json_type(document) = 'OBJECT')"""


def _json_number(document: str, path: str) -> str:
    is_number = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({document} ->> '$.{path}' AS DOUBLE), NULL)"


REPORT_LEADERBOARDS = f"""
    WITH {_DOCUMENTS},
    entries AS (
        SELECT run_id, document, unnest(models) AS entry, generate_subscripts(models, 1) AS place
        FROM (SELECT *, json_extract(document, '$.models[*]') AS models FROM documents)),
    scores AS (
        SELECT run_id, place, entry ->> '$.model' AS model, {_json_number("entry", "macro_f1")} AS macro_f1,
            {_json_number("entry", "ordinal.quadratic_weighted_kappa")} AS kappa,
            {_json_number("document", "baseline.macro_f1")} AS baseline
        FROM entries WHERE json_type(entry, '$.model') = 'VARCHAR' AND macro_f1 IS NOT NULL)
    SELECT run_id,
        row_number() OVER (PARTITION BY run_id ORDER BY macro_f1 DESC, kappa DESC NULLS LAST, place)::INT AS position,
        model, macro_f1, kappa AS quadratic_weighted_kappa, macro_f1 - baseline AS vs_baseline, position = 1 AS is_best
    FROM scores"""

REPORTED_METRICS = f"""
    WITH {_DOCUMENTS},
    entries AS (
        SELECT run_id, entry ->> '$.model' AS model, entry
        FROM (SELECT run_id, unnest(json_extract(document, '$.models[*]')) AS entry FROM documents)
        WHERE json_type(entry, '$.model') = 'VARCHAR'),
    blocks AS (
        SELECT run_id, model, NULL AS tier, unnest([entry, json_extract(entry, '$.ordinal')]) AS block FROM entries
        UNION ALL
        SELECT run_id, model, block ->> '$.class', block
        FROM (SELECT *, unnest(json_extract(entry, '$.per_class[*]')) AS block FROM entries)
        WHERE json_type(block, '$.class') = 'VARCHAR')
    SELECT run_id, model, tier, metric, try_cast(block ->> metric AS DOUBLE) AS value
    FROM (SELECT *, unnest(json_keys(block)) AS metric FROM blocks)
    WHERE json_type(block, metric) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"""

REPORT_DIFF = f"""
    WITH RECURSIVE {_DOCUMENTS},
    pairs AS (
        SELECT r.run_id, a.document AS x, b.document AS y
        FROM run_reports r LEFT JOIN documents a ON a.run_id = r.rerun_of LEFT JOIN documents b ON b.run_id = r.run_id
        WHERE r.rerun_of IS NOT NULL),
    walk(run_id, path, x, y) AS (
        SELECT run_id, '$', x, y FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL
        UNION ALL
        SELECT run_id, path || step[1], json_extract(x, step[2]), json_extract(y, step[2])
        FROM (
            SELECT *, unnest(CASE
                WHEN json_type(x) = 'OBJECT' THEN list_transform(
                    list_distinct(json_keys(x) || json_keys(y)), lambda k: ['.' || k, '$."' || k || '"'])
                WHEN json_array_length(x) = json_array_length(y) THEN list_transform(
                    range(json_array_length(x)::INT), lambda i: ['[' || i || ']', '$[' || i || ']']) END) AS step
            FROM walk WHERE json_type(x) = json_type(y))
        WHERE path || step[1] <> '$.run_metadata')
    SELECT run_id, path, CASE WHEN x IS NULL THEN 'missing_first' WHEN y IS NULL THEN 'missing_second'
        WHEN replace(json_type(x), 'UBIG', 'BIG') <> replace(json_type(y), 'UBIG', 'BIG') THEN 'type'
        WHEN json_array_length(x) <> json_array_length(y) THEN 'length'
        WHEN json_type(x) NOT IN ('OBJECT', 'ARRAY') AND x <> y THEN 'value' END AS kind
    FROM walk WHERE kind IS NOT NULL
    UNION ALL SELECT run_id, '$', 'unreadable' FROM pairs WHERE x IS NULL OR y IS NULL"""
