"""DuckDB reference queries for :mod:`wardlake.queries.matching`, using exhaustive pairwise scoring."""

from wardlake.functions.standard_forms import FACILITY_STOP_WORDS, VAGUE_QUALIFIERS
from wardlake.queries.cleaning_sql import CLEAN_DISCHARGES
from wardlake.queries.sql_forms import (
    ASCII_LOOKUP,
    UPPER_ASCII_LOOKUP,
    normalize_alphanumeric,
    to_ascii,
    icd10_chapter,
    key,
    zero_pad,
    collapse_whitespace,
    standardize_text,
    strip,
)
from wardlake.queries.warehouse_sql import MERGED_FACILITIES

_REPORT_COLUMNS = """clave_entrada, descripcion_entrada, clave_match, descripcion_match, puntaje_similitud,
    estatus, capitulo_grupo"""
_GROUP_PENALTY = (
    "if(i.match_group NOT IN ('', m.match_group) AND m.match_group <> '', 40, 0)"
)
_FACILITY_PENALTY = """CASE WHEN i.institution NOT IN ('', m.institution) AND m.institution <> ''
    THEN 35 WHEN i.state <> m.state THEN 17.5 ELSE 0 END"""


def _extract_numbers_sql(expr: str) -> str:
    return f"""list_distinct(list_transform(regexp_extract_all({expr}, '[0-9]+'),
        lambda run: coalesce(nullif(ltrim(run, '0'), ''), '0')))"""


def _facilities_sql(table: str) -> str:
    state = zero_pad(strip("coalesce(entidad_id, '')"), 2)
    return f"""
    SELECT *, trim(name || ' ' || kind) AS document, institution || '_' || state AS match_group,
           trim({normalize_alphanumeric("code")} || ' ' || name || ' ' || state) AS exact_key
    FROM (
        SELECT 0 AS scope, row_id, clues_id AS code, nombre_unidad AS title, {state} AS state,
               coalesce(array_to_string(list_filter(string_split({standardize_text("nombre_unidad")}, ' '),
                   lambda word: word NOT IN {list(FACILITY_STOP_WORDS)}), ' '), '') AS name,
               {standardize_text("tipologia")} AS kind, {standardize_text("institucion")} AS institution
        FROM {table}, {UPPER_ASCII_LOOKUP}
    )"""


def _sites_sql(table: str, id_column: str) -> str:
    return f"""
    SELECT 0 AS scope, {id_column} AS row_id, clues_id AS code, nombre_unidad AS title,
           {standardize_text("nombre_unidad")} || ' ' || {standardize_text("localidad")} AS document,
           {normalize_alphanumeric("clues_id")} AS exact_key, {standardize_text("institucion")} AS match_group
    FROM {table}, {UPPER_ASCII_LOOKUP}"""


def _diagnoses_sql(table: str, scope: str = "0") -> str:
    description = standardize_text("descripcion")
    for phrase in VAGUE_QUALIFIERS:
        description = rf"regexp_replace({description}, '\b{phrase}\b', ' ', 'g')"
    return f"""
    SELECT *, trim(description || ' ' || grupo) AS document,
           trim({normalize_alphanumeric("code")} || ' ' || description) AS exact_key,
           {icd10_chapter("code")} AS match_group
    FROM (
        SELECT {scope} AS scope, row_id, codigo_cie10 AS code, descripcion AS title,
               {collapse_whitespace(description)} AS description, {standardize_text("grupo_cie10")} AS grupo
        FROM {table}, {UPPER_ASCII_LOOKUP}
    )"""


def _term_counts_sql(table: str) -> str:
    return f"""
    SELECT scope, row_id, term, count(*)::INTEGER AS term_count
    FROM (
        SELECT *, unnest(words || list_transform(words[2:], lambda w, i: words[i] || ' ' || w)) AS term
        FROM (SELECT scope, row_id, regexp_extract_all(document, '[a-z0-9]{{2,}}') AS words FROM {table})
    ) GROUP BY ALL"""


def _term_weights_sql(table: str) -> str:
    return f"""
    SELECT scope, row_id, term, term_count,
           term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY row_id)) AS weight
    FROM ({_term_counts_sql(table)}) JOIN vocabulary USING (scope, term)"""


def _build_matching_ctes(
    inputs_sql: str, master_sql: str, group_penalty: str, threshold: int
) -> str:
    """Build a WITH clause with one CTE per step of matching ``inputs_sql`` against ``master_sql``."""
    return f"""
    WITH inputs AS MATERIALIZED ({inputs_sql}),
    master AS MATERIALIZED (
        FROM ({master_sql}) QUALIFY row_id = min(row_id) OVER (PARTITION BY scope, exact_key)
    ), vocabulary AS (
        SELECT scope, term, count(*) AS doc_freq, ln((1 + min(n)) / (1 + count(*))) + 1 AS idf
        FROM ({_term_counts_sql("master")})
        JOIN (SELECT scope, count(*) AS n FROM master GROUP BY scope) USING (scope)
        GROUP BY scope, term
    ), input_weights AS ({_term_weights_sql("inputs")}),
    pairs AS (
        SELECT i.row_id, m.row_id AS master_row_id, sum(i.weight * m.weight)::DECIMAL(12, 9) AS cosine
        FROM input_weights AS i JOIN ({_term_weights_sql("master")}) AS m USING (scope, term) GROUP BY ALL
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY cosine DESC, master_row_id) AS place
        FROM pairs WHERE cosine > 0 QUALIFY place <= 5
    ), candidates AS (
        SELECT ranked.*, {group_penalty} AS group_penalty,
               if(list_has_all(i.numbers, m.numbers) OR list_has_all(m.numbers, i.numbers), 0, 20)
                   AS number_penalty,
               100 * cosine - group_penalty - number_penalty AS score
        FROM ranked
        JOIN (SELECT *, {_extract_numbers_sql("document")} AS numbers FROM inputs) AS i USING (row_id)
        JOIN (SELECT *, {_extract_numbers_sql("document")} AS numbers FROM master) AS m ON m.row_id = master_row_id
    ), winners AS (
        FROM (
            SELECT i.row_id, m.row_id AS master_row_id, 100 AS score, 0 AS place, 'Exacto' AS verdict
            FROM inputs AS i JOIN master AS m USING (scope, exact_key) WHERE exact_key <> ''
            UNION ALL
            SELECT row_id, master_row_id, score, place, if(score >= {threshold}, 'Encontrado', NULL)
            FROM candidates WHERE score > 0
        ) QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, place) = 1
    ), matches AS (
        SELECT i.row_id, i.scope, master_row_id, coalesce(score, 0)::DOUBLE AS unrounded,
               i.code AS clave_entrada, i.title AS descripcion_entrada,
               if(score IS NULL, '', m.code) AS clave_match,
               if(score IS NULL, '', m.title) AS descripcion_match,
               round(coalesce(score, 0), 2)::DOUBLE AS puntaje_similitud,
               coalesce(verdict, 'No Encontrado') AS estatus,
               coalesce(m.match_group, '') AS capitulo_grupo
        FROM inputs AS i LEFT JOIN winners USING (row_id)
        LEFT JOIN master AS m ON m.row_id = master_row_id
    )"""


STANDARD_TEXTS = f"""
SELECT *, coalesce((
    SELECT string_agg(n, ',' ORDER BY length(n), n) FROM unnest({_extract_numbers_sql("name_standard")}) AS t(n)
), '') AS numbers
FROM (
    SELECT row_id, {normalize_alphanumeric("clues_id")} AS key_alnum,
           coalesce({to_ascii("nombre_unidad")}, '') AS name_ascii
    FROM reported_facilities, {ASCII_LOOKUP}
) JOIN (
    SELECT row_id, {standardize_text("nombre_unidad")} AS name_standard
    FROM reported_facilities, {UPPER_ASCII_LOOKUP}
) USING (row_id)
"""

STANDARD_FACILITIES = f"""
SELECT row_id, name, document, exact_key, match_group FROM ({_facilities_sql("reported_facilities")})
"""

STANDARD_DIAGNOSES = f"""
SELECT row_id, description, document, exact_key, match_group FROM ({_diagnoses_sql("reported_diagnoses")})
"""

_FACILITY_CTES = _build_matching_ctes(
    _facilities_sql("reported_facilities"),
    _facilities_sql("raw_facilities"),
    _FACILITY_PENALTY,
    65,
)

FACILITY_MASTER = (
    f"{_FACILITY_CTES} SELECT row_id, document, exact_key, match_group FROM master"
)
VOCABULARY = f"{_FACILITY_CTES} SELECT term, doc_freq, idf FROM vocabulary"
TERM_WEIGHTS = (
    f"{_FACILITY_CTES} SELECT row_id, term, term_count, weight FROM input_weights"
)

SIMILAR_PAIRS = f"""{_FACILITY_CTES}
SELECT row_id, master_row_id, cosine::DOUBLE AS cosine FROM pairs WHERE cosine >= 0.65
"""

TOP_CANDIDATES = f"""{_FACILITY_CTES}
SELECT row_id, place::INTEGER AS candidate_rank, master_row_id, cosine::DOUBLE AS cosine,
       group_penalty::DOUBLE AS group_penalty, number_penalty::DOUBLE AS number_penalty,
       score::DOUBLE AS score
FROM candidates
"""

FACILITY_MATCHES = f"{_FACILITY_CTES} SELECT row_id, {_REPORT_COLUMNS} FROM matches"

FOUND_FACILITY_MATCHES = f"""{_FACILITY_CTES}
SELECT row_id, if(estatus = 'No Encontrado', NULL, master_row_id) AS master_row_id,
       if(estatus = 'No Encontrado', 0, puntaje_similitud) AS puntaje_similitud, estatus
FROM matches
"""

SITE_MATCHES = f"""
{_build_matching_ctes(_sites_sql("raw_facilities", "row_id"), _sites_sql("dim_clues", "clues_id"), _GROUP_PENALTY, 60)}
SELECT row_id, clave_match, unrounded AS score, estatus FROM matches
"""

_LATEST_EDITION = "(FROM diagnosis_catalog QUALIFY edition = max(edition) OVER ())"
DIAGNOSIS_MATCHES = f"""
{_build_matching_ctes(_diagnoses_sql("reported_diagnoses"), _diagnoses_sql(_LATEST_EDITION), _GROUP_PENALTY, 60)}
SELECT row_id, {_REPORT_COLUMNS} FROM matches
"""

_LATER_ENTRIES = _diagnoses_sql(
    """diagnosis_catalog JOIN (
        SELECT edition, lag(edition) OVER (ORDER BY edition) AS earlier
        FROM diagnosis_catalog GROUP BY edition QUALIFY earlier IS NOT NULL
    ) USING (edition)""",
    "earlier",
)
EDITION_MATCHES = f"""
{_build_matching_ctes(_LATER_ENTRIES, _diagnoses_sql("diagnosis_catalog", "edition"), _GROUP_PENALTY, 60)}
SELECT row_id, edition, scope AS master_edition, master_row_id AS match_row_id, {_REPORT_COLUMNS}
FROM matches JOIN diagnosis_catalog USING (row_id)
"""

RECODED_FACTS = f"""
WITH offers AS (
    SELECT nullif({normalize_alphanumeric("clave_match")}, '') AS code, clave_entrada, estatus
    FROM ({EDITION_MATCHES})
    WHERE edition = 2023 AND estatus <> 'No Encontrado' AND clave_entrada IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY estatus = 'Exacto' DESC, puntaje_similitud DESC, row_id
    ) = 1
)
SELECT id_egreso, diagnostico_principal_cie10 AS old_code, clave_entrada AS new_code,
       coalesce(estatus, 'No Encontrado') AS estatus
FROM fact_egresos LEFT JOIN offers ON code = {normalize_alphanumeric("diagnostico_principal_cie10")}
"""

CODE_LINEAGE = f"""
WITH RECURSIVE parents AS MATERIALIZED (
    SELECT row_id AS child, match_row_id FROM ({EDITION_MATCHES}) WHERE estatus <> 'No Encontrado'
), ancestors AS (
    SELECT row_id, codigo_cie10, row_id AS origin_row_id, 0 AS n_steps FROM {_LATEST_EDITION}
    UNION ALL
    SELECT row_id, codigo_cie10, match_row_id, n_steps + 1
    FROM ancestors JOIN parents ON child = origin_row_id
)
SELECT a.row_id, a.codigo_cie10, origin_row_id, o.edition AS origin_edition,
       o.codigo_cie10 AS origin_code, n_steps, count(id_egreso) AS n_egresos
FROM ancestors AS a ANTI JOIN parents ON child = origin_row_id
JOIN diagnosis_catalog AS o ON o.row_id = origin_row_id
LEFT JOIN fact_egresos
  ON {normalize_alphanumeric("diagnostico_principal_cie10")} = nullif({normalize_alphanumeric("o.codigo_cie10")}, '')
GROUP BY ALL
"""

KEY_REPAIRS = f"""
WITH known AS MATERIALIZED (SELECT clues_id FROM ({MERGED_FACILITIES})),
reports AS MATERIALIZED (
    SELECT *, {key("clave_entrada")} AS clues_establecimiento_id, {key("clave_match")} AS clues_id
    FROM ({FACILITY_MATCHES})
), best AS (
    SELECT clues_establecimiento_id, row_id AS report_row_id, clues_id AS repaired_clues_id,
           puntaje_similitud
    FROM reports SEMI JOIN known USING (clues_id) WHERE estatus <> 'No Encontrado'
    QUALIFY row_number() OVER (
        PARTITION BY clues_establecimiento_id ORDER BY puntaje_similitud DESC, row_id
    ) = 1
), lost AS (
    SELECT clues_establecimiento_id, count(*) AS n_egresos
    FROM ({CLEAN_DISCHARGES}) ANTI JOIN known ON clues_id = clues_establecimiento_id GROUP BY ALL
)
FROM (
    SELECT lost.*, count(row_id) AS n_reports
    FROM lost LEFT JOIN reports USING (clues_establecimiento_id) GROUP BY ALL
) LEFT JOIN best USING (clues_establecimiento_id)
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE labels AS MATERIALIZED (
    SELECT row_id,
           unnest([nullif({normalize_alphanumeric("code")}, ''), nullif(name, '') || '/' || match_group]) AS label
    FROM ({_facilities_sql("reported_facilities")})
), reachable AS (
    SELECT row_id, row_id AS other FROM reported_facilities
    UNION
    SELECT reachable.row_id, b.row_id
    FROM reachable JOIN labels AS a ON a.row_id = other JOIN labels AS b USING (label)
)
SELECT row_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY row_id
"""
