"""DuckDB SQL equivalents of the queries in :mod:`wardlake.queries.warehouse`."""

from wardlake.queries.cleaning_sql import CLEAN_DISCHARGES, CLEAN_FACILITIES
from wardlake.queries.sql_forms import (
    STAY_KEY_SQL,
    normalize_alphanumeric,
    build_select_list,
    divide_half_up,
    parse_date_key,
)

CATEGORY_MEMBERS = """
WITH lists(dimension, labels) AS (
    VALUES ('dim_sexo', ['MASCULINO', 'FEMENINO']),
           ('dim_procedencia', ['URGENCIAS', 'CONSULTA EXTERNA', 'OTRO HOSPITAL']),
           ('dim_tipo_ingreso', ['PROGRAMADO', 'URGENCIA', 'OTRO'])
    UNION ALL
    SELECT unnest(['dim_tipo_egreso', 'dim_motivo_egreso']),
           ['CURACION', 'MEJORIA', 'VOLUNTARIO', 'PASE A OTRO HOSPITAL', 'DEFUNCION', 'OTRO']
), members AS (
    SELECT dimension, generate_subscripts(labels, 1)::INTEGER AS codigo,
           unnest(labels) AS descripcion
    FROM lists
    UNION ALL SELECT dimension, 9, 'NO ESPECIFICADO' FROM lists
), used AS (
    SELECT unnest(['dim_sexo', 'dim_procedencia', 'dim_tipo_ingreso', 'dim_tipo_egreso',
                   'dim_motivo_egreso']) AS dimension,
           unnest([sexo_id, procedencia_id, tipo_ingreso_id, tipo_egreso_id,
                   motivo_egreso_id]) AS codigo
    FROM fact_egresos
)
SELECT members.*, count(used.codigo) AS n_egresos
FROM members LEFT JOIN used USING (dimension, codigo) GROUP BY ALL
"""

VALID_FACILITIES = f"""
SELECT * FROM ({CLEAN_FACILITIES})
WHERE length(clues_id) <= 20 AND length(nombre_unidad) <= 250 AND length(entidad_id) <= 2
  AND length(municipio_id) <= 3 AND length(institucion) <= 100 AND length(estado_operacion) <= 50
  AND coalesce(length(localidad), 0) <= 250 AND coalesce(length(jurisdiccion), 0) <= 150
  AND coalesce(length(tipologia), 0) <= 150
"""

FACILITY_CONSTRAINT_VIOLATIONS = f"""
SELECT row_id, name || if(value IS NULL, '_not_null', '_length') AS constraint_name
FROM ({CLEAN_FACILITIES}), LATERAL (
    VALUES ('clues_id', clues_id, 20, true), ('nombre_unidad', nombre_unidad, 250, true),
           ('entidad_id', entidad_id, 2, true), ('municipio_id', municipio_id, 3, true),
           ('localidad', localidad, 250, false), ('jurisdiccion', jurisdiccion, 150, false),
           ('institucion', institucion, 100, true), ('tipologia', tipologia, 150, false),
           ('estado_operacion', estado_operacion, 50, true)
) AS texts(name, value, longest, required)
WHERE coalesce(length(value) > longest, required)
"""

_FACILITY_COLUMNS = """
nombre_unidad entidad_id municipio_id localidad jurisdiccion institucion tipologia estado_operacion
camas_sensibles camas_no_sensibles consultorios quirofanos total_medicos total_enfermeras
"""
_UPSERT_UPDATE_COLUMNS = "nombre_unidad estado_operacion camas_sensibles total_medicos total_enfermeras".split()


def _merge_column_expr(x: str) -> str:
    preferred, fallback = (
        ("fresh", "kept") if x in _UPSERT_UPDATE_COLUMNS else ("kept", "fresh")
    )
    return f"if({preferred}.clues_id IS NULL, {fallback}.{x}, {preferred}.{x})"


MERGED_FACILITIES = f"""
WITH fresh AS (
    SELECT * FROM ({VALID_FACILITIES}) QUALIFY row_id = max(row_id) OVER (PARTITION BY clues_id)
)
SELECT coalesce(kept.clues_id, fresh.clues_id) AS clues_id, {build_select_list(_FACILITY_COLUMNS, _merge_column_expr)},
       CASE WHEN fresh.clues_id IS NULL THEN 'kept' WHEN kept.clues_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM dim_clues AS kept FULL JOIN fresh ON kept.clues_id = fresh.clues_id
"""

INFERRED_GEOGRAPHY = f"""
SELECT *, false AS inferred FROM dim_geografia
UNION ALL
SELECT DISTINCT entidad_id, municipio_id, 'Desconocido', 'Desconocido', NULL, true
FROM ({VALID_FACILITIES}) ANTI JOIN dim_geografia USING (entidad_id, municipio_id)
"""

INFERRED_DIAGNOSES = f"""
SELECT *, false AS inferred FROM dim_cie10
UNION ALL
SELECT DISTINCT diagnostico_principal_cie10, 'Inferred/Desconocido', NULL, NULL, true
FROM ({CLEAN_DISCHARGES}) ANTI JOIN dim_cie10 ON codigo_cie10 = diagnostico_principal_cie10
WHERE length(diagnostico_principal_cie10) <= 10
"""

DATE_DIMENSION = f"""
WITH observed AS (
    SELECT unnest([fecha_ingreso_id, fecha_egreso_id]) AS fecha_id FROM fact_egresos
    UNION SELECT unnest([fecha_ingreso_id, fecha_egreso_id]) FROM ({CLEAN_DISCHARGES})
)
SELECT *, year(fecha)::INTEGER AS anio, month(fecha)::INTEGER AS mes, 'Mes ' || mes AS mes_nombre,
       day(fecha)::INTEGER AS dia, isodow(fecha)::INTEGER AS dia_semana,
       'Dia ' || dia_semana AS dia_semana_nombre, quarter(fecha)::INTEGER AS trimestre,
       dia_semana IN (6, 7) AS es_fin_semana
FROM (SELECT fecha_id, {parse_date_key("fecha_id")} AS fecha FROM observed) WHERE fecha IS NOT NULL
"""

ENRICHED_DIAGNOSES = f"""
SELECT d.codigo_cie10,
       {build_select_list("descripcion grupo_cie10 capitulo_cie10", lambda x: f"if(row_id IS NULL, d.{x}, c.{x})")},
       edition
FROM dim_cie10 AS d LEFT JOIN diagnosis_catalog AS c
  ON if(d.descripcion = 'Inferred/Desconocido', {normalize_alphanumeric("d.codigo_cie10")}, NULL)
     = if(c.descripcion IS NULL, NULL, nullif({normalize_alphanumeric("c.codigo_cie10")}, ''))
QUALIFY row_number() OVER (PARTITION BY d.codigo_cie10 ORDER BY edition DESC, row_id) = 1
"""

# Cleaned discharges that have both dates, each with its list of constraint violations.
VALIDATED_DISCHARGES = f"""
SELECT *, list_filter([
    if(edad_anios NOT BETWEEN 0 AND 120, 'chk_edad_valida', NULL),
    if(dias_estancia < 0, 'chk_dias_estancia_valida', NULL),
    if(fecha_egreso_id < fecha_ingreso_id, 'chk_fechas_consistentes', NULL),
    if(clues_establecimiento_id NOT IN (SELECT clues_id FROM ({MERGED_FACILITIES})),
       'fk_fact_egresos_clues', NULL),
    if(diagnostico_principal_cie10 IS NULL, 'diagnostico_not_null', NULL),
    if(length(diagnostico_principal_cie10) > 10, 'diagnostico_length', NULL),
    if(length(clues_establecimiento_id) > 20, 'clues_length', NULL),
    if(sexo_id NOT IN (1, 2, 9), 'fk_fact_egresos_sexo', NULL),
    if(procedencia_id NOT IN (1, 2, 3, 9), 'fk_fact_egresos_procedencia', NULL),
    if(tipo_ingreso_id NOT IN (1, 2, 3, 9), 'fk_fact_egresos_tipo_ingreso', NULL),
    if(tipo_egreso_id NOT IN (1, 2, 3, 4, 5, 6, 9), 'fk_fact_egresos_tipo_egreso', NULL),
    if(motivo_egreso_id NOT IN (1, 2, 3, 4, 5, 6, 9), 'fk_fact_egresos_motivo_egreso', NULL)
], lambda broken: broken IS NOT NULL) AS violations
FROM ({CLEAN_DISCHARGES}) WHERE fecha_ingreso_id > 0 AND fecha_egreso_id > 0
"""

DISCHARGE_CONSTRAINT_VIOLATIONS = f"""
SELECT row_id, unnest(violations) AS constraint_name FROM ({VALIDATED_DISCHARGES})
"""

# The appended fact rows, excluding their surrogate keys, which are regenerated on each load.
NEW_FACTS = f"""
SELECT row_id, clues_establecimiento_id, diagnostico_principal_cie10, fecha_ingreso_id,
       fecha_egreso_id, sexo_id, procedencia_id, tipo_ingreso_id, tipo_egreso_id, motivo_egreso_id,
       edad_anios, dias_estancia, horas_estancia, NULL::DECIMAL(12, 2) AS costo_estimado,
       esta_complicado
FROM ({VALIDATED_DISCHARGES}) WHERE len(violations) = 0
"""

BATCH_VALIDATION_RESULTS = f"""
SELECT batch_id, count(*) AS n_raw, count(clean.row_id) AS n_staged,
       count(*) FILTER (len(violations) > 0) AS n_violating,
       if(n_violating > 0, 'aborted', 'loaded') AS status,
       if(n_violating > 0, 0, count(violations)) AS n_appended
FROM raw_discharges
LEFT JOIN ({CLEAN_DISCHARGES}) AS clean USING (row_id)
LEFT JOIN ({VALIDATED_DISCHARGES}) AS checked USING (row_id)
GROUP BY batch_id
"""

NEW_STAY_LOAD_STATS = f"""
WITH delivered AS (
    SELECT unnest(if(received_at < '2024-07-01', [1, 2], [2])) AS run_no, batch_id, row_id FROM raw_discharges
), judged AS (
    SELECT run_no, row_id, dias_estancia,
           CASE WHEN was_there OR run_no > min(run_no) OVER (PARTITION BY {STAY_KEY_SQL}) THEN 'stored'
                WHEN row_id > min(row_id) OVER (PARTITION BY {STAY_KEY_SQL}, run_no) THEN 'repeated'
                ELSE 'appended' END AS kind
    FROM delivered JOIN ({NEW_FACTS}) USING (row_id)
    LEFT JOIN (SELECT DISTINCT {STAY_KEY_SQL}, true AS was_there FROM fact_egresos) USING ({STAY_KEY_SQL})
)
SELECT run_no, batch_id, count(*) AS n_raw, count(kind) AS n_valid,
       count(*) FILTER (kind = 'stored') AS n_stored, count(*) FILTER (kind = 'repeated') AS n_repeated,
       count(*) FILTER (kind = 'appended') AS n_appended,
       coalesce(sum(dias_estancia) FILTER (kind = 'appended'), 0)::BIGINT AS total_dias
FROM delivered LEFT JOIN judged USING (run_no, row_id) GROUP BY run_no, batch_id
"""

ALOS_OF_NEW_FACTS = f"""
SELECT institucion, count(*) AS n_egresos, {divide_half_up("sum(dias_estancia)", "count(*)", 2)} AS alos,
       {divide_half_up("sum(edad_anios)", "count(*)", 1)} AS edad_prom,
       {divide_half_up("100 * count(*) FILTER (esta_complicado)", "count(*)", 1)} AS pct_complicado
FROM ({NEW_FACTS}) JOIN ({MERGED_FACILITIES}) ON clues_id = clues_establecimiento_id
GROUP BY institucion
"""
