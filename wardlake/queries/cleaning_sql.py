"""DuckDB reference queries for :mod:`wardlake.queries.cleaning`."""

from wardlake.queries.sql_forms import (
    ASCII_LOOKUP,
    STAY_KEY_SQL,
    date,
    date_key,
    build_select_list,
    fold,
    integer,
    key,
    number,
    zero_pad,
    strip,
)

_DATE_COLUMNS = "fecha_ingreso fecha_egreso"
_CATEGORY_COLUMNS = "sexo procedencia tipo_ingreso tipo_egreso motivo_egreso"
_TEXT_COLUMNS = f"clues diagnostico edad {_CATEGORY_COLUMNS} dias_estancia horas_estancia complicacion"
_RESOURCE_COLUMNS = "camas_sensibles camas_no_sensibles consultorios quirofanos total_medicos total_enfermeras"
_CENSUS_COLUMNS = "camas_censables camas_no_censables consultorios_especialidad quirofanos medicos enfermeras"


def _mask_sentinels(expr: str, sentinels: str) -> str:
    return f"if({expr} IN ({sentinels}), NULL, {expr})"


def _normalize_code(expr: str, width: int) -> str:
    return zero_pad(rf"regexp_replace({strip(expr)}, '\.0$', '')", width)


PARSED_DATES = f"""
SELECT *, {build_select_list(_DATE_COLUMNS, date_key, "_id")}
FROM (SELECT row_id, {build_select_list(_DATE_COLUMNS, date)} FROM raw_discharges)
"""

CAST_INTEGERS = f"""
SELECT row_id, {integer("edad", 0)} AS edad, {integer("dias_estancia", -1)} AS dias_estancia,
       {integer("horas_estancia")} AS horas_estancia
FROM raw_discharges
"""

_ALL_SENTINELS = "'9', '99', '999', 'NE', 'SE'"
MASKED_SENTINELS = f"""
SELECT row_id, {build_select_list("edad " + _CATEGORY_COLUMNS, lambda column: _mask_sentinels(strip(column), _ALL_SENTINELS))}
FROM raw_discharges
"""

_NORMALIZED_DISCHARGES = f"""
SELECT row_id, {build_select_list(_DATE_COLUMNS, date)}, {build_select_list(_TEXT_COLUMNS, fold)} FROM raw_discharges, {ASCII_LOOKUP}
"""

_CATEGORY_SENTINELS = "'9', 'NE'"
MASKED_SENTINELS_BY_COLUMN = f"""
SELECT row_id, {build_select_list(_CATEGORY_COLUMNS, lambda column: _mask_sentinels(column, _CATEGORY_SENTINELS))},
       if(edad IN ('NE', '999'), NULL, edad) AS edad,
       if(dias_estancia IN ('', 'NE'), NULL, dias_estancia) AS dias_estancia
FROM ({_NORMALIZED_DISCHARGES})
"""

# Cleaned discharges plus the nullable, pre-imputation values of age and length of stay.
CLEAN_DISCHARGES_WITH_REPORTED = f"""
WITH folded AS MATERIALIZED ({_NORMALIZED_DISCHARGES}),
viable AS (
    SELECT *, if(edad = '999', NULL, {integer("edad")}) AS reported_age,
           {integer("dias_estancia")} AS reported_days
    FROM folded
    WHERE fecha_egreso IS NOT NULL AND regexp_matches(clues, '[A-Z0-9]{{5}}')
)
SELECT row_id, clues AS clues_establecimiento_id, fecha_ingreso, fecha_egreso,
       diagnostico AS diagnostico_principal_cie10, coalesce(reported_age, 0) AS edad_anios,
       {build_select_list(_CATEGORY_COLUMNS, lambda column: integer(column, 9), "_id")},
       coalesce(reported_days, 0) AS dias_estancia,
       {integer("horas_estancia", 0)} AS horas_estancia, complicacion,
       coalesce(complicacion = '1' OR reported_days > 14, false) AS esta_complicado,
       {build_select_list(_DATE_COLUMNS, date_key, "_id")}, reported_age, reported_days
FROM viable
"""

CLEAN_DISCHARGES = f"""
SELECT * EXCLUDE (reported_age, reported_days) FROM ({CLEAN_DISCHARGES_WITH_REPORTED})
"""

CLEAN_FACILITIES = f"""
SELECT row_id, {key("clues_id")} AS clues_id, {fold("nombre_unidad")} AS nombre_unidad,
       {_normalize_code("entidad_id", 2)} AS entidad_id, {_normalize_code("municipio_id", 3)} AS municipio_id,
       {build_select_list("localidad jurisdiccion institucion tipologia estado_operacion", fold)},
       {build_select_list(_RESOURCE_COLUMNS, lambda column: integer(column, 0))}
FROM raw_facilities, {ASCII_LOOKUP}
"""

DISCHARGE_RULES = f"""
SELECT count(*) AS valid_records, avg(dias_estancia) AS mean_length_of_stay,
       count(*) FILTER (clues_establecimiento_id IS NULL) AS clues_nulos,
       count(*) FILTER (dias_estancia < 0) AS estancias_negativas,
       count(*) FILTER (fecha_ingreso > fecha_egreso) AS fechas_invertidas,
       clues_nulos + estancias_negativas + fechas_invertidas = 0 AS passed
FROM ({CLEAN_DISCHARGES})
"""

CLEANING_METRICS = f"""
SELECT valid_records,
       (SELECT count(*) FROM raw_discharges) - valid_records AS invalid_records_dropped,
       mean_length_of_stay, (SELECT count(*) FROM raw_facilities) AS facility_records,
       clues_nulos, estancias_negativas, fechas_invertidas, passed
FROM ({DISCHARGE_RULES})
"""

FIRST_ROW_PER_STAY = f"""
SELECT row_id, {STAY_KEY_SQL}, fecha_egreso_id, dias_estancia, count(*) OVER stay AS n_copies
FROM ({CLEAN_DISCHARGES})
WINDOW stay AS (PARTITION BY {STAY_KEY_SQL})
QUALIFY row_id = min(row_id) OVER stay
"""

SHORT_STAY_FLAGS = f"""
SELECT row_id, dias_estancia, coalesce(reported_days = 0, false) AS estancia_corta,
       reported_days IS NULL AS estancia_imputada
FROM ({CLEAN_DISCHARGES_WITH_REPORTED})
"""

ENRICHED_FACILITIES = f"""
WITH census AS (
    SELECT {key("clues")} AS clues_id, {build_select_list("anio " + _CENSUS_COLUMNS, integer)} FROM raw_resources
), latest AS (
    SELECT clues_id, anio, {build_select_list(_CENSUS_COLUMNS, lambda column: f"max({column})")}
    FROM census WHERE clues_id <> '' AND anio IS NOT NULL
    GROUP BY clues_id, anio
    QUALIFY anio = max(anio) OVER (PARTITION BY clues_id)
), located AS (
    SELECT row_id, {key("clues_id")} AS clues_id, {build_select_list("latitud longitud", number)}
    FROM raw_facilities
)
SELECT * FROM located LEFT JOIN latest USING (clues_id)
"""
