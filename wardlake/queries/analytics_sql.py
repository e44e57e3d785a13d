"""DuckDB reference queries for :mod:`wardlake.queries.analytics`."""

from wardlake.queries.quality_sql import DUPLICATE_GROUPS, NULL_PROFILE, ORPHAN_COUNTS
from wardlake.queries.sql_forms import (
    SEX_LABEL,
    build_select_list,
    divide_half_up,
    integer,
    key,
    parse_date_key,
)

_ALOS = divide_half_up("sum(dias_estancia)", "count(*)", 2)
_MEAN_AGE = divide_half_up("sum(edad_anios)", "count(*)", 1)
_COMPLICATED_COUNT = "count(*) FILTER (esta_complicado)"
_PERCENT_COMPLICATED = divide_half_up(f"100 * {_COMPLICATED_COUNT}", "count(*)", 1)
_FACILITY_JOIN = "dim_clues ON clues_id = clues_establecimiento_id"

OVERALL_KPIS = f"""
SELECT count(*) AS total_egresos, {_ALOS} AS alos_dias,
       quantile_cont(dias_estancia, 0.5) AS mediana_estancia,
       min(dias_estancia) AS min_estancia, max(dias_estancia) AS max_estancia,
       round(stddev_samp(dias_estancia), 2) AS stddev_estancia, {_MEAN_AGE} AS edad_promedio,
       min(edad_anios) AS edad_min, max(edad_anios) AS edad_max,
       {_COMPLICATED_COUNT} AS n_complicados, {_PERCENT_COMPLICATED} AS pct_complicado
FROM fact_egresos
"""

ALOS_BY_INSTITUTION = f"""
SELECT institucion, count(*) AS n_egresos, {_ALOS} AS alos, {_MEAN_AGE} AS edad_prom,
       {_PERCENT_COMPLICATED} AS pct_complicado
FROM fact_egresos JOIN {_FACILITY_JOIN} GROUP BY institucion ORDER BY alos DESC
"""

ALOS_BY_DIAGNOSIS = f"""
SELECT diagnostico_principal_cie10 AS dx, count(*) AS n_egresos, {_ALOS} AS alos
FROM fact_egresos GROUP BY dx ORDER BY alos DESC
"""

ALOS_BY_CHAPTER = f"""
WITH chapters(name, categories) AS (
    VALUES ('I', '[AB]..'), ('II', 'C..|D[0-3].|D4[0-8]'), ('III', 'D[5-8].'), ('IV', 'E[0-8].|E90'),
           ('V', 'F..'), ('VI', 'G..'), ('VII', 'H[0-5].'), ('VIII', 'H[6-8].|H9[0-5]'), ('IX', 'I..'),
           ('X', 'J..'), ('XI', 'K[0-8].|K9[0-3]'), ('XII', 'L..'), ('XIII', 'M..'), ('XIV', 'N..'),
           ('XV', 'O..'), ('XVI', 'P[0-8].|P9[0-6]'), ('XVII', 'Q..'), ('XVIII', 'R..'),
           ('XIX', 'S..|T[0-8].|T9[0-8]'), ('XX', 'V0[1-9]|V[1-9].|[WX]..|Y[0-8].|Y9[0-8]'),
           ('XXI', 'Z..'), ('XXII', 'U..')
), coded AS (
    SELECT *, regexp_extract({key("diagnostico_principal_cie10")}, '^[A-Z][0-9][0-9]') AS category
    FROM fact_egresos
)
SELECT coalesce(name, 'DESCONOCIDO') AS capitulo, count(*) AS n_egresos,
       count(DISTINCT diagnostico_principal_cie10) AS n_diagnosticos, {_ALOS} AS alos
FROM coded LEFT JOIN (
    SELECT category, name FROM (SELECT DISTINCT category FROM coded)
    JOIN chapters ON regexp_full_match(category, categories)
) USING (category)
GROUP BY capitulo ORDER BY alos DESC
"""

CAPACITY_WORKLOAD = f"""
WITH census AS (
    SELECT {key("clues")} AS clues_id, {integer("raw_resources.anio")} AS anio, true AS listed,
           {build_select_list("camas_censables medicos enfermeras", lambda column: f"max({integer(column)})")}
    FROM raw_resources GROUP BY 1, 2
), load AS (
    SELECT clues_establecimiento_id AS clues_id, fecha_egreso_id // 10000 AS anio, count(*) AS n,
           sum(dias_estancia)::BIGINT AS days
    FROM fact_egresos GROUP BY 1, 2
)
SELECT clues_id, anio, listed IS NOT NULL AS in_census, camas_censables, medicos, enfermeras,
       coalesce(n, 0) AS n_egresos, coalesce(days, 0) AS total_dias, days / n AS alos,
       if(camas_censables > 0, n_egresos / camas_censables, NULL) AS egresos_por_cama,
       if(medicos > 0, n_egresos / medicos, NULL) AS egresos_por_medico,
       if(enfermeras > 0, total_dias / enfermeras, NULL) AS dias_por_enfermera
FROM (FROM census WHERE clues_id != '' AND anio IS NOT NULL) FULL JOIN load USING (clues_id, anio)
"""

CASE_MIX_ADJUSTED_STAY = """
SELECT clues_establecimiento_id, count(*) AS n_egresos, avg(dias_estancia) AS alos,
       avg(norm) AS expected_alos, alos / nullif(expected_alos, 0) AS stay_index
FROM (
    SELECT *, avg(dias_estancia) OVER (PARTITION BY diagnostico_principal_cie10) AS norm
    FROM fact_egresos
)
GROUP BY clues_establecimiento_id
"""

DASHBOARD_MEASURES = f"""
SELECT fecha_egreso_id // 10000 AS anio, nivel,
       if(nivel >= 1, coalesce(region_ssa, 'Desconocido'), '*') AS region,
       if(nivel >= 2, coalesce(entidad_id, 'Desconocido'), '*') AS entidad_id,
       if(nivel >= 3, coalesce(institucion, 'Desconocido'), '*') AS institucion,
       count(*) AS n_egresos, count(DISTINCT clues_establecimiento_id) AS n_clues,
       avg(dias_estancia) AS alos, 100 * {_COMPLICATED_COUNT} / count(*) AS pct_complicado
FROM fact_egresos LEFT JOIN {_FACILITY_JOIN}
LEFT JOIN dim_geografia USING (entidad_id, municipio_id), unnest([0, 1, 2, 3]) AS levels(nivel)
GROUP BY 1, 2, 3, 4, 5
"""

RESOURCE_STAY_CORRELATION = f"""
WITH per_facility AS (
    SELECT dim_clues.*, avg(dias_estancia) AS alos FROM fact_egresos JOIN {_FACILITY_JOIN} GROUP BY ALL
)
""" + " UNION ALL ".join(
    f"""SELECT '{column}' AS resource, count(*) AS n_facilities,
        if(count(DISTINCT {column}) > 1 AND count(DISTINCT alos) > 1, corr({column}, alos), NULL)
            AS correlation
    FROM per_facility WHERE {column} IS NOT NULL"""
    for column in (
        "camas_sensibles camas_no_sensibles consultorios quirofanos total_medicos total_enfermeras"
    ).split()
)

_INPATIENT_NIGHTS = f"""
SELECT clues_establecimiento_id,
       unnest(range({parse_date_key("fecha_ingreso_id")}, {parse_date_key("fecha_egreso_id")}, INTERVAL 1 DAY))::DATE
           AS night
FROM fact_egresos
"""

MONTHLY_OCCUPANCY = f"""
WITH capacity AS (
    SELECT entidad_id, sum(if(camas_sensibles > 0, camas_sensibles, 0))::BIGINT AS beds
    FROM dim_clues GROUP BY entidad_id
)
SELECT entidad_id, strftime(night, '%Y%m')::INTEGER AS month_id, count(*) AS bed_days, beds,
       count(*) / nullif(beds * day(last_day(min(night))), 0) AS occupancy
FROM ({_INPATIENT_NIGHTS}) JOIN {_FACILITY_JOIN} JOIN capacity USING (entidad_id)
GROUP BY entidad_id, month_id, beds
"""

PEAK_CENSUS = f"""
WITH daily AS (SELECT *, count(*) AS census FROM ({_INPATIENT_NIGHTS}) GROUP BY ALL)
SELECT clues_establecimiento_id, max(census) AS peak_census,
       first(night ORDER BY census DESC, night) AS peak_date, count(*) AS days_occupied,
       camas_sensibles AS beds,
       if(camas_sensibles IS NULL, NULL, count(*) FILTER (census > camas_sensibles))
           AS days_over_capacity
FROM daily LEFT JOIN {_FACILITY_JOIN} GROUP BY clues_establecimiento_id, camas_sensibles
"""

GROUP_DISTRIBUTIONS = f"""
SELECT *, count(*) AS n_egresos
FROM (
    SELECT unnest(['sexo', 'diagnostico', 'institucion']) AS dimension,
           unnest([{SEX_LABEL}, diagnostico_principal_cie10, institucion]) AS value
    FROM fact_egresos LEFT JOIN {_FACILITY_JOIN}
)
WHERE value IS NOT NULL GROUP BY ALL
"""

AGE_HISTOGRAM = """
WITH extent AS (
    SELECT if(min(edad_anios) = max(edad_anios), 0.5, 0) AS margin, min(edad_anios) - margin AS lo,
           max(edad_anios) + margin AS hi, avg(edad_anios) AS mean_age
    FROM fact_egresos HAVING count(*) > 0
), bins AS (
    SELECT bin_no, lo + (hi - lo) * (bin_no - 1) * 0.05 AS bin_low,
           lo + (hi - lo) * bin_no * 0.05 AS bin_high, mean_age
    FROM extent, (SELECT unnest(range(1, 21))::INTEGER AS bin_no)
)
SELECT bin_no, bin_low::DOUBLE AS bin_low, bin_high::DOUBLE AS bin_high,
       count(edad_anios) AS n_egresos, mean_age
FROM bins LEFT JOIN fact_egresos ON edad_anios >= bin_low AND (edad_anios < bin_high OR bin_no = 20)
GROUP BY ALL
"""

STAY_BOX_STATS = f"""
WITH stays AS (SELECT {SEX_LABEL} AS descripcion_sexo, dias_estancia AS days FROM fact_egresos),
boxes AS (
    SELECT descripcion_sexo, quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median,
           quantile_cont(days, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM stays GROUP BY descripcion_sexo
)
SELECT descripcion_sexo, count(*) AS n, q1, median, q3,
       least(min(days) FILTER (days >= lo), q1) AS whisker_low,
       greatest(max(days) FILTER (days <= hi), q3) AS whisker_high,
       count(*) FILTER (days < lo OR days > hi) AS n_outliers
FROM stays JOIN boxes USING (descripcion_sexo) GROUP BY descripcion_sexo, q1, median, q3
"""

AGE_STAY_POINTS = """
SELECT edad_anios, dias_estancia, esta_complicado IS TRUE AS esta_complicado, count(*) AS n_egresos
FROM fact_egresos GROUP BY 1, 2, 3
"""

NUMERIC_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count({column}) AS n, avg({column}) AS mean, stddev_samp({column}) AS std,
        min({column}) AS min_value, quantile_cont({column}, 0.25) AS p25, quantile_cont({column}, 0.5) AS p50,
        quantile_cont({column}, 0.75) AS p75, max({column}) AS max_value
    FROM fact_egresos"""
    for column in ("edad_anios", "dias_estancia", "horas_estancia")
)

STAR_VIEW = f"""
SELECT fact_egresos.*, nombre_unidad, institucion, {SEX_LABEL} AS descripcion_sexo,
       descripcion AS desc_diagnostico, {parse_date_key("fecha_ingreso_id")} AS fecha_ingreso_real,
       {parse_date_key("fecha_egreso_id")} AS fecha_egreso_real
FROM fact_egresos LEFT JOIN {_FACILITY_JOIN}
LEFT JOIN dim_cie10 ON codigo_cie10 = diagnostico_principal_cie10
"""

INVENTORY = " UNION ALL ".join(
    f"""SELECT '{layer}' AS esquema, '{table}' AS tabla,
        (SELECT count(*)::INTEGER FROM (DESCRIBE {table})) AS columnas, count(*) AS filas
    FROM {table}"""
    for layer, tables in (
        ("core", "dim_cie10 dim_clues dim_geografia fact_egresos"),
        ("staging", "raw_discharges raw_facilities"),
    )
    for table in tables.split()
)

DISCHARGES_PER_MUNICIPALITY_IN_2021 = """
SELECT entidad_id, municipio_id, nombre_municipio, count(id_egreso) AS n_egresos,
       coalesce(sum(horas_estancia), 0)::BIGINT AS total_horas
FROM dim_geografia LEFT JOIN dim_clues USING (entidad_id, municipio_id)
LEFT JOIN (FROM fact_egresos WHERE fecha_egreso_id BETWEEN 20210101 AND 20211231)
  ON clues_id = clues_establecimiento_id
GROUP BY ALL
"""

EXECUTIVE_SUMMARY = f"""
SELECT *, n_grupos_duplicados > 0 AS hay_duplicados
FROM (
    SELECT count(*) AS total_egresos, count(DISTINCT clues_establecimiento_id) AS n_clues,
           count(DISTINCT diagnostico_principal_cie10) AS n_diagnosticos,
           avg(dias_estancia) AS alos_dias, avg(edad_anios) AS edad_promedio,
           100 * {_COMPLICATED_COUNT} / greatest(count(*), 1) AS pct_complicado,
           (SELECT sum(conteo)::BIGINT FROM ({NULL_PROFILE}) WHERE metric <> 'total') AS n_nulos,
           (SELECT sum(huerfanos)::BIGINT FROM ({ORPHAN_COUNTS})) AS n_huerfanos,
           (SELECT count(*) FROM ({DUPLICATE_GROUPS})) AS n_grupos_duplicados
    FROM fact_egresos
)
"""
