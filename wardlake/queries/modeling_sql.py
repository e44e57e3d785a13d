"""DuckDB reference query for the model features in :mod:`wardlake.queries.modeling`."""

STAY_FEATURES = """
WITH examples AS (
    SELECT id_egreso, dias_estancia, edad_anios, sexo_id,
           coalesce(grupo_cie10, 'Desconocido') AS grupo,
           coalesce(institucion, 'Desconocido') AS institucion,
           coalesce(camas_sensibles, 0) AS camas_sensibles, coalesce(total_medicos, 0) AS total_medicos
    FROM fact_egresos LEFT JOIN dim_clues ON clues_id = clues_establecimiento_id
    LEFT JOIN dim_cie10 ON codigo_cie10 = diagnostico_principal_cie10
), sizes AS (
    SELECT count(DISTINCT grupo) AS n_groups, count(DISTINCT sexo_id) AS n_sexes,
           count(DISTINCT institucion) AS n_institutions
    FROM examples
)
SELECT examples.*, (dense_rank() OVER (ORDER BY grupo) - 1)::INTEGER AS grupo_pos,
       (n_groups + dense_rank() OVER (ORDER BY sexo_id) - 1)::INTEGER AS sexo_pos,
       (n_groups + n_sexes + dense_rank() OVER (ORDER BY institucion) - 1)::INTEGER AS institucion_pos,
       (n_groups + n_sexes + n_institutions)::INTEGER AS n_positions
FROM examples, sizes
"""
