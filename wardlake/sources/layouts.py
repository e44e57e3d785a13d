"""Header aliases for each column. Source extracts rename and reorder their columns from year to year."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from wardlake.schema import FACILITY_COLUMNS

# Maps each target column to its header aliases, in order of preference.
Layout = Mapping[str, Sequence[str]]


def build_identity_layout(columns: Iterable[str]) -> Layout:
    """Build a layout that maps each column to its own name."""
    return {name: (name,) for name in columns}


# Header names used by the published discharge extracts over the years.
DISCHARGES: Layout = {
    "clues": ("CLUES", "CVE_CLUES"),
    "diagnostico": ("AFECPRIN", "DIAG_PRI", "CAUSA"),
    "fecha_ingreso": ("FECINGR", "FECHA_INGRESO", "INGRE"),
    "fecha_egreso": ("FECEGR", "FECHA_EGRESO", "EGRESO"),
    "sexo": ("SEXO",),
    "edad": ("EDAD", "EDADANOS"),
    "procedencia": ("PROCED", "PROCEDENCIA"),
    "tipo_ingreso": ("TIPINGR", "TIPO_INGR", "TIPSERV"),
    "tipo_egreso": ("TIPALTA", "TIPEGR"),
    "motivo_egreso": ("MOTEGRE",),
    "dias_estancia": ("DIAS_ESTAN", "DIASEST", "DIAS_ESTA"),
    "entidad_id": ("CVE_ENT", "ENTIDAD"),
    "municipio_id": ("CVE_MUN", "MUNICIPIO"),
}

# The pipe-delimited extracts from 2023 onward, with their source column names.
PIPE_EXTRACT = build_identity_layout(
    "clues afecprin diag_ini ingre egreso dias_esta sexo edad entidad motegre proced tipserv".split()
)

FACILITY_CATALOG = build_identity_layout(FACILITY_COLUMNS)

DIAGNOSIS_CATALOG: Layout = {
    "codigo_cie10": ("CODIGO",),
    "descripcion": ("DESCRIPCION",),
    "grupo_cie10": ("GRUPO",),
    "capitulo_cie10": ("CAPITULO",),
}


def resolve_field_positions(header: Sequence[str], layout: Layout) -> dict[str, int]:
    """Map each layout column found in ``header`` to its field index.

    Header names are trimmed and matched case-insensitively. For duplicates, the first occurrence is used.
    """
    names = [name.strip().lower() for name in header]
    matches = {
        column: [
            names.index(alias.lower()) for alias in aliases if alias.lower() in names
        ]
        for column, aliases in layout.items()
    }
    return {column: positions[0] for column, positions in matches.items() if positions}
