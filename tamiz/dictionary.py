"""Data dictionary for the cancer screening study: collection schemas, features and models."""

from tamiz.schema import CohortSchema, Exclusion, FeatureSpec, Field, FieldKind

KEY = "paciente_id"
LABEL = "cancer"

# Column groups, each in schema order.
LAB_COLUMNS = (
    "glucosa",
    "colesterol",
    "trigliceridos",
    "hemoglobina",
    "leucocitos",
    "plaquetas",
    "creatinina",
)
COMORBIDITY_COLUMNS = (
    "diabetes",
    "hipertension",
    "obesidad",
    "enfermedad_cardiaca",
    "asma",
    "epoc",
)
DIAGNOSIS_COLUMNS = (
    "diabetes",
    "hipertension",
    "obesidad",
    LABEL,
    "enfermedad_cardiaca",
    "asma",
    "epoc",
)
MUTATION_COLUMNS = (
    "mut_brca1",
    "mut_tp53",
    "mut_egfr",
    "mut_kras",
    "mut_pik3ca",
    "mut_alk",
    "mut_braf",
)
COST_COLUMNS = ("coste_total", "coste_farmaco")
UTILIZATION_COLUMNS = (*COST_COLUMNS, "num_ingresos", "dias_hospital")
MEASUREMENT_COLUMNS = (
    "edad",
    *LAB_COLUMNS,
    "num_hijos",
    "distancia_hospital_km",
    *UTILIZATION_COLUMNS,
)

# Levels of each ordinal column, in ascending order.
ORDINAL_LEVELS = {
    "actividad_fisica": ("Baja", "Moderada", "Alta"),
    "nivel_educativo": ("Sin estudios", "Primaria", "Secundaria", "Universitario"),
    "nivel_ingresos": ("Muy bajo", "Bajo", "Medio", "Alto"),
}

SCHEMA = CohortSchema(
    key=KEY,
    collections={
        "bioquimicos": tuple(Field(name, FieldKind.DOUBLE) for name in LAB_COLUMNS),
        "clinicos": tuple(Field(name, FieldKind.FLAG) for name in DIAGNOSIS_COLUMNS),
        "geneticos": tuple(Field(name, FieldKind.FLAG) for name in MUTATION_COLUMNS),
        "economicos": (
            Field("tipo_seguro", FieldKind.TEXT),
            Field("coste_total", FieldKind.DECIMAL_TEXT),
            Field("coste_farmaco", FieldKind.DECIMAL_TEXT),
            Field("num_ingresos", FieldKind.INT),
            Field("dias_hospital", FieldKind.INT),
        ),
        "generales": (
            Field("fumador", FieldKind.FLAG),
            Field("alcohol", FieldKind.FLAG),
            Field(
                "actividad_fisica",
                FieldKind.ORDINAL,
                ORDINAL_LEVELS["actividad_fisica"],
            ),
            Field("vive", FieldKind.FLAG),
        ),
        "sociodemograficos": (
            Field("edad", FieldKind.INT),
            Field(
                "nivel_educativo", FieldKind.ORDINAL, ORDINAL_LEVELS["nivel_educativo"]
            ),
            Field(
                "nivel_ingresos", FieldKind.ORDINAL, ORDINAL_LEVELS["nivel_ingresos"]
            ),
            Field("zona", FieldKind.TEXT),
            Field("estado_civil", FieldKind.TEXT),
            Field("num_hijos", FieldKind.INT),
            Field("distancia_hospital_km", FieldKind.DOUBLE),
        ),
    },
)

NUMERIC_VARIABLES = tuple(
    f.name for f in SCHEMA.fields if f.is_numeric and f.name != LABEL
)

FEATURE_SPEC = FeatureSpec(
    key=KEY,
    label=LABEL,
    continuous=(
        "edad",
        *LAB_COLUMNS,
        "num_hijos",
        "distancia_hospital_km",
        "n_mutaciones",
        "n_comorbilidades",
    ),
    binary=(*COMORBIDITY_COLUMNS, "fumador", *MUTATION_COLUMNS),
    ordinal=ORDINAL_LEVELS,
    nominal=("zona", "estado_civil", "tipo_seguro"),
    derived={"n_mutaciones": MUTATION_COLUMNS, "n_comorbilidades": COMORBIDITY_COLUMNS},
    exclusions=(
        Exclusion(KEY, "identifier", "Names the patient and is kept only as the key"),
        Exclusion("alcohol", "constant", "Recorded alike for everyone"),
        Exclusion(
            "coste_total", "leak", "Treatment is billed once the diagnosis is known"
        ),
        Exclusion(
            "coste_farmaco", "leak", "Drugs are prescribed once the diagnosis is known"
        ),
        Exclusion("num_ingresos", "leak", "The diagnosis itself leads to admissions"),
        Exclusion(
            "dias_hospital", "leak", "The diagnosis itself leads to hospital stays"
        ),
        Exclusion("vive", "leak", "Known only at the end of follow-up"),
    ),
)

# Groups used to organize the included columns in the feature catalog.
FEATURE_GROUPS = {
    "labs": LAB_COLUMNS,
    "comorbidities": COMORBIDITY_COLUMNS,
    "mutations": MUTATION_COLUMNS,
    "lifestyle": ("fumador", "actividad_fisica"),
    "social": (
        "tipo_seguro",
        *(f.name for f in SCHEMA.collections["sociodemograficos"]),
    ),
}

# Absolute effect of each known risk factor on the log-odds of the diagnosis, in descending order.
KNOWN_EFFECTS = {
    "mut_brca1": 2.0,
    "mut_tp53": 1.8,
    "fumador": 1.5,
    "mut_kras": 1.4,
    "glucosa": 1.2,
    "actividad_fisica": 1.2,
    "obesidad": 1.1,
    "mut_egfr": 1.0,
    "hemoglobina": 0.9,
    "mut_pik3ca": 0.8,
    "leucocitos": 0.7,
    "mut_braf": 0.6,
    "hipertension": 0.5,
    "edad": 0.4,
}

# Risk score underlying those effects: the points added for each SQL predicate a patient satisfies.
RISK_POINTS = {
    "mut_brca1 = 1": 20,
    "mut_tp53 = 1": 18,
    "fumador = 1": 15,
    "mut_kras = 1": 14,
    "glucosa > 130": 12,
    "obesidad = 1": 11,
    "mut_egfr = 1": 10,
    "hemoglobina < 11": 9,
    "mut_pik3ca = 1": 8,
    "leucocitos > 10": 7,
    "mut_braf = 1": 6,
    "hipertension = 1": 5,
    "edad > 55": 4,
    "actividad_fisica = 'Moderada'": -6,
    "actividad_fisica = 'Alta'": -12,
}

CLASSICAL_MODELS = ("logistic", "forest", "boost_stopped", "boost_sampled")
MODELS = (*CLASSICAL_MODELS, "network")
