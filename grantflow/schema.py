"""The grant record: 34 nullable business fields, plus the table's uuid key."""

from __future__ import annotations

from pyspark.sql import types as T

# The record's fields in their declared order, with their Spark types.
_FIELDS: list[tuple[str, T.DataType]] = [
    ("code_projet", T.StringType()),
    ("libelle_projet", T.StringType()),
    ("type_de_projet", T.StringType()),
    ("action", T.StringType()),
    ("programme", T.StringType()),
    ("volet", T.StringType()),
    ("thematique", T.StringType()),
    ("appel_a_projet", T.StringType()),
    ("date_de_depot_dun_dossier_complet", T.StringType()),
    ("date_de_decision_initiale_pm", T.StringType()),
    ("date_de_notification", T.StringType()),
    ("description_courte", T.StringType()),
    ("duree_du_projet_mois", T.IntegerType()),
    ("acteur", T.StringType()),
    ("siret", T.StringType()),
    ("siren", T.StringType()),
    ("montants_autorises_subventions", T.DoubleType()),
    ("montants_autorises_ar", T.DoubleType()),
    ("total_autorise", T.DoubleType()),
    ("total_autorise_avant_indus", T.DoubleType()),
    ("total_contractualise", T.DoubleType()),
    ("total_contractualise_avant_indus", T.DoubleType()),
    ("total_indus", T.DoubleType()),
    ("type_etablissement", T.StringType()),
    ("code_insee_etablissement", T.StringType()),
    ("libelle_commune_etablissement", T.StringType()),
    ("code_naf", T.StringType()),
    ("longitude_commune_etablissement", T.DoubleType()),
    ("latitude_commune_etablissement", T.DoubleType()),
    ("code_departement", T.StringType()),
    ("libelle_departement", T.StringType()),
    ("code_region", T.IntegerType()),
    ("libelle_region", T.StringType()),
    ("code_epci", T.StringType()),
]

RECORD_FIELDS: list[str] = [name for name, _ in _FIELDS]
FIELD_TYPES: dict[str, T.DataType] = dict(_FIELDS)
TEXT_FIELDS = [n for n, t in _FIELDS if isinstance(t, T.StringType)]
INT_FIELDS = [n for n, t in _FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_FIELDS = [n for n, t in _FIELDS if isinstance(t, T.DoubleType)]
AMOUNT_FIELDS = [
    "montants_autorises_subventions",
    "montants_autorises_ar",
    "total_autorise",
    "total_autorise_avant_indus",
    "total_contractualise",
    "total_contractualise_avant_indus",
    "total_indus",
]
DATE_FIELDS = [
    "date_de_depot_dun_dossier_complet",
    "date_de_decision_initiale_pm",
    "date_de_notification",
]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _FIELDS])
TABLE_SCHEMA = T.StructType(
    [T.StructField("uuid", T.StringType(), False)] + list(RECORD_SCHEMA.fields)
)

# Message envelope, as a Kafka source with headers exposes it.
HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("headers", HEADERS_TYPE),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SOURCE_API = "realtime_from_api"
SOURCE_BATCH = "batch"
TOPIC = "grant_records"
