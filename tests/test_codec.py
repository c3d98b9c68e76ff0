"""Message values: decoding rules and the JSON round trip."""

from pyspark.sql import functions as F

from grantflow.functions.codec import decode_messages, record_value, source_headers
from grantflow.schema import RECORD_FIELDS, RECORD_SCHEMA


def _decode(spark, values):
    df = spark.createDataFrame([(i, v.encode() if v is not None else None) for i, v in enumerate(values)],
                               "offset long, value binary").withColumn("headers", source_headers("batch"))
    return {r.offset: r for r in decode_messages(df, keep=["offset"]).collect()}


def test_decode_types_and_corruption(spark):
    out = _decode(spark, [
        '{"code_projet":"P1","duree_du_projet_mois":24,"total_autorise":1.5,"uuid":"x"}',
        '{"code_projet":1234.0,"duree_du_projet_mois":24.0,"total_autorise":2}',
        '{"code_projet":NaN,"duree_du_projet_mois":NaN,"total_autorise":NaN}',
        '{"code_projet":"P4","duree_du_projet_mois":"24","total_autorise":"1.5","code_region":24.5}',
        '{"Code_Projet":"P5"}',
        'not json', '[{"code_projet":"P7"}]', '', None, '{"code_projet":"P10",',
    ])
    assert (out[0].code_projet, out[0].duree_du_projet_mois, out[0].total_autorise, out[0].corrupt) == ("P1", 24, 1.5, False)
    assert (out[1].code_projet, out[1].duree_du_projet_mois, out[1].total_autorise) == (None, 24, 2.0)
    assert (out[2].code_projet, out[2].duree_du_projet_mois, out[2].total_autorise, out[2].corrupt) == (None, None, None, False)
    assert (out[3].code_projet, out[3].duree_du_projet_mois, out[3].total_autorise, out[3].code_region) == ("P4", None, None, None)
    assert out[4].code_projet is None and not out[4].corrupt
    for i in range(5, 10):
        assert out[i].corrupt and all(out[i][f] is None for f in RECORD_FIELDS)
    assert out[0].source_type == "batch"


def test_encode_then_decode_gives_the_record_back(spark):
    # Invented record with accents, quotes, a null and NaN.
    row = {f: None for f in RECORD_FIELDS}
    row.update(code_projet="PRJ1", libelle_projet='Étude "hydrogène" – phase 2', duree_du_projet_mois=24,
               total_autorise=1234567.89, total_indus=float("nan"), code_region=84)
    df = spark.createDataFrame([tuple(row[f] for f in RECORD_FIELDS)], RECORD_SCHEMA)
    msgs = df.select(F.lit(0).cast("long").alias("offset"), record_value().alias("value"), source_headers("batch").alias("headers"))
    back = decode_messages(msgs, keep=["offset"]).first()
    for f in RECORD_FIELDS:
        expected = None if f == "total_indus" else row[f]
        assert back[f] == expected, f
