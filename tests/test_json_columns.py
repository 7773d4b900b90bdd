"""JSON columns: text kept as sent, members read only from complete objects, struct parsing."""

from pyspark.sql import functions as F

from changeflow.functions.jsontext import complete_object

# Metadata texts made up for the test, including broken ones.
TEXTS = [
    '{"scan":"hub","attempt":2,"geo":{"lat":1.5,"lon":-2.25},"extra":true}',
    '{"scan":"door","attempt":1',
    "",
    None,
    '"just a string"',
    '{"scan":"truck","attempt":"three","remark":"caf\\u00e9 🚚"}',
    '{"scan":"a"} trailing',
    '{"scan":"a"}{"scan":"b"}',
    '{"scan":"a"}, {"scan":"b"}',
    '{"scan":"a"}}',
    '{"scan":"a","scan":"b"}',
]


def test_members_only_from_objects(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, metadata string")
    got = [r.v is not None for r in df.select(complete_object(F.col("metadata")).alias("v")).orderBy("i").collect()]
    assert got == [True, False, False, False, False, True, False, False, False, False, True]
