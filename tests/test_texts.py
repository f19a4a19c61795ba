"""Alert messages and audit lines keep their exact wording."""

from pyspark.sql import functions as F

from stockpulse.functions.alerts import AUDITS, MESSAGES, by_kind


def test_messages_and_audit_lines(spark):
    df = spark.createDataFrame([("tumbling", 145, 12), ("hopping", -1, 10)], "k string, item long, n long")
    got = df.select(
        by_kind(F.col("k"), MESSAGES, F.col("item"), F.col("n")).alias("m"),
        by_kind(F.col("k"), AUDITS, F.col("item"), F.col("n")).alias("a"),
    ).collect()
    assert got[0].m == ("Within 20 seconds and rejected times>=10, Tumbling Window captured rejected "
                        "inventory transactions as itemId 145 Count 12")
    assert got[1].m == "Hopping Window captured Potential Fraud Alerts as itemId -1 Count 10"
    assert got[0].a == ("Within 20 seconds and rejected times>=10 ,Tumbling Window captured rejected "
                        "inventory transactions as itemId 145,  Count 12")
    assert got[1].a == ("Peek Within 20 seconds and rejected times>=10 ,Hopping Window captured rejected "
                        "inventory transactions as itemId -1,  Count 10")
