"""Alert-topic texts read back: exact round trips through the text formats."""
from quotewatch.operators.alerts import alert_results
from quotewatch.plans import jobs

QUOTE_COLS = ["date", "open", "high", "low", "close", "adjusted_close", "volume", "stock_id"]


def test_registered_queries_split_the_topic(spark, data_root):
    folder = f"{data_root}/sf0.01"
    total = spark.read.parquet(f"{folder}/alert_messages.parquet").count()
    assert jobs.parse_alert_results(spark, folder).count() + jobs.parse_alert_quotes(spark, folder).count() == total


def test_alert_texts_job_reads_back_to_anomalies(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = jobs.alert_texts(spark, folder)
    back = alert_results(texts.withColumnRenamed("text", "msg_value"), [])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, jobs.anomalies(spark, folder).collect()))
