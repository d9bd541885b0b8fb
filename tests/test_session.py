"""What is sent to the workers of an application."""

from spanfold.session import ship_package


def sent_packages(spark) -> int:
    return sum(f.endswith("/spanfold.zip") for f in spark.sparkContext.listFiles)


def test_sessions_of_an_application_share_one_package(spark):
    for _ in range(2):
        ship_package(spark.newSession())
    assert sent_packages(spark) == 1


def test_restarted_stream_sends_no_second_package(spark, tmp_path):
    for run in range(2):
        spark.range(3).write.parquet(f"{tmp_path}/queue/{run}")
        stream = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/queue/*")
        query = stream.writeStream.foreachBatch(lambda batch, _: ship_package(batch.sparkSession)).option(
            "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
    assert sent_packages(spark) == 1
