from concurrent.futures import ThreadPoolExecutor
from threading import Event

from tablesync.llm.corpus import materialised

PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"


def test_concurrent_steps_restore_session_config(spark):
    session = spark.newSession()
    first_started = Event()
    second_started = Event()
    session.conf.set(PARQUET_CODEC_KEY, "gzip")

    @materialised
    def run_first_step(df):
        first_started.set()
        assert second_started.wait(60)
        return df

    @materialised
    def run_second_step(df):
        second_started.set()
        first_future.result()
        assert session.conf.get(PARQUET_CODEC_KEY) == "zstd"
        return df

    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(run_first_step, session.range(1))
        assert first_started.wait(60)
        assert run_second_step(session.range(2)).count() == 2
    assert session.conf.get(PARQUET_CODEC_KEY) == "gzip"
