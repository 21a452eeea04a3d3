"""Daily intake of made-up records that arrive late, repeatedly and over a restart."""

import datetime as dt

from corpusmill.config import SourceSpec
from corpusmill.operators.gates import Blocklist
from corpusmill.sources.tables import RAW_DOCS
from corpusmill.streaming import intake

SOURCES = (SourceSpec("news", "en", min_chars=10), SourceSpec("blog", "en", min_chars=5))


def test_totals_hold_over_late_and_repeated_records_and_a_restart(spark, tmp_path):
    at = lambda day, hour=0: dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)
    record = lambda k, source, text, when: (k, source, text, None, None, when)
    a = record(1, "news", "a long enough text", at(2))
    files = [
        [a, a, record(2, "news", None, at(2, 23)), record(3, "blog", "badword badword", at(2))],
        [record(4, "news", "late copyright text", at(1)), a, record(5, "news", "a long enough text", at(2))],
        [a, record(6, "blog", "héllo 😀", at(3, 5)), record(4, "news", "late copyright text", at(1))],
    ]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, RAW_DOCS).coalesce(1).write.parquet(f"{landing}/{k}")
        if k:  # the first run finds two files, the second one more
            intake.run_intake_stream(spark, landing + "/*", out, checkpoint, Blocklist(("badword",)), SOURCES)
    got = {(r.dataset, r.day.day): tuple(r)[2:] for r in intake.read_daily_intake(spark, out).collect()}
    #                       records, redelivered, too_short, copyright, pii, profanity, passed, chars
    assert got == {("news", 1): (1, 1, 0, 1, 0, 0, 0, 19), ("news", 2): (3, 3, 1, 0, 0, 0, 2, 36), ("blog", 2): (1, 0, 0, 0, 0, 1, 0, 15), ("blog", 3): (1, 0, 0, 0, 0, 0, 1, 7)}
    whole = intake.daily_intake(intake.deliveries(spark.createDataFrame([r for rows in files for r in rows], RAW_DOCS), Blocklist(("badword",)), SOURCES))
    assert {(r.dataset, r.day.day): tuple(r)[2:] for r in whole.collect()} == got
