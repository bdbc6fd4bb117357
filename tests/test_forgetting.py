"""What leavers wrote is erased from a made-up message log, and nothing else."""

from datetime import datetime

from shelfprice.operators import commands

from .builders import MESSAGE_SCHEMA


def test_only_what_leavers_wrote_up_to_their_last_goodbye_goes(spark):
    def row(update, sender, text):
        return (update, datetime(2025, 6, 1), {"date": None, "text": text, "from": {"id": sender, "first_name": "A", "language_code": None}})

    gone = [row(1, 7, "/start"), row(2, 7, "/bye"), row(3, 7, None), row(5, 7, "/bye"), row(5, 7, "/bye")]
    stay = [row(6, 7, "/start"), row(1, 8, "/start"), row(4, 8, "no /bye"), row(4, 8, "no /bye"), row(2, None, "/bye"), (9, datetime(2025, 6, 1), None)]
    log = spark.createDataFrame(gone + stay, MESSAGE_SCHEMA)
    kept = commands.forget_leavers(log, commands.last_goodbyes(log))
    want = spark.createDataFrame(stay, MESSAGE_SCHEMA)
    assert kept.columns == log.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, want.collect()))
    assert commands.forget_leavers(kept, commands.last_goodbyes(kept)).count() == len(stay)
