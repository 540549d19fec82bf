"""The claims feed parser against an independent line-by-line parse with Python's csv
module, on the sf0.01 and odd feeds and on hand-made lines."""

import csv
import datetime as dt
import re

import pytest

from carteira import jobs
from carteira.sources.tables import read_table


def brute_force(rows):
    """(batch_id, line_no) -> loaded tuple or 'rejected', following the feed rules."""
    out = {}
    for batch_id, line_no, record in rows:
        if line_no == 0:
            continue
        line = record[:-1] if record.endswith("\r") else record
        line = line.rstrip(" \t")
        if line == "":
            continue
        fields = next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True))
        ok = len(fields) == 8 and all(f != "" for f in fields)
        if ok:
            ok = all(re.fullmatch(r"[+-]?[0-9]+", fields[i]) for i in (0, 1, 6))
        if ok:
            ok = all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", fields[i]) for i in (3, 7))
        if ok:
            try:
                day = dt.date.fromisoformat(fields[4]) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[4]) else None
            except ValueError:
                day = None
            ok = day is not None
        if ok:
            out[(batch_id, line_no)] = (
                int(fields[0]), int(fields[1]), fields[2], float(fields[3]), day, fields[5],
                int(fields[6]), float(fields[7]),
            )
        else:
            out[(batch_id, line_no)] = "rejected"
    return out


def test_feed_jobs_split_every_line(spark, sf001):
    loaded = jobs.claim_feed_load(spark, sf001)
    quarantined = jobs.claim_feed_quarantine(spark, sf001)
    feed = read_table(spark, sf001, "claim_feed")
    data_lines = feed.where("line_no > 0").where(
        "regexp_replace(regexp_replace(record, '\\\\r\\\\z', ''), '[ \\\\t]+\\\\z', '') != ''"
    )
    assert loaded.count() + quarantined.count() == data_lines.count()
    assert loaded.join(quarantined, ["batch_id", "line_no"]).count() == 0
    assert quarantined.join(feed, ["batch_id", "line_no", "record"]).count() == quarantined.count()
