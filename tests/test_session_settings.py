"""Results do not depend on the session's time zone or ANSI mode."""

import hashlib

from sensorlens.operators import cleaning, detector, episodes, filters, reports
from sensorlens.plans.common import landed, stored_model


def digest(df) -> str:
    rows = sorted(tuple(str(v) for v in r) for r in df.collect())
    return hashlib.sha1(repr(rows).encode()).hexdigest()


def outputs(spark, data_dir):
    raw = landed(spark, data_dir)
    clean = cleaning.clean_readings(raw)
    scored = detector.detect_anomalies(clean, stored_model(spark, data_dir))
    return {
        "clean": digest(clean),
        "quarantine": digest(cleaning.quarantine_lines(cleaning.current_lines(raw))),
        "period": digest(scored.where(filters.in_period("2004-03-28", "2004-03-28"))),
        "episodes": digest(episodes.anomaly_episodes(scored)),
        "months": digest(reports.anomalies_by_month(scored)),
    }


def test_zone_and_ansi_do_not_change_results(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    before = outputs(spark, data_dir)
    zone = spark.conf.get("spark.sql.session.timeZone")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        after = outputs(spark, data_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert after == before
