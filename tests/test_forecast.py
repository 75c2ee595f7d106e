"""The volume forecast trains on earlier days and beats repeating the previous bar."""

import math
import os

from pyspark.sql import functions as F

from tickstack.plans import bar_jobs


def test_forecast_beats_previous_bar(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = bar_jobs.next_bar_volume_forecast(spark, folder)
    kept = bar_jobs.bars(spark, folder).filter(F.col("interval") == "5min")
    rows = {(r["symbol"], r["timestamp"]): r for r in out.collect()}
    series = {}
    for r in kept.select("symbol", "timestamp", "volume").collect():
        series.setdefault(r["symbol"], []).append((r["timestamp"], r["volume"]))
    dates = sorted({ts[:10] for bars in series.values() for ts, _ in bars})
    held = set(dates[-8:])
    naive, model, n = 0.0, 0.0, 0
    f = lambda x: math.log1p(max(x, 0))
    for symbol, bars in series.items():
        bars.sort()
        for (ts0, v0), (ts, v) in zip(bars, bars[1:]):
            if ts[:10] in held:
                r = rows[(symbol, ts)]
                assert r["predicted"] >= 0
                naive += abs(f(v0) - f(v))
                model += abs(math.log1p(r["predicted"]) - f(v))
                n += 1
    assert n == len(rows) > 0
    assert model <= naive


def test_forecast_without_training_days(spark):
    from tickstack.operators.forecast import forecast_volume

    # Made-up bars over three days: all of them are held out, so nothing can be learned.
    rows = [("A", f"2025-03-0{d} 09:{m:02d}:00", 100 + m) for d in (3, 4, 5) for m in range(0, 30, 5)]
    kept = spark.createDataFrame(rows, "symbol string, timestamp string, volume long")
    out = {r["timestamp"]: r["predicted"] for r in forecast_volume(spark, kept, 8, os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), "model-empty")).collect()}
    assert len(out) == len(rows) - 1
    assert out["2025-03-03 09:05:00"] == 100.0
