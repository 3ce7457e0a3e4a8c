import json
from datetime import datetime, timezone


from telemetra.operators import documents, reports


def test_index_projection(spark, envelope):
    df = envelope([
        b'{"id":"asset-1","t":1772366400000,"v":1.5,"note":"x"}',
        b'{"id":7,"t":"2026-03-01T10:00:00Z","v":"2.5"}',
        b'{"id":"a","t":"2026-03-01T12:00:00+02:00"}',
        b'{\n "id": "m",\n "t": "2026-03-01"\n}',
        b'{"id":{"x":1}}', b'{"t":"yesterday"}', b'{"v":"abc"}', b'[1]',
    ])
    rows = {r["offset"]: r for r in documents.index_projection(df).collect()}
    rej = {r["offset"]: r["reason"] for r in documents.document_rejects(df).collect()}
    assert set(rows) == {0, 1, 2, 3} and set(rej) == {4, 5, 6, 7}
    assert rows[0]["t"] == datetime(2026, 3, 1, 12, tzinfo=timezone.utc).replace(tzinfo=None) or rows[0]["t"].timestamp() == 1772366400
    assert rows[1]["id"] == "7" and abs(rows[1]["v"] - 2.5) < 1e-6
    assert rows[2]["t"].timestamp() == datetime(2026, 3, 1, 10, tzinfo=timezone.utc).timestamp()
    assert rows[3]["source"].startswith("{\n") and rows[3]["v"] is None
    lines = {r["offset"]: r for r in documents.bulk_index_lines(documents.index_projection(df), "ix").collect()}
    assert lines[3]["action"] == '{"index":{"_index":"ix"}}'
    assert "\n" not in lines[3]["source_line"] and json.loads(lines[3]["source_line"]) == {"id": "m", "t": "2026-03-01"}


REPORT = b'''{
  "@odata.type": "#MetricReport", "Id": "PSUMetrics", "Name": "PSU Metric Values",
  "ReportSequence": 7, "remote_addr": "10.0.0.10",
  "MetricValues": [
    {"MetricId": "TotalOutputPower", "MetricValue": "2000", "Timestamp": "2026-03-01T10:00:00.123456789Z",
     "Oem": {"AcmeParts": {"ContextId": "PSU.Slot.1", "DisplayName": "Power Supply 1"}}},
    {"MetricId": "PrimaryStatus", "MetricValue": "OK", "Timestamp": "2026-13-01T10:00:00Z"},
    {"MetricId": "Model", "MetricValue": "PWR SPLY,1100W,RDNT", "Timestamp": "2026-03-01T10:00:00+01:00"},
    {"MetricId": "PartNumber", "MetricValue": "0RYMG6A00", "Timestamp": "2026-02-30T00:00:00Z"},
    {"MetricId": "X", "MetricValue": " 4200 "}, {"MetricId": "Y", "MetricValue": "-4.5"},
    {"MetricId": "Z", "MetricValue": "NaN"}, {"MetricId": "W", "MetricValue": ""}
  ]
}'''


def test_flatten_and_split(spark, envelope):
    racks = spark.createDataFrame(
        [("10.0.0.10 ", " R03-07", "hall-A", datetime(2026, 1, 1, tzinfo=timezone.utc))],
        "remote_addr string, rack_label string, room string, updated_at timestamp")
    df = envelope([REPORT, b'{"Id":"x","MetricValues":[]}', b'{"Id":"y"', b'5'], stream="plant-a/reports")
    flat = {r["pos"]: r for r in reports.flatten_reports(df, racks).collect()}
    assert len(flat) == 8
    assert flat[0]["Timestamp"] == 1772359200123 and flat[0]["MetricValue"] == 2000.0
    assert flat[0]["ContextID"] == "PSU.Slot.1" and flat[0]["Label"] == "Power Supply 1"
    assert flat[0]["RackLabel"] == "R03-07" and flat[0]["RemoteAddr"] == "10.0.0.10"
    assert flat[1]["Timestamp"] is None and flat[1]["NonNumericValue"] == "OK" and flat[1]["ContextID"] is None
    assert flat[2]["Timestamp"] == 1772355600000 and flat[2]["NonNumericValue"] == "PWR SPLY,1100W,RDNT"
    assert flat[3]["Timestamp"] is None and flat[3]["NonNumericValue"] == "0RYMG6A00"
    assert flat[4]["MetricValue"] is None and flat[4]["NonNumericValue"] == " 4200 "
    assert flat[5]["MetricValue"] == -4.5
    assert flat[6]["NonNumericValue"] == "NaN" and flat[7]["NonNumericValue"] == ""
    rows = reports.readings_to_rows(reports.flatten_reports(df, racks)).collect()
    assert len(rows) == 2
    assert str(next(r for r in rows if r["pos"] == 0)["value"]) == "2000.000000000"
    pts = {r["pos"]: r for r in reports.readings_to_points(reports.flatten_reports(df, racks)).collect()}
    assert len(pts) == 8 and pts[0]["fields"] == {"MetricValue": 2000.0}
    assert pts[0]["tags"]["MetricId"] == "TotalOutputPower" and "MetricValue" not in pts[1]["fields"]


def test_reading_outliers_and_rack_power(spark, envelope):
    from telemetra.operators import components

    # Made-up sensor report: twelve fan readings, the last far above the others, sent twice
    # (a retried report must not count twice).
    values = [100] * 11 + [1000]
    readings = ",".join(
        '{"MetricId":"CurrentReading","MetricValue":"%d","Timestamp":"2026-03-01T10:%02d:00Z",'
        '"Oem":{"AcmeParts":{"ContextId":"Fan.1","DisplayName":"Fan 1"}}}' % (v, i) for i, v in enumerate(values))
    power = ('{"MetricId":"TotalOutputPower","MetricValue":"300","Timestamp":"2026-03-01T10:30:00Z",'
             '"Oem":{"AcmeParts":{"ContextId":"PSU.1","DisplayName":"PSU 1"}}}')
    report = ('{"Id":"FanSensor","remote_addr":"10.0.0.10","ReportSequence":1,"MetricValues":[%s,%s]}'
              % (readings, power)).encode()
    flat = reports.flatten_reports(envelope([report, report], stream="plant-a/reports"), None)
    out = components.reading_outliers(flat).collect()
    assert len(out) == 1
    row = out[0]
    mean = sum(values) / 12
    sd = (sum((v - mean) ** 2 for v in values) / 12) ** 0.5
    assert row["value"] == 1000.0 and abs(row["mean"] - mean) < 1e-9 and abs(row["sd"] - sd) < 1e-9
    assert abs(row["z"] - (1000 - mean) / sd) < 1e-9
    power_rows = components.rack_power_hourly(flat).collect()
    assert len(power_rows) == 1 and power_rows[0]["readings"] == 1 and power_rows[0]["servers"] == 1
    assert power_rows[0]["mean_watts"] == 300.0 and power_rows[0]["rack_label"] is None


def test_rack_power_headroom_takes_the_latest_capacity_and_the_highest_output(spark, envelope):
    from telemetra.operators import components

    # Made-up power supply readings: two of one server are rated, PSU.3 is not.
    values = [("PSU.1", "EffectiveCapacity", 900, 1), ("PSU.1", "EffectiveCapacity", 800, 2), ("PSU.1", "TotalOutputPower", 350, 1),
              ("PSU.1", "TotalOutputPower", 300, 2), ("PSU.2", "EffectiveCapacity", 500, 1), ("PSU.3", "TotalOutputPower", 200, 1), ("Fan.1", "CurrentReading", 7, 1)]
    readings = ",".join('{"MetricId":"%s","MetricValue":"%d","Timestamp":"2026-03-01T10:%02d:00Z","Oem":{"AcmeParts":{"ContextId":"%s"}}}' % (metric, value, minute, part)
                        for part, metric, value, minute in values)
    report = ('{"Id":"PSUMetrics","remote_addr":"10.0.0.10","ReportSequence":1,"MetricValues":[%s]}' % readings).encode()
    flat = reports.flatten_reports(envelope([report, report], stream="plant-a/reports"), None)
    assert [tuple(r) for r in components.rack_power_headroom(flat).collect()] == [(None, 1, 2, 1, 1300.0, 350.0, 950.0)]
