"""Small appeal tables built by the tests.  All names, addresses and organisations here are made up
for the tests."""

from __future__ import annotations

import datetime as dt

APPEAL_COLUMNS = ["appeal_id", "external_id", "source_system", "reason", "topic_code", "status", "responsible",
                  "address", "subdistrict", "district", "object_type", "created_at", "export_file", "row_no",
                  "exported_at"]
APPEAL_SCHEMA = ", ".join(f"{c} string" for c in APPEAL_COLUMNS[:-2]) + ", row_no long, exported_at timestamp"

DEFAULTS = dict(appeal_id="1", external_id="E1", source_system="НГ", reason="Яма на проезжей части",
                topic_code="Дороги", status="В работе", responsible="Управа района", address="ул. Тестовая, д. 1",
                subdistrict="Арбат", district="ЦАО", object_type="МКД", created_at="01.10.2024, 10:00:00",
                export_file="f1.xlsx", exported_at=dt.datetime(2024, 10, 1, 12))


def appeals(spark, rows: list[dict]):
    data = []
    for i, r in enumerate(rows, start=2):
        v = {**DEFAULTS, "row_no": i, "appeal_id": str(i), **r}
        data.append(tuple(v[c] for c in APPEAL_COLUMNS))
    return spark.createDataFrame(data, APPEAL_SCHEMA)


def registry(spark, addresses: list[str | None]):
    return spark.createDataFrame([(a, None, None) for a in addresses], "address string, subdistrict string, district string")


def district_dim(spark):
    rows = [(1, "ЦАО", 774430, True, 10, 10), (2, "САО", 1217909, True, 16, 16), (3, "СВАО", 1455811, True, 17, 17),
            (4, "ВАО", 1508678, True, 16, 16), (5, "ЮВАО", 1515787, True, 12, 12), (6, "ЮАО", 1768752, True, 16, 16),
            (7, "ЮЗАО", 1435550, True, 12, 12), (8, "ЗАО", 1399932, True, 12, 12), (9, "СЗАО", 1039596, True, 8, 8),
            (10, "ЗелАО", 270527, True, 5, 5), (11, "ТиНАО", 762831, True, 0, 12),
            (12, 'ГБУ "АВД"', 13149803, False, None, None), (13, "Иные", 13149803, False, None, None)]
    return spark.createDataFrame(rows, "ord long, district string, population long, is_territory boolean, "
                                       "min_subdistricts long, max_subdistricts long")


def day(d: int, month: int = 1, year: int = 2025, hour: int = 10) -> str:
    return f"{d:02d}.{month:02d}.{year}, {hour:02d}:00:00"
