"""Operators on small hand-built tables, including rule edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import appeals, day, district_dim, registry
from civic_reports import rules
from civic_reports.operators import crosstab, ranking, resolve, summary
from civic_reports.operators.clean import MissingColumnsError, clean_appeals
from civic_reports.operators.periods import split_periods, split_periods_at
from civic_reports.plans import reports

import pytest


def cleaned(spark, rows, profile=rules.PERIODIC, reg=None):
    return clean_appeals(appeals(spark, rows), registry(spark, reg or []), profile)


def test_blank_topic_stays_null_topic_drops(spark):
    out = cleaned(spark, [{"topic_code": None}, {"topic_code": " "}, {"topic_code": "A"}])
    assert sorted(r.topic for r in out.collect()) == [" ", "A"]


def test_unknown_districts(spark):
    out = cleaned(spark, [{"district": None}, {"district": "Общегородской"}, {"district": " "}])
    assert sorted(r.district for r in out.collect()) == ["Иные", "Иные"]


def test_subdistrict_rule_runs_before_comma_split(spark):
    out = cleaned(spark, [{"subdistrict": "Внуково, Солнцево", "district": "ЦАО"}]).first()
    assert (out.subdistrict, out.district) == ("Внуково", "ЦАО")


def test_subdistrict_rule_beats_roads_agency(spark):
    out = cleaned(spark, [{"responsible": rules.ROADS_AGENCY_SHORT, "subdistrict": "Солнцево"}]).first()
    assert out.district == "ЗАО"


def test_registry_override_then_agency(spark):
    rows = [{"responsible": rules.ROADS_AGENCY_SHORT, "subdistrict": "Солнцево", "address": "ул. Дачная, д. 1"}]
    out = cleaned(spark, rows, reg=["УЛ. ДАЧНАЯ, Д. 1", None]).first()
    assert (out.subdistrict, out.district) == ("Щербинка", 'ГБУ "АВД"')


def test_null_address_never_matches_registry(spark):
    out = cleaned(spark, [{"address": None}], reg=["", None]).first()
    assert out.subdistrict == "Арбат"


def test_half_day_recodes_heating_and_keeps_null_responsible(spark):
    rows = [{"reason": rules.HEATING_REASONS[0], "topic_code": None, "responsible": None, "status": "Закрыта"}]
    out = cleaned(spark, rows, rules.HALF_DAY).first()
    assert (out.topic, out.is_heating, out.status) == (rules.HEATING_TOPIC, True, "Закрыто")


def test_quarterly_trims_district_and_segments(spark):
    rows = [{"district": " НАО ", "object_type": "мкд", "topic_code": None}, {"district": "nan"},
            {"object_type": None}]
    out = cleaned(spark, rows, rules.QUARTERLY).orderBy("row_no").collect()
    assert [(r.district, r.segment) for r in out] == [("ТиНАО", "other"), ("ЦАО", "other")]


def test_missing_required_column_fails(spark):
    df = appeals(spark, [{}]).drop("district")
    with pytest.raises(MissingColumnsError):
        clean_appeals(df, None)


def test_split_periods_example(spark):
    rows = [{"created_at": day(d)} for d in (1, 2, 5, 9, 10)]
    days = {r.day.day: (r.period, r.period_end.day) for r in split_periods(cleaned(spark, rows)).collect()}
    assert days == {1: ("prev", 2), 2: ("prev", 2), 5: ("curr", 10), 9: ("curr", 10), 10: ("curr", 10)}


def test_single_day_is_current(spark):
    days = split_periods(cleaned(spark, [{"created_at": day(3)}])).collect()
    assert [(r.period, r.n_rows) for r in days] == [("curr", 1)]


def test_split_periods_at_rejects_zero(spark):
    with pytest.raises(ValueError):
        split_periods_at(cleaned(spark, [{}]), 0)


def test_headline_change_cases(spark):
    def change(prev, curr):
        rows = [{"created_at": day(1)}] * prev + [{"created_at": day(2)}] * curr
        return summary.headline_change(cleaned(spark, rows)).first().change_pct
    assert change(1000, 1001) == 1
    assert change(1000, 999) == -1
    assert change(1000, 1000) == 0
    assert change(8, 9) == 12


def test_recode_topics_last_distinct_pair_wins(spark):
    tm = spark.createDataFrame([("a", "X", 1), ("a", "Y", 2), ("a", "X", 3)], "reason string, topic_code string, seq long")
    out = resolve.recode_topics(appeals(spark, [{"reason": "a"}, {"reason": "b"}]), tm).orderBy("row_no").collect()
    assert [(r.topic_code, r.mapped) for r in out] == [("Y", True), (None, False)]


def test_impute_by_tokens_uses_lemmas(spark):
    gz = spark.createDataFrame([("Тверской район", "ЦАО", 1), ("N/A", "САО", 2)],
                               "subdistrict string, district string, seq long")
    lemmas = spark.createDataFrame([("тверского", "тверской")], "form string, lemma string")
    rows = [{"district": None, "responsible": "Управа Тверского района"}, {"district": None, "responsible": "Управа"}]
    out = resolve.impute_by_tokens(appeals(spark, rows), gz, lemmas).orderBy("row_no").collect()
    assert [(r.district, r.resolved) for r in out] == [("ЦАО", True), (None, False)]


def test_impute_by_phrase_longest_wins(spark):
    rows = [{"district": "", "responsible": "Префектура Юго-Восточного административного округа"},
            {"district": "ЦАО", "responsible": "Префектура Восточного административного округа"}]
    out = resolve.impute_by_phrase(appeals(spark, rows)).orderBy("row_no").collect()
    assert [(r.district, r.resolved) for r in out] == [("ЮВАО", True), ("ЦАО", False)]


def test_impute_by_ticket_latest_check_and_abbreviation(spark):
    lookup = spark.createDataFrame(
        [("НГ", "77", " Центральный округ ", dt.datetime(2025, 1, 1)), ("НГ", "77", "Вне округов", dt.datetime(2024, 1, 1)),
         ("НГ", "78", "Вне  округов", dt.datetime(2025, 1, 1))],
        "source_system string, external_id string, district string, checked_at timestamp")
    rows = [{"district": None, "external_id": " 77 "}, {"district": None, "external_id": "78"},
            {"district": None, "external_id": ""}]
    out = resolve.impute_by_ticket(appeals(spark, rows), lookup).orderBy("row_no").collect()
    assert [(r.district, r.resolved) for r in out] == [("ЦАО", True), ("Вне  округов", True), (None, False)]


def test_top10_with_other_law(spark):
    rows = []
    for i, n in enumerate(range(12, 0, -1)):
        rows += [{"topic_code": f"T{i:02d}", "district": "ЦАО"}] * n
    table = crosstab.top10_with_other(cleaned(spark, rows, rules.DAILY), district_dim(spark))
    total = {(r.row_kind, r.topic): r.n for r in table.where(F.col("district") == rules.TOTAL).collect()}
    assert total[("other", rules.OTHER)] == 3
    assert total[("total", rules.TOTAL)] == 78
    assert sum(v for (k, _), v in total.items() if k in ("topic", "other")) == 78
    assert len([k for k in total if k[0] == "topic"]) == 10


def test_top10_with_heating_pins_heating(spark):
    rows = []
    for i, n in enumerate(range(12, 0, -1)):
        rows += [{"topic_code": f"T{i:02d}"}] * n
    rows.append({"reason": rules.HEATING_REASONS[1]})
    table = crosstab.top10_with_heating(cleaned(spark, rows, rules.HALF_DAY), district_dim(spark))
    total = {(r.row_kind, r.topic): (r.rank, r.n) for r in table.where(F.col("district") == rules.TOTAL).collect()}
    assert total[("pinned", rules.HEATING_TOPIC)] == (11, 1)
    assert total[("other", rules.OTHER)] == (12, 3)
    assert total[("total", rules.TOTAL)] == (13, 79)


def test_top_with_ties(spark):
    def kept(counts):
        df = spark.createDataFrame([(f"d{i}", c) for i, c in enumerate(counts)], "district string, n long")
        return ranking.rank_with_ties(df, "n").where(F.col("rank") <= 3).count()
    assert kept([9, 7, 5, 5, 1]) == 4
    assert kept([9, 9, 7, 5]) == 3
    assert kept([4, 0, 0, 0]) == 4


def test_peak_day_earliest_on_tie(spark):
    rows = [{"created_at": day(1)}] * 3 + [{"created_at": day(2)}] * 8 + [{"created_at": day(3)}] * 8
    out = ranking.topic_peak_day(cleaned(spark, rows)).first()
    assert (out.peak_day, out.n, out.days) == (dt.date(2025, 1, 2), 8, 3)


def test_district_summary_densifies_and_totals(spark):
    rows = [{"created_at": day(1), "district": "ЦАО"}, {"created_at": day(2), "district": "ЦАО"},
            {"created_at": day(2), "district": "Неизвестный"}]
    out = {r.district: r for r in summary.district_summary(cleaned(spark, rows), district_dim(spark)).collect()}
    assert len(out) == 15
    assert (out["ЦАО"].prev, out["ЦАО"].curr) == (1, 1)
    assert out["САО"].curr == 0 and out["Неизвестный"].ord is None
    assert (out[rules.TOTAL].prev, out[rules.TOTAL].curr, out[rules.TOTAL].share) == (1, 2, 100.0)
    assert out["ЦАО"].share == 50.0


def test_digest_city_table_totals_shown_rows(spark):
    rows = []
    for i, n in enumerate(range(12, 0, -1)):
        rows += [{"topic_code": f"T{i:02d}"}] * n
    rows.append({"reason": rules.HEATING_REASONS[1]})
    table = crosstab.top10_with_heating(cleaned(spark, rows, rules.HALF_DAY), district_dim(spark), with_other=False)
    total = {(r.row_kind, r.topic): r.n for r in table.where(F.col("district") == rules.TOTAL).collect()}
    assert ("other", rules.OTHER) not in total
    assert total[("total", rules.TOTAL)] == 76


def test_flag_top_bars_tie_rules(spark):
    profile = spark.createDataFrame([("t", "cell", d, 5) for d in ("ЦАО", "САО", "СВАО", "ВАО")],
                                    "topic string, row_kind string, district string, n long")
    by_order = {r.district for r in ranking.flag_top_bars(profile, district_dim(spark)).where("top").collect()}
    by_name = {r.district for r in ranking.flag_top_bars(profile, district_dim(spark), tie="name_desc")
               .where("top").collect()}
    assert by_order == {"ЦАО", "САО", "СВАО"}
    assert by_name == {"ЦАО", "СВАО", "САО"}


def test_tokens_and_labels_match_plain_python(spark, odd_dir):
    """Name-lemma imputation and organisation labels against a direct Python reading of the rules."""
    import re

    from civic_reports.plans import jobs
    from civic_reports.tables import read_table

    gz = read_table(spark, odd_dir, "gazetteer").toPandas()
    lem = read_table(spark, odd_dir, "lemmas").toPandas()
    forms: dict[str, set] = {}
    for f, l in zip(lem["form"], lem["lemma"]):
        forms.setdefault(f, set()).add(l)

    def lemma_set(text):
        words = re.sub(r"[^а-яё\s]", " ", text.lower()).split()
        out = set()
        for w in words:
            out |= forms.get(w, {w})
        return out

    names = []
    for sub, dist, seq in zip(gz["subdistrict"], gz["district"], gz["seq"]):
        if sub is None or dist is None:
            continue
        ls = lemma_set(sub.lower().replace("район", ""))
        if ls:
            names.append((int(seq), dist, ls))
    names.sort()

    appeals = read_table(spark, odd_dir, "appeals").select("export_file", "row_no", "district", "responsible").toPandas()
    got = jobs.impute_by_tokens(spark, odd_dir).toPandas().set_index(["export_file", "row_no"])
    ws = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
    for rec in appeals.itertuples(index=False):
        d = rec.district
        unresolved = d is None or d.strip(ws) in ("", "Общегородской")
        want_d, want_r = d, False
        if unresolved and rec.responsible is not None:
            have = lemma_set(rec.responsible)
            for _, dist, ls in names:
                if ls <= have:
                    want_d, want_r = dist, True
                    break
        row = got.loc[(rec.export_file, rec.row_no)]
        assert (row["district"], bool(row["resolved"])) == (want_d, want_r), rec

    labels = jobs.organisation_labels(spark, odd_dir).toPandas()
    for resp, label in zip(labels["responsible"], labels["label"]):
        m = re.search("«([^»]*)»", resp)
        if m is None:
            assert label is None
            continue
        words = m.group(1).lower().split()
        want = " ".join(w if w in ("район", "района") else w[:1].upper() + w[1:] for w in words)
        assert label == want, resp


def test_two_feed_digest_counts_both_feeds(spark):
    rows = [{"topic_code": "Дороги"}] * 3 + [{"topic_code": "Лифты", "subdistrict": "Хамовники"}] * 2
    feed = spark.createDataFrame([("ЦАО", "Арбат", "Новая"), ("НАО", "Внуково", "Новая"), (None, None, None)],
                                 "district string, subdistrict string, status string")
    baselines = spark.createDataFrame([], "report_date date, shift string, district string, prev long")

    def digest(heating):
        tables = reports.two_feed_report(appeals(spark, rows), heating, registry(spark, []), district_dim(spark), baselines)
        matrix = {(r.district, r.topic, r.subdistrict): r.n for r in
                  tables["digest_subdistrict_matrix"].where("row_kind = 'cell' AND n > 0").collect()}
        return matrix, sorted(tuple(r) for r in tables["digest_extracts"].select("district", "feed", "n").collect())

    primary = {("ЦАО", "Дороги", "Арбат"): 3, ("ЦАО", "Лифты", "Хамовники"): 2}
    fed = {("ЦАО", rules.HEATING_TOPIC, "Арбат"): 1, ("ТиНАО", rules.HEATING_TOPIC, "Внуково"): 1}
    assert digest(feed) == (primary | fed, [("ТиНАО", "heating", 1), ("ЦАО", "heating", 1), ("ЦАО", "primary", 5)])
    assert digest(None) == (primary, [("ЦАО", "primary", 5)])


def test_frequent_and_missing_lookup_keys_are_spread(spark):
    rows = appeals(spark, [{"responsible": "Управа"}] * 300 + [{"responsible": None}] * 300)
    lookup = spark.createDataFrame([("Управа", "ЦАО")], "responsible string, found string")
    out = resolve.look_up(rows, lookup, ["responsible"])
    assert {(r.found, r["count"]) for r in out.groupBy("found").count().collect()} == {("ЦАО", 300), (None, 300)}
