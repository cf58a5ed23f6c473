"""Reference SQL (DuckDB dialect) for the jobs whose results SQL can state directly.

Each constant is one self-contained query over the input tables registered as views under their
own names (``appeals``, ``address_registry``, ``district_dim`` ...).  The tests run the Spark job
and the SQL on the same tables and compare the results.  The SQL is written independently of the
DataFrame code, straight from the rules, so the two check each other.
"""

from __future__ import annotations

from civic_reports import rules

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def trim_ws(expr: str) -> str:
    """SQL for trimming Unicode white space at both ends."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


CREATED_SHAPE = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}, [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def parse_created(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, {_q(CREATED_SHAPE)}) "
            f"THEN try_strptime({expr}, '%d.%m.%Y, %H:%M:%S') END")


def clean_cte(profile: str = "periodic", registry: bool = True) -> str:
    """CTEs ending in ``clean`` for a cleaning profile: periodic, daily, half_day, quarterly or export."""
    agency = (rules.ROADS_AGENCY_LONG,) if profile == "export" else rules.ROADS_AGENCY_SPELLINGS
    reg = ("reg AS (SELECT DISTINCT lower(address) AS k FROM address_registry WHERE address IS NOT NULL),"
           if registry else "reg AS (SELECT NULL::VARCHAR AS k WHERE false),")
    heating = profile == "half_day"
    topic = (f"CASE WHEN reason IN {_in(rules.HEATING_REASONS)} THEN {_q(rules.HEATING_TOPIC)} ELSE topic_code END"
             if heating else "topic_code")
    filters = []
    if profile != "quarterly":
        filters.append("topic IS NOT NULL")
    if profile in ("periodic", "export"):
        filters.append("responsible IS NOT NULL")
    where = ("WHERE " + " AND ".join(filters)) if filters else ""
    if profile == "quarterly":
        status = "status"
    elif profile in ("daily", "half_day"):
        status = "CASE status WHEN 'Новое' THEN 'В работе' WHEN 'Отменено' THEN 'Закрыто' WHEN 'Закрыта' THEN 'Закрыто' ELSE status END"
    else:
        status = "CASE status WHEN 'Новое' THEN 'В работе' WHEN 'Отменено' THEN 'Закрыто' ELSE status END"
    d3 = trim_ws("d3") if profile == "quarterly" else "d3"
    quarterly_filter = "WHERE d3t NOT IN ('', 'nan', 'None')" if profile == "quarterly" else ""
    final_filter = (f"WHERE {trim_ws('district')} NOT IN ('', 'Общегородской')"
                    if profile in ("periodic", "export") else "")
    extra = ", is_heating" if heating else ""
    extra += ", CASE WHEN object_type = 'МКД' THEN 'МКД' ELSE 'other' END AS segment" if profile == "quarterly" else ""
    return f"""{reg}
s1 AS (
  SELECT a.*, (r.k IS NOT NULL) AS hit FROM appeals a LEFT JOIN reg r ON lower(a.address) = r.k
),
s2 AS (
  SELECT export_file, row_no, appeal_id, reason, status, responsible, address, object_type, exported_at,
         created_at AS created_text,
         CASE WHEN hit THEN 'Щербинка' ELSE subdistrict END AS sub1,
         CASE WHEN responsible IN {_in(agency)} THEN {_q(rules.ROADS_AGENCY_DISTRICT)}
              WHEN hit THEN 'ТиНАО' ELSE district END AS d2,
         {topic} AS topic
  FROM s1
),
s3 AS (
  SELECT *, CASE WHEN d2 IS NULL OR d2 IN ('', 'Общегородской') THEN 'Иные' ELSE d2 END AS d3 FROM s2 {where}
),
s3b AS (SELECT *, {d3} AS d3t FROM s3 {quarterly_filter}),
s4 AS (
  SELECT export_file, row_no, appeal_id, reason, topic, {status} AS status, responsible, address, object_type,
         exported_at, created_text,
         CASE WHEN sub1 IN ('Ново-Переделкино', 'Солнцево') THEN 'ЗАО' WHEN sub1 = 'Внуково' THEN 'ТиНАО'
              WHEN d3t IN ('НАО', 'ТАО') THEN 'ТиНАО' ELSE d3t END AS district,
         {trim_ws("split_part(sub1, ',', 1)")} AS subdistrict
  FROM s3b
),
s5 AS (
  SELECT export_file, row_no, appeal_id, reason, topic, status, responsible, address, subdistrict, district,
         object_type, exported_at, {parse_created("created_text")} AS created_at,
         (topic IS NOT DISTINCT FROM {_q(rules.HEATING_TOPIC)}) AS is_heating
  FROM s4 {final_filter}
),
clean AS (
  SELECT export_file, row_no, appeal_id, reason, topic, status, responsible, address, subdistrict, district,
         object_type, created_at, CAST(created_at AS DATE) AS day{extra}
  FROM s5
)"""


def _select_clean(profile: str) -> str:
    return f"WITH {clean_cte(profile)}\nSELECT * FROM clean"


CLEAN_APPEALS_PERIODIC = _select_clean("periodic")
CLEAN_APPEALS_DAILY = _select_clean("daily")
CLEAN_APPEALS_HALF_DAY = _select_clean("half_day")
CLEAN_APPEALS_QUARTERLY = _select_clean("quarterly")
CLEAN_APPEALS_EXPORT = (f"WITH {clean_cte('export')}\n"
                        "SELECT *, (SELECT max(day) FROM clean) AS period_end FROM clean")

_PERIODS = """,
days AS (SELECT day, count(*) AS n_rows FROM clean WHERE day IS NOT NULL GROUP BY day),
numbered AS (SELECT day, n_rows, row_number() OVER (ORDER BY day) AS pos, count(*) OVER () AS n FROM days),
labelled AS (SELECT day, n_rows, CASE WHEN pos <= n // 2 THEN 'prev' ELSE 'curr' END AS period FROM numbered),
periods AS (SELECT day, period, max(day) OVER (PARTITION BY period) AS period_end, n_rows FROM labelled),
prow AS (SELECT c.*, p.period FROM clean c JOIN periods p USING (day))"""

SPLIT_PERIODS = f"WITH {clean_cte('periodic')}{_PERIODS}\nSELECT day, period, period_end, n_rows FROM periods"

DISTRICT_SUMMARY = f"""WITH {clean_cte('periodic')}{_PERIODS},
counts AS (SELECT district, count(*) FILTER (WHERE period = 'prev') AS prev,
                  count(*) FILTER (WHERE period = 'curr') AS curr FROM prow GROUP BY district),
cells AS (
  SELECT coalesce(d.district, c.district) AS district, d.ord, d.population,
         coalesce(c.prev, 0) AS prev, coalesce(c.curr, 0) AS curr
  FROM district_dim d FULL OUTER JOIN counts c ON d.district = c.district
),
tot AS (SELECT sum(prev) AS prev, sum(curr) AS curr FROM cells),
city AS (SELECT sum(population) AS pop FROM district_dim WHERE is_territory)
SELECT district, 'district' AS row_kind, ord, prev, curr,
       CASE WHEN (SELECT curr FROM tot) = 0 THEN NULL ELSE curr / (SELECT curr FROM tot) * 100 END AS share,
       CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE curr * 1000.0 / population END AS rate
FROM cells
UNION ALL
SELECT {_q(rules.TOTAL)}, 'total', NULL, prev, curr, 100.0,
       CASE WHEN (SELECT pop FROM city) = 0 THEN NULL ELSE curr * 1000.0 / (SELECT pop FROM city) END
FROM tot"""

HEADLINE_CHANGE = f"""WITH {clean_cte('periodic')}{_PERIODS},
t AS (SELECT count(*) FILTER (WHERE period = 'prev') AS prev, count(*) FILTER (WHERE period = 'curr') AS curr FROM prow),
r AS (SELECT prev, curr, CASE WHEN prev = 0 THEN NULL ELSE round_even((curr - prev) * 100.0 / prev, 0) END AS x FROM t)
SELECT prev, curr,
       CAST(CASE WHEN prev = 0 THEN NULL WHEN curr = prev THEN 0
                 WHEN x = 0 THEN CASE WHEN curr > prev THEN 1 ELSE -1 END ELSE x END AS BIGINT) AS change_pct
FROM r"""

DISTRICT_FREQUENCY = f"""WITH {clean_cte('periodic')}
SELECT 'district' AS level, district AS value, count(*) AS n FROM clean WHERE district IS NOT NULL GROUP BY district
UNION ALL
SELECT 'topic', topic, count(*) FROM clean WHERE topic IS NOT NULL GROUP BY topic
UNION ALL
SELECT 'subdistrict', subdistrict, count(*) FROM clean WHERE subdistrict IS NOT NULL GROUP BY subdistrict"""

TOPIC_CODE_COUNTS = f"WITH {clean_cte('periodic')}\nSELECT topic, count(*) AS n FROM clean GROUP BY topic"

PERIOD_STATUS_MATRIX = f"""WITH {clean_cte('periodic')}{_PERIODS},
cells AS (SELECT period, status, count(*) AS n FROM prow WHERE status IS NOT NULL GROUP BY period, status)
SELECT period, CASE WHEN period = 'curr' THEN 1 ELSE 2 END AS ord, 'cell' AS row_kind, status, n FROM cells
UNION ALL
SELECT period, CASE WHEN period = 'curr' THEN 1 ELSE 2 END, 'total', NULL, sum(n) FROM cells GROUP BY period"""

PERIOD_TOTAL_CHANGE = f"""WITH {clean_cte('periodic')}{_PERIODS},
t AS (SELECT count(*) FILTER (WHERE period = 'prev' AND status IS NOT NULL) AS prev_total,
             count(*) FILTER (WHERE period = 'curr' AND status IS NOT NULL) AS curr_total FROM prow)
SELECT prev_total, curr_total,
       CAST(CASE WHEN prev_total = 0 THEN NULL
                 ELSE round_even((curr_total - prev_total) * 100.0 / prev_total, 0) END AS BIGINT) AS change_pct
FROM t"""

STATUS_TOTALS = f"""WITH {clean_cte('daily')}
SELECT 'status' AS kind, status, count(*) AS n FROM clean WHERE status IS NOT NULL GROUP BY status
UNION ALL
SELECT 'total', 'Закрыто', count(*) FILTER (WHERE status = 'Закрыто') FROM clean
UNION ALL
SELECT 'total', 'В работе', count(*) FILTER (WHERE status = 'В работе') FROM clean"""

HEATING_DISTRICT_COUNTS = f"""WITH {clean_cte('half_day')},
c AS (SELECT district, count(*) FILTER (WHERE NOT is_heating) AS p, count(*) FILTER (WHERE is_heating) AS h
      FROM clean GROUP BY district)
SELECT coalesce(d.district, c.district) AS district, d.ord, coalesce(p, 0) AS "primary", coalesce(h, 0) AS heating,
       coalesce(p, 0) + coalesce(h, 0) AS total
FROM district_dim d FULL OUTER JOIN c ON d.district = c.district"""

DISTRICT_RATES_100K = f"""WITH {clean_cte('quarterly')},
c AS (SELECT district, count(*) AS n FROM clean GROUP BY district),
listed AS (SELECT d.district, d.ord, c.n, d.population FROM district_dim d JOIN c ON d.district = c.district)
SELECT district, 'district' AS row_kind, ord, n, population, n / population * 100000 AS rate FROM listed
UNION ALL
SELECT {_q(rules.TOTAL)}, 'total', NULL, (SELECT sum(n) FROM listed),
       (SELECT sum(population) FROM district_dim WHERE is_territory),
       (SELECT sum(n) FROM listed) / (SELECT sum(population) FROM district_dim WHERE is_territory) * 100000"""

TOPIC_PEAK_DAY = f"""WITH {clean_cte('periodic')},
d AS (SELECT topic, day, count(*) AS n FROM clean WHERE day IS NOT NULL AND topic IS NOT NULL GROUP BY topic, day),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, day) AS rn,
             count(*) OVER (PARTITION BY topic) AS days FROM d)
SELECT topic, day AS peak_day, n, days FROM r WHERE rn = 1"""

TOPIC_BY_SEGMENT = f"""WITH {clean_cte('quarterly')}
SELECT topic, count(*) FILTER (WHERE segment = 'МКД') AS mkd, count(*) FILTER (WHERE segment <> 'МКД') AS other,
       count(*) AS total
FROM clean WHERE topic IS NOT NULL GROUP BY topic"""

REASON_MIX = f"""WITH {clean_cte('periodic')},
c AS (SELECT topic, reason, count(*) AS n FROM clean WHERE object_type = 'МКД' AND reason IS NOT NULL
      GROUP BY topic, reason)
SELECT topic, reason, n, round_even(n * 100.0 / sum(n) OVER (PARTITION BY topic), 0) / 100 AS share FROM c"""

SUBDISTRICT_RATES = f"""WITH {clean_cte('quarterly')},
c AS (SELECT subdistrict, count(*) AS n FROM clean WHERE subdistrict IS NOT NULL GROUP BY subdistrict)
SELECT c.subdistrict, c.n, p.population,
       CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL ELSE c.n / p.population * 1000 END AS rate
FROM c LEFT JOIN subdistrict_population p ON c.subdistrict = p.subdistrict"""

DISTINCT_ADDRESSES = f"""WITH {clean_cte('quarterly')},
segs AS (SELECT 'МКД' AS segment UNION ALL SELECT 'other'),
c AS (SELECT segment, count(DISTINCT address) AS n FROM clean GROUP BY segment)
SELECT s.segment, coalesce(c.n, 0) AS n FROM segs s LEFT JOIN c USING (segment)"""

TOPIC_RANKING = f"""WITH {clean_cte('quarterly')},
c AS (SELECT 'all' AS scope, topic, count(*) AS n FROM clean WHERE topic IS NOT NULL GROUP BY topic
      UNION ALL
      SELECT segment, topic, count(*) FROM clean WHERE topic IS NOT NULL GROUP BY segment, topic)
SELECT scope, topic, n, row_number() OVER (PARTITION BY scope ORDER BY n DESC, topic) AS rank FROM c"""

TOP_DISTRICTS_PER_TOPIC = f"""WITH {clean_cte('quarterly')},
t AS (SELECT segment, topic, row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, topic) AS topic_rank
      FROM clean WHERE topic IS NOT NULL GROUP BY segment, topic),
d AS (SELECT c.segment, c.topic, c.district, count(*) AS n FROM clean c
      JOIN t ON c.segment = t.segment AND c.topic = t.topic AND t.topic_rank <= 8
      WHERE c.district IS NOT NULL GROUP BY c.segment, c.topic, c.district),
r AS (SELECT *, row_number() OVER (PARTITION BY segment, topic ORDER BY n DESC, district) AS rank FROM d)
SELECT r.segment, t.topic_rank, r.topic, r.rank, r.district, r.n
FROM r JOIN t ON r.segment = t.segment AND r.topic = t.topic WHERE r.rank <= 3"""

APPEAL_CURRENT_STATE = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY appeal_id ORDER BY exported_at DESC, export_file DESC, row_no DESC) AS rn,
         min(exported_at) OVER (PARTITION BY appeal_id) AS first_exported_at,
         count(*) OVER (PARTITION BY appeal_id) AS n_rows
  FROM appeals)
SELECT appeal_id, status, export_file, row_no, exported_at, first_exported_at, n_rows FROM r WHERE rn = 1"""

CREATED_AT_PARSE_ALERTS = f"""SELECT export_file, row_no, appeal_id, created_at AS created_text FROM appeals
WHERE ({parse_created("created_at")}) IS NULL"""

RECODE_TOPICS = """WITH pairs AS (SELECT reason, topic_code, min(seq) AS first_seq FROM topic_map GROUP BY reason, topic_code),
codes AS (SELECT reason, arg_max(topic_code, first_seq) AS code FROM pairs GROUP BY reason)
SELECT a.export_file, a.row_no, a.reason, c.code AS topic_code, c.code IS NOT NULL AS mapped
FROM appeals a LEFT JOIN codes c ON a.reason = c.reason"""

_UNRESOLVED = f"(a.district IS NULL OR {trim_ws('a.district')} IN ('', 'Общегородской'))"

IMPUTE_BY_SUBDISTRICT = f"""WITH g AS (
  SELECT subdistrict, arg_max(district, seq) AS gd FROM gazetteer
  WHERE subdistrict IS NOT NULL AND district IS NOT NULL GROUP BY subdistrict)
SELECT a.export_file, a.row_no,
       CASE WHEN {_UNRESOLVED} AND g.gd IS NOT NULL THEN g.gd ELSE a.district END AS district,
       coalesce({_UNRESOLVED} AND g.gd IS NOT NULL, false) AS resolved
FROM appeals a LEFT JOIN g ON {trim_ws("split_part(a.subdistrict, ',', 1)")} = g.subdistrict"""


def _phrase_case() -> str:
    whens = " ".join(f"WHEN contains(lower(a.responsible), {_q(p)}) THEN {_q(d)}"
                     for p, d, _ in sorted(rules.district_phrases(), key=lambda x: (-len(x[0]), x[2])))
    return f"CASE {whens} END"


IMPUTE_BY_PHRASE = f"""WITH f AS (SELECT a.*, {_phrase_case()} AS pd FROM appeals a)
SELECT export_file, row_no,
       CASE WHEN (district IS NULL OR {trim_ws('district')} IN ('', 'Общегородской')) AND pd IS NOT NULL
            THEN pd ELSE district END AS district,
       coalesce((district IS NULL OR {trim_ws('district')} IN ('', 'Общегородской')) AND pd IS NOT NULL, false)
         AS resolved
FROM f"""


def _abbrev(expr: str) -> str:
    whens = " ".join(f"WHEN {_q(full + rules.FULL_DISTRICT_SUFFIX)} THEN {_q(code)}"
                     for full, code in rules.FULL_DISTRICT_NAMES.items())
    t = trim_ws(expr)
    return f"CASE {t} {whens} ELSE {t} END"


IMPUTE_BY_TICKET = f"""WITH best AS (
  SELECT source_system, external_id, arg_max(district, (checked_at, district)) AS d
  FROM ticket_lookup WHERE district IS NOT NULL GROUP BY source_system, external_id),
t AS (SELECT source_system, external_id, {_abbrev('d')} AS td FROM best),
k AS (SELECT a.*, {trim_ws('a.external_id')} AS ticket FROM appeals a)
SELECT k.export_file, k.row_no,
       CASE WHEN (k.district IS NULL OR {trim_ws('k.district')} IN ('', 'Общегородской')) AND t.td IS NOT NULL
            THEN t.td ELSE k.district END AS district,
       coalesce((k.district IS NULL OR {trim_ws('k.district')} IN ('', 'Общегородской')) AND t.td IS NOT NULL, false)
         AS resolved
FROM k LEFT JOIN t ON k.source_system = t.source_system AND k.ticket = t.external_id AND k.ticket <> ''"""

MERGE_ADDRESS_REGISTRY = """SELECT DISTINCT address, subdistrict, district FROM (
  SELECT address, subdistrict, district FROM address_registry
  UNION ALL SELECT address, subdistrict, district FROM registry_approvals)"""

ADDRESS_REVIEW = f"""WITH m AS (
  SELECT * FROM appeals WHERE {" OR ".join(f"contains(lower(address), {_q(s)})" for s in rules.REVIEW_STREET_STEMS)}),
f AS (SELECT *, row_number() OVER (PARTITION BY address ORDER BY export_file, row_no) AS rn FROM m)
SELECT address, subdistrict, district, export_file, row_no FROM f
WHERE rn = 1 AND lower(address) NOT IN (SELECT lower(address) FROM address_registry WHERE address IS NOT NULL)"""

_HEATING_FEED = """heat AS (
  SELECT export_file, row_no, district, subdistrict,
         CASE status WHEN 'Новая' THEN 'В работе' WHEN 'Ожидает обработки' THEN 'В работе'
                     WHEN 'Закрыта' THEN 'Закрыто' ELSE status END AS status
  FROM heating_appeals WHERE row_no > 7)"""

UNKNOWN_STATUS_ALERTS = f"""WITH {clean_cte('daily')}, {_HEATING_FEED},
u AS (SELECT 'primary' AS feed, status FROM clean UNION ALL SELECT 'heating', status FROM heat)
SELECT feed, status, count(*) AS n FROM u
WHERE status IS NOT NULL AND status NOT IN ('В работе', 'Закрыто') GROUP BY feed, status"""

RECONCILE_STATUS = f"""WITH {clean_cte('daily')}, {_HEATING_FEED},
u AS (SELECT 'primary' AS feed, status FROM clean UNION ALL SELECT 'heating', status FROM heat)
SELECT status, count(*) FILTER (WHERE feed = 'primary') AS "primary", count(*) FILTER (WHERE feed = 'heating') AS heating,
       count(*) AS total
FROM u WHERE status IS NOT NULL GROUP BY status"""

TWO_FEED_DISTRICT_COUNTS = f"""WITH {clean_cte('daily')}, {_HEATING_FEED},
u AS (SELECT 'primary' AS feed, district FROM clean
      UNION ALL SELECT 'heating', CASE WHEN district IN ('НАО', 'ТАО') THEN 'ТиНАО' ELSE district END FROM heat),
c AS (SELECT district, count(*) FILTER (WHERE feed = 'primary') AS p, count(*) FILTER (WHERE feed = 'heating') AS h
      FROM u WHERE district IS NOT NULL GROUP BY district)
SELECT coalesce(d.district, c.district) AS district, d.ord, coalesce(p, 0) AS "primary", coalesce(h, 0) AS heating,
       coalesce(p, 0) + coalesce(h, 0) AS total
FROM district_dim d FULL OUTER JOIN c ON d.district = c.district"""

INGEST_HEATING_EXPORTS = f"""SELECT export_file, row_no, ticket_no, {parse_created("created_at")} AS created_at, reason,
       address, subdistrict, district, status
FROM heating_appeals WHERE row_no > 7"""

MERGE_EXPORTS = """SELECT export_file, row_no, reason, topic_code, status, responsible, address, subdistrict, district,
       object_type, created_at FROM appeals"""

TOP10_WITH_OTHER = f"""WITH {clean_cte('daily')},
tr AS (SELECT topic, row_number() OVER (ORDER BY count(*) DESC, topic) AS rank FROM clean
       WHERE topic IS NOT NULL GROUP BY topic),
lab AS (SELECT CASE WHEN tr.rank <= 10 THEN 'topic' ELSE 'other' END AS row_kind,
               CASE WHEN tr.rank <= 10 THEN tr.rank ELSE 11 END AS rank,
               CASE WHEN tr.rank <= 10 THEN c.topic ELSE 'Иные' END AS topic, c.district
        FROM clean c JOIN tr ON c.topic = tr.topic),
tr_rows AS (SELECT 'topic' AS row_kind, rank, topic FROM tr WHERE rank <= 10 UNION ALL SELECT 'other', 11, 'Иные'),
cols AS (SELECT district FROM district_dim UNION ALL SELECT {_q(rules.TOTAL)}),
grid AS (SELECT r.row_kind, r.rank, r.topic, k.district FROM tr_rows r, cols k),
cnt AS (SELECT row_kind, rank, topic, district, count(*) AS n FROM lab GROUP BY ALL
        UNION ALL SELECT row_kind, rank, topic, {_q(rules.TOTAL)}, count(*) FROM lab GROUP BY ALL),
body AS (SELECT g.row_kind, g.rank, g.topic, g.district, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN cnt c
         ON g.row_kind = c.row_kind AND g.rank = c.rank AND g.topic = c.topic AND g.district = c.district)
SELECT row_kind, rank, topic, district, n FROM body
UNION ALL
SELECT 'total', 12, {_q(rules.TOTAL)}, district, sum(n) FROM body GROUP BY district"""

LEADING_TOPIC_DISTRICTS = f"""WITH {clean_cte('daily')},
tr AS (SELECT topic, row_number() OVER (ORDER BY count(*) DESC, topic) AS topic_rank FROM clean
       WHERE topic IS NOT NULL GROUP BY topic),
cells AS (SELECT t.topic, t.topic_rank, d.district, d.ord,
                 (SELECT count(*) FROM clean c WHERE c.topic = t.topic AND c.district = d.district) AS n
          FROM tr t, district_dim d WHERE t.topic_rank <= 3),
r AS (SELECT *, rank() OVER (PARTITION BY topic ORDER BY n DESC) AS rank FROM cells),
k AS (SELECT * FROM r WHERE rank <= 3)
SELECT topic, topic_rank, district, n, rank,
       string_agg(district, ', ' ORDER BY rank, ord) OVER (PARTITION BY topic
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS leaders
FROM k"""

TOPIC_KPIS = f"""WITH {clean_cte('periodic')}{_PERIODS},
tr AS (SELECT topic, row_number() OVER (ORDER BY count(*) FILTER (WHERE period = 'curr') DESC, topic) AS rank
       FROM prow GROUP BY topic)
SELECT p.topic, tr.rank,
       count(*) FILTER (WHERE period = 'prev') AS prev_total, count(*) FILTER (WHERE period = 'curr') AS curr_total,
       count(*) FILTER (WHERE period = 'prev' AND status = 'В работе') AS prev_open,
       count(*) FILTER (WHERE period = 'curr' AND status = 'В работе') AS curr_open,
       count(*) FILTER (WHERE period = 'prev' AND status = 'Закрыто') AS prev_closed,
       count(*) FILTER (WHERE period = 'curr' AND status = 'Закрыто') AS curr_closed,
       CAST(CASE WHEN count(*) FILTER (WHERE period = 'prev') = 0 THEN NULL
            ELSE round_even((count(*) FILTER (WHERE period = 'curr') - count(*) FILTER (WHERE period = 'prev'))
                            * 100.0 / count(*) FILTER (WHERE period = 'prev'), 0) END AS BIGINT) AS change_pct
FROM prow p JOIN tr ON p.topic = tr.topic WHERE tr.rank <= 4 GROUP BY p.topic, tr.rank"""

TOPIC_DISTRICT_CROSSTAB = f"""WITH {clean_cte('half_day')},
x AS (SELECT c.topic, CASE WHEN d.district IS NULL THEN 'unlisted' ELSE c.district END AS district
      FROM clean c LEFT JOIN district_dim d ON c.district = d.district WHERE c.topic IS NOT NULL),
topics AS (SELECT DISTINCT topic FROM x),
cols AS (SELECT district FROM district_dim UNION ALL SELECT 'unlisted'),
cnt AS (SELECT topic, district, count(*) AS n FROM x GROUP BY ALL),
cells AS (SELECT t.topic, k.district, coalesce(c.n, 0) AS n FROM topics t CROSS JOIN cols k
          LEFT JOIN cnt c ON c.topic = t.topic AND c.district = k.district)
SELECT 'cell' AS row_kind, topic, district, n FROM cells
UNION ALL SELECT 'row_total', topic, {_q(rules.TOTAL)}, sum(n) FROM cells GROUP BY topic
UNION ALL SELECT 'col_total', {_q(rules.TOTAL)}, district, sum(n) FROM cells GROUP BY district
UNION ALL SELECT 'grand_total', {_q(rules.TOTAL)}, {_q(rules.TOTAL)}, coalesce(sum(n), 0) FROM cells"""

DISTRICT_SUMMARY_BASELINE = f"""WITH {clean_cte('daily')},
b AS (SELECT district, prev FROM baselines
      WHERE report_date = (SELECT max(report_date) FROM baselines) AND shift = '08:00'),
counts AS (SELECT district, count(*) AS curr FROM clean GROUP BY district),
cells AS (SELECT coalesce(d.district, c.district) AS district, d.ord, d.population, coalesce(c.curr, 0) AS curr
          FROM district_dim d FULL OUTER JOIN counts c ON d.district = c.district),
cb AS (SELECT cells.*, b.prev FROM cells LEFT JOIN b ON cells.district = b.district),
tot AS (SELECT sum(prev) AS prev, sum(curr) AS curr FROM cb),
city AS (SELECT sum(population) AS pop FROM district_dim WHERE is_territory)
SELECT district, 'district' AS row_kind, ord, prev, curr,
       CASE WHEN (SELECT curr FROM tot) = 0 THEN NULL ELSE curr / (SELECT curr FROM tot) * 100 END AS share,
       CASE WHEN population IS NULL OR population = 0 THEN NULL ELSE curr * 1000.0 / population END AS rate
FROM cb
UNION ALL
SELECT {_q(rules.TOTAL)}, 'total', NULL, prev, curr, CASE WHEN curr > 0 THEN 100.0 END,
       curr * 1000.0 / (SELECT pop FROM city) FROM tot"""

_LEADERS = """,
tr AS (SELECT topic, row_number() OVER (ORDER BY count(*) FILTER (WHERE period = 'curr') DESC, topic) AS rank
       FROM prow GROUP BY topic),
lead AS (SELECT topic FROM tr WHERE rank <= 3)"""

TOPIC_DISTRICT_DELTA = f"""WITH {clean_cte('periodic')}{_PERIODS}{_LEADERS},
ds AS (SELECT DISTINCT district FROM prow WHERE district IS NOT NULL),
cells AS (
  SELECT l.topic, d.district,
         (SELECT count(*) FROM prow p WHERE p.topic = l.topic AND p.district = d.district AND p.period = 'prev') AS prev,
         (SELECT count(*) FROM prow p WHERE p.topic = l.topic AND p.district = d.district AND p.period = 'curr') AS curr
  FROM lead l, ds d)
SELECT topic, 'cell' AS row_kind, district, prev, curr, curr - prev AS diff FROM cells
UNION ALL
SELECT topic, 'subtotal', NULL, sum(prev), sum(curr), sum(curr) - sum(prev) FROM cells GROUP BY topic"""

TOPIC_STATUS_DELTA = f"""WITH {clean_cte('periodic')}{_PERIODS}{_LEADERS},
st AS (SELECT DISTINCT status FROM prow WHERE status IS NOT NULL),
cells AS (
  SELECT l.topic, s.status,
         (SELECT count(*) FROM prow p WHERE p.topic = l.topic AND p.status = s.status AND p.period = 'prev') AS prev,
         (SELECT count(*) FROM prow p WHERE p.topic = l.topic AND p.status = s.status AND p.period = 'curr') AS curr
  FROM lead l, st s),
tot AS (SELECT l.topic, coalesce(sum(prev), 0) AS prev, coalesce(sum(curr), 0) AS curr
        FROM lead l LEFT JOIN cells USING (topic) GROUP BY l.topic)
SELECT topic, 'cell' AS row_kind, status, prev, curr, curr - prev AS diff, NULL::DOUBLE AS change_pct FROM cells
UNION ALL
SELECT topic, 'total', NULL, prev, curr, curr - prev,
       CASE WHEN prev = 0 THEN 0.0 ELSE round_even((curr - prev) * 100.0 / prev * 100, 0) / 100 END FROM tot"""

TOPIC_DAILY_SERIES = f"""WITH {clean_cte('periodic')}{_PERIODS}{_LEADERS}
SELECT topic, day, count(*) AS n FROM prow WHERE topic IN (SELECT topic FROM lead) GROUP BY topic, day"""

SUBDISTRICT_RATES_RANKED = f"""WITH {clean_cte('periodic')}{_PERIODS},
c AS (SELECT subdistrict, count(*) AS n FROM prow WHERE period = 'curr' AND subdistrict IS NOT NULL GROUP BY subdistrict),
r AS (SELECT c.subdistrict, c.n, p.population,
             CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL ELSE c.n / p.population * 1000 END AS rate
      FROM c LEFT JOIN subdistrict_population p USING (subdistrict))
SELECT subdistrict, n, population, rate, round_even(rate * 100, 0) / 100 AS rate_2,
       row_number() OVER (ORDER BY rate DESC NULLS LAST, subdistrict) AS rank
FROM r"""

TOP_RESPONSIBLES = f"""WITH {clean_cte('periodic')}{_PERIODS}{_LEADERS},
t AS (SELECT topic, {trim_ws('district')} AS district, responsible, period FROM prow
      WHERE topic IN (SELECT topic FROM lead)),
dc AS (SELECT topic, district, count(*) FILTER (WHERE period = 'curr') AS c FROM t GROUP BY topic, district),
dr AS (SELECT topic, district FROM (
         SELECT *, rank() OVER (PARTITION BY topic ORDER BY c DESC) AS r FROM dc) WHERE r <= 3 AND c > 0),
oc AS (SELECT t.topic, t.district, t.responsible, count(*) FILTER (WHERE period = 'curr') AS curr,
              count(*) FILTER (WHERE period = 'prev') AS prev
       FROM t JOIN dr ON t.topic = dr.topic AND t.district = dr.district
       WHERE t.responsible IS NOT NULL GROUP BY t.topic, t.district, t.responsible),
orr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, district ORDER BY curr DESC, responsible) AS r
        FROM oc) WHERE r <= 3 AND curr > 0)
SELECT topic, 'cell' AS row_kind, district, responsible, prev, curr, curr - prev AS diff FROM orr
UNION ALL
SELECT topic, 'subtotal', NULL, NULL, sum(prev), sum(curr), sum(curr) - sum(prev) FROM orr GROUP BY topic"""

TOPIC_DISTRICT_PROFILE = f"""WITH {clean_cte('periodic')},
m AS (SELECT * FROM clean WHERE object_type = 'МКД'),
topics AS (SELECT DISTINCT topic FROM m WHERE topic IS NOT NULL),
cells AS (SELECT t.topic, d.district, d.population,
                 (SELECT count(*) FROM m WHERE m.topic = t.topic AND m.district = d.district) AS n
          FROM topics t, district_dim d WHERE d.is_territory),
s AS (SELECT *, sum(n) OVER (PARTITION BY topic) AS tn FROM cells),
f AS (SELECT topic, district, n,
             CASE WHEN tn = 0 THEN 0.0 ELSE round_even(n * 100.0 / tn * 10, 0) / 10 END AS share,
             round_even(n / population * 1000 * 1000, 0) / 1000 AS rate FROM s)
SELECT topic, 'cell' AS row_kind, district, n, share, rate FROM f
UNION ALL
SELECT topic, 'total', {_q(rules.TOTAL)}, sum(n), sum(share), sum(rate) FROM f GROUP BY topic"""

FLAG_TOP_BARS = f"""WITH {clean_cte('periodic')},
m AS (SELECT * FROM clean WHERE object_type = 'МКД'),
topics AS (SELECT DISTINCT topic FROM m WHERE topic IS NOT NULL),
cells AS (SELECT t.topic, d.district, d.ord,
                 (SELECT count(*) FROM m WHERE m.topic = t.topic AND m.district = d.district) AS n
          FROM topics t, district_dim d WHERE d.is_territory),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, ord) AS position FROM cells)
SELECT topic, district, n, position, position <= 3 AS top FROM r"""

TOP_SUBDISTRICTS = f"""WITH {clean_cte('quarterly')},
t AS (SELECT segment, topic, row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, topic) AS topic_rank
      FROM clean WHERE topic IS NOT NULL GROUP BY segment, topic),
k AS (SELECT c.* , t.topic_rank FROM clean c JOIN t ON c.segment = t.segment AND c.topic = t.topic
      WHERE t.topic_rank <= 8 AND c.district IS NOT NULL),
d AS (SELECT segment, topic, district, count(*) AS district_n,
             row_number() OVER (PARTITION BY segment, topic ORDER BY count(*) DESC, district) AS district_rank
      FROM k GROUP BY segment, topic, district),
s AS (SELECT k.segment, k.topic, k.topic_rank, k.district, k.subdistrict, count(*) AS n
      FROM k WHERE k.subdistrict IS NOT NULL GROUP BY ALL),
r AS (SELECT s.*, d.district_rank, d.district_n,
             row_number() OVER (PARTITION BY s.segment, s.topic, s.district ORDER BY s.n DESC, s.subdistrict) AS rank
      FROM s JOIN d ON s.segment = d.segment AND s.topic = d.topic AND s.district = d.district
      WHERE d.district_rank <= 3)
SELECT segment, topic_rank, topic, district_rank, district, district_n, rank, subdistrict, n FROM r WHERE rank <= 3"""

TOP_ADDRESSES = f"""WITH {clean_cte('quarterly')},
t AS (SELECT segment, topic, row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, topic) AS topic_rank
      FROM clean WHERE topic IS NOT NULL GROUP BY segment, topic),
a AS (SELECT c.segment, c.topic, t.topic_rank, c.address, c.subdistrict, c.district, count(*) AS n
      FROM clean c JOIN t ON c.segment = t.segment AND c.topic = t.topic
      WHERE t.topic_rank <= 8 AND c.address IS NOT NULL AND c.subdistrict IS NOT NULL AND c.district IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY segment, topic ORDER BY n DESC, address, subdistrict, district) AS rank
      FROM a)
SELECT segment, topic_rank, topic, rank, address, subdistrict, district, n FROM r WHERE rank <= 10"""

FLAG_TOP_METRICS = f"""WITH s AS ({DISTRICT_SUMMARY}),
d AS (SELECT district, round_even(curr * 100.0, 0) AS c, round_even(share * 100, 0) AS sh,
             round_even(rate * 100, 0) AS ra FROM s WHERE row_kind <> 'total')
SELECT district,
       (SELECT count(*) FROM d x WHERE x.c > d.c) < 3 AS top_count,
       coalesce(d.sh IS NOT NULL AND (SELECT count(*) FROM d x WHERE x.sh > d.sh) < 3, false) AS top_share,
       coalesce(d.ra IS NOT NULL AND (SELECT count(*) FROM d x WHERE x.ra > d.ra) < 3, false) AS top_rate
FROM d"""

WEEKLY_SUMMARY_BACKFILL = f"""WITH {clean_cte('periodic')},
w AS (SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, district FROM clean WHERE day IS NOT NULL),
weeks AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
          FROM w),
grid AS (SELECT weeks.week_start, d.district FROM weeks, district_dim d),
c AS (SELECT week_start, district, count(*) AS n FROM w GROUP BY ALL),
f AS (SELECT g.week_start, g.district, coalesce(c.n, 0) AS curr FROM grid g
      LEFT JOIN c ON g.week_start = c.week_start AND g.district = c.district),
l AS (SELECT *, coalesce(lag(curr) OVER (PARTITION BY district ORDER BY week_start), 0) AS prev FROM f),
x AS (SELECT *, CASE WHEN prev = 0 THEN NULL ELSE round_even((curr - prev) * 100.0 / prev, 0) END AS r FROM l)
SELECT week_start, district, prev, curr, curr - prev AS diff,
       CAST(CASE WHEN prev = 0 THEN NULL WHEN curr = prev THEN 0
                 WHEN r = 0 THEN CASE WHEN curr > prev THEN 1 ELSE -1 END ELSE r END AS BIGINT) AS change_pct
FROM x"""

_LEAD10 = """,
lead10 AS (SELECT topic FROM (SELECT topic, row_number() OVER (ORDER BY count(*) DESC, topic) AS r FROM clean
           WHERE topic IS NOT NULL AND topic <> 'Пуск отопления' GROUP BY topic) WHERE r <= 10)"""

DISTRICT_WORKLIST = f"""WITH {clean_cte('half_day')}{_LEAD10}
SELECT district, appeal_id, topic, reason, responsible, address, subdistrict, object_type, created_at,
       '' AS status_note, '' AS note
FROM clean WHERE NOT is_heating AND topic IN (SELECT topic FROM lead10)"""

SUBDISTRICT_COVERAGE_ALERTS = f"""WITH {clean_cte('half_day')}{_LEAD10},
o AS (SELECT district, count(DISTINCT subdistrict) AS observed FROM clean
      WHERE NOT is_heating AND topic IN (SELECT topic FROM lead10) GROUP BY district),
j AS (SELECT d.district, coalesce(o.observed, 0) AS observed, d.min_subdistricts AS min_expected,
             d.max_subdistricts AS max_expected
      FROM district_dim d LEFT JOIN o USING (district) WHERE d.is_territory)
SELECT * FROM j
WHERE (district = 'ТиНАО' AND max_expected IS NOT NULL AND observed > max_expected)
   OR (district <> 'ТиНАО' AND ((min_expected IS NOT NULL AND observed < min_expected)
                               OR (max_expected IS NOT NULL AND observed > max_expected)))"""

SHIFT_COUNTS = f"""WITH {clean_cte('half_day')},
r AS (SELECT district,
             CASE WHEN hour(created_at) < 8 THEN CAST(created_at AS DATE) - 1 + INTERVAL 17 HOUR
                  WHEN hour(created_at) < 17 THEN CAST(created_at AS DATE) + INTERVAL 8 HOUR
                  ELSE CAST(created_at AS DATE) + INTERVAL 17 HOUR END AS shift_start
      FROM clean WHERE created_at IS NOT NULL),
c AS (SELECT shift_start, district, count(*) AS n FROM r GROUP BY ALL),
days AS (SELECT unnest(generate_series(CAST(min(shift_start) AS DATE), CAST(max(shift_start) AS DATE), INTERVAL 1 DAY)) AS d
         FROM c),
shifts AS (SELECT CAST(d AS DATE) + INTERVAL 8 HOUR AS shift_start FROM days
           UNION ALL SELECT CAST(d AS DATE) + INTERVAL 17 HOUR FROM days),
sh AS (SELECT shift_start FROM shifts WHERE shift_start BETWEEN (SELECT min(shift_start) FROM c)
                                                             AND (SELECT max(shift_start) FROM c)),
ds AS (SELECT district FROM district_dim UNION SELECT district FROM c),
f AS (SELECT sh.shift_start, ds.district, coalesce(c.n, 0) AS n FROM sh CROSS JOIN ds
      LEFT JOIN c ON c.shift_start = sh.shift_start AND c.district = ds.district)
SELECT shift_start, district, n, lag(n) OVER (PARTITION BY district ORDER BY shift_start) AS prev FROM f"""

WRITE_PERIOD_SLICES = f"""WITH {clean_cte('periodic')}{_PERIODS}
SELECT c.export_file, c.row_no, c.appeal_id, c.topic, c.status, c.district, c.subdistrict, c.day, p.period,
       p.period_end
FROM clean c JOIN periods p USING (day)
WHERE (SELECT count(*) FROM periods) >= 2"""

TOP10_WITH_HEATING = f"""WITH {clean_cte('half_day')},
pt AS (SELECT topic, count(*) AS n FROM clean WHERE topic IS NOT NULL GROUP BY topic),
top AS (SELECT topic, n FROM (SELECT *, row_number() OVER (ORDER BY n DESC, topic) AS r FROM pt
        WHERE topic <> 'Пуск отопления') WHERE r <= 10),
shown AS (SELECT topic, n, 'topic' AS row_kind FROM top
          UNION ALL SELECT 'Пуск отопления', coalesce((SELECT n FROM pt WHERE topic = 'Пуск отопления'), 0), 'pinned'),
lab AS (SELECT topic, row_kind, row_number() OVER (ORDER BY n DESC, topic) AS rank FROM shown),
tagged AS (SELECT coalesce(l.row_kind, 'other') AS row_kind, coalesce(l.rank, 12) AS rank,
                  CASE WHEN l.topic IS NULL THEN 'Иные' ELSE c.topic END AS topic, c.district
           FROM clean c LEFT JOIN lab l ON c.topic = l.topic WHERE c.topic IS NOT NULL),
rows_ AS (SELECT row_kind, rank, topic FROM lab UNION ALL SELECT 'other', 12, 'Иные'),
cols AS (SELECT district FROM district_dim UNION ALL SELECT {_q(rules.TOTAL)}),
cnt AS (SELECT row_kind, rank, topic, district, count(*) AS n FROM tagged
        WHERE district IN (SELECT district FROM district_dim) GROUP BY ALL
        UNION ALL SELECT row_kind, rank, topic, {_q(rules.TOTAL)}, count(*) FROM tagged GROUP BY ALL),
body AS (SELECT r.row_kind, r.rank, r.topic, k.district, coalesce(c.n, 0) AS n FROM rows_ r CROSS JOIN cols k
         LEFT JOIN cnt c ON c.row_kind = r.row_kind AND c.topic = r.topic AND c.district = k.district)
SELECT * FROM body
UNION ALL SELECT 'total', 13, {_q(rules.TOTAL)}, district, sum(n) FROM body GROUP BY district"""

FLAG_TOP_CELLS = f"""WITH t AS ({TOP10_WITH_OTHER}),
c AS (SELECT * FROM t WHERE row_kind IN ('topic', 'other') AND district <> {_q(rules.TOTAL)})
SELECT row_kind, topic, district, n,
       (SELECT count(*) FROM c x WHERE x.row_kind = c.row_kind AND x.topic = c.topic AND x.n > c.n) < 3 AS top
FROM c"""

DISTRICT_TOPIC_MATRIX = f"""WITH {clean_cte('quarterly')},
segs AS (SELECT 'МКД' AS segment UNION ALL SELECT 'other'),
t AS (SELECT segment, topic, row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, topic) AS topic_rank
      FROM clean WHERE topic IS NOT NULL GROUP BY segment, topic),
k AS (SELECT * FROM t WHERE topic_rank <= 8),
listed AS (SELECT c.* FROM clean c JOIN district_dim d ON c.district = d.district),
cells AS (SELECT k.segment, d.district, k.topic_rank, k.topic,
                 (SELECT count(*) FROM listed l WHERE l.segment = k.segment AND l.district = d.district
                                                  AND l.topic = k.topic) AS n
          FROM k, district_dim d),
dt AS (SELECT s.segment, d.district,
              (SELECT count(*) FROM listed l WHERE l.segment = s.segment AND l.district = d.district) AS n
       FROM segs s, district_dim d)
SELECT segment, 'cell' AS row_kind, district, topic_rank, topic, n FROM cells
UNION ALL SELECT segment, 'district_total', district, NULL, NULL, n FROM dt
UNION ALL SELECT segment, 'total_row', {_q(rules.TOTAL)}, topic_rank, topic, sum(n) FROM cells GROUP BY ALL
UNION ALL SELECT segment, 'total_row', {_q(rules.TOTAL)}, NULL, NULL, sum(n) FROM dt GROUP BY segment"""

SUBDISTRICT_MATRIX = f"""WITH {clean_cte('half_day')}{_LEAD10},
shown AS (SELECT topic FROM lead10 UNION ALL SELECT 'Пуск отопления'),
r AS (SELECT c.* FROM clean c JOIN district_dim d ON c.district = d.district AND d.is_territory
      WHERE c.topic IN (SELECT topic FROM shown)),
subs AS (SELECT DISTINCT district, subdistrict FROM r WHERE subdistrict IS NOT NULL),
act AS (SELECT district FROM district_dim WHERE is_territory),
cells AS (SELECT s.district, t.topic, s.subdistrict,
                 (SELECT count(*) FROM r WHERE r.district = s.district AND r.topic = t.topic
                                           AND r.subdistrict = s.subdistrict) AS n
          FROM subs s, shown t),
rt AS (SELECT a.district, t.topic,
              (SELECT count(*) FROM r WHERE r.district = a.district AND r.topic = t.topic) AS n
       FROM act a, shown t)
SELECT district, 'cell' AS row_kind, topic, subdistrict, n FROM cells
UNION ALL SELECT district, 'row_total', topic, 'Итого', n FROM rt
UNION ALL SELECT district, 'col_total', 'Итого', subdistrict, sum(n) FROM cells GROUP BY district, subdistrict
UNION ALL SELECT district, 'grand_total', 'Итого', 'Итого', sum(n) FROM rt GROUP BY district"""

WRITE_DISTRICT_EXTRACTS = f"""WITH {clean_cte('half_day')}{_LEAD10}, {_HEATING_FEED.replace("SELECT export_file, row_no, district, subdistrict,", "SELECT export_file, row_no, district, subdistrict, reason, address, created_at AS created_text,")},
terr AS (SELECT district FROM district_dim WHERE is_territory)
SELECT district, 'primary' AS feed, appeal_id, topic, reason, responsible, address, subdistrict, object_type,
       created_at, '' AS status_note, '' AS note
FROM clean WHERE NOT is_heating AND topic IN (SELECT topic FROM lead10) AND district IN (SELECT district FROM terr)
UNION ALL
SELECT CASE WHEN district IN ('НАО', 'ТАО') THEN 'ТиНАО' ELSE district END, 'heating', NULL, NULL, reason, NULL,
       address, subdistrict, NULL, {parse_created("created_text")}, '', ''
FROM heat WHERE CASE WHEN district IN ('НАО', 'ТАО') THEN 'ТиНАО' ELSE district END IN (SELECT district FROM terr)"""

STREAM_SHIFT_COUNTS = f"""WITH {clean_cte('half_day')},
x AS (SELECT c.*, a.exported_at FROM clean c JOIN appeals a USING (export_file, row_no)),
y AS (SELECT *, max(created_at) OVER (ORDER BY exported_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS hi
      FROM x WHERE created_at IS NOT NULL),
k AS (SELECT * FROM y WHERE hi IS NULL OR created_at >= hi - INTERVAL 30 DAY)
SELECT CASE WHEN hour(created_at) < 8 THEN CAST(created_at AS DATE) - 1 + INTERVAL 17 HOUR
            WHEN hour(created_at) < 17 THEN CAST(created_at AS DATE) + INTERVAL 8 HOUR
            ELSE CAST(created_at AS DATE) + INTERVAL 17 HOUR END AS shift_start,
       district, count(*) AS n
FROM k GROUP BY ALL"""

# Spans of equal status as islands: the row's number among all of its appeal's rows less its number among those
# of its status stays the same within a span.
APPEAL_STATUS_HISTORY = """WITH r AS (
  SELECT appeal_id, status, exported_at,
         row_number() OVER (PARTITION BY appeal_id ORDER BY exported_at, export_file, row_no) AS a,
         row_number() OVER (PARTITION BY appeal_id, status ORDER BY exported_at, export_file, row_no) AS b
  FROM appeals),
s AS (SELECT appeal_id, status, a - b AS island, min(a) AS first_row, min(exported_at) AS valid_from, count(*) AS n_rows
      FROM r GROUP BY ALL)
SELECT appeal_id, row_number() OVER w AS seq, status, valid_from, lead(valid_from) OVER w AS valid_to, n_rows
FROM s WINDOW w AS (PARTITION BY appeal_id ORDER BY first_row)"""

# The state of every appeal on every day, looked up from its last row until then.
OPEN_BACKLOG_DAILY = f"""WITH {clean_cte('daily')},
k AS (SELECT appeal_id, export_file, row_no, exported_at, CAST(exported_at AS DATE) AS day, district,
             CASE WHEN status = 'В работе' THEN district END AS held FROM s5),
l AS (SELECT appeal_id, day, held FROM k
      QUALIFY row_number() OVER (PARTITION BY appeal_id, day ORDER BY exported_at DESC, export_file DESC, row_no DESC) = 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k),
grid AS (SELECT appeal_id, day FROM days, (SELECT DISTINCT appeal_id FROM k)),
st AS (SELECT g.appeal_id, g.day, l.held FROM grid g ASOF LEFT JOIN l ON g.appeal_id = l.appeal_id AND g.day >= l.day),
ch AS (SELECT *, lag(held) OVER (PARTITION BY appeal_id ORDER BY day) AS old FROM st),
o AS (SELECT day, held AS district, count(*) AS open_n, count(*) FILTER (WHERE old IS DISTINCT FROM held) AS entered_n
      FROM ch WHERE held IS NOT NULL GROUP BY ALL),
g AS (SELECT day, old AS district, count(*) AS left_n FROM ch WHERE old IS NOT NULL AND held IS DISTINCT FROM old GROUP BY ALL),
names AS (SELECT district FROM district_dim UNION SELECT district FROM k WHERE district IS NOT NULL)
SELECT day, district, coalesce(open_n, 0) AS open_n, coalesce(entered_n, 0) AS entered_n, coalesce(left_n, 0) AS left_n
FROM days CROSS JOIN names LEFT JOIN o USING (day, district) LEFT JOIN g USING (day, district)"""

ADDRESS_INCIDENTS = f"""WITH {clean_cte('periodic')},
r AS (SELECT {trim_ws('lower(address)')} AS address, topic, created_at, appeal_id FROM clean WHERE created_at IS NOT NULL),
g AS (SELECT *, created_at > lag(created_at) OVER w + INTERVAL 168 HOUR AS apart FROM r WHERE address <> ''
      WINDOW w AS (PARTITION BY address, topic ORDER BY created_at)),
n AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY address, topic ORDER BY created_at) AS incident FROM g)
SELECT address, topic, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(DISTINCT appeal_id) AS n_appeals, count(*) AS n_rows
FROM n GROUP BY address, topic, incident"""

HEATING_FEED_COVERAGE = f"""WITH {clean_cte('half_day')},
f AS (SELECT export_file, CASE WHEN district IN ('НАО', 'ТАО') THEN 'ТиНАО' ELSE district END AS district,
             CAST({parse_created("created_at")} AS DATE) + 1 AS morning FROM heating_appeals WHERE row_no > 7),
p AS (SELECT district, CAST(created_at AS DATE) + 1 AS morning FROM clean WHERE is_heating),
files AS (SELECT DISTINCT max(morning) AS morning FROM f GROUP BY export_file),
days AS (SELECT CAST(unnest(generate_series(min(morning), max(morning), INTERVAL 1 DAY)) AS DATE) AS morning FROM f)
SELECT d.morning, t.district,
       (SELECT count(*) FROM f WHERE f.morning = d.morning AND f.district = t.district) AS feed_n,
       (SELECT count(*) FROM p WHERE p.morning = d.morning AND p.district = t.district) AS primary_n,
       d.morning NOT IN (SELECT morning FROM files WHERE morning IS NOT NULL) AS feed_missing
FROM days d, district_dim t WHERE t.is_territory"""

_COURSES = f"""WITH {clean_cte('daily')},
l AS (SELECT * FROM s5 QUALIFY row_number() OVER (PARTITION BY appeal_id ORDER BY exported_at DESC, export_file DESC, row_no DESC) = 1),
c AS (SELECT appeal_id, min(created_at) AS created, min(exported_at) FILTER (WHERE status = 'Закрыто') AS closed,
             max(exported_at) AS seen FROM s5 GROUP BY appeal_id),
a AS (SELECT c.*, l.responsible, l.topic, nullif({trim_ws('lower(l.address)')}, '') AS place FROM c JOIN l USING (appeal_id))"""

# 1 - c / r multiplied through its logarithm; 0 where all appeals at risk were closed.
CLOSING_TIMES = f"""{_COURSES},
d AS (SELECT responsible, closed IS NOT NULL AS is_closed, epoch_us(coalesce(closed, seen)) - epoch_us(created) AS u
      FROM a WHERE responsible IS NOT NULL AND created IS NOT NULL AND coalesce(closed, seen) >= created),
t AS (SELECT responsible, u, count(*) FILTER (WHERE is_closed) AS c, count(*) AS m FROM d GROUP BY ALL),
s AS (SELECT *, sum(m) OVER (PARTITION BY responsible ORDER BY u DESC) AS r FROM t),
n AS (SELECT responsible, k AS limit_days, sum(m) AS n_appeals, coalesce(sum(m) FILTER (WHERE u >= k * 86400000000), 0) AS watched_n,
             CASE WHEN count(*) FILTER (WHERE c = r AND u <= k * 86400000000) > 0 THEN 0.0
                  ELSE exp(coalesce(sum(CASE WHEN c < r THEN ln(1 - c / r) END) FILTER (WHERE u <= k * 86400000000), 0)) END AS p
      FROM s, (VALUES (1), (3), (7)) v(k) GROUP BY ALL)
SELECT responsible, limit_days, n_appeals, watched_n, CASE WHEN watched_n > 0 OR p = 0 THEN 1 - p END AS closed_share FROM n"""

RETURNING_FAULTS = f"""{_COURSES}
SELECT responsible, topic, count(*) AS closed_n, count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM a b WHERE b.place = a.place AND b.topic = a.topic AND b.appeal_id <> a.appeal_id
                             AND b.created > a.closed AND b.created <= a.closed + INTERVAL 336 HOUR)) AS returned_n
FROM a WHERE responsible IS NOT NULL AND place IS NOT NULL
         AND closed <= (SELECT max(exported_at) FROM appeals) - INTERVAL 336 HOUR
GROUP BY responsible, topic"""

SHIFT_RESTATEMENTS = f"""WITH {clean_cte('half_day')},
x AS (SELECT appeal_id, district, exported_at,
             CASE WHEN hour(created_at) < 8 THEN CAST(created_at AS DATE) - 1 + INTERVAL 17 HOUR
                  WHEN hour(created_at) < 17 THEN CAST(created_at AS DATE) + INTERVAL 8 HOUR
                  ELSE CAST(created_at AS DATE) + INTERVAL 17 HOUR END AS shift_start
      FROM s5 WHERE created_at IS NOT NULL),
f AS (SELECT shift_start, district, appeal_id, min(exported_at) AS e,
             CASE hour(shift_start) WHEN 8 THEN shift_start + INTERVAL 10 HOUR ELSE shift_start + INTERVAL 16 HOUR END AS made
      FROM x GROUP BY shift_start, district, appeal_id)
SELECT shift_start, district, count(*) FILTER (WHERE e <= made) AS reported_n, count(*) AS final_n,
       count(*) FILTER (WHERE e > made) AS late_n, max(e) AS complete_at
FROM f GROUP BY shift_start, district"""

SURGE_ALERTS = f"""WITH {clean_cte('half_day')},
r AS (SELECT * FROM clean WHERE day IS NOT NULL AND subdistrict <> ''),
c AS (SELECT day, subdistrict, topic, count(DISTINCT appeal_id) AS n FROM r GROUP BY ALL),
j AS (SELECT c.day, c.subdistrict, c.topic, c.n, coalesce(sum(p.n), 0) AS s, coalesce(sum(p.n * p.n), 0) AS q
      FROM c LEFT JOIN c p ON p.subdistrict = c.subdistrict AND p.topic IS NOT DISTINCT FROM c.topic
                           AND p.day BETWEEN c.day - 28 AND c.day - 1 GROUP BY ALL)
SELECT day, subdistrict, topic, n, s / 28 AS expected, sqrt(28 * q - s * s) / 28 AS spread
FROM j WHERE n >= 3 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s) AND day >= (SELECT min(day) FROM r) + 28"""

GEOGRAPHY_CONFLICTS = f"""WITH {clean_cte('periodic')},
r AS (SELECT c.subdistrict, c.district FROM clean c JOIN district_dim d ON c.district = d.district AND d.is_territory
      WHERE c.subdistrict <> ''),
g AS (SELECT subdistrict, CASE WHEN district IN ('НАО', 'ТАО') THEN 'ТиНАО' ELSE district END AS expected FROM gazetteer
      WHERE subdistrict IS NOT NULL AND district IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY subdistrict ORDER BY seq DESC) = 1)
SELECT r.subdistrict, r.district, g.expected, count(*) AS n,
       (SELECT count(*) FROM r o WHERE o.subdistrict = r.subdistrict) AS subdistrict_n
FROM r LEFT JOIN g USING (subdistrict) WHERE g.expected IS DISTINCT FROM r.district GROUP BY ALL"""

TWO_FEED_DUPLICATES = f"""WITH {clean_cte('half_day')},
p AS (SELECT appeal_id, created_at, {trim_ws('lower(address)')} AS place FROM clean WHERE is_heating AND created_at IS NOT NULL),
h AS (SELECT export_file, row_no, ticket_no, {parse_created("created_at")} AS t, {trim_ws('lower(address)')} AS place
      FROM heating_appeals WHERE row_no > 7),
k AS (SELECT DISTINCT place, t FROM h WHERE place <> '' AND t IS NOT NULL),
m AS (SELECT k.place, k.t, p.appeal_id, p.created_at AS c FROM k JOIN p ON p.place = k.place
             AND p.created_at BETWEEN k.t - INTERVAL 24 HOUR AND k.t + INTERVAL 24 HOUR),
b AS (SELECT place, t, appeal_id, c, abs(epoch_us(c) - epoch_us(t)) AS apart,
             (SELECT count(DISTINCT appeal_id) FROM m o WHERE o.place = m.place AND o.t = m.t) AS n FROM m
      QUALIFY row_number() OVER (PARTITION BY place, t ORDER BY apart, c, appeal_id) = 1)
SELECT h.export_file, h.row_no, h.ticket_no, b.appeal_id, b.c AS primary_created_at, coalesce(b.n, 0) AS n_matches
FROM h LEFT JOIN b ON h.place = b.place AND h.t = b.t"""

TWO_FEED_DIGEST = f"""WITH {clean_cte('periodic')},
top AS (SELECT topic FROM clean WHERE topic <> 'Пуск отопления' GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 10),
shown AS (SELECT topic FROM top UNION ALL SELECT 'Пуск отопления'),
r AS (SELECT topic, district, subdistrict FROM clean WHERE topic IN (SELECT topic FROM shown)
      UNION ALL SELECT 'Пуск отопления', CASE WHEN district IN ('НАО', 'ТАО') THEN 'ТиНАО' ELSE district END, subdistrict
      FROM heating_appeals WHERE row_no > 7 AND district IS NOT NULL),
terr AS (SELECT district FROM district_dim WHERE is_territory),
x AS (SELECT 'Город' AS section, topic, CASE WHEN district IN (SELECT district FROM terr) THEN district END AS place FROM r
      UNION ALL SELECT district, topic, subdistrict FROM r WHERE district IN (SELECT district FROM terr)),
places AS (SELECT DISTINCT section, place FROM x WHERE place IS NOT NULL UNION SELECT 'Город', district FROM terr),
cells AS (SELECT p.section, s.topic, p.place, (SELECT count(*) FROM x WHERE x.section = p.section AND x.topic = s.topic AND x.place = p.place) AS n
          FROM places p, shown s),
rt AS (SELECT v.section, s.topic, (SELECT count(*) FROM x WHERE x.section = v.section AND x.topic = s.topic) AS n
       FROM (SELECT district AS section FROM terr UNION ALL SELECT 'Город') v, shown s)
SELECT section, 'cell' AS row_kind, topic, place, n FROM cells
UNION ALL SELECT section, 'row_total', topic, 'Итого', n FROM rt
UNION ALL SELECT section, 'col_total', 'Итого', place, sum(n) FROM cells GROUP BY section, place
UNION ALL SELECT section, 'grand_total', 'Итого', 'Итого', sum(n) FROM rt GROUP BY section"""

# Query name -> reference SQL.
QUERIES = {
    "clean_appeals_periodic": CLEAN_APPEALS_PERIODIC,
    "clean_appeals_daily": CLEAN_APPEALS_DAILY,
    "clean_appeals_half_day": CLEAN_APPEALS_HALF_DAY,
    "clean_appeals_quarterly": CLEAN_APPEALS_QUARTERLY,
    "clean_appeals_export": CLEAN_APPEALS_EXPORT,
    "split_periods": SPLIT_PERIODS,
    "district_summary": DISTRICT_SUMMARY,
    "district_summary_baseline": DISTRICT_SUMMARY_BASELINE,
    "headline_change": HEADLINE_CHANGE,
    "district_frequency": DISTRICT_FREQUENCY,
    "topic_code_counts": TOPIC_CODE_COUNTS,
    "period_status_matrix": PERIOD_STATUS_MATRIX,
    "period_total_change": PERIOD_TOTAL_CHANGE,
    "status_totals": STATUS_TOTALS,
    "heating_district_counts": HEATING_DISTRICT_COUNTS,
    "district_rates_100k": DISTRICT_RATES_100K,
    "topic_peak_day": TOPIC_PEAK_DAY,
    "topic_by_segment": TOPIC_BY_SEGMENT,
    "reason_mix": REASON_MIX,
    "subdistrict_rates": SUBDISTRICT_RATES,
    "distinct_addresses": DISTINCT_ADDRESSES,
    "topic_ranking": TOPIC_RANKING,
    "top_districts_per_topic": TOP_DISTRICTS_PER_TOPIC,
    "appeal_current_state": APPEAL_CURRENT_STATE,
    "created_at_parse_alerts": CREATED_AT_PARSE_ALERTS,
    "recode_topics": RECODE_TOPICS,
    "impute_by_subdistrict": IMPUTE_BY_SUBDISTRICT,
    "impute_by_phrase": IMPUTE_BY_PHRASE,
    "impute_by_ticket": IMPUTE_BY_TICKET,
    "merge_address_registry": MERGE_ADDRESS_REGISTRY,
    "address_review": ADDRESS_REVIEW,
    "unknown_status_alerts": UNKNOWN_STATUS_ALERTS,
    "reconcile_status": RECONCILE_STATUS,
    "two_feed_district_counts": TWO_FEED_DISTRICT_COUNTS,
    "ingest_heating_exports": INGEST_HEATING_EXPORTS,
    "merge_exports": MERGE_EXPORTS,
    "top10_with_other": TOP10_WITH_OTHER,
    "leading_topic_districts": LEADING_TOPIC_DISTRICTS,
    "topic_kpis": TOPIC_KPIS,
    "topic_district_crosstab": TOPIC_DISTRICT_CROSSTAB,
    "topic_district_delta": TOPIC_DISTRICT_DELTA,
    "topic_status_delta": TOPIC_STATUS_DELTA,
    "topic_daily_series": TOPIC_DAILY_SERIES,
    "subdistrict_rates_ranked": SUBDISTRICT_RATES_RANKED,
    "top_responsibles": TOP_RESPONSIBLES,
    "topic_district_profile": TOPIC_DISTRICT_PROFILE,
    "flag_top_bars": FLAG_TOP_BARS,
    "top_subdistricts": TOP_SUBDISTRICTS,
    "top_addresses": TOP_ADDRESSES,
    "frequent_addresses": TOP_ADDRESSES,
    "flag_top_metrics": FLAG_TOP_METRICS,
    "weekly_summary_backfill": WEEKLY_SUMMARY_BACKFILL,
    "district_worklist": DISTRICT_WORKLIST,
    "subdistrict_coverage_alerts": SUBDISTRICT_COVERAGE_ALERTS,
    "shift_counts": SHIFT_COUNTS,
    "write_period_slices": WRITE_PERIOD_SLICES,
    "top10_with_heating": TOP10_WITH_HEATING,
    "flag_top_cells": FLAG_TOP_CELLS,
    "district_topic_matrix": DISTRICT_TOPIC_MATRIX,
    "subdistrict_matrix": SUBDISTRICT_MATRIX,
    "write_district_extracts": WRITE_DISTRICT_EXTRACTS,
    "stream_shift_counts": STREAM_SHIFT_COUNTS,
    "appeal_status_history": APPEAL_STATUS_HISTORY,
    "open_backlog_daily": OPEN_BACKLOG_DAILY,
    "address_incidents": ADDRESS_INCIDENTS,
    "heating_feed_coverage": HEATING_FEED_COVERAGE,
    "closing_times": CLOSING_TIMES,
    "returning_faults": RETURNING_FAULTS,
    "shift_restatements": SHIFT_RESTATEMENTS,
    "surge_alerts": SURGE_ALERTS,
    "geography_conflicts": GEOGRAPHY_CONFLICTS,
    "two_feed_duplicates": TWO_FEED_DUPLICATES,
    "two_feed_digest": TWO_FEED_DIGEST,
}
