"""Business rule values used by the cleaning and imputation operators.

These are the default rule set of the city-appeals reports.  Each operator takes its rule values
as arguments, so a deployment can pass its own; the values here are the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Label of total rows and total columns in report tables ("grand total").
TOTAL = "Общий итог"
# Label of row/column totals in the subdistrict matrices ("total").
SUBTOTAL = "Итого"
# Pseudo-district for unknown geography, and the leftover-topics row ("other").
OTHER = "Иные"
# Pseudo-district of the city roads agency.
ROADS_AGENCY_DISTRICT = 'ГБУ "АВД"'
# Topic given to the heating start-up reasons.
HEATING_TOPIC = "Пуск отопления"

# Status texts: open ("in progress") and closed.
STATUS_OPEN = "В работе"
STATUS_CLOSED = "Закрыто"

# Object type of apartment blocks; segment labels of the quarterly and yearly reports.
APARTMENT_BLOCK = "МКД"
SEGMENT_OTHER = "other"

# The seven heating start-up reasons, in the order the shift report lists them.
HEATING_REASONS = (
    "Включение/отключение центрального отопления",
    "Прорыв, сильная течь элементов системы отопления (квартира)",
    "Прорыв, сильная течь элементов системы отопления (подъезд)",
    "Слабая течь элементов системы отопления (квартира)",
    "Слабая течь элементов системы отопления (подъезд)",
    "Экстремально высокая температура элементов системы отопления",
    "Шум, гул, вибрация в системе отопления",
)

# The two spellings of the city roads agency in the "responsible" column: short, then long.
ROADS_AGENCY_SHORT = "ГБУ «Автомобильные дороги»"
ROADS_AGENCY_LONG = 'Государственное Бюджетное Учреждение города Москвы "Автомобильные дороги"'
ROADS_AGENCY_SPELLINGS = (ROADS_AGENCY_SHORT, ROADS_AGENCY_LONG)

# District texts that mean "no district": empty and "city-wide".
CITY_WIDE = "Общегородской"
UNRESOLVED_DISTRICTS = ("", CITY_WIDE)

# New-territory aliases merged into one district.
DISTRICT_ALIASES = {"НАО": "ТиНАО", "ТАО": "ТиНАО"}

# Subdistricts whose district is fixed, matched on the exact (uncut) subdistrict text.
SUBDISTRICT_DISTRICT = {
    "Ново-Переделкино": "ЗАО",
    "Солнцево": "ЗАО",
    "Внуково": "ТиНАО",
}

# Target geography of an address found in the address registry.
REGISTRY_SUBDISTRICT = "Щербинка"
REGISTRY_DISTRICT = "ТиНАО"

# Status recoding of the primary feed.  Periodic reports map the first two; the shift and daily
# reports also map the feminine "closed".
PRIMARY_STATUS_MAP = {"Новое": STATUS_OPEN, "Отменено": STATUS_CLOSED}
PRIMARY_STATUS_MAP_WITH_FEMININE = {**PRIMARY_STATUS_MAP, "Закрыта": STATUS_CLOSED}
# Status recoding of the heating feed.
HEATING_STATUS_MAP = {"Новая": STATUS_OPEN, "Ожидает обработки": STATUS_OPEN, "Закрыта": STATUS_CLOSED}

# Street-name stems of the address review list (lower case).
REVIEW_STREET_STEMS = ("брусилова", "дачная", "захарьин", "савицкого", "сироткин", "типограф")

# Full administrative-district names (without the trailing " округ") and their codes.
FULL_DISTRICT_NAMES = {
    "Центральный": "ЦАО",
    "Северный": "САО",
    "Северо-Восточный": "СВАО",
    "Северо-Западный": "СЗАО",
    "Восточный": "ВАО",
    "Юго-Восточный": "ЮВАО",
    "Южный": "ЮАО",
    "Юго-Западный": "ЮЗАО",
    "Западный": "ЗАО",
    "Зеленоградский": "ЗелАО",
    "Новомосковский": "ТиНАО",
    "Троицкий": "ТиНАО",
}
FULL_DISTRICT_SUFFIX = " округ"

# Genitive adjectives of the district phrases found in organisation names, in list order, and
# the suffix that completes each phrase ("... административного округа").
DISTRICT_PHRASE_ADJECTIVES = (
    ("центрального", "ЦАО"),
    ("северного", "САО"),
    ("северо-восточного", "СВАО"),
    ("северо-западного", "СЗАО"),
    ("восточного", "ВАО"),
    ("юго-восточного", "ЮВАО"),
    ("южного", "ЮАО"),
    ("юго-западного", "ЮЗАО"),
    ("западного", "ЗАО"),
    ("зеленоградского", "ЗелАО"),
    ("новомосковского", "ТиНАО"),
    ("троицкого", "ТиНАО"),
)
DISTRICT_PHRASE_SUFFIX = " административного округа"

# Word removed from gazetteer names before matching organisation names ("district").
GAZETTEER_STOP_WORD = "район"
# Words that keep lower case in short organisation labels.
LABEL_LOWER_WORDS = ("район", "района")

# Shift boundaries (hours): the day shift runs 08:00-17:00, the night shift 17:00-08:00.
DAY_SHIFT_START_HOUR = 8
NIGHT_SHIFT_START_HOUR = 17


def district_phrases() -> list[tuple[str, str, int]]:
    """(phrase, district, list position) for every district phrase."""
    return [(adj + DISTRICT_PHRASE_SUFFIX, code, i) for i, (adj, code) in enumerate(DISTRICT_PHRASE_ADJECTIVES)]


@dataclass(frozen=True)
class Profile:
    """Cleaning rules of one report family.

    Attributes mirror the steps of :func:`civic_reports.operators.clean.clean_appeals`.
    """

    name: str
    recode_heating: bool = False        # heating reasons get the heating topic
    drop_null_topic: bool = True
    drop_null_responsible: bool = True
    map_feminine_closed: bool = False   # "Закрыта" also becomes "Закрыто"
    drop_blank_district: bool = True    # drop districts that are blank after trimming
    quarterly_district: bool = False    # store the trimmed district, drop '', 'nan', 'None'
    map_status: bool = True
    agency_spellings: tuple = ROADS_AGENCY_SPELLINGS
    add_segment: bool = False
    flag_heating: bool = False


PERIODIC = Profile("periodic")
DAILY = Profile("daily", drop_null_responsible=False, map_feminine_closed=True, drop_blank_district=False)
HALF_DAY = Profile("half_day", recode_heating=True, drop_null_responsible=False, map_feminine_closed=True,
                   drop_blank_district=False, flag_heating=True)
QUARTERLY = Profile("quarterly", drop_null_topic=False, drop_null_responsible=False, drop_blank_district=False,
                    quarterly_district=True, map_status=False, add_segment=True)
EXPORT = Profile("export", agency_spellings=(ROADS_AGENCY_LONG,))
