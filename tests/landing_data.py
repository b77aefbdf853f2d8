"""Landing tables covering the edge cases that their data contracts allow. All values are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.sources import layout
from starloom.sources.layout import LandingTable
from starloom.sources.opinion_extracts import EXTRACTS

# Two names and two codes differ only in case, one name matches another province's code, and one is space-padded.
PROVINCES = [
    ("Valdoro", "VD"),
    ("VALDORO", "vx"),
    ("Montecì", "NA"),
    ("Rivalta d'Oro", "RO"),
    ("Ro", "VX"),
    ("Lagonero / Schwarzsee", "LS"),
    (" Pianura ", "PI"),
    ("Valdora", "VA"),
]
TERRITORIES = [
    (1, "VD", "Valdoro", "Altura", "Nord-est"),
    (2, "VD", "VALDORO", "Bassura", "Sud"),
    (3, "NA", "Montecì", "Altura", "Nord-est"),
    (5, "RO", "Bassura", "Bassura", "Isole"),
    (8, "LS", "Lagonero Schwarzsee", "Costiera", "Centro"),
    (9, "PI", " Pianura ", "altura", "Centro"),
]
CORRECTIONS = [
    ("valdorro", "Valdoro"),
    ("valdorro", "Valdoro"),
    ("VALDORRO", "Montecì"),
    ("monteci", "montecì"),
    ("monteci", "Atlantide"),
    ("boh", None),
    ("forse", None),
    ("forse", "Valdora"),
    (" paese ", "Valdoro"),
    (None, "Ro"),
    ("", "Provincia sconosciuta"),
    ("vd", "Montecì"),
    ("valdoro", "boh"),
    ("uno", "due"),
    ("due", "Tre"),
    ("tre", " valdorro"),
    ("giro", "tondo"),
    ("tondo", "GIRO"),
    ("verso il giro", "giro"),
    ("eco", "eco"),
    ("mai scritto", "boh"),
]
FREE_TEXT_PLACES = [
    *[name for name, _ in PROVINCES],
    *[
        "vd",
        " VD ",
        "NA",
        "na",
        "ro",
        "VX",
        "pi",
        "valdoro ",
        "Valdorro",
        "monteci",
        "Monteci\u0300",
        "valdoo",
    ],
    *[
        "boh",
        "forse",
        "paese",
        "uno",
        "giro",
        "atlantide",
        "Provincia sconosciuta",
        "\tValdoro",
        "Valdoro\u00a0",
    ],
    *[
        "",
        " ",
        None,
        "null",
        '100% "casa" %s',
        "🏠🏠🏠🏠🏠",
        "🏠🏠🏠🏠x",
        "vicino a Montecì",
        "abito lontano " * 90,
    ],
]
MULTI_SELECT_ANSWERS = [
    *[
        None,
        "",
        " ",
        ",",
        "Età",
        " Età",
        "età",
        "Età,",
        "Età, Età",
        "Età, Paga",
        "Paga,Età,Fede",
        "Paga",
    ],
    *[
        'detto "così", poi\nbasta',
        "Nessuna violenza indicata",
        "Violenza fittizia",
        "Discriminazione fittizia",
    ],
]
YES_NO_ANSWERS = [
    "Sì",
    "Sì, come vittima",
    "No",
    "No",
    "No ",
    "no",
    "Si\u0300",
    "Preferisco di no",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    *[
        "31/02/2025 10:00:00",
        "2025-03-01 10:00:00",
        "1/3/2025 10:00:00",
        "01/03/2025 24:00:00",
        "",
        None,
    ],
    *[
        "01/03/2025 10:00:60",
        "01/03/2025 10:00:00\n",
        " 01/03/2025 10:00:00",
        "01/03/0000 10:00:00",
    ],
]
EXTRACT_LINES = [
    *[
        "Italia,furto,Maschi,2020,5",
        '"Italia","furto, con ""scasso""","Maschi","2020","-7"',
        ",,,,",
        "",
        " ",
    ],
    *[
        '\\N,"\\N",NA,\\N,"\\N"',
        ' Italia , furto ,"",007,-0',
        "a,b,c,2020",
        "a,b,c,2020,1,",
        'a,b"c,d,2020,1',
    ],
    *[
        '"a"x,b,c,2020,1',
        '"a,b,c,2020,1',
        "a,b,c,2020, 1",
        "a,b,c,+2020,1",
        "a,b,c,2020,1.0",
        "a,b,c,2020,\uff11",
    ],
    *[
        "a,b,c,2147483648,1",
        "a,b,c,-2147483648,9223372036854775808",
        "a,b,c,2020,-",
        "a,b,c,2020,1\r",
    ],
    *[
        "Territorio,Tipo di reato,Sesso,TIME_PERIOD,Osservazione",
        '"' + 'x"",' * 9000 + '",b,c,2020,1',
    ],
    '"""",\\n,c,"",',
]
IMPORT_TIMESTAMPS = [
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2024, 1, 1),
    datetime(2025, 1, 1),
    # The first of these two timestamps falls in Italy's daylight saving time gap.
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 30, 3, 10),
]


def write_table(
    landing_dir: Path | str, table: LandingTable, rows: Sequence[tuple], part: str = "0"
) -> None:
    """Add one Parquet file to a landing table."""
    schema = to_arrow_schema(table.schema)
    table_dir = Path(landing_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")


def write_landing(
    landing_dir: Path | str, tables: Mapping[LandingTable, Sequence[tuple]]
) -> str:
    """Write each landing table as two Parquet files. Tables missing from `tables` are written empty."""
    for table in layout.TABLES:
        for part in range(2):
            write_table(landing_dir, table, tables.get(table, [])[part::2], str(part))
    return str(landing_dir)


def response(
    row_id: int, imported_at: datetime = datetime(2025, 3, 1), **answers: str | None
) -> tuple:
    return (
        row_id,
        *[answers.get(column) for column in layout.FORM_COLUMNS],
        imported_at,
    )


def generate_edge_case_tables(seed: int = 7) -> dict[LandingTable, list[tuple]]:
    rng = Random(seed)
    places = [
        "Italia",
        "Estero",
        "Sud",
        "Altura",
        "Bassura",
        "Valdoro",
        "VALDORO",
        "Montecì",
    ]
    edge_case_places = [
        " altura ",
        "altura",
        "Costiera ",
        " Pianura ",
        "italia",
        "Montecì\t",
        "Valore fittizio",
        "",
        " ",
    ]
    sexes = ["Maschi", "Femmine", "Totale"]
    ages = ["Totale", "18-24 anni"]
    edge_case_sexes = ["totale", " Tutti ", "TOT", "maschi ", "M", ""]
    offences = ["furto", "Furto", "lesioni"]
    reasons = ["aiuto", "ascolto", "consiglio", "denuncia"]
    years = [2016, 2017, 2018, 2020, 2021, 2024]
    edge_case_years = [999, -5, 2**31 - 1, -(2**31)]

    def generate_rows(
        *dimensions: tuple[list, list], value_factory=None
    ) -> list[tuple]:
        """Generate rows for most standard label combinations, some duplicated or with one edge-case or null label."""
        rows = []
        for labels in product(*[standard_labels for standard_labels, _ in dimensions]):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                row = list(labels)
                if rng.random() < 0.15:
                    position = rng.randrange(len(dimensions))
                    row[position] = rng.choice([None, *dimensions[position][1]])
                value = (
                    value_factory()
                    if value_factory
                    else rng.choice([0, 1, 2, 2, 3, 5, 8, -4, 900, 10**12])
                )
                rows += [(*row, None if rng.random() < 0.08 else value)] * rng.choice(
                    [1, 1, 1, 2]
                )
        rng.shuffle(rows)
        return rows

    def add_import_timestamps(rows: list[tuple]) -> list[tuple]:
        return [(*row, rng.choice(IMPORT_TIMESTAMPS)) for row in rows]

    place_dim = (places, edge_case_places)
    sex_dim = (sexes, edge_case_sexes)
    year_dim = (years, edge_case_years)
    age_dim = (ages, [" totale", ""])
    offence_dim = (offences, [" furto", "", "x" * 2000])
    reason_dim = (reasons, ["", "AIUTO"])
    calls = add_import_timestamps(
        generate_rows(place_dim, sex_dim, ([*reasons, "altro"], [""]), year_dim)
    )
    calls += [
        ("Altura", "Femmine", "aiuto", year, 4, datetime(2025, 12, 1))
        for year in (2017, 2025, None)
    ]
    reports = add_import_timestamps(
        generate_rows(
            place_dim,
            (["autori", "vittime"], ["Autori "]),
            offence_dim,
            sex_dim,
            age_dim,
            year_dim,
        )
    )
    reports.append(
        (
            "Altura",
            "autori",
            "appena introdotto",
            "Maschi",
            "Totale",
            2024,
            1,
            datetime(2025, 6, 1),
        )
    )

    opinions = []
    for extract in [*EXTRACTS[:3], EXTRACTS[4], "Altra tavola/2", ""]:
        is_anchor = extract == EXTRACTS[0]
        percentage_rows = generate_rows(
            (["annuale"], [] if is_anchor else ["saltuaria"]),
            (
                ["Italia", "Altura", "Bassura"] + ([] if is_anchor else ["Costiera"]),
                edge_case_places,
            ),
            (["persone"], [""]),
            sex_dim,
            (["prima, voce"], ['"seconda"', " "]),
            (["molto", "poco"], [""]),
            ([2018, 2023], edge_case_years),
            value_factory=lambda: Decimal(
                rng.choice(["50.0", "49.5", "50.5", "49.4", "0.0", "9999.9", "-9999.9"])
            ),
        )
        opinions += [
            (extract, *row, rng.choice([None, "", "stima"])) for row in percentage_rows
        ]

    population = [
        (
            territory,
            sex_label,
            age_label,
            period,
            rng.choice([0, 40, 700, 9000, None, 123456]),
        )
        for territory in [*places, "valdoro ", "Ro", "Valdora", None]
        for sex_label, age_label, period in product(
            sexes, [*ages, "25-34 anni"], [2020, 2024, 2024, 2024, None]
        )
    ]
    # Three regions with opinion, call and population data. One statement varies by region and the other is constant.
    for region_number, region in enumerate(["Altura", "Bassura", "altura"], 1):
        calls.append(
            (region, "Totale", "aiuto", 2020, region_number, IMPORT_TIMESTAMPS[0])
        )
        population.append((region, "Totale", "Totale", 2020, 200_000 * region_number))
        for statement, percentage in (
            ("diversa", Decimal(10 * region_number)),
            ("uguale", Decimal(10)),
        ):
            opinions.append(
                (
                    EXTRACTS[2],
                    "annuale",
                    region,
                    "persone",
                    "Totale",
                    statement,
                    None,
                    2020,
                    percentage,
                    None,
                )
            )
    lines = [
        (file_name, line_number, line)
        for file_name in ("a.csv", "b.csv")
        for line_number, line in enumerate(EXTRACT_LINES * 2, 1)
    ]
    return {
        layout.RESPONSES: _generate_responses(rng),
        layout.CRIME_REPORTS: reports,
        layout.CALLS: calls,
        layout.VICTIMS: generate_rows(
            place_dim, sex_dim, reason_dim, (years[1:], edge_case_years)
        ),
        layout.CONVICTIONS: generate_rows(
            place_dim,
            ([*offences, "minacce"], [""]),
            sex_dim,
            ([2008, *years], edge_case_years),
        ),
        layout.CONVICTIONS_BY_AGE: generate_rows(
            place_dim, offence_dim, age_dim, sex_dim, year_dim
        ),
        layout.OPINIONS: opinions,
        layout.POPULATION: population,
        layout.EXTRACT_LINES: [
            *lines,
            ("vuoto.csv", 1, "\ufeffTerritorio"),
            ("strano.csv", 0, "a,b,c,1,1"),
        ],
        layout.PROVINCES: PROVINCES,
        layout.TERRITORIES: TERRITORIES,
        layout.CORRECTIONS: CORRECTIONS,
    }


def _generate_responses(rng: Random) -> list[tuple]:
    options = {
        layout.GENDER: ["Donna"] * 5
        + ["Uomo"] * 4
        + ["donna ", "Valore fittizio", "", None],
        layout.AGE_BAND: ["18-24 anni"] * 4
        + ["25-34 anni"] * 3
        + ["35-44 anni", "Totale", None],
        layout.COMPANY_SIZE: ["piccola", "grande", " grande", " ", None],
        layout.TENURE: [
            "1-3 anni",
            " 1-3 anni ",
            "Non indicato",
            "Durata fittizia",
            "",
            "  ",
            None,
        ],
        layout.TRAINING: ["Sì"],
        layout.RULES: ["Sì", "No", "No ", "", None],
        **dict.fromkeys(
            layout.PLACE_COLUMNS, FREE_TEXT_PLACES + ["Valdoro", "Montecì"] * 8
        ),
        **dict.fromkeys(layout.MULTI_SELECT_COLUMNS, MULTI_SELECT_ANSWERS),
        **dict.fromkeys(
            [layout.SAW_DISCRIMINATION, layout.SAW_VIOLENCE],
            YES_NO_ANSWERS + ["Sì"] * 3,
        ),
    }
    ids = iter(rng.sample(range(-1000, 10**5), 5000))
    rows = []
    for _ in range(600):
        answers = {column: rng.choice(values) for column, values in options.items()}
        submitted_at = datetime(2025, 3, 29, 23) + timedelta(
            seconds=rng.randrange(5 * 3600)
        )
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            submitted_at += timedelta(seconds=rng.choice([0, 0, 1, 59, 60, 61]))
            raw_timestamp = (
                submitted_at.strftime("%d/%m/%Y %H:%M:%S")
                if rng.random() < 0.9
                else rng.choice(INVALID_TIMESTAMPS)
            )
            delay = timedelta(
                hours=rng.choice([3, 168, 168, 700]), microseconds=rng.choice([0, 1])
            )
            rows.append(
                response(
                    next(ids), submitted_at + delay, **answers, inviato_il=raw_timestamp
                )
            )
    return rows
