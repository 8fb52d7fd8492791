"""Small tables of edge-case rows. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tallyhound.tables import CORE_COLUMNS, COUNT_COLUMNS, RECORD_FIELDS, RELEASE_FIELDS

NAN, INFINITY = math.nan, math.inf

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "007",
    'say "sit"',
    '"',
    '""',
    '"quoted"',
    "a,b",
    "back\\slash\\",
    '\\"',
    "tab\there",
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nkinds\r\n",
    "\n",
    "ends\r",
    "#hash",
    "nul\x00byte",
    "\ufeffmark",
    "café",
    "cafe\u0301",
    "\U0001f43e",
    'long "note", ' * 2000,
]

_BLOCKS = [
    ("REX", "2020-01", "Pug", "M"),
    ("REX", "2020-01", "Pug", "M"),
    ("rex", "2020-01", "Pug", "M"),
    ("REX", "2006-03", None, "M"),
    ("REX", "2006-03", "M", None),
    ("", "2006-02", "", ""),
    ("ZOË", "2024-06", "Pug", "F"),
    ("ZOE\u0308", "2024-07", "Pug", "F"),
    ("BO", "2019-13", "Pug", "F"),
    ("BO", "2019-01\n", "Pug", "F"),
    (None, None, None, None),
]
_CHIPS = ["", "000000000", "QB1 1AA", "1c", *map(str, range(14))]
_POSTCODES = [
    None,
    "",
    "QB1 1AA",
    "QB1 1AA",
    " qb2 2BB",
    "V9 9ZZ",
    "ABC1 1AA",
    "É1 1AA",
    "1",
]
_STATUSES = ["Alive"] * 12 + [None, None, None, "Dead", "alive", ""]
_PROVIDERS = ["vets", "vets", "Vets", "shelter", "", "insurer.one", None]
_AREAS = ["QB", "V", "JA", "ZZ", "XA", "XB"]


def _random_core_fields(rng: random.Random) -> dict:
    values = (
        rng.choice(_PROVIDERS),
        *rng.choice(_BLOCKS),
        rng.choice(_CHIPS) if rng.random() < 0.6 else None,
        rng.choice(_CHIPS) if rng.random() < 0.3 else None,
        rng.choice(_POSTCODES),
        rng.choice(_STATUSES),
    )
    return dict(zip(CORE_COLUMNS, values))


def raw_records(seed: int, size: int = 300) -> list[dict]:
    """Generate low-cardinality records that cover every kind of match, on both sides of the sparsity threshold."""
    rng = random.Random(seed)
    records = []
    for index in range(size):
        if records and rng.random() < 0.2:
            record = dict(rng.choice(records))
        else:
            record = _random_core_fields(rng) | {
                "colour": rng.choice([None, "", "black"]),
                "crossbreed": rng.choice([None, "Y"]),
                "weight_kg": rng.choice([None, NAN, 0.0, 12.5, INFINITY]),
                "termination_date": rng.choice(
                    [None, None, date(2021, 3, 4), date(999, 1, 2)]
                ),
                "notes": (
                    EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)] if index % 3 else None
                ),
            }
        # Records that differ only in these ways still count as exact duplicates.
        weight = {None: NAN, 0.0: -0.0}.get(record["weight_kg"], record["weight_kg"])
        records.append(record | {"name_original": rng.choice([None, "Rex", "REX "])})
        if index % 5 == 0:
            records.append(record | {"weight_kg": weight})
    cycle = [
        {
            "name3": "RNG",
            "chip": f"r{i}",
            "chip2": f"r{(i + 1) % 5}",
            "postcode": f"P{i}",
        }
        for i in range(5)
    ]
    chain = [
        {"name3": "CHN", "chip": f"k{i}", "chip2": f"k{i + 1}", "status": "Alive"}
        for i in range(40)
    ]
    records += cycle + chain
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), len(records) - 2)]
    return [record | {"row_id": row_id} for record, row_id in zip(records, ids)]


def record_feed(seed: int, size: int = 120) -> list[dict]:
    """Generate out-of-order feed rows with duplicates. Event times are null or straddle the late-arrival threshold."""
    rng = random.Random(seed)
    delays = [
        None,
        timedelta(hours=-3),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(45),
    ]
    rows = []
    for feed_id in range(-5, size - 5):
        received = datetime(2024, 11, 2) + timedelta(minutes=rng.randrange(3 * 24 * 60))
        delay = rng.choice(delays)
        recorded = None if delay is None else received - delay
        rows.append(
            _random_core_fields(rng)
            | {"feed_id": feed_id, "received_at": received, "recorded_at": recorded}
        )
    rows += rng.choices(rows, k=size // 4)
    rng.shuffle(rows)
    return rows


def _csv_line(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in RECORD_FIELDS)


RAW_LINES = [
    ",".join(RECORD_FIELDS),
    "",
    " ",
    ",",
    "provider",
    '"provider",name_original,x',
    "provider,name_original,",
    "vets,Rex,REX,2020-01,Pug,M,007,,QB1 1AA,Alive",
    '"vets","Rex","REX","2020-01","Pug","M","007","NA","QB1 1AA","Dead"',
    "vets,Rex,REX,2020-01,Pug,M,n/a,007,V9 9ZZ,NULL",
    'vets,"a ""b"", c",""""," ","",\\,"\\"',
    'vets,"unclosed',
    'vets,mid"dle',
    'vets,"closed"late',
    'vets, "space first"',
    '"""',
    '""',
    "," * 24,
    "," * 25,
    '"",' * 25,
    'vets,"two\nlines",stray\rreturn',
    "N/A,null,NaN,nan,na,None, NA",
    "odd\x85\u2028\x00characters,é",
    _csv_line(notes='"' + 'long ""note"", ' * 3000 + '"'),
    *[
        _csv_line(weight_kg=text)
        for text in ("-0.50", "1e3", "1.", ".5", " 7", "+7", '"12"')
    ],
    *[_csv_line(weight_kg=text) for text in ("\u0663", "Infinity")],
    *[
        _csv_line(visit_count=text)
        for text in ("2147483647", "2147483648", "-2147483648", "3.0", "-007", "0" * 30)
    ],
    *[
        _csv_line(birth_date=text)
        for text in (
            "2020-02-29",
            "2021-02-29",
            "2020-1-1",
            "2020-01-01 ",
            "1582-10-10",
        )
    ],
    _csv_line(source_ref="9" * 40, colour="-01.5", coat="-0"),
]

RELEASED_LINES = [
    "\t".join(RELEASE_FIELDS),
    "provider",
    "providers\tQB",
    "",
    "A\tQB\tPug\tN\tF\tAlive\tY\t3.5\t2021-01\tNA",
    "A\tQB\tPug\tN\tF\tAlive\tY\t3.5\t2021-01\tNA",
    'a\tqb\t"Pug"\t\t\t\t\tthree',
    "area\tarea\t\t\t\t\t\t-2",
    "area_\t NA",
    'B.`x`, "y" \t"Q,B"',
    "é\t\U0001f43e",
    "1\t\uffff",
    "NA\tONLY",
    "LONE",
    "\t" * 9,
    "C\tV" + "\t" * 9,
    *["A\tV\t\t\t\t\t\t" + age for age in ("1e1", "1.", " 1", "NaN")],
]

LOOKUP_LINES = {
    "humans.csv": [
        "",
        'area,"Residents, ""all"""',
        "QB,10",
        '"V","NA"',
        "JA",
        ",5",
        'XA,"1,000"',
        "XB,1,2",
        'X"C,1',
    ],
    "header_is_na.csv": ["area,NA", "QB,-1.50", "QB,-1.50", "NA,"],
    "header_is_blank.csv": ["area,", "QB, 1"],
    "header_is_short.csv": ["area", "QB,1"],
    "header_is_malformed.csv": ["a,b,c", "QB,n/a"],
    "header_alone.csv": ["area,value"],
}


def _released_records(rng: random.Random) -> list[dict]:
    records = [
        {
            "provider": rng.choice(["A", "A", "B", "C", "a", "", None]),
            "area": rng.choice(
                [*_AREAS[:4], "QB", "qb", "QB ", "", "\uffff", "\U0001f43e", None]
            ),
            "breed": rng.choice(["Pug", "Pug", "pug", "", None]),
            "sex": rng.choice(["F", "M", None]),
            "status": rng.choice(_STATUSES),
            "microchip": "Y",
            "age_yrs": rng.choice([1.0, 5.0, 18.3, 18.31, -2.0, -INFINITY, NAN, None]),
        }
        for _ in range(250)
    ]
    records += [{"provider": "LONE"}, {"area": "XA"}]
    return [
        record | {"record_id": 3 * index - 9} for index, record in enumerate(records)
    ]


def _posterior_draws(rng: random.Random) -> list[tuple]:
    keys = [
        (chain, draw)
        for chain, length in ((1, 12), (10, 10), (2, 7), (-3, 1))
        for draw in range(1, length + 1)
    ]
    samplers = {
        "N_i[1]": lambda: rng.choice([3.0, 3.0, 4.0, 9.0, 40.0]),
        "N_i[2]": lambda: rng.uniform(5, 90),
        "N_i[3]": lambda: 0.1,
        "N_i[4]": lambda: 50.0 if rng.random() < 0.9 else -1.5,
        "N_i[6]": lambda: float(rng.randrange(100_000, 100_050)),
        "N_i[02]": lambda: 7.0,
        "N_i[99999999999]": rng.random,
        "N_i[x]": rng.random,
        "n_i[1]": rng.random,
        "N_i[1]\n": rng.random,
        **{f"alpha[{j}]": lambda: rng.gauss(-2, 1) for j in range(1, 6)},
        **{f"beta[{j}]": lambda: rng.gauss(0, 1) for j in range(2, 9)},
    }
    rows = [
        (*key, name, fn())
        for key in keys
        for name, fn in samplers.items()
        if (key, name) != ((1, 2), "N_i[1]")
    ]
    rows += [(1, 1, "once", 5.0), (7, 1, "twice", 1.0), (7, 2, "twice", 2.0)]
    rows += [(1, 1, "apart", 1.0), (2, 1, "apart", 2.0)]
    rows += [
        (chain, draw, "stuck", chain / 10) for chain in (1, 2) for draw in (1, 2, 3)
    ]
    rng.shuffle(rows)
    return rows


def _site_counts(rng: random.Random) -> list[dict]:
    sites = [
        {
            "area": rng.choice(["QB", "qb", None]),
            "human_pop": rng.choice([None, 0, 10, 20, 30, 60]),
            **{
                column: rng.choice([None, -4, 0, 0, 0, 0, 1, 1, 2])
                for column in COUNT_COLUMNS.values()
            },
        }
        for _ in range(40)
    ]
    sites += [{"human_pop": 5}, {"human_pop": 5, "n_k": 3}, {"human_pop": 9, "n_b": 0}]
    sites += [{"human_pop": 200, "n_a": 120, "n_b": 30, "n_c": 200}]
    return [site | {"site_id": -index} for index, site in enumerate(sites)]


def make_edge_case_tables() -> dict[str, list]:
    """Return the rows of every edge-case table, keyed by table name."""
    rng = random.Random(5)
    lookup_lines = [
        (name, line) for name, lines in LOOKUP_LINES.items() for line in lines
    ]
    return {
        "raw_records": raw_records(seed=1),
        "raw_lines": [(7 * index - 20, line) for index, line in enumerate(RAW_LINES)][
            ::-1
        ],
        "record_feed": record_feed(seed=2),
        "released_records": _released_records(rng),
        "released_lines": list(enumerate(RELEASED_LINES)),
        "site_counts": _site_counts(rng),
        "posterior_draws": _posterior_draws(rng),
        "draw_matrix": [
            (
                1,
                1,
                10.0,
                2.0,
                0.1,
                0.2,
                0.3,
                [1.0, None],
                [],
                [float(k) for k in range(8)],
            ),
            (2, 1, NAN, -0.0, 0.1, 0.2, 0.3, [], [4.0], [5.0]),
        ],
        "area_humans": list(zip(_AREAS, [900, 0, 120, 400, None, -5])),
        "area_estimates": list(
            zip([*_AREAS, "NEW"], [250.5, 0.0, NAN, 0.02, INFINITY, 1e19, -3.9])
        ),
        "lookup_lines": [(index, *line) for index, line in enumerate(lookup_lines)][
            ::-1
        ],
        "provider_effects": [
            ("A", -1.0, 0.3),
            ("B", -2.5, -0.2),
            ("C", 0.5, 0.0),
            ("unseen", -3.0, 1.0),
        ],
    }
