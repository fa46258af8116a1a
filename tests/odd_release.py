"""A small synthetic release with a high proportion of edge-case rows.

It has nulls in every column, duplicate rows and keys, zero and negative tonnes, names at two ranks,
landings under a genus name, and a country code that collides with the "Other" bucket label.
"""

from __future__ import annotations

import datetime
import random

COUNTRIES = ["ARG", "AUS", "GBR", "KOR", "NZL", "IDN", "XÅA", "Other", "unknown", None]

TAXONOMY = [
    (
        "Galeorhinus galeus",
        "Galeorhinus",
        "Triakidae",
        "Carcharhiniformes",
        "G",
        "Elasmobranchii",
    ),
    (
        "Mustelus asterias",
        "Mustelus",
        "Triakidae",
        "Carcharhiniformes",
        "G",
        "Elasmobranchii",
    ),
    (
        "MUSTELUS CANIS",
        "Mustelus",
        "Triakidae",
        "Carcharhiniformes",
        "G",
        "Elasmobranchii",
    ),
    (
        "Mustelus canis",
        "Mustelus",
        "Otheridae",
        "Carcharhiniformes",
        "G",
        "Elasmobranchii",
    ),
    ("Mustelus canis", None, "Aidae", "Carcharhiniformes", "G", "Elasmobranchii"),
    (
        "Carcharhinus falciformis",
        "Carcharhinus",
        None,
        "Carcharhiniformes",
        "G",
        "Elasmobranchii",
    ),
    ("Squalus acanthias", "Squalus", "Squalus", "Squaliformes", "S", "Elasmobranchii"),
    ("Squalus Édouardi", "Squalus", "Squalus", None, "S", "Elasmobranchii"),
    ("Raja clavata", "Raja", "Rajidae", "Rajiformes", "B", "Elasmobranchii"),
    ("Raja", "Raja", "Rajidae", "Rajiformes", "B", "Elasmobranchii"),
    ("Mobula mobular", "Mobula", "Mobulidae", "Myliobatiformes", "B", None),
    ("Sola sola", None, None, None, None, None),
    (None, None, None, None, None, None),
]
SPECIES = sorted({row[0].lower() for row in TAXONOMY if row[0]})
NAMES = sorted({name.lower() for row in TAXONOMY for name in row if name})


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    flows = [_generate_flow(rng) for _ in range(1500)]
    flows += rng.sample(flows, 60)
    landing_names = [
        *SPECIES,
        "RAJA CLAVATA",
        "Mustelus",
        "raja clavta",
        "mustelus spp.",
        None,
    ]
    return {
        "flows": flows,
        "flow_revisions": _generate_revisions(rng, flows),
        "flow_csv_lines": _generate_csv_lines(rng),
        "landings": [
            (
                rng.choice(COUNTRIES[2:]),
                rng.choice(landing_names),
                _generate_amount(rng),
            )
            for _ in range(400)
        ],
        "production": [
            (
                rng.choice(COUNTRIES),
                row[7],
                row[0],
                "marine",
                None,
                _generate_amount(rng),
            )
            for row in flows[:200]
        ],
        "taxa": _generate_taxa(),
        "taxonomy": TAXONOMY,
        "risk_status": [
            (1, "Galeorhinus galeus", "CR"),
            (2, "Mustelus canis", "EN"),
            (3, "MUSTELUS CANIS", "NT"),
            (4, "Squalus acanthias", "VU"),
            (5, "SQUALUS ÉDOUARDI", "DD"),
            (6, "Raja clavata", "LC"),
            (7, "Raja clavata", None),
            (8, None, "LC"),
            (9, "Mobula mobular", "en "),
            (10, "Mustelus", "LC"),
        ],
        "countries": [
            ("ARG", "Same"),
            ("AUS", "Same"),
            ("GBR", "Ålund, Isle of"),
            ("KOR", "K"),
        ],
    }


def _generate_taxa() -> list[tuple]:
    rows = [
        (
            name,
            "a skate" if name.startswith("raj") else "NA",
            name.split()[0],
            None,
            "chondrichthyes",
        )
        for name in NAMES
        if name != "elasmobranchii"
    ]
    return [
        *rows,
        *rows[:3],
        ("mobula", ' mudskater, "big"\n\\ ', "mobula", "rajiformes", "Chondrichthyes"),
        ("gadus morhua", "", "gadus", "gadiformes", "other"),
        (None, "skate", "squalus", "rajiformes", "chondrichthyes"),
    ]


def _generate_amount(rng: random.Random) -> float | None:
    return rng.choices([rng.lognormvariate(2, 2), None, 0.0, -0.001], [94, 2, 2, 2])[0]


def _generate_flow(rng: random.Random) -> tuple:
    year_editions = [
        (1990, "HS96"),
        (2012, "HS07"),
        (2021, "HS12"),
        (2023, "HS17"),
        (2024, "HS17"),
    ]
    channels = [
        "domestic",
        "foreign step 1",
        "foreign step 2",
        "Foreign step 1",
        "unassigned",
        "",
    ]
    dimensions = (
        *rng.choice(year_editions + [(year, "HS12") for year in range(2013, 2021)]),
        rng.choices(["direct human consumption", "fishmeal"], [9, 1])[0],
        *rng.choices(COUNTRIES, [9, 5, 5, 5, 2, 9, 1, 1, 1, 2], k=3),
        rng.choices(channels, [8, 8, 8, 1, 1, 1])[0],
        *rng.choices([*NAMES, "gadus morhua", "Raja clavata", "raja "], k=2),
    )
    return (
        *(None if rng.random() < 0.02 else value for value in dimensions),
        _generate_amount(rng),
        _generate_amount(rng),
    )


def _generate_revisions(rng: random.Random, flows: list[tuple]) -> list[tuple]:
    start = datetime.datetime(2025, 10, 1, tzinfo=datetime.timezone.utc)
    targets = [*flows[-120:], *(_generate_flow(rng) for _ in range(40))]
    revisions = []
    for revision_id in rng.sample(range(300), 300):
        revised_at = start + datetime.timedelta(hours=12 * rng.randrange(8))
        received_at = revised_at + datetime.timedelta(hours=rng.choice([0, 24, 25]))
        operation = rng.choice(["upsert", "upsert", "delete", "amend"])
        quantities = (
            (None, None)
            if operation == "delete"
            else (_generate_amount(rng), _generate_amount(rng))
        )
        revisions.append(
            (
                revision_id,
                revised_at,
                received_at,
                operation,
                *rng.choice(targets)[:9],
                *quantities,
            )
        )
    return revisions + rng.sample(revisions, 40)


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def format_field(value: object) -> str:
        return (
            "NA"
            if value is None
            else f'"{value}"' if isinstance(value, str) else repr(value)
        )

    lines = ['"year","hs_version"', ""]
    for _ in range(120):
        line = ",".join(map(format_field, _generate_flow(rng)))
        malformed_lines = [
            line[: rng.randrange(len(line))],
            line + ",",
            line + " t",
            "x" + line,
        ]
        lines.append(rng.choice([line] * 6 + malformed_lines))
    return [(n, f"file{n % 3}.csv", n // 3 + 1, text) for n, text in enumerate(lines)]
